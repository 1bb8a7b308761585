"""Operators that prepare text, web pages and embeddings for model training."""
