"""Readers and writers: Parquet tables, JSON Lines feeds and text outputs."""
