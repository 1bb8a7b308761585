"""Spark-native cleaning, profiling, counting and modelling of product listings.

Every operator is a function over DataFrames or Columns built from Spark's own
expressions, so Catalyst can prune, push down and fuse them into whole-stage
code generation. Paths and parameters are arguments; nothing names a data folder.
"""

__all__ = ["schemas"]
