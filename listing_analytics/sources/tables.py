"""Loading Parquet tables from a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``<root>/<name>.parquet``, split as Spark's scan splits it."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
