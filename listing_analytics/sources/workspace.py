"""Shared folders for tables that jobs write on the way and as results.

Jobs write under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), so every executor and a restarted driver see the
same files. Only a local session without that setting gets a fresh temporary
folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The session's shared folder for intermediate and output tables."""
    context = spark.sparkContext
    base = spark.conf.get(CHECKPOINT_KEY, None) or context.getCheckpointDir()
    if not base:
        if not context.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder every executor can reach")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="listing-analytics-"))
        base = context.getCheckpointDir()
    return base.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder path under the shared folder."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a new Parquet table in the shared folder and read it back.

    Later steps start from the written files, so a lost executor costs no
    earlier work and several readers do not compute the rows again.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def located(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as that file system takes it."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


@contextmanager
def computed_before(df: DataFrame, target: str) -> Iterator[DataFrame]:
    """The rows of ``df`` for overwriting ``target``.

    If something is there already, the rows are first computed into a table of
    their own, which is deleted after the block. A job that fails while it
    computes thus leaves the old output as it was.
    """
    spark = df.sparkSession
    store, old = located(spark, target)
    if not store.exists(old):
        yield df
        return
    path = fresh_dir(spark, "replacement")
    df.write.parquet(path)
    yield spark.read.schema(df.schema).parquet(path)
    store, copy = located(spark, path)
    store.delete(copy, True)


class Versions:
    """A table that a loop writes anew in every pass; only its newest version stays on disk."""

    def __init__(self, spark: SparkSession, name: str) -> None:
        self.spark, self.folder, self.number = spark, fresh_dir(spark, name), 0

    def advance(self, df: DataFrame) -> DataFrame:
        """Write ``df``, which may read the version before, delete that version and return the new one."""
        path = f"{self.folder}/{self.number + 1}"
        df.write.parquet(path)
        if self.number:
            store, old = located(self.spark, f"{self.folder}/{self.number}")
            store.delete(old, True)
        self.number += 1
        return self.spark.read.schema(df.schema).parquet(path)


def complete_parts(spark: SparkSession, folder: str) -> list[int]:
    """Numbers of the tables ``folder/part=<number>`` that were written to their end, in order."""
    store, path = located(spark, folder)
    done = store.globStatus(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path, "part=*/_SUCCESS")) or []
    return sorted(int(f.getPath().getParent().getName().partition("=")[2]) for f in done)


def broadcast_if_small(table: DataFrame, rows: int = 1_000_000) -> DataFrame:
    """A stored table of short rows, marked for broadcast only if it has at most ``rows`` rows.

    A larger one is returned as it is, for a shuffle join.
    """
    return F.broadcast(table) if table.count() <= rows else table
