"""Sinks: JSON Lines and text outputs of the jobs.

Overwrites replace a folder's content once the new rows are computed; a target
that is also an input of the plan is refused before anything is deleted.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import contextmanager
from urllib.parse import unquote, urlparse

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from listing_analytics.sources.workspace import computed_before, located


def qualified(spark: SparkSession, path: str) -> tuple[str, str, str]:
    """Scheme, authority and plain path that Spark resolves ``path`` to."""
    store, found = located(spark, path)
    uri = store.makeQualified(found).toUri()
    return uri.getScheme(), uri.getAuthority() or "", uri.getPath().rstrip("/")


def refuse_own_input(df: DataFrame, target: str) -> None:
    """Fail when ``target`` is, or holds, a file the plan reads; one that does not exist yet needs no look at the files."""
    store, found = located(df.sparkSession, target)
    if not store.exists(found):
        return
    scheme, authority, folder = qualified(df.sparkSession, target)
    for file in map(urlparse, df.inputFiles()):
        same_store = (file.scheme, file.netloc) == (scheme, authority)
        if same_store and f"{unquote(file.path)}/".startswith(f"{folder}/"):
            raise ValueError(f"refusing to overwrite {target}: it is an input of this job")


def replace_table(df: DataFrame, target: str) -> None:
    """Replace the Parquet table ``target``, unless the rows come from it."""
    refuse_own_input(df, target)
    with computed_before(df, target) as rows:
        rows.write.mode("overwrite").parquet(target)


def write_json(rows: DataFrame, target: str, compression: str | None = None) -> None:
    rows.write.mode("overwrite").json(target, compression=compression, ignoreNullFields=True)


def write_json_overwrite(df: DataFrame, target: str, compression: str | None = None) -> None:
    """Replace ``target`` with the rows as JSON Lines; null fields are omitted."""
    refuse_own_input(df, target)
    with computed_before(df, target) as rows:
        write_json(rows, target, compression)


@contextmanager
def persisted(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK):
    """Keep ``df`` materialised for the block, then release it."""
    df.persist(level)
    try:
        yield df
    finally:
        df.unpersist()


def write_json_many(df: DataFrame, targets: Sequence[str]) -> None:
    """Write the same rows to each target in turn, computing them once.

    The rows are computed and written to the first target; every further
    target gets a copy of its lines as they are (in files ending in .txt), so
    no object is parsed or formatted again, nothing is cached in executors and
    a lost executor costs only its share of a copy. Each write is complete
    before the next starts, so a failure of a later destination leaves the
    earlier ones whole.
    """
    if not targets:
        return
    for t in targets:
        refuse_own_input(df, t)
    first, *rest = targets
    write_json_overwrite(df, first)
    for t in rest:
        write_lines("value", read_lines(df.sparkSession, first), t, mode="overwrite")


def write_lines(lines: Column | str, df: DataFrame, target: str, mode: str = "errorifexists") -> None:
    """Write one text line per row; by default fail if ``target`` exists."""
    col = F.col(lines) if isinstance(lines, str) else lines
    df.select(col.alias("value")).write.mode(mode).text(target)


def write_sorted_lines(df: DataFrame, key: str, line: Column, target: str, mode: str = "errorifexists") -> None:
    """Write text lines in ascending ``key`` order within each output file.

    A sort inside each partition, not a global sort: no extra shuffle.
    """
    df.sortWithinPartitions(F.col(key).asc()).select(line.alias("value")).write.mode(mode).text(target)


def read_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read JSON Lines back with a known schema."""
    return spark.read.schema(schema).json(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of text files, one ``value`` row per line."""
    return spark.read.text(path)
