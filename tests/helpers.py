"""Comparison helpers for query results."""

import math
from collections import Counter

import duckdb

TABLES = ["listings", "listing_feed", "text_lines", "count_lines", "listing_outcomes"]


def norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    if hasattr(v, "asDict"):
        return tuple(sorted((k, norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def bag(rows):
    return Counter(tuple(norm(x) for x in r) for r in rows)


def sql_rows(tables: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables}/{t}.parquet')")
    return con.sql(sql).fetchall()


def table_rows(tables: str, name: str):
    """All rows of a table as dicts; SQL NULL stays None, distinct from NaN."""
    rel = duckdb.sql(f"SELECT * FROM read_parquet('{tables}/{name}.parquet')")
    return [dict(zip(rel.columns, row)) for row in rel.fetchall()]
