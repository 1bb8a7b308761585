"""Ready-to-run queries over a folder of catalogue tables.

Each public function takes a ``SparkSession`` and the folder holding the
tables (``<folder>/<table>.parquet``) and returns a DataFrame. Constants ending
in ``_SQL`` state the same result in plain SQL over views named after the
tables, for checking a query against an independent engine.
"""
