"""Readers for the Parquet tables the jobs run on.

Tables live as ``<root>/<name>.parquet``. Reading is lazy: filters and column
selections of the calling query reach the Parquet scan (pushed filters, pruned
read schema).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored under ``root``."""
    return spark.read.parquet(table_path(root, name))
