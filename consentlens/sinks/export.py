"""Exports for other teams: a Parquet table that each run replaces as a whole."""

from __future__ import annotations

from pyspark.sql import DataFrame

from consentlens.sinks.publish import check_current_path


def replace_export(df: DataFrame, path: str, *protected: str) -> str:
    """Replace the table under ``path`` with ``df``, so that rows of earlier exports are gone.

    ``path`` must not overlap the ``protected`` folders, such as the input.
    """
    check_current_path(path, *protected)
    df.write.mode("overwrite").parquet(path)
    return path
