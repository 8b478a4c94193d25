"""Column-level operators for any table: naming, projection and nested access."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lower-case top-level column names; values, nested names and column order stay.

    Renaming is by position, so names containing dots are safe. Two names that
    become equal (``ID`` and ``id``) are rejected instead of silently shadowing
    each other.
    """
    lowered = [c.lower() for c in df.columns]
    seen: dict[str, str] = {}
    for original, low in zip(df.columns, lowered):
        if low in seen:
            raise ValueError(f"columns {seen[low]!r} and {original!r} collide when lower-cased")
        seen[low] = original
    return df.toDF(*lowered)


def select_output_columns(df: DataFrame, output_cols: Sequence[str]) -> DataFrame:
    """Keep the configured columns in the configured order, without re-aggregating."""
    missing = [c for c in output_cols if c not in df.columns]
    if missing:
        raise ValueError(f"unknown output columns {missing}; available: {df.columns}")
    return df.select(*[F.col(f"`{c}`") for c in output_cols])


def require_columns(df: DataFrame, cols: Sequence[str]) -> None:
    """Fail early when top-level columns are missing.

    ``user`` is also the name of a SQL function, so selecting a missing
    ``user`` column would otherwise return the session user instead of failing.
    """
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"missing columns {missing}; the table has {df.columns}")


def flatten_user(df: DataFrame, prefix: str = "user_") -> DataFrame:
    """Replace the ``user`` struct by its members ``user_country``, ``user_id``, ``user_token``."""
    require_columns(df, ["user"])
    cols = []
    for c in df.columns:
        if c == "user":
            cols += [F.col("user.country").alias(f"{prefix}country"), F.col("user.id").alias(f"{prefix}id"),
                     F.col("user.token").alias(f"{prefix}token")]
        else:
            cols.append(F.col(c))
    return df.select(*cols)
