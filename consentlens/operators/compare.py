"""Comparing two versions of a report, group by group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compare_reports(before: DataFrame, after: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Groups that differ between two reports: ``added``, ``removed`` or ``changed``, with both values.

    The reports are joined on their keys with null-safe equality (a null key is
    a group of its own); groups whose measures are all equal give no row.
    """
    b = before.select(*[F.col(k).alias(f"__b_{k}") for k in keys], *[F.col(m).alias(f"{m}_before") for m in measures],
                      F.lit(True).alias("__in_before"))
    a = after.select(*[F.col(k).alias(f"__a_{k}") for k in keys], *[F.col(m).alias(f"{m}_after") for m in measures],
                     F.lit(True).alias("__in_after"))
    cond = None
    for k in keys:
        c = F.col(f"__b_{k}").eqNullSafe(F.col(f"__a_{k}"))
        cond = c if cond is None else cond & c
    joined = b.join(a, cond, "full_outer")
    status = (
        F.when(F.col("__in_before").isNull(), F.lit("added"))
        .when(F.col("__in_after").isNull(), F.lit("removed"))
        .otherwise(F.lit("changed"))
    )
    differs = F.lit(False)
    for m in measures:
        differs = differs | ~F.col(f"{m}_before").eqNullSafe(F.col(f"{m}_after"))
    out = joined.select(
        *[F.coalesce(F.col(f"__a_{k}"), F.col(f"__b_{k}")).alias(k) for k in keys],
        status.alias("status"),
        *[c for m in measures for c in (F.col(f"{m}_before"), F.col(f"{m}_after"))],
        differs.alias("__differs"),
    )
    return out.filter(F.col("__differs")).drop("__differs")
