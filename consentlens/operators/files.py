"""Reconciling delivered data files with the landing manifest.

The manifest (``file_arrivals``) has one notice per landed file: its feed,
hour folder and arrival time. Data rows name their file in ``source_file``.
Both sides are reduced to one row per file before they meet, and the meeting
is a union plus one aggregation rather than a chain of outer joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from consentlens.functions.events import datehour_start

_MICROS_PER_HOUR = 3600 * 1_000_000


def manifest_reconciliation(events: DataFrame, partner_lines: DataFrame, arrivals: DataFrame) -> DataFrame:
    """One row per file seen in the data or the manifest, with its status.

    ``missing_notice``: data but no notice; ``no_data``: notices but no data;
    ``repeated_notice``: more than one notice; otherwise ``ok``.
    """
    def data_side(df: DataFrame, feed: str) -> DataFrame:
        return df.groupBy("source_file").agg(F.count(F.lit(1)).alias("data_rows")).select(
            "source_file",
            "data_rows",
            F.lit(0).cast("bigint").alias("notices"),
            F.lit(None).cast("timestamp_ntz").alias("arrived_at"),
            F.lit(None).cast("string").alias("notice_feed"),
            F.lit(feed).alias("data_feed"),
        )

    notices = arrivals.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("notices"),
        F.min("arrived_at").alias("arrived_at"),
        F.min("feed").alias("notice_feed"),
    ).select(
        "source_file",
        F.lit(0).cast("bigint").alias("data_rows"),
        "notices",
        "arrived_at",
        "notice_feed",
        F.lit(None).cast("string").alias("data_feed"),
    )
    combined = data_side(events, "events").unionByName(data_side(partner_lines, "partner")).unionByName(notices)
    per_file = combined.groupBy("source_file").agg(
        F.sum("data_rows").alias("data_rows"),
        F.sum("notices").alias("notices"),
        F.min("arrived_at").alias("first_arrived_at"),
        F.min("notice_feed").alias("notice_feed"),
        F.min("data_feed").alias("data_feed"),
    )
    status = (
        F.when((F.col("data_rows") > 0) & (F.col("notices") == 0), F.lit("missing_notice"))
        .when((F.col("notices") > 0) & (F.col("data_rows") == 0), F.lit("no_data"))
        .when(F.col("notices") > 1, F.lit("repeated_notice"))
        .otherwise(F.lit("ok"))
    )
    return per_file.select(
        "source_file",
        F.coalesce("notice_feed", "data_feed").alias("feed"),
        "data_rows",
        "notices",
        "first_arrived_at",
        status.alias("status"),
    )


def first_notices(arrivals: DataFrame) -> DataFrame:
    """One row per file: its first arrival time, feed and hour folder (least values if several)."""
    return arrivals.groupBy("source_file").agg(
        F.min("feed").alias("feed"),
        F.min("datehour").alias("datehour"),
        F.min("arrived_at").alias("first_arrived_at"),
    )


def late_file_arrivals(arrivals: DataFrame, max_hours: float = 2.0) -> DataFrame:
    """Files first noticed more than ``max_hours`` after their hour folder closed."""
    firsts = first_notices(arrivals)
    closes = datehour_start("datehour") + F.expr("INTERVAL 1 HOUR")
    late_micros = F.timestamp_diff("MICROSECOND", closes, F.col("first_arrived_at"))
    hours_late = late_micros.cast("double") / F.lit(float(_MICROS_PER_HOUR))
    return (
        firsts.select("source_file", "feed", "datehour", "first_arrived_at", hours_late.alias("hours_late"))
        .filter(F.col("hours_late") > F.lit(max_hours))
    )
