"""Visitor sessions: a visitor's events on a site split where they pause too long.

Sessionizing is a running computation over each visitor's time-ordered events,
and a visitor (a shared kiosk) may hold a large share of all events. Instead of
a window per visitor, events are range-sorted and numbered (see
:mod:`consentlens.operators.positions`); each event meets its predecessor by an
equi-join on the position, which decides whether it starts a session; and the
running count of session starts is a prefix sum over positions, computed in
buckets of fixed size (a window per bucket, plus offsets from a window over
one row per bucket). Every window is bounded in size however skewed the data.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from consentlens.functions.events import CONSENT_ASKED, PAGEVIEW, is_type, parse_datetime
from consentlens.operators.positions import with_positions

# Events per bucket of the prefix sum: the largest window over rows.
BUCKET_ROWS = 1 << 20


def prefix_sum(df: DataFrame, pos: str, value: str, out: str, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Add ``out``: the sum of ``value`` over all rows with a position at or before this row's."""
    bucket = F.floor((F.col(pos) - 1) / F.lit(bucket_rows))
    tagged = df.withColumn("__bucket", bucket)
    totals = tagged.groupBy("__bucket").agg(F.sum(value).alias("__total"))
    before = Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("__bucket", F.coalesce(F.sum("__total").over(before), F.lit(0)).alias("__offset"))
    within = Window.partitionBy("__bucket").orderBy(pos).rowsBetween(Window.unboundedPreceding, 0)
    return (
        tagged.join(offsets, "__bucket")
        .withColumn(out, F.col("__offset") + F.sum(value).over(within))
        .drop("__bucket", "__offset")
    )


def prefix_max(df: DataFrame, pos: str, value: str, out: str, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Add ``out``: the greatest ``value`` over all rows with a position at or before this row's."""
    bucket = F.floor((F.col(pos) - 1) / F.lit(bucket_rows))
    tagged = df.withColumn("__bucket", bucket)
    tops = tagged.groupBy("__bucket").agg(F.max(value).alias("__top"))
    before = Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = tops.select("__bucket", F.max("__top").over(before).alias("__offset"))
    within = Window.partitionBy("__bucket").orderBy(pos).rowsBetween(Window.unboundedPreceding, 0)
    running = F.max(value).over(within)
    return (
        tagged.join(offsets, "__bucket")
        .withColumn(out, F.coalesce(F.greatest(F.col("__offset"), running), running))
        .drop("__bucket", "__offset")
    )


def bucket_size(positioned: DataFrame, pos: str, per_core: int = 4, smallest: int = 1024) -> int:
    """Rows per prefix-sum bucket: about ``per_core`` buckets per core, at most :data:`BUCKET_ROWS`."""
    rows = positioned.agg(F.max(pos)).first()[0] or 0
    cores = positioned.sparkSession.sparkContext.defaultParallelism
    return int(min(BUCKET_ROWS, max(smallest, math.ceil(rows / (per_core * cores)))))


def sessionize(events: DataFrame, keys: Sequence[str], time_col: str, gap_seconds: int, tie: str) -> DataFrame:
    """Add ``session``, a number shared by the consecutive events of one key closer than the gap.

    Rows are ordered by ``keys``, then ``time_col`` (a timestamp), then ``tie``.
    """
    order = [F.col(c).asc_nulls_first() for c in (*keys, time_col, tie)]
    positioned = with_positions(events, order, "__pos")
    previous = positioned.select(
        (F.col("__pos") + 1).alias("__pos"),
        *[F.col(k).alias(f"__p_{k}") for k in keys],
        F.col(time_col).alias("__p_t"),
    )
    paired = positioned.join(previous, "__pos", "left")
    same_key = F.lit(True)
    for k in keys:
        same_key = same_key & F.col(k).eqNullSafe(F.col(f"__p_{k}"))
    gap = F.timestamp_diff("SECOND", F.col("__p_t"), F.col(time_col))
    continues = same_key & F.col("__p_t").isNotNull() & (gap <= F.lit(gap_seconds))
    starts = paired.withColumn("__start", F.when(F.coalesce(continues, F.lit(False)), 0).otherwise(1))
    numbered = prefix_sum(starts, "__pos", "__start", "session", bucket_size(positioned, "__pos"))
    return numbered.drop("__pos", "__start", "__p_t", *[f"__p_{k}" for k in keys])


def visitor_sessions(survivors: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Per site: sessions, visitors, pageviews per session and sessions in which consent was asked.

    Events with a visitor, a site and a readable time take part; a session ends
    after ``gap_minutes`` without an event of that visitor on that site.
    """
    events = survivors.select(
        "domain", F.col("user.id").alias("uid"), parse_datetime("datetime").alias("t"), "id", "type"
    ).filter(F.col("domain").isNotNull() & F.col("uid").isNotNull() & F.col("t").isNotNull())
    sessions = sessionize(events, ["domain", "uid"], "t", gap_minutes * 60, "id")
    per_session = sessions.groupBy("session", "domain", "uid").agg(
        F.count_if(is_type(PAGEVIEW)).alias("pageviews"), F.max(is_type(CONSENT_ASKED)).alias("asked")
    )
    return per_session.groupBy("domain").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_distinct("uid").alias("visitors"),
        (F.sum("pageviews") / F.count(F.lit(1))).alias("pageviews_per_session"),
        F.count_if(F.coalesce(F.col("asked"), F.lit(False))).alias("sessions_with_consent_asked"),
    )
