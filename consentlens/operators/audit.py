"""Audits of delivered events, run before any report relies on them.

All of them are aggregations with map-side partial aggregation, so an id
replayed a huge number of times is reduced before any shuffle instead of
being gathered inside one task. Questions about an id's latest copies are
answered by aggregating per (id, time) first and then taking the entry of the
greatest time per id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from consentlens.functions.events import (
    datehour_start,
    is_known_type,
    is_uuid,
    is_valid_datetime,
    normalize_domain,
    parse_datetime,
)
from consentlens.functions.token import is_json_object


def versions(events: DataFrame, count_col: str = "copies") -> DataFrame:
    """Distinct rows (every column compared, nulls equal) with their number of copies."""
    return events.groupBy(*events.columns).agg(F.count(F.lit(1)).alias(count_col))


def unknown_event_types(survivors: DataFrame) -> DataFrame:
    """Event type values the report ignores, with their volume and number of sites."""
    return (
        survivors.filter(~is_known_type("type"))
        .groupBy("type")
        .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("domain").alias("domains"))
    )


def domain_variants(events: DataFrame) -> DataFrame:
    """Sites written under several spellings that normalise to one host name."""
    spellings = events.filter(F.col("domain").isNotNull()).groupBy("domain").agg(F.count(F.lit(1)).alias("n"))
    grouped = spellings.groupBy(normalize_domain("domain").alias("normalized_domain")).agg(
        F.array_sort(F.collect_list("domain")).alias("variants"), F.sum("n").alias("rows")
    )
    return grouped.filter(F.size("variants") >= 2)


def duplicate_delivery_summary(events: DataFrame) -> DataFrame:
    """Every event id delivered more than once: copies, hours, first/last time, versions."""
    v = versions(events.filter(F.col("id").isNotNull()))
    per_id = v.groupBy("id").agg(
        F.sum("copies").alias("deliveries"),
        F.count_distinct("datehour").alias("hours"),
        F.min("datetime").alias("first_datetime"),
        F.max("datetime").alias("last_datetime"),
        F.count(F.lit(1)).alias("versions"),
    )
    return per_id.filter(F.col("deliveries") >= 2).select(
        "id", "deliveries", "hours", "first_datetime", "last_datetime", "versions"
    )


def conflicting_duplicates(events: DataFrame) -> DataFrame:
    """Ids whose latest copies tie on time but differ in content.

    Three aggregations and no join: distinct versions with their copies, then
    per (id, time) the number of versions and copies, then per id the entry of
    the greatest time (null lowest).
    """
    v = versions(events.filter(F.col("id").isNotNull()))
    per_time = v.groupBy("id", "datetime").agg(
        F.count(F.lit(1)).alias("versions"), F.sum("copies").alias("tied_rows")
    )
    latest = per_time.groupBy("id").agg(
        F.max(F.struct(F.col("datetime").isNotNull(), "datetime", "tied_rows", "versions")).alias("m")
    )
    return latest.filter(F.col("m.versions") >= 2).select(
        "id",
        F.col("m.datetime").alias("latest_datetime"),
        F.col("m.tied_rows").alias("tied_rows"),
        F.col("m.versions").alias("versions"),
    )


def cross_hour_redeliveries(events: DataFrame) -> DataFrame:
    """Events whose latest copy lies in another hour folder than an earlier copy.

    Rows are first reduced to one per (id, hour folder) with that hour's latest
    time; an id then has at most one row per hour, so the per-id window below is
    bounded by the number of hour folders, however often the id was replayed.
    """
    hours = (
        events.filter(F.col("id").isNotNull())
        .groupBy("id", "datehour")
        .agg(F.max("datetime").alias("hour_latest"))
    )
    by_id = Window.partitionBy("id")
    marked = hours.withColumn("id_latest", F.max("hour_latest").over(by_id)).withColumn(
        "is_latest", F.col("hour_latest").eqNullSafe(F.col("id_latest"))
    )
    marked = marked.withColumn("latest_hours", F.count_if("is_latest").over(by_id)).filter(
        F.col("latest_hours") == 1
    )
    to_hour = F.max(F.when(F.col("is_latest"), F.col("datehour"))).over(by_id)
    pairs = marked.withColumn("to_datehour", to_hour).filter(~F.col("is_latest"))
    return pairs.groupBy(F.col("datehour").alias("from_datehour"), "to_datehour").agg(
        F.count(F.lit(1)).alias("events")
    )


def exact_duplicate_counts(events: DataFrame) -> DataFrame:
    """Per hour folder: rows, distinct rows and exact repeats."""
    v = versions(events)
    return v.groupBy("datehour").agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    ).withColumn("repeated_rows", F.col("rows") - F.col("distinct_rows"))


# Validation rules, in report order, with the predicate that flags a violation.
VALIDATION_RULES = (
    "id_null",
    "id_not_uuid",
    "datetime_invalid",
    "domain_not_normal",
    "type_unknown",
    "user_missing",
    "user_id_null",
    "country_invalid",
    "token_unreadable",
)


def _violations() -> dict[str, F.Column]:
    user = F.col("user")
    domain = F.col("domain")
    return {
        "id_null": F.col("id").isNull(),
        "id_not_uuid": F.col("id").isNotNull() & ~is_uuid("id"),
        "datetime_invalid": ~is_valid_datetime("datetime"),
        "domain_not_normal": domain.isNull()
        | (domain != F.lower(domain))
        | domain.rlike(r"^\s|\s\z")
        | domain.contains("/")
        | domain.contains(":"),
        "type_unknown": ~is_known_type("type"),
        "user_missing": user.isNull(),
        "user_id_null": user.isNotNull() & F.col("user.id").isNull(),
        "country_invalid": user.isNotNull()
        & ~F.coalesce(F.col("user.country").rlike(r"^[A-Z]{2}\z"), F.lit(False)),
        "token_unreadable": user.isNotNull() & ~is_json_object(F.col("user.token")),
    }


def event_field_validation(events: DataFrame) -> DataFrame:
    """Number of rows breaking each field rule (all rules listed, zero included).

    One pass: every rule is a ``count_if`` of the same aggregate, and the single
    result row is turned into one row per rule.
    """
    checks = _violations()
    counts = events.agg(*[F.count_if(F.coalesce(checks[r], F.lit(False))).alias(r) for r in VALIDATION_RULES])
    stack = ", ".join(f"'{r}', `{r}`" for r in VALIDATION_RULES)
    return counts.select(F.expr(f"stack({len(VALIDATION_RULES)}, {stack}) AS (rule, violations)"))


def partition_hour_mismatch(events: DataFrame) -> DataFrame:
    """Per hour folder: rows whose event time is inside, before or after that hour, or unreadable."""
    start = datehour_start("datehour")
    t = parse_datetime("datetime")
    end = start + F.expr("INTERVAL 1 HOUR")
    return events.groupBy("datehour").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if((t >= start) & (t < end)).alias("in_hour"),
        F.count_if(t < start).alias("before_hour"),
        F.count_if(t >= end).alias("after_hour"),
        F.count_if(t.isNull()).alias("unreadable"),
    )


__all__ = [
    "VALIDATION_RULES",
    "conflicting_duplicates",
    "cross_hour_redeliveries",
    "domain_variants",
    "duplicate_delivery_summary",
    "event_field_validation",
    "exact_duplicate_counts",
    "partition_hour_mismatch",
    "unknown_event_types",
    "versions",
]


def hourly_late_share(survivors: DataFrame) -> DataFrame:
    """Per hour folder: surviving events, those whose event time lies before the folder's hour, and their share.

    These events arrived after their hour had closed, so a report run right
    after each hour would have missed them.
    """
    start = datehour_start("datehour")
    t = parse_datetime("datetime")
    counts = survivors.groupBy("datehour").agg(
        F.count(F.lit(1)).alias("events"), F.count_if(t < start).alias("late_events")
    )
    return counts.withColumn("late_share", F.try_divide(F.col("late_events"), F.col("events")))
