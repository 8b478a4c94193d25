"""Approximate and sampled answers for very large inputs.

These trade a bounded error for cheap passes: HyperLogLog++ sketches for
distinct visitors, the Greenwald-Khanna summary behind ``percentile_approx``
for medians, and independent draws for samples. All of them work map-side, so a
hot site or visitor costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from consentlens.functions.events import CONSENT_ASKED, CONSENT_GIVEN, PAGEVIEW, day_of_datehour, is_type
from consentlens.operators.metrics import COUNT_METRICS, CONSENT, count_events, key_columns
from consentlens.session import materialize

# Relative standard deviation of the distinct-count sketches. 1% keeps the
# estimate within 5% of the exact count with a wide margin.
DISTINCT_RSD = 0.01
# Accuracy of percentile_approx: rank error at most 1/accuracy of the group size.
PERCENTILE_ACCURACY = 10_000


def approx_distinct_users_by_day(events: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct visitors per day and site, over all deliveries (copies do not matter)."""
    return (
        events.filter(F.col("user.id").isNotNull())
        .groupBy(day_of_datehour("datehour").alias("day"), "domain")
        .agg(F.approx_count_distinct("user.id", rsd).alias("approx_users"))
    )


def approx_pageviews_per_user_median(events: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Per site: exact number of visitors with pageviews and an approximate median of their pageviews."""
    per_user = (
        events.filter(is_type(PAGEVIEW) & F.col("user.id").isNotNull() & F.col("domain").isNotNull())
        .groupBy("domain", F.col("user.id").alias("uid"))
        .agg(F.count(F.lit(1)).alias("pageviews"))
    )
    return per_user.groupBy("domain").agg(
        F.count(F.lit(1)).alias("users"),
        F.percentile_approx("pageviews", 0.5, accuracy).cast("bigint").alias("approx_median"),
    )


def approx_top_domains(events: DataFrame, min_share: float = 0.02) -> DataFrame:
    """Sites carrying at least ``min_share`` of all pageviews, with their pageview counts.

    Counts are exact per-site totals from one partially aggregated pass; the
    total is a scalar subquery over the (small, stored) per-site table, so no
    row is paired with any other.
    """
    # One row per site, stored once so the total and the filter do not scan the events twice.
    per_site = materialize(
        events.filter(is_type(PAGEVIEW)).groupBy("domain").agg(F.count(F.lit(1)).alias("approx_pageviews"))
    )
    total = per_site.select(F.sum("approx_pageviews")).scalar()
    return per_site.filter(F.col("approx_pageviews") >= F.lit(min_share) * total)


def sample_events(events: DataFrame, fraction: float = 0.01, seed: int | None = None) -> DataFrame:
    """A random ``fraction`` of the rows, whole rows, each kept independently of all others.

    Every site is drawn from alike, so what is kept of it follows a binomial law;
    of a site with few rows that is often none.
    """
    return events.filter(F.rand(17 if seed is None else seed) < fraction)


# Logarithm of the sketch size for distinct visitors; 14 keeps the error near 1%.
SKETCH_SIZE = 14


def approx_consent_metrics(survivors: DataFrame, keys: list[str], consent: Column | str = CONSENT) -> DataFrame:
    """The six metrics with exact counts and a sketched distinct-visitor divisor.

    One aggregation computes the five counts and a HyperLogLog sketch per group,
    with no (group, visitor) shuffle. Small groups come out exact, because the
    sketch lists its first visitors one by one. The average is null exactly
    where no visitor had a pageview.
    """
    c = F.col(consent) if isinstance(consent, str) else consent
    names = [k.replace(".", "_") for k in keys]
    visitors = F.hll_sketch_estimate(F.hll_sketch_agg(F.when(is_type(PAGEVIEW), F.col("user.id")), SKETCH_SIZE))
    counted = survivors.groupBy(*key_columns(keys)).agg(
        count_events(PAGEVIEW).alias("pageviews"),
        count_events(PAGEVIEW, c).alias("pageviews_with_consent"),
        count_events(CONSENT_ASKED).alias("consents_asked"),
        count_events(CONSENT_GIVEN).alias("consents_given"),
        count_events(CONSENT_GIVEN, c).alias("consents_given_with_consent"),
        visitors.alias("visitors"),
    )
    return counted.select(
        *names, *COUNT_METRICS, F.try_divide(F.col("pageviews"), F.col("visitors")).alias("avg_pageviews_per_user")
    )
