"""The six consent metrics and the aggregations that produce them.

Each metric is a built-in aggregate expression, so all six bind into one
``Aggregate`` with partial (map-side) aggregation. The distinct-visitor divisor
is the only distinct aggregate; Spark plans it as a two-level aggregation
(first by group and visitor, then by group) with no row expansion.

Metrics per group:

``pageviews``                    events of type exactly ``pageview``
``pageviews_with_consent``       of those, the ones carrying consent
``consents_asked``               events of type exactly ``consent.asked``
``consents_given``               events of type exactly ``consent.given`` (refusals included)
``consents_given_with_consent``  of those, the ones carrying consent
``avg_pageviews_per_user``       pageviews / distinct non-null visitors among the
                                 group's pageviews; null when there are none

Distinct visitors do not add across groups, so a coarser grouping is always
recomputed from events rather than summed from a finer one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from consentlens.functions.events import CONSENT_ASKED, CONSENT_GIVEN, PAGEVIEW, conditional_value, is_type

CONSENT = "__has_consent"

COUNT_METRICS = (
    "pageviews",
    "pageviews_with_consent",
    "consents_asked",
    "consents_given",
    "consents_given_with_consent",
)
METRIC_COLUMNS = (*COUNT_METRICS, "avg_pageviews_per_user")


def count_events(event_type: str, consent: Column | None = None) -> Column:
    """Number of events of one type in a group (0 when none); optionally only those with consent."""
    condition = is_type(event_type)
    if consent is not None:
        condition = condition & consent
    return F.count_if(condition)


def distinct_when(event_type: str, value: Column) -> Column:
    """Exact number of distinct non-null ``value`` among events of one type (0 when none)."""
    return F.count_distinct(conditional_value(is_type(event_type), value))


def avg_events_per_user(event_type: str, user: Column) -> Column:
    """Events of one type divided by the distinct users among them; null for a zero divisor."""
    return F.try_divide(count_events(event_type), distinct_when(event_type, user))


def consent_metric_columns(consent: Column, user: Column | None = None) -> list[Column]:
    """The six metric aggregates, aliased by their report names."""
    user = F.col("user.id") if user is None else user
    return [
        count_events(PAGEVIEW).alias("pageviews"),
        count_events(PAGEVIEW, consent).alias("pageviews_with_consent"),
        count_events(CONSENT_ASKED).alias("consents_asked"),
        count_events(CONSENT_GIVEN).alias("consents_given"),
        count_events(CONSENT_GIVEN, consent).alias("consents_given_with_consent"),
        avg_events_per_user(PAGEVIEW, user).alias("avg_pageviews_per_user"),
    ]


def key_column_name(key: str) -> str:
    """Output name of a grouping key: a dotted path such as ``user.country`` becomes ``user_country``."""
    return key.replace(".", "_")


def key_columns(keys: Sequence[str | Column]) -> list[Column]:
    """Grouping expressions for dotted key paths, each named by :func:`key_column_name`."""
    out = []
    for k in keys:
        out.append(F.col(k).alias(key_column_name(k)) if isinstance(k, str) else k)
    return out


def grouped_consent_metrics(
    events: DataFrame,
    keys: Sequence[str | Column],
    consent: Column | str = CONSENT,
    user: Column | str = "user.id",
) -> DataFrame:
    """Six consent metrics per group of ``keys`` over already deduplicated events.

    Null keys form groups and key values stay verbatim; a group with only
    unknown event types gets zero counts and a null average.
    """
    consent_col = F.col(consent) if isinstance(consent, str) else consent
    user_col = F.col(user) if isinstance(user, str) else user
    return events.groupBy(*key_columns(keys)).agg(*consent_metric_columns(consent_col, user_col))


def visitor_counts(events: DataFrame, keys: Sequence[str | Column], consent: Column | str = CONSENT) -> DataFrame:
    """The five counts per group of ``keys`` and ``visitor`` (null for events without one).

    Counts of a group may be summed to coarser groups, and visitors counted anew there.
    """
    consent_col = F.col(consent) if isinstance(consent, str) else consent
    return events.groupBy(*key_columns(keys), F.col("user.id").alias("visitor")).agg(
        *consent_metric_columns(consent_col)[:len(COUNT_METRICS)])


def summed_counts() -> list[Column]:
    """Sums of the five counts, under their own names."""
    return [F.sum(m).cast("bigint").alias(m) for m in COUNT_METRICS]


def visitor_metrics(counts: DataFrame, keys: Sequence[str], visitors: Column) -> DataFrame:
    """The six metrics per group of ``keys`` from counts of its parts; ``visitors`` aggregates to its visitors with pageviews."""
    sums = counts.groupBy(*keys).agg(*summed_counts(), visitors.alias("__visitors"))
    return sums.select(*keys, *COUNT_METRICS, F.try_divide("pageviews", "__visitors").alias("avg_pageviews_per_user"))


# Labels of the rollup levels, by Spark's grouping id over (hour, site, country).
_LEVELS = {0: "country", 1: "domain", 3: "hour", 7: "total"}


def consent_metrics_with_subtotals(
    events: DataFrame, consent: Column | str = CONSENT
) -> DataFrame:
    """Metrics per hour-site-country, hour-site, hour and overall, in one rollup.

    Events are first reduced to one row per (hour, site, country, visitor) with
    their counts, so the rollup's four-fold expansion acts on visitor-level
    rows rather than on events. Each level's average uses that level's own
    distinct visitors; ``level`` tells a subtotal row from a group whose real
    key is null.
    """
    consent_col = F.col(consent) if isinstance(consent, str) else consent
    keys = ["datehour", "domain", "user.country"]
    per_visitor = visitor_counts(events, keys, consent_col)
    gid = "__gid"
    visitors = F.count_distinct(F.when(F.col("pageviews") > 0, F.col("visitor")))
    agg = per_visitor.rollup("datehour", "domain", "user_country").agg(
        *summed_counts(), visitors.alias("__visitors"), F.grouping_id().alias(gid)
    )
    level = F.lit(None).cast("string")
    for code, name in _LEVELS.items():
        level = F.when(F.col(gid) == code, F.lit(name)).otherwise(level)
    average = F.try_divide(F.col("pageviews"), F.col("__visitors")).alias("avg_pageviews_per_user")
    return agg.select(level.alias("level"), "datehour", "domain", "user_country", *COUNT_METRICS, average)


def consent_rates(events: DataFrame, keys: Sequence[str], consent: Column | str = CONSENT) -> DataFrame:
    """Share of pageviews with consent and share of consent answers granting it, per group."""
    consent_col = F.col(consent) if isinstance(consent, str) else consent
    agg = events.groupBy(*key_columns(keys)).agg(
        count_events(PAGEVIEW).alias("pageviews"),
        count_events(PAGEVIEW, consent_col).alias("__pv_consent"),
        count_events(CONSENT_GIVEN).alias("consents_given"),
        count_events(CONSENT_GIVEN, consent_col).alias("__given_consent"),
    )
    return agg.select(
        *[key_column_name(k) for k in keys],
        "pageviews",
        F.try_divide(F.col("__pv_consent"), F.col("pageviews")).alias("pageview_consent_rate"),
        "consents_given",
        F.try_divide(F.col("__given_consent"), F.col("consents_given")).alias("grant_rate"),
    )
