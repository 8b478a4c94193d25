"""Figures for the public, in which no group is small enough to point at a visitor."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from consentlens.functions.events import day_of_datehour
from consentlens.operators.metrics import CONSENT, COUNT_METRICS, METRIC_COLUMNS, summed_counts, visitor_counts
from consentlens.session import materialize

# Finest first: each level groups by one key less than the one before it.
_KEYS = ("day", "domain", "user_country")
_LEVELS = ("country", "site", "day")


def public_consent_report(survivors: DataFrame, least_visitors: int = 10, consent: str = CONSENT) -> DataFrame:
    """Daily consent metrics in groups of at least ``least_visitors`` distinct visitors.

    Groups are released by day, site and country where they are large enough (``level``
    'country'). What is left of a site's day forms one group (level 'site'), and what is
    left of a day another (level 'day'); events that even then stand in too small a group
    are left out. Every event counts in at most one row, so that no row contains another.
    """
    keys = list(_KEYS)
    day = day_of_datehour("datehour").alias("day")
    rows = visitor_counts(survivors, [day, "domain", "user.country"], consent)
    released = None
    for level in _LEVELS:
        rows = materialize(rows)
        found = _metrics(rows, keys).where(F.col("visitors") >= least_visitors)
        columns = [F.col(k) if k in keys else F.lit(None).cast("string").alias(k) for k in _KEYS]
        found = found.select(columns[0], F.lit(level).alias("level"), *columns[1:], "visitors", *METRIC_COLUMNS)
        released = found if released is None else released.union(found)
        coarser = keys[:-1]
        rows = _rows_of_small_groups(rows, keys, least_visitors).groupBy(*coarser, "visitor").agg(*summed_counts())
        keys = coarser
    return released


def _metrics(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Visitors and the six metrics per group; a visitor has one row in a group."""
    viewers = F.count_if((F.col("pageviews") > 0) & F.col("visitor").isNotNull()).alias("__viewers")
    sums = rows.groupBy(*keys).agg(F.count("visitor").alias("visitors"), *summed_counts(), viewers)
    return sums.withColumn("avg_pageviews_per_user", F.try_divide("pageviews", "__viewers"))


def _rows_of_small_groups(rows: DataFrame, keys: Sequence[str], least: int) -> DataFrame:
    """The rows of groups with fewer than ``least`` visitors.

    No group is held as a whole: the first ``least`` rows of each, the one without a visitor
    last, show whether it is small, and are all of its rows if it is.
    """
    first = Window.partitionBy(*keys).orderBy(F.col("visitor").asc_nulls_last())
    begun = rows.withColumn("__row", F.row_number().over(first)).where(F.col("__row") <= least)
    small = begun.groupBy(*keys).agg(
        F.count("visitor").alias("__visitors"), F.collect_list(F.struct("visitor", *COUNT_METRICS)).alias("__rows")
    ).where(F.col("__visitors") < least)
    return small.select(*keys, F.inline("__rows"))
