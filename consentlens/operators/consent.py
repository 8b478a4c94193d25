"""Analyses of consent behaviour over deduplicated events.

Per-visitor questions (did this visitor withdraw, how long did they take to
answer) are answered with two-level aggregations: first per (site, visitor),
then per site. A visitor or site holding a large share of all events is
therefore reduced map-side before any shuffle, and no step needs the rows of
one visitor in one task. Exact percentiles use ``percentile_disc``, whose
state is a map from value to frequency, so it stays small for counts and
waits however many rows a site has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from consentlens.functions.events import (
    CONSENT_ASKED,
    CONSENT_GIVEN,
    PAGEVIEW,
    day_of_datehour,
    is_type,
    parse_datetime,
)
from consentlens.functions.token import TOKEN_SCHEMA, decode_token, is_json_object, token_shape
from consentlens.operators.metrics import CONSENT
from consentlens.operators.positions import with_positions
from consentlens.session import materialize


def _consent(consent: Column | str) -> Column:
    return F.col(consent) if isinstance(consent, str) else consent


def _percentile(col: str, p: float) -> Column:
    """Nearest-rank percentile: the smallest value with at least ``p`` of the values at or below it."""
    return F.expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY `{col}`)")


def token_shape_counts(survivors: DataFrame) -> DataFrame:
    """Surviving events per site by token shape (missing, unreadable, undecided, granted, refused, partial)."""
    token = F.col("user.token")
    read = survivors.select("domain", "user", decode_token(token).alias("decoded"), is_json_object(token, TOKEN_SCHEMA).alias("readable"))
    return read.groupBy("domain", token_shape("user", F.col("decoded"), F.col("readable")).alias("shape")).agg(
        F.count(F.lit(1)).alias("events")
    )


def _decision_lists(survivors: DataFrame, section: str) -> DataFrame:
    """Consent decisions with the distinct, non-null enabled and disabled entries of one token section."""
    token = decode_token(F.col("user.token")).getField(section)
    return survivors.filter(is_type(CONSENT_GIVEN)).select(
        "domain",
        F.array_distinct(F.array_compact(token.getField("enabled"))).alias("enabled"),
        F.array_distinct(F.array_compact(token.getField("disabled"))).alias("disabled"),
    )


def _list_entries(decisions: DataFrame, name: str, keys: list[str]) -> DataFrame:
    """One row per (decision, entry, side), counted per entry."""
    entries = F.concat(
        F.transform(F.coalesce("enabled", F.array()), lambda x: F.struct(x.alias("v"), F.lit(True).alias("on"))),
        F.transform(F.coalesce("disabled", F.array()), lambda x: F.struct(x.alias("v"), F.lit(False).alias("on"))),
    )
    exploded = decisions.select(*keys, F.explode(entries).alias("e"))
    return exploded.groupBy(*keys, F.col("e.v").alias(name)).agg(
        F.count_if(F.col("e.on")).alias("enabled_events"),
        F.count_if(~F.col("e.on")).alias("disabled_events"),
    )


def purpose_consent_rates(survivors: DataFrame) -> DataFrame:
    """Per site and purpose: consent decisions enabling it and decisions disabling it."""
    return _list_entries(_decision_lists(survivors, "purposes"), "purpose", ["domain"])


def vendor_consent_counts(survivors: DataFrame) -> DataFrame:
    """Per vendor, across all sites: consent decisions enabling it and disabling it."""
    return _list_entries(_decision_lists(survivors, "vendors"), "vendor", [])


def contradictory_purposes(survivors: DataFrame) -> DataFrame:
    """Surviving events whose token both enables and disables the same purpose."""
    purposes = decode_token(F.col("user.token")).getField("purposes")
    both = F.array_intersect(
        F.array_distinct(F.array_compact(purposes.getField("enabled"))),
        F.array_compact(purposes.getField("disabled")),
    )
    return survivors.select("id", F.explode(both).alias("purpose"))


def user_latest_consent_state(survivors: DataFrame, consent: Column | str = CONSENT) -> DataFrame:
    """Each visitor's latest consent answer per site and whether it grants consent."""
    answers = survivors.filter(
        is_type(CONSENT_GIVEN) & F.col("user.id").isNotNull() & F.col("domain").isNotNull()
    )
    # The greatest (has time, time, consent): null times are lowest, and among
    # answers sharing the last time a consenting one is taken.
    last = F.max(F.struct(F.col("datetime").isNotNull(), F.col("datetime"), _consent(consent).alias("c")))
    return answers.groupBy(F.col("user.id").alias("user_id"), "domain").agg(
        F.count(F.lit(1)).alias("answers"),
        F.max("datetime").alias("last_given_at"),
        last.getField("c").alias("has_consent"),
    )


def consent_funnel(survivors: DataFrame, consent: Column | str = CONSENT) -> DataFrame:
    """Per day and site: visitors seen, asked, answering and granting consent."""
    per_user = survivors.filter(F.col("user.id").isNotNull()).groupBy(
        day_of_datehour("datehour").alias("day"), "domain", F.col("user.id").alias("uid")
    ).agg(
        F.max(is_type(CONSENT_ASKED)).alias("asked"),
        F.max(is_type(CONSENT_GIVEN)).alias("answered"),
        F.max(is_type(CONSENT_GIVEN) & _consent(consent)).alias("granted"),
    )
    return per_user.groupBy("day", "domain").agg(
        F.count(F.lit(1)).alias("visitors"),
        F.count_if("asked").alias("asked_users"),
        F.count_if("answered").alias("answered_users"),
        F.count_if("granted").alias("granting_users"),
    )


def time_to_consent(survivors: DataFrame) -> DataFrame:
    """Per site: seconds from a visitor's first consent request to their first answer at or after it.

    The requests and answers are stored once (a narrow table), the first request
    time per (site, visitor) is aggregated, joined back to the answers, and the
    earliest qualifying answer is aggregated again.
    """
    events = materialize(
        survivors.filter(F.col("user.id").isNotNull() & F.col("domain").isNotNull())
        .select("domain", F.col("user.id").alias("uid"), "type", parse_datetime("datetime").alias("t"))
        .filter(F.col("t").isNotNull() & (is_type(CONSENT_ASKED) | is_type(CONSENT_GIVEN)))
    )
    asked = events.filter(is_type(CONSENT_ASKED)).groupBy("domain", "uid").agg(F.min("t").alias("a"))
    # A visitor who answers again and again brings each time once, also from within a task.
    given = events.filter(is_type(CONSENT_GIVEN)).select("domain", "uid", F.col("t").alias("g")).distinct()
    first_answer = (
        asked.join(given, ["domain", "uid"])
        .filter(F.col("g") >= F.col("a"))
        .groupBy("domain", "uid")
        .agg(F.min("a").alias("a"), F.min("g").alias("g"))
    )
    waits = first_answer.select("domain", F.timestamp_diff("SECOND", F.col("a"), F.col("g")).alias("wait"))
    return waits.groupBy("domain").agg(
        F.count(F.lit(1)).alias("users"),
        _percentile("wait", 0.5).cast("bigint").alias("median_seconds"),
        F.max("wait").cast("bigint").alias("max_seconds"),
    )


def consent_withdrawals(survivors: DataFrame, consent: Column | str = CONSENT) -> DataFrame:
    """Per site: visitors with answers, and those who granted and later answered without consent.

    A visitor withdraws when their earliest consenting answer is strictly
    earlier than their latest non-consenting answer, so two aggregates per
    (site, visitor) decide it.
    """
    answers = survivors.filter(
        is_type(CONSENT_GIVEN)
        & F.col("user.id").isNotNull()
        & F.col("domain").isNotNull()
        & F.col("datetime").isNotNull()
    )
    c = _consent(consent)
    per_user = answers.groupBy("domain", F.col("user.id").alias("uid")).agg(
        F.min(F.when(c, F.col("datetime"))).alias("first_grant"),
        F.max(F.when(~c, F.col("datetime"))).alias("last_refusal"),
    )
    return per_user.groupBy("domain").agg(
        F.count(F.lit(1)).alias("answering_users"),
        F.count_if(F.col("first_grant") < F.col("last_refusal")).alias("withdrawing_users"),
    )


def multi_country_users(survivors: DataFrame) -> DataFrame:
    """Visitors seen under two or more countries, with those countries and their event count."""
    per_country = survivors.filter(F.col("user.id").isNotNull()).groupBy(
        F.col("user.id").alias("user_id"), F.col("user.country").alias("country")
    ).agg(F.count(F.lit(1)).alias("n"))
    per_user = per_country.groupBy("user_id").agg(
        F.array_sort(F.collect_list("country")).alias("countries"), F.sum("n").alias("events")
    )
    return per_user.filter(F.size("countries") >= 2)


def pageviews_per_user(survivors: DataFrame) -> DataFrame:
    """Pageviews per (site, visitor), both non-null; visitors without pageviews left out."""
    return (
        survivors.filter(is_type(PAGEVIEW) & F.col("domain").isNotNull() & F.col("user.id").isNotNull())
        .groupBy("domain", F.col("user.id").alias("uid"))
        .agg(F.count(F.lit(1)).alias("pageviews"))
    )


def pageviews_per_user_percentiles(survivors: DataFrame) -> DataFrame:
    """Per site: visitors with pageviews and the nearest-rank p50, p90, p99 of their pageview counts."""
    return pageviews_per_user(survivors).groupBy("domain").agg(
        F.count(F.lit(1)).alias("users"),
        _percentile("pageviews", 0.5).cast("bigint").alias("p50"),
        _percentile("pageviews", 0.9).cast("bigint").alias("p90"),
        _percentile("pageviews", 0.99).cast("bigint").alias("p99"),
    )


def top_domains_per_country(survivors: DataFrame, k: int = 3) -> DataFrame:
    """For each visitor country, the ``k`` sites with the most pageviews (ties by site name).

    The window runs over the aggregated (country, site) counts, so its groups are
    bounded by the number of sites, not by the number of events.
    """
    counts = (
        survivors.filter(is_type(PAGEVIEW) & F.col("user.country").isNotNull() & F.col("domain").isNotNull())
        .groupBy(F.col("user.country").alias("user_country"), "domain")
        .agg(F.count(F.lit(1)).alias("pageviews"))
    )
    order = Window.partitionBy("user_country").orderBy(F.col("pageviews").desc(), F.col("domain").asc())
    ranked = counts.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("user_country", F.col("rank").cast("int"), "domain", "pageviews")


def consent_changes(survivors: DataFrame, consent: Column | str = CONSENT) -> DataFrame:
    """Per site: answering visitors, visitors whose consecutive answers flip, and the flips.

    A flip is an answer whose consent differs from the same visitor's previous
    answer on the site (by time, then event id). Instead of a window per
    visitor, the answers are range-sorted and numbered, and every answer meets
    its predecessor through an equi-join on the position, so a visitor with a
    huge share of answers is spread over many tasks.
    """
    answers = survivors.filter(
        is_type(CONSENT_GIVEN)
        & F.col("user.id").isNotNull()
        & F.col("domain").isNotNull()
        & F.col("datetime").isNotNull()
    ).select("domain", F.col("user.id").alias("uid"), "datetime", "id", _consent(consent).alias("c"))
    order = [F.col(c).asc_nulls_first() for c in ("domain", "uid", "datetime", "id")]
    positioned = with_positions(answers, order, "pos")
    previous = positioned.select(
        (F.col("pos") + 1).alias("pos"), F.col("domain").alias("p_domain"), F.col("uid").alias("p_uid"),
        F.col("c").alias("p_c"),
    )
    paired = positioned.join(previous, "pos", "left")
    flip = (F.col("p_domain") == F.col("domain")) & (F.col("p_uid") == F.col("uid")) & (F.col("p_c") != F.col("c"))
    per_user = paired.groupBy("domain", "uid").agg(F.count_if(F.coalesce(flip, F.lit(False))).alias("flips"))
    return per_user.groupBy("domain").agg(
        F.count(F.lit(1)).alias("answering_users"),
        F.count_if(F.col("flips") > 0).alias("changing_users"),
        F.sum("flips").alias("flips"),
    )


def consent_latency_by_country(survivors: DataFrame) -> DataFrame:
    """Per visitor country: seconds from a visitor's first pageview on a site to their first answer there.

    For each (site, visitor) with a readable time: P is the first pageview, G the
    first consent answer at or after P. The country is the least country among
    the visitor's answers at G (null when none has one). Per country: visitors
    with both, the nearest-rank median and 90th percentile of G - P, and the
    largest wait. Every step is an aggregation or a join of aggregated tables.
    """
    events = materialize(
        survivors.filter(F.col("user.id").isNotNull() & F.col("domain").isNotNull())
        .select("domain", F.col("user.id").alias("uid"), F.col("user.country").alias("country"), "type",
                parse_datetime("datetime").alias("t"))
        .filter(F.col("t").isNotNull() & (is_type(PAGEVIEW) | is_type(CONSENT_GIVEN)))
    )
    first_view = events.filter(is_type(PAGEVIEW)).groupBy("domain", "uid").agg(F.min("t").alias("p"))
    answers = (
        events.filter(is_type(CONSENT_GIVEN))
        .groupBy("domain", "uid", F.col("t").alias("g"))
        .agg(F.min("country").alias("country"))
    )
    first_answer = (
        first_view.join(answers, ["domain", "uid"])
        .filter(F.col("g") >= F.col("p"))
        .groupBy("domain", "uid")
        .agg(F.min("p").alias("p"), F.min(F.struct("g", "country")).alias("m"))
    )
    waits = first_answer.select(
        F.col("m.country").alias("user_country"), F.timestamp_diff("SECOND", F.col("p"), F.col("m.g")).alias("wait")
    )
    return waits.groupBy("user_country").agg(
        F.count(F.lit(1)).alias("visitors"),
        _percentile("wait", 0.5).cast("bigint").alias("median_seconds"),
        _percentile("wait", 0.9).cast("bigint").alias("p90_seconds"),
        F.max("wait").cast("bigint").alias("max_seconds"),
    )


def consent_by_vendor_count(survivors: DataFrame, consent: Column | str = CONSENT) -> DataFrame:
    """Per site and number of vendors listed in the answer's token: answers, grants and grant rate.

    The vendor count is the number of distinct non-null vendors across the
    token's enabled and disabled lists (0 for an unreadable token).
    """
    vendors = decode_token(F.col("user.token")).getField("vendors")
    listed = F.concat(
        F.coalesce(vendors.getField("enabled"), F.array().cast("array<string>")),
        F.coalesce(vendors.getField("disabled"), F.array().cast("array<string>")),
    )
    n = F.size(F.array_distinct(F.array_compact(listed)))
    counts = survivors.filter(is_type(CONSENT_GIVEN)).groupBy("domain", n.cast("int").alias("vendors")).agg(
        F.count(F.lit(1)).alias("answers"), F.count_if(_consent(consent)).alias("grants")
    )
    return counts.withColumn("grant_rate", F.try_divide(F.col("grants"), F.col("answers")))


def site_grant_trend(survivors: DataFrame, consent: Column | str = CONSENT) -> DataFrame:
    """Per site and day: consent answers, grants, the grant rate and its change from the site's previous day.

    Answers are first counted per (site, day); the previous day is taken with a
    window over those daily rows, so each window holds one row per day of a site.
    """
    daily = (
        survivors.filter(is_type(CONSENT_GIVEN))
        .groupBy("domain", day_of_datehour("datehour").alias("day"))
        .agg(F.count(F.lit(1)).alias("answers"), F.count_if(_consent(consent)).alias("grants"))
        .withColumn("grant_rate", F.col("grants") / F.col("answers"))
    )
    previous = F.lag("grant_rate").over(Window.partitionBy("domain").orderBy("day"))
    return daily.withColumn("rate_change", F.col("grant_rate") - previous)
