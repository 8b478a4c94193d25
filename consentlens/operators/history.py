"""What visitors had answered at a given time: audits, periods, withdrawals and effects of banner changes.

All functions take deduplicated events. An answer is an event of type ``consent.given``
with a visitor, a site and a readable time (banner changes also count answers without a
visitor). Answers of a visitor on a site at the same second count as one. Repeats are
aggregated before any sort, and no step holds all events of one visitor or site.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from consentlens.functions.events import CONSENT_GIVEN, PAGEVIEW, is_type, is_valid_datetime, parse_datetime
from consentlens.functions.token import decode_token
from consentlens.operators.asof import beside, last_known
from consentlens.operators.metrics import CONSENT
from consentlens.operators.positions import with_positions
from consentlens.session import materialize


def _timed_visits(survivors: DataFrame) -> DataFrame:
    """Events with a visitor, a site and a readable time, whose text sorts like the time."""
    return survivors.where(F.col("user.id").isNotNull() & F.col("domain").isNotNull() & is_valid_datetime("datetime"))


def pageview_consent_audit(survivors: DataFrame, consent: str = CONSENT) -> DataFrame:
    """Per site: pageviews, and those whose consent disagrees with the visitor's last answer there.

    The last answer is the latest at or before the pageview; it grants if all
    answers of that second do. Columns: domain, pageviews, consent_unanswered
    (consent, but no answer yet), consent_after_refusal, no_consent_after_grant.
    """
    moments = (
        _timed_visits(survivors).groupBy("domain", F.col("user.id").alias("uid"), "datetime").agg(
            F.count_if(is_type(PAGEVIEW) & F.col(consent)).alias("with_consent"),
            F.count_if(is_type(PAGEVIEW) & ~F.col(consent)).alias("without"),
            F.min(F.when(is_type(CONSENT_GIVEN), F.col(consent))).alias("grants"))
        .where("with_consent + without > 0 or grants is not null")
    )
    known = last_known(moments, ["domain", "uid"], ["datetime"], "grants", "answer")
    total = lambda count, when: F.sum(F.when(when, F.col(count)).otherwise(0))
    return known.groupBy("domain").agg(
        F.sum(F.col("with_consent") + F.col("without")).alias("pageviews"),
        total("with_consent", F.col("answer").isNull()).alias("consent_unanswered"),
        total("with_consent", ~F.col("answer")).alias("consent_after_refusal"),
        total("without", F.col("answer")).alias("no_consent_after_grant"),
    ).where("pageviews > 0")


def _allowed(survivors: DataFrame, section: str) -> DataFrame:
    """Answers as (user_id, domain, datetime, allowed): the sorted entries that all tokens of that second enable."""
    entries = decode_token("user.token").getField(section).getField("enabled")
    entries = F.array_sort(F.array_distinct(F.array_compact(F.coalesce(entries, F.array().cast("array<string>")))))
    answers = _timed_visits(survivors.where(is_type(CONSENT_GIVEN))).groupBy(
        F.col("user.id").alias("user_id"), "domain", "datetime").agg(F.collect_set(entries).alias("lists"))
    common = F.aggregate("lists", F.get("lists", F.lit(0)), F.array_intersect)
    return answers.select("user_id", "domain", "datetime", common.alias("allowed"))


def consent_ledger(survivors: DataFrame) -> DataFrame:
    """Periods in which a visitor allowed the same purposes on a site: (user_id, domain, valid_from, valid_to, purposes).

    A period ends where the next one begins; the last one has no end. Successive
    answers with the same purposes are one period, so neighbouring periods differ.
    """
    keys = ["user_id", "domain"]
    answers = with_positions(_allowed(survivors, "purposes"), [*keys, "datetime"], "pos")
    changed = F.col("before").isNull() | (F.col("before.allowed") != F.col("allowed"))
    starts = beside(answers, "pos", keys, ["allowed"], -1, "before").where(changed).select(*keys, "datetime", "allowed")
    periods = beside(with_positions(starts, [*keys, "datetime"], "pos"), "pos", keys, ["datetime"], 1, "next")
    return periods.select(*keys, F.col("datetime").alias("valid_from"), F.col("next.datetime").alias("valid_to"),
                          F.col("allowed").alias("purposes"))


def vendor_withdrawals(survivors: DataFrame) -> DataFrame:
    """Vendors that a visitor once allowed on a site and no longer does.

    Columns: vendor, user_id, domain, last_allowed_at (last answer allowing the
    vendor), withdrawn_at (the answer after it). Only what an answer allows and
    the next one doesn't is compared; unchanged lists bring no rows.
    """
    keys = ["user_id", "domain"]
    answers = with_positions(_allowed(survivors, "vendors"), [*keys, "datetime"], "pos")
    following = beside(answers, "pos", keys, ["datetime", "allowed"], 1, "next")
    ended = F.array_except("allowed", F.coalesce("next.allowed", F.array().cast("array<string>")))
    ends = following.select(F.explode(ended).alias("vendor"), *keys, F.struct("datetime", F.col("next.datetime").alias("next")).alias("end"))
    # A vendor that the latest answer allows ends there, with nothing after it.
    return ends.groupBy("vendor", *keys).agg(F.max("end").alias("end")).where("end.next is not null").select(
        "vendor", *keys, F.col("end.datetime").alias("last_allowed_at"), F.col("end.next").alias("withdrawn_at"))


def _grant_rates(answers: Column, grants: Column, name: str) -> list[Column]:
    n, g = F.coalesce(answers, F.lit(0)), F.coalesce(grants, F.lit(0))
    return [n.alias(f"answers_{name}"), g.alias(f"grants_{name}"), F.try_divide(g, n).alias(f"grant_rate_{name}")]


def banner_change_effect(survivors: DataFrame, changes: DataFrame, consent: str = CONSENT) -> DataFrame:
    """For each change (domain, changed_at) of a site's banner: kinds, and answers, grants and grant rate before and after it.

    Before reaches back to the site's previous change, after up to the next one;
    an answer at the moment of a change comes after it. Repeated rows and changes
    at one moment are one change. Changes without answers have zeros and null rates.
    """
    each = changes.groupBy("domain", "changed_at").agg(F.array_sort(F.collect_set("kind")).alias("kinds"))
    answers = survivors.where(is_type(CONSENT_GIVEN)).select(
        "domain", parse_datetime("datetime").alias("t"), F.lit(1).alias("answers"), F.col(consent).cast("int").alias("grants"),
        F.lit(None).cast("timestamp_ntz").alias("changed_at")).where("t is not null")
    marks = each.select("domain", F.col("changed_at").alias("t"), F.lit(0).alias("answers"), F.lit(0).alias("grants"), "changed_at")
    moments = answers.union(marks).groupBy("domain", "t").agg(
        F.sum("answers").alias("answers"), F.sum("grants").alias("grants"), F.max("changed_at").alias("changed_at"))
    periods = materialize(last_known(moments, ["domain"], ["t"], "changed_at", "since").groupBy("domain", "since").agg(
        F.sum("answers").alias("answers"), F.sum("grants").alias("grants")))

    # One row per change of a site, not per event.
    before = F.lag("changed_at").over(Window.partitionBy("domain").orderBy("changed_at"))
    rows = each.withColumn("previous", before)
    period = lambda name: periods.select(F.col("domain").alias(f"{name}_domain"), F.col("since").alias(f"{name}_since"),
                                         F.struct("answers", "grants").alias(name))
    found = (
        rows.join(period("earlier"), (F.col("domain") == F.col("earlier_domain")) & F.col("previous").eqNullSafe(F.col("earlier_since")), "left")
        .join(period("later"), (F.col("domain") == F.col("later_domain")) & (F.col("changed_at") == F.col("later_since")), "left")
    )
    return found.select("domain", "changed_at", "kinds", *_grant_rates(F.col("earlier.answers"), F.col("earlier.grants"), "before"),
                        *_grant_rates(F.col("later.answers"), F.col("later.grants"), "after"))


def events_allowed_for(survivors: DataFrame, purpose: str) -> DataFrame:
    """Events of visitors whose latest answer on the site allows ``purpose``, without their tokens.

    Latest is the greatest ``datetime`` text, null lowest; answers sharing it must
    all allow the purpose. Events from before the answer are included. The
    answers are aggregated to one row per visitor and site before the join; of a
    visitor with very many events only these are spread, by adaptive skew handling.
    """
    enabled = decode_token("user.token").getField("purposes").getField("enabled")
    events = materialize(
        survivors.where(F.col("user.id").isNotNull() & F.col("domain").isNotNull()).select(
            "id", "datetime", "domain", "type", F.col("user.id").alias("user_id"), F.col("user.country").alias("user_country"), "datehour",
            F.when(is_type(CONSENT_GIVEN), F.coalesce(F.array_contains(enabled, purpose), F.lit(False))).alias("allows")))
    # Of the latest answers one that doesn't allow the purpose comes last.
    latest = F.max(F.struct(F.col("datetime").isNotNull(), "datetime", (~F.col("allows")).alias("denied")))
    allowed = events.where("allows is not null").groupBy("user_id", "domain").agg(latest.alias("latest")).where("not latest.denied")
    return events.join(allowed.select("user_id", "domain"), ["user_id", "domain"], "left_semi").select(
        "id", "datetime", "domain", "type", "user_id", "user_country", "datehour")
