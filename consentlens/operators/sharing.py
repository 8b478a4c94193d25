"""What sites would gain by sharing their visitors' consent answers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from consentlens.functions.events import CONSENT_ASKED, CONSENT_GIVEN, is_type, is_valid_datetime
from consentlens.operators.asof import last_known
from consentlens.session import materialize


def consent_sharing_gain(survivors: DataFrame) -> DataFrame:
    """For each pair of sites with common visitors: (domain_a, domain_b, common_visitors, saved_requests).

    A request would have been saved if the visitor had answered on the other site before it,
    and not yet on the asking one; refusals are answers too. Events without a visitor, a site
    or a readable time are left out.

    Pairs are made of a visitor's sites, never of events, and once for all visitors with the
    same sites. Which answers a request comes after is found in a sorted pass
    (:func:`last_known`), so a very busy visitor's requests needn't meet in one task.
    """
    timed = survivors.where(F.col("user.id").isNotNull() & F.col("domain").isNotNull() & is_valid_datetime("datetime"))
    moments = materialize(timed.groupBy(F.col("user.id").alias("visitor"), "domain", "datetime").agg(
        F.count_if(is_type(CONSENT_ASKED)).alias("requests"), F.count_if(is_type(CONSENT_GIVEN)).alias("answers")))
    sites = moments.groupBy("visitor", "domain").agg(F.min(F.when(F.col("answers") > 0, F.col("datetime"))).alias("answered"))
    visitors = materialize(sites.groupBy("visitor").agg(
        F.array_sort(F.collect_list("domain")).alias("domains"),
        F.array_sort(F.collect_list(F.when(F.col("answered").isNotNull(), F.struct("answered", "domain")))).alias("answers")))

    alike = visitors.groupBy("domains").agg(F.count("*").alias("visitors"))
    firsts = alike.select("domains", "visitors", F.posexplode("domains").alias("i", "domain_a"))
    common = firsts.select(
        "domain_a", F.explode(F.slice("domains", F.col("i") + 2, F.size("domains"))).alias("domain_b"),
        F.col("visitors").alias("common"), F.lit(0).cast("bigint").alias("saved"))

    # ``earlier``: how many of the visitor's first answers come before a request. An answer of the same second doesn't.
    answers = visitors.select("visitor", F.posexplode("answers").alias("i", "answer")).select(
        "visitor", F.lit(None).cast("string").alias("domain"), F.col("answer.answered").alias("datetime"),
        F.lit(0).cast("bigint").alias("requests"), (F.col("i") + 1).alias("rank"))
    requests = moments.where("requests > 0").select("visitor", "domain", "datetime", "requests", F.lit(None).cast("int").alias("rank"))
    known = last_known(requests.union(answers), ["visitor"], ["datetime", F.col("rank").asc_nulls_first()], "rank", "earlier")
    asked = known.where("requests > 0 and earlier is not null").groupBy("visitor", "domain", "earlier").agg(F.sum("requests").alias("requests"))
    before = F.transform(F.slice("answers", F.lit(1), F.col("earlier")), lambda a: a.domain)
    saved = (
        asked.join(visitors.select("visitor", "answers"), "visitor").select("domain", "requests", before.alias("others"))
        .where(~F.array_contains("others", F.col("domain")))
        .select("domain", "requests", F.explode("others").alias("other"))
        .select(F.least("domain", "other").alias("domain_a"), F.greatest("domain", "other").alias("domain_b"),
                F.lit(0).cast("bigint").alias("common"), F.col("requests").alias("saved"))
    )
    return common.union(saved).groupBy("domain_a", "domain_b").agg(
        F.sum("common").alias("common_visitors"), F.sum("saved").alias("saved_requests"))
