"""How many visitors come back after they granted or refused consent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from consentlens.functions.events import CONSENT_GIVEN, PAGEVIEW, is_type, is_valid_datetime, parse_datetime
from consentlens.operators.metrics import CONSENT


def retention_by_consent(survivors: DataFrame, consent: Column | str = CONSENT) -> DataFrame:
    """Per site, day of the first answer and what it was: visitors who viewed pages so many days later.

    ``days_later`` 0 has all visitors of the cohort, of which ``share`` is a part. Of several
    first answers at the same time one refusal decides. Events without a visitor, a site
    or a readable time are left out.

    One aggregation reduces a visitor to the first answer and the days with pageviews, so
    neither a busy visitor nor a busy site puts more than that into one task.
    """
    flag = F.col(consent) if isinstance(consent, str) else consent
    day = F.to_date(parse_datetime("datetime"))
    events = survivors.where(F.col("user.id").isNotNull() & F.col("domain").isNotNull() & is_valid_datetime("datetime"))
    visitors = events.groupBy("domain", F.col("user.id").alias("visitor")).agg(
        F.min(F.when(is_type(CONSENT_GIVEN), F.struct("datetime", day.alias("day"), flag.alias("granted")))).alias("first"),
        F.collect_set(F.when(is_type(PAGEVIEW), day)).alias("days")).where("first is not null")
    later = F.filter(F.transform("days", lambda d: F.date_diff(d, F.col("first.day"))), lambda n: n > 0)
    cohort = ["domain", "answer_day", "granted"]
    counts = visitors.select(
        "domain", F.col("first.day").alias("answer_day"), F.col("first.granted").alias("granted"),
        F.explode(F.concat(F.array(F.lit(0)), later)).alias("days_later")).groupBy(*cohort, "days_later").agg(F.count("*").alias("visitors"))
    size = F.max(F.when(F.col("days_later") == 0, F.col("visitors"))).over(Window.partitionBy(*cohort))
    return counts.withColumn("share", F.col("visitors") / size)
