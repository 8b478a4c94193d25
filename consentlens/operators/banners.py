"""Hours in which a site's consent banner was silent.

Events are first counted per site and hour, map-side too, so what a window then orders
is one row for each hour of a site, however many events a site has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from consentlens.functions.events import CONSENT_ASKED, PAGEVIEW
from consentlens.operators.metrics import count_events


def banner_outages(survivors: DataFrame) -> DataFrame:
    """Stretches of hours in which a site had pageviews but nobody was asked for consent.

    An hour with requests ends a stretch, one without either doesn't.
    ``expected_requests`` is what the site's usual number of requests for each pageview
    would have given. Events without a site are left out; a null hour comes first.
    """
    hours = survivors.where("domain is not null").groupBy("domain", "datehour").agg(
        count_events(PAGEVIEW).alias("views"), count_events(CONSENT_ASKED).alias("requests"))
    site = Window.partitionBy("domain")
    rate = F.try_divide(F.sum("requests").over(site), F.sum("views").over(site))
    asked_before = F.count_if(F.col("requests") > 0).over(site.orderBy("datehour"))
    silent = hours.select("*", rate.alias("rate"), asked_before.alias("stretch")).where("views > 0 and requests = 0")
    hour = F.struct("datehour")
    return silent.groupBy("domain", "stretch").agg(
        F.min(hour)["datehour"].alias("first_hour"), F.max(hour)["datehour"].alias("last_hour"),
        F.count("*").alias("silent_hours"), F.sum("views").alias("pageviews"),
        (F.sum("views") * F.first("rate")).alias("expected_requests")).drop("stretch")
