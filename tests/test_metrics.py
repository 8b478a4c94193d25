"""The six consent metrics, their groupings and the edge cases of the report."""

from __future__ import annotations

from consentlens.operators.metrics import consent_rates
from consentlens.plans.report import consent_report, survivors_with_consent
from consentlens.operators.metrics import consent_metrics_with_subtotals
from tests.conftest import EMPTY, GRANT, REFUSE, event, events_df

EARLY, LATE = "2024-05-07-08", "2024-05-07-09"


def _two_hours(spark):
    """Made-up deliveries of two hours: four groups, and one pageview delivered again in the second hour."""
    rows = [
        event("p1", "2024-05-07 08:10:00", "pageview", "news.example", "FR", "u1", GRANT, EARLY),
        event("p1", "2024-05-07 08:12:00", "pageview", "news.example", "FR", "u1", GRANT, LATE),
        event("p2", "2024-05-07 08:20:00", "pageview", "news.example", "FR", "u2", None, EARLY),
        event("p3", "2024-05-07 08:21:00", "pageview", "news.example", "FR", "u2", GRANT, EARLY),
        event("p4", "2024-05-07 09:01:00", "pageview", "shop.example", "DE", "u3", REFUSE, LATE),
        event("p5", "2024-05-07 09:02:00", "pageview", "shop.example", "DE", "u3", REFUSE, LATE),
        event("p6", "2024-05-07 09:03:00", "pageview", "shop.example", "DE", "u4", EMPTY, LATE),
        event("c1", "2024-05-07 09:04:00", "consent.asked", "shop.example", "DE", "u4", EMPTY, LATE),
        event("c2", "2024-05-07 09:05:00", "consent.given", "shop.example", "DE", "u4", GRANT, LATE),
        event("c3", "2024-05-07 09:06:00", "consent.given", "shop.example", "DE", "u3", REFUSE, LATE),
        event("s1", "2024-05-07 09:07:00", "scroll", "blog.example", "BE", "u1", GRANT, LATE),
    ]
    return events_df(spark, rows)


def test_report_counts_each_event_where_its_latest_copy_lies(spark):
    got = [tuple(r) for r in consent_report(_two_hours(spark)).collect()]
    assert got == [
        (EARLY, "news.example", "FR", 2, 1, 0, 0, 0, 2.0),
        (LATE, "blog.example", "BE", 0, 0, 0, 0, 0, None),
        (LATE, "news.example", "FR", 1, 1, 0, 0, 0, 1.0),
        (LATE, "shop.example", "DE", 3, 0, 1, 2, 1, 1.5),
    ]


def test_hour_comes_from_the_folder_not_the_event_time(spark):
    rows = [event("e1", "2024-05-07 11:59:59", datehour="2024-05-07-13")]
    assert [r.datehour for r in consent_report(events_df(spark, rows)).collect()] == ["2024-05-07-13"]


def test_null_keys_unknown_types_and_null_visitors(spark):
    rows = [
        event("e1", "2024-03-01 10:00:00", "scroll", None, None),
        event("e2", "2024-03-01 10:00:01", "PageView", "b.example", "DE"),
        event("e3", "2024-03-01 10:00:02", "pageview", "c.example", "DE", uid=None),
        event("e4", "2024-03-01 10:00:03", "pageview", "c.example", "DE", uid="u9"),
        event("e5", "2024-03-01 10:00:04", "pageview", "d.example", "DE", user=False),
    ]
    got = {(r.domain, r.user_country): tuple(r)[3:] for r in consent_report(events_df(spark, rows)).collect()}
    assert got[(None, None)] == (0, 0, 0, 0, 0, None)
    assert got[("b.example", "DE")] == (0, 0, 0, 0, 0, None)
    assert got[("c.example", "DE")] == (2, 2, 0, 0, 0, 2.0)
    assert got[("d.example", None)] == (1, 0, 0, 0, 0, None)


def test_report_sorts_nulls_first_and_by_code_point(spark):
    rows = [event(f"e{i}", "2024-03-01 10:00:00", domain=d) for i, d in enumerate(["a.example", "B.example", None])]
    got = [r.domain for r in consent_report(events_df(spark, rows)).collect()]
    assert got == [None, "B.example", "a.example"]


def test_the_average_is_null_not_an_error_under_either_ansi_setting(spark):
    df = _two_hours(spark)
    for ansi in ("false", "true"):
        spark.conf.set("spark.sql.ansi.enabled", ansi)
        avgs = [r.avg_pageviews_per_user for r in consent_report(df).collect()]
        assert avgs == [2.0, None, 1.0, 1.5]
    spark.conf.set("spark.sql.ansi.enabled", "true")


def test_distinct_visitors_are_recomputed_per_level(spark):
    rows = [
        event("p1", "2024-03-01 10:00:00", domain="a.example", country="FR", uid="u1"),
        event("p2", "2024-03-01 10:00:01", domain="a.example", country="DE", uid="u1"),
        event("p3", "2024-03-01 10:00:02", domain="b.example", country="FR", uid="u1"),
    ]
    out = consent_metrics_with_subtotals(survivors_with_consent(events_df(spark, rows))).collect()
    by_level = {}
    for r in out:
        by_level.setdefault(r.level, []).append(r)
    assert len(by_level["country"]) == 3 and all(r.avg_pageviews_per_user == 1.0 for r in by_level["country"])
    assert {r.domain: r.avg_pageviews_per_user for r in by_level["domain"]} == {"a.example": 2.0, "b.example": 1.0}
    assert [r.avg_pageviews_per_user for r in by_level["hour"]] == [3.0]
    assert [(r.datehour, r.pageviews) for r in by_level["total"]] == [(None, 3)]


def test_rates_are_null_without_events(spark):
    rows = [event("a1", "2024-03-01 10:00:00", "consent.asked")]
    r = consent_rates(survivors_with_consent(events_df(spark, rows)), ["datehour"]).first()
    assert r.pageview_consent_rate is None and r.grant_rate is None


def test_custom_keys_are_renamed_and_sorted_by_the_given_keys(spark):
    rows = [
        event("e1", "2024-03-01 10:00:00", domain="b.example", uid="u2"),
        event("e2", "2024-03-01 10:00:01", domain="a.example", uid="u1"),
        event("e3", "2024-03-01 10:00:02", domain="a.example", uid="u2"),
    ]
    out = consent_report(events_df(spark, rows), ["user.id", "domain"])
    assert out.columns[:2] == ["user_id", "domain"]
    assert [(r.user_id, r.domain) for r in out.collect()] == [
        ("u1", "a.example"), ("u2", "a.example"), ("u2", "b.example")
    ]


def test_prepared_events_carry_the_token_of_their_latest_copy(spark):
    from consentlens.plans.report import prepare_events

    rows = [
        event("v1", "2024-05-07 10:00:00", token=EMPTY),
        event("v1", "2024-05-07 10:05:00", token=GRANT),
        event("v2", "2024-05-07 10:01:00", token=GRANT[:-1]),
        event("v3", "2024-05-07 10:02:00", token=None),
    ]
    out = {r.id: r.user_token for r in prepare_events(events_df(spark, rows)).collect()}
    assert out["v1"].purposes.enabled == ["ads"] and out["v1"].vendors.enabled == ["v1"]
    assert out["v2"] is None and out["v3"] is None
