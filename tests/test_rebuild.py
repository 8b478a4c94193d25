"""Reports as of past times, and history snapshots rebuilt from them."""

from __future__ import annotations

import random
import tempfile
from datetime import datetime

import pytest

from consentlens.plans.rebuild import reports_as_of
from consentlens.plans.report import consent_report
from tests.conftest import GRANT, REFUSE, assert_same_rows, event, events_df

ARRIVAL_DDL = "source_file string, arrived_at timestamp_ntz"


def _at(day, hour, second=0):
    return datetime(2024, 3, day, hour, 0, second)


def _events(spark):
    # Event "a" is delivered three times: the second file has its latest copy, the third an older one.
    return events_df(spark, [
        event("a", "2024-03-01 10:00:00", source_file="f1"), event("a", "2024-03-01 12:00:00", uid="u2", source_file="f2"),
        event("a", "2024-03-01 11:00:00", "consent.asked", source_file="f3"), event("b", "2024-03-01 10:00:01", source_file="f1"),
        event("b", "2024-03-01 10:00:01", source_file="f2"), event(None, None, uid=None, source_file="f2"),
        event("c", "2024-03-01 10:30:00", "consent.given", token=REFUSE, source_file="f3"),
        event("d", "2024-03-01 10:30:00", country=None, token=GRANT, source_file="f2"),
        event("e", "2024-03-01 10:30:00", source_file="without notice")])


def _arrivals(spark):
    rows = [("f1", _at(1, 11)), ("f2", _at(1, 13)), ("f2", _at(1, 15)), ("f3", _at(2, 1)), ("f4", _at(1, 1))]
    return spark.createDataFrame(rows, ARRIVAL_DDL)


KNOWN = {_at(1, 10): [], _at(1, 11): ["f1"], _at(1, 14): ["f1", "f2"], _at(2, 1): ["f1", "f2", "f3"], _at(3, 1): ["f1", "f2", "f3"]}


def test_each_report_equals_one_over_the_files_known_then(spark):
    events = _events(spark)
    got = reports_as_of(events, _arrivals(spark), [*KNOWN, _at(1, 11)]).collect()
    expected = [(at, *row) for at, files in KNOWN.items() if files
                for row in consent_report(events.where(events.source_file.isin(files))).collect()]
    assert_same_rows(got, expected)
    assert reports_as_of(events, _arrivals(spark), []).collect() == []


def test_a_visitor_with_several_spans_counts_once_in_each_report(spark):
    # Made-up deliveries: few visitors and hours, so that copies move pageviews out of a group and others bring its visitors back.
    draw = random.Random(5)
    times = [_at(1, hour) for hour in range(1, 8)]
    arrivals = spark.createDataFrame([(f"f{i}", at) for i, at in enumerate(times)], ARRIVAL_DDL)
    rows = [event(draw.choice(["a", "b", "c", "d", "e", "f", "g", None]), draw.choice(["2024-03-01 10:00:00", "2024-03-01 11:00:00", "2024-03-01 12:00:00", None]),
                  draw.choice(["pageview", "pageview", "consent.given", None]), uid=draw.choice(["u1", "u2", None]), user=draw.random() > 0.1,
                  domain=draw.choice(["a.example", None]), datehour=draw.choice(["h1", "h2"]), source_file=f"f{i % 7}") for i in range(60)]
    events = events_df(spark, [*rows, *rows[:10]])
    expected = [(at, *row) for i, at in enumerate(times)
                for row in consent_report(events.where(events.source_file.isin([f"f{j}" for j in range(i + 1)]))).collect()]
    assert_same_rows(reports_as_of(events, arrivals, times).collect(), expected)


def test_visitors_are_not_repeated_for_every_report(spark):
    plan = reports_as_of(_events(spark), _arrivals(spark), list(KNOWN))._jdf.queryExecution().optimizedPlan().toString()
    after, before = plan.split("Generate explode(sequence(")
    assert "visitor#" in before and "visitor#" not in after
