"""Consent over time, on made-up visitors and against brute force."""

from __future__ import annotations

import random
import tempfile
from datetime import datetime

from pyspark.sql import functions as F

from consentlens.operators import history
from consentlens.operators.asof import last_known
from consentlens.plans.report import survivors_with_consent
from consentlens.sinks.export import replace_export
from tests.conftest import GRANT, REFUSE, event, events_df


def _survivors(spark, rows):
    return survivors_with_consent(events_df(spark, rows), ["user.token"])


def _token(purposes=(), vendors=()):
    """A made-up consent token that enables these."""
    lists = lambda names: '{"enabled":[' + ",".join(f'"{n}"' for n in names) + '],"disabled":[]}'
    return f'{{"vendors":{lists(vendors)},"purposes":{lists(purposes)}}}'


def _time(minute):
    return f"2024-03-01 {minute // 60:02d}:{minute % 60:02d}:00"


def test_last_known_crosses_buckets_but_not_keys(spark):
    draw = random.Random(1)
    # One key holds most rows; others, null among them, hold few.
    rows = [(draw.choice(["hot"] * 8 + ["a", None]), i, draw.choice([None, None, None, i])) for i in range(600)]
    got = last_known(spark.createDataFrame(rows, "k string, t int, v int"), ["k"], ["t"], "v", "last", bucket_rows=13).collect()
    last, expected = {}, {}
    for k, t, v in rows:
        last[k] = v if v is not None else last.get(k)
        expected[t] = last[k]
    assert {r.t: r.last for r in got} == expected


def _random_events(draw):
    rows = []
    for i in range(500):
        kind = draw.choice(["pageview"] * 3 + ["consent.given"] * 2 + ["other"])
        token = draw.choice([GRANT, REFUSE, None, _token("ab", "xy"), _token("b", "y"), _token("ba", "x")])
        rows.append(event(f"e{i}", _time(draw.randint(0, 90)), kind, draw.choice(["s1", "s1", "s2", None]),
                          uid=draw.choice(["kiosk"] * 5 + ["u1", "u2", None]), token=token))
    return rows


def _answers(rows, section):
    """Per visitor and site, in time order, what all answers of a moment allow."""
    import json

    found = {}
    for _, t, site, kind, (_, uid, token), *_ in rows:
        if kind == "consent.given" and site and uid:
            allowed = set(json.loads(token)[section]["enabled"]) if token else set()
            moments = found.setdefault((uid, site), {})
            moments[t] = moments.get(t, allowed) & allowed
    return {key: sorted(moments.items()) for key, moments in found.items()}


def test_pageview_audit_equals_brute_force(spark):
    rows = _random_events(random.Random(2))
    expected = {}
    for _, t, site, kind, (_, uid, token), *_ in rows:
        if kind != "pageview" or not site or not uid:
            continue
        consent = bool(token) and token != REFUSE
        before = [r for r in rows if r[3] == "consent.given" and r[2] == site and r[4][1] == uid and r[1] <= t]
        last = max((r[1] for r in before), default=None)
        grants = all(r[4][2] and r[4][2] != REFUSE for r in before if r[1] == last) if before else None
        counts = expected.setdefault(site, [0, 0, 0, 0])
        counts[0] += 1
        counts[1] += consent and grants is None
        counts[2] += consent and grants is False
        counts[3] += not consent and grants is True
    got = {r[0]: list(r)[1:] for r in history.pageview_consent_audit(_survivors(spark, rows)).collect()}
    assert got == expected and all(sum(c[1:]) for c in got.values())


def test_ledger_periods_neither_overlap_nor_leave_gaps(spark):
    rows = _random_events(random.Random(3))
    expected = set()
    for (uid, site), moments in _answers(rows, "purposes").items():
        starts = [(t, a) for i, (t, a) in enumerate(moments) if i == 0 or moments[i - 1][1] != a]
        ends = [t for t, _ in starts[1:]] + [None]
        expected |= {(uid, site, t, end, tuple(sorted(a))) for (t, a), end in zip(starts, ends)}
    got = history.consent_ledger(_survivors(spark, rows)).collect()
    assert len(got) == len(expected) and {(*r[:4], tuple(r[4])) for r in got} == expected


def test_vendor_allowed_again_has_no_notice(spark):
    rows = _random_events(random.Random(4))
    expected = set()
    for (uid, site), moments in _answers(rows, "vendors").items():
        for vendor in set().union(*(a for _, a in moments)) - moments[-1][1]:
            last = max(i for i, (_, a) in enumerate(moments) if vendor in a)
            expected.add((vendor, uid, site, moments[last][0], moments[last + 1][0]))
    got = history.vendor_withdrawals(_survivors(spark, rows)).collect()
    assert expected and len(got) == len(expected) and set(map(tuple, got)) == expected


def test_a_banner_change_without_answers_has_a_row(spark):
    answers = [event(f"e{m}", _time(m), "consent.given", "s1", uid=None if m == 5 else "u", token=t)
               for m, t in [(1, GRANT), (5, REFUSE), (10, GRANT), (11, GRANT), (30, REFUSE)]]
    at = lambda m: datetime(2024, 3, 1, m // 60, m % 60)
    changes = [("s1", at(10), "banner"), ("s1", at(10), "vendor_list"), ("s1", at(10), "banner"), ("s1", at(20), None),
               ("s1", at(25), "banner"), ("S1", at(10), "banner")]
    changes = spark.createDataFrame(changes, "domain string, changed_at timestamp_ntz, kind string")
    got = {(r.domain, r.changed_at.minute): tuple(r)[2:] for r in history.banner_change_effect(_survivors(spark, answers), changes).collect()}
    assert got == {
        ("s1", 10): (["banner", "vendor_list"], 2, 1, 0.5, 2, 2, 1.0),
        ("s1", 20): ([], 2, 2, 1.0, 0, 0, None),
        ("s1", 25): (["banner"], 0, 0, None, 1, 0, 0.0),
        ("S1", 10): (["banner"], 0, 0, None, 0, 0, None),
    }


def test_visitors_who_withdraw_leave_the_next_export(spark):
    path = f"{tempfile.mkdtemp(prefix='run-')}/export"
    yes, no = _token(["analytics"]), _token(["ads"])
    rows = [event("a", _time(1), uid="u1"), event("b", _time(2), "consent.given", uid="u1", token=yes),
            event("c", _time(3), "consent.given", uid="u2", token=yes), event("d", _time(4), domain="other", uid="u1"),
            event("e", _time(3), "consent.given", uid="u3", token=yes), event("f", _time(3), "consent.given", uid="u3", token=no),
            event("g", None, "consent.given", uid="u4", token=yes), event("h", _time(5), uid=None)]
    ids = lambda: {r.id for r in spark.read.parquet(path).collect()}
    replace_export(history.events_allowed_for(_survivors(spark, rows), "analytics"), path)
    assert ids() == {"a", "b", "c", "g"} and "token" not in str(spark.read.parquet(path).schema)
    later = [*rows, event("i", _time(9), "consent.given", uid="u1", token=no)]
    replace_export(history.events_allowed_for(_survivors(spark, later), "analytics"), path)
    assert ids() == {"c", "g"}
    assert history.events_allowed_for(_survivors(spark, rows).where(F.lit(False)), "analytics").count() == 0
