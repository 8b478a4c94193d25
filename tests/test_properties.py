"""Properties of deduplication and the report on the odd-rows tables."""

from __future__ import annotations

from consentlens.operators.dedup import keep_latest
from consentlens.plans.report import consent_report
from consentlens.sources.tables import read_table
from tests.conftest import assert_same_rows, data_dir


def test_deduplication_is_idempotent(spark):
    events = read_table(spark, data_dir("odd"), "consent_events")
    once = keep_latest(events)
    assert_same_rows(keep_latest(once).collect(), once.collect())


def test_repeating_or_repartitioning_the_input_leaves_the_report_unchanged(spark):
    events = read_table(spark, data_dir("odd"), "consent_events")
    expected = consent_report(events, sort=False).collect()
    assert_same_rows(consent_report(events.unionByName(events), sort=False).collect(), expected)
    assert_same_rows(consent_report(events.repartition(13, "domain"), sort=False).collect(), expected)


def test_the_report_is_sorted_and_keys_are_unique(spark):
    rows = consent_report(read_table(spark, data_dir("odd"), "consent_events")).collect()
    keys = [(r.datehour, r.domain, r.user_country) for r in rows]
    assert len(keys) == len(set(keys))

    def order(k):
        return tuple((v is not None, (v or "").encode("utf-8")) for v in k)

    assert keys == sorted(keys, key=order)
