"""Comparing two report versions."""

from __future__ import annotations
from consentlens.operators.compare import compare_reports


def test_added_removed_and_changed_groups_with_null_keys(spark):
    ddl = "k string, n bigint, avg double"
    before = spark.createDataFrame([("a", 1, 1.0), (None, 2, None), ("gone", 1, 1.0), ("same", 3, 1.5)], ddl)
    after = spark.createDataFrame([("a", 2, 2.0), (None, 2, None), ("new", 1, 1.0), ("same", 3, 1.5)], ddl)
    got = {(r.k, r.status): tuple(r)[2:] for r in compare_reports(before, after, ["k"], ["n", "avg"]).collect()}
    assert got == {
        ("a", "changed"): (1, 2, 1.0, 2.0),
        ("gone", "removed"): (1, None, 1.0, None),
        ("new", "added"): (None, 1, None, 1.0),
    }
