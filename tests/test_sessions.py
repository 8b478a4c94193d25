"""Prefix sums and sessions without per-visitor windows."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from consentlens.operators.sessions import prefix_sum, sessionize


def test_prefix_sum_across_many_buckets(spark):
    rnd = random.Random(3)
    values = [rnd.randint(0, 5) for _ in range(500)]
    df = spark.createDataFrame([(i + 1, v) for i, v in enumerate(values)], "pos bigint, v bigint").repartition(7)
    got = sorted((r.pos, r.total) for r in prefix_sum(df, "pos", "v", "total", bucket_rows=16).collect())
    running, expected = 0, []
    for i, v in enumerate(values):
        running += v
        expected.append((i + 1, running))
    assert got == expected


def test_sessions_split_on_gaps_and_keys_with_a_hot_visitor(spark):
    base = datetime(2024, 3, 1, 10, 0, 0)
    rows = []
    # A busy made-up visitor: bursts of events 5 minutes apart, bursts 2 hours apart.
    for burst in range(20):
        for i in range(10):
            rows.append(("a.example", "hot", base + timedelta(hours=2 * burst, minutes=5 * i), f"h{burst}-{i}"))
    rows += [("a.example", "u1", base, "x1"), ("a.example", "u1", base + timedelta(minutes=31), "x2"),
             ("b.example", "u1", base + timedelta(minutes=1), "x3")]
    df = spark.createDataFrame(rows, "domain string, uid string, t timestamp_ntz, id string").repartition(6)
    out = sessionize(df, ["domain", "uid"], "t", 1800, "id")
    sessions = out.groupBy("domain", "uid").agg(F.count_distinct("session").alias("n")).collect()
    assert {(r.domain, r.uid): r.n for r in sessions} == {("a.example", "hot"): 20, ("a.example", "u1"): 2,
                                                          ("b.example", "u1"): 1}
    assert out.select("session").distinct().count() == 23


def test_prefix_max_across_many_buckets(spark):
    from consentlens.operators.sessions import prefix_max

    rnd = random.Random(5)
    values = [rnd.choice([0, 0, 0, rnd.randint(1, 1000)]) for _ in range(500)]
    df = spark.createDataFrame([(i + 1, v) for i, v in enumerate(values)], "pos bigint, v bigint").repartition(7)
    got = sorted((r.pos, r.top) for r in prefix_max(df, "pos", "v", "top", bucket_rows=16).collect())
    running, expected = 0, []
    for i, v in enumerate(values):
        running = max(running, v)
        expected.append((i + 1, running))
    assert got == expected
