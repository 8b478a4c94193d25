"""Deduplication and numbering of delivered events."""

from __future__ import annotations

import random

import pytest

from consentlens.operators.dedup import deduplicate, keep_earliest, keep_latest, rank_within_key
from tests.conftest import event, events_df


def _ids(df):
    return sorted((r.id, r.datetime, r.domain) for r in df.collect())


def test_latest_copy_wins_and_schema_is_unchanged(spark):
    rows = [
        event("e1", "2024-03-01 10:00:00"),
        event("e2", "2024-03-01 10:00:00", domain="old.example"),
        event("e2", "2024-03-01 10:00:01", domain="new.example"),
    ]
    df = events_df(spark, rows)
    out = keep_latest(df)
    assert out.schema == df.schema
    assert _ids(out) == [("e1", "2024-03-01 10:00:00", "a.example"), ("e2", "2024-03-01 10:00:01", "new.example")]


def test_exact_repeats_collapse(spark):
    row = event("e1", "2024-03-01 10:00:00")
    assert keep_latest(events_df(spark, [row, row, row])).count() == 1


def test_null_ids_are_one_key_and_null_time_is_lowest(spark):
    rows = [
        event(None, "2024-03-01 10:00:00", domain="x.example"),
        event(None, None, domain="y.example"),
        event("e1", None, domain="z.example"),
        event("e1", "2024-03-01 09:00:00", domain="w.example"),
    ]
    df = events_df(spark, rows)
    latest = {r.id: r.domain for r in keep_latest(df).collect()}
    assert latest == {None: "x.example", "e1": "w.example"}
    earliest = {r.id: r.domain for r in keep_earliest(df).collect()}
    assert earliest == {None: "y.example", "e1": "z.example"}


def test_later_copy_in_another_hour_moves_the_event(spark):
    rows = [
        event("e1", "2024-03-01 10:59:59", datehour="2024-03-01-10"),
        event("e1", "2024-03-01 11:00:05", datehour="2024-03-01-11"),
    ]
    out = keep_latest(events_df(spark, rows)).collect()
    assert [r.datehour for r in out] == ["2024-03-01-11"]


def test_ties_are_broken_by_the_other_columns(spark):
    rows = [
        event("e1", "2024-03-01 10:00:00", type="pageview"),
        event("e1", "2024-03-01 10:00:00", type="consent.asked"),
    ]
    for order in (rows, rows[::-1]):
        out = keep_latest(events_df(spark, order).repartition(3)).collect()
        assert [r.type for r in out] == ["consent.asked"]


def test_direction_is_validated(spark):
    with pytest.raises(ValueError):
        deduplicate(events_df(spark, [event("e1", "2024-03-01 10:00:00")]), direction="latest")


def test_keep_latest_limits_groups_before_the_shuffle(spark):
    plan = keep_latest(events_df(spark, [event("e1", "2024-03-01 10:00:00")]))._jdf.queryExecution()
    text = plan.executedPlan().toString()
    assert "WindowGroupLimit" in text


def _brute_rank(rows):
    by_id = {}
    for i, (k, t) in enumerate(rows):
        by_id.setdefault(k, []).append((t, i))
    out = []
    for k, items in by_id.items():
        ordered = sorted(items, key=lambda x: (x[0] is not None, x[0] or ""), reverse=True)
        for rank, (t, _) in enumerate(ordered, 1):
            out.append((k, t, rank))
    return sorted(out, key=lambda x: (str(x[0]), str(x[1]), x[2]))


def test_rank_within_key_matches_brute_force_with_a_hot_key(spark):
    rnd = random.Random(7)
    times = [None] + [f"2024-03-01 10:00:{s:02d}" for s in range(6)]
    rows = [("hot", rnd.choice(times)) for _ in range(400)]
    rows += [(rnd.choice([None, "a", "b", "c"]), rnd.choice(times)) for _ in range(200)]
    df = spark.createDataFrame(rows, "id string, datetime string").repartition(7)
    out = rank_within_key(df, "id", ["datetime"], "desc", "rank").collect()
    got = sorted(((r.id, r.datetime, r.rank) for r in out), key=lambda x: (str(x[0]), str(x[1]), x[2]))
    assert got == _brute_rank(rows)


def test_columns_of_any_name_survive_deduplication(spark):
    df = spark.createDataFrame(
        [("e1", "2024-03-01 10:00:00", 7), ("e1", "2024-03-01 10:00:01", 8)],
        "id string, datetime string, duplicate_position int",
    )
    out = keep_latest(df).collect()
    assert out[0].asDict() == {"id": "e1", "datetime": "2024-03-01 10:00:01", "duplicate_position": 8}


def _sort_key(v):
    """Ascending, nulls first; a struct after its null, member by member."""
    if isinstance(v, tuple):
        return (1, tuple(_sort_key(x) for x in v))
    return (0, b"") if v is None else (1, v.encode("utf-8"))


def _brute_latest(rows):
    """Per id, the row with the greatest time (null lowest); among ties the least by the other columns."""
    best = {}
    for r in sorted(rows, key=lambda r: tuple(_sort_key(x) for x in r[2:])):
        if r[0] not in best or _sort_key(r[1]) > _sort_key(best[r[0]][1]):
            best[r[0]] = r
    return sorted(best.values(), key=str)


@pytest.mark.parametrize("seed", range(4))
def test_keep_latest_matches_brute_force_on_random_rows_with_ties(spark, seed):
    rnd = random.Random(seed)
    ids = [None, "a", "b", "c", "d"]
    times = [None, "2024-03-01 10:00:00", "2024-03-01 10:00:01", "2024-03-01 9:59:59"]
    rows = []
    for _ in range(300):
        user = rnd.choice([None, (rnd.choice([None, "FR", "DE"]), rnd.choice([None, "u1"]), rnd.choice([None, "t"]))])
        rows.append((rnd.choice(ids), rnd.choice(times), rnd.choice([None, "x.example", "X.example", "é.example"]),
                     rnd.choice(["pageview", "consent.given"]), user, rnd.choice(["2024-03-01-10", "2024-03-01-11"]),
                     "f"))
    df = events_df(spark, rows).repartition(5)
    got = sorted((tuple(r) if r.user is None else (*tuple(r)[:4], tuple(r.user), *tuple(r)[5:])
                  for r in keep_latest(df).collect()), key=lambda r: str(r))
    assert got == _brute_latest(rows)
