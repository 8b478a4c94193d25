"""Raw hour folders with broken lines, and erasure from a stored table."""

from __future__ import annotations

import glob
import os
import tempfile

from pyspark.sql import functions as F

from consentlens.functions.jsonline import parse_line
from consentlens.plans.report import raw_feeds_report
from consentlens.sources.hour_lines import is_plain_event, read_events, read_hour_lines
from tests.conftest import event, events_df

# Made-up lines: the collector's form, other valid forms and broken ones.
PLAIN = [
    '{"id":"1","datetime":"2024-03-01 10:00:00","domain":"a","type":"pageview","user":{"country":"FR","id":"u","token":"{\\"purposes\\":{\\"enabled\\":[\\"ads\\"]}}"}}',
    '{"id":"2"}', '{}', '{"domain":"b"}', '{"type":null,"user":null}', '{"id":"caf\\u00e9 \\n \\/","user":{}}', '{"user":{"id":"é"}}', '{"id":""}',
]
OTHER = [
    '{"ID":"3","user":{"id":"u"}}', ' {"id":"4"}', '{"id":5}', '{"datetime":"x","id":"6"}', '{"id":"7","extra":[1.50]}', '{"id":"\\ud83d\\ude42"}',
    '{"id":"\\ud83d"}', '{"user":"text"}', '{"id":"8"}\r', '\ufeff{"id":"9"}',
]
BROKEN = ["", " ", "{,}", '{,"id":"1"}', '{"id":"1",}', '{"id":"1" "type":"x"}', '{"id":"1","id":"2"}', '{"id":"1","ID":"2"}', "[1]", "null", "{", '{"id":"a\tb"}',
          '{"id":"1"}{"id":"2"}', '{"id":"\\x"}', '{"user":{"id":"1","Id":"2"}}', "{'id':'1'}"]


def _write(lines, folder="datehour=2024-03-01-10"):
    root = tempfile.mkdtemp(prefix="run-")
    os.mkdir(f"{root}/{folder}")
    with open(f"{root}/{folder}/part-0.json", "w", encoding="utf-8", newline="") as file:
        file.write("".join(line + "\n" for line in lines))
    return root


def test_every_line_is_an_event_or_quarantined_as_the_line_parser_says(spark):
    lines = PLAIN + OTHER + BROKEN
    rows = read_hour_lines(spark, _write(lines))
    assert sorted(r.line for r in rows.collect()) == sorted(lines)
    assert {r.line for r in rows.where(is_plain_event(F.col("line"))).collect()} == set(PLAIN)
    events, rejected = read_events(rows)
    parsed = {line: parse_line(line) for line in lines}
    assert {(r.line, r.reason) for r in rejected.collect()} == {(line, p["reason"]) for line, p in parsed.items() if p["reason"]}
    expected = [(p["id"], p["datetime"], p["domain"], p["type"], (p["user_country"], p["user_id"], p["user_token"]) if p["user_is_object"] else None)
                for p in parsed.values() if not p["reason"]]
    got = [(r.id, r.datetime, r.domain, r.type, tuple(r.user) if r.user else None) for r in events.collect()]
    assert sorted(map(repr, got)) == sorted(map(repr, expected))
    assert {r.datehour for r in events.collect()} == {"2024-03-01-10"}


def test_very_long_lines_keep_to_the_fast_way(spark):
    token = ",".join(f'\\"vendor{i}\\"' for i in range(30_000))
    rows = read_hour_lines(spark, _write([f'{{"id":"1","user":{{"token":"[{token}]"}}}}']))
    assert rows.where(is_plain_event(F.col("line"))).count() == 1


def test_broken_lines_never_change_the_report(spark):
    report = lambda *roots: raw_feeds_report(spark, roots, f"{tempfile.mkdtemp(prefix='run-')}/quarantine").collect()
    clean = report(_write(PLAIN), _write(OTHER, "datehour=2024-03-01-11"))
    assert clean and report(_write(PLAIN + BROKEN), _write(BROKEN + OTHER, "datehour=2024-03-01-11")) == clean


def _store(spark):
    rows = [event("a", "2024-03-01 10:00:00", uid="gone"), event("b", "2024-03-01 10:00:00", uid="stays"),
            event("b", "2024-03-01 11:00:00", uid="gone"), event("c", "2024-03-01 12:00:00", uid="stays"),
            event("d", "2024-03-01 13:00:00", user=False), event("e", "2024-03-01 10:05:00", uid=None)]
    store = f"{tempfile.mkdtemp(prefix='run-')}/events"
    events_df(spark, rows).write.partitionBy("datehour").parquet(store)
    return store, rows


def _files(store):
    return sorted((f, os.stat(f).st_mtime_ns) for f in glob.glob(f"{store}/**/*.parquet", recursive=True))
