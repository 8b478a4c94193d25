"""Parsing the partner feed's raw JSON lines."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from consentlens.functions.jsonline import parse_line
from consentlens.sources import partner_feed
from consentlens.sources.tables import read_table
from tests.conftest import data_dir

# Made-up raw lines with the reason each must get (None = accepted).
LINES = [
    ("", "empty"),
    ("  \r", "empty"),
    ("\ufeff", "empty"),
    ('\ufeff{"id":"e1"}\r', None),
    ('{"id":"e1"', "not_json"),
    ("plain text", "not_json"),
    ('{"id":"e1"} trailing', "not_json"),
    ('{"a":NaN}', "not_json"),
    ("[1, 2]", "not_object"),
    ('[{"id":"a"},{"id":"b"}]', "not_object"),
    ("null", "not_object"),
    ('"text"', "not_object"),
    ('{"id":"a","ID":"b"}', "ambiguous"),
    ('{"id":"a","id":"a"}', "ambiguous"),
    ('{"id":"a","user":{"Country":"FR","country":"DE"}}', "ambiguous"),
    ('{"id":"a","user":"plain"}', None),
]


@pytest.mark.parametrize("line,reason", LINES)
def test_reasons(line, reason):
    assert parse_line(line)["reason"] == reason


def test_fields_are_matched_ignoring_case_and_kept_as_text():
    out = parse_line(
        '{"Id":12,"DateTime":"2024-03-01 10:00:00","Domain":"caf\\u00e9.example","TYPE":true,'
        '"User":{"COUNTRY":"FR","Id":"u1","Token":{"purposes":{"enabled":[1.50]}}},"session":{"x":1}}'
    )
    assert (out["id"], out["datetime"], out["domain"], out["type"]) == ("12", "2024-03-01 10:00:00", "café.example", "true")
    assert (out["user_country"], out["user_id"], out["user_token"]) == ("FR", "u1", '{"purposes":{"enabled":[1.50]}}')
    assert out["name_fields"] == ["id", "datetime", "domain", "type", "user", "session", "user.country", "user.id",
                                  "user.token"]
    assert out["name_types"][:5] == ["number", "string", "string", "boolean", "object"]


def test_user_that_is_not_an_object_gives_null_members():
    out = parse_line('{"id":"e1","user":"someone"}')
    assert out["user_is_object"] is False and out["user_id"] is None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_line_is_accepted_or_quarantined_never_both(spark, folder):
    lines = read_table(spark, data_dir(folder), "event_lines")
    parsed = partner_feed.parse_partner_lines(lines)
    accepted = partner_feed.accepted_events(parsed).select("source_file", "line_no")
    rejected = partner_feed.quarantined_lines(parsed).select("source_file", "line_no")
    assert accepted.count() + rejected.count() == lines.count()
    assert accepted.join(rejected, ["source_file", "line_no"]).count() == 0


def test_datehour_comes_from_the_file_path(spark):
    df = spark.createDataFrame(
        [("partner_events/datehour=2024-03-02-12/part-0.json", 1, '{"id":"e1"}'), ("elsewhere/part-0.json", 1, "{}")],
        "source_file string, line_no bigint, line string",
    )
    got = {r.source_file: r.datehour for r in partner_feed.accepted_events(partner_feed.parse_partner_lines(df)).collect()}
    assert got == {"partner_events/datehour=2024-03-02-12/part-0.json": "2024-03-02-12", "elsewhere/part-0.json": None}


def test_spelling_counts_add_up_to_field_uses(spark):
    lines = read_table(spark, data_dir("sf0.01"), "event_lines")
    parsed = partner_feed.parse_partner_lines(lines)
    spellings = partner_feed.key_spelling_counts(parsed)
    types = partner_feed.inferred_field_types(parsed)
    def total(df):
        return df.agg(F.sum("lines")).first()[0]

    assert total(spellings) == total(types)
    top = spellings.filter(~F.col("field").contains("."))
    assert top.filter(F.col("field") != F.lower(F.col("spelling"))).count() == 0


def test_few_lines_are_python_objects_at_a_time(monkeypatch):
    import pyarrow as pa

    from consentlens.functions import jsonline

    sizes = []
    build = pa.array
    monkeypatch.setattr(jsonline.pa, "array", lambda rows, kind: sizes.append(len(rows)) or build(rows, kind))
    # Made-up lines, one in three cut off.
    got = jsonline.parse_lines.func(build(['{"id":"e%d"%s' % (i, "}" if i % 3 else "") for i in range(1201)])).to_pylist()
    assert [r["id"] for r in got] == [f"e{i}" if i % 3 else None for i in range(1201)]
    assert {r["reason"] for r in got} == {None, "not_json"} and max(sizes) <= 500
