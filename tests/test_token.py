"""Decoding consent tokens and the consent predicate."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from consentlens.functions.token import decode_token, enabled_purpose_count, has_consent, is_json_object, token_shape
from consentlens.operators.consent import token_shape_counts

# Made-up token texts covering the readable, partly readable and unreadable cases,
# with the expected (purposes.enabled, consent, n_enabled, shape).
CASES = [
    (None, None, False, None, "missing"),
    ("", None, False, None, "missing"),
    ("   ", None, False, None, "missing"),
    ("junk", None, False, None, "unreadable"),
    ("{}", None, False, None, "undecided"),
    ("null", None, False, None, "unreadable"),
    ("[]", None, False, None, "unreadable"),
    ('{"purposes":{"enabled":[null]}}', [None], True, 1, "undecided"),
    ('{"purposes":{"enabled":[1,2]}}', ["1", "2"], True, 2, "granted"),
    ('{"purposes":{"enabled":"a","disabled":["x"]}}', None, False, None, "refused"),
    ('{"Purposes":{"enabled":["a"]}}', None, False, None, "undecided"),
    ('{"vendors":7,"purposes":{"enabled":["a"]}}', ["a"], True, 1, "granted"),
    ('{"vendors":{"enabled":["v1"]},"purposes":{"enab', None, False, None, "unreadable"),
    ('[{"purposes":{"enabled":["a"]}}]', None, False, None, "unreadable"),
    (' {"purposes":{"enabled":["a"]}} ', ["a"], True, 1, "granted"),
    ('{\n "purposes": {\n  "enabled": ["a"]\n }\n}', ["a"], True, 1, "granted"),
    ('{"purposes":{"enabled":["a"],"disabled":["a"]}}', ["a"], True, 1, "partial"),
    ('{"purposes":{"enabled":[],"disabled":[]}}', [], False, 0, "undecided"),
    ('{"purposes":{"enabled":["a"]}} trailing', None, False, None, "unreadable"),
    ('{"purposes":{"enabled":["a"]}}{}', None, False, None, "unreadable"),
    ('{"purposes":{"enabled":["a"]}},{}', None, False, None, "unreadable"),
    ('{"purposes":{"enabled":["a"]}}],"z":1}', None, False, None, "unreadable"),
    ("{'purposes':{'enabled':['a']}}", None, False, None, "unreadable"),
    ('{"purposes":{"enabled":["a\tb"]}}', None, False, None, "unreadable"),
    ('{"purposes":{"enabled":["caf\\u00e9"]}}', ["café"], True, 1, "granted"),
]


@pytest.fixture(scope="module")
def decoded(spark):
    rows = [(i, (("FR", "u1", t))) for i, (t, *_rest) in enumerate(CASES)]
    df = spark.createDataFrame(rows, "i int, user struct<country:string,id:string,token:string>")
    out = df.select(
        "i",
        decode_token(F.col("user.token")).purposes.enabled.alias("enabled"),
        has_consent(F.col("user.token")).alias("consent"),
        enabled_purpose_count(F.col("user.token")).alias("n"),
        token_shape("user").alias("shape"),
        is_json_object(F.col("user.token")).alias("is_object"),
    )
    return {r.i: r for r in out.collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_decoding(decoded, i):
    _token, enabled, consent, n, shape = CASES[i]
    row = decoded[i]
    assert row.enabled == enabled
    assert row.consent is consent
    assert row.n == n
    assert row.shape == shape


def test_null_user_has_no_consent_and_is_missing(spark):
    df = spark.createDataFrame([(1, None)], "i int, user struct<country:string,id:string,token:string>")
    row = df.select(has_consent(F.col("user.token")).alias("c"), token_shape("user").alias("s")).first()
    assert row.c is False and row.s == "missing"


def test_shapes_per_site_parse_each_token_in_one_step(spark):
    rows = [(str(i), ("FR", "u1", token)) for i, (token, *_rest) in enumerate(CASES)] + [("no user", None), (None, None), (None, None)]
    counts = token_shape_counts(spark.createDataFrame(rows, "domain string, user struct<country:string,id:string,token:string>"))
    expected = {(str(i), case[-1], 1) for i, case in enumerate(CASES)} | {("no user", "missing", 1), (None, "missing", 2)}
    assert sorted(map(tuple, counts.collect()), key=repr) == sorted(expected, key=repr)
    parsing = [step for step in counts._jdf.queryExecution().optimizedPlan().toString().splitlines() if "from_json(" in step]
    # The step that tells the shapes apart mentions the lists many times.
    assert len(parsing) == 1 and "undecided" not in parsing[0]


def test_consent_is_the_same_with_ansi_off(spark):
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        df = spark.createDataFrame([("junk",), (None,), ('{"purposes":{"enabled":["a"]}}',)], "t string")
        got = [r.c for r in df.select(has_consent(F.col("t")).alias("c"), enabled_purpose_count(F.col("t")).alias("n"))
               .collect()]
        assert got == [False, False, True]
        ns = [r.n for r in df.select(enabled_purpose_count(F.col("t")).alias("n")).collect()]
        assert ns == [None, None, 1]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")


def test_a_final_line_break_is_no_part_of_an_id_or_country(spark):
    from consentlens.operators.audit import event_field_validation
    from tests.conftest import event, events_df

    uuid = "0f0e0d0c-0b0a-4908-8706-050403020100"  # made up
    rows = [event(uuid, "2024-03-01 10:00:00"), event(uuid + "\n", "2024-03-01 10:00:00", country="FR\n", domain="a.example\t")]
    found = {r.rule: r.violations for r in event_field_validation(events_df(spark, rows)).collect()}
    assert (found["id_not_uuid"], found["country_invalid"], found["domain_not_normal"]) == (1, 1, 1)
