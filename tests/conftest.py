"""Shared fixtures: one local Spark session, table folders and a DuckDB runner."""

from __future__ import annotations

import math
import os
import tempfile
from collections import Counter

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = (
    "consent_events",
    "event_lines",
    "file_arrivals",
    "report_configs",
    "report_runs",
    "events",
    "banner_changes",
)


def data_dir(name: str) -> str:
    """A table folder (``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd``) under ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("consentlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="run-"))
    yield session
    session.stop()


def duck(sql: str, root: str) -> list[tuple]:
    """Run DuckDB SQL over the tables of ``root`` registered as views."""
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/**/*.parquet', union_by_name=true)"
                        if os.path.isdir(path) else f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def as_bag(rows) -> Counter:
    """Rows as a multiset of normalised tuples (floats rounded, lists as tuples)."""
    return Counter(tuple(_norm(x) for x in (r.asDict(recursive=True).values() if hasattr(r, "asDict") else r))
                   for r in rows)


def assert_same_rows(actual, expected) -> None:
    a, e = as_bag(actual), as_bag(expected)
    missing, extra = e - a, a - e
    assert not missing and not extra, f"missing {list(missing.items())[:5]}, extra {list(extra.items())[:5]}"


EVENT_DDL = (
    "id string, datetime string, domain string, type string, "
    "user struct<country:string,id:string,token:string>, datehour string, source_file string"
)

# Made-up consent tokens for tests.
GRANT = '{"vendors":{"enabled":["v1"],"disabled":[]},"purposes":{"enabled":["ads"],"disabled":[]}}'
REFUSE = '{"vendors":{"enabled":["v1"],"disabled":[]},"purposes":{"enabled":[],"disabled":["ads"]}}'
EMPTY = '{"vendors":{"enabled":[],"disabled":[]},"purposes":{"enabled":[],"disabled":[]}}'


def event(id, datetime, type="pageview", domain="a.example", country="FR", uid="u1", token=GRANT,
          datehour=None, source_file=None, user=True):
    """One made-up delivered event as a tuple in EVENT_DDL order."""
    hour = datehour if datehour is not None else (datetime[:10] + "-" + datetime[11:13] if datetime else "2024-03-01-00")
    src = source_file or f"events/datehour={hour}/part-0.c000.json"
    return (id, datetime, domain, type, (country, uid, token) if user else None, hour, src)


def events_df(spark, rows):
    return spark.createDataFrame(rows, EVENT_DDL)
