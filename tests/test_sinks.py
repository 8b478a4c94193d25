"""History snapshots, the current CSV extract, publishing and the whole report job."""

from __future__ import annotations

import glob
import os
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from consentlens.plans.report import ReportConfig, run_report
from tests.conftest import event, events_df

RUN = datetime(2024, 3, 15, 6, 5, 9, 123456)


def _out():
    return tempfile.mkdtemp(prefix="run-")


def test_whole_job_over_json_hour_folders(spark):
    out = _out()
    # Made-up events: e1 is redelivered later in the next folder, which moves it out of hour 10.
    rows = [
        event("e1", "2024-03-01 10:10:00", datehour="2024-03-01-10"),
        event("e1", "2024-03-01 10:10:09", datehour="2024-03-01-11"),
        event("e2", "2024-03-01 10:59:00", "consent.asked", datehour="2024-03-01-10"),
    ]
    events_df(spark, rows).drop("source_file").write.partitionBy("datehour").json(f"{out}/events")
    config = ReportConfig(input_path=f"{out}/events/", hist_path=f"{out}/hist", current_path=f"{out}/current/")
    got = [(r.datehour, r.pageviews, r.consents_asked) for r in run_report(spark, config, RUN, show=False).collect()]
    assert got == [("2024-03-01-10", 0, 1), ("2024-03-01-11", 1, 0)]
    assert glob.glob(f"{out}/hist/year=2024/month=03/day=15/060509/*.parquet")
    assert os.path.exists(f"{out}/current/_SUCCESS")
    with pytest.raises(Exception):
        run_report(spark, config, RUN, show=False)


def test_inferred_schema_lowercases_mixed_case_keys(spark):
    from consentlens.sources.json_events import read_event_folders

    out = _out()
    os.makedirs(f"{out}/events/datehour=2024-03-01-10")
    with open(f"{out}/events/datehour=2024-03-01-10/part-0.json", "w") as fh:
        fh.write('{"ID":"e1","Datetime":"2024-03-01 10:00:00","domain":"Site.Example","type":"pageview"}\n')
    df = read_event_folders(spark, f"{out}/events", schema=None)
    assert df.columns == ["datetime", "id", "domain", "type", "datehour"]
    assert df.select("id", "datehour").first() == ("e1", "2024-03-01-10")
    assert df.filter(F.col("domain") == "Site.Example").count() == 1


def test_readers_never_find_half_a_run(spark):
    from consentlens.sinks import together

    root = tempfile.mkdtemp(prefix="run-")
    report = lambda n: spark.createDataFrame([(f"site{i}", n) for i in range(3)], "domain string, pageviews long")
    first, second = datetime(2024, 3, 8, 6), datetime(2024, 3, 15, 6)
    found = lambda: [sorted(map(tuple, df.collect())) for df in together.read_published(spark, root)]
    together.publish_together(report(1), root, first)
    together.write_snapshot(report(2), root, second)
    assert found() == [sorted(map(tuple, report(1).collect()))] * 2
    # The resumed run publishes what its snapshot holds, and only once.
    together.publish_together(report(3), root, second)
    together.publish_together(report(4), root, second)
    assert found() == [sorted(map(tuple, report(2).collect()))] * 2
    assert together.published_runs(spark, root) == [first, second]
