"""The command-line entry runs the whole job from arguments or a settings file."""

from __future__ import annotations

import glob
import json
import tempfile

from consentlens.__main__ import main
from tests.conftest import event, events_df


def _events_folder(spark, out):
    # Made-up deliveries laid out as hour folders.
    rows = [event("e1", "2024-03-01 10:00:00"), event("e2", "2024-03-01 11:00:00", "consent.asked")]
    events_df(spark, rows).drop("source_file").write.partitionBy("datehour").json(f"{out}/events")


def test_run_from_arguments(spark):
    out = tempfile.mkdtemp(prefix="run-")
    _events_folder(spark, out)
    args = ["--input", f"{out}/events/", "--hist", f"{out}/hist", "--current", f"{out}/current/",
            "--run-time", "2024-03-15T06:00:00"]
    assert main(args, spark) == 0
    assert glob.glob(f"{out}/hist/year=2024/month=03/day=15/060000/*.parquet")
    assert glob.glob(f"{out}/current/*.csv")


def test_run_from_a_settings_file_with_custom_keys(spark):
    out = tempfile.mkdtemp(prefix="run-")
    _events_folder(spark, out)
    settings = {"input_path": f"{out}/events/", "hist_path": f"{out}/hist/", "current_path": f"{out}/current/",
                "groupby_key": ["domain"], "output_cols": ["domain", "pageviews", "consents_asked"]}
    with open(f"{out}/settings.json", "w") as fh:
        json.dump(settings, fh, indent=2)
    assert main(["--config", f"{out}/settings.json", "--run-time", "2024-03-15T07:00:00"], spark) == 0
    hist = spark.read.parquet(f"{out}/hist/year=2024/month=03/day=15/070000")
    assert hist.columns == ["domain", "pageviews", "consents_asked"]
    assert [tuple(r) for r in hist.collect()] == [("a.example", 1, 1)]
