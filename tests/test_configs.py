"""Report configurations, configured runs and the run log."""

from __future__ import annotations

import tempfile
from datetime import datetime

from consentlens.plans.configs import (
    resume_stopped_runs,
)

CONFIG_DDL = (
    "config_name string, groupby_key array<string>, output_cols array<string>, input_path string, "
    "hist_path string, current_path string, enabled boolean"
)


RUN_DDL = (
    "run_id bigint, config_name string, started_at timestamp_ntz, ended_at timestamp_ntz, status string, "
    "wrote_history boolean, wrote_current boolean"
)


def _runs(spark):
    t = datetime
    rows = [
        (1, "ok", t(2024, 3, 1, 1, 0, 0), t(2024, 3, 1, 1, 5), "succeeded", True, True),
        (2, "ok", t(2024, 3, 1, 3, 0, 0), t(2024, 3, 1, 3, 5), "stopped", True, False),
        (3, "Ok", t(2024, 3, 1, 3, 0, 0), None, "running", None, None),
        (4, "Ok", t(2024, 3, 1, 3, 0, 0), t(2024, 3, 1, 3, 1), "succeeded", True, True),
        (5, "off", t(2024, 3, 1, 3, 0, 0), t(2024, 3, 1, 3, 1), "failed", False, False),
        (6, "gone", t(2024, 3, 1, 1, 0, 0), t(2024, 3, 1, 1, 1), "succeeded", True, True),
    ]
    return spark.createDataFrame(rows, RUN_DDL)


def test_resume_actions(spark):
    got = {r.config_name: (r.run_id, r.status, r.action) for r in resume_stopped_runs(_runs(spark)).collect()}
    assert got == {"ok": (2, "stopped", "publish_current"), "off": (5, "failed", "rerun")}
