"""Physical plans: limits before shuffles, pruned scans, no Python in the report path."""

from __future__ import annotations

import re

import pytest
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_model_features_have_no_window_per_visitor(spark):
    from consentlens.ml.consent_model import answer_examples
    from consentlens.plans.report import survivors_with_consent
    from consentlens.sources.tables import read_table

    survivors = survivors_with_consent(read_table(spark, data_dir("sf0.01"), "consent_events"))
    plan = _plan(answer_examples(survivors))
    assert not re.search(r"windowspecdefinition\((domain#\d+, )?(uid|user)", plan)
