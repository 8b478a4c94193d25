"""The consent grant model: features built correctly and learning held-out signal."""

from __future__ import annotations

import math
import random

from consentlens.ml.consent_model import answer_examples, build_pipeline, evaluate, split, train_consent_model
from consentlens.plans.report import survivors_with_consent
from tests.conftest import GRANT, REFUSE, data_dir, event, events_df


def test_prior_pageviews_count_pageviews_strictly_before_the_answer(spark):
    rows = [
        event("p1", "2024-03-01 09:10:00", datehour="2024-03-01-09", uid="u1"),
        event("p2", "2024-03-01 09:20:00", datehour="2024-03-01-09", uid="u1"),
        event("p3", "2024-03-01 10:10:00", datehour="2024-03-01-10", uid="u1"),
        event("g1", "2024-03-01 10:30:00", "consent.given", datehour="2024-03-01-10", uid="u1"),
        event("p4", "2024-03-01 10:30:00", datehour="2024-03-01-10", uid="u1"),
        event("g2", "2024-03-01 11:30:00", "consent.given", datehour="2024-03-01-11", uid="u1", token=REFUSE),
        event("g3", "2024-03-01 11:30:00", "consent.given", datehour="2024-03-01-11", uid="u2"),
        event("p5", "2024-03-01 09:00:00", domain="other.example", datehour="2024-03-01-09", uid="u2"),
    ]
    ex = {r.id: (round(r.log_prior_pageviews, 6), r.label, r.hour_of_day)
          for r in answer_examples(survivors_with_consent(events_df(spark, rows))).collect()}
    # g1: p1, p2, p3 (p4 shares its second, so it is not before it); g2: all four; g3: none on its site.
    assert ex == {
        "g1": (round(math.log1p(3), 6), 1.0, "10"),
        "g2": (round(math.log1p(4), 6), 0.0, "11"),
        "g3": (0.0, 1.0, "11"),
    }


def test_learns_a_site_effect_on_held_out_answers(spark):
    rnd = random.Random(5)
    rows = []
    # Made-up answers: site a.example mostly grants, b.example mostly refuses.
    for i in range(1500):
        site = rnd.choice(["a.example", "b.example"])
        grants = rnd.random() < (0.9 if site == "a.example" else 0.1)
        rows.append(event(f"g{i}", "2024-03-01 10:00:00", "consent.given", domain=site, uid=f"u{i}",
                          token=GRANT if grants else REFUSE))
    examples = answer_examples(survivors_with_consent(events_df(spark, rows)))
    train, test = split(examples)
    ev = evaluate(build_pipeline().fit(train), test)
    assert ev.auc > 0.85
    assert ev.accuracy >= ev.majority_accuracy


def test_model_job_reports_held_out_quality(spark):
    survivors = survivors_with_consent(spark.read.parquet(data_dir("sf0.01") + "/consent_events.parquet"))
    got = {r.metric: r.value for r in train_consent_model(spark, survivors).collect()}
    assert set(got) == {"auc", "accuracy", "majority_accuracy", "train_rows", "test_rows"}
    assert got["test_rows"] > 0 and got["train_rows"] > got["test_rows"]
    assert 0.0 <= got["auc"] <= 1.0
