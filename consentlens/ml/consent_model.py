"""Predicting whether a consent answer grants consent.

Examples are the deduplicated ``consent.given`` events with a visitor and a
site. Features:

* the site, the visitor's country and the hour of day of the hour folder,
  hashed into a fixed-width vector (``FeatureHasher``), so no dictionary of
  sites is collected on the driver however many sites there are;
* the visitor's pageviews on that site before the answer (log-scaled).

Prior pageviews use no per-visitor window: the visitor events are range-sorted
and counted with a bucketed prefix sum (see :mod:`consentlens.operators.sessions`),
so a visitor with a huge share of events is never gathered into one task.

The label is the consent predicate of the answer. Examples are split by a
hash of the event id (stable across runs); the model is Spark ML's
distributed logistic regression, its regularisation chosen on a validation
part of the training split, and it is scored on the held-out part.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from consentlens.functions.events import CONSENT_GIVEN, PAGEVIEW, is_type, parse_datetime
from consentlens.operators.metrics import CONSENT
from consentlens.operators.positions import with_positions
from consentlens.operators.sessions import bucket_size, prefix_sum

FEATURE_BITS = 14
HOLDOUT_PERCENT = 20


def answer_examples(survivors: DataFrame, consent: str = CONSENT) -> DataFrame:
    """One row per consent answer: id, site, country, hour of day, prior pageviews and label.

    Prior pageviews are the visitor's pageviews on the site strictly before the
    answer (by event time; events without a readable time do not take part).
    They come from one range sort of the visitor events: a running count of
    pageviews over the sorted rows (a bucketed prefix sum), minus the running
    count where the visitor's rows begin.
    """
    t = parse_datetime("datetime")
    visitors = survivors.filter(
        F.col("user.id").isNotNull() & F.col("domain").isNotNull() & t.isNotNull()
        & (is_type(PAGEVIEW) | is_type(CONSENT_GIVEN))
    ).select(
        "id", "domain", F.col("user.id").alias("uid"), F.col("user.country").alias("country"), "datehour",
        t.alias("t"), is_type(PAGEVIEW).cast("int").alias("pv"), F.col(consent).alias("label_flag"),
    )
    # At equal times answers sort before pageviews, so a pageview at the same second is not prior.
    order = [F.col(c).asc_nulls_first() for c in ("domain", "uid", "t")] + [F.col("pv").asc(),
                                                                            F.col("id").asc_nulls_first()]
    positioned = with_positions(visitors, order, "__pos")
    running = prefix_sum(positioned, "__pos", "pv", "__upto", bucket_size(positioned, "__pos"))
    starts = running.groupBy("domain", "uid").agg(F.min(F.struct("__pos", "__upto", "pv")).alias("__s"))
    answers = running.filter(F.col("pv") == 0).join(starts, ["domain", "uid"])
    # Pageviews before this row = running count up to it - running count before the visitor's first row.
    prior = F.col("__upto") - (F.col("__s.__upto") - F.col("__s.pv"))
    return answers.select(
        "id",
        "domain",
        F.coalesce("country", F.lit("")).alias("country"),
        F.substring("datehour", 12, 2).alias("hour_of_day"),
        F.log1p(prior.cast("double")).alias("log_prior_pageviews"),
        F.col("label_flag").cast("double").alias("label"),
    )


def split(examples: DataFrame, holdout_percent: int = HOLDOUT_PERCENT) -> tuple[DataFrame, DataFrame]:
    """Stable train/test split by a hash of the event id."""
    bucket = F.pmod(F.xxhash64(F.coalesce(F.col("id"), F.lit(""))), F.lit(100))
    return examples.filter(bucket >= holdout_percent), examples.filter(bucket < holdout_percent)


# Regularisation strengths tried; the best on a validation part of the training split is kept.
REG_PARAMS = (0.001, 0.01, 0.1, 1.0)


def build_pipeline(bits: int = FEATURE_BITS, reg_param: float = 0.01) -> Pipeline:
    """Hashed categorical features plus the numeric feature, into logistic regression."""
    hasher = FeatureHasher(
        inputCols=["domain", "country", "hour_of_day"], outputCol="categorical", numFeatures=1 << bits
    )
    assembler = VectorAssembler(inputCols=["categorical", "log_prior_pageviews"], outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=reg_param)
    return Pipeline(stages=[hasher, assembler, model])


def fit_tuned(train: DataFrame, reg_params: tuple[float, ...] = REG_PARAMS) -> PipelineModel:
    """Fit the pipeline, choosing the regularisation on a validation part of ``train`` (area under ROC)."""
    pipeline = build_pipeline()
    lr = pipeline.getStages()[-1]
    grid = ParamGridBuilder().addGrid(lr.regParam, list(reg_params)).build()
    search = TrainValidationSplit(
        estimator=pipeline,
        estimatorParamMaps=grid,
        evaluator=BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC"),
        trainRatio=0.8,
        seed=7,
    )
    return search.fit(train).bestModel


@dataclass(frozen=True)
class Evaluation:
    """Held-out quality of a fitted model."""

    auc: float
    accuracy: float
    majority_accuracy: float
    train_rows: int
    test_rows: int


def evaluate(model: PipelineModel, test: DataFrame) -> Evaluation:
    """Area under ROC, accuracy and the accuracy of always predicting the majority class."""
    scored = model.transform(test)
    auc = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC").evaluate(scored)
    stats = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("acc"),
        F.avg("label").alias("pos"),
    ).first()
    pos = stats["pos"] or 0.0
    return Evaluation(float(auc), float(stats["acc"] or 0.0), max(pos, 1.0 - pos), 0, int(stats["n"]))


def train_consent_model(spark: SparkSession, survivors: DataFrame) -> DataFrame:
    """Fit on the training split and report held-out quality as (metric, value) rows."""
    examples = answer_examples(survivors).persist()
    try:
        train, test = split(examples)
        model = fit_tuned(train)
        ev = evaluate(model, test)
        train_rows = train.count()
    finally:
        examples.unpersist()
    rows = [
        ("auc", ev.auc),
        ("accuracy", ev.accuracy),
        ("majority_accuracy", ev.majority_accuracy),
        ("train_rows", float(train_rows)),
        ("test_rows", float(ev.test_rows)),
    ]
    return spark.createDataFrame(rows, "metric string, value double")
