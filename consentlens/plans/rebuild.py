"""Past reports as they looked at their time, and history snapshots rebuilt from them."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from consentlens.operators.dedup import keep_latest, tie_break_columns
from consentlens.operators.metrics import COUNT_METRICS, CONSENT, summed_counts, visitor_counts, visitor_metrics
from consentlens.plans.arrivals import complete
from consentlens.plans.configs import missing_snapshots
from consentlens.plans.report import DEFAULT_GROUPBY_KEY, DEFAULT_OUTPUT_COLS, narrow_events, sort_by_keys
from consentlens.session import scratch_path

_SINCE, _UNTIL, _NEW = "__since", "__until", "__new"


def reports_as_of(events: DataFrame, arrivals: DataFrame, times: Sequence[datetime]) -> DataFrame:
    """The default report at each of the given times, with the time as ``run_at``, in one pass over the events.

    A report knows the rows of files noticed at or before its time; the latest copy of
    an event is chosen among these. Rows of files without a notice are never used.

    Of an event's copies that become known between two reports only the latest can count, so
    one row is kept for each, before the shuffle. Such a row counts from the first report that
    knows it until one that knows a later copy. Rows with equal spans are summed, and only
    the sums of a group are repeated for every report in the span, not its visitors.
    """
    times = sorted(set(times))
    moments = F.array(*[F.lit(str(t)).cast("timestamp_ntz") for t in times]).cast("array<timestamp_ntz>")
    files = arrivals.groupBy("source_file").agg(F.min("arrived_at").alias("arrived_at")).where("arrived_at is not null").select(
        "source_file", F.size(F.filter(moments, lambda t: t < F.col("arrived_at"))).alias(_SINCE)).where(F.col(_SINCE) < len(times))
    known = narrow_events(events.join(files, "source_file"), ["country", "id"], [_SINCE], consent=True)
    copies = keep_latest(known, ["id", _SINCE], ["datetime"])
    # At most one row for each report stands under an id here.
    later = Window.partitionBy("id").orderBy(
        F.col("datetime").desc_nulls_last(), *tie_break_columns(copies, ["id", "datetime"])).rowsBetween(Window.unboundedPreceding, -1)
    spans = copies.withColumn(_UNTIL, F.coalesce(F.min(_SINCE).over(later), F.lit(len(times)))).where(F.col(_SINCE) < F.col(_UNTIL))

    keys = ["datehour", "domain", "user_country"]
    counts = visitor_counts(spans, [_SINCE, _UNTIL, *DEFAULT_GROUPBY_KEY], F.col(CONSENT))
    # A visitor counts once in a report that several spans reach: a span adds the visitor from the end of those that began before.
    viewed = (F.col("pageviews") > 0) & F.col("visitor").isNotNull()
    before = Window.partitionBy(*keys, "visitor").orderBy(_SINCE, _UNTIL).rowsBetween(Window.unboundedPreceding, -1)
    new = F.when(viewed, F.greatest(F.col(_SINCE), F.max(F.when(viewed, F.col(_UNTIL))).over(before)))
    groups = counts.withColumn(_NEW, new).groupBy(*keys, _SINCE, _UNTIL, _NEW).agg(*summed_counts(), F.count(_NEW).alias("visitors"))

    report = F.explode(F.sequence(F.col(_SINCE), F.col(_UNTIL) - 1)).alias("__report")
    each = groups.select(report, *keys, *COUNT_METRICS, "visitors", _NEW)
    visitors = F.sum(F.when(F.col("__report") >= F.col(_NEW), F.col("visitors")))
    return visitor_metrics(each, ["__report", *keys], visitors).select(F.get(moments, F.col("__report")).alias("run_at"), *DEFAULT_OUTPUT_COLS)


def rebuild_missing_history(
    spark: SparkSession,
    runs: DataFrame,
    configs: DataFrame,
    config_name: str,
    events: DataFrame,
    arrivals: DataFrame,
    resolve_path: Callable[[str], str] = lambda p: p,
) -> DataFrame:
    """Write the snapshots that runs of a configuration never wrote, each as it would have looked at its run time.

    The configuration must be one of the default report. Returns the rows of all missing
    snapshots with their ``run_at``. A whole snapshot that is found in its folder stays as it
    is, so a stopped rebuild can be run again; a partly written folder is an error.
    """
    # One row per run that failed: control data.
    missing = [(r.run_at, resolve_path(r.history_path)) for r in missing_snapshots(runs, configs, config_name).collect()]
    reports = scratch_path(spark, "rebuilt-reports")
    found = reports_as_of(events, arrivals, [run_at for run_at, _ in missing])
    found.withColumn("run", F.col("run_at").cast("string")).repartition("run", "datehour").write.partitionBy("run").parquet(reports)
    stored = spark.read.schema(found.withColumn("run", F.lit("")).schema).parquet(reports)
    for run_at, path in sorted(missing):
        if not complete(spark, path):
            snapshot = stored.where(F.col("run") == str(run_at)).select(*DEFAULT_OUTPUT_COLS)
            sort_by_keys(snapshot, DEFAULT_GROUPBY_KEY).write.mode("errorifexists").parquet(path)
    return stored.drop("run")
