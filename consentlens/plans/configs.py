"""Report configurations and the run log: validation, configured runs, restarts.

A configuration names the grouping keys (dotted paths into the event), the
output columns, the event root, the history root and the current folder. The
checks are column expressions over the configuration table; running the
configured reports loops over the (small, bounded) list of valid enabled
configurations on the Spark driver, one report after another in one session,
with the deduplicated events computed once and reused.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta, timezone

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from consentlens.operators.metrics import METRIC_COLUMNS, grouped_consent_metrics
from consentlens.operators.columns import select_output_columns
from consentlens.plans.report import sort_by_keys, survivors_with_consent
from consentlens.sinks.history import normalize_root, snapshot_path
from consentlens.sinks.publish import publish_report

# Grouping keys a configuration may use: top-level event fields and user members.
ALLOWED_KEYS = (
    "id",
    "datetime",
    "domain",
    "type",
    "datehour",
    "source_file",
    "user",
    "user.country",
    "user.id",
    "user.token",
)


def _with_slash(c: Column) -> Column:
    return F.when(c.endswith("/"), c).otherwise(F.concat(c, F.lit("/")))


def _history_path() -> Column:
    """Snapshot folder of a run, from its configuration's ``hist_path`` and its ``started_at``."""
    return F.concat(
        _with_slash(F.col("hist_path")), F.date_format("started_at", "'year='yyyy'/month='MM'/day='dd'/'HHmmss")
    )


def _overlaps(a: Column, b: Column) -> Column:
    return a.startswith(b) | b.startswith(a)


def config_problems() -> Column:
    """Sorted list of problem codes of a configuration row (empty when valid)."""
    keys = F.col("groupby_key")
    outputs = F.col("output_cols")
    allowed_keys = F.array(*[F.lit(k) for k in ALLOWED_KEYS])
    key_names = F.transform(keys, lambda k: F.regexp_replace(k, r"\.", "_"))
    allowed_outputs = F.array_union(key_names, F.array(*[F.lit(m) for m in METRIC_COLUMNS]))
    cur = _with_slash(F.col("current_path"))
    checks = {
        "unknown_key": F.exists(keys, lambda k: ~F.array_contains(allowed_keys, k)),
        "repeated_key": F.size(F.array_distinct(keys)) < F.size(keys),
        "unknown_output": F.exists(outputs, lambda c: ~F.array_contains(allowed_outputs, c)),
        "repeated_output": F.size(F.array_distinct(outputs)) < F.size(outputs),
        "current_overlaps": _overlaps(cur, _with_slash(F.col("input_path")))
        | _overlaps(cur, _with_slash(F.col("hist_path"))),
    }
    flagged = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(code)) for code, cond in checks.items()])
    return F.array_sort(F.array_compact(flagged))


def validate_report_configs(configs: DataFrame) -> DataFrame:
    """Every configuration (enabled or not) with its list of problems."""
    checked = configs.select("config_name", config_problems().alias("problems"))
    return checked.select("config_name", (F.size("problems") == 0).alias("valid"), "problems")


def history_snapshot_paths(runs: DataFrame, configs: DataFrame) -> DataFrame:
    """History folder of every run that wrote history, and whether two runs share one.

    The join key is the configuration name; the configuration table is small and
    Spark's size-checked broadcast picks it up without a forced hint.
    """
    wrote = runs.filter(F.col("wrote_history") == F.lit(True)).select("run_id", "config_name", "started_at")
    joined = wrote.join(configs.select("config_name", "hist_path"), "config_name")
    with_path = joined.select("run_id", "config_name", _history_path().alias("history_path"))
    per_path = with_path.groupBy("history_path").agg(F.count(F.lit(1)).alias("__runs"))
    return with_path.join(per_path, "history_path").select(
        "run_id", "config_name", "history_path", (F.col("__runs") > 1).alias("collides")
    )


def missing_snapshots(runs: DataFrame, configs: DataFrame, config_name: str) -> DataFrame:
    """Snapshots that runs of a configuration should have written and no run wrote: (run_at, history_path).

    ``run_at`` is the start of the run in whole seconds, which name the folder; runs
    with the same folder share one snapshot.
    """
    unwritten = runs.where((F.col("config_name") == config_name) & ~F.coalesce("wrote_history", F.lit(False)))
    run_at = F.substring(F.col("started_at").cast("string"), 1, 19).cast("timestamp_ntz")
    expected = unwritten.join(configs.select("config_name", "hist_path"), "config_name").select(
        run_at.alias("run_at"), _history_path().alias("history_path")).distinct()
    return expected.join(history_snapshot_paths(runs, configs), "history_path", "left_anti").select("run_at", "history_path")


def resume_stopped_runs(runs: DataFrame) -> DataFrame:
    """Configurations whose last run did not succeed, with the restart action.

    ``publish_current`` when that run wrote history but not current (the
    snapshot can be republished); otherwise ``rerun``.
    """
    last = runs.groupBy("config_name").agg(
        F.max(F.struct("started_at", "run_id", "status", "wrote_history", "wrote_current")).alias("r")
    )
    unfinished = last.filter(F.col("r.status") != F.lit("succeeded")).select(
        "config_name", F.col("r.run_id").alias("run_id"), F.col("r.status").alias("status"),
        F.col("r.wrote_history").alias("wrote_history"), F.col("r.wrote_current").alias("wrote_current"),
    )
    action = F.when(
        (F.col("wrote_history") == F.lit(True)) & ~F.coalesce(F.col("wrote_current"), F.lit(False)),
        F.lit("publish_current"),
    ).otherwise(F.lit("rerun"))
    return unfinished.select("config_name", "run_id", "status", action.alias("action"))


def run_configured_reports(
    spark: SparkSession,
    configs: DataFrame,
    read_events: Callable[[str], DataFrame],
    run_time: datetime | None = None,
    resolve_path: Callable[[str], str] = lambda p: p,
    show: bool = False,
) -> DataFrame:
    """Run the report once for every enabled, valid configuration.

    Returns one row per configuration: ``outcome`` is ``skipped`` (disabled),
    ``invalid`` (a validation problem) or ``ran``, with the report's row count
    for those that ran. Configurations sharing an event root share one
    deduplicated, persisted event set, narrowed to the event fields and the
    columns their keys read. A failing configuration does not stop
    the others; once they are done, an error names those that failed.

    Each run is named by its own start time (``run_time`` for the first when
    given). Two configurations sharing a history root never reuse a snapshot
    name within one invocation: a later run takes at least the next second.
    """
    checked = configs.join(validate_report_configs(configs), "config_name")
    # The configuration table is control data of a handful of rows.
    rows = checked.select(
        "config_name", "enabled", "valid", "groupby_key", "output_cols", "input_path", "hist_path", "current_path"
    ).collect()
    runnable = [r for r in rows if r["enabled"] and r["valid"]]
    results = []
    failures: list[tuple[str, Exception]] = []
    prepared: dict[str, DataFrame] = {}
    last_run: dict[str, datetime] = {}
    try:
        for row in sorted(rows, key=lambda r: r["config_name"]):
            if not row["enabled"]:
                results.append((row["config_name"], "skipped", None))
                continue
            if not row["valid"]:
                results.append((row["config_name"], "invalid", None))
                continue
            source = row["input_path"]
            hist_root = normalize_root(resolve_path(row["hist_path"]))
            started = (run_time or datetime.now(timezone.utc).replace(tzinfo=None)).replace(microsecond=0)
            if hist_root in last_run and started <= last_run[hist_root]:
                started = last_run[hist_root] + timedelta(seconds=1)
            last_run[hist_root] = started
            try:
                if source not in prepared:
                    # Keep only the columns that the configurations reading this source group by.
                    readers = [r for r in runnable if r["input_path"] == source]
                    wanted = sorted({key for r in readers for key in r["groupby_key"]})
                    prepared[source] = survivors_with_consent(read_events(source), wanted).persist(
                        StorageLevel.MEMORY_AND_DISK
                    )
                keys = list(row["groupby_key"])
                report = sort_by_keys(grouped_consent_metrics(prepared[source], keys), keys)
                report = select_output_columns(report, list(row["output_cols"]))
                published = publish_report(report, hist_root, resolve_path(row["current_path"]), started, show)
                count = spark.read.parquet(published.history_path).count()
                results.append((row["config_name"], "ran", count))
            except Exception as error:  # the other configurations still run
                failures.append((row["config_name"], error))
    finally:
        for df in prepared.values():
            df.unpersist()
    if failures:
        raise RuntimeError("reports failed: " + "; ".join(f"{name}: {error}" for name, error in failures)) from failures[0][1]
    return spark.createDataFrame(results, "config_name string, outcome string, report_rows bigint")


__all__ = [
    "ALLOWED_KEYS",
    "config_problems",
    "history_snapshot_paths",
    "missing_snapshots",
    "resume_stopped_runs",
    "resume_runs",
    "run_configured_reports",
    "snapshot_path",
    "validate_report_configs",
]


def resume_runs(
    spark: SparkSession,
    runs: DataFrame,
    configs: DataFrame,
    read_events: Callable[[str], DataFrame],
    run_time: datetime | None = None,
    resolve_path: Callable[[str], str] = lambda p: p,
) -> DataFrame:
    """Carry out the restart decisions of :func:`resume_stopped_runs`.

    ``publish_current``: the stopped run's history snapshot replaces the
    current extract, so current catches up with history without recomputing.
    If that snapshot is not complete on storage, the configuration is rerun
    instead. ``rerun``: the configuration runs again over all input (when it
    is enabled and valid). Returns ``config_name``, ``action`` and ``outcome``
    (``republished``, ``ran``, ``invalid`` or ``skipped``).
    """
    from consentlens.plans.report import republish_current
    from consentlens.session import path_exists

    decisions = resume_stopped_runs(runs).join(runs.select("run_id", "started_at"), "run_id")
    decisions = decisions.join(configs.select("config_name", "hist_path", "current_path"), "config_name", "left")
    # One row per configuration with an unfinished last run: control data.
    rows = decisions.select("config_name", "action", _history_path().alias("snapshot"), "current_path").collect()
    results, rerun = [], []
    for row in sorted(rows, key=lambda r: r["config_name"]):
        snapshot = resolve_path(row["snapshot"]) if row["snapshot"] else None
        if row["action"] == "publish_current" and snapshot and path_exists(spark, f"{snapshot}/_SUCCESS"):
            republish_current(spark, snapshot, resolve_path(row["current_path"]))
            results.append((row["config_name"], row["action"], "republished"))
        else:
            rerun.append(row)
    if rerun:
        names = [r["config_name"] for r in rerun]
        ran = run_configured_reports(
            spark, configs.filter(F.col("config_name").isin(names)), read_events, run_time, resolve_path
        )
        outcomes = {r["config_name"]: r["outcome"] for r in ran.collect()}
        results += [(r["config_name"], r["action"], outcomes.get(r["config_name"], "skipped")) for r in rerun]
    return spark.createDataFrame(results, "config_name string, action string, outcome string")
