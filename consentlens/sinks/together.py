"""History and current published in one step.

Each run writes its history snapshot and its own folder of the current extract, which readers
don't see yet. One small marker file, created last, publishes both: readers take the newest run
that has a marker. After a stop the run is simply completed, from its snapshot if that is whole.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from consentlens.plans.arrivals import complete, file_system
from consentlens.sinks.current import overwrite_current_csv, read_current_csv
from consentlens.sinks.history import snapshot_path

_NAME = "%Y%m%dT%H%M%S"


def _current(root: str, run_time: datetime) -> str:
    return f"{root}/current/{run_time.strftime(_NAME)}"


def write_snapshot(report: DataFrame, root: str, run_time: datetime) -> str:
    """The first half of a run: its history snapshot, hidden from readers. A whole one is kept, a partial one replaced."""
    path = snapshot_path(f"{root}/hist", run_time)
    if not complete(report.sparkSession, path):
        report.write.mode("overwrite").parquet(path)
    return path


def publish_together(report: DataFrame, root: str, run_time: datetime) -> None:
    """Publish a report under ``root``, or complete a run that stopped; a published run stays as it is."""
    spark = report.sparkSession
    if run_time in published_runs(spark, root):
        return
    snapshot = spark.read.schema(report.schema).parquet(write_snapshot(report, root, run_time))
    overwrite_current_csv(snapshot, _current(root, run_time))
    fs, marker = file_system(spark, f"{root}/published/{run_time.strftime(_NAME)}")
    fs.create(marker, True).close()


def published_runs(spark: SparkSession, root: str) -> list[datetime]:
    """Run times that readers may see, oldest first."""
    fs, path = file_system(spark, f"{root}/published")
    names = [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []
    return sorted(datetime.strptime(name, _NAME) for name in names if not name.startswith("."))


def read_published(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The newest published report, from history and from the current extract."""
    runs = published_runs(spark, root)
    if not runs:
        raise FileNotFoundError(f"nothing is published under {root}")
    history = spark.read.parquet(snapshot_path(f"{root}/hist", runs[-1]))
    return history, read_current_csv(spark, _current(root, runs[-1]), history.schema)
