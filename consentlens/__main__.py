"""Run the consent report job from the command line.

    python -m consentlens --input /data/events/ --hist /data/metrics/hist/ --current /data/metrics/current/
    spark-submit --py-files consentlens.zip consentlens/__main__.py --input ... --hist ... --current ...

Settings can also come from a JSON file (any Hadoop path) with the keys
``input_path``, ``hist_path``, ``current_path`` and optionally ``groupby_key``
and ``output_cols``; command-line values override it.
"""

from __future__ import annotations

import argparse
import json
from datetime import datetime

from pyspark.sql import SparkSession

from consentlens.plans.report import DEFAULT_GROUPBY_KEY, DEFAULT_OUTPUT_COLS, ReportConfig, run_report
from consentlens.sources.json_events import EVENT_SCHEMA


def _settings(spark: SparkSession, path: str | None) -> dict:
    if not path:
        return {}
    text = "\n".join(r.value for r in spark.read.text(path).collect())
    return json.loads(text)


def parse_args(argv: list[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="consentlens", description="Run the consent report job once.")
    parser.add_argument("--config", help="JSON settings file")
    parser.add_argument("--input", help="root of the datehour=... JSON Lines folders")
    parser.add_argument("--hist", help="history root; snapshots go to <root>year=/month=/day=/HHMMSS")
    parser.add_argument("--current", help="current extract folder, replaced by the run")
    parser.add_argument("--keys", help="comma-separated grouping keys, dotted paths allowed")
    parser.add_argument("--output-cols", help="comma-separated output columns")
    parser.add_argument("--run-time", help="run time yyyy-MM-ddTHH:MM:SS (default: now, UTC)")
    parser.add_argument("--infer-schema", action="store_true", help="infer the event schema instead of the fixed one")
    return parser.parse_args(argv)


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = parse_args(argv)
    spark = spark or SparkSession.builder.appName("consentlens-report").getOrCreate()
    settings = _settings(spark, args.config)

    def pick(arg, key, default=None):
        return arg if arg is not None else settings.get(key, default)

    keys = args.keys.split(",") if args.keys else settings.get("groupby_key", list(DEFAULT_GROUPBY_KEY))
    cols = args.output_cols.split(",") if args.output_cols else settings.get("output_cols", list(DEFAULT_OUTPUT_COLS))
    config = ReportConfig(
        input_path=pick(args.input, "input_path"),
        hist_path=pick(args.hist, "hist_path"),
        current_path=pick(args.current, "current_path"),
        groupby_key=tuple(keys),
        output_cols=tuple(cols),
    )
    missing = [n for n in ("input_path", "hist_path", "current_path") if not getattr(config, n)]
    if missing:
        raise SystemExit(f"missing settings: {', '.join(missing)}")
    from consentlens.sources.json_events import read_event_folders

    events = read_event_folders(spark, config.input_path, None if args.infer_schema else EVENT_SCHEMA)
    run_time = datetime.fromisoformat(args.run_time) if args.run_time else None
    run_report(spark, config, run_time=run_time, events=events)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
