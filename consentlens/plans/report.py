"""The consent report job.

    hour folders of JSON events -> lower-case column names -> read the consent flag from the token
      -> keep the latest copy per event id -> six metrics per (hour, site, country)
      -> sort -> choose output columns -> preview + Parquet history + current CSV

Everything up to publishing is one lazy DataFrame plan; Spark reads the input
once (with the explicit event schema), shuffles on the event id to deduplicate,
aggregates with map-side partial aggregation and range-sorts only the small
aggregated table.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from consentlens.functions.token import decode_token, has_consent
from consentlens.operators.columns import require_columns, select_output_columns
from consentlens.operators.dedup import keep_latest
from consentlens.operators.metrics import CONSENT, METRIC_COLUMNS, grouped_consent_metrics, key_column_name
from consentlens.sinks.history import normalize_root
from consentlens.sinks.publish import check_current_path, publish_report
from consentlens.sources.hour_lines import read_events, read_hour_lines
from consentlens.sources.json_events import read_event_folders

# Grouping keys and output columns of the default report.
DEFAULT_GROUPBY_KEY = ("datehour", "domain", "user.country")
DEFAULT_OUTPUT_COLS = (
    "datehour",
    "domain",
    "user_country",
    "pageviews",
    "pageviews_with_consent",
    "consents_asked",
    "consents_given",
    "consents_given_with_consent",
    "avg_pageviews_per_user",
)
# Columns a delivered event must have.
EVENT_COLUMNS = ("id", "datetime", "domain", "type", "user")
_TOKEN, _CHECKSUM = "__token", "__checksum"


def latest_events(
    events: DataFrame,
    user_members: Collection[str] | None = None,
    other_columns: Collection[str] | None = None,
    consent: bool = False,
    then: Sequence[str] = (),
) -> DataFrame:
    """One row per event id: the copy with the greatest ``datetime`` text.

    Only what the caller reads enters the shuffle: the event fields, the hour
    folder, the named members of ``user`` (no ``user`` column for an empty list)
    and the named other columns; None takes all. ``consent`` adds the consent
    flag, so that callers which need only the flag leave the token behind. If the
    token is read too, the flag is taken from the surviving copies alone.

    Copies tied on time are ordered by the columns ``then``, greatest first, site, type, visitor, hour folder, the
    token's checksum and other columns, in this order whichever of them are read:
    narrow and wide results agree on the survivor, and no token is parsed for it.
    """
    members = _user_members(events, user_members)
    token = "token" in members
    latest = keep_latest(narrow_events(events, user_members, other_columns, consent and not token), ["id"], ["datetime", *then])
    if token:
        if consent:
            latest = latest.withColumn(CONSENT, has_consent(F.col(_TOKEN)))
        latest = latest.withColumn("user", _user_struct(
            [F.col(_TOKEN).alias("token") if m == "token" else F.col(f"user.{m}") for m in members]))
    kept = [c for c in events.columns if c in latest.columns and c != CONSENT]
    return latest.select(*kept, *([CONSENT] if consent else []))


def narrow_events(
    events: DataFrame,
    user_members: Collection[str] | None = None,
    other_columns: Collection[str] | None = None,
    consent: bool = False,
) -> DataFrame:
    """What :func:`latest_events` moves of every delivered row, in the order that decides between copies tied on time."""
    require_columns(events, EVENT_COLUMNS)
    members = _user_members(events, user_members)
    others = [c for c in events.columns if c not in (*EVENT_COLUMNS, "datehour")
              and (other_columns is None or c in other_columns)]
    token = "token" in members
    columns = [F.col(c) for c in ("id", "datetime", "domain", "type")]
    if members:
        columns.append(_user_struct([F.col(f"user.{m}") for m in members if m != "token"]))
    if "datehour" in events.columns:
        columns.append(F.col("datehour"))
    if consent or token:
        columns.append(F.substring(F.md5(F.col("user.token").cast("binary")), 1, 8).alias(_CHECKSUM))
    if consent:
        columns.append(has_consent(F.col("user.token")).alias(CONSENT))
    if token:
        columns.append(F.col("user.token").alias(_TOKEN))
    return events.select(*columns, *others)


def _user_members(events: DataFrame, wanted: Collection[str] | None) -> list[str]:
    return [m for m in events.schema["user"].dataType.names if wanted is None or m in wanted]


def _user_struct(members: list[Column]) -> Column:
    return F.when(F.col("user").isNotNull(), F.struct(*members)).alias("user")


def prepare_events(events: DataFrame, then: Sequence[str] = ()) -> DataFrame:
    """Latest copy per event id plus ``user_token``, the decoded consent token.

    Only surviving rows are decoded in full. ``then`` is as in :func:`latest_events`.
    """
    return latest_events(events, then=then).withColumn("user_token", decode_token(F.col("user.token")))


def with_consent_flag(events: DataFrame, name: str = CONSENT) -> DataFrame:
    """Add the consent predicate as a boolean column (never null)."""
    return events.withColumn(name, has_consent(F.col("user.token")))


def survivors_with_consent(events: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Deduplicated events with the consent flag, the input of every metric.

    Of the visitor they hold country and id, and whatever the dotted paths in
    ``keys`` name besides (``user.token``, ``user``, other columns).
    """
    members = {"country", "id"} | {k.split(".")[1] for k in keys if k.startswith("user.")}
    return latest_events(events, None if "user" in keys else members, key_roots(keys), consent=True)


def key_roots(keys: Sequence[str]) -> list[str]:
    """Top-level columns that dotted grouping keys read (``user.country`` reads ``user``)."""
    return [k.split(".", 1)[0] for k in keys if isinstance(k, str)]


def sort_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Ascending sort on the (renamed) keys, nulls first, text by code point."""
    return df.orderBy(*[F.col(key_column_name(k)).asc_nulls_first() for k in keys])


def consent_report(
    events: DataFrame, groupby_key: Sequence[str] = DEFAULT_GROUPBY_KEY, sort: bool = True
) -> DataFrame:
    """Six consent metrics per group of ``groupby_key`` over delivered events.

    Deduplication is global (the hour is not part of the event key), null keys
    form groups, and ``datehour`` is the delivery folder, never the event time.
    """
    survivors = survivors_with_consent(events, [k for k in groupby_key if isinstance(k, str)])
    report = grouped_consent_metrics(survivors, list(groupby_key))
    return sort_by_keys(report, groupby_key) if sort else report


@dataclass(frozen=True)
class ReportConfig:
    """Parameters of one report run."""

    input_path: str
    hist_path: str
    current_path: str
    groupby_key: tuple[str, ...] = DEFAULT_GROUPBY_KEY
    output_cols: tuple[str, ...] = DEFAULT_OUTPUT_COLS
    name: str = "default"


def run_report(
    spark: SparkSession,
    config: ReportConfig,
    run_time: datetime | None = None,
    events: DataFrame | None = None,
    show: bool = True,
) -> DataFrame:
    """Run the whole report job once and return the published rows.

    ``events`` defaults to the hour folders under ``config.input_path``. The
    report is computed once and published to the console preview, a new history
    snapshot named by ``run_time`` (default: now, UTC) and the replaced current
    folder. A rerun reads all input again, so late copies that moved events
    between hours are always reflected.
    """
    run_time = run_time or datetime.now(timezone.utc).replace(tzinfo=None)
    check_current_path(config.current_path, config.input_path, config.hist_path)
    if events is None:
        events = read_event_folders(spark, config.input_path)
    report = select_output_columns(consent_report(events, config.groupby_key), list(config.output_cols))
    published = publish_report(report, normalize_root(config.hist_path), config.current_path, run_time, show)
    shown = [k for k in config.groupby_key if key_column_name(k) in config.output_cols]
    return sort_by_keys(spark.read.parquet(published.history_path), shown)


def raw_feeds_report(spark: SparkSession, roots: Sequence[str], quarantine_path: str) -> DataFrame:
    """The default report over the raw hour folders of several feeds.

    Lines that aren't events go to the quarantine table (source_file, reason,
    line), which must not exist yet, and never change the report. An event
    delivered by several feeds counts once.
    """
    events, rejected = read_events(read_hour_lines(spark, *roots))
    rejected.write.mode("errorifexists").parquet(quarantine_path)
    return consent_report(events, DEFAULT_GROUPBY_KEY)


def republish_current(spark: SparkSession, history_path: str, current_path: str) -> None:
    """Rebuild the current extract from an existing history snapshot."""
    from consentlens.sinks.current import overwrite_current_csv

    overwrite_current_csv(spark.read.parquet(history_path), current_path)


__all__ = [
    "DEFAULT_GROUPBY_KEY",
    "DEFAULT_OUTPUT_COLS",
    "METRIC_COLUMNS",
    "ReportConfig",
    "consent_report",
    "latest_events",
    "prepare_events",
    "raw_feeds_report",
    "republish_current",
    "run_report",
    "sort_by_keys",
    "survivors_with_consent",
    "with_consent_flag",
]
