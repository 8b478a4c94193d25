"""The partner feed: raw JSON Lines text, parsed into typed events.

Each input row is one text line with its file and line number. Lines are
parsed once (see :mod:`consentlens.functions.jsonline`); accepted lines become
events with lower-cased field names and line provenance, every other line is
quarantined with its reason, so no line is lost silently and none is both.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from consentlens.functions.jsonline import EVENT_FIELDS, USER_FIELDS, parse_lines

PARSED = "__parsed"
EVENT_COLUMNS = (
    "source_file",
    "line_no",
    *EVENT_FIELDS,
    *[f"user_{f}" for f in USER_FIELDS],
    "datehour",
)


def datehour_of_file(source_file: Column | str = "source_file") -> Column:
    """The hour folder value after ``datehour=`` in a file path (null when absent)."""
    c = F.col(source_file) if isinstance(source_file, str) else source_file
    return F.nullif(F.regexp_extract(c, r"datehour=([^/]*)", 1), F.lit(""))


def parse_partner_lines(lines: DataFrame) -> DataFrame:
    """Lines with their parse result in one struct column."""
    return lines.select("source_file", "line_no", parse_lines(F.col("line")).alias(PARSED))


def accepted_events(parsed: DataFrame) -> DataFrame:
    """Accepted lines as typed events (repeated lines give repeated rows)."""
    p = F.col(PARSED)
    return parsed.filter(p.getField("reason").isNull()).select(
        "source_file",
        "line_no",
        *[p.getField(f).alias(f) for f in EVENT_FIELDS],
        *[p.getField(f"user_{f}").alias(f"user_{f}") for f in USER_FIELDS],
        datehour_of_file("source_file").alias("datehour"),
    )


def quarantined_lines(parsed: DataFrame) -> DataFrame:
    """Lines that cannot become events, with the reason."""
    reason = F.col(PARSED).getField("reason")
    return parsed.filter(reason.isNotNull()).select("source_file", "line_no", reason.alias("reason"))


def as_events(parsed: DataFrame, datehour: Column | None = None) -> DataFrame:
    """Accepted lines in the shape of delivered events (``user`` as a struct), ready for the report.

    The hour folder is taken from the file's path unless ``datehour`` is given.
    """
    p = F.col(PARSED)
    user = F.when(
        p.getField("user_is_object"),
        F.struct(*[p.getField(f"user_{f}").alias(f) for f in USER_FIELDS]),
    )
    return parsed.filter(p.getField("reason").isNull()).select(
        *[p.getField(f).alias(f) for f in EVENT_FIELDS],
        user.alias("user"),
        (datehour_of_file("source_file") if datehour is None else datehour).alias("datehour"),
        "source_file",
    )


def _names(parsed: DataFrame) -> DataFrame:
    p = F.col(PARSED)
    zipped = F.arrays_zip(
        p.getField("name_fields").alias("field"),
        p.getField("name_spellings").alias("spelling"),
        p.getField("name_types").alias("json_type"),
    )
    return parsed.filter(p.getField("reason").isNull()).select(F.explode(zipped).alias("n"))


def key_spelling_counts(parsed: DataFrame) -> DataFrame:
    """How each field name is spelled across accepted lines."""
    return _names(parsed).groupBy(F.col("n.field").alias("field"), F.col("n.spelling").alias("spelling")).agg(
        F.count(F.lit(1)).alias("lines")
    )


def inferred_field_types(parsed: DataFrame) -> DataFrame:
    """JSON value types found per field across accepted lines."""
    return _names(parsed).groupBy(F.col("n.field").alias("field"), F.col("n.json_type").alias("json_type")).agg(
        F.count(F.lit(1)).alias("lines")
    )


def ingest_partner_feed(lines: DataFrame, events_path: str, quarantine_path: str) -> None:
    """Parse once; write accepted events partitioned by hour folder and the quarantine table.

    Both outputs must not exist yet: an ingest never replaces earlier output.
    """
    parsed = parse_partner_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        accepted_events(parsed).write.mode("errorifexists").partitionBy("datehour").parquet(events_path)
        quarantined_lines(parsed).write.mode("errorifexists").parquet(quarantine_path)
    finally:
        parsed.unpersist()
