"""Parsing the partner feed as its lines stream in.

Every line is parsed once and written by one streaming query to a Parquet
file sink, partitioned by ``kind``: ``event`` rows carry the typed event
fields, ``quarantine`` rows the reason a line was rejected. The file sink
commits each micro-batch in its metadata log, and readers of the folder see
only committed files, so every line lands exactly once across restarts and
nothing written earlier is ever removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from consentlens.functions.jsonline import EVENT_FIELDS, USER_FIELDS
from consentlens.sources.partner_feed import EVENT_COLUMNS, PARSED, datehour_of_file, parse_partner_lines

KIND = "kind"


def ingest_rows(lines: DataFrame) -> DataFrame:
    """One output row per input line: event fields for accepted lines, the reason for the others."""
    p = F.col(PARSED)
    reason = p.getField("reason")
    return parse_partner_lines(lines).select(
        "source_file",
        "line_no",
        *[p.getField(f).alias(f) for f in EVENT_FIELDS],
        *[p.getField(f"user_{f}").alias(f"user_{f}") for f in USER_FIELDS],
        datehour_of_file("source_file").alias("datehour"),
        reason.alias("reason"),
        F.when(reason.isNull(), F.lit("event")).otherwise(F.lit("quarantine")).alias(KIND),
    )


def start_partner_ingest(
    lines: DataFrame, output_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start parsing a stream of raw partner lines into the ingest folder."""
    writer = (
        ingest_rows(lines)
        .writeStream.format("parquet")
        .option("path", output_path)
        .option("checkpointLocation", checkpoint)
        .partitionBy(KIND)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_ingested_events(spark: SparkSession, output_path: str) -> DataFrame:
    """The events table of an ingest folder (committed files only)."""
    df = spark.read.parquet(output_path)
    return df.filter(F.col(KIND) == F.lit("event")).select(*EVENT_COLUMNS)


def read_quarantine(spark: SparkSession, output_path: str) -> DataFrame:
    """The quarantined lines of an ingest folder, with their reason."""
    df = spark.read.parquet(output_path)
    return df.filter(F.col(KIND) == F.lit("quarantine")).select("source_file", "line_no", "reason")
