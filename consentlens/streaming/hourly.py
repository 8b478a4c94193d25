"""Events per event-time hour on a stream, with a watermark for late rows.

Rows whose time cannot be read are dropped. The watermark trails the latest
event time seen by two hours; Spark drops a row whose time is older than the
watermark reached at the end of the previous micro-batch, so the drop lags the
watermark by one batch. Each batch writes the new counts of the hours it changed,
so hours that are still open show up too; readers take the latest count of an hour.

The state is one row per open hour. It is kept in few partitions, as each of them is
loaded and stored again with every micro-batch, however small it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from consentlens.functions.events import DATETIME_FORMAT, is_valid_datetime

#: Partitions of the state of a new stream; a restarted one keeps the number it began with.
STATE_PARTITIONS = 4
_PARTITIONS_CONF = "spark.sql.shuffle.partitions"


def hourly_counts(events: DataFrame, watermark: str = "2 hours") -> DataFrame:
    """Counts of events per one-hour event-time window."""
    t = F.when(is_valid_datetime("datetime"), F.to_timestamp(F.col("datetime"), DATETIME_FORMAT))
    timed = events.select(t.alias("event_time")).filter(F.col("event_time").isNotNull())
    counts = timed.withWatermark("event_time", watermark).groupBy(F.window("event_time", "1 hour")).agg(
        F.count(F.lit(1)).alias("events")
    )
    return counts.select(
        F.date_format(F.col("window.start"), "yyyy-MM-dd-HH").alias("event_hour"),
        F.col("window.start").alias("hour_start"),
        "events",
    )


def start_hourly_counts(
    events: DataFrame, output_path: str, checkpoint: str, watermark: str = "2 hours", available_now: bool = True
) -> StreamingQuery:
    """Write the counts of changed hours to a Parquet folder, to be read with :func:`read_hourly_counts`."""

    def append(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("append").parquet(output_path)

    writer = (
        hourly_counts(events, watermark)
        .writeStream.foreachBatch(append)
        .option("checkpointLocation", checkpoint)
        .outputMode("update")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    # A stream takes the session's settings over when it starts.
    conf = events.sparkSession.conf
    before = conf.get(_PARTITIONS_CONF)
    conf.set(_PARTITIONS_CONF, str(min(STATE_PARTITIONS, int(before))))
    try:
        return writer.start()
    finally:
        conf.set(_PARTITIONS_CONF, before)


def read_hourly_counts(spark: SparkSession, output_path: str) -> DataFrame:
    """The latest count of each hour.

    Counts only grow, so the greatest is the latest, and a batch written again
    after a restart changes nothing.
    """
    return spark.read.parquet(output_path).groupBy("event_hour", "hour_start").agg(F.max("events").alias("events"))
