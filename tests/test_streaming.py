"""Streaming versions: report, first-arrival dedup, watermarked counts and partner ingest."""

from __future__ import annotations

import os
import tempfile
from consentlens.streaming.hourly import STATE_PARTITIONS, read_hourly_counts, start_hourly_counts
from consentlens.streaming.ingest import read_ingested_events, read_quarantine, start_partner_ingest
from tests.conftest import EVENT_DDL, event, events_df


def _write_file(spark, df, folder, name, mtime):
    path = os.path.join(folder, name)
    df.coalesce(1).write.parquet(path)
    for f in os.listdir(path):
        os.utime(os.path.join(path, f), (mtime, mtime))


def _batches(spark):
    # Made-up deliveries in three files; e1's later copy arrives in the third.
    return [
        events_df(spark, [event("e1", "2024-03-01 10:00:00", datehour="2024-03-01-10"),
                          event("e2", "2024-03-01 10:05:00", "consent.asked", datehour="2024-03-01-10")]),
        events_df(spark, [event(None, "2024-03-01 10:06:00", datehour="2024-03-01-10"),
                          event("e3", "2024-03-01 11:00:00", "consent.given", datehour="2024-03-01-11")]),
        events_df(spark, [event("e1", "2024-03-01 10:00:03", datehour="2024-03-01-11"),
                          event("e2", "2024-03-01 10:05:00", "consent.asked", datehour="2024-03-01-10")]),
    ]


def _stream(spark, folder):
    return spark.readStream.schema(EVENT_DDL).option("maxFilesPerTrigger", 1).parquet(f"{folder}/*/")


def test_hourly_counts_drop_rows_behind_the_watermark(spark):
    out = tempfile.mkdtemp(prefix="run-")
    # One file per micro-batch. A row is dropped when its time is older than the watermark of the
    # previous batch (the latest time seen before it, minus two hours).
    files = [
        [event(f"a{i}", "2024-03-01 10:00:00") for i in range(3)],
        [event("b1", "2024-03-01 14:00:00"), event("b2", "2024-03-01 10:30:00"), event("b3", "2024-03-01 18:00:00")],
        [event("c1", "2024-03-01 10:45:00"), event("c2", "2024-03-01 20:00:00")],
        # By now the previous watermark is 16:00: the 10:50 row is dropped.
        [event("d1", "2024-03-01 23:30:00"), event("d2", "2024-03-01 10:50:00")],
    ]
    for i, rows in enumerate(files):
        _write_file(spark, events_df(spark, rows), f"{out}/in", f"f{i}", 1_600_000_000 + i)
    start_hourly_counts(_stream(spark, f"{out}/in"), f"{out}/out", f"{out}/ckpt").awaitTermination()
    got = {r.event_hour: r.events for r in read_hourly_counts(spark, f"{out}/out").collect()}
    # Hours that the final watermark (21:30) has not closed are there too; with the dropped row, these are all ten.
    assert got == {"2024-03-01-10": 5, "2024-03-01-14": 1, "2024-03-01-18": 1, "2024-03-01-20": 1, "2024-03-01-23": 1}


def test_hourly_counts_keep_their_small_state_in_few_partitions(spark):
    out = tempfile.mkdtemp(prefix="run-")
    _write_file(spark, events_df(spark, [event("a", "2024-03-01 10:00:00")]), f"{out}/in", "f0", 1_600_000_000)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    start_hourly_counts(_stream(spark, f"{out}/in"), f"{out}/out", f"{out}/ckpt").awaitTermination()
    assert len([name for name in os.listdir(f"{out}/ckpt/state/0") if name.isdigit()]) == STATE_PARTITIONS < int(before)
    assert spark.conf.get("spark.sql.shuffle.partitions") == before


def test_partner_ingest_lands_each_line_once(spark):
    out = tempfile.mkdtemp(prefix="run-")
    schema = "source_file string, line_no bigint, line string"
    # Made-up raw lines: two good, one cut off.
    a = spark.createDataFrame([("partner_events/datehour=2024-03-01-10/p.json", 1, '{"id":"e1"}'),
                               ("partner_events/datehour=2024-03-01-10/p.json", 2, '{"id":')], schema)
    b = spark.createDataFrame([("partner_events/datehour=2024-03-01-11/q.json", 1, '{"ID":"e2"}')], schema)
    _write_file(spark, a, f"{out}/in", "f0", 1_600_000_000)

    def stream():
        return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{out}/in/*/")

    start_partner_ingest(stream(), f"{out}/ingest", f"{out}/ckpt").awaitTermination()
    _write_file(spark, b, f"{out}/in", "f1", 1_600_000_001)
    start_partner_ingest(stream(), f"{out}/ingest", f"{out}/ckpt").awaitTermination()
    events = sorted((r.id, r.datehour) for r in read_ingested_events(spark, f"{out}/ingest").collect())
    assert events == [("e1", "2024-03-01-10"), ("e2", "2024-03-01-11")]
    assert [r.reason for r in read_quarantine(spark, f"{out}/ingest").collect()] == ["not_json"]
