"""Balanced shards by sampled splitters.

Texts are ordered by their hash, and all copies of a text are placed as one. A sample
in which a text's chance grows with the size of its copies gives the quantiles that cut
this order into ranges of about equal weight; a range that still got too many texts is
divided again. Exact weights of the ranges then place every text, so that the shards'
sizes differ by little whatever the sample was. Texts too large to serve as filling are
placed first, one by one. Only a text whose copies outweigh a whole shard is divided.
"""

from __future__ import annotations

import heapq
import json
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from consentlens.session import materialize

#: Texts that a range should hold, and rows that one task should number; overfull ranges are divided by it.
RANGE_ROWS = 50_000
#: Bounds of the number of ranges, and sampled keys for each.
LEAST_RANGES, MOST_RANGES, SAMPLED = 16, 1024, 50
#: A text counts as large from this part of a shard on, so there are at most so many times the shards.
LARGE_PART = 100
#: Pieces into which the copies of a text can be divided, at least.
PIECES = 1024


def _splitters(units: DataFrame, total: int, count: int) -> list[tuple[int, int]]:
    """``count`` - 1 quantiles of (key, unit) by weight, from a sample of about SAMPLED * ``count`` units."""
    chance = F.col("weight") * F.lit(SAMPLED * count / max(total, 1))
    drawn = F.shiftrightunsigned(F.xxhash64("unit", "key"), 11) / F.lit(float(1 << 53)) < chance
    sample = sorted(map(tuple, units.where(drawn).select("key", "unit").collect()))
    return [sample[len(sample) * i // count] for i in range(1, count)] if sample else []


def _range(splitters: list[tuple[int, int]]) -> Column:
    """The number of splitters at or below a unit, looked up in two steps."""
    if not splitters:
        return F.lit(0)
    step = math.isqrt(len(splitters)) + 1
    bound = lambda s: F.struct(F.lit(s[0]).cast("long").alias("key"), F.lit(s[1]).cast("long").alias("unit"))
    own = F.struct("key", "unit")
    below = lambda bounds: F.size(F.filter(bounds, lambda b: b <= own))
    groups = [splitters[i:i + step] for i in range(0, len(splitters), step)]
    group = F.greatest(below(F.array(*[bound(g[0]) for g in groups])) - 1, F.lit(0))
    return group * step + below(F.get(F.array(*[F.array(*map(bound, g)) for g in groups]), group))


def _placed(units: DataFrame, total: int, count: int, shards: int) -> DataFrame:
    """Units of (key, unit, weight) with their ``range``, its ``part`` and the ``shard``."""
    # Large units go one by one to the shard with the least so far; the others fill up what is left.
    share = total / shards
    large = (F.col("weight") > 1) & (F.col("weight") * LARGE_PART > share)
    filled = [(0, s) for s in range(shards)]
    placed = []
    for key, unit, weight in units.where(large).select("key", "unit", "weight").orderBy(F.desc("weight"), "key", "unit").collect():
        least, shard = heapq.heappop(filled)
        heapq.heappush(filled, (least + weight, shard))
        placed.append({"key": key, "unit": unit, "shard": shard})
    room = [max(0.0, share - w) for w, _ in sorted(filled, key=lambda x: x[1])]
    rest = total - sum(w for w, _ in filled)
    ends = [rest * sum(room[:s + 1]) / max(sum(room), 1) for s in range(shards - 1)]

    ranges = min(MOST_RANGES, max(LEAST_RANGES, math.ceil(count / RANGE_ROWS)))
    small = units.where(~large)
    small = small.withColumn("range", _range(_splitters(small, rest, ranges)))
    counts = dict(small.groupBy("range").count().collect())
    parts = F.get(F.array(*[F.lit(math.ceil(counts.get(i, 1) / (2 * RANGE_ROWS))) for i in range(ranges)]), F.col("range"))
    small = small.withColumn("part", F.pmod(F.xxhash64("key", "unit"), parts).cast("int"))

    bucket = Window.partitionBy("range", "part").orderBy("key", "unit")
    before = Window.orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)
    starts = small.groupBy("range", "part").agg(F.sum("weight").alias("weight")).select(
        "range", "part", F.coalesce(F.sum("weight").over(before), F.lit(0)).alias("start"))
    middle = F.col("start") + F.col("up_to") - F.col("weight") / 2
    shard = sum((F.when(middle >= end, 1).otherwise(0) for end in ends), F.lit(0))
    small = small.withColumn("up_to", F.sum("weight").over(bucket)).join(starts, ["range", "part"]).select(
        "key", "unit", "range", "part", shard.cast("int").alias("shard"))
    alone = F.from_json(F.lit(json.dumps(placed)), "array<struct<key: long, unit: long, shard: int>>")
    return small.union(units.sparkSession.range(1).select(F.inline(alone)).select("key", "unit", F.lit(-1), F.lit(0), "shard"))


def assign_shards(docs: DataFrame, shards: int = 8, law: str = "bytes", doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row of ``docs`` as (doc_id, size, text_crc32, law, shard, slot), without its text.

    Under the law ``bytes`` the shards' sizes are nearly equal and equal texts share a
    shard, unless their copies together exceed an even share of all bytes. Under
    ``rows`` row counts differ by at most one, so equal texts can be divided where a
    shard ends. ``size`` is the text's UTF-8 length plus one (null counts as empty),
    ``slot`` numbers a shard's rows from 0 without gaps. Repeated rows and rows
    without an id are placed like any others.
    """
    data = F.coalesce(F.col(text), F.lit("")).cast("binary")
    size = F.octet_length(data).cast("long") + 1
    rows = materialize(docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("doc_id"), size.alias("size"),
        F.crc32(data).alias("text_crc32"), F.xxhash64(data).alias("key"),
        (size if law == "bytes" else F.lit(1).cast("long")).alias("weight")))
    count, total = rows.agg(F.count("*"), F.coalesce(F.sum("weight"), F.lit(0))).first()

    # Copies of a text meet in pieces of bounded size, however many there are.
    piece = F.pmod(F.xxhash64("row"), F.lit(max(PIECES, math.ceil(count / RANGE_ROWS)))) if law == "bytes" else F.col("row")
    rows = rows.withColumn("piece", piece)
    pieces = materialize(rows.groupBy("key", "piece").agg(F.sum("weight").alias("weight"), F.count("*").alias("rows")))
    unit = F.col("piece")
    if law == "bytes":
        heavy = pieces.groupBy("key").agg(F.sum("weight").alias("weight")).where(F.col("weight") > total / shards)
        unit = F.when(F.col("key").isin([key for key, _ in heavy.collect()]), unit).otherwise(F.lit(-1))
    pieces = pieces.withColumn("unit", unit)
    units = materialize(pieces.groupBy("key", "unit").agg(F.sum("weight").alias("weight")))
    placed = materialize(pieces.join(_placed(units, total, count, shards), ["key", "unit"]).select("key", "piece", "rows", "range", "part", "shard"))

    earlier = Window.partitionBy("shard").orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)
    first = placed.groupBy("range", "part", "shard").agg(F.sum("rows").alias("rows")).select(
        "range", "part", "shard", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("first"))
    within = Window.partitionBy("range", "part", "shard").orderBy("key", "piece")
    starts = placed.withColumn("up_to", F.sum("rows").over(within)).join(first, ["range", "part", "shard"]).select(
        "key", "piece", "shard", (F.col("first") + F.col("up_to") - F.col("rows")).alias("start"))
    number = F.row_number().over(Window.partitionBy("key", "piece").orderBy("row"))
    return rows.join(starts, ["key", "piece"]).select(
        "doc_id", "size", "text_crc32", F.lit(law).alias("law"), "shard", (F.col("start") + number - 1).cast("long").alias("slot"))
