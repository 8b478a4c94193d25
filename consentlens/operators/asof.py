"""What was last known before a row, and what stands beside it, without a window per key.

A visitor or site may hold a large share of all rows, so no task may need all rows of a
key. Rows are range-sorted and numbered (:mod:`consentlens.operators.positions`); a row
meets its neighbour in an equi-join on the position, and the last known value travels as
a running maximum over fixed-size buckets of positions (:mod:`consentlens.operators.sessions`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from consentlens.operators.positions import with_positions
from consentlens.operators.sessions import bucket_size, prefix_max


def last_known(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], value: str, out: str,
               bucket_rows: int | None = None) -> DataFrame:
    """Add ``out``: the last ``value`` that isn't null among the rows of the same keys up to this one.

    An as-of join of two tables is their union, with ``value`` filled on the side
    that is looked up. Null keys are values like any other. Rows tied in ``order``
    stand in any order; aggregate them first where it matters.
    """
    positioned = with_positions(df, [*keys, *order], "__pos")
    key = F.struct(*keys)
    seen = F.when(F.col(value).isNotNull(), F.struct("__pos", key.alias("key"), F.col(value).alias("value")))
    rows = bucket_rows or bucket_size(positioned, "__pos")
    known = prefix_max(positioned.withColumn("__seen", seen), "__pos", "__seen", "__last", rows)
    return known.withColumn(out, F.when(F.col("__last.key").eqNullSafe(key), F.col("__last.value"))).drop("__pos", "__seen", "__last")


def beside(positioned: DataFrame, pos: str, keys: Sequence[str], columns: Sequence[str], step: int, out: str) -> DataFrame:
    """Add ``out``: a struct of the columns of the row ``step`` positions on, null where that has other keys or doesn't exist.

    ``positioned`` comes from :func:`with_positions`, sorted by the keys first.
    """
    other = positioned.select((F.col(pos) - step).alias(pos), F.struct(*keys).alias("__keys"), F.struct(*columns).alias("__other"))
    same = F.col("__keys").eqNullSafe(F.struct(*keys))
    return positioned.join(other, pos, "left").withColumn(out, F.when(same, F.col("__other"))).drop("__keys", "__other")
