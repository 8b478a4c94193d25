"""Deduplication of delivered events.

An event can be delivered more than once: exact repeats, later redeliveries in
another hour folder, and copies that tie on time but differ in content. The
report keeps one whole row per event id. The key is the id alone (never the
hour), so a later copy in another folder moves the event out of the earlier
hour. All null ids form one key.

Ordering is by the text of the order columns, compared by code point. For
``"desc"`` (keep the latest) a null order value is lowest and loses; for
``"asc"`` (keep the earliest) a null value is also lowest and therefore wins.
Remaining ties are broken by the other columns in schema order (a struct
member by member), ascending with nulls first, so repeated actions and
recomputed tasks agree on the survivor and the choice can be stated in SQL.

Plan shape: ``Sort -> WindowGroupLimit(partial) -> Exchange(key) -> Sort ->
WindowGroupLimit(final) -> Window -> Filter``. The partial limit runs before
the shuffle, so an id replayed millions of times ships at most one row per map
task. Callers that need only some columns select them first, which keeps the
shuffle narrow.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from consentlens.operators.positions import sorted_rows

_RANK = "__duplicate_rank"
_DIRECTIONS = ("asc", "desc")


def _order_columns(order_cols: Sequence[str], direction: str) -> list[Column]:
    if direction not in _DIRECTIONS:
        raise ValueError(f"direction must be one of {_DIRECTIONS}, got {direction!r}")
    if direction == "desc":
        return [F.col(c).desc_nulls_last() for c in order_cols]
    return [F.col(c).asc_nulls_first() for c in order_cols]


def _check_columns(df: DataFrame, cols: Sequence[str]) -> None:
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"unknown columns {missing}; the table has {df.columns}")


def tie_break_columns(df: DataFrame, exclude: Sequence[str]) -> list[Column]:
    """The columns not in ``exclude``, ascending with nulls first.

    A struct compares member by member (nulls first), after a null struct. It
    is ordered as a whole so its members are not shuffled a second time as
    separate sort keys.
    """
    return [F.col(f.name).asc_nulls_first() for f in df.schema.fields if f.name not in exclude]


def deduplicate(
    df: DataFrame,
    keys: Sequence[str] = ("id",),
    order_cols: Sequence[str] = ("datetime",),
    direction: str = "desc",
) -> DataFrame:
    """Keep one whole row per key: the latest (``desc``) or earliest (``asc``).

    The schema is unchanged. Exact repeats collapse to one row; among differing
    rows tied on the order columns, the survivor is the least by the remaining
    columns (see :func:`tie_break_columns`).
    """
    _check_columns(df, [*keys, *order_cols])
    columns = df.columns
    window = Window.partitionBy(*keys).orderBy(
        *_order_columns(order_cols, direction), *tie_break_columns(df, [*keys, *order_cols])
    )
    return df.withColumn(_RANK, F.row_number().over(window)).filter(F.col(_RANK) == 1).select(*columns)


def keep_latest(df: DataFrame, keys: Sequence[str] = ("id",), order_cols: Sequence[str] = ("datetime",)) -> DataFrame:
    """Latest copy per key (null order values lowest)."""
    return deduplicate(df, keys, order_cols, "desc")


def keep_earliest(df: DataFrame, keys: Sequence[str] = ("id",), order_cols: Sequence[str] = ("datetime",)) -> DataFrame:
    """Earliest copy per key (null order values lowest, so they win)."""
    return deduplicate(df, keys, order_cols, "asc")


def rank_within_key(
    df: DataFrame,
    key: str = "id",
    order_cols: Sequence[str] = ("datetime",),
    direction: str = "desc",
    rank_col: str = "rank",
) -> DataFrame:
    """Number every row 1, 2, ... within its key (nulls one key), by the order columns.

    Unlike a ``row_number`` window over the key, no key is ever held by a single
    task: the rows are range-sorted by (key, order, input position), so a key
    holding a third of the table spreads over many partitions. Rows are numbered
    within (partition, key); only the key that a partition takes over from the
    ones before it needs an offset, which is one small row per partition.
    Rows tied on the order columns take consecutive numbers in input order.
    """
    _check_columns(df, [key, *order_cols])
    seq, row, part = "__input_seq", "__row", "__part"
    sort_cols = [F.col(key).asc_nulls_first(), *_order_columns(order_cols, direction), F.col(seq).asc()]
    rows = sorted_rows(df.withColumn(seq, F.monotonically_increasing_id()), sort_cols, row, part)

    # The last key of each partition (nulls sort first, so it is null only if all are) and its rows there.
    last = rows.groupBy(part).agg(F.max(key).alias("__last"))
    tails = (
        rows.select(part, key).join(F.broadcast(last), part).filter(F.col(key).eqNullSafe(F.col("__last")))
        .groupBy(part, "__last").agg(F.count(F.lit(1)).alias("__rows"))
    )
    # Summed over the partitions that end with the same key, and handed to the next partition.
    summed = tails.withColumn("__rows", F.sum("__rows").over(Window.partitionBy("__last").orderBy(part)))
    following = Window.orderBy(part)
    taken_over = summed.select(
        part, F.lag("__last").over(following).alias("__open"), F.lag("__rows", 1, 0).over(following).alias("__before")
    )

    local = F.row_number().over(Window.partitionBy(part, key).orderBy(row))
    before = F.when(F.col(key).eqNullSafe(F.col("__open")), F.col("__before")).otherwise(0)
    return (
        rows.withColumn("__local", local).join(F.broadcast(taken_over), part)
        .select(*df.columns, (F.col("__local") + before).cast("int").alias(rank_col))
    )
