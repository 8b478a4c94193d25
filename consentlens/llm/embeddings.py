"""Near-duplicate vectors by an exact range join in a metric space.

Unit vectors with a cosine of at least ``similarity`` lie within a fixed distance
of each other. Pivots divide the space into cells: a vector is at home in the cell
of its nearest pivot. By the triangle inequality, a vector can have a partner in
another cell only if it lies near the border between the two pivots; such vectors
are copied there. Each cell then compares its home vectors with all its vectors,
independently of the others. Copies of one vector take part once, with their count.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from consentlens.llm.components import connected_components, star_forest
from consentlens.llm.shipping import ship_package
from consentlens.session import materialize

#: Home vectors that a cell has on average, as far as MAX_PIVOTS allows.
CELL_VECTORS = 4096
#: Pivots are broadcast, so their number has a bound.
MAX_PIVOTS = 4096
#: Vectors compared with a block of home vectors at once.
BLOCK = 1024
#: Single precision finds candidates with this much room; double precision decides.
ROUNDING = 1e-4


def _units(vectors: pd.Series) -> np.ndarray:
    found = np.stack([np.asarray(v, dtype=np.float64) for v in vectors])
    found /= np.abs(found).max(axis=1, keepdims=True)  # keeps squares of very large or small parts finite
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def _pivots(distinct: DataFrame, count: int, total: int, size: int) -> np.ndarray:
    """At most ``count`` sampled unit vectors of ``size`` parts."""
    chosen = (distinct.where(F.size("vector") == size).where(F.abs(F.xxhash64("id")) % total < 2 * count)
              .select("vector").limit(count).toPandas())
    return _units(chosen["vector"]) if len(chosen) else np.eye(1, size)


def _with_cells(distinct: DataFrame, pivots: np.ndarray, reach: float) -> DataFrame:
    """Each vector once for its home cell and once for every cell in which it may have a partner."""
    shared = distinct.sparkSession.sparkContext.broadcast(pivots)
    apart = distinct.sparkSession.sparkContext.broadcast(
        np.sqrt(np.maximum(0, 2 - 2 * np.clip(pivots @ pivots.T, -1, 1))))

    @F.pandas_udf("array<int>")
    def cells(vectors: pd.Series) -> pd.Series:
        near = _units(vectors) @ shared.value.T
        home = near.argmax(axis=1)
        # Half the difference of squared distances to both pivots, over the distance between the pivots.
        border = near[np.arange(len(near)), home][:, None] - near
        inside = border <= (reach + 1e-9) * apart.value[home] + 1e-9
        inside[np.arange(len(near)), home] = False
        return pd.Series([np.concatenate([[h], np.flatnonzero(x)]).astype(np.int32) for h, x in zip(home, inside)])

    return distinct.withColumn("cells", cells("vector")).select(
        "id", "copies", "vector", F.posexplode("cells").alias("rank", "cell")).withColumn("home", F.expr("rank = 0")).drop("rank")


def _compare(similarity: float):
    """A function over rows sorted by (cell, home first) that yields links and the number of partners of home vectors."""

    def linked(ids, units, other_ids, others, copies) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        partners, a, b, single = np.zeros(len(ids), dtype=np.int64), [], [], units.astype(np.float32)
        for start in range(0, len(other_ids), BLOCK):
            part = slice(start, start + BLOCK)
            rough = single @ others[part].T.astype(np.float32) >= similarity - ROUNDING
            rows, columns = np.flatnonzero(rough.any(axis=1)), np.flatnonzero(rough.any(axis=0))
            if len(rows):
                close = units[rows] @ others[part][columns].T >= similarity
                close &= ids[rows][:, None] != other_ids[part][columns]
                partners[rows] += close @ copies[part][columns]
                i, j = np.nonzero(close)
                if len(i):
                    node, root = star_forest(ids[rows][i], other_ids[part][columns][j])
                    a.append(node[node != root])
                    b.append(root[node != root])
        return partners, np.concatenate(a or [ids[:0]]), np.concatenate(b or [ids[:0]])

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
        """Runs of rows of one cell and kind: (cell, home, ids, unit vectors, copies)."""
        for batch in batches:
            if len(batch):
                units = _units(batch["vector"])
                ids, copies = batch["id"].to_numpy(), batch["copies"].to_numpy()
                run = (batch["cell"].to_numpy() * 2 + ~batch["home"].to_numpy()).astype(np.int64)
                edges = [0, *(np.flatnonzero(np.diff(run)) + 1), len(run)]
                for x, y in zip(edges, edges[1:]):
                    yield run[x] // 2, run[x] % 2 == 0, ids[x:y], units[x:y], copies[x:y]

    def rows(ids, partners, a, b) -> pd.DataFrame:
        return pd.DataFrame({"a": np.concatenate([ids, a]), "b": pd.array([None] * len(ids) + b.tolist(), dtype="Int64"),
                             "partners": np.concatenate([partners, np.zeros(len(a), dtype=np.int64)])})

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cell, homes = None, []
        for at, home, ids, units, copies in blocks(batches):
            if at != cell:
                cell, homes = at, []
            if home:
                for own_ids, own, own_copies in homes:
                    yield rows(ids, *linked(ids, units, own_ids, own, own_copies))
                    yield rows(own_ids, *linked(own_ids, own, ids, units, copies))
                homes.append((ids, units, copies))
                yield rows(ids, *linked(ids, units, ids, units, copies))
            else:
                for own_ids, own, _ in homes:
                    yield rows(own_ids, *linked(own_ids, own, ids, units, copies))

    return compare


def near_duplicate_vectors(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding",
                           similarity: float = 0.95) -> DataFrame:
    """Every row of ``vectors`` as (vec_id, n_links, component_id, kept).

    ``n_links`` counts the other rows whose cosine with this one is at least
    ``similarity``; ``component_id`` is the smallest id that chains of such links
    reach; ``kept`` marks the one row per group to keep. Null, empty and zero
    vectors, those with null or non-finite parts, and vectors of different
    lengths have no links between them. A row without links is its own component.
    Repeated rows are rows of their own and link with each other. A row without
    an id counts as a partner of others and takes their component; without
    partners its component is null, and it is never kept.
    """
    ship_package(vectors.sparkSession)
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(embedding).cast("array<double>").alias("vector"))
    usable = F.coalesce(F.exists("vector", lambda x: x != 0) & F.forall(
        "vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf)), F.lit(False))
    marked = materialize(rows.select("vec_id", F.when(usable, F.col("vector")).alias("vector")))
    distinct = materialize(marked.where("vector is not null").groupBy("vector")
                           .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
                           .select(F.monotonically_increasing_id().alias("id"), "*"))

    found = None
    for size, total in distinct.groupBy(F.size("vector")).count().collect():  # one row for each length of vectors
        own = distinct.where(F.size("vector") == size)
        pivots = _pivots(own, min(MAX_PIVOTS, math.ceil(total / CELL_VECTORS)), total, size)
        cells = _with_cells(own, pivots, math.sqrt(2 - 2 * similarity))
        part = (cells.repartition("cell").sortWithinPartitions("cell", F.desc("home"))
                .mapInPandas(_compare(similarity), "a long, b long, partners long"))
        found = part if found is None else found.union(part)
    if found is None:
        return _unlinked(marked).select("*", F.col("vec_id").isNotNull().alias("kept"))

    found = materialize(found.where("b is not null or partners > 0"))
    partners = found.groupBy("a").agg(F.sum("partners").alias("partners"))
    roots = connected_components(found.where("b is not null").select("a", "b"))
    classes = (distinct.join(partners, F.col("id") == F.col("a"), "left").join(roots, F.col("id") == F.col("node"), "left")
               .select("vector", "first_id", F.coalesce("root", "id").alias("root"),
                       (F.coalesce("partners", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    smallest = classes.groupBy("root").agg(F.min("first_id").alias("component_id"))
    linked = marked.join(classes.join(smallest, "root").select("vector", "n_links", "component_id"), "vector")
    return (linked.select("vec_id", "n_links", "component_id").union(_unlinked(marked.where("vector is null")))
            .select("*", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)).alias("kept")))


def _unlinked(rows: DataFrame) -> DataFrame:
    return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
