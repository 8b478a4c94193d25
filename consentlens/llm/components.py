"""Connected components of a link table, computed with joins and aggregations.

Links never reach the driver. Tasks first replace their own links by a forest
of stars, which shortens long chains; then two alternating steps run until the
table no longer changes: each node points its larger neighbours at its smallest
one, then its smaller neighbours. In the end every node points at the smallest
node of its component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from consentlens.llm.shipping import ship_package
from consentlens.session import materialize

#: Links held by a task at once while it replaces them by stars.
FOREST_LINKS = 1_000_000


def star_forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes of the links (a[i], b[i]) and, for each, the smallest node connected to it."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = at[: len(a)], at[len(a):]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, root[left], low)
        np.minimum.at(new, root[right], low)
        while (new != (jumped := new[new])).any():
            new = jumped
        if (new == root).all():
            return nodes, nodes[root]
        root = new


def _stars(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    held: list[pd.DataFrame] = []
    rows = 0
    for batch in batches:
        held.append(batch)
        rows += len(batch)
        if rows >= FOREST_LINKS:
            yield _star_rows(held)
            held, rows = [], 0
    if rows:
        yield _star_rows(held)


def _star_rows(held: list[pd.DataFrame]) -> pd.DataFrame:
    links = pd.concat(held)
    node, root = star_forest(links["a"].to_numpy(), links["b"].to_numpy())
    return pd.DataFrame({"a": node, "b": root})[node != root]


def connected_components(links: DataFrame) -> DataFrame:
    """Nodes of ``links`` (a long, b long) as (node, root), root being the component's smallest node.

    Links may repeat, point either way or join a node to itself. Nodes that no
    link joins to another one are left out, and so are links with a null end.
    """
    ship_package(links.sparkSession)
    edges = materialize(
        links.where("a <> b").select(F.greatest("a", "b").cast("long").alias("a"), F.least("a", "b").cast("long").alias("b"))
        # The shuffle also keeps the tasks that find links from running two Python workers each.
        .distinct().mapInPandas(_stars, "a long, b long").distinct())
    state = _state(edges)
    while state[0]:
        edges = materialize(_smaller_neighbours(_larger_neighbours(edges)))
        before, state = state, _state(edges)
        if state == before:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _larger_neighbours(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("b", "a"))
    low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _smaller_neighbours(edges: DataFrame) -> DataFrame:
    low = edges.groupBy("a").agg(F.min("b").alias("low"))
    moved = edges.join(low, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(low.select("a", F.col("low").alias("b"))).distinct()
