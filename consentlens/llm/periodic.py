"""Stretches of a text in which the same words come again and again, with suffix trees.

A run is a longest stretch with a fixed period. Its period's least rotation is a Lyndon
word, the longest one that begins at that place in one of the two alphabetical orders,
so every place of a text gives one candidate for each order. How far a candidate goes on
repeating is the longest common extension of two places: to the right in the suffix tree
of the text, to the left in that of the text read backwards. Both trees are built by
Ukkonen's method; a walk through the tree turns common extensions into lowest common
ancestors, which a table of minima answers at once.

A run of ``times`` periods holds each of its words at least so often. Trees are therefore
built only for the pieces that are left when rarer words are taken as borders.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from consentlens.llm.shipping import ship_package

#: Words and periods that a run has at least.
LEAST_WORDS, LEAST_PERIODS = 6, 4
#: How often pieces are divided at rare words before they are taken as they are.
DIVISIONS = 8

RUNS = "runs array<struct<start: long, length: long, period: long>>, collapsed string"

_WORD = re.compile(r"[^\x20\x09-\x0D]+")


class SuffixTree:
    """Longest common extensions of any two places of a sequence of positive numbers."""

    def __init__(self, letters: Sequence[int]):
        text = [*letters, 0]
        order, low = _leaves(text, *_ukkonen(text))
        self.rank = np.empty(len(text), dtype=np.int64)
        self.rank[order] = np.arange(len(text))
        # Row k holds the minima of 2**k neighbouring values.
        self.minima = [np.array(low, dtype=np.int32)]
        while (width := 1 << len(self.minima)) <= len(text):
            last = self.minima[-1]
            self.minima.append(np.minimum(last[:-(width >> 1)], last[width >> 1:]))

    def extensions(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Number of equal letters from each place of ``one`` and its (different) partner in ``other`` on."""
        a, b = self.rank[one], self.rank[other]
        first, last = np.minimum(a, b) + 1, np.maximum(a, b)
        level = np.frexp((last - first + 1).astype(np.float64))[1] - 1
        found = np.empty(len(a), dtype=np.int64)
        for k in np.unique(level):
            at = level == k
            found[at] = np.minimum(self.minima[k][first[at]], self.minima[k][last[at] - (1 << int(k)) + 1])
        return found


def _ukkonen(text: list[int]) -> tuple[dict[int, int], list[int], list[int], list[int]]:
    """The suffix tree of a text with a unique last letter, in linear time.

    Returns the edges (node * alphabet + first letter -> child), where each node's edge
    begins and ends in the text, and the suffix of each leaf (-1 for inner nodes).
    """
    size, width = len(text), max(text) + 1
    edges: dict[int, int] = {}
    start, stop, link, suffix = [0], [0], [0], [-1]
    node = edge = length = open_suffixes = leaves = 0
    for i, letter in enumerate(text):
        unlinked = 0
        open_suffixes += 1
        while open_suffixes:
            if not length:
                edge = i
            key = node * width + text[edge]
            child = edges.get(key)
            if child is None:
                edges[key] = len(start)
                if unlinked:
                    link[unlinked] = node
                    unlinked = 0
            else:
                begin = start[child]
                whole = stop[child] - begin
                if length >= whole:
                    node, edge, length = child, edge + whole, length - whole
                    continue
                if text[begin + length] == letter:
                    length += 1
                    if unlinked:
                        link[unlinked] = node
                    break
                middle = len(start)
                start.append(begin)
                stop.append(begin + length)
                link.append(0)
                suffix.append(-1)
                start[child] = begin + length
                edges[key] = middle
                edges[middle * width + text[begin + length]] = child
                edges[middle * width + letter] = middle + 1
                if unlinked:
                    link[unlinked] = middle
                unlinked = middle
            start.append(i)
            stop.append(size)
            link.append(0)
            suffix.append(leaves)
            leaves += 1
            open_suffixes -= 1
            if node:
                node = link[node]
            elif length:
                length -= 1
                edge = i - open_suffixes + 1
    return edges, start, stop, suffix


def _leaves(text: list[int], edges: dict[int, int], start: list[int], stop: list[int], suffix: list[int]) -> tuple[list[int], list[int]]:
    """The suffixes in alphabetical order, each with the depth at which it leaves the one before it.

    These depths are the low points of an Euler tour between neighbouring leaves, all that
    lowest common ancestors of leaves need.
    """
    keys = np.fromiter(edges.keys(), dtype=np.int64, count=len(edges))
    sort = np.argsort(keys)[::-1]
    children = np.fromiter(edges.values(), dtype=np.int64, count=len(edges))[sort].tolist()
    parents = keys[sort] // (max(text) + 1)
    # Children stand by parent, the last parent first and each one's last letter first.
    bounds = np.searchsorted(-parents, -np.arange(len(start) + 1), side="right").tolist()
    order, low = [], []
    nodes, lows, depths = [0], [0], [0]
    while nodes:
        node, lowest, depth = nodes.pop(), lows.pop(), depths.pop()
        if suffix[node] >= 0:
            order.append(suffix[node])
            low.append(lowest)
            continue
        depth += stop[node] - start[node]
        below = children[bounds[node + 1]:bounds[node]]
        nodes += below
        lows += [depth] * (len(below) - 1)
        lows.append(lowest)
        depths += [depth] * len(below)
    return order, low


def _lyndon_ends(rank: list[int]) -> Iterator[tuple[int, int]]:
    """The place and end of the longest Lyndon word from each place on, in both alphabetical orders."""
    smaller: list[int] = []
    greater: list[int] = []
    for end, value in enumerate(rank):
        while smaller and rank[smaller[-1]] > value:
            yield smaller.pop(), end
        while greater and rank[greater[-1]] < value:
            yield greater.pop(), end
        smaller.append(end)
        greater.append(end)


def find_runs(letters: Sequence[int], times: int = LEAST_PERIODS, least: int = LEAST_WORDS) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) of at least ``times`` (2 or more) periods and ``least`` letters, by start and period."""
    size = len(letters)
    tree = SuffixTree(letters)
    places = np.array([*_lyndon_ends(tree.rank.tolist())], dtype=np.int64).reshape(-1, 2)
    places = places[places[:, 1] < size]
    right = tree.extensions(places[:, 0], places[:, 1]) if len(places) else np.empty(0, dtype=np.int64)
    period = places[:, 1] - places[:, 0]
    # The first root of a run begins within its first period, so all but two periods lie to the right of the second root.
    likely = right >= (times - 2) * period
    places, right, period = places[likely], right[likely], period[likely]
    if not len(places):
        return []
    backwards = SuffixTree(letters[::-1])
    left = backwards.extensions(size - places[:, 0], size - places[:, 1])
    length = left + period + right
    whole = length >= np.maximum(least, times * period)
    found = np.unique(np.stack([places[:, 0] - left, period, length], axis=1)[whole], axis=0)
    return [(start, length, period) for start, period, length in found.tolist()]


def _pieces(words: list[str], times: int, least: int) -> Iterator[tuple[int, int]]:
    """Stretches (start, end) outside which no run can lie, as some word of it would be too rare."""
    todo = [(0, len(words), 0)]
    while todo:
        start, end, division = todo.pop()
        piece = words[start:end]
        counts = Counter(piece)
        often = {word for word, count in counts.items() if count >= times}
        if not often:
            continue
        if len(often) == len(counts) or division == DIVISIONS:
            yield start, end
            continue
        border = start - 1
        for at in [*(i for i, word in enumerate(piece, start) if word not in often), end]:
            if at - border > least:
                todo.append((border + 1, at, division + 1))
            border = at


def text_runs(words: list[str], times: int = LEAST_PERIODS, least: int = LEAST_WORDS) -> list[tuple[int, int, int]]:
    """All runs of a list of words, by start and period; see :func:`find_runs`."""
    runs = []
    for start, end in _pieces(words, times, least):
        letters = pd.factorize(np.array(words[start:end], dtype=object))[0] + 1
        runs += [(start + at, length, period) for at, length, period in find_runs(letters.tolist(), times, least)]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapse(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    """The words joined by spaces, without those that stand in a run after its first period."""
    if not runs:
        return " ".join(words)
    change = np.zeros(len(words) + 1, dtype=np.int64)
    starts, lengths, periods = np.array(runs).T
    np.add.at(change, starts + periods, 1)
    np.add.at(change, starts + lengths, -1)
    return " ".join(words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist())


def periodic_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``runs``, array<struct<start, length, period>>, and ``collapsed``, the text with each run cut to one period.

    Runs have at least LEAST_WORDS words and LEAST_PERIODS periods, count words from 0 and
    stand by start, then period. Null and empty texts have none and collapse to an empty
    text. Every row is judged on its own, so repeated rows and ids don't matter; columns
    named ``runs`` or ``collapsed`` are replaced.
    """
    ship_package(docs.sparkSession)
    kept = [c for c in docs.columns if c not in ("runs", "collapsed")]
    run_type = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            all_runs, left = [], []
            for value in batch.column("__text"):
                words = _WORD.findall(value.as_py() or "")
                runs = text_runs(words)
                all_runs.append([{"start": s, "length": n, "period": p} for s, n, p in runs])
                left.append(collapse(words, runs))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(all_runs, run_type), pa.array(left, pa.string())],
                                             [*kept, "runs", "collapsed"])

    schema = StructType([*docs.select(kept).schema.fields, *StructType.fromDDL(RUNS)])
    return docs.select(*kept, F.col(text).alias("__text")).mapInArrow(found, schema)


def run_digests(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document its number of runs, the one with the most periods, and digests of all runs and of the collapsed text.

    Of runs with equally many periods the first counts, then the one with the shortest
    period; documents without runs have nulls there.
    """
    found = periodic_runs(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")))
    # Lengths and periods are below 2**31, so products compare exactly where quotients might not.
    more = lambda a, b: a["length"] * b["period"] > b["length"] * a["period"]
    top = F.aggregate("runs", F.get("runs", F.lit(0)), lambda best, run: F.when(more(run, best), run).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), top.alias("top"),
                        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")).select(
        "doc_id", "n_runs", "top.start", "top.length", "top.period",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
