"""The best documents for each of many queries, by pruned inner products.

A document is a vector with one impact for each term, a query one with the terms' weights,
and a score their inner product. Documents are ordered by the length of their vectors and
dealt to buckets. The Cauchy-Schwarz inequality rules out whole buckets for a query whose
best documents so far are better than any of the bucket can be. Inside a bucket the
greatest value of each coordinate bounds what a query's terms can add, so only documents
with its more telling terms are looked at, and only those whose bound reaches the best so
far are scored in full, in integers.

Documents are only ever compared with queries, never with each other; each task keeps its
best few for each query, and these are merged in two steps.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from consentlens.llm.shipping import ship_package
from consentlens.session import materialize

#: Documents to return for each query.
TOP = 20
#: Queries, and bytes of their texts, that are searched together; more of them are searched in several passes.
PASS_QUERIES, PASS_BYTES = 2000, 32_000_000
#: Documents of a bucket.
BUCKET = 1024
#: Parts in which each query's candidates are merged first.
MERGE_PARTS = 64
#: Bounds computed in floating point are raised by this, so that rounding never rules out a document.
SLACK = 1 + 1e-9

# Letters, digits and everything beyond ASCII, in lower-cased UTF-8.
_TERM = re.compile(rb"[0-9a-z\x80-\xff]+")


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text; only A to Z are lower-cased."""
    return _TERM.findall(text.lower()) if text else []


def _frequencies(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``docs`` (doc_id, text as binary) as (doc_id, length, terms, counts), with the terms of the vocabulary (numbered from 1) only.

    Documents without any term are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.get
        for batch in batches:
            lengths, ends, ids, counts = [], [0], [], []
            for text in batch.column("text"):
                words = terms(text.as_py())
                found = Counter(filter(None, map(number, words)))
                ids += found.keys()
                counts += found.values()
                ends.append(len(ids))
                lengths.append(len(words))
            ends = pa.array(ends, pa.int32())
            rows = pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(lengths, pa.int64()), pa.ListArray.from_arrays(ends, pa.array(ids, pa.int32())),
                 pa.ListArray.from_arrays(ends, pa.array(counts, pa.int32()))], ["doc_id", "length", "terms", "counts"])
            yield rows.filter(pa.array([n > 0 for n in lengths], pa.bool_()))

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(counted, f"doc_id {kind}, length long, terms array<int>, counts array<int>")


class _Bucket:
    """Documents with vectors of similar length, by term."""

    def __init__(self, docs: np.ndarray, terms: np.ndarray, impacts: np.ndarray):
        order = np.lexsort((docs, terms))
        self.docs, self.impacts = docs[order], impacts[order]
        names, starts = np.unique(terms[order], return_index=True)
        ends = [*starts[1:].tolist(), len(terms)]
        tops = np.maximum.reduceat(self.impacts, starts).tolist() if len(starts) else []
        #: For each term where its documents begin and end, and its greatest impact.
        self.lists = {t: bounds for t, *bounds in zip(names.tolist(), starts.tolist(), ends, tops)}

    def scores(self, query: list[tuple[int, int]], enough: int, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that may score ``enough`` (0: anything above 0) and their exact scores."""
        held = sorted((weight * self.lists[t][2], weight, *self.lists[t][:2]) for t, weight in query if t in self.lists)
        # Terms that can't reach the score together only add to what the others find.
        rest = first = 0
        while first < len(held) and rest + held[first][0] < enough:
            rest += held[first][0]
            first += 1
        found = np.zeros(size, dtype=np.int64)
        for _, weight, start, end in held[first:]:
            found[self.docs[start:end]] += weight * self.impacts[start:end]
        docs = np.flatnonzero((found > 0) & (found + rest >= enough))
        if not len(docs):
            return docs, docs
        scores = found[docs]
        for _, weight, start, end in held[:first]:
            listed = self.docs[start:end]
            at = np.minimum(np.searchsorted(listed, docs), end - start - 1)
            scores += np.where(listed[at] == docs, weight * self.impacts[start:end][at], 0)
        return docs, scores


class _Search:
    """The best documents of a task for each query."""

    def __init__(self, queries: list[list[tuple[int, int]]], documents: int, words: int, top: int):
        self.queries, self.documents, self.words, self.top = queries, documents, words, top
        self.lengths = np.array([math.sqrt(sum(w * w for _, w in q)) for q in queries])
        self.best: list[list[tuple]] = [[] for _ in queries]
        self.enough = np.zeros(len(queries), dtype=np.int64)

    def add(self, batch: pa.RecordBatch) -> None:
        length = batch.column("length").to_numpy()
        sizes = np.diff(batch.column("terms").offsets.to_numpy())
        term, count = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
        owner = np.repeat(np.arange(len(sizes)), sizes)
        spread = 75 + 25 * length * self.documents // self.words
        impact = 1_000_000_000 * count // (1000 * count + 12 * spread[owner])
        norm = np.sqrt(np.bincount(owner, impact.astype(np.float64) ** 2, len(sizes)))
        longest = np.argsort(-norm, kind="stable")
        place = np.empty(len(sizes), dtype=np.int64)
        place[longest] = np.arange(len(sizes))
        order = np.argsort(place[owner], kind="stable")
        docs, term, impact = place[owner][order], term[order], impact[order]
        for start in range(0, len(sizes), BUCKET):
            end = min(start + BUCKET, len(sizes))
            reach = self.lengths * norm[longest[start]] * SLACK
            able = np.flatnonzero((reach >= self.enough) & (reach > 0)).tolist()
            if not able:
                continue
            part = slice(*np.searchsorted(docs, [start, end]))
            bucket = _Bucket(docs[part] - start, term[part], impact[part])
            for q in able:
                found, scores = bucket.scores(self.queries[q], int(self.enough[q]), end - start)
                if len(found):
                    self._keep(q, batch.column("doc_id"), longest[start + found], scores)

    def _keep(self, q: int, ids: pa.Array, rows: np.ndarray, scores: np.ndarray) -> None:
        if len(rows) > self.top:
            # Ties with the last one that can stay are told apart by their ids.
            likely = scores >= np.partition(scores, -self.top)[-self.top]
            rows, scores = rows[likely], scores[likely]
        # A missing id comes first, as in Spark's order.
        new = [(-score, i is not None, i) for score, i in zip(scores.tolist(), ids.take(pa.array(rows)).to_pylist())]
        self.best[q] = sorted(self.best[q] + new)[:self.top]
        if len(self.best[q]) == self.top:
            self.enough[q] = -self.best[q][-1][0]


def _pass(docs: DataFrame, items: list[tuple[int, bytes]], top: int) -> DataFrame:
    """The best documents (item, doc_id, score) of each task for the items (number, text)."""
    asked = {item: Counter(terms(text)) for item, text in items}
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*asked.values())), 1)}
    found = materialize(_frequencies(docs, vocabulary))
    documents, words = found.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    # One row for each term of the queries at most.
    holding = dict(found.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weight = {t: math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for t, n in holding.items()}
    queries: dict[int, list[tuple[int, int]]] = defaultdict(list)
    for item, counts in asked.items():
        queries[item] = [(t, n * weight[t]) for t, n in ((vocabulary[w], n) for w, n in counts.items()) if weight.get(t)]
    shared = docs.sparkSession.sparkContext.broadcast((list(queries), list(queries.values()), documents, words))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, wanted, documents, words = shared.value
        search, id_type = _Search(wanted, documents, words, top), None
        for batch in batches:
            id_type = batch.schema.field("doc_id").type
            search.add(batch)
        rows = [(number, i, -score) for number, best in zip(numbers, search.best) for score, _, i in best]
        if rows:
            item, ids, scores = zip(*rows)
            yield pa.RecordBatch.from_arrays([pa.array(item, pa.int64()), pa.array(ids, id_type), pa.array(scores, pa.int64())],
                                             ["item", "doc_id", "score"])

    return found.mapInArrow(searched, f"item long, doc_id {kind}, score long")


def rank_documents(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id",
                   item_text: str = "text", top: int = TOP) -> DataFrame:
    """For each item the ``top`` documents with the highest scores above 0: (item_id, rank, doc_id, score).

    A term weighs w = floor(1000 ln((2 N + 2) / (2 df + 1))) and adds w (10**9 tf div
    (1000 tf + 12 m)) for each time that the item has it, with m = 75 + 25 n N div L: N
    documents have L terms together, n the document itself. Equal scores go by doc_id.

    Null and empty texts have no terms: such documents are never found and not counted, such
    items have no rows. Repeated rows of an item are one item; different texts under one
    item_id are ranked apart, each from 1 on. Document rows that share an id are ranked one
    by one. The items' texts pass through the driver, at most PASS_BYTES or so at a time;
    for each such part the documents are read once more.
    """
    ship_package(docs.sparkSession)
    asked = items.select(F.col(item_id).alias("item_id"), F.col(item_text).cast("string").cast("binary").alias("text")).where(
        "octet_length(text) > 0").distinct().withColumn("item", F.xxhash64("item_id", "text"))
    count, size = asked.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    passes = max(1, math.ceil(count / PASS_QUERIES), math.ceil(size / PASS_BYTES))
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("binary").alias("text"))
    best = reduce(DataFrame.union, [
        _pass(rows, [(r["item"], bytes(r["text"])) for r in asked.where(F.pmod("item", F.lit(passes)) == i).collect()], top)
        for i in range(passes)])

    order = [F.desc("score"), F.asc_nulls_first("doc_id")]
    part = F.pmod(F.xxhash64("doc_id", "score"), F.lit(MERGE_PARTS))
    merged = best.withColumn("part", part).withColumn("rank", F.row_number().over(Window.partitionBy("item", "part").orderBy(*order)))
    ranked = merged.where(F.col("rank") <= top).withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(*order)))
    return ranked.where(F.col("rank") <= top).join(asked.select("item", "item_id"), "item").select("item_id", "rank", "doc_id", "score")
