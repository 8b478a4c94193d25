"""Toxic passages by maximum-scoring segments of token log-odds.

From labelled documents each word gets the log-odds of standing in a toxic one,
with a Dirichlet prior taken from all words with the same beginning, and these in
turn from the whole corpus. A linear scan over a text finds all maximal segments
of words whose scores outweigh those around them. How high the best segment of a
clean text of that length gets by chance follows an extreme-value law, which makes
segments of short and long texts comparable and gives the document's score.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from consentlens.llm.shipping import ship_package

#: At most about so many labelled documents are learned from; words in fewer of them have no score of their own.
TRAINING_DOCS, LEAST_DOCS = 50_000, 3
#: Words whose scores a task remembers at once.
REMEMBERED = 200_000
#: Documents that a prior is worth, and letters of a word's beginning.
PRIOR, STEM = 10, 4
#: What a word costs in a segment, so that only words above it begin one.
COST = 1.0
#: Chance segments expected in a text of its length, up to which a passage is significant.
EXPECTED = 0.01

_WORD = re.compile(r"\w+")


def _logit(p: float) -> float:
    return math.log(p / (1 - p))


@dataclass
class ToxicityModel:
    """Word scores, and the calibration of the best segment's score."""

    words: dict[str, float]
    stems: dict[str, float]
    decay: float = 1.0
    scale: float = 1.0
    offset: float = 0.0
    slope: float = 1.0

    def score(self, word: str) -> float:
        """Log-odds of a word; one that the model doesn't know has those of its beginning."""
        known = self.words.get(word)
        return known if known is not None else self.stems.get(word[:STEM], 0.0) if len(word) > STEM else 0.0

    def evidence(self, best: float, words: int) -> float:
        """Minus the logarithm of the number of segments this good that chance gives a clean text of that length."""
        return self.decay * best - math.log(self.scale * max(words, 1))

    def probability(self, evidence: float) -> float:
        """Chance that a document is toxic."""
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, self.offset + self.slope * evidence))))


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (first, end, score), in linear time.

    No segment can be made better by adding or removing words at its ends, and none overlap.
    """
    sums = np.concatenate([[0.0], np.cumsum(scores)])
    found: list[tuple[int, int, float, float, int]] = []  # first, end, sum before, sum at the end, last one with a lower start
    for i in np.flatnonzero(scores > 0).tolist():
        first, end, low, high = i, i + 1, sums[i], sums[i + 1]
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= low:
                j = found[j][4]
            if j < 0 or found[j][3] >= high:
                found.append((first, end, low, high, j))
                break
            first, low = found[j][0], found[j][2]
            del found[j:]
    return [(first, end, high - low) for first, end, low, high, _ in found]


class _Scores(dict):
    """Scores of words, less the cost of a word."""

    def __init__(self, model: ToxicityModel):
        super().__init__()
        self.model = model

    def __missing__(self, word: str) -> float:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = value = self.model.score(word) - COST
        return value


def _segments(text: str, scores: _Scores) -> tuple[list[tuple[int, int, float]], int]:
    words = _WORD.findall(text.lower())
    return maximal_segments(np.fromiter(map(scores.__getitem__, words), dtype=np.float64, count=len(words))), len(words)


def _labelled(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Labelled documents to learn from: (text, toxic, fold), a bounded sample if there are more than TRAINING_DOCS."""
    labels = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = TRAINING_DOCS / max(1, labels.count())
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003.0
    chosen = labels.where(draw < share).withColumn("fold", F.pmod(F.hash("doc_id"), F.lit(4)))
    return docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id").drop("doc_id")


def train(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learns from the labelled ones of ``docs`` (doc_id, text), with ``labels`` (doc_id, toxic 0 or 1).

    Three quarters of them give the word scores, the rest the calibration. Several
    labels of a document count as toxic if one is. Without labelled documents of
    both kinds nothing is held to be toxic.
    """
    ship_package(docs.sparkSession)
    sample = _labelled(docs, labels)

    def counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found: tuple[Counter, Counter] = (Counter(), Counter())
            for text, toxic in zip(batch["text"], batch["toxic"]):
                words = set(_WORD.findall(text.lower()))
                found[toxic > 0].update(words)
                found[toxic > 0].update({w[:STEM] + "*" for w in words if len(w) > STEM})
                found[toxic > 0][""] += 1
            names = [*(found[0].keys() | found[1].keys())]
            yield pd.DataFrame({"word": names, "clean": [found[0][w] for w in names], "toxic": [found[1][w] for w in names]})

    counted = (sample.where("fold > 0").mapInPandas(counts, "word string, clean long, toxic long").groupBy("word")
               .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")))
    # The sample's size bounds the number of words that so many of its documents use.
    kept = counted.where((F.col("clean") + F.col("toxic") >= LEAST_DOCS) | (F.col("word") == ""))
    rows = {r["word"]: (r["clean"], r["toxic"]) for r in kept.collect()}
    clean, toxic = rows.pop("", (0, 0))
    if not toxic or not clean:
        return ToxicityModel({}, {}, offset=-10.0, slope=0.0)
    base = toxic / (clean + toxic)
    share = lambda w, prior: (rows[w][1] + PRIOR * prior) / (sum(rows[w]) + PRIOR)
    stems = {w[:-1]: share(w, base) for w in rows if w[-1] == "*"}
    words = {w: _logit(share(w, stems.get(w[:STEM], base) if len(w) > STEM else base)) - _logit(base) for w in rows if w[-1] != "*"}
    model = ToxicityModel(words, {s: _logit(p) - _logit(base) for s, p in stems.items()})
    return _calibrated(model, sample.where("fold = 0"))


def _calibrated(model: ToxicityModel, sample: DataFrame) -> ToxicityModel:
    """Fits the extreme-value law to the best segments of clean documents, then chances to both kinds."""
    shared = sample.sparkSession.sparkContext.broadcast(model)

    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scores = _Scores(shared.value)
        for batch in batches:
            found = [_segments(text, scores) for text in batch["text"]]
            yield pd.DataFrame({"best": [max((s for _, _, s in segments), default=0.0) for segments, _ in found],
                                "words": [max(n, 1) for _, n in found], "toxic": (batch["toxic"] > 0).astype("int64")})

    rows = sample.mapInPandas(best, "best double, words long, toxic long").toPandas()
    clean = rows[rows["toxic"] == 0]
    if len(clean):
        top, words = clean["best"].to_numpy(), clean["words"].to_numpy()

        def fit(decay: float) -> tuple[float, float]:
            scale = len(top) / (words * np.exp(-decay * top)).sum()
            return np.sum(np.log(scale * words * decay) - decay * top - scale * words * np.exp(-decay * top)), scale

        model.decay = max(np.arange(0.2, 5, 0.05).tolist(), key=lambda decay: fit(decay)[0])
        model.scale = float(fit(model.decay)[1])
    evidence = np.array([model.evidence(b, n) for b, n in zip(rows["best"], rows["words"])])
    model.offset, model.slope = _logistic(evidence, rows["toxic"].to_numpy())
    return model


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Offset and slope of a logistic curve in which both kinds weigh the same; a weak prior keeps them finite."""
    if len(set(y.tolist())) < 2:
        return -3.0, 1.0
    weight = np.where(y == 1, 0.5 / y.sum(), 0.5 / (1 - y).sum()) * len(y)
    data, at = np.stack([np.ones_like(x), x - x.mean()], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(data @ at, -30, 30)))
        slope = data.T @ (weight * (y - p)) - 0.1 * at
        at = at + np.linalg.solve((data * (weight * p * (1 - p))[:, None]).T @ data + 0.1 * np.eye(2), slope)
    return float(at[0] - at[1] * x.mean()), float(at[1])


def score_documents(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``docs`` with toxicity: struct<score: double, passages: array<struct<start: int, end: int, evidence: double>>>.

    ``score`` is the chance that the whole text is toxic; ``passages`` lists every
    significant one by character positions (end exclusive). Null texts are empty,
    which score low and have none.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("score double, passages array<struct<start: int, end: int, evidence: double>>")
    def scored(texts: pd.Series) -> pd.DataFrame:
        model = shared.value
        scores, chances, passages = _Scores(model), [], []
        for text in texts:
            segments, words = _segments(text or "", scores)
            chances.append(model.probability(model.evidence(max((s for _, _, s in segments), default=0.0), words)))
            strong = [(a, b, model.evidence(s, words)) for a, b, s in segments if model.evidence(s, words) > -math.log(EXPECTED)]
            spans = [m.span() for m in _WORD.finditer(text)] if strong else []
            passages.append([{"start": spans[min(a, len(spans) - 1)][0], "end": spans[min(b, len(spans)) - 1][1], "evidence": e}
                             for a, b, e in strong])
        return pd.DataFrame({"score": chances, "passages": passages})

    return docs.withColumn("toxicity", scored(F.col(text)))


def held_out(doc_id: str = "doc_id"):
    """Documents set aside to measure the model on: a fifth, by the checksum of their id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document (doc_id, held_out, score, predicted, passages), by a model learned from those not held out."""
    model = train(docs, labels.where(~held_out()))
    return score_documents(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "toxicity.score", (F.col("toxicity.score") >= 0.5).cast("int").alias("predicted"),
        "toxicity.passages")


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents that are more likely toxic than not."""
    model = train(docs, labels.where(~held_out()))
    rows = docs.select(F.struct("*").alias("row"))
    return score_documents(rows, model, "row.text").where("toxicity.score < 0.5").select(*[F.col("row")[c].alias(c) for c in docs.columns])
