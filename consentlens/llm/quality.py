"""Quality rules: how much of a text repeats itself.

Rolling hashes number the n-grams of several lengths in all texts of a block at once. A
longer n-gram can only recur where the shorter one at the same place does, so each length
looks only at what the one before it left. The characters inside later copies, and those
of repeated lines, are set against the whole text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from consentlens.llm.shipping import ship_package

#: The largest part of a text's characters that may lie in later copies of n-grams, by words of an n-gram.
NGRAM_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
#: The largest part of a text's characters that may lie in lines that repeat earlier ones, and of symbols to words.
LINE_CHARS_LIMIT, SYMBOL_LIMIT = 0.20, 0.10
#: Words that a text has at least, the n-gram behind ``n_repeat_words`` and the largest part of such words.
LEAST_WORDS, REPEAT_WORDS, REPEAT_LIMIT = 20, 8, 0.30
#: Characters of the texts that are measured together; a longer text is measured alone.
BLOCK_CHARS = 2_000_000

SYMBOLS = "#*$%&|<>"
_SPACE = " \t\n\x0b\f\r"
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_BASE = np.uint64(0x9E3779B97F4A7C15)

MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "dup_line_chars double, " + ", ".join(f"dup_{n}gram_chars double" for n in NGRAM_LIMITS))


def _mixed(values: np.ndarray) -> np.ndarray:
    """Numbers spread over all 64 bits, different ones staying different."""
    x = (values.astype(np.uint64) + np.uint64(1)) * _BASE
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _covered(starts: np.ndarray, words: int, size: int) -> np.ndarray:
    """Which of ``size`` places lie in the windows of so many words from ``starts`` on."""
    change = np.zeros(size + 1, dtype=np.int32)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + words, -1)
    return np.cumsum(change[:-1]) > 0


def measure_texts(texts: list[str]) -> pd.DataFrame:
    """The MEASURES of each text; the last ones are parts of its characters in words, from 0 to 1."""
    words = [_WORD.findall(text) for text in texts]
    counts = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    flat = list(chain.from_iterable(words))
    size = len(flat)
    chars = np.fromiter(map(len, flat), dtype=np.int64, count=size)
    owner = np.repeat(np.arange(len(texts)), counts)
    room = np.repeat(np.cumsum(counts), counts) - np.arange(size)
    total = np.bincount(owner, chars, len(texts))

    lines = [[line for line in text.split("\n") if line.strip(_SPACE)] for text in texts]
    different = [set(found) for found in lines]
    repeated = [sum(map(len, found)) - sum(map(len, once)) for found, once in zip(lines, different)]
    line_chars = np.array([sum(map(len, found)) for found in lines], dtype=np.int64)
    result = {
        "n_words": counts,
        "word_chars": total.astype(np.int64),
        "n_symbols": [sum(map(text.count, SYMBOLS)) for text in texts],
        "n_dup_lines": [len(found) - len(once) for found, once in zip(lines, different)],
        "n_repeat_words": np.zeros(len(texts), dtype=np.int64),
        "dup_line_chars": np.array(repeated) / np.maximum(line_chars, 1),
    }

    codes = _mixed(pd.factorize(np.array(flat, dtype=object))[0]) if size else np.empty(0, dtype=np.uint64)
    places = np.arange(size)
    hashes = _mixed(owner)  # n-grams of different texts never count as equal
    for n in range(1, max(NGRAM_LIMITS) + 1):
        fits = room[places] >= n
        places, hashes = places[fits], hashes[fits]
        hashes = hashes * _BASE + codes[places + n - 1]
        if n < min(NGRAM_LIMITS):
            continue
        order = np.argsort(hashes, kind="stable")
        same = hashes[order][1:] == hashes[order][:-1]
        later = np.zeros(len(places), dtype=bool)
        later[order[1:]] = same
        recurring = later.copy()
        recurring[order[:-1]] |= same
        if n in NGRAM_LIMITS:
            inside = np.bincount(owner, chars * _covered(places[later], n, size), len(texts))
            result[f"dup_{n}gram_chars"] = inside / np.maximum(total, 1)
        if n == REPEAT_WORDS:
            result["n_repeat_words"] = np.bincount(owner, _covered(places[recurring], n, size), len(texts)).astype(np.int64)
        places, hashes = places[recurring], hashes[recurring]
    return pd.DataFrame(result)


def _blocks(texts: list[str]) -> Iterator[list[str]]:
    block, size = [], 0
    for text in texts:
        if block and size + len(text) > BLOCK_CHARS:
            yield block
            block, size = [], 0
        block.append(text)
        size += len(text)
    yield block


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``repetition``, a struct of the MEASURES of the whole text (null: empty), replacing a column of that name."""
    ship_package(docs.sparkSession)

    @F.pandas_udf(MEASURES)
    def measured(texts: pd.Series) -> pd.DataFrame:
        return pd.concat([measure_texts(block) for block in _blocks([t or "" for t in texts])], ignore_index=True)

    return docs.withColumn("repetition", measured(F.col(text)))


def judge_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document (doc_id) its measures, whether it fails the basic rules, and whether it is kept.

    A document fails the basic rules with fewer than LEAST_WORDS words or if more than
    REPEAT_LIMIT of them stand in recurring windows of REPEAT_WORDS words. One that passes is
    kept unless later copies of n-grams or lines, or symbols, exceed their limits. Null and empty texts
    fail. Rows are judged one by one, so repeated rows and ids give equal rows.
    """
    found = measure(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))).select("doc_id", "repetition.*")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > int(100 * REPEAT_LIMIT) * F.col("n_words"))
    repetitive = (F.col("dup_line_chars") > LINE_CHARS_LIMIT) | (F.col("n_symbols") > SYMBOL_LIMIT * F.col("n_words"))
    for n, limit in NGRAM_LIMITS.items():
        repetitive = repetitive | (F.col(f"dup_{n}gram_chars") > limit)
    return found.withColumn("base_failed", failed).withColumn("kept", ~failed & ~repetitive)


def drop_repetitive(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without the rows that :func:`judge_documents` wouldn't keep."""
    row = docs.select(F.struct("*").alias("doc_id"), F.col(text).alias("text"))
    return judge_documents(row).where("kept").select(*[F.col("doc_id")[c].alias(c) for c in docs.columns])
