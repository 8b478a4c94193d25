"""Ranked search, repetition measures and periodic runs against brute force on small made-up rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from consentlens.llm import periodic, quality, ranking

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _brute_runs(words, times=4, least=6):
    """Maximal stretches of each period, kept under their smallest period."""
    found = {}
    for period in range(1, len(words) // times + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start and end + period - start >= max(least, times * period):
                found.setdefault((start, end + period - start), period)
            start = max(end, start) + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def _periodic_text(draw):
    words = draw.choices("abcdefgh", k=draw.randint(0, 12))
    for _ in range(draw.randint(0, 3)):
        words += draw.choices("abc", k=draw.randint(1, 5)) * draw.randint(1, 7) + draw.choices("abcdefgh", k=draw.randint(0, 4))
    return words


def test_runs_equal_brute_force():
    draw = random.Random(5)
    for _ in range(1500):
        words = _periodic_text(draw)
        assert periodic.text_runs(words) == _brute_runs(words), words
        letters = [ord(w) for w in words]
        if letters:
            assert periodic.find_runs(letters, 2, 2) == _brute_runs(words, 2, 2), words


def test_common_extensions_equal_brute_force():
    draw = random.Random(6)
    letters = draw.choices([1, 2, 3], k=200) + [1, 2] * 20
    tree = periodic.SuffixTree(letters)
    pairs = np.array([draw.sample(range(len(letters) + 1), 2) for _ in range(2000)])
    for (i, j), found in zip(pairs.tolist(), tree.extensions(pairs[:, 0], pairs[:, 1]).tolist()):
        length = 0
        while max(i, j) + length < len(letters) and letters[i + length] == letters[j + length]:
            length += 1
        assert found == length


def test_runs_of_odd_rows(spark):
    texts = [None, "", " \n", "x " * 30_000, "a b c a b c a b c\na b c z", "one two three", "one two three"]
    docs = spark.createDataFrame([(i, t, "old", 7) for i, t in enumerate(texts)], "doc_id long, text string, runs string, start int")
    got = {r.doc_id: r for r in periodic.periodic_runs(docs).collect()}
    assert [len(got[i].runs) for i in range(7)] == [0, 0, 0, 1, 1, 0, 0] and got[3].start == 7
    assert tuple(got[3].runs[0]) == (0, 30_000, 1) and got[3].collapsed == "x"
    assert tuple(got[4].runs[0]) == (0, 8, 2) and got[4].collapsed == "a b c z" and got[0].collapsed == ""
    assert periodic.run_digests(docs.where("false")).count() == 0


def test_run_with_most_periods_comes_first(spark):
    draw = random.Random(7)
    texts = [" ".join(_periodic_text(draw)) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in periodic.run_digests(docs).collect():
        runs = _brute_runs(texts[row.doc_id].split())
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=(None, None, None))
        assert (row.n_runs, row.start, row.length, row.period) == (len(runs), *best)
        assert row.exponent_milli == (1000 * best[1] // best[2] if runs else None)


def _repeated(words, n, later):
    """Places in windows of n words that occur at least twice; with ``later`` only in those that occurred before."""
    windows = [tuple(words[i:i + n]) for i in range(len(words) - n + 1)]
    counts, seen, inside = Counter(windows), set(), set()
    for i, window in enumerate(windows):
        if window in seen if later else counts[window] > 1:
            inside.update(range(i, i + n))
        seen.add(window)
    return inside


def test_repetition_equals_brute_force(spark, monkeypatch):
    draw = random.Random(8)
    texts = [None, "", "\n \n", "a#b*$ %&|<>", "x" * 300_000 + " y" * 1000]
    for _ in range(150):
        lines = [" ".join(draw.choices(["a", "bb", "cé", "dddd", "#"], k=draw.randint(0, 9))) for _ in range(draw.randint(1, 8))]
        texts.append("\n".join(draw.choices(lines, k=draw.randint(1, 12))))
    docs = spark.createDataFrame([*enumerate(texts), (5, texts[5])], "doc_id long, text string")
    rows = quality.judge_documents(docs).collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        text = texts[row.doc_id] or ""
        words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
        chars = sum(map(len, words))
        repeated = len(_repeated(words, 8, False))
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), chars, repeated)
        assert row.n_dup_lines == len(lines) - len(set(lines)) and row.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        parts = {n: sum(len(words[i]) for i in _repeated(words, n, True)) / max(chars, 1) for n in quality.NGRAM_LIMITS}
        assert all(row[f"dup_{n}gram_chars"] == pytest.approx(part) for n, part in parts.items())
        assert row.base_failed == (len(words) < 20 or 100 * repeated > 30 * len(words))
        if row.kept:
            assert not row.base_failed and all(part <= quality.NGRAM_LIMITS[n] for n, part in parts.items())
    assert quality.judge_documents(docs.where("false")).count() == 0


def test_drop_repetitive_keeps_columns(spark):
    plain = " ".join(f"word{i}" for i in range(60))
    docs = spark.createDataFrame([(1, plain, "r"), (2, "again and again\n" * 30, None), (None, plain, "n")], "doc_id long, text string, repetition string")
    assert sorted(map(tuple, quality.drop_repetitive(docs).collect()), key=str) == sorted([(1, plain, "r"), (None, plain, "n")], key=str)


def _brute_ranking(docs, items, top):
    term = lambda text: re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    counted = [(i, Counter(term(text)), len(term(text))) for i, text in docs if term(text)]
    total = sum(n for *_, n in counted)
    df = Counter(t for _, counts, _ in counted for t in counts)
    result = set()
    for item, text in items:
        scored = []
        for doc, counts, n in counted:
            m = 75 + 25 * n * len(counted) // total
            scored.append((-sum(math.floor(1000 * math.log((2 * len(counted) + 2) / (2 * df[t] + 1)))
                                * (10**9 * counts[t] // (1000 * counts[t] + 12 * m)) for t in term(text) if counts[t]), doc))
        result |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(s for s in scored if s[0] < 0)[:top], 1)}
    return result


@pytest.mark.parametrize("bucket, queries", [(1024, 2000), (7, 5)])
def test_ranking_equals_brute_force(spark, monkeypatch, bucket, queries):
    monkeypatch.setattr(ranking, "BUCKET", bucket)
    monkeypatch.setattr(ranking, "PASS_QUERIES", queries)
    draw = random.Random(9)
    words = [f"{a}{b}" for a in "abcdefghéÉ" for b in ("", "X", "9", "中")]
    weights = [1 / (i + 1) for i in range(len(words))]
    text = lambda most: " ".join(draw.choices(words, weights, k=draw.randint(0, most))) + draw.choice(["", ".", "!? _"])
    docs = [(i, text(60)) for i in range(400)]
    docs += [(400 + i, docs[3][1]) for i in range(60)] + [(500, None), (501, ""), (502, "?!"), (503, "aX " * 50_000)]
    items = [(i, text(15)) for i in range(12)] + [(20, None), (21, ""), (22, "unknown"), (23, docs[3][1]), (23, docs[3][1])]
    docs_df = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, rank int").repartition(5)
    got = ranking.rank_documents(docs_df, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == _brute_ranking(docs, items, 20)


def test_ranking_of_empty_tables_and_missing_ids(spark):
    docs = spark.createDataFrame([(None, "same word"), (None, "same word"), (3, "same word"), (4, "other")], "doc_id long, text string")
    items = spark.createDataFrame([(None, "Same"), (1, "nothing")], "item_id long, text string")
    rows = sorted(map(tuple, ranking.rank_documents(docs, items).collect()), key=lambda r: r[1])
    assert [r[:3] for r in rows] == [(None, 1, None), (None, 2, None), (None, 3, 3)]
    assert ranking.rank_documents(docs.where("false"), items).count() == 0
    assert ranking.rank_documents(docs, items.where("false")).count() == 0
