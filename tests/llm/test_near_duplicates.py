"""Near-duplicate texts and vectors, and repeated passages, against brute force on made-up rows."""

from __future__ import annotations

import math
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from consentlens.llm import components, decontaminate, embeddings, line_dedup, simhash

DOCS = "doc_id long, text string, runs string, doc int"  # the last two clash with names used inside


def _groups(links, nodes):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 60)] + [(3, 3), (200, 201), (201, 200)]
    frame = spark.createDataFrame([*links, (None, 5)], "a long, b long").repartition(7)
    got = {r.node: r.root for r in components.connected_components(frame).collect()}
    want = _groups(links, {x for link in links for x in link})
    assert {n: got.get(n, n) for n in want} == want
    assert components.connected_components(frame.limit(0)).count() == 0


def _texts():
    draw = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    texts = [" ".join(draw.choices(words, k=draw.choice([1, 2, 3, 40, 400]))) for _ in range(60)]
    for i in range(0, 60, 4):
        copy = texts[i].split(" ")
        copy[-1] = "changed"
        texts += [" ".join(copy), texts[i].upper(), texts[i]]
    return [*texts, None, "", "  \n", " ", "x " * 5000]


def test_fingerprints_and_groups_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK_WORDS", 50)

    def expected(text):
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        words = [w for w in text.replace("\n", " ").split(" ") if w]
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    texts = _texts()
    marks = [expected(t) for t in texts]
    assert [simhash.fingerprint((t or "").encode()) for t in texts] == marks
    links = [(i, j) for i in range(len(texts)) for j in range(i) if (marks[i] ^ marks[j]).bit_count() <= 3]
    want = _groups(links, range(len(texts)))
    docs = spark.createDataFrame([(i, t, "r", 1) for i, t in enumerate(texts)] + [(None, texts[0], None, None)], DOCS)
    rows = simhash.near_duplicate_groups(docs).withColumn("hex", simhash.fingerprint_hex(F.col("fingerprint"))).collect()
    assert {r.doc_id: (r.hex, r.component_id) for r in rows if r.doc_id is not None} == {
        i: (f"{marks[i]:016x}", want[i]) for i in range(len(texts))}
    assert [r.component_id for r in rows if r.doc_id is None] == [want[0]]
    kept = simhash.drop_near_duplicates(docs.union(docs.where("doc_id = 0")))
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted(set(want.values()))
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 5])
def test_close_fingerprints_are_connected_at_any_distance(spark, distance):
    draw = random.Random(distance)
    found = {draw.getrandbits(64) for _ in range(40)} | {0, (1 << 64) - 1}
    for f in list(found):
        for bits in range(1, 8):
            for b in draw.sample(range(64), bits):
                f ^= 1 << b
            found.add(f)
    links = [(a, b) for a in found for b in found if a < b and (a ^ b).bit_count() <= distance]
    signed = np.array(sorted(found), np.uint64).view(np.int64).tolist()
    got = simhash.near_fingerprints(spark.createDataFrame([(f,) for f in signed], "f long"), distance).collect()
    got = [(r.a % (1 << 64), r.b % (1 << 64)) for r in got]
    assert _groups(got, found) == _groups(links, found)


def test_close_vectors_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "CELL_VECTORS", 20)
    draw = np.random.default_rng(3)
    base = draw.normal(size=(60, 8))
    near = base[:30] + draw.normal(size=(30, 8)) * draw.choice([0.05, 0.2, 0.4], size=(30, 1))
    vectors = [*base.tolist(), *near.tolist(), *base[:5].tolist() * 3, (base[1] * 1e30).tolist()]
    odd = [None, [], [0.0] * 8, [math.nan] * 8, [1.0, None] * 4, [math.inf] + [0.0] * 7]
    units = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    close = units @ units.T >= 0.95
    want = _groups(zip(*map(np.ndarray.tolist, np.nonzero(close))), range(len(vectors)))
    rows = [(i, v, 0) for i, v in enumerate(vectors + odd)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: tuple(r)[1:] for r in embeddings.near_duplicate_vectors(frame).collect()}
    assert got == {i: (int(close[i].sum()) - 1, want[i], want[i] == i) for i in range(len(vectors))} | {
        len(vectors) + k: (0, len(vectors) + k, True) for k in range(len(odd))}
    assert embeddings.near_duplicate_vectors(frame.limit(0)).count() == 0


def test_later_copies_of_passages_go_and_short_ones_stay(spark):
    passage = [" ".join(f"p{k}x{i}" for i in range(n)) for k, n in enumerate((12, 30, 15))]  # 57 words in three lines
    single = " ".join(f"s{i}" for i in range(51))
    short = " ".join(f"t{i}" for i in range(20))
    docs = [
        (1, "\n".join(["first", *passage, "end"])), (2, "\n".join(["second", short, passage[0], "", *passage[1:], "tail"])),
        (3, f"{single}\nown line"), (4, f"other\n{single}  "), (5, short), (6, short), (7, "\n".join(passage[:2])),
        (8, single), (9, None), (10, ""), (11, "\n".join(["again and again"] * 40)), (None, "no id"),
    ]
    frame = spark.createDataFrame([(i, t, "r", 1) for i, t in docs], DOCS)
    got = {r.doc_id: r for r in line_dedup.drop_repeated_passages(frame).collect()}
    texts = dict(docs) | {2: f"second\n{short}\n\ntail" if got[2].text.count("\n") == 3 else f"second\n{short}\ntail", 4: "other", 8: ""}
    assert {i: r.text for i, r in got.items() if i != 11} == {i: t for i, t in texts.items() if i != 11}
    assert got[11].text.count("again and again") < 40 and got[11].text
    assert got[1].removed_lines == 0 and got[4].removed_lines == 1 and got[1].runs == "r" and got[1].doc == 1
    assert line_dedup.drop_repeated_passages(frame.limit(0)).count() == 0


def test_fingerprints_of_many_texts_take_little_more_memory_than_their_words():
    words = np.random.default_rng(1).integers(-2**62, 2**62, 600_000)
    texts = pa.ListArray.from_arrays(pa.array(range(0, len(words) + 1, 300), pa.int32()), pa.array(words))
    tracemalloc.start()
    try:
        found = line_dedup.fingerprints(texts, 50)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(found) == len(texts)
    assert peak < 4 * words.nbytes


def test_passages_equal_brute_force_where_parts_of_them_occur_elsewhere(spark):
    """Made-up texts of few different lines: parts of a passage first occur in other surroundings."""
    chance = random.Random(5)
    lines = [" ".join(f"w{i}x{j}" for j in range(chance.choice([3, 9, 14, 26]))) for i in range(12)]
    docs = {i: [chance.choice(lines) for _ in range(chance.randint(1, 9))] for i in range(120)}
    seen, want = set(), {}
    for i, text in docs.items():
        gone = set()
        for start in range(len(text)):
            for end in range(start + 1, len(text) + 1):
                run = tuple(text[start:end])
                if len(" ".join(run).split()) >= 50:
                    gone |= set(range(start, end)) if run in seen else set()
                    seen.add(run)
        want[i] = "\n".join(line for at, line in enumerate(text) if at not in gone)
    frame = spark.createDataFrame([(i, "\n".join(t), "r", 1) for i, t in docs.items()], DOCS).repartition(5)
    got = {r.doc_id: r.text for r in line_dedup.drop_repeated_passages(frame).collect()}
    assert got == want and got != {i: "\n".join(t) for i, t in docs.items()}


def test_passages_go_word_by_word_wherever_lines_begin_and_end(spark):
    """Made-up texts that share passages which begin and end inside lines and are broken differently."""
    chance = random.Random(8)
    parts = [[f"p{k}x{i}" for i in range(n)] for k, n in enumerate((50, 49, 58, 75, 120))]
    docs = {}
    for i in range(80):
        words = [f"d{i}x{j}" for j in range(chance.randint(0, 9))]
        for part in chance.choices(parts, k=chance.randint(1, 3)):
            start = chance.choice([0, 0, 5, 20])
            words += part[start:] + [f"d{i}y{j}" for j in range(chance.randint(0, 9))]
        docs[i] = "".join(w + chance.choice([" ", " ", " ", "\n", "  "]) for w in words)
    seen, want = set(), {}
    for i, text in docs.items():
        words, gone = text.split(), set()
        for at in range(len(words) - 49):
            run = tuple(words[at:at + 50])
            gone |= set(range(at, at + 50)) if run in seen else set()
            seen.add(run)
        want[i] = [w for at, w in enumerate(words) if at not in gone]
    frame = spark.createDataFrame([(i, t, "r", 1) for i, t in docs.items()], DOCS).repartition(5)
    got = {r.doc_id: r for r in line_dedup.drop_repeated_passages(frame).collect()}
    assert {i: r.text.split() for i, r in got.items()} == want
    assert all((r.removed_lines > 0) == (r.text != docs[i]) for i, r in got.items())


def test_lines_stay_apart_around_a_passage_removed_from_inside_them(spark):
    passage = [f"p{i}" for i in range(55)]
    docs = [(1, "one " + " ".join(passage) + " two"), (2, "a b " + " ".join(passage[:30]) + "\n" + " ".join(passage[30:]) + " c d\n\n  e"),
            (3, " ".join(passage) + ". f"), (4, " ".join(passage) + "\n  g\n"), (5, "h " + " ".join(passage) + " i")]
    frame = spark.createDataFrame([(i, t, "r", 1) for i, t in docs], DOCS)
    got = {r.doc_id: (r.text, r.removed_lines) for r in line_dedup.drop_repeated_passages(frame).collect()}
    assert got == {1: (docs[0][1], 0), 2: ("a b\nc d\n\n  e", 2), 3: ("p54. f", 1), 4: ("  g\n", 1), 5: ("h i", 1)}


def test_unrelated_texts_under_one_id_are_dropped_one_by_one(spark):
    item = "which of these seven rivers flows through the largest number of different countries today"
    texts = ["first text about rivers and hills in spring", "another story of ships that sail at night", f"copied here: {item}"]
    # Made-up rows: one id for all three texts, one of them twice.
    docs = spark.createDataFrame([(1, t) for t in [*texts, texts[0]]] + [(2, texts[0])], "doc_id long, text string")
    assert sorted(map(tuple, simhash.drop_near_duplicates(docs).collect())) == sorted((1, t) for t in texts)
    benchmark = spark.createDataFrame([(9, item)], "item_id long, text string")
    assert sorted(map(tuple, decontaminate.drop_leaks(docs, benchmark).collect())) == sorted([(1, texts[0])] * 2 + [(1, texts[1]), (2, texts[0])])
