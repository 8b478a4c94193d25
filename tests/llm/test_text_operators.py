"""Tokens, chat format, secrets, leaks, pages, shards and toxicity on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from consentlens.llm import bpe, chat, decontaminate, pages, secrets, sharding, toxicity

DOCS = "doc_id long, text string, source string"


def _docs(spark, texts, source="s"):
    return spark.createDataFrame([(i, t, source) for i, t in enumerate(texts)], DOCS)


def test_encoder_equals_the_tokenizers_library(monkeypatch):
    monkeypatch.setattr(bpe, "BLOCK", 40)
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    codec = bpe.Codec(bpe.vocabulary_text())
    draw = random.Random(2)
    parts = ["<|endoftext|>", "the", "ing", " ", "  ", "\n", "'ll", "12", "international", "aaaa", " ", "中文", "\U0001f642", "́", ".", "\t"]
    for _ in range(3000):
        text = "".join(draw.choices(parts, k=draw.randint(0, 40)))
        ids = codec.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, text
        assert b"".join(codec.decode(ids)).decode() == text


def test_round_trip_of_odd_texts(spark):
    texts = ["plain words", None, "", "x" * 5000, "a é\n\n b"]
    got = {r.doc_id: r for r in bpe.round_trip(_docs(spark, texts), bpe.vocabulary_text()).collect()}
    for i, t in enumerate(texts):
        assert got[i].decoded_sha256 == hashlib.sha256((t or "").encode()).hexdigest() and (got[i].n_tokens > 0) == bool(t)


def test_conversations_are_read_back_whole(spark):
    # Made-up turns with control strings, escapes, wrong order and nulls.
    turns = [(1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", "<|turn|>\\<|end|>\\\\"), (2, 1, "assistant", "late"),
             (2, 0, "system", None), (3, 0, None, "x"), (4, 0, "user", "<|text|>"), (4, 1, "assistant", ""), (None, 0, "user", "y")]
    frame = spark.createDataFrame([(*t, 1) for t in turns], "conv_id long, turn long, role string, text string, segment int")
    got = {r.conv_id: r for r in chat.conversation_digests(frame).collect()}
    by = defaultdict(list)
    for conv, turn, role, text in sorted(turns, key=lambda t: t[1]):
        by[conv].append((role or "", text or ""))
    for conv, rows in by.items():
        learned = "".join(t for r, t in rows if r == "assistant")
        whole = "".join(f"{r}\n{t}\n" for r, t in rows)
        assert tuple(got[conv])[1:5] == (len(rows), hashlib.sha256(whole.encode()).hexdigest(), len(learned),
                                         hashlib.sha256(learned.encode()).hexdigest())
    assert {c: r.order_valid for c, r in got.items()} == {1: True, 2: False, 3: False, 4: True, None: True}


def test_secrets_have_exact_positions_and_owners(spark):
    # Made-up credentials.
    own, shared = "AKIA" + "Q7" * 8, "password=" + "ab12" * 5
    texts = [f"\U0001f642 {own} and {shared}", f"x {shared}", f"token: secret: abcdefghijklmnop {shared}", None, "", "AKIA123 password=short"]
    docs = spark.createDataFrame([(i, t, f"owner{i}") for i, t in enumerate(texts)], DOCS)
    got = {r.doc_id: r for r in secrets.find_secrets(docs).collect()}
    assert got[0].spans == f"access:2:{2 + len(own)},assign:27:56,hex:36:56"
    assert (got[0].n_live, got[0].n_copied, got[0].n_assign, got[0].n_access, got[0].n_hex) == (1, 2, 1, 1, 1)
    assert got[2].n_assign == 1 and got[5].spans == "" and got[3].base_sha256 == hashlib.sha256(b"").hexdigest()
    assert secrets.find_secrets(docs.limit(0)).count() == 0


def test_leaks_are_found_with_other_values_and_only_there(spark):
    item = "a train leaves the old station at 9 with 120 people and 9 dogs and travels 45 km before it stops"
    changed = item.replace("9", "7").replace("120", "80").replace("45", "60")
    mixed = item.replace("at 9", "at 5")  # the same value can't stand for two
    unrelated = " ".join(f"word{i}a" for i in range(200))
    benchmark = spark.createDataFrame([(1, item), (2, "too short"), (3, None)], "item_id long, text string")
    docs = _docs(spark, [f"intro. {item}. more", f"Some text\n{changed}\nend", mixed, unrelated, None, "", item[:40]])
    got = {r.doc_id for r in decontaminate.find_leaks(docs, benchmark).collect()}
    assert {0, 1} <= got <= {0, 1, 2}
    assert decontaminate.drop_leaks(docs, benchmark).count() == 7 - len(got)
    assert decontaminate.find_leaks(docs, benchmark.limit(0)).count() == 0


def test_leaks_are_found_with_other_white_space(spark):
    item = "if the river Thames rises by two feet each day then how many days pass before it reaches the old mill and the bridge near London"
    words = item.split()
    wrapped = "\r\n".join(" ".join(words[i:i + 4]) for i in range(0, len(words), 4))
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    docs = _docs(spark, [wrapped, "  ".join(words), "\n\n    ".join(words), "if the river rises"])
    assert {r.doc_id: r.overlap for r in decontaminate.find_leaks(docs, benchmark).collect()} == {0: 1.0, 1: 1.0, 2: 1.0}


def test_short_leaks_are_found_wherever_they_stand(spark):
    benchmark = spark.createDataFrame([(1, "What is the capital of France?"), (2, "Does the river Thames flow through London")],
                                      "item_id long, text string")
    docs = _docs(spark, ["Question 12\nWhat is the capital of France?\nParis", "he asked What is the capital of France? again",
                         "Well. What is the capital of France?", "we know that Paris is the capital of France",
                         "Question 13\nDoes the river\nThames flow through\nLondon", "what is the capital of France?"])
    got = {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(docs, benchmark).collect()}
    assert got == {(0, 1), (1, 1), (2, 1), (4, 2), (5, 1)}


def test_articles_without_what_surrounds_them(spark):
    def page(i, body):
        return (i, f"http://site.example/{i}", "<html><head><title>t</title></head><body><nav><a>Home</a></nav>"
                f"<div class='ad'>Buy {i}</div>{body}<footer>&copy; site</footer>")

    rows = [page(i, f"<div><p>Always the same notice.</p><p>Story {i} &amp; <b>more</b>\n text<br>line<p>End {i}</div>") for i in range(12)]
    rows += [page(50, "<article><h1>Title</h1><p>Body</p><aside>Aside</aside><div class='comments'><p>Nice</p></div></article>"),
             (51, None, None), (52, "no url", ""), (53, "http://other.example/", "just text")]
    got = {r.page_id: r.text for r in pages.extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(got[i] == f"Story {i} & more text line\nEnd {i}" for i in range(12))
    assert (got[50], got[51], got[52], got[53]) == ("Title\nBody", "", "", "just text")


def test_menus_and_notices_without_telling_names_are_found_by_alignment(spark):
    def page(i, host, body):
        return (i, f"http://{host}/{i}", f"<body><div class='x1'><p>Home</p><p>World</p></div>{body}<div class='x2'><p>All rights</p></div></body>")

    rows = [page(i, "small.example", f"<div><p>Story {i}</p><p>It goes on {i} and on, longer than the rest.</p></div>") for i in range(4)]
    rows += [page(10 + i, "marked.example", f"<article><p>By our own reporters</p><p>Longer story number {i}</p></article>") for i in range(12)]
    got = {r.page_id: r.text for r in pages.extract_articles(spark.createDataFrame(rows * 2, "page_id long, url string, html string")).collect()}
    assert all(got[i] == f"Story {i}\nIt goes on {i} and on, longer than the rest." for i in range(4))
    assert all(got[10 + i] == f"By our own reporters\nLonger story number {i}" for i in range(12))


def test_deep_and_long_pages(spark):
    deep = "".join(f"<div>level {i}" for i in range(1500))
    long = "".join(f"<p>line {i}</p>" for i in range(20_000))
    rows = [(i, "http://odd.example/", f"<body>{html}<p>end {i}</p></body>") for i, html in enumerate([deep, deep, long, long])]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text.split("\n") for r in pages.extract_articles(frame).collect()}
    assert got[0] == [f"level {i}" for i in range(1500)] + ["end 0"]
    assert got[3] == [f"line {i}" for i in range(20_000)] + ["end 3"]
    assert pages.extract_articles(frame.limit(0)).count() == 0


def test_alignment_equals_brute_force():
    """Most partners between small made-up trees, against trying every choice."""
    draw = random.Random(8)

    def most(a, b):
        if not a or not b:
            return 0
        end = lambda s: next((k for k in range(1, len(s)) if s[k][0] <= s[0][0]), len(s))
        i, j = end(a), end(b)
        return max(most(a[i:], b), most(a, b[j:]), (1 + most(a[1:i], b[1:j]) + most(a[i:], b[j:])) if a[0] == b[0] else 0)

    def tree():
        depths = [1]
        for _ in range(draw.randint(0, 6)):
            depths.append(draw.randint(1, depths[-1] + 1))
        return tuple((d, draw.choice("pq")) for d in depths)

    for _ in range(300):
        one, other = tree(), tree()
        partners = [p for p in pages.align(one, other) if p >= 0]
        assert len(partners) == most(one, other) and partners == sorted(set(partners))


def test_long_lists_of_siblings_are_aligned_as_well_as_short_ones():
    for length in (3, 1000):
        page, reference = ([(1, tag) for tag in (first, *["p"] * length, last)] for first, last in (("h1", "ul"), ("h2", "ol")))
        assert pages.align(tuple(page), tuple(reference)) == (-1, *range(1, length + 1), -1)


def test_names_of_elements_around_the_text_do_not_hide_it():
    def kept(html):
        return [text for _, _, text, _, skipped in pages.page_blocks(html) if not skipped]

    story = "<p>A story that is longer than all that stands around it on this page.</p>"
    text = [story[3:-4]]
    small = "<div class='cookie-notice'>We use cookies</div><div id='sidebar'>More</div>"
    assert kept(f"<body class='page no-sidebar'>{small}{story}</body>") == text
    assert kept(f"<body class='search'>{small}{story}</body>") == text
    assert kept(f"<body><div class='content has-sidebar'>{story}</div>{small}</body>") == text
    assert kept(f"<body><div class='widget'>{story}{small}</div></body>") == text
    assert kept(f"<article><p>Short</p><div class='comments'>{story}</div></article>") == ["Short"]


@pytest.mark.parametrize("law", ["bytes", "rows"])
def test_shards_are_balanced_and_numbered(spark, law):
    draw = random.Random(1)
    texts = ["copy " * 20] * 400 + ["x" * draw.randint(0, 300) for _ in range(800)] + [None, "", "y" * 9000]
    rows = sharding.assign_shards(_docs(spark, texts), 8, law).collect()
    assert Counter(r.doc_id for r in rows) == Counter(range(len(texts)))
    by = defaultdict(list)
    for r in rows:
        assert r.size == len(texts[r.doc_id] or "") + 1
        by[r.shard].append(r)
    assert all(sorted(r.slot for r in part) == list(range(len(part))) for part in by.values())
    weights = [sum(r.size for r in part) if law == "bytes" else len(part) for part in by.values()]
    assert len(by) == 8 and max(weights) - min(weights) <= (1000 if law == "bytes" else 1)
    assert sharding.assign_shards(_docs(spark, texts).limit(0), 8, law).count() == 0


def test_equal_texts_share_a_shard_unless_they_outweigh_it(spark):
    draw = random.Random(2)
    texts = [f"text {i} " * draw.randint(1, 40) for i in range(900) for _ in range(draw.choice([1, 1, 2, 5]))]
    for many in (0, 3000):  # then also one text with about a third of all bytes
        rows = sharding.assign_shards(_docs(spark, texts + ["hot " * 40] * many), 8).collect()
        shards, sizes = defaultdict(set), Counter()
        for r in rows:
            shards[(texts + ["hot " * 40] * many)[r.doc_id]].add(r.shard)
            sizes[r.shard] += r.size
        assert len(rows) == len(texts) + many
        assert {t for t, s in shards.items() if len(s) > 1} == ({"hot " * 40} if many else set())
        assert max(sizes.values()) < 1.03 * min(sizes.values())


def test_maximal_segments_equal_brute_force():
    draw = random.Random(4)
    for _ in range(300):
        scores = [draw.choice([-3, -2, -1, 1, 2, 4]) for _ in range(draw.randint(0, 14))]

        def found(a, b):
            """The best segment of a stretch, then those on both sides of it."""
            best = max(((sum(scores[i:j]), i - j, -i, i, j) for i in range(a, b) for j in range(i + 1, b + 1)), default=(0,))
            if best[0] <= 0:
                return []
            _, _, _, i, j = max(((sum(scores[i:j]), i - j, -i, i, j) for i in range(a, b) for j in range(i + 1, b + 1)))
            return [*found(a, i), (i, j, float(best[0])), *found(j, b)]

        got = toxicity.maximal_segments(np.array(scores, dtype=float))
        assert sum(s for *_, s in got) == sum(s for *_, s in found(0, len(scores)))
        assert max((s for *_, s in got), default=0) == max((s for *_, s in found(0, len(scores))), default=0)


def test_toxic_texts_are_told_from_clean_ones(spark):
    draw = random.Random(6)
    words, bad = [f"word{c}{d}" for c in "abcdefgh" for d in "abcdefgh"], ["vilex", "nastyq", "foulz"]  # made-up insults
    texts, labels = [], []
    for i in range(600):
        text = draw.choices(words, k=draw.randint(5, 200))
        if i % 4 == 0:
            for _ in range(3):
                text.insert(draw.randint(0, len(text)), draw.choice(bad))
        texts.append(" ".join(text))
        labels.append((i, int(i % 4 == 0)))
    docs, marks = _docs(spark, [*texts, None, ""]), spark.createDataFrame(labels, "doc_id long, toxic int")
    got = {r.doc_id: r for r in toxicity.judge_documents(docs, marks).collect()}
    right = [got[i].predicted == toxic for i, toxic in labels if got[i].held_out]
    assert len(right) > 50 and sum(right) >= 0.95 * len(right)
    assert got[600].predicted == got[601].predicted == 0
    spans = [(texts[0][p.start:p.end]) for p in got[0].passages]
    assert spans and all(re.search("|".join(bad), s) for s in spans)
    assert toxicity.judge_documents(docs, marks.limit(0)).where("predicted = 1").count() == 0
