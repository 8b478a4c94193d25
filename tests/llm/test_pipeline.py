"""The corpus pipeline on made-up documents, stage by stage."""

from __future__ import annotations

import random
import tempfile

import corpus_pipeline


def test_each_stage_removes_what_it_is_for_and_nothing_else(spark):
    draw = random.Random(11)
    words = ["".join(draw.choices("abcdefghijklmnop", k=draw.randint(3, 8))) for _ in range(3000)]
    text = lambda n: " ".join(draw.choices(words, k=n))
    docs = {i: text(80) for i in range(120)}
    # Made-up insults mark the toxic documents to learn from; 200 and 201 are new ones.
    insult = "vilefool nastyfool"
    for i in range(0, 120, 3):
        docs[i] = f"{docs[i]} {insult} {insult} {insult}"
    docs |= {200: f"{text(60)} {insult} {insult} {insult}", 201: f"{insult} {insult} {insult} {text(40)}"}
    passage, item = text(60), text(25)
    docs |= {300: f"{text(30)}\n{passage}\n{text(30)}", 301: f"{text(40)}\n{passage}\n{text(20)}", 302: passage}
    original = text(45)
    docs |= {400: original, 401: original.upper(), 402: original}
    docs |= {500: f"{text(30)} {item} {text(30)}", 600: "", 601: None}
    root = tempfile.mkdtemp(prefix="run-")
    rows = [(i, t, "en", "s", len(t or "")) for i, t in docs.items()]
    write = lambda name, data, schema: spark.createDataFrame(data, schema).coalesce(2).write.parquet(f"{root}/{name}.parquet")
    write("documents", rows, "doc_id long, text string, lang string, source string, n_chars long")
    write("labels", [(i, 1, int(i % 3 == 0)) for i in range(120)], "doc_id long, quality int, toxic int")
    write("benchmark", [(1, item)], "item_id long, text string")

    kept, left = spark.read.parquet(f"{root}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        path = f"{tempfile.mkdtemp(prefix='run-')}/stage"
        stage(spark, kept, root).write.parquet(path)
        kept = spark.read.parquet(path)
        left[name] = {r.doc_id: r for r in kept.collect()}
    clean = {i for i in docs if i not in (200, 201) and not (i < 120 and i % 3 == 0)}
    assert set(left["toxicity"]) == clean
    assert clean - set(left["line dedup"]) == {302}
    assert passage in left["line dedup"][300].text
    assert passage not in left["line dedup"][301].text and left["line dedup"][301].n_chars == len(left["line dedup"][301].text)
    # Upper and lower case are one text; the two texts without words are another.
    assert set(left["line dedup"]) - set(left["near dedup"]) == {401, 402, 601}
    assert set(left["near dedup"]) - set(left["decontamination"]) == {500}
    assert set(left["tokens"]) == set(left["decontamination"]) and left["tokens"][300].n_tokens > 0
    assert kept.count() == len(left["tokens"])
