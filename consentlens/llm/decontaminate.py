"""Benchmark questions that leaked into documents, also with other numbers, names or units.

Texts are rewritten as templates in which numbers, names and units are typed
placeholders. Windows of template words are looked up among those of the benchmark.
Where a document holds most windows of an item, the words behind the placeholders
are compared: each value of the item must stand for one value of the document
throughout, as it does in a question asked again with other values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from consentlens.session import materialize

#: Words of a window, and the part of an item's windows that a document must hold.
WINDOW_WORDS = 5
LEAST_OVERLAP = 0.8
#: Up to so many windows the benchmark is broadcast (about 40 bytes each); a larger one is joined by a shuffle.
BROADCAST_WINDOWS = 500_000

NUMBER, NAME, UNIT = "#", "@", "~"
#: Units of measure that follow a number, in lower case.
UNITS = ("%|percent|km/h|mph|km|cm|mm|kg|mg|ml|ms|m|g|l|s|h|miles?|feet|foot|inch(?:es)?|yards?|met(?:er|re)s?|lit(?:er|re)s?|"
         "grams?|pounds?|tons?|seconds?|minutes?|hours?|days?|weeks?|months?|years?|dollars?|euros?|cents?|usd|eur|degrees?")


def template(text: Column) -> Column:
    """A text with one word per word: placeholders for numbers, units after them and names, the rest in lower case.

    A name is a capitalised word that doesn't begin a sentence. Line breaks are no sign of
    one, as copies have them elsewhere. Punctuation around words is dropped, and words of
    nothing else stay as they are.
    """
    named = F.regexp_replace(text, r"(?<=[\p{L}\p{N},;] )\p{Lu}\S*+", NAME)
    numbered = F.regexp_replace(named, r"(?<!\S)[^\s\p{N}\p{L}]*+\p{N}\S*+", NUMBER)
    plain = F.regexp_replace(F.lower(numbered), r"(?<=[\p{L}\p{N}@])[^\s\p{L}\p{N}@#]++(?!\S)|(?<!\S)[^\s\p{L}\p{N}@#]++(?=\p{L})", "")
    return F.regexp_replace(plain, rf"(?<=# )(?:{UNITS})(?!\S)", UNIT)


def _windows(text: Column) -> Column:
    """All windows of a template as text, one from each word that has enough words after it."""
    word = r"\S++"
    return F.regexp_extract_all(text, F.lit(rf"(?<!\S)(?=({word}(?:\s++{word}){{{WINDOW_WORDS - 1}}}))\S++"), F.lit(1))


def _slots(text: Column) -> Column:
    """Windows of a text as arrays of its own words, in step with those of its template."""
    return F.regexp_extract_all(text, F.lit(r"\S++"), F.lit(0))


def find_leaks(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id",
               item_text: str = "text", least_overlap: float = LEAST_OVERLAP) -> DataFrame:
    """Pairs (doc_id, item_id, overlap, consistent) of documents and the benchmark items that they contain.

    ``overlap`` is the part of the item's distinct template windows found in the
    document, at least ``least_overlap``; pairs whose placeholders stand for
    contradicting values are left out, so ``consistent`` is the part of the item's
    values that keep to one value (1 without placeholders). Items with fewer words
    than a window can't be told from chance and match nothing, like null or empty
    texts. White space doesn't count. Rows that share an id are told apart while matching; each pair is listed once.
    """
    found = _leaks(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), benchmark, item_id, item_text, least_overlap)
    return found.groupBy(F.col("doc.id").alias("doc_id"), "item_id").agg(
        F.max("overlap").alias("overlap"), F.max("consistent").alias("consistent"))


def _leaks(docs: DataFrame, benchmark: DataFrame, item_id: str, item_text: str, least_overlap: float) -> DataFrame:
    """Pairs (doc, item_id, overlap, consistent), with documents told apart by id and the hash of their text."""
    white = lambda column: F.regexp_replace(column, r"\s+", " ")
    items = benchmark.select(F.col(item_id).alias("item_id"), white(F.col(item_text)).alias("item_text"))
    asked = materialize(items.select("item_id", F.posexplode(_windows(template(F.col("item_text")))).alias("at", "window"))
                        .groupBy("item_id", "window").agg((F.min("at") == 0).alias("opening")))
    wanted = asked.groupBy("item_id").agg(F.count("*").alias("wanted"))
    openings = materialize(_openings(asked, items))
    keys = asked.select("window").union(openings.select("window")).select(F.xxhash64("window").alias("hash")).distinct()
    if keys.count() <= BROADCAST_WINDOWS:
        keys, asked, wanted, openings = F.broadcast(keys), F.broadcast(asked), F.broadcast(wanted), F.broadcast(openings)

    # Explosions of templates are outer ones: for others Spark derives a filter, which makes all templates a second time
    # and, where only some documents are wanted, those of all documents.
    named = docs.select(F.struct(F.col("doc_id").alias("id"), F.xxhash64("text").alias("text")).alias("doc"), white(F.col("text")).alias("text"))
    found = materialize(named.select("doc", F.explode_outer(_windows(template(F.col("text")))).alias("window"))
                        .withColumn("hash", F.xxhash64("window")).where("window is not null").join(keys, "hash", "left_semi").select("doc", "window").distinct())
    held = found.join(asked, "window").select("doc", "item_id", F.lit(1).alias("held"), F.col("opening").cast("int").alias("begun"), F.lit(0).alias("open"))
    maybe = found.join(openings, "window").select("doc", "item_id", F.lit(0).alias("held"), F.lit(0).alias("begun"), F.lit(1).alias("open"))
    likely = materialize(
        held.union(maybe).groupBy("doc", "item_id").agg(F.sum("held").alias("held"), (F.max("open") > F.max("begun")).alias("open"))
        .join(wanted, "item_id").where(F.col("held") + F.col("open").cast("int") >= least_overlap * F.col("wanted")))
    begun = _begun(likely.where("open").select("doc", "item_id"), named, openings)
    pairs = materialize(
        likely.join(begun, ["doc", "item_id"], "left").withColumn("held", F.col("held") + F.coalesce("begun", F.lit(0)))
        .where(F.col("held") >= least_overlap * F.col("wanted"))
        .select("doc", "item_id", (F.col("held") / F.col("wanted")).alias("overlap")))

    consistent = _consistency(pairs, named, items)
    return (pairs.join(consistent, ["doc", "item_id"], "left").withColumn("consistent", F.coalesce("consistent", F.lit(1.0)))
            .where(F.col("consistent") >= least_overlap))


def _openings(asked: DataFrame, items: DataFrame) -> DataFrame:
    """First windows of items as they read inside a sentence, where a capitalised first word looks like a name; and that word."""
    word = F.regexp_extract("item_text", r"\S+", 0)
    return (asked.where("opening").join(items.where(word.rlike(r"^\p{Lu}")), "item_id")
            .where(F.startswith(F.col("window"), F.regexp_extract(template(F.col("item_text")), r"\S+", 0)))
            .select("item_id", F.regexp_replace("window", r"^\S+", NAME).alias("window"), F.lower(word).alias("word")).distinct())


def _begun(pairs: DataFrame, docs: DataFrame, openings: DataFrame) -> DataFrame:
    """Those pairs whose document has the item's own first word where its first window has a name."""
    read = docs.join(pairs.select("doc").distinct(), "doc", "left_semi").select(
        "doc", _slots(template(F.col("text"))).alias("template"), _slots(F.col("text")).alias("words"))
    names = read.select("doc", "template", "words", F.posexplode_outer("template").alias("at", "sign")).where(F.col("sign") == NAME).select(
        "doc", F.array_join(F.slice("template", F.col("at") + 1, WINDOW_WORDS), " ").alias("window"), F.lower(F.get("words", "at")).alias("word"))
    return (pairs.join(openings, "item_id").join(names, ["doc", "window", "word"]).select("doc", "item_id").distinct()
            .withColumn("begun", F.lit(1)))


def _consistency(pairs: DataFrame, docs: DataFrame, items: DataFrame) -> DataFrame:
    """For pairs with placeholders, the part of the item's values that stand for a single value in the document."""

    def filled(rows: DataFrame, text: str, name: str) -> DataFrame:
        """Placeholders of a text, each with its template window and place in it, and its own word."""
        words = rows.withColumn("template", _slots(template(F.col(text)))).withColumn("words", _slots(F.col(text)))
        last = F.size("template") - WINDOW_WORDS
        starts = F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))
        each = words.select("*", F.explode_outer(starts).alias("start")).select(
            "*", F.array_join(F.slice("template", F.col("start") + 1, WINDOW_WORDS), " ").alias("window"))
        return each.select("*", F.explode(F.sequence(F.lit(0), F.lit(WINDOW_WORDS - 1))).alias("place")).where(
            F.get("template", F.col("start") + F.col("place")).isin(NUMBER, NAME, UNIT)).withColumn(
            name, F.lower(F.get("words", F.col("start") + F.col("place")))).drop("template", "words", "start", text)

    slots = filled(items.join(pairs.select("item_id").distinct(), "item_id", "left_semi"), "item_text", "asked").distinct()
    concerned = pairs.join(slots.select("item_id").distinct(), "item_id", "left_semi")
    held = filled(docs.join(concerned.select("doc").distinct(), "doc", "left_semi"), "text", "found").distinct()
    values = concerned.join(slots, "item_id").join(held, ["doc", "window", "place"])
    # A value is kept if some value of the document stands at all places of it that were found.
    places = values.groupBy("doc", "item_id", "asked").agg(F.count_distinct("window", "place").alias("places"))
    together = values.groupBy("doc", "item_id", "asked", "found").agg(F.count_distinct("window", "place").alias("same")).groupBy(
        "doc", "item_id", "asked").agg(F.max("same").alias("same"))
    return places.join(together, ["doc", "item_id", "asked"]).groupBy("doc", "item_id").agg(
        F.avg((F.col("same") == F.col("places")).cast("double")).alias("consistent"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item; others that share their id stay."""
    leaked = _leaks(docs.select("doc_id", "text"), benchmark, "item_id", "text", LEAST_OVERLAP).select("doc.*").distinct()
    same = F.col("doc_id").eqNullSafe(leaked["id"]) & (F.xxhash64(docs["text"]) == leaked["text"])
    return docs.join(leaked, same, "left_anti")
