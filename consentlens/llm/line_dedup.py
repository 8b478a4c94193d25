"""Removal of repeated passages by winnowing over words.

Of the words that can begin a run of GRAM_WORDS words inside a window of ``min_words``
words, the one with the smallest hash marks the window, and the run from there on is its
fingerprint; equal windows have equal ones wherever they stand. Fingerprints that recur
are joined: where all words around one occurred before, its windows are repeated as a
whole; where only some did, the match is extended word by word in both directions. Words
of a window that occurred before are deleted. A passage is thus found from its first word
to its last, whatever lines it is broken into.

Which occurrence is the first is decided by aggregation, and the others are what is left
when the first ones are taken away from their documents. So no join has a common passage as its key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from consentlens.llm.shipping import ship_package
from consentlens.session import scratch_path

#: Words of a passage from which on its later copies go.
MIN_WORDS = 50
#: Words behind a fingerprint.
GRAM_WORDS = 25
#: Bits in which documents are noted by their hash, as a power of two; a table of a 64th as many rows is broadcast at most.
NOTED_BITS = 26
#: Words whose fingerprints are made at a time; a longer text is taken alone.
PART_WORDS = 1 << 16
#: An odd number without pattern, the base of the hashes of runs.
HASH_BASE = 0x9E3779B97F4A7C15


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once and not again wherever it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _words(text: Column) -> Column:
    return F.split(F.trim(text, F.lit(" \t\n\x0b\f\r")), r"\s+")


def _run_hashes(words: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function of (starts, ends) that hashes runs of words, equal ones alike wherever they stand.

    The hash is a polynomial of the words' hashes modulo 2**64, taken from running sums.
    """
    def powers(base: int) -> np.ndarray:
        factors = np.full(len(words) + 1, base, np.uint64)
        factors[0] = 1
        return np.multiply.accumulate(factors)

    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words.view(np.uint64) * powers(HASH_BASE)[:-1], dtype=np.uint64)])
    back = powers(pow(HASH_BASE, -1, 1 << 64))

    def hashed(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        value = (sums[ends] - sums[starts]) * back[starts] + (ends - starts).astype(np.uint64)
        return ((value ^ (value >> np.uint64(32))) * np.uint64(HASH_BASE)).view(np.int64)

    return hashed


def _parts(texts: pa.ListArray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Texts, given as lists of word hashes, in parts of about PART_WORDS words: first text, end, hashes, offsets in them."""
    offsets, words = texts.offsets.to_numpy().astype(np.int64), texts.values.to_numpy(zero_copy_only=False)
    first = 0
    while first < len(texts):
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + PART_WORDS, "right")) - 1)
        yield first, end, words[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        first = end


def _lists(counts: list[np.ndarray], columns: dict[str, list[np.ndarray]]) -> pa.ListArray:
    """One list of structs for each text, from how many it has and their fields."""
    offsets = np.concatenate([np.zeros(1, np.int64), np.cumsum(np.concatenate([np.zeros(0, np.int64), *counts]))])
    fields = [pa.array(np.concatenate([np.zeros(0, np.int64), *parts]), pa.int64()) for parts in columns.values()]
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(fields, list(columns)))


def fingerprints(texts: pa.ListArray, min_words: int) -> pa.ListArray:
    """Fingerprints of all windows of each text, given its words' hashes.

    ``spot`` packs the place of the fingerprint and the windows that have it (see :func:`_spot`),
    ``gram`` is the hash of its words, ``context`` that of all words that stand in these windows.
    """
    gram = min(GRAM_WORDS, min_words)
    width = min_words - gram + 1
    counts, columns = [], {"spot": [], "gram": [], "context": []}
    for _, _, words, offsets in _parts(texts):
        text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        windows = np.flatnonzero(np.arange(len(words)) + min_words <= offsets[text + 1])
        if not len(windows):
            counts.append(np.zeros(len(offsets) - 1, np.int64))
            continue
        # The place behind the hash lets the first of equal words win. The place of the least key never moves back,
        # so the windows with one fingerprint follow each other.
        least = (words >> 32 << 32) | np.arange(len(words))
        reach = 1
        while reach < width:
            step = min(reach, width - reach)
            least = np.minimum(least[:-step], least[step:])
            reach += step
        places = least[windows] & 0xFFFFFFFF
        new = np.flatnonzero(np.diff(places, prepend=-1))
        at, first, last = places[new], windows[new], windows[np.append(new[1:], len(windows)) - 1]
        begin, end = offsets[text[at]], offsets[text[at] + 1]
        left = np.minimum(at - begin, width - 1)
        hashed = _run_hashes(words)
        columns["spot"].append(((first - begin) * width + (at - first)) * width + (last - first))
        columns["gram"].append(hashed(at, at + gram))
        columns["context"].append(hashed(at - left, np.minimum(at + min_words, end)) + left)
        counts.append(np.bincount(text[at], minlength=len(offsets) - 1))
    return _lists(counts, columns)


def windows_of(texts: pa.ListArray, spots: pa.ListArray, min_words: int) -> pa.ListArray:
    """Hash and first word of every window that has one of the given fingerprints, for each text."""
    width = min_words - min(GRAM_WORDS, min_words) + 1
    bounds, packed = spots.offsets.to_numpy(), spots.values.to_numpy(zero_copy_only=False)
    counts, columns = [], {"hash": [], "at": []}
    for start, stop, words, offsets in _parts(texts):
        spot = packed[bounds[start]:bounds[stop]]
        text = np.repeat(np.arange(stop - start), np.diff(bounds[start:stop + 1]))
        many = spot % width + 1
        at = np.repeat(spot // (width * width) - (np.cumsum(many) - many), many) + np.arange(many.sum())
        text = np.repeat(text, many)
        place = at + offsets[text]
        columns["hash"].append(_run_hashes(words)(place, place + min_words))
        columns["at"].append(at)
        counts.append(np.bincount(text, minlength=stop - start))
    return _lists(counts, columns)


def _spot(spot: Column, min_words: int) -> Column:
    """The first and last window of a fingerprint, by their first words."""
    base = min_words - min(GRAM_WORDS, min_words) + 1
    first = F.floor(spot / (base * base)).cast("int")
    return F.struct(first.alias("first"), (first + (spot % base).cast("int")).alias("last"))


def _ranges(windows: Column, min_words: int) -> Column:
    """What windows cover together, given as (first, last) of neighbouring ones: ranges of words, without their end."""
    apart = lambda one, other: F.coalesce(other["first"] - one["last"] > min_words, F.lit(True))

    def joined(windows: Column) -> Column:
        begin = F.filter(windows, lambda w, i: apart(F.get(windows, i - 1), w))
        end = F.filter(windows, lambda w, i: apart(w, F.get(windows, i + 1)))
        return F.zip_with(begin, end, lambda a, b: F.struct(a["first"].alias("start"), (b["last"] + min_words).alias("end")))

    return _bound(F.array_sort(windows), joined)


def _without(text: Column, ranges: Column) -> Column:
    """The text without the ranges of words, and the number of lines that lost words.

    What stood on different lines stays on different lines; lines that lose all words go.
    """
    broken = lambda word: F.contains(word, F.lit("\n"))

    def cut(words: Column) -> Column:
        part = lambda start, end: F.slice(words, start + 1, F.greatest(end - start, F.lit(0)))

        def after(gone: Column, i: Column) -> Column:
            """What follows a range, up to the next one."""
            kept = F.array_join(part(gone["end"], F.coalesce(F.get(ranges, i + 1)["start"], F.size(words))), "")
            inside = F.exists(part(gone["start"], gone["end"]), broken) & ~broken(F.get(words, gone["end"]))
            return (F.when(gone["end"] >= F.size(words), "").when(gone["start"] == 0, F.regexp_replace(kept, r"\A(?:\s*\n|\s+)", ""))
                    .when(inside, F.concat(F.lit("\n"), F.ltrim(kept))).otherwise(kept))

        def lines(gone: Column, i: Column) -> Column:
            """Lines of a range, without one that the range before it has counted."""
            before = F.get(ranges, i - 1)["end"]
            fresh = before.isNull() | F.exists(part(before, gone["start"] + 1), broken)
            return F.size(F.filter(part(gone["start"] + 1, gone["end"]), broken)) + fresh.cast("int")

        left = F.concat(F.array_join(part(F.lit(0), F.get(ranges, F.lit(0))["start"]), ""), F.array_join(F.transform(ranges, after), ""))
        return F.struct(left.alias("text"), F.aggregate(F.transform(ranges, lines), F.lit(0), lambda a, b: a + b).alias("lines"))

    # Each word with the white space before it, the last one also with that after it.
    return _bound(F.regexp_extract_all(text, F.lit(r"\s*+\S++(?:\s++\z)?"), F.lit(0)), cut)


def _stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as a table to the shared folder and read back."""
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _noted(texts: DataFrame, found: DataFrame) -> DataFrame:
    """``texts`` with ``noted``: false only for documents that ``found`` does not have.

    However many documents there are, the table of bits keeps its bound; a full one lets more of them through.
    """
    place = F.shiftrightunsigned(F.xxhash64("doc"), 64 - NOTED_BITS)
    bits = found.select(F.shiftrightunsigned(place, 6).alias("word"), place.bitwiseAND(63).cast("int").alias("bit")).groupBy("word").agg(
        F.expr("bit_or(shiftleft(1L, bit))").alias("bits"))
    return texts.withColumn("word", F.shiftrightunsigned(place, 6)).join(F.broadcast(bits), "word", "left").withColumn(
        "noted", F.coalesce(F.getbit("bits", place.bitwiseAND(63).cast("int")) == 1, F.lit(False))).drop("word", "bits")


def drop_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with later copies of passages removed from the texts, and the number of lines that lost
    words, all or some (``removed_lines``, which replaces a column of that name).

    A passage is any run of at least ``min_words`` words, wherever lines begin and end; it
    stays in the document with the smallest id, and there where it comes first. White space
    doesn't count. A document may lose all words and then has an empty text.
    Null texts stay null; rows without an id come first. Rows with the same id and text
    are one document and end up equal.
    """
    name = F.struct(F.col(doc_id).alias("id"), F.xxhash64(text).alias("text"))
    named = docs.where(F.col(text).isNotNull()).select(name.alias("doc"), F.col(text).alias("text"))
    hashes = F.transform(_words(F.col("text")), lambda word: F.xxhash64(word))
    ship_package(docs.sparkSession)

    @F.arrow_udf("array<struct<spot: long, gram: long, context: long>>")
    def marks(texts: pa.Array) -> pa.Array:
        return fingerprints(texts, min_words)

    @F.arrow_udf("array<struct<hash: long, at: long>>")
    def around(texts: pa.Array, spots: pa.Array) -> pa.Array:
        return windows_of(texts, spots, min_words)

    # Filtered only once it is stored: a filter before would make all fingerprints a second time.
    marked = _stored(named.select("doc", marks(hashes).alias("marks")), "marks").where("size(marks) > 0")

    # Where all words around a fingerprint occurred before, all its windows go. The others are first of their kind.
    first = _stored(marked.select("doc", F.explode_outer("marks").alias("mark")).groupBy("mark.context").agg(
        F.min(F.struct("doc", "mark.spot", "mark.gram")).alias("first")).select("first.*"), "first")
    lone = first.groupBy("gram").agg(F.count("*").alias("n"), F.min(F.struct("doc", "spot")).alias("first")).where("n = 1").select("first.*")
    own = first.groupBy("doc").agg(F.collect_list("spot").alias("own"))
    lone = lone.groupBy("doc").agg(F.collect_list("spot").alias("lone"))
    none = F.array().cast("array<long>")
    spots = _stored(marked.select("doc", F.col("marks.spot").alias("spots")).dropDuplicates(["doc"]).join(own, "doc", "left").join(lone, "doc", "left").select(
        "doc", F.array_except("spots", F.coalesce("own", none)).alias("later"),
        F.array_except(F.coalesce("own", none), F.coalesce("lone", none)).alias("open")), "spots")

    # A fingerprint that occurred before among other words: its matches are extended both ways, window by window.
    # Only texts that have some are moved.
    opened = spots.where("size(open) > 0").select("doc", "open")
    windows = _stored(_noted(named, opened).where("noted").dropDuplicates(["doc"]).join(opened, "doc").select(
        "doc", F.explode_outer(around(hashes, F.col("open"))).alias("window")).selectExpr(
        "doc", "window.hash", "cast(window.at as int) as at"), "windows")
    known = windows.groupBy("hash").agg(F.min(F.struct("doc", "at")).alias("first")).select("first.*")
    extended = windows.join(known, ["doc", "at"], "left_anti").groupBy("doc").agg(
        F.collect_list(F.struct(F.col("at").alias("first"), F.col("at").alias("last"))).alias("windows"))
    later = spots.where("size(later) > 0").select("doc", F.transform("later", lambda spot: _spot(spot, min_words)).alias("windows"))
    ranges = _stored(later.union(extended).groupBy("doc").agg(F.flatten(F.collect_list("windows")).alias("windows")).select(
        "doc", _ranges(F.col("windows"), min_words).alias("ranges")), "ranges")

    rows = _noted(docs.select(F.struct("*").alias("row"), name.alias("doc")), ranges)
    cleaned = rows.where("noted").join(ranges, "doc", "left").select(
        "row", F.when(F.col("ranges").isNotNull(), _without(F.col("row")[text], F.col("ranges"))).alias("left"))
    cleaned = cleaned.union(rows.where("not noted").select("row", F.lit(None).cast(cleaned.schema["left"].dataType)))
    return cleaned.select(
        *[(F.coalesce("left.text", F.col("row")[c]) if c == text else F.col("row")[c]).alias(c) for c in docs.columns if c != "removed_lines"],
        F.coalesce("left.lines", F.lit(0)).alias("removed_lines"))
