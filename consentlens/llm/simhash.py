"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A document's 64-bit fingerprint is the bitwise majority over the XXH64 hashes of
its word shingles. Two fingerprints within ``distance`` bits of each other, cut
into enough segments, differ by at most one bit in one of them. So each
fingerprint is entered under its segments, looks up the segments one bit away,
and what meets under a key is verified over all 64 bits.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from consentlens.llm.components import connected_components
from consentlens.llm.shipping import ship_package
from consentlens.session import materialize

#: Seed of the shingle hashes.
SEED = 42
#: Words turned into hashes at a time, so that a long text needs little memory.
BLOCK_WORDS = 200_000

_WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """The unsigned 64-bit fingerprint of a UTF-8 text; zero when it has no words.

    A-Z count as a-z, words end at ASCII white space, and repeated shingles count
    each time. A text with fewer words than a shingle is one shingle.
    """
    ones, total, held = np.zeros(64, dtype=np.int64), 0, []
    found = _WORD.finditer((text or b"").lower())
    while True:
        words = held + [m[0] for _, m in zip(range(BLOCK_WORDS), found)]
        if len(words) == len(held):
            break
        hashes = _shingle_hashes(words, shingle_words)
        if hashes:
            bits = np.unpackbits(np.array(hashes, dtype=">u8").view(np.uint8).reshape(-1, 8), axis=1)
            ones += bits.sum(axis=0, dtype=np.int64)
            total += len(hashes)
        held = words[-(shingle_words - 1):] if shingle_words > 1 else []
    if not total and held:
        return xxhash.xxh64_intdigest(b" ".join(held), SEED)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


def _shingle_hashes(words: list[bytes], n: int) -> list[int]:
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-1].tolist()]
    return [digest(joined[a:b], SEED) for a, b in zip(starts, (ends[n - 1:] - 1).tolist())]


def with_fingerprints(docs: DataFrame, text: str = "text", shingle_words: int = 3, name: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of each whole text as a (signed) long column."""
    ship_package(docs.sparkSession)

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        found = np.fromiter((fingerprint(t, shingle_words) for t in texts), dtype=np.uint64, count=len(texts))
        return pd.Series(found.view(np.int64))

    return docs.withColumn(name, fingerprints(F.col(text).cast("binary")))


def _segment_keys(value: Column, distance: int) -> Column:
    """Keys of a fingerprint: for each segment its own value (``entry``) and those with one bit cleared.

    Of two segments one bit apart, the one with that bit set finds the other by clearing it.
    """
    count = distance // 2 + 1
    cuts = [64 * i // count for i in range(count + 1)]
    keys = []
    for i, (low, high) in enumerate(zip(cuts, cuts[1:])):
        ones = (1 << (high - low)) - 1
        segment = F.shiftrightunsigned(value, low).bitwiseAND(F.lit(_signed(ones)))
        masks = F.array(*[F.lit(_signed(ones & ~(1 << bit))) for bit in range(high - low)])
        looked_up = F.array_remove(F.array_distinct(F.transform(masks, segment.bitwiseAND)), segment)
        keys += [_keyed(i, F.array(segment), True), _keyed(i, looked_up, False)]
    return F.concat(*keys)


def _keyed(segment: int, values: Column, entry: bool) -> Column:
    return F.transform(values, lambda value: F.struct(F.lit(segment).alias("segment"), value.alias("key"), F.lit(entry).alias("entry")))


def _signed(bits: int) -> int:
    """A 64-bit pattern as the signed number that Spark's long holds."""
    return bits - (1 << 64) if bits >> 63 else bits


def _linked_within(found: np.ndarray, distance: int) -> tuple[list[int], list[int]]:
    """Links that connect all fingerprints of ``found`` within ``distance`` bits, one per newly reached one."""
    left, a, b = found, [], []
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            near = np.bitwise_count(left ^ at) <= distance
            if near.any():
                new = left[near]
                a.extend([at] * len(new))
                b.extend(new)
                reached.extend(new)
                left = left[~near]
    return a, b


def near_fingerprints(fingerprints: DataFrame, distance: int = 3) -> DataFrame:
    """Links (a, b) that connect distinct fingerprints (one long column) within ``distance`` bits.

    The links reach everything the full set of close pairs reaches, but number
    fewer than the fingerprints that meet under a key, however alike they are.
    """

    def verified(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rows = (batch["segment"].to_numpy(), batch["key"].to_numpy(), batch["entry"].to_numpy(),
                    batch["f"].to_numpy().view(np.uint64))
            if rest is not None:
                rows = tuple(map(np.concatenate, zip(rest, rows)))
            segment, key = rows[:2]
            starts = np.flatnonzero(np.concatenate([[True], (key[1:] != key[:-1]) | (segment[1:] != segment[:-1])]))
            rest = tuple(x[starts[-1]:] for x in rows)
            yield links(starts, *rows[2:])
        if rest is not None:
            yield links(np.array([0, len(rest[0])]), *rest[2:])

    def links(starts: np.ndarray, entry: np.ndarray, f: np.ndarray) -> pd.DataFrame:
        """Links under each key but the last, whose rows may go on in the next batch."""
        a: list[int] = []
        b: list[int] = []
        if len(starts) > 1:
            entries = np.add.reduceat(entry[: starts[-1]].astype(np.int64), starts[:-1])
            for i in np.flatnonzero((np.diff(starts) > 1) & (entries > 0)):
                x, y = _linked_within(f[starts[i]:starts[i + 1]], distance)
                a += x
                b += y
        return pd.DataFrame({"a": np.array(a, np.uint64).view(np.int64), "b": np.array(b, np.uint64).view(np.int64)})

    ship_package(fingerprints.sparkSession)
    keyed = fingerprints.toDF("f").select("f", F.explode(_segment_keys(F.col("f"), distance)).alias("k")).select("k.*", "f")
    return (keyed.repartition("segment", "key").sortWithinPartitions("segment", "key")
            .mapInPandas(verified, "a long, b long"))


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 3,
                          distance: int = 3) -> DataFrame:
    """Every row of ``docs`` as (doc_id, fingerprint, component_id).

    ``component_id`` is the smallest id among the documents that chains of close
    fingerprints reach, the document itself included. Null texts count as empty;
    all texts without words share fingerprint zero. Repeated rows each stay, and
    a row without an id takes the component of its fingerprint (null if no row
    in it has an id). Other columns are not read.
    """
    return _grouped(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), shingle_words, distance).select(
        "doc_id", "fingerprint", "component_id")


def _grouped(docs: DataFrame, shingle_words: int, distance: int) -> DataFrame:
    """The rows as (doc_id, text_hash, fingerprint, component_id, root); ``root`` also tells groups apart that share an id."""
    marked = materialize(with_fingerprints(docs, "text", shingle_words).select("doc_id", F.xxhash64("text").alias("text_hash"), "fingerprint"))
    classes = materialize(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    roots = connected_components(near_fingerprints(classes.select("fingerprint"), distance))
    classes = (classes.join(roots, F.col("fingerprint") == F.col("node"), "left")
               .select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")))
    smallest = classes.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return marked.join(classes.join(smallest, "root").select("fingerprint", "component_id", "root"), "fingerprint")


def fingerprint_hex(value: Column) -> Column:
    """A fingerprint as 16 lower-case hexadecimal digits."""
    return F.lpad(F.lower(F.hex(value)), 16, "0")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, distance: int = 3) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest id.

    Rows without an id all stay. Equal rows are one document; documents with different
    texts under one id are judged each by its own group.
    """
    groups = _grouped(docs.select("doc_id", "text"), shingle_words, distance).where("doc_id = component_id")
    kept = groups.groupBy("root", "doc_id", "text_hash").agg(F.count("*").alias("rows")).groupBy("root").agg(
        F.min(F.struct("doc_id", "text_hash", "rows")).alias("kept")).select("kept.*")
    chosen = lambda kept: docs.join(kept.select(F.col("doc_id").alias("kept_id"), "text_hash"),
                                    (F.col("doc_id") == F.col("kept_id")) & (F.xxhash64("text") == F.col("text_hash")), "left_semi")
    kept = materialize(kept)
    repeated = chosen(kept.where("rows > 1")).dropDuplicates(["doc_id", "text"])
    return chosen(kept.where("rows = 1")).union(repeated).union(docs.where("doc_id is null"))
