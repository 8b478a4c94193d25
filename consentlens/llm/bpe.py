"""Byte-level BPE encoding in linear time, and decoding through an offset table.

BPE merges the pair with the lowest rank first. Its result is the only split of
a word into tokens in which every two neighbours are *compatible*: merging their
joined bytes from scratch keeps the border between them. So the encoder takes the
longest token at each position, found by an Aho-Corasick automaton, checks it
against the token before, tries the next shorter one if they don't fit, and steps
back when none does. A position that failed once is not tried again, which keeps
the work linear in the length of the word.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from consentlens.llm.shipping import ship_package

#: How the byte-level pre-tokenizer of these vocabularies splits a text into words.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: A space before a visible character always begins a word, so a text may be cut there.
CUT = re.compile(r" (?=[!-~¡-ɏ])")
#: Pieces of text, words and token pairs that a task remembers; when they are that many, it starts afresh.
KEPT = 600_000
#: Longer pieces and words are encoded each time.
KEPT_LENGTH = 64
#: Characters encoded, and bytes decoded, at a time.
BLOCK = 1_000_000


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in the vocabulary file: itself, or the next free one from 256."""
    own = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in set(own)]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(others)}


class Memory(dict):
    """Results of ``make`` for short keys, made on first use."""

    def __init__(self, make: Callable):
        super().__init__()
        self.make = make

    def __missing__(self, key: str | tuple):
        value = self.make(key)
        if len(key) <= KEPT_LENGTH:
            if len(self) >= KEPT:
                self.clear()
            self[key] = value
        return value


class Codec:
    """Encoder and decoder of one byte-level BPE vocabulary file (``tokenizers`` JSON)."""

    def __init__(self, spec: str):
        """``spec`` is the text of the vocabulary file."""
        spec = json.loads(spec)
        letters = _byte_letters()
        text = {i: bytes(letters[c] for c in t) for t, i in spec["model"]["vocab"].items()}
        ids = {t: i for i, t in text.items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        text |= {i: t.encode() for t, i in self.special.items()}

        # Rank of the merge that makes a token, its two halves, and the token that a pair makes.
        self.rank, self.halves, self.pair = {}, {}, {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = (ids[bytes(letters[c] for c in t)] for t in (merge if isinstance(merge, list) else merge.split(" ")))
            made = ids[text[left] + text[right]]
            self.pair[left, right] = rank
            self.rank[made], self.halves[made] = rank, (left, right)
        self.compatible = Memory(self._border_stays)

        self.automaton = ahocorasick.Automaton()
        for t, i in ids.items():
            self.automaton.add_word(t.decode("latin-1"), (len(t), i))
        self.automaton.make_automaton()

        count = max(text) + 1
        lengths = np.array([len(text.get(i, b"")) for i in range(count)])
        self.offsets = np.concatenate([[0], np.cumsum(lengths)])
        self.bytes = np.frombuffer(b"".join(text.get(i, b"") for i in range(count)), dtype=np.uint8)
        self.words = Memory(self._word)
        self.pieces = Memory(lambda piece: b"".join(map(self.words.__getitem__, WORDS.findall(" " + piece))))
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

    def _border_stays(self, pair: tuple[int, int]) -> bool:
        """Whether BPE leaves the border between two tokens alone.

        Undo the merges on both sides, last one first, looking for a merge across the border that came before them.

        Of equal ranks the left one is merged first, so a merge across the border
        wins over an equal one in the right token but not over one in the left.
        """
        (left, right), before, on_right = pair, len(self.pair), False
        while True:
            across = self.pair.get((left, right))
            if across is not None and (across < before or on_right and across == before):
                return False
            a, b = self.rank.get(left, -1), self.rank.get(right, -1)
            if a < 0 and b < 0:
                return True
            if a > b:
                before, on_right, left = a, False, self.halves[left][1]
            else:
                before, on_right, right = b, True, self.halves[right][0]

    def encode_word(self, word: bytes) -> list[int]:
        """Token ids of one word of the pre-tokenizer."""
        letters = word.decode("latin-1")
        longest = [token for _, (_, token) in self.automaton.iter_long(letters)]
        if all(map(self.compatible.__getitem__, zip(longest, longest[1:]))):
            return longest
        starts: list[list[tuple[int, int]]] = [[] for _ in word]
        for end, (length, token) in self.automaton.iter(letters):
            starts[end - length + 1].append((length, token))  # ends rise, so the longest comes last
        at, path, failed = 0, [], set()
        while at < len(word):
            while starts[at]:
                length, token = starts[at].pop()
                if at + length not in failed and (not path or self.compatible[path[-1][1], token]):
                    path.append((at, token))
                    at += length
                    break
            else:
                failed.add(at)
                at = path.pop()[0]
        return [token for _, token in path]

    def _word(self, word: str) -> bytes:
        return array("I", self.encode_word(word.encode())).tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as little-endian unsigned 32-bit integers; strings of special tokens become these."""
        if not self.split_special or not any(s in text for s in self.special):
            return b"".join(self._plain(text))
        return b"".join(np.array([self.special[t]], dtype="<u4").tobytes() if t in self.special else b"".join(self._plain(t))
                        for t in self.split_special.split(text))

    def _plain(self, text: str) -> Iterator[bytes]:
        start = 0
        while start < len(text):
            cut = CUT.search(text, start + BLOCK)  # the rest then begins with an empty piece
            end = cut.start() if cut else len(text)
            first, *others = CUT.split(text[start:end])
            yield from map(self.words.__getitem__, WORDS.findall(first))
            yield from map(self.pieces.__getitem__, others)
            start = end

    def decode(self, ids: bytes) -> Iterator[bytes]:
        """The bytes that the ids of :meth:`encode` stand for, in blocks."""
        ids = np.frombuffer(ids, dtype="<u4")
        for i in range(0, len(ids), BLOCK // 4):
            part = ids[i:i + BLOCK // 4]
            starts = self.offsets[part]
            lengths = self.offsets[part + 1] - starts
            ends = np.cumsum(lengths)
            yield self.bytes[np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1])].tobytes()


@lru_cache(maxsize=2)
def _codec(spec: str) -> Codec:
    return Codec(spec)


def vocabulary_text(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """The text of a vocabulary file in ``folder`` (by default the one that TOKENIZER_DIR names)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def encode_documents(docs: DataFrame, vocabulary: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """``docs`` with the token ids of each whole text as binary (little-endian unsigned 32-bit); null counts as empty.

    ``vocabulary`` is the text of a byte-level BPE file; tasks get it by broadcast.
    """
    ship_package(docs.sparkSession)
    spec = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.pandas_udf("binary")
    def encoded(texts: pd.Series) -> pd.Series:
        codec = _codec(spec.value)
        return pd.Series([codec.encode(t or "") for t in texts], dtype=object)

    return docs.withColumn(ids, encoded(F.col(text)))


def decode_documents(encoded: DataFrame, vocabulary: str, ids: str = "ids", text: str = "text") -> DataFrame:
    """``encoded`` with the text that the ids stand for; bytes that aren't UTF-8 become replacement characters."""
    ship_package(encoded.sparkSession)
    spec = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    @F.pandas_udf("string")
    def decoded(values: pd.Series) -> pd.Series:
        codec = _codec(spec.value)
        return pd.Series([b"".join(codec.decode(v or b"")).decode("utf-8", "replace") for v in values], dtype=object)

    return encoded.withColumn(text, decoded(F.col(ids)))


def round_trip(docs: DataFrame, vocabulary: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document (doc_id, n_tokens, ids_sha256, decoded_sha256, ids): its ids, and a digest of the text decoded from them.

    Every row gives one, repeated ones too. Null and empty texts have no tokens and the digest of no bytes.
    """
    encoded = encode_documents(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), vocabulary)
    spec = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.pandas_udf("string")
    def decoded_digest(values: pd.Series) -> pd.Series:
        codec = _codec(spec.value)
        return pd.Series([hashlib.sha256(b"".join(codec.decode(v)).decode("utf-8", "replace").encode()).hexdigest()
                          for v in values], dtype=object)

    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), decoded_digest("ids").alias("decoded_sha256"), "ids")
