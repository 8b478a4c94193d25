"""Secrets in texts, judged by how many owners share them.

Patterns find candidates in every whole text. A value that many owners publish is
an example copied from documentation; one that a single owner holds looks live.
The same count decides about long random-looking strings without a telling name:
they count as secrets only while they belong to few owners.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from consentlens.session import materialize

#: What each kind of candidate looks like, in the order in which kinds are listed.
PATTERNS = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]+",
    "hex": r"[0-9a-f]{16,}",
    "opaque": r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{24,}+",
}
BASE = ("assign", "access", "hex")
#: Shortest value of an assignment and shortest access key that count.
LEAST_VALUE, LEAST_ACCESS = 12, 18
#: A value with more owners than this is a copied example.
MOST_OWNERS = 2


def _value(kind: str, found: Column) -> Column:
    """The secret itself in a match: for an assignment what stands on its right side."""
    return F.regexp_extract(found, f"^{PATTERNS[kind]}$", 1) if kind == "assign" else found


def _counts(kind: str, value: Column) -> Column:
    """Whether a candidate is long or mixed enough."""
    if kind == "opaque":
        return value.rlike("[a-z]") & value.rlike("[A-Z]") & value.rlike("[0-9]")
    return F.length(value) >= {"assign": LEAST_VALUE, "access": LEAST_ACCESS, "hex": 16}[kind]


def _spans(text: Column, matches: Column, kind: str) -> Column:
    """Matches of a kind with code point positions (end exclusive), from the lengths of what lies between them."""
    between = F.split(text, PATTERNS[kind], -1)
    order = list(PATTERNS).index(kind)
    none = F.array().cast("array<struct<start:int,kind:int,end:int,hash:bigint>>")

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["between"])
        end = start + F.length(pair["match"])
        value = _value(kind, pair["match"])
        span = F.struct(start.alias("start"), F.lit(order).alias("kind"), end.alias("end"), F.xxhash64(value).alias("hash"))
        return F.struct(end.alias("at"), F.when(_counts(kind, value), F.array_append(state["spans"], span))
                        .otherwise(state["spans"]).alias("spans"))

    pairs = F.arrays_zip(matches.alias("match"), F.slice(between, 1, F.size(matches)).alias("between"))
    found = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda s: s["spans"])
    return F.when(F.size(matches) > 0, found).otherwise(none)


def _listed(spans: Column) -> Column:
    """Spans as kind:start:end, by start and then kind, joined by commas."""
    names = F.array(*map(F.lit, PATTERNS))
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def find_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", repository: str = "doc_id",
                 owner: str = "source", most_owners: int = MOST_OWNERS) -> DataFrame:
    """Per document its secrets: (doc_id, n_assign, n_access, n_hex, base_sha256, spans, n_live, n_copied).

    ``base_sha256`` digests the spans of the three named kinds; ``spans`` also lists
    random-looking strings that at most ``most_owners`` owners hold. ``n_live``
    counts listed spans with so few owners, ``n_copied`` the others. Every row gives
    one, repeated ones too; null texts are empty, and null repositories or owners
    count as one each. Values leave the texts only as hashes.
    """
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"),
                        F.col(repository).cast("string").alias("repository"), F.col(owner).cast("string").alias("owner"))
    matched = texts.select("*", *[F.regexp_extract_all("text", F.lit(p), F.lit(0)).alias(k) for k, p in PATTERNS.items()])
    marked = materialize(matched.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "repository", "owner",
        F.concat(*[_spans(F.col("text"), F.col(k), k) for k in BASE]).alias("base"),
        _spans(F.col("text"), F.col("opaque"), "opaque").alias("opaque")))

    candidates = marked.where("size(base) + size(opaque) > 0").select(
        "row", "repository", "owner", F.explode(F.concat("base", "opaque")).alias("span")).withColumn("hash", F.col("span.hash"))
    held = candidates.groupBy("hash", "repository", "owner").agg(F.lit(1)).groupBy("hash", "owner").agg(
        F.count("*").alias("repositories")).groupBy("hash").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))
    live = (F.col("owners") <= most_owners) | (F.col("repositories") == 1)
    judged = (candidates.join(held, "hash").withColumn("live", live)
              .where(F.col("live") | (F.col("span.kind") < len(BASE)))
              .groupBy("row").agg(F.collect_list("span").alias("spans"), F.count_if("live").alias("n_live"),
                                  F.count_if(~F.col("live")).alias("n_copied")))
    number = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == BASE.index(kind))).cast("long").alias(f"n_{kind}")
    return marked.join(judged, "row", "left").select(
        "doc_id", *map(number, BASE), F.sha2(_listed(F.col("base")).cast("binary"), 256).alias("base_sha256"),
        F.coalesce(_listed(F.col("spans")), F.lit("")).alias("spans"),
        F.coalesce("n_live", F.lit(0)).alias("n_live"), F.coalesce("n_copied", F.lit(0)).alias("n_copied"))
