"""The operators applied to whole tables, each a function of (spark, table folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from consentlens.llm import (
    bpe,
    decontaminate,
    embeddings,
    line_dedup,
    pages,
    quality,
    ranking,
    secrets,
    sharding,
    simhash,
    toxicity,
)
from consentlens.sources.tables import read_table


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's fingerprint and near-duplicate group: 3-word shingles, up to 3 differing bits."""
    groups = simhash.near_duplicate_groups(read_table(spark, sf_dir, "documents"), shingle_words=3, distance=3)
    return groups.withColumn("fingerprint", simhash.fingerprint_hex(groups["fingerprint"]))


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each vector's number of close vectors (cosine from 0.95 on) and near-duplicate group."""
    return embeddings.near_duplicate_vectors(read_table(spark, sf_dir, "embeddings"), similarity=0.95)


def documents_without_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents after later copies of passages of 50 words or more are removed."""
    return line_dedup.drop_repeated_passages(read_table(spark, sf_dir, "documents"))


def secrets_in_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in each document; a document counts as a repository, its source as the owner."""
    return secrets.find_secrets(read_table(spark, sf_dir, "documents"))


def tokenized_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number and digest of each document's tokens, and the digest of the text decoded from them."""
    return bpe.round_trip(read_table(spark, sf_dir, "documents"), bpe.vocabulary_text()).drop("ids")


def leaked_benchmark_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that contain benchmark items, as they are or with other values."""
    return decontaminate.find_leaks(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))


def article_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of each web page."""
    return pages.extract_articles(read_table(spark, sf_dir, "pages"))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents dealt to eight shards of nearly equal size."""
    return sharding.assign_shards(read_table(spark, sf_dir, "documents"), shards=8, law="bytes").selectExpr(
        "*", "cast(null as int) as grown_shard")


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's toxicity and its toxic passages."""
    return toxicity.judge_documents(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))


def documents_for_benchmark_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The twenty documents that match each benchmark item best."""
    return ranking.rank_documents(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much each document repeats itself, and whether it is kept."""
    return quality.judge_documents(read_table(spark, sf_dir, "documents"))
