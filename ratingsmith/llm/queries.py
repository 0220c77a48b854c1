"""The operators applied to the tables of one folder: functions of (spark, tables_dir).

``documents`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
``text``, and ``labels`` marks some documents as good (``quality``) or toxic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratingsmith.functions.storage import new_work_dir
from ratingsmith.llm import (
    byte_pairs,
    compression_rules,
    decontaminate,
    exact_dedup,
    language_model,
    line_dedup,
    passage_dedup,
    sharding,
    simhash,
    source_divergence,
    token_alignment,
    token_files,
    toxicity,
)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def byte_pair_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of every document and the text decoded from them, as hashes."""
    return byte_pairs.round_trip_digests(_table(spark, tables_dir, "documents"))


def likeness_to_good_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's score under a model of the documents labelled good and one of all."""
    good = _table(spark, tables_dir, "labels").filter("quality = 1")
    return language_model.score_likeness(_table(spark, tables_dir, "documents"), good)


def token_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token ids written to a compressed table in id order, described from there."""
    return token_files.stored_documents(_table(spark, tables_dir, "documents"), new_work_dir(spark, "token-table"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the one that stays of all with its text."""
    return exact_dedup.find_copies(_table(spark, tables_dir, "documents"))


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines of every document repeat earlier runs, and a hash of what is left."""
    return line_dedup.describe_repeated_lines(_table(spark, tables_dir, "documents"))


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words of every document that stand in benchmark passages, and the items these come from."""
    return decontaminate.describe_contamination(
        _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark")
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard and its place there."""
    return sharding.shard_documents(_table(spark, tables_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash and the smallest id of its group of near duplicates."""
    return simhash.describe_near_duplicates(_table(spark, tables_dir, "documents"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity, learned from two thirds of the labels."""
    return toxicity.describe_toxicity(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document stand in repeated passages, and a hash of the others."""
    return passage_dedup.describe_repeated_passages(_table(spark, tables_dir, "documents"))


def compression_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's counts and ratios, and whether the quality rules keep it."""
    return compression_rules.describe_quality(_table(spark, tables_dir, "documents"))


def tokenizer_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document."""
    return token_alignment.describe_alignment(_table(spark, tables_dir, "documents"))


def divergence_of_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the word use of each language's sources differs, and the terms that set each apart."""
    return source_divergence.source_divergence(_table(spark, tables_dir, "documents"))
