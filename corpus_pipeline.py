"""From raw documents to token ids: the stages of a training corpus, in order.

Each stage takes (spark, docs, tables_dir) and returns the documents that the
next one works on. ``run`` writes every stage's result as Parquet to shared
storage and reads it back, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingsmith.functions.storage import new_work_dir
from ratingsmith.llm.byte_pairs import decode_ids, encode_texts
from ratingsmith.llm.decontaminate import remove_benchmark
from ratingsmith.llm.line_dedup import remove_repeated_lines
from ratingsmith.llm.simhash import drop_near_duplicates
from ratingsmith.llm.toxicity import drop_toxic


def _with_length(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars``, where there is one, brought up to date with the text."""
    if "n_chars" not in docs.columns:
        return docs
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return docs.select(*[F.coalesce(length, "n_chars").alias(c) if c == "n_chars" else c for c in docs.columns])


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model rejects go."""
    return drop_toxic(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Later copies of repeated line runs go; every document stays, an emptied one too."""
    return _with_length(remove_repeated_lines(docs))


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near duplicates the document with the smallest id stays."""
    return drop_near_duplicates(docs)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Passages that stand in the benchmark are cut out; every document stays."""
    return _with_length(remove_benchmark(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet")))


def encode_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, with hashes of the ids and of the text decoded from them."""
    return decode_ids(encode_texts(docs)).select(
        "doc_id",
        "n_tokens",
        "ids",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("line dedup", cut_repeated_lines),
    ("near-duplicate removal", keep_one_near_duplicate),
    ("benchmark decontamination", cut_benchmark_passages),
    ("byte-pair encoding", encode_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table of ``tables_dir``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES:
        path = new_work_dir(spark, "corpus")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
