"""Toxicity scores from character n-grams scaled by naive Bayes log-count ratios.

Runs of characters of a lower-cased text are hashed to a fixed number of
buckets. For each bucket the labelled texts give the log ratio of its share
among toxic and among clean texts. The buckets that tell the two apart best
become features; a feature that a text has counts with its ratio, and a
logistic regression weighs them. A text's length plays no part.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingsmith.functions.storage import checkpoint
from ratingsmith.llm.text import bounded_slices, mix, row_and, struct_of

GRAM_CHARS = (4, 6)
BUCKET_BITS = 20
MAX_EXAMPLES = 20_000
MAX_FEATURES = 8192
MIN_TEXTS = 4
TOXIC_FROM = 0.7

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class ToxicityModel:
    """The feature of each bucket (-1: none), the weight of each feature, and the intercept."""

    feature: np.ndarray
    weight: np.ndarray
    intercept: float


def gram_buckets(characters: np.ndarray, size: int) -> np.ndarray:
    """The bucket of the gram of ``size`` characters that starts at each of ``characters`` (code points)."""
    count = max(0, len(characters) - size + 1)
    grams = np.full(count, size, dtype=np.uint64)
    for k in range(size):
        grams = grams * _FACTOR + characters[k : k + count]
    return mix(grams) >> np.uint64(64 - BUCKET_BITS)


def features_in(texts: list[bytes], feature: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct (text, feature) pairs of ``texts`` (UTF-8), in order."""
    lowered = [t.decode().lower() for t in texts]
    characters = np.frombuffer("\n".join([*lowered, ""]).encode("utf-32-le"), dtype="<u4").astype(np.uint64)
    ends = np.cumsum([len(t) + 1 for t in lowered])
    pairs = []
    for size in GRAM_CHARS:
        found = feature[gram_buckets(characters, size)]
        at = np.flatnonzero(found >= 0)
        text = np.searchsorted(ends, at, side="right")
        inside = at + size < ends[text]
        pairs.append(text[inside] * len(feature) + found[at[inside]])
    return np.divmod(np.unique(np.concatenate(pairs)), len(feature))


def _count_buckets(examples: DataFrame) -> DataFrame:
    """``bucket, toxic, clean``: how many texts of each label have each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, every = np.zeros((2, 1 << BUCKET_BITS), dtype=np.int64), np.arange(1 << BUCKET_BITS)
        for rows, texts in bounded_slices(batches, "text"):
            for text, toxic in zip(texts, rows.column(1).to_pylist(), strict=True):
                counts[int(toxic), features_in([text], every)[1]] += 1
        used = np.flatnonzero(counts.any(axis=0))
        columns = [pa.array(x) for x in (used, counts[1, used], counts[0, used])]
        yield pa.RecordBatch.from_arrays(columns, ["bucket", "toxic", "clean"])

    counted = examples.select("text", "toxic").mapInArrow(count, "bucket long, toxic long, clean long")
    return counted.groupBy("bucket").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_features: int = MAX_FEATURES,
    min_texts: int = MIN_TEXTS,
) -> ToxicityModel:
    """Fit a model on the texts of ``docs`` whose ids ``labels`` (doc_id, toxic) marks with 0 or 1.

    At most ``max_examples`` labels are used, chosen by a hash of their ids.
    The ``max_features`` buckets that tell the labels apart best become
    features, out of those that at least ``min_texts`` examples have.
    Null labels are left out. With labels of one kind only, every text scores
    by how common that kind is.
    """
    spark = docs.sparkSession
    chosen = (
        labels.select("doc_id", F.col("toxic").cast("int").alias("toxic"))
        .filter("doc_id is not null and toxic in (0, 1)")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    examples = checkpoint(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic"))
    size = examples.agg(F.count("*").alias("n"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")).first()
    feature = np.full(1 << BUCKET_BITS, -1, dtype=np.int64)
    if size["toxic"] in (0, size["n"]):
        share = (size["toxic"] + 1) / (size["n"] + 2)
        return ToxicityModel(feature, np.zeros(1), float(np.log(share / (1 - share))))
    toxic_share = (F.col("toxic") + 1) / (size["toxic"] + 2)
    clean_share = (F.col("clean") + 1) / (size["n"] - size["toxic"] + 2)
    ratios = (
        _count_buckets(examples)
        .filter(F.col("toxic") + F.col("clean") >= min_texts)
        .withColumn("ratio", F.log(toxic_share / clean_share))
        .orderBy((F.abs("ratio") * F.sqrt(F.col("toxic") + F.col("clean"))).desc(), "bucket")
        .limit(max_features)
        .collect()
    )
    feature[[x["bucket"] for x in ratios]] = np.arange(len(ratios))
    ratio = np.array([x["ratio"] for x in ratios])
    shared = spark.sparkContext.broadcast((feature, ratio))

    @F.udf(VectorUDT())
    def scaled(text):
        known, ratios = shared.value
        present = features_in([(text or "").encode()], known)[1]
        return Vectors.sparse(max(1, len(ratios)), present, ratios[present])

    fit = LogisticRegression(labelCol="toxic", regParam=1e-4, standardization=False, maxIter=60).fit(
        checkpoint(examples.select("toxic", scaled("text").alias("features")))
    )
    weights = np.append(fit.coefficients.toArray()[: len(ratio)] * ratio, 0.0)
    return ToxicityModel(feature, weights, float(fit.intercept))


def score_toxicity(docs: DataFrame, model: ToxicityModel, keep: list[str], text_col: str = "text") -> DataFrame:
    """``row`` (a struct of the ``keep`` columns) and ``score double``, from 0 to 1, for every row.

    An empty or null text has no features and scores by the intercept alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in bounded_slices(batches, "text"):
            text, found = features_in(texts, shared.value.feature)
            total = np.bincount(text, shared.value.weight[found], minlength=len(texts)) + shared.value.intercept
            scores = 1 / (1 + np.exp(-np.clip(total, -500, 500)))
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(scores)], ["row", "score"])

    rows = docs.select(struct_of(keep).alias("row"), F.col(text_col).alias("text"))
    return rows.mapInArrow(score, row_and(rows, "score double"))


def is_held_out(column: str = "doc_id"):
    """True for the third of the ids whose labels are kept for measuring."""
    return F.coalesce(F.crc32(F.col(column).cast("string")) % 3 == 1, F.lit(False))


def describe_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document, learned from the labels not held out."""
    model = train_toxicity(docs, labels.filter(~is_held_out()))
    scored = score_toxicity(docs, model, ["doc_id"]).select("row.doc_id", "score")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    )


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that score below the threshold, learned from the labels not held out."""
    model = train_toxicity(docs, labels.filter(~is_held_out()))
    clean = score_toxicity(docs, model, docs.columns).filter(F.col("score") < TOXIC_FROM)
    return clean.select(*[F.col("row").getField(c).alias(c) for c in docs.columns])
