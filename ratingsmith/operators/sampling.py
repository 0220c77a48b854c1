"""Reproducible splits, folds and user samples from content hashes.

A row's split is decided by the MD5 of ``seed|user_id|item_id`` alone, so it
does not depend on partitioning, row order or the engine, unlike a seeded
per-partition random split. No shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingsmith.functions.columns import hash_bucket

SEED = 42
TRAIN = "train"
TEST = "test"


def split_label(
    seed: int = SEED,
    weights: Sequence[int] = (80, 20),
    names: Sequence[str] = (TRAIN, TEST),
) -> Column:
    """Split name per row from its hash bucket in 0..99; ``weights`` are percentages."""
    if sum(weights) != 100 or len(weights) != len(names):
        raise ValueError("weights must be percentages summing to 100, one per name")
    bucket = hash_bucket(seed, 100, "user_id", "item_id")
    label = None
    upper = 0
    for weight, name in zip(weights, names):
        upper += weight
        cond = bucket < upper
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
    return label


def train_test_split(
    ratings: DataFrame,
    seed: int = SEED,
    weights: Sequence[int] = (80, 20),
    names: Sequence[str] = (TRAIN, TEST),
) -> DataFrame:
    """Ratings with a ``split`` column; every row lands in exactly one split."""
    return ratings.withColumn("split", split_label(seed, weights, names))


def with_fold(ratings: DataFrame, n_folds: int = 3, seed: int = SEED) -> DataFrame:
    """Ratings with ``fold`` in 0 .. n_folds-1 from the same content hash."""
    return ratings.withColumn("fold", hash_bucket(seed, n_folds, "user_id", "item_id").cast("int"))


def user_sample(ratings: DataFrame, n: int = 10, seed: int = SEED) -> DataFrame:
    """The ``n`` distinct users with the smallest MD5 of ``seed|user_id`` (all when fewer).

    Planned as a top-k: each partition keeps its n best before the merge.
    """
    users = ratings.select("user_id").filter(F.col("user_id").isNotNull()).distinct()
    key = F.md5(F.concat_ws("|", F.lit(str(seed)), F.col("user_id")))
    return users.orderBy(key, "user_id").limit(n)


def split_coverage(split: DataFrame, train: str = TRAIN) -> DataFrame:
    """Rows, users and items per split, and rows a model fitted on ``train`` cannot score.

    ``n_cold_rows`` counts rows whose user or item has no row in the training
    split (always 0 for the training split itself): they are the rows a
    factor model drops as cold start, known before any model is fitted.
    """
    train_rows = split.filter(F.col("split") == train)
    seen_users = train_rows.select("user_id").distinct().withColumn("_user_seen", F.lit(True))
    seen_items = train_rows.select("item_id").distinct().withColumn("_item_seen", F.lit(True))
    flagged = split.join(seen_users, "user_id", "left").join(seen_items, "item_id", "left")
    cold = F.col("_user_seen").isNull() | F.col("_item_seen").isNull()
    return flagged.groupBy("split").agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.count_distinct("user_id").cast("long").alias("n_users"),
        F.count_distinct("item_id").cast("long").alias("n_items"),
        F.count_if(cold).cast("long").alias("n_cold_rows"),
    )
