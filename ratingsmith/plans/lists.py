"""Named queries of top-N lists from the saved factors, and reports on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingsmith.functions.storage import checkpoint
from ratingsmith.operators import recommend, sampling
from ratingsmith.operators import similar_items as similar
from ratingsmith.plans import inputs
from ratingsmith.plans.feed import merge_feed_into_ratings
from ratingsmith.sources import files

LIST_LENGTH = 10
TITLED_SCHEMA = "user_id string, rank int, item_id string, title string, score double"


def top_n_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 10 items for every user with saved factors, over the whole item range."""
    return recommend.top_n(
        inputs.user_factors(spark, tables_dir), inputs.item_factors(spark, tables_dir), LIST_LENGTH
    )


def exclude_seen_top_n(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 10 items per user, never one the user rated in the training split."""
    seen = inputs.split(spark, tables_dir).filter(F.col("split") == sampling.TRAIN)
    return recommend.top_n(
        inputs.user_factors(spark, tables_dir),
        inputs.item_factors(spark, tables_dir),
        LIST_LENGTH,
        exclude=seen.select("user_id", "item_id"),
    )


def titled_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titled top 10 lists for the sampled users that have factors, by user and rank.

    Only the sampled users are scored: the sample is applied to the user
    factors before any scoring happens.
    """
    sample = sampling.user_sample(inputs.ratings(spark, tables_dir))
    users = inputs.user_factors(spark, tables_dir).join(sample, "user_id", "left_semi")
    lists = recommend.top_n(users, inputs.item_factors(spark, tables_dir), LIST_LENGTH)
    return recommend.titled(lists, inputs.titles(spark, tables_dir))


def recommendations_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titled lists written as one CSV file with a header, read back unchanged."""
    path = f"{inputs.work_dir(spark, 'recommendations_csv')}/recommendations"
    files.write_single_csv(titled_recommendations(spark, tables_dir), path, order_by=["user_id", "rank"])
    return files.read_csv(spark, path, TITLED_SCHEMA)


def item_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many users' lists each item reaches, next to its number of ratings."""
    return recommend.item_exposure(top_n_lists(spark, tables_dir), inputs.ratings(spark, tables_dir))


def score_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many list scores fall outside the 1..5 rating scale."""
    return recommend.score_range(top_n_lists(spark, tables_dir))


def catalog_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of catalogue items that appear in at least one top 10 list."""
    return recommend.catalog_coverage(top_n_lists(spark, tables_dir), inputs.titles(spark, tables_dir))


def ranking_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well the top 10 lists find held-out items, next to lists of the most rated items."""
    split = checkpoint(inputs.split(spark, tables_dir))
    factors = inputs.user_factors(spark, tables_dir)
    held_out = split.filter(F.col("split") == sampling.TEST).join(factors, "user_id", "left_semi")
    relevant = held_out.select("user_id", "item_id")
    train = split.filter(F.col("split") == sampling.TRAIN)
    users = factors.join(relevant, "user_id", "left_semi")
    model = recommend.top_n(users, inputs.item_factors(spark, tables_dir), LIST_LENGTH, exclude=train)
    popular = recommend.popular_lists(train, users.select("user_id"), LIST_LENGTH)
    return recommend.ranking_quality({"model": model, "popular": popular}, relevant, LIST_LENGTH)


def similar_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten items for every item, the most alike in who rated them and how."""
    return similar.similar_items(inputs.ratings(spark, tables_dir), LIST_LENGTH)


def refresh_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten new titled items for every known user after a feed delivery, written as a table.

    Users with saved factors get the items that the model scores highest, all
    others the most rated ones. Nobody gets an item they have rated.
    """
    history = merge_feed_into_ratings(spark, tables_dir)
    factors = inputs.user_factors(spark, tables_dir)
    modelled = recommend.top_n(factors, inputs.item_factors(spark, tables_dir), LIST_LENGTH, exclude=history)
    others = history.select("user_id").distinct().join(factors, "user_id", "left_anti")
    popular = recommend.popular_lists(history, others, LIST_LENGTH)
    lists = modelled.withColumn("source", F.lit("model")).unionByName(
        popular.withColumns({"score": F.lit(None).cast("double"), "source": F.lit("popular")})
    )
    titled = lists.join(inputs.titles(spark, tables_dir), "item_id", "left").select(
        "user_id", "rank", "item_id", "title", F.round("score", 3).alias("score"), "source"
    )
    path = f"{inputs.work_dir(spark, 'refresh_recommendations')}/recommendations"
    files.write_parquet(titled, path)
    return files.read_parquet(spark, path)
