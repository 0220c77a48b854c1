"""Item catalog: one title per item, and prepared items that lack one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingsmith.operators.cleaning import key_support


def catalog_titles(catalog: DataFrame) -> DataFrame:
    """One row per distinct non-null item id with its smallest non-null title.

    Titles compare in binary (UTF-8 byte) order and are copied exactly; an
    empty string is a title, and the title is null only when every listing's
    title is. Joining this table never multiplies rows.
    """
    return (
        catalog.filter(F.col("item_id").isNotNull())
        .groupBy("item_id")
        .agg(F.min("title").alias("title"))
    )


def missing_titles(ratings: DataFrame, titles: DataFrame) -> DataFrame:
    """Items of ``ratings`` that cannot be shown by name.

    One row per item whose title is null or that has no catalog row, with its
    number of ratings and whether a catalog row exists.
    """
    counts = key_support(ratings, "item_id", "n_ratings")
    joined = counts.join(titles.withColumn("_listed", F.lit(True)), "item_id", "left")
    return joined.filter(F.col("title").isNull()).select(
        "item_id",
        F.col("n_ratings").cast("long"),
        F.coalesce(F.col("_listed"), F.lit(False)).alias("in_catalog"),
    )
