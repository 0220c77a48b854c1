"""Shared inputs of the named queries: each is derived from a folder of tables.

The folder holds one Parquet table per name (``raw_reviews``,
``product_meta``, ``review_feed``, ``user_factors``, ``item_factors``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingsmith.functions.storage import new_work_dir, stored
from ratingsmith.operators import catalog as catalog_ops
from ratingsmith.operators import cleaning, indexing, sampling
from ratingsmith.sources import tables
from ratingsmith.streaming import FeedSource


def interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw reviews projected to the canonical interaction columns."""
    return tables.read_interactions(spark, tables.table_path(tables_dir, "raw_reviews"))


def deduplicated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete interactions, latest rating per (user, item)."""
    return cleaning.clean_ratings(interactions(spark, tables_dir))


def stored_deduplicated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same rows, cleaned once for plans that read them several times."""
    return stored(deduplicated(spark, tables_dir), "deduplicated")


def ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared ratings: deduplicated rows after the single-pass support filter.

    The filter reads its input three times, for the rows and for both key
    counts, so the raw table is cleaned and stored first.
    """
    return cleaning.min_support(stored_deduplicated(spark, tables_dir))


def stored_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared ratings, materialised for plans that read them several times."""
    return stored(ratings(spark, tables_dir), "ratings")


def split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared ratings with the reproducible 80/20 ``split`` column."""
    return sampling.train_test_split(ratings(spark, tables_dir))


def encoded_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared ratings with dictionary indices and the split column."""
    r = stored_ratings(spark, tables_dir)
    encoded = indexing.encode(r, indexing.user_dictionary(r), indexing.item_dictionary(r))
    return sampling.train_test_split(encoded)


def catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog rows as ``item_id, title``."""
    return tables.read_catalog(spark, tables.table_path(tables_dir, "product_meta"))


def titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One title per catalog item."""
    return catalog_ops.catalog_titles(catalog(spark, tables_dir))


def user_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved reviewer factors."""
    return tables.read_user_factors(spark, tables.table_path(tables_dir, "user_factors"))


def item_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved product factors, keyed by ``item_id``."""
    return tables.read_item_factors(spark, tables.table_path(tables_dir, "item_factors"))


def test_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The held-out rows of the prepared ratings."""
    return split(spark, tables_dir).filter(F.col("split") == sampling.TEST).select(
        "user_id", "item_id", "rating"
    )


def feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landing feed table as a batch."""
    return tables.read_feed(spark, tables.table_path(tables_dir, "review_feed"))


def feed_source(tables_dir: str) -> FeedSource:
    """The landing feed table as a stream source, whether it is one file or a folder of them.

    A file stream takes a single file only through a pattern, here one that
    matches nothing but the table's own path.
    """
    path = tables.table_path(tables_dir, "review_feed")
    return FeedSource(folder=f"{path[:-1]}[{path[-1]}]")


def work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder on shared storage for one query run's outputs."""
    return new_work_dir(spark, label)
