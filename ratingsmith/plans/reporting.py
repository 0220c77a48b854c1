"""Named queries of profiles and report tables over reviews, ratings and the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratingsmith.operators import catalog as catalog_ops
from ratingsmith.operators import active_reviewers, cleaning, kcore, profile
from ratingsmith.plans import inputs
from ratingsmith.sources import files


def profile_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review, user and item counts, density and sparsity of the raw reviews."""
    return profile.profile_reviews(inputs.interactions(spark, tables_dir))


def rating_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw reviews per rating value, null and NaN included."""
    return profile.rating_histogram(inputs.interactions(spark, tables_dir))


def star_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw reviews per whole star 1..5 with shares."""
    return profile.star_shares(inputs.interactions(spark, tables_dir))


def retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows, prepared rows and the share kept."""
    return profile.retention(inputs.interactions(spark, tables_dir), inputs.ratings(spark, tables_dir))


def min_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smallest user and item degree among the prepared ratings."""
    return profile.min_degrees(inputs.ratings(spark, tables_dir))


def degree_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users (items) per number of ratings, after deduplication."""
    return profile.degree_distribution(inputs.deduplicated(spark, tables_dir))


def reduction_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows left at each preparation stage with their share of the raw count.

    The raw table is deduplicated once; both support filters start from the
    stored rows.
    """
    raw = inputs.interactions(spark, tables_dir)
    complete = cleaning.complete_ratings(raw)
    deduplicated = inputs.stored_deduplicated(spark, tables_dir)
    single_pass = cleaning.min_support(deduplicated)
    core = kcore.k_core(deduplicated)
    return profile.stage_counts(
        [
            ("raw", raw),
            ("complete", complete),
            ("deduplicated", deduplicated),
            ("single_pass", single_pass),
            ("k_core", core),
        ]
    )


def reviewers_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct and returning reviewers of every month, read from a stored table of daily sketches."""
    table = f"{inputs.work_dir(spark, 'reviewers_by_month')}/days"
    version = files.write_new_version(active_reviewers.daily_sketches(inputs.interactions(spark, tables_dir)), table)
    return active_reviewers.reviewers_by_month(files.read_version(spark, table, version))


def read_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog rows as ``item_id, title``."""
    return inputs.catalog(spark, tables_dir)


def catalog_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One title per catalog item."""
    return inputs.titles(spark, tables_dir)


def catalog_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing and repeated catalog keys and missing titles."""
    return profile.catalog_profile(inputs.catalog(spark, tables_dir))


def missing_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared items with no catalog title."""
    return catalog_ops.missing_titles(inputs.ratings(spark, tables_dir), inputs.titles(spark, tables_dir))


def approx_review_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based estimate of distinct users and items of the raw reviews."""
    return profile.approx_review_profile(inputs.interactions(spark, tables_dir))


def approx_degree_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 0.5, 0.9 and 0.99 quantiles of user and item degrees."""
    return profile.approx_degree_quantiles(inputs.ratings(spark, tables_dir))


def approx_heavy_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items holding at least 1% of raw reviews, found in one bounded-memory pass."""
    return profile.approx_heavy_items(inputs.interactions(spark, tables_dir))
