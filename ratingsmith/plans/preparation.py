"""Named queries of rating preparation: cleaning, support filters, k-core, quality.

Each takes a Spark session and the folder of tables and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratingsmith.operators import cleaning, history, kcore, quality
from ratingsmith.plans import inputs
from ratingsmith.functions.columns import INTERACTION_COLUMNS
from ratingsmith.plans.jobs import prepare_ratings_job
from ratingsmith.sources import files, tables


def project_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw reviews as ``user_id, item_id, rating, ts``, every row copied exactly."""
    return inputs.interactions(spark, tables_dir)


def complete_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interactions with all four fields present and a numeric rating."""
    return cleaning.complete_ratings(inputs.interactions(spark, tables_dir))


def incomplete_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interactions with a null in any of the four fields."""
    return cleaning.incomplete_rows(inputs.interactions(spark, tables_dir))


def out_of_range_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interactions whose rating is outside 1..5 or NaN."""
    return cleaning.out_of_range_ratings(inputs.interactions(spark, tables_dir))


def latest_per_pair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One rating per (user, item), the newest winning."""
    return inputs.deduplicated(spark, tables_dir)


def frequent_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users with at least 5 ratings after deduplication."""
    return cleaning.frequent_users(inputs.deduplicated(spark, tables_dir))


def frequent_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items with at least 5 ratings after deduplication."""
    return cleaning.frequent_items(inputs.deduplicated(spark, tables_dir))


def min_support_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Single-pass support filter with k = 5: the prepared ratings."""
    return inputs.ratings(spark, tables_dir)


def k_core(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5-core of the deduplicated ratings."""
    return kcore.k_core(inputs.deduplicated(spark, tables_dir))


def kcore_rounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, users and items removed by each peeling round toward the 5-core."""
    return kcore.kcore_rounds(inputs.deduplicated(spark, tables_dir))


def core_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Core number of every user and item of the deduplicated ratings."""
    return kcore.core_numbers(inputs.deduplicated(spark, tables_dir))


def quarantine_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows dropped by cleaning or failing the range rule, written to their own table."""
    rows = tables.read_interactions_with_row_id(spark, tables.table_path(tables_dir, "raw_reviews"))
    path = f"{inputs.work_dir(spark, 'quarantine_reviews')}/quarantine"
    files.write_parquet(cleaning.quarantine(rows), path)
    return files.read_parquet(spark, path)


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four gate rules on the prepared ratings."""
    return quality.quality_report(inputs.ratings(spark, tables_dir))


def strict_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four gate rules plus minimum support of 5, on the 5-core."""
    core = kcore.k_core(inputs.deduplicated(spark, tables_dir))
    return quality.quality_report(core, min_support=cleaning.MIN_SUPPORT)


def _prepare(spark: SparkSession, tables_dir: str, strict: bool, label: str) -> DataFrame:
    work = inputs.work_dir(spark, label)
    result = prepare_ratings_job(
        spark,
        tables.table_path(tables_dir, "raw_reviews"),
        f"{work}/ratings",
        strict=strict,
        raise_on_failure=False,
        report_dir=f"{work}/reports",
    )
    return result.ratings


def prepare_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the preparation job; returns the candidate rows the gate judged."""
    return _prepare(spark, tables_dir, strict=False, label="prepare_ratings")


def prepare_ratings_kcore(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the strict (5-core) preparation job; returns the candidate rows."""
    return _prepare(spark, tables_dir, strict=True, label="prepare_ratings_kcore")


def ratings_with_past_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared ratings with the number and mean of earlier ratings by their user and of their item."""
    return history.with_past_averages(inputs.stored_ratings(spark, tables_dir), complete_ratings(spark, tables_dir))


def ratings_parquet_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared ratings written as Parquet (overwriting) and read back."""
    path = f"{inputs.work_dir(spark, 'ratings_parquet')}/ratings"
    files.write_parquet(inputs.ratings(spark, tables_dir), path)
    return files.read_parquet(spark, path).select(*INTERACTION_COLUMNS)
