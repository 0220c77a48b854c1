"""Named queries over the landing feed, as batch jobs and as streaming jobs.

Streaming queries read the feed table as a file stream, run until they have
caught up with everything available, keep their progress in a checkpoint
under shared storage, and return the result table as it stands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratingsmith.operators import feed as feed_ops
from ratingsmith.operators import kcore
from ratingsmith.plans import inputs
from ratingsmith.sources import files
from ratingsmith.sources.feed_lines import parse_review_lines as parse_lines
from ratingsmith import streaming


def parse_review_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed row with its four typed fields parsed from the JSON line."""
    return parse_lines(inputs.feed(spark, tables_dir))


def dedupe_feed_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each feed event once, at its earliest arrival."""
    return feed_ops.first_arrivals(inputs.feed(spark, tables_dir))


def feed_bad_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events that cannot become ratings, with the reason; the lines go to a quarantine table."""
    path = f"{inputs.work_dir(spark, 'feed_bad_lines')}/quarantine"
    files.write_parquet(feed_ops.bad_lines(inputs.feed(spark, tables_dir)), path)
    return files.read_parquet(spark, path).drop("line")


def ingest_review_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming ingest of the feed; the upserted ratings table after catching up."""
    tables = streaming.ingest_review_feed(
        spark, inputs.feed_source(tables_dir), inputs.work_dir(spark, "ingest_review_feed")
    )
    return streaming.current_ratings(spark, tables)


def merge_feed_into_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned dump ratings upserted with ingested feed ratings, written as a new version."""
    work = inputs.work_dir(spark, "merge_feed_into_ratings")
    ingested = streaming.ingest_review_feed(spark, inputs.feed_source(tables_dir), f"{work}/ingest")
    merged = feed_ops.merge_ratings(
        inputs.deduplicated(spark, tables_dir), streaming.current_ratings(spark, ingested)
    )
    table = f"{work}/ratings"
    version = files.write_new_version(merged, table)
    return files.read_version(spark, table, version)


def kcore_after_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ratings that a feed delivery adds to the stored 5-core or changes in it.

    The new core is written as the next version of the stored one. It is
    grown from the earlier core, not peeled anew.
    """
    table = f"{inputs.work_dir(spark, 'kcore_after_feed')}/core"
    earlier = inputs.stored_deduplicated(spark, tables_dir)
    files.write_new_version(kcore.k_core(earlier), table)
    core = files.read_version(spark, table)
    merged = merge_feed_into_ratings(spark, tables_dir)
    added = merged.join(earlier, ["user_id", "item_id"], "left_anti")
    version = files.write_new_version(kcore.extend_core(core, merged, added), table)
    return kcore.core_changes(core, files.read_version(spark, table, version))


def stream_rating_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running count of feed events per rating value."""
    return streaming.rating_histogram_stream(
        spark, inputs.feed_source(tables_dir), inputs.work_dir(spark, "stream_rating_histogram")
    )


def stream_review_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running exact review, user and item counts and density of the feed."""
    return streaming.review_profile_stream(
        spark, inputs.feed_source(tables_dir), inputs.work_dir(spark, "stream_review_profile")
    )


def stream_item_support(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running distinct reviewers per item, flagged at five."""
    return streaming.item_support_stream(
        spark, inputs.feed_source(tables_dir), inputs.work_dir(spark, "stream_item_support")
    )


def stream_quality_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running data-quality counters of the feed."""
    return streaming.quality_monitor_stream(
        spark, inputs.feed_source(tables_dir), inputs.work_dir(spark, "stream_quality_monitor")
    )


def stream_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted reviews per event-time day, finalised once the watermark passes."""
    return streaming.daily_counts_stream(
        spark, inputs.feed_source(tables_dir), inputs.work_dir(spark, "stream_daily_counts")
    )


def compact_feed_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fold the ingested feed into a new version of the ratings table; its rows, changes and versions."""
    work = inputs.work_dir(spark, "compact_feed_ratings")
    table = f"{work}/ratings"
    files.write_new_version(inputs.deduplicated(spark, tables_dir), table)
    ingested = streaming.ingest_review_feed(spark, inputs.feed_source(tables_dir), f"{work}/ingest")
    return streaming.compact_ratings(spark, table, ingested)


def feed_late_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted feed reviews that arrived more than three days behind the newest one before them."""
    return streaming.late_lines(
        spark, inputs.feed_source(tables_dir), inputs.work_dir(spark, "feed_late_lines")
    )
