"""Structured Streaming jobs over the landing feed of review lines."""

from ratingsmith.streaming.feed_jobs import (
    FeedSource,
    IngestTables,
    compact_ratings,
    current_ratings,
    daily_counts_stream,
    feed_stream,
    ingest_review_feed,
    item_support_stream,
    late_lines,
    quality_monitor_stream,
    quarantined_lines,
    rating_histogram_stream,
    ratings_with_log,
    review_profile_stream,
)

__all__ = [
    "FeedSource",
    "IngestTables",
    "compact_ratings",
    "current_ratings",
    "daily_counts_stream",
    "feed_stream",
    "ingest_review_feed",
    "item_support_stream",
    "late_lines",
    "quality_monitor_stream",
    "quarantined_lines",
    "rating_histogram_stream",
    "ratings_with_log",
    "review_profile_stream",
]
