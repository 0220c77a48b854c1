"""Readers and writers: declared schemas in, canonical column names out."""

from ratingsmith.sources.feed_lines import parse_review_lines, rejection_reason, with_parsed_line
from ratingsmith.sources.files import read_csv, read_parquet, write_parquet, write_single_csv
from ratingsmith.sources.tables import (
    project_interactions,
    read_catalog,
    read_feed,
    read_interactions,
    read_interactions_with_row_id,
    read_item_factors,
    read_raw_reviews,
    read_user_factors,
    table_path,
)

__all__ = [
    "parse_review_lines",
    "project_interactions",
    "read_catalog",
    "read_csv",
    "read_feed",
    "read_interactions",
    "read_interactions_with_row_id",
    "read_item_factors",
    "read_parquet",
    "read_raw_reviews",
    "read_user_factors",
    "rejection_reason",
    "table_path",
    "with_parsed_line",
    "write_parquet",
    "write_single_csv",
]
