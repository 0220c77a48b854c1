"""Declared-schema readers for the review dump, catalog, feed and factor tables.

Schemas are declared rather than inferred: inference costs an extra scan and
can change with the data. Readers map source column names onto the canonical
interaction names (``user_id, item_id, rating, ts``) so no other module needs
to know them. Selecting columns right after the read lets Parquet prune to the
columns used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    FloatType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

RAW_REVIEW_SCHEMA = StructType(
    [
        StructField("rating", DoubleType()),
        StructField("title", StringType()),
        StructField("text", StringType()),
        StructField("images", ArrayType(StringType())),
        StructField("asin", StringType()),
        StructField("parent_asin", StringType()),
        StructField("user_id", StringType()),
        StructField("timestamp", LongType()),
        StructField("helpful_vote", LongType()),
        StructField("verified_purchase", BooleanType()),
    ]
)

# The four review fields the rating jobs use, under their source names.
REVIEW_INTERACTION_SCHEMA = StructType(
    [
        StructField("user_id", StringType()),
        StructField("parent_asin", StringType()),
        StructField("rating", DoubleType()),
        StructField("timestamp", LongType()),
    ]
)

# Two catalog fields only: nested attributes whose keys differ only by case
# ("Color", "color") are never read, so they cannot break the reader.
CATALOG_SCHEMA = StructType(
    [StructField("parent_asin", StringType()), StructField("title", StringType())]
)

FEED_SCHEMA = StructType(
    [
        StructField("event_id", LongType()),
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("received_at", TimestampType()),
        StructField("line", StringType()),
    ]
)

USER_FACTOR_SCHEMA = StructType(
    [StructField("user_id", StringType()), StructField("features", ArrayType(FloatType()))]
)
ITEM_FACTOR_SCHEMA = StructType(
    [StructField("parent_asin", StringType()), StructField("features", ArrayType(FloatType()))]
)


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_raw_reviews(
    spark: SparkSession, path: str, fmt: str = "parquet", infer_schema: bool = False
) -> DataFrame:
    """Every column of the review dump, under its declared schema by default.

    ``fmt`` is any Spark file format; for gzip JSON Lines use ``"json"``.
    JSON is read permissively: a malformed line becomes an all-null row.
    ``infer_schema`` asks Spark to infer the schema instead, which costs an
    extra pass over the input and can change with the data.
    """
    reader = spark.read if infer_schema else spark.read.schema(RAW_REVIEW_SCHEMA)
    return reader.format(fmt).load(path)


def project_interactions(reviews: DataFrame) -> DataFrame:
    """Canonical interaction columns of raw reviews, copied exactly.

    ``parent_asin`` becomes ``item_id`` and ``timestamp`` becomes ``ts``; nulls,
    NaN, repeats, odd times and untrimmed ids are all kept.
    """
    return reviews.select(
        F.col("user_id"),
        F.col("parent_asin").alias("item_id"),
        F.col("rating"),
        F.col("timestamp").alias("ts"),
    )


def read_interactions(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Raw reviews projected to ``user_id, item_id, rating, ts`` (text discarded).

    With ``fmt="json"`` the input is JSON Lines, gzipped or not. A line that is
    not a JSON object is a row of nulls; blank lines are skipped.
    """
    if fmt == "json":
        # Spark's JSON source would turn a line with an array into one row per element.
        lines = spark.read.text(path).filter(F.col("value").rlike(r"\S"))
        line = F.when(F.col("value").rlike(r"^\s*\{"), F.col("value"))
        reviews = lines.select(F.from_json(line, REVIEW_INTERACTION_SCHEMA).alias("review")).select("review.*")
    else:
        reviews = spark.read.schema(REVIEW_INTERACTION_SCHEMA).format(fmt).load(path)
    return project_interactions(reviews)


def read_interactions_with_row_id(spark: SparkSession, path: str) -> DataFrame:
    """Interactions plus ``row_id``, a stable identity of each stored row.

    The identity is the file path and the row's index inside that Parquet
    file, so it is the same every time the plan is recomputed, which lets
    operators tell apart rows whose values are identical.
    """
    reviews = spark.read.schema(REVIEW_INTERACTION_SCHEMA).parquet(path)
    return reviews.select(
        F.col("user_id"),
        F.col("parent_asin").alias("item_id"),
        F.col("rating"),
        F.col("timestamp").alias("ts"),
        F.struct(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.row_index").alias("row"),
        ).alias("row_id"),
    )


def read_catalog(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Catalog rows as ``item_id, title``, repeats and null keys included."""
    catalog = spark.read.schema(CATALOG_SCHEMA).format(fmt).load(path)
    return catalog.select(F.col("parent_asin").alias("item_id"), F.col("title"))


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """The landing feed table (one row per line received) as a batch."""
    return spark.read.schema(FEED_SCHEMA).parquet(path)


def read_user_factors(spark: SparkSession, path: str) -> DataFrame:
    """Saved reviewer factors as ``user_id, features``."""
    return spark.read.schema(USER_FACTOR_SCHEMA).parquet(path)


def read_item_factors(spark: SparkSession, path: str) -> DataFrame:
    """Saved product factors as ``item_id, features``."""
    factors = spark.read.schema(ITEM_FACTOR_SCHEMA).parquet(path)
    return factors.select(F.col("parent_asin").alias("item_id"), F.col("features"))
