"""Writers and round-trip readers for Parquet tables and single-file CSV reports.

Parquet is the hand-off format between jobs. CSV is only for small reports
(tuning tables, titled lists for a handful of users), so writing them as one
file through a single task is bounded by the report's size, not the data's.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratingsmith.functions.storage import checkpoint

# CSV options that make text survive a round trip: quotes are escaped by
# doubling them, no white space is trimmed and fields may span lines.
_CSV_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "encoding": "UTF-8",
    "lineSep": "\n",
}
# On write a null is an empty unquoted field and an empty string is "". On
# read the parser reports an empty unquoted field as a NUL character, which
# is then read as null, while the quoted empty field stays an empty string.
CSV_WRITE_OPTIONS = {**_CSV_COMMON, "emptyValue": '""'}
CSV_READ_OPTIONS = {**_CSV_COMMON, "nullValue": "\u0000", "emptyValue": ""}


def write_parquet(df: DataFrame, path: str) -> None:
    """Write ``df`` as Parquet at ``path``, replacing any earlier output."""
    df.write.mode("overwrite").parquet(path)


def read_parquet(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a Parquet folder, optionally under a declared schema."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def write_single_csv(df: DataFrame, path: str, order_by: list[str] | None = None) -> None:
    """Write a small report as exactly one CSV file with a header, overwriting.

    Rows are sorted by ``order_by`` inside the single output partition. The
    report is computed first, by as many tasks as its plan has. Otherwise the
    one task that writes the file would also do the joins that lead to it.
    """
    one = checkpoint(df).coalesce(1)
    if order_by:
        one = one.sortWithinPartitions(*order_by)
    one.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a CSV report folder written by :func:`write_single_csv`."""
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)


# Folder of the marker files, which readers of the whole table folder pass over.
_COMPLETE = "_complete"


def write_new_version(df: DataFrame, table: str) -> int:
    """Write ``df`` as the next version of a versioned Parquet table; returns its number.

    Versions live in ``<table>/version=<n>`` folders, so readers of an older
    version are never disturbed and writing the same content again only adds
    a newer, equal version. A version counts once a marker file for it has
    been written, after all its rows: if the write fails at any moment, the
    earlier version stays the newest, and the next write replaces what the
    failed one left.
    """
    spark = df.sparkSession
    latest = latest_version(spark, table)
    version = 0 if latest is None else latest + 1
    df.write.mode("overwrite").parquet(f"{table}/version={version}")
    spark.range(1).coalesce(1).write.mode("overwrite").parquet(f"{table}/{_COMPLETE}/version={version}")
    return version


def versions(spark: SparkSession, table: str) -> list[int]:
    """The versions that were written completely, oldest first, those without rows too."""
    listing = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    number = F.regexp_extract("path", r"/version=(\d+)/[^/]*$", 1).try_cast("int")
    try:
        found = listing.load(f"{table}/{_COMPLETE}").select(number.alias("n")).dropna().distinct().collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return sorted(row.n for row in found)


def latest_version(spark: SparkSession, table: str) -> int | None:
    """The newest complete version; None without any."""
    return max(versions(spark, table), default=None)


def read_version(spark: SparkSession, table: str, version: int | None = None) -> DataFrame:
    """One version of a versioned table, the newest by default."""
    if version is None:
        version = latest_version(spark, table)
    return spark.read.parquet(f"{table}/version={version}")


def newest_path(spark: SparkSession, table: str) -> str:
    """The folder of the newest complete version, or ``table`` itself if it has no versions."""
    version = latest_version(spark, table)
    return table if version is None else f"{table}/version={version}"
