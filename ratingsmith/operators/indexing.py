"""Dense integer dictionaries for users and items, built without the driver.

Matrix factorisation needs 32-bit ids. The dictionary numbers keys 0 .. n-1
by descending row count, ties in ascending binary order of the key, which is
the order MLlib's frequency-ordered string indexer uses, but no label list
ever reaches the driver:

1. count rows per key (partial aggregation handles hot keys);
2. range-partition the counts by (count desc, key asc) and materialise them,
   which fixes each partition's place in the global order;
3. number rows inside each partition, and add the sizes of all earlier
   partitions (a table with one row per partition, so it is broadcast).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratingsmith.functions.storage import checkpoint


def build_dictionary(ratings: DataFrame, key: str, index_col: str) -> DataFrame:
    """``index_col int, key``: a bijection between distinct non-null keys and 0 .. n-1."""
    order = [F.col("_n").desc(), F.col(key).asc()]
    counts = (
        ratings.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    ranged = checkpoint(
        counts.repartitionByRange(*order).withColumn("_part", F.spark_partition_id())
    )
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    )
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        (
            F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
        ).alias("_offset"),
    ).fillna(0, subset=["_offset"])
    return local.join(F.broadcast(offsets), "_part").select(
        (F.col("_offset") + F.col("_local") - 1).cast("int").alias(index_col), F.col(key)
    )


def user_dictionary(ratings: DataFrame) -> DataFrame:
    """``user_idx, user_id``: most active users first."""
    return build_dictionary(ratings, "user_id", "user_idx")


def item_dictionary(ratings: DataFrame) -> DataFrame:
    """``item_idx, item_id``: most rated items first."""
    return build_dictionary(ratings, "item_id", "item_idx")


def encode(ratings: DataFrame, users: DataFrame, items: DataFrame) -> DataFrame:
    """Ratings with ``user_idx`` and ``item_idx`` attached; rows with a null id drop out."""
    return ratings.join(users, "user_id", "inner").join(items, "item_id", "inner").select(
        *ratings.columns, "user_idx", "item_idx"
    )
