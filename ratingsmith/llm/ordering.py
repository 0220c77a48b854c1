"""Totals over all earlier rows of a table in a given order, without one task seeing it all."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratingsmith.functions.storage import checkpoint


def running_total(
    df: DataFrame, order: list[str], value: str, total: str, within: tuple[str, ...] = ()
) -> DataFrame:
    """``df`` with ``total``: the sum of ``value`` over the rows before, per group of ``within``.

    Rows are dealt out by range and materialised, which fixes the order of
    ties. Each partition adds up its own rows; the sums of the partitions
    before it come from a table with one row per partition and group, which is
    broadcast, so ``within`` must be a column of few values.
    """
    placed = checkpoint(df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()))
    before = Window.partitionBy(*within).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sums = placed.groupBy("_part", *within).agg(F.sum(value).alias("_sum"))
    offsets = sums.select("_part", *within, F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_offset"))
    own = Window.partitionBy("_part", *within).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        placed.withColumn("_own", F.coalesce(F.sum(value).over(own), F.lit(0)))
        .join(F.broadcast(offsets), ["_part", *within])
        .select(*df.columns, (F.col("_offset") + F.col("_own")).alias(total))
    )
