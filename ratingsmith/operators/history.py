"""What was known of a user and an item before each rating.

Features for a model must not see later ratings. The counts and sums before
each moment are running totals over a key's ratings in time order. One key can
hold a third of all rows, so no task runs through a whole key: ratings are
first added up per moment, the moments are cut into ranges of about equal size,
and totals run over whole ranges and inside each range apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratingsmith.functions.storage import stored

_BEFORE = (Window.unboundedPreceding, -1)


def totals_before(events: DataFrame, key: str, at: str = "ts") -> DataFrame:
    """``key, at, n_before, sum_before`` for every distinct moment of a key.

    ``events`` has ``n`` and ``value`` to add up; those with the same ``at``
    do not count for each other.
    """
    moments = events.groupBy(key, at).agg(F.sum("n").alias("n"), F.sum("value").alias("value"))
    ranged = stored(moments.repartitionByRange(key, at).withColumn("_range", F.spark_partition_id()), "moments")
    whole = Window.partitionBy(key).orderBy("_range").rowsBetween(*_BEFORE)
    ranges = ranged.groupBy(key, "_range").agg(F.sum("n").alias("n"), F.sum("value").alias("value")).select(
        key, "_range", F.sum("n").over(whole).alias("_n"), F.sum("value").over(whole).alias("_value")
    )
    inside = Window.partitionBy(key, "_range").orderBy(at).rowsBetween(*_BEFORE)
    running = ranged.select(key, at, "_range", F.sum("n").over(inside).alias("n"), F.sum("value").over(inside).alias("value"))
    zero = F.lit(0)
    return running.join(ranges, [key, "_range"]).select(
        key,
        at,
        (F.coalesce("n", zero) + F.coalesce("_n", zero)).alias("n_before"),
        (F.coalesce("value", zero) + F.coalesce("_value", zero)).alias("sum_before"),
    )


def with_past_averages(ratings: DataFrame, history: DataFrame) -> DataFrame:
    """``ratings`` with the number and mean of earlier ratings by the same user and of the same item.

    Adds ``user_n_before``, ``user_mean_before``, ``item_n_before`` and
    ``item_mean_before``. ``history`` rows count once however often they are
    repeated, and only with a finite rating. A row knows nothing of ratings
    with its own ``ts`` or a later one. A mean over no ratings is null.
    """
    past = history.filter(F.abs("rating") < float("inf")).select("user_id", "item_id", "rating", "ts").distinct()
    events = past.select("*", F.lit(1).alias("n"), F.col("rating").alias("value")).unionByName(
        ratings.select("user_id", "item_id", "rating", "ts", F.lit(0).alias("n"), F.lit(0.0).alias("value"))
    )
    events = stored(events, "rating-history")
    found = ratings
    for key, name in (("user_id", "user"), ("item_id", "item")):
        totals = totals_before(events, key).select(
            key,
            "ts",
            F.col("n_before").alias(f"{name}_n_before"),
            F.when(F.col("n_before") > 0, F.col("sum_before") / F.col("n_before")).alias(f"{name}_mean_before"),
        )
        found = found.join(totals, [key, "ts"])
    added = [f"{name}_{value}_before" for name in ("user", "item") for value in ("n", "mean")]
    return found.select(*ratings.columns, *added)
