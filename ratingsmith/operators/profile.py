"""Profiles of raw reviews, prepared ratings and the catalog.

Each profile is one aggregate (or a union of small aggregates) that returns a
DataFrame; nothing is printed and nothing is collected except where noted.
Approximate variants use bounded-memory sketches for dumps too large to
count exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratingsmith.functions.columns import safe_ratio
from ratingsmith.functions.storage import checkpoint
from ratingsmith.operators.cleaning import key_support


def _distinct_with_null(col: str):
    """Distinct values of ``col`` where null counts as one value."""
    return F.count_distinct(col) + F.max(F.col(col).isNull().cast("long"))


def profile_reviews(interactions: DataFrame) -> DataFrame:
    """Review, user and item counts and matrix density of raw interactions.

    Every row counts, repeats included, and a null id counts as one value.
    ``density`` is reviews / (users x items), null when that product is 0;
    ``sparsity`` is 1 - density.
    """
    counts = interactions.agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.coalesce(_distinct_with_null("user_id"), F.lit(0)).alias("n_users"),
        F.coalesce(_distinct_with_null("item_id"), F.lit(0)).alias("n_items"),
    )
    density = safe_ratio(F.col("n_reviews"), F.col("n_users").cast("double") * F.col("n_items"))
    return counts.select(
        F.col("n_reviews").cast("long"),
        F.col("n_users").cast("long"),
        F.col("n_items").cast("long"),
        density.alias("density"),
        (F.lit(1.0) - density).alias("sparsity"),
    )


def rating_histogram(interactions: DataFrame) -> DataFrame:
    """Rows per distinct rating value, sorted by rating; null and NaN are one group each."""
    return (
        interactions.groupBy("rating")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy("rating")
    )


def star_shares(interactions: DataFrame, stars: Sequence[int] = (1, 2, 3, 4, 5)) -> DataFrame:
    """Rows per whole star with each star's share of all starred rows.

    A row counts for a star only when its rating equals the star exactly, so
    half stars, nulls, NaN and out-of-range values count for none. Stars with
    no rows appear with ``n = 0``.
    """
    spark = interactions.sparkSession
    star_rows = spark.createDataFrame([(int(s),) for s in stars], "star int")
    counts = (
        interactions.filter(F.col("rating").isin(*[float(s) for s in stars]))
        .groupBy("rating")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    joined = star_rows.join(
        counts, star_rows["star"].cast("double") == counts["rating"], "left"
    ).select("star", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"))
    total = F.sum("n").over(Window.partitionBy(F.lit(0)))
    return joined.select("star", "n", safe_ratio(F.col("n"), total).alias("share")).orderBy("star")


def stage_counts(stages: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """Row count of each named stage with its share of the first stage's count."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("stage"), F.lit(i).alias("_order"), "n_rows"
        )
        for i, (name, df) in enumerate(stages)
    ]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    first = F.max(F.when(F.col("_order") == 0, F.col("n_rows"))).over(Window.partitionBy(F.lit(0)))
    return (
        union.select("stage", "_order", "n_rows", safe_ratio(F.col("n_rows"), first).alias("share_of_raw"))
        .orderBy("_order")
        .drop("_order")
    )


def retention(raw: DataFrame, kept: DataFrame) -> DataFrame:
    """Rows of ``raw`` and ``kept`` with the kept share, in one aggregate over both."""
    tagged = raw.select(F.lit(True).alias("_raw")).unionByName(kept.select(F.lit(False).alias("_raw")))
    counts = tagged.agg(
        F.count_if(F.col("_raw")).alias("n_raw"), F.count_if(~F.col("_raw")).alias("n_kept")
    )
    return counts.select(
        F.col("n_raw").cast("long"),
        F.col("n_kept").cast("long"),
        safe_ratio(F.col("n_kept"), F.col("n_raw")).alias("share"),
    )


def degrees(ratings: DataFrame) -> DataFrame:
    """``side, id, degree``: rows per user (side 'user') and per item (side 'item').

    A null id is not an entity, so its rows count for no user or item.
    """
    users = key_support(ratings.filter(F.col("user_id").isNotNull()), "user_id", "degree").select(
        F.lit("user").alias("side"), F.col("user_id").alias("id"), "degree"
    )
    items = key_support(ratings.filter(F.col("item_id").isNotNull()), "item_id", "degree").select(
        F.lit("item").alias("side"), F.col("item_id").alias("id"), "degree"
    )
    return users.unionByName(items)


def min_degrees(ratings: DataFrame) -> DataFrame:
    """Smallest number of rows of any user and of any item; nulls for an empty table."""
    d = degrees(ratings)
    return d.agg(
        F.min(F.when(F.col("side") == "user", F.col("degree"))).cast("long").alias("min_user_degree"),
        F.min(F.when(F.col("side") == "item", F.col("degree"))).cast("long").alias("min_item_degree"),
    )


def degree_distribution(ratings: DataFrame) -> DataFrame:
    """How many users (items) have exactly d rows, and their share of the side."""
    dist = degrees(ratings).groupBy("side", "degree").agg(F.count(F.lit(1)).alias("n_entities"))
    per_side = F.sum("n_entities").over(Window.partitionBy("side"))
    return dist.select(
        "side",
        F.col("degree").cast("long"),
        F.col("n_entities").cast("long"),
        safe_ratio(F.col("n_entities"), per_side).alias("share"),
    )


def catalog_profile(catalog: DataFrame) -> DataFrame:
    """Catalog keys missing or repeated and titles missing (null or exactly empty)."""
    per_key = catalog.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("title").isNull() | (F.col("title") == "")).alias("_no_title"),
    )
    keyed = F.col("item_id").isNotNull()
    counts = per_key.agg(
        F.sum("_n").alias("n_rows"),
        F.sum(F.when(~keyed, F.col("_n"))).alias("n_null_keys"),
        F.count_if(keyed).alias("n_keys"),
        F.count_if(keyed & (F.col("_n") > 1)).alias("n_repeated_keys"),
        F.sum("_no_title").alias("n_no_title"),
    )
    return counts.select(
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts.columns]
    )


def approx_review_profile(interactions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact review count and HyperLogLog estimates of distinct non-null users and items."""
    counts = interactions.agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.approx_count_distinct("user_id", rsd).alias("n_users_est"),
        F.approx_count_distinct("item_id", rsd).alias("n_items_est"),
    )
    return counts.select(
        F.col("n_reviews").cast("long"),
        F.col("n_users_est").cast("long"),
        F.col("n_items_est").cast("long"),
        safe_ratio(F.col("n_reviews"), F.col("n_users_est").cast("double") * F.col("n_items_est")).alias(
            "density_est"
        ),
    )


def approx_degree_quantiles(
    ratings: DataFrame, quantiles: Sequence[float] = (0.5, 0.9, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles of rows per user and per item.

    Uses Spark's Greenwald-Khanna sketch: the rank of each returned degree is
    within ``n / accuracy`` of the requested one, in bounded memory. A side
    with no entities yields no rows.
    """
    qs = [float(q) for q in quantiles]
    per_side = degrees(ratings).groupBy("side").agg(
        F.percentile_approx("degree", qs, accuracy).alias("_values")
    )
    return per_side.select(
        "side",
        F.posexplode("_values").alias("_pos", "value"),
    ).select(
        "side",
        F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("_pos") + 1).alias("q"),
        F.col("value").cast("long"),
    )


def _frequent_summary(counters: int):
    """Per-partition Misra-Gries summary over Arrow batches of item ids.

    Batch counts are merged into at most ``counters`` counters by subtracting
    the (counters+1)-th largest count, so memory stays bounded and every
    estimate is low by at most rows / (counters + 1). The partition's row
    count is emitted under a null key.
    """

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        rows = 0
        for batch in batches:
            rows += len(batch)
            summary = summary.add(batch["item_id"].value_counts(), fill_value=0).astype("int64")
            if len(summary) > counters:
                cut = summary.nlargest(counters + 1).iloc[-1]
                summary = summary - cut
                summary = summary[summary > 0]
        out = pd.DataFrame({"item_id": summary.index.astype(object), "n": summary.to_numpy("int64")})
        yield pd.concat([out, pd.DataFrame({"item_id": [None], "n": [rows]})], ignore_index=True)

    return summarise


def approx_heavy_items(
    interactions: DataFrame, support: float = 0.01, tolerance: float = 0.001
) -> DataFrame:
    """Items holding at least ``support`` of all rows with a non-null item id.

    One pass over the rows builds mergeable Misra-Gries summaries per
    partition; the summaries are summed per item by a shuffle, never in one
    place. With ``2 / tolerance`` counters each estimate is within
    ``tolerance / 2`` of the exact share, so every item at or above
    ``support`` is reported, none below ``support - tolerance`` is, and
    ``n_est`` is within ``tolerance`` x rows of the exact count.
    """
    counters = int(math.ceil(2.0 / tolerance))
    ids = interactions.select("item_id").filter(F.col("item_id").isNotNull())
    merged = checkpoint(
        ids.mapInPandas(_frequent_summary(counters), "item_id string, n long")
        .groupBy("item_id")
        .agg(F.sum("n").alias("n_est"))
    )
    total = merged.filter(F.col("item_id").isNull()).select("n_est").first()
    n_rows = int(total["n_est"]) if total and total["n_est"] is not None else 0
    threshold = (support - tolerance / 2.0) * n_rows
    return merged.filter(
        F.col("item_id").isNotNull() & (F.col("n_est") >= F.lit(threshold)) & (F.col("n_est") > 0)
    ).select("item_id", F.col("n_est").cast("long"))
