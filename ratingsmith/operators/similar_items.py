"""The items most alike in who rated them and how: an exact top-k similarity join.

Two items are compared through the users who rated both, so a user with n
items stands behind n * n pairs. Users with few items give all their pairs.
Users with many do not: they are left out at first, and what they could add to
a pair is bounded by the weight they have in each of its two items. That gives
every item a value that its k-th best partner is sure to reach. Only pairs that
can still reach it are then completed from the users left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratingsmith.functions.storage import stored

LIST_LENGTH = 10
# Users with more items than this do not give all pairs of them.
MANY_ITEMS = 100
# Weights of left-out users are grouped by powers of two, down to this one.
_SMALLEST_POWER = 30
# Similarities are ranked at six decimal places.
_PLACES = 6
_MARGIN = 2e-6


def _power(weight: Column) -> Column:
    """0 for weights above a half, 1 above a quarter, and so on."""
    return F.least(F.floor(-F.log2(weight)), F.lit(_SMALLEST_POWER)).cast("int")


def _both_ways(pairs: DataFrame, *values: Column) -> DataFrame:
    """``item_id, other, values``: every pair seen from each of its items."""
    there = pairs.select(F.col("a").alias("item_id"), F.col("b").alias("other"), *values)
    return there.unionByName(pairs.select(F.col("b").alias("item_id"), F.col("a").alias("other"), *values))


def similar_items(ratings: DataFrame, n: int = LIST_LENGTH, many_items: int = MANY_ITEMS) -> DataFrame:
    """``item_id, rank, similar_item_id, similarity, n_shared``: each item's ``n`` most similar ones.

    ``ratings`` has one row per (user_id, item_id). The similarity is the
    cosine of the two items' ratings, over users who rated both, rounded to six
    places; ties go to the smaller id. Items without a common user are never
    paired, and an item whose ratings are all 0 is in no list. Ratings that
    are not finite numbers do not count. ``many_items`` sets how the work is
    done, not the result.
    """
    finite = ratings.filter(F.abs("rating") < float("inf")).select("user_id", "item_id", "rating")
    busy = finite.groupBy("user_id").agg((F.count("*") > many_items).alias("busy"))
    rows = stored(finite.join(busy, "user_id"), "similar-items")
    squares = F.col("rating") * F.col("rating")
    items = rows.groupBy("item_id").agg(
        F.sqrt(F.sum(squares)).alias("length"),
        F.sqrt(F.coalesce(F.sum(F.when(F.col("busy"), squares)), F.lit(0.0))).alias("weight"),
        F.count_if("busy").alias("n_busy"),
    )
    items = stored(items.filter("length > 0").withColumn("weight", F.col("weight") / F.col("length")), "similar-items")

    few = rows.filter(~F.col("busy"))
    first, second = (few.select("user_id", F.col("item_id").alias(x), F.col("rating").alias(f"{x}_rating")) for x in "ab")
    product = F.col("a_rating") * F.col("b_rating")
    pairs = first.join(second, "user_id").filter("a < b").groupBy("a", "b").agg(F.sum(product).alias("dot"), F.count("*").alias("shared"))
    sides = [items.select(*[F.col(c).alias(x if c == "item_id" else f"{x}_{c}") for c in items.columns]) for x in "ab"]
    lengths = F.col("a_length") * F.col("b_length")
    known = stored(
        pairs.join(sides[0], "a").join(sides[1], "b").select(
            "a", "b", "dot", "shared", (F.col("dot") / lengths).alias("part"), (F.col("a_weight") * F.col("b_weight")).alias("rest")
        ),
        "similar-items",
    )

    # What the n-th best partner of each item is sure to reach.
    best = Window.partitionBy("item_id").orderBy(F.col("low").desc())
    low = _both_ways(known, (F.col("part") - F.col("rest")).alias("low"))
    sure = low.withColumn("place", F.row_number().over(best)).filter(F.col("place") <= n).groupBy("item_id").agg(
        F.when(F.count("*") == n, F.min("low")).alias("sure")
    )
    reach = stored(
        items.join(sure, "item_id", "left").select("item_id", "weight", (F.coalesce("sure", F.lit(-2.0)) - _MARGIN).alias("least")), "similar-items"
    )

    # Pairs with a known part that can reach it, and pairs of busy users that reach it by their weights alone.
    least = [reach.select(F.col("item_id").alias(x), F.col("least").alias(f"{x}_least")) for x in "ab"]
    can = F.col("part") + F.col("rest") >= F.least("a_least", "b_least")
    with_part = known.join(least[0], "a").join(least[1], "b").filter(can).select("a", "b")
    heavy = rows.filter("busy").join(reach.filter("weight > 0"), "item_id").select("user_id", "item_id", "weight", "least")
    needed = F.greatest(F.col("least") / F.col("weight"), F.lit(2.0**-_SMALLEST_POWER))
    asking = heavy.filter(needed <= 1).select(
        "user_id", "item_id", F.col("weight").alias("own"), "least", F.explode(F.sequence(F.lit(0), _power(needed))).alias("power")
    )
    offered = heavy.select("user_id", F.col("item_id").alias("other"), "weight", _power(F.col("weight")).alias("power"))
    met = asking.join(offered, ["user_id", "power"]).filter((F.col("item_id") != F.col("other")) & (F.col("own") * F.col("weight") >= F.col("least")))
    by_weight = met.select(F.least("item_id", "other").alias("a"), F.greatest("item_id", "other").alias("b"))
    wanted = stored(with_part.unionByName(by_weight).distinct().join(sides[0], "a").join(sides[1], "b"), "similar-items")

    # Completed from the item that fewer busy users rated.
    turned = F.col("a_n_busy") > F.col("b_n_busy")
    asked = wanted.filter("a_n_busy > 0 and b_n_busy > 0").select(
        "a", "b", F.when(turned, F.col("b")).otherwise(F.col("a")).alias("fewer"), F.when(turned, F.col("a")).otherwise(F.col("b")).alias("more")
    )
    busy_rows = rows.filter("busy")
    fewer = busy_rows.select("user_id", F.col("item_id").alias("fewer"), F.col("rating").alias("a_rating"))
    more = busy_rows.select("user_id", F.col("item_id").alias("more"), F.col("rating").alias("b_rating"))
    added = asked.join(fewer, "fewer").join(more, ["more", "user_id"]).groupBy("a", "b").agg(F.sum(product).alias("dot_more"), F.count("*").alias("shared_more"))
    whole = wanted.join(known.select("a", "b", "dot", "shared"), ["a", "b"], "left").join(added, ["a", "b"], "left").fillna(0)
    similarity = F.round((F.col("dot") + F.col("dot_more")) / lengths, _PLACES).alias("similarity")
    lists = _both_ways(whole, similarity, (F.col("shared") + F.col("shared_more")).alias("n_shared"))
    order = Window.partitionBy("item_id").orderBy(F.col("similarity").desc(), "other")
    ranked = lists.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= n)
    return ranked.select("item_id", "rank", F.col("other").alias("similar_item_id"), "similarity", "n_shared")
