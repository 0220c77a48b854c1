"""Cleaning: complete rows, one rating per pair, support filters and quarantine.

Everything here is an aggregate or a semi/anti join, never a window over a
user, item or pair. Aggregates combine partially on the map side, so a hot
product, a prolific reviewer or a large group of repeated rows is reduced
before the shuffle and never has to fit in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingsmith.functions.columns import (
    INTERACTION_COLUMNS,
    RATING_MAX,
    RATING_MIN,
    any_null,
    is_complete,
    out_of_range,
)
from ratingsmith.functions.storage import checkpoint

# Default minimum number of ratings per user and per item, inclusive.
MIN_SUPPORT = 5

# Quarantine reasons, in the order they are tested.
INCOMPLETE = "incomplete"
SUPERSEDED = "superseded"
OUT_OF_RANGE = "out_of_range"


def complete_ratings(interactions: DataFrame) -> DataFrame:
    """Rows whose four interaction fields are present and whose rating is a number.

    Repeats stay, and nothing is altered: out-of-range ratings, odd times and
    untrimmed ids pass through to be judged later.
    """
    return interactions.filter(is_complete()).select(*INTERACTION_COLUMNS)


def incomplete_rows(interactions: DataFrame) -> DataFrame:
    """Rows with a null in any of the four interaction columns (NaN is not null)."""
    return interactions.filter(any_null(INTERACTION_COLUMNS)).select(*INTERACTION_COLUMNS)


def out_of_range_ratings(
    interactions: DataFrame, lo: float = RATING_MIN, hi: float = RATING_MAX
) -> DataFrame:
    """Rows whose rating is non-null and below ``lo``, above ``hi`` or NaN."""
    return interactions.filter(out_of_range("rating", lo, hi)).select(*INTERACTION_COLUMNS)


def latest_per_pair(complete: DataFrame) -> DataFrame:
    """One row per (user_id, item_id): the greatest ``ts``, then the greatest rating.

    Rows tied on both are identical, so the result is fully determined. The
    choice is a ``max`` over a struct, which Spark aggregates partially before
    shuffling, so repeated rows collapse where they are read.
    """
    best = F.max(F.struct("ts", "rating")).alias("_best")
    return complete.groupBy("user_id", "item_id").agg(best).select(
        "user_id", "item_id", F.col("_best.rating").alias("rating"), F.col("_best.ts").alias("ts")
    )


def clean_ratings(interactions: DataFrame) -> DataFrame:
    """Complete rows collapsed to the latest rating per pair."""
    return latest_per_pair(complete_ratings(interactions))


def key_support(ratings: DataFrame, key: str, count_col: str = "n_ratings") -> DataFrame:
    """Number of rows per value of ``key``."""
    return ratings.groupBy(key).agg(F.count(F.lit(1)).alias(count_col))


def frequent_keys(
    ratings: DataFrame, key: str, k: int = MIN_SUPPORT, count_col: str = "n_ratings"
) -> DataFrame:
    """Values of ``key`` with at least ``k`` rows (GROUP BY ... HAVING count >= k)."""
    return key_support(ratings, key, count_col).filter(F.col(count_col) >= k)


def frequent_users(ratings: DataFrame, k: int = MIN_SUPPORT) -> DataFrame:
    """Users with at least ``k`` ratings, with their count."""
    return frequent_keys(ratings, "user_id", k)


def frequent_items(ratings: DataFrame, k: int = MIN_SUPPORT) -> DataFrame:
    """Items with at least ``k`` ratings, with their count."""
    return frequent_keys(ratings, "item_id", k)


def min_support(ratings: DataFrame, k: int = MIN_SUPPORT) -> DataFrame:
    """Single-pass support filter.

    Keeps a row when its user and its item each have at least ``k`` rows, both
    counted on the same unfiltered input. Counts are not redone after
    filtering, so survivors can end up below ``k``; :func:`k_core` is the
    strict version. The key sets are materialised and joined as semi-joins:
    adaptive execution broadcasts small ones and, as they are not aggregates
    of the same plan any more, splits the partition of a hot key.
    """
    users = checkpoint(frequent_keys(ratings, "user_id", k).select("user_id"))
    items = checkpoint(frequent_keys(ratings, "item_id", k).select("item_id"))
    return ratings.join(users, "user_id", "left_semi").join(items, "item_id", "left_semi").select(
        *ratings.columns
    )


def quarantine(
    interactions: DataFrame, lo: float = RATING_MIN, hi: float = RATING_MAX
) -> DataFrame:
    """Every raw row that cleaning drops or that fails the rating range, with a reason.

    ``interactions`` must carry ``row_id``, a stable identity per stored row
    (see ``sources.read_interactions_with_row_id``). Reasons, first that
    applies: ``incomplete`` (a null field or a NaN rating), ``superseded`` (a
    complete row that is not its pair's surviving row; of identical rows
    exactly one survives) and ``out_of_range`` (the survivor's rating lies
    outside ``[lo, hi]``). Rows with no reason are not returned.

    The survivor of each pair is found by an aggregate that carries the row
    identity, and every row is then compared with it through a join on the
    pair. The survivors are materialised first, so that adaptive execution can
    split the partition of a pair repeated millions of times.
    """
    cols = list(INTERACTION_COLUMNS)
    complete_flag = is_complete()
    incomplete = interactions.filter(~complete_flag).select(
        *cols, F.lit(INCOMPLETE).alias("reason")
    )
    complete = interactions.filter(complete_flag)
    survivors = checkpoint(
        complete.groupBy("user_id", "item_id").agg(
            F.max(F.struct("ts", "rating", "row_id"))["row_id"].alias("_survivor")
        )
    )
    judged = complete.join(survivors, ["user_id", "item_id"], "inner")
    is_survivor = judged["row_id"] == judged["_survivor"]
    reason = F.when(~is_survivor, F.lit(SUPERSEDED)).when(
        out_of_range("rating", lo, hi), F.lit(OUT_OF_RANGE)
    )
    flagged = judged.select(*cols, reason.alias("reason")).filter(F.col("reason").isNotNull())
    return incomplete.unionByName(flagged)
