"""Bipartite k-core of a ratings table and the core number of every user and item.

Users and items are the two sides of a bipartite graph whose edges are the
rating rows. The k-core is the largest set of rows in which every user and
every item present has at least k rows; it is unique.

Peeling is iterative, and each round reads its input several times, so every
round is materialised with a reliable checkpoint: the plan stays one round
deep and a lost executor only costs recomputing from the last checkpoint.
A loop ends only when nothing changes any more, never with a partial core.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratingsmith.functions.storage import checkpoint, stored
from ratingsmith.operators.cleaning import MIN_SUPPORT, key_support


class KCoreNotConverged(RuntimeError):
    """Raised when peeling has not reached a fixed point within the round limit."""


@dataclass(frozen=True)
class _Stats:
    rows: int
    users: int
    items: int
    low_users: int
    low_items: int


def _degrees(ratings: DataFrame) -> DataFrame:
    """``side, id, n``: rows per user and per item, materialised.

    Being stored, they can be read for the statistics and for the filter
    without counting twice, and adaptive execution can split a hot key's
    partition when they are joined back.
    """
    users = key_support(ratings, "user_id", "n").select(F.lit("user").alias("side"), F.col("user_id").alias("id"), "n")
    items = key_support(ratings, "item_id", "n").select(F.lit("item").alias("side"), F.col("item_id").alias("id"), "n")
    return checkpoint(users.unionByName(items))


def _stats(degrees: DataFrame, k: int) -> _Stats:
    """Rows, users, items and those below ``k``."""
    is_user, low = F.col("side") == "user", F.col("n") < k
    row = degrees.agg(
        F.coalesce(F.sum(F.when(is_user, F.col("n"))), F.lit(0)).alias("rows"),
        F.count_if(is_user).alias("users"),
        F.count_if(~is_user).alias("items"),
        F.count_if(is_user & low).alias("low_users"),
        F.count_if(~is_user & low).alias("low_items"),
    ).first()
    return _Stats(*(int(row[c]) for c in ("rows", "users", "items", "low_users", "low_items")))


def peel_once(ratings: DataFrame, k: int = MIN_SUPPORT, degrees: DataFrame | None = None) -> DataFrame:
    """One simultaneous peeling round.

    Removes every row whose user or item has fewer than ``k`` rows in
    ``ratings``. The removed keys are anti-joined: after the first round they
    are few, so adaptive execution broadcasts them and the large table is
    filtered where it lies, without a shuffle.
    """
    low = (_degrees(ratings) if degrees is None else degrees).filter(F.col("n") < k)
    low_users = low.filter("side = 'user'").select(F.col("id").alias("user_id"))
    low_items = low.filter("side = 'item'").select(F.col("id").alias("item_id"))
    return (
        ratings.join(low_users, "user_id", "left_anti")
        .join(low_items, "item_id", "left_anti")
        .select(*ratings.columns)
    )


def _peel(ratings: DataFrame, k: int, max_rounds: int | None) -> tuple[DataFrame, list[tuple]]:
    """Peel until no user or item is below ``k``.

    Every round removes a user or an item, so their number bounds the rounds
    unless the caller sets a lower limit.
    """
    current = checkpoint(ratings)
    degrees = _degrees(current)
    before = _stats(degrees, k)
    limit = before.users + before.items if max_rounds is None else max_rounds
    trace: list[tuple] = []
    while before.low_users or before.low_items:
        if len(trace) >= limit:
            raise KCoreNotConverged(f"k-core with k={k} still removed rows after {limit} rounds")
        current = checkpoint(peel_once(current, k, degrees))
        degrees = _degrees(current)
        after = _stats(degrees, k)
        trace.append(
            (
                len(trace) + 1,
                before.rows,
                before.rows - after.rows,
                before.users - after.users,
                before.items - after.items,
            )
        )
        before = after
    return current, trace


def k_core(ratings: DataFrame, k: int = MIN_SUPPORT, max_rounds: int | None = None) -> DataFrame:
    """The largest subset of rows where every user and item has at least ``k`` rows.

    ``ratings`` must hold one row per (user_id, item_id). The result may be
    empty; applying the operator to its own output changes nothing.
    """
    core, _ = _peel(ratings, k, max_rounds)
    return core


def extend_core(core: DataFrame, ratings: DataFrame, added: DataFrame, k: int = MIN_SUPPORT) -> DataFrame:
    """The k-core of ``ratings`` from the ``core`` they had before the pairs in ``added`` came in.

    Ratings only ever join, so every user and item of the earlier core stays.
    Others can enter only if new pairs reach them through users and items that
    are outside too and have ``k`` ratings by now. That region is found first,
    step by step from the new pairs, and only its rows are peeled. The rest of
    the table is read for counts but never peeled again.

    ``ratings`` and ``added`` have one row per (user_id, item_id). Returns the
    rows of ``ratings`` that are in the core now.
    """
    degrees = _degrees(ratings)
    settled = checkpoint(
        core.select(F.lit("user").alias("side"), F.col("user_id").alias("id"))
        .unionByName(core.select(F.lit("item").alias("side"), F.col("item_id").alias("id")))
        .distinct()
    )
    able = checkpoint(degrees.filter(F.col("n") >= k).select("side", "id").join(settled, ["side", "id"], "left_anti"))

    def among(rows: DataFrame, nodes: DataFrame, how: str = "left_semi") -> list[DataFrame]:
        """``rows`` whose user is one of ``nodes``, and those whose item is."""
        return [
            rows.join(nodes.filter(F.col("side") == side).select(F.col("id").alias(f"{side}_id")), f"{side}_id", how)
            for side in ("user", "item")
        ]

    def ends(rows: DataFrame, side: str) -> DataFrame:
        return rows.select(F.lit(side).alias("side"), F.col(f"{side}_id").alias("id"))

    pairs = ratings.select("user_id", "item_id")
    touched = ends(added, "user").unionByName(ends(added, "item")).distinct()
    region = front = checkpoint(able.join(touched, ["side", "id"], "left_semi"))
    while not front.isEmpty():
        by_user, by_item = among(pairs, front)
        reached = ends(by_user, "item").unionByName(ends(by_item, "user")).distinct()
        front = checkpoint(reached.join(able, ["side", "id"], "left_semi").join(region, ["side", "id"], "left_anti"))
        region = checkpoint(region.unionByName(front))

    # Rows between two users or items that can be in the core, at least one of them not settled.
    while True:
        members = settled.unionByName(region)
        inside = among(among(pairs, members)[0], members)[1]
        counts = [ends(rows, side) for side, rows in zip(("user", "item"), among(inside, region), strict=True)]
        support = counts[0].unionByName(counts[1]).groupBy("side", "id").agg(F.count("*").alias("n"))
        left = checkpoint(region.join(support.filter(F.col("n") >= k), ["side", "id"], "left_semi"))
        if left.count() == region.count():
            break
        region = left
    members = checkpoint(settled.unionByName(region))
    return among(among(ratings, members)[0], members)[1].select(*ratings.columns)


def core_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows of ``after`` that are new (``change`` 'added') or have another rating or time ('updated')."""
    old = before.select("user_id", "item_id", F.struct("rating", "ts").alias("_old"))
    change = F.when(F.col("_old").isNull(), "added").when(F.col("_old") != F.struct("rating", "ts"), "updated")
    return (
        after.join(old, ["user_id", "item_id"], "left")
        .select("user_id", "item_id", "rating", "ts", change.alias("change"))
        .filter(F.col("change").isNotNull())
    )


def kcore_rounds(
    ratings: DataFrame, k: int = MIN_SUPPORT, max_rounds: int | None = None
) -> DataFrame:
    """Trace of simultaneous peeling: one row per round that removes rows.

    Columns: ``round, rows_before, rows_removed, users_removed,
    items_removed``. The rows left after the last traced round are the k-core.
    """
    _, trace = _peel(ratings, k, max_rounds)
    schema = (
        "round int, rows_before bigint, rows_removed bigint, "
        "users_removed bigint, items_removed bigint"
    )
    return ratings.sparkSession.createDataFrame(trace, schema)


def _h_index(edges: DataFrame, estimates: DataFrame, side: str, other: str) -> DataFrame:
    """Per node of ``side``: the largest h such that at least h neighbours have estimate >= h.

    Neighbour estimates are first counted per (node, value), so even a node
    with millions of neighbours contributes only as many rows as it has
    distinct values; the running count then needs a window over those few.
    """
    values = edges.join(estimates, other).groupBy(side, "est").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(side).orderBy(F.col("est").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        values.withColumn("_at_least", F.sum("_n").over(w))
        .groupBy(side)
        .agg(F.max(F.least(F.col("est"), F.col("_at_least"))).alias("h"))
    )


def core_numbers(ratings: DataFrame) -> DataFrame:
    """Core number of every user and item: the largest k whose k-core contains it.

    Computed by the distributed h-index iteration: each estimate starts at the
    entity's degree and is repeatedly replaced by the h-index of its
    neighbours' estimates (capped by its own), which decreases monotonically
    to the core number. Users only have items as neighbours and items only
    users, so the two sides take turns and a step reads every edge once. Edges
    hold numbers that stand for the ids, which keeps what a step moves small.

    The edges are deliberately not pre-partitioned by neighbour: a hot
    product would put all of its edges in one partition. Joins either
    broadcast the small side or shuffle the edges, where adaptive execution
    splits a hot key's partition. The loop stops when one side does not change
    after the other has been brought up to date with it. Estimates are whole
    numbers that only fall, so it always does.

    Output: ``side ('user' | 'item'), id, core_number int``.
    """
    pairs = stored(ratings.select("user_id", "item_id"), "pairs")
    nodes = {
        side: checkpoint(key_support(pairs, f"{side}_id", "est").withColumn(side, F.monotonically_increasing_id()))
        for side in ("user", "item")
    }
    edges = pairs
    for side, numbered in nodes.items():
        edges = edges.join(numbered.select(f"{side}_id", side), f"{side}_id").drop(f"{side}_id")
    edges = checkpoint(edges)
    estimates = {side: numbered.select(side, "est") for side, numbered in nodes.items()}
    side, other = "user", "item"
    other_is_current = False
    while True:
        h = _h_index(edges, estimates[other], side, other)
        lowered = F.least(F.col("est"), F.coalesce(F.col("h"), F.col("est")))
        updated = checkpoint(
            estimates[side].join(h, side, "left").select(
                side, lowered.alias("est"), (lowered < F.col("est")).alias("_changed")
            )
        )
        estimates[side] = updated.drop("_changed")
        if other_is_current and updated.filter("_changed").isEmpty():
            break
        side, other, other_is_current = other, side, True
    found = [
        numbered.drop("est").join(estimates[side], side).select(
            F.lit(side).alias("side"), F.col(f"{side}_id").alias("id"), F.col("est").cast("int").alias("core_number")
        )
        for side, numbered in nodes.items()
    ]
    return found[0].unionByName(found[1])
