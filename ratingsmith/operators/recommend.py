"""Top-N recommendation lists from factor tables, and reports on them.

Scoring every user against every item is the core cost. It is done without a
cross join and without materialising user-item pairs:

* item factors are broadcast in chunks whose size is checked against
  ``max_broadcast_bytes`` before they leave the cluster, so a catalogue of
  any size is handled in several passes instead of one oversized broadcast;
* users stream through ``mapInPandas`` in Arrow batches, each batch is
  multiplied with the chunk's factor matrix in blocks of bounded size, and
  only each user's best candidates leave the task;
* with several chunks, one is scored at a time: its candidates (at most n per
  user) are written to shared storage and its broadcast is released before
  the next is collected. A ranked window then merges them, which Spark plans
  as a per-partition group limit before the shuffle.

Ties are broken by item id in binary order, matching the ranking rule of the
lists. Excluding already-rated items is exact: each user fetches n plus the
number of items it rated, the rated pairs are anti-joined away, and the best
n that remain are kept, so lists are never shortened by the exclusion.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratingsmith.functions.storage import checkpoint, new_work_dir
from ratingsmith.operators.indexing import item_dictionary

# Upper bound on the bytes of item factors broadcast at once.
MAX_BROADCAST_BYTES = 64 * 1024 * 1024
# Upper bound on the score-matrix cells held by one task at once.
MAX_BLOCK_CELLS = 4 * 1024 * 1024

_CANDIDATE_SCHEMA = "user_id string, item_id string, score double, rank int"


def _top_positions(scores: np.ndarray, k: int) -> np.ndarray:
    """Column positions of the k best scores per row, best first, ties by position.

    Items are laid out in ascending id order, so breaking ties by position
    breaks them by item id.
    """
    m = scores.shape[1]
    k = min(k, m)
    if k == 0:
        return np.empty((scores.shape[0], 0), dtype=np.int64)
    if k < m:
        part = np.argpartition(-scores, k - 1, axis=1)[:, :k]
        threshold = np.take_along_axis(scores, part, axis=1).min(axis=1)
        # Rows where equal scores straddle the cut need a full ordering to pick
        # the lowest positions among the ties.
        ambiguous = (scores >= threshold[:, None]).sum(axis=1) > k
    else:
        part = np.tile(np.arange(m), (scores.shape[0], 1))
        ambiguous = np.zeros(scores.shape[0], dtype=bool)
    chosen_scores = np.take_along_axis(scores, part, axis=1)
    order = np.lexsort((part, -chosen_scores), axis=1)
    top = np.take_along_axis(part, order, axis=1)
    for row in np.flatnonzero(ambiguous):
        full = np.lexsort((np.arange(m), -scores[row]))
        top[row] = full[:k]
    return top


def _similar_needs(wants: np.ndarray, block: int) -> Iterator[np.ndarray]:
    """Row positions in blocks whose needs differ by a factor of two at most.

    One user who needs a long list then does not make the others' lists longer.
    """
    size = np.frexp(wants)[1]
    for s in np.unique(size):
        members = np.flatnonzero(size == s)
        for start in range(0, len(members), block):
            yield members[start : start + block]


def _score_chunk(chunk_bc, n: int, extra_col: str | None):
    """``mapInPandas`` function: best candidates of each user against one item chunk."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        item_ids, item_matrix = chunk_bc.value
        m = len(item_ids)
        block = max(1, MAX_BLOCK_CELLS // max(m, 1))
        for batch in batches:
            if batch.empty or m == 0:
                continue
            users = np.stack(batch["features"].to_numpy()).astype(np.float64)
            extra = (
                batch[extra_col].to_numpy(dtype=np.int64) if extra_col else np.zeros(len(batch), np.int64)
            )
            wants = np.minimum(n + extra, m)
            for members in _similar_needs(wants, block):
                scores = users[members] @ item_matrix.T
                top = _top_positions(scores, int(wants[members].max()))
                keep = np.arange(top.shape[1])[None, :] < wants[members, None]
                rows, cols = np.nonzero(keep)
                positions = top[rows, cols]
                yield pd.DataFrame(
                    {
                        "user_id": batch["user_id"].to_numpy()[members][rows],
                        "item_id": item_ids[positions],
                        "score": scores[rows, positions],
                        "rank": (cols + 1).astype(np.int32),
                    }
                )

    return run


def _item_chunks(items: DataFrame, max_broadcast_bytes: int) -> list[DataFrame]:
    """Split item factors into chunks whose broadcast size is under the bound."""
    stats = items.agg(
        F.count(F.lit(1)).alias("n"),
        F.max(F.size("features")).alias("rank"),
        F.max(F.length("item_id")).alias("id_len"),
    ).first()
    n_items = int(stats["n"])
    if n_items == 0:
        return []
    per_item = 8 * int(stats["rank"] or 0) + 4 * int(stats["id_len"] or 0) + 64
    # Hash buckets are only roughly equal, so aim each one at 80% of the bound.
    n_chunks = max(1, math.ceil(1.25 * n_items * per_item / max_broadcast_bytes))
    if n_chunks == 1:
        return [items]
    bucket = F.pmod(F.xxhash64("item_id"), F.lit(n_chunks))
    return [items.filter(bucket == c) for c in range(n_chunks)]


def _broadcast_chunk(chunk: DataFrame):
    """Collect one size-checked chunk as Arrow, sorted by id, and broadcast it as arrays.

    Arrow's string sort is by bytes, which is the binary order of the ids.
    """
    table = chunk.select("item_id", "features").toArrow().sort_by("item_id")
    ids = np.array(table.column("item_id").to_pylist(), dtype=object)
    features = table.column("features").combine_chunks()
    if len(table) == 0:
        matrix = np.empty((0, 0), dtype=np.float64)
    else:
        matrix = np.stack([np.asarray(f, dtype=np.float64) for f in features.to_numpy(zero_copy_only=False)])
    return chunk.sparkSession.sparkContext.broadcast((ids, matrix))


def _rerank(candidates: DataFrame, n: int) -> DataFrame:
    w = Window.partitionBy("user_id").orderBy(F.col("score").desc(), F.col("item_id").asc())
    return (
        candidates.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= n)
    )


def top_n(
    user_factors: DataFrame,
    item_factors: DataFrame,
    n: int = 10,
    exclude: DataFrame | None = None,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """The ``n`` highest-scoring items per user: ``user_id, rank, item_id, score``.

    ``user_factors`` is ``(user_id, features)`` and ``item_factors`` is
    ``(item_id, features)``. The score is the dot product in double; ties go to
    the smaller item id. With ``exclude`` (pairs ``user_id, item_id``) those
    items are never recommended to that user, and each list still holds
    ``min(n, items left)`` rows.
    """
    users = user_factors.select("user_id", "features")
    extra_col = None
    if exclude is not None:
        seen = exclude.select("user_id", "item_id").distinct()
        counts = seen.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n_seen"))
        users = users.join(counts, "user_id", "left").fillna(0, subset=["_n_seen"])
        extra_col = "_n_seen"
    chunks = _item_chunks(item_factors.select("item_id", "features"), max_broadcast_bytes)
    schema_cols = ["user_id", "rank", "item_id", "score"]
    if not chunks:
        return user_factors.sparkSession.createDataFrame([], "user_id string, rank int, item_id string, score double")
    if len(chunks) == 1:
        candidates = users.mapInPandas(_score_chunk(_broadcast_chunk(chunks[0]), n, extra_col), _CANDIDATE_SCHEMA)
    else:
        scored = new_work_dir(users.sparkSession, "candidates")
        for chunk in chunks:
            bc = _broadcast_chunk(chunk)
            part = users.mapInPandas(_score_chunk(bc, n, extra_col), _CANDIDATE_SCHEMA)
            part.write.mode("append").parquet(scored)
            bc.destroy()
        candidates = users.sparkSession.read.schema(_CANDIDATE_SCHEMA).parquet(scored)
    if exclude is not None:
        candidates = candidates.join(seen, ["user_id", "item_id"], "left_anti")
    if exclude is not None or len(chunks) > 1:
        candidates = _rerank(candidates, n)
    return candidates.select(*schema_cols)


def popular_lists(ratings: DataFrame, users: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most rated items that each user has not rated: ``user_id, rank, item_id``.

    ``ratings`` has one row per (user_id, item_id), ``users`` one row per
    ``user_id``. Ties go to the smaller item id; a list is shorter only when
    fewer items remain. Nobody is paired with all items: the k-th item that is
    new to a user stands k - 1 places down the popularity order, plus one for
    each rated item ahead of it, so counting those gives its place.
    """
    order = checkpoint(item_dictionary(ratings))
    rated = ratings.join(users, "user_id", "left_semi").join(order, "item_id").select("user_id", "item_idx")
    earlier = F.row_number().over(Window.partitionBy("user_id").orderBy("item_idx")) - 1
    new_ahead = rated.select("user_id", (F.col("item_idx") - earlier).alias("_new")).filter(F.col("_new") < n)
    skipped = new_ahead.groupBy("user_id").agg(
        F.array(*[F.count_if(F.col("_new") < k) for k in range(1, n + 1)]).alias("_skipped")
    )
    nothing = F.array_repeat(F.lit(0).cast("long"), n)
    places = users.join(skipped, "user_id", "left").select(
        "user_id", F.posexplode(F.coalesce("_skipped", nothing)).alias("_k", "_ahead")
    )
    return places.select(
        "user_id", (F.col("_k") + 1).alias("rank"), (F.col("_k") + F.col("_ahead")).cast("int").alias("item_idx")
    ).join(order, "item_idx").select("user_id", "rank", "item_id")


def ranking_quality(lists: dict[str, DataFrame], relevant: DataFrame, n: int = 10) -> DataFrame:
    """Precision, recall and NDCG at ``n`` of each method's lists, one row per method.

    ``lists`` maps a method's name to its ``user_id, rank, item_id`` rows and
    ``relevant`` holds the distinct ``user_id, item_id`` pairs to be found. Means
    are over all users of ``relevant``, those without a hit included; without
    users they are null.
    """
    ranked = reduce(
        DataFrame.unionByName,
        [x.select(F.lit(name).alias("method"), "user_id", "rank", "item_id") for name, x in lists.items()],
    )
    gain = 1 / F.log2(F.col("rank") + 1.0)
    found = ranked.join(relevant, ["user_id", "item_id"]).groupBy("user_id").agg(
        *[F.count_if(F.col("method") == name).alias(f"_hits_{name}") for name in lists],
        *[F.sum(F.when(F.col("method") == name, gain)).alias(f"_gain_{name}") for name in lists],
    )
    wanted = relevant.groupBy("user_id").agg(F.count(F.lit(1)).alias("_wanted"))
    per_user = wanted.join(found, "user_id", "left").fillna(0)
    gains = accumulate(1 / math.log2(rank + 1) for rank in range(1, n + 1))
    ideal = F.element_at(F.array(*map(F.lit, gains)), F.least(F.lit(n), "_wanted").cast("int"))
    rows = [
        F.struct(
            F.lit(name).alias("method"),
            F.count(F.lit(1)).alias("n_users"),
            F.avg(F.col(f"_hits_{name}") / n).alias(f"precision_at_{n}"),
            F.avg(F.col(f"_hits_{name}") / F.col("_wanted")).alias(f"recall_at_{n}"),
            F.avg(F.col(f"_gain_{name}") / ideal).alias(f"ndcg_at_{n}"),
        )
        for name in lists
    ]
    return per_user.agg(F.array(*rows).alias("_rows")).select(F.inline("_rows"))


def titled(lists: DataFrame, titles: DataFrame, places: int = 3) -> DataFrame:
    """Lists with catalogue titles and scores rounded half up, ordered by user then rank.

    Items without a title keep their row with a null title; ``titles`` holds
    one row per item, so the join never multiplies rows.
    """
    return (
        lists.join(titles, "item_id", "left")
        .select(
            "user_id",
            F.col("rank").cast("int"),
            "item_id",
            "title",
            F.round(F.col("score").cast("double"), places).alias("score"),
        )
        .orderBy("user_id", "rank")
    )


def item_exposure(lists: DataFrame, ratings: DataFrame) -> DataFrame:
    """How many users' lists each item reaches, its share of lists and its rating count.

    The lists are materialised, since they are read twice and costly to score.
    """
    lists = checkpoint(lists.select("user_id", "item_id"))
    n_users = lists.select(F.count_distinct("user_id")).scalar()
    reach = lists.groupBy("item_id").agg(F.count_distinct("user_id").alias("n_lists"))
    counts = ratings.groupBy("item_id").agg(F.count(F.lit(1)).alias("n_ratings"))
    return reach.join(counts, "item_id", "left").select(
        "item_id",
        F.col("n_lists").cast("long"),
        F.try_divide(F.col("n_lists").cast("double"), n_users.cast("double")).alias("share_of_lists"),
        F.coalesce(F.col("n_ratings"), F.lit(0)).cast("long").alias("n_ratings"),
    )


def score_range(lists: DataFrame, lo: float = 1.0, hi: float = 5.0) -> DataFrame:
    """How many list scores fall below ``lo`` or above ``hi``, with the extremes."""
    return lists.agg(
        F.count(F.lit(1)).cast("long").alias("n_scores"),
        F.count_if(F.col("score") < lo).cast("long").alias("n_below"),
        F.count_if(F.col("score") > hi).cast("long").alias("n_above"),
        F.min("score").cast("double").alias("min_score"),
        F.max("score").cast("double").alias("max_score"),
    )


def flatten_nested(nested: DataFrame, user_col: str = "user_idx", list_col: str = "recommendations") -> DataFrame:
    """Unnest per-user recommendation arrays into ``user_idx, rank, item_idx, score`` rows.

    ``nested`` has one row per user with an array of ``(item index, rating)``
    structs in rank order, as MLlib's ``recommendFor*`` methods return. The
    0-based array position becomes the 1-based rank.
    """
    exploded = nested.select(F.col(user_col).alias("user_idx"), F.posexplode(list_col).alias("_pos", "_rec"))
    fields = exploded.schema["_rec"].dataType.fieldNames()
    return exploded.select(
        "user_idx",
        (F.col("_pos") + 1).cast("int").alias("rank"),
        F.col("_rec").getField(fields[0]).cast("int").alias("item_idx"),
        F.col("_rec").getField(fields[1]).cast("double").alias("score"),
    )


def decode(lists: DataFrame, users: DataFrame, items: DataFrame) -> DataFrame:
    """Replace dictionary indices by ids: ``user_id, rank, item_id, score``."""
    return (
        lists.join(items, "item_idx", "inner")
        .join(users, "user_idx", "inner")
        .select("user_id", "rank", "item_id", "score")
    )


def model_top_n(
    model: ALSModel, users: DataFrame, items: DataFrame, n: int = 10, subset: DataFrame | None = None
) -> DataFrame:
    """Top-``n`` lists from a model fitted by MLlib through MLlib's blocked scoring.

    ``users`` and ``items`` are the dictionaries the model was trained with;
    ``subset`` (``user_id``) restricts the users scored. MLlib scores in
    single precision and promises no order among equal scores.
    """
    if subset is None:
        nested = model.recommendForAllUsers(n)
    else:
        chosen = users.join(subset, "user_id", "left_semi").select("user_idx")
        nested = model.recommendForUserSubset(chosen, n)
    return decode(flatten_nested(nested), users, items)


def catalog_coverage(lists: DataFrame, titles: DataFrame) -> DataFrame:
    """How much of the catalogue the lists reach at all.

    One row: ``n_catalog_items`` (distinct catalogue items), ``n_listed_items``
    (distinct items in any list), ``n_listed_in_catalog`` (those that have a
    catalogue row) and ``coverage`` = listed-in-catalogue / catalogue items,
    null for an empty catalogue. Low coverage with high exposure of a few items
    is the popularity bias of the lists.
    """
    listed = lists.select("item_id").distinct().withColumn("_listed", F.lit(True))
    catalogued = titles.select("item_id").distinct().withColumn("_catalogued", F.lit(True))
    both = listed.join(catalogued, "item_id", "full")
    counts = both.agg(
        F.count_if(F.col("_catalogued")).alias("n_catalog_items"),
        F.count_if(F.col("_listed")).alias("n_listed_items"),
        F.count_if(F.col("_listed") & F.col("_catalogued")).alias("n_listed_in_catalog"),
    )
    return counts.select(
        F.col("n_catalog_items").cast("long"),
        F.col("n_listed_items").cast("long"),
        F.col("n_listed_in_catalog").cast("long"),
        F.try_divide(F.col("n_listed_in_catalog").cast("double"), F.col("n_catalog_items").cast("double")).alias(
            "coverage"
        ),
    )
