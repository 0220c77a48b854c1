"""Matrix-factorisation models: fitting, factor tables, scoring and RMSE.

Training uses MLlib's blocked ALS, which shuffles factor blocks between
executors and never gathers the rating matrix. Scoring works on factor
*tables* rather than a fitted model object, so saved factors, truncated
factors and freshly fitted ones are all scored by the same join and dot
product. A pair whose user or item has no factors is dropped (cold start) and
counted, never scored as zero.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from decimal import ROUND_HALF_UP, Decimal
from functools import partial

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingsmith.functions.columns import dot
from ratingsmith.functions.storage import checkpoint, shared_root
from ratingsmith.operators.sampling import SEED, TEST, TRAIN

# Default grid and settings of the tuned explicit model.
FACTOR_GRID = (10, 50)
REG_GRID = (0.05, 0.1)
MAX_ITER = 10
# A user's or item's average counts as if it had this many more ratings at the mean.
SHRINKAGE = 5.0
# Grid points the tuning jobs fit at once; each concurrent fit caches its own
# rating blocks, so this multiplies the executors' cache needs.
TUNING_PARALLELISM = 4


@dataclass(frozen=True)
class AlsSettings:
    """Hyper-parameters of one ALS fit."""

    n_factors: int = 10
    reg_param: float = 0.1
    max_iter: int = MAX_ITER
    nonnegative: bool = True
    implicit: bool = False
    alpha: float = 1.0
    seed: int = SEED
    n_blocks: int | None = None
    n_item_blocks: int | None = None


@dataclass(frozen=True)
class FactorModel:
    """The ``id, features`` tables of a fitted model, named as MLlib names them."""

    userFactors: DataFrame
    itemFactors: DataFrame


def _average_deviation(rows: DataFrame, key: str) -> DataFrame:
    """``key, _dev``: the mean of ``_left`` per key, drawn towards zero for keys with few rows."""
    return checkpoint(rows.groupBy(key).agg((F.sum("_left") / (F.count("_left") + SHRINKAGE)).alias("_dev")))


def _with_averages(factors: DataFrame, deviations: DataFrame, key: str, half_mean: float, first: bool) -> DataFrame:
    """``factors`` with two components in front: the key's own average level, and one for the other side's."""
    level = F.greatest(F.lit(0.0), F.lit(half_mean) + F.col("_dev")).cast("float")
    one = F.lit(1.0).cast("float")
    front = F.array(level, one) if first else F.array(one, level)
    return factors.join(deviations, factors["id"] == deviations[key]).select("id", F.concat(front, "features").alias("features"))


@dataclass(frozen=True)
class Averages:
    """The mean rating, how far each user and item lies from it, and what is left of every rating."""

    mean: float
    users: DataFrame
    items: DataFrame
    left: DataFrame


def rating_averages(encoded_train: DataFrame) -> Averages:
    """What the explicit models of one training set share, whatever their settings."""
    train = encoded_train.select("user_idx", "item_idx", F.col("rating").cast("double").alias("rating"))
    mean = train.agg(F.avg("rating")).first()[0] or 0.0
    left = train.withColumn("_left", F.col("rating") - mean)
    items = _average_deviation(left, "item_idx")
    left = left.join(items, "item_idx").withColumn("_left", F.col("_left") - F.col("_dev")).drop("_dev")
    users = _average_deviation(left, "user_idx")
    left = left.join(users, "user_idx").select("user_idx", "item_idx", (F.col("_left") - F.col("_dev")).alias("rating"))
    return Averages(mean, users, items, checkpoint(left))


def _uses_averages(settings: AlsSettings) -> bool:
    return not settings.implicit and settings.n_factors >= 3


def fit_als(
    encoded_train: DataFrame, settings: AlsSettings = AlsSettings(), averages: Averages | None = None
) -> FactorModel | ALSModel:
    """Fit a factor model on ``user_idx, item_idx, rating`` rows.

    Factors alone pull users and items with few ratings towards zero, below
    the mean rating. Two components of an explicit model therefore carry the
    average level of the user and of the item, and ALS fits the others to what
    is left of each rating. All features stay non-negative and a score is
    still a plain dot product. Implicit models, and those with fewer than
    three factors, are ALS only. ``averages`` of the same rows, if given, are
    not computed again.
    """
    if not _uses_averages(settings):
        return fit_plain_als(encoded_train, settings)
    averages = averages or rating_averages(encoded_train)
    model = fit_plain_als(averages.left, replace(settings, n_factors=settings.n_factors - 2))
    half = averages.mean / 2
    return FactorModel(
        _with_averages(model.userFactors, averages.users, "user_idx", half, first=True),
        _with_averages(model.itemFactors, averages.items, "item_idx", half, first=False),
    )


def _tasks_at_once(spark: SparkSession) -> int:
    return max(1, spark.sparkContext.defaultParallelism)


def _sharing_cluster(spark: SparkSession, settings: AlsSettings, fits: int) -> AlsSettings:
    """``settings`` with item blocks for the share of the cluster that each of ``fits`` concurrent fits gets."""
    if settings.n_blocks or settings.n_item_blocks:
        return settings
    return replace(settings, n_item_blocks=-(-_tasks_at_once(spark) // max(1, fits)))


def fit_plain_als(encoded_train: DataFrame, settings: AlsSettings = AlsSettings()) -> ALSModel:
    """Fit MLlib's ALS on ``user_idx, item_idx, rating`` rows.

    The seed is always passed: without one, the fitted factors would depend
    on the Python process. A checkpoint folder is registered so that long
    iteration counts can cut the factor lineage. Users and items are split
    into as many blocks as the cluster runs tasks at once (unless
    ``n_blocks`` is given), so every half-iteration uses the whole cluster
    rather than MLlib's fixed default of ten blocks. ``n_item_blocks`` sets
    another number for items. Every iteration sends a user's factors to each
    item block with an item that the user rated, so fewer of them move less
    data. The starting factors depend on the user blocks only.
    """
    spark = encoded_train.sparkSession
    shared_root(spark)
    blocks = settings.n_blocks or _tasks_at_once(spark)
    als = ALS(
        rank=settings.n_factors,
        maxIter=settings.max_iter,
        regParam=settings.reg_param,
        userCol="user_idx",
        itemCol="item_idx",
        ratingCol="rating",
        nonnegative=settings.nonnegative,
        implicitPrefs=settings.implicit,
        alpha=settings.alpha,
        coldStartStrategy="drop",
        seed=settings.seed,
        numUserBlocks=blocks,
        numItemBlocks=settings.n_item_blocks or blocks,
    )
    return als.fit(encoded_train.select("user_idx", "item_idx", "rating"))


def factor_tables(model: FactorModel | ALSModel, users: DataFrame, items: DataFrame) -> DataFrame:
    """``side, id, features``: the model's factors decoded to string ids."""
    user_rows = model.userFactors.join(users, model.userFactors["id"] == users["user_idx"]).select(
        F.lit("user").alias("side"), F.col("user_id").alias("id"), "features"
    )
    item_rows = model.itemFactors.join(items, model.itemFactors["id"] == items["item_idx"]).select(
        F.lit("item").alias("side"), F.col("item_id").alias("id"), "features"
    )
    return user_rows.unionByName(item_rows)


def user_item_factors(model: FactorModel | ALSModel, users: DataFrame, items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Decoded factor tables as ``(user_id, features)`` and ``(item_id, features)``."""
    u = model.userFactors.join(users, model.userFactors["id"] == users["user_idx"]).select(
        "user_id", "features"
    )
    i = model.itemFactors.join(items, model.itemFactors["id"] == items["item_idx"]).select(
        "item_id", "features"
    )
    return u, i


def predict(
    pairs: DataFrame, user_factors: DataFrame, item_factors: DataFrame, length: int | None = None
) -> DataFrame:
    """Pairs with ``prediction``, the dot product of their factors in double.

    Inner joins drop pairs lacking user or item factors. ``length`` scores
    only the first components. Predictions are not clipped to the rating
    scale.
    """
    uf = user_factors.select("user_id", F.col("features").alias("_uf"))
    itf = item_factors.select("item_id", F.col("features").alias("_if"))
    return (
        pairs.join(uf, "user_id", "inner")
        .join(itf, "item_id", "inner")
        .withColumn("prediction", dot("_uf", "_if", length))
        .drop("_uf", "_if")
    )


def model_predict(model: FactorModel | ALSModel, encoded_pairs: DataFrame) -> DataFrame:
    """Encoded pairs scored by a fitted model's factors (cold-start rows dropped)."""
    uf = model.userFactors.select(F.col("id").alias("user_idx"), F.col("features").alias("_uf"))
    itf = model.itemFactors.select(F.col("id").alias("item_idx"), F.col("features").alias("_if"))
    return (
        encoded_pairs.join(uf, "user_idx", "inner")
        .join(itf, "item_idx", "inner")
        .withColumn("prediction", dot("_uf", "_if"))
        .drop("_uf", "_if")
    )


def rmse_of(scored: DataFrame, prediction: str = "prediction") -> DataFrame:
    """``n_scored, rmse`` over scored rows; rmse is null when nothing is scored."""
    return scored.agg(
        F.count(F.lit(1)).alias("n_scored"),
        F.sqrt(F.avg(F.pow(F.col("rating") - F.col(prediction), 2))).alias("rmse"),
    )


def rmse_report(test: DataFrame, scored: DataFrame) -> DataFrame:
    """``n_scored, n_dropped, rmse`` of scored test rows against all test rows."""
    tagged = test.select(F.lit(False).alias("_scored"), F.lit(None).cast("double").alias("_err")).unionByName(
        scored.select(
            F.lit(True).alias("_scored"),
            F.pow(F.col("rating") - F.col("prediction"), 2).alias("_err"),
        )
    )
    counts = tagged.agg(
        F.count_if(~F.col("_scored")).alias("_n_test"),
        F.count_if(F.col("_scored")).alias("n_scored"),
        F.sqrt(F.avg("_err")).alias("rmse"),
    )
    return counts.select(
        F.col("n_scored").cast("long"),
        (F.col("_n_test") - F.col("n_scored")).cast("long").alias("n_dropped"),
        "rmse",
    )


def mean_baseline_rmse(split: DataFrame) -> DataFrame:
    """RMSE of predicting every test rating with the mean training rating.

    ``train_mean, n_test, rmse``; rmse is null without train or test rows.
    The training mean is a scalar subquery, evaluated once.
    """
    train_mean = split.filter(F.col("split") == TRAIN).select(F.avg("rating")).scalar()
    test = split.filter(F.col("split") == TEST)
    return test.agg(
        train_mean.alias("train_mean"),
        F.count(F.lit(1)).cast("long").alias("n_test"),
        F.sqrt(F.avg(F.pow(F.col("rating") - train_mean, 2))).alias("rmse"),
    )


def round_half_up(value: float | None, places: int) -> float | None:
    """``value`` rounded half away from zero at ``places`` decimals, as Spark's ``round``."""
    if value is None:
        return None
    return float(Decimal(repr(value)).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


def _best_flags(results: list[tuple], rmse_pos: int) -> list[bool]:
    """True on the first row with the lowest non-null value at ``rmse_pos``."""
    best = None
    for i, row in enumerate(results):
        v = row[rmse_pos]
        if v is not None and (best is None or v < results[best][rmse_pos]):
            best = i
    return [i == best for i in range(len(results))]


def _run_in_order(tasks: list[Callable[[], object]], parallelism: int) -> list[object]:
    """Run independent Spark jobs, up to ``parallelism`` at once; results in task order."""
    if parallelism <= 1 or len(tasks) <= 1:
        return [task() for task in tasks]
    with ThreadPoolExecutor(max_workers=min(parallelism, len(tasks))) as pool:
        return list(pool.map(lambda task: task(), tasks))


def grid_search(
    encoded_split: DataFrame,
    n_factors: Sequence[int] = FACTOR_GRID,
    reg_params: Sequence[float] = REG_GRID,
    base: AlsSettings = AlsSettings(),
    parallelism: int = 1,
) -> tuple[DataFrame, list[tuple], FactorModel | ALSModel | None]:
    """Fit every (factors, regularisation) pair on 'train', score 'test'.

    Returns the table ``n_factors, reg_param, rmse, is_best`` (rmse rounded
    to 4 places, null when nothing is scored), the unrounded results and the
    best model: lowest unrounded RMSE, earliest grid point on ties, never one
    with a null RMSE. Each fit is a distributed MLlib job; ``parallelism``
    grid points are fitted at once (each fit caches its own factor blocks,
    so raise it only where executors have memory to spare).
    """
    train = encoded_split.filter(F.col("split") == TRAIN).persist()
    test = encoded_split.filter(F.col("split") == TEST).persist()
    grid = [(int(f), float(r)) for f in n_factors for r in reg_params]
    base = _sharing_cluster(encoded_split.sparkSession, base, min(parallelism, len(grid)))
    shared = any(_uses_averages(replace(base, n_factors=f)) for f, _ in grid)
    averages = rating_averages(train) if shared else None

    def fit_and_score(f: int, r: float) -> tuple[FactorModel | ALSModel, float | None]:
        model = fit_als(train, replace(base, n_factors=f, reg_param=r), averages)
        return model, rmse_of(model_predict(model, test)).first()["rmse"]

    try:
        fitted = _run_in_order([partial(fit_and_score, f, r) for f, r in grid], parallelism)
    finally:
        train.unpersist()
        test.unpersist()
    results = [(f, r, e) for (f, r), (_, e) in zip(grid, fitted)]
    flags = _best_flags(results, 2)
    table = encoded_split.sparkSession.createDataFrame(
        [(f, r, round_half_up(e, 4), b) for (f, r, e), b in zip(results, flags)],
        "n_factors int, reg_param double, rmse double, is_best boolean",
    )
    best_model = next((m for (m, _), b in zip(fitted, flags) if b), None)
    return table, results, best_model


def cross_validate(
    encoded: DataFrame,
    n_folds: int = 3,
    n_factors: Sequence[int] = FACTOR_GRID,
    reg_params: Sequence[float] = REG_GRID,
    base: AlsSettings = AlsSettings(),
    parallelism: int = 1,
) -> DataFrame:
    """k-fold cross-validated RMSE per grid point.

    ``encoded`` carries ``fold``. For each fold the model is fitted on the
    other folds and scored on held-out rows whose user and item were seen in
    fitting. Output: ``n_factors, reg_param, mean_rmse, n_folds_scored,
    is_best`` with mean_rmse the mean of the scored folds' RMSEs.
    ``parallelism`` fits run at once.
    """
    data = encoded.persist()
    grid = [(int(f), float(r)) for f in n_factors for r in reg_params]
    base = _sharing_cluster(encoded.sparkSession, base, min(parallelism, len(grid) * n_folds))
    shared = any(_uses_averages(replace(base, n_factors=f)) for f, _ in grid)
    averages = [rating_averages(data.filter(F.col("fold") != k)) if shared else None for k in range(n_folds)]

    def fold_rmse(f: int, r: float, k: int) -> float | None:
        model = fit_als(data.filter(F.col("fold") != k), replace(base, n_factors=f, reg_param=r), averages[k])
        return rmse_of(model_predict(model, data.filter(F.col("fold") == k))).first()["rmse"]

    tasks = [partial(fold_rmse, f, r, k) for f, r in grid for k in range(n_folds)]
    try:
        errors = _run_in_order(tasks, parallelism)
    finally:
        data.unpersist()
    rows: list[tuple] = []
    for g, (f, r) in enumerate(grid):
        scored = [e for e in errors[g * n_folds : (g + 1) * n_folds] if e is not None]
        mean = sum(scored) / len(scored) if scored else None
        rows.append((f, r, mean, len(scored)))
    flags = _best_flags(rows, 2)
    return encoded.sparkSession.createDataFrame(
        [row + (b,) for row, b in zip(rows, flags)],
        "n_factors int, reg_param double, mean_rmse double, n_folds_scored int, is_best boolean",
    )


def fold_mean_baseline(encoded: DataFrame, n_folds: int = 3) -> float | None:
    """Mean over folds of the RMSE of predicting a fold with the other folds' mean rating."""
    sums = encoded.groupBy("fold").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"), F.sum(F.col("rating") ** 2).alias("ss")
    ).collect()
    by_fold = {int(r["fold"]): (int(r["n"]), float(r["s"]), float(r["ss"])) for r in sums}
    total_n = sum(v[0] for v in by_fold.values())
    total_s = sum(v[1] for v in by_fold.values())
    errors = []
    for k in range(n_folds):
        n, s, ss = by_fold.get(k, (0, 0.0, 0.0))
        other_n = total_n - n
        if n == 0 or other_n == 0:
            continue
        m = (total_s - s) / other_n
        errors.append(max(ss - 2 * m * s + n * m * m, 0.0) / n)
    return (sum(e ** 0.5 for e in errors) / len(errors)) if errors else None


def truncated_candidates(
    test: DataFrame,
    user_factors: DataFrame,
    item_factors: DataFrame,
    lengths: Sequence[int] = (2, 5, 10),
) -> list[tuple[int, float | None]]:
    """Unrounded RMSE of each truncated factor model on the test rows.

    All candidates are scored in one join and one aggregate.
    """
    base = test.join(user_factors.select("user_id", F.col("features").alias("_uf")), "user_id").join(
        item_factors.select("item_id", F.col("features").alias("_if")), "item_id"
    )
    aggs = [
        F.sqrt(F.avg(F.pow(F.col("rating") - dot("_uf", "_if", d), 2))).alias(f"rmse_{d}")
        for d in lengths
    ]
    row = base.agg(*aggs).first()
    return [(int(d), row[f"rmse_{d}"]) for d in lengths]
