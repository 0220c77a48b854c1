"""Whether one model's lower error is more than luck: a paired bootstrap.

Both models' errors are known for every held-out rating. Drawing as many
ratings again, with replacement, shows how far the difference of their errors
would vary. The ratings are not drawn one by one: those with nearly the same
pair of errors are counted together in one pass, and each draw deals its
ratings out over these groups. The groups keep exact sums, so only the spread
inside a group, a few thousandths of a star, is lost.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingsmith.operators.sampling import SEED

DRAWS = 4000
# The middle of the drawn differences that the two bounds enclose.
CONFIDENCE = 0.95
_STEPS_PER_STAR = 16
_CELLS_AT_ONCE = 1 << 22
# Squared errors are added up exactly, whatever the order of the rows.
_EXACT = "decimal(38,12)"


def _group(error: Column) -> Column:
    """A number for errors of nearly the same size: finer for small ones, and few for the largest."""
    return F.round(F.log1p(F.abs(error)) * 2 * _STEPS_PER_STAR).cast("int")


def _drawn_differences(counts: np.ndarray, squares: np.ndarray, draws: int, seed: int) -> np.ndarray:
    """RMSE of the second model minus that of the first, for each draw."""
    total, means = counts.sum(), squares / counts
    generator, found = np.random.default_rng(seed), []
    block = max(1, _CELLS_AT_ONCE // len(counts))
    for first in range(0, draws, block):
        drawn = generator.multinomial(total, counts / total, size=min(block, draws - first))
        errors = np.sqrt(drawn @ means.T / total)
        found.append(errors[:, 1] - errors[:, 0])
    return np.concatenate(found)


def choice_confidence(scored: DataFrame, models: dict[int, str], draws: int = DRAWS, seed: int = SEED) -> DataFrame:
    """How much worse every other model is than the best, with a 95% range for the difference.

    ``scored`` has ``rating`` and one prediction column per model, named by
    ``models`` (number of factors to column). The best model has the lowest
    RMSE, the one with fewer factors on ties. Columns: ``n_factors,
    best_n_factors, n_scored, rmse_difference, low, high``; no rows when
    nothing is scored. The same seed gives the same rows.
    """
    spark = scored.sparkSession
    schema = "n_factors int, best_n_factors int, n_scored bigint, rmse_difference double, low double, high double"
    errors = scored.select(*[(F.col("rating") - F.col(c)).alias(f"e{k}") for k, c in models.items()])
    square = {k: F.sum((F.col(f"e{k}") * F.col(f"e{k}")).cast(_EXACT)) for k in models}
    totals = errors.agg(F.count("*").alias("n"), *[square[k].alias(f"s{k}") for k in models]).first()
    if not totals["n"]:
        return spark.createDataFrame([], schema)
    rmse = {k: float(np.sqrt(float(totals[f"s{k}"]) / totals["n"])) for k in models}
    best = min(models, key=lambda k: (rmse[k], k))
    rows = []
    for other in models:
        if other == best:
            continue
        groups = errors.groupBy(_group(F.col(f"e{best}")).alias("x"), _group(F.col(f"e{other}")).alias("y")).agg(
            F.count("*").alias("n"), square[best].alias("first"), square[other].alias("second")
        )
        found = sorted(map(tuple, groups.collect()))  # as many as there are kinds of error, whatever the number of rows
        counts = np.array([x[2] for x in found], dtype=np.int64)
        squares = np.array([[float(x[k]) for x in found] for k in (3, 4)])
        outside = (1 - CONFIDENCE) / 2
        low, high = np.quantile(_drawn_differences(counts, squares, draws, seed), [outside, 1 - outside])
        rows.append((other, best, totals["n"], rmse[other] - rmse[best], float(low), float(high)))
    return spark.createDataFrame(rows, schema)
