"""Factors for users that a saved model does not know, without refitting it.

With the item factors fixed, a user's factors are the solution of a small
regularised least-squares problem. Its normal equations are sums over the
user's ratings, so Spark adds them up with partial aggregation and a user
with any number of ratings becomes one row of fixed size. Only those rows
reach Python, where a whole batch of users is solved at once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REG_PARAM = 0.1
TOLERANCE = 1e-9


def non_negative_solutions(gram: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Per row, the x >= 0 with the smallest x'Ax - 2b'x, for positive definite A.

    Each step solves one component with the others fixed, which converges to
    the only minimum; it ends when a full pass changes nothing that matters.
    """
    x = np.zeros_like(right)
    active = np.arange(len(x))
    while len(active):
        a, b, now = gram[active], right[active], x[active]
        for k in range(x.shape[1]):
            left = b[:, k] - np.einsum("ij,ij->i", a[:, k], now)
            now[:, k] = np.maximum(0.0, now[:, k] + left / a[:, k, k])
        moved = np.abs(now - x[active]).max(axis=1)
        x[active] = now
        active = active[moved > TOLERANCE * now.max(axis=1)]
    return x


def fold_in_users(
    ratings: DataFrame,
    user_factors: DataFrame,
    item_factors: DataFrame,
    n_factors: int = 10,
    reg_param: float = REG_PARAM,
) -> DataFrame:
    """``user_id, n_ratings, features`` for the users of ``ratings`` without saved factors.

    ``ratings`` has one row per (user_id, item_id). Ratings that are not finite
    and those of items without factors are ignored; a user with no others has
    no row. As in training, ``reg_param`` is weighted by the number of ratings.
    """
    new = ratings.filter(F.abs("rating") < F.lit(float("inf"))).join(
        user_factors.select("user_id"), "user_id", "left_anti"
    )
    x = [F.col("features")[k].cast("double") for k in range(n_factors)]
    upper = [(i, j) for i in range(n_factors) for j in range(i, n_factors)]
    sums = new.join(item_factors, "item_id").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.array(*[F.sum(x[i] * x[j]) for i, j in upper]).alias("_gram"),
        F.array(*[F.sum(x[k] * F.col("rating")) for k in range(n_factors)]).alias("_right"),
    )

    @F.pandas_udf("array<float>")
    def solve(n: pd.Series, sums: pd.Series, right: pd.Series) -> pd.Series:
        gram = np.zeros((len(n), n_factors, n_factors))
        rows, columns = np.transpose(upper)
        gram[:, rows, columns] = gram[:, columns, rows] = np.stack(sums.to_numpy())
        gram += reg_param * n.to_numpy()[:, None, None] * np.eye(n_factors)
        return pd.Series(list(non_negative_solutions(gram, np.stack(right.to_numpy()))))

    return sums.select("user_id", "n_ratings", solve("n_ratings", "_gram", "_right").alias("features"))
