"""Factors of new users against the conditions that only the minimum meets."""

from __future__ import annotations

import numpy as np

from ratingsmith.operators.fold_in import fold_in_users


def test_factors_are_the_constrained_minimum(spark):
    rng = np.random.default_rng(7)
    items = {f"i{k}": rng.random(4).round(3).tolist() for k in range(30)}
    ratings = {(f"u{u}", f"i{i}"): float(rng.integers(1, 6)) for u in range(8) for i in rng.choice(30, 1 + 3 * u, False)}
    odd = {("u1", "unknown"): 3.0, ("nan", "i1"): float("nan"), ("only unknown", "unknown"): 5.0, ("saved", "i1"): 4.0}
    table = spark.createDataFrame([(*k, v) for k, v in (ratings | odd).items()], "user_id string, item_id string, rating double")
    saved = spark.createDataFrame([("saved", [1.0] * 4)], "user_id string, features array<float>")
    factors = spark.createDataFrame(list(items.items()), "item_id string, features array<float>")
    found = fold_in_users(table, saved, factors, n_factors=4).collect()
    assert sorted(r.user_id for r in found) == [f"u{u}" for u in range(8)]
    for row in found:
        own = [(items[i], r) for (u, i), r in ratings.items() if u == row.user_id]
        assert row.n_ratings == len(own)
        f, y, x = np.array([i for i, _ in own]), np.array([r for _, r in own]), np.array(row.features)
        slope = f.T @ (f @ x - y) + 0.1 * len(own) * x
        assert (x >= 0).all()
        assert (slope > -1e-3).all()
        assert np.abs(slope[x > 0]).max(initial=0) < 1e-3
