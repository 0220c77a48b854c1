"""Yearly backtests and monthly reviewer counts."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import UTC, datetime

from pyspark.sql import functions as F

from ratingsmith.operators import active_reviewers as active
from ratingsmith.operators.backtest import yearly_backtest
from ratingsmith.plans import modelling, preparation

RATINGS = "user_id string, item_id string, rating double, ts long"


def ms(*date):
    return int(datetime(*date, tzinfo=UTC).timestamp()) * 1000


def plain_sizes(rows, year, k):
    """Training rows, test rows and rows of known users and items, and the error of the mean."""
    def latest(chosen):
        best = {}
        for u, i, r, t in chosen:
            best[u, i] = max(best.get((u, i), (t, r)), (t, r))
        return best

    rows = [r for r in rows if 1 <= r[2] <= 5]
    past = latest([r for r in rows if r[3] < ms(year, 1, 1)])
    users, items = defaultdict(int), defaultdict(int)
    for u, i in past:
        users[u] += 1
        items[i] += 1
    train = {p: v[1] for p, v in past.items() if users[p[0]] >= k and items[p[1]] >= k}
    new = latest([r for r in rows if ms(year, 1, 1) <= r[3] < ms(year + 1, 1, 1)])
    test = {p: v[1] for p, v in new.items() if p not in past}
    scored = [r for (u, i), r in test.items() if u in {p[0] for p in train} and i in {p[1] for p in train}]
    mean = sum(train.values()) / len(train) if train else None
    error = math.sqrt(sum((r - mean) ** 2 for r in scored) / len(scored)) if scored else None
    return len(train), len(test), len(scored), error


def test_backtest_sizes_equal_plain_python(spark, tables_dir):
    rows = [tuple(r) for r in preparation.complete_ratings(spark, tables_dir).collect()]
    found = modelling.yearly_backtest(spark, tables_dir).collect()
    assert [r.test_year for r in found] == [2020, 2021, 2022, 2023, 2024]
    for r in found:
        n_train, n_test, n_scored, baseline = plain_sizes(rows, r.test_year, 5)
        assert (r.n_train, r.n_test, r.n_scored) == (n_train, n_test, n_scored)
        assert (r.baseline_rmse is None) == (r.model_rmse is None) == (not n_scored)
        assert baseline is None or math.isclose(r.baseline_rmse, baseline)
    scored = sum(r.n_scored for r in found)
    if scored >= 100:
        model, mean = (sum(r.n_scored * (r[c] or 0) ** 2 for r in found) for c in ("model_rmse", "baseline_rmse"))
        assert model < mean


def test_backtest_without_earlier_ratings(spark):
    rows = [("u", "i", 4.0, ms(2021, 5, 1)), ("u", "i", 2.0, ms(2021, 5, 2)), ("v", "i", 9.0, ms(2021, 5, 2))]
    found = yearly_backtest(spark.createDataFrame(rows, RATINGS), [2021, 2022]).collect()
    assert [tuple(r) for r in found] == [(2021, 0, 1, 0, None, None), (2022, 0, 0, 0, None, None)]


def test_monthly_counts_from_merged_days(spark):
    rows = [(f"u{k % n}", ms(2024, m, 1 + k % 28)) for m, n in ((1, 50), (2, 80), (4, 30)) for k in range(200)]
    rows += [(None, ms(2024, 1, 1)), ("u1", None), ("u2", 2**62), ("u3", -1)]  # no user, no time, no such day
    reviews = spark.createDataFrame(rows, "user_id string, ts long")
    parts = [reviews.filter(F.crc32("user_id") % 2 == x) for x in (0, 1)]
    merged = active.add_sketches(*map(active.daily_sketches, parts))
    expected = {("1969-12-01", 1, 1, 0), ("2024-01-01", 200, 50, 0), ("2024-02-01", 200, 80, 50), ("2024-04-01", 200, 30, 0)}
    for days in (merged, active.daily_sketches(reviews)):
        assert {(str(r.month), *r[1:]) for r in active.reviewers_by_month(days).collect()} == expected


def test_many_reviewers_are_estimated_closely(spark):
    many = spark.range(200_000).select(F.col("id").cast("string").alias("user_id"), F.lit(ms(2024, 3, 3)).alias("ts"))
    row = active.reviewers_by_month(active.daily_sketches(many)).first()
    assert abs(row.n_reviewers - 200_000) < 8_000
