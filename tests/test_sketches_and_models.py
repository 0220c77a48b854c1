"""Sketch estimates against exact counts, and factor-model invariants."""

from __future__ import annotations

import math

import pytest
from pyspark.ml.recommendation import ALS
from pyspark.sql import functions as F

from ratingsmith.operators import factorization, indexing, profile, sampling
from ratingsmith.plans import inputs


def test_approx_profile_within_five_percent(spark, tables_dir):
    raw = inputs.interactions(spark, tables_dir)
    est = profile.approx_review_profile(raw).first()
    exact_users = raw.select(F.count_distinct("user_id")).first()[0]
    exact_items = raw.select(F.count_distinct("item_id")).first()[0]
    assert est.n_reviews == raw.count()
    assert abs(est.n_users_est - exact_users) <= 0.05 * exact_users
    assert abs(est.n_items_est - exact_items) <= 0.05 * exact_items


def test_heavy_items_bounds(spark, tables_dir):
    raw = inputs.interactions(spark, tables_dir).filter(F.col("item_id").isNotNull())
    n = raw.count()
    exact = {r.item_id: r["count"] for r in raw.groupBy("item_id").count().collect()}
    got = {r.item_id: r.n_est for r in profile.approx_heavy_items(raw.repartition(5)).collect()}
    for item, count in exact.items():
        if count >= 0.01 * n:
            assert item in got
        if count < 0.009 * n:
            assert item not in got
    assert all(abs(got[i] - exact[i]) <= 0.001 * n for i in got)


def test_heavy_items_with_tight_counters(spark):
    rows = [("hot",)] * 300 + [(f"x{i}",) for i in range(700)]
    df = spark.createDataFrame(rows, "item_id string").repartition(4)
    got = {r.item_id: r.n_est for r in profile.approx_heavy_items(df, support=0.1, tolerance=0.05).collect()}
    assert set(got) == {"hot"} and abs(got["hot"] - 300) <= 50


def test_degree_quantiles_rank_bounds(spark, tables_dir):
    ratings = inputs.ratings(spark, tables_dir)
    got = {(r.side, r.q): r.value for r in profile.approx_degree_quantiles(ratings).collect()}
    for side, key in (("user", "user_id"), ("item", "item_id")):
        degrees = sorted(r["count"] for r in ratings.groupBy(key).count().collect())
        n = len(degrees)
        for q in (0.5, 0.9, 0.99):
            v = got[(side, q)]
            lo_rank = degrees.index(v) + 1
            hi_rank = n - degrees[::-1].index(v)
            assert lo_rank <= (q + 0.01) * n + 1 and hi_rank >= (q - 0.01) * n - 1


@pytest.fixture(scope="module")
def encoded(spark, tables_dir):
    r = inputs.ratings(spark, tables_dir)
    users, items = indexing.user_dictionary(r), indexing.item_dictionary(r)
    return sampling.train_test_split(indexing.encode(r, users, items)).persist(), users, items


def test_als_factors_and_quality(spark, encoded):
    split, users, items = encoded
    train = split.filter("split = 'train'")
    model = factorization.fit_als(train)
    tables = factorization.factor_tables(model, users, items)
    n_users = train.select("user_id").distinct().count()
    n_items = train.select("item_id").distinct().count()
    counts = dict(tables.groupBy("side").count().collect())
    assert counts == {"user": n_users, "item": n_items}
    values = [v for r in tables.collect() for v in r.features]
    assert all(v >= 0 and math.isfinite(v) for v in values)
    again = factorization.factor_tables(factorization.fit_als(train), users, items)
    first = {(r.side, r.id): r.features for r in tables.collect()}
    for r in again.collect():
        for a, b in zip(first[(r.side, r.id)], r.features):
            assert math.isclose(a, b, rel_tol=1e-4, abs_tol=1e-6)


def test_als_beats_the_training_mean(spark, encoded):
    split, _, _ = encoded
    model = factorization.fit_als(split.filter("split = 'train'"))
    scored = factorization.model_predict(model, split.filter("split = 'test'"))
    model_rmse = factorization.rmse_of(scored).first().rmse
    baseline = factorization.mean_baseline_rmse(split).first().rmse
    assert model_rmse < baseline


def test_grid_search_flags_the_first_lowest(spark, encoded):
    split, _, _ = encoded
    table, results, best = factorization.grid_search(split, (5, 10), (0.1,))
    rows = table.orderBy("n_factors").collect()
    assert sum(r.is_best for r in rows) == 1
    lowest = min(e for _, _, e in results)
    assert [r.is_best for r in rows] == [e == lowest for _, _, e in results]
    assert best is not None


def test_best_flags_skip_null_and_prefer_earlier():
    assert factorization._best_flags([(1, None), (2, 1.0), (3, 1.0)], 1) == [False, True, False]
    assert factorization._best_flags([(1, None)], 1) == [False]


def test_round_half_up():
    assert factorization.round_half_up(1.23455, 4) == 1.2346
    assert factorization.round_half_up(None, 4) is None


def test_fold_mean_baseline_matches_direct_computation(spark):
    rows = [(f"u{i}", f"i{i % 7}", float(1 + i % 5), 1, i % 3) for i in range(60)]
    df = spark.createDataFrame(rows, "user_id string, item_id string, rating double, ts bigint, fold int")
    errors = []
    for k in range(3):
        held = [r[2] for r in rows if r[4] == k]
        rest = [r[2] for r in rows if r[4] != k]
        mean = sum(rest) / len(rest)
        errors.append(math.sqrt(sum((x - mean) ** 2 for x in held) / len(held)))
    assert math.isclose(factorization.fold_mean_baseline(df, 3), sum(errors) / 3, rel_tol=1e-9)


def test_scoring_agrees_with_mllib(spark, encoded):
    from pyspark.ml.evaluation import RegressionEvaluator

    split, _, _ = encoded
    model = factorization.fit_plain_als(split.filter("split = 'train'"))
    test = split.filter("split = 'test'")
    ours = {(r.user_idx, r.item_idx): r.prediction for r in factorization.model_predict(model, test).collect()}
    theirs_df = model.transform(test)
    theirs = {(r.user_idx, r.item_idx): r.prediction for r in theirs_df.collect()}
    assert ours.keys() == theirs.keys()
    assert all(math.isclose(ours[k], theirs[k], rel_tol=1e-5, abs_tol=1e-5) for k in ours)
    evaluator = RegressionEvaluator(metricName="rmse", labelCol="rating", predictionCol="prediction")
    ours_rmse = factorization.rmse_of(factorization.model_predict(model, test)).first().rmse
    assert math.isclose(ours_rmse, evaluator.evaluate(theirs_df), rel_tol=1e-5)


def test_cold_rows_are_exactly_the_rows_a_model_drops(spark, encoded):
    split, _, _ = encoded
    model = factorization.fit_als(split.filter("split = 'train'"))
    test = split.filter("split = 'test'")
    dropped = test.count() - factorization.model_predict(model, test).count()
    coverage = {r.split: r.n_cold_rows for r in sampling.split_coverage(split).collect()}
    assert coverage == {"train": 0, "test": dropped}


def test_cross_validation_beats_the_mean(spark, encoded):
    split, _, _ = encoded
    folds = sampling.with_fold(split.drop("split"), 3)
    found = factorization.cross_validate(folds, 3, (5, 10), (0.1,), parallelism=2).collect()
    assert [(r.n_factors, r.n_folds_scored) for r in found] == [(5, 3), (10, 3)]
    best = min(found, key=lambda r: r.mean_rmse)
    assert [r.is_best for r in found] == [r == best for r in found]
    assert best.mean_rmse < factorization.fold_mean_baseline(folds, 3)


def test_concurrent_fits_move_factors_to_fewer_item_blocks(spark, encoded, monkeypatch):
    folds = sampling.with_fold(encoded[0].drop("split"), 3)
    blocks = []

    def fit(*, numUserBlocks, numItemBlocks, **settings):
        blocks.append((numUserBlocks, numItemBlocks))
        return ALS(numUserBlocks=numUserBlocks, numItemBlocks=numItemBlocks, **settings)

    monkeypatch.setattr(factorization, "ALS", fit)
    alone = factorization.cross_validate(folds, 3, (5,), (0.1,)).first()
    shared = factorization.cross_validate(folds, 3, (5,), (0.1,), parallelism=2).first()
    tasks = spark.sparkContext.defaultParallelism
    assert blocks == [(tasks, tasks)] * 3 + [(tasks, tasks // 2)] * 3
    assert shared.mean_rmse == pytest.approx(alone.mean_rmse, abs=1e-5)


def test_implicit_fit_covers_the_training_rows(spark, encoded):
    split, users, items = encoded
    train = split.filter("split = 'train'")
    tables = factorization.factor_tables(factorization.fit_als(train, factorization.AlsSettings(implicit=True)), users, items)
    found = tables.collect()
    assert {r.id for r in found if r.side == "item"} == {r.item_id for r in train.select("item_id").distinct().collect()}
    assert all(len(r.features) == 10 and all(math.isfinite(v) and v >= 0 for v in r.features) for r in found)


def test_refitted_model_fits_all_ratings(spark, tables_dir):
    from ratingsmith.plans import modelling

    rows = inputs.stored_ratings(spark, tables_dir)
    factors = modelling.refit_best_model(spark, tables_dir)
    users = factors.filter("side = 'user'").withColumnRenamed("id", "user_id")
    items = factors.filter("side = 'item'").withColumnRenamed("id", "item_id")
    fitted = factorization.rmse_of(factorization.predict(rows, users, items)).first()
    assert fitted.n_scored == rows.count()
    assert fitted.rmse < rows.selectExpr("stddev_pop(rating)").first()[0]
