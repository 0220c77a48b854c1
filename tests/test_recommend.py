"""Scoring, RMSE and top-N lists from factor tables."""

from __future__ import annotations

import math

import numpy as np

from ratingsmith.operators import factorization, recommend
from ratingsmith.plans import inputs


def factors(spark, rows, key):
    return spark.createDataFrame(rows, f"{key} string, features array<float>")


def test_top_two_with_tie_by_item(spark):
    users = factors(spark, [("0", [1.0, 0.0]), ("1", [0.5, 2.0])], "user_id")
    items = factors(spark, [("0", [4.0, 1.0]), ("1", [2.0, 2.0]), ("2", [4.0, 0.5])], "item_id")
    got = [(r.user_id, r.rank, r.item_id, r.score) for r in recommend.top_n(users, items, 2).orderBy("user_id", "rank").collect()]
    assert got == [("0", 1, "0", 4.0), ("0", 2, "2", 4.0), ("1", 1, "1", 5.0), ("1", 2, "0", 4.0)]


def test_scoring_drops_cold_start_rows(spark):
    users = factors(spark, [("0", [1.0, 0.0]), ("1", [0.5, 2.0])], "user_id")
    items = factors(spark, [("0", [4.0, 1.0]), ("1", [2.0, 2.0]), ("2", [4.0, 0.5])], "item_id")
    test = spark.createDataFrame([("0", "0", 5.0), ("1", "1", 3.0), ("9", "0", 4.0)], "user_id string, item_id string, rating double")
    row = factorization.rmse_report(test, factorization.predict(test, users, items)).first()
    assert (row.n_scored, row.n_dropped) == (2, 1)
    assert math.isclose(row.rmse, math.sqrt(2.5))


def brute_force(users, items, n, seen=None):
    out = {}
    item_ids = sorted(items)
    matrix = np.array([items[i] for i in item_ids], dtype=np.float64)
    for u, f in users.items():
        scores = matrix @ np.asarray(f, dtype=np.float64)
        order = sorted(range(len(item_ids)), key=lambda j: (-scores[j], item_ids[j]))
        picked = [j for j in order if not seen or (u, item_ids[j]) not in seen][:n]
        out[u] = [(item_ids[j], scores[j]) for j in picked]
    return out


def as_lists(df):
    lists = {}
    for r in df.orderBy("user_id", "rank").collect():
        lists.setdefault(r.user_id, []).append((r.item_id, r.score))
    return lists


def same_lists(got, expected):
    assert got.keys() == expected.keys()
    for u in expected:
        assert [round(s, 9) for _, s in got[u]] == [round(s, 9) for _, s in expected[u]], u
        assert len(got[u]) == len(expected[u])


def test_top_n_matches_brute_force_and_chunking(spark, tables_dir):
    uf, itf = inputs.user_factors(spark, tables_dir), inputs.item_factors(spark, tables_dir)
    users = {r.user_id: r.features for r in uf.collect()}
    items = {r.item_id: r.features for r in itf.collect()}
    expected = brute_force(users, items, 10)
    one = as_lists(recommend.top_n(uf, itf, 10))
    many = as_lists(recommend.top_n(uf, itf, 10, max_broadcast_bytes=4096))
    same_lists(one, expected)
    same_lists(many, expected)


def test_exclusion_never_shortens_lists(spark, tables_dir):
    uf, itf = inputs.user_factors(spark, tables_dir), inputs.item_factors(spark, tables_dir)
    train = inputs.split(spark, tables_dir).filter("split = 'train'").select("user_id", "item_id")
    seen = {(r.user_id, r.item_id) for r in train.collect()}
    users = {r.user_id: r.features for r in uf.collect()}
    items = {r.item_id: r.features for r in itf.collect()}
    expected = brute_force(users, items, 10, seen)
    got = as_lists(recommend.top_n(uf, itf, 10, exclude=train, max_broadcast_bytes=8192))
    same_lists(got, expected)
    assert not any((u, i) in seen for u, lst in got.items() for i, _ in lst)


def test_exclusion_of_almost_every_item(spark):
    users = factors(spark, [("u", [1.0, 1.0])], "user_id")
    items = factors(spark, [(f"i{j}", [float(j), 0.0]) for j in range(6)], "item_id")
    seen = spark.createDataFrame([("u", f"i{j}") for j in range(1, 6)], "user_id string, item_id string")
    got = [(r.item_id, r.rank) for r in recommend.top_n(users, items, 3, exclude=seen).collect()]
    assert got == [("i0", 1)]


def test_score_range_and_exposure(spark):
    lists = spark.createDataFrame(
        [("a", 1, "x", 6.0), ("a", 2, "y", 0.5), ("b", 1, "x", 3.0)],
        "user_id string, rank int, item_id string, score double",
    )
    row = recommend.score_range(lists).first()
    assert (row.n_scores, row.n_below, row.n_above, row.min_score, row.max_score) == (3, 1, 1, 0.5, 6.0)
    ratings = spark.createDataFrame([("a", "x", 4.0, 1)], "user_id string, item_id string, rating double, ts bigint")
    exp = {r.item_id: (r.n_lists, r.share_of_lists, r.n_ratings) for r in recommend.item_exposure(lists, ratings).collect()}
    assert exp == {"x": (2, 1.0, 1), "y": (1, 0.5, 0)}


def test_model_lists_agree_with_factor_tables(spark, tables_dir):
    from ratingsmith.operators import indexing, sampling

    r = inputs.ratings(spark, tables_dir)
    users, items = indexing.user_dictionary(r), indexing.item_dictionary(r)
    train = sampling.train_test_split(indexing.encode(r, users, items)).filter("split = 'train'")
    model = factorization.fit_als(train, factorization.AlsSettings(implicit=True))
    sample = sampling.user_sample(r)
    user_factors, item_factors = factorization.user_item_factors(model, users, items)
    ours = recommend.top_n(user_factors.join(sample, "user_id", "left_semi"), item_factors, 5)
    theirs = recommend.model_top_n(model, users, items, 5, subset=sample)
    a = {(x.user_id, x.rank): x.score for x in ours.collect()}
    b = {(x.user_id, x.rank): x.score for x in theirs.collect()}
    assert a.keys() == b.keys()
    assert all(math.isclose(a[k], b[k], rel_tol=1e-5) for k in a)


def test_flatten_nested_positions(spark):
    nested = spark.createDataFrame(
        [(0, [(3, 4.5), (1, 2.0)]), (1, [])],
        "user_idx int, recommendations array<struct<item_idx: int, rating: float>>",
    )
    got = [tuple(r) for r in recommend.flatten_nested(nested).collect()]
    assert got == [(0, 1, 3, 4.5), (0, 2, 1, 2.0)]


def test_titles_stay_null_without_a_catalog(spark):
    lists = spark.createDataFrame([("u", 1, "i", 4.0004)], "user_id string, rank int, item_id string, score double")
    empty = spark.createDataFrame([], "item_id string, title string")
    assert [tuple(r) for r in recommend.titled(lists, empty).collect()] == [("u", 1, "i", None, 4.0)]
