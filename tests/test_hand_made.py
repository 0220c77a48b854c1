"""Reports on small tables whose results are worked out by hand."""

from __future__ import annotations

import math

from ratingsmith.operators import catalog, cleaning, factorization, profile, recommend
from ratingsmith.sources import files

RATINGS = "user_id string, item_id string, rating double, ts bigint"


def rows(df):
    return sorted(map(tuple, df.collect()))


def small_ratings(spark):
    found = [("a", "x", 5.0, 1), ("a", "y", 3.0, 2), ("a", "z", 4.5, 3), ("b", "x", 5.0, 4), ("c", "x", 1.0, 5)]
    return spark.createDataFrame(found, RATINGS)


def test_frequent_users_and_items(spark):
    ratings = small_ratings(spark)
    assert rows(cleaning.frequent_users(ratings, 2)) == [("a", 3)]
    assert rows(cleaning.frequent_items(ratings, 3)) == [("x", 3)]
    assert rows(cleaning.frequent_items(ratings, 4)) == []


def test_star_shares_leave_out_half_stars(spark):
    assert rows(profile.star_shares(small_ratings(spark))) == [
        (1, 1, 0.25), (2, 0, 0.0), (3, 1, 0.25), (4, 0, 0.0), (5, 2, 0.5),
    ]


def test_degree_distribution(spark):
    third = 1 / 3
    assert rows(profile.degree_distribution(small_ratings(spark))) == [
        ("item", 1, 2, 2 * third), ("item", 3, 1, third), ("user", 1, 2, 2 * third), ("user", 3, 1, third),
    ]


def test_funnel_shares(spark):
    ratings = small_ratings(spark)
    stages = [("raw", ratings), ("some", ratings.filter("user_id = 'a'")), ("none", ratings.filter("rating > 9"))]
    assert [tuple(r) for r in profile.stage_counts(stages).collect()] == [("raw", 5, 1.0), ("some", 3, 0.6), ("none", 0, 0.0)]


def test_catalogue_reports(spark):
    listed = [("x", "B"), ("x", "A"), ("y", None), (None, "T"), ("w", "")]
    table = spark.createDataFrame(listed, "item_id string, title string")
    assert profile.catalog_profile(table).first().asDict() == {
        "n_rows": 5, "n_null_keys": 1, "n_keys": 3, "n_repeated_keys": 1, "n_no_title": 2,
    }
    titles = catalog.catalog_titles(table)
    assert rows(catalog.missing_titles(small_ratings(spark), titles)) == [("y", 1, True), ("z", 1, False)]
    lists = spark.createDataFrame([("a", "x"), ("b", "x"), ("b", "q")], "user_id string, item_id string")
    assert tuple(recommend.catalog_coverage(lists, titles).first()) == (3, 2, 1, 1 / 3)


def test_mean_baseline(spark):
    split = spark.createDataFrame([(2.0, "train"), (4.0, "train"), (5.0, "test"), (3.0, "test")], "rating double, split string")
    mean, n, error = factorization.mean_baseline_rmse(split).first()
    assert (mean, n) == (3.0, 2)
    assert math.isclose(error, math.sqrt(2))


def test_truncated_candidates_and_tuning_file(spark, tmp_path):
    test = spark.createDataFrame([("a", "x", 4.0)], "user_id string, item_id string, rating double")
    users = spark.createDataFrame([("a", [1.0, 1.0, 1.0])], "user_id string, features array<float>")
    items = spark.createDataFrame([("x", [1.0, 2.0, 4.0])], "item_id string, features array<float>")
    found = factorization.truncated_candidates(test, users, items, (1, 2, 3))
    assert found == [(1, 3.0), (2, 1.0), (3, 3.0)]
    schema = "n_factors int, rmse double"
    files.write_single_csv(spark.createDataFrame([*found, (4, None)], schema), f"{tmp_path}/tuning", ["n_factors"])
    assert [tuple(r) for r in files.read_csv(spark, f"{tmp_path}/tuning", schema).collect()] == [*found, (4, None)]


def test_popular_lists_skip_rated_items(spark):
    """Every list holds the most rated items that are new to the user, however many were rated."""
    pairs = [(f"u{u:02d}", f"i{i:02d}") for u in range(12) for i in range(15) if (u * i + i) % (1 + u % 5) == 0]
    ratings = spark.createDataFrame(pairs, "user_id string, item_id string")
    users = spark.createDataFrame([(f"u{u:02d}",) for u in range(14)], "user_id string")
    counts = {i: sum(x == i for _, x in pairs) for _, i in pairs}
    order = sorted(counts, key=lambda i: (-counts[i], i))
    expected = [
        (u, rank, item)
        for u in [f"u{u:02d}" for u in range(14)]
        for rank, item in enumerate([i for i in order if (u, i) not in pairs][:4], 1)
    ]
    assert rows(recommend.popular_lists(ratings, users, 4)) == expected


def test_ranking_quality_of_known_lists(spark):
    relevant = spark.createDataFrame([("a", "x"), ("a", "y"), ("b", "z")], "user_id string, item_id string")
    good = spark.createDataFrame([("a", 1, "x"), ("a", 2, "y"), ("b", 2, "z")], "user_id string, rank int, item_id string")
    bad = good.filter("item_id = 'none'")
    found = {r.method: tuple(r)[1:] for r in recommend.ranking_quality({"good": good, "bad": bad}, relevant, 2).collect()}
    assert found["bad"] == (2, 0.0, 0.0, 0.0)
    assert found["good"][:3] == (2, 0.75, 1.0)
    assert math.isclose(found["good"][3], (1 + 1 / math.log2(3)) / 2)
    nobody = recommend.ranking_quality({"good": good}, relevant.limit(0), 2).collect()
    assert [tuple(r) for r in nobody] == [("good", 0, None, None, None)]
