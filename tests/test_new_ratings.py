"""Similar items, past averages, the choice between models and the grown core, against plain Python."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratingsmith.functions.storage import new_work_dir
from ratingsmith.operators import history, kcore, model_choice
from ratingsmith.operators.similar_items import similar_items
from ratingsmith.plans import feed, inputs, modelling
from ratingsmith.sources import files

RATINGS = "user_id string, item_id string, rating double, ts long"


def random_ratings(seed, users, items, busy=2):
    """Made-up ratings; the first ``busy`` users rate nearly everything."""
    draw = random.Random(seed)
    rows = []
    for u in range(users):
        n = items - 3 if u < busy else draw.randint(1, 6)
        for i in draw.sample(range(items), n):
            rows.append((f"u{u}", f"i{i}", draw.choice([0.0, -1.0, 1.0, 2.5, 4.0, 5.0, 5.0, 50.0]), draw.randint(0, 9)))
    return rows


def plain_similar(rows, n):
    by_item = defaultdict(dict)
    for u, i, r, _ in rows:
        if math.isfinite(r):
            by_item[i][u] = r
    length = {i: math.sqrt(sum(r * r for r in x.values())) for i, x in by_item.items()}
    found = []
    for i, x in by_item.items():
        scored = []
        for j, y in by_item.items():
            shared = x.keys() & y.keys()
            if i != j and shared and length[i] and length[j]:
                scored.append((-round(sum(x[u] * y[u] for u in shared) / (length[i] * length[j]), 6), j, len(shared)))
        found += [(i, k, j, -s, m) for k, (s, j, m) in enumerate(sorted(scored)[:n], 1)]
    return sorted(found)


@pytest.mark.parametrize(("seed", "many"), [(1, 100), (2, 4), (3, 2), (4, 0)])
def test_similar_items_equal_all_pairs(spark, seed, many):
    rows = [*random_ratings(seed, 40, 30), ("u39", "zero", 0.0, 1), ("u38", "inf", float("inf"), 1)]
    found = similar_items(spark.createDataFrame(rows, RATINGS), n=3, many_items=many).collect()
    expected = plain_similar(rows, 3)
    assert [tuple(x)[:3] + (x.n_shared,) for x in sorted(found)] == [x[:3] + (x[4],) for x in expected]
    assert np.allclose([x.similarity for x in sorted(found)], [x[3] for x in expected], atol=1e-9)


def test_similar_items_without_ratings(spark):
    assert similar_items(spark.createDataFrame([], RATINGS)).count() == 0


def test_past_averages_know_nothing_of_later_ratings(spark):
    rows = random_ratings(7, 30, 12)
    past = rows + rows[:20] + [(u, i, 3.0, t - 4) for u, i, _, t in rows[::3]] + [("u1", "i1", float("inf"), -9)]
    found = history.with_past_averages(spark.createDataFrame(rows, RATINGS), spark.createDataFrame(past, RATINGS))
    for x in found.collect():
        for key, n, mean in ((0, x.user_n_before, x.user_mean_before), (1, x.item_n_before, x.item_mean_before)):
            before = [h[2] for h in set(past) if h[key] == x[key] and h[3] < x.ts and math.isfinite(h[2])]
            assert n == len(before)
            assert mean == pytest.approx(sum(before) / len(before)) if before else mean is None
    assert found.count() == len(rows)


def test_totals_run_across_ranges_of_one_key(spark):
    rows = spark.range(3000).select(F.lit("hot").alias("item_id"), F.col("id").alias("ts"), F.lit(1).alias("n"), F.lit(2.0).alias("value"))
    found = history.totals_before(rows, "item_id")
    assert found.filter("n_before != ts or sum_before != 2 * ts").count() == 0
    assert found.count() == 3000


@pytest.mark.parametrize("n", [3, 400])
def test_range_of_difference_matches_plain_draws(spark, n):
    draw = np.random.default_rng(n)
    errors = draw.normal(size=(n, 2)) * [1.0, 1.1] + np.array([[9.0, 3.0]]) * (np.arange(n)[:, None] == 0)
    scored = spark.createDataFrame([(0.0, float(a), float(b)) for a, b in errors], "rating double, p2 double, p5 double")
    row = model_choice.choice_confidence(scored, {2: "p2", 5: "p5"}).collect()
    again = model_choice.choice_confidence(scored.repartition(7), {2: "p2", 5: "p5"}).collect()
    assert row == again and len(row) == 1
    best = 0 if row[0].best_n_factors == 2 else 1
    drawn = (errors**2)[draw.integers(0, n, size=(20_000, n))]
    rmse = np.sqrt(drawn.mean(axis=1))
    difference = rmse[:, 1 - best] - rmse[:, best]
    bounds = np.quantile(difference, [0.01, 0.04, 0.96, 0.99])
    slack = 1e-3
    assert bounds[0] - slack <= row[0].low <= bounds[1] + slack
    assert bounds[2] - slack <= row[0].high <= bounds[3] + slack
    whole = np.sqrt((errors**2).mean(axis=0))
    assert row[0].rmse_difference == pytest.approx(whole[1 - best] - whole[best])
    assert model_choice.choice_confidence(scored.limit(0), {2: "p2", 5: "p5"}).count() == 0


@pytest.mark.parametrize("seed", range(3))
def test_grown_core_equals_peeling_anew(spark, seed):
    draw = random.Random(seed)
    pairs = sorted({(f"u{draw.randint(0, 24)}", f"i{draw.randint(0, 24)}") for _ in range(150)})
    rows = [(u, i, 3.0, 1) for u, i in pairs]
    draw.shuffle(rows)
    first, second = rows[:70], rows[70:110]
    core = kcore.k_core(spark.createDataFrame(first, RATINGS), 3)
    for delivery in (second, rows[110:]):
        first = first + delivery
        ratings = spark.createDataFrame(first, RATINGS)
        grown = kcore.extend_core(core, ratings, spark.createDataFrame(delivery, RATINGS), 3)
        assert sorted(grown.collect()) == sorted(kcore.k_core(ratings, 3).collect())
        core = grown
    assert kcore.core_changes(core, core).count() == 0


def test_core_after_feed_equals_core_of_merged_ratings(spark, tables_dir):
    changes = feed.kcore_after_feed(spark, tables_dir).collect()
    old = {(r.user_id, r.item_id): (r.rating, r.ts) for r in kcore.k_core(inputs.deduplicated(spark, tables_dir)).collect()}
    new = {(r.user_id, r.item_id): (r.rating, r.ts) for r in kcore.k_core(feed.merge_feed_into_ratings(spark, tables_dir)).collect()}
    expected = {p: (*v, "updated" if p in old else "added") for p, v in new.items() if old.get(p) != v}
    assert {(r.user_id, r.item_id): (r.rating, r.ts, r.change) for r in changes} == expected
    assert len(changes) == len(expected)


def test_best_model_is_that_of_the_tuning_table(spark, tables_dir):
    best = modelling.best_configuration(spark, tables_dir).first()
    rows = modelling.model_choice_confidence(spark, tables_dir).collect()
    assert len(rows) == 2
    assert all(r.best_n_factors == best.n_factors and r.rmse_difference >= 0 and r.low <= r.high for r in rows)


def test_failed_write_keeps_the_earlier_version(spark):
    table = f"{new_work_dir(spark, 'versions')}/t"
    df = spark.range(100).repartition(4)
    files.write_new_version(df, table)
    broken = df.select(F.when(F.col("id") == 99, F.raise_error(F.lit("stopped"))).otherwise(F.col("id")).cast("long").alias("id"))
    with pytest.raises(Exception, match="stopped"):
        files.write_new_version(broken, table)
    # Rows without their marker file, as a driver that stops before the end leaves them.
    df.limit(1).write.parquet(f"{table}/version=1", mode="overwrite")
    assert files.read_version(spark, table).count() == 100
    assert files.newest_path(spark, table) == f"{table}/version=0"
    assert files.write_new_version(df.limit(5), table) == 1
    assert files.read_version(spark, table).count() == 5
