"""File round trips, the catalog reader, and the preparation job's gate."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from ratingsmith.functions.storage import new_work_dir
from ratingsmith.operators import catalog as catalog_ops
from ratingsmith.operators import quality
from ratingsmith.plans.jobs import prepare_ratings_job
from ratingsmith.sources import files, tables

TITLED_SCHEMA = "user_id string, rank int, item_id string, title string, score double"


def test_csv_round_trip_keeps_every_title(spark):
    rows = [
        ("u1", 1, "i1", 'Pad, "Pro" edition', 4.25),
        ("u1", 2, "i2", None, 3.0),
        ("u1", 3, "i3", "", 2.5),
        ("u2", 1, "i4", "  spaced  ", 1.0),
        ("u2", 2, "i5", "two\nlines, and a comma", -0.5),
        ("u2", 3, "i6", "ゲーム コントローラー ñ", 5.125),
    ]
    df = spark.createDataFrame(rows, TITLED_SCHEMA)
    path = tempfile.mkdtemp(prefix="csv-") + "/recs"
    files.write_single_csv(df, path, order_by=["user_id", "rank"])
    files.write_single_csv(df, path, order_by=["user_id", "rank"])
    assert len(glob.glob(f"{path}/*.csv")) == 1
    with open(glob.glob(f"{path}/*.csv")[0], encoding="utf-8") as f:
        assert f.readline().strip() == "user_id,rank,item_id,title,score"
    back = files.read_csv(spark, path, TITLED_SCHEMA).collect()
    assert sorted(tuple(r) for r in back) == sorted(rows, key=lambda r: (r[0], r[1]))


def test_parquet_overwrite_leaves_one_copy(spark):
    df = spark.createDataFrame([("u", "i", 4.0, 1)], "user_id string, item_id string, rating double, ts bigint")
    path = tempfile.mkdtemp(prefix="pq-") + "/ratings"
    files.write_parquet(df, path)
    files.write_parquet(df, path)
    assert files.read_parquet(spark, path).count() == 1


def test_versioned_table(spark):
    df = spark.createDataFrame([("u", "i", 4.0, 1)], "user_id string, item_id string, rating double, ts bigint")
    table = tempfile.mkdtemp(prefix="ver-") + "/ratings"
    assert files.write_new_version(df, table) == 0
    assert files.write_new_version(df.union(df), table) == 1
    assert files.read_version(spark, table).count() == 2
    assert files.read_version(spark, table, 0).count() == 1


def test_version_without_rows_is_the_newest(spark):
    table = f"{new_work_dir(spark, 'versions')}/t"
    df = spark.createDataFrame([(1,)], "a int")
    assert files.latest_version(spark, table) is None
    assert [files.write_new_version(x, table) for x in (df, df.limit(0))] == [0, 1]
    assert files.read_version(spark, table).count() == 0
    assert files.write_new_version(df, table) == 2


def test_ratings_from_gzip_json_lines(spark, small_tables_dir, tmp_path):
    reviews = os.path.join(small_tables_dir, "raw_reviews.parquet")
    lines = str(tmp_path / "lines")
    spark.read.parquet(reviews).repartition(3).write.option("compression", "gzip").json(lines)
    # Made-up lines that are no reviews, one of them an array around one.
    bad = ["garbage", "7", "[]", '[{"user_id":"u","parent_asin":"i","rating":5.0,"timestamp":1}]', '{"user_id":']
    spark.createDataFrame([(x,) for x in bad], "value string").write.mode("append").text(lines)
    found, expected = (
        prepare_ratings_job(spark, path, f"{tmp_path}/{fmt}", fmt=fmt, raise_on_failure=False)
        for path, fmt in ((lines, "json"), (reviews, "parquet"))
    )
    assert found.profile["n_reviews"] == expected.profile["n_reviews"] + len(bad)
    assert expected.ratings.count() == found.ratings.count() > 0
    assert expected.ratings.exceptAll(found.ratings).isEmpty()


def test_catalog_json_with_case_colliding_keys(spark):
    folder = tempfile.mkdtemp(prefix="catalog-")
    # Made-up catalog lines: a repeated key, a missing title and a broken line.
    lines = [
        '{"parent_asin": "i1", "title": "Pad, \\"Pro\\" edition", "details": {"Color": "red", "color": "blue"}}',
        '{"parent_asin": "i1", "title": "Second listing"}',
        '{"parent_asin": "i2"}',
        "{not json",
    ]
    with open(os.path.join(folder, "catalog.jsonl"), "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    rows = tables.read_catalog(spark, folder, fmt="json")
    assert rows.count() == 4
    titles = {r.item_id: r.title for r in catalog_ops.catalog_titles(rows).collect()}
    assert titles == {"i1": 'Pad, "Pro" edition', "i2": None}


def write_reviews(spark, rows, folder):
    schema = "user_id string, parent_asin string, rating double, timestamp bigint"
    spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(folder)


def test_failed_gate_writes_nothing_and_keeps_earlier_output(spark):
    base = tempfile.mkdtemp(prefix="prep-")
    output = f"{base}/ratings"
    good = [(f"u{u}", f"i{i}", 4.0, 1) for u in range(5) for i in range(5)]
    write_reviews(spark, good, f"{base}/good")
    first = prepare_ratings_job(spark, f"{base}/good", output)
    assert first.passed and files.read_parquet(spark, output).count() == 25
    write_reviews(spark, [r if r[0] != "u0" else (r[0], r[1], 9.0, 2) for r in good], f"{base}/bad")
    with pytest.raises(quality.QualityGateError) as err:
        prepare_ratings_job(spark, f"{base}/bad", output)
    assert err.value.failed == ["rating_range"]
    assert {r.rating for r in files.read_parquet(spark, output).collect()} == {4.0}


def test_strict_job_gates_on_support(spark):
    base = tempfile.mkdtemp(prefix="strict-")
    rows = [(f"V{v}", item, 4.0, 1) for v in range(1, 6) for item in "ABFGH"]
    rows += [("U", item, 3.0, 1) for item in "ABCDE"]
    write_reviews(spark, rows, f"{base}/reviews")
    single = prepare_ratings_job(spark, f"{base}/reviews", f"{base}/single", raise_on_failure=False)
    strict = prepare_ratings_job(spark, f"{base}/reviews", f"{base}/strict", strict=True)
    assert single.passed and single.ratings.count() == 27
    assert strict.passed and strict.ratings.count() == 25
    report = dict(quality.quality_report(single.ratings, min_support=5).select("rule", "violations").collect())
    assert report["min_user_support"] == 1


def test_reports_written_even_when_gate_fails(spark):
    base = tempfile.mkdtemp(prefix="reports-")
    rows = [(f"u{u}", f"i{i}", 9.0 if u == 0 else 4.0, 1) for u in range(5) for i in range(5)]
    write_reviews(spark, rows, f"{base}/reviews")
    result = prepare_ratings_job(
        spark, f"{base}/reviews", f"{base}/ratings", raise_on_failure=False, report_dir=f"{base}/reports"
    )
    assert result.failed == ["rating_range"] and result.output_path is None
    assert not os.path.exists(f"{base}/ratings")
    assert result.profile["n_reviews"] == 25
    hist = {r.rating: r.n for r in files.read_parquet(spark, f"{base}/reports/rating_histogram").collect()}
    assert hist == {4.0: 20, 9.0: 5}
    gate = {r.rule: r.passed for r in files.read_parquet(spark, f"{base}/reports/quality_report").collect()}
    assert gate["rating_range"] is False and gate["non_empty"] is True


def test_command_line_prepare_and_gate_status(spark):
    from ratingsmith.__main__ import main

    base = tempfile.mkdtemp(prefix="cli-")
    good = [(f"u{u}", f"i{i}", 4.0, 1) for u in range(5) for i in range(5)]
    write_reviews(spark, good, f"{base}/good")
    assert main(["prepare", "--reviews", f"{base}/good", "--output", f"{base}/ratings"]) == 0
    assert files.read_parquet(spark, f"{base}/ratings").count() == 25
    write_reviews(spark, [(u, i, 7.0, t) for u, i, _, t in good], f"{base}/bad")
    assert main(["prepare", "--reviews", f"{base}/bad", "--output", f"{base}/other"]) == 2
    assert not os.path.exists(f"{base}/other")


def test_recommend_job_can_exclude_rated_items(spark, small_tables_dir):
    from ratingsmith.plans import inputs
    from ratingsmith.plans.jobs import read_recommendations, recommend_items_job

    base = tempfile.mkdtemp(prefix="rec-")
    files.write_parquet(inputs.ratings(spark, small_tables_dir), f"{base}/ratings")
    result = recommend_items_job(
        spark, f"{base}/ratings", None, f"{base}/out", n_factors=(5,), reg_params=(0.1,), exclude_seen=True
    )
    lists = read_recommendations(spark, result.recommendations_path).collect()
    train = inputs.split(spark, small_tables_dir).filter("split = 'train'")
    rated_in_training = {(r.user_id, r.item_id) for r in train.collect()}
    assert lists and not any((r.user_id, r.item_id) in rated_in_training for r in lists)
    assert all(r.title is None for r in lists)


def test_command_line_recommend(spark, small_tables_dir):
    from ratingsmith.__main__ import main
    from ratingsmith.plans import inputs
    from ratingsmith.plans.jobs import read_recommendations

    base = tempfile.mkdtemp(prefix="cli-rec-")
    files.write_parquet(inputs.ratings(spark, small_tables_dir), f"{base}/ratings")
    catalog = tables.table_path(small_tables_dir, "product_meta")
    status = main(["recommend", "--ratings", f"{base}/ratings", "--catalog", catalog, "--output", f"{base}/out", "--n", "3", "--exclude-seen"])
    assert status == 0
    lists = read_recommendations(spark, f"{base}/out/recommendations").collect()
    assert lists and max(r.rank for r in lists) <= 3
    assert len(glob.glob(f"{base}/out/tuning/*.csv")) == 1


def test_single_csv_is_computed_by_several_tasks(spark, tmp_path):
    """Only the writing of the report goes through one task, not the work that leads to it."""
    task = F.udf(lambda _: TaskContext.get().partitionId(), "int")
    path = str(tmp_path / "report")
    files.write_single_csv(spark.range(0, 8, 1, 4).select("id", task("id").alias("task")), path)
    rows = files.read_csv(spark, path, "id long, task int").collect()
    assert [r.id for r in rows] == list(range(8))
    assert {r.task for r in rows} == {0, 1, 2, 3}
    assert len(list((tmp_path / "report").glob("*.csv"))) == 1
