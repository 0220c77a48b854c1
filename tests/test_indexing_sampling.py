"""Dictionaries, encoding, hash splits and user samples."""

from __future__ import annotations

import hashlib

from pyspark.ml.feature import StringIndexer
from pyspark.sql import functions as F

from ratingsmith.operators import indexing, sampling
from ratingsmith.plans import inputs


def test_index_order_is_frequency_then_binary(spark):
    ids = ["z", "z", "b", "a", "B", "a10", "a2", None]
    df = spark.createDataFrame([(u, "i", 1.0, 1) for u in ids], "user_id string, item_id string, rating double, ts bigint")
    got = {r.user_id: r.user_idx for r in indexing.user_dictionary(df).collect()}
    assert got == {"z": 0, "B": 1, "a": 2, "a10": 3, "a2": 4, "b": 5}


def test_dictionary_matches_string_indexer(spark, tables_dir):
    ratings = inputs.ratings(spark, tables_dir)
    ours = {r.item_id: r.item_idx for r in indexing.item_dictionary(ratings).collect()}
    model = StringIndexer(inputCol="item_id", outputCol="idx", stringOrderType="frequencyDesc").fit(ratings)
    theirs = {label: i for i, label in enumerate(model.labels)}
    assert ours == theirs
    assert sorted(ours.values()) == list(range(len(ours)))


def test_dictionary_is_a_bijection_under_many_partitions(spark, tables_dir):
    ratings = inputs.ratings(spark, tables_dir).repartition(13)
    d = indexing.user_dictionary(ratings)
    values = sorted(r.user_idx for r in d.collect())
    assert values == list(range(ratings.select("user_id").distinct().count()))


def test_encode_drops_null_ids(spark):
    rows = [("u1", "i1", 4.0, 1), (None, "i1", 3.0, 1), ("u1", None, 2.0, 1)]
    df = spark.createDataFrame(rows, "user_id string, item_id string, rating double, ts bigint")
    encoded = indexing.encode(df, indexing.user_dictionary(df), indexing.item_dictionary(df))
    assert [(r.user_id, r.item_id, r.user_idx, r.item_idx) for r in encoded.collect()] == [("u1", "i1", 0, 0)]


def expected_split(user_id: str, item_id: str, seed: int = 42) -> str:
    digest = hashlib.md5(f"{seed}|{user_id}|{item_id}".encode()).hexdigest()
    return "train" if int(digest[:8], 16) % 100 < 80 else "test"


def test_split_is_the_documented_hash_and_layout_free(spark, tables_dir):
    ratings = inputs.ratings(spark, tables_dir)
    a = {(r.user_id, r.item_id): r.split for r in sampling.train_test_split(ratings).collect()}
    b = {(r.user_id, r.item_id): r.split for r in sampling.train_test_split(ratings.repartition(7)).collect()}
    assert a == b
    assert all(split == expected_split(u, i) for (u, i), split in a.items())
    share = sum(1 for s in a.values() if s == "train") / len(a)
    assert 0.75 < share < 0.85


def test_folds_cover_every_row_once(spark, tables_dir):
    folded = sampling.with_fold(inputs.ratings(spark, tables_dir), 3)
    counts = {r.fold: r["count"] for r in folded.groupBy("fold").count().collect()}
    assert set(counts) == {0, 1, 2}
    assert sum(counts.values()) == folded.count()


def test_user_sample_smallest_hashes(spark, tables_dir):
    ratings = inputs.ratings(spark, tables_dir)
    users = [r.user_id for r in ratings.select("user_id").distinct().collect()]
    expected = sorted(users, key=lambda u: hashlib.md5(f"42|{u}".encode()).hexdigest())[:10]
    got = [r.user_id for r in sampling.user_sample(ratings).collect()]
    assert sorted(got) == sorted(expected)
    few = ratings.filter(F.col("user_id") == users[0])
    assert [r.user_id for r in sampling.user_sample(few).collect()] == [users[0]]


def test_three_way_split_by_weights(spark, tables_dir):
    ratings = inputs.ratings(spark, tables_dir)
    labelled = sampling.train_test_split(ratings, weights=(60, 20, 20), names=("train", "valid", "test"))
    counts = {r.split: r["count"] for r in labelled.groupBy("split").count().collect()}
    assert set(counts) == {"train", "valid", "test"}
    assert sum(counts.values()) == ratings.count()
    two = {(r.user_id, r.item_id): r.split for r in sampling.train_test_split(ratings).collect()}
    three = {(r.user_id, r.item_id): r.split for r in labelled.collect()}
    assert all(three[k] == "train" for k, v in two.items() if v == "train" and expected_bucket(*k) < 60)


def expected_bucket(user_id: str, item_id: str, seed: int = 42) -> int:
    return int(hashlib.md5(f"{seed}|{user_id}|{item_id}".encode()).hexdigest()[:8], 16) % 100
