"""Cleaning, support filters, quarantine, profiles and quality rules on hand-built rows."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from ratingsmith.operators import cleaning, profile, quality

SCHEMA = "user_id string, item_id string, rating double, ts bigint"

# Made-up interactions exercising every cleaning rule.
DIRTY = [
    ("u1", "i1", 5.0, 100),  # older duplicate
    ("u1", "i1", 3.0, 200),  # newer duplicate, survives
    ("u1", "i2", None, 100),  # null rating
    (None, "i1", 4.0, 100),  # null user
    ("u2", "i1", float("nan"), 100),  # NaN rating
    ("u2", "i2", 6.0, 100),  # out of range, survives cleaning
    ("u3", "i1", 1.0, None),  # null time
    ("u3", "i2", 1.0, 100),  # valid, on the boundary
]


@pytest.fixture(scope="module")
def dirty(spark):
    return spark.createDataFrame(DIRTY, SCHEMA)


def test_complete_and_latest(dirty):
    complete = cleaning.complete_ratings(dirty)
    assert complete.count() == 4
    latest = {(r.user_id, r.item_id): (r.rating, r.ts) for r in cleaning.latest_per_pair(complete).collect()}
    assert latest == {("u1", "i1"): (3.0, 200), ("u2", "i2"): (6.0, 100), ("u3", "i2"): (1.0, 100)}


def test_latest_breaks_time_ties_by_rating(spark):
    rows = [("u", "i", 2.0, 5), ("u", "i", 4.0, 5), ("u", "i", 5.0, 4), ("u", "i", 4.0, 5)]
    out = cleaning.latest_per_pair(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(r.rating, r.ts) for r in out] == [(4.0, 5)]


def test_incomplete_and_out_of_range(dirty):
    assert cleaning.incomplete_rows(dirty).count() == 3
    bad = [r.rating for r in cleaning.out_of_range_ratings(dirty).collect()]
    assert len(bad) == 2 and 6.0 in bad and any(math.isnan(v) for v in bad)


def test_profile_counts_null_as_a_value(dirty):
    row = profile.profile_reviews(dirty).first()
    assert (row.n_reviews, row.n_users, row.n_items) == (8, 4, 2)
    assert row.density == 1.0 and row.sparsity == 0.0


def test_quality_report_on_raw_rows(dirty):
    report = {r.rule: (r.violations, r.passed) for r in quality.quality_report(dirty).collect()}
    assert report == {
        "rating_range": (2, False),
        "no_nulls": (3, False),
        "unique_pairs": (1, False),
        "non_empty": (0, True),
    }


def test_only_range_fails_after_cleaning(dirty):
    report = quality.quality_report(cleaning.clean_ratings(dirty))
    with pytest.raises(quality.QualityGateError) as err:
        quality.enforce(report)
    assert err.value.failed == ["rating_range"]


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    report = {r.rule: r.passed for r in quality.quality_report(empty, min_support=5).collect()}
    assert [rule for rule, ok in report.items() if not ok] == ["non_empty"]
    row = profile.profile_reviews(empty).first()
    assert row.n_reviews == 0 and row.density is None and row.sparsity is None
    degrees = profile.min_degrees(empty).first()
    assert degrees.min_user_degree is None and degrees.min_item_degree is None
    assert profile.retention(empty, empty).first().share is None


def test_quarantine_reasons_and_identical_rows(spark):
    rows = DIRTY + [("u4", "i3", 2.0, 7)] * 3
    df = spark.createDataFrame(
        [r + (("f", i),) for i, r in enumerate(rows)], SCHEMA + ", row_id struct<file: string, row: bigint>"
    )
    got = sorted(
        (r.user_id or "", r.item_id, r.reason) for r in cleaning.quarantine(df).collect()
    )
    assert got == sorted(
        [
            ("u1", "i2", "incomplete"),
            ("", "i1", "incomplete"),
            ("u2", "i1", "incomplete"),
            ("u3", "i1", "incomplete"),
            ("u1", "i1", "superseded"),
            ("u2", "i2", "out_of_range"),
            ("u4", "i3", "superseded"),
            ("u4", "i3", "superseded"),
        ]
    )


def cascade_rows():
    """Five users rate A, B, F, G, H; user U rates A..E (the single-pass trap)."""
    rows = [(f"V{v}", item, 4.0, 1) for v in range(1, 6) for item in "ABFGH"]
    rows += [("U", item, 3.0, 1) for item in "ABCDE"]
    return rows


def test_single_pass_leaves_user_below_k(spark):
    ratings = spark.createDataFrame(cascade_rows(), SCHEMA)
    kept = cleaning.min_support(ratings, 5)
    assert kept.count() == 27
    assert kept.filter(F.col("user_id") == "U").count() == 2
    assert profile.min_degrees(kept).first().min_user_degree == 2


def test_half_stars_pass_and_nothing_is_clamped(spark):
    rows = [("u", "i", 3.5, 1), ("u", "j", 0.5, 1), ("u", "k", 50.0, 1)]
    df = spark.createDataFrame(rows, SCHEMA)
    assert sorted(r.rating for r in cleaning.out_of_range_ratings(df).collect()) == [0.5, 50.0]
    assert sorted(r.rating for r in cleaning.clean_ratings(df).collect()) == [0.5, 3.5, 50.0]


def test_degrees_ignore_null_ids(spark):
    rows = [("u1", "i1", 4.0, 1), (None, "i1", 4.0, 1), ("u1", None, 3.0, 1)]
    got = {(r.side, r.id): r.degree for r in profile.degrees(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {("user", "u1"): 2, ("item", "i1"): 2}


def test_violating_rows_match_the_report(dirty):
    rows = quality.violating_rows(dirty)
    by_rule = {}
    for r in rows.collect():
        by_rule.setdefault(r.rule, []).append((r.user_id, r.item_id))
    assert len(by_rule["rating_range"]) == 2
    assert len(by_rule["no_nulls"]) == 3
    assert sorted(by_rule["unique_pairs"]) == [("u1", "i1"), ("u1", "i1")]
