"""k-core, its peeling trace and core numbers against plain Python peeling."""

from __future__ import annotations

from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ratingsmith.functions.storage import checkpoint
from ratingsmith.operators import cleaning, kcore
from tests.test_cleaning_quality import SCHEMA, cascade_rows


def python_core(pairs: set[tuple[str, str]], k: int) -> set[tuple[str, str]]:
    rows = set(pairs)
    while True:
        users = Counter(u for u, _ in rows)
        items = Counter(i for _, i in rows)
        kept = {(u, i) for u, i in rows if users[u] >= k and items[i] >= k}
        if kept == rows:
            return rows
        rows = kept


def python_core_numbers(pairs: set[tuple[str, str]]) -> dict[tuple[str, str], int]:
    numbers = {}
    k = 1
    while True:
        core = python_core(pairs, k)
        if not core:
            return numbers
        for u, i in core:
            numbers[("user", u)] = k
            numbers[("item", i)] = k
        k += 1


def frame(spark, pairs):
    return spark.createDataFrame([(u, i, 3.0, 1) for u, i in sorted(pairs)], SCHEMA)


def test_cascade(spark):
    ratings = spark.createDataFrame(cascade_rows(), SCHEMA)
    core = kcore.k_core(ratings, 5)
    assert core.count() == 25
    assert core.filter("user_id = 'U'").count() == 0
    assert kcore.k_core(ratings, 6).count() == 0
    assert kcore.k_core(core, 5).count() == 25
    rounds = [tuple(r) for r in kcore.kcore_rounds(ratings, 5).collect()]
    assert rounds == [(1, 30, 3, 0, 3), (2, 27, 2, 1, 0)]


def test_round_limit_raises(spark):
    ratings = spark.createDataFrame(cascade_rows(), SCHEMA)
    with pytest.raises(kcore.KCoreNotConverged):
        kcore.k_core(ratings, 5, max_rounds=1)


pairs_strategy = st.sets(
    st.tuples(st.sampled_from([f"u{i}" for i in range(8)]), st.sampled_from([f"i{i}" for i in range(8)])),
    min_size=0,
    max_size=40,
)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(pairs=pairs_strategy, k=st.integers(min_value=1, max_value=4))
def test_k_core_matches_python(spark, pairs, k):
    got = {(r.user_id, r.item_id) for r in kcore.k_core(frame(spark, pairs), k).collect()}
    assert got == python_core(pairs, k)
    single = {(r.user_id, r.item_id) for r in cleaning.min_support(frame(spark, pairs), k).collect()}
    assert got <= single <= pairs


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(pairs=pairs_strategy.filter(bool))
def test_core_numbers_match_python(spark, pairs):
    got = {(r.side, r.id): r.core_number for r in kcore.core_numbers(frame(spark, pairs)).collect()}
    assert got == python_core_numbers(pairs)


def test_core_numbers_agree_with_five_core(spark, tables_dir):
    from ratingsmith.plans import inputs

    ratings = inputs.deduplicated(spark, tables_dir)
    numbers = kcore.core_numbers(ratings)
    core = kcore.k_core(ratings, 5)
    in_core = {("user", r.user_id) for r in core.select("user_id").distinct().collect()}
    in_core |= {("item", r.item_id) for r in core.select("item_id").distinct().collect()}
    at_least_five = {(r.side, r.id) for r in numbers.filter("core_number >= 5").collect()}
    assert at_least_five == in_core


def test_core_numbers_of_a_long_chain(spark):
    """Estimates travel one step at a time from the ends of a chain, for as long as it takes."""
    n = 15
    edges = [(f"u{k}", f"i{k}") for k in range(n)] + [(f"u{k + 1}", f"i{k}") for k in range(n - 1)]
    numbers = kcore.core_numbers(spark.createDataFrame(edges, "user_id string, item_id string"))
    assert {x.core_number for x in numbers.collect()} == {1}


def test_core_number_steps_move_numbers_instead_of_ids(spark, monkeypatch):
    """Only the two tables that number users and items hold ids, however many steps follow."""
    kept = []
    monkeypatch.setattr(kcore, "checkpoint", lambda df: kept.append(checkpoint(df)) or kept[-1])
    edges = [(f"u{k}", f"i{k}") for k in range(4)] + [(f"u{k + 1}", f"i{k}") for k in range(3)]
    numbers = kcore.core_numbers(spark.createDataFrame(edges, "user_id string, item_id string"))
    assert {x.core_number for x in numbers.collect()} == {1}
    assert len(kept) > 4
    assert len([t for t in kept if "string" in dict(t.dtypes).values()]) == 2
