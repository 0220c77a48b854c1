"""Physical plans of the queries: no pair products and no row-at-a-time Python."""

from __future__ import annotations

import pytest

from ratingsmith.plans import feed, lists, modelling, preparation, reporting
from ratingsmith.plans.reference_sql import reference_sql

# Operators that would scale with the product of two tables or run Python per row.
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")
MODULES = (preparation, reporting, modelling, lists, feed)
FITTING = {"als_fit", "implicit_als_fit", "als_grid_search", "als_cross_validation", "recommend_items",
           "refit_best_model"}


def query_names():
    names = set(reference_sql())
    for module in MODULES:
        names |= {n for n in dir(module) if not n.startswith("_") and callable(getattr(module, n))
                  and getattr(getattr(module, n), "__module__", "") == module.__name__}
    return sorted(names - FITTING)


def function(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


@pytest.mark.parametrize("name", query_names())
def test_plan_has_no_pair_products(spark, small_tables_dir, name):
    df = function(name)(spark, small_tables_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [op for op in FORBIDDEN if op in plan], plan


def test_scan_reads_only_used_columns(spark, small_tables_dir):
    plan = reporting.profile_reviews(spark, small_tables_dir)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<user_id:string,parent_asin:string>" in plan
    plan = preparation.complete_ratings(spark, small_tables_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(user_id), IsNotNull(parent_asin), IsNotNull(rating), IsNotNull(timestamp)]" in plan
