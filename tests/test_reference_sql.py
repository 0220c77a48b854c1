"""Each query with reference SQL returns the same rows as DuckDB on every test folder."""

from __future__ import annotations

import os

import duckdb
import pytest

from ratingsmith.plans import feed, lists, modelling, preparation, reporting
from ratingsmith.plans.reference_sql import reference_sql
from tests.compare import assert_same_rows, rows_of

TABLES = ("raw_reviews", "product_meta", "review_feed", "user_factors", "item_factors")
MODULES = (preparation, reporting, modelling, lists, feed)
SQL = reference_sql()


def query_function(name):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise LookupError(name)


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.fixture(scope="module")
def duck(folder):
    tables_dir = folder
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    yield con
    con.close()


def test_every_reference_has_a_query():
    for name in SQL:
        assert query_function(name)


@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference(name, spark, folder, duck):
    result = query_function(name)(spark, folder)
    expected_rel = duck.sql(SQL[name])
    assert result.columns == list(expected_rel.columns), (result.columns, expected_rel.columns)
    assert_same_rows(rows_of(result.collect()), rows_of(expected_rel.fetchall()))
