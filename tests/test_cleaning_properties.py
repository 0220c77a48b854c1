"""Latest-per-pair and quarantine against plain Python on random rows with ties and copies."""

from __future__ import annotations

import math
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ratingsmith.operators import cleaning

SCHEMA = "user_id string, item_id string, rating double, ts bigint, row_id struct<file: string, row: bigint>"

rows_strategy = st.lists(
    st.tuples(
        st.sampled_from(["u1", "u2", None]),
        st.sampled_from(["i1", "i2"]),
        st.sampled_from([1.0, 3.5, 5.0, 7.0, float("nan"), None]),
        st.sampled_from([1, 2, None]),
    ),
    min_size=0,
    max_size=25,
)


def complete(r):
    return None not in r and not math.isnan(r[2])


def python_latest(rows):
    best = {}
    for u, i, rating, ts in rows:
        if complete((u, i, rating, ts)):
            key = (u, i)
            if key not in best or (ts, rating) > best[key]:
                best[key] = (ts, rating)
    return {(u, i, rating, ts) for (u, i), (ts, rating) in best.items()}


def python_quarantine(rows):
    out = Counter()
    survivors = python_latest(rows)
    taken = set()
    for r in rows:
        if not complete(r):
            out[(r, "incomplete")] += 1
        elif r in survivors and r not in taken:
            taken.add(r)
            if r[2] < 1 or r[2] > 5:
                out[(r, "out_of_range")] += 1
        else:
            out[(r, "superseded")] += 1
    return out


def key(r):
    return tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in r)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy)
def test_latest_and_quarantine_match_python(spark, rows):
    df = spark.createDataFrame([r + (("f", n),) for n, r in enumerate(rows)], SCHEMA)
    latest = {tuple(r) for r in cleaning.latest_per_pair(cleaning.complete_ratings(df)).collect()}
    assert latest == python_latest(rows)
    got = Counter((key(tuple(r)[:4]), r.reason) for r in cleaning.quarantine(df).collect())
    expected = Counter({(key(r), reason): n for (r, reason), n in python_quarantine(rows).items()})
    assert got == expected
