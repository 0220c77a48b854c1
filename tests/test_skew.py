"""A hot key's partition is split when the filters join their key tables back."""

from __future__ import annotations

import pytest

from ratingsmith.functions.storage import checkpoint
from ratingsmith.operators import cleaning, kcore

LOW_THRESHOLDS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20000",
}


@pytest.fixture
def low_thresholds(spark):
    before = {k: spark.conf.get(k, None) for k in LOW_THRESHOLDS}
    for key, value in LOW_THRESHOLDS.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def split_joins(df) -> int:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0].count("skew=true")


def hot_item(spark):
    """Half of 40,000 ratings belong to one item; some users and items have fewer than five."""
    return spark.range(40000).selectExpr(
        "concat('u', id % 9000) AS user_id",
        "if(id % 2 = 0, 'hot', concat('i', if(id % 99 = 0, id, id % 3000))) AS item_id",
        "cast(1 + id % 5 AS double) AS rating",
        "id AS ts",
    )


def test_support_filter(spark, low_thresholds):
    assert split_joins(cleaning.min_support(checkpoint(hot_item(spark).repartition(8)), 5)) >= 1


def test_peeling(spark, low_thresholds):
    assert split_joins(kcore.peel_once(checkpoint(hot_item(spark).repartition(8)), 5)) >= 1


def test_quarantine_of_one_repeated_pair(spark, low_thresholds):
    rows = hot_item(spark).selectExpr(
        "if(item_id = 'hot', 'u', user_id) AS user_id", "item_id", "rating", "ts", "ts AS row_id"
    )
    assert split_joins(cleaning.quarantine(checkpoint(rows.repartition(8)))) >= 1
