"""Data-quality rules on a ratings table, their report and the gate.

All base rules are evaluated in one aggregate over the table, and the two
support rules in one grouped count per side, so a report costs a single scan
plus two small shuffles however many rules it holds. The gate collects only
the report (one row per rule) and raises once, naming every failed rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingsmith.functions.columns import (
    INTERACTION_COLUMNS,
    RATING_MAX,
    RATING_MIN,
    any_null,
    out_of_range,
)
from ratingsmith.operators.cleaning import key_support

# Rule names, in report order.
RATING_RANGE = "rating_range"
NO_NULLS = "no_nulls"
UNIQUE_PAIRS = "unique_pairs"
NON_EMPTY = "non_empty"
MIN_USER_SUPPORT = "min_user_support"
MIN_ITEM_SUPPORT = "min_item_support"


class QualityGateError(RuntimeError):
    """Raised by :func:`enforce` when at least one rule fails; names all of them."""

    def __init__(self, failed: list[str], report: list[tuple[str, int]]):
        self.failed = failed
        self.report = report
        detail = ", ".join(f"{rule} ({n} violations)" for rule, n in report if rule in failed)
        super().__init__(f"quality gate failed: {detail}")


def _base_rules(ratings: DataFrame, lo: float, hi: float) -> DataFrame:
    pair = F.struct("user_id", "item_id")
    counts = ratings.agg(
        F.count_if(out_of_range("rating", lo, hi)).alias("range"),
        F.count_if(any_null(INTERACTION_COLUMNS)).alias("nulls"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(pair).alias("pairs"),
    )
    rules = [
        (RATING_RANGE, F.col("range")),
        (NO_NULLS, F.col("nulls")),
        (UNIQUE_PAIRS, F.col("rows") - F.col("pairs")),
        (NON_EMPTY, F.when(F.col("rows") == 0, 1).otherwise(0)),
    ]
    entries = [
        F.struct(F.lit(name).alias("rule"), value.cast("long").alias("violations"))
        for name, value in rules
    ]
    return counts.select(F.inline(F.array(*entries)))


def _support_rule(ratings: DataFrame, key: str, k: int, rule: str) -> DataFrame:
    return (
        key_support(ratings, key, "_n")
        .agg(F.count_if(F.col("_n") < k).alias("violations"))
        .select(F.lit(rule).alias("rule"), "violations")
    )


def quality_report(
    ratings: DataFrame,
    min_support: int | None = None,
    lo: float = RATING_MIN,
    hi: float = RATING_MAX,
) -> DataFrame:
    """One row per rule: ``rule, violations, passed``.

    Base rules: ``rating_range`` (rows whose rating is non-null and outside
    ``[lo, hi]`` or NaN), ``no_nulls`` (rows with a null in any interaction
    column; rows, not cells), ``unique_pairs`` (rows minus distinct
    (user_id, item_id) pairs) and ``non_empty`` (1 when the table is empty).
    With ``min_support`` set, ``min_user_support`` and ``min_item_support``
    count the users and items with fewer rows than that. Every rule is always
    reported, whatever fails.
    """
    report = _base_rules(ratings, lo, hi)
    if min_support is not None:
        report = report.unionByName(
            _support_rule(ratings, "user_id", min_support, MIN_USER_SUPPORT)
        ).unionByName(_support_rule(ratings, "item_id", min_support, MIN_ITEM_SUPPORT))
    return report.select(
        "rule",
        F.col("violations").cast("long").alias("violations"),
        (F.col("violations") == 0).alias("passed"),
    )


def enforce(report: DataFrame) -> list[tuple[str, int]]:
    """Raise :class:`QualityGateError` naming every failed rule; else return the report."""
    rows = [(r["rule"], int(r["violations"])) for r in report.collect()]
    failed = [rule for rule, n in rows if n != 0]
    if failed:
        raise QualityGateError(failed, rows)
    return rows


def violating_rows(
    ratings: DataFrame, lo: float = RATING_MIN, hi: float = RATING_MAX
) -> DataFrame:
    """The rows behind a failed gate, each tagged with the rule it breaks.

    ``rating_range`` and ``no_nulls`` rows are selected by the same
    predicates the report counts; ``unique_pairs`` returns every row of a
    (user_id, item_id) pair that occurs more than once. A row breaking
    several rules appears once per rule.
    """
    cols = list(INTERACTION_COLUMNS)
    out_of_range_rows = ratings.filter(out_of_range("rating", lo, hi)).select(
        *cols, F.lit(RATING_RANGE).alias("rule")
    )
    null_rows = ratings.filter(any_null(INTERACTION_COLUMNS)).select(*cols, F.lit(NO_NULLS).alias("rule"))
    repeated = (
        ratings.groupBy("user_id", "item_id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") > 1)
        .select("user_id", "item_id")
    )
    pair = (ratings["user_id"].eqNullSafe(repeated["user_id"])) & (
        ratings["item_id"].eqNullSafe(repeated["item_id"])
    )
    repeated_rows = ratings.join(repeated, pair, "left_semi").select(
        *cols, F.lit(UNIQUE_PAIRS).alias("rule")
    )
    return out_of_range_rows.unionByName(null_rows).unionByName(repeated_rows)
