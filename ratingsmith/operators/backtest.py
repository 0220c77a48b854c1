"""How a recommender would have done in use: trained as of each new year, scored on the year that followed."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingsmith.functions.columns import RATING_MAX, RATING_MIN
from ratingsmith.functions.storage import stored
from ratingsmith.operators import factorization, indexing
from ratingsmith.operators.cleaning import MIN_SUPPORT, latest_per_pair, min_support

BACKTEST_SCHEMA = (
    "test_year int, n_train bigint, n_test bigint, n_scored bigint, baseline_rmse double, model_rmse double"
)


def _new_year(year: int) -> int:
    """The first millisecond of a UTC year."""
    return int(datetime(year, 1, 1, tzinfo=UTC).timestamp()) * 1000


def yearly_backtest(
    complete: DataFrame,
    years: Sequence[int],
    settings: factorization.AlsSettings = factorization.AlsSettings(),
    k: int = MIN_SUPPORT,
) -> DataFrame:
    """One row per year: sizes, and the errors of the mean rating and of a model on that year's new ratings.

    ``complete`` has complete interactions, repeated ones too; ratings outside
    1 to 5 are left out. Everything before a year is prepared as usual (latest
    rating per pair, support filter) and a model is fitted on it. The year's
    ratings of pairs seen for the first time are then predicted, as far as
    user and item both occur in training. Errors are null when none do. Later
    years never change a row.
    """
    spark = complete.sparkSession
    valid = stored(complete.filter(F.col("rating").between(RATING_MIN, RATING_MAX)), "backtest")
    rows = []
    for year in years:
        past = valid.filter(F.col("ts") < _new_year(year))
        train = stored(min_support(stored(latest_per_pair(past), "backtest"), k), "backtest")
        current = valid.filter(F.col("ts").between(_new_year(year), _new_year(year + 1) - 1))
        test = stored(
            latest_per_pair(current).join(past.select("user_id", "item_id").distinct(), ["user_id", "item_id"], "left_anti"), "backtest"
        )
        users, items = (stored(d(train), "backtest") for d in (indexing.user_dictionary, indexing.item_dictionary))
        known = stored(indexing.encode(test, users, items), "backtest")
        size, mean = train.agg(F.count("*"), F.avg("rating")).first()
        n_scored = known.count()
        baseline = error = None
        if n_scored:
            baseline = factorization.rmse_of(known.withColumn("prediction", F.lit(mean))).first()["rmse"]
            model = factorization.fit_als(indexing.encode(train, users, items), settings)
            error = factorization.rmse_of(factorization.model_predict(model, known)).first()["rmse"]
        rows.append((year, size, test.count(), n_scored, baseline, error))
    return spark.createDataFrame(rows, BACKTEST_SCHEMA)
