"""Named queries of indexing, splitting, factor models, scoring and tuning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingsmith.functions.columns import dot
from ratingsmith.functions.storage import checkpoint, stored
from ratingsmith.operators import backtest, cleaning, factorization, fold_in, indexing, model_choice, sampling
from ratingsmith.plans import inputs
from ratingsmith.plans.feed import merge_feed_into_ratings
from ratingsmith.plans.jobs import prepare_ratings_job, recommend_items_job
from ratingsmith.sources import files, tables

# Component counts of the truncated candidates built from saved factors.
TRUNCATIONS = (2, 5, 10)
BACKTEST_YEARS = range(2020, 2025)


def user_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense user index over the prepared ratings, most active first."""
    return indexing.user_dictionary(inputs.ratings(spark, tables_dir))


def item_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense item index over the prepared ratings, most rated first."""
    return indexing.item_dictionary(inputs.ratings(spark, tables_dir))


def encode_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared ratings with user and item indices."""
    r = inputs.stored_ratings(spark, tables_dir)
    return indexing.encode(r, indexing.user_dictionary(r), indexing.item_dictionary(r))


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared ratings labelled 'train' or 'test' by content hash."""
    return inputs.split(spark, tables_dir)


def user_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten users chosen by the smallest seeded hash."""
    return sampling.user_sample(inputs.ratings(spark, tables_dir))


def _fit_factor_tables(spark: SparkSession, tables_dir: str, settings: factorization.AlsSettings) -> DataFrame:
    r = inputs.stored_ratings(spark, tables_dir)
    users, items = indexing.user_dictionary(r), indexing.item_dictionary(r)
    encoded = sampling.train_test_split(indexing.encode(r, users, items))
    train = encoded.filter(F.col("split") == sampling.TRAIN)
    model = factorization.fit_als(train, settings)
    return factorization.factor_tables(model, users, items)


def als_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Explicit non-negative ALS (10 factors, reg 0.1) on the training rows; factor tables."""
    return _fit_factor_tables(spark, tables_dir, factorization.AlsSettings())


def implicit_als_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Implicit-feedback ALS treating ratings as confidence; factor tables."""
    settings = factorization.AlsSettings(implicit=True, alpha=1.0)
    return _fit_factor_tables(spark, tables_dir, settings)


def als_grid_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out RMSE of ALS at each grid point, best flagged."""
    table, _, _ = factorization.grid_search(
        inputs.encoded_split(spark, tables_dir), parallelism=factorization.TUNING_PARALLELISM
    )
    return table


def als_cross_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three-fold cross-validated RMSE of ALS at each grid point, best flagged."""
    r = inputs.stored_ratings(spark, tables_dir)
    encoded = indexing.encode(r, indexing.user_dictionary(r), indexing.item_dictionary(r))
    return factorization.cross_validate(
        sampling.with_fold(encoded, 3), parallelism=factorization.TUNING_PARALLELISM
    )


def mean_baseline_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RMSE of predicting every held-out rating with the training mean."""
    return factorization.mean_baseline_rmse(inputs.split(spark, tables_dir))


def predict_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out rows scored with the saved factors; cold-start rows dropped."""
    scored = factorization.predict(
        inputs.test_rows(spark, tables_dir),
        inputs.user_factors(spark, tables_dir),
        inputs.item_factors(spark, tables_dir),
    )
    return scored.select("user_id", "item_id", "rating", "prediction")


def rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RMSE of the saved factors on the held-out rows, with scored and dropped counts."""
    test = inputs.test_rows(spark, tables_dir)
    scored = factorization.predict(
        test, inputs.user_factors(spark, tables_dir), inputs.item_factors(spark, tables_dir)
    )
    return factorization.rmse_report(test, scored)


def _truncated(spark: SparkSession, tables_dir: str) -> list[tuple[int, float | None]]:
    return factorization.truncated_candidates(
        inputs.test_rows(spark, tables_dir),
        inputs.user_factors(spark, tables_dir),
        inputs.item_factors(spark, tables_dir),
        TRUNCATIONS,
    )


def _best(candidates: list[tuple[int, float | None]]) -> int | None:
    best = None
    for d, e in candidates:
        if e is not None and (best is None or e < best[1]):
            best = (d, e)
    return None if best is None else best[0]


def best_configuration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The truncation of the saved factors with the lowest held-out RMSE."""
    candidates = _truncated(spark, tables_dir)
    chosen = _best(candidates)
    rows = [(d, e) for d, e in candidates if d == chosen]
    return spark.createDataFrame(rows, "n_factors int, rmse double")


def tuning_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RMSE of each truncated candidate (4 places), the best flagged."""
    candidates = _truncated(spark, tables_dir)
    chosen = _best(candidates)
    rows = [(d, factorization.round_half_up(e, 4), d == chosen) for d, e in candidates]
    return spark.createDataFrame(rows, "n_factors int, rmse double, is_best boolean")


def yearly_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Preparation and model fitting replayed as of each new year, scored on the ratings that followed."""
    complete = cleaning.complete_ratings(inputs.interactions(spark, tables_dir))
    return backtest.yearly_backtest(complete, BACKTEST_YEARS)


def model_choice_confidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much worse the other truncations are than the best one, with a 95% range for each."""
    rows = inputs.test_rows(spark, tables_dir).filter(F.abs("rating") < float("inf"))
    users = inputs.user_factors(spark, tables_dir).select("user_id", F.col("features").alias("_uf"))
    items = inputs.item_factors(spark, tables_dir).select("item_id", F.col("features").alias("_if"))
    scores = [dot("_uf", "_if", d).alias(f"p{d}") for d in TRUNCATIONS]
    scored = stored(rows.join(users, "user_id").join(items, "item_id").select("rating", *scores), "scored")
    return model_choice.choice_confidence(scored, {d: f"p{d}" for d in TRUNCATIONS})


def tuning_results_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tuning table written as one CSV file with a header, read back."""
    path = f"{inputs.work_dir(spark, 'tuning_results')}/tuning"
    files.write_single_csv(tuning_table(spark, tables_dir), path, order_by=["n_factors"])
    return files.read_csv(spark, path, "n_factors int, rmse double, is_best boolean")


def recommend_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The recommendation job on freshly prepared ratings; returns the titled lists.

    The preparation job's candidate rows are written to Parquet (the gate is
    reported, not enforced, so dirty ratings still flow through), and the
    recommendation job reads them back as its input.
    """
    work = inputs.work_dir(spark, "recommend_items")
    prepared = prepare_ratings_job(
        spark,
        tables.table_path(tables_dir, "raw_reviews"),
        f"{work}/gated_ratings",
        raise_on_failure=False,
    )
    ratings_path = f"{work}/ratings"
    files.write_parquet(prepared.ratings, ratings_path)
    result = recommend_items_job(
        spark, ratings_path, tables.table_path(tables_dir, "product_meta"), f"{work}/output"
    )
    return result.recommendations


def split_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, users and items per split, and held-out rows with an unseen user or item."""
    return sampling.split_coverage(inputs.split(spark, tables_dir))


def refit_best_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best grid point refitted on all prepared ratings; its factors are saved with their settings."""
    r = inputs.stored_ratings(spark, tables_dir)
    users, items = indexing.user_dictionary(r), indexing.item_dictionary(r)
    encoded = checkpoint(sampling.train_test_split(indexing.encode(r, users, items)))
    tuning, _, _ = factorization.grid_search(encoded, parallelism=factorization.TUNING_PARALLELISM)
    best = tuning.filter("is_best").first()
    if best is None:
        return spark.createDataFrame([], "side string, id string, features array<float>")
    settings = factorization.AlsSettings(n_factors=best.n_factors, reg_param=best.reg_param)
    factors = factorization.factor_tables(factorization.fit_als(encoded, settings), users, items)
    saved = factors.withColumns(
        {"n_factors": F.lit(settings.n_factors), "reg_param": F.lit(settings.reg_param), "seed": F.lit(settings.seed)}
    )
    table = f"{inputs.work_dir(spark, 'refit_best_model')}/model"
    version = files.write_new_version(saved, table)
    return files.read_version(spark, table, version).select("side", "id", "features")


def fold_in_reviewers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Factors for reviewers the saved model does not know, from their ratings in dump and feed."""
    return fold_in.fold_in_users(
        merge_feed_into_ratings(spark, tables_dir),
        inputs.user_factors(spark, tables_dir),
        inputs.item_factors(spark, tables_dir),
    )
