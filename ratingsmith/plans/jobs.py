"""The two batch jobs: preparing ratings from raw reviews, and recommending items.

Preparation reads raw reviews with a declared schema, profiles them, cleans
them to one rating per pair, applies the support filter (single pass or the
strict k-core), materialises the candidate rows, checks the quality gate on
exactly those rows and writes them as a new version of the ratings table only
if every rule passes. A failed gate names every failed rule. Whatever fails,
the earlier version stays readable.

Recommendation reads prepared ratings, indexes users and items, splits the
rows reproducibly, tunes a non-negative ALS model over a grid on the held-out
RMSE, writes the tuning table, and writes titled top-N lists for a
deterministic sample of users.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession

from ratingsmith.functions.storage import stored
from ratingsmith.operators import catalog as catalog_ops
from ratingsmith.operators import cleaning, factorization, indexing, kcore, profile, quality, recommend, sampling
from ratingsmith.sources import files, tables

RATINGS_SCHEMA = "user_id string, item_id string, rating double, ts bigint"


@dataclass
class PreparationResult:
    """What the preparation job produced."""

    ratings: DataFrame
    profile: dict
    histogram: DataFrame
    report: list[tuple[str, int]]
    failed: list[str]
    output_path: str | None

    @property
    def passed(self) -> bool:
        """True when every gate rule passed and the ratings were written."""
        return not self.failed


def prepare_ratings_job(
    spark: SparkSession,
    reviews_path: str,
    output_path: str,
    min_support: int = cleaning.MIN_SUPPORT,
    strict: bool = False,
    fmt: str = "parquet",
    raise_on_failure: bool = True,
    max_rounds: int | None = None,
    report_dir: str | None = None,
) -> PreparationResult:
    """Raw reviews to a validated ratings table written as Parquet.

    ``strict`` keeps the k-core instead of the single support pass and adds
    the two minimum-support rules to the gate. With ``raise_on_failure`` a
    failed gate raises :class:`quality.QualityGateError`; otherwise the
    result reports the failed rules. Either way the ratings are written only
    when the gate passes, as the newest version of the table at
    ``output_path``; ``files.newest_path`` finds it, and the recommendation job
    reads it. Older versions stay until their owner removes them. With ``report_dir`` the raw-review profile, the
    rating histogram and the gate report are written there as small Parquet
    tables whatever the gate decides, since they explain a failure.
    """
    interactions = tables.read_interactions(spark, reviews_path, fmt)
    summary_df = profile.profile_reviews(interactions)
    histogram = profile.rating_histogram(interactions)
    if report_dir:
        files.write_parquet(summary_df, f"{report_dir}/profile")
        files.write_parquet(histogram, f"{report_dir}/rating_histogram")
        summary_df = files.read_parquet(spark, f"{report_dir}/profile")
        histogram = files.read_parquet(spark, f"{report_dir}/rating_histogram")
    summary = summary_df.first().asDict()
    cleaned = cleaning.clean_ratings(interactions)
    if strict:
        candidate = kcore.k_core(cleaned, min_support, max_rounds)
    else:
        # The deduplicated table feeds the rows and both key counts. The filtered
        # rows are stored too: the gate and the write see the same ones.
        candidate = stored(cleaning.min_support(stored(cleaned, "deduplicated"), min_support), "candidate")
    report = quality.quality_report(candidate, min_support if strict else None)
    if report_dir:
        files.write_parquet(report, f"{report_dir}/quality_report")
        report = files.read_parquet(spark, f"{report_dir}/quality_report")
    try:
        rows = quality.enforce(report)
        failed: list[str] = []
    except quality.QualityGateError as err:
        if raise_on_failure:
            raise
        rows, failed = err.report, err.failed
    written = None
    if not failed:
        written = f"{output_path}/version={files.write_new_version(candidate, output_path)}"
    return PreparationResult(candidate, summary, histogram, rows, failed, written)


@dataclass
class RecommendationResult:
    """What the recommendation job produced."""

    tuning: DataFrame
    recommendations: DataFrame
    best_model: factorization.FactorModel | ALSModel | None
    tuning_path: str
    recommendations_path: str


def recommend_items_job(
    spark: SparkSession,
    ratings_path: str,
    catalog_path: str | None,
    output_dir: str,
    n: int = 10,
    n_users: int = 10,
    seed: int = sampling.SEED,
    n_factors: Sequence[int] = factorization.FACTOR_GRID,
    reg_params: Sequence[float] = factorization.REG_GRID,
    max_iter: int = factorization.MAX_ITER,
    catalog_fmt: str = "parquet",
    parallelism: int = factorization.TUNING_PARALLELISM,
    exclude_seen: bool = False,
) -> RecommendationResult:
    """Tune ALS on prepared ratings and write titled top-``n`` lists for sampled users.

    ``ratings_path`` is a table written by :func:`prepare_ratings_job`, whose
    newest version is read, or a plain Parquet folder.

    The sampled users that have factors (that is, occur in the training
    split) each get their ``n`` best training items by the chosen model.
    Items already rated may appear unless ``exclude_seen`` is set, which
    leaves out every item the user rated in training without shortening the
    lists. Without a catalogue, titles are null.
    """
    ratings = spark.read.schema(RATINGS_SCHEMA).parquet(files.newest_path(spark, ratings_path))
    users = indexing.user_dictionary(ratings)
    items = indexing.item_dictionary(ratings)
    encoded = sampling.train_test_split(indexing.encode(ratings, users, items), seed)
    settings = factorization.AlsSettings(max_iter=max_iter, seed=seed)
    tuning, _, best = factorization.grid_search(encoded, n_factors, reg_params, settings, parallelism)
    tuning_path = f"{output_dir}/tuning"
    files.write_single_csv(tuning, tuning_path)
    if catalog_path:
        titles = catalog_ops.catalog_titles(tables.read_catalog(spark, catalog_path, catalog_fmt))
    else:
        titles = spark.createDataFrame([], "item_id string, title string")
    if best is None:
        lists = spark.createDataFrame([], "user_id string, rank int, item_id string, score double")
    else:
        user_factors, item_factors = factorization.user_item_factors(best, users, items)
        sample = sampling.user_sample(ratings, n_users, seed)
        seen = None
        if exclude_seen:
            seen = encoded.filter(encoded["split"] == sampling.TRAIN).select("user_id", "item_id")
        lists = recommend.top_n(user_factors.join(sample, "user_id", "left_semi"), item_factors, n, exclude=seen)
    titled = recommend.titled(lists, titles)
    recommendations_path = f"{output_dir}/recommendations"
    files.write_single_csv(titled, recommendations_path, order_by=["user_id", "rank"])
    written = read_recommendations(spark, recommendations_path)
    return RecommendationResult(tuning, written, best, tuning_path, recommendations_path)


def read_recommendations(spark: SparkSession, path: str) -> DataFrame:
    """Read titled lists written by :func:`recommend_items_job`."""
    schema = "user_id string, rank int, item_id string, title string, score double"
    return files.read_csv(spark, path, schema)
