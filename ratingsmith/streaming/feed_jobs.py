"""Structured Streaming jobs over the landing feed of review lines.

Every job reads the landing folder as a file stream with a declared schema,
drops replayed events with ``dropDuplicates(event_id)`` (state kept by the
state store, so a replay arriving in any later batch is still recognised),
and keeps its progress in a checkpoint folder: a restarted job resumes at the
first file it has not committed, so lines are neither lost nor counted twice.

Sinks are idempotent per micro-batch: each batch writes to a folder named by
its batch id with overwrite, so a batch that is retried after a failure
replaces its own partial output. Results are read back as "the newest row
per key", which turns the append-only folders into an upserted table.

The state of exact distinct counts grows with the number of distinct keys;
on large feeds configure the RocksDB state store provider
(``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ratingsmith.functions.storage import checkpoint
from ratingsmith.operators.cleaning import MIN_SUPPORT, latest_per_pair
from ratingsmith.operators.feed import LATENESS_MS, late_events, merge_ratings
from ratingsmith.sources import files
from ratingsmith.sources.feed_lines import rejection_reason, with_parsed_line
from ratingsmith.sources.tables import FEED_SCHEMA

RATINGS_SCHEMA = "user_id string, item_id string, rating double, ts bigint"
QUARANTINE_SCHEMA = (
    "event_id bigint, file_name string, line_no bigint, received_at timestamp, "
    "reason string, line string"
)


@dataclass(frozen=True)
class FeedSource:
    """Where the landing files are and how many to take per micro-batch.

    Files are found in ``folder`` and all its subfolders (landing folders are
    usually split by day), filtered by the glob ``pattern`` on file names.

    ``replay_window`` (for example ``"8 days"``) bounds how long an event id
    is remembered: with it, replays are dropped only if they arrive within
    that time of the event's first arrival, and the state no longer grows
    with every event ever seen. Without it every replay is dropped, exactly.
    """

    folder: str
    pattern: str | None = None
    max_files_per_trigger: int | None = None
    recursive: bool = True
    replay_window: str | None = None


def feed_stream(spark: SparkSession, source: FeedSource) -> DataFrame:
    """The landing folder as a streaming DataFrame of feed rows."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if source.recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if source.pattern:
        reader = reader.option("pathGlobFilter", source.pattern)
    if source.max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(source.max_files_per_trigger))
    return reader.parquet(source.folder)


def _run(
    df: DataFrame,
    checkpoint_dir: str,
    batch_writer: Callable[[DataFrame, int], None],
    output_mode: str = "update",
    until_caught_up: bool = True,
) -> StreamingQuery:
    writer = (
        df.writeStream.outputMode(output_mode)
        .foreachBatch(batch_writer)
        .option("checkpointLocation", checkpoint_dir)
    )
    if until_caught_up:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


def _batch_folder(table: str, batch_id: int) -> str:
    return f"{table}/batch_id={batch_id}"


def read_log(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """All rows written to a batch-keyed table, with their ``batch_id``."""
    try:
        return spark.read.schema(f"{schema}, batch_id bigint").parquet(table)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], f"{schema}, batch_id bigint")


def newest_per_key(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key, the row of the latest batch: the current state of an upserted table."""
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    newest = F.max_by(F.struct(*values), "batch_id").alias("_v")
    return log.groupBy(*keys).agg(newest).select(*keys, "_v.*")


def first_events(spark: SparkSession, source: FeedSource) -> DataFrame:
    """The feed stream with replayed event ids dropped (see ``FeedSource.replay_window``)."""
    rows = feed_stream(spark, source)
    if source.replay_window:
        return rows.withWatermark("received_at", source.replay_window).dropDuplicatesWithinWatermark(
            ["event_id"]
        )
    return rows.dropDuplicates(["event_id"])


def judged_stream(spark: SparkSession, source: FeedSource) -> DataFrame:
    """Feed rows with replays dropped, fields parsed and a rejection ``reason``."""
    return with_parsed_line(first_events(spark, source)).withColumn("reason", rejection_reason())


@dataclass(frozen=True)
class IngestTables:
    """Folders written by :func:`ingest_review_feed`."""

    ratings: str
    quarantine: str
    finished: str
    checkpoint: str


def ingest_review_feed(
    spark: SparkSession, source: FeedSource, work_dir: str, until_caught_up: bool = True
) -> IngestTables:
    """Parse the feed, drop replays, quarantine bad lines and upsert accepted ratings.

    Each micro-batch writes its rejected lines (with their text and reason)
    to the quarantine table and the latest accepted rating of each pair it
    saw to the ratings log, then marks the batch as finished. :func:`current_ratings` reads the table as it
    stands: one row per pair, greatest event time first, then greatest rating,
    whatever order the lines arrived in.
    """
    tables = IngestTables(
        ratings=f"{work_dir}/ratings",
        quarantine=f"{work_dir}/quarantine",
        finished=f"{work_dir}/finished",
        checkpoint=f"{work_dir}/_checkpoint/ingest",
    )
    judged = judged_stream(spark, source)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            batch.filter(F.col("reason").isNotNull()).select(
                "event_id", "file_name", "line_no", "received_at", "reason", "line"
            ).write.mode("overwrite").parquet(_batch_folder(tables.quarantine, batch_id))
            accepted = batch.filter(F.col("reason").isNull()).select(
                "user_id", "item_id", "rating", "ts"
            )
            latest_per_pair(accepted).write.mode("overwrite").parquet(
                _batch_folder(tables.ratings, batch_id)
            )
            spark.range(1).write.mode("overwrite").parquet(_batch_folder(tables.finished, batch_id))
        finally:
            batch.unpersist()

    _run(judged, tables.checkpoint, write_batch, output_mode="append", until_caught_up=until_caught_up)
    return tables


def current_ratings(spark: SparkSession, tables: IngestTables) -> DataFrame:
    """The ingested ratings table: newest accepted rating per (user_id, item_id)."""
    log = read_log(spark, tables.ratings, RATINGS_SCHEMA)
    return latest_per_pair(log.select("user_id", "item_id", "rating", "ts"))


def quarantined_lines(spark: SparkSession, tables: IngestTables) -> DataFrame:
    """Rejected feed lines with their reason and text."""
    return read_log(spark, tables.quarantine, QUARANTINE_SCHEMA).drop("batch_id")


def compact_ratings(spark: SparkSession, table: str, tables: IngestTables) -> DataFrame:
    """Fold the finished batches of the ratings log into a new version of the ratings table.

    Each row of the new version carries the last batch folded into it, so the
    version and the place where :func:`ratings_with_log` goes on reading the
    log change together. Batches that finish later stay in the log for the
    next run, and after a failure the earlier version is still the newest
    complete one. Old versions and folded batches are kept.

    One row: ``n_rows`` of the new version, ``n_added`` pairs that only the log
    had, ``n_replaced`` pairs whose rating or time changed, and ``n_versions``.
    """
    last = read_log(spark, tables.finished, "id bigint").agg(F.max("batch_id")).first()[0]
    base, folded = _newest_ratings(spark, table)
    last = folded if last is None else max(last, folded)
    news = checkpoint(_log_between(spark, tables, folded, last))
    merged = merge_ratings(base, news).withColumn("folded_batch", F.lit(last).cast("long"))
    version = files.write_new_version(merged, table)
    new = F.struct(F.col("new.ts"), F.col("new.rating"))
    old = F.struct(F.col("old.ts"), F.col("old.rating"))
    known = news.alias("new").join(base.alias("old"), ["user_id", "item_id"])
    known = known.agg(F.count(F.lit(1)).alias("both"), F.count_if(new > old).alias("replaced")).first()
    counts = (
        files.read_version(spark, table, version).count(),
        news.count() - known.both,
        known.replaced,
        len(files.versions(spark, table)),
    )
    return spark.createDataFrame([counts], "n_rows bigint, n_added bigint, n_replaced bigint, n_versions int")


def ratings_with_log(spark: SparkSession, table: str, tables: IngestTables) -> DataFrame:
    """The ratings table's newest version with the log's later batches merged in."""
    base, folded = _newest_ratings(spark, table)
    return merge_ratings(base, _log_between(spark, tables, folded))


def _newest_ratings(spark: SparkSession, table: str) -> tuple[DataFrame, int]:
    """The newest version of the ratings table and the last log batch folded into it, -1 for none."""
    version = files.latest_version(spark, table)
    if version is None:
        return spark.createDataFrame([], RATINGS_SCHEMA), -1
    rows = spark.read.schema(f"{RATINGS_SCHEMA}, folded_batch bigint").parquet(f"{table}/version={version}")
    first = rows.select("folded_batch").first()
    return rows.drop("folded_batch"), -1 if first is None or first[0] is None else first[0]


def _log_between(spark: SparkSession, tables: IngestTables, after: int, last: int | None = None) -> DataFrame:
    """Latest rating per pair in the log's batches after ``after``, up to ``last`` if given."""
    log = read_log(spark, tables.ratings, RATINGS_SCHEMA).filter(F.col("batch_id") > after)
    if last is not None:
        log = log.filter(F.col("batch_id") <= last)
    return latest_per_pair(log.select("user_id", "item_id", "rating", "ts"))


def late_lines(spark: SparkSession, source: FeedSource, work_dir: str, lateness_ms: int = LATENESS_MS) -> DataFrame:
    """Accepted events that had fallen behind the watermark when they arrived.

    The stream logs when each event arrived; :func:`late_events` judges the
    whole log, since a line's watermark depends on every earlier arrival in
    whatever order files are read. The result is written as a new version of
    the late lines' own table.
    """
    table = f"{work_dir}/arrivals"
    columns = ["event_id", "file_name", "line_no", "received_at", "ts", "accepted"]
    arrivals = with_parsed_line(feed_stream(spark, source)).withColumn("accepted", rejection_reason().isNull())

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_folder(table, batch_id))

    _run(arrivals.select(*columns), f"{work_dir}/_checkpoint/arrivals", write_batch, output_mode="append")
    schema = "event_id bigint, file_name string, line_no bigint, received_at timestamp, ts bigint, accepted boolean"
    first = F.min(F.struct("received_at", "file_name", "line_no", "ts", "accepted")).alias("first")
    events = read_log(spark, table, schema).groupBy("event_id").agg(first).select("event_id", "first.*")
    late = late_events(events.filter("accepted"), lateness_ms)
    version = files.write_new_version(late, f"{work_dir}/late_lines")
    return files.read_version(spark, f"{work_dir}/late_lines", version)


def _run_aggregate(
    spark: SparkSession, aggregated: DataFrame, work_dir: str, name: str, until_caught_up: bool
) -> str:
    """Run an update-mode aggregation, logging each batch's updated rows."""
    table = f"{work_dir}/{name}"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_folder(table, batch_id))

    _run(aggregated, f"{work_dir}/_checkpoint/{name}", write_batch, until_caught_up=until_caught_up)
    return table


def rating_histogram_stream(
    spark: SparkSession, source: FeedSource, work_dir: str, until_caught_up: bool = True
) -> DataFrame:
    """Events per parsed rating value, replays counted once; null is one group."""
    counts = judged_stream(spark, source).groupBy("rating").agg(F.count(F.lit(1)).alias("n"))
    table = _run_aggregate(spark, counts, work_dir, "rating_histogram", until_caught_up)
    log = read_log(spark, table, "rating double, n bigint")
    return newest_per_key(log, ["rating"])


def _distinct_counts(
    spark: SparkSession,
    keyed: DataFrame,
    work_dir: str,
    name: str,
    until_caught_up: bool,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Exact running distinct counts of ``key`` per ``metric``; rows of ``counted`` all count."""
    metrics = keyed.dropDuplicates(["metric", "key"]).select("metric")
    if counted is not None:
        metrics = metrics.unionByName(counted)
    counts = metrics.groupBy("metric").agg(F.count(F.lit(1)).alias("n"))
    table = _run_aggregate(spark, counts, work_dir, name, until_caught_up)
    return newest_per_key(read_log(spark, table, "metric string, n bigint"), ["metric"])


def _metric(name: str, key) -> F.Column:
    return F.struct(F.lit(name).alias("metric"), key.alias("key"))


def _pivot_counts(counts: DataFrame, metrics: Sequence[str]) -> DataFrame:
    return counts.agg(
        *[
            F.coalesce(F.max(F.when(F.col("metric") == m, F.col("n"))), F.lit(0)).cast("long").alias(m)
            for m in metrics
        ]
    )


def review_profile_stream(
    spark: SparkSession, source: FeedSource, work_dir: str, until_caught_up: bool = True
) -> DataFrame:
    """Running distinct events, users and items (null as one value) and density."""
    events = judged_stream(spark, source)
    keyed = events.select(
        F.inline(
            F.array(
                _metric("n_reviews", F.col("event_id").cast("string")),
                _metric("n_users", F.col("user_id")),
                _metric("n_items", F.col("item_id")),
            )
        )
    )
    counts = _distinct_counts(spark, keyed, work_dir, "review_profile", until_caught_up)
    wide = _pivot_counts(counts, ["n_reviews", "n_users", "n_items"])
    return wide.withColumn(
        "density",
        F.try_divide(
            F.col("n_reviews").cast("double"), F.col("n_users").cast("double") * F.col("n_items")
        ),
    )


def item_support_stream(
    spark: SparkSession,
    source: FeedSource,
    work_dir: str,
    min_support: int = MIN_SUPPORT,
    until_caught_up: bool = True,
) -> DataFrame:
    """Running distinct reviewers per item over accepted lines, flagged at ``min_support``."""
    accepted = judged_stream(spark, source).filter(F.col("reason").isNull())
    counts = (
        accepted.dropDuplicates(["item_id", "user_id"])
        .groupBy("item_id")
        .agg(F.count(F.lit(1)).alias("n_users"))
    )
    table = _run_aggregate(spark, counts, work_dir, "item_support", until_caught_up)
    current = newest_per_key(read_log(spark, table, "item_id string, n_users bigint"), ["item_id"])
    return current.withColumn("qualifies", F.col("n_users") >= min_support)


QUALITY_METRICS = (
    "n_lines",
    "n_events",
    "n_malformed",
    "n_missing_field",
    "n_out_of_range",
    "n_accepted",
    "n_pairs",
)


def quality_monitor_stream(
    spark: SparkSession, source: FeedSource, work_dir: str, until_caught_up: bool = True
) -> DataFrame:
    """Running data-quality counters of the feed, emitted after every micro-batch.

    Lines are counted as received; replays are lines minus distinct events;
    reasons are counted over distinct events; repeated pairs are accepted
    events minus distinct accepted (user, item) pairs.
    """
    lines = feed_stream(spark, source).select(F.lit("n_lines").alias("metric"))
    events = judged_stream(spark, source)
    event_key = F.col("event_id").cast("string")
    pair_key = F.to_json(F.array("user_id", "item_id"))
    outcome = F.when(F.col("reason").isNull(), F.lit("n_accepted")).otherwise(
        F.concat(F.lit("n_"), F.col("reason"))
    )
    entries = F.array(
        _metric("n_events", event_key),
        F.struct(outcome.alias("metric"), event_key.alias("key")),
        F.when(F.col("reason").isNull(), _metric("n_pairs", pair_key)),
    )
    per_event = events.select(F.inline(F.filter(entries, lambda e: e.isNotNull())))
    counts = _distinct_counts(spark, per_event, work_dir, "quality_monitor", until_caught_up, counted=lines)
    wide = _pivot_counts(counts, QUALITY_METRICS)
    return wide.select(
        "n_lines",
        (F.col("n_lines") - F.col("n_events")).alias("n_replays"),
        "n_malformed",
        "n_missing_field",
        "n_out_of_range",
        "n_accepted",
        (F.col("n_accepted") - F.col("n_pairs")).alias("n_repeated_pairs"),
    )


def daily_counts_stream(
    spark: SparkSession,
    source: FeedSource,
    work_dir: str,
    lateness: str = "3 days",
    until_caught_up: bool = True,
) -> DataFrame:
    """Accepted reviews per event-time day, each day final once the watermark passes it.

    Event time is the review's own time (ms), but never later than the line's
    arrival: a line dated in the future counts on the day it came in and makes
    no other line late. Lines later than ``lateness`` behind the newest event
    seen are dropped from the counts, which bounds the state; replays are
    dropped within the same bound.
    """
    rows = feed_stream(spark, source)
    parsed = with_parsed_line(rows).withColumn("reason", rejection_reason())
    happened = F.greatest(F.lit(0), F.least("ts", F.unix_millis("received_at")))
    accepted = parsed.filter(F.col("reason").isNull()).withColumn("event_time", F.timestamp_millis(happened))
    counts = (
        accepted.withWatermark("event_time", lateness)
        .dropDuplicatesWithinWatermark(["event_id"])
        .groupBy(F.window("event_time", "1 day"))
        .agg(F.count(F.lit(1)).alias("n_reviews"))
        .select(F.to_date(F.col("window.start")).alias("day"), "n_reviews")
    )
    table = f"{work_dir}/daily_counts"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_folder(table, batch_id))

    _run(counts, f"{work_dir}/_checkpoint/daily_counts", write_batch, "append", until_caught_up)
    log = read_log(spark, table, "day date, n_reviews bigint")
    return newest_per_key(log, ["day"])
