"""Streaming jobs: results do not depend on batch boundaries or restarts."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ratingsmith import streaming
from ratingsmith.operators import feed as feed_ops
from ratingsmith.plans import inputs
from ratingsmith.sources import files
from tests.compare import assert_same_rows, rows_of

N_FILES = 4


@pytest.fixture(scope="module")
def landing(spark, tables_dir):
    """The feed cut into several landing files, in arrival order, in a fresh folder."""
    folder = tempfile.mkdtemp(prefix="landing-")
    arrival = Window.orderBy("received_at", "file_name", "line_no")
    rows = inputs.feed(spark, tables_dir).withColumn("_part", F.ntile(N_FILES).over(arrival))
    for p in range(1, N_FILES + 1):
        rows.filter(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{folder}/part{p}")
    return folder


def copy_parts(spark, landing, target, parts):
    for p in parts:
        spark.read.parquet(f"{landing}/part{p}").coalesce(1).write.mode("overwrite").parquet(f"{target}/part{p}")


def test_ingest_matches_batch_across_batches_and_restart(spark, tables_dir, landing):
    expected = rows_of(feed_ops.accepted_ratings(inputs.feed(spark, tables_dir)).collect())
    work = tempfile.mkdtemp(prefix="ingest-")
    arriving = tempfile.mkdtemp(prefix="arriving-")
    src = streaming.FeedSource(folder=arriving, pattern="*.parquet", max_files_per_trigger=1)
    copy_parts(spark, landing, arriving, [1, 2])
    tables = streaming.ingest_review_feed(spark, src, work)
    copy_parts(spark, landing, arriving, [3, 4])
    tables = streaming.ingest_review_feed(spark, src, work)
    got = rows_of(streaming.current_ratings(spark, tables).collect())
    assert_same_rows(got, expected)
    batches = [d for d in os.listdir(tables.ratings) if d.startswith("batch_id=")]
    assert len(batches) >= N_FILES


def test_monitors_match_single_batch(spark, tables_dir, landing):
    one = inputs.feed_source(tables_dir)
    many = streaming.FeedSource(folder=landing, pattern="*.parquet", max_files_per_trigger=1)
    for job in (
        streaming.rating_histogram_stream,
        streaming.review_profile_stream,
        streaming.item_support_stream,
        streaming.quality_monitor_stream,
    ):
        a = rows_of(job(spark, one, tempfile.mkdtemp(prefix="one-")).collect())
        b = rows_of(job(spark, many, tempfile.mkdtemp(prefix="many-")).collect())
        assert_same_rows(b, a)


def test_quality_counters_add_up(spark, tables_dir):
    row = streaming.quality_monitor_stream(spark, inputs.feed_source(tables_dir), tempfile.mkdtemp(prefix="qm-")).first()
    feed = inputs.feed(spark, tables_dir)
    assert row.n_lines == feed.count()
    distinct_events = feed.select("event_id").distinct().count()
    assert row.n_replays == row.n_lines - distinct_events
    assert row.n_malformed + row.n_missing_field + row.n_out_of_range + row.n_accepted == distinct_events


def test_daily_counts_only_final_days(spark, landing):
    many = streaming.FeedSource(folder=landing, pattern="*.parquet", max_files_per_trigger=1)
    days = streaming.daily_counts_stream(spark, many, tempfile.mkdtemp(prefix="daily-"))
    rows = days.collect()
    assert rows and all(r.n_reviews > 0 for r in rows)
    assert len({r.day for r in rows}) == len(rows)


def test_monitors_survive_restart(spark, tables_dir, landing):
    one = inputs.feed_source(tables_dir)
    arriving = tempfile.mkdtemp(prefix="arriving-")
    src = streaming.FeedSource(folder=arriving, pattern="*.parquet", max_files_per_trigger=1)
    work = tempfile.mkdtemp(prefix="restart-")
    copy_parts(spark, landing, arriving, [1, 2])
    streaming.rating_histogram_stream(spark, src, work)
    streaming.quality_monitor_stream(spark, src, work)
    copy_parts(spark, landing, arriving, [3, 4])
    resumed = {
        "histogram": rows_of(streaming.rating_histogram_stream(spark, src, work).collect()),
        "quality": rows_of(streaming.quality_monitor_stream(spark, src, work).collect()),
    }
    assert_same_rows(
        resumed["histogram"],
        rows_of(streaming.rating_histogram_stream(spark, one, tempfile.mkdtemp(prefix="h-")).collect()),
    )
    assert_same_rows(
        resumed["quality"],
        rows_of(streaming.quality_monitor_stream(spark, one, tempfile.mkdtemp(prefix="q-")).collect()),
    )


def test_daily_counts_never_exceed_exact_counts(spark, tables_dir, landing):
    many = streaming.FeedSource(folder=landing, pattern="*.parquet", max_files_per_trigger=1)
    got = {r.day: r.n_reviews for r in streaming.daily_counts_stream(spark, many, tempfile.mkdtemp(prefix="d-")).collect()}
    accepted = feed_ops.judged_events(inputs.feed(spark, tables_dir)).filter("reason IS NULL")
    days = accepted.select(F.to_date(F.timestamp_millis("ts")).alias("day")).groupBy("day").count()
    exact = {r.day: r["count"] for r in days.collect()}
    newest = accepted.select(F.max(F.timestamp_millis("ts"))).first()[0]
    for day, n in got.items():
        assert 0 < n <= exact[day]
        assert str(day) < str(newest.date())


def test_bounded_replay_window_matches_exact_when_it_covers_retries(spark, tables_dir, landing):
    exact = rows_of(feed_ops.accepted_ratings(inputs.feed(spark, tables_dir)).collect())
    src = streaming.FeedSource(folder=landing, pattern="*.parquet", max_files_per_trigger=1, replay_window="30 days")
    tables = streaming.ingest_review_feed(spark, src, tempfile.mkdtemp(prefix="window-"))
    assert_same_rows(rows_of(streaming.current_ratings(spark, tables).collect()), exact)
    hist = streaming.rating_histogram_stream(spark, src, tempfile.mkdtemp(prefix="window-h-"))
    one = streaming.rating_histogram_stream(spark, inputs.feed_source(tables_dir), tempfile.mkdtemp(prefix="exact-h-"))
    assert_same_rows(rows_of(hist.collect()), rows_of(one.collect()))


def test_feed_table_stored_as_part_files(spark, tables_dir, tmp_path):
    """A folder of part files streams the same rows as one file."""
    spark.read.parquet(f"{tables_dir}/review_feed.parquet").repartition(3).write.parquet(f"{tmp_path}/review_feed.parquet")
    found = []
    for folder in (tables_dir, str(tmp_path)):
        tables = streaming.ingest_review_feed(spark, inputs.feed_source(folder), tempfile.mkdtemp(prefix="parts-"))
        found.append(sorted(map(tuple, streaming.current_ratings(spark, tables).collect())))
    assert found[0] == found[1] and found[0]


def test_late_lines_do_not_depend_on_batches(spark, tables_dir, landing):
    one = rows_of(streaming.late_lines(spark, inputs.feed_source(tables_dir), tempfile.mkdtemp(prefix="late-")).collect())
    arriving = tempfile.mkdtemp(prefix="arriving-")
    src = streaming.FeedSource(folder=arriving, pattern="*.parquet", max_files_per_trigger=1)
    work = tempfile.mkdtemp(prefix="late-parts-")
    copy_parts(spark, landing, arriving, [4, 2])
    streaming.late_lines(spark, src, work)
    copy_parts(spark, landing, arriving, [3, 1])
    assert one
    assert_same_rows(rows_of(streaming.late_lines(spark, src, work).collect()), one)


def test_compaction_keeps_the_ratings(spark, tables_dir, landing):
    """Folding in two steps gives the merged ratings; a run without new entries changes nothing."""
    base = inputs.deduplicated(spark, tables_dir)
    expected = rows_of(feed_ops.merge_ratings(base, feed_ops.accepted_ratings(inputs.feed(spark, tables_dir))).collect())
    arriving, work = tempfile.mkdtemp(prefix="arriving-"), tempfile.mkdtemp(prefix="compact-")
    src = streaming.FeedSource(folder=arriving, pattern="*.parquet", max_files_per_trigger=1)
    table = f"{work}/table"
    files.write_new_version(base, table)
    copy_parts(spark, landing, arriving, [1, 2])
    log = streaming.ingest_review_feed(spark, src, f"{work}/ingest")
    first = streaming.compact_ratings(spark, table, log).first()
    assert first.n_rows == base.count() + first.n_added
    copy_parts(spark, landing, arriving, [3, 4])
    log = streaming.ingest_review_feed(spark, src, f"{work}/ingest")
    assert_same_rows(rows_of(streaming.ratings_with_log(spark, table, log).collect()), expected)
    second = streaming.compact_ratings(spark, table, log).first()
    assert (second.n_rows, second.n_versions) == (len(expected), 3)
    assert_same_rows(rows_of(streaming.ratings_with_log(spark, table, log).collect()), expected)
    assert tuple(streaming.compact_ratings(spark, table, log).first()) == (len(expected), 0, 0, 4)


def test_compaction_without_table_or_log(spark):
    work = tempfile.mkdtemp(prefix="nothing-")
    log = streaming.IngestTables(f"{work}/ratings", f"{work}/quarantine", f"{work}/finished", f"{work}/progress")
    assert tuple(streaming.compact_ratings(spark, f"{work}/table", log).first()) == (0, 0, 0, 1)
