"""Batch operators over the landing feed of review lines.

A feed event can arrive more than once (a retried file repeats its lines with
the same event id and a later arrival). Every operator here first keeps each
event's earliest arrival, chosen by an aggregate so that an event repeated
many times is reduced where it is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratingsmith.functions.storage import checkpoint
from ratingsmith.operators.cleaning import latest_per_pair
from ratingsmith.sources.feed_lines import rejection_reason, with_parsed_line

DAY_MS = 24 * 60 * 60 * 1000
# How far event times may lie behind the newest one before their line counts as late.
LATENESS_MS = 3 * DAY_MS

FEED_COLUMNS = ("event_id", "file_name", "line_no", "received_at", "line")


def first_arrivals(feed: DataFrame) -> DataFrame:
    """One row per event id: the earliest ``received_at``, ties by file name, then line number."""
    first = F.min(F.struct("received_at", "file_name", "line_no", "line")).alias("_first")
    return feed.groupBy("event_id").agg(first).select(
        "event_id",
        F.col("_first.file_name").alias("file_name"),
        F.col("_first.line_no").alias("line_no"),
        F.col("_first.received_at").alias("received_at"),
        F.col("_first.line").alias("line"),
    )


def judged_events(feed: DataFrame) -> DataFrame:
    """First arrivals with parsed fields and ``reason`` (null for a good line)."""
    return with_parsed_line(first_arrivals(feed)).withColumn("reason", rejection_reason())


def bad_lines(feed: DataFrame) -> DataFrame:
    """Events that cannot become ratings, with the reason and the line text."""
    return judged_events(feed).filter(F.col("reason").isNotNull()).select(
        "event_id", "file_name", "line_no", "received_at", "reason", "line"
    )


def accepted_ratings(feed: DataFrame) -> DataFrame:
    """Latest accepted rating per (user_id, item_id) over the whole feed."""
    accepted = judged_events(feed).filter(F.col("reason").isNull())
    return latest_per_pair(accepted.select("user_id", "item_id", "rating", "ts"))


def merge_ratings(base: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert: one row per pair of either input, the greater ts winning, then the greater rating.

    Merging the same updates twice gives the same table.
    """
    cols = ["user_id", "item_id", "rating", "ts"]
    return latest_per_pair(base.select(*cols).unionByName(updates.select(*cols)))


def late_events(events: DataFrame, lateness_ms: int = LATENESS_MS) -> DataFrame:
    """Events whose time ``ts`` (ms) lay behind the watermark when they arrived.

    The watermark of an arrival is the greatest ``ts`` that came in strictly
    before it, minus ``lateness_ms``. Times later than their own arrival are
    left out of it, so a line dated in the future makes no other line late.
    ``day_closed`` tells whether the event's whole UTC day was behind it.

    The running maximum is taken over minutes first and then inside each
    minute, so no task orders all arrivals.
    """
    credible = F.when(F.col("ts") <= F.unix_millis("received_at"), F.col("ts"))
    arrivals = events.groupBy("received_at").agg(F.max(credible).alias("_high"))
    arrivals = checkpoint(arrivals.withColumn("_minute", F.date_trunc("minute", "received_at")))
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    minutes = arrivals.groupBy("_minute").agg(F.max("_high").alias("_high"))
    minutes = minutes.select("_minute", F.max("_high").over(earlier.orderBy("_minute")).alias("_before"))
    within = F.max("_high").over(earlier.partitionBy("_minute").orderBy("received_at"))
    highs = arrivals.withColumn("_within", within).join(minutes, "_minute")
    highs = checkpoint(highs.select("received_at", F.greatest("_before", "_within").alias("_high")))
    exact = "decimal(19,0)"
    behind = F.col("_high").cast(exact) - F.col("ts").cast(exact) - F.lit(lateness_ms)
    rest_of_day = F.lit(DAY_MS) - F.pmod("ts", F.lit(DAY_MS))
    return (
        events.join(highs, "received_at")
        .withColumn("lateness_ms", behind.cast("decimal(20,0)"))
        .filter(F.col("lateness_ms") > 0)
        .select(
            "event_id", "file_name", "line_no", "received_at", "ts", "lateness_ms",
            (F.col("lateness_ms") >= rest_of_day).alias("day_closed"),
        )
    )
