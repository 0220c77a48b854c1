"""Distinct reviewers of any period, from one small sketch per day.

A day's sketch says about how many reviewers were active. Sketches can be
united and intersected, so months, quarters and returning reviewers are read
from the stored days, and new reviews only add to the days they fall on. The
reviews themselves are read once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DAY_MS = 86_400_000
# Up to 2**14 reviewers are counted exactly; beyond, the standard error is below 1 %.
SKETCH_BITS = 14
# Days of the years 1 to 9999, counted from 1970.
_FIRST_DAY, _LAST_DAY = -719_162, 2_932_896


def daily_sketches(interactions: DataFrame) -> DataFrame:
    """``day, n_reviews, reviewers``: the reviews of each UTC day and a sketch of who wrote them.

    Rows without a user or a time are left out, and so are times outside the
    years 1 to 9999.
    """
    number = F.floor(F.col("ts").cast("decimal(20,0)") / DAY_MS)
    dated = interactions.filter("user_id is not null and ts is not null").withColumn("_day", number)
    days = dated.filter(F.col("_day").between(_FIRST_DAY, _LAST_DAY)).groupBy(F.date_from_unix_date(F.col("_day").cast("int")).alias("day"))
    return days.agg(F.count("*").alias("n_reviews"), F.theta_sketch_agg("user_id", SKETCH_BITS).alias("reviewers"))


def add_sketches(stored: DataFrame, more: DataFrame) -> DataFrame:
    """Two tables of daily sketches as one: reviews add up, reviewers are united."""
    return stored.unionByName(more).groupBy("day").agg(
        F.sum("n_reviews").alias("n_reviews"), F.theta_union_agg("reviewers", SKETCH_BITS).alias("reviewers")
    )


def reviewers_by_month(sketches: DataFrame) -> DataFrame:
    """``month, n_reviews, n_reviewers, n_returning``: the last counts who was active the month before too."""
    months = sketches.groupBy(F.trunc("day", "month").alias("month")).agg(
        F.sum("n_reviews").alias("n_reviews"), F.theta_union_agg("reviewers", SKETCH_BITS).alias("reviewers")
    )
    before = months.select(F.add_months("month", 1).alias("month"), F.col("reviewers").alias("earlier"))
    both = F.theta_sketch_estimate(F.theta_intersection("reviewers", "earlier"))
    return months.join(before, "month", "left").select(
        "month", "n_reviews", F.theta_sketch_estimate("reviewers").alias("n_reviewers"), F.coalesce(both, F.lit(0)).alias("n_returning")
    )
