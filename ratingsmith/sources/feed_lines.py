"""Typed parsing of JSON review lines from the landing feed.

Each line is parsed once into a variant and cast to a declared four-field
schema. Keeping the fields as variants lets the reader apply JSON's own types
exactly: ids must be JSON strings, the rating a JSON number and the time a
JSON integer. A value of another JSON type (a quoted number, a fractional
time) becomes null for that field only, instead of being coerced. Keys match
case-sensitively, so "Rating" is not "rating". A line that is not a JSON
object yields nulls in all four fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingsmith.functions.columns import RATING_MAX, RATING_MIN

# Declared schema of a feed line: the four fields a rating needs, as variants
# so that their JSON types can be checked before conversion.
FEED_LINE_SCHEMA = (
    "struct<user_id: variant, parent_asin: variant, rating: variant, timestamp: variant>"
)

_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_NUMBER_TYPES = _INTEGER_TYPES + ("FLOAT", "DOUBLE")

# Reasons a feed line cannot become a rating, in the order they are tested.
MALFORMED = "malformed"
MISSING_FIELD = "missing_field"
OUT_OF_RANGE = "out_of_range"


def _json_type(v: Column) -> Column:
    return F.schema_of_variant(v)


def _string_field(v: Column) -> Column:
    return F.when(_json_type(v) == "STRING", F.variant_get(v, "$", "string"))


def _number_field(v: Column) -> Column:
    t = _json_type(v)
    is_number = t.isin(*_NUMBER_TYPES) | t.startswith("DECIMAL")
    return F.when(is_number, F.try_variant_get(v, "$", "double"))


def _integer_field(v: Column) -> Column:
    return F.when(_json_type(v).isin(*_INTEGER_TYPES), F.variant_get(v, "$", "bigint"))


def _computed_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """``rows`` with ``value`` as column ``name``.

    A plain column would be copied into every expression that uses it and
    computed there again. What a generator makes is never copied.
    """
    return rows.select("*", F.explode(F.array(value)).alias(name))


def with_parsed_line(feed: DataFrame, line: str = "line") -> DataFrame:
    """Adds ``is_object, user_id, item_id, rating`` and ``ts`` parsed from ``line``.

    The parser ignores what follows a value. A line is one value exactly when
    it can stand both as the only element of an array and as the value of a key.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), F.col(line), F.lit("]")))
    keyed = F.try_parse_json(F.concat(F.lit('{"v":'), F.col(line), F.lit("}")))
    parsed = _computed_once(feed, "_parsed", F.struct(listed.alias("listed"), keyed.isNotNull().alias("valid")))
    listed = F.col("_parsed.listed")
    alone = F.col("_parsed.valid") & F.try_variant_get(listed, "$[1]", "variant").isNull()
    obj = F.when(alone, F.try_variant_get(listed, "$[0]", FEED_LINE_SCHEMA))
    fields = _computed_once(parsed, "_object", obj).select(
        *feed.columns,
        F.col("_object").isNotNull().alias("is_object"),
        _string_field(F.col("_object.user_id")).alias("user_id"),
        _string_field(F.col("_object.parent_asin")).alias("item_id"),
        _number_field(F.col("_object.rating")).alias("rating"),
        _integer_field(F.col("_object.timestamp")).alias("ts"),
    )
    return fields


def rejection_reason(lo: float = RATING_MIN, hi: float = RATING_MAX) -> Column:
    """Why a parsed line cannot become a rating, or null when it can.

    The first that applies: not a JSON object; a required field absent, null
    or of the wrong JSON type; a rating outside ``[lo, hi]``.
    """
    r = F.col("rating")
    missing = (
        F.col("user_id").isNull()
        | F.col("item_id").isNull()
        | r.isNull()
        | F.col("ts").isNull()
    )
    return (
        F.when(~F.col("is_object"), F.lit(MALFORMED))
        .when(missing, F.lit(MISSING_FIELD))
        .when(F.isnan(r) | (r < lo) | (r > hi), F.lit(OUT_OF_RANGE))
    )


def parse_review_lines(feed: DataFrame) -> DataFrame:
    """One row per feed row: ``event_id, received_at`` and the four parsed fields."""
    return with_parsed_line(feed).select(
        "event_id", "received_at", "user_id", "item_id", "rating", "ts"
    )
