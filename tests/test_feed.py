"""Typed parsing of feed lines and batch operators over the feed."""

from __future__ import annotations

import datetime as dt

from ratingsmith.sources.feed_lines import with_parsed_line
from ratingsmith.operators import feed
from ratingsmith.sources.feed_lines import parse_review_lines

FEED_SCHEMA = "event_id bigint, file_name string, line_no bigint, received_at timestamp, line string"
T0 = dt.datetime(2024, 7, 1, 0, 0)

# Made-up feed lines covering each JSON typing rule.
LINES = [
    '{"user_id": "A1", "parent_asin": "P1", "rating": 4, "timestamp": 17}',
    '{"user_id": "A1", "parent_asin": "P1", "rating": "4", "timestamp": 18}',
    '{"user_id": 5, "parent_asin": null, "Rating": 4.5, "timestamp": "19"}',
    '{"user_id": " é中 ", "parent_asin": "P2", "rating": 4.5, "timestamp": 1.5}',
    '{"user_id": "A2", "parent_asin": "P2", "rating": 9, "timestamp": 20}',
    '{"user_id": "A3", "parent_asin": "P3", "rating": 3.0, "timestamp": 21',
    "[1, 2]",
]


def feed_frame(spark, lines):
    rows = [(i, "f.jsonl", i, T0 + dt.timedelta(minutes=i), line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, FEED_SCHEMA)


def test_parse_applies_json_types(spark):
    got = [tuple(r)[2:] for r in parse_review_lines(feed_frame(spark, LINES)).orderBy("event_id").collect()]
    assert got == [
        ("A1", "P1", 4.0, 17),
        ("A1", "P1", None, 18),
        (None, None, None, None),
        (" é中 ", "P2", 4.5, None),
        ("A2", "P2", 9.0, 20),
        (None, None, None, None),
        (None, None, None, None),
    ]


def test_bad_line_reasons(spark):
    got = {r.event_id: r.reason for r in feed.bad_lines(feed_frame(spark, LINES)).collect()}
    assert got == {1: "missing_field", 2: "missing_field", 3: "missing_field", 4: "out_of_range", 5: "malformed", 6: "malformed"}


def test_first_arrival_wins(spark):
    rows = [
        (7, "late-retry.jsonl", 0, T0 + dt.timedelta(days=2), LINES[0]),
        (7, "b.jsonl", 3, T0, LINES[0]),
        (7, "a.jsonl", 9, T0, LINES[0]),
        (8, "a.jsonl", 1, T0, LINES[4]),
    ]
    got = {r.event_id: (r.file_name, r.line_no) for r in feed.first_arrivals(spark.createDataFrame(rows, FEED_SCHEMA)).collect()}
    assert got == {7: ("a.jsonl", 9), 8: ("a.jsonl", 1)}


def test_merge_prefers_newer_and_is_idempotent(spark):
    schema = "user_id string, item_id string, rating double, ts bigint"
    base = spark.createDataFrame([("u", "i", 2.0, 10), ("u", "j", 5.0, 10)], schema)
    updates = spark.createDataFrame([("u", "i", 4.0, 11), ("u", "j", 1.0, 9), ("v", "k", 3.0, 1)], schema)
    once = feed.merge_ratings(base, updates)
    twice = feed.merge_ratings(once, updates)
    expected = {("u", "i", 4.0, 11), ("u", "j", 5.0, 10), ("v", "k", 3.0, 1)}
    assert {tuple(r) for r in once.collect()} == expected
    assert {tuple(r) for r in twice.collect()} == expected


def test_only_a_line_that_is_one_object_is_accepted(spark):
    good = '{"user_id":"u","parent_asin":"p","rating":4,"timestamp":5}'
    lines = [good, f" {good} ", f"{good} garbage", f"{good}{good}", f"{good},{good}", f'{good},"b":1', f"[{good}]", "", "null"]
    table = spark.createDataFrame([(k, x) for k, x in enumerate(lines)], "k int, line string")
    found = {x.k for x in with_parsed_line(table).filter("is_object").collect()}
    assert found == {0, 1}
