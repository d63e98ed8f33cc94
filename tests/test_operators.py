"""Operators on small inputs built here, with edge cases."""

import json

import pytest
from pyspark.sql import functions as F

from starboard.functions.text import hour_bucket, hour_label, split_fields
from starboard.operators.parse import classify_lines, decoded_lines, parse_events, quarantine
from starboard.operators.ratings import leaderboard_lines, rating_histogram, top_five_star
from starboard.schemas import RATING_COLUMNS
from tests.fixtures import (
    EDGE_LINES,
    EXPECTED_LAST_BATCH,
    EXPECTED_RATINGS,
    edge_events,
    events_from_bodies,
)


def rows(df, cols=None):
    return [tuple(r) for r in (df.select(*cols) if cols else df).collect()]


def test_edge_outcomes(spark):
    c = classify_lines(decoded_lines(edge_events(spark))).orderBy("event_seq")
    got = [r["reason"] or "kept" for r in c.collect()]
    assert got == [outcome for _, _, outcome in EDGE_LINES]


def test_edge_star_counts_and_leaderboard(spark):
    ratings = rating_histogram(parse_events(edge_events(spark), keep=()))
    assert sorted(rows(ratings, RATING_COLUMNS)) == sorted(EXPECTED_RATINGS)
    # Cumulative state in leaderboard order: its first three rows are the top 3.
    assert rows(top_five_star(ratings, 3)) == EXPECTED_RATINGS[:3]
    lines = [r["line"] for r in leaderboard_lines(ratings).orderBy("rank").collect()]
    assert lines[0] == "(Alpha Cafe,1704067200000,0,0,0,0,3)"
    assert lines[1] == "(Delta,0,0,0,0,0,1)"


def test_edge_last_batch_view(spark):
    ratings = rating_histogram(parse_events(edge_events(spark, batch=1), keep=()))
    assert sorted(rows(ratings, RATING_COLUMNS)) == sorted(EXPECTED_LAST_BATCH)


def test_edge_raw_counts_per_batch(spark):
    assert [edge_events(spark, b).count() for b in (0, 1)] == [9, 6]


def test_quarantine_plus_accepted_is_the_input(spark):
    ev = edge_events(spark)
    q = quarantine(ev)
    accepted = parse_events(ev)
    assert q.count() + accepted.count() == ev.count()
    assert set(r["reason"] for r in q.collect()) == {"arity", "time"}


def test_time_field_rules(spark):
    bodies = [b"+5\t1.0\tr\tb", b"007\t1.0\tr\tb", b"9223372036854775807\t1.0\tr\tb",
              b"9223372036854775808\t1.0\tr\tb", b"1.77e12\t1.0\tr\tb", b"12\n\t1.0\tr\tb",
              b"-3600001\t1.0\tr\tb", "١٢\t1.0\tr\tb".encode()]
    got = {r["event_seq"]: (r["ts_ms"], r["timestamp_hour"]) for r in parse_events(events_from_bodies(spark, bodies)).collect()}
    assert got == {0: (5, 0), 1: (7, 0), 2: (9223372036854775807, 9223372036854775807 - 9223372036854775807 % 3600000),
                   6: (-3600001, -3600000)}


def test_fail_mode_raises_on_bad_time(spark):
    from starboard.operators.parse import parse_reviews

    lines = decoded_lines(events_from_bodies(spark, [b"1\t5.0\tr\tb", b"oops\t5.0\tr\tb"]))
    with pytest.raises(Exception, match="not a number"):
        parse_reviews(lines, on_error="fail").collect()
    assert parse_reviews(lines).count() == 1


def test_invalid_utf8_becomes_replacement_per_byte(spark):
    bodies = [b"1\t5.0\tr\tCaf\xe9", b"\xff\xfe", b"\xe2\x82", b"a\xed\xa0\x80b"]
    got = [r["value"] for r in decoded_lines(events_from_bodies(spark, bodies)).orderBy("event_seq").collect()]
    assert got == [b.decode("utf-8", "replace") for b in bodies]


def test_split_fields_keeps_middle_and_drops_trailing_empties(spark):
    df = spark.createDataFrame([("a\t\tb\t\t",), ("",), ("x\r",), ('"q\t"',)], "value string")
    got = [r[0] for r in df.select(split_fields("value")).collect()]
    assert got == [["a", "", "b"], [""], ["x\r"], ['"q', '"']]


def test_hour_bucket_and_label(spark):
    df = spark.createDataFrame([(-1,), (-3600001,), (1704070799999,)], "t bigint")
    got = rows(df.select(hour_bucket("t").alias("h")).select("h", hour_label("h")))
    assert got == [(0, "01-01 00:00:00"), (-3600000, "12-31 23:00:00"), (1704067200000, "01-01 00:00:00")]


def test_hour_label_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = spark.range(1).select(hour_label(F.lit(1704067200000))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == "01-01 00:00:00"
