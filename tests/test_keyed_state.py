"""Star counts in Spark's keyed state, on made-up events and injected clocks."""

import posixpath
import random

import pytest
from pyspark.sql import functions as F

from starboard import fs
from starboard.operators import idle
from starboard.operators.parse import parse_events
from starboard.operators.ratings import rating_histogram
from starboard.schemas import EVENT_SCHEMA, RATING_COLUMNS
from starboard.sources.events import read_event_stream
from starboard.streaming.keyed_state import last_clock, live_ratings, ratings_in_window, run_ratings, state_runs
from tests.test_streams import BASE, made_up_events, write_files

TTL = 90 * 60_000


def totals(df):
    return sorted(tuple(r) for r in df.select(*RATING_COLUMNS).collect())


def expected(spark, rows, ttl=TTL):
    df = spark.createDataFrame(rows, EVENT_SCHEMA).withColumn("clock", idle.slice_clock("arrival_ts"))
    last = df.agg(F.max("clock")).first()[0]
    reviews = parse_events(df, keep=("clock",))
    return totals(idle.advance_state(None, reviews, RATING_COLUMNS[:2], idle.STAR_COUNTS, last, ttl)), last


@pytest.mark.parametrize("pieces", [1, 5])
def test_live_counts_are_those_of_one_batch(spark, scratch, pieces):
    rows = made_up_events(seed=3)
    rows.append((10_000, rows[-1][1] + (rows[-1][1] - BASE) / 400, bytearray(b"a rejected line moves the clock")))
    write_files(spark, rows, posixpath.join(scratch, "in"), pieces)
    after = []
    run_ratings(spark, read_event_stream(spark, posixpath.join(scratch, "in"), 1), posixpath.join(scratch, "run"),
                ttl_ms=TTL, lateness_ms=0, on_batch=lambda runs: after.append(totals(live_ratings(runs, TTL))))
    want, clock = expected(spark, rows)
    runs = state_runs(spark, posixpath.join(scratch, "run"))
    assert totals(live_ratings(runs, TTL)) == want == after[-1]
    assert last_clock(runs) == clock
    size = -(-len(rows) // pieces)
    assert after[:pieces] == [expected(spark, rows[: size * (k + 1)])[0] for k in range(pieces)]


def test_timers_forget_idle_keys_across_a_restart(spark, scratch):
    rows = made_up_events(seed=8)
    folder, root = posixpath.join(scratch, "in"), posixpath.join(scratch, "run")
    write_files(spark, rows[:250], folder, 2)
    run_ratings(spark, read_event_stream(spark, folder, 1), root, ttl_ms=TTL, lateness_ms=0)
    write_files(spark, rows[250:], posixpath.join(scratch, "more"), 2)
    for i, f in enumerate(fs.list_files(spark, posixpath.join(scratch, "more"))):
        fs.rename(spark, f, posixpath.join(folder, f"later-{i}.parquet"))
    run_ratings(spark, read_event_stream(spark, folder, 1), root, ttl_ms=TTL, lateness_ms=0)
    held = state_runs(spark, root)
    # The state itself is small: only keys of the last hours are in it.
    counted = totals(rating_histogram(parse_events(spark.createDataFrame(rows, EVENT_SCHEMA), keep=())))
    assert held.count() < len(counted) / 4
    assert totals(live_ratings(held, TTL)) == expected(spark, rows)[0]


def test_window_holds_keys_live_at_any_of_its_slices(spark, scratch):
    r = random.Random(1)
    start = int(BASE.timestamp() * 1000)
    clocks = {b: start + 8000 * r.randrange(12) for b in "ABCDEFGH"}
    runs = spark.createDataFrame(
        [(b, 0, 0, 0, 0, 0, 1, c) for b, c in clocks.items()] + [("", 0, 0, 0, 0, 0, 0, start + 96_000)],
        ", ".join(["business string", *(f"{c} bigint" for c in [*RATING_COLUMNS[1:], "last_clock"])]),
    )
    for length, first in ((24_000, 80_000), (30_000, 80_000), (8_000, 96_000)):
        got = ratings_in_window(runs, ttl_ms=40_000, window_ms=length).collect()
        assert {g.business for g in got} == {b for b, c in clocks.items() if c >= start + first - 40_000}
        assert {g.window_end for g in got} <= {start + 104_000}
    assert ratings_in_window(runs, F.lit(False)).count() == 0
