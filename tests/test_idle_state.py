"""Idle expiry and the sliding window, on injected clocks."""

import random

from pyspark.sql import functions as F

from starboard.operators import idle
from starboard.schemas import STAR_COUNT_COLUMNS

MIN = 60_000
TTL = 600 * MIN
KEYS = ["business", "timestamp_hour"]


def reviews(spark, rows):
    """rows: (clock ms, business, reviewer, stars); all made up."""
    data = [(c, b, 0, r, s) for c, b, r, s in rows]
    return spark.createDataFrame(data, "clock bigint, business string, timestamp_hour bigint, reviewer string, stars string")


def state_dict(df, col="five_star_count"):
    return {r["business"]: r[col] for r in df.collect()}


def test_clock_fixture_one_shot_and_batched(spark):
    rows = [(0, "A", "a1", "5.0"), (0, "B", "b1", "5.0"), (0, "C", "c1", "5.0"),
            (600 * MIN, "A", "a2", "5.0"), (601 * MIN, "B", "b2", "5.0")]
    one = idle.advance_state(None, reviews(spark, rows), KEYS, idle.STAR_COUNTS, 601 * MIN, TTL)
    assert state_dict(one) == {"A": 2, "B": 1}
    prev = None
    for c in (0, 600 * MIN, 601 * MIN):
        batch = reviews(spark, [r for r in rows if r[0] == c])
        prev = idle.advance_state(prev, batch, KEYS, idle.STAR_COUNTS, c, TTL).cache()
        if c == 600 * MIN:
            assert state_dict(prev) == {"A": 2, "B": 1, "C": 1}
    assert state_dict(prev) == {"A": 2, "B": 1}


def test_reviewer_sketch_state_restarts(spark):
    rows = [(0, "A", "x", "5.0"), (0, "A", "y", "1.0"), (700 * MIN, "A", "y", "5.0"), (700 * MIN, "B", "z", "5.0")]
    st = idle.advance_state(None, reviews(spark, rows), ["business"], idle.reviewer_sketches(), 700 * MIN, TTL)
    assert state_dict(idle.estimate_state(st), "unique_reviewers") == {"A": 1, "B": 1}


def brute_force(rows, end_clock, ttl):
    """Slice-by-slice simulation: before each batch drop idle keys, then merge."""
    state = {}
    for c in range(0, end_clock + 1, 8000):
        state = {k: v for k, v in state.items() if c - v[1] <= ttl}
        for rc, b, _, s in rows:
            if rc == c:
                n, _ = state.get(b, (0, c))
                state[b] = (n + (s == "5.0"), c)
    return {k: v[0] for k, v in state.items()}


def test_random_runs_match_simulation(spark):
    rng = random.Random(3)
    ttl = 80_000
    rows = [(rng.randrange(0, 60) * 8000, rng.choice("PQRS"), "r", rng.choice(["5.0", "1.0"])) for _ in range(150)]
    end = 59 * 8000
    want = brute_force(rows, end, ttl)
    one = idle.advance_state(None, reviews(spark, rows), KEYS, idle.STAR_COUNTS, end, ttl)
    assert state_dict(one) == want
    prev = None
    for lo in range(0, end + 1, 7 * 8000):
        hi = min(lo + 7 * 8000 - 8000, end)
        batch = reviews(spark, [r for r in rows if lo <= r[0] <= hi])
        prev = idle.advance_state(prev, batch, KEYS, idle.STAR_COUNTS, hi, ttl).cache()
    assert state_dict(prev) == want


def test_sliding_window_fixture(spark):
    # One key with snapshots 1, 2, 3, 4 at seconds 0, 8, 16, 24 (one review each).
    rows = [(s * 1000, "K", f"r{s}", "5.0") for s in (0, 8, 16, 24)]
    got = {}
    prev = prev_window = prev_clock = None
    for end in range(0, 41, 8):
        clock = end * 1000
        batch = reviews(spark, [r for r in rows if r[0] == clock])
        window = idle.latest_in_window(prev, batch, KEYS, idle.STAR_COUNTS, clock, prev_clock, prev_window,
                                       TTL, 24_000, 8000).cache()
        prev = idle.advance_state(prev, batch, KEYS, idle.STAR_COUNTS, clock, TTL).cache()
        prev_window, prev_clock = window, clock
        got[end + 8] = state_dict(window)["K"]
    assert got == {8: 1, 16: 2, 24: 3, 32: 4, 40: 4, 48: 4}


def test_window_in_one_batch_matches_batches(spark):
    rows = [(s * 1000, "K", f"r{s}", "5.0") for s in (0, 8, 16, 24)] + [(0, "J", "j", "5.0")]
    ttl = 20_000
    one = idle.latest_in_window(None, reviews(spark, rows), KEYS, idle.STAR_COUNTS, 32_000, ttl_ms=ttl)
    # The window covers the batches at 16, 24 and 32 s.  J (last seen at 0) is
    # still live at 16 s (idle 16 <= 20), so its snapshot from then stays.
    assert state_dict(one) == {"K": 4, "J": 1}
    assert one.filter(F.lit(False)).count() == 0


def test_window_keeps_recently_expired_key(spark):
    rows = [(0, "J", "j", "5.0"), (32_000, "K", "k", "5.0")]
    one = idle.latest_in_window(None, reviews(spark, rows), KEYS, idle.STAR_COUNTS, 32_000, ttl_ms=20_000)
    # J is live at 16 s (idle 16) but not at 24 s (idle 24 > 20): its latest
    # live snapshot in the window (clocks 16, 24, 32) is the one at 16 s.
    snaps = {r["business"]: r["snap_clock"] for r in one.collect()}
    assert snaps == {"J": 16_000, "K": 32_000}
    assert set(one.columns) >= {*STAR_COUNT_COLUMNS, "last_seen", "snap_clock"}
