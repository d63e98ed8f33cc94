"""Window tables across micro-batches and their history, against plain simulations."""

import datetime as dt
import posixpath
import random

from pyspark.sql import functions as F

from starboard.operators import expiry, idle
from starboard.schemas import EVENT_SCHEMA, STAR_COUNT_COLUMNS
from starboard.streaming.idle_state import IdleStateJob, final_version, rating_state
from tests.fixtures import HOUR0

STEP, TTL = 8_000, 40_000


def made_up_clocks(seed: int) -> list[tuple]:
    """(clock, business, stars): three made-up businesses with long pauses."""
    rng = random.Random(seed)
    rows = [(0, "A", "5.0")]
    for business in "ABC":
        clock = 0
        for _ in range(25):
            clock += STEP * rng.choice([0, 1, 1, 2, 5, 6, 7, 8, 9])
            rows.append((clock, business, rng.choice(["5.0", "5.0", "1.0", "4.5"])))
    return rows


def simulated_tables(rows: list[tuple], last: int) -> list[dict]:
    """The window table after every batch, one batch at a time."""
    state, seen, snapshots, tables = {}, {}, [], []
    for clock in range(0, last + 1, STEP):
        state = {b: v for b, v in state.items() if clock - seen[b] <= TTL or any(r[:2] == (clock, b) for r in rows)}
        for c, b, stars in rows:
            if c == clock:
                if b in state and clock - seen[b] > TTL:
                    del state[b]
                counts = list(state.get(b, (0,) * 5))
                if stars in ("1.0", "5.0"):
                    counts[int(stars[0]) - 1] += 1
                state[b], seen[b] = tuple(counts), clock
        snapshots.append(dict(state))
        tables.append({b: v for snap in snapshots[-3:] for b, v in snap.items()})
    return tables


def test_window_history_gives_the_table_after_every_batch(spark):
    for seed in range(3):
        rows = made_up_clocks(seed)
        last = max(r[0] for r in rows) + 3 * STEP
        df = spark.createDataFrame(rows, "clock bigint, business string, stars string")
        got = expiry.window_history(df.withColumn("timestamp_hour", F.lit(HOUR0)), 0, last, TTL).collect()
        tables = simulated_tables(rows, last)
        unfolded = [{} for _ in tables]
        for r in got:
            assert r["window_end"] == (r["batch_id"] + 1) * STEP
            for batch in range(r["batch_id"], r["last_batch_id"] + 1):
                assert r["business"] not in unfolded[batch]
                unfolded[batch][r["business"]] = tuple(r[c] for c in STAR_COUNT_COLUMNS)
        assert unfolded == tables
        # Stretches are as long as they can be.
        changes = sum(t[b] != (tables[i - 1].get(b) if i else None) for i, t in enumerate(tables) for b in t)
        assert len(got) == changes


def events_at(spark, rows):
    """Wire lines made up for the test, arriving at the given ms."""
    return spark.createDataFrame(
        [(i, dt.datetime.fromtimestamp(ms / 1000, dt.timezone.utc), bytearray(f"{HOUR0}\t5.0\tu{i}\t{b}".encode()))
         for i, (ms, b) in enumerate(rows)], EVENT_SCHEMA)


def test_window_keeps_a_key_that_expires_between_micro_batches(spark, scratch):
    job = IdleStateJob(root=scratch, states=[rating_state(20_000)], view_prefix="between_", keep=F.col("business") != "Z")
    job(events_at(spark, [(0, "J"), (16_000, "K"), (16_000, "Z")]), 0)
    job(events_at(spark, [(32_000, "L")]), 1)
    # J is live after the batch at 16 s, not at 24 s; the window reaches back to 16 s.
    window = final_version(spark, scratch, "ratings_window")
    assert {r["business"] for r in window.collect()} == {"J", "K", "L", "Z"}
    assert {r["business"] for r in spark.table("global_temp.between_rating_window").collect()} == {"J", "K", "L"}
    job(events_at(spark, [(40_000, "L")]), 2)
    assert {r["business"] for r in final_version(spark, scratch, "ratings_window").collect()} == {"K", "L", "Z"}


def test_expiry_audit_counts_rows_before_the_last_restart(spark):
    rows = [(0, "A", "5.0"), (0, "A", "x"), (TTL, "A", "5.0"), (2 * TTL + STEP, "A", "1.0"), (0, "B", "5.0")]
    df = spark.createDataFrame(rows, "clock bigint, business string, stars string").withColumn("timestamp_hour", F.lit(0))
    got = {r["business"]: tuple(r)[2:] for r in expiry.rating_expiry_audit(df, TTL).collect()}
    assert got == {"A": (4, 2, 3, TTL + STEP), "B": (1, 1, 0, 0)}
    assert idle.DEFAULT_TTL_MS == 36_000_000


def test_a_task_sorts_its_slices_once(spark):
    """Each further sort holds all rows of the task once more."""
    rows = spark.createDataFrame(made_up_clocks(0), "clock bigint, business string, stars string")
    history = expiry.window_history(rows.withColumn("timestamp_hour", F.lit(HOUR0)), 0, 80_000, TTL)
    plan = history._jdf.queryExecution().sparkPlan().toString()
    prepared = history._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Window ") > 1
    assert prepared.count("Sort [") == 1
