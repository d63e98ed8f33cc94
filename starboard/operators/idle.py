"""Keyed running state that forgets a key after a stretch of idle clock.

Every row carries a ``clock``: the start of its 8-second arrival slice, or
any injected processing-time value.  A key idle for more than ``ttl_ms`` of
clock is dropped; a later row restarts it from zero; idle exactly ``ttl_ms``
stays live.  So a key's live state is the aggregate over its current *run*:
the rows after its last gap of more than ``ttl_ms``.

Rows are first aggregated per (key, block), where a block is ``ttl_ms`` of
clock.  Two clocks in one block are less than ``ttl_ms`` apart, so a gap
that breaks a run can only fall between blocks.  Finding runs then needs
only the block table, which holds at most one row per key per ``ttl_ms`` of
clock however many rows a key has: a popular key costs one map-side partial
aggregate, not one task holding all its rows.

The same functions serve a one-shot job over a whole table and a stream
that merges each micro-batch into the state of the previous one.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starboard.operators.ratings import star_count_aggs
from starboard.operators.sketches import DEFAULT_LG_K, reviewer_item, sketch_estimate
from starboard.schemas import STAR_COUNT_COLUMNS

# State expiry: 600 minutes of idle clock.
DEFAULT_TTL_MS = 600 * 60 * 1000
# Micro-batch slice: 8 seconds, aligned to the epoch.
SLICE_MS = 8_000


def slice_clock(arrival_ts="arrival_ts", slice_ms: int = SLICE_MS) -> Column:
    """Start (epoch ms) of the epoch-aligned arrival slice of each row."""
    col = F.col(arrival_ts) if isinstance(arrival_ts, str) else arrival_ts
    ms = F.unix_millis(col)
    return (F.floor(ms / F.lit(slice_ms)) * F.lit(slice_ms)).cast("bigint")


@dataclass(frozen=True)
class Measure:
    """How rows become a state value and how two state values combine."""

    columns: list
    row_aggs: callable
    merge_aggs: callable


def _sum_merge() -> list[Column]:
    return [F.sum(c).cast("bigint").alias(c) for c in STAR_COUNT_COLUMNS]


STAR_COUNTS = Measure(STAR_COUNT_COLUMNS, star_count_aggs, _sum_merge)


def reviewer_sketches(lg_k: int = DEFAULT_LG_K) -> Measure:
    return Measure(
        ["sketch"],
        lambda: [F.hll_sketch_agg(reviewer_item(), lg_k).alias("sketch")],
        lambda: [F.hll_union_agg("sketch").alias("sketch")],
    )


def _block(clock: Column, ttl_ms: int) -> Column:
    return F.floor(clock / F.lit(ttl_ms)).cast("bigint")


def block_entries(
    rows: DataFrame,
    keys: list[str],
    measure: Measure,
    ttl_ms: int = DEFAULT_TTL_MS,
    clock: str = "clock",
    tail_after: int | None = None,
) -> DataFrame:
    """Aggregate rows per (key, block).  Rows with a clock after ``tail_after``
    keep their own clock in ``tail`` so that state at an earlier clock can
    still be told apart; all others have ``tail`` NULL."""
    c = F.col(clock)
    tail = F.lit(None).cast("bigint") if tail_after is None else F.when(c > F.lit(tail_after), c)
    return (
        rows.withColumn("blk", _block(c, ttl_ms))
        .withColumn("tail", tail)
        .groupBy(*keys, "blk", "tail")
        .agg(F.min(c).alias("min_clock"), F.max(c).alias("max_clock"), *measure.row_aggs())
    )


def state_entries(state: DataFrame, keys: list[str], measure: Measure, ttl_ms: int = DEFAULT_TTL_MS) -> DataFrame:
    """A stored state (keys, measure, last_seen) as block entries at its last_seen."""
    return state.select(
        *keys,
        _block(F.col("last_seen"), ttl_ms).alias("blk"),
        F.lit(None).cast("bigint").alias("tail"),
        F.col("last_seen").alias("min_clock"),
        F.col("last_seen").alias("max_clock"),
        *measure.columns,
    )


def states_at(
    entries: DataFrame,
    keys: list[str],
    measure: Measure,
    clocks: list[int],
    ttl_ms: int = DEFAULT_TTL_MS,
) -> DataFrame:
    """Live state after the batch at each of ``clocks`` in one pass: keys,
    measure, last_seen and ``snap_clock``.

    Every entry is repeated once per clock it belongs to (entries whose
    ``tail`` clock is later than a clock are left out of that clock), so all
    clocks share one aggregation, one window and one shuffle.
    """
    snap = F.col("snap_clock")
    e = (
        entries.withColumn("snap_clock", F.explode(F.array(*[F.lit(c).cast("bigint") for c in clocks])))
        .filter(F.col("tail").isNull() | (F.col("tail") <= snap))
        .groupBy("snap_clock", *keys, "blk")
        .agg(F.min("min_clock").alias("min_clock"), F.max("max_clock").alias("max_clock"), *measure.merge_aggs())
    )
    by_key = Window.partitionBy("snap_clock", *keys)
    prev_max = F.lag("max_clock").over(by_key.orderBy("blk"))
    breaks = prev_max.isNull() | (F.col("min_clock") - prev_max > F.lit(ttl_ms))
    e = e.withColumn("brk", breaks)
    e = e.withColumn("run_blk", F.max(F.when(F.col("brk"), F.col("blk"))).over(by_key))
    current = (
        e.filter(F.col("blk") >= F.col("run_blk"))
        .groupBy("snap_clock", *keys)
        .agg(*measure.merge_aggs(), F.max("max_clock").alias("last_seen"))
    )
    return current.filter(snap - F.col("last_seen") <= F.lit(ttl_ms))


def state_at(
    entries: DataFrame,
    keys: list[str],
    measure: Measure,
    at_clock,
    ttl_ms: int = DEFAULT_TTL_MS,
) -> DataFrame:
    """Live state after the batch at ``at_clock``: keys, measure, last_seen.

    Entries whose ``tail`` clock is later than ``at_clock`` are left out.
    """
    return states_at(entries, keys, measure, [at_clock], ttl_ms).drop("snap_clock")


def advance_state(
    previous: DataFrame | None,
    rows: DataFrame,
    keys: list[str],
    measure: Measure,
    at_clock: int,
    ttl_ms: int = DEFAULT_TTL_MS,
    clock: str = "clock",
) -> DataFrame:
    """Merge a batch of rows (clocks up to ``at_clock``) into ``previous``."""
    entries = block_entries(rows, keys, measure, ttl_ms, clock)
    if previous is not None:
        entries = entries.unionByName(state_entries(previous, keys, measure, ttl_ms))
    return state_at(entries, keys, measure, at_clock, ttl_ms)


def window_clocks(last_clock: int, length_ms: int, slide_ms: int) -> list[int]:
    """Batch clocks covered by a window of ``length_ms`` ending after
    ``last_clock``; the length is rounded down to whole slides."""
    n = max(1, length_ms // slide_ms)
    return [last_clock - i * slide_ms for i in range(n - 1, -1, -1)]


def batch_entries(
    previous: DataFrame | None,
    rows: DataFrame,
    keys: list[str],
    measure: Measure,
    clocks: list[int],
    ttl_ms: int = DEFAULT_TTL_MS,
    clock: str = "clock",
) -> DataFrame:
    """Block entries of a batch merged with the previous state, with rows
    after the earliest of ``clocks`` kept apart by their own clock, so that
    the state at any of ``clocks`` can be read from one table."""
    tail_after = min(clocks) if len(clocks) > 1 else None
    entries = block_entries(rows, keys, measure, ttl_ms, clock, tail_after=tail_after)
    if previous is not None:
        entries = entries.unionByName(state_entries(previous, keys, measure, ttl_ms))
    return entries


def window_from_entries(
    entries: DataFrame,
    keys: list[str],
    measure: Measure,
    fresh_clocks: list[int],
    first_clock: int,
    previous_window: DataFrame | None = None,
    ttl_ms: int = DEFAULT_TTL_MS,
) -> DataFrame:
    """Each key's latest live snapshot: snapshots at ``fresh_clocks`` come from
    ``entries``; older ones (at or after ``first_clock``) from
    ``previous_window``.  Returns keys, measure, last_seen, snap_clock."""
    columns = [*keys, *measure.columns, "last_seen", "snap_clock"]
    snaps = states_at(entries, keys, measure, fresh_clocks, ttl_ms).select(*columns)
    if previous_window is not None:
        older = F.col("snap_clock").between(F.lit(first_clock), F.lit(min(fresh_clocks) - 1))
        snaps = snaps.unionByName(previous_window.filter(older).select(*columns))
    value = F.struct(*measure.columns, "last_seen", "snap_clock")
    latest = snaps.groupBy(*keys).agg(F.max_by(value, F.col("snap_clock")).alias("v"))
    return latest.select(*keys, *[F.col("v." + c).alias(c) for c in measure.columns + ["last_seen", "snap_clock"]])


def latest_in_window(
    previous: DataFrame | None,
    rows: DataFrame,
    keys: list[str],
    measure: Measure,
    last_clock: int,
    previous_clock: int | None = None,
    previous_window: DataFrame | None = None,
    ttl_ms: int = DEFAULT_TTL_MS,
    length_ms: int = 24_000,
    slide_ms: int = SLICE_MS,
    clock: str = "clock",
) -> DataFrame:
    """Each key's latest live snapshot over the batches in the window.

    Snapshots at clocks after ``previous_clock`` are computed exactly from
    ``previous`` plus this batch's rows up to each clock; older ones come from
    ``previous_window``, whose rows carry their ``snap_clock``.  Returns keys,
    measure, last_seen, snap_clock.
    """
    clocks = window_clocks(last_clock, length_ms, slide_ms)
    fresh = [c for c in clocks if previous_clock is None or c > previous_clock] or [last_clock]
    entries = batch_entries(previous, rows, keys, measure, fresh, ttl_ms, clock)
    return window_from_entries(entries, keys, measure, fresh, clocks[0], previous_window, ttl_ms)


def estimate_state(state: DataFrame, keys=("business",)) -> DataFrame:
    """Reviewer-sketch state as estimates: keys, unique_reviewers."""
    return state.select(*keys, sketch_estimate("sketch").alias("unique_reviewers"))
