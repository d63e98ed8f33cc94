"""Star counts in Spark's keyed state, where timers forget idle keys.

A key is a (business, hour).  Its counts belong to its current run: it is
forgotten after more than ``ttl_ms`` of clock without a review, and a later
review starts it from zero.  The clock is the start of a review's arrival
slice, so it is the collector's time and not the machine's.

All live hours of a business lie in one state value.  Tasks first reduce
their rows to one entry for each stretch of a key, so a popular business
sends a few entries from every task.  What the state holds is read back from
the stream's checkpoint, after the last batch or an earlier one.
"""

import posixpath
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from starboard.functions.text import hour_bucket, star_text
from starboard.operators import idle
from starboard.operators.parse import classify_lines, decoded_lines
from starboard.schemas import RATING_COLUMNS, STAR_COUNT_COLUMNS
from starboard.streaming.runner import ROCKS_DB, session_settings, start_reported

STATE = "ratings"
# Stands for rejected lines; a parsed review's business is never empty.
NO_BUSINESS = ""
# Collector files may land this much out of order; later ones are not counted.
LATENESS_MS = 24 * 60 * 60 * 1000

# Entries that a task holds before it joins them.
HELD_ENTRIES = 500_000
ENTRY = ["timestamp_hour", "first_clock", "last_clock", *STAR_COUNT_COLUMNS]
ENTRY_TYPES = ", ".join(f"{c} bigint" for c in ENTRY)


def join_stretches(entries: np.ndarray, ttl_ms: int) -> np.ndarray:
    """Add up entries of a key that are at most ``ttl_ms`` apart.

    Each row is a key's number, then the columns of ``ENTRY`` after the hour.
    The result is in order of keys and clocks.
    """
    if not len(entries):
        return entries
    entries = entries[np.lexsort([entries[:, 1], entries[:, 0]])]
    key, first, last = entries[:, 0], entries[:, 1], entries[:, 2]
    # Clocks of later keys are moved up, so one running maximum serves all keys.
    span = int(last.max() - first.min()) + 1
    lift = np.cumsum(np.concatenate([[0], key[1:] != key[:-1]])) * span
    reach = np.maximum.accumulate(last + lift)
    fresh = np.concatenate([[True], (key[1:] != key[:-1]) | ((first + lift)[1:] - reach[:-1] > ttl_ms)])
    begin = np.flatnonzero(fresh)
    return np.column_stack([
        key[begin], first[begin], np.maximum.reduceat(last, begin), np.add.reduceat(entries[:, 3:], begin, axis=0),
    ])


def review_stretches(reviews: DataFrame, ttl_ms: int) -> DataFrame:
    """Reviews (with ``clock``) as one entry for each stretch of a key within a task."""

    def joined(tables: list[pd.DataFrame]) -> pd.DataFrame:
        rows = pd.concat(tables, ignore_index=True)
        key = rows.groupby(["business", "timestamp_hour"], sort=False).ngroup()
        names = rows[["business", "timestamp_hour"]].drop_duplicates(ignore_index=True)
        runs = join_stretches(np.column_stack([key, rows[ENTRY[1:]].to_numpy()]), ttl_ms)
        return names.take(runs[:, 0]).reset_index(drop=True).join(pd.DataFrame(runs[:, 1:], columns=ENTRY[1:]))

    def reduce(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for rows in frames:
            counts = {c: (rows["stars"] == star_text(n)).astype("int64") for n, c in enumerate(STAR_COUNT_COLUMNS, 1)}
            held.append(rows[["business", "timestamp_hour"]].assign(first_clock=rows["clock"], last_clock=rows["clock"], **counts))
            if sum(map(len, held)) > HELD_ENTRIES:
                held = [joined(held)]
                if len(held[0]) > HELD_ENTRIES // 2:
                    yield timed(held.pop())
        if held:
            yield timed(joined(held))

    def timed(entries: pd.DataFrame) -> pd.DataFrame:
        return entries.assign(at=pd.to_datetime(entries["last_clock"], unit="ms", utc=True))

    rows = reviews.select("business", "timestamp_hour", "stars", "clock")
    return rows.mapInPandas(reduce, f"business string, {ENTRY_TYPES}, at timestamp")


class RatingRuns(StatefulProcessor):
    """Keeps each live hour's current run of one business."""

    def __init__(self, ttl_ms: int):
        self.ttl_ms = ttl_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.hours = handle.getValueState(STATE, ", ".join(f"{c} array<bigint>" for c in ENTRY))

    def _held(self) -> np.ndarray:
        found = self.hours.get() if self.hours.exists() else [[]] * len(ENTRY)
        return np.array(list(map(list, found)), np.int64).T

    def _keep(self, runs: np.ndarray) -> None:
        self.hours.update(tuple(runs.T.tolist()))

    def _wake(self, runs: np.ndarray) -> None:
        self.handle.registerTimer(int(runs[:, 2].min()) + self.ttl_ms + 1)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        held = self._held()
        runs = join_stretches(np.concatenate([held, *(r[ENTRY].to_numpy(np.int64) for r in rows)]), self.ttl_ms)
        # Of each hour only the latest run counts.
        runs = runs[np.append(runs[1:, 0] != runs[:-1, 0], True)]
        self._keep(runs)
        if not len(held):
            self._wake(runs)
        yield pd.DataFrame({"business": [key[0]], "hours": [len(runs)]})

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        held = self._held()
        live = held[held[:, 2] + self.ttl_ms >= timerValues.getCurrentWatermarkInMs()]
        if len(live):
            self._keep(live)
            self._wake(live)
        else:
            self.hours.clear()
        yield pd.DataFrame({"business": [key[0]], "hours": [len(live)]})

    def close(self) -> None:
        pass


def live_hours(events: DataFrame, ttl_ms: int = idle.DEFAULT_TTL_MS, clock: Column | None = None,
               lateness_ms: int = LATENESS_MS) -> DataFrame:
    """Keep star counts of streamed events; emits how many hours each changed business holds."""
    clock = idle.slice_clock("arrival_ts") if clock is None else clock
    lines = classify_lines(decoded_lines(events.withColumn("clock", clock)))
    # Rejected lines count for no business, but they move the clock.
    good = F.col("reason").isNull()
    reviews = lines.select(
        F.when(good, F.get("fields", F.lit(3))).otherwise(NO_BUSINESS).alias("business"),
        F.when(good, hour_bucket("ts_ms")).otherwise(0).alias("timestamp_hour"),
        F.when(good, F.get("fields", F.lit(1))).otherwise("").alias("stars"),
        "clock",
    )
    entries = review_stretches(reviews, ttl_ms).withWatermark("at", f"{lateness_ms} milliseconds")
    return entries.groupBy("business").transformWithStateInPandas(
        RatingRuns(ttl_ms), "business string, hours bigint", "Update", "EventTime"
    )


def run_ratings(spark: SparkSession, events: DataFrame, root: str, trigger: str | None = None,
                on_batch: Callable[[DataFrame], None] | None = None, **options) -> StreamingQuery:
    """Keep star counts of ``events`` in the state under ``root``.

    ``on_batch`` gets the state after each batch (see ``state_runs``).  Without
    ``trigger`` the stream drains what is available and ends before this returns.
    """

    def report(progress) -> None:
        if on_batch is not None:
            on_batch(state_runs(spark, root, progress.batchId))

    # Keyed state needs this store.
    with session_settings(spark, ROCKS_DB):
        writer = live_hours(events, **options).writeStream.outputMode("update").format("noop")
        return start_reported(spark, writer, posixpath.join(root, "checkpoint"), report, trigger)


def state_runs(spark: SparkSession, root: str, batch_id: int | None = None) -> DataFrame:
    """The state after a batch, by default the last: rating columns and ``last_clock``."""
    reader = spark.read.format("statestore").option("stateVarName", STATE)
    if batch_id is not None:
        reader = reader.option("batchId", batch_id)
    held = reader.load(posixpath.join(root, "checkpoint"))
    entry = F.explode(F.arrays_zip(*[F.col(f"value.{c}").alias(c) for c in ENTRY])).alias("e")
    return held.select("key.business", entry).select("business", *[f"e.{c}" for c in [*RATING_COLUMNS[1:], "last_clock"]])


def last_clock(runs: DataFrame) -> int:
    """The clock of the latest line that the state has seen; 0 without any."""
    return runs.agg(F.max("last_clock")).first()[0] or 0


def live_ratings(runs: DataFrame, ttl_ms: int = idle.DEFAULT_TTL_MS) -> DataFrame:
    """Star counts of the keys that are live at the state's clock."""
    live = (F.col("business") != NO_BUSINESS) & (F.col("last_clock") >= last_clock(runs) - ttl_ms)
    return runs.filter(live).select(*RATING_COLUMNS)


def ratings_in_window(runs: DataFrame, keep: Column | None = None, ttl_ms: int = idle.DEFAULT_TTL_MS,
                      window_ms: int = 24_000, slide_ms: int = idle.SLICE_MS) -> DataFrame:
    """Each key's latest live snapshot over the slices in the window.

    A key's counts stand still after its last review, so its latest snapshot
    holds what the state holds, if the key was live at any slice of the window.
    The window covers whole slices, the last one included.  Returns
    ``window_end`` (the last clock plus one slide) and the rating columns.
    """
    clock = last_clock(runs)
    first = clock - (max(1, window_ms // slide_ms) - 1) * slide_ms
    live = (F.col("business") != NO_BUSINESS) & (F.col("last_clock") >= first - ttl_ms)
    table = runs.filter(live).select(F.lit(clock + slide_ms).cast("bigint").alias("window_end"), *RATING_COLUMNS)
    return table if keep is None else table.filter(keep)
