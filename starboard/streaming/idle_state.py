"""Idle-expiry state merged micro-batch by micro-batch, versioned by batch id.

Reviewer sketches merge only inside Spark's JVM, which its Python keyed state
can't reach, so this state lives in Parquet tables under the job's folder:
batch n reads version n-1, merges its rows (``operators.idle``), and
overwrites version n.  A retried batch rewrites the same version, so it is
never counted twice; the stream's own checkpoint says which batches are done.
Star counts live in Spark's keyed state instead (``keyed_state``).
"""

import json
import logging
import posixpath
import time
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starboard import fs
from starboard.operators import idle
from starboard.operators.parse import classify_lines, decoded_lines, reviews_from_classified
from starboard.operators.ratings import leaderboard_lines, ranked
from starboard.operators.sketches import DEFAULT_LG_K, top_unique_reviewers
from starboard.schemas import RATING_COLUMNS, RATING_KEY
from starboard.sinks.report import FIVE_STAR_TITLE, REVIEWER_TITLE, print_report
from starboard.sinks.views import publish_view
from starboard.streaming.runner import write_batch

log = logging.getLogger("starboard.stream")


class VersionedTables:
    """Tables written once per batch id under ``root/name/v=<batch id>``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, name: str, version: int) -> str:
        return posixpath.join(self.root, name, f"v={version:012d}")

    def committed(self, name: str, version: int) -> bool:
        return fs.exists(self.spark, posixpath.join(self.path(name, version), "_SUCCESS"))

    def versions(self, name: str) -> list[int]:
        out = []
        for d in fs.list_dirs(self.spark, posixpath.join(self.root, name)):
            base = d.rstrip("/").rsplit("/", 1)[-1]
            if base.startswith("v="):
                out.append(int(base[2:]))
        return sorted(out)

    def latest_before(self, name: str, version: int) -> int | None:
        done = [v for v in self.versions(name) if v < version and self.committed(name, v)]
        return done[-1] if done else None

    def read(self, name: str, version: int) -> DataFrame:
        return self.spark.read.parquet(self.path(name, version))

    def write(self, name: str, version: int, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(self.path(name, version))

    def drop(self, name: str, version: int) -> None:
        fs.delete(self.spark, self.path(name, version))


@dataclass
class IdleState:
    """One keyed state with idle expiry (and its sliding-window table)."""

    name: str
    keys: list
    measure: idle.Measure
    ttl_ms: int = idle.DEFAULT_TTL_MS
    window_ms: int | None = 24_000
    slide_ms: int = idle.SLICE_MS

    def advance(self, tables: VersionedTables, rows: DataFrame, batch_id: int, clock: int,
                prev_version: int | None, prev_clock: int | None) -> tuple[DataFrame, DataFrame]:
        """Merge the batch into the previous version; write and return the
        new state and window table.  The batch's block entries are built
        once and serve the state and every window snapshot."""
        prev = tables.read(self.name, prev_version) if prev_version is not None else None
        if self.window_ms is None:
            state = idle.advance_state(prev, rows, self.keys, self.measure, clock, self.ttl_ms)
            tables.write(self.name, batch_id, state)
            return tables.read(self.name, batch_id), None
        prev_window = tables.read(self.name + "_window", prev_version) if prev_version is not None else None
        clocks = idle.window_clocks(clock, self.window_ms, self.slide_ms)
        fresh = [c for c in clocks if prev_clock is None or c > prev_clock] or [clock]
        entries = idle.batch_entries(prev, rows, self.keys, self.measure, fresh, self.ttl_ms).persist()
        state = idle.state_at(entries, self.keys, self.measure, clock, self.ttl_ms)
        window = idle.window_from_entries(entries, self.keys, self.measure, fresh, clocks[0], prev_window,
                                          self.ttl_ms)
        tables.write(self.name, batch_id, state)
        tables.write(self.name + "_window", batch_id, window)
        entries.unpersist()
        return tables.read(self.name, batch_id), tables.read(self.name + "_window", batch_id)


def rating_state(ttl_ms: int = idle.DEFAULT_TTL_MS, **kw) -> IdleState:
    return IdleState("ratings", list(RATING_KEY), idle.STAR_COUNTS, ttl_ms, **kw)


def reviewer_state(ttl_ms: int = idle.DEFAULT_TTL_MS, lg_k: int = DEFAULT_LG_K, **kw) -> IdleState:
    return IdleState("reviewers", ["business"], idle.reviewer_sketches(lg_k), ttl_ms, **kw)


@dataclass
class IdleStateJob:
    """The per-batch work of a stream with idle-expiry state.

    For each micro-batch: count the raw lines, parse, give every row its
    clock (``clock``, by default the start of its 8-second arrival slice),
    merge into each state, write the versions, then publish and report.
    The batch's clock is the latest row clock, never earlier than the
    previous batch's.
    """

    root: str
    states: list
    clock: object = None
    view_prefix: str | None = None
    keep: Column | None = None
    print_reports: bool = False
    out: object = print
    batch_log: list = field(default_factory=list)
    query: object = None
    keep_versions: int = 3
    written: list = field(default_factory=list)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        tables = VersionedTables(spark, self.root)
        clock_col = self.clock if self.clock is not None else idle.slice_clock("arrival_ts")
        # One stored copy of the parsed fields serves the raw line count, the
        # clock and every state.
        lines = classify_lines(decoded_lines(batch.withColumn("clock", clock_col)))
        lines = lines.select("clock", "fields", "ts_ms", "reason").persist()
        stats = lines.agg(F.count(F.lit(1)).alias("n"), F.max("clock").alias("c")).first()
        received_ms = int(time.time() * 1000)
        total = int(stats["n"])
        msg = f"batch {batch_id}: received_ms={received_ms} lines={total}"
        log.info(msg)
        if self.print_reports:
            self.out(msg)
        self.batch_log.append((batch_id, received_ms, total))
        write_batch(
            spark.createDataFrame([(batch_id, received_ms, total)],
                                  "batch_id bigint, received_ms bigint, total_reviews bigint"),
            posixpath.join(self.root, "batch_counts"), batch_id,
        )
        rows = reviews_from_classified(lines, keep=("clock",))
        meta = tables.latest_before("meta", batch_id)
        prev_clock = None
        if meta is not None:
            prev_clock = json.loads(tables.read("meta", meta).first()["json"])["clock"]
        clock = stats["c"] if stats["c"] is not None else prev_clock
        if clock is None:
            lines.unpersist()
            return
        clock = int(clock if prev_clock is None else max(clock, prev_clock))
        results = {}
        for st in self.states:
            results[st.name] = st.advance(tables, rows, batch_id, clock, meta, prev_clock)
        tables.write("meta", batch_id, spark.createDataFrame([(json.dumps({"clock": clock}),)], "json string"))
        lines.unpersist()
        self.publish(results, clock)
        self.prune(tables, batch_id)

    def prune(self, tables: VersionedTables, batch_id: int) -> None:
        """Remove versions this job wrote earlier in the same run, keeping the
        newest ``keep_versions``; versions from other runs are left alone."""
        names = ["meta"] + [st.name for st in self.states] + [
            st.name + "_window" for st in self.states if st.window_ms is not None
        ]
        self.written.append(batch_id)
        while len(self.written) > self.keep_versions:
            old = self.written.pop(0)
            for name in names:
                tables.drop(name, old)

    def publish(self, results: dict, clock: int) -> None:
        if "ratings" in results:
            state, window = results["ratings"]
            if self.view_prefix and window is not None:
                publish_view(window_table(window, clock, self.keep), f"{self.view_prefix}rating_window")
            if self.print_reports:
                print_report(leaderboard_lines(state), FIVE_STAR_TITLE, out=self.out)
        if "reviewers" in results:
            state, _ = results["reviewers"]
            if self.print_reports:
                reach = idle.estimate_state(state)
                top = ranked(top_unique_reviewers(reach), [F.desc("unique_reviewers"), F.asc("business")])
                lines = top.select("rank", F.concat(F.lit("("), F.col("business"), F.lit(","),
                                                    F.col("unique_reviewers").cast("string"), F.lit(")")).alias("line"))
                print_report(lines, REVIEWER_TITLE, out=self.out)


def window_table(window: DataFrame, clock: int, keep=None, slide_ms: int = idle.SLICE_MS) -> DataFrame:
    """The published window table: window_end (last clock plus one slide),
    then the rating columns, filtered by the row predicate ``keep``."""
    out = window.select(F.lit(clock + slide_ms).cast("bigint").alias("window_end"), *RATING_COLUMNS)
    return out if keep is None else out.filter(keep)


def final_state(spark: SparkSession, root: str, state: IdleState) -> DataFrame:
    """The live state after the last completed batch; empty when no batch had rows."""
    found = final_version(spark, root, state.name)
    if found is not None:
        return found
    types = {"business": "string", "sketch": "binary"}
    return spark.createDataFrame([], ", ".join(f"{c} {types.get(c, 'bigint')}"
                                               for c in [*state.keys, *state.measure.columns, "last_seen"]))


def final_version(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """The state written by the last completed batch."""
    tables = VersionedTables(spark, root)
    v = tables.latest_before(name, 1 << 62)
    return None if v is None else tables.read(name, v)


def final_clock(spark: SparkSession, root: str) -> int | None:
    """The clock of the last completed batch."""
    meta = final_version(spark, root, "meta")
    return None if meta is None else json.loads(meta.first()["json"])["clock"]
