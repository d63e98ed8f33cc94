"""What idle expiry does to star counts over time: restarts and window history.

Rows are first aggregated per (key, clock), so a key costs at most one row per
8-second slice however many reviews a slice holds.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starboard.operators.idle import DEFAULT_TTL_MS, SLICE_MS
from starboard.operators.ratings import star_count_aggs
from starboard.schemas import RATING_COLUMNS, RATING_KEY, STAR_COUNT_COLUMNS


def slice_runs(rows: DataFrame, ttl_ms: int = DEFAULT_TTL_MS) -> DataFrame:
    """Rows per (business, hour, clock) with their star counts, the ``idle`` ms
    since the key's previous clock and the number of its ``run``: a new run
    starts after more than ``ttl_ms``."""
    slices = rows.groupBy(*RATING_KEY, "clock").agg(F.count(F.lit(1)).alias("n"), *star_count_aggs())
    by_clock = Window.partitionBy(*RATING_KEY).orderBy("clock")
    idle = F.col("clock") - F.lag("clock").over(by_clock)
    slices = slices.withColumn("idle", F.coalesce(idle, F.lit(0)))
    return slices.withColumn("run", F.count_if(F.col("idle") > ttl_ms).over(by_clock))


def rating_expiry_audit(rows: DataFrame, ttl_ms: int = DEFAULT_TTL_MS) -> DataFrame:
    """Per (business, hour): reviews, runs, the reviews forgotten by restarts
    (all before the last run) and the longest idle time."""
    runs = slice_runs(rows, ttl_ms).groupBy(*RATING_KEY, "run").agg(F.sum("n").alias("n"), F.max("idle").alias("idle"))
    return runs.groupBy(*RATING_KEY).agg(
        F.sum("n").alias("reviews"),
        F.count(F.lit(1)).alias("runs"),
        (F.sum("n") - F.max_by("n", "run")).alias("lost_reviews"),
        F.max("idle").alias("longest_idle_ms"),
    )


def window_history(
    rows: DataFrame,
    first_clock: int,
    last_clock: int,
    ttl_ms: int = DEFAULT_TTL_MS,
    length_ms: int = 24_000,
    slide_ms: int = SLICE_MS,
) -> DataFrame:
    """The sliding-window table after every batch from ``first_clock`` to
    ``last_clock``, as stretches of batches in which a key's counts stay equal.

    A count holds from its slice until the key's next slice.  Without one it
    stays live for ``ttl_ms`` and in the window for its other batches after that.

    Every step reads the slices of a key in the order of their clocks, so a
    task sorts its rows once and holds them once.
    """
    by_clock = Window.partitionBy(*RATING_KEY).orderBy("clock")
    so_far = by_clock.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lingers = ttl_ms // slide_ms * slide_ms + (max(1, length_ms // slide_ms) - 1) * slide_ms
    until = F.least(F.lead("clock").over(by_clock) - slide_ms, F.col("clock") + lingers, F.lit(last_clock))
    totals = slice_runs(rows, ttl_ms).select(
        *RATING_KEY, "clock", "idle", until.alias("until"), *STAR_COUNT_COLUMNS,
        *[F.sum(c).over(so_far).alias(f"total_{c}") for c in STAR_COUNT_COLUMNS],
    )

    def in_run(c: str):
        """The total less what it was when the run began; totals never fall, so the highest is the latest."""
        before = F.max(F.when(F.col("idle") > ttl_ms, F.col(f"total_{c}") - F.col(c))).over(so_far)
        return (F.col(f"total_{c}") - F.coalesce(before, F.lit(0))).alias(c)

    held = totals.select(*RATING_KEY, "clock", "until", *[in_run(c) for c in STAR_COUNT_COLUMNS])
    follows = F.lag("until").over(by_clock) == F.col("clock") - slide_ms
    for c in STAR_COUNT_COLUMNS:
        follows &= F.lag(c).over(by_clock) == F.col(c)
    held = held.withColumn("starts", ~F.coalesce(follows, F.lit(False)))
    # A stretch is told by its last slice, which knows where the stretch began.
    stretches = held.select(
        *RATING_COLUMNS,
        "until",
        F.max(F.when(F.col("starts"), F.col("clock"))).over(so_far).alias("clock"),
        F.lead("starts", 1, True).over(by_clock).alias("ends"),
    ).filter("ends")

    def batch(clock: str):
        return F.floor((F.col(clock) - F.lit(first_clock)) / F.lit(slide_ms)).cast("bigint")

    return stretches.select(
        batch("clock").alias("batch_id"),
        batch("until").alias("last_batch_id"),
        (F.col("clock") + slide_ms).alias("window_end"),
        *RATING_COLUMNS,
    )
