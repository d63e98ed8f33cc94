"""Running sums that do not put a whole group into one task.

A plain ``sum(...).over(Window.partitionBy(g).orderBy(o))`` sorts and scans
every row of a group in a single task, which stalls on a group that holds a
large share of the data.  Here the order column is cut into blocks: each
block is summed in its own task, the per-block totals (a small table) get
their own running sum, and every row adds its block's offset.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 1 << 20


def blocked_running_sum(
    df: DataFrame,
    group_cols: list[str],
    order_col: str,
    value_col: str,
    out_col: str,
    inclusive: bool = True,
    block: int = DEFAULT_BLOCK,
    tie_cols: tuple = (),
) -> DataFrame:
    """Add ``out_col``: the running sum of ``value_col`` within ``group_cols``
    in ``order_col`` order (ties broken by ``tie_cols``), including the row
    itself when ``inclusive``.

    ``order_col`` must be a non-negative BIGINT; its blocks of ``block``
    consecutive values are the units of parallel work.
    """
    blk = "__block"
    with_blk = df.withColumn(blk, F.floor(F.col(order_col) / F.lit(block)).cast("bigint"))
    end = Window.currentRow if inclusive else -1
    in_block = Window.partitionBy(*group_cols, blk).orderBy(order_col, *tie_cols).rowsBetween(
        Window.unboundedPreceding, end
    )
    local = with_blk.withColumn("__local", F.coalesce(F.sum(value_col).over(in_block), F.lit(0)))
    totals = with_blk.groupBy(*group_cols, blk).agg(F.sum(value_col).alias("__total"))
    before = Window.partitionBy(*group_cols).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *group_cols, blk, F.coalesce(F.sum("__total").over(before), F.lit(0)).alias("__offset")
    )
    # Every block has an offset; an outer join adds no condition to one side
    # alone, so both can share one read of the input.
    return (
        local.join(offsets, on=[*group_cols, blk], how="left")
        .withColumn(out_col, (F.col("__local") + F.col("__offset")).cast("bigint"))
        .drop(blk, "__local", "__offset")
    )


def explode_copies(df: DataFrame, copies_col: str, out_col: str, spread_cols: list[str],
                   chunk: int = 1 << 16) -> DataFrame:
    """One row per copy: ``out_col`` runs 0..copies-1.

    Every row is cut into chunks of at most ``chunk`` copies and the chunk
    rows are hashed across tasks by ``spread_cols`` and the chunk number
    before they expand, so a row standing for a huge number of identical
    copies is expanded by many tasks, not one.
    """
    c = F.col(copies_col)
    chunks = df.withColumn(
        "__chunk", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((c - 1) / F.lit(chunk)).cast("bigint")))
    )
    chunks = chunks.withColumn("__start", F.col("__chunk") * F.lit(chunk)).withColumn(
        "__len", F.least(F.lit(chunk).cast("bigint"), c - F.col("__start"))
    )
    return chunks.repartition(*spread_cols, "__chunk").withColumn(
        out_col, F.explode(F.sequence(F.col("__start"), F.col("__start") + F.col("__len") - 1))
    ).drop("__chunk", "__start", "__len")
