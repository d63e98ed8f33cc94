"""One-value-per-line dictionary files as (idx, value) tables.

Line positions are found without reading a file in one task: each row knows
its file and the start of its split; rows of one split are counted and
numbered in place, and a small table of per-split counts (one row per
split) gives each split's starting line.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Lower 33 bits of monotonically_increasing_id: the row's place in its partition.
_IN_PARTITION = (1 << 33) - 1


def read_dictionary(spark: SparkSession, path: str) -> DataFrame:
    """Columns idx (0-based line position in its file) and value.

    Order and repeated lines are kept.  A line ends at newline, carriage
    return or both, so a value's trailing carriage return is read as a line
    end, and a final empty line after the last newline is not a row.
    """
    rows = spark.read.format("text").load(path).select(
        F.make_valid_utf8(F.col("value")).alias("value"),
        F.input_file_name().alias("__file"),
        F.input_file_block_start().alias("__start"),
        F.monotonically_increasing_id().bitwiseAND(F.lit(_IN_PARTITION)).alias("__pos"),
    )
    splits = rows.groupBy("__file", "__start").agg(
        F.count(F.lit(1)).alias("__n"), F.min("__pos").alias("__first")
    )
    before = Window.partitionBy("__file").orderBy("__start").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select(
        "__file", "__start", "__first", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off")
    )
    n_splits = splits.count()
    side = F.broadcast(splits) if n_splits <= 1_000_000 else splits
    return rows.join(side, ["__file", "__start"]).select(
        (F.col("__off") + F.col("__pos") - F.col("__first")).cast("bigint").alias("idx"),
        "value",
    )
