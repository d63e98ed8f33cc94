"""Ranking helpers for small leaderboard tables."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_board_rank(boards: DataFrame) -> DataFrame:
    """Rank rows 1..k within each board by value, then business and hour.

    Only for tables already cut to k rows per board.
    """
    w = Window.partitionBy("board").orderBy(F.desc("value"), "business", "timestamp_hour")
    return boards.select(
        "board", F.row_number().over(w).cast("bigint").alias("rank"), "business", "timestamp_hour", "value"
    )
