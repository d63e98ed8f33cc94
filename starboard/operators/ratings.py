"""Star counts per business and hour, and the rankings built on them."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starboard.functions.text import hour_label, star_text
from starboard.schemas import RATING_COLUMNS, RATING_KEY, STAR_COUNT_COLUMNS


def star_count_aggs() -> list[Column]:
    """``count_if(stars = 'n.0')`` for n = 1..5, named like a Rating row.

    Other star texts ('5', '4.5', 'nan', ...) still form the group, with zeros.
    """
    return [
        F.count_if(F.col("stars") == F.lit(star_text(n))).alias(name)
        for n, name in enumerate(STAR_COUNT_COLUMNS, start=1)
    ]


def rating_histogram(reviews: DataFrame, keys=tuple(RATING_KEY)) -> DataFrame:
    """Count each of the five star values per ``keys`` (business and hour).

    One hash aggregate with a map-side partial step: a hot business is
    reduced to one row per task before the shuffle.
    """
    return reviews.groupBy(*keys).agg(*star_count_aggs())


def leaderboard_order() -> list[Column]:
    """Five-star count descending, then business and hour ascending.

    Spark compares strings by their UTF-8 bytes.
    """
    return [F.desc("five_star_count"), F.asc("business"), F.asc("timestamp_hour")]


def top_five_star(ratings: DataFrame, k: int = 3) -> DataFrame:
    """The first ``k`` (business, hour) rows by five-star count over all rows.

    Not per hour: a business can repeat.  Planned as TakeOrderedAndProject,
    so each task ships at most k rows.
    """
    return ratings.select(*RATING_COLUMNS).orderBy(*leaderboard_order()).limit(k)


def dashboard_top_ratings(ratings: DataFrame, k: int = 10, time_zone: str = "UTC") -> DataFrame:
    """Top ``k`` business-hours with a readable hour label, for a dashboard."""
    top = top_five_star(ratings, k)
    return top.select(
        hour_label("timestamp_hour", time_zone).alias("timestamphour"),
        "business",
        *STAR_COUNT_COLUMNS,
    )


def ranked(top: DataFrame, order: list[Column]) -> DataFrame:
    """Number the rows of an already limited top-k table from 1.

    The window has no partition, which is safe only because ``top`` holds at
    most k rows.
    """
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def leaderboard_lines(ratings: DataFrame, k: int = 3) -> DataFrame:
    """Render the top-k five-star rows as ``(business,hour,c1,...,c5)`` lines."""
    top = ranked(top_five_star(ratings, k), leaderboard_order())
    parts = [F.col("business"), F.col("timestamp_hour").cast("string")] + [
        F.col(c).cast("string") for c in STAR_COUNT_COLUMNS
    ]
    line = F.concat(F.lit("("), F.concat_ws(",", *parts), F.lit(")"))
    return top.select("rank", line.alias("line"))


def business_hour_series(ratings: DataFrame, business: str) -> DataFrame:
    """The hourly star-count series of one business, ordered by hour."""
    return (
        ratings.filter(F.col("business") == F.lit(business))
        .select(*RATING_COLUMNS)
        .orderBy("timestamp_hour")
    )


def top_k_per_group(ratings: DataFrame, group_cols: list[str], k: int = 3) -> DataFrame:
    """The first ``k`` rows of each group in leaderboard order, with ``rank``.

    ``row_number() <= k`` lets Spark insert a partial group limit before the
    shuffle, so each task sends at most k rows per group, however large.
    """
    w = Window.partitionBy(*group_cols).orderBy(*leaderboard_order())
    return ratings.withColumn("rank", F.row_number().over(w).cast("bigint")).filter(F.col("rank") <= k)


def rating_summary(ratings: DataFrame, keys: list[str]) -> DataFrame:
    """Counts summed per ``keys`` with the number of counted reviews and their
    mean stars (NULL when none is counted)."""
    sums = ratings.groupBy(*keys).agg(*[F.sum(c).cast("bigint").alias(c) for c in STAR_COUNT_COLUMNS])
    counted = sum((F.col(c) for c in STAR_COUNT_COLUMNS), F.lit(0))
    weighted = sum((F.col(c) * F.lit(n) for n, c in enumerate(STAR_COUNT_COLUMNS, start=1)), F.lit(0))
    return sums.withColumn("counted_reviews", counted.cast("bigint")).withColumn(
        "mean_stars",
        F.when(F.col("counted_reviews") > 0, weighted.cast("double") / F.col("counted_reviews").cast("double")),
    )
