"""Data-quality profiles of the landed events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starboard.operators.idle import DEFAULT_TTL_MS
from starboard.operators.parse import (
    COUNTED_STARS,
    REASON_ARITY,
    REASON_TIME,
    classify_lines,
    decoded_lines,
)
from starboard.functions.text import MS_PER_HOUR


def parse_outcome_counts(events: DataFrame) -> DataFrame:
    """Per UTC arrival hour: raw lines, accepted reviews, each rejection
    reason, and accepted reviews whose stars text is not counted."""
    c = classify_lines(decoded_lines(events))
    reason = F.col("reason")
    stars = F.get(F.col("fields"), 1)
    # Truncated on the epoch, so the hour is the UTC hour whatever the session zone.
    ms = F.unix_millis("arrival_ts")
    arrival_hour = F.timestamp_millis(ms - ms % F.lit(MS_PER_HOUR))
    return c.groupBy(arrival_hour.alias("arrival_hour")).agg(
        F.count(F.lit(1)).alias("raw_lines"),
        F.count_if(reason.isNull()).alias("accepted"),
        F.count_if(reason == F.lit(REASON_ARITY)).alias("rejected_arity"),
        F.count_if(reason == F.lit(REASON_TIME)).alias("rejected_time"),
        F.count_if(reason.isNull() & ~stars.isin(*COUNTED_STARS)).alias("uncounted_stars"),
    )


def late_arrival_profile(reviews: DataFrame, ttl_ms: int = DEFAULT_TTL_MS) -> DataFrame:
    """Per event hour: reviews, reviews arriving more than ``ttl_ms`` after
    the hour ends (too late for idle state), reviews stamped after they
    arrived, and the largest arrival delay (may be negative).

    ``reviews`` needs ts_ms, timestamp_hour and arrival_ts.  Sums that could
    overflow on extreme times are computed with ``try_`` arithmetic.
    """
    arrival_ms = F.unix_millis("arrival_ts")
    limit = F.try_add(F.col("timestamp_hour"), F.lit(MS_PER_HOUR + ttl_ms))
    delay = F.try_subtract(arrival_ms, F.col("ts_ms"))
    return reviews.groupBy("timestamp_hour").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(arrival_ms > limit).alias("late_reviews"),
        F.count_if(F.col("ts_ms") > arrival_ms).alias("future_reviews"),
        F.max(delay).alias("max_delay_ms"),
    )
