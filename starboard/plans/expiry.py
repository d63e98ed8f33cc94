"""Jobs that look back at what idle expiry and the sliding window did."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starboard.operators import expiry, idle
from starboard.plans.reviews import load_events, load_reviews
from starboard.schemas import RATING_COLUMNS


def _clocked_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_reviews(spark, tables_dir, keep=("arrival_ts",)).withColumn("clock", idle.slice_clock())


def rating_expiry_audit_job(spark: SparkSession, tables_dir: str, ttl_ms: int = idle.DEFAULT_TTL_MS) -> DataFrame:
    """Per business and hour, the reviews that the live star counts forgot
    because a key idle for more than ``ttl_ms`` restarts from zero."""
    return expiry.rating_expiry_audit(_clocked_reviews(spark, tables_dir), ttl_ms)


def stream_window_history_job(spark: SparkSession, tables_dir: str, ttl_ms: int = idle.DEFAULT_TTL_MS,
                              window_ms: int = 24_000) -> DataFrame:
    """The 24-second window table after every 8-second batch, as stretches of
    batches in which a key's counts stay the same."""
    clock = idle.slice_clock()
    ends = load_events(spark, tables_dir).agg(F.min(clock).alias("first"), F.max(clock).alias("last")).first()
    first, last = ends["first"] or 0, ends["last"] or 0
    return expiry.window_history(_clocked_reviews(spark, tables_dir), first, last, ttl_ms, window_ms).select(
        "batch_id", "last_batch_id", "window_end", *RATING_COLUMNS
    )
