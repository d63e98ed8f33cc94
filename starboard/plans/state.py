"""A stored star-count state table merged with new batches by key."""

import datetime as dt
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starboard.operators.ratings import star_count_aggs
from starboard.plans.reviews import load_reviews
from starboard.schemas import RATING_KEY, STAR_COUNT_COLUMNS
from starboard.session import new_work_dir

# Where the stored state ends and the new batch begins, by arrival time.
DEFAULT_CUT = dt.datetime(2026, 2, 16, 0, 0, tzinfo=dt.timezone.utc)

STATE_COLUMNS = [*RATING_KEY, *STAR_COUNT_COLUMNS, "last_seen"]


def batch_state(reviews: DataFrame) -> DataFrame:
    """Star counts and latest arrival per (business, hour) of a batch."""
    return reviews.groupBy(*RATING_KEY).agg(*star_count_aggs(), F.max("arrival_ts").alias("last_seen"))


def upsert_state(state: DataFrame, batch: DataFrame) -> DataFrame:
    """Add the batch's counts to existing keys and insert new keys; last_seen
    is the later of the two."""
    both = state.select(*STATE_COLUMNS).unionByName(batch.select(*STATE_COLUMNS))
    return both.groupBy(*RATING_KEY).agg(
        *[F.sum(c).cast("bigint").alias(c) for c in STAR_COUNT_COLUMNS], F.max("last_seen").alias("last_seen")
    )


def state_path(root: str, batch_id: int) -> str:
    return posixpath.join(root, f"v={batch_id:012d}")


def apply_batch(spark: SparkSession, root: str, batch_id: int, batch: DataFrame) -> DataFrame:
    """Write version ``batch_id`` = version ``batch_id - 1`` merged with the
    batch.  Rerunning a batch id rewrites the same version from the same
    inputs, so it never counts twice."""
    out = state_path(root, batch_id)
    if batch_id == 0:
        merged = batch.select(*STATE_COLUMNS)
    else:
        merged = upsert_state(spark.read.parquet(state_path(root, batch_id - 1)), batch)
    merged.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def rating_state_upsert_job(
    spark: SparkSession, tables_dir: str, cut: dt.datetime = DEFAULT_CUT, root: str | None = None
) -> DataFrame:
    """Store the state of reviews arriving before ``cut`` as version 0, then
    merge the reviews at or after it as version 1."""
    root = root or new_work_dir(spark, "rating-state")
    reviews = load_reviews(spark, tables_dir, keep=("arrival_ts",))
    before = reviews.filter(F.col("arrival_ts") < F.lit(cut))
    after = reviews.filter(F.col("arrival_ts") >= F.lit(cut))
    apply_batch(spark, root, 0, batch_state(before))
    return apply_batch(spark, root, 1, batch_state(after))


