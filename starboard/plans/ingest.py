"""Jobs over the review dump and the collector's received posts."""

import posixpath
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starboard.functions.text import split_fields, stars_label
from starboard.functions.wire import decode_envelope, encode_line
from starboard.operators.feeder import feed_reviews
from starboard.operators.parse import filter_arity, parse_reviews, project_review_columns, sample_reviews
from starboard.operators.ratings import rating_histogram
from starboard.schemas import RATING_COLUMNS
from starboard.session import new_work_dir
from starboard.sinks.archive import (
    archive_rolled_chunks,
    partition_sizes,
    read_rolled_archive,
    write_rolled_archive,
)
from starboard.sources.events import read_posts, read_table


def now_ms() -> int:
    return int(time.time() * 1000)


def load_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "review_source")


def load_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_posts(spark, posixpath.join(tables_dir, "review_posts.parquet"))


def project_review_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three columns a feeder sends, in wire order."""
    return project_review_columns(load_source(spark, tables_dir))


def sample_reviews_job(spark: SparkSession, tables_dir: str, n: int = 2, seed: int = 0) -> DataFrame:
    """Exactly n source reviews drawn without replacement, reproducible by seed."""
    return sample_reviews(load_source(spark, tables_dir), n, seed).select(
        "review_id", "stars", "user_id", "business_id"
    )


def stars_label_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source stars as the text the analytics counts ('5.0')."""
    return load_source(spark, tables_dir).select("review_id", stars_label("stars").alias("stars_text"))


def source_lines(source: DataFrame, ts_ms: int) -> DataFrame:
    """Wire lines of source reviews stamped with one send time."""
    line = encode_line(F.lit(ts_ms).cast("bigint"), stars_label("stars"), "user_id", "business_id")
    return source.select("review_id", line.alias("value"))


def encode_lines_job(spark: SparkSession, tables_dir: str, ts_ms: int | None = None) -> DataFrame:
    """Wire lines of every source review; the send time defaults to now."""
    return source_lines(load_source(spark, tables_dir), now_ms() if ts_ms is None else ts_ms)


def source_replay_ratings_job(spark: SparkSession, tables_dir: str, ts_ms: int | None = None) -> DataFrame:
    """Replay the whole dump through the wire format and count its stars."""
    lines = source_lines(load_source(spark, tables_dir), now_ms() if ts_ms is None else ts_ms)
    return rating_histogram(parse_reviews(lines)).select(*RATING_COLUMNS)


def review_feeder_job(
    spark: SparkSession, tables_dir: str, ticks: int = 1000, seed: int = 0, start_ms: int = 0
) -> DataFrame:
    """Two sampled reviews per tick, as JSON envelopes of wire lines."""
    return feed_reviews(load_source(spark, tables_dir), ticks, seed, start_ms)


def decode_envelope_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per element of every received array payload."""
    return decode_envelope(load_posts(spark, tables_dir))


def posted_events(posts: DataFrame) -> DataFrame:
    """Events the collector makes of received posts: one per element of an
    array payload, arriving at the post's receipt time.  A missing or NULL
    body is an empty event."""
    events = decode_envelope(posts, keep=("post_id", "received_ts"))
    return events.select(
        "post_id",
        "pos",
        F.col("received_ts").alias("arrival_ts"),
        F.coalesce(F.col("body"), F.lit("")).alias("body"),
    )


def posts_to_ratings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Star counts from received payloads: unpack, parse, count."""
    events = decode_envelope(load_posts(spark, tables_dir)).filter(F.col("body").isNotNull())
    return rating_histogram(parse_reviews(events, value="body")).select(*RATING_COLUMNS)


def land_posts(spark: SparkSession, posts: DataFrame, out: str) -> str:
    """The collector's work on received posts: unpack them into events,
    archive every body by arrival day and minute in files of about 10,240
    bytes, and land every event for the analytics stream.  Returns the
    landing folder; the archive is ``out/archive`` and is made from the
    landed events, so both sides hold the same ones."""
    archive, landed = posixpath.join(out, "archive"), land_events(posts, posixpath.join(out, "events"))
    events = spark.read.parquet(landed)
    write_rolled_archive(archive_rolled_chunks(events, order_col="post_id", tie_cols=("pos",)), archive)
    return landed


def land_events(posts: DataFrame, landed: str) -> str:
    """Write the posts' events where the analytics stream reads them, numbered
    in scan order, with the post and position each came from."""
    posted_events(posts).select(
        F.monotonically_increasing_id().alias("event_seq"),
        "arrival_ts",
        F.col("body").cast("binary").alias("body"),
        "post_id",
        "pos",
    ).write.mode("append").parquet(landed)
    return landed


def collector_landed_events_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """The events that the collector lands for analytics, read back from
    where the analytics stream finds them; the raw archive holds the same."""
    out = out or new_work_dir(spark, "collector")
    landed = spark.read.parquet(land_posts(spark, load_posts(spark, tables_dir), out))
    return landed.select("post_id", "pos", "arrival_ts", F.col("body").cast("string").alias("body"))


def feeder_delivery_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per business, how much of the review dump reached the collector, and
    how many received events match no review of the dump.

    Both sides are counted per (stars, reviewer, business) before they meet,
    so repeated reviews and events never multiply each other.
    """
    events = decode_envelope(load_posts(spark, tables_dir)).filter(F.col("body").isNotNull())
    fields = filter_arity(events, "body").select(split_fields("body").alias("f"))
    sent = fields.select(*[F.get("f", F.lit(i)).alias(c) for i, c in enumerate(("stars", "reviewer", "business"), 1)])
    stars = F.when(F.col("stars").isNull() | F.isnan("stars"), F.lit("nan")).otherwise(stars_label("stars"))
    source = load_source(spark, tables_dir).select(
        stars.alias("stars"), F.col("user_id").alias("reviewer"), F.col("business_id").alias("business")
    )
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    both = source.select("*", one.alias("s"), none.alias("e")).unionByName(sent.select("*", none.alias("s"), one.alias("e")))
    matched = both.groupBy("stars", "reviewer", "business").agg(F.sum("s").alias("s"), F.sum("e").alias("e"))
    return matched.groupBy("business").agg(
        F.sum("s").alias("source_reviews"),
        F.sum(F.when(F.col("e") > 0, F.col("s")).otherwise(0)).alias("delivered_reviews"),
        F.sum("e").alias("events"),
        F.sum(F.when(F.col("s") == 0, F.col("e")).otherwise(0)).alias("unknown_events"),
    )


def collector_ingest_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """The collector over the received posts.  Returns lines and bytes per
    archive partition, as read back from the archive."""
    out = out or new_work_dir(spark, "collector")
    land_posts(spark, load_posts(spark, tables_dir), out)
    return partition_sizes(read_rolled_archive(spark, posixpath.join(out, "archive")))
