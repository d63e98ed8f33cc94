"""Fixed schemas of the records the engine reads and writes."""

from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Landed collector events: one wire line per body, in arrival order.
EVENT_SCHEMA = StructType(
    [
        StructField("event_seq", LongType()),
        StructField("arrival_ts", TimestampType()),
        StructField("body", BinaryType()),
    ]
)

# HTTP payloads received by the collector.
POST_SCHEMA = StructType(
    [
        StructField("post_id", LongType()),
        StructField("received_ts", TimestampType()),
        StructField("content_type", StringType()),
        StructField("payload", StringType()),
    ]
)

# The review dump the feeder samples from.
REVIEW_SOURCE_SCHEMA = StructType(
    [
        StructField("review_id", StringType()),
        StructField("user_id", StringType()),
        StructField("business_id", StringType()),
        StructField("stars", DoubleType()),
        StructField("useful", LongType()),
        StructField("funny", LongType()),
        StructField("cool", LongType()),
        StructField("text", StringType()),
        StructField("review_date", StringType()),
    ]
)

# Star-count columns of a rating row, for the star texts '1.0' .. '5.0'.
STAR_COUNT_COLUMNS = [
    "one_star_count",
    "two_star_count",
    "three_star_count",
    "four_star_count",
    "five_star_count",
]

RATING_KEY = ["business", "timestamp_hour"]
RATING_COLUMNS = RATING_KEY + STAR_COUNT_COLUMNS

# Archive partition columns, read back as text so leading zeros stay.
ARCHIVE_SCHEMA = StructType(
    [
        StructField("value", StringType()),
        StructField("dt", StringType()),
        StructField("hhmm", StringType()),
    ]
)
