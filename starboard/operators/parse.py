"""From raw lines to typed reviews.

``classify_lines`` decides every line's outcome once; the filters, the parser,
the quarantine and the outcome counts all read that single decision, so they
can never disagree about which line was accepted.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starboard.functions.text import (
    accepted_time,
    decode_body,
    hour_bucket,
    split_fields,
    star_text,
)

# Rejection reasons, in the order they are checked.
REASON_ARITY = "arity"
REASON_TIME = "time"

# The star texts the analytics counts.
COUNTED_STARS = [star_text(n) for n in range(1, 6)]


def decoded_lines(events: DataFrame, body: str = "body") -> DataFrame:
    """Add ``value``: the event body decoded as UTF-8."""
    return events.withColumn("value", decode_body(body))


def classify_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Add ``fields``, ``ts_ms`` and ``reason`` to a table of text lines.

    ``reason`` is NULL for an accepted line, 'arity' when the line does not
    split into exactly four fields (blank lines included), else 'time' when
    the first field is not a signed ASCII number that fits BIGINT.
    """
    # ``inline`` of a one-element array computes the fields once per line:
    # filters on the outcome then read ``fields`` instead of Catalyst copying
    # the decode-and-split expression into every predicate.
    one = F.array(F.struct(split_fields(value).alias("fields")))
    with_fields = lines.select("*", F.inline(one))
    ts = accepted_time(F.get(F.col("fields"), 0))
    return with_fields.withColumn("ts_ms", F.when(F.size("fields") == 4, ts)).withColumn(
        "reason",
        F.when(F.size("fields") != 4, F.lit(REASON_ARITY)).when(
            F.col("ts_ms").isNull(), F.lit(REASON_TIME)
        ),
    )


def filter_arity(lines: DataFrame, value: str = "value") -> DataFrame:
    """Keep lines with exactly four tab-separated fields, unchanged."""
    return lines.filter(F.size(split_fields(value)) == 4)


def reviews_from_classified(classified: DataFrame, keep=()) -> DataFrame:
    """Accepted lines as Review rows: ``keep`` columns, then
    timestamp_hour, stars, reviewer, business (and ``ts_ms``)."""
    f = F.col("fields")
    return classified.filter(F.col("reason").isNull()).select(
        *keep,
        F.col("ts_ms"),
        hour_bucket("ts_ms").alias("timestamp_hour"),
        F.get(f, 1).alias("stars"),
        F.get(f, 2).alias("reviewer"),
        F.get(f, 3).alias("business"),
    )


def parse_reviews(lines: DataFrame, value: str = "value", keep=(), on_error: str = "reject") -> DataFrame:
    """Parse wire lines into reviews.

    ``on_error='reject'`` drops rejected lines silently; ``'fail'`` raises at
    the first line with four fields whose time is not a number.
    """
    if on_error not in ("reject", "fail"):
        raise ValueError("on_error must be 'reject' or 'fail'")
    classified = classify_lines(lines, value)
    if on_error == "fail":
        classified = classified.withColumn(
            "reason",
            F.when(
                F.col("reason") == REASON_TIME,
                F.raise_error(F.concat(F.lit("wire line time is not a number: "), F.col(value))),
            ).otherwise(F.col("reason")),
        )
    return reviews_from_classified(classified, keep)


def parse_events(events: DataFrame, keep=("event_seq",), on_error: str = "reject") -> DataFrame:
    """Decode collector events and parse their bodies into reviews."""
    return parse_reviews(decoded_lines(events), keep=keep, on_error=on_error)


def quarantine(events: DataFrame) -> DataFrame:
    """Rejected events with their reason: event_seq, arrival_ts, body, reason."""
    classified = classify_lines(decoded_lines(events))
    return classified.filter(F.col("reason").isNotNull()).select(
        "event_seq", "arrival_ts", "body", "reason"
    )


def project_review_columns(source: DataFrame) -> DataFrame:
    """The three columns a feeder sends, in wire order."""
    return source.select("stars", "user_id", "business_id")


def sample_reviews(source: DataFrame, n: int = 2, seed: int = 0, id_col: str = "review_id") -> DataFrame:
    """Exactly ``min(n, rows)`` distinct rows, each equally likely.

    Rows are ranked by a seeded 64-bit hash of their id, so a draw is
    reproducible and different seeds give independent draws.  The plan is a
    top-k (``TakeOrderedAndProject``): each task keeps only n rows.
    """
    rank = F.xxhash64(F.lit(seed), F.lit("sample"), F.col(id_col))
    return source.orderBy(rank, F.col(id_col)).limit(n)
