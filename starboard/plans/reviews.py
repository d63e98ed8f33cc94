"""Batch jobs over landed collector events (the ``review_lines`` table).

Each job takes a session and the folder holding the tables, reads what it
needs and returns a DataFrame; nothing runs until the caller acts on it,
except where a job must write an intermediate table first.
"""

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starboard.functions.text import (
    MS_PER_HOUR,
    accepted_time,
    decode_body,
    first_field,
    hour_bucket,
    hour_label,
    split_fields,
)
from starboard.functions.wire import encode_envelope
from starboard.operators import idle
from starboard.operators.fairness import fair_ratings
from starboard.operators.names import merged_spellings, ratings_by_merged_name
from starboard.operators.parse import (
    COUNTED_STARS,
    decoded_lines,
    filter_arity,
    parse_events,
    quarantine,
)
from starboard.operators.profile import late_arrival_profile, parse_outcome_counts
from starboard.operators.ratings import (
    business_hour_series,
    dashboard_top_ratings,
    leaderboard_lines,
    rating_histogram,
    rating_summary,
    star_count_aggs,
    top_five_star,
    top_k_per_group,
)
from starboard.operators.sketches import (
    estimate_unique_reviewers,
    exact_unique_reviewers,
    merge_sketches,
    reviewer_sketch,
    running_unique_reviewers,
    sketch_accuracy,
    top_unique_reviewers,
    unique_reviewers,
)
from starboard.schemas import RATING_COLUMNS, STAR_COUNT_COLUMNS
from starboard import fs
from starboard.session import new_work_dir
from starboard.sinks.report import FIVE_STAR_TITLE, report_lines
from starboard.sources.events import read_events


def events_path(tables_dir: str) -> str:
    return posixpath.join(tables_dir, "review_lines.parquet")


def load_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_events(spark, events_path(tables_dir))


def load_reviews(spark: SparkSession, tables_dir: str, keep=("event_seq",)) -> DataFrame:
    """Parsed reviews of all landed events."""
    return parse_events(load_events(spark, tables_dir), keep=keep)


def load_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rating_histogram(load_reviews(spark, tables_dir, keep=()))


# -- line-level steps -------------------------------------------------------


def decode_body_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every event's body as UTF-8 text."""
    return load_events(spark, tables_dir).select("event_seq", decode_body("body").alias("value"))


def filter_arity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded lines that have exactly four fields, unchanged."""
    lines = decoded_lines(load_events(spark, tables_dir))
    return filter_arity(lines).select("event_seq", "value")


def split_fields_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every decoded line split into its tab fields (trailing empty fields dropped)."""
    lines = decoded_lines(load_events(spark, tables_dir))
    return lines.select("event_seq", split_fields("value").alias("fields"))


def hour_bucket_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted times of the first field, and their hour buckets."""
    lines = decoded_lines(load_events(spark, tables_dir))
    ts = lines.select("event_seq", accepted_time(first_field("value")).alias("ts_ms"))
    return ts.filter(F.col("ts_ms").isNotNull()).select(
        "event_seq", "ts_ms", hour_bucket("ts_ms").alias("timestamp_hour")
    )


def parse_reviews_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted lines as typed reviews with their hour bucket."""
    return load_reviews(spark, tables_dir).select("event_seq", "timestamp_hour", "stars", "reviewer", "business")


def hour_label_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct hour bucket with its dashboard label."""
    hours = load_reviews(spark, tables_dir, keep=()).select("timestamp_hour").distinct()
    return hours.select("timestamp_hour", hour_label("timestamp_hour").alias("timestamphour"))


def encode_envelope_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every decoded line wrapped in a one-element JSON envelope."""
    lines = decoded_lines(load_events(spark, tables_dir))
    return lines.select("event_seq", encode_envelope("value").alias("payload"))


def rejected_line_quarantine_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write rejected events with their reason to a quarantine table; the
    accepted rows continue to the analytics (``load_reviews``)."""
    out = out or new_work_dir(spark, "quarantine")
    quarantine(load_events(spark, tables_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def parse_outcome_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival hour: raw lines, accepted reviews, rejections by reason, uncounted stars."""
    return parse_outcome_counts(load_events(spark, tables_dir))


def late_arrival_profile_job(spark: SparkSession, tables_dir: str, ttl_ms: int = idle.DEFAULT_TTL_MS) -> DataFrame:
    """Per event hour: reviews, reviews too late for idle state, future-stamped reviews, largest delay."""
    reviews = load_reviews(spark, tables_dir, keep=("arrival_ts",))
    return late_arrival_profile(reviews, ttl_ms)


# -- star counts ------------------------------------------------------------


def rating_histogram_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Star counts per business and event hour over all parsed events."""
    return load_ratings(spark, tables_dir).select(*RATING_COLUMNS)


def top_five_star_job(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The k business-hours with the most five-star reviews."""
    return top_five_star(load_ratings(spark, tables_dir), k)


def dashboard_top_ratings_job(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The top-k business-hours by five-star count with a readable hour label."""
    return dashboard_top_ratings(load_ratings(spark, tables_dir), k)


def leaderboard_report_job(spark: SparkSession, tables_dir: str, k: int = 3, out=print) -> DataFrame:
    """Print the top-k five-star leaderboard under its title and return its
    (rank, line) rows; an empty state prints nothing."""
    lines = leaderboard_lines(load_ratings(spark, tables_dir), k).cache()
    rows = [r["line"] for r in lines.orderBy("rank").collect()]
    for text in report_lines(FIVE_STAR_TITLE, rows):
        out(text)
    return lines


def business_hour_series_job(spark: SparkSession, tables_dir: str, business: str | None = None) -> DataFrame:
    """Hourly series of ``business``; by default the business with the most
    parsed reviews (ties broken by name)."""
    reviews = load_reviews(spark, tables_dir, keep=())
    if business is None:
        top = reviews.groupBy("business").count().orderBy(F.desc("count"), "business").limit(1).collect()
        if not top:
            return rating_histogram(reviews).select(*RATING_COLUMNS)
        business = top[0]["business"]
    return business_hour_series(rating_histogram(reviews.filter(F.col("business") == business)), business)


# -- distinct reviewers -----------------------------------------------------


def unique_reviewers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch estimate of distinct reviewers per business."""
    return estimate_unique_reviewers(load_reviews(spark, tables_dir, keep=()))


def exact_unique_reviewers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct reviewers per business."""
    return exact_unique_reviewers(load_reviews(spark, tables_dir, keep=()))


def top_unique_reviewers_job(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The k businesses with the most estimated distinct reviewers."""
    return top_unique_reviewers(unique_reviewers_job(spark, tables_dir), k)


def sketch_accuracy_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch estimate against exact count per business, with the relative error."""
    return sketch_accuracy(load_reviews(spark, tables_dir, keep=()))


def running_unique_reviewers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each business's estimated distinct reviewers after each of its reviews."""
    return running_unique_reviewers(load_reviews(spark, tables_dir))


def utc_date(ts_col: str) -> Column:
    return F.to_date(F.convert_timezone(F.current_timezone(), F.lit("UTC"), F.col(ts_col).cast("timestamp_ntz")))


def write_batch_sketches(spark: SparkSession, tables_dir: str, out: str) -> str:
    """Store one reviewer sketch per (UTC arrival date, business)."""
    reviews = load_reviews(spark, tables_dir, keep=("arrival_ts",)).withColumn("batch_date", utc_date("arrival_ts"))
    sketches = reviewer_sketch(reviews, keys=("batch_date", "business"))
    # Dealt by date, a task writes files for few dates; large dates are split.
    sketches.hint("rebalance", "batch_date").write.mode("overwrite").partitionBy("batch_date").parquet(out)
    return out


def reviewer_sketch_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Per-batch (arrival date) sketches, stored for later merges; returns
    their estimates."""
    out = write_batch_sketches(spark, tables_dir, out or new_work_dir(spark, "batch-sketches"))
    return unique_reviewers(spark.read.parquet(out), keys=("batch_date", "business")).select(
        "batch_date", "business", "unique_reviewers"
    )


def merge_sketches_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Merge the stored per-batch sketches into one per business."""
    out = write_batch_sketches(spark, tables_dir, out or new_work_dir(spark, "batch-sketches"))
    return unique_reviewers(merge_sketches(spark.read.parquet(out)))


def event_day(timestamp_hour: str) -> Column:
    """UTC days since 1970, rounded down; any BIGINT time has one."""
    return F.expr(f"{timestamp_hour} div 86400000 - if({timestamp_hour} % 86400000 < 0, 1, 0)").cast("bigint")


# Days since 1970 of 0001-01-01 and 9999-12-31.
FIRST_DAY, LAST_DAY = -719_162, 2_932_896


def _event_date(event_day: str) -> Column:
    """The day as a date, or NULL beyond the years that a date can hold."""
    days = F.col(event_day)
    return F.when(days.between(FIRST_DAY, LAST_DAY), F.date_from_unix_date(days.cast("int")))


def write_daily_sketches(spark: SparkSession, tables_dir: str, out: str) -> str:
    """Store one reviewer sketch per (UTC event day, business), partitioned
    by day so a range read touches only its days."""
    reviews = load_reviews(spark, tables_dir, keep=()).withColumn("event_day", event_day("timestamp_hour"))
    sketches = reviewer_sketch(reviews, keys=("event_day", "business"))
    sketches.hint("rebalance", "event_day").write.mode("overwrite").partitionBy("event_day").parquet(out)
    return out


def unique_reviewers_in_range(spark: SparkSession, sketches_path: str, start_date=None, end_date=None) -> DataFrame:
    """Merge stored daily sketches over [start_date, end_date] (inclusive,
    either end open when None)."""
    daily = spark.read.parquet(sketches_path)
    if start_date is not None:
        daily = daily.filter(F.col("event_day") >= F.unix_date(F.lit(start_date).cast("date")))
    if end_date is not None:
        daily = daily.filter(F.col("event_day") <= F.unix_date(F.lit(end_date).cast("date")))
    return unique_reviewers(merge_sketches(daily))


def unique_reviewers_date_range_job(
    spark: SparkSession, tables_dir: str, start_date=None, end_date=None, sketches_path: str | None = None
) -> DataFrame:
    """Distinct reviewers per business for a range of event days.  The daily
    sketch table is written once (when ``sketches_path`` is new) and reused."""
    path = sketches_path or new_work_dir(spark, "daily-sketches")
    if not fs.exists(spark, posixpath.join(path, "_SUCCESS")):
        write_daily_sketches(spark, tables_dir, path)
    return unique_reviewers_in_range(spark, path, start_date, end_date)


# -- daily views ----------------------------------------------------------------


def daily_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Star counts per (business, event hour) with the hour's UTC event day."""
    return load_ratings(spark, tables_dir).withColumn("event_day", event_day("timestamp_hour"))


def daily_five_star_leaderboard_job(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """For every UTC event day, the top k business-hours by five-star count."""
    top = top_k_per_group(daily_ratings(spark, tables_dir), ["event_day"], k)
    return top.select(_event_date("event_day").alias("event_date"), "rank", *RATING_COLUMNS)


def daily_rating_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per business and UTC event day: the five star counts, the number of
    counted reviews and their mean stars, for a rating trend chart."""
    summary = rating_summary(daily_ratings(spark, tables_dir), ["business", "event_day"])
    return summary.select("business", _event_date("event_day").alias("event_date"), *STAR_COUNT_COLUMNS,
                          "counted_reviews", "mean_stars")


def hourly_star_mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per business and UTC hour of day, the share of each star value among
    its counted reviews (NULL when it has none)."""
    hours = load_ratings(spark, tables_dir).withColumn(
        "hour_of_day", F.pmod(F.expr(f"timestamp_hour div {MS_PER_HOUR}"), F.lit(24)).cast("bigint")
    )
    mix = rating_summary(hours, ["business", "hour_of_day"])
    shares = [F.try_divide(F.col(c).cast("double"), "counted_reviews").alias(c.replace("_count", "_share"))
              for c in STAR_COUNT_COLUMNS]
    return mix.select("business", "hour_of_day", "counted_reviews", *shares)


def one_vote_ratings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Star counts and mean stars per business where each reviewer has one
    vote, the latest, so that repeated reviews can't push a rating."""
    latest = F.max(F.struct("ts_ms", "event_seq", "stars")).alias("vote")
    votes = load_reviews(spark, tables_dir).groupBy("business", "reviewer").agg(latest)
    counts = votes.select("business", "vote.stars").groupBy("business").agg(
        F.count(F.lit(1)).alias("reviewers"), *star_count_aggs()
    )
    return rating_summary(counts, ["business", "reviewers"]).select(
        "business", "reviewers", *STAR_COUNT_COLUMNS, "mean_stars"
    )


def fair_ratings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean stars per business, plain and with its reviewers' habits taken out.
    Redelivered events count once."""
    events = load_events(spark, tables_dir).select("event_seq", "body").dropDuplicates(["event_seq"])
    votes = parse_events(events, keep=()).filter(F.col("stars").isin(*COUNTED_STARS))
    return fair_ratings(votes.select("business", "reviewer", F.col("stars").cast("double").alias("stars")))


def business_name_merge_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Star counts per business over all spellings of its name that differ
    only in case, white space or Unicode form.  ``out`` keeps the table from
    every spelling to its business."""
    out = out or new_work_dir(spark, "spellings")
    reviews = load_reviews(spark, tables_dir, keep=())
    counted = reviews.groupBy("business").agg(F.count(F.lit(1)).alias("reviews"), *star_count_aggs())
    merged_spellings(counted).write.mode("overwrite").parquet(out)
    return ratings_by_merged_name(spark.read.parquet(out))
