"""A typed history of all reviews, stored by event day and extended by daily loads."""

import datetime as dt
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starboard import fs
from starboard.operators.parse import classify_lines, decoded_lines, reviews_from_classified
from starboard.plans.reviews import event_day, load_events, utc_date
from starboard.session import new_work_dir

HISTORY_SCHEMA = "event_seq bigint, time bigint, stars string, reviewer string, business string, event_day bigint"
ADDED_SCHEMA = "event_day bigint, reviews bigint, load_date date"


def _table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    fs.mkdirs(spark, path)
    return spark.read.schema(schema).parquet(path)


def read_history(spark: SparkSession, out: str) -> DataFrame:
    """The stored reviews; a filter on ``event_day`` reads only those days' folders."""
    return _table(spark, posixpath.join(out, "reviews"), HISTORY_SCHEMA)


def read_added(spark: SparkSession, out: str) -> DataFrame:
    """How many reviews each load added to each event day."""
    return _table(spark, posixpath.join(out, "added"), ADDED_SCHEMA)


def add_load(spark: SparkSession, events: DataFrame, load_date: dt.date, out: str) -> None:
    """Add the events that arrived on one UTC date to the history in ``out``.

    Days that gain reviews are written anew as a whole, so their files stay
    large however many loads reach them; all other days are left alone.
    Rejected events go to ``rejected``.  The new days are staged first and the
    counts in ``added`` come last: a load that broke off is finished by running
    it again, and a finished one changes nothing when repeated.
    """
    def part(table: str) -> str:
        return posixpath.join(out, table, f"load_date={load_date}")

    def done(path: str) -> bool:
        return fs.exists(spark, posixpath.join(path, "_SUCCESS"))

    if done(part("added")):
        return
    staged_here = not done(part("staged"))
    if staged_here:
        start = (load_date - dt.date(1970, 1, 1)).days * 86_400
        arrived = events.filter(
            (F.col("arrival_ts") >= F.timestamp_seconds(F.lit(start))) & (F.col("arrival_ts") < F.timestamp_seconds(F.lit(start + 86_400)))
        )
        parsed = classify_lines(decoded_lines(arrived.dropDuplicates(["event_seq"]))).drop("value")
        parsed.write.mode("overwrite").parquet(part("lines"))
        lines = spark.read.schema(parsed.schema).parquet(part("lines"))
        rejected = lines.filter(F.col("reason").isNotNull()).select("event_seq", "arrival_ts", "body", "reason")
        rejected.write.mode("overwrite").parquet(part("rejected"))
        found = reviews_from_classified(lines, keep=("event_seq",)).select(
            "event_seq", F.col("ts_ms").alias("time"), "stars", "reviewer", "business", event_day("timestamp_hour").alias("event_day")
        )
        # One number for each day folder that the load writes.
        days = [r[0] for r in found.select("event_day").distinct().collect()]
        held = read_history(spark, out).filter(F.col("event_day").isin(days))
        new = found.join(held.select("event_day", "event_seq"), ["event_day", "event_seq"], "left_anti")
        both = held.withColumn("added", F.lit(False)).unionByName(new.withColumn("added", F.lit(True)))
        both.write.mode("overwrite").parquet(part("staged"))
        fs.delete(spark, part("lines"))

    staged = spark.read.parquet(part("staged"))
    (
        staged.drop("added").hint("rebalance", "event_day")
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("event_day")
        .parquet(posixpath.join(out, "reviews"))
    )
    counts = staged.filter("added").groupBy("event_day").agg(F.count("*").alias("reviews"))
    counts.coalesce(1).write.mode("overwrite").parquet(part("added"))
    if staged_here:
        fs.delete(spark, part("staged"))


def by_arrival_date(events: DataFrame) -> DataFrame:
    """The events stored by ``arrival_day`` (days from 1970-01-01), so that a
    load reads its own date and not the whole table."""
    spark = events.sparkSession
    path = posixpath.join(new_work_dir(spark, "arrivals"), "table")
    dated = events.withColumn("arrival_day", F.unix_date(utc_date("arrival_ts")))
    dated.hint("rebalance", "arrival_day").write.partitionBy("arrival_day").parquet(path)
    return spark.read.schema(dated.schema).parquet(path)


def review_history_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Load every UTC arrival date into the history, in date order; the reviews
    that each load added to each event day.  With an ``out`` used before, only
    dates that are new to it are loaded."""
    out = out or new_work_dir(spark, "review-history")
    events = by_arrival_date(load_events(spark, tables_dir))
    for row in events.select("arrival_day").distinct().orderBy("arrival_day").collect():
        arrived = events.filter(F.col("arrival_day") == row["arrival_day"]).drop("arrival_day")
        add_load(spark, arrived, dt.date(1970, 1, 1) + dt.timedelta(days=row["arrival_day"]), out)
    return read_added(spark, out).select("load_date", "event_day", "reviews")
