"""Reviews stamped far off, such as in microseconds instead of milliseconds."""

from pyspark.sql import functions as F

from starboard.functions.text import hour_label
from starboard.plans.reviews import unique_reviewers_date_range_job

MICROS = 1_770_000_000_000_000


def test_label_of_far_times(spark):
    cycle = 12_622_780_800_000
    near = 1_769_997_600_000
    rows = spark.createDataFrame([(near,), (near + 5000 * cycle,), (near - 5000 * cycle,)], "t bigint")
    assert {r[0] for r in rows.select(hour_label("t")).collect()} == {"02-02 02:00:00"}


def test_date_range_keeps_far_days(spark, scratch):
    lines = [f"{t}\t5.0\tr{i}\tCafe" for i, t in enumerate([1_770_000_000_000, MICROS, 10 * MICROS, -1])]
    rows = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "event_seq bigint, line string")
    rows.select("event_seq", F.timestamp_seconds(F.lit(1_770_000_000)).alias("arrival_ts"), F.col("line").cast("binary").alias("body")).write.parquet(
        f"{scratch}/review_lines.parquet"
    )
    everything, since, until = (
        unique_reviewers_date_range_job(spark, scratch, *ends).collect() for ends in ((), ("2000-01-01",), (None, "2000-01-01"))
    )
    assert [round(rows[0]["unique_reviewers"]) for rows in (everything, since, until)] == [4, 3, 1]
