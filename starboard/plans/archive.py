"""Jobs that write the raw archive and read it back."""

import posixpath

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starboard.operators.parse import parse_reviews
from starboard.operators.ratings import rating_histogram
from starboard.plans.reviews import load_events
from starboard.schemas import RATING_COLUMNS
from starboard.session import new_work_dir
from starboard.sinks.archive import (
    DEFAULT_ROLL_BYTES,
    archive_rolled_chunks,
    partition_sizes,
    read_archive,
    write_archive,
    write_chunk_folders,
)
from starboard.sinks.publish import publish_lines
from starboard.sources.text import read_text


def sink_archive_partitioned_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Archive every body by arrival day and minute; lines and bytes per
    partition as read back."""
    out = out or new_work_dir(spark, "archive")
    write_archive(load_events(spark, tables_dir), out)
    return partition_sizes(read_archive(spark, out))


def sink_archive_rolled_job(
    spark: SparkSession, tables_dir: str, roll_bytes: int = DEFAULT_ROLL_BYTES, out: str | None = None
) -> DataFrame:
    """Archive in files of about ``roll_bytes``, one folder per chunk; lines
    and bytes per chunk, counted from the rows that were written."""
    out = out or new_work_dir(spark, "archive-rolled")
    # Kept on the executors' disks, the chunks are worked out once for both uses.
    chunks = archive_rolled_chunks(load_events(spark, tables_dir), roll_bytes).persist(StorageLevel.DISK_ONLY)
    write_chunk_folders(chunks, out)
    sizes = posixpath.join(new_work_dir(spark, "archive-sizes"), "table")
    partition_sizes(chunks, keys=("dt", "hhmm", "chunk")).write.parquet(sizes)
    chunks.unpersist()
    return spark.read.parquet(sizes)


def archive_backfill_ratings_job(
    spark: SparkSession,
    tables_dir: str,
    start_dt: str | None = None,
    end_dt: str | None = None,
    archive: str | None = None,
) -> DataFrame:
    """Recount star counts from the text archive for arrival days
    [start_dt, end_dt]; only partitions in range are read.  Without
    ``archive`` the table's bodies are archived first."""
    if archive is None:
        archive = new_work_dir(spark, "archive")
        write_archive(load_events(spark, tables_dir), archive)
    lines = read_archive(spark, archive, start_dt, end_dt, keep_carriage_returns=False)
    lines = lines.select(F.make_valid_utf8("value").alias("value"))
    return rating_histogram(parse_reviews(lines)).select(*RATING_COLUMNS)


def sink_tsv_publish_job(spark: SparkSession, tables_dir: str, dest: str | None = None) -> DataFrame:
    """Publish every body that is valid UTF-8 and has no carriage return as
    whole text files into ``dest``; returns the lines read back."""
    dest = dest or posixpath.join(new_work_dir(spark, "publish"), "watched")
    text = F.col("body").cast("string")
    lines = load_events(spark, tables_dir).filter(F.is_valid_utf8(text) & ~F.contains(text, F.lit("\r")))
    publish_lines(lines.select(text.alias("value")), dest)
    return read_text(spark, dest)
