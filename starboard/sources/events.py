"""Landed collector events and received posts, as tables or streams."""

import posixpath

from pyspark.sql import DataFrame, SparkSession

from starboard.fs import is_file
from starboard.schemas import EVENT_SCHEMA, POST_SCHEMA


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """``{tables_dir}/{name}.parquet``."""
    return spark.read.parquet(posixpath.join(tables_dir, f"{name}.parquet"))


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """Collector events (event_seq, arrival_ts, body) with the fixed schema."""
    return spark.read.schema(EVENT_SCHEMA).parquet(path)


def read_posts(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(POST_SCHEMA).parquet(path)


def read_event_stream(
    spark: SparkSession,
    path: str,
    max_files_per_trigger: int | None = None,
    schema=EVENT_SCHEMA,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Collector events as a replayable file stream with a fixed schema.

    ``path`` is a folder that new Parquet files land in, or a single file.
    The source records which files each micro-batch read in the query's
    checkpoint, so a restart replays nothing twice.  The trigger interval
    (8 seconds by default in the live job) is set on the writer.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    if is_file(spark, path):
        folder, name = posixpath.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)
