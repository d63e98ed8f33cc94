"""Text files of wire lines, as a stream or a batch backfill.

A line ends at a newline, a carriage return or both (Hadoop's line reader),
and bytes that are not valid UTF-8 become U+FFFD.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _decoded(df: DataFrame) -> DataFrame:
    return df.select(F.make_valid_utf8(F.col("value")).alias("value"))


def read_text_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of new files in ``path``; each file is read once."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _decoded(reader.load(path))


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """The same lines as ``read_text_stream``, read once as a batch."""
    return _decoded(spark.read.format("text").load(path))
