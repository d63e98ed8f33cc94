"""Publish whole text files into a folder that stream readers watch."""

from pyspark.sql import DataFrame


def publish_lines(lines: DataFrame, dest: str, value: str = "value") -> None:
    """Append ``lines`` to ``dest`` as new text files.

    Spark's committer writes them to a hidden folder under ``dest``, which
    readers skip, and moves them into place under new unique names when the
    whole write has succeeded.  So a reader never sees part of a file, and files
    already published are never replaced.
    """
    lines.select(value).write.mode("append").option("compression", "none").text(dest)
