"""The review dump as CSV with a header.

Quoted fields may hold line breaks, so a line alone doesn't tell whether it
starts a record.  But quotes come in pairs: a line starts a record if an even
number of them stands before it.  The quotes of each file split are counted
first, and then all splits are read at once, each knowing how it begins.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starboard.schemas import REVIEW_SOURCE_SCHEMA

# RFC 4180 quoting: fields in double quotes where needed, quotes doubled;
# quoted fields may span lines.
CSV_OPTIONS = {"quote": '"', "escape": '"', "multiLine": "true"}
# What a piece of a split is: a record, or the end, middle or start of one that other splits share.
WHOLE, END, MIDDLE, START = range(4)


def _join_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines (split, place of the split, inside a field, quotes, value) as pieces of records."""
    split, open_lines, odd, first, header = None, [], False, False, False

    def piece(text: str, ended: bool) -> tuple:
        kind = (END if ended else MIDDLE) if first else (WHOLE if ended else START)
        return split, kind, text

    for batch in batches:
        splits, places, inside, quotes = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(4))
        values, out = batch.column(4).to_pylist(), []
        for i, value in enumerate(values):
            if splits[i] != split:
                if open_lines:
                    out.append(piece("\n".join(open_lines), False))
                split, open_lines, odd = splits[i], [], bool(inside[i])
                # Whether the split's first piece belongs to a record from before.
                first = odd
                header = places[i] == 0
            open_lines.append(value)
            odd ^= bool(quotes[i] & 1)
            if not odd:
                if not header:
                    out.append(piece("\n".join(open_lines), True))
                open_lines, first, header = [], False, False
        yield _pieces(out)
    if open_lines:
        yield _pieces([piece("\n".join(open_lines), False)])


def _pieces(rows: list[tuple]) -> pa.RecordBatch:
    split, kind, text = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays(
        [pa.array(split, pa.int64()), pa.array(kind, pa.int32()), pa.array(text, pa.string())], ["split", "kind", "record"]
    )


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of CSV files without their headers, one text (``record``) each.

    A file is read by as many tasks as it has splits, and twice: once to count
    quotes.  A record that goes on in the next splits is put together at the end.
    Blank lines between records are left out.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("place"), "value",
        (F.length("value") - F.length(F.replace("value", F.lit('"')))).alias("quotes"),
    )
    counted = lines.groupBy("file", "place").agg(F.sum("quotes").alias("quotes"))
    before = Window.partitionBy("file").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each split, so the table stays small enough to send to all tasks.
    splits = counted.select(
        "file", "place", F.xxhash64("file", "place").alias("split"), (F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2).alias("inside")
    )
    joined = lines.join(F.broadcast(splits), ["file", "place"]).select("split", "place", "inside", "quotes", "value")
    pieces = joined.mapInArrow(_join_lines, "split bigint, kind int, record string")

    parts = pieces.filter(F.col("kind") != WHOLE).join(F.broadcast(splits), "split")
    order = Window.partitionBy("file").orderBy("place", "kind")
    shared = parts.withColumn("number", F.sum((F.col("kind") == START).cast("int")).over(order)).groupBy("file", "number").agg(
        F.sort_array(F.collect_list(F.struct("place", "kind", "record"))).alias("parts")
    )
    records = pieces.filter(F.col("kind") == WHOLE).select("record").union(
        shared.select(F.array_join(F.transform("parts", lambda p: p["record"]), "\n"))
    )
    return records.select(F.regexp_replace("record", r"\r\z", "").alias("record")).filter("record != ''")


def read_review_csv(spark: SparkSession, path: str, schema=REVIEW_SOURCE_SCHEMA) -> DataFrame:
    """Scan a review CSV; columns go by place.  With ``schema=None`` their names and
    types are inferred, for which one task reads each file."""
    if schema is None:
        schema = spark.read.options(**CSV_OPTIONS, header="true", inferSchema="true").csv(path).schema
    fields = F.from_csv("record", F.lit(schema.toDDL()), CSV_OPTIONS)
    return csv_records(spark, path).select(fields.alias("fields")).select("fields.*")
