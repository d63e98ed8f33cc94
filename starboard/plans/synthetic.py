"""Synthetic load from the business and reviewer dictionaries."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starboard import fs
from starboard.functions.text import hour_bucket
from starboard.operators.generator import generate_reviews
from starboard.operators.ratings import rating_histogram, top_five_star
from starboard.operators.sketches import estimate_unique_reviewers, top_unique_reviewers
from starboard.plans.boards import with_board_rank
from starboard.session import new_work_dir
from starboard.sources.events import read_table


def load_dictionaries(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "business_names"), read_table(spark, tables_dir, "reviewer_ids")


def generate_reviews_job(
    spark: SparkSession, tables_dir: str, records: int = 50_000, files: int = 1, start_ms: int = 0, seed: int = 0
) -> DataFrame:
    """Synthetic reviews drawn from the dictionary tables."""
    businesses, reviewers = load_dictionaries(spark, tables_dir)
    rows = generate_reviews(spark, businesses, reviewers, records, files, start_ms, seed)
    return rows.select("file_no", "seq", "ts_ms", "stars", "reviewer", "business")


def review_generator_job(
    spark: SparkSession,
    tables_dir: str,
    records: int = 50_000,
    files: int = 1,
    start_ms: int = 0,
    seed: int = 0,
    dest: str | None = None,
) -> DataFrame:
    """Generate wire-line files and publish each whole into ``dest``.

    The table is written once; each file is staged under ``file_no=n`` and
    then renamed into ``dest`` as ``data_<start_ms>_<n>.txt``, so a reader of
    ``dest`` never sees part of a file.  Returns the generated rows.
    """
    root = new_work_dir(spark, "generator")
    dest = dest or posixpath.join(root, "watched")
    businesses, reviewers = load_dictionaries(spark, tables_dir)
    table = posixpath.join(root, "table")
    generate_reviews(spark, businesses, reviewers, records, files, start_ms, seed).write.parquet(table)
    rows = spark.read.parquet(table)
    stage = posixpath.join(root, "stage")
    rows.repartition("file_no").sortWithinPartitions("file_no", "seq").select("file_no", "line").write.partitionBy(
        "file_no"
    ).option("compression", "none").text(stage)
    fs.mkdirs(spark, dest)
    for part in fs.list_dirs(spark, stage):
        n = part.rstrip("/").rsplit("=", 1)[-1]
        for i, f in enumerate(fs.list_files(spark, part)):
            suffix = "" if i == 0 else f"_{i}"
            target = posixpath.join(dest, f"data_{start_ms}_{n}{suffix}.txt")
            # Some stores replace an existing file, others refuse without an error.
            if fs.exists(spark, target) or not fs.rename(spark, f, target):
                raise FileExistsError(f"could not publish {target}")
    return rows


def synthetic_leaderboards_job(
    spark: SparkSession, tables_dir: str, start_ms: int = 0, seed: int = 0, records: int = 50_000
) -> DataFrame:
    """Generate one batch and take it through both top-3 leaderboards."""
    businesses, reviewers = load_dictionaries(spark, tables_dir)
    rows = generate_reviews(spark, businesses, reviewers, records, 1, start_ms, seed)
    reviews = rows.select(hour_bucket("ts_ms").alias("timestamp_hour"), "stars", "reviewer", "business").persist()
    five = top_five_star(rating_histogram(reviews), 3).select(
        F.lit("five_star").alias("board"),
        "business",
        "timestamp_hour",
        F.col("five_star_count").alias("value"),
    )
    reach = top_unique_reviewers(estimate_unique_reviewers(reviews), 3).select(
        F.lit("unique_reviewers").alias("board"),
        "business",
        F.lit(None).cast("bigint").alias("timestamp_hour"),
        F.col("unique_reviewers").alias("value"),
    )
    return with_board_rank(five.unionByName(reach))
