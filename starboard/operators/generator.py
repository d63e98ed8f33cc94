"""Synthetic reviews drawn from the business and reviewer dictionaries.

Every draw is a seeded 64-bit hash of (seed, purpose, file, row), so the same
parameters give the same table on any cluster, and rows are generated in
parallel by ``spark.range``.  Dictionary values are attached by joining on
their line position.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starboard.functions.wire import encode_line
from starboard.operators.prefix import blocked_running_sum
from starboard.operators.joins import lookup_join

# Time advances by a uniform 0..9,999 ms between consecutive rows of a file.
MAX_STEP_MS = 9_999
# Stars are drawn uniformly from these texts.
STAR_TEXTS = ["1.0", "2.0", "3.0", "4.0", "5.0"]


def _draw(seed: int, purpose: str, modulus) -> Column:
    h = F.xxhash64(F.lit(seed), F.lit(purpose), F.col("file_no"), F.col("seq"))
    m = modulus if isinstance(modulus, Column) else F.lit(modulus)
    return F.pmod(h, m)


def generate_reviews(
    spark: SparkSession,
    businesses: DataFrame,
    reviewers: DataFrame,
    records: int = 50_000,
    files: int = 1,
    start_ms: int = 0,
    seed: int = 0,
) -> DataFrame:
    """Columns file_no, seq, ts_ms, stars, reviewer, business, line.

    ``businesses`` and ``reviewers`` are dictionaries (idx, value) with
    idx = 0..n-1; every line, the last one included, is equally likely, so
    repeated lines weigh more.
    """
    n_business = businesses.count()
    n_reviewer = reviewers.count()
    if n_business == 0 or n_reviewer == 0:
        raise ValueError("both dictionaries need at least one line")
    total = records * files
    rows = spark.range(0, total).select(
        (F.floor(F.col("id") / F.lit(records)) + 1).cast("bigint").alias("file_no"),
        (F.col("id") % F.lit(records) + 1).cast("bigint").alias("seq"),
    )
    rows = rows.select(
        "file_no",
        "seq",
        _draw(seed, "step", MAX_STEP_MS + 1).alias("step"),
        F.element_at(F.array(*[F.lit(s) for s in STAR_TEXTS]), (_draw(seed, "stars", 5) + 1).cast("int")).alias(
            "stars"
        ),
        _draw(seed, "reviewer", n_reviewer).alias("reviewer_idx"),
        _draw(seed, "business", n_business).alias("business_idx"),
    )
    rows = blocked_running_sum(rows, ["file_no"], "seq", "step", "elapsed")
    rows = lookup_join(rows, reviewers.select(F.col("idx").alias("reviewer_idx"), F.col("value").alias("reviewer")),
                       "reviewer_idx", n_reviewer)
    rows = lookup_join(rows, businesses.select(F.col("idx").alias("business_idx"), F.col("value").alias("business")),
                       "business_idx", n_business)
    out = rows.select(
        "file_no",
        "seq",
        (F.lit(start_ms) + F.col("elapsed")).cast("bigint").alias("ts_ms"),
        "stars",
        "reviewer",
        "business",
    )
    return out.withColumn("line", encode_line("ts_ms", "stars", "reviewer", "business"))
