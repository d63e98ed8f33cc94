"""Spellings of one business name: equal but for case, white space and Unicode form."""

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starboard.schemas import STAR_COUNT_COLUMNS


def _canonical_caseless(text: str) -> str:
    folded = unicodedata.normalize("NFD", text).casefold()
    return unicodedata.normalize("NFD", folded)


def name_key(name: str) -> Column:
    """Equal for names that match without regard to case, composed or
    decomposed accents, and the amount and kind of white space.

    Spark has no Unicode normalisation, so this step runs in Python, over
    Arrow batches; call it on distinct names.
    """

    @F.pandas_udf("string")
    def fold(names: pd.Series) -> pd.Series:
        return names.map(_canonical_caseless, na_action="ignore")

    return fold(F.trim(F.regexp_replace(name, r"\p{IsWhite_Space}+", " ")))


def merged_spellings(counted: DataFrame) -> DataFrame:
    """``counted`` holds one row per verbatim ``business`` with ``reviews``.
    Adds ``spelling`` (that name) and turns ``business`` into the most
    reviewed spelling of the same name, ties by smallest UTF-8 bytes."""
    keyed = counted.withColumnRenamed("business", "spelling").withColumn("name_key", name_key("spelling"))
    leading = keyed.groupBy("name_key").agg(
        F.min(F.struct((-F.col("reviews")).alias("r"), F.col("spelling").alias("business"))).alias("lead")
    )
    return keyed.join(leading.select("name_key", "lead.business"), "name_key").drop("name_key")


def ratings_by_merged_name(spellings: DataFrame) -> DataFrame:
    """Spellings, reviews and star counts per merged business."""
    return spellings.groupBy("business").agg(
        F.count(F.lit(1)).alias("spellings"), *[F.sum(c).alias(c) for c in ["reviews", *STAR_COUNT_COLUMNS]]
    )
