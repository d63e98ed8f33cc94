"""Business ratings without the strictness or generosity of their reviewers."""

import posixpath

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starboard.operators.joins import lookup_join
from starboard.session import new_work_dir


def fair_ratings(votes: DataFrame, tolerance: float = 1e-10) -> DataFrame:
    """Each business's mean stars, and the same with reviewer habits taken out.

    ``votes`` holds business, reviewer and stars (a number).  Every business
    and every reviewer gets an offset from the mean of all votes.  Together the
    offsets minimise the squared errors of all votes plus the offsets' own
    squares.  Returns business, votes, mean_stars and fair_stars (mean plus
    the business's offset).

    Reviewer offsets follow from those of the businesses, which leaves one
    linear equation per business.  Conjugate gradients solve them: a step sends
    the current direction through all votes, reduced to one row per business
    and reviewer, and stores a small table of one row per business.  Steps end
    when the error has shrunk to ``tolerance`` of the first one; a dozen or two
    are usual, whatever the number of votes.
    """
    spark = votes.sparkSession
    folder = new_work_dir(spark, "fair-ratings")

    def stored(df: DataFrame, name: str) -> DataFrame:
        path = posixpath.join(folder, name)
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    cells = stored(votes.groupBy("business", "reviewer").agg(F.count("*").alias("n"), F.sum("stars").alias("stars")), "cells")
    mean = cells.agg(F.sum("stars") / F.sum("n")).first()[0] or 0.0
    of_reviewer = Window.partitionBy("reviewer")
    cells = stored(
        cells.withColumn("extra", F.col("stars") - F.col("n") * mean)
        .withColumn("weight", F.col("n") / (F.sum("n").over(of_reviewer) + 1))
        .withColumn("habit", F.sum("extra").over(of_reviewer) * F.col("weight")),
        "weighted-cells",
    )
    # error: what the equations still lack; scale: their diagonal without the reviewers.
    totals = cells.groupBy("business").agg(
        F.sum("n").alias("votes"), (F.sum("stars") / F.sum("n")).alias("mean_stars"), F.sum(F.col("extra") - F.col("habit")).alias("error")
    )
    state = stored(
        totals.withColumn("scale", F.col("votes") + 1.0)
        .withColumn("offset", F.lit(0.0))
        .withColumn("direction", F.col("error") / F.col("scale")),
        "step-0",
    )
    businesses, first = state.agg(F.count("*"), F.sum(F.col("error") ** 2 / F.col("scale"))).first()
    left, step = first or 0.0, 0
    while left > 0 and left > tolerance**2 * first:
        step += 1
        sent = lookup_join(cells.select("business", "reviewer", "n", "weight"), state.select("business", "direction"), "business", businesses, "inner")
        met = sent.withColumn("met", F.sum(F.col("n") * F.col("direction")).over(of_reviewer) * F.col("weight"))
        back = met.groupBy("business").agg(F.sum("met").alias("met"))
        moved = state.join(back, "business").withColumn("change", F.col("scale") * F.col("direction") - F.col("met")).drop("met")
        moved = stored(moved, f"step-{step}")
        length = left / moved.agg(F.sum(F.col("direction") * F.col("change"))).first()[0]
        moved = moved.withColumn("error", F.col("error") - length * F.col("change"))
        before, left = left, moved.agg(F.sum(F.col("error") ** 2 / F.col("scale"))).first()[0]
        state = (
            moved.withColumn("offset", F.col("offset") + length * F.col("direction"))
            .withColumn("direction", F.col("error") / F.col("scale") + left / before * F.col("direction"))
            .drop("change")
        )
    return state.select("business", "votes", "mean_stars", (F.col("offset") + mean).alias("fair_stars"))
