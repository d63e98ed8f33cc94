import math

from pyspark.sql import functions as F

from starboard.llm.mixing import mix_sources


def corpus(spark, n=6000):
    """Made-up texts of equal length, most of them from one source."""
    rows = spark.range(n).select(
        F.col("id").alias("doc_id"), F.lit("word " * 20).alias("text"),
        F.when(F.col("id") % 3 == 0, "small").otherwise("large").alias("source"), F.lit("x").alias("copies"),
    )
    return rows


def test_sources_reach_their_weights(spark):
    mixed = mix_sources(corpus(spark), weights={"small": 3.0, "large": 1.0}, seed=3)
    sizes = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(sizes["small"] - 4500) < 5 * math.sqrt(4500) and abs(sizes["large"] - 1500) < 5 * math.sqrt(1500)
    # Copies of one document follow a Poisson distribution with mean 4500 / 2000.
    small = [r["count"] for r in mixed.filter("source = 'small'").groupBy("doc_id").count().collect()]
    for k in range(6):
        want = 2000 * math.exp(-2.25) * 2.25**k / math.factorial(k)
        got = small.count(k) if k else 2000 - len(small)
        assert abs(got - want) < 5 * math.sqrt(want)


def test_large_means_and_repeated_runs(spark):
    docs = corpus(spark, 300)
    mixed = mix_sources(docs, weights={"small": 1.0}, total_bytes=101 * 100 * 50)
    counts = [r["count"] for r in mixed.groupBy("doc_id").count().collect()]
    assert len(counts) == 100 and abs(sum(counts) - 5000) < 5 * math.sqrt(5000)
    again = mix_sources(docs.repartition(7), weights={"small": 1.0}, total_bytes=101 * 100 * 50)
    assert sorted(map(tuple, mixed.collect())) == sorted(map(tuple, again.collect()))


def test_odd_rows(odd_documents):
    mixed = mix_sources(odd_documents, smoothing=1.0)
    assert mixed.columns == [*odd_documents.columns, "copy"] and 0 < mixed.count() < 3 * odd_documents.count()
    assert mix_sources(odd_documents.limit(0)).count() == 0
    assert mix_sources(odd_documents, weights={}).count() == 0
