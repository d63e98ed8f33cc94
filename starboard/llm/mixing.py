"""Mixing sources to target weights by Poisson replication."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starboard.llm.tables import stored

# A draw is inverted from a table of at most this many cumulative
# probabilities; larger means are sums of draws with a mean of MAX_MEAN or less.
MAX_MEAN = 8.0
TABLE_STEPS = 60


def _uniform(*parts):
    """A number in [0, 1) that depends on ``parts`` alone."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(float(1 << 53))


def mix_sources(
    docs: DataFrame,
    weights: dict[str, float] | None = None,
    smoothing: float = 0.7,
    total_bytes: int | None = None,
    seed: int = 0,
    source: str = "source",
    text: str = "text",
    copy: str = "copy",
) -> DataFrame:
    """Repeat or drop documents so that each source has its target share of the text.

    A source's mean repetition rate is its target size by its present size.
    Each document draws its number of copies from a Poisson distribution with
    that mean, by inverting it at a number hashed from ``seed``, the document's
    columns and nothing else, so a run can be repeated.  Copies are numbered
    from 1 in column ``copy`` (which replaces one of that name) and all rows are
    shuffled into random order.

    ``weights`` gives each source's share of the mix; a source that it lacks has
    none.  Without it a source weighs its size to the power ``smoothing``.
    ``total_bytes`` is the size of the mix, by default that of ``docs``.  A null
    source is a source of its own.  Null and empty texts count as one byte.
    Equal rows draw equal numbers.  An empty table gives an empty mix.
    """
    columns = [c for c in docs.columns if c != copy]
    rows = docs.select(F.struct(*columns).alias("doc"))
    name = F.col(f"doc.{source}").cast("string")
    size = F.octet_length(F.coalesce(F.col(f"doc.{text}"), F.lit(""))) + 1
    sizes = stored(rows.groupBy(name.alias("name")).agg(F.sum(size).alias("bytes")), "source-sizes")

    if weights is None:
        weight = F.pow(F.col("bytes"), F.lit(smoothing))
    else:
        given = F.create_map(*[F.lit(x) for k, w in weights.items() for x in (k, float(w))]) if weights else None
        weight = F.coalesce(F.try_element_at(given, F.coalesce("name", F.lit(""))), F.lit(0.0)) if weights else F.lit(0.0)
    sums = sizes.agg(F.sum(weight).alias("weight"), F.sum("bytes").alias("bytes")).first()
    scale = (total_bytes or sums["bytes"] or 0) / (sums["weight"] or 1.0)
    mean = weight * F.lit(scale) / F.col("bytes")
    rates = sizes.select("name", F.greatest(F.ceil(mean / MAX_MEAN), F.lit(1)).alias("draws"), mean.alias("rate"))
    one = F.col("rate") / F.col("draws")
    # Cumulative probabilities of 0, 1, 2, ... copies in one draw.
    table = F.aggregate(
        F.sequence(F.lit(1), F.lit(TABLE_STEPS)),
        F.struct(F.exp(-one).alias("p"), F.array(F.exp(-one)).alias("below")),
        lambda acc, k: F.struct(
            (acc["p"] * one / k).alias("p"),
            F.concat(acc["below"], F.array(F.element_at(acc["below"], -1) + acc["p"] * one / k)).alias("below"),
        ),
        lambda acc: acc["below"],
    )
    rates = stored(rates.select("name", "draws", table.alias("below")), "source-rates")

    identity = F.xxhash64(F.lit(seed), F.to_json(F.struct(*[F.col(f"doc.{c}") for c in columns if c != text])), F.col(f"doc.{text}"))
    copies = F.aggregate(
        F.sequence(F.lit(1), F.col("draws")),
        F.lit(0),
        lambda n, k: n + F.size(F.filter("below", lambda p: p <= _uniform("identity", k))),
    )
    drawn = (
        rows.withColumn("identity", identity)
        .join(rates, name.eqNullSafe(F.col("name")))
        .select("doc", "identity", copies.alias("copies"))
        .filter("copies > 0")
        .select("doc", "identity", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
    )
    order = F.xxhash64(F.lit(seed + 1), "identity", "copy")
    shuffled = drawn.withColumn("place", order).repartition("place").sortWithinPartitions("place")
    return shuffled.select("doc.*", F.col("copy").alias(copy))
