"""Near-duplicate documents by exact Jaccard similarity of word n-grams.

Two sets can only be similar if they share one of their rarest elements, so
each document is indexed by a short prefix of its shingles, rarest first.
Documents with the same prefix and set size form one group; candidates are
found between groups and their members are then verified on the whole texts.

A large group of copies is never compared pairwise.  Every document is first
verified against one leader for each prefix element, the one in which most
elements follow, as it can be similar to most others.  What that connects,
also through others, needs no further comparison, and only prefix elements
that still hold documents of different components are searched for the
remaining pairs.

Unrelated documents that share a rare element grow faster in number than the
corpus.  A short parity sketch of each set tells nearly all of them apart, so
that only texts of likely pairs are moved.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starboard.llm.components import connected_components
from starboard.llm.tables import stored
from starboard.llm.words import TOKEN_BITS, row_keys, shingle_keys, split_keys, text_blocks

# Size of the table of shingle counts that orders shingles by rarity: 2^20
# numbers, whatever the corpus holds.
BUCKET_BITS = 20
SLICE_BITS = 14
RARITY_BITS = 8
BATCH_BYTES = 8 << 20
# Bits of a set's parity sketch, and of the table of ids that a join needs.
SKETCH_BITS = 10
ID_BITS = 23


def shingle_counts(docs: DataFrame, size: int) -> np.ndarray:
    """How many documents hold a shingle of each hash bucket, over the whole table."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << BUCKET_BITS, np.int64)
        for batch in batches:
            for (block,) in text_blocks(batch.column(0)):
                _, tokens = split_keys(shingle_keys(block, size))
                buckets = (tokens >> np.uint64(TOKEN_BITS - BUCKET_BITS)).astype(np.int64)
                counts += np.bincount(buckets, minlength=len(counts))
        yield slices(enumerate(counts.reshape(-1, 1 << SLICE_BITS)))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                total[part] = total.get(part, 0) + np.frombuffer(counts, np.int64)
        yield slices(total.items())

    def slices(items) -> pa.RecordBatch:
        items = list(items)
        return pa.RecordBatch.from_arrays(
            [pa.array([k for k, _ in items], pa.int32()), pa.array([v.tobytes() for _, v in items], pa.binary())],
            ["part", "counts"],
        )

    kind = "part int, counts binary"
    merged = docs.select("text").mapInArrow(count, kind).repartition("part").mapInArrow(add, kind)
    out = np.zeros((1 << (BUCKET_BITS - SLICE_BITS), 1 << SLICE_BITS), np.int64)
    for row in merged.collect():
        out[row["part"]] = np.frombuffer(row["counts"], np.int64)
    return out.reshape(-1)


def shingle_prefixes(docs: DataFrame, size: int, similarity: Fraction) -> DataFrame:
    """One row per document: id, set size, set signature, parity sketch and its
    rarest shingles.

    Bit i of the sketch says whether an odd number of shingles has hash i.  Two
    sketches differ in no more bits than their sets in shingles.
    """
    counts = shingle_counts(docs, size)
    rarity = np.minimum(8 * np.log2(counts + 1), (1 << RARITY_BITS) - 1).astype(np.uint8)
    shared = docs.sparkSession.sparkContext.broadcast(rarity)
    p, q = similarity.numerator, similarity.denominator

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rank = shared.value
        for batch in batches:
            for (block,) in text_blocks(batch.column(1)):
                row, token = split_keys(shingle_keys(block, size))
                n = np.bincount(row, minlength=block.rows)
                begin = np.concatenate([[0], np.cumsum(n)])
                sums = []
                for salt in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F):
                    h = (token + np.uint64(1)) * np.uint64(salt)
                    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum((h ^ (h >> np.uint64(29))) * h, dtype=np.uint64)])
                    sums.append((total[begin[1:]] - total[begin[:-1]]).view(np.int64))
                bit = (row << SKETCH_BITS) | (token & np.uint64((1 << SKETCH_BITS) - 1)).astype(np.int64)
                odd = np.packbits(np.bincount(bit, minlength=block.rows << SKETCH_BITS) & 1).view(np.int64)
                # Rarest first: the count's class, then the token's upper bits.
                order = rank[(token >> np.uint64(TOKEN_BITS - BUCKET_BITS)).astype(np.int64)].astype(np.uint64)
                order = (order << np.uint64(TOKEN_BITS - RARITY_BITS)) | (token >> np.uint64(RARITY_BITS))
                _, order = split_keys(np.sort((row.astype(np.uint64) << np.uint64(TOKEN_BITS)) | order))
                length = np.where(n > 0, n - -(-n * p // q) + 1, 0)
                place = np.arange(len(order)) - begin[row]
                rarest = order[place < length[row]].view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(block.first, block.rows),
                        pa.array(n, pa.int64()),
                        pa.array(sums[0]),
                        pa.array(sums[1]),
                        pa.ListArray.from_arrays(np.arange(block.rows + 1, dtype=np.int32) << (SKETCH_BITS - 6), odd),
                        pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(length)]).astype(np.int32), rarest),
                    ],
                    ["node", "n", "s1", "s2", "odd", "prefix"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        prefixes, "node bigint, n bigint, s1 bigint, s2 bigint, odd array<bigint>, prefix array<bigint>"
    )


def likely_in(rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """The rows whose ``id`` stands in ``pairs`` (a, b), and a few others.

    The ids are sent to all tasks as a table of bits of bounded size, so that no
    other row has to be moved for a join.
    """
    place = F.pmod(F.xxhash64("id"), F.lit(1 << ID_BITS))
    bit = F.expr("shiftleft(1L, cast(place % 64 as int))")
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).select(place.alias("place"))
    words = ids.groupBy(F.expr("place div 64").alias("word")).agg(F.bit_or(bit).alias("bits"))
    rows = rows.withColumn("place", place)
    return rows.join(F.broadcast(words), F.expr("place div 64 = word") & (F.col("bits").bitwiseAND(bit) != 0), "left_semi").drop("place")


def plausible(pairs: DataFrame, rows: DataFrame, similarity: Fraction) -> DataFrame:
    """The pairs (a, b) whose parity sketches don't rule out that they are similar."""
    p, q = similarity.numerator, similarity.denominator
    sketches = likely_in(rows.select(F.col("node").alias("id"), "n", "odd"), pairs)
    for side in ("a", "b"):
        pairs = pairs.join(sketches.select(F.col("id").alias(side), F.struct("n", "odd").alias(f"set_{side}")), side)
    apart = "aggregate(zip_with(set_a.odd, set_b.odd, (x, y) -> bit_count(x ^ y)), 0, (sum, x) -> sum + x)"
    return pairs.filter(f"{apart} * {p + q} <= {q - p} * (set_a.n + set_b.n)").select("a", "b").distinct()


def verified(pairs: DataFrame, docs: DataFrame, size: int, similarity: Fraction) -> DataFrame:
    """The pairs (a, b) whose whole texts are similar enough."""
    p, q = similarity.numerator, similarity.denominator

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, two in text_blocks(batch.column(2), batch.column(3)):
                x, y = shingle_keys(one, size), shingle_keys(two, size)
                both = np.bincount(split_keys(np.intersect1d(x, y, assume_unique=True))[0], minlength=one.rows)
                total = np.bincount(np.concatenate([split_keys(x)[0], split_keys(y)[0]]), minlength=one.rows)
                keep.append(both * (p + q) >= p * total)
            yield batch.select([0, 1]).filter(pa.array(np.concatenate([np.zeros(0, bool), *keep])))

    # Texts in no pair are left out once, before both sides need them.
    texts = stored(likely_in(docs.select(F.col("doc_id").cast("long").alias("id"), "text"), pairs), "paired-texts")
    sides = pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
    sides = sides.join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
    return sides.select("a", "b", "text_a", "text_b").mapInArrow(similar, "a bigint, b bigint")


def ngram_components(docs: DataFrame, size: int = 5, similarity: float = 0.8) -> DataFrame:
    """Group documents whose sets of word n-grams have a Jaccard similarity of
    ``similarity`` or more, directly or through others.

    ``docs`` needs ``doc_id`` (whole number) and ``text``; other columns are
    not read.  Returns ``doc_id``, ``n_shingles`` (set size) and
    ``component_id``, the smallest id of the group.  Words are separated by
    ASCII white space and A-Z are lower-cased; a text with fewer words than
    ``size`` is one n-gram.  Null, empty and blank texts have an empty set and
    link with nothing.  Rows with a null id come back with a null component
    and link with nothing; rows that repeat an id count as one document for
    linking and each comes back.
    """
    share = Fraction(str(similarity))
    p, q = share.numerator, share.denominator
    # Verified pairs carry two whole texts a row, so batches are bounded by size.
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    rows = stored(shingle_prefixes(docs, size, share), "shingle-prefixes")

    # Equal sets are one node, named after its smallest id.
    sets = ["n", "s1", "s2"]
    filled = rows.filter("n > 0 and node is not null")
    nodes = filled.groupBy(*sets).agg(F.min("node").alias("head"), F.min_by("prefix", "node").alias("prefix"))
    # Nodes with the same prefix and size are one group.
    key = F.xxhash64("prefix")
    grouped = nodes.groupBy("n", key.alias("k")).agg(F.min("head").alias("g"), F.min_by("prefix", "head").alias("prefix"))
    members = stored(nodes.select("head", "n", key.alias("k")).join(grouped.select("n", "k", "g"), ["n", "k"]).select("head", "n", "g"), "prefix-groups")

    def may_reach(a: str, b: str):
        """Sizes and places of a shared element leave room for the overlap needed."""
        need = f"{p} * ({a}.n + {b}.n)"
        return F.expr(f"({a}.n - {a}.at) * {p + q} >= {need} and ({b}.n - {b}.at) * {p + q} >= {need}")

    # Most shingles stand in one prefix only, or in two that can't pair; the others are kept with a leader.
    postings = grouped.select("g", "n", F.posexplode("prefix").alias("at", "token")).repartition("token")
    one = F.struct("at", "g", "n")
    leaders = postings.groupBy("token").agg(F.min(one).alias("l"), F.max(one).alias("m"), F.count("*").alias("c"))
    leaders = leaders.filter("c > 1").filter(F.expr("c > 2") | may_reach("l", "m")).select("token", "l")
    postings = stored(postings.join(leaders, "token"), "shared-postings")

    led = postings.alias("x").filter("x.g != x.l.g").filter(may_reach("x", "x.l"))
    first = stored(
        led.select(F.greatest("x.g", "x.l.g").alias("a"), F.least("x.g", "x.l.g").alias("b"))
        .union(members.filter("head > g").select(F.col("head").alias("a"), F.col("g").alias("b")))
        .distinct(),
        "leader-pairs",
    )
    # What the leaders connect, directly or through others, is one part from here on.
    found = connected_components(verified(stored(plausible(first, rows, share), "likely-leader-pairs"), docs, size, share))
    parts = members.join(found.select(F.col("node").alias("head"), F.col("component").alias("part")), "head", "left")
    parts = stored(parts.withColumn("part", F.coalesce("part", "head")), "partial-components")
    spread = parts.groupBy("g").agg(F.min("part").alias("lo"), F.max("part").alias("hi"))
    open_tokens = (
        postings.join(spread, "g").groupBy("token").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi")).filter("lo < hi").select("token")
    )
    entries = postings.join(open_tokens, "token", "left_semi").join(parts.select("g", "head", "part"), "g").select("token", "head", "part", "n", "at")
    # Members of one group share its whole prefix, also where no other group does.
    split = parts.join(spread.filter("lo < hi").select("g"), "g").select(F.col("g").alias("token"), "head", "part", "n", F.lit(0).alias("at"))
    entries = stored(entries.union(split), "open-postings")
    # A document only goes on to the components in which something may reach it.
    reach = f"(n - at) * {p + q} - {p} * n"
    other = entries.groupBy("token", F.col("part").alias("other")).agg(F.min("n").alias("low"), F.max(F.expr(reach)).alias("far"))
    across = entries.join(other, "token").filter(f"part > other and {reach} >= {p} * low and far >= {p} * n").drop("low", "far")
    rest = (
        across.alias("x")
        .join(entries.alias("y"), F.expr("x.token = y.token and x.other = y.part"))
        .filter(may_reach("x", "y"))
        .select(F.greatest("x.head", "y.head").alias("a"), F.least("x.head", "y.head").alias("b"))
        .distinct()
        .join(first, ["a", "b"], "left_anti")
    )
    rest = plausible(stored(rest, "remaining-pairs"), rows, share)
    links = verified(stored(rest, "likely-remaining-pairs"), docs, size, share)
    links = links.union(parts.filter("head > part").select(F.col("head").alias("a"), F.col("part").alias("b")))

    found = connected_components(links)
    heads = nodes.select(*sets, "head").join(found.withColumnRenamed("node", "head"), "head", "left")
    heads = heads.select(*sets, F.coalesce("component", "head").alias("component"))
    return rows.join(heads, sets, "left").select(
        F.col("node").alias("doc_id"),
        F.col("n").alias("n_shingles"),
        F.when(F.col("node").isNotNull(), F.coalesce("component", "node")).alias("component_id"),
    )
