"""Exact nearest vectors by inner product."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starboard.session import new_work_dir

# Scores are held in the BIGINT range; its lowest values mark what is no match.
HIGHEST = np.iinfo(np.int64).max
NO_MATCH = -HIGHEST


def _products(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact integer inner products, held in the BIGINT range.

    Doubles are exact up to 2^53.  Pairs that may pass it are worked out again in whole numbers.
    """
    with np.errstate(all="ignore"):
        scores = (queries @ rows.T).astype(np.int64)
        top = np.abs(queries).max(axis=1, initial=0)[:, None] * np.abs(rows).max(axis=1, initial=0) * max(queries.shape[1], 1)
    q, r = np.nonzero(~(top < 2**53))
    whole = np.frompyfunc(int, 1, 1)
    step = max(1, 2**18 // max(queries.shape[1], 1))
    for lo in range(0, len(q), step):
        i, j = q[lo : lo + step], r[lo : lo + step]
        exact = (whole(queries[i]) * whole(rows[j])).sum(axis=1)
        scores[i, j] = np.clip(exact, NO_MATCH + 1, HIGHEST).astype(np.int64)
    return scores


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the k highest scores in each row, ties to smaller ids.

    ``ids`` rises along each row.
    """
    n = scores.shape[1]
    if n > k:
        # The k-th score splits each row; of those equal to it, the first stay.
        limit = np.partition(scores, n - k, axis=1)[:, n - k : n - k + 1]
        above, tied = scores > limit, scores == limit
        keep = above | (tied & (np.cumsum(tied, axis=1) <= k - above.sum(axis=1, keepdims=True)))
        places = np.nonzero(keep)[1].reshape(len(scores), k)
        ids, scores = np.take_along_axis(ids, places, 1), np.take_along_axis(scores, places, 1)
    return ids, scores


def top_products(
    queries: DataFrame, rows: DataFrame, k: int = 10, query_block: int = 8192, tile: int = 4096, merge_ways: int = 64
) -> DataFrame:
    """The ``k`` rows with the highest inner product for each query.

    Both tables hold ``vec_id`` (BIGINT) and ``vector``, an array of whole
    numbers held as doubles.  Returns ``query_id``, ``rank`` from 1, ``vec_id``
    and ``score`` (BIGINT); ties go to the smaller ``vec_id``.  A row is no
    match for the query with its own id.  Null ids, null vectors and vectors
    that hold a null, NaN or infinite number take no part, and vectors only
    meet those of their own length.  A query id that is repeated counts once, with
    the smallest of its vectors; a repeated row can be matched as often as it is
    there.  Scores beyond the BIGINT range are held at its ends.

    Queries are cut into blocks of about ``query_block`` vectors.  One block at
    a time is sent to all tasks, which multiply it with tiles of ``tile`` rows
    and keep the best ``k`` of each query.  The tasks' lists are merged in two
    steps, ``merge_ways`` at first, and stored before the next block is sent, so
    neither the driver nor a task ever holds more than one block.
    """
    spark = queries.sparkSession
    usable = F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & F.forall(
        "vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    )

    def cleaned(df: DataFrame) -> DataFrame:
        return df.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<double>")).filter(usable)

    queries, rows = cleaned(queries), cleaned(rows)
    queries = queries.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    blocks = max(1, -(-queries.count() // query_block))
    folder = new_work_dir(spark, "top_products")
    dealt = queries.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
    dealt.repartition("block").write.partitionBy("block").parquet(f"{folder}/queries")
    dealt = spark.read.schema(dealt.schema).parquet(f"{folder}/queries")

    best_first = [F.desc("score"), F.asc("vec_id")]
    some = Window.partitionBy("query_id", F.pmod(F.xxhash64("vec_id"), F.lit(merge_ways))).orderBy(*best_first)
    everything = Window.partitionBy("query_id").orderBy(*best_first)

    def search(block: int) -> None:
        """Store the best rows of one block of queries."""
        part = dealt.filter(F.col("block") == block).select("vec_id", "vector").toArrow()
        ids = part.column(0).to_numpy()
        order = np.argsort(ids)
        vectors = part.column(1).to_pylist()
        by_size: dict[int, tuple[list, list]] = {}
        for i in order:
            one = by_size.setdefault(len(vectors[i]), ([], []))
            one[0].append(ids[i])
            one[1].append(vectors[i])
        sent = spark.sparkContext.broadcast(
            {n: (np.array(a, np.int64), np.array(b, float).reshape(len(a), n)) for n, (a, b) in by_size.items()}
        )

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            best: dict[int, tuple[np.ndarray, np.ndarray]] = {}
            for batch in batches:
                for lo in range(0, batch.num_rows, tile):
                    piece = batch.slice(lo, tile)
                    vec_ids, column = piece.column(0).to_numpy(), piece.column(1)
                    lengths = np.diff(column.offsets.to_numpy())
                    values = column.flatten().to_numpy(zero_copy_only=False)
                    begin = np.cumsum(lengths) - lengths
                    for n in np.unique(lengths):
                        if int(n) not in sent.value:
                            continue
                        query_ids, q = sent.value[int(n)]
                        own = np.flatnonzero(lengths == n)
                        own = own[np.argsort(vec_ids[own], kind="stable")]
                        shard = values[begin[own][:, None] + np.arange(n)]
                        found = np.broadcast_to(vec_ids[own], (len(q), len(own)))
                        scores = _products(q, shard)
                        scores[found == query_ids[:, None]] = NO_MATCH
                        found, scores = _best(found, scores, k)
                        if n in best:
                            found, scores = np.hstack([best[n][0], found]), np.hstack([best[n][1], scores])
                            order = np.argsort(found, axis=1, kind="stable")
                            found, scores = np.take_along_axis(found, order, 1), np.take_along_axis(scores, order, 1)
                        best[n] = _best(found, scores, k)
            for n, (found, scores) in best.items():
                query = np.repeat(sent.value[int(n)][0], found.shape[1])
                keep = scores.reshape(-1) != NO_MATCH
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x[keep]) for x in (query, found.reshape(-1), scores.reshape(-1))], ["query_id", "vec_id", "score"]
                )

        lists = rows.mapInArrow(scan, "query_id bigint, vec_id bigint, score bigint")
        (
            lists.withColumn("rank", F.row_number().over(some)).filter(F.col("rank") <= k)
            .withColumn("rank", F.row_number().over(everything)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score")
            .write.parquet(f"{folder}/best/block={block}")
        )
        sent.destroy()

    for block in range(blocks):
        search(block)
    return spark.read.schema("query_id bigint, rank int, vec_id bigint, score bigint").parquet(f"{folder}/best").drop("block")
