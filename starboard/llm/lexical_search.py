"""Ranked keyword search: which documents answer each item best.

A document's terms act on its score through impacts, which grow with their
occurrences and shrink with its length.  All impacts of a document fold into a
sketch of fixed width: each term has a hashed place, and each place keeps the
highest impact.  Weighted with an item's terms, the sketch bounds the item's
score from above, so that only documents whose bound reaches an item's best
scores so far are scored exactly.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starboard.llm.tables import stored
from starboard.llm.words import TOKEN_BITS, TextBlock, row_keys, scan_words, split_keys, text_blocks

# Terms are runs of ASCII letters, digits and anything beyond ASCII.
TERM_GAP = np.zeros(256, bool)
TERM_GAP[:128] = True
TERM_GAP[[*b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"]] = False
# Length counts for 75 % of a document's size factor; impacts are in millionths.
LENGTH_PERCENT = 75
# Pairs of a document and an item that are scored at once.
PAIRS = 1 << 16
DOCUMENTS, TERMS = -1, -2


def term_counts(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted (row, term) keys of a block, their occurrences, and the rows' lengths in terms."""
    words = scan_words(block, lower=True, space=TERM_GAP)
    keys = np.sort(row_keys(words.row, words.hash))
    first = np.flatnonzero(np.concatenate([np.ones(min(len(keys), 1), bool), keys[1:] != keys[:-1]]))
    return keys[first], np.diff(np.append(first, len(keys))), words.counts


@dataclass
class Items:
    """Items as lists of (term, weight); ``terms`` is sorted, ``place`` points into it."""

    ids: np.ndarray
    terms: np.ndarray
    item: np.ndarray
    place: np.ndarray
    times: np.ndarray

    @classmethod
    def read(cls, ids: np.ndarray, texts: pa.Array) -> "Items":
        item, term, times = [], [], []
        for (block,) in text_blocks(texts):
            keys, n, _ = term_counts(block)
            row, token = split_keys(keys)
            item.append(row + block.first)
            term.append(token)
            times.append(n)
        terms, place = np.unique(np.concatenate([np.zeros(0, np.uint64), *term]), return_inverse=True)
        return cls(ids, terms, np.concatenate([np.zeros(0, np.int64), *item]), place, np.concatenate([np.zeros(0, np.int64), *times]))


@dataclass
class Search:
    """Items with their terms' weights, ready to meet blocks of documents."""

    items: Items
    weights: np.ndarray
    documents: int
    all_terms: int
    width: int
    k: int

    def __post_init__(self):
        items, n = self.items, len(self.items.ids)
        self.value = items.times * self.weights[items.place]
        self.ends = np.searchsorted(items.item, np.arange(n + 1))
        self.query = np.zeros((n, self.width), np.float32)
        np.add.at(self.query, (items.item, self.place_of(items.terms[items.place])), self.value)
        self.scores = np.zeros((n, self.k), np.int64)
        self.found = np.zeros((n, self.k), np.int64)

    def place_of(self, terms: np.ndarray) -> np.ndarray:
        return (terms % np.uint64(self.width)).astype(np.int64)

    def meet(self, block: TextBlock, doc_ids: np.ndarray) -> None:
        """Put the block's documents among the best of each item, where they belong."""
        keys, times, lengths = term_counts(block)
        row, term = split_keys(keys)
        size = 100 - LENGTH_PERCENT + LENGTH_PERCENT * lengths * self.documents // max(self.all_terms, 1)
        impact = 1_000_000_000 * times // (1000 * times + 8 * size[row])
        sketch = np.zeros((block.rows, self.width), np.float32)
        np.maximum.at(sketch.reshape(-1), row * self.width + self.place_of(term), impact.astype(np.float32))
        # Sums of single-precision numbers may fall short by far less than this.
        bounds = self.query @ sketch.T * np.float32(1.001)
        step = self.k
        while True:
            least = np.maximum(self.scores[:, -1:], 1)
            chosen = bounds >= least
            if not chosen.any():
                return
            if step < block.rows:
                chosen &= bounds >= np.partition(bounds, block.rows - step, axis=1)[:, block.rows - step, None]
            bounds[chosen] = -1
            item, doc = np.nonzero(chosen)
            for lo in range(0, len(item), PAIRS):
                part = slice(lo, lo + PAIRS)
                self.keep(item[part], doc_ids[doc[part]], self.exact(item[part], doc[part], keys, impact))
            step *= 8

    def exact(self, item: np.ndarray, doc: np.ndarray, keys: np.ndarray, impact: np.ndarray) -> np.ndarray:
        n = self.ends[item + 1] - self.ends[item]
        begin = np.cumsum(n) - n
        at = np.arange(n.sum()) + np.repeat(self.ends[item] - begin, n)
        wanted = (np.repeat(doc, n).astype(np.uint64) << np.uint64(TOKEN_BITS)) | self.items.terms[self.items.place[at]]
        there = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        return np.add.reduceat(np.where(keys[there] == wanted, self.value[at] * impact[there], 0), begin)

    def keep(self, item: np.ndarray, doc_id: np.ndarray, score: np.ndarray) -> None:
        old = np.unique(item)
        item = np.concatenate([item, np.repeat(old, self.k)])
        score = np.concatenate([score, self.scores[old].reshape(-1)])
        doc_id = np.concatenate([doc_id, self.found[old].reshape(-1)])
        order = np.lexsort([doc_id, -score, item])
        first = np.searchsorted(item[order], old)
        best = order[first[:, None] + np.arange(self.k)]
        self.scores[old], self.found[old] = score[best], doc_id[best]


def rank_documents(
    docs: DataFrame, items: DataFrame, k: int = 10, width: int = 2048, item_block: int = 2048, merge_ways: int = 64
) -> DataFrame:
    """The ``k`` documents with the highest score for each item.

    ``docs`` has ``doc_id`` (BIGINT) and ``text``, ``items`` has ``item_id`` and
    ``text``; A-Z count as a-z.  A term in df of the N documents that hold any
    weighs w = floor(1000 ln((2N + 2) / (2df + 1))).  A document's score sums
    w * (10^9 tf div (1000 tf + 8m)) over the item's terms, repeats included; tf is
    the term's occurrences and m = 25 + 75 * length div the mean length.

    Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``; only scores above
    0 count, and ties go to the smaller ``doc_id``.  Null and empty texts hold no
    terms.  Rows with a null id are never returned, but documents of theirs count in
    N, df and the mean length.  A repeated item id counts once, with the smallest of
    its texts; repeated documents can be found as often as they are there.  Very
    long texts are read whole.

    ``item_block`` items at a time are sent to all tasks, and two scans of the
    documents serve them: one for df, one for the search.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    items = items.filter("item_id is not null").groupBy("item_id").agg(F.min("text").alias("text"))
    items = stored(items, "search-items")
    blocks = max(1, -(-items.count() // item_block))

    def search(number: int) -> DataFrame:
        part = items.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == number).toArrow().combine_chunks()
        wanted = Items.read(np.arange(part.num_rows), part.column(1))
        terms = spark.sparkContext.broadcast(wanted.terms)

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            df, documents, length = np.zeros(len(terms.value) + 1, np.int64), 0, 0
            for batch in batches:
                for (block,) in text_blocks(batch.column(0)):
                    keys, _, lengths = term_counts(block)
                    token = split_keys(keys)[1]
                    at = np.searchsorted(terms.value, token)
                    known = np.append(terms.value, np.uint64(0))[at] == token
                    df += np.bincount(at[known & (at < len(terms.value))], minlength=len(df))
                    documents += int((lengths > 0).sum())
                    length += int(lengths.sum())
            held = np.flatnonzero(df)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.append(held, [DOCUMENTS, TERMS])), pa.array(np.append(df[held], [documents, length]))], ["term", "n"]
            )

        counted = texts.select("text").mapInArrow(count, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n"))
        totals = dict(map(tuple, counted.collect()))
        documents = totals.get(DOCUMENTS, 0)
        weights = [floor(1000 * log((2 * documents + 2) / (2 * totals.get(t, 0) + 1))) for t in range(len(wanted.terms))]
        sent = spark.sparkContext.broadcast((wanted, np.array(weights, np.int64), documents, totals.get(TERMS, 0), width, k))

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            search = Search(*sent.value)
            for batch in batches:
                for (block,) in text_blocks(batch.column(1)):
                    search.meet(block, batch.column(0).slice(block.first, block.rows).to_numpy())
            item, place = np.nonzero(search.scores)
            yield pa.RecordBatch.from_arrays(
                [pa.array(item), pa.array(search.found[item, place]), pa.array(search.scores[item, place])], ["item", "doc_id", "score"]
            )

        ids = spark.createDataFrame(pa.table({"item": wanted.ids, "item_id": part.column(0)}))
        lists = texts.filter("doc_id is not null").mapInArrow(scan, "item bigint, doc_id bigint, score bigint")
        best = [F.desc("score"), F.asc("doc_id")]
        some = Window.partitionBy("item", F.pmod(F.xxhash64("doc_id"), F.lit(merge_ways))).orderBy(*best)
        ranked = (
            lists.withColumn("rank", F.row_number().over(some)).filter(F.col("rank") <= k)
            .withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(*best))).filter(F.col("rank") <= k)
        )
        result = stored(ranked.join(ids, "item").select("item_id", "rank", "doc_id", "score"), "search-results")
        terms.unpersist()
        sent.unpersist()
        return result

    return reduce(DataFrame.union, [search(b) for b in range(blocks)])
