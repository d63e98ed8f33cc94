"""Phrases whose words stand together more often than their parts explain.

Word sequences are counted in weighted acyclic automata: each sequence is a
path of words from the start, and its weight is how often it occurs.  Every
task builds such a transducer from the sorted sequences of its own texts, part
by part; Spark then unites the tasks' transducers, adding the weights of equal
paths.  A phrase's parts are paths too, and joins look up their weights.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starboard.llm.tables import stored
from starboard.llm.words import TextBlock, mix, scan_words, span_hashes, text_blocks

# A text is cut into pieces at these bytes, and a piece into words at blanks.
PIECE_END = np.zeros(256, bool)
PIECE_END[[10, 11, 12, 13, *b".,;:!?"]] = True
WORD_GAP = PIECE_END.copy()
WORD_GAP[[9, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
# Marks of frequent sequences take 2^26 bits, however many there are.
MARK_BITS = 26
# Paths are passed on once a task holds this many.
HELD_PATHS = 800_000
BLOCK_BYTES = 1 << 20


@dataclass
class CountTransducer:
    """Paths in order of their words, with weights; ``steps`` has one array per word."""

    steps: list[np.ndarray]
    weights: np.ndarray

    @classmethod
    def built(cls, steps: list[np.ndarray], weights: np.ndarray) -> "CountTransducer":
        """Sort sequences and make one path of equal ones."""
        order = np.lexsort(steps[::-1])
        steps = [s[order] for s in steps]
        fresh = np.zeros(len(order), bool)
        fresh[:1] = True
        for s in steps:
            fresh[1:] |= s[1:] != s[:-1]
        first = np.flatnonzero(fresh)
        return cls([s[first] for s in steps], np.add.reduceat(weights[order], first) if len(first) else weights[:0])

    @classmethod
    def union(cls, parts: list["CountTransducer"]) -> "CountTransducer":
        steps = [np.concatenate(s) for s in zip(*(p.steps for p in parts))]
        return cls.built(steps, np.concatenate([p.weights for p in parts]))


def _words(texts: TextBlock, langs: TextBlock):
    """Words of a block, each word's key within its row's language, and its piece."""
    words = scan_words(texts, lower=True, space=WORD_GAP)
    (lang,) = span_hashes(langs, [(langs.offsets[:-1], langs.offsets[1:])])
    ends = np.concatenate([[0], np.cumsum(PIECE_END[texts.data])])
    # Mixed once more, the language can't cancel out a word spelled like it.
    # Adding the row keeps rows apart where no piece ends between them.
    return words, mix(words.hash ^ mix(lang)[words.row]), ends[words.start] + words.row


def _slot(steps: list[np.ndarray]) -> np.ndarray:
    h = np.zeros(len(steps[0]), np.uint64)
    for s in steps:
        h = mix(h * np.uint64(0xD6E8FEB86659FD93) + s)
    return (h >> np.uint64(64 - MARK_BITS)).astype(np.int64)


def _key_names(size: int) -> list[str]:
    return [f"k{i}" for i in range(1, size + 1)]


def _batch(columns: dict) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns.values()], list(columns))


def count_words(docs: DataFrame) -> DataFrame:
    """(lang, k1, word, n): the words of each language, with the key that sequences use."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang = batch.column(0)
            for langs, texts in text_blocks(lang, batch.column(1), max_bytes=BLOCK_BYTES):
                words, keys, _ = _words(texts, langs)
                keys, first, n = np.unique(keys, return_index=True, return_counts=True)
                if not len(keys):
                    continue
                start, size = words.start[first], words.end[first] - words.start[first]
                ends = np.concatenate([[0], np.cumsum(size)])
                letters = LOWER[texts.data[np.arange(ends[-1]) + np.repeat(start - ends[:-1], size)]]
                text = pa.LargeStringArray.from_buffers(len(keys), pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(letters))
                yield _batch({
                    "lang": lang.take(pa.array(langs.first + words.row[first])),
                    "k1": keys.view(np.int64),
                    "word": text.cast(pa.string()),
                    "n": n.astype(np.int64),
                })

    counted = docs.mapInArrow(scan, "lang string, k1 bigint, word string, n bigint")
    return counted.groupBy("lang", "k1", "word").agg(F.sum("n").alias("n"))


def count_sequences(docs: DataFrame, size: int, marks: np.ndarray) -> DataFrame:
    """(k1, ..., n): how often runs of ``size`` words within a piece occur.

    Only runs whose two parts of one word less are in ``marks`` are counted; a
    run can't be more frequent than its parts.
    """
    shared = docs.sparkSession.sparkContext.broadcast(marks)
    names = _key_names(size)

    def rows(paths: CountTransducer) -> Iterator[pa.RecordBatch]:
        for lo in range(0, len(paths.weights), 1 << 17):
            part = slice(lo, lo + (1 << 17))
            yield _batch({**{k: s[part].view(np.int64) for k, s in zip(names, paths.steps)}, "n": paths.weights[part]})

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[CountTransducer] = []
        for batch in batches:
            for langs, texts in text_blocks(batch.column(0), batch.column(1), max_bytes=BLOCK_BYTES):
                _, keys, piece = _words(texts, langs)
                n = max(len(keys) - size + 1, 0)
                parts = len(keys) - size + 2
                known = _marked(shared.value, _slot([keys[i : parts + i] for i in range(size - 1)])) if n else np.zeros(1, bool)
                at = np.flatnonzero(known[:-1] & known[1:] & (piece[:n] == piece[size - 1 :])) if n else np.zeros(0, np.int64)
                held.append(CountTransducer.built([keys[at + i] for i in range(size)], np.ones(len(at), np.int64)))
                if len(held) > 8:
                    held = [CountTransducer.union(held)]
                    if len(held[0].weights) > HELD_PATHS:
                        yield from rows(held.pop())
        if held:
            yield from rows(CountTransducer.union(held))

    counted = docs.mapInArrow(scan, ", ".join(f"{k} bigint" for k in [*names, "n"]))
    return counted.groupBy(*names).agg(F.sum("n").alias("n"))


def _marked(marks: np.ndarray, slot: np.ndarray) -> np.ndarray:
    return (marks[slot >> 6] >> (slot & 63).astype(np.uint64)) & np.uint64(1) == 1


def mark(paths: DataFrame, size: int) -> np.ndarray:
    """One bit for every path, at a place that its words give.

    Different paths can share a bit, so a marked path may be none of ``paths``,
    but an unmarked one never is.  The driver gets 2^20 numbers at most.
    """

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slot = _slot([batch.column(i).to_numpy().view(np.uint64) for i in range(size)])
            yield _batch({"cell": slot >> 6, "bit": (np.uint64(1) << (slot & 63).astype(np.uint64)).view(np.int64)})

    found = paths.select(*_key_names(size)).mapInArrow(cells, "cell bigint, bit bigint")
    found = found.groupBy("cell").agg(F.bit_or("bit").alias("bit")).toArrow()
    marks = np.zeros(1 << (MARK_BITS - 6), np.uint64)
    marks[found.column(0).to_numpy()] = found.column(1).to_numpy().view(np.uint64)
    return marks


def _strength(a: str, left: str, right: str):
    """floor(1000000 * a * a / (left * right)), exact for counts below 10^13."""
    return F.expr(
        f"(1000000BD * cast({a} as decimal(13, 0)) * cast({a} as decimal(13, 0)))"
        f" div (cast({left} as decimal(13, 0)) * cast({right} as decimal(13, 0)))"
    )


def find_phrases(docs: DataFrame, least: int = 10, inside_percent: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two or three words for each language.

    ``docs`` has ``lang`` and ``text``.  Texts are lower-cased (A-Z only) and cut
    into pieces at ``.,;:!?`` and line ends; words lie between blanks and tabs.  A
    phrase must occur ``least`` times.  Cut in two, its score is a million times
    its count squared, over the product of its parts' counts; the weakest cut
    decides.  A pair is left out if a phrase of three words that holds it has
    ``inside_percent`` of its count or more.

    Returns ``lang``, ``rank``, ``phrase``, ``a`` (its count), ``l`` and ``r`` (its
    parts' counts), ``n`` (all words of the language) and ``score``; ties go to the
    higher count, then the first phrase in byte order.  A null language counts as
    ``und``.  Null and empty texts hold no words, repeated rows count each time,
    and texts of any length are read whole.  Without frequent phrases the result
    is empty.
    """
    rows = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    words = stored(count_words(rows), "word-counts")
    sizes = words.groupBy("lang").agg(F.sum("n").alias("all_words"))
    often = F.col("n") >= least
    words = words.filter(often)
    pairs = stored(count_sequences(rows, 2, mark(words, 1)).filter(often), "word-pairs")
    triples = stored(count_sequences(rows, 3, mark(pairs, 2)).filter(often), "word-triples")

    def one(k: str, n: str) -> DataFrame:
        return words.select(F.col("k1").alias(k), F.col("n").alias(n))

    def two(first: str, second: str, n: str) -> DataFrame:
        return pairs.select(F.col("k1").alias(first), F.col("k2").alias(second), F.col("n").alias(n))

    around = triples.select("k1", "k2", "n").union(triples.select("k2", "k3", "n"))
    around = around.groupBy("k1", "k2").agg(F.max("n").alias("longer"))
    free = pairs.join(around, ["k1", "k2"], "left").filter(
        F.col("longer").isNull() | (100 * F.col("longer") < inside_percent * F.col("n"))
    )
    short = (
        free.join(one("k1", "l"), "k1").join(one("k2", "r"), "k2")
        .select("k1", "k2", F.lit(None).cast("bigint").alias("k3"), F.col("n").alias("a"), "l", "r", _strength("n", "l", "r").alias("score"))
    )
    long = (
        triples.join(one("k1", "l1"), "k1").join(two("k2", "k3", "r1"), ["k2", "k3"])
        .join(two("k1", "k2", "l2"), ["k1", "k2"]).join(one("k3", "r2"), "k3")
        .withColumns({"s1": _strength("n", "l1", "r1"), "s2": _strength("n", "l2", "r2")})
    )
    later = F.col("s2") < F.col("s1")
    long = long.select(
        "k1", "k2", "k3", F.col("n").alias("a"),
        F.when(later, F.col("l2")).otherwise(F.col("l1")).alias("l"),
        F.when(later, F.col("r2")).otherwise(F.col("r1")).alias("r"),
        F.least("s1", "s2").alias("score"),
    )
    # Ties at the end of a list are settled by the phrases' texts, so they stay until those are there.
    lang = words.select("k1", "lang")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    found = short.union(long).join(lang, "k1").withColumn("place", F.rank().over(best)).filter(F.col("place") <= top)
    for i in (1, 2, 3):
        text = words.select(F.col("k1").alias(f"k{i}"), F.col("word").alias(f"w{i}"))
        found = found.join(text, f"k{i}", "left")
    found = found.withColumn("phrase", F.concat_ws(" ", "w1", "w2", "w3"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (
        found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
        .join(sizes, "lang")
        .select("lang", F.col("rank").cast("bigint"), "phrase", "a", "l", "r", F.col("all_words").alias("n"), "score")
    )
