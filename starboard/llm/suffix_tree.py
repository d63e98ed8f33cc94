"""A language model from a probabilistic suffix tree.

Texts are read as their words' lower-cased bytes, an end mark after each word
and one after the text.  The tree's states are contexts of up to ``depth``
bytes.  A longer context only becomes a state if what follows it differs
enough from what follows its suffix.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starboard.llm.tables import stored
from starboard.llm.words import SPACE, TextBlock, Words, scan_words, text_blocks

# Marks after a word and after a text; neither occurs inside a word.
WORD_END, TEXT_END = 32, 10
# The end of a text also counts as a token.
END_TOKEN = np.uint64(1)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
# Counts are passed on once a task holds this many different ones.
HELD_COUNTS = 1_500_000
# A symbol takes about a hundred bytes while its block is worked on.
BLOCK_BYTES = 1 << 20
WORDS, CONTEXTS = 0, 1


def contexts(block: TextBlock, words: Words, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, last ``depth`` + 1 symbols) at every symbol; the newest is the lowest byte."""
    inside = np.flatnonzero(~SPACE[block.data])
    size = words.end - words.start
    word_ends = np.cumsum(size)
    ends = np.concatenate([[0], np.cumsum(words.counts)])
    text_ends = np.concatenate([[0], word_ends])[ends[1:]]
    symbols = np.insert(
        LOWER[block.data[inside]],
        np.concatenate([word_ends, text_ends]),
        np.repeat(np.array([WORD_END, TEXT_END], np.uint8), [len(word_ends), len(text_ends)]),
    )
    last = np.flatnonzero(symbols == TEXT_END)
    length = np.diff(last, prepend=-1)
    row = np.repeat(np.arange(block.rows), length)
    place = np.arange(len(symbols)) - np.repeat(last - length + 1, length)
    wide = symbols.astype(np.uint64)
    out = wide.copy()
    for k in range(1, depth + 1):
        before = np.zeros_like(wide)
        before[k:] = wide[:-k]
        before[place < k] = 0
        out |= before << np.uint64(8 * k)
    return row, out


@dataclass
class SuffixTree:
    """States by depth: sorted contexts with their counts, and sorted (context, next) counts."""

    states: list[tuple[np.ndarray, np.ndarray]]
    follows: list[tuple[np.ndarray, np.ndarray]]
    prior: float

    def probability(self, grams: np.ndarray) -> np.ndarray:
        """Of each gram's newest symbol after the rest.

        Every state's distribution is smoothed with that of the longest state
        that is its suffix; the root's with equal chances.
        """
        p = np.full(len(grams), 1 / 256)
        for k, ((known, total), (pairs, count)) in enumerate(zip(self.states, self.follows)):
            gram = grams & np.uint64((1 << 8 * (k + 1)) - 1)
            n = _look_up(known, total, gram >> np.uint64(8))
            p = np.where(n > 0, (_look_up(pairs, count, gram) + self.prior * p) / (n + self.prior), p)
        return p


def _look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    if not len(keys):
        return np.zeros(len(wanted))
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], 0)


def count_corpus(docs: DataFrame, depth: int) -> DataFrame:
    """(kind, key, n): how often each token and each run of symbols occurs in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = {WORDS: [], CONTEXTS: []}

        def merged(kind: int) -> tuple[np.ndarray, np.ndarray]:
            keys, n = (np.concatenate(x) for x in zip(*held[kind]))
            keys, group = np.unique(keys, return_inverse=True)
            return keys, np.bincount(group, n, minlength=len(keys)).astype(np.int64)

        def rows(kind: int) -> Iterator[pa.RecordBatch]:
            keys, n = merged(kind)
            for lo in range(0, len(keys), 1 << 17):
                part = slice(lo, lo + (1 << 17))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(keys[part]), kind, np.int32)), pa.array(keys[part].view(np.int64)), pa.array(n[part])],
                    ["kind", "key", "n"],
                )

        for batch in batches:
            for (block,) in text_blocks(batch.column(0), max_bytes=BLOCK_BYTES):
                words = scan_words(block, lower=True)
                ends = np.full(block.rows, END_TOKEN)
                held[WORDS].append(np.unique(np.concatenate([words.hash, ends]), return_counts=True))
                held[CONTEXTS].append(np.unique(contexts(block, words, depth)[1], return_counts=True))
                for kind, parts in held.items():
                    if len(parts) > 8:
                        held[kind] = [merged(kind)]
                        if len(held[kind][0][0]) > HELD_COUNTS:
                            yield from rows(kind)
                            held[kind] = []
        for kind, parts in held.items():
            if parts:
                yield from rows(kind)

    return docs.select("text").mapInArrow(count, "kind int, key bigint, n bigint").groupBy("kind", "key").agg(F.sum("n").alias("n"))


def learn_tree(counts: DataFrame, depth: int, prior: float, min_gain: float) -> SuffixTree:
    """Build the tree from the symbol runs of ``count_corpus``.

    A context stays if coding its next symbols with its own distribution, and
    not with that of its longest suffix in the tree, saves ``min_gain`` bits or
    more.  All contexts of one depth are tested at once as a table, from short
    to long; only those that stay are gathered, and their number grows with the
    corpus.
    """
    runs = counts.filter(F.col("kind") == CONTEXTS)
    levels = F.explode(F.array(*[
        F.struct(F.lit(k).alias("depth"), F.col("key").bitwiseAND(F.lit((1 << 8 * (k + 1)) - 1)).alias("gram"))
        for k in range(depth + 1)
    ]))
    follows = stored(runs.select(levels.alias("at"), "n").groupBy("at.depth", "at.gram").agg(F.sum("n").alias("n")), "symbol-runs")
    tree = SuffixTree([], [], prior)
    for k in range(depth + 1):
        level = follows.filter(F.col("depth") == k).select("gram", "n", F.shiftright("gram", 8).alias("context"))
        if k:
            level = level.withColumn("suffix", F.col("gram").bitwiseAND(F.lit((1 << 8 * k) - 1))).join(shorter, "suffix")
        else:
            level = level.withColumn("p", F.lit(1 / 256))
        # A context has 256 next symbols at most.
        context = Window.partitionBy("context")
        level = level.withColumn("total", F.sum("n").over(context))
        level = level.withColumn("gain", F.sum(F.col("n") * F.log2(F.col("n") / F.col("total") / F.col("p"))).over(context))
        kept = F.col("gain") >= min_gain if k else F.lit(True)
        own = (F.col("n") + prior * F.col("p")) / (F.col("total") + prior)
        level = stored(level.select("gram", "n", kept.alias("kept"), F.when(kept, own).otherwise(F.col("p")).alias("p")), "tree-level")
        shorter = level.select(F.col("gram").alias("suffix"), "p")
        found = level.filter("kept").select("gram", "n").toArrow()
        gram, n = found.column(0).to_numpy().astype(np.uint64), found.column(1).to_numpy().astype(float)
        order = np.argsort(gram)
        gram, n = gram[order], n[order]
        states, first = np.unique(gram >> np.uint64(8), return_index=True)
        tree.states.append((states, np.add.reduceat(n, first) if len(n) else n))
        tree.follows.append((gram, n))
    return tree


def score_texts(
    docs: DataFrame,
    training,
    depth: int = 5,
    min_gain: float = 20.0,
    prior: float = 4.0,
    common_words: int = 1 << 19,
) -> DataFrame:
    """Score every text with models learned from the rows where ``training`` is true.

    ``score`` is log10 of the suffix tree's probability of the text, and
    ``base_score`` that of independent tokens, whose counts have 0.1 added.
    Tokens are the words between ASCII white space, A-Z lower-cased, and one end
    of text.  Returns for each row of ``docs`` (``doc_id``, ``text``):
    ``doc_id``, ``trained``, ``n_tokens``, ``n_known`` (tokens that the training
    texts hold), ``train_tokens``, ``base_score`` and ``score``.

    Null and empty texts are the end of text alone.  A row for which
    ``training`` is null does not train.  Ids may be null or repeated.  Without
    training texts all tokens are equally unknown.

    The counts of the ``common_words`` most frequent words at most are sent to
    all tasks; the other words are joined to theirs.
    """
    spark = docs.sparkSession
    rows = docs.select("doc_id", "text", F.coalesce(training, F.lit(False)).alias("trained"))
    counts = stored(count_corpus(rows.filter("trained"), depth), "corpus-counts")
    tree = learn_tree(counts, depth, prior, min_gain)

    tokens = counts.filter(F.col("kind") == WORDS)
    classes = tokens.groupBy(F.floor(F.log2("n")).cast("int").alias("c")).agg(F.count("*").alias("words"), F.sum("n").alias("n")).collect()
    all_tokens, distinct = sum(r["n"] for r in classes), sum(r["words"] for r in classes)
    unit = all_tokens + 0.1 * (distinct + 1)
    least, held = 1 << 62, 0
    for r in sorted(classes, key=lambda r: -r["c"]):
        held += r["words"]
        if held > common_words:
            break
        least = 1 << r["c"]
    common = tokens.filter(F.col("n") >= least).select("key", "n").toArrow()
    keys = common.column(0).to_numpy().view(np.uint64)
    order = np.argsort(keys)
    shared = spark.sparkContext.broadcast((tree, keys[order], common.column(1).to_numpy()[order]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, known, count = shared.value
        for batch in batches:
            for (block,) in text_blocks(batch.column(1), max_bytes=BLOCK_BYTES):
                words = scan_words(block, lower=True)
                row = np.concatenate([words.row, np.arange(block.rows)])
                token = np.concatenate([words.hash, np.full(block.rows, END_TOKEN)])
                n = _look_up(known, count, token)
                found = n > 0
                logs = np.bincount(row[found], np.log10((n[found] + 0.1) / unit), minlength=block.rows).astype(float)
                rare = np.argsort(row[~found], kind="stable")
                ends = np.concatenate([[0], np.cumsum(np.bincount(row[~found], minlength=block.rows))]).astype(np.int32)
                at, grams = contexts(block, words, depth)
                grams, group = np.unique(grams, return_inverse=True)
                own = batch.slice(block.first, block.rows)
                yield pa.RecordBatch.from_arrays(
                    [
                        own.column(0),
                        own.column(2),
                        pa.array(words.counts + 1),
                        pa.array(np.bincount(row[found], minlength=block.rows)),
                        pa.array(logs),
                        pa.array(np.bincount(at, np.log10(tree.probability(grams))[group], minlength=block.rows).astype(float)),
                        pa.ListArray.from_arrays(ends, token[~found][rare].view(np.int64)),
                    ],
                    ["doc_id", "trained", "n_tokens", "common", "common_score", "score", "rare"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = rows.mapInArrow(
        score,
        f"doc_id {kind}, trained boolean, n_tokens bigint, common bigint, common_score double, score double, rare array<bigint>",
    )
    scored = stored(scored.withColumn("row", F.monotonically_increasing_id()), "scored-texts")
    rare = scored.select("row", F.explode("rare").alias("key"))
    rest = tokens.filter(F.col("n") < least).select("key", "n")
    summed = rare.join(rest, "key", "left").groupBy("row").agg(
        F.count("n").alias("rare_known"),
        F.sum(F.log10((F.coalesce("n", F.lit(0)) + 0.1) / unit)).alias("rare_score"),
    )
    return scored.join(summed, "row", "left").select(
        "doc_id",
        "trained",
        "n_tokens",
        (F.col("common") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(all_tokens).cast("long").alias("train_tokens"),
        (F.col("common_score") + F.coalesce("rare_score", F.lit(0.0))).alias("base_score"),
        "score",
    )
