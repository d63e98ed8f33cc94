"""Quality rules on repetition inside a document.

A suffix array over a document's words has equal passages next to each
other.  The longest common prefixes of neighbours give every maximal repeated
passage; the union of their spans says how much of the document is repeated.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starboard.llm.words import SPACE, TextBlock, distinct, row_keys, scan_words, span_hashes, split_keys, text_blocks, windows

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
REPEAT_WINDOW = 5

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "covered_words", "longest_repeat")


def repeated_spans(words: np.ndarray, min_words: int) -> tuple[int, int]:
    """(words covered by repeated passages, words of the longest one).

    ``words`` holds one code per word.  Passages under ``min_words`` words do
    not count; a passage may overlap its own repetition.
    """
    n = len(words)
    rank = np.unique(words, return_inverse=True)[1].astype(np.int64)
    levels = [rank.astype(np.int32)]
    step = 1
    while step < n and rank.max(initial=0) < n - 1:
        after = np.zeros(n, np.int64)
        after[: n - step] = rank[step:] + 1
        rank = np.unique(rank * (n + 1) + after, return_inverse=True)[1]
        levels.append(rank.astype(np.int32))
        step *= 2
    order = np.argsort(rank)
    a, b = order[:-1].copy(), order[1:].copy()
    common = np.zeros(max(n - 1, 0), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        level = np.append(levels[k], -1)
        left, right = level[np.minimum(a, n)], level[np.minimum(b, n)]
        same = (left == right) & (left >= 0)
        for x in (a, b, common):
            x[same] += 1 << k
    longest = np.zeros(n, np.int64)
    np.maximum.at(longest, order[:-1], common)
    np.maximum.at(longest, order[1:], common)
    start = np.flatnonzero(longest >= min_words)
    depth = np.zeros(n + 1, np.int64)
    np.add.at(depth, start, 1)
    np.add.at(depth, start + longest[start], -1)
    return int((np.cumsum(depth[:n]) > 0).sum()), int(longest[start].max(initial=0))


def _repeated_windows(keys: np.ndarray) -> np.ndarray:
    """Flags the keys that occur twice or more."""
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    flags = np.zeros(len(keys), bool)
    flags[order[1:][same]] = True
    flags[order[:-1][same]] = True
    return flags


def measure(block: TextBlock, min_repeat_words: int) -> dict[str, np.ndarray]:
    """The figures of ``MEASURES`` for every row of a block."""
    data, offsets = block.data, block.offsets
    words = scan_words(block)
    inside = ~SPACE[data]
    out = {
        "n_words": words.counts,
        "word_chars": block.per_row(inside & ((data & 0xC0) != 0x80)),
        "n_symbols": block.per_row(SYMBOLS[data]),
    }

    breaks = np.flatnonzero(data == 10)
    edges = distinct(np.concatenate([offsets, breaks, breaks + 1]))
    filled = np.zeros(len(data) + 1, np.int64)
    np.cumsum(inside, out=filled[1:])
    lines = np.flatnonzero(filled[edges[1:]] > filled[edges[:-1]])
    start, end = edges[lines], edges[lines + 1]
    row = np.searchsorted(offsets, start, "right") - 1
    (line_hash,) = span_hashes(block, [(start, end)])
    distinct_row, _ = split_keys(distinct(row_keys(row, line_hash)))
    out["n_dup_lines"] = np.bincount(row, minlength=block.rows) - np.bincount(distinct_row, minlength=block.rows)

    def covered(size: int) -> tuple[np.ndarray, np.ndarray]:
        first, h = windows(words, size)
        twice = first[_repeated_windows(row_keys(words.row[first], h))]
        depth = np.zeros(len(words.hash) + 1, np.int64)
        depth[twice] += 1
        depth[twice + size] -= 1
        return np.bincount(words.row[np.cumsum(depth[:-1]) > 0], minlength=block.rows), distinct(words.row[twice])

    out["n_repeat_words"], _ = covered(REPEAT_WINDOW)
    # Only a row in which some window of the least length occurs twice has a repeated passage.
    _, rows = covered(min_repeat_words)
    out["covered_words"] = np.zeros(block.rows, np.int64)
    out["longest_repeat"] = np.zeros(block.rows, np.int64)
    begin = np.concatenate([[0], np.cumsum(words.counts)])
    for r in rows:
        out["covered_words"][r], out["longest_repeat"][r] = repeated_spans(
            words.hash[begin[r] : begin[r + 1]], min_repeat_words
        )
    return out


def repetition_rules(
    docs: DataFrame,
    text: str = "text",
    min_words: int = 10,
    max_repeat_percent: int = 20,
    min_repeat_words: int = 8,
    max_covered_percent: int = 20,
    max_longest_repeat: int = 100,
) -> DataFrame:
    """All rows of ``docs`` with a struct column ``repetition``.

    It holds the figures of ``MEASURES`` (BIGINT) and two verdicts.
    ``base_failed``: fewer than ``min_words`` words, or over
    ``max_repeat_percent`` of them in five-word windows that occur twice.
    ``kept``: not ``base_failed``, repeated passages of ``min_repeat_words``
    words or more cover ``max_covered_percent`` of the words at most, and none
    is longer than ``max_longest_repeat`` words.  Null and empty texts have no
    words and are not kept.  Equal rows get equal results, an empty table
    stays empty, and a column already called ``repetition`` is replaced.
    """
    fields = [f"{m}: bigint" for m in MEASURES] + ["base_failed: boolean", "kept: boolean"]

    @F.pandas_udf(f"struct<{', '.join(fields)}>")
    def judge(texts: pd.Series) -> pd.DataFrame:
        column = pa.array(texts, pa.large_string(), from_pandas=True)
        parts = [measure(block, min_repeat_words) for (block,) in text_blocks(column)]
        out = pd.DataFrame({m: np.concatenate([[], *(p[m] for p in parts)]).astype(np.int64) for m in MEASURES})
        n = out["n_words"]
        out["base_failed"] = (n < min_words) | (100 * out["n_repeat_words"] > max_repeat_percent * n)
        out["kept"] = (
            ~out["base_failed"]
            & (100 * out["covered_words"] <= max_covered_percent * n)
            & (out["longest_repeat"] <= max_longest_repeat)
        )
        return out

    return docs.withColumn("repetition", judge(F.col(text)))
