"""Packing tokenised documents into training sequences of equal cost."""

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from starboard.llm.words import TextBlock, scan_words, text_blocks

# Documents are packed together once they hold this many tokens.
PACK_TOKENS = 1 << 22
# Different words whose token ids a task remembers.
MEMORY_WORDS = 1_000_000

_LETTER = np.zeros(256, bool)
_LETTER[[*range(48, 58), *range(65, 91), *range(97, 123)]] = True
_SIGN = np.zeros(256, bool)
_SIGN[[b for b in range(33, 127) if not _LETTER[b] and b != ord("'")]] = True
_BETWEEN = "\x01"


class WordTokenizer:
    """Token ids of texts, looked up by word.

    For lower-casing tokenizers that drop white space and never join letters
    with ASCII signs other than apostrophes: a text's ids are then the ids of
    its words and signs in order.  Each different word is tokenised once.
    """

    def __init__(self, file: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(file)
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        (self.between,) = self.tokenizer.encode(_BETWEEN, add_special_tokens=False).ids
        self.forget()

    def forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.begin = self.size = np.zeros(0, np.int64)
        self.flat = np.zeros(0, np.uint32)

    def learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """Add new words; ``hashes`` rises."""
        ids, sizes = [], []
        for lo in range(0, len(words), 2048):
            some = words[lo : lo + 2048]
            if any(_BETWEEN in w for w in some):
                own = [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(some, add_special_tokens=False)]
                sizes.append([len(x) for x in own])
                ids += own
            else:
                text = f" {_BETWEEN} ".join(some) + f" {_BETWEEN}"
                (found,) = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
                found = np.array(found.ids, np.uint32)
                ends = np.flatnonzero(found == self.between)
                sizes.append(np.diff(ends, prepend=-1) - 1)
                ids.append(found[found != self.between])
        sizes = np.concatenate(sizes).astype(np.int64)
        begin = len(self.flat) + np.cumsum(sizes) - sizes
        self.flat = np.concatenate([self.flat, *ids])
        known = np.concatenate([self.known, hashes])
        order = np.argsort(known, kind="stable")
        self.known = known[order]
        self.begin = np.concatenate([self.begin, begin])[order]
        self.size = np.concatenate([self.size, sizes])[order]

    def encode(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all rows in order, number of ids in each row)."""
        data = block.data
        raw = data.tobytes()
        cuts = None
        if not any(t in raw for t in self.special):
            letter, sign = _LETTER[data], _SIGN[data]
            cuts = np.flatnonzero((letter[1:] & sign[:-1]) | (sign[1:] & letter[:-1])) + 1
        words = scan_words(block, lower=True, cuts=cuts)
        distinct, first, index = np.unique(words.hash, return_index=True, return_inverse=True)
        if len(self.known) + len(distinct) > MEMORY_WORDS:
            self.forget()
        place = np.searchsorted(self.known, distinct)
        new = np.append(self.known, np.uint64(0))[place] != distinct
        new |= place == len(self.known)
        if new.any():
            start, end = words.start[first[new]].tolist(), words.end[first[new]].tolist()
            self.learn(distinct[new], [raw[s:e].decode("utf-8", "replace") for s, e in zip(start, end)])
            place = np.searchsorted(self.known, distinct)
        begin, each = self.begin[place][index], self.size[place][index]
        total = np.concatenate([[0], np.cumsum(each)])
        ids = self.flat[np.repeat(begin - total[:-1], each) + np.arange(total[-1])]
        ends = np.concatenate([[0], np.cumsum(words.counts)])
        return ids, np.diff(total[ends])


@lru_cache(1)
def word_tokenizer(file: str) -> WordTokenizer:
    """One for all tasks of a Python worker."""
    return WordTokenizer(file)


def sequence_sizes(tokens: int, length: int) -> list[int]:
    """Room of the sequences that hold ``tokens`` without padding: full ones,
    then one for each power of two in the rest."""
    rest = tokens % length
    return [length] * (tokens // length) + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def pack(sizes: np.ndarray, length: int, linear: float) -> list[tuple[int, int, int, int, int]]:
    """Cut documents of ``sizes`` tokens into pieces: (document, start, tokens, sequence, offset).

    A piece of n tokens costs ``linear * n + n * n``, as attention stays within
    it.  Pieces go to the cheapest sequence that has room for them, the longest
    piece first.  What fits nowhere is cut to fill the roomiest one.
    """
    room = sequence_sizes(int(sizes.sum()), length)
    pieces, used = [], 0
    rests = []
    for doc, n in enumerate(sizes.tolist()):
        start = 0
        while n - start >= length:
            pieces.append((doc, start, length, used, 0))
            used, start = used + 1, start + length
        if n > start:
            rests.append((n - start, doc, start))
    filled = [0] * len(room)
    cost = np.zeros(len(room))
    free = np.array(room, np.int64)
    free[:used] = 0
    rests.sort(key=lambda r: (-r[0], r[1]))
    leftover = []
    for n, doc, start in rests:
        fitting = np.where(free >= n, cost, np.inf)
        s = int(fitting.argmin())
        if fitting[s] == np.inf:
            leftover.append((n, doc, start))
            continue
        pieces.append((doc, start, n, s, filled[s]))
        filled[s] += n
        free[s] -= n
        cost[s] += linear * n + n * n
    gaps = np.argsort(-free, kind="stable").tolist()
    at = 0
    for n, doc, start in leftover:
        while n:
            s = gaps[at]
            part = min(n, room[s] - filled[s])
            pieces.append((doc, start, part, s, filled[s]))
            filled[s] += part
            n, start = n - part, start + part
            at += filled[s] == room[s]
    return pieces


def pack_documents(
    docs: DataFrame, tokenizer_file: str, end_id: int, length: int = 4096, linear: float = 4096.0
) -> DataFrame:
    """Pack all texts into sequences of at most ``length`` tokens.

    A document's tokens are its text's ids and ``end_id``.  Returns a row for
    each piece of a document: ``doc_id``, ``start`` (tokens of the document
    before it), ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` in the
    sequence and ``ids``, its token ids as little-endian 32-bit numbers.

    ``length`` must be a power of two.  Every sequence is full or holds a power
    of two, so that none needs padding.  Each task packs its own documents, a
    few million tokens at a time, and nothing is shuffled; sequence ids are
    unique but not gapless.  Null and empty texts hold ``end_id`` alone.  Ids may
    be null or repeated: each row is packed on its own.  Other columns are not
    read.
    """
    if length & (length - 1):
        raise ValueError("length must be a power of two")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_file)
        next_sequence = TaskContext.get().partitionId() << 36
        held: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []
        tokens = 0
        for batch in batches:
            for (block,) in text_blocks(batch.column(1)):
                ids, counts = tokenizer.encode(block)
                ids = np.insert(ids, np.cumsum(counts), end_id).astype("<u4")
                held.append((batch.column(0).slice(block.first, block.rows), ids, counts + 1))
                tokens += len(ids)
                if tokens >= PACK_TOKENS:
                    yield from packed(held, next_sequence)
                    next_sequence += tokens // length + 64
                    held, tokens = [], 0
        if held:
            yield from packed(held, next_sequence)

    def packed(held, next_sequence: int) -> Iterator[pa.RecordBatch]:
        doc_ids = pa.concat_arrays([h[0] for h in held])
        ids = np.concatenate([h[1] for h in held])
        counts = np.concatenate([h[2] for h in held])
        begin = np.cumsum(counts) - counts
        pieces = np.array(pack(counts, length, linear), np.int64)
        pieces = pieces[np.lexsort((pieces[:, 1], pieces[:, 0]))]
        for lo in range(0, len(pieces), 4096):
            doc, start, n, sequence, offset = pieces[lo : lo + 4096].T
            first = begin[doc[0]] + start[0]
            ends = np.concatenate([[0], np.cumsum(n)])
            # In this order, the pieces follow each other without gaps.
            data = ids[first : first + ends[-1]].tobytes()
            yield pa.RecordBatch.from_arrays(
                [
                    doc_ids.take(pa.array(doc)),
                    pa.array(start),
                    pa.array(n),
                    pa.array(counts[doc]),
                    pa.array(sequence + next_sequence),
                    pa.array(offset),
                    pa.Array.from_buffers(pa.binary(), len(n), [None, pa.py_buffer((4 * ends).astype(np.int32)), pa.py_buffer(data)]),
                ],
                ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        run,
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, start bigint, length bigint, doc_tokens bigint, "
        "sequence_id bigint, offset bigint, ids binary",
    )
