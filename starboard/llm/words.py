"""Word scanning over Arrow string columns with numpy.

Texts are handled as one byte buffer per block of rows.  Words are runs of
bytes that are not ASCII white space; each gets a 64-bit hash from running
sums over the buffer, so no Python object is made per word.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 21
BLOCK_ROWS = 1 << 12
# A row number takes the upper 12 bits of a (row, token) key, a token the rest.
TOKEN_BITS = 52

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

_BYTE = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_LOWER = _BYTE.copy()
_BYTE_LOWER[65:91] = _BYTE[97:123]
_STEP = 0x9E3779B97F4A7C1B  # 3 modulo 8
_STEP_BACK = pow(_STEP, -1, 1 << 64)
_powers: list[np.ndarray] = []


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if not _powers or len(_powers[0]) < n:
        size = max(n, BLOCK_BYTES + 1)
        tables = []
        for step in (_STEP, _STEP_BACK):
            t = np.full(size, step, np.uint64)
            t[0] = 1
            tables.append(np.cumprod(t, dtype=np.uint64))
        if size > 4 * BLOCK_BYTES:
            return tables[0], tables[1]
        _powers[:] = tables
    return _powers[0], _powers[1]


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct numbers.  One sort is many times faster here than the
    hash table that numpy's ``unique`` fills."""
    values = np.sort(values)
    return values[np.concatenate([np.ones(min(len(values), 1), bool), values[1:] != values[:-1]])]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread a 64-bit value over all its bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@dataclass
class TextBlock:
    """Rows ``first`` to ``first + rows`` of a column as one byte buffer."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1

    def per_row(self, flags: np.ndarray) -> np.ndarray:
        """Number of set bytes in each row."""
        total = np.zeros(len(flags) + 1, np.int64)
        np.cumsum(flags, out=total[1:])
        return total[self.offsets[1:]] - total[self.offsets[:-1]]


def _buffers(column) -> tuple[np.ndarray, np.ndarray]:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8), offsets


def text_blocks(*columns, max_bytes: int = BLOCK_BYTES) -> Iterator[list[TextBlock]]:
    """Cut equally long string columns into blocks of the same rows.

    A block holds about ``max_bytes`` at most, or a single row that is
    longer.  Null counts as empty.
    """
    sides = [_buffers(c) for c in columns]
    n = len(columns[0])
    ends = np.sum([o for _, o in sides], axis=0)
    lo = 0
    while lo < n:
        hi = int(np.searchsorted(ends, ends[lo] + max_bytes, "right")) - 1
        hi = min(max(hi, lo + 1), lo + BLOCK_ROWS, n)
        yield [TextBlock(lo, d[o[lo] : o[hi]], o[lo : hi + 1] - o[lo]) for d, o in sides]
        lo = hi


@dataclass
class Words:
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    counts: np.ndarray


def span_hashes(block: TextBlock, spans: list[tuple[np.ndarray, np.ndarray]], lower: bool = False) -> list[np.ndarray]:
    """64-bit hashes of byte spans; equal bytes have equal hashes."""
    n = len(block.data)
    up, down = _power_tables(n + 1)
    total = np.zeros(n + 1, np.uint64)
    values = (_BYTE_LOWER if lower else _BYTE)[block.data]
    values *= up[:n]
    np.cumsum(values, out=total[1:])
    return [mix((total[e] - total[s]) * down[s]) for s, e in spans]


def scan_words(
    block: TextBlock, lower: bool = False, cuts: np.ndarray | None = None, space: np.ndarray = SPACE
) -> Words:
    """All words of a block in order; ``lower`` hashes A-Z as a-z.

    ``cuts`` are byte places at which a word ends and another begins.  ``space``
    says of each byte value whether it lies between words.
    """
    n = len(block.data)
    inside = np.zeros(n + 2, bool)
    inside[1 : n + 1] = ~space[block.data]
    cut = np.zeros(n + 1, bool)
    cut[block.offsets] = True
    if cuts is not None:
        cut[cuts] = True
    before, after = inside[:-1], inside[1:]
    start = np.flatnonzero(after & (~before | cut))
    end = np.flatnonzero(before & (~after | cut))
    row = np.searchsorted(block.offsets, start, "right") - 1
    (hashed,) = span_hashes(block, [(start, end)], lower)
    return Words(row, start, end, hashed, np.bincount(row, minlength=block.rows))


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(index of the first word, hash) of every run of ``size`` words within a row."""
    n = len(words.hash) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    first = np.flatnonzero(words.row[:n] == words.row[size - 1 :])
    h = np.full(len(first), size, np.uint64)
    for k in range(size):
        h = mix(h * np.uint64(0xD6E8FEB86659FD93) + words.hash[first + k])
    return first, h


def row_keys(row: np.ndarray, h: np.ndarray) -> np.ndarray:
    """(row, token) in one number; a token is the hash's upper 52 bits."""
    return (row.astype(np.uint64) << np.uint64(TOKEN_BITS)) | (h >> np.uint64(64 - TOKEN_BITS))


def shingle_keys(block: TextBlock, size: int) -> np.ndarray:
    """Sorted distinct (row, token) keys of the rows' word shingles, A-Z lower-cased.

    A row with fewer words than ``size`` has its whole sequence as its only
    shingle; a row without words has none.
    """
    words = scan_words(block, lower=True)
    first, h = windows(words, size)
    keys = [row_keys(words.row[first], h)]
    begin = np.cumsum(words.counts) - words.counts
    for n in range(1, size):
        rows = np.flatnonzero(words.counts == n)
        short = np.full(len(rows), n, np.uint64)
        for k in range(n):
            short = mix(short * np.uint64(0xD6E8FEB86659FD93) + words.hash[begin[rows] + k])
        keys.append(row_keys(rows, short))
    return distinct(np.concatenate(keys))


def split_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (keys >> np.uint64(TOKEN_BITS)).astype(np.int64), keys & np.uint64((1 << TOKEN_BITS) - 1)
