"""Vectorised word hashes over Arrow string columns.

The Python-side operators all start from the words of whole texts. Doing that
with NumPy on Arrow's own buffers costs a few nanoseconds a byte, against
microseconds a word for Python strings.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 19
# Hashing needs some 40 bytes for each byte it looks at, so it takes long texts, and long words, in pieces.
PIECE = 1 << 18
_seeds = np.random.default_rng(20)
_BYTE = _seeds.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_EXACT = _BYTE.copy()
_BYTE[65:91] = _BYTE[97:123]
_STEP = np.uint64(0x9E3779B97F4A7C15)
_PLACE = _seeds.integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)
# Bytes between words: ASCII white space, or everything in ASCII but letters and digits.
SPACES = np.zeros(256, bool)
SPACES[[32, *range(9, 14)]] = True
BREAKS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass(frozen=True)
class Words:
    """Words of consecutive documents.

    ``data`` holds the documents' bytes and document ``d`` has the words
    ``first[d]`` up to ``first[d + 1]``; a word covers bytes ``start`` to ``end``.
    """

    data: np.ndarray
    bounds: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def text(self, begin: int, end: int) -> str:
        """What lies from word ``begin`` to before word ``end``, with the last word included."""
        return self.data[self.start[begin] : self.end[end - 1]].tobytes().decode("utf-8", "replace")

    def hashes(self, most: int | None = None, exact: bool = False) -> np.ndarray:
        """A 64-bit hash of each word, or of its first ``most`` bytes, with A-Z lower-cased unless ``exact``."""
        table = _EXACT if exact else _BYTE
        length = self.end - self.start
        if most is not None:
            length = np.minimum(length, most)
        found = np.zeros(len(length), np.uint64)
        if not len(length):
            return found
        powers = np.multiply.accumulate(np.full(min(length.max(), PIECE), _STEP))
        upto, begin = np.concatenate(([0], np.cumsum(length))), 0
        while begin < len(length):
            if length[begin] > PIECE:
                found[begin] = self._long_sum(self.start[begin], length[begin], powers, table)
                begin += 1
                continue
            end = int(np.searchsorted(upto, upto[begin] + PIECE, "right")) - 1
            first, count = upto[begin:end] - upto[begin], length[begin:end]
            place = np.arange(upto[end] - upto[begin]) - np.repeat(first, count)
            at = place + np.repeat(self.start[begin:end], count)
            found[begin:end] = np.add.reduceat(table[self.data[at]] * powers[place], first)
            begin = end
        return mixed(found)

    def _long_sum(self, start: int, length: int, powers: np.ndarray, table: np.ndarray) -> np.uint64:
        """The sum that ``hashes`` takes of one word, for a word longer than a piece."""
        total, scale = np.zeros(1, np.uint64), np.ones(1, np.uint64)
        for at in range(start, start + length, PIECE):
            part = table[self.data[at : min(at + PIECE, start + length)]]
            total += scale * (part * powers[: len(part)]).sum(dtype=np.uint64)
            scale *= powers[-1]
        return total[0]


def blocks(column: pa.Array, size: int = BLOCK_BYTES, gaps: np.ndarray = SPACES) -> Iterator[tuple[int, int, Words]]:
    """The column's words in runs of rows of about ``size`` bytes: first row, end row, words. Null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        end = min(end, len(column))
        yield row, end, split(data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row], gaps)
        row = end


def split(data: np.ndarray, bounds: np.ndarray, gaps: np.ndarray = SPACES) -> Words:
    """Words of the documents that lie in ``data`` between ``bounds``."""
    inside = ~gaps[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    opens = inside.copy()
    opens[1:] &= ~inside[:-1] | edge[1:-1]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:] | edge[1:-1]
    start = np.flatnonzero(opens)
    return Words(data, bounds, start, np.flatnonzero(closes) + 1, np.searchsorted(start, bounds))


def shingle_sets(words: Words, length: int = 5) -> Iterator[np.ndarray]:
    """Each document's set of ``length``-word shingles, as sorted distinct hashes.

    A document with fewer words has the whole sequence as its one shingle; one
    without words has none.
    """
    hashes = words.hashes()
    runs = np.zeros(max(len(hashes) - length + 1, 0), np.uint64)
    for i in range(length):
        runs += hashes[i : i + len(runs)] * _PLACE[i]
    runs = mixed(runs)
    for begin, end in zip(words.first[:-1], words.first[1:]):
        if end - begin >= length:
            yield np.unique(runs[begin : end - length + 1])
        else:
            short = hashes[begin:end]
            total = (short * _PLACE[: len(short)]).sum(dtype=np.uint64) + np.uint64(len(short))
            yield mixed(np.array([total], np.uint64)) if len(short) else np.zeros(0, np.uint64)
