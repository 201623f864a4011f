"""Periodic runs of words: stretches that repeat themselves, such as looping or templated text.

A run is found from any two of its words that lie one period apart, by how far
the text agrees with itself from there, forwards and backwards. Every run of
period p with two periods or more covers a pair (i, i + p) with i a multiple of
p, so the grids of all periods, n/1 + n/2 + n/3 ... pairs, find every run.

How far two places agree (their longest common extension) is answered without
sorting all suffixes. Positions 0, 1 and 3 modulo 7 form a difference cover:
any two positions reach two such samples after the same few words. Only
samples are sorted, by whole windows of 7 words, and a sparse table over their
neighbours' agreement gives the least of any range at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortkit.llm.word_hashes import Words, blocks, mixed

COVER, MODULUS = (0, 1, 3), 7
# Words after which positions that lie so (modulo 7) both are samples.
_AHEAD = np.array(
    [[min(d for d in range(MODULUS) if {(i + d) % MODULUS, (j + d) % MODULUS} <= set(COVER)) for j in range(MODULUS)] for i in range(MODULUS)]
)
LEAST = 12


class Extensions:
    """Longest common extensions of pairs of positions in ``codes``, a sequence of 64-bit words."""

    def __init__(self, codes: np.ndarray):
        self.n = len(codes)
        # What lies past the end equals nothing.
        past = mixed(np.arange(3 * MODULUS, dtype=np.uint64) + np.uint64(self.n) * np.uint64(MODULUS))
        self.codes = np.concatenate((codes, past))
        samples = np.flatnonzero(np.isin(np.arange(self.n + 1) % MODULUS, COVER))
        window = np.zeros(len(samples), np.uint64)
        for i in range(MODULUS):
            window = mixed(window + self.codes[samples + i])
        self.place = np.zeros(self.n + 1 + MODULUS, np.int32)
        self._sort(samples, np.unique(window, return_inverse=True)[1].astype(np.int64))

    def _sort(self, samples: np.ndarray, rank: np.ndarray) -> None:
        """Order the samples by their windows, and measure how many windows neighbours share."""
        at = np.full(self.n + 2, len(samples), np.int32)
        at[samples] = np.arange(len(samples))
        levels, step = [np.append(rank, -1)], MODULUS
        while rank.max(initial=0) + 1 < len(samples):
            after = at[np.minimum(samples + step, self.n + 1)]
            rank = np.unique(rank * (len(samples) + 1) + levels[-1][after] + 1, return_inverse=True)[1]
            levels.append(np.append(rank, -1))
            step *= 2
        order = np.argsort(rank)
        self.place[samples[order]] = np.arange(len(samples))
        left, right = order[:-1], order[1:]
        shared = np.zeros(len(left), np.int32)
        for level in reversed(range(len(levels))):
            same = (levels[level][left] == levels[level][right]) & (left < len(samples)) & (right < len(samples))
            shared += same * np.int32(1 << level)
            ahead = MODULUS << level
            move = lambda x: np.where(same, at[np.minimum(np.append(samples, self.n + 1)[x] + ahead, self.n + 1)], x)
            left, right = move(left), move(right)
        self.table = [shared]
        while len(self.table[-1]) > 1 << (len(self.table) - 1):
            half = 1 << (len(self.table) - 1)
            self.table.append(np.minimum(self.table[-1][:-half], self.table[-1][half:]))

    def _compare(self, i: np.ndarray, j: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Words that agree from ``i`` and ``j`` on, looking at no more than ``most``."""
        found, going = np.zeros(len(i), np.int64), np.arange(len(i))
        for step in range(MODULUS):
            going = going[(most[going] > step) & (self.codes[i[going] + step] == self.codes[j[going] + step])]
            if not len(going):
                break
            found[going] += 1
        return found

    def lengths(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """How many words agree from position ``i`` and from position ``j`` (never equal) on."""
        ahead = _AHEAD[i % MODULUS, j % MODULUS]
        found = self._compare(i, j, ahead)
        going = np.flatnonzero((found == ahead) & (np.maximum(i, j) + ahead <= self.n))
        a, b = i[going] + ahead[going], j[going] + ahead[going]
        low, high = np.minimum(self.place[a], self.place[b]), np.maximum(self.place[a], self.place[b])
        level = np.frexp(high - low)[1] - 1
        shared = np.zeros(len(going), np.int64)
        for k in np.unique(level):
            here = level == k
            shared[here] = np.minimum(self.table[k][low[here]], self.table[k][high[here] - (1 << int(k))])
        shared *= MODULUS
        rest = self._compare(a + shared, b + shared, np.full(len(a), MODULUS))
        found[going] += shared + rest
        return found


def find_runs(codes: np.ndarray, longest: int, least: int = LEAST) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and smallest period of all runs in ``codes``, by start, then period.

    A run has at least two periods and ``least`` words, and no neighbouring word
    carries it on. ``longest`` bounds the length of a run.
    """
    n, forth, back = len(codes), None, None
    parts = [np.zeros((3, 0), np.int64)]
    begin = 1
    while begin <= longest // 2:
        periods = np.arange(begin, min(2 * begin, longest // 2 + 1))
        begin *= 2
        counts = np.maximum(-(-(n - periods) // periods), 0)
        p = np.repeat(periods, counts)
        i = (np.arange(len(p)) - np.repeat(np.cumsum(counts) - counts, counts)) * p
        same = codes[i] == codes[i + p]
        i, p = i[same], p[same]
        if not len(i):
            continue
        forth = forth or Extensions(codes)
        back = back or Extensions(codes[::-1])
        start = i - back.lengths(n - i, n - i - p)
        end = i + p + forth.lengths(i, i + p)
        good = end - start >= np.maximum(2 * p, least)
        parts.append(np.unique(np.stack((start, end, p))[:, good], axis=1))
    # A run is also found at multiples of its period: the first period of each stretch is the smallest.
    start, end, period = np.concatenate(parts, axis=1)
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    first = np.ones(len(start), bool)
    first[1:] = (np.diff(start) != 0) | (np.diff(end) != 0)
    start, end, period = start[first], end[first], period[first]
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


def without(words: Words, dropped: np.ndarray) -> pa.Array:
    """Each document's words but the ``dropped`` ones, joined by single spaces."""
    kept = np.flatnonzero(~dropped)
    document = np.searchsorted(words.first, kept, "right")
    closes = np.append(np.diff(document) > 0, True)[: len(kept)]
    change = np.zeros(len(words.data) + 2, np.int8)
    change[words.start[kept]] += 1
    # The byte after a word is a gap: it becomes the space before the next kept word.
    change[words.end[kept] + ~closes] -= 1
    inside = np.cumsum(change[:-2], dtype=np.int8).astype(bool)
    data = words.data.copy()
    data[words.end[kept][~closes]] = 32
    ends = np.concatenate(([0], np.cumsum(inside)))[words.bounds].astype(np.int64)
    return pa.LargeStringArray.from_buffers(len(ends) - 1, pa.py_buffer(ends), pa.py_buffer(data[inside])).cast(pa.string())


def periodic_runs(docs: DataFrame, key: str = "doc_id", text: str = "text", least: int = LEAST) -> DataFrame:
    """One row per row of ``docs``: ``key``, ``runs`` and ``collapsed``.

    Words are what ASCII white space separates and compare as they are. A run
    (``start``, ``length``, ``period``) is a stretch of at least two of its
    smallest period and ``least`` words that no neighbour carries on; runs are
    in order of start, then period, and may overlap. ``collapsed`` is the text
    without the words that lie in any run after its first period, with single
    spaces. Null, empty and blank texts have no runs and collapse to nothing.
    Repeated rows get equal results; other columns are not read. Words are told
    apart by 64-bit hashes.
    """
    kind = docs.schema[key].dataType.simpleString()
    run = pa.struct([("start", pa.int32()), ("length", pa.int32()), ("period", pa.int32())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, words in blocks(batch.column(1)):
                sizes = np.diff(words.first)
                # Words of different documents never match, so that no run leaves its document.
                owner = np.repeat(np.arange(len(sizes), dtype=np.uint64), sizes)
                codes = mixed(words.hashes(exact=True) + owner * np.uint64(0x9E3779B97F4A7C15))
                start, stop, period = find_runs(codes, int(sizes.max(initial=0)), least)
                cover = np.zeros(len(codes) + 1, np.int64)
                np.add.at(cover, start + period, 1)
                np.add.at(cover, stop, -1)
                upto = np.searchsorted(start, words.first).astype(np.int32)
                inside = start - np.repeat(words.first[:-1], np.diff(upto))
                fields = [pa.array(x.astype(np.int32)) for x in (inside, stop - start, period)]
                runs = pa.ListArray.from_arrays(pa.array(upto), pa.StructArray.from_arrays(fields, fields=list(run)))
                columns = [batch.column(0).slice(begin, end - begin), runs, without(words, np.cumsum(cover[:-1]) > 0)]
                yield pa.RecordBatch.from_arrays(columns, [key, "runs", "collapsed"])

    schema = f"`{key}` {kind}, runs array<struct<start: int, length: int, period: int>>, collapsed string"
    return docs.select(key, text).mapInArrow(find, schema)
