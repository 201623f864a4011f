"""Quality by weak supervision: heuristic labellers, a label model, and a hashed linear scorer.

Six labellers vote on each document: junk, good, or no opinion. They overlap
and err, so expectation-maximisation over the votes of the whole corpus
estimates how often each is right in each class. The posterior that this gives
a document is its training label for a linear model over hashed word shapes,
which then scores every document, also those on which no labeller spoke.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.columns import with_ids
from cohortkit.llm.descent import descend, sigmoid
from cohortkit.llm.word_hashes import Words, blocks, mixed

GOOD, SILENT, JUNK = 0, 1, 2
# Each labeller's measure per word, with the most that counts as good and the least that counts as junk.
LABELLERS = {
    "symbols": (0.05, 0.3),
    "pipes": (0.02, 0.15),
    "shouting": (0.15, 0.4),
    "exclamations": (0.1, 0.35),
    "stutter": (0.05, 0.2),
    "repeated_pairs": (0.5, 0.75),
}
SLOTS = 1 << 14
SAMPLE = 8000
PRIOR = 0.1
FALSE_ALARMS = 0.001


def _bytes(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), [ord(c) for c in characters])


SYMBOL, UPPER = _bytes("#$%&*~^=<>"), _bytes("ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def shapes(words: Words, hashes: np.ndarray) -> np.ndarray:
    """A small code for each word: capitals, last character's kind, repetition and length."""
    data, start, last = words.data, words.start, words.end - 1
    length = last - start + 1
    ending = np.select(
        [SYMBOL[data[last]], data[last] == ord("!"), data[last] == ord("|"), data[last] == ord("."), data[last] == ord(",")],
        [1, 2, 3, 4, 5],
        0,
    )
    again = np.zeros(len(start), bool)
    again[1:] = hashes[1:] == hashes[:-1]
    second = UPPER[data[np.minimum(start + 1, last)]] & (length > 1)
    return ending + 8 * again + 16 * UPPER[data[start]] + 32 * second + 64 * np.digitize(length, (3, 6, 12))


def votes(words: Words, hashes: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """(documents x labellers) votes. A document without words gets no opinion from any."""
    first, count = words.first, np.diff(words.first)
    per_word = lambda flags: np.diff(np.concatenate(([0], np.cumsum(flags)))[first]) / np.maximum(count, 1)
    ending = codes & 7
    pairs = hashes.copy()
    pairs[1:] += hashes[:-1] * np.uint64(3)
    distinct = np.array([len(np.unique(pairs[a:b])) for a, b in zip(first[:-1], first[1:])])
    measures = [
        per_word(ending == 1),
        per_word(ending == 3),
        per_word((codes & 32) > 0),
        per_word(ending == 2),
        per_word((codes & 8) > 0),
        1 - distinct / np.maximum(count, 1),
    ]
    found = [np.where(m >= junk, JUNK, np.where(m <= good, GOOD, SILENT)) for m, (good, junk) in zip(measures, LABELLERS.values())]
    return np.where(count[:, None] > 0, np.stack(found, axis=1), SILENT)


def label_model(patterns: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Each vote pattern's probability of junk, after expectation-maximisation.

    Labellers are taken as independent within a class. Junk is the rarer class,
    and no labeller may call more than ``FALSE_ALARMS`` of the good documents
    junk; else a kind of junk that only one labeller knows would pass for good.
    """
    shares = np.array([[0.9499, 0.05, 0.0001], [0.7, 0.1, 0.2]])[:, None, :].repeat(patterns.shape[1], axis=1)
    prior, place = PRIOR, np.arange(patterns.shape[1])
    for _ in range(rounds):
        fit = np.log(shares[:, place, patterns]).sum(axis=2)
        junk = sigmoid(fit[1] - fit[0] + np.log(prior / (1 - prior)))
        weight = np.stack([counts * (1 - junk), counts * junk])
        prior = np.clip(weight[1].sum() / counts.sum(), 1e-4, 0.5)
        for vote in (GOOD, SILENT, JUNK):
            shares[:, :, vote] = weight @ (patterns == vote) + 0.1
        shares /= shares.sum(axis=2, keepdims=True)
        shares[0, :, JUNK] = np.minimum(shares[0, :, JUNK], FALSE_ALARMS)
    return junk


def features(codes: np.ndarray, first: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each document's hashed slots and their shares: single word shapes and pairs of neighbours."""
    single = mixed(codes.astype(np.uint64)) % np.uint64(SLOTS)
    pair = mixed(codes[1:].astype(np.uint64) * np.uint64(1024) + codes[:-1].astype(np.uint64) + np.uint64(1 << 32)) % np.uint64(SLOTS)
    for a, b in zip(first[:-1], first[1:]):
        slots, times = np.unique(np.concatenate((single[a:b], pair[a : max(a, b - 1)])), return_counts=True)
        yield slots.astype(np.int32), (times / max(b - a, 1)).astype(np.float32)


def vote_table(docs: DataFrame, text: str) -> DataFrame:
    """How many documents have each pattern of votes; at most 3 to the power of the labellers rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, words in blocks(batch.column(0)):
                hashes = words.hashes()
                found, times = np.unique(votes(words, hashes, shapes(words, hashes)) @ 3 ** np.arange(len(LABELLERS)), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(times)], ["pattern", "n"])

    return docs.select(text).mapInArrow(count, "pattern long, n long").groupBy("pattern").agg(F.sum("n").alias("n"))


def fit(docs: DataFrame, key: str, text: str, sample: int = SAMPLE) -> np.ndarray:
    """Scorer weights: the label model sees all documents, the scorer at most ``sample``, chosen by a hash of the key."""
    table = vote_table(docs, text).orderBy("pattern").toArrow()
    if not len(table):
        return np.zeros(SLOTS + 1, np.float32)
    found = table["pattern"].to_numpy()
    patterns = found[:, None] // 3 ** np.arange(len(LABELLERS)) % 3
    junk = dict(zip(found.tolist(), label_model(patterns, table["n"].to_numpy()).tolist()))

    def labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, words in blocks(batch.column(0)):
                hashes = words.hashes()
                codes = shapes(words, hashes)
                pattern = votes(words, hashes, codes) @ 3 ** np.arange(len(LABELLERS))
                rows = list(features(codes, words.first))
                columns = [
                    pa.array([junk.get(p, 0.5) for p in pattern.tolist()]),
                    pa.array([slots.tobytes() for slots, _ in rows], pa.binary()),
                    pa.array([share.tobytes() for _, share in rows], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["junk", "slots", "shares"])

    chosen = docs.filter(F.col(key).isNotNull()).select(key).orderBy(F.xxhash64(key), key).limit(sample)
    rows = with_ids(docs, chosen, key).select(text).mapInArrow(labelled, "junk double, slots binary, shares binary").limit(2 * sample).toArrow()
    target = rows["junk"].to_numpy()
    slots = [np.frombuffer(x, np.int32) for x in rows["slots"].to_pylist()]
    shares = [np.frombuffer(x, np.float32) for x in rows["shares"].to_pylist()]
    owner = np.repeat(np.arange(len(slots)), [len(x) for x in slots])
    if not len(owner):
        return np.zeros(SLOTS + 1, np.float32)
    slots, shares = np.concatenate(slots), np.concatenate(shares)

    def gradient(weights: np.ndarray) -> np.ndarray:
        raw = np.bincount(owner, weights[slots] * shares, len(target)) + weights[-1]
        error = (sigmoid(raw) - target) / len(target)
        return np.append(np.bincount(slots, error[owner] * shares, SLOTS), error.sum()) + 1e-6 * weights

    return descend(gradient, np.zeros(SLOTS + 1), steps=150, rate=0.2).astype(np.float32)


def judge_quality(docs: DataFrame, key: str = "doc_id", text: str = "text", limit: float = 0.5) -> DataFrame:
    """One row per row of ``docs``: ``key``, ``junk`` (probability) and ``kept`` (below ``limit``).

    Null, empty and blank texts have nothing to show for themselves: they score
    1 and go. Repeated rows get equal scores. Other columns are not read.
    """
    weights = fit(docs, key, text)
    kind = docs.schema[key].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, words in blocks(batch.column(1)):
                codes = shapes(words, words.hashes())
                raw = [float((weights[slots] * shares).sum()) + weights[-1] if len(slots) else 40.0 for slots, shares in features(codes, words.first)]
                junk = sigmoid(np.array(raw, np.float64))
                columns = [batch.column(0).slice(begin, end - begin), pa.array(junk), pa.array(junk < limit)]
                yield pa.RecordBatch.from_arrays(columns, [key, "junk", "kept"])

    return docs.select(key, text).mapInArrow(score, f"`{key}` {kind}, junk double, kept boolean")
