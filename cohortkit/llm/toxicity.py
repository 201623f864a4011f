"""Toxicity by multiple-instance learning.

Labels say which documents are toxic, not which sentences. Each sentence gets
a probability from hashed word beginnings; a document is toxic if
any sentence is (noisy-or). The gradient of the document's likelihood tells
the sentences apart, so the model also points to the offending ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.columns import with_ids
from cohortkit.llm.descent import descend, sigmoid
from cohortkit.llm.word_hashes import BREAKS, Words, blocks

SLOTS = 1 << 18
# Words are known by their first bytes, which also joins their inflected forms.
BEGINNINGS = (5, 7)
SAMPLE = 6000
LIMIT = 0.7
BIAS = -6.0
# Documents that must use a slot, and what a weight of 1 costs, in documents.
SUPPORT = 3
PENALTY = 0.3
STEPS, RATE = 200, 0.1
_END = np.zeros(256, bool)
_END[[ord(c) for c in ".!?\n"]] = True


def sentence_features(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(features x words) slots, the sentence number of each word, and the first sentence number of each document."""
    ends = np.concatenate(([0], np.cumsum(_END[words.data])))
    document = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    new = np.ones(len(words.start), bool)
    new[1:] = (np.diff(ends[words.start]) > 0) | (np.diff(document) > 0)
    sentence = np.cumsum(new) - 1
    upto = np.concatenate((sentence, [sentence[-1] + 1 if len(sentence) else 0]))
    slots = np.stack([(words.hashes(most) + np.uint64(i)) % np.uint64(SLOTS) for i, most in enumerate(BEGINNINGS)])
    return slots.astype(np.int32), sentence.astype(np.int32), upto[words.first]


def fit(docs: DataFrame, labels: DataFrame, key: str, text: str, label: str, sample: int = SAMPLE) -> np.ndarray:
    """Weights from at most ``sample`` labelled documents, chosen by a hash of their key."""
    known = labels.filter(F.col(label).isNotNull()).groupBy(key).agg(F.max(label).cast("int").alias("label"))
    known = known.orderBy(F.xxhash64(key), key).limit(sample).toArrow()
    targets = dict(zip(known[key].to_pylist(), known["label"].to_pylist()))
    chosen = docs.sparkSession.createDataFrame([(k,) for k in targets], f"`{key}` long")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, words in blocks(batch.column(1), gaps=BREAKS):
                slots, sentence, _ = sentence_features(words)
                spans = list(zip(words.first[:-1], words.first[1:]))
                columns = [
                    batch.column(0).slice(begin, end - begin),
                    pa.array([slots[:, a:b].tobytes() for a, b in spans], pa.binary()),
                    pa.array([(sentence[a:b] - (sentence[a] if b > a else 0)).tobytes() for a, b in spans], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["id", "slots", "sentence"])

    rows = with_ids(docs, chosen, key).select(key, text).mapInArrow(features, "id long, slots binary, sentence binary").toArrow()
    slots, sentences, owner, label_of, used = [], [], [], [], 0
    for i, s, n in zip(rows["id"].to_pylist(), rows["slots"].to_pylist(), rows["sentence"].to_pylist()):
        sentence = np.frombuffer(n, np.int32)
        if not len(sentence):
            continue
        slots.append(np.frombuffer(s, np.int32).reshape(len(BEGINNINGS), -1))
        sentences.append(sentence + used)
        used += int(sentence[-1]) + 1
        owner.append(np.full(int(sentence[-1]) + 1, len(label_of)))
        label_of.append(targets[i])
    if not label_of:
        return np.append(np.zeros(SLOTS), BIAS).astype(np.float32)
    arrays = np.concatenate(slots, axis=1), np.concatenate(sentences), np.concatenate(owner), np.array(label_of, bool)
    return train(*arrays)


def train(slots: np.ndarray, sentences: np.ndarray, owner: np.ndarray, toxic: np.ndarray, support: int = SUPPORT) -> np.ndarray:
    """Weights from each word's slots and sentence, each sentence's document and each document's label.

    Words can only add to a sentence's toxicity, and each weight has a price
    that does not depend on the number of documents. So a word of a small
    language counts as soon as a few toxic documents speak for it, while words
    that say little keep no weight. Slots of fewer than ``support`` documents
    keep none either: they could only learn single documents by heart.
    """
    document = owner[sentences]
    uses = np.zeros(SLOTS)
    for row in slots:
        uses += np.bincount(np.unique(row * np.int64(len(toxic)) + document) // len(toxic), minlength=SLOTS)
    known = np.append(uses >= support, True)
    price = np.append(np.full(SLOTS, PENALTY), 0)

    def gradient(weights: np.ndarray) -> np.ndarray:
        raw = np.bincount(sentences, weights[slots].sum(axis=0), len(owner)) + weights[-1]
        clean = np.exp(-np.bincount(owner, np.logaddexp(0, raw), len(toxic)))
        pull = np.where(toxic, -clean / np.maximum(1 - clean, 1e-9), 1.0)
        slope = sigmoid(raw) * pull[owner]
        each = slope[sentences]
        total = sum(np.bincount(row, each, SLOTS) for row in slots)
        return known * (np.append(total, slope.sum()) + price) / len(toxic)

    lowest = np.append(np.zeros(SLOTS), -np.inf)
    return descend(gradient, np.append(np.zeros(SLOTS), BIAS), STEPS, RATE, lowest).astype(np.float32)


def score(docs: DataFrame, weights: np.ndarray, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``key``, ``score`` (0 to 1) and ``sentence``, the likeliest one if the score reaches the limit."""
    kind = docs.schema[key].dataType.simpleString()

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, words in blocks(batch.column(1), gaps=BREAKS):
                slots, sentence, first = sentence_features(words)
                raw = np.bincount(sentence, weights[slots].sum(axis=0), first[-1]) + weights[-1]
                total = np.concatenate(([0], np.cumsum(np.logaddexp(0, raw))))
                scores = 1 - np.exp(-(total[first[1:]] - total[first[:-1]]))
                opens = np.searchsorted(sentence, np.arange(first[-1] + 1))
                worst = []
                for value, a, b in zip(scores, first[:-1], first[1:]):
                    at = a + int(np.argmax(raw[a:b])) if value >= LIMIT else None
                    worst.append(None if at is None else words.text(opens[at], opens[at + 1]))
                columns = [batch.column(0).slice(begin, end - begin), pa.array(np.clip(scores, 0, 1)), pa.array(worst, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, [key, "score", "sentence"])

    return docs.select(key, text).mapInArrow(judge, f"`{key}` {kind}, score double, sentence string")


def held_out(key: str = "doc_id"):
    """Every third document, by a checksum of its key, is kept from training."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 3 == 1, F.lit(False))


def judge_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic") -> DataFrame:
    """One row per row of ``docs``: ``key``, ``held_out``, ``score``, ``predicted`` (score of 0.7 or more) and ``sentence``.

    Learns from labels of documents that are not held out; null labels are
    left out and a document labelled twice is toxic if one label says so.
    Texts without words score 0. Without any labels all documents score low.
    """
    weights = fit(docs, labels.filter(~held_out(key)), key, text, label)
    judged = score(docs, weights, key, text)
    return judged.select(key, held_out(key).alias("held_out"), "score", (F.col("score") >= LIMIT).cast("int").alias("predicted"), "sentence")
