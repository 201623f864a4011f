"""Periodic runs against brute force over all stretches, on words made up for the tests."""

import random

import numpy as np
import pytest

from cohortkit.llm.periodic_runs import Extensions, find_runs, periodic_runs


def brute(words, least=12):
    found, n = {}, len(words)
    for p in range(1, n // 2 + 1):
        i = 0
        while i + p < n:
            j = i
            while j + p < n and words[j] == words[j + p]:
                j += 1
            if j + p - i >= max(least, 2 * p):
                found.setdefault((i, j + p), p)
            i = j + 1
    return sorted((a, b - a, p) for (a, b), p in found.items())


def samples():
    rng = random.Random(5)
    for n in (0, 1, 2, 7, 13, 40, 90, 200):
        for letters in (1, 2, 3, 30):
            words = [f"w{rng.randrange(letters)}" for _ in range(n)]
            yield words
            if n > 10:
                a, p = rng.randrange(n), rng.randrange(1, 12)
                yield words[:a] + [words[a : a + p][i % len(words[a : a + p])] for i in range(n - a)]
    yield ["a", "A"] * 40
    fibonacci = ["b", "a"]
    for _ in range(9):
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    yield list(fibonacci[-1])


SAMPLES = list(samples())


def test_extensions_of_all_pairs():
    for words in SAMPLES[:40]:
        codes = np.unique(words or ["x"], return_inverse=True)[1].astype(np.uint64)
        n = len(codes)
        i, j = (x.ravel() for x in np.meshgrid(np.arange(n + 1), np.arange(n + 1)))
        i, j = i[i != j], j[i != j]
        wanted = np.zeros((n + 2, n + 2), int)
        for a in reversed(range(n)):
            for b in reversed(range(n)):
                wanted[a, b] = wanted[a + 1, b + 1] + 1 if a != b and codes[a] == codes[b] else 0
        assert np.array_equal(Extensions(codes).lengths(i, j), wanted[i, j])


def test_runs_of_single_texts():
    for words in SAMPLES:
        codes = np.unique(words, return_inverse=True)[1].astype(np.uint64)
        start, end, period = find_runs(codes, len(codes))
        assert list(zip(start.tolist(), (end - start).tolist(), period.tolist())) == brute(words)


@pytest.mark.parametrize("partitions", [1, 5])
def test_documents(spark, partitions):
    texts = ["\t ".join(words) + " \n" * (i % 3) for i, words in enumerate(SAMPLES)] + [None, " \t", "é " * 30]
    rows = [(i, text, "x") for i, text in enumerate(texts)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(partitions)
    found = periodic_runs(docs).collect()
    assert len(found) == len(rows)
    for row in found:
        words = (texts[row.doc_id] or "").split()
        runs = brute(words)
        assert [tuple(r) for r in row.runs] == runs
        gone = {i for a, length, p in runs for i in range(a + p, a + length)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)
