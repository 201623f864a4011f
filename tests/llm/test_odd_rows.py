"""Repeated identifiers, clashing columns and very long texts, all made up for the tests."""

import itertools
import random
import time

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from cohortkit.llm import decontamination, exact_dedup, ngram_join, warc, word_hashes
from cohortkit.llm.pseudonyms import VALUE
from cohortkit.session import fresh_path


def test_rows_are_told_apart_by_key_and_text(spark):
    rows = [(1, "a"), (2, "A"), (1, "b"), (3, "c"), (3, "c"), (None, "a"), (None, "d"), (None, "d"), (4, None), (5, "")]
    kept = exact_dedup.drop_exact_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(0, "d"), (1, "b"), (2, "A"), (3, "c"), (5, "")]


def test_pieces_do_not_change_hashes(monkeypatch):
    text = "short " + "x" * 700 + " words and " + "yz" * 300 + " end"
    words = next(word_hashes.blocks(pa.array([text, None, "", "words"])))[2]
    whole = [words.hashes(most) for most in (None, 5)]
    monkeypatch.setattr(word_hashes, "PIECE", 64)
    assert all(np.array_equal(words.hashes(most), found) for most, found in zip((None, 5), whole))
    assert whole[0][2] == whole[0][-1] and len(set(whole[0].tolist())) == len(whole[0]) - 1


@pytest.mark.parametrize("text", ["a" * 1_000_000, "7" * 1_000_000, "aB3+/x9." * 125_000, "1-" * 500_000])
def test_personal_values_are_sought_in_linear_time(text):
    begin = time.monotonic()
    assert VALUE.search(text) is None
    assert time.monotonic() - begin < 20


def test_contaminated_documents_go(spark):
    passage = "one two three four five six seven eight nine ten"
    docs = [(1, f"so {passage} it is"), (2, "one two three " * 20), (3, None), (4, passage.upper())]
    docs = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS found", "2 AS words")
    items = spark.createDataFrame([("i", passage)], "item_id string, text string")
    clean = decontamination.drop_contaminated(docs, items)
    assert sorted(r.doc_id for r in clean.collect()) == [2, 3] and clean.columns == docs.columns


def test_pages_with_clashing_columns(spark):
    pages = spark.createDataFrame([(1, "u", "x", 1), (2, "v", "x", 2)], "page_id long, url string, html string, first int")
    pages = pages.selectExpr("*", "first AS again", "first AS digest", "first AS id")
    records = warc.archive_pages(pages, fresh_path(spark, "archives")).select("record_id", "refers_to").collect()
    assert sorted(tuple(r) for r in records) == [("urn:page:1", "urn:page:2"), ("urn:page:2", None)]


def test_near_copies_with_a_shared_identifier_keep_each_text(spark):
    words = "the quick brown fox jumps over the lazy dog while seven small birds sing in an old pear tree".split()
    a, b = " ".join(words * 2), " ".join(reversed(words * 2))
    rows = [(1, a), (5, a + " x"), (2, b), (5, b + " and a different ending of it all")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.text[:3] for r in corpus_pipeline.near_dedup(spark, docs, "").collect()} == {a[:3], b[:3]}


def test_near_copies_around_the_threshold(spark):
    # Made-up texts: copies of one, each with words replaced, so that some links only hold between copies.
    draw = random.Random(3)
    base = [f"w{draw.randrange(60)}" for _ in range(150)]
    texts = []
    for i in range(70):
        words = list(base)
        for at in draw.sample(range(150), draw.randrange(8)):
            words[at] = f"x{draw.randrange(40)}"
        texts.append(words[draw.randrange(12) :])
    sets = [{tuple(words[k : k + 5]) for k in range(len(words) - 4)} for words in texts]
    linked = lambda a, b: 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    first = list(range(70))
    for a, b in itertools.combinations(range(70), 2):
        if first[a] != first[b] and linked(a, b):
            low, high = sorted((first[a], first[b]))
            first = [low if x == high else x for x in first]
    rows = [(i, " ".join(words)) for i, words in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[::7], "doc_id long, text string")
    found = {(r.doc_id, r.component_id) for r in ngram_join.near_copies(docs).collect()}
    assert len(set(first)) > 3 and found == set(enumerate(first))


def test_documents_that_share_much_are_one_pair(spark):
    offers = [(token, token, i, 300, i) for i in range(3) for token in range(50)]
    placed = spark.createDataFrame(offers, "token long, at int, id long, n int, component long")
    assert sorted(map(tuple, ngram_join.apart(placed, 80).collect())) == [(0, 1), (0, 2), (1, 2)]
