"""The manifest against a plain recursive tree, on documents made up for the tests."""

import hashlib
from pathlib import Path

import numpy as np
import pytest

from cohortkit.llm import merkle
from cohortkit.session import fresh_path

COLUMNS = ["doc_id", "lang", "text"]


def told(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def climb(nodes):
    """Each node's siblings on the way up, and the root."""
    siblings, owners = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        upper, held = [], []
        for i in range(0, len(nodes), 8):
            run = nodes[i : i + 8]
            for j in range(len(run)):
                for leaf in owners[i + j]:
                    siblings[leaf] += run[:j] + run[j + 1 :]
            upper.append(told(*run))
            held.append(sum(owners[i : i + 8], []))
        nodes, owners = upper, held
    return siblings, nodes[0]


def expected(rows):
    field = lambda value: "-" if value is None else f"{len(str(value).encode())}:{value}"
    leaf = lambda row: told(*map(field, row[:3]))
    groups = {}
    for row in sorted(rows, key=lambda row: (row[1] is not None, (row[1] or "").encode(), row[0], leaf(row))):
        groups.setdefault(row[1], []).append(row)
    trees = {lang: climb([leaf(row) for row in group]) for lang, group in groups.items()}
    above, root = climb([tree[1] for tree in trees.values()])
    return sorted(
        (row[0], leaf(row), trees[lang][1], root, told(*own, *upper), (row[2] == row[3]))
        for (lang, group), upper in zip(groups.items(), above)
        for row, own in zip(group, trees[lang][0])
    )


@pytest.mark.parametrize("height, count", [(4, 700), (1, 700), (2, 200), (2, 1), (3, 0)])
def test_manifest_and_checks(spark, height, count):
    langs = ["en", "en", "en", "de", None, "", "é", "zz"]
    rows = [(i * 7 % 1000, langs[i * i % 8 if i < 690 else i % 8], None if i % 50 == 3 else f"Text {i} ü") for i in range(count)]
    rows += rows[:2]
    rows = [(*row, row[2].lower() if row[2] and row[0] % 3 == 0 else row[2]) for row in rows]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string, arrived string").selectExpr("*", "1 AS rank", "2 AS size")
    path = fresh_path(spark, "manifest")
    found = merkle.check_delivery(docs.repartition(5), path, COLUMNS, {"text": "arrived"}, height=height).collect()
    assert sorted((r.doc_id, r.leaf, r.subroot, r.root, r.proof_sha256, r.verified) for r in found) == (expected(rows) if rows else [])
    assert all((r.folded_root == r.root) == r.verified for r in found)
    assert len(list(Path(path.removeprefix("file:")).glob("groups/*"))) == (4 if height == 1 else 2 if height == 2 and count > 64 else 1)


def test_layout_cuts_trees_at_half_height():
    at = merkle.places(4)
    assert sorted(np.concatenate(at)) == list(range(1 + 8 + 64 + 512))
    # The upper two levels come first, then 64 trees of one node and its eight leaves.
    assert at[1].tolist() == list(range(1, 9)) and at[2][:3].tolist() == [9, 18, 27]
    assert at[3][:9].tolist() == [*range(10, 18), 19]
