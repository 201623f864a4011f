"""N-gram Jaccard join and near-duplicate groups by a grouped prefix join.

Documents are sets of word shingles. Equal sets form one class, and only its
first document goes on. Two sets can only reach the threshold if their
prefixes (about a fifth of each, in one global order with the corpus's most
frequent shingles last) share a shingle. Sets with the same prefix and size
form one group, groups are joined on shared prefix shingles, and pairs of
members are verified: first on parity bitmaps, whose differing bits can never
outnumber the shingles that differ, and those that pass on the full sets.

Large groups of near copies never become all their pairs. Each shared shingle
first offers its documents to centres: of the documents of about their size,
and of those a size smaller, the one with the fewest shingles of its own. That
is the copy nearest to what the group has in common, so the verified links
contract the group into one component. The second pass compares only documents
that are still in different components, and takes a pair at the first shingle
that it shares, not at each. It has no caps, so no link between components is
missed. Both passes leave out pairs whose rarer shingles, those before a shared
one, already differ too much.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.llm.columns import stored, with_ids, without_ids
from cohortkit.llm.components import connected_components
from cohortkit.llm.word_hashes import blocks, mixed, shingle_sets

SHINGLE = 5
PERCENT = 80
# Shingles known to be frequent: at most this many are sent to the tasks (8 bytes each).
FREQUENT_MOST = 1 << 20
FREQUENT_FROM = 4
# A pair is skipped at a shared shingle if it also shares one of this many before it.
EARLIER = 4

PROFILE = "id long, n int, own int, sum long, mix long, head long, bits binary, prefix array<long>"


def _lists(sets: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
    values = np.concatenate(sets).view(np.int64) if sets else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values))


def parity_bits(items: np.ndarray) -> bytes:
    """Whether an odd number of ``items`` falls on each of as many bits as there are items, rounded up to a power of two."""
    size = max(64, 1 << (len(items) - 1).bit_length())
    return np.packbits(np.bincount((items & np.uint64(size - 1)).view(np.int64), minlength=size) & 1, bitorder="little").tobytes()


def bits_apart(a: bytes, b: bytes) -> int:
    """Bits that differ once the longer bitmap is folded to the shorter one's size."""
    left, right = sorted((np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)), key=len)
    folded = np.bitwise_xor.reduce(right.reshape(-1, len(left)), axis=0)
    return int(np.bitwise_count(left ^ folded).sum())


def frequent_shingles(docs: DataFrame, text: str, length: int, most: int = FREQUENT_MOST) -> np.ndarray:
    """Sorted hashes of the corpus's most frequent shingles, at most ``most``.

    Every block of documents reports the shingles that it holds at least twice,
    so all documents count and rare shingles never leave their task. The order
    that this gives is only a matter of speed: any global order is right.
    """

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, words in blocks(batch.column(0)):
                found, counts = np.unique(np.concatenate(list(shingle_sets(words, length))), return_counts=True)
                often = counts > 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found[often].view(np.int64)), pa.array(counts[often])], ["shingle", "n"]
                )

    counted = docs.select(text).mapInArrow(repeated, "shingle long, n long")
    counted = counted.groupBy("shingle").agg(F.sum("n").alias("n")).filter(F.col("n") >= FREQUENT_FROM)
    counted = stored(counted, "frequent-shingles")
    level = F.floor(F.log2("n")).cast("int").alias("level")
    from_level, total = None, 0
    for row in counted.groupBy(level).count().orderBy(F.desc("level")).collect():
        total += row["count"]
        if total > most:
            break
        from_level = row["level"]
    if from_level is None:
        return np.zeros(0, np.uint64)
    top = counted.filter(F.col("n") >= 1 << from_level).select("shingle").toArrow()
    return np.sort(top["shingle"].to_numpy().view(np.uint64))


def profiles(docs: DataFrame, key: str, text: str, length: int, percent: int, frequent: np.ndarray) -> DataFrame:
    """Each document's set size ``n``, how many of the set are its ``own`` (not frequent), two sums that identify the set, and its prefix with that prefix's hash."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, words in blocks(batch.column(1)):
                sets = list(shingle_sets(words, length))
                every = np.concatenate(sets)
                at = np.searchsorted(frequent, every)
                known = np.zeros(len(every), bool)
                if len(frequent):
                    known = frequent[np.minimum(at, len(frequent) - 1)] == every
                prefixes, own, upto = [], [], 0
                for items in sets:
                    often = known[upto : upto + len(items)]
                    upto += len(items)
                    own.append(len(items) - np.count_nonzero(often))
                    size = len(items) - (-(-len(items) * percent // 100)) + 1 if len(items) else 0
                    prefixes.append(np.concatenate((items[~often], items[often]))[:size])
                total = lambda groups, f: pa.array(np.array([f(x).sum(dtype=np.uint64) for x in groups], np.uint64).view(np.int64))
                columns = [
                    batch.column(0).slice(begin, end - begin).cast(pa.int64()),
                    pa.array(np.array([len(x) for x in sets], np.int32)),
                    pa.array(np.array(own, np.int32)),
                    total(sets, lambda x: x),
                    total(sets, lambda x: mixed(x ^ np.uint64(5))),
                    total(prefixes, lambda x: mixed(x ^ np.uint64(9))),
                    pa.array([parity_bits(x) for x in sets], pa.binary()),
                    _lists(prefixes),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["id", "n", "own", "sum", "mix", "head", "bits", "prefix"])

    return docs.select(key, text).mapInArrow(profile, PROFILE)


def candidates(profile: DataFrame, firsts: DataFrame) -> DataFrame:
    """(``token``, ``at``, ``id``, ``n``, ``own``): documents that may pair up share a token, ``at`` some place of their prefixes.

    ``firsts`` (``id``, ``n``, ``own``, ``head``) are documents of different sets. Those
    with one prefix and size form a group, which is joined as a whole; members
    follow for groups that share a shingle with another, and a group of several
    has a token of its own.
    """
    group = F.xxhash64("n", "head").alias("group")
    grouped = firsts.groupBy("n", "head").agg(F.min("id").alias("id"), F.count("*").alias("members"))
    grouped = stored(grouped, "shingle-groups")
    others = profile.select("id").join(grouped.select("id"), "id", "left_anti")
    spread = without_ids(profile.filter("id IS NOT NULL"), others, "id").select(F.posexplode("prefix").alias("at", "token"), group)
    token = Window.partitionBy("token")
    shared = spread.withColumns({"least": F.min("group").over(token), "most": F.max("group").over(token)})
    shared = shared.filter("least < most").select("token", "at", "group")
    large = grouped.filter("members > 1").select(F.xxhash64("id", "n").alias("token"), F.lit(0).alias("at"), group)
    members = firsts.select("id", "n", "own", group)
    return shared.unionByName(large).join(members, "group").select("token", "at", "id", "n", "own")


def within_reach(percent: int) -> Column:
    """Whether two offers of a token (``n``, ``at`` and ``n_b``, ``at_b``) leave room for the threshold.

    It holds for the first shingle that two linked sets share: none of those
    before it is common, so at most the rest of either set is.
    """
    return (100 + percent) * F.least(F.col("n") - F.col("at"), F.col("n_b") - F.col("at_b")) >= percent * (F.col("n") + F.col("n_b"))


def apart(placed: DataFrame, percent: int) -> DataFrame:
    """Pairs (``a``, ``b``) of documents in different components that may reach the threshold.

    ``placed`` are offers with the ``component`` of their document. Documents that also
    share one of the few tokens before a common one are a pair there already. The first
    token that two documents share is never skipped, so every pair comes about, and
    mostly once, however much it shares.
    """
    split = placed.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high")
    earlier = Window.partitionBy("id").orderBy("at", "token").rowsBetween(-EARLIER, -1)
    placed = placed.join(split.select("token"), "token", "left_semi").select(
        "token", "at", "id", "n", "component", F.collect_list("token").over(earlier).alias("before")
    )
    placed = stored(placed, "split-candidates")
    other = placed.select("token", *[F.col(c).alias(f"{c}_b") for c in placed.columns if c != "token"])
    new = ~F.arrays_overlap("before", "before_b")
    pairs = placed.join(other, "token").filter((F.col("component") < F.col("component_b")) & within_reach(percent) & new)
    return pairs.select(F.least("id", "id_b").alias("a"), F.greatest("id", "id_b").alias("b"))


def shingle_table(docs: DataFrame, key: str, text: str, length: int) -> DataFrame:
    """(``id``, ``items``): each document's set."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, words in blocks(batch.column(1)):
                ids = batch.column(0).slice(begin, end - begin).cast(pa.int64())
                yield pa.RecordBatch.from_arrays([ids, _lists(list(shingle_sets(words, length)))], ["id", "items"])

    return docs.select(key, text).mapInArrow(build, "id long, items array<long>")


def likely(pairs: DataFrame, firsts: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) whose bitmaps leave room for the threshold."""

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [column.to_pylist() for column in batch.columns[2:]]
            near = [(100 + percent) * bits_apart(x, y) <= (100 - percent) * (n + m) for n, x, m, y in zip(*columns)]
            yield batch.select([0, 1]).filter(pa.array(near, pa.bool_()))

    both = pairs
    for end in ("a", "b"):
        both = both.join(firsts.select(F.col("id").alias(end), F.col("n").alias(f"n_{end}"), F.col("bits").alias(f"bits_{end}")), end)
    return both.select("a", "b", "n_a", "bits_a", "n_b", "bits_b").mapInArrow(close, "a long, b long")


def verified(pairs: DataFrame, docs: DataFrame, key: str, text: str, length: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) whose full sets reach the threshold; only their texts are read into sets."""
    ends = pairs.select(F.explode(F.array("a", "b")).alias(key))
    sets = stored(shingle_table(with_ids(docs, ends, key), key, text, length).dropDuplicates(["id"]), "shingle-sets")
    left = sets.select(F.col("id").alias("a"), F.col("items").alias("left"))
    right = sets.select(F.col("id").alias("b"), F.col("items").alias("right"))
    both = pairs.join(left, "a").join(right, "b")
    common = F.size(F.array_intersect("left", "right"))
    return both.filter(100 * common >= percent * (F.size("left") + F.size("right") - common)).select("a", "b")


def near_copies(
    docs: DataFrame, length: int = SHINGLE, percent: int = PERCENT, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per document: ``key``, ``n_shingles`` and ``component_id``.

    Words are runs of characters other than ASCII white space, with A-Z
    lower-cased. A document with fewer than ``length`` words has one shingle,
    the whole sequence; null, empty and blank texts have none and stay alone.
    Two documents link when 100 times their common shingles reach ``percent``
    times their union; ``component_id`` is the smallest key reachable over
    links. Keys are integers. Rows without a key, or repeating one, take part
    through the text of equal sets. Other columns are not read.
    """
    frequent = frequent_shingles(docs, text, length)
    profile = stored(profiles(docs, key, text, length, percent, frequent), "shingle-profiles")
    same = ["n", "sum", "mix"]
    classes = stored(profile.filter("n > 0").groupBy(*same).agg(F.min("id").alias("first")), "shingle-classes")
    firsts = profile.select("id", *same, "own", "head", "bits").join(classes.withColumnRenamed("first", "id"), ["id", *same], "left_semi")
    firsts = stored(firsts.dropDuplicates(["id"]), "shingle-firsts")
    offers = stored(candidates(profile, firsts.select("id", "n", "own", "head")), "shingle-candidates")

    def linked(pairs: DataFrame) -> DataFrame:
        near = stored(likely(pairs.distinct(), firsts, percent), "near-pairs")
        return stored(verified(near, docs, key, text, length, percent), "near-links")

    band = F.floor(F.log("n") / F.log(F.lit(100 / percent)))
    banded = offers.withColumn("band", band)
    centres = banded.groupBy("token", "band").agg(F.min(F.struct("own", "id", "n", "at")).alias("centre"))
    centres = centres.select("token", "band", *[F.col(f"centre.{c}").alias(f"{c}_b") for c in ("id", "n", "at")])
    offered = banded.withColumn("band", F.explode(F.array("band", F.col("band") - 1)))
    pairs = offered.join(centres, ["token", "band"]).filter((F.col("id") != F.col("id_b")) & within_reach(percent))
    links = linked(pairs.select(F.least("id", "id_b").alias("a"), F.greatest("id", "id_b").alias("b")))

    contracted = connected_components(links)
    placed = offers.join(contracted, "id", "left").withColumn("component", F.coalesce("component", "id"))
    placed = stored(placed, "placed-candidates")
    found = linked(apart(placed, percent))
    links = contracted.select(F.col("id").alias("a"), F.col("component").alias("b")).unionByName(found)

    component = connected_components(links).select(F.col("id").alias("first"), "component")
    known = classes.join(component, "first", "left").select(*same, F.coalesce("component", "first").alias("component"))
    return profile.join(known, same, "left").select(
        F.col("id").alias(key),
        F.col("n").cast("long").alias("n_shingles"),
        F.coalesce("component", "id").alias("component_id"),
    )
