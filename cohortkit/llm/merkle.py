"""A Merkle manifest of a document table: digests that prove which documents a release holds.

Documents are leaves, in order of their key within each group (a language),
and every ``FAN`` consecutive nodes hash to one above. A group's subtree of
``height`` levels over aligned leaves is one stored row. Its nodes lie in van
Emde Boas order: the tree is cut at half its height, the upper part comes
first, then each lower part, and each part is laid out in the same way. So any
path from a leaf upwards touches few stretches of memory, whatever their size.
The rows' roots are leaves of the next level of rows, until each group has one
root; the groups' roots form one more tree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortkit.llm.columns import ready, stored
from cohortkit.sources.partitioned import child_names

FAN = 8
HEIGHT = 4
SIZE = 32
# Paths from subtrees to the root, of some 2 KB each: up to this many are broadcast.
BROADCAST_PATHS = 10_000


def leaf_digest(*columns: Column) -> Column:
    """SHA-256 of a row: each value as its length in bytes, a colon and its text; ``-`` for null."""
    written = [c.cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), c), F.lit("-")) for c in written]
    return F.unhex(F.sha2(F.concat(*parts), 256))


@cache
def places(levels: int) -> list[np.ndarray]:
    """Where the nodes of each level, the root's first, of a full tree lie in van Emde Boas order."""
    if levels == 1:
        return [np.zeros(1, np.int64)]
    upper, lower = places(levels // 2), places(levels - levels // 2)
    top, part = (sum(map(len, tree)) for tree in (upper, lower))
    trees = np.arange(FAN ** len(upper))[:, None]
    return upper + [(top + trees * part + inner).ravel() for inner in lower]


def levels_of(leaves: int, full: int) -> int:
    """Levels of a subtree: ``full`` ones, or as many as lead to one node if it is its group's only one (0)."""
    if full:
        return full
    levels = 1
    while leaves > 1:
        leaves, levels = -(-leaves // FAN), levels + 1
    return levels


def grow(leaves: bytes, full: int) -> tuple[bytes, bytes]:
    """A subtree over ``leaves`` (digests in a row) in its layout, and its root."""
    at = places(levels_of(len(leaves) // SIZE, full))
    tree = np.zeros((sum(map(len, at)), SIZE), np.uint8)
    for level in reversed(at):
        nodes = np.frombuffer(leaves, np.uint8).reshape(-1, SIZE)
        tree[level[: len(nodes)]] = nodes
        told, run = leaves.hex().encode(), 2 * SIZE * FAN
        if level is not at[0]:
            leaves = b"".join(hashlib.sha256(told[i : i + run]).digest() for i in range(0, len(told), run))
    return tree.tobytes(), leaves


def paths(tree: bytes, leaves: int, full: int, above: bytes) -> list[bytes]:
    """Each leaf's way to the root: for each level its slot, the size of its run, and the others' digests."""
    nodes = np.frombuffer(tree, np.uint8).reshape(-1, SIZE)
    sizes = [leaves]
    while len(sizes) < levels_of(leaves, full):
        sizes.append(-(-sizes[-1] // FAN))
    found = [above]
    for level, size in list(zip(places(len(sizes)), reversed(sizes)))[1:]:
        row, upper, found = nodes[level[:size]].tobytes(), found, []
        for i in range(size):
            begin = i - i % FAN
            end = min(begin + FAN, size)
            others = row[begin * SIZE : i * SIZE] + row[(i + 1) * SIZE : end * SIZE]
            found.append(bytes((i - begin, end - begin)) + others + upper[i // FAN])
    return found


def fold(leaf: bytes, path: bytes) -> tuple[str, str]:
    """The root that ``leaf`` leads to along ``path``, and the digest of all the path's siblings."""
    node, siblings, at = leaf.hex(), [], 0
    while at < len(path):
        slot, end = path[at], at + 2 + SIZE * (path[at + 1] - 1)
        others = path[at + 2 : end].hex()
        cut = 2 * SIZE * slot
        node = hashlib.sha256((others[:cut] + node + others[cut:]).encode()).hexdigest()
        siblings.append(others)
        at = end
    return node, hashlib.sha256("".join(siblings).encode()).hexdigest()


def ranked(leaves: DataFrame) -> DataFrame:
    """``leaves`` with ``rank``, their place in their ``group`` by ``id``, and the group's ``size``.

    Rows are sorted by ranges, so that a large group is spread over many
    tasks; only row counts are then put in order.
    """
    order = ["group", "id", "leaf"]
    rows = leaves.repartitionByRange(*order).sortWithinPartitions(*order)
    at = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    rows = stored(rows.withColumns({"part": F.spark_partition_id(), "at": at}), "sorted-leaves")
    counts = rows.groupBy("group", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy("group")
    upto = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    shifts = counts.select(
        "group", "part", (F.sum("n").over(upto) - F.col("n") - F.col("first")).alias("shift"), F.sum("n").over(whole).alias("size")
    )
    return rows.join(ready(shifts), ["group", "part"]).withColumn("rank", F.col("at") + F.col("shift")).drop("part", "at", "shift")


def store_forest(leaves: DataFrame, path: str, height: int) -> DataFrame:
    """Store the trees of ``leaves`` (``group``, ``id``, ``leaf`` and more) under ``path``; return each group's root as ``leaf``."""
    spark, most = leaves.sparkSession, FAN**height

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grown = []
            for members, size in zip(batch.column("members"), batch.column("size").to_pylist()):
                digests = members.values.field("leaf").to_pylist()
                grown.append(grow(b"".join(digests), height + 1 if size > most else 0))
            trees = [pa.array([g[i] for g in grown], pa.binary()) for i in range(2)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *trees], [*batch.schema.names, "tree", "root"])

    rows, level, roots = ranked(leaves), 0, None
    while True:
        inside = [name for name in rows.columns if name not in ("group", "size", "rank")]
        blocks = rows.groupBy("group", F.floor(F.col("rank") / most).alias("block")).agg(
            F.max("size").alias("size"), F.sort_array(F.collect_list(F.struct("rank", *inside))).alias("members")
        )
        schema = T.StructType([*blocks.schema.fields, T.StructField("tree", T.BinaryType()), T.StructField("root", T.BinaryType())])
        blocks.mapInArrow(build, schema).write.parquet(f"{path}/{level}")
        blocks = spark.read.schema(schema).parquet(f"{path}/{level}")
        ended = blocks.filter(F.col("size") <= most).select("group", F.col("root").alias("leaf"))
        roots = ended if roots is None else roots.unionByName(ended)
        rest = blocks.filter(F.col("size") > most)
        if rest.isEmpty():
            return roots
        rows = rest.select("group", F.col("block").alias("rank"), F.ceil(F.col("size") / most).alias("size"), F.col("root").alias("leaf"))
        level += 1


def forest_paths(spark: SparkSession, path: str, above: DataFrame, height: int) -> DataFrame:
    """All leaves of the trees under ``path`` with their ``path`` to the root; ``above`` holds each ``group``'s own and its ``subroot``."""
    kept, most = above.schema, FAN**height

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, members in enumerate(batch.column("members")):
                size, tree, upper, subroot = (batch.column(name)[i].as_py() for name in ("size", "tree", "path", "subroot"))
                inside = members.values
                found = pa.array(paths(tree, len(inside), height + 1 if size > most else 0, upper), pa.binary())
                same = [pa.array([batch.column("group")[i].as_py()] * len(inside), pa.string()), pa.array([subroot] * len(inside), pa.binary())]
                names = [field.name for field in inside.type]
                yield pa.RecordBatch.from_arrays([*inside.flatten(), found, *same], [*names, "path", "group", "subroot"])

    given = None
    for level in sorted(map(int, child_names(spark, path)), reverse=True):
        blocks = spark.read.parquet(f"{path}/{level}")
        tops = blocks.filter(F.col("size") <= most).select("group", "block").join(above, "group")
        given = tops if given is None else tops.unionByName(given.select("group", F.col("rank").alias("block"), "path", "subroot"))
        given = stored(given, "tree-paths")
        given = F.broadcast(given) if given.count() <= BROADCAST_PATHS else given
        schema = T.StructType([*blocks.schema["members"].dataType.elementType.fields, kept["path"], kept["group"], kept["subroot"]])
        given = blocks.select("group", "block", "size", "members", "tree").join(given, ["group", "block"]).mapInArrow(spread, schema)
    return given


def inclusion_proofs(leaves: DataFrame, path: str, height: int = HEIGHT) -> DataFrame:
    """Store the manifest of ``leaves`` under the new folder ``path``; return them with ``subroot``, ``root`` and ``path``.

    ``leaves`` holds ``group`` (null comes first, else by bytes), ``id``,
    ``leaf`` and any other columns but ``rank``, ``part``, ``at``, ``size`` and
    ``shift``. Rows that repeat an ``id`` are leaves of their own, in order of
    their digest. A proof needs nothing but its leaf and its path: see ``fold``.
    """
    spark = leaves.sparkSession
    leaves = stored(leaves.withColumn("group", F.coalesce(F.concat(F.lit("="), "group"), F.lit(""))), "leaves")
    roots = stored(store_forest(leaves, f"{path}/groups", height), "group-roots")
    root = store_forest(roots.select(F.lit("").alias("group"), F.col("group").alias("id"), "leaf"), f"{path}/top", height)
    top = root.select("group", F.lit(b"").alias("path"), F.col("leaf").alias("subroot"))
    above = forest_paths(spark, f"{path}/top", top, height).select(
        F.col("id").alias("group"), "path", F.concat("leaf", "subroot").alias("subroot")
    )
    found = forest_paths(spark, f"{path}/groups", stored(above, "group-paths"), height)
    both = F.col("subroot")
    return found.withColumns({"root": F.substring(both, SIZE + 1, SIZE), "subroot": F.substring(both, 1, SIZE)}).drop("rank")


def check_delivery(
    docs: DataFrame,
    path: str,
    columns: list[str],
    delivered: dict[str, str],
    key: str = "doc_id",
    group: str = "lang",
    height: int = HEIGHT,
) -> DataFrame:
    """Publish a manifest of ``docs`` and check a delivered copy of each document against it.

    ``columns`` go into a leaf; ``delivered`` names, for those of them that may
    have changed on the way, the column with the value that arrived. One row
    per row of ``docs``: ``key``, ``leaf``, ``subroot``, ``root``,
    ``proof_sha256`` (the digest of the proof's siblings), ``folded_root`` (where the
    delivered document leads) and ``verified``. Null and empty values differ.
    """
    changed = [~F.col(f"`{new}`").eqNullSafe(F.col(f"`{old}`")) for old, new in delivered.items()]
    arrived = leaf_digest(*[F.col(f"`{delivered.get(name, name)}`") for name in columns])
    leaves = docs.select(
        F.col(f"`{group}`").alias("group"), F.col(f"`{key}`").alias("id"), leaf_digest(*[F.col(f"`{name}`") for name in columns]).alias("leaf"),
        F.when(F.array_contains(F.array(*changed), True), arrived).alias("arrived"),
    )

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            told = [fold(*pair) for pair in zip(batch.column("arrived").to_pylist(), batch.column("path").to_pylist())]
            columns = [pa.array([pair[i] for pair in told], pa.string()) for i in range(2)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], *columns], [*batch.schema.names[:4], "folded_root", "proof_sha256"])

    proofs = inclusion_proofs(leaves, path, height)
    written = [F.lower(F.hex(name)).alias(name) for name in ("leaf", "subroot", "root")]
    proofs = proofs.select(F.col("id").alias(key), *written, F.coalesce("arrived", "leaf").alias("arrived"), "path")
    schema = T.StructType([*proofs.schema.fields[:4], *T.StructType.fromDDL("folded_root string, proof_sha256 string").fields])
    return proofs.mapInArrow(verify, schema).select(
        key, "leaf", "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")
    )
