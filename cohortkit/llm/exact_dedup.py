"""Exact duplicates by a tree merge of sorted digest runs.

Each input partition reduces its documents to a run: one entry for each text
digest, in the order of the digests. Runs are then merged ``fan_in`` at a time,
level by level, until one run is left. For a merge, partner runs exchange their
entries by ranges of hashed digests, so that many tasks share the merge of two
large runs; each task puts its entries in order and passes over them once, keeping
for each digest the identifier that stays and the number of rows behind it. A text
that fills a third of the corpus is one entry for each partition from the start,
and never a large group in one task. The outcome walks back down the same tree:
root to partition runs, partition runs to rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.columns import ascii_lower, ready, stored

FAN_IN = 16


def digest_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key``, its text's digest and length, and the run (input partition) it is in."""
    content = ascii_lower(F.coalesce(F.col(text), F.lit("")))
    rows = docs.select(
        F.col(key).alias("id"),
        F.unhex(F.sha2(content, 256)).alias("digest"),
        F.octet_length(content).alias("bytes"),
        F.spark_partition_id().alias("run"),
    )
    return stored(rows.sortWithinPartitions("digest"), "digest-runs")


def merge_runs(runs: DataFrame, keep: str = "largest", fan_in: int = FAN_IN) -> tuple[DataFrame, DataFrame]:
    """The entries of the partition runs and of the root run, after merging ``fan_in`` runs a level.

    An entry holds ``id`` (the identifier that stays) and ``n`` (rows). Two
    texts count as equal when digest and length agree.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    best = {"largest": F.max, "smallest": F.min}[keep]
    # A null identifier gives way to any other, at either end of the order.
    known = F.col("id").isNotNull() if keep == "largest" else F.col("id").isNull()
    entry = F.struct(known.alias("rank"), "id")
    leaves = runs.groupBy("run", "digest", "bytes").agg(best("id").alias("id"), F.count("*").alias("n"))
    leaves = stored(leaves.sortWithinPartitions("run", "digest"), "partition-runs")
    level, left = leaves, (runs.agg(F.max("run")).first()[0] or 0) + 1
    while left > 1:
        left = -(-left // fan_in)
        partners = level.withColumn("run", F.floor(F.col("run") / fan_in).cast("int")).repartition("run", "digest", "bytes")
        in_order = partners.sortWithinPartitions("run", "digest", "bytes")
        # The least or greatest of structs is found by a pass over sorted rows, not in a hash table.
        merged = in_order.groupBy("run", "digest", "bytes").agg(best(entry).alias("entry"), F.sum("n").alias("n"))
        level = merged.select("run", "digest", "bytes", "entry.id", "n")
    return leaves, level.drop("run")


def exact_copies(
    docs: DataFrame, key: str = "doc_id", text: str = "text", keep: str = "largest", fan_in: int = FAN_IN
) -> DataFrame:
    """One row per row of ``docs``: ``key``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when identical after lower-casing A-Z only; a null text
    counts as empty, so null and empty texts form one group. Of equal texts the
    row with the largest (or smallest) key stays. Rows that repeat a key and a
    text are one document delivered twice: all carry the same ``kept``. A null
    key gives way to any other; a group of null keys only keeps all its rows.
    Other columns of ``docs`` are not read.
    """
    runs = digest_runs(docs, key, text)
    leaves, root = merge_runs(runs, keep, fan_in)
    same = ["digest", "bytes"]
    groups = root.filter("n > 1").select(*same, F.col("id").alias("keep_id"), "n")
    settled = leaves.select("run", *same).join(groups, same)
    found = runs.join(settled, ["run", *same], "left")
    kept_id = F.when(F.col("n").isNull(), F.col("id")).otherwise(F.col("keep_id"))
    return found.select(
        F.col("id").alias(key),
        kept_id.alias("keep_id"),
        F.coalesce("n", F.lit(1).cast("long")).alias("group_size"),
        F.col("id").eqNullSafe(kept_id).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", keep: str = "largest") -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns unchanged.

    Rows are told apart by key and text together, so documents that share a
    key but not a text do not share their fate. Of rows that repeat both, one stays.
    """
    digest = lambda column: F.unhex(F.sha2(ascii_lower(F.coalesce(column, F.lit(""))), 256))
    judged = exact_copies(docs, key, text, keep).filter("group_size > 1")
    groups = judged.groupBy(F.col(key).alias("__id"), F.unhex("text_sha256").alias("__digest"))
    groups = stored(groups.agg(F.first("kept").alias("__kept"), F.count("*").alias("__rows")), "copy-groups")
    same = F.col("__id").eqNullSafe(F.col(key)) & (F.col("__digest") == digest(F.col(text)))
    columns = [F.col(f"`{name}`") for name in docs.columns]
    gone, again = groups.filter("not __kept or __rows > 1"), groups.filter("__kept and __rows > 1")
    rest = docs.join(ready(gone), same, "left_anti").select(*columns)
    if again.isEmpty():
        return rest
    repeated = docs.join(ready(again), same).dropDuplicates(["__id", "__digest"])
    return rest.unionByName(repeated.select(*columns))
