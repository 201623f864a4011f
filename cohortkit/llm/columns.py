"""Column expressions and table helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.session import fresh_path

# Identifiers of 8 bytes that may be broadcast: some tens of MB as a hashed table.
BROADCAST_IDS = 1_000_000
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character left alone."""
    all_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(all_ascii, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def stored(table: DataFrame, label: str) -> DataFrame:
    """``table`` written to the shared scratch folder and read back.

    This cuts the lineage at a point that lost executors cannot undo, and
    gives the planner the table's true size for its choice of joins.
    """
    path = fresh_path(table.sparkSession, label)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def ready(ids: DataFrame) -> DataFrame:
    """A table of identifiers, stored and counted: broadcast up to ``BROADCAST_IDS`` rows, else left to a shuffle join."""
    ids = stored(ids, "ids")
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids


def with_ids(docs: DataFrame, ids: DataFrame, key: str = "doc_id", how: str = "left_semi") -> DataFrame:
    """``docs`` whose ``key`` is in ``ids``, in the columns of ``docs``; ``left_anti`` gives the others.

    Documents stay where they are as long as the identifiers can be broadcast.
    """
    wanted = ready(ids.select(F.col(key).alias("__id")).distinct())
    return docs.join(wanted, F.col(key) == F.col("__id"), how)


def without_ids(docs: DataFrame, dropped: DataFrame, key: str = "doc_id") -> DataFrame:
    """``docs`` less those whose ``key`` is in ``dropped``. Rows with a null key stay."""
    return with_ids(docs, dropped, key, "left_anti")
