"""A small, consistent copy of related tables: some root rows and all that belongs to them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.hashing import check_key_type, is_drawn
from cohortkit.operators.joins import BROADCAST_MAX_IDS, follow_ids


class Link(NamedTuple):
    """A foreign key: ``child.column`` names a row of ``parent`` by its ``key``."""

    child: str
    column: str
    parent: str
    key: str


class OrphanRows(RuntimeError):
    """Stored rows whose parent is not stored."""


def store_related_subset(
    tables: Mapping[str, DataFrame],
    links: Sequence[Link],
    out_root: str,
    key: str,
    fraction: float,
    *,
    seed: int = 42,
    broadcast_max_ids: int = BROADCAST_MAX_IDS,
) -> dict[str, DataFrame]:
    """Draw rows of the first table by ``key`` and keep every row of the others that belongs to them.

    ``tables`` lists parents before their children; a child row is kept when
    every table it links to keeps its parent, so an entity stays whole or goes
    whole. Parents without children stay. Each subset is written to
    ``<out_root>/<table>`` before the next one is derived from it. What is
    stored is then checked link by link: a row without its parent raises
    ``OrphanRows``. Returns the stored subsets.
    """
    spark = next(iter(tables.values())).sparkSession
    kept: dict[str, DataFrame] = {}
    for name, rows in tables.items():
        owners = [link for link in links if link.child == name]
        if not kept:
            check_key_type(rows.schema, key)
            rows = rows.where(is_drawn(F.col(key), fraction, seed))
        elif not owners:
            raise ValueError(f"no link leads to table {name!r}")
        for link in owners:
            parents = kept[link.parent].select(F.col(link.key).alias(link.column))
            rows = follow_ids(rows, parents, link.column, broadcast_max_ids=broadcast_max_ids)
        path = f"{out_root.rstrip('/')}/{name}"
        rows.write.mode("overwrite").parquet(path)
        kept[name] = spark.read.schema(rows.schema).parquet(path)
    for link in links:
        parents = kept[link.parent].select(F.col(link.key).alias(link.column))
        orphans = kept[link.child].join(parents, link.column, "left_anti").count()
        if orphans:
            raise OrphanRows(f"{orphans} rows of {link.child} have no row of {link.parent} in {out_root}")
    return kept
