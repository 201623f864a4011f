"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.columns import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(``id``, ``component``) for every end of ``links`` (``a``, ``b``); a component is its smallest member.

    Alternates large-star and small-star steps: each node passes its least
    neighbour on, first to its larger and then to its smaller neighbours, until
    every component is a star. The number of steps grows with the logarithm of
    the component size, and each is written out, so a lost executor costs one
    step. Links that already are stars, such as an earlier result, take no step.
    """
    pairs = links.select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("to")).filter("id != to")
    while not _all_stars(pairs):
        both = pairs.unionByName(pairs.select(F.col("to").alias("id"), F.col("id").alias("to")))
        least = both.groupBy("id").agg(F.min("to").alias("least")).withColumn("least", F.least("id", "least"))
        large = both.join(least, "id").filter("to > id").select(F.col("to").alias("id"), F.col("least").alias("to"))
        lower = large.groupBy("id").agg(F.min("to").alias("least"))
        small = large.join(lower, "id").select(F.col("to").alias("id"), F.col("least").alias("to"))
        small = small.unionByName(lower.select("id", F.col("least").alias("to"))).filter("id != to").distinct()
        pairs = stored(small, "component-links")
    roots = pairs.select(F.col("to").alias("id"), F.col("to").alias("component")).distinct()
    return pairs.select("id", F.col("to").alias("component")).unionByName(roots)


def _all_stars(pairs: DataFrame) -> bool:
    """Whether every node of ``pairs`` is either a centre or hangs on exactly one."""
    members = pairs.select("id", F.lit(1).alias("member"), F.lit(0).alias("centre"))
    centres = pairs.select(F.col("to").alias("id"), F.lit(0).alias("member"), F.lit(1).alias("centre"))
    roles = members.unionByName(centres).groupBy("id").agg((F.sum("member") + F.max("centre")).alias("roles"))
    return roles.filter("roles > 1").agg(F.count("*")).first()[0] == 0
