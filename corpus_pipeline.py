"""From raw documents to a training mix: filter, deduplicate, decontaminate, balance.

Each stage is a function of ``(spark, docs, data_dir)`` that returns the
documents it keeps, in the columns of ``documents``; the last stage returns
the mix, where a document may occur several times. Stages are written out in
between, so each starts from stored rows and a failed one can be repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.columns import stored, without_ids
from cohortkit.llm.decontamination import drop_contaminated
from cohortkit.llm.exact_dedup import drop_exact_copies
from cohortkit.llm.mixing import take_mix
from cohortkit.llm.ngram_join import near_copies
from cohortkit.llm.quality import judge_quality


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality scorer does not take for junk."""
    return without_ids(docs, judge_quality(docs).filter("not kept"))


def exact_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_exact_copies(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of each component of near copies. An identifier goes if none of its rows is a first one."""
    firsts = near_copies(docs).groupBy("doc_id").agg(F.max(F.col("doc_id") == F.col("component_id")).alias("first"))
    return without_ids(docs, firsts.filter("not first"))


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return take_mix(docs)


STAGES = [
    ("quality", quality),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("decontaminate", decontaminate),
    ("mix", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
