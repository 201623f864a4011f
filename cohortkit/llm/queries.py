"""The corpus operators applied to a data folder's whole tables, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm import (
    decontamination,
    exact_dedup,
    merkle,
    mixing,
    ngram_join,
    periodic_runs,
    pieces,
    pseudonyms,
    quality,
    secret_scan,
    toxicity,
    url_filter,
    warc,
)
from cohortkit.session import fresh_path


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def joined_sha256(parts: Column) -> Column:
    """Lower-case hex SHA-256 of an array of strings joined by commas."""
    return F.sha2(F.array_join(parts, ","), 256)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document with the identifier kept for its text and the size of its group of copies."""
    return exact_dedup.exact_copies(table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that a mix at source weights 1, 2, 3 takes."""
    mixed = mixing.mix_sources(table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target", "mix.taken")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's words that lie in ten-word windows of benchmark items, and which items those are."""
    found = decontamination.contamination(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "overlap.n_words",
        "overlap.n_hit",
        F.size("overlap.items").cast("long").alias("n_items"),
        joined_sha256(F.col("overlap.items")).alias("items_sha256"),
        (F.col("overlap.n_hit") > 0).alias("contaminated"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in each document, scanned into a new ledger: counts by kind, and all spans."""
    docs = table(spark, data_dir, "documents")
    scanned = secret_scan.scan_versions(docs, fresh_path(spark, "secret-ledger"), path="doc_id", content="text")
    counts = {kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long") for kind in ("assign", "access", "hex")}
    written = lambda spans: F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))
    base = F.filter("spans", lambda s: s["kind"].isin(*counts))
    return scanned.select(
        "doc_id",
        *[count.alias(f"n_{kind}") for kind, count in counts.items()],
        joined_sha256(written(base)).alias("base_sha256"),
        F.array_join(written(F.col("spans")), ",").alias("spans"),
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document with its number of five-word shingles and its component of near copies."""
    return ngram_join.near_copies(table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each page's host, path, fitting rule and verdict."""
    return url_filter.judge_urls(table(spark, data_dir, "pages"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's toxicity, learnt from the labels of documents that are not held out."""
    return toxicity.judge_toxicity(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def pseudonymised_texts(spark: SparkSession, data_dir: str, secret: bytes | None = None) -> DataFrame:
    """Each document's text with personal values replaced by pseudonyms.

    Without a ``secret`` a random one serves for this run only: values stay
    linked across its documents, but nobody can undo the pseudonyms.
    """
    return pseudonyms.pseudonymise_texts(table(spark, data_dir, "documents"), secret or os.urandom(32))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's probability of being junk, and whether it is kept."""
    return quality.judge_quality(table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each page's record as read back from new WARC archives."""
    records = warc.archive_pages(table(spark, data_dir, "pages"), fresh_path(spark, "archives"))
    number = lambda column: F.regexp_extract(column, "([0-9-]+)$", 1).cast("long")
    return records.select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to")
    )


def subword_pieces(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """Each document's number of subword pieces, digests of their identifiers and of the text they decode to, and the bytes they cover."""
    coder = pieces.PieceModel(model or pieces.default_model())
    encoded = pieces.encode_texts(table(spark, data_dir, "documents"), coder)
    encoded = encoded.select(
        "doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"), joined_sha256(F.col("ids").cast("array<string>")).alias("ids_sha256"),
        F.coalesce(F.array_max("ends"), F.lit(0)).alias("bytes_covered"),
    )
    return pieces.decode_pieces(encoded, coder).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"), "bytes_covered"
    )


def word_runs(docs: DataFrame) -> DataFrame:
    """Each document's periodic runs: their number, the longest one, and digests of all runs and of the collapsed text."""
    found = periodic_runs.periodic_runs(docs)
    longest = F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period")))
    written = F.transform("runs", lambda r: F.concat(F.concat_ws(",", *[r[name].cast("string") for name in ("start", "length", "period")]), F.lit("\n")))
    best = found.withColumn("best", F.array_max(longest))
    length, period = F.col("best.length").cast("long"), -F.col("best.period").cast("long")
    return best.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("best.start").cast("long")).alias("start"),
        length.alias("length"), period.alias("period"), F.floor(F.lit(1000) * length / period).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(written, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def manifest_checks(docs: DataFrame) -> DataFrame:
    """A new manifest of the documents, and whether each one's text as ``delivered`` still leads to its root."""
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    return merkle.check_delivery(docs, fresh_path(docs.sparkSession, "manifest"), columns, {"text": "delivered"})
