"""Secret scans with an incremental ledger of content-addressed blobs.

Every version of every path is reduced to the SHA-256 of its content. The
ledger, a folder of Parquet tables, remembers which blobs each rule version
has seen and what it found there. A scan reads only blobs that some current
rule version has not seen, each once however many paths hold it, and then
joins the ledger's findings back to all paths.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.llm.columns import stored
from cohortkit.sources.partitioned import path_exists


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose group ``value`` has at least ``shortest`` characters.

    Raise ``version`` whenever the rule changes, so that old blobs are scanned again.
    """

    kind: str
    pattern: str
    value: int = 0
    shortest: int = 1
    version: int = 1

    @property
    def label(self) -> str:
        return f"{self.kind}@{self.version}"


ASSIGN = r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
RULES = (
    Rule("assign", ASSIGN, value=2, shortest=6),
    Rule("access", r"AKIA[A-Z0-9]+", shortest=20),
    Rule("hex", r"[0-9a-f]{24,}", shortest=24),
    Rule("pem", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
)

SEEN = "blob binary, rules array<string>"
FOUND = "blob binary, rule string, start int, end int"


def _ledger(spark: SparkSession, ledger: str, table: str, schema: str) -> DataFrame:
    path = f"{ledger}/{table}"
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def matches(texts: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Spans (``blob``, ``rule``, ``start``, ``end``) found in ``texts`` (``blob``, ``text``, ``due`` rule labels).

    Matches of one rule are leftmost and do not overlap. Offsets count
    characters and the end is exclusive. Splitting a text at its matches gives
    the length of what precedes each, so offsets are running sums.
    """
    text = F.col("text")
    parts = []
    for rule in rules:
        pattern = F.lit(rule.pattern)
        whole = F.regexp_extract_all(text, pattern, F.lit(0))
        value = F.regexp_extract_all(text, pattern, F.lit(rule.value))
        cut = F.arrays_zip(F.split(text, rule.pattern, -1).alias("lead"), whole.alias("match"), value.alias("value"))
        measured = F.transform(
            cut,
            lambda m: F.struct(
                F.length(m["lead"]).alias("lead"),
                F.coalesce(F.length(m["match"]), F.lit(0)).alias("size"),
                (F.length(m["value"]) >= F.lit(rule.shortest)).alias("valid"),
            ),
        )
        wanted = F.array_contains("due", rule.label) & text.rlike(rule.pattern)
        parts.append(F.when(wanted, F.struct(F.lit(rule.label).alias("rule"), measured.alias("cut"))))
    hits = texts.select("blob", F.explode(F.array_compact(F.array(*parts))).alias("hit"))
    pieces = hits.select("blob", "hit.rule", F.posexplode("hit.cut").alias("at", "piece")).select("blob", "rule", "at", "piece.*")
    run = Window.partitionBy("blob", "rule").orderBy("at")
    end = F.sum(F.col("lead") + F.col("size")).over(run).cast("int")
    spans = pieces.distinct().withColumn("end", end).filter("valid")
    return spans.select("blob", "rule", (F.col("end") - F.col("size")).cast("int").alias("start"), "end")


def scan_versions(
    versions: DataFrame,
    ledger: str,
    rules: Sequence[Rule] = RULES,
    path: str = "path",
    content: str = "content",
) -> DataFrame:
    """Scan what the ledger has not seen; one row per row of ``versions``: ``path``, ``blob``, ``spans``.

    ``spans`` is an array of (``start``, ``kind``, ``end``) in order of start,
    then of the rules. Null content counts as empty. A path may have any number
    of versions, repeated ones included; each gets its row. Other columns are
    not read. Findings are written before the blobs are marked as seen, so a
    scan that stops midway is repeated by the next one and nothing is missed.
    """
    spark = versions.sparkSession
    labels = F.array(*[F.lit(rule.label) for rule in rules])
    text = F.coalesce(F.col(content), F.lit(""))
    blob = F.unhex(F.sha2(text, 256))
    tag = F.xxhash64(F.col(path), F.octet_length(text))
    addressed = stored(versions.select(F.col(path).alias("path"), blob.alias("blob"), tag.alias("tag")), "blob-addresses")

    seen = _ledger(spark, ledger, "seen", SEEN).select("blob", F.explode("rules").alias("rule"))
    seen = seen.groupBy("blob").agg(F.collect_set("rule").alias("rules"))
    # One place to read each blob from, however many paths hold it.
    places = addressed.groupBy("blob").agg(F.min("tag").alias("tag"))
    due = F.array_except(labels, F.coalesce("rules", F.array().cast("array<string>")))
    unseen = places.join(seen, "blob", "left").select("blob", "tag", due.alias("due")).filter(F.size("due") > 0)
    unseen = stored(unseen, "blobs-unseen")

    texts = versions.select(text.alias("text"), tag.alias("tag")).join(unseen, "tag").filter(F.unhex(F.sha2("text", 256)) == F.col("blob"))
    matches(texts, rules).write.mode("append").parquet(f"{ledger}/found")
    unseen.select("blob", F.col("due").alias("rules")).write.mode("append").parquet(f"{ledger}/seen")

    order = F.create_map(*[part for i, rule in enumerate(rules) for part in (F.lit(rule.label), F.struct(F.lit(i).alias("i"), F.lit(rule.kind).alias("kind")))])
    found = _ledger(spark, ledger, "found", FOUND).withColumn("of", order[F.col("rule")]).filter("of is not null")
    span = F.struct("start", F.col("of.i").alias("i"), F.col("of.kind").alias("kind"), "end")
    report = found.groupBy("blob").agg(F.array_sort(F.collect_set(span)).alias("spans"))
    spans = F.transform(F.coalesce("spans", F.array().cast(report.schema["spans"].dataType)), lambda s: F.struct(s["start"], s["kind"], s["end"]))
    return addressed.join(report, "blob", "left").select(F.col("path").alias(path), F.lower(F.hex("blob")).alias("blob"), spans.alias("spans"))
