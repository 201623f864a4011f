"""URL filters: host and path rules, then a weighted URL vocabulary.

A rule settles every URL it fits. The others are judged by an Aho-Corasick
automaton that finds all vocabulary terms in one pass over the URL: one strict
term, or several distinct soft terms, block it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.columns import ascii_lower

STRICT_TERMS = ("porn", "xxx", "hentai", "camgirls", "escorts", "warez", "keygen")
SOFT_TERMS = ("adult", "sex", "nude", "casino", "betting", "poker", "slots", "jackpot", "pills", "torrent", "crack", "loans", "dating", "hot", "free")
SOFT_LIMIT = 2


@dataclass(frozen=True)
class Rule:
    """Blocks or allows a host with its subdomains, where the path starts with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def label(self) -> str:
        return self.host + self.path


RULES = (
    Rule("net", "/", "block"),
    Rule("example.net", "/en/", "allow"),
    Rule("example.com", "/de/", "block"),
    Rule("org", "/fr/", "allow"),
)


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, with A-Z lower-cased; else empty."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """What follows the host up to a question mark or hash; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Iterable[Rule]) -> Column:
    """The (``label``, ``verdict``) of the longest rule that fits, else null. Meant for some hundred rules."""
    first = F.lit(None).cast("struct<label:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.label), r.label)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        first = F.when(fits, F.struct(F.lit(rule.label).alias("label"), F.lit(rule.verdict).alias("verdict"))).otherwise(first)
    return first


def count_terms(url: str, terms: ahocorasick.Automaton) -> tuple[int, int]:
    """Distinct strict and soft terms in a lower-cased URL that stand between characters other than letters and digits."""
    found = set()
    for last, (term, strict) in terms.iter(url):
        before, after = url[: last - len(term) + 1][-1:], url[last + 1 : last + 2]
        if not before.isalnum() and not after.isalnum():
            found.add((term, strict))
    strict = sum(is_strict for _, is_strict in found)
    return strict, len(found) - strict


def judge_urls(
    pages: DataFrame,
    rules: Iterable[Rule] = RULES,
    strict: Iterable[str] = STRICT_TERMS,
    soft: Iterable[str] = SOFT_TERMS,
    soft_limit: int = SOFT_LIMIT,
    key: str = "page_id",
    url: str = "url",
) -> DataFrame:
    """One row per row of ``pages``: ``key``, ``host``, ``path``, ``rule``, ``verdict``, ``strict_hits``, ``soft_hits``.

    A null URL, or one without ``://``, has an empty host and path; no rule
    fits it, and only its text is judged. Null and empty URLs are allowed.
    Repeated rows get equal verdicts. Other columns are not read.
    """
    vocabulary = {term.lower(): False for term in soft} | {term.lower(): True for term in strict}

    def hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = ahocorasick.Automaton()
        for term, is_strict in vocabulary.items():
            terms.add_word(term, (term, is_strict))
        terms.make_automaton()
        for batch in batches:
            counts = [count_terms((value or "").lower(), terms) if vocabulary else (0, 0) for value in batch.column("url").to_pylist()]
            columns = [pa.array([pair[i] for pair in counts], pa.int32()) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, "strict_hits", "soft_hits"])

    named = pages.select(F.col(key).alias("id"), F.col(url).alias("url"))
    kind = named.schema["id"].dataType.simpleString()
    judged = named.mapInArrow(hits, f"id {kind}, url string, strict_hits int, soft_hits int")
    judged = judged.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    judged = judged.withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules))
    by_terms = F.when((F.col("strict_hits") > 0) | (F.col("soft_hits") >= soft_limit), "block").otherwise("allow")
    return judged.select(
        F.col("id").alias(key), "host", "path", F.col("fit.label").alias("rule"),
        F.coalesce("fit.verdict", by_terms).alias("verdict"), "strict_hits", "soft_hits",
    )
