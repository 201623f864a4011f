"""Benchmark decontamination by a prefix-filtered set join.

An item's windows (``length`` consecutive words) are sets that must be wholly
contained in a document. For full containment the prefix filter needs one
token: each window joins documents on its rarest word only, rarity being the
number of times the word occurs in the whole corpus. Positions turn a shared
word into one possible start of the window, length bounds drop starts that
stick out of the document, and what is left is verified word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.columns import ascii_lower, stored

WINDOW = 10
# Everything in ASCII that is neither a digit nor a lower-case letter separates words.
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def item_words(text: Column) -> Column:
    """The words of ``text`` after lower-casing A-Z; null has none."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), GAP), "")


def item_windows(benchmark: DataFrame, length: int = WINDOW, key: str = "item_id", text: str = "text") -> DataFrame:
    """Distinct (``item``, ``window``): runs of ``length`` words; a shorter item is one window, one without words none."""
    items = benchmark.select(F.col(key).alias("item"), item_words(F.col(text)).alias("words")).filter(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - length + 1, F.lit(1)))
    runs = F.transform(starts, lambda start: F.slice("words", start, length))
    return items.select("item", F.explode(runs).alias("window")).distinct()


def rarest_words(windows: DataFrame, tokens: DataFrame) -> DataFrame:
    """``windows`` with ``word``, the one that ``tokens`` (a ``word`` column) holds least often, and its ``offset``."""
    vocabulary = stored(windows.select(F.explode("window").alias("word")).distinct(), "benchmark-words")
    counts = stored(tokens.join(vocabulary, "word").groupBy("word").agg(F.count("*").alias("n")), "word-counts")
    spread = windows.select("item", "window", F.posexplode("window").alias("offset", "word")).join(counts, "word", "left")
    order = F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word", "offset")
    return spread.groupBy("item", "window").agg(F.min(order).alias("first")).select("item", "window", "first.*")


def contamination(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """``docs`` with a struct ``overlap``: ``n_words``, ``n_hit`` and ``items``.

    A document word is hit when it lies inside any occurrence of any window;
    ``items`` are the identifiers, as sorted strings, of items with an
    occurring window. Null and empty texts have no words. An empty benchmark
    hits nothing, and items repeated under one identifier count once. A column
    ``overlap`` of ``docs`` is replaced. Options: ``length``, ``key``, ``text``.
    """
    kept = [F.col(f"`{name}`") for name in docs.columns if name != "overlap"]
    return _with_overlap(docs, benchmark, **options).select(*kept, F.col("__overlap").alias("overlap"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """``docs`` without those that hold a window of a benchmark item, all columns unchanged."""
    clean = _with_overlap(docs, benchmark, **options).filter(F.size("__checked.found") == 0)
    return clean.select(*[F.col(f"`{name}`") for name in docs.columns])


def _with_overlap(
    docs: DataFrame, benchmark: DataFrame, length: int = WINDOW, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    words = item_words(F.col(text))
    row = F.xxhash64(F.col(key), F.col(text))
    tokens = docs.select(F.explode(words).alias("word"))
    windows = stored(item_windows(benchmark, length), "benchmark-windows")
    anchors = stored(rarest_words(windows, tokens).filter("n > 0").drop("n"), "window-anchors")
    sought = stored(anchors.select("word").distinct(), "anchor-words")

    # Only the few positions that hold a sought word leave the scan.
    measured = docs.select(row.alias("row"), words.alias("words"), F.size(words).alias("n_words"))
    placed = measured.select("row", "n_words", F.posexplode("words").alias("at", "word"))
    starts = placed.join(sought, "word").join(anchors, "word").withColumn("start", F.col("at") - F.col("offset"))
    starts = starts.filter((F.col("start") >= 0) & (F.col("start") + F.size("window") <= F.col("n_words")))
    maybe = starts.groupBy(F.col("row").alias("__row")).agg(F.collect_set(F.struct("start", "window", "item")).alias("__maybe"))

    checked = docs.withColumn("__key", row).join(maybe, F.col("__key") == F.col("__row"), "left")
    none = F.array().cast(maybe.schema["__maybe"].dataType)

    def overlap(words: Column) -> Column:
        found = F.filter("__maybe", lambda m: F.slice(words, m["start"] + 1, F.size(m["window"])) == m["window"])
        return F.struct(F.size(words).cast("long").alias("n_words"), F.coalesce(found, none).alias("found"))

    # The words are bound once, as a lambda's argument: the planner may copy an expression into every use of it.
    checked = checked.withColumn("__checked", F.transform(F.array(words), overlap)[0])
    spans = F.array_distinct(
        F.transform("__checked.found", lambda m: F.struct(m["start"].alias("start"), F.size(m["window"]).alias("n")))
    )
    hit = F.flatten(F.transform(spans, lambda s: F.sequence(s["start"], s["start"] + s["n"] - 1)))
    items = F.array_sort(F.array_distinct(F.transform("__checked.found", lambda m: m["item"].cast("string"))))
    result = F.struct(
        F.col("__checked.n_words").alias("n_words"), F.size(F.array_distinct(hit)).cast("long").alias("n_hit"), items.alias("items")
    )
    return checked.withColumn("__overlap", result)
