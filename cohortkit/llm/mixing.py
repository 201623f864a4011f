"""Mixing sources to target weights by Pareto order sampling.

Each source gets a share of all words by weight. Within a source, a document's
expected number of copies rises with a weight of its own, by default with the
logarithm of its length, up to a limit. The whole part of that number is
certain, and the rest is its inclusion probability p in one fixed-size sample
for each source. Documents are ranked by random odds over inclusion odds,
``(u / (1 - u)) / (p / (1 - p))``, and the lowest ranks are taken until the
words still missing are reached.

Document weights are rounded to eighths of a power of two, so a source's words
fit in a small table by weight. From it follows the level at which copies times
words add up to the target. The cut in the ranking is found without sorting a
source: words are summed in about ``sqrt(n)`` bins of the rank for each source,
and only the documents of the bin that holds the cut are put in order. The last
step compares each document with its source's cut, so texts are never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.llm.columns import stored

WEIGHTS = (1.0, 2.0, 3.0)
MAX_COPIES = 3
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = MAX_COPIES) -> DataFrame:
    """Adds ``target`` to a table of (``source``, ``source_size``, ...), one row per source.

    Sources in code-point order, null last, take ``weights`` in turn and share
    the sum of all sizes. A target stops at ``most`` times its source's size;
    the excess goes to the others by weight until none is above. That ends
    where every open source gets the same words for each unit of weight, so
    the sources are taken in the order in which they fill up. The windows run
    over one row per source.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    turn = (F.row_number().over(order) - 1) % len(weights)
    weighed = sizes.withColumn("weight", F.element_at(cycle, (turn + 1).cast("int")))
    room = most * F.col("source_size")
    fills = Window.orderBy(room / F.col("weight"), F.col("source").isNull(), "source")
    everything = Window.partitionBy()
    before = fills.rowsBetween(Window.unboundedPreceding, -1)
    onward = fills.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(room).over(before), F.lit(0))
    level = left / F.sum("weight").over(onward)
    # The first source that the level does not fill sets it; the values after that only fall.
    open_level = F.when(level * F.col("weight") <= room, level)
    return (
        weighed.withColumn("level", F.max(open_level).over(everything))
        .withColumn("target", F.least(room.cast("double"), F.col("level") * F.col("weight")))
        .withColumn("target", F.coalesce("target", F.lit(0.0)))
        .drop("weight", "level")
    )


def document_weight(weight: Column) -> Column:
    """``weight`` rounded to eighths of a power of two, between 2^-10 and 2^10; null counts as 1."""
    power = F.log2(F.greatest(F.coalesce(weight.cast("double"), F.lit(1.0)), F.lit(2.0**-10)))
    return F.pow(F.lit(2.0), F.round(F.least(power, F.lit(10.0)) * 8) / 8)


def source_levels(classes: DataFrame, most: int = MAX_COPIES) -> DataFrame:
    """(``source``, ``level``, ``missing``): a document of weight w is expected ``min(most, level * w)`` times.

    ``classes`` has the ``words`` of each ``source`` and ``weight``, with the
    source's ``target`` and ``source_size``. ``missing`` is what certain copies
    leave of the target. The heaviest documents reach the limit first, so the
    weights are taken in falling order.
    """
    by_weight = Window.partitionBy("source").orderBy(F.desc("weight"))
    heavier = by_weight.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_weight.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.col("target") - most * F.coalesce(F.sum("words").over(heavier), F.lit(0))
    level = F.try_divide(left, F.sum(F.col("words") * F.col("weight")).over(onward))
    # The first weight that the level does not take to the limit sets it; the values after that only fall.
    open_level = F.when(level * F.col("weight") <= most + 1e-9, level)
    whole_source = Window.partitionBy("source")
    level = F.coalesce(F.max("open").over(whole_source), most / F.min("weight").over(whole_source))
    levelled = classes.withColumn("open", open_level).withColumn("level", F.when(F.col("source_size") > 0, level).otherwise(F.lit(0.0)))
    certain = F.sum(F.col("words") * _copies(F.col("level"), F.col("weight"), most)[0])
    found = levelled.groupBy("source", "level", "target").agg(certain.alias("certain"))
    return found.select("source", "level", (F.col("target") - F.col("certain")).alias("missing"))


def _copies(level: Column, weight: Column, most: int) -> tuple[Column, Column]:
    """Certain copies of a document and the inclusion probability of one more."""
    rate = F.least(level * weight, F.lit(float(most)))
    whole = F.floor(rate + F.lit(1e-9))
    return whole, F.greatest(rate - whole, F.lit(0.0))


def _rank(draw: Column, chance: Column) -> Column:
    """Random odds over inclusion odds, q, mapped to (0, 1) by q / (1 + q); 1 where nothing can be drawn."""
    random_side = draw * (1 - chance)
    return F.when(chance > 0, random_side / (random_side + chance * (1 - draw))).otherwise(F.lit(1.0))


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with a struct ``mix``: ``size``, ``source_size``, ``target`` and ``taken`` words, and ``copies``.

    Options are those of :func:`plan_mix`. ``size`` counts the words of the
    text (null: 0); ``copies`` is how often the mix holds the document. A null
    source is a source of its own. Documents without words are drawn like
    others and add nothing. A column ``mix`` of ``docs`` is replaced.
    """
    return _with_copies(docs, **options).select(*_columns(docs, "mix"), F.col("__mix").alias("mix"))


def take_mix(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: each document as often as the mix holds it, its copies numbered in ``copy`` from 1.

    A column ``copy`` of ``docs`` is replaced.
    """
    mixed = _with_copies(docs, **options).filter("__mix.copies > 0")
    numbers = F.explode(F.sequence(F.lit(1).cast("long"), F.col("__mix.copies"))).alias("copy")
    return mixed.select(*_columns(docs, "copy"), numbers)


def plan_mix(slim: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = MAX_COPIES) -> DataFrame:
    """One row per source: ``source_size``, ``target``, the ``level`` of expected copies, and ``cut``.

    ``slim`` has ``source``, ``size``, ``weight`` (see :func:`document_weight`)
    and a uniform ``draw`` for each document.
    """
    classes = slim.groupBy("source", "weight").agg(F.sum("size").alias("words"), F.count("*").alias("n"))
    classes = stored(classes, "mix-weights")
    sums = classes.groupBy("source").agg(F.sum("words").alias("source_size"), F.sum("n").alias("n"))
    targets = stored(source_targets(sums, weights, most), "mix-targets")
    levels = source_levels(_by_source(classes.drop("n"), targets), most)
    sources = stored(_by_source(targets.withColumn("bins", F.ceil(F.sqrt("n"))), levels), "mix-sources")

    ranked = (
        _by_source(slim, sources)
        .withColumn("chance", _copies(F.col("level"), F.col("weight"), most)[1])
        .filter("size > 0 and chance > 0")
        .withColumn("rank", _rank(F.col("draw"), F.col("chance")))
        .withColumn("at", F.floor(F.col("rank") * F.col("bins")))
        .select("source", "size", "rank", "at", "missing")
    )
    bins = ranked.groupBy("source", "at", "missing").agg(F.sum("size").alias("words"))
    before = F.sum("words").over(Window.partitionBy("source").orderBy("at")) - F.col("words")
    edge = bins.withColumn("before", before).filter("before < missing and before + words >= missing")
    edge = stored(edge.select("source", F.col("at").alias("edge"), "before"), "mix-edges")

    reached = F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("rank", "size"))
    inside = _by_source(ranked, edge).filter("at = edge")
    fits = inside.withColumn("reached", reached - F.col("size") / 2).filter("reached <= missing")
    cuts = fits.groupBy("source").agg(F.max("rank").alias("cut"))
    # Where no document of the edge bin fits, the cut is the bin's lower end.
    lower_end = F.col("edge") / F.col("bins") - 1e-15
    plan = _by_source(_by_source(sources, edge, "left"), cuts, "left")
    plan = plan.select("source", "source_size", "target", "level", F.coalesce("cut", lower_end, F.lit(-1.0)).alias("cut"))
    return stored(plan, "mix-plan")


def _with_copies(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    most: int = MAX_COPIES,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    seed: int = 7,
    weight: str | None = None,
) -> DataFrame:
    """``docs`` with the struct ``__mix``.

    ``weight`` names a column of document weights, such as a quality score.
    Without one, longer documents come first, by the logarithm of their words.

    The draw is a hash of key and text, so reruns agree and repeated rows share
    their fate. Texts are read twice and never shuffled: the plan has one row
    per source, which Spark broadcasts while it is small.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    words = F.regexp_count(body, F.lit(WORD)).cast("long")
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(key), body), 11) + 0.5) / float(1 << 53)
    worth = document_weight(F.col(weight) if weight else F.log2(F.col("__size") + 2))
    sized = docs.withColumns({"__size": words, "__draw": draw}).withColumn("__weight", worth)
    slim = sized.select(F.col(source).alias("source"), *[F.col(f"__{name}").alias(name) for name in ("size", "draw", "weight")])
    slim = stored(slim, "mix-sizes")
    plan = plan_mix(slim, weights, most).select(F.struct("*").alias("__plan"))
    mixed = sized.join(plan, F.col(source).eqNullSafe(F.col("__plan.source")), "left")
    whole, chance = _copies(F.col("__plan.level"), F.col("__weight"), most)
    extra = (chance > 0) & (_rank(F.col("__draw"), chance) <= F.col("__plan.cut"))
    copies = whole.cast("long") + extra.cast("long")
    fields = {
        "size": F.col("__size"),
        "source_size": F.col("__plan.source_size"),
        "target": F.col("__plan.target"),
        "taken": F.col("__size") * copies,
        "copies": copies,
    }
    return mixed.withColumn("__mix", F.struct(*[value.alias(name) for name, value in fields.items()]))


def _columns(docs: DataFrame, but: str) -> list[Column]:
    return [F.col(f"`{name}`") for name in docs.columns if name != but]


def _by_source(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join on ``source``, where null equals null."""
    right = right.withColumnRenamed("source", "__source")
    shared = [name for name in right.columns if name in left.columns]
    joined = left.join(right.drop(*shared), F.col("source").eqNullSafe(F.col("__source")), how)
    return joined.drop("__source")
