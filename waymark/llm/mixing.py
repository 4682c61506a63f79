"""Mix sources to target weights by weighted fair queueing.

Every source's documents stand in a fixed random order, up to ``MAX_REPEATS`` times over. The virtual
finish time of a document is the number of its source's words up to and including it, divided by
the source's target. Taken in the order of finish times, all sources progress in step with their
targets at every moment, and the mix ends where the total budget is used up.

Running sums are taken in two levels: within small ranges of the order, and over the totals of
those ranges. A source that holds most documents is spread over as many tasks as the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waymark.llm.text import WORD_PATTERN
from waymark.session import stage

WEIGHTS = (3, 1, 2)
BUDGET_SHARE = 1.5
MAX_REPEATS = 2
SEED = 17
RANGE_BITS = 10  # running sums are taken within 2^10 ranges of the order first


def word_count(text: Column) -> Column:
    """Words of a text; zero for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = BUDGET_SHARE, most: float = MAX_REPEATS
) -> DataFrame:
    """``source, source_size, target`` from ``source, source_size``.

    Weights repeat over the sources in code point order, null last. A target stops at ``most`` times its
    source's size, and what is above is shared anew by weight. That means one level ``x`` with target
    ``min(most * size, weight * x)``. With sources in order of ``size / weight``, those before some
    point are full and ``x`` follows from the rest.
    """
    order = Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    ranked = sizes.withColumn("weight", F.element_at(cycle, (F.row_number().over(order) - 1) % len(weights) + 1))
    fill = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").isNull(), "source")
    before, whole = fill.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    full = F.coalesce(F.sum(F.col("source_size") * most).over(before), F.lit(0.0))
    rest = F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = (F.sum("source_size").over(whole) * share - full) / rest
    # The first source that its level does not fill fixes the level of all; sources before it are full.
    open_ = F.col("weight") * F.col("level") <= F.col("source_size") * most
    at = F.min(F.when(open_, F.struct("place", "level"))).over(whole)["level"]
    cap = F.col("source_size") * float(most)
    return ranked.withColumn("place", F.row_number().over(fill)).withColumn("level", level).select(
        "source", "source_size", F.least(cap, F.coalesce(F.col("weight") * at, cap)).alias("target")
    )


def running_total(rows: DataFrame, keys: list[str], part: str, order: str, value: str) -> DataFrame:
    """Add ``upto``: the sum of ``value`` over rows with the same ``keys`` up to this one, ties included.

    ``part`` numbers ranges of ``order``; only the totals of the ranges meet in one task per key.
    """
    inner = Window.partitionBy(*keys, part).orderBy(order).rangeBetween(Window.unboundedPreceding, 0)
    outer = Window.partitionBy(*keys).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy(*keys, part).agg(F.sum(value).alias("whole"))
    base = totals.select(*keys, part, F.coalesce(F.sum("whole").over(outer), F.lit(0)).alias("base"))
    summed = rows.withColumn("within", F.sum(value).over(inner)).join(base, [*keys, part])
    return summed.withColumn("upto", F.col("within") + F.col("base")).drop("within", "base")


def place(docs: DataFrame) -> Column:
    """A document's place in the fixed random order."""
    return F.xxhash64(F.lit(SEED), docs["doc_id"], docs["text"])


def source_cuts(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``source, source_size, target, cuts``: for each turn through the source, the last place that the mix takes."""
    rows = stage(
        spark,
        docs.select(F.struct("source").alias("of"), place(docs).alias("place"), word_count(docs["text"]).alias("size")),
        "mix-sizes",
    )
    sizes = rows.groupBy("of").agg(F.sum("size").alias("source_size")).select("of.source", "source_size")
    targets = stage(spark, source_targets(sizes), "mix-targets")
    budget = targets.agg(F.sum("target")).first()[0] or 0.0
    rows = rows.filter("size > 0").withColumn("part", F.shiftright("place", 64 - RANGE_BITS))
    summed = running_total(rows, ["of"], "part", "place", "size").join(
        targets.select(F.struct("source").alias("of"), "source_size", "target"), "of"
    )
    turns = summed.withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(MAX_REPEATS - 1))))
    time = (F.col("upto") + F.col("turn") * F.col("source_size")) / F.col("target")
    queue = turns.select("of", "turn", "place", "size", time.alias("time"))
    # Targets are met at time 1, so what ends much later cannot be within the budget.
    queue = queue.filter("time <= 2").withColumn("part", F.floor(F.col("time") * (1 << RANGE_BITS)))
    queue = stage(spark, queue, "mix-queue")
    served = running_total(queue.withColumn("all", F.lit(0)), ["all"], "part", "time", "size")
    last = served.filter(F.col("upto") <= budget * (1 + 1e-12)).agg(F.max("time")).first()[0]
    taken = queue.filter(F.col("time") <= F.lit(last)).groupBy("of", "turn").agg(F.max("place").alias("cut"))
    cuts = taken.groupBy("of").agg(F.collect_list("cut").alias("cuts")).select("of.source", "cuts")
    joined = targets.alias("t").join(cuts.alias("c"), F.col("t.source").eqNullSafe(F.col("c.source")), "left")
    return stage(spark, joined.select("t.*", "cuts"), "mix-cuts")


def _copies(docs: DataFrame, cuts: Column) -> Column:
    """How often the mix takes a document: once for each turn that reaches its place."""
    return F.size(F.filter(F.coalesce(cuts, F.array().cast("array<long>")), lambda cut: place(docs) <= cut))


def mixture(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``doc_id, size, source_size, target, taken, copies`` for every row of ``docs``.

    ``taken`` counts the words that the mix takes of the document, repeats included, and ``copies`` how often
    it is taken. Null and blank texts have size 0 and go along with their neighbours in the order.
    Null sources form a source of their own. Repeated rows are taken together. The same rows give the same
    mix, whatever their order or partitions. Columns beside ``doc_id``, ``text`` and ``source`` are not read.
    """
    cuts = source_cuts(spark, docs)
    joined = docs.join(cuts, docs["source"].eqNullSafe(cuts["source"]))
    size, copies = word_count(docs["text"]).alias("size"), _copies(docs, cuts["cuts"]).alias("copies")
    out = joined.select(docs["doc_id"], size, cuts["source_size"], cuts["target"], copies)
    return out.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def mixed_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as it is taken, all columns as they were."""
    cuts = source_cuts(spark, docs)
    joined = docs.join(cuts, docs["source"].eqNullSafe(cuts["source"]))
    turn = "_".join(docs.columns)  # longer than every column's name, so it is none of them
    turns = F.explode(F.array_repeat(F.lit(1), _copies(docs, cuts["cuts"]))).alias(turn)
    return joined.select(*[docs[c] for c in docs.columns], turns).drop(turn)
