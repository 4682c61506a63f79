"""Shards of nearly equal bytes that keep equal texts together.

Texts are put in the order of their hash, and the order is cut into ``CELLS`` cells. Equal texts share a cell, and
a cell always goes to one shard whole. So the table that the cuts are chosen from has the same few rows however
many documents there are, and a shard can be off its even share by about one cell.

The smallest capacity that lets all cells fit into the given number of shards is found by binary search, with a
greedy pass to check each guess. A cell above the even share, such as one with a text that stands in
a third of all documents, gets a shard of its own first; the others are then shared out evenly.

Only built-in functions of Spark are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waymark.session import stage

SHARDS = 16
CELL_BITS = 14
LANE_BITS = 10  # rows of a shard are numbered in 2^10 lanes, so that no task numbers a whole shard
SEED = 29


def document_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id, size, text_crc32, cell, place``: bytes of the text plus one, and places in two fixed random orders."""
    text = F.coalesce(F.col("text"), F.lit(""))
    crc, place = F.crc32(text), F.xxhash64(F.lit(SEED), "doc_id", text)
    return docs.select(
        "doc_id",
        (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        crc.alias("text_crc32"),
        F.shiftrightunsigned(F.xxhash64(text), 64 - CELL_BITS).cast("int").alias("cell"),
        place.alias("place"),
    )


def shards_needed(sizes: Column, capacity: Column) -> Column:
    """How many shards of ``capacity`` a greedy pass over ``sizes`` fills."""

    def add(state: Column, size: Column) -> Column:
        load = state["load"] + size
        fits = load <= capacity
        return F.struct(
            F.when(fits, state["shards"]).otherwise(state["shards"] + 1).alias("shards"), F.when(fits, load).otherwise(size).alias("load")
        )

    start = F.struct(F.lit(1).alias("shards"), F.lit(0).cast("long").alias("load"))
    return F.aggregate(sizes, start, add, lambda state: state["shards"])


def smallest_capacity(sizes: Column, shards: int) -> Column:
    """The least capacity with which ``sizes``, kept in order, fit into ``shards`` shards."""

    def halve(span: Column, _: Column) -> Column:
        middle = F.shiftright(span["low"] + span["high"], 1)
        fits = shards_needed(sizes, middle) <= shards
        lower = F.struct(span["low"].alias("low"), middle.alias("high"))
        upper = F.struct((middle + 1).alias("low"), span["high"].alias("high"))
        return F.when(span["low"] >= span["high"], span).otherwise(F.when(fits, lower).otherwise(upper))

    total = F.aggregate(sizes, F.lit(0).cast("long"), lambda a, b: a + b)
    span = F.struct(F.array_max(sizes).alias("low"), total.alias("high"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(63)), span, halve, lambda s: s["low"])


def cut_places(sizes: Column, capacity: int, shards: int, even: float) -> Column:
    """Where each shard but the first starts, as indexes into ``sizes``.

    A shard ends before the next size would exceed ``capacity``. It may end earlier, at the multiple of ``even``
    that it should reach, once the rest is sure to fit: ``rest`` holds, for each number of shards, the most that
    they take from the end of the order.
    """
    grown = F.struct(F.array().cast("array<long>").alias("taken"), F.lit(0).cast("long").alias("load"), F.lit(0).cast("long").alias("upto"))

    def from_end(state: Column, size: Column) -> Column:
        full = state["load"] + size > capacity
        return F.struct(
            F.when(full, F.array_append(state["taken"], state["upto"])).otherwise(state["taken"]).alias("taken"),
            F.when(full, size).otherwise(state["load"] + size).alias("load"),
            (state["upto"] + size).alias("upto"),
        )

    whole = F.aggregate(F.reverse(sizes), grown, from_end, lambda s: F.array_append(s["taken"], s["upto"]))
    return F.aggregate(
        sizes,
        F.struct(
            F.array().cast("array<int>").alias("cuts"), F.lit(0).cast("long").alias("load"), F.lit(0).cast("long").alias("upto"),
            F.lit(0).alias("at"), whole.alias("rest"),
        ),
        lambda s, size: _cut_before(s, size, capacity, shards, even),
        lambda s: s["cuts"],
    )


def _cut_before(s: Column, size: Column, capacity: int, shards: int, even: float) -> Column:
    """One step of the pass that places the cuts."""
    closed = F.size(s["cuts"]) + 1  # shards that end if this one ends here
    left = F.element_at(s["rest"], -1) - s["upto"]
    takes = F.element_at(s["rest"], F.least(F.greatest(shards - closed, F.lit(1)), F.size(s["rest"])))
    due = (s["upto"] + size / 2 > closed * even) & (left <= takes)
    cut = (s["load"] > 0) & (closed < shards) & ((s["load"] + size > capacity) | due)
    return F.struct(
        F.when(cut, F.array_append(s["cuts"], s["at"])).otherwise(s["cuts"]).alias("cuts"),
        F.when(cut, size).otherwise(s["load"] + size).alias("load"),
        (s["upto"] + size).alias("upto"),
        (s["at"] + 1).alias("at"),
        s["rest"].alias("rest"),
    )


def shard_of_cell(spark: SparkSession, rows: DataFrame, shards: int) -> Column:
    """The shard of each cell, as an expression over ``cell``. At most ``shards`` numbers reach the driver."""
    cells = stage(spark, rows.groupBy("cell").agg(F.sum("size").alias("size")), "shard-cells")
    left, alone = cells.agg(F.sum("size")).first()[0] or 0, []
    for cell, size in cells.orderBy(F.desc("size"), "cell").limit(shards - 1).collect():
        if size * (shards - len(alone)) <= left:
            break
        alone.append(cell)
        left -= size
    shared = shards - len(alone)
    listed = F.array_sort(F.collect_list(F.struct("cell", "size")))
    rest = cells.filter(~F.col("cell").isin(alone)).agg(listed.alias("cells"))
    order, sizes = F.col("cells.cell"), F.col("cells.size")
    capacity = rest.filter(F.size("cells") > 0).select(smallest_capacity(sizes, shared)).first()
    starts: list[int] = []
    if capacity:
        cuts = cut_places(sizes, capacity[0], shared, left / shared)
        starts = rest.select(F.transform(cuts, lambda i: F.element_at(order, i + 1))).first()[0]
    shard = sum(((F.col("cell") >= start).cast("int") for start in starts), F.lit(0))
    for i, cell in enumerate(alone):
        shard = F.when(F.col("cell") == cell, shared + i).otherwise(shard)
    return shard.cast("int")


def shard_documents(spark: SparkSession, docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for every row of ``docs`` (``doc_id, text``).

    ``slot`` numbers the rows of a shard from 0 without gaps, in a fixed random order. Null texts count as
    empty ones and stand with them. Repeated rows share a shard and have slots of their own. With few
    documents some shards stay empty. Other columns are not read.
    """
    rows = stage(spark, document_sizes(docs), "shard-sizes")
    placed = rows.withColumn("shard", shard_of_cell(spark, rows, shards))
    placed = placed.withColumn("lane", F.shiftrightunsigned("place", 64 - LANE_BITS).cast("int"))
    earlier = Window.partitionBy("shard").orderBy("lane").rowsBetween(Window.unboundedPreceding, -1)
    lanes = placed.groupBy("shard", "lane").agg(F.count(F.lit(1)).alias("rows"))
    base = lanes.select("shard", "lane", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("base"))
    within = F.row_number().over(Window.partitionBy("shard", "lane").orderBy("place", "doc_id")) - 1
    # The lanes have at most shards * 2^LANE_BITS rows.
    numbered = placed.withColumn("within", within).join(F.broadcast(base), ["shard", "lane"])
    return numbered.select("doc_id", "size", "text_crc32", "shard", (F.col("base") + F.col("within")).cast("long").alias("slot"))
