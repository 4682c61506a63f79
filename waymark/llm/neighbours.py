"""Approximate nearest neighbours by an inverted multi-index.

Each vector is cut in two halves, and each half is quantised by its own codebook, so ``CODES`` centroids
a half make ``CODES``² cells. A query ranks the centroids of each half and walks through pairs of them by
summed distance with a heap until the cells hold enough different vectors. Those vectors are then
compared with the query exactly.

Codebooks are trained on at most ``MAX_TRAIN_ROWS`` vectors; every vector is indexed. Only cell sizes,
at most ``CODES``² numbers, reach the driver. Crowded cells are split over several tasks, and each task
returns only its best entries for a query.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waymark.session import stage
from waymark.sources.landing import ship_package

MAX_TRAIN_ROWS = 20_000
CODES = 32
# Share of all vectors that a query is compared with. Vectors without clear clusters need about half
# for a recall of 0.9; clustered ones need far less.
CANDIDATE_SHARE = 0.55
TOP = 20
BLOCK_ROWS = 8192
QUERY_ROWS = 16_384  # queries that one task holds, about


def k_means(points: np.ndarray, k: int, rounds: int = 12, seed: int = 5) -> np.ndarray:
    """At most ``k`` centroids of ``points``."""
    distinct = np.unique(points, axis=0)
    centres = distinct[np.random.default_rng(seed).permutation(len(distinct))[:k]].astype("f8")
    for _ in range(rounds):
        near = nearest(points, centres)
        size = np.bincount(near, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, near, points)
        centres[size > 0] = sums[size > 0] / size[size > 0, None]
    return centres


def nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(1) - 2 * points @ centres.T).argmin(1)


def walk(far: tuple[np.ndarray, np.ndarray], sizes: np.ndarray, enough: int) -> list[int]:
    """Cells in order of summed distance until they hold ``enough`` vectors. ``far``: distances to each half's centroids."""
    order = [np.argsort(f, kind="stable") for f in far]
    near = [f[o] for f, o in zip(far, order)]
    heap, pushed, cells, held = [(near[0][0] + near[1][0], 0, 0)], {(0, 0)}, [], 0
    while heap and held < enough:
        _, i, j = heapq.heappop(heap)
        cell = int(order[0][i] * len(order[1]) + order[1][j])
        if sizes[cell]:
            cells.append(cell)
            held += sizes[cell]
        for a, b in ((i + 1, j), (i, j + 1)):
            if a < len(near[0]) and b < len(near[1]) and (a, b) not in pushed:
                pushed.add((a, b))
                heapq.heappush(heap, (near[0][a] + near[1][b], a, b))
    return cells


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, no null or non-finite component, not all zero."""
    finite = F.forall(vector, lambda x: F.coalesce(x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def deal_queries(held: DataFrame, asked: DataFrame, queries: int) -> tuple[DataFrame, DataFrame]:
    """Both sides with a ``part``: queries are dealt over the parts, indexed vectors are copied to each.

    So the queries that meet in one group stay about ``QUERY_ROWS``, however many there are.
    """
    parts = max(1, -(-queries // QUERY_ROWS))
    copied = held.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    return copied, asked.withColumn("part", F.pmod(F.xxhash64("query_id"), F.lit(parts)).cast("int"))


def search(
    spark: SparkSession, vectors: DataFrame, queries: Column, top: int = TOP, share: float = CANDIDATE_SHARE
) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each row that ``queries`` selects, its ``top`` nearest others.

    Nearest means the largest inner product, ties to the smaller ``vec_id``. ``vectors`` has ``vec_id, embedding``;
    other columns are not read. Rows without ``vec_id`` and vectors that are null, zero or not finite
    take no part; of repeated ids one row counts. All vectors must have one length.
    """
    ship_package(spark)
    known = vectors.select("vec_id", "embedding").filter(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
    known = known.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    known = stage(spark, known.withColumn("queried", queries), "vectors")
    sample = known.select("vec_id", F.xxhash64("vec_id").alias("h")).orderBy("h", "vec_id").limit(MAX_TRAIN_ROWS)
    rows = known.join(F.broadcast(sample), "vec_id").orderBy("vec_id").select("embedding").toPandas()["embedding"]
    schema = "query_id long, rank int, vec_id long, score double"
    if not len(rows):
        return spark.createDataFrame([], schema)
    points = np.stack(rows).astype("f8")
    half = max(1, points.shape[1] // 2)
    books = [k_means(p, CODES) for p in (points[:, :half], points[:, half:])]

    def coded(embeddings: pd.Series) -> pd.Series:
        x = np.stack(embeddings).astype("f8")
        return pd.Series(nearest(x[:, :half], books[0]) * len(books[1]) + nearest(x[:, half:], books[1]))

    entries = stage(spark, known.withColumn("cell", F.pandas_udf(coded, "int")("embedding")), "cells")
    counts = entries.groupBy("cell").agg(F.count("*").alias("n"), F.approx_count_distinct(F.xxhash64("embedding")).alias("kinds"))
    sizes, blocks = np.zeros(len(books[0]) * len(books[1]), np.int64), {}
    for r in counts.collect():
        sizes[r["cell"]], blocks[r["cell"]] = r["kinds"], -(-r["n"] // BLOCK_ROWS)

    enough = max(10 * top, int(np.ceil(share * sizes.sum())))

    def visits(embeddings: pd.Series) -> pd.Series:
        """The groups that hold a query's cells, with those cells."""
        found = []
        for x in embeddings:
            x = np.asarray(x, "f8")
            # For inner products the distance of a half is its product with the centroid, negated.
            cells = walk((-books[0] @ x[:half], -books[1] @ x[half:]), sizes, enough)
            groups: dict[tuple[int, int], list[int]] = {}
            for c in cells:
                for b in range(blocks[c]):
                    groups.setdefault((c // len(books[1]), b), []).append(c)
            found.append([{"row": r, "block": b, "cells": cs} for (r, b), cs in groups.items()])
        return pd.Series(found)

    several = F.create_map(*[F.lit(v) for c, n in blocks.items() if n > 1 for v in (c, n)]) if max(blocks.values()) > 1 else None
    split = F.coalesce(several[F.col("cell")], F.lit(1)) if several is not None else F.lit(1)
    dealt = entries.select(
        F.floor(F.col("cell") / len(books[1])).cast("int").alias("row"),
        F.pmod(F.xxhash64("vec_id"), split).cast("int").alias("block"), "cell", "vec_id", "embedding",
    )
    kind = "array<struct<row:int,block:int,cells:array<int>>>"
    asked = entries.filter("queried").select("vec_id", "embedding", F.explode(F.pandas_udf(visits, kind)("embedding")).alias("v"))
    asked = asked.select("v.row", "v.block", "v.cells", F.col("vec_id").alias("query_id"), "embedding")

    def best(held: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        """The best entries of one group for each of its queries."""
        asked_by, near, score = [], [], []
        if len(held) and len(asking):
            ids, cell = held["vec_id"].to_numpy(), held["cell"].to_numpy()
            x = np.stack(held["embedding"]).astype("f8")
            for start in range(0, len(asking), 256):
                part = asking.iloc[start : start + 256]
                scores = np.stack(part["embedding"]).astype("f8") @ x.T
                for q, cells, s in zip(part["query_id"], part["cells"], scores):
                    visited = np.zeros(len(sizes), bool)
                    visited[cells] = True
                    at = np.flatnonzero(visited[cell] & (ids != q))
                    if len(at) > top:  # ties at the edge stay, the order decides among them
                        at = at[s[at] >= np.partition(s[at], -top)[-top]]
                    at = at[np.lexsort((ids[at], -s[at]))][:top]
                    asked_by.append(np.full(len(at), q))
                    near.append(ids[at])
                    score.append(s[at])
        columns = [np.concatenate([np.zeros(0), *c]) for c in (score,)]
        whole = [np.concatenate([np.zeros(0, np.int64), *c]) for c in (asked_by, near)]
        return pd.DataFrame({"query_id": whole[0], "vec_id": whole[1], "score": columns[0]})

    dealt, asked = deal_queries(dealt, asked, entries.filter("queried").count())
    keys = ["row", "block", "part"]
    found = dealt.groupBy(keys).cogroup(asked.groupBy(keys)).applyInPandas(best, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return ranked.select("query_id", "rank", "vec_id", "score")
