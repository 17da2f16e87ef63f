"""Approximate nearest neighbours by permutations of pivots.

Near vectors see the same pivots in a similar order. Each vector is described by its
nearest pivots in order. A query ranks vectors by the squared differences between the
places of the pivots in both orders (Spearman's rho), and measures the true distance to
the best of them. As every order is equally long, one matrix product ranks a block of
vectors for many queries.

Vectors and queries are dealt into blocks, and every block of queries meets every block
of vectors in a row of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runlens.session import materialize

PIVOTS, PREFIX = 1024, 200
BLOCK_VECTORS, BLOCK_QUERIES, SLICE = 4096, 8192, 1024  # a block of queries is searched in slices
SHARE, LEAST = 0.3, 512  # of a block's vectors, so many are measured for each query


def _pivot_places(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """For each vector and pivot, how early the pivot comes in the vector's order; 0 for pivots outside it."""
    order = np.argsort((pivots**2).sum(1) - 2 * vectors @ pivots.T, axis=1, kind="stable")[:, :PREFIX]
    places = np.zeros((len(vectors), len(pivots)), np.float32)
    np.put_along_axis(places, order, np.arange(order.shape[1], 0, -1, dtype=np.float32)[None], 1)
    return places


class PermutationIndex:
    """The pivot orders of a block of vectors."""

    def __init__(self, vectors: np.ndarray, pivots: np.ndarray):
        self.vectors, self.pivots = vectors, pivots
        self.places = _pivot_places(vectors, pivots)

    def search(self, queries: np.ndarray, share: float, least: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query, the vectors measured and their distances."""
        n = len(self.vectors)
        wanted = min(n, max(least, int(np.ceil(share * n))))
        for start in range(0, len(queries), SLICE):
            some = queries[start:start + SLICE]
            likeness = _pivot_places(some, self.pivots) @ self.places.T if wanted < n else [None] * len(some)
            for query, like in zip(some, likeness):
                near = np.arange(n) if like is None else np.argpartition(-like, wanted - 1)[:wanted]
                apart = self.vectors[near]
                apart -= query
                apart *= apart
                yield near, np.sqrt(apart.sum(1))


def _usable(vector: str) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def pair_blocks(index: DataFrame, asked: DataFrame, blocks: int, groups: int) -> DataFrame:
    """Every ``block`` of ``index`` with every ``group`` of ``asked``, one row for each pair.

    A pair takes megabytes, so pairs are dealt by number: tasks sized by bytes would hold dozens at once.
    """
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    deal = lambda rows: rows.repartition(blocks * groups, "block", "group")
    return deal(index.withColumn("group", every(groups))).join(deal(asked.withColumn("block", every(blocks))), ["block", "group"])


def nearest(vectors: DataFrame, is_query: Column, count: int = 10, key: str = "vec_id", vector: str = "embedding",
            share: float = SHARE, least: int = LEAST) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (Euclidean distance) of each query's neighbours.

    Queries are the rows of ``vectors`` for which ``is_query`` holds. They are
    matched with every other row; ties go to the smaller id. Rows take no part if
    the id is null, or if the vector is null, empty, zero, has null or non-finite
    components, or another length than most. Equal vectors are indexed once,
    with as many of their smallest ids as a result can hold, so copies neither
    crowd a block nor change a result. Repeated rows count once. Pivots are a
    sample of 1024 vectors drawn by hash.
    """
    kind = "array<float>" if vectors.select(vector).dtypes[0][1] == "array<float>" else "array<double>"
    rows = materialize(vectors.where(F.col(key).isNotNull() & _usable(vector)).select(
        F.col(key).cast("long").alias("id"), F.col(vector).cast(kind).alias("v"), F.coalesce(is_query, F.lit(False)).alias("q")), "usable_vectors")
    sizes = rows.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), "size").head()
    rows = rows.where(F.size("v") == (sizes["size"] if sizes else 0))
    order = Window.partitionBy("v").orderBy("id")
    # Ranks instead of row numbers keep rows repeated in id and vector as one.
    copies = rows.select("id", "v").withColumn("n", F.dense_rank().over(order)).where(F.col("n") <= count + 1)
    distinct = materialize(copies.groupBy("v").agg(F.sort_array(F.collect_set("id")).alias("ids")), "vectors")
    pivots = np.array([r.v for r in distinct.orderBy(F.xxhash64("v"), "v").limit(PIVOTS).collect()])
    queries = rows.where("q").select("id", "v").distinct()
    blocks = 1 + distinct.count() // BLOCK_VECTORS
    groups = 1 + queries.count() // BLOCK_QUERIES
    deal = lambda n, *by: F.pmod(F.xxhash64(*by), F.lit(n)).cast("int")
    index = distinct.groupBy(deal(blocks, "v").alias("block")).agg(F.collect_list(F.struct("ids", "v")).alias("vectors"))
    asked = queries.groupBy(deal(groups, "id").alias("group")).agg(F.collect_list(F.struct("id", "v")).alias("queries"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                block, group = (batch.column(n)[i].values for n in (0, 1))
                matrix = lambda s: np.asarray(s.field("v").flatten(), np.float64).reshape(len(s), -1)
                ids = block.field("ids").to_pylist()
                found = PermutationIndex(matrix(block), pivots).search(matrix(group), share, least)
                out = []
                for own, (near, distance) in zip(group.field("id").to_pylist(), found):
                    limit = np.partition(distance, count)[count] if len(distance) > count else np.inf
                    some = distance <= limit
                    best = sorted((d, x) for d, v in zip(distance[some].tolist(), near[some].tolist()) for x in ids[v] if x != own)
                    out += [(own, x, d) for d, x in best[:count]]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out) if out else ([], [], []), (pa.int64(), pa.int64(), pa.float64()))],
                                                 names=["query_id", "vec_id", "score"])

    best = pair_blocks(index, asked, blocks, groups).select("vectors", "queries").mapInArrow(run, "query_id long, vec_id long, score double")
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id")))
    return ranked.where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
