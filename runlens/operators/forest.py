"""Isolation Forest (Liu, Ting and Zhou, ICDM 2008) on Spark.

Fitting:

1. Give every row a seeded hash and keep the ``min(n, trees * psi)`` rows with
   the smallest hashes as a sample pool (a bounded top-k).
2. For each tree draw ``psi`` distinct pool positions from a seeded generator
   (a parameter-sized table, independent of the data size) and join them to
   the pool.
3. Grow the trees in parallel, one ``applyInPandas`` group per tree; each group
   holds at most ``psi`` rows. The result is a node table.

Scoring is one map-only pass: the node table (at most ``trees * (2 psi - 1)``
rows) is shipped to every task, and ``mapInPandas`` walks all trees for a whole
Arrow batch at once with NumPy.

score = -2 ** (-mean path length / c(psi)), in [-1, 0); lower is more anomalous.
The offset is the contamination quantile of the training scores and
``decision = score - offset``; a row is anomalous when decision < 0.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runlens.functions.quantiles import grouped_exact_quantiles

EULER_GAMMA = 0.5772156649
MAX_SAMPLES = 256

NODE_SCHEMA = ("tree_id int, node_id int, feature int, threshold double, left int, right int, "
               "size long, depth int")


def average_path_length(m: np.ndarray | float) -> np.ndarray:
    """c(m): mean path length of an unsuccessful search in a binary tree of m points."""
    m = np.asarray(m, dtype=float)
    out = np.zeros_like(m)
    big = m > 2
    out[m == 2] = 1.0
    mb = m[big]
    out[big] = 2.0 * (np.log(mb - 1.0) + EULER_GAMMA) - 2.0 * (mb - 1.0) / mb
    return out


def grow_tree(x: np.ndarray, rng: np.random.Generator, max_depth: int) -> list[tuple]:
    """Grow one isolation tree; returns (node_id, feature, threshold, left, right, size, depth)."""
    nodes: list[list] = []
    stack = [(np.arange(len(x)), 0, None, None)]
    while stack:
        idx, depth, parent, side = stack.pop()
        node_id = len(nodes)
        nodes.append([node_id, -1, 0.0, -1, -1, len(idx), depth])
        if parent is not None:
            nodes[parent][3 if side == "l" else 4] = node_id
        if depth >= max_depth or len(idx) <= 1:
            continue
        sub = x[idx]
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        usable = np.flatnonzero(hi > lo)
        if usable.size == 0:
            continue
        f = int(rng.choice(usable))
        thr = float(rng.uniform(lo[f], hi[f]))
        if not lo[f] < thr < hi[f]:
            thr = float((lo[f] + hi[f]) / 2.0)
        nodes[node_id][1], nodes[node_id][2] = f, thr
        go_left = sub[:, f] <= thr
        stack.append((idx[~go_left], depth + 1, node_id, "r"))
        stack.append((idx[go_left], depth + 1, node_id, "l"))
    return [tuple(n) for n in nodes]


@dataclass
class Forest:
    """A fitted forest: node table, feature order, sample size and score offset."""

    nodes: DataFrame
    features: list[str]
    psi: int
    trees: int
    offset: float | None = None
    _arrays: tuple | None = None

    def arrays(self):
        """Node table as padded NumPy arrays, one row per tree (bounded by trees x (2 psi - 1))."""
        if self._arrays is None:
            self._arrays = self._build_arrays()
        return self._arrays

    def _build_arrays(self):
        pdf = self.nodes.toPandas().sort_values(["tree_id", "node_id"])
        trees = int(pdf["tree_id"].max()) + 1 if len(pdf) else 0
        width = int(pdf["node_id"].max()) + 1 if len(pdf) else 1
        feat = np.full((trees, width), -1, dtype=np.int32)
        thr = np.zeros((trees, width))
        left = np.zeros((trees, width), dtype=np.int32)
        right = np.zeros((trees, width), dtype=np.int32)
        leaf = np.zeros((trees, width))
        t, n = pdf["tree_id"].to_numpy(), pdf["node_id"].to_numpy()
        feat[t, n] = pdf["feature"].to_numpy()
        thr[t, n] = pdf["threshold"].to_numpy()
        left[t, n] = pdf["left"].to_numpy()
        right[t, n] = pdf["right"].to_numpy()
        leaf[t, n] = pdf["depth"].to_numpy() + average_path_length(pdf["size"].to_numpy())
        depth = int(pdf["depth"].max()) if len(pdf) else 0
        return feat, thr, left, right, leaf, depth


def sample_pool(df: DataFrame, features: list[str], id_cols: list[str], size: int, seed: int) -> DataFrame:
    """The ``size`` rows with the smallest seeded hash, numbered 0..size-1."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in id_cols])
    pool = (df.select(*id_cols, *features).withColumn("_h", h)
            .orderBy("_h", *id_cols).limit(size))
    return pool.withColumn("_pos", (F.row_number().over(Window.orderBy("_h", *id_cols)) - 1).cast("int"))


def fit(df: DataFrame, features: list[str], id_cols: list[str], trees: int = 100,
        max_samples: int = MAX_SAMPLES, seed: int = 42, n: int | None = None) -> Forest:
    """Grow ``trees`` isolation trees on ``psi = min(max_samples, n)`` rows each."""
    spark: SparkSession = df.sparkSession
    n = df.count() if n is None else n
    if n == 0:
        raise ValueError("cannot fit an isolation forest on zero rows")
    psi = min(max_samples, n)
    pool_size = min(n, trees * psi)
    pool = sample_pool(df, features, id_cols, pool_size, seed)
    rng = np.random.default_rng(seed)
    draws = pd.DataFrame({
        "tree_id": np.repeat(np.arange(trees, dtype=np.int32), psi),
        "_pos": np.concatenate([rng.choice(pool_size, psi, replace=False) for _ in range(trees)]).astype(np.int32),
    })
    # The draw table has trees x psi rows whatever the data size.
    draws_df = spark.createDataFrame(draws)
    samples = F.broadcast(draws_df).join(pool, "_pos").select("tree_id", *features)
    max_depth = int(math.ceil(math.log2(psi))) if psi > 1 else 0
    feats = list(features)

    def grow(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        tree_id = int(key[0])
        x = pdf[feats].to_numpy(dtype=float)
        rng_t = np.random.default_rng([seed, tree_id])
        rows = grow_tree(x, rng_t, max_depth)
        out = pd.DataFrame(rows, columns=["node_id", "feature", "threshold", "left", "right", "size", "depth"])
        out.insert(0, "tree_id", tree_id)
        return out.astype({"tree_id": "int32", "node_id": "int32", "feature": "int32", "left": "int32",
                           "right": "int32", "size": "int64", "depth": "int32"})

    nodes = samples.groupBy("tree_id").applyInPandas(grow, NODE_SCHEMA)
    return Forest(nodes=nodes, features=feats, psi=psi, trees=trees)


def path_lengths(x: np.ndarray, arrays) -> np.ndarray:
    """Mean path length of each row of ``x`` over all trees."""
    feat, thr, left, right, leaf, depth = arrays
    trees = feat.shape[0]
    m = x.shape[0]
    node = np.zeros((trees, m), dtype=np.int64)
    tree_idx = np.arange(trees)[:, None]
    rows = np.arange(m)[None, :]
    for _ in range(depth):
        f = feat[tree_idx, node]
        internal = f >= 0
        value = x[rows, np.where(internal, f, 0)]
        go_left = value <= thr[tree_idx, node]
        nxt = np.where(go_left, left[tree_idx, node], right[tree_idx, node])
        node = np.where(internal, nxt, node)
    return leaf[tree_idx, node].mean(axis=0)


def score(df: DataFrame, forest: Forest, out_col: str = "score") -> DataFrame:
    """Add the forest score in [-1, 0) (lower is more anomalous); one map-only pass."""
    shared = df.sparkSession.sparkContext.broadcast(forest.arrays())
    norm = float(average_path_length(forest.psi))
    feats = list(forest.features)
    schema = T.StructType(list(df.schema.fields) + [T.StructField(out_col, T.DoubleType())])

    def run(batches):
        for pdf in batches:
            x = pdf[feats].to_numpy(dtype=float)
            h = path_lengths(x, shared.value) if len(pdf) else np.zeros(0)
            s = -np.power(2.0, -h / norm) if norm > 0 else np.full(len(pdf), -1.0)
            pdf[out_col] = s
            yield pdf

    return df.mapInPandas(run, schema)


def score_offset(scored: DataFrame, contamination: float, col: str = "score") -> float:
    """The contamination quantile of training scores (linear interpolation)."""
    return float(grouped_exact_quantiles(scored, col, [contamination]).first()["quantiles"][0])


def decide(scored: DataFrame, offset: float, col: str = "score") -> DataFrame:
    """decision = score - offset; anomalous when below 0."""
    return (scored.withColumn("decision", F.col(col) - F.lit(offset))
            .withColumn("is_anomaly", F.col("decision") < 0))
