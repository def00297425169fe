"""Isolation forest (Liu, Ting and Zhou 2008) on Spark.

Fitting: every tree needs only a small random sample, so one pass over the
data draws a pool of about ``1.5 * trees * sample_size`` rows (a seeded hash
decides membership and tree), independent of the table size.  Trees are then
grown in parallel, one pandas group per tree, each group bounded by the sample
size.  The fitted forest is a small node table (at most ``2 * sample_size``
nodes per tree) that is stored as Parquet and broadcast for scoring.

Scoring: ``mapInPandas`` walks all trees for a batch of rows at once with
numpy; the anomaly score is ``2 ** (-mean path length / c(sample_size))``.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

NODE_SCHEMA = "tree int, node int, feature int, threshold double, left int, right int, size int"


def average_path(n) -> np.ndarray:
    """c(n): average path length of an unsuccessful search in a binary search tree."""
    n = np.asarray(n, dtype=float)
    out = np.zeros_like(n)
    big = n > 2
    out[big] = 2.0 * (np.log(n[big] - 1.0) + 0.5772156649) - 2.0 * (n[big] - 1.0) / n[big]
    out[n == 2] = 1.0
    return out


def _grow(x: np.ndarray, rng: np.random.Generator, limit: int):
    nodes = []

    def build(rows, depth):
        idx = len(nodes)
        nodes.append([-1, 0.0, -1, -1, len(rows)])
        if depth >= limit or len(rows) <= 1:
            return idx
        lo, hi = x[rows].min(axis=0), x[rows].max(axis=0)
        cand = np.flatnonzero(hi > lo)
        if len(cand) == 0:
            return idx
        f = int(rng.choice(cand))
        t = float(rng.uniform(lo[f], hi[f]))
        left = rows[x[rows, f] < t]
        right = rows[x[rows, f] >= t]
        nodes[idx][0], nodes[idx][1] = f, t
        nodes[idx][2] = build(left, depth + 1)
        nodes[idx][3] = build(right, depth + 1)
        return idx

    build(np.arange(len(x)), 0)
    return nodes


def fit_forest(df: DataFrame, features: list[str], trees: int = 1000, sample_size: int = 256,
               seed: int = 42) -> DataFrame:
    """Grow the forest; returns the node table (``NODE_SCHEMA``)."""
    n = df.count()
    want = 1.5 * trees * sample_size
    copies = max(1, math.ceil(want / max(n, 1)))
    p = min(1.0, want / (max(n, 1) * copies))
    row_hash = F.xxhash64(F.lit(seed), *[F.col(c) for c in features])
    rows = df.select(*features, row_hash.alias("_h"))
    rows = rows.select("*", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias("_copy"))
    u = (F.pmod(F.xxhash64(F.col("_h"), F.col("_copy"), F.lit(1)), F.lit(1 << 30)) / float(1 << 30))
    pool = rows.where(u < p).withColumn("tree", F.pmod(F.xxhash64(F.col("_h"), F.col("_copy"), F.lit(2)),
                                                       F.lit(trees)).cast("int"))
    pool = pool.withColumn("_r", F.row_number().over(
        Window.partitionBy("tree").orderBy(F.xxhash64(F.col("_h"), F.col("_copy"), F.lit(3)), "_h", "_copy")))
    pool = pool.where(F.col("_r") <= sample_size).select("tree", *features)
    limit = int(math.ceil(math.log2(max(sample_size, 2))))

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        t = int(pdf["tree"].iloc[0])
        rng = np.random.default_rng([seed, t])
        nodes = _grow(pdf[features].to_numpy(dtype=float), rng, limit)
        arr = np.array(nodes, dtype=object)
        return pd.DataFrame({"tree": t, "node": np.arange(len(nodes), dtype=np.int32),
                             "feature": arr[:, 0].astype(np.int32), "threshold": arr[:, 1].astype(float),
                             "left": arr[:, 2].astype(np.int32), "right": arr[:, 3].astype(np.int32),
                             "size": arr[:, 4].astype(np.int32)})

    return pool.groupBy("tree").applyInPandas(grow, NODE_SCHEMA)


def _forest_arrays(nodes: pd.DataFrame):
    out = []
    for _, g in nodes.sort_values(["tree", "node"]).groupby("tree"):
        out.append((g["feature"].to_numpy(), g["threshold"].to_numpy(), g["left"].to_numpy(),
                    g["right"].to_numpy(), g["size"].to_numpy()))
    return out


def score_forest(spark: SparkSession, df: DataFrame, nodes: DataFrame, features: list[str],
                 sample_size: int = 256, out: str = "score") -> DataFrame:
    """Append the anomaly score of every row.  The node table is collected
    (bounded by trees * 2 * sample_size rows) and broadcast."""
    bc = spark.sparkContext.broadcast(_forest_arrays(nodes.toPandas()))
    norm = float(average_path([sample_size])[0])
    schema = StructType(list(df.schema.fields) + [StructField(out, DoubleType())])

    def score(batches):
        forest = bc.value
        for pdf in batches:
            x = pdf[features].to_numpy(dtype=float)
            total = np.zeros(len(x))
            rows = np.arange(len(x))
            for feat, thr, left, right, size in forest:
                node = np.zeros(len(x), dtype=np.int64)
                depth = np.zeros(len(x))
                active = feat[node] >= 0
                while active.any():
                    a = rows[active]
                    nd = node[a]
                    go_left = x[a, feat[nd]] < thr[nd]
                    node[a] = np.where(go_left, left[nd], right[nd])
                    depth[a] += 1
                    active = feat[node] >= 0
                total += depth + average_path(size[node])
            pdf[out] = np.power(2.0, -(total / len(forest)) / norm)
            yield pdf

    return df.mapInPandas(score, schema)
