"""Whitening of vectors: principal components scaled to unit variance.

Vectors are first rounded to whole steps, so that copies and near copies become equal.
Equal ones are grouped, and each distinct vector enters the covariance once, with its
number of copies or one as its weight. Tasks multiply their centred share of the vectors
and only those products, one matrix a task, are added up. Each distinct vector is
whitened once, and the result joined back to all rows.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.tables import lists, map_arrow, saved
from tablewright.sources.tables import read_table

#: A vector held by more than one in so many rows is joined to them by broadcast. Fewer than this number can be.
HOT_SHARE = 1_000
#: Components whose share of the variance is smaller are taken for constant.
LEAST_SHARE = 1e-12


def _matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _summed(vectors: DataFrame, share: Callable[[np.ndarray, np.ndarray], np.ndarray], kind: str) -> dict[tuple[int, int], int | float]:
    """The sum, over all tasks, of the matrices that `share` makes of vectors and weights."""

    def run(batches):
        total = None
        for batch in batches:
            if batch.num_rows:
                part = share(_matrix(batch["vector"]), batch["weight"].to_numpy())
                total = part if total is None else total + part
        if total is not None:
            i, j = np.indices(total.shape)
            yield pa.RecordBatch.from_arrays([pa.array(i.ravel()), pa.array(j.ravel()), pa.array(total.ravel())], ["i", "j", "value"])

    parts = vectors.select("vector", "weight").mapInArrow(run, f"i long, j long, value {kind}")
    value = F.col("value").cast("decimal(38,0)") if kind == "long" else F.col("value")
    return {(r.i, r.j): r.value for r in parts.groupBy("i", "j").agg(F.sum(value).alias("value")).collect()}


def _as_array(summed: dict) -> np.ndarray:
    n = [1 + max(k[axis] for k in summed) for axis in (0, 1)]
    return np.array([[float(summed[i, j]) for j in range(n[1])] for i in range(n[0])])


def exact_sums(vectors: DataFrame) -> tuple[int, list[int]]:
    """The total weight, and the weighted sum of each dimension, of whole-numbered vectors.

    Numbers are added in two halves of 32 bits, so that no sum within a task overflows."""

    def share(x: np.ndarray, weight: np.ndarray) -> np.ndarray:
        weight = weight[:, None]
        ones = np.broadcast_to(weight.sum(), (1, x.shape[1]))
        return np.vstack((((x >> 32) * weight).sum(0), ((x & 0xFFFFFFFF) * weight).sum(0), ones[0]))

    parts = _summed(vectors, share, "long")
    dims = range(len(parts) // 3)
    return int(parts[2, 0]), [(int(parts[0, d]) << 32) + int(parts[1, d]) for d in dims]


def covariance(vectors: DataFrame, mean: np.ndarray, weight: int) -> np.ndarray:
    """The weighted covariance of `vectors` (`vector`, `weight`) about `mean`."""

    def share(x: np.ndarray, w: np.ndarray) -> np.ndarray:
        centred = x - mean
        return (centred * w[:, None]).T @ centred

    return _as_array(_summed(vectors, share, "double")) / weight


def whiten(rows: DataFrame, components: int = 4, steps: int = 256, count_copies: bool = False) -> DataFrame:
    """The first `components` whitened components of each row's vector.

    `rows` has `vec_id` and `embedding`. An entry c counts as floor(`steps` * c). The components
    are the unit eigenvectors of the covariance by falling eigenvalue; the largest entry of each is
    positive. Distinct vectors have the weight one, or with `count_copies` their number of copies.

    Returns for every row and component `vec_id`, `component` (from 1), `n` (the total weight),
    `deviation` (the squared length of n times the vector less the sum of all, exact; null where it
    exceeds a long), `whitened`, `explained` (the component's share of the variance) and
    `identity_error` (the largest entry by which the covariance of all whitened vectors differs
    from the identity).

    Rows take no part whose vector is null, empty, holds null or non-finite entries, or has
    another length than most. Where the vectors don't differ along a component, `whitened` is
    null. Repeated rows are returned as often as given. Other columns are ignored."""
    spark, schema = rows.sparkSession, "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    given = rows.select("vec_id", "embedding").where(finite & (F.size("embedding") > 0))
    length = given.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    if length is None:
        return spark.createDataFrame([], schema)
    vector = F.transform("embedding", lambda c: F.floor(F.lit(float(steps)) * c.cast("double")))
    given = given.where(F.size("embedding") == length.n).select("vec_id", vector.alias("vector"))
    given = given.select("*", F.struct(F.xxhash64("vector"), F.xxhash64(F.lit(steps), "vector")).alias("key"))

    distinct = given.groupBy("key").agg(F.any_value("vector").alias("vector"), F.count(F.lit(1)).alias("copies"))
    distinct = saved(distinct.withColumn("weight", F.col("copies") if count_copies else F.lit(1).cast("long")), "whitening-vectors")
    n, sums = exact_sums(distinct)
    mean = np.array([s / n for s in sums])
    spread = covariance(distinct, mean, n)
    values, axes = np.linalg.eigh(spread)
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    axes = axes * np.sign(axes[np.abs(axes).argmax(0), range(axes.shape[1])])
    explained = values / max(np.trace(spread), np.finfo(float).tiny)
    varied = int((explained > LEAST_SHARE).sum())
    scaled = axes[:, :varied] / np.sqrt(values[:varied])

    def start():
        total = np.array([s % (1 << 64) for s in sums], np.uint64).view(np.int64)

        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            x = _matrix(batch["vector"])
            too_far = ((x - mean) ** 2).sum(1) * n * n >= 2.0**63
            deviation = pa.array(((x * n - total) ** 2).sum(1), mask=too_far)  # wraps around, but ends right if it fits
            whitened = lists([*((x - mean) @ scaled)], pa.float64())
            return pa.RecordBatch.from_arrays([batch["key"], batch["copies"], batch["weight"], deviation, whitened], ["key", "copies", "weight", "deviation", "vector"])

        return work

    shape = distinct.select("key", "copies", "weight", F.lit(None).cast("long").alias("deviation"), F.array(F.lit(0.0)).alias("vector")).schema
    whitened = saved(map_arrow(distinct, shape, start), "whitening-results")
    error = None
    if varied:
        centre = _as_array(_summed(whitened, lambda x, w: (x * w[:, None]).sum(0)[None], "double"))[0] / n
        error = float(np.abs(covariance(whitened, centre, n) - np.eye(varied)).max())

    total = whitened.agg(F.sum("copies")).first()[0]
    hot = F.col("copies") * HOT_SHARE > total
    few, keyed = F.broadcast(whitened.where(hot)), given.select("vec_id", "key")
    placed = keyed.join(few, "key").unionByName(keyed.join(few.select("key"), "key", "left_anti").join(whitened.where(~hot), "key"))
    parts = [F.struct(F.lit(i + 1).alias("component"), F.get("vector", F.lit(i)).alias("whitened"), F.lit(float(share)).alias("explained")) for i, share in enumerate(explained)]
    return placed.select("vec_id", F.lit(n).cast("long").alias("n"), "deviation", F.explode(F.array(*parts)).alias("part")) \
        .select("vec_id", "part.component", "n", "deviation", "part.whitened", "part.explained", F.lit(error).cast("double").alias("identity_error"))


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first four whitened components of every embedding."""
    return whiten(read_table(spark, data_dir, "embeddings"))
