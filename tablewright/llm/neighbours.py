"""Approximate nearest neighbours by cosine, over a graph built by NN-descent.

Neighbours of neighbours are likely neighbours. Each round joins the graph with itself:
every node compares the nodes near it with each other, and each of those keeps its best
finds. A query then walks the graph greedily, always from the nearest nodes it has seen.

Equal vectors are one node, whatever their number. All comparisons are in double precision.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.tables import map_arrow, saved
from tablewright.operators.order import global_row_number
from tablewright.sources.tables import read_table

DEGREE = 32
#: The first guess compares blocks of so many vectors, each time along another direction.
#: Comparing within a task is far cheaper than moving vectors between tasks.
BLOCK, STRIPE, FIRST_GUESSES = 4096, 512, 14
#: Rounds end when fewer than this share of all edges is new, or after the last one.
SETTLED, MOST_ROUNDS = 0.05, 8
BEAM, MOST_STEPS = 96, 30
_EDGES = "node long, other long, score double"


def _rows(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1) if len(column) else np.empty((0, 0))


def _cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", a, b) / (np.linalg.norm(a, axis=1) * np.linalg.norm(b, axis=1))


def vector_nodes(vectors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The nodes (`node`, `v`) of `vectors` (`vec_id`, `embedding`) and which `vec_id` each holds.

    Vectors that are null, zero, or hold a null or a number that isn't finite are left out,
    and so are those of another length than most."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    usable = vectors.where("embedding is not null").where(~F.exists("embedding", bad) & F.exists("embedding", lambda x: x != 0))
    lengths = usable.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    usable = usable.where(F.size("embedding") == (lengths[0]["n"] if lengths else 0))
    nodes = saved(usable.groupBy("embedding").agg(F.min("vec_id").alias("node")).select("node", F.col("embedding").alias("v")), "ann-nodes")
    members = usable.join(nodes.withColumnRenamed("v", "embedding"), "embedding").select("node", "vec_id")
    return nodes, saved(members, "ann-members")


def _nearest(edges: DataFrame, key: str, size: int, *, kept: tuple[str, ...] = ()) -> DataFrame:
    """The `size` best distinct `other` of each `key`, ties to the smaller."""
    best = edges.groupBy(key, "other").agg(F.max("score").alias("score"), *(F.max(c).alias(c) for c in kept))
    ranked = best.selectExpr("*", f"row_number() over (partition by {key} order by score desc, other) as _rank")
    return ranked.where(F.col("_rank") <= size).drop("_rank")


def _best_of_block(ids: np.ndarray, v: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each of a few vectors, the nearest `size` others among them."""
    unit = v / np.linalg.norm(v, axis=1, keepdims=True)
    size, found = min(size, len(ids) - 1), []
    for a in range(0, len(ids) if size > 0 else 0, STRIPE):
        scores = unit[a : a + STRIPE] @ unit.T
        rows = np.arange(len(scores))
        scores[rows, rows + a] = -np.inf
        at = np.argpartition(-scores, size - 1, axis=1)[:, :size]
        found.append((np.repeat(ids[a : a + STRIPE], size), ids[at.ravel()], np.take_along_axis(scores, at, axis=1).ravel()))
    return tuple(map(np.concatenate, zip(*found, strict=True))) if found else (ids[:0], ids[:0], np.empty(0))


def _edge_batch(parts: list) -> pa.RecordBatch:
    columns = [np.concatenate(c) for c in zip(*parts, strict=True)] if parts else [np.empty(0)] * 3
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()), strict=True)], ["node", "other", "score"])


def _first_guess(nodes: DataFrame, degree: int, size: int) -> DataFrame:
    """Neighbours within blocks of nodes that lie close together along random directions.

    All nodes are sorted once along every direction and cut into blocks of `size`."""

    def place():
        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            v = _rows(batch["v"])
            directions = np.random.default_rng(0).normal(size=(v.shape[1], FIRST_GUESSES))
            places = list(v @ directions / np.linalg.norm(v, axis=1, keepdims=True))
            return pa.RecordBatch.from_arrays([batch["node"], batch["v"], pa.array(places, pa.list_(pa.float64()))], ["node", "v", "places"])

        return work

    def compare(block: pa.Table) -> pa.Table:
        block = block.combine_chunks()
        return pa.Table.from_batches([_edge_batch([_best_of_block(block["node"].to_numpy(), _rows(block["v"].combine_chunks()), degree)])])

    n = max(1, nodes.count())
    placed = map_arrow(nodes, nodes.withColumn("places", F.lit(None).cast("array<double>")).schema, place)
    ordered = global_row_number(placed.select("node", "v", F.posexplode("places").alias("way", "place")), ["way", "place", "node"])
    within = F.floor(F.pmod(F.col("rn") - 1, F.lit(n)) / size)
    return ordered.select("way", within.alias("block"), "node", "v").groupBy("way", "block").applyInArrow(lambda t: compare(t.select(["node", "v"])), _EDGES)


def build_graph(nodes: DataFrame, degree: int = DEGREE, block: int = BLOCK) -> DataFrame:
    """Edges (`node`, `other`, `score`) from each node to about its `degree` nearest others.

    The first guess compares nodes in blocks of `block`."""
    graph = saved(_nearest(_first_guess(nodes, degree, block), "node", degree), "ann-graph")

    def compare():
        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            ends = np.cumsum([0, *batch["ids"].value_lengths().to_pylist()])
            ids, v = batch["ids"].flatten().to_numpy(), _rows(batch["vs"].flatten())
            return _edge_batch([_best_of_block(ids[a:b], v[a:b], degree // 2) for a, b in zip(ends[:-1], ends[1:], strict=True)])

        return work

    for _ in range(MOST_ROUNDS):
        back = _nearest(graph.select(F.col("other").alias("node"), F.col("node").alias("other"), "score"), "node", degree)
        near = graph.union(back).select("node", "other").distinct()
        met = near.join(nodes.select(F.col("node").alias("other"), "v"), "other").groupBy("node").agg(F.collect_list(F.struct("other", "v")).alias("met"))
        found = map_arrow(met.select(F.col("met.other").alias("ids"), F.col("met.v").alias("vs")), _EDGES, compare)
        better = saved(_nearest(graph.union(found), "node", degree), "ann-graph")
        new = better.join(graph, ["node", "other"], "left_anti").count()
        graph = better
        if new <= SETTLED * graph.count():
            break
    return graph


def search_graph(nodes: DataFrame, graph: DataFrame, starts: DataFrame, beam: int = BEAM) -> DataFrame:
    """The nearest nodes found for each query: `query`, `other`, `score`, at most `beam` each.

    `starts` has `query`, its vector `q`, and a node `other` to start from; a query may have
    several. Each step visits the neighbours of all nodes in the beam that are new."""

    def score():
        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            found = _cosines(_rows(batch["q"]), _rows(batch["v"])) if batch.num_rows else np.empty(0)
            return pa.RecordBatch.from_arrays([batch["query"], batch["other"], pa.array(found)], ["query", "other", "score"])

        return work

    queries = starts.select("query", "q").dropDuplicates(["query"])
    vectors, links = nodes.select(F.col("node").alias("other"), "v"), graph.select("node", F.col("other").alias("next"))

    def scored(reached: DataFrame) -> DataFrame:
        rows = reached.join(vectors, "other").join(queries, "query").select("query", "other", "q", "v")
        return map_arrow(rows, "query long, other long, score double", score).withColumn("visited", F.lit(0))

    pool = saved(scored(starts.select("query", "other").distinct()), "ann-search")
    for _ in range(MOST_STEPS):
        fresh = pool.where("visited = 0")
        if fresh.isEmpty():
            break
        reached = fresh.join(links, F.col("other") == F.col("node")).select("query", F.col("next").alias("other")).distinct()
        reached = reached.join(pool, ["query", "other"], "left_anti")
        seen = pool.withColumn("visited", F.lit(1)).unionByName(scored(reached))
        pool = saved(_nearest(seen, "query", beam, kept=("visited",)), "ann-search")
    return pool.drop("visited")


def nearest_vectors(vectors: DataFrame, queries: DataFrame, size: int = 5, block: int = BLOCK) -> DataFrame:
    """The `size` nearest other rows found for each row of `queries`, part of `vectors`.

    Returns `query_id`, `rank` from 1, `vec_id` and `score`, the cosine. Ties go to the
    smaller `vec_id`. Rows without a usable vector, see `vector_nodes`, take no part."""
    nodes, members = vector_nodes(vectors.select("vec_id", "embedding"))
    graph = build_graph(nodes, block=block)
    asked = members.join(queries.select("vec_id"), "vec_id", "left_semi").select(F.col("vec_id").alias("query_id"), F.col("node").alias("query"))
    starts = nodes.join(asked.select(F.col("query").alias("node")).distinct(), "node").select(F.col("node").alias("query"), F.col("v").alias("q"), F.col("node").alias("other"))
    found = search_graph(nodes, graph, starts)
    # more members of one node than these can't be among the nearest, even without the query itself
    first = members.selectExpr("node as other", "vec_id", "row_number() over (partition by node order by vec_id) as _n").where(F.col("_n") <= size + 1).drop("_n")
    near = found.join(first, "other").selectExpr("query", "vec_id", "score", "row_number() over (partition by query order by score desc, vec_id) as _n").where(F.col("_n") <= size + 1)
    pairs = asked.join(near, "query").where("vec_id != query_id")
    ranked = pairs.selectExpr("query_id", "cast(row_number() over (partition by query_id order by score desc, vec_id) as int) as rank", "vec_id", "score")
    return ranked.where(F.col("rank") <= size)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest others of every fiftieth vector of `embeddings`."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"))
