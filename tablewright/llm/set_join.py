"""Exact Jaccard self-join of the documents' word shingles, and its connected groups.

An inverted index lists, for a few tokens of every set, where in the set's own token
order each stands. Relations between sets keep the join small at three points:

* Equal sets are one node, whatever the number of copies.
* Lists are cut into blocks by set size, and positions bound the overlap that is
  still possible, so most of a list is skipped without a comparison.
* The set that has a token earliest in its order is the most central one of a list.
  Each other set is compared with it first. A set that links to it takes over its
  answers; only sets left over are compared with the rest of the list.

Frequent tokens stand last in every set's order, so the first fifth of a set, which
is all that the index needs, holds rare ones. Which tokens count as frequent affects
the speed only. Nodes are 64-bit hashes of whole sets.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.shingles import ShingleHasher
from tablewright.llm.tables import documents, lists, map_arrow, saved, slices, use_small_batches
from tablewright.operators.components import connected_components

FREQUENT_TOKENS = 100_000
FREQUENT_FROM = 20
#: Tokens whose frequencies a task counts at once.
TOKENS_COUNTED = 1_500_000
FILTER_SLOTS = 1 << 20


def _node(tokens: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(tokens.tobytes(), digest_size=8).digest(), "little", signed=True)


def _measure(size: int):
    """Each document's set size and node, and the tokens that several sets of a task share."""

    def rows(**columns) -> pa.RecordBatch:
        n = len(next(iter(columns.values())))
        given = {c: v if isinstance(v, pa.Array) else pa.array(v, pa.int64()) for c, v in columns.items()}
        names = ["doc_id", "n_shingles", "node", "token", "seen"]
        return pa.RecordBatch.from_arrays([given.get(c, pa.nulls(n, pa.int64())) for c in names], names)

    def shared(held: list[np.ndarray]) -> pa.RecordBatch:
        tokens, seen = np.unique(np.concatenate([*held, np.empty(0, np.uint64)]), return_counts=True)
        return rows(token=tokens[seen > 1].view(np.int64), seen=seen[seen > 1].astype(np.int64))

    def run(batches):
        hasher, held, known, n = ShingleHasher(size), [], set(), 0
        for batch in slices(batches):
            sets = [hasher(t) for t in batch["text"].to_pylist()]
            nodes = [_node(s) if len(s) else None for s in sets]
            yield rows(doc_id=batch["doc_id"].cast(pa.int64()), n_shingles=[*map(len, sets)], node=nodes)
            for node, tokens in zip(nodes, sets, strict=True):
                if node is not None and node not in known:
                    known.add(node)
                    held.append(tokens)
                    n += len(tokens)
            if n > TOKENS_COUNTED:
                yield shared(held)
                held, known, n = [], set(), 0
        yield shared(held)

    return run


def _prefixes(size: int, percent: int, frequent):
    """The tokens of each set that the index needs, rare ones first."""

    def start():
        hasher, last, known = ShingleHasher(size), frequent.value, set()

        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            nodes, sizes, firsts = [], [], []
            for text in batch["text"].to_pylist():
                tokens = hasher(text)
                if not len(tokens) or (node := _node(tokens)) in known:
                    continue
                if len(known) > 100_000:
                    known.clear()
                known.add(node)
                at = np.minimum(np.searchsorted(last, tokens), len(last) - 1)
                late = last[at] == tokens if len(last) else np.zeros(len(tokens), bool)
                n = len(tokens)
                first = np.concatenate((tokens[~late], tokens[late]))[: n - -(-percent * n // 100) + 1]
                nodes.append(node)
                sizes.append(n)
                firsts.append(first.view(np.int64))
            return pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(sizes, pa.int32()), lists(firsts, pa.int64())], ["node", "n", "tokens"])

        return work

    return start


def _whole_sets(size: int):
    def start():
        hasher = ShingleHasher(size)

        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            sets = [hasher(t) for t in batch["text"].to_pylist()]
            return pa.RecordBatch.from_arrays([pa.array(map(_node, sets), pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())], ["node", "tokens"])

        return work

    return start


def _common(batches):
    for batch in batches:
        left, right = (batch[c].to_pylist() for c in ("tokens_a", "tokens_b"))
        common = [len(np.intersect1d(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64), assume_unique=True)) for a, b in zip(left, right, strict=True)]
        union = [(len(a) + len(b)) // 8 - c for a, b, c in zip(left, right, common, strict=True)]
        yield pa.RecordBatch.from_arrays([batch["a"], batch["b"], pa.array(common, pa.int64()), pa.array(union, pa.int64())], ["a", "b", "common", "total"])


def _links(docs: DataFrame, nodes: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs `a`, `b` of nodes whose whole sets are similar enough.

    Only documents of those pairs are read for it: a table of hash slots, whose size is
    bounded, keeps the others out before their text leaves the scan."""
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_SLOTS))
    ends = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    holders = nodes.join(ends, "node", "left_semi").select(slot.alias("slot")).distinct()
    sets = docs.withColumn("slot", slot).join(F.broadcast(holders), "slot", "left_semi").select("text")
    sets = map_arrow(sets.where("text is not null"), "node long, tokens binary", _whole_sets(size))
    sets = saved(sets.join(ends, "node", "left_semi").dropDuplicates(["node"]), "set-join-sets")
    both = pairs.join(sets.select(F.col("node").alias("a"), F.col("tokens").alias("tokens_a")), "a") \
        .join(sets.select(F.col("node").alias("b"), F.col("tokens").alias("tokens_b")), "b")
    found = both.mapInArrow(_common, "a long, b long, common long, total long")
    return found.where(F.col("common") * 100 >= F.col("total") * percent).select("a", "b")


def _fits(a: str, b: str, percent: int):
    """Whether two sets that share the token at their given positions can still be
    similar: sizes and the tokens from there on must allow the overlap."""
    col = lambda side, name: F.col(f"{side}.{name}")
    need = F.ceil((col(a, "n") + col(b, "n")) * F.lit(percent) / F.lit(100 + percent) - 1e-6)
    return (F.least(col(a, "n") - col(a, "pos"), col(b, "n") - col(b, "pos")) >= need) & (F.least(col(a, "n"), col(b, "n")) >= need) & (col(a, "node") != col(b, "node"))


def _promising(pairs: DataFrame, index: DataFrame, percent: int) -> DataFrame:
    """The pairs that can be similar by the tokens that their indexed parts share. Of two
    sets, the part that ends first in the token order holds all common tokens up to
    there, so only what follows it can add to them."""
    parts = index.groupBy("node", "n").agg(F.collect_list("token").alias("tokens"))
    for end in ("a", "b"):
        pairs = pairs.join(parts.select(F.col("node").alias(end), F.col("n").alias(f"n_{end}"), F.col("tokens").alias(f"tokens_{end}")), end)
    after = F.ceil(F.greatest("n_a", "n_b") * F.lit(percent) / 100 - 1e-6) - 1
    need = F.ceil((F.col("n_a") + F.col("n_b")) * F.lit(percent) / F.lit(100 + percent) - 1e-6)
    return pairs.where(F.size(F.array_intersect("tokens_a", "tokens_b")) + after >= need).select("a", "b")


def _pairs(left: DataFrame, right: DataFrame, percent: int) -> DataFrame:
    """Distinct candidate pairs of two parts of the index, from equal or neighbouring size blocks."""
    near = left.withColumn("block", F.explode(F.array(*[F.col("block") + d for d in (-1, 0, 1)])))
    x, y = near.alias("x"), right.alias("y")
    met = x.join(y, (F.col("x.token") == F.col("y.token")) & (F.col("x.block") == F.col("y.block")) & _fits("x", "y", percent))
    return met.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()


def similar_document_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents connected by similar texts.

    `docs` has `doc_id` and `text`. Two documents link when their sets of `size`-word
    shingles have at least `percent` hundredths of their union in common. Returns
    `doc_id`, `n_shingles` and `component_id`, the smallest `doc_id` that links lead to,
    itself included. A null or empty text has no shingles and no links. Repeated rows
    are returned as often as given. Other columns are ignored."""
    spark, docs = docs.sparkSession, docs.select("doc_id", "text")
    use_small_batches(spark)
    measured = saved(docs.mapInArrow(_measure(size), "doc_id long, n_shingles long, node long, token long, seen long"), "set-join-sizes")
    nodes = measured.where("token is null").select("doc_id", "n_shingles", "node")
    common = measured.where("token is not null").groupBy("token").agg(F.sum("seen").alias("seen")).where(F.col("seen") > FREQUENT_FROM)
    common = common.orderBy(F.desc("seen"), "token").limit(FREQUENT_TOKENS).select("token").toPandas()["token"]
    frequent = spark.sparkContext.broadcast(np.sort(common.to_numpy(np.int64).view(np.uint64)))

    rows = map_arrow(docs.where("text is not null"), "node long, n int, tokens array<long>", _prefixes(size, percent, frequent))
    rows = rows.select("node", "n", F.posexplode("tokens").alias("pos", "token"))
    spread = rows.selectExpr("*", "min(node) over (partition by token) as first", "max(node) over (partition by token) as last")
    block = F.floor(F.log("n") / F.log(F.lit(100 / percent)))
    index = saved(spread.where("first < last").select("token", "node", "n", "pos", block.alias("block")).distinct(), "set-join-index")

    central = index.groupBy("token", "block").agg(F.min(F.struct("pos", "node", "n")).alias("m")).select("token", "block", "m.*")
    first_pairs = saved(_promising(_pairs(central, index, percent), index, percent), "set-join-pairs")
    first = saved(_links(docs, nodes, first_pairs, size, percent), "set-join-links")
    ends = lambda links: links.select(F.col("a").alias("id")).union(links.select("b")).distinct()
    edges = lambda links: links.select(F.col("a").alias("src"), F.col("b").alias("dst"))
    joined = connected_components(ends(first), edges(first)).select(F.col("id").alias("node"), "component")

    group = F.coalesce("component", "node")
    grouped = index.join(joined, "node", "left").select("token", "node", "n", "pos", "block", group.alias("part"))
    settled = grouped.groupBy("token").agg(F.min_by("part", F.struct("pos", "node")).alias("settled"))
    left_over = grouped.join(settled, "token").where("part != settled").drop("part", "settled")
    more = _promising(_pairs(left_over, index, percent).join(first_pairs, ["a", "b"], "left_anti"), index, percent)
    for end in ("a", "b"):
        more = more.join(joined.select(F.col("node").alias(end), F.col("component").alias(f"part_{end}")), end, "left")
    more = saved(more.where(F.coalesce("part_a", "a") != F.coalesce("part_b", "b")).select("a", "b"), "set-join-pairs")
    links = saved(first.union(_links(docs, nodes, more, size, percent)), "set-join-links")

    parts = connected_components(ends(links), edges(links)).select(F.col("id").alias("node"), "component")
    placed = nodes.join(parts, "node", "left").select("doc_id", "n_shingles", "node", F.coalesce("component", "node").alias("part"))
    smallest = placed.where("part is not null").groupBy("part").agg(F.min("doc_id").alias("smallest"))
    return placed.join(smallest, "part", "left").select("doc_id", "n_shingles", F.coalesce("smallest", "doc_id").alias("component_id"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of `documents`: five-word shingles, similarity of 0.8 or more."""
    return similar_document_groups(documents(spark, data_dir))
