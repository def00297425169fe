"""Connected components by minimum-label propagation.

Each round every vertex takes the least label among itself and its
neighbours, then jumps to its label's label (pointer jumping), which roughly
halves the remaining depth per round.  The label table is checkpointed every
round so the lineage stays short, and the loop raises instead of returning a
partial answer if it has not converged within ``max_rounds``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class NoFixedPoint(RuntimeError):
    """An iterative job did not converge within its round cap."""


def connected_components(vertices: DataFrame, edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """``vertices(id)`` and undirected ``edges(src, dst)`` to ``(id, component)``,
    where component is the least vertex id of the component."""
    from tablewright.session import ensure_checkpoint_dir
    ensure_checkpoint_dir(vertices.sparkSession)
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = both.where(F.col("src") != F.col("dst")).distinct().checkpoint()
    labels = vertices.select("id", F.col("id").alias("label")).distinct().checkpoint()
    for _ in range(max_rounds):
        offered = both.join(labels.withColumnRenamed("id", "src"), "src") \
            .select(F.col("dst").alias("id"), "label")
        step = labels.unionByName(offered).groupBy("id").agg(F.min("label").alias("label"))
        # pointer jumping: a vertex whose label is another vertex's id takes that vertex's label
        jumped = step.join(step.select(F.col("id").alias("ref_id"), F.col("label").alias("ref_label")),
                           F.col("label") == F.col("ref_id"), "left") \
            .select("id", F.least("label", F.coalesce("ref_label", "label")).alias("label"))
        new = jumped.checkpoint()
        changed = new.join(labels.withColumnRenamed("label", "old"), "id") \
            .where(F.col("label") != F.col("old")).limit(1).count()
        labels = new
        if changed == 0:
            return labels.withColumnRenamed("label", "component")
    raise NoFixedPoint(f"connected components did not converge in {max_rounds} rounds")
