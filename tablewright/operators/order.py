"""Global ordering without a single-partition window.

``global_row_number`` range-partitions the rows on the sort key, numbers rows
inside each partition, and adds the total size of all earlier partitions (a
table with one row per partition).  The numbered frame is checkpointed so a
recomputed task sees the same partition boundaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.session import ensure_checkpoint_dir


def global_row_number(df: DataFrame, order: list, out: str = "rn", partitions: int | None = None) -> DataFrame:
    """Dense 1-based row numbers in the given total order (include a unique
    tie-breaker in ``order``)."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = [c if isinstance(c, Column) else F.col(c) for c in order]
    parted = df.repartitionByRange(n, *cols).withColumn("_pid", F.spark_partition_id())
    local = parted.withColumn("_local", F.row_number().over(Window.partitionBy("_pid").orderBy(*cols))).checkpoint()
    sizes = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select("_pid", F.coalesce(F.sum("_size").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    return local.join(F.broadcast(offsets), "_pid").withColumn(out, F.col("_off") + F.col("_local")) \
        .drop("_pid", "_local", "_off")


def run_id(df: DataFrame, value: str, by: list[str], order_by: list[str], out: str = "run") -> DataFrame:
    """Number the runs of equal consecutive ``value`` from 1 within each ``by``
    group in ``order_by`` order (a change flag, then its running sum)."""
    w = Window.partitionBy(*by).orderBy(*order_by)
    change = F.when(F.lag(value).over(w).eqNullSafe(F.col(value)), 0).otherwise(1)
    return df.withColumn("_change", change).withColumn(
        out, F.sum("_change").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("int")).drop("_change")


def random_rows(df: DataFrame, key: str, n: int, seed: int) -> DataFrame:
    """Exactly ``n`` rows with different keys, or all if there are fewer.  The order of a seeded
    hash of the key decides, so neither the order of the rows nor their partitions matter."""
    drawn = df.select(key).distinct().orderBy(F.xxhash64(F.lit(seed), key), key).limit(n)
    return df.join(drawn, key, "left_semi").dropDuplicates([key])
