"""Cleaning operators: upper-fence outlier trimming, filters by a statistic,
filling by group means.

Statistics are one global aggregate (partial aggregates on every partition, a
tiny final merge) used as a value or a scalar subquery, so the large side is never
shuffled or joined to apply them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quartile_fences(df: DataFrame, col: str, k: float) -> DataFrame:
    """One row: q1, q3 and the upper fence ``q3 + k * (q3 - q1)`` of ``col``,
    quartiles interpolated linearly between order statistics."""
    return df.agg(F.percentile(F.col(col), 0.25).alias("q1"),
                  F.percentile(F.col(col), 0.75).alias("q3")) \
        .withColumn("upper", F.col("q3") + F.lit(float(k)) * (F.col("q3") - F.col("q1")))


def scalar(df: DataFrame, expr: Column) -> Column:
    """A one-value aggregate of ``df`` usable as a column (a scalar subquery)."""
    return df.agg(expr.alias("_v")).scalar()


def iqr_trim(df: DataFrame, fences: list[tuple[str, float]], fitted: list | None = None) -> DataFrame:
    """Drop rows with ``x > Q3 + k * IQR``, column by column in the given order,
    each column's quartiles computed on the survivors of the previous cut.
    Rows with a null value are dropped too (a null is not under the fence).

    Each fence is one small aggregate whose value is fetched before the next cut,
    so the plan grows by one filter a column; give a checkpointed frame if its own
    plan is long.  When ``fitted`` is a list, a one-row frame with each column's
    quartiles and fence is appended to it, so a caller can store them."""
    out = df
    for col, k in fences:
        q1, q3, upper = quartile_fences(out, col, k).first()
        if fitted is not None:
            fitted.append(df.sparkSession.range(1).select(
                F.lit(col).alias("column"), F.lit(float(k)).alias("k"),
                *[F.lit(v).cast("double").alias(n) for n, v in (("q1", q1), ("q3", q3), ("upper", upper))]))
        out = out.where(F.col(col) <= F.lit(upper))
    return out


def impute_group_mean(df: DataFrame, col: str, by: list[str]) -> DataFrame:
    """Fill nulls of ``col`` with the mean of its group; a group with no value
    stays null.  The group mean is a partial aggregate joined back on the
    group keys, so a large group is never gathered into one window task."""
    means = df.groupBy(*by).agg(F.avg(col).alias("_group_mean"))
    return df.join(means, by, "left").withColumn(col, F.coalesce(F.col(col), F.col("_group_mean"))) \
        .drop("_group_mean")
