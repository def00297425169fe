"""Category encoders fitted as small tables and applied by joins or lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_encode(df: DataFrame, col: str, out: str, fitted_on: DataFrame | None = None) -> DataFrame:
    """Replace a category by how many rows of ``fitted_on`` (default ``df``)
    hold it; a category unseen there gets 0.  The count table has one row per
    category and is joined back (map-side partial counts first)."""
    counts = (fitted_on if fitted_on is not None else df).groupBy(col).agg(F.count(F.lit(1)).alias(out))
    return df.join(counts, col, "left").withColumn(out, F.coalesce(F.col(out), F.lit(0)))


def ordinal_encode(df: DataFrame, col: str, categories: list[str], out: str) -> DataFrame:
    """Position (from 0) of the value in the given category list.  A value
    outside the list (null included) stops the job with an error rather than
    receiving a made-up position."""
    pos = F.array_position(F.array(*[F.lit(c) for c in categories]), F.col(col))
    return df.withColumn(out, F.when(pos > 0, (pos - 1).cast("int")).otherwise(
        F.raise_error(F.concat(F.lit(f"unknown category in {col}: "), F.coalesce(F.col(col).cast("string"),
                                                                                 F.lit("null"))))))
