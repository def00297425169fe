"""Null and blank profile of every raw table.

One aggregate pass per table counts nulls and blank texts for all its columns
at once; the per-table rows are then stacked.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tablewright.sources.tables import read_table

PROFILED_TABLES = ["ratings", "traffic", "holidays", "flights", "card_transactions", "listings", "complaints",
                   "lab_protocols", "films", "film_reviews", "essays", "word_levels"]


def null_profile(df: DataFrame, table: str) -> DataFrame:
    """``(table, column, type, rows, nulls, blanks, null_share)`` for one frame.
    NaN is a value, not a null."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(df.schema.fields):
        c = F.col(f"`{f.name}`")
        aggs.append(F.count_if(c.isNull()).alias(f"n{i}"))
        blank = F.count_if(~c.rlike(r"\S")) if isinstance(f.dataType, StringType) else F.lit(0).cast("bigint")
        aggs.append(blank.alias(f"b{i}"))
    one = df.agg(*aggs)
    rows = [F.struct(F.lit(f.name).alias("column"), F.lit(f.dataType.simpleString()).alias("type"),
                     F.col(f"n{i}").alias("nulls"), F.col(f"b{i}").alias("blanks"))
            for i, f in enumerate(df.schema.fields)]
    return one.select(F.col("_rows").alias("rows"), F.explode(F.array(*rows)).alias("r")).select(
        F.lit(table).alias("table"), "r.column", "r.type", "rows", "r.nulls", "r.blanks",
        (F.col("r.nulls") / F.col("rows")).alias("null_share"))


def table_null_profile(spark: SparkSession, data_dir: str, tables=PROFILED_TABLES) -> DataFrame:
    return reduce(DataFrame.unionByName, [null_profile(read_table(spark, data_dir, t), t) for t in tables])
