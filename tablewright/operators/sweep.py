"""Interval load by a sweep over days.

For each probe day, count the intervals that contain it.  A nested loop over
intervals is quadratic; instead every interval emits +1 at its start and -1 at
its end, the deltas are summed per day (a map-side combined aggregate), and a
running sum over the distinct days gives the number of open intervals.  Only the
per-day table -- bounded by the calendar, not by the row count -- passes
through the ordered window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def interval_load(intervals: DataFrame, start: str, end: str,
                  probes: DataFrame, probe_day: str, out: str = "load") -> DataFrame:
    """Attach to every probe row the number of intervals containing its day.

    An interval with ``start < end`` covers ``start <= day < end``; one with
    ``start == end`` covers that single day; an inverted or incomplete interval
    covers nothing.
    """
    iv = intervals.select(F.col(start).alias("_s"), F.col(end).alias("_e")) \
        .where(F.col("_s").isNotNull() & F.col("_e").isNotNull() & (F.col("_s") <= F.col("_e")))
    close_day = F.when(F.col("_s") == F.col("_e"), F.date_add("_s", 1)).otherwise(F.col("_e"))
    deltas = iv.select(F.explode(F.array(
        F.struct(F.col("_s").alias("day"), F.lit(1).alias("d")),
        F.struct(close_day.alias("day"), F.lit(-1).alias("d")),
    )).alias("x")).select("x.day", "x.d")
    probe_days = probes.select(F.col(probe_day).alias("day")).where(F.col("day").isNotNull()) \
        .distinct().withColumn("d", F.lit(0))
    per_day = deltas.unionByName(probe_days).groupBy("day").agg(F.sum("d").alias("d"))
    running = per_day.withColumn(
        "open", F.sum("d").over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)))
    return probes.join(running.select(F.col("day").alias(probe_day), F.col("open").cast("bigint").alias(out)),
                       on=probe_day, how="left")
