"""End-to-end jobs: each runs one family's write step (typed tables,
quarantines, fitted state, reports) into a fresh folder under the session's
checkpoint folder and returns the main table as written.

The lazy functions in the family modules give the same rows without writing;
these are the entry points a scheduled run calls.  On a cluster the folder
lies under ``spark.checkpoint.dir``, so it is shared and survives the loss of
any executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.plans import films, flights, lab, ratings, rental, traffic
from tablewright.session import run_dir


def lab_protocol_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed protocol table and the quarantine of unparseable date
    text; return the typed protocols."""
    paths = lab.write_protocol_tables(spark, data_dir, run_dir(spark, "lab-protocols"))
    return spark.read.parquet(paths["protocols"]).select(
        "Protocol_number", "Product", "made", "received", "finished", "start", "days", "bad_dates")


def lab_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the trimmed protocol table, its fence and the slow-product
    report; return the report."""
    paths = lab.write_slow_product_report(spark, data_dir, run_dir(spark, "lab-report"))
    return spark.read.parquet(paths["report"])


def timed_edges_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the timed-edge table partitioned by month and the quarantine of
    invalid clock values; return the edges."""
    paths = flights.write_timed_edges(spark, data_dir, run_dir(spark, "timed-edges"))
    return spark.read.parquet(paths["edges"]).select("src", "dst", "dep_ts", "arr_ts", "carrier", "flight_num")


def earliest_arrival_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest arrivals saved nested by seed as JSON and reloaded."""
    return flights.write_earliest_arrival(spark, data_dir, run_dir(spark, "earliest-arrival"))


def ratings_clean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate review records, write the quarantine and the clean ratings;
    return the clean ratings."""
    paths = ratings.write_clean(spark, data_dir, run_dir(spark, "ratings-clean"))
    return spark.read.parquet(paths["clean"])


def traffic_prepare_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the prepared hourly series (partitioned by sensor) and the
    dropped-repeat counts per sensor; return the series."""
    paths = traffic.write_prepared(spark, data_dir, run_dir(spark, "traffic-prepare"))
    return spark.read.parquet(paths["series"]).select(
        F.col("station_id").cast("bigint").alias("station_id"), "date_time", "volume", "filled", "temp", "holiday", "weekday", "hour", "hour_sin", "hour_cos",
        "month_run")


def rental_feature_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the model-ready listing table with its fill value and fences;
    return the table."""
    paths = rental.write_feature_table(spark, data_dir, run_dir(spark, "rental-features"))
    return spark.read.parquet(paths["features"])


def film_catalog_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge every file of the scraped card table as one batch each (repeats
    kept once), write the typed catalogue and return it.  Given the ``out_dir`` of
    a run that was stopped, it goes on there and adds no card twice; without one
    it writes into a fresh folder."""
    out = out_dir or run_dir(spark, "film-catalog")
    batches = sorted(spark.read.parquet(f"{data_dir.rstrip('/')}/films.parquet").inputFiles())
    raw = films.ingest_batches(spark, batches, out)
    return spark.read.parquet(films.write_catalog(spark, raw, out))
