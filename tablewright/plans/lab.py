"""Laboratory turnaround jobs.

Quality-control protocols arrive with three hand-typed dates: when the batch
was made, when the lab received it and when the test finished.  The jobs parse
and repair those dates, derive the turnaround in days, measure how busy the lab
was on each arrival day, and report the slowest products.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.dates import parse_dmy, repaired_start, year_repair_applies
from tablewright.operators.clean import iqr_trim, quartile_fences
from tablewright.operators.sweep import interval_load
from tablewright.sources.tables import read_table, write_parquet

COMPONENTS = [f"Component_{i}" for i in range(1, 25)]
DATE_COLUMNS = [("Manuf_date", "made"), ("Launch_date", "received"), ("Protocol_date", "finished")]
TURNAROUND_LIMIT = 250
LOAD_LIMIT = 650


def _present(c: str):
    return F.col(c).isNotNull() & F.col(c).rlike(r"\S")


def parse_protocols(raw: DataFrame) -> DataFrame:
    """Typed dates, unrepaired start and the count of unparseable date texts."""
    typed = raw.select(
        "*", *[parse_dmy(src).alias(dst) for src, dst in DATE_COLUMNS])
    bad = sum((F.when(_present(src) & F.col(dst).isNull(), 1).otherwise(0) for src, dst in DATE_COLUMNS),
              F.lit(0))
    return typed.withColumn("raw_start", F.coalesce(F.col("received"), F.date_add("made", 1))) \
        .withColumn("bad_dates", bad.cast("int"))


def clean_protocols(raw: DataFrame) -> DataFrame:
    """One row per protocol with typed dates, repaired start and turnaround days."""
    p = parse_protocols(raw)
    start = repaired_start(F.col("raw_start"), F.col("finished"), TURNAROUND_LIMIT)
    p = p.withColumn("start", start)
    gap = F.abs(F.datediff("finished", "start"))
    return p.withColumn("days", F.when(gap <= TURNAROUND_LIMIT, gap.cast("int")))


def protocol_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed protocols with the repaired turnaround in days."""
    return clean_protocols(read_table(spark, data_dir, "lab_protocols")).select(
        "Protocol_number", "Product", "made", "received", "finished", "start", "days", "bad_dates")


def protocol_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every protocol with a known start: how many protocols were in the lab
    that day (its own interval included).  Uses the unrepaired start."""
    p = parse_protocols(read_table(spark, data_dir, "lab_protocols")
                        .select("Protocol_number", *[s for s, _ in DATE_COLUMNS]))
    probes = p.where(F.col("raw_start").isNotNull()) \
        .select("Protocol_number", F.col("raw_start").alias("start"))
    return interval_load(p, "raw_start", "finished", probes, "start", "load") \
        .select("Protocol_number", "start", "load")


def _joined(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = clean_protocols(read_table(spark, data_dir, "lab_protocols"))
    load = protocol_load(spark, data_dir).select("Protocol_number", "load")
    return clean.where(F.col("days").isNotNull()).join(load, "Protocol_number", "left")


def trimmed_protocols(spark: SparkSession, data_dir: str, fitted: list | None = None) -> DataFrame:
    """Protocols with a turnaround, without upper outliers of days (1.5 IQR)
    and without overloaded days (load over 650; an unknown load is kept)."""
    j = _joined(spark, data_dir)
    out = iqr_trim(j, [("days", 1.5)], fitted=fitted)
    return out.where(F.col("load").isNull() | (F.col("load") <= LOAD_LIMIT))


def slow_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products whose tests take longest (mean over 10 days, over 10 protocols),
    with the mean lab load on their arrival days."""
    t = trimmed_protocols(spark, data_dir)
    return t.groupBy("Product").agg(
        F.avg("days").alias("mean_days"), F.count(F.lit(1)).alias("n"),
        F.avg("load").alias("mean_load"),
    ).where((F.col("mean_days") > 10) & (F.col("n") > 10))


def date_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, unparseable and parsed counts per date column, the parsed range,
    and how often the year repair moved a start (received column only)."""
    p = parse_protocols(read_table(spark, data_dir, "lab_protocols")
                        .select(*[s for s, _ in DATE_COLUMNS]))
    aggs = [F.count(F.lit(1)).alias("rows"),
            F.count_if(year_repair_applies(F.col("raw_start"), F.col("finished"), TURNAROUND_LIMIT))
            .alias("repaired")]
    for src, dst in DATE_COLUMNS:
        aggs += [F.count_if(~_present(src)).alias(f"{dst}_missing"),
                 F.count_if(_present(src) & F.col(dst).isNull()).alias(f"{dst}_invalid"),
                 F.count(dst).alias(f"{dst}_parsed"),
                 F.min(dst).alias(f"{dst}_min"), F.max(dst).alias(f"{dst}_max")]
    one = p.agg(*aggs)
    rows = [F.struct(F.lit(src).alias("column"), F.col("rows"),
                     F.col(f"{dst}_missing").alias("missing"), F.col(f"{dst}_invalid").alias("invalid"),
                     F.col(f"{dst}_parsed").alias("parsed"), F.col(f"{dst}_min").alias("min_date"),
                     F.col(f"{dst}_max").alias("max_date"),
                     (F.col("repaired") if src == "Launch_date" else F.lit(0).cast("bigint")).alias("year_repaired"))
            for src, dst in DATE_COLUMNS]
    return one.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def component_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each product's protocols using each component, in long form.
    Aggregates per product first, then unpivots the 24 sums."""
    raw = read_table(spark, data_dir, "lab_protocols").select("Product", *COMPONENTS)
    wide = raw.groupBy("Product").agg(
        F.count(F.lit(1)).alias("protocols"),
        *[F.count_if(F.col(c) == 1).alias(c) for c in COMPONENTS])
    long = wide.unpivot(["Product", "protocols"], COMPONENTS, "component", "used")
    return long.select("Product", "component", "protocols", F.col("used").cast("bigint").alias("used"),
                       (F.col("used") / F.col("protocols")).alias("share"))


def monthly_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Protocols finished per month with mean and median turnaround."""
    c = clean_protocols(read_table(spark, data_dir, "lab_protocols")
                        .select(*[s for s, _ in DATE_COLUMNS]))
    return c.where(F.col("finished").isNotNull()).groupBy(F.trunc("finished", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("finished_count"), F.count("days").alias("with_days"),
        F.avg("days").alias("mean_days"), F.percentile(F.col("days"), 0.5).alias("median_days"))


def write_protocol_tables(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Write the typed protocol table and quarantine rows whose date text does
    not parse, keeping the raw text beside the parsed values."""
    raw = read_table(spark, data_dir, "lab_protocols")
    c = clean_protocols(raw)
    typed = c.select("Protocol_number", "Product", "made", "received", "finished", "start", "days",
                     "bad_dates", *COMPONENTS)
    quarantine = c.where(F.col("bad_dates") > 0).select(
        "Protocol_number", "Product", *[s for s, _ in DATE_COLUMNS], "made", "received", "finished", "bad_dates")
    paths = {"protocols": f"{out_dir}/protocols", "quarantine": f"{out_dir}/protocol_quarantine"}
    write_parquet(typed, paths["protocols"])
    write_parquet(quarantine, paths["quarantine"])
    return paths


def write_slow_product_report(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Write the per-product report and the trimmed protocol table used for
    modelling, plus the fitted fence as a one-row table."""
    fitted: list = []
    trimmed = trimmed_protocols(spark, data_dir, fitted=fitted)
    paths = {"trimmed": f"{out_dir}/trimmed_protocols", "report": f"{out_dir}/slow_products",
             "fences": f"{out_dir}/days_fence"}
    write_parquet(trimmed.drop("raw_start"), paths["trimmed"])
    trimmed_back = spark.read.parquet(paths["trimmed"])
    report = trimmed_back.groupBy("Product").agg(
        F.avg("days").alias("mean_days"), F.count(F.lit(1)).alias("n"), F.avg("load").alias("mean_load"),
    ).where((F.col("mean_days") > 10) & (F.col("n") > 10))
    write_parquet(report, paths["report"])
    write_parquet(fitted[0], paths["fences"])
    return paths


# ---------------------------------------------------------------------------
# The same results in plain SQL (DuckDB dialect) over the raw tables.

_PARSE = "CASE WHEN regexp_full_match(trim({c}), '\\d{{1,2}}\\.\\d{{1,2}}\\.\\d{{4}}') " \
         "THEN try_strptime(trim({c}), '%d.%m.%Y')::DATE END"

_CLEAN_CTES = f"""
p AS (
  SELECT *,
    {_PARSE.format(c='Manuf_date')} AS made,
    {_PARSE.format(c='Launch_date')} AS received,
    {_PARSE.format(c='Protocol_date')} AS finished
  FROM lab_protocols
), s AS (
  SELECT *, coalesce(received, made + 1) AS raw_start,
    (CASE WHEN trim(Manuf_date) <> '' AND made IS NULL THEN 1 ELSE 0 END
     + CASE WHEN trim(Launch_date) <> '' AND received IS NULL THEN 1 ELSE 0 END
     + CASE WHEN trim(Protocol_date) <> '' AND finished IS NULL THEN 1 ELSE 0 END) AS bad_dates
  FROM p
), m AS (
  SELECT *,
    CASE WHEN raw_start IS NOT NULL AND finished IS NOT NULL AND abs(finished - raw_start) > 250 THEN
      CASE WHEN month(raw_start) = 2 AND day(raw_start) = 29
                AND NOT ((year(finished) % 4 = 0 AND year(finished) % 100 <> 0) OR year(finished) % 400 = 0)
           THEN NULL
           ELSE make_date(year(finished), month(raw_start), day(raw_start)) END
    ELSE raw_start END AS start
  FROM s
), clean AS (
  SELECT *, CASE WHEN abs(finished - start) <= 250 THEN abs(finished - start)::INTEGER END AS days FROM m
), lq AS (
  SELECT a.Protocol_number, a.raw_start AS start,
    (SELECT count(*) FROM clean b
      WHERE b.raw_start IS NOT NULL AND b.finished IS NOT NULL
        AND ((b.raw_start < b.finished AND b.raw_start <= a.raw_start AND a.raw_start < b.finished)
          OR (b.raw_start = b.finished AND b.raw_start = a.raw_start)))::BIGINT AS load
  FROM clean a WHERE a.raw_start IS NOT NULL
)"""

PROTOCOL_CLEAN_SQL = f"""WITH {_CLEAN_CTES}
SELECT Protocol_number, Product, made, received, finished, start, days, bad_dates::INTEGER AS bad_dates
FROM clean"""

PROTOCOL_LOAD_SQL = f"""WITH {_CLEAN_CTES}
SELECT Protocol_number, start, load FROM lq"""

SLOW_PRODUCTS_SQL = f"""WITH {_CLEAN_CTES},
j AS (SELECT clean.*, lq.load FROM clean LEFT JOIN lq USING (Protocol_number) WHERE days IS NOT NULL),
f AS (SELECT quantile_cont(days, 0.25) AS q1, quantile_cont(days, 0.75) AS q3 FROM j),
t AS (SELECT j.* FROM j, f WHERE j.days <= f.q3 + 1.5 * (f.q3 - f.q1) AND (j.load IS NULL OR j.load <= 650))
SELECT Product, avg(days) AS mean_days, count(*)::BIGINT AS n, avg(load) AS mean_load
FROM t GROUP BY Product HAVING avg(days) > 10 AND count(*) > 10"""

DATE_QUALITY_SQL = f"""WITH {_CLEAN_CTES}
SELECT 'Manuf_date' AS "column", count(*)::BIGINT AS rows,
  count_if(Manuf_date IS NULL OR trim(Manuf_date) = '')::BIGINT AS missing,
  count_if(NOT (Manuf_date IS NULL OR trim(Manuf_date) = '') AND made IS NULL)::BIGINT AS invalid,
  count(made)::BIGINT AS parsed, min(made) AS min_date, max(made) AS max_date, 0::BIGINT AS year_repaired
FROM clean
UNION ALL
SELECT 'Launch_date', count(*),
  count_if(Launch_date IS NULL OR trim(Launch_date) = ''),
  count_if(NOT (Launch_date IS NULL OR trim(Launch_date) = '') AND received IS NULL),
  count(received), min(received), max(received),
  count_if(raw_start IS NOT NULL AND finished IS NOT NULL AND abs(finished - raw_start) > 250)
FROM clean
UNION ALL
SELECT 'Protocol_date', count(*),
  count_if(Protocol_date IS NULL OR trim(Protocol_date) = ''),
  count_if(NOT (Protocol_date IS NULL OR trim(Protocol_date) = '') AND finished IS NULL),
  count(finished), min(finished), max(finished), 0
FROM clean"""

COMPONENT_USAGE_SQL = "SELECT Product, component, count(*)::BIGINT AS protocols, " \
    "count_if(v = 1)::BIGINT AS used, count_if(v = 1) / count(*) AS share FROM (" \
    + " UNION ALL ".join(f"SELECT Product, '{c}' AS component, {c} AS v FROM lab_protocols" for c in COMPONENTS) \
    + ") GROUP BY Product, component"

MONTHLY_THROUGHPUT_SQL = f"""WITH {_CLEAN_CTES}
SELECT date_trunc('month', finished)::DATE AS month, count(*)::BIGINT AS finished_count,
  count(days)::BIGINT AS with_days, avg(days) AS mean_days, quantile_cont(days, 0.5) AS median_days
FROM clean WHERE finished IS NOT NULL GROUP BY 1"""
