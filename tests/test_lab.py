import datetime

from pyspark.sql import functions as F

from tablewright.operators.sweep import interval_load
from tablewright.plans import lab
from tests.oracle import assert_same


def test_protocol_clean_matches_sql(spark, sf001):
    assert assert_same(lab.protocol_clean(spark, sf001), lab.PROTOCOL_CLEAN_SQL, sf001) > 0


def test_protocol_load_matches_brute_force(spark, sf001, odd):
    for d in (sf001, odd):
        assert_same(lab.protocol_load(spark, d), lab.PROTOCOL_LOAD_SQL, d)


def test_slow_products_matches_sql(spark, sf001, odd):
    for d in (sf001, odd):
        assert_same(lab.slow_products(spark, d), lab.SLOW_PRODUCTS_SQL, d)


def test_date_quality_matches_sql(spark, sf001, odd):
    for d in (sf001, odd):
        df = lab.date_quality_report(spark, d)
        assert_same(df, lab.DATE_QUALITY_SQL, d)
        for r in df.collect():
            assert r["missing"] + r["invalid"] + r["parsed"] == r["rows"]


def test_component_usage_and_monthly(spark, sf001):
    assert_same(lab.component_usage(spark, sf001), lab.COMPONENT_USAGE_SQL, sf001)
    assert_same(lab.monthly_throughput(spark, sf001), lab.MONTHLY_THROUGHPUT_SQL, sf001)


def test_interval_load_example(spark):
    d = datetime.date(2020, 1, 1)
    pairs = [(1, 5), (3, 3), (3, 6), (5, 7), (9, 8)]
    rows = [(i, d + datetime.timedelta(s), d + datetime.timedelta(f)) for i, (s, f) in enumerate(pairs)]
    df = spark.createDataFrame(rows, "id int, s date, f date")
    out = interval_load(df, "s", "f", df.select("id", "s"), "s", "load")
    got = {r["id"]: r["load"] for r in out.collect()}
    assert [got[i] for i in range(5)] == [1, 3, 3, 2, 0]


def test_turnaround_repair_edge_cases(spark):
    raw = spark.createDataFrame([
        ("a", "p", "01.01.2019", "02.01.2019", "10.01.2019"),   # plain: 8 days
        ("b", "p", "01.01.2018", "05.01.2018", "10.01.2019"),   # year repair: 5 days
        ("c", "p", "28.02.2020", "29.02.2020", "01.03.2021"),   # repair hits 29 Feb: null
        ("d", "p", "01.01.2019", None, "11.01.2019"),           # start = made + 1: 9 days
        ("e", "p", "31.02.2019", "-", "01/02/2019"),            # nothing parses
        ("f", "p", "01.01.2019", "01.01.2019", "09.09.2019"),   # 251 days, repair is same year
        ("g", "p", "01.01.2019", "01.01.2019", "08.09.2019"),   # exactly 250 is kept
    ], "Protocol_number string, Product string, Manuf_date string, Launch_date string, Protocol_date string")
    got = {r["Protocol_number"]: r for r in lab.clean_protocols(raw).collect()}
    assert got["a"]["days"] == 8
    assert got["b"]["days"] == 5 and got["b"]["start"] == datetime.date(2019, 1, 5)
    assert got["c"]["days"] is None
    assert got["d"]["days"] == 9
    assert got["e"]["bad_dates"] == 3 and got["e"]["days"] is None
    assert got["f"]["days"] is None
    assert got["g"]["days"] == 250


def test_write_protocol_tables(spark, sf001, out_dir):
    paths = lab.write_protocol_tables(spark, sf001, out_dir)
    typed = spark.read.parquet(paths["protocols"])
    q = spark.read.parquet(paths["quarantine"])
    assert typed.count() == spark.read.parquet(f"{sf001}/lab_protocols.parquet").count()
    assert q.where(F.col("bad_dates") <= 0).count() == 0
    assert "Manuf_date" in q.columns
    paths = lab.write_slow_product_report(spark, sf001, out_dir)
    assert spark.read.parquet(paths["fences"]).count() == 1
