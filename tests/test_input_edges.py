"""Inputs that the given tables rarely hold; all rows are made up for the tests."""

import re

from tablewright.functions.dates import parse_dmy
from tablewright.plans import crawl, profile


def save(df, folder, name):
    df.write.parquet(f"{folder}/{name}.parquet")


def test_dates_and_blanks_with_other_white_space(spark):
    df = spark.createDataFrame([("\t31.01.2020\n",), ("\t",), (None,)], "d string")
    assert [str(r[0]) for r in df.select(parse_dmy("d")).collect()] == ["2020-01-31", "None", "None"]
    row = profile.null_profile(df, "t").first()
    assert (row["nulls"], row["blanks"]) == (1, 1)


def test_crawl_frontier(spark, out_dir):
    site = crawl.SITE
    block = f'<DIV class="art content"><a href="{site}/a">A</a><a href="{site}/genre/x">G</a><a href="{site}/genre/x/page/3">3</a><a href="#">next</a></DIV>'
    menu = "<ul class='zhanr'><li><a href='/genre/y'>Y</a></li></ul>"
    rows = [(1, f"{site}/genre/x/page/2", block + menu), (2, f"{site}/a", "<h1>A</h1>"), (3, f"{site}/genre/y", None)]
    save(spark.createDataFrame(rows, "page_id long, url string, html string"), out_dir, "film_pages")
    got = {r.url.removeprefix(site): (r.kind, r.fetched) for r in crawl.crawl_frontier(spark, out_dir).collect()}
    assert got == {"/a": ("film", True), "/genre/x/page/2": ("list", True), "/genre/x/page/3": ("list", False), "/genre/y": ("list", False)}
