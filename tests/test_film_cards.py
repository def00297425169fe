from pyspark.sql import functions as F

from tablewright.plans.film_cards import ingest_pages
from tablewright.sources.tables import read_delimited, write_delimited

# made-up pages for the test
FULL = """<HTML><script>var x = '<h1 itemprop="name">No</h1>';</script><!-- <tbody><td>Год:</td><td>1900</td> -->
<H1 class=a ItemProp='name'> A &amp; <b>B</b>!;!
</H1><span itemprop="ratingValue">7.5</span><table><tbody><tr><td>Год:</td><td>2001</td></tr><tr><td>Страна:<td><a>X</a>, Y</tr>
<tr><td>Год:</td><td>2002</td></tr></tbody></table><div class='annotaciya'><div>One</div> <p>two \\ ;</p></div>
<div class="ct-text clearfix">Good<br>film</div><div class="ct-text clearfix"> </div><div class="ct-text clearfix">&lt;3</div>"""
BARE = "<h1 itemprop=name></h1><span itemprop=ratingValue>{}</span><tbody></tbody><div class=annotaciya></div>"


def test_cards_are_read_once_and_kept(spark, tmp_path):
    rows = [(1, "u/full", BARE.format(1)), (2, "u/full", FULL), (3, "u/full", None), (4, "u/bare", BARE.format(2)),
            (5, "u/bad", BARE.format("none")), (6, "u/list", '<div class="art content">' + FULL), (7, "u/none", None)]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(str(tmp_path / "film_pages.parquet"))
    want = [("u/bare", "", "-", "1 серия", "-", "-", "-", "-", 2.0, "", ""),
            ("u/full", "A & B!;!", "-", "1 серия", "2002", "X, Y", "-", "-", 7.5, "One two \\ ;", "Goodfilm <3")]
    for _ in range(2):
        assert sorted(map(tuple, ingest_pages(spark, str(tmp_path), str(tmp_path / "out")).collect())) == want
    written = spark.read.text(str(tmp_path / "out/film_cards")).where(~F.col("value").startswith("page_id!;!url!;!"))
    assert written.count() == 3


def test_delimited_text_keeps_separators(spark, tmp_path):
    rows = [(1, "abc!", "!;x", "a\\"), (2, "!;!", "", "!"), (3, " a;", ' "q" ', "\\!;"), (4, "#x", '"', "x\\\\")]
    table = spark.createDataFrame(rows, "i int, a string, b string, c string")
    write_delimited(table, str(tmp_path / "t"))
    assert sorted(map(tuple, read_delimited(spark, str(tmp_path / "t"), table.schema).collect())) == rows
