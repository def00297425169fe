"""What a half-finished film crawl still has to fetch, from its stored pages."""

from __future__ import annotations

from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.sources.tables import read_table

SITE = "https://films.example.invalid"
#: The elements whose links are read: the films of a list page, and its menu of genres.
FILMS, GENRES = ("div", "art content"), ("ul", "zhanr")
_LINKS = "array<struct<href: string, text: string>>"


class _Blocks(HTMLParser):
    """The links inside the first element of each kind, up to the end tag that closes it."""

    def __init__(self, page: str):
        super().__init__(convert_charrefs=True)
        self.links: dict[tuple[str, str], list[dict]] = {}
        self.depth: dict[tuple[str, str], int] = {}
        self.anchor: dict | None = None
        self.feed(page)
        self.close()

    def handle_starttag(self, tag, attrs):
        given = dict(attrs)
        for kind in self.depth:
            self.depth[kind] += tag == kind[0]
        kind = tag, " ".join((given.get("class") or "").split())
        if kind in (FILMS, GENRES) and kind not in self.links:
            self.links[kind], self.depth[kind] = [], 1
        if tag == "a":
            self.anchor = {"href": given.get("href"), "text": ""}
            for kind in self.depth:
                self.links[kind].append(self.anchor)

    def handle_endtag(self, tag):
        if tag == "a":
            self.anchor = None
        self.depth = {kind: left for kind, n in self.depth.items() if (left := n - (tag == kind[0]))}

    def handle_data(self, data):
        if self.anchor is not None:
            self.anchor["text"] += data


def block_links(html: pd.Series) -> pd.DataFrame:
    """The links of a page's film list and of its genre menu, in order; null without such a block."""
    pages = [_Blocks(page or "").links for page in html]
    return pd.DataFrame({"films": [p.get(FILMS) for p in pages], "genres": [p.get(GENRES) for p in pages]}, dtype=object)


def crawl_frontier(spark: SparkSession, data_dir: str, site: str = SITE) -> DataFrame:
    """Every list page and film page that the fetched pages name, once each, and
    whether it has been fetched.

    The list block of a page names films, and by its last page number but one anchor
    from the end all pages of the same list; the genre menu names other lists."""
    links_of = F.pandas_udf(block_links, f"films {_LINKS}, genres {_LINKS}")
    fetched = read_table(spark, data_dir, "film_pages").where("html is not null")
    lists = fetched.select("url", links_of("html").alias("p")).select("url", "p.*").where("films is not null")

    href, text = F.trim("link.href"), F.trim("link.text")
    films = lists.select(F.explode("films").alias("link")).select(href.alias("url"), F.lit("film").alias("kind")) \
        .where(F.col("url").startswith(f"{site}/") & ~F.col("url").contains("/genre/") & ~F.col("url").contains("/page/"))
    last = lists.where("size(films) > 1").select(F.regexp_replace("url", r"/page/[0-9]+/?$", "").alias("base"), F.get("films", F.size("films") - 2).alias("link"))
    pages = last.where(href.contains("/page/")).groupBy("base").agg(F.max(text.try_cast("int")).alias("n")).where("n >= 2")
    numbered = pages.select("base", F.explode(F.sequence(F.lit(2), "n")).alias("page")).select(F.concat("base", F.lit("/page/"), "page").alias("url"))
    menus = lists.select(F.explode("genres").alias("link")).where("link.href is not null").select(F.concat(F.lit(site), href).alias("url"))
    named = films.union(numbered.union(menus).select("url", F.lit("list")))
    known = fetched.select("url", F.lit(True).alias("fetched")).distinct()
    return named.groupBy("url").agg(F.min("kind").alias("kind")).join(known, "url", "left").fillna(False, ["fetched"])
