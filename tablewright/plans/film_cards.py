"""Film cards with their reviews, read from the stored pages of a film crawl."""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.session import run_dir
from tablewright.sources.tables import read_delimited, read_table, write_delimited, write_parquet

#: What the table of a film page calls each field.
LABELS = {"Просмотр:": "Episod_duration", "Сериал:": "Total_series", "Год:": "Year", "Страна:": "Country",
          "Жанр:": "Genres", "Перевод:": "Translation"}
MISSING = dict.fromkeys(LABELS.values(), "-") | {"Total_series": "1 серия"}
CARD = ["url", "Name", *LABELS.values(), "Score", "Description", "Reviews"]
_NUMBER = re.compile(r"[+-]?\d+(\.\d+)?", re.ASCII)
_PARSED = "is_list boolean, Name string, " + ", ".join(f"{c} string" for c in LABELS.values()) \
          + ", Score double, Description string, Reviews string"


class _Texts(HTMLParser):
    """Texts of the elements that make up a card, by kind and in order."""

    def __init__(self, page: str):
        super().__init__(convert_charrefs=True)
        self.found: dict[str, list[list[str]]] = {}
        self.open: list[list] = []  # tag, how deep in tags of its kind, pieces of text
        self.hidden = False
        self.feed(page)
        self.close()

    def _kind(self, tag: str, attrs: dict) -> str | None:
        classes = " ".join((attrs.get("class") or "").split())
        if tag == "div" and classes in ("art content", "ct-text clearfix"):
            return classes
        if tag == "div" and "annotaciya" in classes.split():
            return "annotaciya"
        if (tag, attrs.get("itemprop")) in (("h1", "name"), ("span", "ratingValue")):
            return tag
        in_table = any(t == "tbody" for t, *_ in self.open)
        return tag if tag == "tbody" and tag not in self.found or tag == "td" and in_table else None

    def handle_starttag(self, tag, attrs):
        self.hidden = tag in ("script", "style")
        if tag in ("td", "tr"):  # the end tag of a cell may be left out
            self.open = [e for e in self.open if e[0] != "td"]
        for element in self.open:
            element[1] += element[0] == tag
        if kind := self._kind(tag, dict(attrs)):
            text: list[str] = []
            self.found.setdefault(kind, []).append(text)
            self.open.append([tag, 1, text])

    def handle_endtag(self, tag):
        self.hidden = False
        for element in self.open:
            element[1] -= element[0] == tag
        self.open = [e for e in self.open if e[1]]

    def handle_data(self, data):
        for *_, text in () if self.hidden else self.open:
            text.append(data)

    def all(self, kind: str) -> list[str]:
        return [" ".join("".join(t).split()) for t in self.found.get(kind, [])]


def _card(page: str | None) -> dict:
    """The fields of one page. Those that a readable page must have are null where missing."""
    texts = _Texts(page or "")
    fields, cells = dict(MISSING), texts.all("td")
    for cell, after in zip(cells, cells[1:]):
        fields |= {name: after for label, name in LABELS.items() if label in cell}
    first = lambda kind: next(iter(texts.all(kind)), None)
    score = next((float(t) for t in texts.all("span") if _NUMBER.fullmatch(t)), None)
    return {"is_list": "art content" in texts.found, "Name": first("h1"), **fields,
            "Score": score if "tbody" in texts.found else None, "Description": first("annotaciya"),
            "Reviews": " ".join(filter(None, texts.all("ct-text clearfix")))}


def parse_pages(pages: DataFrame) -> DataFrame:
    """`page_id`, the columns of a card, and whether the page was `readable`; pages that
    list films are left out. A page that couldn't be fetched is not readable."""

    @F.pandas_udf(_PARSED)
    def parsed(html: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_card(page) for page in html], columns=["is_list", *CARD[1:]])

    rows = pages.select("page_id", "url", parsed("html").alias("p")).select("page_id", "url", "p.*").where("not is_list")
    readable = F.col("Name").isNotNull() & F.col("Score").isNotNull() & F.col("Description").isNotNull()
    return rows.select("page_id", *CARD, readable.alias("readable"))


def _stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The cards written so far. No text of a card is null, so empty ones are read as such."""
    schema = "page_id long, " + ", ".join(f"{c} {'double' if c == 'Score' else 'string'}" for c in CARD)
    try:
        return read_delimited(spark, path, schema)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def ingest_pages(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the cards of all stored film pages as text and those pages that can't be read
    into a quarantine; return the newest card of each url, as read back.

    Given the `out_dir` of an earlier run, only pages that it lacks are added there."""
    run = run_dir(spark, "film-pages")
    out = out_dir or run
    write_parquet(parse_pages(read_table(spark, data_dir, "film_pages")), f"{run}/parsed")
    parsed = spark.read.parquet(f"{run}/parsed")
    write_parquet(parsed.where("not readable").select("page_id", "url"), f"{run}/unreadable")
    cards, path = parsed.where("readable").drop("readable").dropDuplicates(["page_id", "url"]), f"{out}/film_cards"
    known = _stored(spark, path)
    if known is not None:
        cards = cards.join(known.select("page_id", "url"), ["page_id", "url"], "left_anti")
    write_delimited(cards.select("page_id", *CARD), path, mode="append")
    newest: Column = F.max_by(F.struct(*CARD), "page_id").alias("card")
    return _stored(spark, path).groupBy(F.col("url").alias("_url")).agg(newest).select("card.*")
