"""Text column expressions: tokens, splits, HTML cleanup."""

from __future__ import annotations

import html

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

WORD_OR_NUMBER = r"[\p{L}\p{N}]+"
LETTERS = r"\p{L}+"
ALL_LETTERS = r"^\p{L}+$"


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(_c(c), r"^\s+|\s+$", "")


def collapse_ws(c) -> Column:
    """White space runs to one space, then trimmed."""
    return strip_ws(F.regexp_replace(_c(c), r"\s+", " "))


def dash_to_null(c) -> Column:
    """Scraped text where '-' (after trimming) stands for a missing value."""
    t = _c(c)
    return F.when(strip_ws(t) != "-", t)


def comma_list(c) -> Column:
    """Split on commas, trim every part, drop empty parts; null gives []."""
    parts = F.transform(F.split(F.coalesce(_c(c), F.lit("")), ","), lambda x: strip_ws(x))
    return F.filter(parts, lambda x: x != "")


def word_tokens(c, min_len: int = 1) -> Column:
    """Lower-cased maximal runs of letters and digits."""
    toks = F.regexp_extract_all(F.lower(_c(c)), F.lit(WORD_OR_NUMBER), 0)
    return toks if min_len <= 1 else F.filter(toks, lambda t: F.length(t) >= min_len)


def letter_words(c) -> Column:
    """Maximal runs of Unicode letters."""
    return F.regexp_extract_all(_c(c), F.lit(LETTERS), 0)


def strip_tags(c) -> Column:
    return F.regexp_replace(_c(c), r"<[^>]*>", "")


def without_code(c) -> Column:
    """HTML with scripts, styles and comments removed."""
    return F.regexp_replace(_c(c), r"(?is)<script\b.*?</script\s*>|<style\b.*?</style\s*>|<!--.*?-->", "")


@F.pandas_udf(StringType())
def unescape_html(s: pd.Series) -> pd.Series:
    """Decode HTML character references (vectorised over an Arrow batch)."""
    return s.map(lambda v: html.unescape(v) if isinstance(v, str) else v)
