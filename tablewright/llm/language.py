"""Language identification by rank-order profiles of character n-grams.

A profile lists the most frequent n-grams of a language by rank. A document gets the
language whose profile is nearest by out-of-place distance: the sum, over the
document's own most frequent n-grams, of how far each one's rank is from its rank in
the profile. An n-gram that a profile lacks counts as a whole profile away.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.tables import documents, is_held_out, map_arrow

PROFILE_SIZE = 400
MAX_LANGUAGES = 5_000
UNDETERMINED = "und"
_BITS, _CHAR = np.int64(21), np.int64((1 << 21) - 1)


@cache
def _letters() -> np.ndarray:
    """For each code point its lower-case letter, or 0 where it is no letter."""
    table = np.zeros(sys.maxunicode + 1, dtype=np.int64)
    for code in range(sys.maxunicode + 1):
        if unicodedata.category(c := chr(code))[0] == "L":
            lower = c.lower()
            table[code] = ord(lower) if len(lower) == 1 else code
    return table


def ngram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Codes and counts of the n-grams of 1 to 3 letters within words. An n-gram may
    hold the blank before or after its word. A code packs its characters, 21 bits each."""
    points = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    line = np.concatenate(([0], _letters()[points], [0, 0]))
    line = line[np.flatnonzero((line[:-1] != 0) | (line[1:] != 0))]  # one blank between words
    if not line.any():
        return np.empty(0, np.int64), np.empty(0, np.int64)
    line = np.concatenate((line, [0, 0]))
    threes, counts = np.unique((line[:-2] << 2 * _BITS) | (line[1:-1] << _BITS) | line[2:], return_counts=True)
    first, middle = threes >> 2 * _BITS, (threes >> _BITS) & _CHAR
    ones, twos = first != 0, (first != 0) | (middle != 0)
    codes = np.concatenate((threes[middle != 0], threes[twos] >> _BITS, first[ones]))
    codes, at = np.unique(codes, return_inverse=True)
    return codes, np.bincount(at, np.concatenate((counts[middle != 0], counts[twos], counts[ones]))).astype(np.int64)


def _top(codes: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    return codes[np.lexsort((codes, -counts))[:size]]


def _count_by_language():
    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts, by = batch["text"].to_pylist(), {}
        for lang, text in zip(batch["lang"].to_pylist(), texts, strict=True):
            by.setdefault(lang, []).append(ngram_counts(text))
        found = []
        for lang, each in by.items():
            codes, at = np.unique(np.concatenate([c for c, _ in each]), return_inverse=True)
            counts = np.bincount(at, np.concatenate([n for _, n in each]), len(codes)).astype(np.int64)
            found.append((lang, codes, counts))
        langs = [lang for lang, codes, _ in found for _ in codes]
        join = lambda parts: pa.array(np.concatenate([*parts, np.empty(0, np.int64)]).astype(np.int64))
        return pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), join(c for _, c, _ in found), join(n for _, _, n in found)], ["lang", "ngram", "n"])

    return work


def language_profiles(docs: DataFrame, size: int = PROFILE_SIZE) -> DataFrame:
    """The `size` most frequent n-grams of each language by `rank`, from all rows of
    `docs` with a `lang`. Ties go to the smaller code."""
    counts = map_arrow(docs.where("lang is not null and text is not null").select("lang", "text"), "lang string, ngram long, n long", _count_by_language)
    counts = counts.groupBy("lang", "ngram").agg(F.sum("n").alias("n"))
    ranked = counts.selectExpr("lang", "ngram", "row_number() over (partition by lang order by n desc, ngram) - 1 as rank")
    return ranked.where(F.col("rank") < size)


def identify_languages(docs: DataFrame, profiles: DataFrame, size: int = PROFILE_SIZE) -> DataFrame:
    """`docs` with `lang_pred` and `score`, replacing columns of those names.

    `score` runs from 0 to 1: how much nearer the chosen profile is than the next one,
    from half for a tie. A text that is null or has no letter is `und` with score 0, and
    so is every text if `profiles` is empty. Ties go to the language that sorts first."""
    rows = profiles.limit(MAX_LANGUAGES * size + 1).toPandas()
    if len(rows) > MAX_LANGUAGES * size:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    langs = sorted(rows["lang"].unique())
    grams = np.unique(rows["ngram"].to_numpy(np.int64))
    ranks = np.full((len(grams) + 1, len(langs)), size, dtype=np.int32)  # the last row: in no profile
    ranks[np.searchsorted(grams, rows["ngram"].to_numpy(np.int64)), np.searchsorted(np.array(langs, dtype=object), rows["lang"])] = rows["rank"]
    model = docs.sparkSession.sparkContext.broadcast((langs, grams, ranks))

    def start():
        langs, grams, ranks = model.value

        def predict(text: str | None) -> tuple[str, float]:
            own = _top(*ngram_counts(text), size)
            if not len(own) or not langs:
                return UNDETERMINED, 0.0
            at = np.minimum(np.searchsorted(grams, own), len(grams) - 1)
            places = ranks[np.where(grams[at] == own, at, len(grams))]
            away = np.where(places == size, size, np.abs(places - np.arange(len(own))[:, None])).sum(axis=0)
            best = int(np.argmin(away))
            others = np.delete(away, best)
            near, next_ = float(away[best]), float(others.min()) if len(others) else float(size * len(own))
            return langs[best], next_ / (near + next_) if near + next_ else 0.5

        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            found = [predict(t) for t in batch["text"].to_pylist()]
            kept = [c for c in batch.schema.names if c not in ("lang_pred", "score")]
            return pa.RecordBatch.from_arrays([*(batch[c] for c in kept), pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())], [*kept, "lang_pred", "score"])

        return work

    kept = docs.drop("lang_pred", "score")
    return map_arrow(kept, kept.withColumns({"lang_pred": F.lit("").cast("string"), "score": F.lit(0.0)}).schema, start)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learned from the four fifths that aren't
    held out."""
    docs = documents(spark, data_dir)
    profiles = language_profiles(docs.where(~is_held_out()))
    found = identify_languages(docs.select("doc_id", "text"), profiles)
    return found.select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score")
