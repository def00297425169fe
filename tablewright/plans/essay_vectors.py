"""Essay and prompt embeddings from a word-vector table, and how close each
essay's paragraphs stay to its prompt.

A text's vector is the mean vector of its known all-letter words (lower-cased).
A paragraph (one line of the essay) is the mean of its sentence vectors; a
line counts when it has at least two words and one of its first two is all
letters, and a sentence counts when it is longer than two characters and holds
a known word.  Texts are dealt to batches, and a task gets the words of a batch and,
once each, the vectors of its different words, so no vector is shuffled per occurrence.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.text import strip_ws
from tablewright.sources.tables import read_table

WORD = r"\p{L}+"
ALL_LETTERS = r"^\p{L}+$"
#: Texts of a batch, about, and words whose vectors are added up at once.
BATCH_TEXTS = 500
SUMMED_WORDS = 20_000


def _vectors(words: DataFrame) -> DataFrame:
    """``(word, vector)``, one row per word.  Entries without a word or a complete
    vector are skipped; entries that normalise (trim, lower case) to the same word
    keep the one already in normal form, else the smallest original spelling."""
    norm = F.lower(strip_ws("word"))
    rank = F.struct((F.col("word") != norm).alias("changed"), F.col("word"))
    usable = words.where(F.col("word").isNotNull() & F.col("vector").isNotNull()
                         & ~F.exists("vector", lambda x: x.isNull()))
    return usable.groupBy(norm.alias("norm")).agg(F.min_by("vector", rank).alias("vector")) \
        .select(F.col("norm").alias("word"), "vector")


def _line_vectors(sentences: DataFrame, key: str, words: DataFrame, texts: int) -> DataFrame:
    """``(key, line, v)``: per line, the mean of the vectors of its sentences, each the mean
    over its known words.  ``sentences`` holds ``(key, line, sentence, s_text)``."""
    batch = F.pmod(F.xxhash64(key), F.lit(math.ceil(texts / BATCH_TEXTS) or 1)).alias("batch")
    found = sentences.where(F.col(key).isNotNull()).select(
        batch, key, "line", "sentence", F.explode(F.regexp_extract_all(F.lower("s_text"), F.lit(WORD), 0)).alias("word"))
    known = found.select(F.col("batch").alias("of"), F.col("word").alias("known")).distinct() \
        .join(_vectors(words).withColumnRenamed("word", "known"), "known")

    def means(text: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        at = pd.Index(vectors["known"]).get_indexer(text["word"])
        text = text.assign(at=at)[at >= 0].sort_values([key, "line", "sentence"], kind="stable")
        if text.empty:
            return pd.DataFrame({key: [], "line": [], "v": []})
        x, at = np.stack(vectors["vector"].to_numpy()).astype(np.float64), text["at"].to_numpy()
        first = np.flatnonzero(~text.duplicated([key, "line", "sentence"]))
        ends = np.append(first[1:], len(text))
        parts = np.array_split(np.arange(len(first)), math.ceil(len(text) / SUMMED_WORDS))
        sums = [np.add.reduceat(x[at[first[p[0]]:ends[p[-1]]]], first[p] - first[p[0]]) for p in parts if len(p)]
        sentence_v = np.concatenate(sums) / (ends - first)[:, None]
        lines = text.iloc[first]
        start = np.flatnonzero(~lines.duplicated([key, "line"]))
        v = np.add.reduceat(sentence_v, start) / np.diff(start, append=len(lines))[:, None]
        return lines.iloc[start][[key, "line"]].assign(v=list(v))

    kind = dict(sentences.dtypes)[key]
    return found.groupBy("batch").cogroup(known.groupBy("of")).applyInPandas(means, f"{key} {kind}, line int, v array<double>")


def text_vectors(df: DataFrame, key: str, text: str, words: DataFrame) -> DataFrame:
    """``(key, v)``: mean vector of the known all-letter words of each text."""
    whole = df.select(key, F.lit(0).alias("line"), F.lit(0).alias("sentence"), F.col(text).alias("s_text"))
    return _line_vectors(whole, key, words, df.count()).select(key, "v")


def paragraph_vectors(df: DataFrame, key: str, text: str, words: DataFrame) -> DataFrame:
    """``(key, line, v)``: per qualifying line, the mean of its sentence vectors."""
    lines = df.select(key, F.posexplode(F.split(F.col(text), "\n")).alias("line", "line_text"))
    toks = F.split(strip_ws("line_text"), r"\s+")
    first_two_letters = F.exists(F.slice(toks, 1, 2), lambda t: t.rlike(ALL_LETTERS))
    lines = lines.where((F.size(F.filter(toks, lambda t: t != "")) >= 2) & first_two_letters)
    sentences = lines.select(key, "line", F.posexplode(F.split("line_text", r"[.!?]")).alias("sentence", "s_text")) \
        .where(F.length(strip_ws("s_text")) > 2)
    return _line_vectors(sentences, key, words, df.count())


def _cosine(a: str, b: str):
    x, y = F.col(a), F.col(b)
    dot = F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda acc, v: acc + v)
    nx = F.sqrt(F.aggregate(x, F.lit(0.0), lambda acc, v: acc + v * v))
    ny = F.sqrt(F.aggregate(y, F.lit(0.0), lambda acc, v: acc + v * v))
    return F.when((nx > 0) & (ny > 0), dot / (nx * ny))


def prompt_similarity(essays: DataFrame, words: DataFrame) -> DataFrame:
    """Per essay: number of paragraphs with a vector and the minimum, maximum
    and mean cosine similarity between the prompt vector and them.  Prompts
    repeat, so each distinct prompt is embedded once and joined back by a hash
    of its text.  ``words`` holds ``(word string, vector array<float|double>)``."""
    e = essays.select("essay_id", "Essay", F.xxhash64("Question").alias("prompt_key"), "Question")
    prompts = text_vectors(e.select("prompt_key", "Question").dropDuplicates(["prompt_key"]), "prompt_key",
                           "Question", words).withColumnRenamed("v", "prompt_v")
    paras = paragraph_vectors(e.select("essay_id", "Essay"), "essay_id", "Essay", words)
    sims = paras.join(e.select("essay_id", "prompt_key"), "essay_id").join(prompts, "prompt_key") \
        .select("essay_id", _cosine("v", "prompt_v").alias("sim"))
    found = sims.groupBy("essay_id").agg(
        F.count("sim").alias("paragraphs"), F.min("sim").alias("min_similarity"),
        F.max("sim").alias("max_similarity"), F.avg("sim").alias("mean_similarity"))
    return essays.select("essay_id").join(found, "essay_id", "left").fillna(0, ["paragraphs"])


def essay_prompt_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Similarity of each essay's paragraphs to its prompt, by the stored word vectors."""
    return prompt_similarity(read_table(spark, data_dir, "essays"), read_table(spark, data_dir, "word_vectors"))
