"""The feature file for essay grading: every essay with what is measured of it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.plans.essay_vectors import prompt_similarity
from tablewright.plans.essays import READABILITY_COLUMNS, essays, lexicon_counts_of, readability_of
from tablewright.session import run_dir
from tablewright.sources.tables import read_csv, read_table, write_csv

ESSAY_COLUMNS = ["essay_id", "Task_Type", "Question", "Essay", "Overall"]


def feature_table(texts: DataFrame, levels: DataFrame, vectors: DataFrame) -> DataFrame:
    """Each essay with its graded words per level, how close its paragraphs are to the
    prompt, and its readability. Features that can't be told are null."""
    words = lexicon_counts_of(texts.select("essay_id", "Essay"), "essay_id", "Essay", levels)
    near = prompt_similarity(texts, vectors).withColumnsRenamed({f"{k}_similarity": f"{k}_sim" for k in ("min", "max", "mean")})
    read = readability_of(texts.select(*ESSAY_COLUMNS))
    joined = read.join(words, "essay_id", "left").join(near, "essay_id", "left")
    return joined.select(*ESSAY_COLUMNS, *words.columns[1:], *near.columns[1:], *READABILITY_COLUMNS)


def write_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feature table as headed, quoted text separated by semicolons, and return
    it as read back."""
    table = feature_table(essays(spark, data_dir), read_table(spark, data_dir, "word_levels"), read_table(spark, data_dir, "word_vectors"))
    path = f"{run_dir(spark, 'essay-features')}/features"
    write_csv(table, path, sep=";")
    return read_csv(spark, path, table.schema, sep=";")
