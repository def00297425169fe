"""Graded word lists from text files, merged into one table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.text import strip_ws


def merge_word_lists(spark: SparkSession, files: dict[str, tuple[str, str]], lemmas: DataFrame) -> DataFrame:
    """One row per entry of the headed files with a column ``Word``: ``level``, ``Word``, ``base``.

    ``files`` maps each level to its path and separator.  ``base`` is the entry in
    lower case with each of its words in base form, so entries that differ in case
    or white space have the same.  ``lemmas`` holds ``(word, lemma)``."""
    parts = [spark.read.schema("Word string").option("header", True).option("sep", sep).option("quote", '"')
             .option("escape", '"').option("multiLine", True).option("ignoreLeadingWhiteSpace", False)
             .option("ignoreTrailingWhiteSpace", False).option("emptyValue", "").csv(path)
             .select(F.lit(level).alias("level"), "Word") for level, (path, sep) in files.items()]
    entries = reduce(DataFrame.unionByName, parts)
    words = entries.select("Word").distinct().select("Word", F.posexplode(F.split(F.lower(strip_ws("Word")), r"\s+")).alias("i", "word"))
    based = words.toDF("Word", "i", "part").join(lemmas.select(F.col("word").alias("part"), "lemma"), "part", "left") \
        .groupBy("Word").agg(F.array_sort(F.collect_list(F.struct("i", F.coalesce("lemma", "part").alias("w")))).alias("found"))
    return entries.join(based, "Word").select("level", "Word", F.array_join(F.col("found.w"), " ").alias("base"))
