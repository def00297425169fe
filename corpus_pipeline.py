"""A corpus made ready for training: five stages, each over all that the last one kept.

Every stage takes `(spark, docs, data_dir)` and returns the documents that it keeps, with
the columns of `documents`; the last one adds token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.bpe import default_tokenizer, encode_documents
from tablewright.llm.decontaminate import find_benchmark_passages, judge_contamination
from tablewright.llm.language import UNDETERMINED, identify_languages, language_profiles
from tablewright.llm.personal_data import find_personal_data, learn_span_classifier, mask_personal_data
from tablewright.llm.set_join import similar_document_groups
from tablewright.llm.tables import is_held_out, saved
from tablewright.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a language that can be told; those without text or letters go."""
    profiles = language_profiles(docs.where(~is_held_out()))
    return identify_languages(docs, profiles).where(F.col("lang_pred") != UNDETERMINED).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of each group of near duplicates. Rows count one by one, as ids may be missing or repeated."""
    rows = docs.withColumn("_row", F.monotonically_increasing_id())
    kept = similar_document_groups(rows.select(F.col("_row").alias("doc_id"), "text")).where("doc_id = component_id")
    return rows.join(kept.select(F.col("doc_id").alias("_row")), "_row", "left_semi").select(*docs.columns)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of which less than a twentieth is benchmark text.

    The passages are written first, so that no task runs two Python processes at once."""
    found = find_benchmark_passages(docs, read_table(spark, data_dir, "benchmark"), keep=docs.columns)
    return judge_contamination(saved(found, "benchmark-passages")).where("not contaminated").select(*docs.columns)


def mask_private_spans(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return mask_personal_data(find_personal_data(docs, learn_span_classifier(docs))).select(*docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents with their token ids."""
    return encode_documents(docs, default_tokenizer())


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark texts", drop_benchmark_texts),
    ("personal data", mask_private_spans),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the stages to `documents`. Each result is written before the next stage reads it."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
