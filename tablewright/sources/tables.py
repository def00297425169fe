"""Table sources and sinks.

Every job reads its inputs through :func:`read_table`, which expects one Parquet
dataset per table name under a data folder.  Column pruning and filter pushdown
happen in the Parquet scan, so jobs select only the columns they use.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType


#: What both directions of CSV share. A text that looks like the mark for null gets one more backslash.
_CSV = {"header": True, "escape": '"', "nullValue": "\\N", "emptyValue": "", "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False}
_DELIMITED = {"header": True, "quote": "", "emptyValue": "", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_csv(spark: SparkSession, paths, schema: StructType | str | None = None,
             sep: str = ",") -> DataFrame:
    """Headed CSV as ``write_csv`` writes it; quoted fields may span lines."""
    reader = spark.read.options(**_CSV).option("multiLine", True).option("sep", sep)
    if schema is not None:
        reader = reader.schema(schema)
    rows = reader.csv(paths)
    return rows.withColumns({f.name: F.regexp_replace(f"`{f.name}`", r"\A\\(\\+N)\z", "$1") for f in rows.schema if f.dataType == StringType()})


def read_delimited(spark: SparkSession, paths, schema: StructType | str,
                   sep: str = "!;!") -> DataFrame:
    """Headed text as ``write_delimited`` writes it; empty texts are read as such."""
    rows = spark.read.options(**_DELIMITED).option("sep", sep).schema(schema).csv(paths)
    texts = {f.name: F.regexp_replace(F.coalesce(f.name, F.lit("")), r"\\(.)", "$1") for f in rows.schema if f.dataType == StringType()}
    return rows.withColumns(texts)


def read_json_lines(spark: SparkSession, paths, schema: StructType | str) -> DataFrame:
    """JSON records, one per line, read with a declared schema (no inference pass)."""
    return spark.read.schema(schema).json(paths)


def write_parquet(df: DataFrame, path: str, partition_by=None, mode: str = "errorifexists") -> None:
    """Write Parquet; by default an existing target is an error, never replaced."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*([partition_by] if isinstance(partition_by, str) else partition_by))
    writer.parquet(path)


def write_csv(df: DataFrame, path: str, sep: str = ",", mode: str = "errorifexists") -> None:
    """Headed, quoted text that ``read_csv`` reads back unchanged: white space, quotes and
    line breaks stay, and a null differs from an empty text."""
    texts = {f.name: F.regexp_replace(f"`{f.name}`", r"\A(\\+N)\z", r"\\$1") for f in df.schema if f.dataType == StringType()}
    df.withColumns(texts).write.mode(mode).options(**_CSV).option("quoteAll", True).option("sep", sep).csv(path)


def write_delimited(df: DataFrame, path: str, sep: str = "!;!", mode: str = "errorifexists") -> None:
    """Headed, unquoted text whose fields are separated by ``sep``, one row a line.

    Texts may not hold line breaks. A backslash stands before those characters of a text
    that would else be taken for a separator."""
    begins = rf"([\\{re.escape(sep[0])}])"
    texts = {f.name: F.regexp_replace(f.name, begins, r"\\$1") for f in df.schema if f.dataType == StringType()}
    df.withColumns(texts).write.mode(mode).options(**_DELIMITED).option("sep", sep).csv(path)
