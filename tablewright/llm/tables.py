"""Small helpers that the text operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewright.session import run_dir
from tablewright.sources.tables import read_table, write_parquet

#: Texts handled at once in a Python task hold about this many characters.
CHARS_AT_ONCE = 4_000_000
ROWS_AT_ONCE = 2_000
_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def saved(df: DataFrame, name: str) -> DataFrame:
    """`df` written as Parquet into the shared checkpoint folder and read back, which
    cuts its lineage and outlives lost executors."""
    path = run_dir(df.sparkSession, name)
    write_parquet(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def is_held_out(doc_id: str = "doc_id"):
    """True for the fifth of the documents that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def use_small_batches(spark: SparkSession) -> None:
    """Send at most `ROWS_AT_ONCE` rows at a time to Python in this session. Texts can be
    long, and both sides hold a whole batch."""
    if int(spark.conf.get(_BATCH_ROWS)) not in range(1, ROWS_AT_ONCE + 1):
        spark.conf.set(_BATCH_ROWS, ROWS_AT_ONCE)


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches cut so that none holds much more than `CHARS_AT_ONCE`, but for single long texts."""
    for batch in batches:
        rows = max(1, int(batch.num_rows * CHARS_AT_ONCE / max(batch.nbytes, 1)))
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def map_arrow(df: DataFrame, schema: str | StructType, start: Callable[[], Callable[[pa.RecordBatch], pa.RecordBatch]]) -> DataFrame:
    """`df.mapInArrow` with one function per task: `start` makes it, so that models and
    caches are built once a task. It gets slices of bounded text volume."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        yield from map(work, slices(batches))
        pa.default_memory_pool().release_unused()  # the process waits for its next task

    use_small_batches(df.sparkSession)
    return df.mapInArrow(run, schema)


def lists(values: list, kind: pa.DataType) -> pa.Array:
    """An Arrow list column from numpy arrays."""
    import numpy as np

    offsets = np.zeros(len(values) + 1, dtype=np.int32)
    np.cumsum([len(v) for v in values], out=offsets[1:])
    flat = np.concatenate(values) if values else np.empty(0)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat, type=kind))
