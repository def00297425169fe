"""Token ids of documents in binary files, each document readable by itself.

Short documents compress badly alone, as each repeats what all have in common. So a
dictionary is trained on the ids of a sample of short documents and shared by all. A
file holds, in ascending order of `doc_id`:

* 8 bytes `TOKENS1` and the width of an id in bytes, then the dictionary's SHA-256
* for each document, one zstandard frame of its ids, little-endian
* the index: for each document its id, the offset of its frame and its number of ids,
  as three arrays of 64-bit integers
* the number of documents and the offset of the index, as 64-bit integers

The dictionary lies in the same folder, named after its digest. Tasks name their files
after their attempt, and only files of tasks that ended well are listed.
"""

from __future__ import annotations

import hashlib
import os
from functools import cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.llm.byte_level import ByteLevelEncoder
from tablewright.llm.tables import documents, saved, slices, use_small_batches
from tablewright.session import run_dir

MAGIC = b"TOKENS1"
#: Documents that the dictionary learns from, their greatest length, and its size in bytes.
SAMPLE_DOCUMENTS, SAMPLE_CHARS, DICTIONARY_BYTES = 2_000, 4_000, 64 << 10
#: Stands for a missing `doc_id` in the index.
NO_ID = np.iinfo(np.int64).min
LEVEL = 3
FILES = "place int, file string, documents long, tokens long"
_ROWS_AT_ONCE, _BYTES_AT_ONCE = 2_000, 16 << 20


def _serialised(ids: np.ndarray, width: int) -> bytes:
    return ids.astype(f"<u{width}").tobytes()


def train_dictionary(docs: DataFrame, tokenizer: str, end: int) -> tuple[int, bytes]:
    """The width of an id in bytes, and a dictionary for the ids of short documents.

    It learns from up to `SAMPLE_DOCUMENTS` different texts with a small hash; with too few of
    them, the dictionary is empty."""
    import zstandard

    encode = ByteLevelEncoder(tokenizer)
    width = 2 if max(end, encode.whole.get_vocab_size()) <= 1 << 16 else 4
    share = min(1, 2 * SAMPLE_DOCUMENTS / max(1, docs.count()))
    drawn = F.shiftrightunsigned(F.xxhash64("text"), 24) < int(share * 2**40)
    short = docs.where(drawn & F.length("text").between(1, SAMPLE_CHARS)).select("text").distinct()
    texts = [r.text for r in short.orderBy(F.xxhash64("text"), "text").limit(SAMPLE_DOCUMENTS).collect()]
    samples = [_serialised(np.append(encode(t), end), width) for t in texts]
    try:
        return width, zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return width, b""


def _settings(dictionary: bytes) -> dict:
    import zstandard

    return {"dict_data": zstandard.ZstdCompressionDict(dictionary)} if dictionary else {}


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end: int) -> DataFrame:
    """Encode `docs` (`doc_id`, `text`), append the id `end` to each, and write them to files
    in `folder`. `tokenizer` is the path of a byte-level tokenizers file.

    Returns a row for each file: its `place` among all, path, and numbers of `documents` and
    `tokens`. A null or empty text has only the end id. Rows without a `doc_id` come first, and
    rows that share one are ordered by a hash of their text."""
    import zstandard

    docs = docs.select("doc_id", "text")
    width, dictionary = train_dictionary(docs, tokenizer, end)
    digest = hashlib.sha256(dictionary).digest()
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path)
    with store.open_output_stream(f"{path}/{digest.hex()}.dictionary", compression=None) as out:
        out.write(dictionary)

    def run(batches):
        context, encode = TaskContext.get(), ByteLevelEncoder(tokenizer)
        frame = zstandard.ZstdCompressor(level=LEVEL, **_settings(dictionary)).compress
        file, out, index, at = f"{folder}/{context.taskAttemptId()}.tokens", None, [], 0
        for batch in slices(batches):
            if out is None:
                store, path = fs.FileSystem.from_uri(file)
                out = store.open_output_stream(path, compression=None)
                at = out.write(MAGIC + bytes([width]) + digest)
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                ids = np.append(encode(text), end)
                index.append((NO_ID if doc_id is None else doc_id, at, len(ids)))
                at += out.write(frame(_serialised(ids, width)))
        if out is not None:
            table = np.array(index, "<i8").reshape(-1, 3).T
            out.write(table.tobytes() + np.array([len(index), at], "<i8").tobytes())
            out.close()
            yield pa.RecordBatch.from_pydict({"place": pa.array([context.partitionId()], pa.int32()), "file": [file], "documents": [len(index)], "tokens": [int(table[2].sum())]})

    use_small_batches(docs.sparkSession)
    order = [F.col("doc_id"), F.xxhash64("text")]
    return saved(docs.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(run, FILES), "token-files")


@cache
def _frames(dictionary: str):
    """A function that decompresses frames written with the dictionary of this path."""
    import zstandard

    store, path = fs.FileSystem.from_uri(dictionary)
    with store.open_input_stream(path, compression=None) as file:
        content = file.read()
    if hashlib.sha256(content).hexdigest() != os.path.basename(path).partition(".")[0]:
        raise ValueError(f"damaged dictionary {dictionary}")
    return zstandard.ZstdDecompressor(**_settings(content)).decompress


class TokenFile:
    """One file, open for reading single documents."""

    def __init__(self, file: str):
        store, path = fs.FileSystem.from_uri(file)
        self.data = store.open_input_file(path)
        head, size = self.data.read_at(len(MAGIC) + 33, 0), self.data.size()
        if not head.startswith(MAGIC):
            raise ValueError(f"{file} holds no tokens")
        self.width = head[len(MAGIC)]
        self.frame = _frames(f"{file.rpartition('/')[0]}/{head[-32:].hex()}.dictionary")
        n, at = np.frombuffer(self.data.read_at(16, size - 16), "<i8").tolist()
        self.doc_ids, offsets, self.sizes = np.frombuffer(self.data.read_at(24 * n, at), "<i8").reshape(3, n)
        self.offsets = np.append(offsets, at)

    def __len__(self) -> int:
        return len(self.doc_ids)

    def __enter__(self) -> TokenFile:
        return self

    def __exit__(self, *_) -> None:
        self.data.close()

    def between(self, first: int, last: int) -> list[np.ndarray]:
        """The ids of the documents at the places from `first` to before `last`."""
        start, ends = self.offsets[first], self.offsets[first : last + 1].tolist()
        raw = self.data.read_at(ends[-1] - ends[0], int(start))
        return [np.frombuffer(self.frame(raw[a - ends[0] : b - ends[0]]), f"<u{self.width}") for a, b in zip(ends, ends[1:], strict=False)]

    def find(self, doc_id: int) -> np.ndarray | None:
        """The ids of a document, read alone, or null if it isn't in this file."""
        at = int(np.searchsorted(self.doc_ids, doc_id))
        return self.between(at, at + 1)[0] if at < len(self) and self.doc_ids[at] == doc_id else None


def read_token_files(files: DataFrame) -> DataFrame:
    """All documents of the files that `write_token_files` returned: `doc_id`, `start` (the ids of
    all documents before it), `n_tokens`, and `tokens`, its ids as little-endian 32-bit integers."""
    names = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("tokens", pa.binary())])

    def run(batches):
        for batch in batches:
            for path, start in zip(batch["file"].to_pylist(), batch["start"].to_pylist(), strict=True):
                with TokenFile(path) as file:
                    starts, at = start + np.cumsum(file.sizes) - file.sizes, 0
                    while at < len(file):
                        full = int(np.searchsorted(file.offsets, file.offsets[at] + _BYTES_AT_ONCE))
                        to = min(len(file), at + _ROWS_AT_ONCE, max(at + 1, full - 1))
                        tokens = [ids.astype("<u4").tobytes() for ids in file.between(at, to)]
                        ids = file.doc_ids[at:to]
                        yield pa.RecordBatch.from_arrays([pa.array(ids, mask=ids == NO_ID), pa.array(starts[at:to]), pa.array(file.sizes[at:to]), pa.array(tokens, pa.binary())], schema=names)
                        at = to

    before = Window.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("file", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))
    return placed.repartition(max(1, files.count())).mapInArrow(run, "doc_id long, start long, n_tokens long, tokens binary")


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents to files, each document ended by the id 2, read the
    files back, and return where each document stands and a checksum of its ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    files = write_token_files(documents(spark, data_dir), run_dir(spark, "tokens"), tokenizer, end=2)
    return read_token_files(files).select("doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))
