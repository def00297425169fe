"""Byte-pair encoding that reuses the token ids of repeated chunks of text.

A rolling hash over the last few characters decides where a text is cut, so that
documents with a passage in common are cut alike inside it. A chunk that was seen
before isn't encoded again. Chunks are cut before a single blank. As a tokenizer's ids
could still depend on what lies across a cut, the text around it is encoded as a whole
too, over an ever wider window, until both ways agree; chunks that never do are encoded
as one.
"""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.byte_level import encoder_of
from tablewright.llm.tables import documents, lists, map_arrow

#: A cut falls after about this many characters.
CHUNK_CHARS = 1024
#: Chunks, and pairs of words around a cut, that a task remembers.
REMEMBERED, REMEMBERED_JOINS = 12_500, 50_000
_ROLL = 8  # characters that decide about a cut
_SOLID = np.array([c > 32 and not chr(c).isspace() for c in range(0x3001)] + [True])


def chunks(text: str, size: int = CHUNK_CHARS) -> list[str]:
    """`text` cut before single blanks that the rolling hash selects."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    if len(points) < 2 * _ROLL:
        return [text]
    solid = lambda at: _SOLID[np.minimum(points[at], len(_SOLID) - 1)]
    blanks = np.flatnonzero(points[_ROLL:-1] == 32) + _ROLL
    blanks = blanks[solid(blanks - 1) & solid(blanks + 1)]
    hashes = np.zeros(len(blanks), dtype=np.uint32)
    for back in range(_ROLL, 0, -1):
        hashes = hashes * np.uint32(0x01000193) + points[blanks - back]
    hashes = (hashes ^ (hashes >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
    cuts = blanks[(hashes >> np.uint32(8)) % np.uint32(max(1, size // 6)) == 0].tolist()
    return [text[a:b] for a, b in zip([0, *cuts], [*cuts, len(text)], strict=True)]


class ChunkEncoder:
    """Encodes texts as the tokenizer in `path` does, without special tokens around them."""

    def __init__(self, path: str, size: int = CHUNK_CHARS):
        self.encoder, self.size = encoder_of(path), size
        self.long: dict[bytes, np.ndarray] = {}
        self.joins: dict[tuple[str, str], bool] = {}

    def _plain(self, texts: list[str]) -> list[tuple[int, ...]]:
        return [tuple(self.encoder(t).tolist()) for t in texts]

    def _split(self, left: str, right: str) -> list[tuple[int, ...]]:
        """The ids of two texts encoded as one, divided after as many as `left` has alone."""
        both, n = self._plain([left + right])[0], len(self._plain([left])[0])
        return [both[:n], both[n:]]

    def _agrees(self, left: str, right: str) -> bool:
        """Whether ids at a cut before a blank are the same when encoded across it."""
        a, b = left.split(" "), right.split(" ")
        key = a[-1], b[1]
        if (known := self.joins.get(key)) is None:
            words, known = 1, False
            while not known and words < 2 * max(len(a), len(b)):
                tail, head = " " * (words < len(a)) + " ".join(a[-words:]), " ".join(b[: words + 1])
                known = self._split(tail, head) == self._plain([tail, head])
                words *= 2
            if len(self.joins) > REMEMBERED_JOINS:
                self.joins.clear()
            self.joins[key] = known
        return known

    def encode(self, text: str | None) -> np.ndarray:
        if not text:
            return np.empty(0, np.int32)
        parts = chunks(text, self.size)
        for at in range(len(parts) - 1, 0, -1):
            if not self._agrees(parts[at - 1], parts[at]):
                parts[at - 1 : at + 1] = [parts[at - 1] + parts[at]]
        found = []
        for part in parts:
            key = hashlib.blake2b(part.encode("utf-8", "surrogatepass"), digest_size=16).digest()
            if (ids := self.long.get(key)) is None:
                if len(self.long) > REMEMBERED:
                    self.long.clear()
                ids = self.long[key] = self.encoder(part).astype(np.int32)
            found.append(ids)
        return np.concatenate(found)

    def decode(self, ids: np.ndarray) -> str:
        return self.encoder.whole.decode(ids.tolist(), skip_special_tokens=False)


def encode_documents(docs: DataFrame, tokenizer: str, size: int = CHUNK_CHARS) -> DataFrame:
    """`docs` with `token_ids`, the ids of its `text`; null and empty texts have none.

    `tokenizer` is the path of a tokenizers file that every machine can read."""

    def start():
        encoder = ChunkEncoder(tokenizer, size)

        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            ids = [encoder.encode(t) for t in batch["text"].to_pylist()]
            kept = [c for c in batch.schema.names if c != "token_ids"]
            return pa.RecordBatch.from_arrays([*(batch[c] for c in kept), lists(ids, pa.int32())], [*kept, "token_ids"])

        return work

    kept = docs.drop("token_ids")
    return map_arrow(kept, kept.withColumn("token_ids", F.lit(None).cast("array<int>")).schema, start)


def decode_documents(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """`encoded` with `decoded`, the text that its `token_ids` stand for."""

    def start():
        decode = ChunkEncoder(tokenizer).decode

        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            ids = batch["token_ids"]
            flat, ends = ids.flatten().to_numpy(), np.cumsum(ids.value_lengths().fill_null(0).to_numpy())
            texts = [decode(flat[a:b]) for a, b in zip([0, *ends[:-1]], ends, strict=True)] if len(ids) else []
            kept = [c for c in batch.schema.names if c != "decoded"]
            return pa.RecordBatch.from_arrays([*(batch[c] for c in kept), pa.array(texts, pa.string())], [*kept, "decoded"])

        return work

    kept = encoded.drop("decoded")
    return map_arrow(kept, kept.withColumn("decoded", F.lit(None).cast("string")).schema, start)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    encoded = encode_documents(documents(spark, data_dir).select("doc_id", "text"), default_tokenizer()).drop("text")
    decoded = decode_documents(encoded, default_tokenizer())
    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return decoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
