"""Alignment of two tokenizers over the same texts.

Two tokenizers cut a text at different places. Where both cut, the tokens between can be
mapped to each other: a group of tokens of one stands for a group of the other. Groups are
found by pointer jumping. Every token points to the token that overlaps it and reaches
farthest to the right; following the pointers of pointers, twice as far each time, leads
all tokens of a group to its last one, for all texts of a batch at once.

Tokens that end together are linked. How often a pair of ids is linked in the whole corpus
tells which token of the one vocabulary stands best for a token of the other. Documents
are handled in blocks, and only the distinct pairs of a block are shuffled to be counted.
"""

from __future__ import annotations

import hashlib
import os
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.byte_level import ByteLevelEncoder, token_bytes
from tablewright.llm.tables import documents, lists, map_arrow, saved, slices, use_small_batches

#: Links of a block, but for a single longer document.
LINKS_AT_ONCE = 2_000_000


class Alignment(NamedTuple):
    """Tokens of several texts in a row: ids and group numbers of both sides, and where each text's tokens end."""

    a: np.ndarray
    b: np.ndarray
    group_a: np.ndarray
    group_b: np.ndarray
    ends_a: np.ndarray
    ends_b: np.ndarray


def _starts(ends: np.ndarray) -> list[int]:
    return [0, *ends[:-1].tolist()]


def group_tokens(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of each token, from 0 on, given the ends of the tokens of both sides over the same bytes."""
    n = len(ends_a)
    over_a, over_b = np.searchsorted(ends_b, ends_a), np.searchsorted(ends_a, ends_b)
    reaches_on = ends_a[over_b] > ends_b
    farthest = np.concatenate((over_a + n, np.where(reaches_on, over_b, n + np.arange(len(ends_b)))))
    while not np.array_equal(further := farthest[farthest], farthest):
        farthest = further
    last = np.zeros(n + len(ends_b), np.int64)
    last[farthest] = 1
    number = np.cumsum(last) - 1
    return number[farthest[:n]], number[farthest[n:]]


@cache
def _pieces(path: str):
    """The sentencepiece model in `path`, and the bytes of its pieces."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return model, [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("\u2581", " ").encode() for i, p in enumerate(map(model.id_to_piece, range(model.get_piece_size())))]


class TokenAligner:
    """Aligns a byte-level tokenizers file `a` with a sentencepiece model `b`.

    The model puts a blank before every text, so the other side gets one too."""

    def __init__(self, a: str, b: str):
        self.encode, (self.model, self.bytes_b), self.bytes_a = ByteLevelEncoder(a, special=False), _pieces(b), token_bytes(a)
        self.size_a, self.size_b = (np.array([*map(len, x)]) for x in (self.bytes_a, self.bytes_b))

    def __call__(self, texts: list[str | None]) -> Alignment:
        """Texts that are null or empty, or that the tokens of a side don't spell, get no tokens."""
        filled, ids_a, ids_b, empty = [t or "" for t in texts], [], [], np.empty(0, np.int64)
        for text, b in zip(filled, self.model.encode(filled, num_threads=1), strict=True):
            whole = f" {text}".encode()
            a = self.encode(f" {text}") if text and b"".join(map(self.bytes_b.__getitem__, b)) == whole else empty
            spelled = len(a) and b"".join(map(self.bytes_a.__getitem__, a.tolist())) == whole
            ids_a.append(a.astype(np.int64) if spelled else empty)
            ids_b.append(np.array(b, np.int64) if spelled else empty)
        a, b = (np.concatenate([empty, *x]) for x in (ids_a, ids_b))
        groups = group_tokens(np.cumsum(self.size_a[a]), np.cumsum(self.size_b[b])) if len(a) else (empty, empty)
        return Alignment(a, b, *groups, *(np.cumsum([*map(len, x)], dtype=np.int64) for x in (ids_a, ids_b)))


def align_documents(docs: DataFrame, a: str, b: str) -> DataFrame:
    """`docs` with the token ids of their `text` by both tokenizers, `tokens_a` and `tokens_b`, and
    the number of the group that each token belongs to, `groups_a` and `groups_b`, from 0 on.

    `a` is the path of a byte-level tokenizers file, `b` that of a sentencepiece model. Texts that are
    null or empty, or that the tokens of a side don't spell exactly, get no tokens."""
    new = ["tokens_a", "tokens_b", "groups_a", "groups_b"]
    kept = docs.drop(*new)

    def start():
        align = TokenAligner(a, b)

        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            found = align(batch["text"].to_pylist())
            part = lambda values, ends, first: lists([values[x:y] - (values[x] if first and y > x else 0) for x, y in zip(_starts(ends), ends.tolist(), strict=True)] if len(ends) else [], pa.int32())
            columns = [part(found.a, found.ends_a, False), part(found.b, found.ends_b, False), part(found.group_a, found.ends_a, True), part(found.group_b, found.ends_b, True)]
            return pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, *new])

        return work

    return map_arrow(kept, kept.withColumns({c: F.lit(None).cast("array<int>") for c in new}).schema, start)


class _GroupWriter:
    """Writes alignments as text: `a1,a2|b1;a3|b2,b3`, groups in order."""

    def __init__(self, size_a: int, size_b: int):
        self.names = [f"{i}{mark}" for size, marks in ((size_a, ",|"), (size_b, ",;")) for i in range(size) for mark in marks]
        self.first_b = 2 * size_a

    def digests(self, found: Alignment) -> list[str]:
        """The SHA-256 of each text's groups, an empty text where it has none."""
        ends_group = lambda g: np.append(g[1:] != g[:-1], True)[: len(g)]
        groups = int(found.group_a[-1]) + 1 if len(found.a) else 0
        per_a, per_b = (np.bincount(g, minlength=groups) for g in (found.group_a, found.group_b))
        written = np.empty(len(found.a) + len(found.b), np.int64)
        written[np.arange(len(found.a)) + (np.cumsum(per_b) - per_b)[found.group_a]] = 2 * found.a + ends_group(found.group_a)
        written[np.arange(len(found.b)) + np.cumsum(per_a)[found.group_b]] = self.first_b + 2 * found.b + ends_group(found.group_b)
        ends, out = found.ends_a + found.ends_b, []
        for x, y in zip(_starts(ends), ends.tolist(), strict=True):
            text = "".join(map(self.names.__getitem__, written[x:y].tolist()))[:-1]
            out.append(hashlib.sha256(text.encode()).hexdigest() if text else "")
        return out


_BLOCKS = pa.schema([("block", pa.int64()), ("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("groups_sha256", pa.string()), ("links", pa.binary()),
                     ("place", pa.int32()), ("a", pa.int32()), ("b", pa.int32()), ("seen", pa.int64())])
_RESULT = pa.schema([("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("n_links", pa.int64()), ("n_best", pa.int64()), ("count_sum", pa.int64()), ("groups_sha256", pa.string())])


def _rows(**columns) -> pa.RecordBatch:
    n = len(columns["block"])
    return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(n, f.type) for f in _BLOCKS], schema=_BLOCKS)


def _blocks(a: str, b: str):
    """Blocks of aligned documents, each with a list of its distinct linked pairs. A document's
    links are places in that list."""

    def closed(block: int, held: list[tuple]) -> list[pa.RecordBatch]:
        pairs, links, seen = np.unique(np.concatenate([pair for *_, pairs in held for pair in pairs]), return_inverse=True, return_counts=True)
        ends = np.cumsum([len(pair) for *_, pairs in held for pair in pairs])
        stored = [links[x:y].astype("<u4").tobytes() for x, y in zip(_starts(ends), ends.tolist(), strict=True)]
        doc_ids, n_a, n_b, digests = ([x for part in held for x in part[i]] for i in range(4))
        return [_rows(block=[block] * len(doc_ids), doc_id=doc_ids, n_a=n_a, n_b=n_b, n_groups=[len(s) // 4 for s in stored], groups_sha256=digests, links=stored),
                _rows(block=np.full(len(pairs), block), place=np.arange(len(pairs)), a=pairs >> 32, b=pairs & 0xFFFFFFFF, seen=seen)]

    def run(batches):
        align, held, n, block = TokenAligner(a, b), [], 0, TaskContext.get().partitionId() << 32
        writer = _GroupWriter(len(align.bytes_a), len(align.bytes_b))
        for batch in slices(batches):
            if not batch.num_rows:
                continue
            found = align(batch["text"].to_pylist())
            last_a, last_b = (np.flatnonzero(np.append(g[1:] != g[:-1], True)[: len(g)]) for g in (found.group_a, found.group_b))
            pairs = np.split(found.a[last_a] << 32 | found.b[last_b], np.searchsorted(last_a, found.ends_a[:-1]))
            held.append((batch["doc_id"].to_pylist(), np.diff(found.ends_a, prepend=0), np.diff(found.ends_b, prepend=0), writer.digests(found), pairs))
            n += len(last_a)
            if n >= LINKS_AT_ONCE:
                yield from closed(block, held)
                held, n, block = [], 0, block + 1
        if held:
            yield from closed(block, held)
        pa.default_memory_pool().release_unused()

    return run


def _count_links(_, docs: pa.Table, pairs: pa.Table) -> pa.Table:
    places = pairs["place"].to_numpy()
    total, best = np.zeros(len(places), np.int64), np.zeros(len(places), np.int64)
    total[places], best[places] = pairs["total"].to_numpy(), pairs["best"].to_numpy()
    links = [np.frombuffer(x, "<u4") for x in docs["links"].to_pylist()]
    made = {"n_links": [*map(len, links)], "n_best": [int(best[x].sum()) for x in links], "count_sum": [int(total[x].sum()) for x in links]}
    return pa.Table.from_arrays([pa.array(made[f.name], f.type) if f.name in made else docs[f.name] for f in _RESULT], schema=_RESULT)


def alignment_statistics(docs: DataFrame, a: str, b: str) -> DataFrame:
    """How well the tokens of two tokenizers match in each document of `docs` (`doc_id`, `text`).

    `a` and `b` are paths as in `align_documents`. Returns `doc_id`, the numbers of tokens `n_a` and
    `n_b`, of groups and of links; `n_best`, the links to the `a` token that the `b` token is linked
    with most often in all documents, ties included; `count_sum`, the sum over the links of how often
    their pair is linked in all documents; and `groups_sha256`, a digest of the groups. Documents
    without tokens get zeros and an empty digest. Repeated rows count as often as given."""
    use_small_batches(docs.sparkSession)
    kind = "block long, doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, links binary, place int, a int, b int, seen long"
    blocks = saved(docs.select("doc_id", "text").mapInArrow(_blocks(a, b), kind), "alignment-blocks")
    pairs = blocks.where("place is not null").select("block", "place", "a", "b", "seen")
    totals = pairs.groupBy("a", "b").agg(F.sum("seen").alias("total"))
    highest = totals.groupBy("b").agg(F.max("total").alias("highest"))
    judged = totals.join(highest, "b").select("a", "b", "total", (F.col("total") == F.col("highest")).cast("long").alias("best"))
    counted = pairs.join(judged, ["a", "b"]).select(F.col("block").alias("of_block"), "place", "total", "best")
    held = blocks.where("place is null").select("block", "doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "links")
    result = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    return held.groupBy("block").cogroup(counted.groupBy("of_block")).applyInArrow(_count_links, result)


def document_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the byte-level tokenizer with the sentencepiece one over all documents."""
    folder = os.environ["TOKENIZER_DIR"]
    return alignment_statistics(documents(spark, data_dir), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
