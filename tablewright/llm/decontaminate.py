"""Benchmark decontamination with one Aho-Corasick automaton over the benchmark's texts.

Texts are normalised to words: A-Z in lower case, maximal runs of digits, letters and
non-ASCII characters. Every word of the benchmark is a symbol of the automaton, and all
other words share one symbol, so that a text is scanned once, word by word, and the
places found are word numbers, which map back to places in the original text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Sequence

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.tables import documents, map_arrow, saved
from tablewright.sources.tables import read_table

WINDOW = 13
#: Benchmark characters in one automaton; a larger benchmark is scanned for in parts.
CHARS_PER_AUTOMATON = 20_000_000
_FIRST_SYMBOL = 0xE000  # after the surrogates, which no text can hold
_KEPT = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SPAN = "struct<first_word:int, last_word:int, start:int, end:int, item_id:string>"


def words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_KEPT).split()


class BenchmarkScanner:
    """Finds every place where `window` consecutive words of an item occur in a text. An
    item of fewer words is searched as a whole."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int = WINDOW):
        self.symbols: dict[bytes, str] = {}
        owners: dict[str, set] = {}
        for item_id, text in items:
            line = "".join(self.symbols.setdefault(w, chr(_FIRST_SYMBOL + len(self.symbols))) for w in words(text))
            for at in range(max(1, len(line) - window + 1) if line else 0):
                owners.setdefault(line[at : at + window], set()).add(item_id)
        self.automaton = ahocorasick.Automaton()
        for key, ids in owners.items():
            self.automaton.add_word(key, (len(key), tuple(ids)))
        self.automaton.make_automaton()
        self.empty = not owners

    def scan(self, found: list[bytes]) -> list[tuple[int, int, tuple]]:
        """First word, last word and items of each occurrence in a text's words."""
        if self.empty:
            return []
        symbol = self.symbols.get
        line = "".join([symbol(w, "\0") for w in found])
        return [(end - size + 1, end, ids) for end, (size, ids) in self.automaton.iter(line)]


def _char_places(text: str, numbers: set[int]) -> dict[int, tuple[int, int]]:
    """Start and end in code points of the words with the given numbers."""
    raw = text.encode("utf-8", "surrogatepass")
    before = np.concatenate(([0], np.cumsum((np.frombuffer(raw, np.uint8) & 0xC0) != 0x80)))
    lower = raw.translate(_KEPT)
    return {i: (int(before[m.start()]), int(before[m.end()])) for i, m in enumerate(_WORD.finditer(lower)) if i in numbers}


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, chars: int = CHARS_PER_AUTOMATON, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Per row of `docs`: the columns to `keep`, then `n_words` and `spans`, the benchmark passages in its text.

    `docs` has `text` and those columns, `benchmark` has `item_id` and `text`. A span gives the
    first and last word, the start and end in the original text (code points, end
    exclusive) and the item; it has no item where the item has no id. Null and empty texts
    have no words. A benchmark of over `chars` characters is split by item into parts, and
    the texts are scanned once for each, adding to the spans."""
    keep = [c for c in keep if c not in ("n_words", "spans")]
    total = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = total // chars + 1
    found = docs.select(*dict.fromkeys([*keep, "text"]), F.lit(None).cast("long").alias("n_words"), F.array().cast(f"array<{SPAN}>").alias("spans"))
    for part in range(parts):
        own = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part)
        items = [(None if r.item_id is None else str(r.item_id), r.text) for r in own.select("item_id", "text").distinct().collect()]
        shared = docs.sparkSession.sparkContext.broadcast(items)
        kept = [c for c in found.columns if c in keep or c == "text" and part < parts - 1]

        def start(shared=shared, kept=kept):
            scanner = BenchmarkScanner(shared.value, window)

            def work(batch: pa.RecordBatch) -> pa.RecordBatch:
                counts, spans = [], batch["spans"].to_pylist()
                for text, known in zip(batch["text"].to_pylist(), spans, strict=True):
                    found = words(text)
                    hits = scanner.scan(found)
                    places = _char_places(text, {w for a, b, _ in hits for w in (a, b)}) if hits else {}
                    counts.append(len(found))
                    known += [{"first_word": a, "last_word": b, "start": places[a][0], "end": places[b][1], "item_id": i} for a, b, ids in hits for i in ids]
                kind = pa.list_(pa.struct([("first_word", pa.int32()), ("last_word", pa.int32()), ("start", pa.int32()), ("end", pa.int32()), ("item_id", pa.string())]))
                return pa.RecordBatch.from_arrays([*(batch[c] for c in kept), pa.array(counts, pa.int64()), pa.array(spans, kind)], [*kept, "n_words", "spans"])

            return work

        found = map_arrow(found, found.select(*kept, "n_words", "spans").schema, start)
        if part < parts - 1:
            found = saved(found, "benchmark-texts")
    return found


def judge_contamination(found: DataFrame) -> DataFrame:
    """The rows of `find_benchmark_passages` with, in place of `spans`, `n_hit` words inside
    benchmark passages, `n_items` found, `items_sha256` of their sorted ids, and
    `contaminated`: whether a twentieth of the words or more are hit."""
    new = ["n_hit", "n_items", "items_sha256"]
    kept = [c for c in found.columns if c not in ("spans", *new, "contaminated")]

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        hit, items, digests = [], [], []
        for spans in batch["spans"].to_pylist():
            reached, n = -1, 0
            for first, last in sorted((s["first_word"], s["last_word"]) for s in spans):
                n += max(0, last - max(first, reached + 1) + 1)
                reached = max(reached, last)
            ids = sorted({s["item_id"] for s in spans} - {None})
            hit.append(n)
            items.append(len(ids))
            digests.append(hashlib.sha256(",".join(ids).encode()).hexdigest())
        return pa.RecordBatch.from_arrays([*(batch[c] for c in kept), pa.array(hit, pa.int64()), pa.array(items, pa.int64()), pa.array(digests, pa.string())], [*kept, *new])

    empty = F.lit(None).cast("long")
    schema = found.select(*kept, empty.alias("n_hit"), empty.alias("n_items"), F.lit(None).cast("string").alias("items_sha256")).schema
    judged = map_arrow(found.select(*kept, "spans"), schema, lambda: work)
    return judged.withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * 20 >= F.col("n_words")))


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is text of `benchmark`."""
    found = find_benchmark_passages(documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))
    return judge_contamination(found)
