"""Licence texts in a corpus, found by digests of their canonical form.

Copies of a licence differ in case, punctuation, line breaks, copyright holders and the
spelling of some words. Without those, every copy has the same digest, so that a hash
join with the digests of known licences finds them. A text is looked up as a whole, and
so is each of its lines, since a notice is often one line of a longer text.
"""

from __future__ import annotations

import hashlib
import re
from importlib.resources import files

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.tables import documents, map_arrow, saved

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT,
TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE."""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
"""
_AS_IS = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY
SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION
WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met:
{}Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
{}Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""
_BSD_NAMES = """{}Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""
_BSD_AS_IS = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR
PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT,
INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE
GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""


def _bsd(clauses: int, text: str) -> list[tuple[str, str]]:
    """The forms of a BSD licence: with a title, reserved rights and numbers, or without."""
    starts = [title + rights for title in ("", f"BSD {clauses}-Clause License\n") for rights in ("", "All rights reserved.\n")]
    return [(f"BSD-{clauses}-Clause", start + text.format(*numbers)) for start in starts for numbers in (("1. ", "2. ", "3. "), ("", "", ""))]


#: Licence and text. Full texts are those of the licences, without title and copyright line.
#: Long ones are files in `licence_texts`.
KNOWN_TEXTS = (
    ("MIT", _MIT),
    ("MIT", "MIT License\n" + _MIT),
    ("MIT", "The MIT License (MIT)\n" + _MIT),
    ("ISC", _ISC + _AS_IS),
    ("ISC", "ISC License\n" + _ISC + _AS_IS),
    ("0BSD", _ISC.partition(", provided")[0] + ".\n" + _AS_IS),
    *_bsd(2, _BSD + _BSD_AS_IS),
    *_bsd(3, _BSD + _BSD_NAMES + _BSD_AS_IS),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Released under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Released under CC0 1.0."),
    ("all rights reserved", "All rights reserved."),
)
#: Spellings that count as the same word.
SPELLINGS = {
    "acknowledgement": "acknowledgment", "analogue": "analog", "authorised": "authorized", "favour": "favor", "fulfil": "fulfill",
    "licence": "license", "licenced": "licensed", "licences": "licenses", "merchantable": "merchantable", "noncommercial": "non commercial",
    "noninfringement": "non infringement", "organisation": "organization", "sublicence": "sublicense", "whilst": "while", "wilful": "willful",
}
#: Known texts up to this number are sent to all machines, more are joined by a shuffle.
MOST_BROADCAST = 100_000
_COPYRIGHT = re.compile(r"^\W*(?:copyright\b(?=.*\d|.*\(c\)|.*©)|\(c\)|©).*$", re.IGNORECASE | re.MULTILINE)
_NO_WORD = re.compile(r"[\W_]+")


def canonical(text: str) -> str:
    """The words of a text in lower case and one spelling, without copyright lines."""
    words = _NO_WORD.sub(" ", _COPYRIGHT.sub("", text)).lower().split()
    return " ".join(SPELLINGS.get(w, w) for w in words)


def _digest(words: str) -> str | None:
    return hashlib.sha256(words.encode("utf-8", "surrogatepass")).hexdigest() if words else None


def known_licences(spark: SparkSession) -> DataFrame:
    """`licence` and `text` of `KNOWN_TEXTS` and of the long licences, these also without
    the advice that follows their terms."""
    rows = list(KNOWN_TEXTS)
    for file in files(__package__).joinpath("licence_texts").iterdir():
        text = file.read_text("utf-8")
        terms, end, _ = text.partition("END OF TERMS AND CONDITIONS")
        rows += [(file.name.removesuffix(".txt"), form) for form in {text, terms, terms + end}]
    return spark.createDataFrame(rows, "licence string, text string")


def licence_digests(known: DataFrame) -> DataFrame:
    """`key` and `licence` of each canonical text of `known` (`licence`, `text`). Of licences
    with equal texts, the first in order counts."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([_digest(canonical(t or "")) for t in batch["text"].to_pylist()], pa.string()), batch["licence"]], ["key", "licence"])

    digests = map_arrow(known.select("licence", "text"), "key string, licence string", lambda: work)
    return digests.where("key is not null").groupBy("key").agg(F.min("licence").alias("licence"))


def find_licences(docs: DataFrame, known: DataFrame) -> DataFrame:
    """For each row of `docs` (`doc_id`, `text`): `digest` of its canonical text, `licence` if
    the whole text is a known one, and `notices`, the sorted licences of its lines.

    `known` has `licence` and `text`. A text without a word has no digest and no licence.
    Rows that share a `doc_id`, or have none, stay apart."""

    def content(digest: str | None, lines: list[str]) -> int:
        return int.from_bytes(hashlib.sha256("".join([digest or "", *sorted(lines)]).encode()).digest()[:8], signed=True)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        # the canonical form of a text is that of its lines, joined
        texts = [[words for line in (t or "").split("\n") if (words := canonical(line))] for t in batch["text"].to_pylist()]
        whole, lines = [_digest(" ".join(t)) for t in texts], [list(map(_digest, set(t))) for t in texts]
        contents = pa.array(map(content, whole, lines), pa.int64())
        return pa.RecordBatch.from_arrays([batch["doc_id"].cast(pa.int64()), contents, pa.array(whole, pa.string()), pa.array(lines, pa.list_(pa.string()))], ["doc_id", "content", "digest", "lines"])

    found = map_arrow(docs.select("doc_id", "text"), "doc_id long, content long, digest string, lines array<string>", lambda: work)
    parts = F.concat(F.array(F.struct(F.lit(True).alias("whole"), F.col("digest").alias("key"))), F.transform("lines", lambda x: F.struct(F.lit(False).alias("whole"), x.alias("key"))))
    digests = saved(licence_digests(known), "licence-digests")
    near = F.broadcast(digests) if digests.count() <= MOST_BROADCAST else digests
    joined = found.select("doc_id", "content", "digest", F.inline(parts)).join(near, "key", "left")
    # rows of equal id and content have equal results: they are judged once and repeated
    judged = joined.groupBy("doc_id", "content").agg(F.first("digest").alias("digest"), F.max(F.when(F.col("whole"), F.col("licence"))).alias("licence"), F.array_sort(F.collect_set(F.when(~F.col("whole"), F.col("licence")))).alias("notices"), F.count_if("whole").alias("copies"))
    return judged.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).drop("content", "copies", "copy")


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence texts and notices in every document."""
    return find_licences(documents(spark, data_dir), known_licences(spark))
