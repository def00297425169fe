import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from tablewright.llm.byte_level import ByteLevelEncoder, token_bytes
from tablewright.llm.token_files import TokenFile, document_token_files, read_token_files, write_token_files

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
#: Made-up texts with white space, control characters, marks and the names of special tokens.
ODD = ["", " ", "  a  b ", "\n\na\r\n", "it's we'll", "<|endoftext|>", "x<|endoftext|> y", "a\x00b", ".\x1c. \x85", "İ́ ΣΑΣ", "日本 語", "\U0001f600 ᲀ", "1½²", "x" * 50_000, "word " * 5_000, " " * 3_000 + "a"]


def test_encoder_equals_the_library():
    for special in (True, False):
        whole, encode = Tokenizer.from_file(PATH), ByteLevelEncoder(PATH, special)
        whole.encode_special_tokens = not special
        for text in [*ODD, "".join(ODD), *("a" + chr(c) + "1 " + chr(c) + "b" for c in range(1, 0x3000))]:
            assert encode(text).tolist() == whole.encode(text, add_special_tokens=False).ids, repr(text)[:60]
    assert b"".join(token_bytes(PATH)[i] for i in encode("".join(ODD))).decode() == "".join(ODD)


def expected(rows):
    """`doc_id`, `start`, `n_tokens` and checksum of documents with different ids."""
    whole, start, out = Tokenizer.from_file(PATH), 0, []
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, 2]
        out.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    return out


def test_files_read_back(spark, out_dir, docs_of):
    texts = [None, *ODD, *(f"short text {i % 40} of many words {i}" for i in range(300))]
    docs = docs_of(texts).repartition(5)
    files = write_token_files(docs.selectExpr("*", "1 as file", "'x' as tokens"), out_dir, PATH, end=2)
    got = sorted(map(tuple, read_token_files(files).selectExpr("doc_id", "start", "n_tokens", "crc32(tokens)").collect()))
    assert got == expected(enumerate(texts))
    found = [ids.tolist() for r in files.collect() for f in [TokenFile(r.file)] if (ids := f.find(6)) is not None]
    assert found == [[*Tokenizer.from_file(PATH).encode(texts[6], add_special_tokens=False).ids, 2]]
    assert all(TokenFile(r.file).find(10**6) is None for r in files.collect())


def test_repeated_and_missing_ids(spark, out_dir):
    docs = spark.createDataFrame([(None, "a"), (None, None), (3, "b"), (3, "b"), (3, "c d"), (-1, "e")], "doc_id long, text string")
    rows = read_token_files(write_token_files(docs, out_dir, PATH, end=2)).orderBy("start").collect()
    assert [r.doc_id for r in rows] == [None, None, -1, 3, 3, 3]
    assert [r.start for r in rows] == np.cumsum([0, *(r.n_tokens for r in rows)])[:-1].tolist()
    assert read_token_files(write_token_files(docs.where("doc_id > 9"), out_dir, PATH, end=2)).count() == 0


def test_whole_table(spark, sf0001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()]
    assert sorted(map(tuple, document_token_files(spark, sf0001).collect())) == expected(rows)
