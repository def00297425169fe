import hashlib
import os
import random

import pytest
from tokenizers import Tokenizer

from tablewright.llm.bpe import ChunkEncoder, chunks, decode_documents, document_tokens, encode_documents
from tablewright.llm.byte_level import LibraryEncoder, encoder_of


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def path(request):
    return os.path.join(os.environ["TOKENIZER_DIR"], request.param)


def texts():
    rng = random.Random(1)
    parts = ["it's", "The", "naïve", "é", "́x", "12345", "...", "a\x00b", "<|endoftext|>", "<|startoftext|>x", " ", "​", "\x1c", "\x85", "ΣΑΣ", "İ", "日本語", "\U0001f600", "don 't", "  ", "\n", " \n ", "\t", "don", "'t"]
    made = [" ".join(rng.choice(parts) for _ in range(n)) for n in (1, 3, 50, 400, 3000)]
    shared = made[3]
    joined = ["BELEDİYESİ, İ. (İ)", "a\x1c.", ".\x1c. \x1d, b\x1e! \x1f?"]  # marks that join what stands before them
    return [None, "", " ", "  a  b ", "\n\na", *joined, " ".join(joined * 50), *parts, *made, shared + " end", "start " + shared, "word " * 20_000, "x" * 50_000]


def test_same_ids_as_the_whole_text(path):
    whole, encoder = Tokenizer.from_file(path), ChunkEncoder(path, size=60)
    for text in texts():
        want = whole.encode(text or "", add_special_tokens=False).ids
        got = encoder.encode(text)
        assert got.tolist() == want, repr(text)[:80]
        assert encoder.decode(got) == whole.decode(want, skip_special_tokens=False)


def test_quick_encoders_equal_the_library(path):
    whole, encode = Tokenizer.from_file(path), encoder_of(path)
    assert type(encode) is not LibraryEncoder
    every = [f"A{c}1 {c}B {c}{c}'S" for c in map(chr, range(1, 0x10000)) if not "\ud800" <= c <= "\udfff"]
    for at in range(0, len(every), 5000):
        part = every[at : at + 5000]
        for text, want in zip(part, whole.encode_batch_fast(part, add_special_tokens=False), strict=True):
            assert encode(text).tolist() == want.ids, repr(text)


def test_chunks_of_a_shared_passage_are_cut_alike():
    rng = random.Random(2)
    draw = lambda n: " ".join("".join(rng.choices("abcdefg", k=rng.randint(1, 9))) for _ in range(n))
    passage = draw(2000)
    one, two = (chunks(draw(50) + " " + passage + " " + draw(70), 200) for _ in range(2))
    assert len(set(one) & set(two)) > 20
    assert "".join(one).count(passage) == 1


def test_tables(spark, sf0001, docs_of, path):
    docs = docs_of(texts()).selectExpr("*", "'x' as token_ids", "1 as decoded")
    whole = Tokenizer.from_file(path)
    for r in decode_documents(encode_documents(docs, path), path).collect():
        want = whole.encode(r.text or "", add_special_tokens=False).ids
        assert (r.token_ids, r.decoded) == (want, whole.decode(want, skip_special_tokens=False))


def test_digests(spark, sf0001):
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    text = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    for r in document_tokens(spark, sf0001).collect():
        ids = whole.encode(text[r.doc_id], add_special_tokens=False).ids
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(whole.decode(ids, skip_special_tokens=False).encode()).hexdigest()
