import hashlib
import os
import random
from collections import Counter

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from tablewright.llm import alignment
from tablewright.llm.alignment import align_documents, alignment_statistics, document_alignment, group_tokens
from tablewright.llm.byte_level import token_bytes

A, B = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def expected(texts):
    """Each text's row, token by token, without the `doc_id`."""
    whole, model, spelled = Tokenizer.from_file(A), sentencepiece.SentencePieceProcessor(model_file=B), token_bytes(A)
    whole.encode_special_tokens = True

    def piece(i):
        p = model.id_to_piece(i)
        return bytes([int(p[3:5], 16)]) if len(p) == 6 and p.startswith("<0x") else p.replace("▁", " ").encode()

    def ends(ids, of):
        at, out = 0, {}
        for k, i in enumerate(ids):
            at += len(of(i))
            out[at] = k + 1
        return out

    found, counts = [], Counter()
    for text in texts:
        a = whole.encode(" " + text, add_special_tokens=False).ids if text else []
        b = model.encode(text) if text else []
        if not text or {b"".join(map(spelled.__getitem__, a)), b"".join(map(piece, b))} != {(" " + text).encode()}:
            found.append(([], [], [], []))
            continue
        ends_a, ends_b, x, y, groups, links = ends(a, spelled.__getitem__), ends(b, piece), 0, 0, [], []
        for end in sorted(ends_a.keys() & ends_b.keys()):
            groups.append(",".join(map(str, a[x : ends_a[end]])) + "|" + ",".join(map(str, b[y : ends_b[end]])))
            x, y = ends_a[end], ends_b[end]
            links.append((a[x - 1], b[y - 1]))
        counts.update(links)
        found.append((a, b, groups, links))
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    digest = lambda groups: hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
    return [(len(a), len(b), len(g), len(links), sum(counts[p] == highest[p[1]] for p in links), sum(counts[p] for p in links), digest(g)) for a, b, g, links in found]


#: Made-up texts, some of which a side doesn't spell exactly.
TEXTS = [None, "", " ", "a", "  two  blanks ", "line\n\nbreak\t", "▁", "x▁y", "<s> </s> <unk> <0x41>", "<|endoftext|>", "a\x00b", "ﬁ ½ Å", "naïve İstanbul", "日本語のテキスト", "\U0001f600\U0001f600", "unbelievably " * 3_000, "x" * 3_000]


def test_groups_by_pointers():
    rng = random.Random(3)
    for n in (1, 2, 5, 30, 200):
        for _ in range(20):
            a, b = (sorted({n, *(rng.randint(1, n) for _ in range(rng.randint(0, n)))}) for _ in range(2))
            cuts = sorted(set(a) & set(b))
            got = group_tokens(np.array(a), np.array(b))
            assert [g.tolist() for g in got] == [[sum(c < end for c in cuts) for end in side] for side in (a, b)]


def test_statistics_equal_token_by_token(spark, docs_of, monkeypatch):
    rng = random.Random(1)
    texts = TEXTS + [" ".join(rng.choice(["tokenizer", "align", "Grün", "it's", "1234", "данные", "..."]) for _ in range(rng.randint(1, 60))) for _ in range(150)]
    docs = docs_of(texts).selectExpr("*", "1 as n_a", "'x' as block").repartition(4)
    got = sorted(map(tuple, alignment_statistics(docs, A, B).collect()))
    assert got == [(i, *row) for i, row in enumerate(expected(texts))]
    assert alignment_statistics(docs.where("doc_id < 0"), A, B).count() == 0


def test_aligned_tokens(docs_of):
    rows = align_documents(docs_of(TEXTS).selectExpr("*", "0 as tokens_a"), A, B).orderBy("doc_id").collect()
    for r, want in zip(rows, expected(TEXTS), strict=True):
        assert (len(r.tokens_a), len(r.tokens_b), len({*r.groups_a})) == want[:3]
        assert {*r.groups_a} == {*r.groups_b} == {*range(want[2])}


def test_whole_table(spark, sf0001):
    texts = dict(map(tuple, spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()))
    want = dict(zip(texts, expected(texts.values()), strict=True))
    assert {r.doc_id: tuple(r)[1:] for r in document_alignment(spark, sf0001).collect()} == want
