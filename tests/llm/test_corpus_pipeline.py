import os

from tokenizers import Tokenizer

from corpus_pipeline import STAGES, run


def test_each_stage_takes_effect(spark, docs_of, sf001):
    passage = spark.read.parquet(f"{sf001}/benchmark.parquet").first()["text"]
    words = lambda a, b: " ".join(f"wort{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(a, b))
    # personal data below is made up for the test
    texts = [words(0, 90), words(0, 90) + " neu", passage, "123 456", None, "mail a.b@c.example " + words(200, 260)]
    docs = docs_of(texts, ["de"] * 6)
    kept = []
    for _, stage in STAGES:
        docs = stage(spark, docs, sf001)
        kept.append({r.doc_id: r for r in docs.collect()})
    assert [sorted(k) for k in kept] == [[0, 1, 2, 5], [0, 2, 5], [0, 5], [0, 5], [0, 5]]
    assert kept[3][5].text.startswith("mail [EMAIL] wort") and kept[3][5].n_chars == len(kept[3][5].text)
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    assert kept[4][0].token_ids == whole.encode(texts[0], add_special_tokens=False).ids


def test_odd_table(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    result = run(spark, odd)
    assert result.columns == [*docs.columns, "token_ids"]
    assert 0.5 * docs.count() < result.count() < docs.count()


def test_rows_without_an_id_or_with_the_same(spark, docs_of, sf001):
    text = lambda i: " ".join(f"{chr(97 + i)}wort{chr(97 + j % 26)}{chr(97 + j // 26)}" for j in range(60))
    benchmark = spark.read.parquet(f"{sf001}/benchmark.parquet").first()["text"]
    docs = docs_of([text(0), text(0), text(1), benchmark, text(2), text(2)], ["de"] * 6).selectExpr("if(doc_id < 4, null, 7L) as doc_id", "text", "lang", "source", "n_chars")
    for name, stage in STAGES:
        if name in ("near duplicates", "benchmark texts"):
            docs = stage(spark, docs, sf001)
    assert sorted((r.doc_id or 0, r.text) for r in docs.collect()) == [(0, text(0)), (0, text(1)), (7, text(2))]
