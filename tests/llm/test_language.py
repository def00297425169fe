from collections import Counter

from tablewright.llm.language import document_languages, identify_languages, language_profiles, ngram_counts


def unpack(code):
    return "".join(chr(c) if (c := code >> shift & (1 << 21) - 1) else "_" for shift in (42, 21, 0)).lstrip("_") if code >> 42 else code


def test_ngrams_of_a_short_text():
    codes, counts = ngram_counts("Ab, a1!")
    one = lambda *chars: sum(c << 21 * i for i, c in enumerate(reversed(chars)))
    a, b = ord("a"), ord("b")
    expected = Counter([one(a), one(b), one(a)] + [one(0, a), one(a, b), one(b, 0), one(0, a), one(a, 0)] + [one(0, a, b), one(a, b, 0), one(0, a, 0)])
    # the blank before a word has no code of its own, so "_a" and "a" share one
    assert dict(zip(codes.tolist(), counts.tolist(), strict=True)) == dict(expected)


def test_held_out_accuracy(spark, sf001):
    found = document_languages(spark, sf001)
    truth = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    rows = found.join(truth, "doc_id").where("held_out").collect()
    assert len(rows) > 100
    assert sum(r.lang == r.lang_pred for r in rows) / len(rows) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_rows(docs_of):
    docs = docs_of(["the cat and the dog", "der hund und die katze", None, "", "123 !?", "the cat", "der hund " * 20_000], ["en", "de", None, "en", None, None, None])
    clashing = docs.selectExpr("*", "'x' as lang_pred", "1 as score")
    got = {r.doc_id: r for r in identify_languages(clashing, language_profiles(docs)).collect()}
    assert [got[i].lang_pred for i in range(7)] == ["en", "de", "und", "und", "und", "en", "de"]
    assert got[2].score == 0
    nothing = language_profiles(docs.where("doc_id < 0"))
    assert {r.lang_pred for r in identify_languages(docs, nothing).collect()} == {"und"}
