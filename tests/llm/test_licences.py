from tablewright.llm.licences import KNOWN_TEXTS, canonical, document_licences, find_licences, known_licences


def test_canonical_form():
    assert canonical("Copyright (c) 2020 Some One\n\nThe  LICENCE, “as-is”.") == "the license as is"
    assert canonical("This is about copyright law.") == "this is about copyright law"


def test_whole_texts_and_lines(spark, docs_of):
    known = spark.createDataFrame(list(KNOWN_TEXTS), "licence string, text string")
    mit, notice = KNOWN_TEXTS[0][1], "Released under the MIT License."
    texts = [
        "Copyright © 2019 A. Writer (made up)\n\n" + mit.upper().replace("\n", "\r\n  "), mit + " Really.", notice.replace("License", "licence") + "\nMore.\nlicensed under CC-BY 4.0",
        None, "", "?!\n\n", notice, "word " * 50_000, mit[:-20],
    ]
    got = {r.doc_id: (r.licence, r.notices) for r in find_licences(docs_of(texts), known).collect()}
    assert got == {0: ("MIT", []), 1: (None, []), 2: (None, ["CC-BY-4.0", "MIT"]), 3: (None, []), 4: (None, []), 5: (None, []), 6: ("MIT", ["MIT"]), 7: (None, []), 8: (None, [])}
    nothing = find_licences(docs_of(texts), known.where("licence = 'x'")).collect()
    assert len(nothing) == len(texts) and all(r.licence is None for r in nothing)


def test_rows_that_share_an_id(spark):
    notice = "Released under the MIT License."
    rows = [(1, notice), (1, notice), (1, "made up"), (None, notice + "\nMore."), (None, None), (None, "")]
    found = find_licences(spark.createDataFrame(rows, "doc_id long, text string"), known_licences(spark)).collect()
    assert sorted((r.doc_id or 0, r.licence or "", r.notices) for r in found) == [
        (0, "", []), (0, "", []), (0, "", ["MIT"]), (1, "", []), (1, "MIT", ["MIT"]), (1, "MIT", ["MIT"])]


def test_long_lines(spark, docs_of):
    mit, notice = " ".join(KNOWN_TEXTS[0][1].split()), "Released under the MIT License."
    texts = [f"A made up page.\n{mit}\nMore.", f"Words.\n{'=' * 200} {notice} {'=' * 200}"]
    assert [r.notices for r in find_licences(docs_of(texts), known_licences(spark)).collect()] == [["MIT"]] * 2


def test_full_texts(spark, docs_of):
    known = known_licences(spark).where("length(text) > 500").collect()
    assert {r.licence for r in known} >= {"Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "CC0-1.0"}
    found = find_licences(docs_of(["Copyright (c) 2020 A. Writer (made up)\n\n" + r.text.upper() for r in known]), known_licences(spark))
    assert {r.doc_id: r.licence for r in found.collect()} == {i: r.licence for i, r in enumerate(known)}


def test_canonical_form_is_that_of_the_lines(spark, sf0001):
    texts = [r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()]
    for text in [*texts, "©\n\n (c) 2020 x\nΣΑΣ\nword", *(t for _, t in KNOWN_TEXTS)]:
        assert canonical(text) == " ".join(filter(None, map(canonical, text.split("\n"))))


def test_notices_of_the_corpus(spark, sf001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    found = document_licences(spark, sf001).collect()
    assert len(found) == len(texts)
    with_mit = {i for i, t in texts.items() if "Released under the MIT License." in t.split("\n")}
    assert with_mit and {r.doc_id for r in found if "MIT" in r.notices} >= with_mit
