import hashlib
import random
import re

from tablewright.llm.decontaminate import find_benchmark_passages, judge_contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(texts, items):
    out = set()
    for doc_id, text in enumerate(texts):
        own, hit, found = words(text), set(), set()
        for item_id, item in items:
            w = words(item)
            for at in range(max(1, len(w) - 12) if w else 0):
                part = w[at : at + 13]
                for i in range(len(own) - len(part) + 1):
                    if own[i : i + len(part)] == part:
                        hit |= set(range(i, i + len(part)))
                        found.add(str(item_id))
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        out.add((doc_id, len(own), len(hit), len(found), digest, bool(hit) and 20 * len(hit) >= len(own)))
    return out


def test_equals_brute_force(spark, docs_of):
    rng = random.Random(3)
    vocabulary = ["Ab", "ab", "é", "x1", "zz", "Ω", "k", "m", "n9", "OK"]
    draw = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    items = [(i, rng.choice([" ", ", ", "\n"]).join(draw(rng.choice([1, 2, 5, 13, 14, 40])) + [f"u{i}"])) for i in range(12)]
    items += [(12, None), (13, "?!"), (10, items[10][1]), (2, "again " * 14)]
    texts = [None, "", "--", "again " * 30] + [" ".join(draw(30)) for _ in range(5)]
    for _ in range(40):
        item = rng.choice(items[:12])[1]
        texts.append("; ".join(draw(rng.randint(0, 60))) + " " + item.upper().replace("É", "é") + "- " + " ".join(draw(rng.randint(0, 300))))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    want = expected(texts, items)
    for chars in (1_000_000, 300):
        found = find_benchmark_passages(docs_of(texts), benchmark, chars=chars)
        assert {tuple(r) for r in judge_contamination(found).collect()} == want
    for row in found.collect():
        for s in row.spans:
            assert words(texts[row.doc_id][s.start : s.end]) == words(texts[row.doc_id])[s.first_word : s.last_word + 1]


def test_empty_benchmark(spark, docs_of):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    rows = judge_contamination(find_benchmark_passages(docs_of(["a b", None]), benchmark)).collect()
    assert [(r.n_words, r.n_hit, r.contaminated) for r in sorted(rows)] == [(2, 0, False), (0, 0, False)]


def test_rows_that_share_an_id_in_several_scans(spark):
    draw = lambda a: " ".join(f"word{i}" for i in range(a, a + 40))
    benchmark = spark.createDataFrame([(str(a), draw(a)) for a in range(0, 400, 40)], "item_id string, text string")
    docs = spark.createDataFrame([(1, draw(0)), (1, draw(0)), (1, "more " + draw(40)), (None, draw(80)), (None, "other")], "doc_id long, text string")
    found = lambda chars: sorted((str(r.doc_id), r.n_words, sorted(map(str, r.spans))) for r in find_benchmark_passages(docs, benchmark, chars=chars).collect())
    assert found(500) == found(10**6)
    assert len(found(500)) == 5
