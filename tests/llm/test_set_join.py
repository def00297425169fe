import random

from tablewright.llm.set_join import similar_document_groups


def expected(texts):
    lower = lambda t: "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t or "")
    sets = []
    for t in texts:
        for space in "\t\n\x0b\x0c\r":
            t = (t or "").replace(space, " ")
        words = [w for w in lower(t).split(" ") if w]
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    part = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b) and part[i] != part[j]:
                old, new = max(part[i], part[j]), min(part[i], part[j])
                part = [new if p == old else p for p in part]
    return {(i, len(s), p) for i, (s, p) in enumerate(zip(sets, part, strict=True))}


def test_groups_equal_brute_force(docs_of):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    draw = lambda n: [rng.choice(words) for _ in range(n)]
    passage, texts = draw(40), [None, "", " \n\t", "one", "ONE", "one two", "é è x", "a b c d e", "a b c d e f"]
    for _ in range(12):
        base = draw(rng.randint(20, 200))
        for _ in range(rng.randint(1, 12)):
            copy = list(base)
            for _ in range(rng.randint(0, len(base) // 25)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(rng.choice([" ", "\n", "  "]).join(copy))
    base = draw(150)
    for _ in range(60):
        copy = list(base)
        for _ in range(rng.randint(0, 5)):
            copy[rng.randrange(len(copy))] = rng.choice(words)
        texts.append(" ".join(copy))
    texts += [" ".join(draw(30) + passage + draw(10)) for _ in range(40)] + texts[20:30] + ["long " * 30_000]
    got = similar_document_groups(docs_of(texts))
    assert got.columns == ["doc_id", "n_shingles", "component_id"]
    assert {tuple(r) for r in got.collect()} == expected(texts)


def test_empty_table(docs_of):
    assert similar_document_groups(docs_of(["x"]).where("doc_id < 0")).count() == 0
