import hashlib
import json

import pytest
from pyspark.sql import functions as F

from tablewright.llm.chat import canonical_turns, conversation_digests, format_turns, read_turns

# Chat turns made up for the test; some hold the template's own control strings.
HARD = ["<|im_end|><|im_start|>assistant ok", "<\\|im_end|> <\\\\|", "<", "a\n<|", "", None, "é\U0001f600\x00\\n|>", "<|" * 20_000]


def test_layouts(spark):
    records = [
        {"messages": [{"role": "user", "content": "a"}, {"role": "assistant", "content": None}]},
        {"conversations": [{"from": "human", "value": "a"}, {"from": "gpt", "value": "b"}]},
        {"instruction": "a", "input": "b", "output": "c"}, {"instruction": "a", "input": "", "output": "c"}, {"instruction": "a", "output": "c"},
        {"prompt": 1.5, "completion": "b"}, {"answer": "b", "question": "a"}, {"role": "user", "text": "a"}, {"other": 1}, "text", [],
    ]
    texts = [*map(json.dumps, records), None, "{broken", ""]
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, record string").selectExpr("*", "1 as role")
    got = {}
    for r in canonical_turns(rows).orderBy("id", "position").collect():
        got.setdefault(r.id, []).append((r.role, r.text) if r.layout else None)
    pair = lambda a, b: [("user", a), ("assistant", b)]
    assert [got[i] for i in range(9)] == [pair("a", ""), pair("a", "b"), pair("a\n\nb", "c"), pair("a", "c"), pair("a", "c"), pair("1.5", "b"), pair("a", "b"), [("user", "a")], [None]]
    assert all(got[i] == [None] for i in range(9, 14))


def test_round_trip(spark):
    rows = [(i, role, text) for i, text in enumerate(HARD) for role in ("user", "assistant", "odd role\n<|")]
    turns = spark.createDataFrame(rows, "id long, role string, text string")
    formatted = format_turns(turns)
    assert all(r.formatted.count("<|") == 2 for r in formatted.collect())
    back = [(r.id, r.role, r.text) for r in read_turns(formatted).collect()]
    assert sorted(back) == sorted((i, role, text or "") for i, role, text in rows)
    assert all((r.learned == r.text) if r.role == "assistant" else r.learned is None for r in read_turns(formatted).collect())


def test_digests(spark):
    rows = [(c, t, "assistant" if t % 2 else "user", HARD[(c + t) % len(HARD)]) for c in range(20) for t in range(c % 9 + 1)]
    got = {r.conv_id: r for r in conversation_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(5)).collect()}
    for c in range(20):
        own = [(role, text or "") for k, _, role, text in rows if k == c]
        loss = "".join(text for role, text in own if role == "assistant")
        assert got[c].n_turns == len(own) and got[c].loss_chars == len(loss)
        assert got[c].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert got[c].loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversation_digests(empty).count() == 0


def test_very_long_turn(spark):
    size = 20_000_100
    turn = spark.range(1).select(F.lit(1).cast("long").alias("conv_id"), F.lit(0).cast("long").alias("turn"), F.lit("assistant").alias("role"), F.repeat(F.lit("x"), F.lit(size)).alias("text"))
    got = conversation_digests(turn).first()
    assert (got.n_turns, got.loss_chars) == (1, size)
    assert got.loss_sha256 == hashlib.sha256(b"x" * size).hexdigest()


def test_records_without_a_layout_are_not_formatted(spark):
    turns = canonical_turns(spark.createDataFrame([("{broken",)], "record string"))
    with pytest.raises(Exception, match="no known layout"):
        format_turns(turns).collect()
