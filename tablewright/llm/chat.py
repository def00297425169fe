"""Chat formatting of records whose layouts differ.

A record's layout is the set of its nested field paths. Their hash, the fingerprint,
selects a declared mapping that turns the record into turns of a role and a text. A
template then marks each turn. Control strings inside texts are escaped so that reading
the output back gives the same roles and texts.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import VariantType

START, END = "<|im_start|>", "<|im_end|>\n"
TRAINED_ROLE = "assistant"
_TURNS = "array<struct<role:string,text:string>>"


@dataclass(frozen=True)
class Layout:
    """`examples` are records in this layout, one for each set of fields that it may have;
    `turns` is SQL that makes an array of role and text from the variant `record`."""

    name: str
    examples: tuple[str, ...]
    turns: str


def _list(field: str, role: str, text: str) -> str:
    known = "map('human', 'user', 'gpt', 'assistant', 'bot', 'assistant', 'model', 'assistant')"
    return f"transform(variant_get(record, '$.{field}', 'array<struct<{role}:string,{text}:string>>'), m -> struct(coalesce({known}[m.{role}], m.{role}) as role, m.{text} as text))"


def _pair(question: str, answer: str) -> str:
    return f"array(struct('user' as role, {question} as text), struct('assistant' as role, variant_get(record, '$.{answer}', 'string') as text))"


def _field(name: str) -> str:
    return f"variant_get(record, '$.{name}', 'string')"


LAYOUTS = (
    Layout("turn", ('{"role":"","text":""}',), f"array(struct({_field('role')} as role, {_field('text')} as text))"),
    Layout("messages", ('{"messages":[{"role":"","content":""}]}',), _list("messages", "role", "content")),
    Layout("conversations", ('{"conversations":[{"from":"","value":""}]}',), _list("conversations", "from", "value")),
    Layout("instruction", ('{"instruction":"","output":""}', '{"instruction":"","input":"","output":""}'), _pair(f"concat_ws('\\n\\n', {_field('instruction')}, nullif({_field('input')}, ''))", "output")),
    Layout("completion", ('{"prompt":"","completion":""}',), _pair(_field("prompt"), "completion")),
    Layout("response", ('{"prompt":"","response":""}',), _pair(_field("prompt"), "response")),
    Layout("question", ('{"question":"","answer":""}',), _pair(_field("question"), "answer")),
)


def fingerprint(record: Column) -> Column:
    """Hash of a variant's nested field paths, whatever the types of the values."""
    paths = F.regexp_replace(F.schema_of_variant(record), r": (?!OBJECT|ARRAY)[A-Z_]+(\([0-9, ]*\))?", "")
    return F.xxhash64(paths)


def canonical_turns(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """One row per turn: the other columns of `records`, `layout`, `position`, `role`, `text`.

    `records` has a `record`, a variant or JSON text. One that is null, no JSON or in no known
    layout gives one row with null `layout`, `position`, `role` and `text`, so that it can be
    set aside. So does JSON with a string of over 20,000,000 characters, which Spark can't
    parse; a variant may hold longer ones. Missing roles and texts are empty. Columns of these names are replaced."""
    examples = records.sparkSession.createDataFrame([(x.name, e) for x in layouts for e in x.examples], "name string, record string")
    known = examples.select("name", fingerprint(F.parse_json("record")).alias("print")).collect()
    kept = [c for c in records.columns if c not in ("record", "layout", "position", "role", "text")]
    is_variant = isinstance(records.schema["record"].dataType, VariantType)
    parsed = records.select(*kept, (F.col("record") if is_variant else F.try_parse_json("record")).alias("record"))
    name, turns = F.lit(None).cast("string"), F.lit(None).cast(_TURNS)
    for layout in layouts:
        own = F.col("_print").isin(*(r["print"] for r in known if r["name"] == layout.name))
        name = F.when(own, layout.name).otherwise(name)
        turns = F.when(own, F.expr(layout.turns)).otherwise(turns)
    read = parsed.withColumn("_print", fingerprint(F.col("record"))).select(*kept, name.alias("layout"), turns.alias("_turns"))
    rows = read.select(*kept, "layout", F.posexplode_outer("_turns").alias("position", "_turn"))
    filled = lambda field: F.when(F.col("position").isNotNull(), F.coalesce(F.col(f"_turn.{field}"), F.lit(""))).alias(field)
    return rows.select(*kept, "layout", "position", filled("role"), filled("text"))


def format_turns(turns: DataFrame) -> DataFrame:
    """`turns` with `formatted` in place of `role` and `text`, and the range of it that a
    model learns from, `loss_start` to `loss_end` (code points, null but for the assistant's turns).

    The texts of a conversation's turns, joined in order, are its formatted text. Rows with a
    null `layout` hold no turn and stop the job with an error; set them aside before."""
    head = F.concat(F.lit(START), F.url_encode(F.coalesce("role", F.lit(""))), F.lit("\n"))
    if "layout" in turns.columns:
        head = F.when(F.col("layout").isNull(), F.raise_error(F.lit("A record in no known layout can't be formatted"))).otherwise(head)
    body = F.regexp_replace(F.coalesce("text", F.lit("")), r"<(\\*)\|", r"<\\$1|")
    learned = F.col("role") == TRAINED_ROLE
    made = turns.withColumns({"_head": head, "_body": body})
    start = F.length("_head")
    ranges = {"loss_start": F.when(learned, start), "loss_end": F.when(learned, start + F.length("_body"))}
    return made.withColumns({"formatted": F.concat("_head", "_body", F.lit(END)), **ranges}).drop("_head", "_body", "role", "text")


def _unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def read_turns(formatted: DataFrame) -> DataFrame:
    """`formatted` with `role`, `text` and `learned`, the text under the loss mask, read
    from its formatted turns."""
    text = F.col("formatted")
    line = F.instr(text, "\n")
    role = F.url_decode(F.substring(text, F.lit(len(START) + 1), line - len(START) - 1))
    body = F.substring(text, line + 1, F.length(text) - line - len(END))
    learned = F.substring(text, F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start"))
    return formatted.withColumns({"role": role, "text": _unescaped(body), "learned": _unescaped(learned)})


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """Per `conv_id`, counts and digests of the turns read back from `formatted`.

    Turns go by `turn`, nulls first, ties by role and text. Rows of a conversation pass
    through a task one after the other, so its length doesn't matter for the memory."""
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"

    def run(batches):
        open_, state = False, None

        def closed():
            key, n, turns, chars, loss, size = state
            return pa.RecordBatch.from_pylist([{"conv_id": key, "n_turns": n, "turns_sha256": turns.hexdigest(), "loss_chars": chars, "loss_sha256": loss.hexdigest(), "formatted_chars": size}], names)

        names = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
        for batch in batches:
            for row in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text", "learned", "size")), strict=True):
                key, role, text, learned, size = row
                if not open_ or key != state[0]:
                    if open_:
                        yield closed()
                    open_, state = True, [key, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                state[1] += 1
                state[2].update(f"{role}\n{text}\n".encode())
                state[3] += len(learned or "")
                state[4].update((learned or "").encode())
                state[5] += size
        if open_:
            yield closed()

    read = read_turns(formatted).select("conv_id", "turn", "role", "text", "learned", F.length("formatted").alias("size"))
    ordered = read.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.drop("turn").mapInArrow(run, schema)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format the turns of `conversations` (`conv_id`, `turn`, `role`, `text`) and digest
    what reading them back gives."""
    record = F.to_variant_object(F.struct(F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")))
    turns = canonical_turns(conversations.select("conv_id", "turn", record.alias("record")))
    return digest_conversations(format_turns(turns))
