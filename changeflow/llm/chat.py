"""Chat records of different layouts as one training text with a loss mask.

Datasets store conversations as prompts with answers, as instructions with inputs,
as lists of messages, or one row per turn. A record's shape, the nested paths of its
fields, is hashed into a fingerprint, and the fingerprint selects a declarative
mapping to canonical turns of (role, text). The turns are then written with a
template whose control strings are escaped inside texts, so the text can be read
back exactly. Everything runs as column expressions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: Control strings of this template and of other common ones, split after their first character.
CONTROL = r"(<|\[)(\\*)(\|im_start\|>|\|im_sep\|>|\|im_end\|>|\|endoftext\|>|\|eot_id\|>|/?s>|/?INST\]|/?SYS>>)"
ESCAPED = r"(<|\[)\\(\\*)(\|im_start\|>|\|im_sep\|>|\|im_end\|>|\|endoftext\|>|\|eot_id\|>|/?s>|/?INST\]|/?SYS>>)"
TURNS = "array<struct<role:string,text:string>>"


def _turn(role: Column | str, text: Column) -> Column:
    role = F.lit(role) if isinstance(role, str) else role
    return F.struct(F.coalesce(role.cast("string"), F.lit("")).alias("role"), F.coalesce(text.cast("string"), F.lit("")).alias("text"))


def _asked(prompt: Column, extra: Column | None, answer: Column) -> Column:
    """A user turn and an assistant turn; `extra` follows the prompt on a line of its own unless empty."""
    if extra is not None:
        prompt = F.concat_ws("\n", prompt, F.when(F.length(extra) > 0, extra))
    return F.array(_turn("user", prompt), _turn("assistant", answer))


@dataclass(frozen=True)
class Layout:
    """A record layout: its fields, and the canonical turns as an expression over the record.

    Records of a layout with `order` are single turns, to be put in that field's order.
    """

    name: str
    fields: str
    turns: Callable[[Column], Column]
    order: str | None = None


#: Names that datasets give the speakers.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def _named(role: Column) -> Column:
    return F.coalesce(*[F.when(role == k, F.lit(v)) for k, v in ROLES.items()], role)


LAYOUTS = [
    Layout("turn rows", "turn bigint, role string, text string", lambda r: F.array(_turn(r["role"], r["text"])), order="turn"),
    Layout("messages", "messages array<struct<role:string,content:string>>",
           lambda r: F.transform(r["messages"], lambda m: _turn(m["role"], m["content"]))),
    Layout("named messages", "conversations array<struct<`from`:string,value:string>>",
           lambda r: F.transform(r["conversations"], lambda m: _turn(_named(m["from"]), m["value"]))),
    Layout("instruction with input", "instruction string, input string, output string",
           lambda r: _asked(r["instruction"], r["input"], r["output"])),
    Layout("instruction", "instruction string, output string", lambda r: _asked(r["instruction"], None, r["output"])),
    Layout("prompt and completion", "prompt string, completion string", lambda r: _asked(r["prompt"], None, r["completion"])),
    Layout("prompt and response", "prompt string, response string", lambda r: _asked(r["prompt"], None, r["response"])),
    Layout("question and answer", "question string, answer string", lambda r: _asked(r["question"], None, r["answer"])),
]


def shape(kind: DataType) -> str:
    """Nested field paths of a type, sorted, in the notation of Spark's variant schemas without the value types."""
    if isinstance(kind, StructType):
        fields = sorted((f.name, shape(f.dataType)) for f in kind.fields)
        return "OBJECT<" + ", ".join(name + (f": {inner}" if inner else "") for name, inner in fields) + ">"
    if isinstance(kind, ArrayType):
        return f"ARRAY<{shape(kind.elementType)}>"
    return ""


def fingerprint(kind: StructType) -> str:
    return hashlib.sha256(shape(kind).encode()).hexdigest()


@cache
def layouts_by_fingerprint() -> dict[str, Layout]:
    return {fingerprint(StructType.fromDDL(x.fields)): x for x in LAYOUTS}


def layout_of(schema: StructType) -> Layout:
    """The layout whose fingerprint the schema has, leaving out fields that no layout uses.

    A table that mixes the fields of several layouts gets the one with the most fields
    that are all there, the first of equals.
    """
    used = {f.name for x in LAYOUTS for f in StructType.fromDDL(x.fields)}
    exact = layouts_by_fingerprint().get(fingerprint(StructType([f for f in schema if f.name in used])))
    if exact:
        return exact
    there = {shape(StructType([f])) for f in schema}
    fits = [x for x in LAYOUTS if {shape(StructType([f])) for f in StructType.fromDDL(x.fields)} <= there]
    if not fits:
        raise ValueError(f"no chat layout has the fields {', '.join(schema.names)}")
    return max(fits, key=lambda x: len(StructType.fromDDL(x.fields)))


def canonical_turns(records: DataFrame, key: str) -> DataFrame:
    """One row per conversation: `key` and its `turns`, from a table of any known layout.

    Rows of single turns are grouped by `key` in turn order, ties by role and text; a
    conversation is one row of output and must fit in a task. Other layouts give a row
    per record. Null texts and roles are empty; a null list of messages gives no turns.
    """
    layout = layout_of(records.schema)
    record = F.struct(*[F.col(f"`{f.name}`") for f in StructType.fromDDL(layout.fields)])
    turns = F.transform(F.array(record), layout.turns)[0]
    if layout.order:
        rows = records.select(key, F.struct(F.col(layout.order).alias("at"), turns.alias("turns")).alias("part"))
        grouped = rows.groupBy(key).agg(F.sort_array(F.collect_list("part")).alias("parts"))
        return grouped.select(key, F.flatten(F.transform("parts", lambda p: p["turns"])).alias("turns"))
    return records.select(key, F.coalesce(turns, F.array().cast(TURNS)).alias("turns"))


def turns_of_json(record: Column) -> Column:
    """Canonical turns of JSON records that each may have another layout; null for an unknown one or invalid JSON."""
    paths = F.regexp_replace(F.schema_of_variant(F.try_parse_json(record)), r"(: )?\b(?!ARRAY<|OBJECT<)[A-Z]+(\(\d+,\d+\))?(?=[,>])", "")
    found = F.sha2(paths, 256)
    return F.coalesce(*[
        F.when(found == mark, F.transform(F.array(F.from_json(record, x.fields)), x.turns)[0]) for mark, x in layouts_by_fingerprint().items()])


def escape(text: Column) -> Column:
    """`text` with a backslash put into every control string, also into those that already hold some."""
    return F.regexp_replace(text, CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, "$1$2$3")


def format_turns(conversations: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """`conversations` with `formatted`, their text for training, and `loss_spans`, where loss is taken.

    A span gives `start`, the code points before it, and `length`; the spans cover the
    texts of the `learn_from` role without any control string.
    """
    turns = F.transform("turns", lambda t: F.struct(
        t["role"].alias("role"), F.concat(F.lit(START), escape(t["role"]), F.lit(MIDDLE)).alias("head"), escape(t["text"]).alias("text")))
    spans = F.aggregate(
        "_turns", F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans")),
        lambda s, t: F.struct(
            (s["at"] + F.length(t["head"]) + F.length(t["text"]) + len(END)).alias("at"),
            F.when(t["role"] == learn_from, F.concat(s["spans"], F.array(F.struct(
                (s["at"] + F.length(t["head"])).alias("start"), F.length(t["text"]).alias("length"))))).otherwise(s["spans"]).alias("spans")),
        lambda s: s["spans"])
    return (conversations.withColumn("_turns", turns)
            .withColumn("formatted", F.concat_ws("", F.transform("_turns", lambda t: F.concat(t["head"], t["text"], F.lit(END)))))
            .withColumn("loss_spans", spans).drop("_turns"))


def read_turns(formatted: Column) -> Column:
    """The turns a formatted text was made from."""
    parts = F.filter(F.split(formatted, r"<\|im_end\|>"), lambda p: p != "")
    pairs = F.transform(parts, lambda p: F.split(F.substr(p, F.lit(len(START) + 1)), r"<\|im_sep\|>"))
    return F.transform(pairs, lambda p: F.struct(unescape(p[0]).alias("role"), unescape(p[1]).alias("text")))


def loss_text(formatted: Column, spans: Column) -> Column:
    """The text under the loss mask, unescaped, its spans joined without anything between them."""
    return F.concat_ws("", F.transform(spans, lambda s: unescape(F.substr(formatted, s["start"] + 1, s["length"]))))


def conversation_digests(records: DataFrame, key: str = "conv_id") -> DataFrame:
    """Format every conversation and describe what can be read back from the result.

    `turns_sha256` covers role, newline, text, newline of each turn, and `loss_sha256` the text under the loss mask.
    """
    made = format_turns(canonical_turns(records, key)).withColumn("back", read_turns(F.col("formatted")))
    learnt = loss_text(F.col("formatted"), F.col("loss_spans"))
    whole = F.concat_ws("", F.transform("back", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))))
    return made.withColumn("learnt", learnt).select(
        key, F.size("back").cast("bigint").alias("n_turns"), F.sha2(whole, 256).alias("turns_sha256"),
        F.length("learnt").cast("bigint").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"))
