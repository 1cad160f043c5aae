"""Chat formatting that is proven reversible by parsing its own output.

A turn is written as ``### role: text</turn>`` and a newline. The grammar is regular, so
one pattern parses it deterministically: inside roles and texts a backslash makes the next
character literal, and no control string may stand unescaped. Every turn is first written
as it is and parsed back; if the parser doesn't return exactly the source turn, the writer
escapes control strings, and if that still differs (the text has backslashes of its own),
these too.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: One turn: header with a role, body, end mark.
TURN = re.compile(r"### ((?:[^\\:\n]|\\.)*+): ((?:[^\\<#]|\\.|<(?!/turn>)|#(?!## ))*+)</turn>\n", re.S)
ESCAPED = re.compile(r"\\(.)", re.S)
#: Ever stronger escapes: none, control strings, control strings and backslashes.
ESCAPES = (None, re.compile(r"(?=</turn>|### )"), re.compile(r"(?=</turn>|### |\\)"))
ROLE_ESCAPES = (None, re.compile(r"(?=[:\n])"), re.compile(r"(?=[:\n\\])"))

FORMATTED_SCHEMA = ("conv_id long, formatted string, "
                    "loss_spans array<struct<start: int, end: int>>")


def parse(formatted: str) -> list[tuple[str, str, int, int]] | None:
    """Turns (role, text, start and end of the written text), or None if it isn't in the grammar."""
    turns, at = [], 0
    while at < len(formatted):
        found = TURN.match(formatted, at)
        if not found:
            return None
        turns.append((ESCAPED.sub(r"\1", found[1]), ESCAPED.sub(r"\1", found[2]), *found.span(2)))
        at = found.end()
    return turns


def write_turn(role: str, text: str) -> str:
    """One turn in the weakest escape from which the parser recovers it exactly."""
    for own, other in zip(ROLE_ESCAPES, ESCAPES):
        written = f"### {own.sub(r'\\', role) if own else role}: {other.sub(r'\\', text) if other else text}</turn>\n"
        turns = parse(written)
        if turns and len(turns) == 1 and turns[0][:2] == (role, text):
            return written
    raise ValueError(f"a turn of role {role[:40]!r} can't be written reversibly")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: its formatted text and the spans that carry training loss.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. Rows are ordered by
    turn (null first), then role and text; repeated rows stay repeated turns. Null roles and
    texts are empty, a null conv_id is a conversation of its own. ``loss_spans`` are the code
    points of assistant texts in ``formatted``, end exclusive.
    """
    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conversation in batch.to_pylist():
                formatted = "".join(write_turn(t["role"], t["text"]) for t in conversation["turns"])
                rows.append({"conv_id": conversation["conv_id"], "formatted": formatted,
                             "loss_spans": [{"start": start, "end": end} for role, _, start, end in parse(formatted)
                                            if role == "assistant"]})
            yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("conv_id", pa.int64()), ("formatted", pa.string()),
                        ("loss_spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))])
    empty = F.lit("")
    conversations = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text")))).alias("turns"))
    return conversations.mapInArrow(write, FORMATTED_SCHEMA)


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Turns and loss text read back from ``format_conversations``' output.

    Adds ``turns`` (array of role and text) and ``loss_text``: what lies under the loss mask,
    unescaped, in order.
    """
    @F.arrow_udf("struct<turns: array<struct<role: string, text: string>>, loss_text: string>")
    def read(texts: pa.Array, spans: pa.Array) -> pa.Array:
        kind = pa.struct([("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
                          ("loss_text", pa.string())])
        return pa.array([{
            "turns": [{"role": role, "text": text} for role, text, _, _ in parse(formatted)],
            "loss_text": "".join(ESCAPED.sub(r"\1", formatted[s["start"]:s["end"]]) for s in masked),
        } for formatted, masked in zip(texts.to_pylist(), spans.to_pylist())], kind)

    return formatted.withColumn("_read", read("formatted", "loss_spans")).select(
        *formatted.columns, "_read.turns", "_read.loss_text")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Turns, loss text and length of every formatted conversation, read back from the output."""
    line = F.lit("\n")
    return read_conversations(format_conversations(turns)).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], line, t["text"], line)), ""), 256)
        .alias("turns_sha256"),
        F.char_length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))
