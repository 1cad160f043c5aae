"""Pattern matches with their places in the text, as Spark column expressions.

A span is a struct of kind, start, end and value; places count code points, the end is
exclusive. All functions work inside one row, so finding spans never shuffles texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPAN_TYPE = "array<struct<kind:string,start:int,end:int,value:string>>"


def no_spans() -> Column:
    """An empty array of spans."""
    return F.array().cast(SPAN_TYPE)


def add_matches(rows: DataFrame, text: str, into: str, kind: str, pattern: str, hint: str | None = None) -> DataFrame:
    """Add column ``into``: the leftmost non-overlapping matches of ``pattern`` in column ``text``.

    The text between matches comes from splitting at the same pattern, so a match starts
    where the lengths of all earlier pieces and matches add up to. ``hint`` is a string that
    every match holds; texts without it are not searched. ``pattern`` never matches nothing.
    """
    empty = F.array().cast("array<string>")
    column, expression = F.col(text), F.lit(pattern)
    search = F.contains(column, F.lit(hint)) if hint else column.rlike(pattern)
    values = F.when(search, F.regexp_extract_all(column, expression, F.lit(0))).otherwise(empty)
    found, between = f"{into}_values", f"{into}_between"
    place = lambda state, pair: F.struct(
        (state["at"] + F.char_length(pair["gap"]) + F.char_length(pair["value"])).alias("at"),
        F.concat(state["spans"], F.array(F.struct(
            F.lit(kind).alias("kind"), (state["at"] + F.char_length(pair["gap"])).alias("start"),
            (state["at"] + F.char_length(pair["gap"]) + F.char_length(pair["value"])).alias("end"),
            pair["value"].alias("value"))).cast(SPAN_TYPE)).alias("spans"))
    pairs = F.zip_with(F.col(found), F.slice(F.col(between), F.lit(1), F.size(found)),
                       lambda value, gap: F.struct(value.alias("value"), gap.alias("gap")))
    return (rows.withColumn(found, values)
            .withColumn(between, F.when(F.size(found) > 0, F.split(column, pattern, -1)).otherwise(empty))
            .withColumn(into, F.when(F.size(found) > 0, F.aggregate(
                pairs, F.struct(F.lit(0).alias("at"), no_spans().alias("spans")), place, lambda state: state["spans"]))
                .otherwise(no_spans()))
            .drop(found, between))


def overlaps(a: Column, b: Column) -> Column:
    """Whether two spans share a character."""
    return (a["start"] < b["end"]) & (b["start"] < a["end"])


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def ordered(spans: Column, kinds: list[str], by_start: bool) -> Column:
    """Spans by start and then kind (in the order of ``kinds``), or the other way round."""
    place = lambda s: F.array_position(F.array(*map(F.lit, kinds)), s["kind"]).cast("int")
    key = (lambda s: (s["start"], place(s))) if by_start else (lambda s: (place(s), s["start"]))
    keyed = F.transform(spans, lambda s: F.struct(key(s)[0].alias("a"), key(s)[1].alias("b"), s.alias("span")))
    return F.transform(F.array_sort(keyed), lambda x: x["span"])


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in brackets; overlapping spans merge.

    ``spans`` must be ordered by start.
    """
    state = F.aggregate(
        spans, F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts")),
        lambda s, x: F.when(x["end"] <= s["at"], s).otherwise(F.struct(
            x["end"].alias("at"), F.concat(s["parts"], F.when(x["start"] >= s["at"], F.array(
                F.substring(text, s["at"] + 1, x["start"] - s["at"]), F.concat(F.lit("["), x["kind"], F.lit("]"))))
                .otherwise(F.array().cast("array<string>"))).alias("parts"))))
    return F.when(F.size(spans) == 0, text).otherwise(F.concat(
        F.array_join(state["parts"], ""), F.substring(text, state["at"] + 1, F.char_length(text))))
