"""Character spans found by regular expressions, as column expressions.

A span is ``(kind, start, end, value)``: offsets are code points, ``end`` exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<kind:string,start:int,end:int,value:string>>"


def no_spans() -> Column:
    return F.expr(f"cast(array() as {SPANS})")


def find_spans(text: Column, kind: str, pattern: str | Column) -> Column:
    """Leftmost non-overlapping matches of ``pattern``, in text order.

    Spark's functions return matches without their places. Splitting the text at
    the same pattern gives the stretches between the matches, so their lengths
    add up to the offsets. A null text has no spans.
    """
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    pieces = F.zip_with(
        F.split(text, pattern, -1),
        F.regexp_extract_all(text, pattern, F.lit(0)),
        lambda gap, value: F.struct(
            F.length(gap).alias("gap"), F.length(value).alias("length"), value.alias("value")
        ),
    )

    def extend(state: Column, piece: Column) -> Column:
        start = state["at"] + piece["gap"]
        end = start + piece["length"]
        span = F.struct(
            F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), piece["value"].alias("value")
        )
        return F.struct(end.alias("at"), F.array_append(state["spans"], span).alias("spans"))

    matched = F.filter(pieces, lambda piece: piece["value"].isNotNull())
    start = F.struct(F.lit(0).alias("at"), no_spans().alias("spans"))
    spans = F.aggregate(matched, start, extend, lambda state: state["spans"])
    return F.when(F.rlike(text, pattern), spans).otherwise(no_spans())


def listed(spans: Column) -> Column:
    """``kind:start:end`` of every span, comma-joined."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def replace_spans(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in brackets, such as ``[email]``.

    Spans of kind ``removed`` leave nothing behind. Spans may overlap; what an earlier
    span covers is not repeated.
    """

    def extend(state: Column, span: Column) -> Column:
        label = F.concat(
            F.substring(text, state["at"] + 1, span["start"] - state["at"]),
            F.when(span["kind"] == "removed", "").otherwise(F.concat(F.lit("["), span["kind"], F.lit("]"))),
        )
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.when(span["start"] >= state["at"], F.concat(state["text"], label))
            .otherwise(state["text"]).alias("text"),
        )

    ordered = F.array_sort(F.transform(
        spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))
    ))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    replaced = F.aggregate(
        ordered, start, extend,
        lambda state: F.concat(state["text"], F.substring(text, state["at"] + 1, F.length(text))),
    )
    return F.when(F.size(spans) > 0, replaced).otherwise(text)
