"""Positions of regular-expression matches, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "array<struct<start:int,end:int,value:string,before:string>>"


def match_spans(text: Column, pattern: str | Column) -> Column:
    """All non-overlapping matches of ``pattern`` with start and end in code points.

    ``before`` is the text between the previous match and this one. The
    matches come from one pass, the lengths of the gaps from a second one that
    splits the text at the same matches. No match, or a null text, gives an
    empty array.
    """
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    found, gaps = F.regexp_extract_all(text, pattern, F.lit(0)), F.split(text, pattern, -1)
    parts = F.transform(found, lambda v, i: F.struct(v.alias("value"), F.get(gaps, i).alias("before")))

    def step(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["before"])
        end = start + F.length(part["value"])
        span = F.struct(start.alias("start"), end.alias("end"), part["value"].alias("value"), part["before"].alias("before"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    nothing = F.array().cast(SPAN)
    spans = F.aggregate(parts, F.struct(F.lit(0).alias("at"), nothing.alias("spans")), step, lambda done: done["spans"])
    return F.coalesce(spans, nothing)
