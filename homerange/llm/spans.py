"""Find pattern matches with their positions, combine them and cut them out, as native column expressions.

A span is struct(start, end, value): code points from 0, the end exclusive. Labelled spans are
struct(start, rank, end, kind): they sort by start and then by the order in which their kinds are listed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, functions as F

SPANS = "array<struct<start:int,end:int,value:string>>"
#: Matches placed in one go. Every step of an aggregate copies what it has gathered, so that must stay small.
BLOCK = 256
LABELLED = "array<struct<start:int,rank:int,end:int,kind:string>>"


def find_spans(text: Column, pattern: str, hint: Column) -> Column:
    """Leftmost non-overlapping matches of `pattern`; `hint` is a cheap test that every text with a match passes.

    The text between the matches gives their positions.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("value"))

    def add(seen: Column, piece: Column) -> Column:
        start = seen["at"] + F.length(piece["gap"])
        end = start + F.coalesce(F.length(piece["value"]), F.lit(0))
        span = F.struct(start.alias("start"), end.alias("end"), piece["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(seen["spans"], F.array(span).cast(SPANS)).alias("spans"))

    def add_block(seen: Column, block: Column) -> Column:
        start = F.struct(seen["at"].alias("at"), F.array().cast(SPANS).alias("spans"))
        joined = lambda placed: F.struct(placed["at"].alias("at"), F.concat(seen["spans"], placed["spans"]).alias("spans"))
        return F.aggregate(block, start, add, joined)

    def place(pieces: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.size(pieces), F.lit(BLOCK))
        none = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))
        return F.aggregate(F.transform(firsts, lambda first: F.slice(pieces, first, BLOCK)), none, add_block)["spans"]

    # As a lambda's argument, the pieces are found only once.
    spans = F.transform(F.array(pieces), place)[0]
    return F.when(hint, F.filter(spans, lambda span: span["value"].isNotNull())).otherwise(F.array().cast(SPANS))


def _labeller(rank: int, kind: str) -> Callable[[Column], Column]:
    return lambda span: F.struct(
        span["start"].alias("start"), F.lit(rank).alias("rank"), span["end"].alias("end"), F.lit(kind).alias("kind")
    )


def labelled(kinds: dict[str, Column]) -> Column:
    """All spans of the named array columns in one sorted array of labelled spans."""
    parts = [F.transform(spans, _labeller(i, kind)).cast(LABELLED) for i, (kind, spans) in enumerate(kinds.items())]
    return F.sort_array(F.concat(*parts))


def listing(spans: Column) -> Column:
    """Labelled spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def overlaps(spans: Column, start: Column, end: Column) -> Column:
    return F.exists(spans, lambda span: (span["start"] < end) & (start < span["end"]))


def mask(text: Column, spans: Column) -> Column:
    """The text with each labelled span replaced by its kind in brackets; overlapping spans become one."""

    def cut(seen: Column, span: Column) -> Column:
        gap = F.substring(text, seen["at"] + 1, span["start"] - seen["at"])
        tagged = F.concat(seen["out"], gap, F.lit("["), F.upper(span["kind"]), F.lit("]"))
        out = F.when(span["start"] >= seen["at"], tagged).otherwise(seen["out"])
        return F.struct(F.greatest(seen["at"], span["end"]).alias("at"), out.alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def rest(seen: Column) -> Column:
        return F.concat(seen["out"], F.substring(text, seen["at"] + 1, F.length(text)))

    return F.when(F.size(spans) > 0, F.aggregate(spans, start, cut, rest)).otherwise(text)
