"""Places in a text where patterns match, with built-in functions alone.

A span is a struct of start, kind_no, end and kind: code points from 0, the end
exclusive. Sorted spans therefore come by start and then in the order in which
the kinds are listed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<start:int,kind_no:int,end:int,kind:string>"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Use a value several times, inside of lambdas too, but compute it once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def matches(text: Column, pattern: str) -> Column:
    """Leftmost matches that don't overlap: structs of start, end and found.

    Splitting by the pattern gives the text between the matches, so the lengths
    of both add up to the positions.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    none = F.array().cast("array<struct<start:int,end:int,found:string>>")

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.char_length(pair["gap"])
        end = start + F.char_length(pair["found"])
        match = F.struct(start.alias("start"), end.alias("end"), pair["found"].alias("found"))
        return F.struct(end.alias("at"), F.array_append(state["all"], match).alias("all"))

    def place(words: Column) -> Column:
        pairs = F.arrays_zip(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(words)).alias("gap"), words.alias("found"))
        return F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("all")), add, lambda s: s["all"])

    return F.when(text.rlike(pattern), let(found, place)).otherwise(none)


def spans(text: Column, kind: str, kind_no: int, pattern: str, holds: Callable[[Column], Column] | None = None) -> Column:
    """Matches of one kind whose text passes a test, as spans."""
    found = matches(text, pattern)
    if holds is not None:
        found = F.filter(found, lambda m: holds(m["found"]))
    return F.transform(
        found, lambda m: F.struct(m["start"].alias("start"), F.lit(kind_no).alias("kind_no"), m["end"].alias("end"), F.lit(kind).alias("kind"))
    )


def apart_from(new: Column, old: Column) -> Column:
    """Those of the new spans that overlap none of the old ones."""
    return F.filter(new, lambda s: ~F.exists(old, lambda o: (o["start"] < s["end"]) & (s["start"] < o["end"])))


def listed(found: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def count_of(found: Column, kind: str) -> Column:
    return F.size(F.filter(found, lambda s: s["kind"] == kind)).cast("bigint")


def replaced(text: Column, found: Column) -> Column:
    """The text with each span replaced by its kind in brackets. `found` is
    sorted; where spans overlap, the first one's kind stands for all."""

    def join(state: Column, s: Column) -> Column:
        last = F.element_at(state, -1)
        wider = F.struct(last["start"].alias("start"), last["kind_no"].alias("kind_no"), F.greatest(last["end"], s["end"]).alias("end"), last["kind"].alias("kind"))
        overlaps = (F.size(state) > 0) & (F.get(state, F.size(state) - 1)["end"] > s["start"])
        return F.when(overlaps, F.array_append(F.slice(state, F.lit(1), F.size(state) - 1), wider)).otherwise(F.array_append(state, s))

    def rebuild(merged: Column) -> Column:
        def piece(s: Column, i: Column) -> Column:
            before = F.coalesce(F.get(merged, i - 1)["end"], F.lit(0))
            return F.concat(F.substring(text, before + 1, s["start"] - before), F.lit("["), F.upper(s["kind"]), F.lit("]"))

        last = F.get(merged, F.size(merged) - 1)["end"]
        return F.concat(F.array_join(F.transform(merged, piece), ""), F.substring(text, last + 1, F.char_length(text)))

    merged = F.aggregate(found, F.array().cast(f"array<{SPAN}>"), join)
    return F.when(F.size(found) > 0, let(merged, rebuild)).otherwise(text)
