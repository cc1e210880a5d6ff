"""Pattern matches with their places in a text, as column expressions.

A span is a struct (rank, start, stop, kind, found, before). Places count code
points and ``stop`` is exclusive; ``rank`` orders the kinds.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<rank:int,start:int,stop:int,kind:string,found:string,before:string>"
NEARBY = 40   # characters kept of the text before a span
CHUNK = 256   # spans that are appended to one array; longer ones are put together


def no_spans() -> Column:
    return F.array().cast(f"array<{SPAN}>")


def _chunks(items: Column) -> Column:
    """Numbers of the chunks of ``items``, from 0; none for an empty array."""
    return F.when(F.size(items) == 0, F.array().cast("array<int>")).otherwise(
        F.sequence(F.lit(0), F.floor((F.size(items) - 1) / CHUNK).cast("int")))


def _named(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def matches(text: Column, pattern: str, kind: str, rank: int, only_if: Column,
            valid: Callable[[Column], Column]) -> Column:
    """Leftmost non-overlapping matches of ``pattern`` that are ``valid``, each
    with the ``NEARBY`` characters before it.

    ``only_if`` is a cheap test that every text with a match passes. Splitting
    at the pattern gives the text between matches, so running lengths of gaps
    and matches give the places. Appending copies an array, so spans are
    gathered in chunks: work grows with the matches, not with their square."""
    pairs = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                       lambda gap, found: F.struct(gap.alias("gap"), found.alias("found")))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("tail"), no_spans().alias("spans"))

    def step(state: Column, pair: Column) -> Column:
        begins = state["at"] + F.length(pair["gap"])
        found = F.coalesce(pair["found"], F.lit(""))
        ends = begins + F.length(found)
        span = F.struct(F.lit(rank).alias("rank"), begins.alias("start"), ends.alias("stop"),
                        F.lit(kind).alias("kind"), pair["found"].alias("found"),
                        F.right(F.concat(state["tail"], pair["gap"]), F.lit(NEARBY)).alias("before"))
        return F.struct(ends.alias("at"), F.right(F.concat(state["tail"], pair["gap"], found), F.lit(NEARBY)).alias("tail"),
                        F.when(pair["found"].isNotNull() & F.coalesce(valid(pair["found"]), F.lit(False)),
                               F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    def next_chunk(done: Column, held: Column) -> Column:
        last = F.element_at(done, -1)
        return F.concat(done, F.array(F.aggregate(
            held, F.struct(last["at"].alias("at"), last["tail"].alias("tail"), no_spans().alias("spans")), step)))

    chunks = F.aggregate(
        _named(pairs, lambda held: F.transform(_chunks(held), lambda n: F.slice(held, n * CHUNK + 1, CHUNK))),
        F.array(start), next_chunk)
    return F.when(only_if, F.flatten(F.transform(chunks, lambda c: c["spans"]))).otherwise(no_spans())


def apart_from(spans: Column, others: Column) -> Column:
    """``spans`` (by start) that share no character with one of ``others``. Each
    chunk looks only at those of ``others`` in its own part of the text."""
    def overlap(a: Column, b: Column) -> Column:
        return (a["start"] < b["stop"]) & (b["start"] < a["stop"])

    def kept(chunk: Column) -> Column:
        whole = F.struct(F.element_at(chunk, 1)["start"].alias("start"), F.element_at(chunk, -1)["stop"].alias("stop"))
        near = _named(whole, lambda part: F.filter(others, lambda o: overlap(o, part)))
        return _named(near, lambda held: F.filter(chunk, lambda s: ~F.exists(held, lambda o: overlap(o, s))))

    return F.flatten(F.transform(F.transform(_chunks(spans), lambda n: F.slice(spans, n * CHUNK + 1, CHUNK)), kept))


def count_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def joined(spans: Column, by_start: bool = False) -> Column:
    """``kind:start:stop`` of all spans, comma-joined: by kind, then start, or
    with ``by_start`` the other way round."""
    if by_start:
        spans = F.transform(spans, lambda s: F.struct(s["start"], s["rank"], s["stop"], s["kind"]))
    return F.concat_ws(",", F.transform(
        F.array_sort(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])))
