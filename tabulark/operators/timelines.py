"""Joins of moments with spans of time.

Spans are cut at the edges of time cells as long as an average span, so a
moment meets only the spans of its own cell and cutting adds about two pieces
per span, whatever the data. Both sides are then joined by key and cell with
exact bounds. Spark broadcasts the spans where they are few; otherwise rows
are spread by cell as well as by key.

Times are compared in microseconds, the resolution of timestamps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from tabulark.operators.running import previous_values


def _cell(micros: Column, width: int) -> Column:
    return micros - F.pmod(micros, F.lit(width))


def join_spans(moments: DataFrame, at: str, spans: DataFrame, first: str, last: str,
               on: Sequence[str], how: str = "inner") -> DataFrame:
    """Each row of ``moments`` with every row of ``spans`` that has equal ``on``
    columns and ``first`` <= ``at`` <= ``last``; each such pair once.

    Output: the columns of ``moments``, then those of ``spans`` without ``on``.
    With ``how`` 'left' a moment in no span stays, with NULLs. NULL keys and
    times match nothing. Other column names must differ."""
    lengths = spans.agg(F.avg(F.unix_micros(last) - F.unix_micros(first))).first()[0]
    width = max(1, int(lengths or 0))
    own = [c for c in spans.columns if c not in on]
    pieces = (spans.where(F.col(first) <= F.col(last))
              .select(*[F.col(k).alias(f"_{k}") for k in on], *own, F.explode(F.sequence(
                  _cell(F.unix_micros(first), width), _cell(F.unix_micros(last), width), F.lit(width))).alias("_piece")))
    matches = (F.col("_cell") == F.col("_piece")) & F.col(at).between(F.col(first), F.col(last))
    for k in on:
        matches = matches & (F.col(k) == F.col(f"_{k}"))
    return (moments.withColumn("_cell", _cell(F.unix_micros(at), width))
            .join(pieces, matches, how).select(*moments.columns, *own))


def join_latest(moments: DataFrame, at: str, events: DataFrame, happened: str, tie_break: str,
                on: Sequence[str], until: Column) -> DataFrame:
    """Each row of ``moments`` once, with the latest row of ``events`` that has
    equal ``on`` columns and ``happened`` at or before ``at`` (of several at
    the same time, the one with the largest ``tie_break``); NULLs if there is
    none. No moment may lie after ``until``.

    An event holds from its time until just before the next one's, so this is a
    join with spans that never overlap."""
    later = previous_values(events, on, [-F.unix_micros(happened), F.negative(tie_break)], happened, "_next")
    ends = F.coalesce(F.col("_next") - F.expr("INTERVAL 0.000001 SECOND"), until)
    return join_spans(moments, at, later.withColumn("_until", ends).drop("_next"), happened, "_until",
                      on, "left").drop("_until")
