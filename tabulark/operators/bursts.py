"""Bursts of activity: records of a run that follow each other without a long
pause.

Records are first reduced to one row per run and cell of time as long as the
allowed pause, which can only hold records of one burst. What is left of a run
is bounded by the time it covers, however many records it scored, so bursts are
then put together with a window per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

BURST = "run_id long, started_at timestamp, ended_at timestamp, n_rows long"
PAUSE_SECONDS = 3600


def merge_bursts(bursts: DataFrame, pause_seconds: int = PAUSE_SECONDS) -> DataFrame:
    """Bursts (run_id, started_at, ended_at, n_rows) with those joined that
    overlap or lie at most ``pause_seconds`` apart."""
    order = Window.partitionBy("run_id").orderBy("started_at", "ended_at")
    reached = F.max(F.unix_micros("ended_at")).over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.unix_micros("started_at") - F.col("_reached") > pause_seconds * 1_000_000, F.lit(True))
    return (bursts.withColumn("_reached", reached).withColumn("_begins", begins.cast("int"))
            .withColumn("_burst", F.sum("_begins").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("run_id", "_burst").agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
                                             F.sum("n_rows").alias("n_rows")).drop("_burst"))


def record_bursts(records: DataFrame, pause_seconds: int = PAUSE_SECONDS) -> DataFrame:
    """Bursts of ``records`` (run_id, scored_at), each record counting once."""
    cell = F.floor(F.unix_seconds("scored_at") / pause_seconds)
    cells = records.groupBy("run_id", cell.alias("_cell")).agg(
        F.min("scored_at").alias("started_at"), F.max("scored_at").alias("ended_at"), F.count(F.lit(1)).alias("n_rows"))
    return merge_bursts(cells.drop("_cell"), pause_seconds)
