"""Bursts of scoring activity, kept up to date while the prediction log streams
in.

A record may arrive at any time after it was scored and then lengthens a burst
or joins two, so no window of time is ever closed. Instead each micro-batch is
reduced to bursts of its own and merged with the table of all bursts, which
stays small: a run has at most one burst per pause. Every batch writes a new
version of the table from the one before it; a batch that is run again after a
failure starts from the same version and writes the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from tabulark.operators.bursts import BURST, PAUSE_SECONDS, merge_bursts, record_bursts
from tabulark.streaming.prediction_stream import VERSIONS, deduplicate


def read_bursts(spark: SparkSession, table: str, before_batch: int | None = None) -> DataFrame:
    """The latest version of the table, or the latest before a batch."""
    versions = spark.read.schema(f"{BURST}, batch_id long, version int").parquet(table)
    if before_batch is not None:
        versions = versions.where(F.col("batch_id") < before_batch)
    latest = versions.agg(F.max("batch_id")).first()[0]
    return versions.where(F.col("batch_id") == F.lit(latest)).drop("batch_id", "version")


def start_bursts(spark: SparkSession, source: str, schema: T.StructType, table: str, checkpoint: str,
                 pause_seconds: int = PAUSE_SECONDS, trigger_once: bool = True):
    """Read Parquet files of the prediction log as they arrive in ``source`` and
    keep ``table`` (read it with :func:`read_bursts`) up to date. Re-delivered
    records count once, at the time of their earliest delivery."""
    spark.createDataFrame([], BURST).write.mode("ignore").parquet(table)

    def merge(batch: DataFrame, batch_id: int) -> None:
        known = read_bursts(batch.sparkSession, table, before_batch=batch_id)
        (merge_bursts(known.unionByName(record_bursts(batch, pause_seconds)), pause_seconds)
         .withColumns({"batch_id": F.lit(batch_id).cast("long"), "version": F.lit(batch_id % VERSIONS)})
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("version").parquet(table))

    writer = (deduplicate(spark.readStream.schema(schema).parquet(source)).writeStream.foreachBatch(merge)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if trigger_once else writer
    return writer.start()
