"""The prediction log as a stream.

``deduplicate`` drops re-delivered records. Records are grouped by run_id and
a block of 4096 consecutive row numbers; each group's state is one bit per row
number, set once it is emitted, so state per group is 512 bytes and a run with
a third of the log spreads over many groups. Within a micro-batch the copies of a
record are ordered by delivery (earliest ingested_at, then smallest
prediction, then label, NULLs last) before the first is kept, so the result
does not depend on how rows are split into batches. The state is saved with
the query's checkpoint.

``run_metrics`` keeps per-run confusion counts as a streaming aggregation and
publishes the areas after every micro-batch; ``hourly_metrics`` closes each
hour of scoring time once the watermark passes it and drops later rows.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, functions as F, types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tabulark.functions.metrics import confusion_aggregates, with_hard_areas
from tabulark.operators.prediction_log import LOG_COLUMNS

# Ship this module's worker functions by value, so executors need not have the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK = 4096
VERSIONS = 8
ORDER = ["ingested_at", "prediction", "label", "probability", "scored_at"]


def _keep_first_deliveries(key, batches: Iterator[pd.DataFrame],
                           state: GroupState) -> Iterator[pd.DataFrame]:
    packed = np.frombuffer(state.get[0], np.uint8) if state.exists else np.zeros(BLOCK // 8, np.uint8)
    seen = np.unpackbits(packed).astype(bool)
    pdf = pd.concat(list(batches), ignore_index=True)
    pdf = pdf.sort_values(ORDER, na_position="last", kind="mergesort")
    first = pdf.drop_duplicates(subset=["row_no"], keep="first")
    place = first["row_no"].to_numpy(np.int64) % BLOCK
    new = first[~seen[place]]
    if len(new):
        seen[place] = True
        state.update((np.packbits(seen).tobytes(),))
        yield new[LOG_COLUMNS]


def deduplicate(stream: DataFrame) -> DataFrame:
    """Streaming rows of the prediction log with each (run_id, row_no) once:
    the earliest delivery, however late a later copy arrives."""
    keyed = stream.withColumn("_block", F.floor(F.col("row_no") / BLOCK))
    return keyed.groupBy("run_id", "_block").applyInPandasWithState(
        _keep_first_deliveries, stream.select(*LOG_COLUMNS).schema,
        T.StructType([T.StructField("seen", T.BinaryType())]),
        "append", GroupStateTimeout.NoTimeout)


def run_counts(deduplicated: DataFrame) -> DataFrame:
    """Streaming per-run row and confusion counts over rows with a label and a
    prediction (no watermark: late rows still count)."""
    rows = deduplicated.where(F.col("label").isNotNull() & F.col("prediction").isNotNull())
    return rows.groupBy("run_id").agg(F.count(F.lit(1)).alias("n_rows"), *confusion_aggregates())


def with_run_areas(counts: DataFrame) -> DataFrame:
    return with_hard_areas(counts).select("run_id", "n_rows", "tp", "fp", "fn", "tn",
                                          "area_under_roc", "area_under_pr")


def hourly_metrics(stream: DataFrame, lateness: str = "2 hours") -> DataFrame:
    """Streaming per-run hard metrics per hour of scoring time. An hour is
    emitted once the watermark (latest scoring time minus ``lateness``) passes
    its end; rows older than the watermark are dropped. Copies of a record
    within the watermark are dropped as well."""
    rows = (stream.withWatermark("scored_at", lateness)
            .dropDuplicatesWithinWatermark(["run_id", "row_no"])
            .where(F.col("label").isNotNull() & F.col("prediction").isNotNull()))
    counts = rows.groupBy(F.window("scored_at", "1 hour").alias("w"), "run_id").agg(
        *confusion_aggregates())
    return with_hard_areas(counts).select(
        "run_id", F.col("w.start").alias("hour"), "tp", "fp", "fn", "tn", "area_under_roc",
        "area_under_pr")


def start_deduplication(spark, source: str, schema: T.StructType, output: str,
                        checkpoint: str, trigger_once: bool = True,
                        max_files_per_trigger: int | None = None):
    """Read Parquet files arriving in ``source`` as a stream and append the
    deduplicated rows to the Parquet table at ``output`` (exactly once)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (deduplicate(reader.parquet(source)).writeStream.format("parquet")
              .option("path", output).option("checkpointLocation", checkpoint)
              .outputMode("append"))
    writer = writer.trigger(availableNow=True) if trigger_once else writer
    return writer.start()


def start_run_metrics(spark, deduplicated_table: str, schema: T.StructType, metrics_table: str,
                      checkpoint: str, trigger_once: bool = True):
    """Keep per-run metrics of the deduplicated log up to date: the streaming
    aggregation's state is in ``checkpoint`` and every micro-batch writes the
    complete metrics table (one row per run) as a new version. The latest
    ``VERSIONS`` are kept, each in a partition of its own, so readers
    (:func:`read_run_metrics`) never see a half-written one and a replayed
    batch only rewrites itself."""
    counts = run_counts(spark.readStream.schema(schema).parquet(deduplicated_table))

    def publish(batch: DataFrame, batch_id: int) -> None:
        (with_run_areas(batch)
         .withColumns({"batch_id": F.lit(batch_id), "version": F.lit(batch_id % VERSIONS)})
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("version").parquet(metrics_table))

    writer = (counts.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if trigger_once else writer
    return writer.start()


def read_run_metrics(spark, metrics_table: str) -> DataFrame:
    """The latest complete version of the run metrics table."""
    versions = spark.read.parquet(metrics_table)
    latest = versions.select(F.max("batch_id")).scalar()
    return versions.where(F.col("batch_id") == latest).drop("batch_id", "version")


def start_hourly_metrics(spark, source: str, schema: T.StructType, output: str,
                         checkpoint: str, lateness: str = "2 hours", trigger_once: bool = True):
    """Append closed hours of per-run metrics to the Parquet table ``output``."""
    writer = (hourly_metrics(spark.readStream.schema(schema).parquet(source), lateness)
              .writeStream.format("parquet").option("path", output)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if trigger_once else writer
    return writer.start()
