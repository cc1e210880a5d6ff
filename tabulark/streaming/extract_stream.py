"""Census extract files read as a stream.

New files in a folder are read line by line (the text source splits large
files across tasks). Line numbers are recovered inside each micro-batch: a
row's position within its file split comes from its row id within the
partition, and splits are offset by the line counts of the earlier splits of
the same file. Lines are then parsed with the batch rules; typed records go to
a table partitioned by split and bad lines to a quarantine table. Each
micro-batch writes its own ``batch_id`` partition in overwrite mode, so a
batch that is run again after a failure replaces its own output instead of
adding to it, and the file source's checkpoint makes sure no file is read
twice.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tabulark.sources.extract_lines import parse_lines


def placed_lines(batch: DataFrame) -> DataFrame:
    """Text rows with their file, the start of their file split and a row id
    that grows within a split."""
    return batch.select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_row_id"),
        F.col("value").alias("line"))


def number_lines(rows: DataFrame) -> DataFrame:
    """(file_name, line_no, line) from :func:`placed_lines`."""
    splits = rows.groupBy("file_name", "_start").agg(
        F.min("_row_id").alias("_first_id"), F.count(F.lit(1)).alias("_n"))
    # One row per file split, so the window holds a file's splits only.
    earlier = Window.partitionBy("file_name").orderBy("_start").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = splits.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    return (rows.join(offsets, ["file_name", "_start"])
            .select("file_name",
                    (F.col("_offset") + F.col("_row_id") - F.col("_first_id") + 1)
                    .cast("bigint").alias("line_no"),
                    "line"))


def write_batch(batch: DataFrame, batch_id: int, output: str) -> None:
    """Parse one micro-batch and write its records and quarantine under
    ``batch_id=<id>`` partitions (replacing them if the batch runs again). Its
    lines are read from the files once and kept while both are written."""
    rows = placed_lines(batch).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        parsed = parse_lines(number_lines(rows))
        for name, df, parts in (("records", parsed.records, ["batch_id", "split"]),
                                ("quarantine", parsed.quarantine, ["batch_id"])):
            (df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy(*parts)
             .parquet(f"{output}/{name}"))
    finally:
        rows.unpersist()


def start_ingest(spark: SparkSession, source: str, output: str, checkpoint: str,
                 trigger_once: bool = True, max_files_per_trigger: int | None = None):
    """Ingest extract text files arriving in ``source`` into ``output``."""
    reader = spark.readStream.format("text").option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.load(source).select("value", "_metadata")
    writer = (lines.writeStream.foreachBatch(lambda df, i: write_batch(df, i, output))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if trigger_once else writer
    return writer.start()


def ingested_records(spark: SparkSession, output: str) -> DataFrame:
    """The typed records written so far, in the batch ingest's layout."""
    from tabulark.census import CENSUS_COLUMNS
    return spark.read.parquet(f"{output}/records").select(
        "split", "file_name", "line_no", *CENSUS_COLUMNS)


def ingested_quarantine(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.parquet(f"{output}/quarantine").drop("batch_id")
