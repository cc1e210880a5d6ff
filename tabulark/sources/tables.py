"""Read and write named Parquet tables in a folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``<folder>/<name>.parquet`` as a lazy DataFrame (filters and column
    selections made later are pushed into the scan)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def write_table(df: DataFrame, folder: str, name: str,
                partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as ``<folder>/<name>`` and return the written table with
    the same columns in the same order. A table that is already there is an
    error, never replaced."""
    path = f"{folder.rstrip('/')}/{name}"
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
