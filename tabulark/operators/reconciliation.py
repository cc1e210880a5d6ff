"""Compare two tables record by record, counting repeats."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tabulark.operators.profiles import assert_same_schema


def reconcile(source: DataFrame, loaded: DataFrame) -> DataFrame:
    """Distinct records that occur a different number of times in the two
    tables: all columns, n_source and n_loaded (0 where absent). NULL equals
    NULL. Raises if the tables' columns differ.

    Each task counts its own repeats first, so a record that fills most of a
    table costs no more than any other, and neither table is joined."""
    assert_same_schema(source, loaded)
    both = (source.withColumn("_loaded", F.lit(False))
            .unionByName(loaded.withColumn("_loaded", F.lit(True))))
    return (both.groupBy(*[F.col(f"`{c}`") for c in source.columns])
            .agg(F.count_if(~F.col("_loaded")).alias("n_source"), F.count_if("_loaded").alias("n_loaded"))
            .where("n_source <> n_loaded"))
