"""Exact deduplication that no hot text can overload.

Equal texts are combined in three steps: inside each task, then per digest and
salt (the salt is the task number modulo ``salts``), then over the salts of a
digest. Every step groups by the whole text beside its SHA-256 digest, so two
texts are only ever merged when their contents are equal. A text that fills a
third of the corpus reaches any single task as a few dozen rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALTS = 16


def _digest(text: str) -> Column:
    return F.unhex(F.sha2(F.encode(F.col(text), "UTF-8"), 256))


def _combined(rows: DataFrame, best: Column, merged: Column, salts: int) -> DataFrame:
    """One row per distinct ``text`` of ``rows`` with its digest, the chosen
    ``best`` and the number of rows ``n``."""
    per_salt = (rows.withColumn("digest", _digest("text"))
                .withColumn("salt", F.spark_partition_id() % salts)
                .groupBy("salt", "digest", "text")
                .agg(best.alias("best"), F.count(F.lit(1)).alias("n")))
    return (per_salt.repartition("digest").groupBy("digest", "text")
            .agg(merged.alias("best"), F.sum("n").alias("n")))


def mark_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                salts: int = SALTS) -> DataFrame:
    """One row per row of ``docs`` with the surviving row of its text.

    Columns: doc_id, keep_id (largest doc_id of the equal texts), group_size,
    kept, text_sha256. Null text counts as empty; nothing else is normalised.
    A row with a null id survives only if all rows of its text have none, and
    rows repeated with the same id and text are one record: they are kept or
    dropped together. Other columns of ``docs`` are ignored.

    Only digests of repeated texts are joined back to the rows, replicated
    over the salts, so the rows of a hot text spread over many tasks. Should
    two different texts ever share a digest, the job stops with an error.
    """
    rows = docs.select(F.col(id_column).alias("doc_id"),
                       F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    texts = _combined(rows, F.max("doc_id"), F.max("best"), salts)
    repeated = (texts.groupBy("digest")
                .agg(F.max("best").alias("keep_id"), F.sum("n").alias("group_size"),
                     F.count(F.lit(1)).alias("texts"))
                .where("group_size > 1")
                .withColumn("group_size", F.when(F.col("texts") == 1, F.col("group_size"))
                            .otherwise(F.raise_error(F.lit("two texts share a SHA-256 digest"))
                                       .cast("long")))
                .select("digest", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("salt"),
                        F.col("keep_id"), F.col("group_size"), F.lit(True).alias("repeated")))
    marked = rows.select("doc_id", _digest("text").alias("digest"),
                         F.pmod(F.xxhash64("doc_id"), F.lit(salts)).cast("int").alias("salt"))
    keep_id = F.when(F.col("repeated"), F.col("keep_id")).otherwise(F.col("doc_id"))
    return (marked.join(repeated, ["digest", "salt"], "left")
            .select("doc_id", keep_id.alias("keep_id"),
                    F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
                    F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))


def drop_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                salts: int = SALTS) -> DataFrame:
    """``docs`` with one row per distinct text, all columns kept.

    The row with the largest id stays; null text counts as empty. Repeated
    rows leave a single one. The whole row travels with its text, so no join
    follows.
    """
    rows = docs.select(F.coalesce(F.col(text_column), F.lit("")).alias("text"),
                       F.struct(F.coalesce(F.col(id_column).cast("long"),
                                           F.lit(-2 ** 63)).alias("rank"),
                                F.struct(*[F.col(f"`{name}`").alias(f"c{i}")
                                           for i, name in enumerate(docs.columns)
                                           if name != text_column],
                                         F.col(text_column).isNull().alias("no_text"))
                                .alias("rest")).alias("row"))
    best = F.max_by("row", "row.rank")
    kept = _combined(rows, best, F.max_by("best", "best.rank"), salts)
    return kept.select(*[
        (F.when(F.col("best.rest.no_text"), F.lit(None)).otherwise(F.col("text"))
         if name == text_column else F.col(f"best.rest.c{i}")).alias(name)
        for i, name in enumerate(docs.columns)])
