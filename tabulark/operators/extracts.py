"""Clean train and test extracts: cleaned values, no unknowns, no contradictions
and no record twice."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window, functions as F

from tabulark.functions.strings import CENSUS_STRIP_CHARS
from tabulark.operators.columns import factor_columns
from tabulark.operators.profiles import TEST, TRAIN, assert_same_schema, clean_strings, tagged

UNKNOWN, CONFLICTING, REPEATED = "unknown", "conflicting", "repeated"
CHUNK_ROWS = 10_000


def repeat_rows(df: DataFrame, times: str, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Each row as often as its column ``times`` says, without that column. A
    row is first repeated once per ``chunk_rows``, then these are dealt to all
    tasks, so one that is repeated very often is not written by a single task."""
    chunks = df.withColumn("_first", F.explode(F.sequence(F.lit(0).cast("long"), F.col(times) - 1, F.lit(chunk_rows).cast("long"))))
    last = F.least(F.col("_first") + chunk_rows, F.col(times)) - 1
    return (chunks.repartition(F.xxhash64(*[F.col(f"`{c}`") for c in df.columns], "_first"))
            .withColumn("_row", F.explode(F.sequence("_first", last))).drop("_first", "_row", times))


@dataclass
class CleanExtracts:
    """Kept records (split and the cleaned columns), one row per removed row with
    its reason, and the counted records that both are taken from: whoever needs
    both persists ``counted``, so that rows are shuffled and counted once."""
    records: DataFrame
    quarantine: DataFrame
    counted: DataFrame


def clean_extracts(train: DataFrame, test: DataFrame, target: str, marker: str = "?",
                   chars: str = CENSUS_STRIP_CHARS) -> CleanExtracts:
    """Strip every string, then remove in this order, looking at both splits
    together: rows with a NULL or an unknown ``marker`` ('unknown'); rows that
    differ from another one in nothing but ``target`` ('conflicting'); all but
    one of equal rows ('repeated'), a copy in train staying before one in test.

    Unknown rows are set aside as they are read. The others are counted per
    distinct record before anything else, so a record repeated in most rows costs
    no more than any other.
    """
    assert_same_schema(train, test)
    columns = train.columns
    unknown = F.lit(False)
    for c in columns:
        unknown = unknown | F.col(f"`{c}`").isNull()
    for c in factor_columns(train):
        unknown = unknown | (F.col(f"`{c}`") == marker)
    unknown = F.coalesce(unknown, F.lit(True))
    rows = tagged(clean_strings(train, chars), clean_strings(test, chars))

    # A window holds one row per target value of a record.
    others = Window.partitionBy(*[c for c in columns if c != target])
    counted = (rows.where(~unknown).groupBy(*columns)
               .agg(F.count_if(F.col("split") == TRAIN).alias(TRAIN),
                    F.count_if(F.col("split") == TEST).alias(TEST))
               .withColumn("_targets", F.count(F.lit(1)).over(others)))
    kept = counted.where("_targets = 1")
    home = F.when(F.col(TRAIN) > 0, TRAIN).otherwise(TEST)

    def removed(records: DataFrame, reason: str, one_stays: bool = False) -> DataFrame:
        sides = F.array(*[F.struct(F.lit(s).alias("split"), (
            F.col(s) - (home == s).cast("int") if one_stays else F.col(s)).alias("n_rows"))
            for s in (TRAIN, TEST)])
        return (records.select(*columns, F.inline(sides)).where("n_rows > 0")
                .select("split", *columns, F.lit(reason).alias("reason"), "n_rows"))

    known = removed(counted.where("_targets > 1"), CONFLICTING).unionByName(removed(kept, REPEATED, one_stays=True))
    quarantine = (rows.where(unknown).withColumn("reason", F.lit(UNKNOWN))
                  .unionByName(repeat_rows(known, "n_rows")))
    return CleanExtracts(kept.select(home.alias("split"), *columns), quarantine, counted)
