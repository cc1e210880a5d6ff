"""Train-versus-test profiles.

Each profile tags the rows of both splits, unpivots the columns it looks at
into (column_name, value) pairs and runs a single aggregation for all columns,
instead of one job per column. Partial aggregation happens before the shuffle,
so the shuffled data is one row per distinct level per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F, types as T

from tabulark.functions.strings import CENSUS_STRIP_CHARS, strip_chars, trim_blanks
from tabulark.operators.columns import factor_columns, numeric_columns
from tabulark.operators.running import rank_within_groups
from tabulark.operators.summaries import long_values

TRAIN, TEST = "train", "test"
SUMMARIES = ["count", "mean", "stddev", "min", "max"]


def assert_same_schema(train: DataFrame, test: DataFrame) -> None:
    """Raise ValueError unless both splits have the same column names and types
    in the same order (nullability is ignored)."""
    a = [(f.name, f.dataType.simpleString()) for f in train.schema.fields]
    b = [(f.name, f.dataType.simpleString()) for f in test.schema.fields]
    if a != b:
        raise ValueError(f"train and test schemas differ: {a} != {b}")


def tagged(train: DataFrame, test: DataFrame, columns: Sequence[str] | None = None,
           split_col: str = "split") -> DataFrame:
    """Both splits in one DataFrame with a ``split`` column ('train' or 'test')."""
    cols = list(columns) if columns is not None else train.columns
    return (train.select(F.lit(TRAIN).alias(split_col), *[F.col(f"`{c}`") for c in cols])
            .unionByName(test.select(F.lit(TEST).alias(split_col),
                                     *[F.col(f"`{c}`") for c in cols])))


def clean_strings(df: DataFrame, chars: str = CENSUS_STRIP_CHARS) -> DataFrame:
    """Strip ``chars`` from both ends of every string column, in one projection."""
    return df.withColumns({c: strip_chars(F.col(f"`{c}`"), chars) for c in factor_columns(df)})


def _level_counts(train: DataFrame, test: DataFrame, columns: Sequence[str]) -> DataFrame:
    both = tagged(train, test, columns)
    return (long_values(both, columns, ["split"])
            .groupBy("column_name", "value")
            .agg(F.count_if(F.col("split") == TRAIN).alias("n_train"),
                 F.count_if(F.col("split") == TEST).alias("n_test")))


def factor_coverage(train: DataFrame, test: DataFrame,
                    columns: Sequence[str] | None = None) -> DataFrame:
    """For every string column and value (as stored; NULL one value) seen in
    either split: in_train and in_test, 1 if present there, else 0."""
    assert_same_schema(train.select(*factor_columns(train)), test.select(*factor_columns(test)))
    columns = list(columns) if columns is not None else factor_columns(train)
    counts = _level_counts(train, test, columns)
    return counts.select("column_name", "value",
                         (F.col("n_train") > 0).cast("int").alias("in_train"),
                         (F.col("n_test") > 0).cast("int").alias("in_test"))


def split_value_counts(train: DataFrame, test: DataFrame, column: str) -> DataFrame:
    """Rows per value of ``column`` in train and in test side by side (NULL one
    value); a count is NULL where the value is absent from that split."""
    counts = _level_counts(train, test, [column])
    return counts.select(F.col("value").alias(column),
                         F.nullif(F.col("n_train"), F.lit(0)).alias("in_train"),
                         F.nullif(F.col("n_test"), F.lit(0)).alias("in_test"))


def level_drift(train: DataFrame, test: DataFrame,
                columns: Sequence[str] | None = None) -> DataFrame:
    """Share of each value (as stored, NULL one value) among all rows of each
    split, and diff = share_test - share_train."""
    columns = list(columns) if columns is not None else factor_columns(train)
    counts = _level_counts(train, test, columns)
    n_train = train.select(F.count(F.lit(1))).scalar()
    n_test = test.select(F.count(F.lit(1))).scalar()
    share_train = F.coalesce(F.try_divide("n_train", n_train), F.lit(0.0))
    share_test = F.coalesce(F.try_divide("n_test", n_test), F.lit(0.0))
    return counts.select("column_name", "value",
                         share_train.alias("share_train"), share_test.alias("share_test"),
                         (share_test - share_train).alias("diff"))


def unseen_test_levels(train: DataFrame, test: DataFrame,
                       columns: Sequence[str] | None = None,
                       chars: str = CENSUS_STRIP_CHARS) -> DataFrame:
    """Cleaned non-NULL test values of each string column that no cleaned train
    value matches, with n_test, the test rows holding them."""
    columns = list(columns) if columns is not None else factor_columns(train)
    counts = _level_counts(clean_strings(train.select(*columns), chars),
                           clean_strings(test.select(*columns), chars), columns)
    return (counts.where((F.col("n_train") == 0) & F.col("value").isNotNull())
            .select("column_name", "value", F.col("n_test")))


def positive_class(df: DataFrame, target: str) -> Column:
    """The less frequent non-NULL value of ``target`` (ties: the greater value),
    as a scalar subquery."""
    counts = df.where(F.col(target).isNotNull()).groupBy(target).agg(F.count(F.lit(1)).alias("n"))
    return counts.agg(F.max_by(target, F.struct(F.negative("n"), F.col(target)))).scalar()


def target_rate_by_level(train: DataFrame, target: str,
                         chars: str = CENSUS_STRIP_CHARS) -> DataFrame:
    """Per string column (other than the target) and cleaned value: n_rows,
    n_positive and positive_rate, the positive class being the less frequent
    cleaned target value. Rows with a NULL target are ignored."""
    cleaned = clean_strings(train, chars).where(F.col(target).isNotNull())
    columns = factor_columns(cleaned, exclude=[target])
    positive = positive_class(cleaned, target)
    flagged = cleaned.select(*columns, (F.col(target) == positive).alias("_pos"))
    return (long_values(flagged, columns, ["_pos"])
            .groupBy("column_name", "value")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_if("_pos").alias("n_positive"))
            .withColumn("positive_rate", F.col("n_positive") / F.col("n_rows")))


def class_balance(train: DataFrame, test: DataFrame, target: str,
                  chars: str = CENSUS_STRIP_CHARS) -> DataFrame:
    """Rows per split and cleaned target value (NULL one value), with the label
    each value gets: its index among train values by falling count, ties by
    ascending value; NULL for NULL and for values absent from train."""
    both = tagged(train.select(target), test.select(target))
    counts = (both.withColumn(target, strip_chars(F.col(target), chars))
              .groupBy("split", target).agg(F.count(F.lit(1)).alias("n")))
    train_levels = counts.where((F.col("split") == TRAIN) & F.col(target).isNotNull())
    labels = rank_within_groups(train_levels, [], [-F.col("n"), F.col(target)],
                                "_rank").select(
        F.col(target).alias("_level"), (F.col("_rank") - 1).cast("double").alias("label"))
    return (counts.join(labels, counts[target] == labels["_level"], "left")
            .select("split", target, "n", "label"))


def numeric_comparison(train: DataFrame, test: DataFrame,
                       columns: Sequence[str] | None = None) -> DataFrame:
    """For every numeric column: count, mean, sample stddev, min and max of the
    non-NULL values in train beside test, as double. One aggregation over both
    splits; only the tiny result is reshaped."""
    columns = list(columns) if columns is not None else numeric_columns(train)
    both = tagged(train, test, columns)
    aggs = []
    for i, c in enumerate(columns):
        d = F.col(f"`{c}`").cast("double")
        aggs += [F.count(d).cast("double").alias(f"count{i}"), F.avg(d).alias(f"mean{i}"),
                 F.stddev_samp(d).alias(f"stddev{i}"), F.min(d).alias(f"min{i}"),
                 F.max(d).alias(f"max{i}")]
    wide = both.groupBy("split").agg(*aggs)
    entries = [F.struct(F.lit(c).alias("column_name"), F.lit(s).alias("summary"),
                        F.col(f"{s}{i}").alias("v"))
               for i, c in enumerate(columns) for s in SUMMARIES]
    long = wide.select("split", F.inline(F.array(*entries)))
    # An empty split has no row to aggregate, but its counts are 0.
    absent = F.when(F.col("summary") == "count", 0.0)
    return (long.groupBy("column_name", "summary")
            .agg(F.max(F.when(F.col("split") == TRAIN, F.col("v"))).alias("train"),
                 F.max(F.when(F.col("split") == TEST, F.col("v"))).alias("test"))
            .select("column_name", "summary", F.coalesce("train", absent).alias("train"),
                    F.coalesce("test", absent).alias("test")))


def profile_report(train: DataFrame, test: DataFrame) -> DataFrame:
    """Level presence of every factor and summaries of every numeric column,
    train beside test, in one long table (kind 'level' or 'numeric'). Fails
    unless both splits have the same column names and types."""
    assert_same_schema(train, test)
    levels = factor_coverage(train, test).select(
        F.lit("level").alias("kind"), "column_name", "value",
        F.lit(None).cast("string").alias("statistic"),
        F.col("in_train").cast("double").alias("train"),
        F.col("in_test").cast("double").alias("test"))
    numbers = numeric_comparison(train, test).select(
        F.lit("numeric").alias("kind"), "column_name", F.lit(None).cast("string").alias("value"),
        F.col("summary").alias("statistic"), "train", "test")
    return levels.unionByName(numbers)


def approx_distinct_levels(train: DataFrame, test: DataFrame,
                           columns: Sequence[str] | None = None,
                           relative_sd: float = 0.015) -> DataFrame:
    """Per split and string column: exact row count and a HyperLogLog++
    estimate of distinct non-NULL values (relative standard deviation
    ``relative_sd``). Sketches have a fixed size, so memory does not grow
    with the data; one small sketch per (split, column) group merges faster
    than one wide row of sketches per split."""
    columns = list(columns) if columns is not None else factor_columns(train)
    pairs = long_values(tagged(train, test, columns), columns, ["split"])
    # One weightless pair per column and split, so that an empty split is listed.
    entries = [F.struct(F.lit(s).alias("split"), F.lit(c).alias("column_name"))
               for s in (TRAIN, TEST) for c in columns]
    listed = (train.sparkSession.range(1).select(F.inline(F.array(*entries)))
              .select("split", "column_name", F.lit(None).cast("string").alias("value"),
                      F.lit(0).alias("weight")))
    return (pairs.withColumn("weight", F.lit(1)).unionByName(listed)
            .groupBy("split", "column_name").agg(
                F.sum("weight").alias("n_rows"),
                F.approx_count_distinct("value", relative_sd).alias("n_distinct")))


def unknown_marker_counts(train: DataFrame, test: DataFrame, marker: str = "?",
                          columns: Sequence[str] | None = None) -> DataFrame:
    """Per split and string column: rows, values equal to ``marker`` once
    blanks are trimmed, and NULLs."""
    columns = list(columns) if columns is not None else factor_columns(train)
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    entries = []
    for i, c in enumerate(columns):
        col = F.col(f"`{c}`")
        aggs += [F.count_if(trim_blanks(col) == marker).alias(f"u{i}"),
                 F.count_if(col.isNull()).alias(f"z{i}")]
        entries.append(F.struct(F.lit(c).alias("column_name"), F.col(f"u{i}").alias("n_unknown"),
                                F.col(f"z{i}").alias("n_null")))
    counted = (train.agg(*aggs).withColumn("split", F.lit(TRAIN))
               .unionByName(test.agg(*aggs).withColumn("split", F.lit(TEST))))
    return (counted.select("split", "n_rows", F.inline(F.array(*entries)))
            .select("split", "column_name", "n_rows", "n_unknown", "n_null"))


def level_stability_index(train: DataFrame, test: DataFrame,
                          columns: Sequence[str] | None = None,
                          floor: float = 1e-4) -> DataFrame:
    """Population stability index of each string column between the splits:
    sum over values (as stored, NULL one value) of
    (share_test - share_train) * ln(max(share_test, floor) / max(share_train, floor)),
    with n_levels, the values seen in either split, and a band: 'stable'
    below 0.1, 'moderate' below 0.25, else 'shifted'."""
    shares = level_drift(train, test, columns)
    term = (F.col("share_test") - F.col("share_train")) * F.log(
        F.greatest("share_test", F.lit(floor)) / F.greatest("share_train", F.lit(floor)))
    per = shares.groupBy("column_name").agg(F.count(F.lit(1)).alias("n_levels"),
                                            F.sum(term).alias("psi"))
    band = (F.when(F.col("psi") < 0.1, "stable").when(F.col("psi") < 0.25, "moderate")
            .otherwise("shifted"))
    return per.withColumn("band", band)

