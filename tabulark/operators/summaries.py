"""Single-table summaries: grouped mean and deviation, value counts, describe,
top-k and duplicate records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F, types as T

from tabulark.operators.columns import factor_columns
from tabulark.operators.running import rank_within_groups


def grouped_mean_stddev(df: DataFrame, key: str, value: str, *, avg_name: str = "avg",
                        stddev_name: str = "stddev", count_name: str | None = None) -> DataFrame:
    """Mean and sample standard deviation of ``value`` per ``key`` (NULL one
    group), ordered by key with NULL first. Partial aggregation runs before the
    shuffle, so a hot key costs no more than any other."""
    aggs = [F.avg(value).alias(avg_name), F.stddev_samp(value).alias(stddev_name)]
    if count_name:
        aggs.insert(0, F.count(F.lit(1)).alias(count_name))
    return df.groupBy(key).agg(*aggs).orderBy(F.col(key).asc_nulls_first())


def long_values(df: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = ()) -> DataFrame:
    """Unpivot string ``columns`` to (id_cols..., column_name, value) rows."""
    return df.unpivot(list(id_cols), list(columns), "column_name", "value")


def value_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows per (column_name, value) for each string column, NULL one value,
    with a distinct rank from 1 by falling count, ties by ascending value
    (NULL first). All columns are counted in one aggregation."""
    columns = list(columns) if columns is not None else factor_columns(df)
    counts = (long_values(df.select(*columns), columns)
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")))
    ranked = rank_within_groups(
        counts, ["column_name"], [-F.col("n"), F.col("value")], "rank")
    return ranked.select("column_name", "value", "n", F.col("rank").cast("int"))


def describe_columns(df: DataFrame) -> DataFrame:
    """One row per column: non-NULL count n; for numeric columns mean, sample
    stddev, min_value and max_value as double; for string columns min_text and
    max_text in code-point order. One pass over the table."""
    aggs: list[Column] = []
    rows: list[Column] = []
    for i, f in enumerate(df.schema.fields):
        c = F.col(f"`{f.name}`")
        aggs.append(F.count(c).alias(f"n{i}"))
        is_num = isinstance(f.dataType, T.NumericType)
        is_text = isinstance(f.dataType, T.StringType)
        if is_num:
            d = c.cast("double")
            aggs += [F.avg(d).alias(f"mean{i}"), F.stddev_samp(d).alias(f"sd{i}"),
                     F.min(d).alias(f"min{i}"), F.max(d).alias(f"max{i}")]
        if is_text:
            aggs += [F.min(c).alias(f"mint{i}"), F.max(c).alias(f"maxt{i}")]
        null_d, null_s = F.lit(None).cast("double"), F.lit(None).cast("string")
        rows.append(F.struct(
            F.lit(f.name).alias("column_name"),
            F.col(f"n{i}").alias("n"),
            (F.col(f"mean{i}") if is_num else null_d).alias("mean"),
            (F.col(f"sd{i}") if is_num else null_d).alias("stddev"),
            (F.col(f"min{i}") if is_num else null_d).alias("min_value"),
            (F.col(f"max{i}") if is_num else null_d).alias("max_value"),
            (F.col(f"mint{i}") if is_text else null_s).alias("min_text"),
            (F.col(f"maxt{i}") if is_text else null_s).alias("max_text"),
        ))
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


def top_k(df: DataFrame, order: Sequence[Column], k: int, position: str = "position") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based position. Spark plans
    ``orderBy().limit()`` as a per-partition top-k followed by a merge, so only
    k rows per partition are shuffled."""
    top = df.orderBy(*order).limit(k)
    # The window sees at most k rows, so one task is enough.
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).alias(position), *df.columns)


def duplicate_summary(df: DataFrame) -> DataFrame:
    """Exact repeated records (all columns equal, NULL equal to NULL), in one
    row: n_rows, n_distinct, n_repeated (records seen more than once) and
    n_extra (= n_rows - n_distinct)."""
    per_record = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("_n"))
    return (per_record.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.count_if(F.col("_n") > 1).alias("n_repeated"))
        .withColumn("n_extra", F.col("n_rows") - F.col("n_distinct")))


def weighted_groups(df: DataFrame, keys: Sequence[str], weight: str, flag: Column,
                    value: str) -> DataFrame:
    """Weighted figures per combination of two ``keys``, per value of each,
    and over all rows, in one aggregation over rows that have a weight.

    ``grouping`` names the keys in play ('a_b', 'a', 'b' or 'total'); a key
    left out is NULL, as is a key that is NULL in the data. persons is the sum
    of weights, share the part of it where ``flag`` holds, mean the weighted
    mean of ``value`` where it is not NULL; share and mean are NULL over no
    weight."""
    first, second = keys
    names = F.element_at(F.array(*map(F.lit, [f"{first}_{second}", first, second, "total"])),
                         (F.grouping_id() + 1).cast("int"))
    w, v = F.col(weight), F.col(value)
    return (df.where(w.isNotNull())
            .groupingSets([[F.col(first), F.col(second)], [F.col(first)], [F.col(second)], []],
                          F.col(first), F.col(second))
            .agg(names.alias("grouping"), F.count(F.lit(1)).alias("n_rows"),
                 F.sum(w).alias("persons"),
                 F.try_divide(F.coalesce(F.sum(F.when(flag, w)), F.lit(0.0)), F.sum(w)).alias("share"),
                 F.try_divide(F.sum(w * v), F.sum(F.when(v.isNotNull(), w))).alias("mean"))
            .select("grouping", first, second, "n_rows", "persons", "share", "mean"))
