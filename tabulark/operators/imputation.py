"""Fill unknown and missing values with values learned on train rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F, types as T

from tabulark.operators.columns import factor_columns, numeric_columns
from tabulark.operators.running import running_totals
from tabulark.operators.summaries import long_values

FILL_SCHEMA = "column_name string, text_value string, number_value double"


def _known_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    return (long_values(df.select(*columns), columns).where("value is not null")
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")))


def medians(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, median) of each numeric column with a known value, exact.

    Rows are counted per distinct value, and running totals over these counts
    find the middle ones, so no task sees all values of a column.
    """
    counts = _known_counts(df.select(*[F.col(f"`{c}`").cast("double").alias(c) for c in columns]), columns)
    sizes = counts.groupBy("column_name").agg(F.sum("n").alias("_rows"))
    places = running_totals(counts, ["column_name"], [F.col("value")], ["n"], ["_upto"])
    lower, upper = F.expr("(_rows + 1) div 2"), F.expr("_rows div 2 + 1")
    middle = (places.join(F.broadcast(sizes), "column_name")
              .where((F.col("_upto") >= lower) & (F.col("_upto") - F.col("n") < upper)))
    return middle.groupBy("column_name").agg(((F.min("value") + F.max("value")) / 2).alias("median"))


def learn_fill_values(train: DataFrame, marker: str = "?", exclude: tuple[str, ...] = ()) -> DataFrame:
    """One row per column of ``train`` with a known value: the most frequent
    string (the first in code-point order among equals) as text_value, or the
    median as number_value, rounded down for whole-number columns. NULL and,
    in string columns, ``marker`` are not known values."""
    factors, numeric = factor_columns(train, exclude), numeric_columns(train, exclude)
    whole = [f.name for f in train.schema.fields if isinstance(f.dataType, T.IntegralType)]
    fills = train.sparkSession.createDataFrame([], FILL_SCHEMA)
    if factors:
        fills = fills.unionByName(
            _known_counts(train, factors).where(F.col("value") != marker).groupBy("column_name")
            .agg(F.min_by("value", F.struct(-F.col("n"), "value")).alias("text_value")), allowMissingColumns=True)
    if numeric:
        value = F.when(F.col("column_name").isin(whole), F.floor("median").cast("double")).otherwise(F.col("median"))
        fills = fills.unionByName(medians(train, numeric).select("column_name", value.alias("number_value")),
                                  allowMissingColumns=True)
    return fills


def fill_missing(df: DataFrame, fills: DataFrame, marker: str = "?", exclude: tuple[str, ...] = ()) -> DataFrame:
    """``df`` with missing values replaced by ``fills`` (one row per column, as
    :func:`learn_fill_values` gives them) and ``filled``, the names of the
    columns filled in a row. Without a fill value a missing value becomes NULL
    and is not named. Columns in ``exclude`` stay as they are."""
    known = {r.column_name: r.text_value if r.number_value is None else r.number_value for r in fills.collect()}
    columns: list[Column] = []
    names: list[Column] = []
    for field in df.schema.fields:
        value = F.col(f"`{field.name}`")
        if field.name in exclude:
            columns.append(value)
            continue
        missing = value.isNull()
        if isinstance(field.dataType, T.StringType):
            missing = missing | (value == marker)
        columns.append(F.when(missing, F.lit(known.get(field.name)).cast(field.dataType))
                       .otherwise(value).alias(field.name))
        if field.name in known:
            names.append(F.when(missing, field.name))
    filled = F.array_compact(F.array(*names)) if names else F.array().cast("array<string>")
    return df.select(*columns, filled.alias("filled"))
