"""Column roles, positional renaming, projections and derived columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from tabulark.functions.numbers import natural_log

FACTOR = "factor"
NUMERIC = "numeric"
NO_ROLE = "none"

# Types that make a column numeric under the census rule (int and double only).
CENSUS_NUMERIC_TYPES = (T.IntegerType, T.DoubleType)


def role_of(data_type: T.DataType,
            numeric_types: tuple[type, ...] = CENSUS_NUMERIC_TYPES) -> str:
    """'factor' for strings, 'numeric' for the given numeric types, else 'none'."""
    if isinstance(data_type, T.StringType):
        return FACTOR
    if isinstance(data_type, numeric_types):
        return NUMERIC
    return NO_ROLE


def factor_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Names of the string columns, in schema order."""
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.StringType) and f.name not in exclude]


def numeric_columns(df: DataFrame, exclude: Sequence[str] = (),
                    numeric_types: tuple[type, ...] = CENSUS_NUMERIC_TYPES) -> list[str]:
    """Names of the numeric columns (int and double by default), in schema order.

    Pass ``numeric_types=(T.NumericType,)`` to accept every numeric type."""
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, numeric_types) and f.name not in exclude]


def column_roles(df: DataFrame) -> DataFrame:
    """One row per column: column_name, position (1-based), data_type (Spark SQL
    name) and role. Depends only on the schema, so no data is read."""
    spark = df.sparkSession
    rows = [(f.name, i, f.dataType.simpleString(), role_of(f.dataType))
            for i, f in enumerate(df.schema.fields, start=1)]
    return spark.createDataFrame(
        rows, "column_name string, position int, data_type string, role string")


def rename_by_position(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Give the i-th column the i-th name. Surplus names are ignored and surplus
    columns keep their names. A result with a repeated name is an error."""
    current = df.columns
    new = [names[i] if i < len(names) else current[i] for i in range(len(current))]
    seen: set[str] = set()
    for n in new:
        if n in seen:
            raise ValueError(f"renaming would give two columns the name {n!r}")
        seen.add(n)
    return df.toDF(*new)


def sql_over_view(spark: SparkSession, df: DataFrame, view: str, query: str) -> DataFrame:
    """Register ``df`` as a session view and run ``query`` over it."""
    df.createOrReplaceTempView(view)
    return spark.sql(query)


def copy_column(df: DataFrame, source: str, new_name: str) -> DataFrame:
    """Add ``new_name`` as a copy of ``source``."""
    return df.withColumn(new_name, F.col(f"`{source}`"))


def log_all_columns(df: DataFrame) -> DataFrame:
    """Replace every column by its natural log, named ``log(<c>)``; NULL at or
    below 0."""
    return df.select(*[natural_log(F.col(f"`{c}`")).alias(f"log({c})") for c in df.columns])
