"""Headerless CSV files, as census extracts are delivered."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from tabulark.operators.columns import rename_by_position


def read_headerless_csv(spark: SparkSession, path: str, names: Sequence[str] | None = None,
                        schema: T.StructType | None = None, infer: bool = True,
                        conform_to: T.StructType | None = None,
                        sampling_ratio: float = 1.0, **options: str) -> DataFrame:
    """Read headerless CSV text and name the columns by position.

    With ``schema`` the text is parsed into it directly (no inference pass,
    the choice for large inputs). Otherwise types are inferred from the text
    (over ``sampling_ratio`` of it): a field with a leading blank and numeric
    text infers as double, so only unpadded integers become int. Leading blanks
    of string values are kept. ``conform_to`` then casts each column to the
    type a known layout gives it. Fields wrapped in double quotes may contain
    ',' and doubled quotes; an empty field is NULL.
    """
    reader = (spark.read.option("header", "false").option("quote", '"').option("escape", '"')
              .option("ignoreLeadingWhiteSpace", "false")
              .option("ignoreTrailingWhiteSpace", "false")
              .option("mode", "PERMISSIVE"))
    for k, v in options.items():
        reader = reader.option(k, v)
    if schema is not None:
        df = reader.schema(schema).csv(path)
    else:
        df = (reader.option("inferSchema", str(infer).lower())
              .option("samplingRatio", str(sampling_ratio)).csv(path))
    if names:
        df = rename_by_position(df, names)
    if conform_to is not None:
        types = {f.name: f.dataType for f in conform_to.fields}
        df = df.select(*[F.col(f"`{c}`").cast(types[c]).alias(c) if c in types else F.col(f"`{c}`")
                         for c in df.columns])
    return df
