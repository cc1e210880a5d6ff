"""Entry points for caller-supplied Python code.

Built-in expressions are always preferred. When a computation needs Python,
``add_function_column`` runs a vectorised function over Arrow batches
(pandas Series in, Series out) and ``map_rows`` runs a per-row function over
batches of a partition; both keep the work on the executors.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql import DataFrame, functions as F, types as T

# Ship this module's worker functions by value, so executors need not have the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def add_function_column(df: DataFrame, name: str, fn: Callable[..., pd.Series],
                        input_cols: Sequence[str],
                        return_type: T.DataType | str = T.DoubleType()) -> DataFrame:
    """Add ``name`` = fn(*input columns as pandas Series), run over Arrow
    batches on the executors."""
    vectorised = F.pandas_udf(fn, returnType=return_type)
    return df.withColumn(name, vectorised(*[F.col(f"`{c}`") for c in input_cols]))


def map_rows(df: DataFrame, fn: Callable[[dict], dict], schema: T.StructType | str) -> DataFrame:
    """Apply a row function (dict in, dict out, possibly another schema) to
    every row. Values arrive in their own types, NULL as None. Rows are handed
    over in Arrow batches, one batch at a time."""
    out_schema = schema if isinstance(schema, T.StructType) else T._parse_datatype_string(schema)
    arrow_schema = to_arrow_schema(out_schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist([fn(r) for r in batch.to_pylist()], arrow_schema)

    return df.mapInArrow(run, out_schema)


CAPITAL_SUMMARY = "age_text string, net_capital double, n_missing int"


def capital_summary(row: dict) -> dict:
    """Age as text, gains less losses, and how many values are missing: an
    example of a caller-supplied row function, with ``CAPITAL_SUMMARY`` as its
    schema."""
    age, gain, loss = row["age"], row["capital_gain"], row["capital_loss"]
    return {"age_text": None if age is None else str(age),
            "net_capital": None if gain is None or loss is None else gain - loss,
            "n_missing": sum(v is None for v in row.values())}


def weekly_hours_score(hours):
    """ln(h) + sqrt(h) + h^2 of weekly hours, NaN-free: NULL outside ln's domain.
    An example of a caller-supplied column function (pandas Series in and out)."""
    h = hours.astype("float64")
    valid = h > 0
    out = pd.Series(np.nan, index=h.index)
    out[valid] = np.log(h[valid]) + np.sqrt(h[valid]) + h[valid] ** 2
    return out.where(valid, None)
