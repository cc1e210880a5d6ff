"""How strongly pairs of columns go together.

Rows are counted or summed up per value before any shuffle, so what moves is
one row per distinct pair of values and task, however many rows share it. These
counts and sums are read several times but made once, as long as all their uses
ask for the same columns of the same plan.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, functions as F

from tabulark.operators.columns import factor_columns, numeric_columns
from tabulark.operators.summaries import long_values

PAIR = ["column_a", "column_b"]


def correlations(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson's coefficient of each pair of numeric columns, in one pass."""
    pairs = list(combinations(columns, 2))
    aggregates = []
    for i, (a, b) in enumerate(pairs):
        x, y = F.col(f"`{a}`").cast("double"), F.col(f"`{b}`").cast("double")
        x, y = F.when(y.isNotNull(), x), F.when(x.isNotNull(), y)
        aggregates += [F.count(x).alias(f"n{i}"),
                       (F.covar_pop(x, y) / F.nullif(F.stddev_pop(x) * F.stddev_pop(y), F.lit(0.0))).alias(f"r{i}")]
    rows = [F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"), F.lit("correlation").alias("measure"),
                     F.col(f"n{i}").alias("n"), F.col(f"r{i}").alias("strength"))
            for i, (a, b) in enumerate(pairs)]
    return df.agg(*aggregates).select(F.inline(F.array(*rows)))


def cramers_v(df: DataFrame, columns: list[str]) -> DataFrame:
    """Cramér's V (uncorrected) of each pair of string columns."""
    pairs = list(combinations(columns, 2))
    cells = [F.struct(F.lit(i).alias("pair"), F.col(f"`{a}`").alias("a"), F.col(f"`{b}`").alias("b"))
             for i, (a, b) in enumerate(pairs)]
    counts = (df.select(F.inline(F.array(*cells))).where("a is not null and b is not null")
              .groupBy("pair", "a", "b").agg(F.count(F.lit(1)).alias("n_cell")))
    of_a = counts.groupBy("pair", "a").agg(F.sum("n_cell").alias("n_a"))
    of_b = counts.groupBy("pair", "b").agg(F.sum("n_cell").alias("n_b"))
    # Counting n_a and n_b, not rows, leaves the plans of of_a and of_b as they are in sums.
    levels = (of_a.groupBy("pair").agg(F.count("n_a").alias("levels_a"))
              .join(of_b.groupBy("pair").agg(F.count("n_b").alias("levels_b")), "pair"))
    cell = F.col("n_cell").cast("double")
    sums = (counts.join(of_a, ["pair", "a"]).join(of_b, ["pair", "b"]).groupBy("pair")
            .agg(F.sum("n_cell").alias("n"), F.sum(cell * cell / F.col("n_a") / F.col("n_b")).alias("_share")))
    # chi-squared / n = sum(cell^2 / (row total * column total)) - 1
    least = F.nullif(F.least("levels_a", "levels_b") - 1, F.lit(0))
    strength = F.sqrt(F.greatest(F.col("_share") - 1, F.lit(0.0)) / least)
    return _for_all_pairs(df, pairs, sums.join(levels, "pair").select(
        "pair", "n", strength.alias("strength")), "cramers_v", ["pair"])


def correlation_ratios(df: DataFrame, factors: list[str], numeric: list[str]) -> DataFrame:
    """Correlation ratio of each string column with each numeric column: the
    root of the share of the number's variance that the string's values explain."""
    numbers = df.select(*[F.col(f"`{c}`") for c in factors],
                        *[F.col(f"`{c}`").cast("double").alias(f"_x{i}") for i, c in enumerate(numeric)])
    summaries = [F.struct(F.count(f"_x{i}").alias("n"), F.avg(f"_x{i}").alias("mean"),
                          F.var_pop(f"_x{i}").alias("variance"), F.min(f"_x{i}").alias("low"),
                          F.max(f"_x{i}").alias("high")).alias(f"_s{i}") for i in range(len(numeric))]

    def groups() -> DataFrame:
        return (long_values(numbers, factors, [f"_x{i}" for i in range(len(numeric))]).where("value is not null")
                .groupBy("column_name", "value").agg(*summaries)
                .select(F.col("column_name").alias("factor"), F.inline(F.array(*[
                    F.struct(F.lit(c).alias("number"), F.col(f"_s{i}").alias("s"))
                    for i, c in enumerate(numeric)])))
                .select("factor", "number", "s.*").where("n > 0"))

    # Joined with itself, one frame would get other column ids on one side, and Spark
    # would not see that both sides are the same.
    means = groups().groupBy("factor", "number").agg((F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("_mean"))
    between = F.sum(F.col("n") * (F.col("mean") - F.col("_mean")) ** 2)
    ratio = F.sqrt(between / F.nullif(between + F.sum(F.col("n") * F.col("variance")), F.lit(0.0)))
    order = {c: i for i, c in enumerate(df.columns)}
    pairs = [(f, x) if order[f] < order[x] else (x, f) for f in factors for x in numeric]
    factor_first = F.concat_ws("\n", "factor", "number").isin(
        ["\n".join(p) for p in pairs if p[0] in factors])
    found = (groups().join(F.broadcast(means), ["factor", "number"]).groupBy("factor", "number")
             .agg(F.sum("n").alias("n"),
                  F.when((F.min("low") < F.max("high")) & (F.count(F.lit(1)) > 1), ratio).alias("strength"))
             .select(F.when(factor_first, F.col("factor")).otherwise(F.col("number")).alias("column_a"),
                     F.when(factor_first, F.col("number")).otherwise(F.col("factor")).alias("column_b"),
                     "n", "strength"))
    return _for_all_pairs(df, pairs, found, "correlation_ratio")


def _for_all_pairs(df: DataFrame, pairs: list[tuple[str, str]], found: DataFrame, measure: str,
                   key: list[str] = PAIR) -> DataFrame:
    """``found`` with a row for every pair, also for those without common rows.
    It names pairs by ``key``: both columns, or ``pair``, the place in ``pairs``."""
    every = df.sparkSession.createDataFrame(
        [(i, a, b) for i, (a, b) in enumerate(pairs)], "pair int, column_a string, column_b string")
    return every.join(found, key, "left").select(
        *PAIR, F.lit(measure).alias("measure"), F.coalesce("n", F.lit(0).cast("long")).alias("n"), "strength")


def column_associations(df: DataFrame) -> DataFrame:
    """One row per pair of string, int and double columns, column_a standing
    first in the schema: measure ('correlation' of two numbers, 'cramers_v' of
    two strings, 'correlation_ratio' of one each), n (rows where both are
    known; only these count) and strength. Strength is NULL if either column
    has fewer than two distinct values in these rows."""
    factors, numeric = factor_columns(df), numeric_columns(df)
    parts = []
    if len(numeric) > 1:
        parts.append(correlations(df, numeric))
    if len(factors) > 1:
        parts.append(cramers_v(df, factors))
    if factors and numeric:
        parts.append(correlation_ratios(df, factors, numeric))
    if not parts:
        return df.sparkSession.createDataFrame(
            [], "column_a string, column_b string, measure string, n bigint, strength double")
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result
