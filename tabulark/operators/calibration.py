"""Correct predicted probabilities so that they match observed rates, without
reversing their order (isotonic regression).

Neighbouring probabilities whose observed rates fall are pooled until rates
rise throughout. Pooling can start anywhere with the same result, so every
range of a large group is pooled on its own first; only the pools that are
left meet in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from tabulark.operators.curves import score_points
from tabulark.operators.running import ROWS_PER_RANGE, in_ranges


def pool(positive: Sequence[int], rows: Sequence[int]) -> np.ndarray:
    """Number of each entry's pool. Entries are ordered by score; a pool's rate
    is its positives over its rows, and rates rise strictly from pool to pool."""
    pools: list[list[int]] = []
    for p, n in zip(positive, rows):
        pools.append([int(p), int(n), 1])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    return np.repeat(np.arange(len(pools)), [size for _, _, size in pools])


def calibrated_rates(scored: DataFrame, group_cols: Sequence[str], score: str = "probability",
                     label: str = "label", rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Per group and distinct score: n_rows and ``calibrated``, the value there
    of the never-falling function with the least squared error against the
    outcomes (1 for label 1.0, else 0), over rows with a label and a score."""
    groups = list(group_cols)
    points = (score_points(scored, groups, score, label)
              .select(*groups, F.col(score).cast("double").alias(score), "pos", (F.col("pos") + F.col("neg")).alias("n_rows")))
    ranged, columns = in_ranges(points, groups, [F.col(score)], rows_per_range), points.columns

    def pool_range(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(score, ignore_index=True)
        numbers = pool(part["pos"], part["n_rows"])
        return part[columns].assign(pool=part[score].groupby(numbers).transform("min"))

    def pool_group(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("pool", ignore_index=True)
        totals = part[["pos", "n_rows"]].groupby(pool(part["pos"], part["n_rows"])).transform("sum")
        return part[[*groups, "pool"]].assign(calibrated=totals["pos"] / totals["n_rows"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in points.schema)
    keys = ", ".join(f"`{g}` {points.schema[g].dataType.simpleString()}" for g in groups)
    pooled = ranged.groupBy("_group", "_range").applyInPandas(pool_range, f"{schema}, pool double")
    rates = (pooled.groupBy(*groups, "pool").agg(F.sum("pos").alias("pos"), F.sum("n_rows").alias("n_rows"))
             .groupBy(*groups).applyInPandas(pool_group, f"{keys}, pool double, calibrated double"))
    return pooled.join(rates, [*groups, "pool"]).select(*groups, score, "n_rows", "calibrated")
