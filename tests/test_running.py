"""Running totals computed by slices equal the window over whole groups."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window, functions as F

from tabulark.operators.curves import ranking_areas
from tabulark.operators.running import previous_values, rank_within_groups, running_totals


@pytest.mark.parametrize("seed,rows_per_range", [(1, 1000), (2, 40), (3, 2)])
def test_running_totals_match_the_window(spark, seed, rows_per_range):
    rng = random.Random(seed)
    rows = [(rng.choice(["a", "b", None]), rng.randint(0, 400), rng.randint(0, 3))
            for _ in range(3000)]
    df = (spark.createDataFrame(rows, "g string, k int, m int")
          .groupBy("g", "k").agg(F.sum("m").cast("bigint").alias("m")))
    got = running_totals(df, ["g"], [-F.col("k")], ["m"], rows_per_range=rows_per_range)
    w = Window.partitionBy("g").orderBy(F.col("k").desc()).rowsBetween(
        Window.unboundedPreceding, 0)
    expected = df.withColumn("cum_m", F.sum("m").over(w))
    assert sorted(map(tuple, got.collect()), key=repr) == \
        sorted(map(tuple, expected.collect()), key=repr)


@pytest.mark.parametrize("rows_per_range", [3, 50_000])
def test_previous_values_match_the_window(spark, rows_per_range):
    df = spark.range(2000).select(F.when(F.col("id") % 7 > 1, "hot").when(F.col("id") % 7 > 0, "b").alias("g"),
                                  F.when(F.col("id") % 5 > 0, F.col("id")).alias("v"), F.hash("id").alias("k"))
    got = previous_values(df, ["g"], [-F.col("k")], "v", "before", rows_per_range)
    expected = df.withColumn("before", F.lag("v").over(Window.partitionBy("g").orderBy(F.col("k").desc())))
    assert sorted(map(repr, got.collect())) == sorted(map(repr, expected.collect()))


def test_rank_without_groups_is_a_global_row_number(spark):
    df = spark.range(500).withColumn("v", (F.col("id") * 7919) % 500)
    ranked = rank_within_groups(df, [], [F.col("v")], "r")
    assert sorted((r.v, r.r) for r in ranked.collect()) == [(i, i + 1) for i in range(500)]


def test_large_ids_stay_separate_and_one_large_group_is_cut(spark):
    big = 2 ** 53 + 1
    df = spark.range(4000).select(
        F.when(F.col("id") % 10 > 0, big).otherwise(big + 1).alias("g"), F.col("id").alias("k"))
    ranked = rank_within_groups(df, ["g"], [F.col("k")], "r")
    assert ranked.schema["r"].dataType.simpleString() == "bigint"
    assert {r.g: r.n for r in ranked.groupBy("g").agg(F.max("r").alias("n")).collect()} == {big: 3600, big + 1: 400}
    plan = ranked._jdf.queryExecution().toString()
    assert "Python" not in plan and "InPandas" not in plan and "_range" in plan


def test_ranking_areas_match_pairwise_counting(spark):
    rng = random.Random(7)
    # Made-up scores with many ties.
    rows = [(rng.randint(0, 1), rng.randint(0, 20) / 20, float(rng.random() < 0.3))
            for _ in range(400)]
    df = spark.createDataFrame(rows, "g int, probability double, label double")
    got = {r.g: r for r in ranking_areas(df, ["g"]).collect()}
    for g in (0, 1):
        pos = [p for gg, p, lab in rows if gg == g and lab == 1.0]
        neg = [p for gg, p, lab in rows if gg == g and lab != 1.0]
        wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
        assert got[g].area_under_roc == pytest.approx(wins / (len(pos) * len(neg)), rel=1e-12)
