"""Joins in time, calibration, intervals and summaries of the prediction log
against brute force."""

from __future__ import annotations

import datetime as dt
import random
from bisect import bisect_right
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F, types as T

from tabulark.operators import calibration, prediction_log as plog, timelines
from tabulark.operators.reconciliation import reconcile
from tabulark.plans.prediction_log import jobs

START = dt.datetime(2031, 1, 1)


def minute(n: float) -> dt.datetime:
    return START + dt.timedelta(minutes=n)


@pytest.fixture(scope="module")
def moments(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice("aaab"), minute(rng.randint(0, 900))) for i in range(800)] + [(800, None, minute(3)), (801, "a", None)]
    return rows, spark.createDataFrame(rows, "id long, k string, at timestamp").repartition(5)


def test_latest_event_matches_brute_force(spark, moments):
    rows, table = moments
    rng = random.Random(4)
    events = [(n, rng.choice("aaabc"), minute(rng.randint(100, 1200))) for n in range(150)]
    found = timelines.join_latest(table, "at", spark.createDataFrame(events, "n long, k string, happened timestamp"),
                                  "happened", "n", ["k"], F.lit(minute(900)))
    got = {r.id: (r.n, r.happened) for r in found.collect()}
    assert len(got) == len(rows) == found.count()
    for i, k, at in rows:
        known = [(h, n) for n, key, h in events if key == k and at and h <= at]
        assert got[i] == (max(known)[::-1] if known else (None, None))
    assert "Cartesian" not in found._jdf.queryExecution().toString()


@pytest.mark.parametrize("broadcast", ["-1", "10m"])
def test_spans_match_brute_force(spark, moments, broadcast):
    rows, table = moments
    rng = random.Random(5)
    spans = [(n, rng.choice("ab"), a := rng.randint(0, 900), a + rng.choice([0, 1, 7, 700])) for n in range(60)]
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
        held = spark.createDataFrame([(n, k, minute(a), minute(b)) for n, k, a, b in spans],
                                     "n long, k string, a timestamp, b timestamp")
        found = Counter((r.id, r.n) for r in timelines.join_spans(table, "at", held, "a", "b", ["k"]).collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert found == Counter((i, n) for i, k, at in rows for n, key, a, b in spans
                            if at and k == key and minute(a) <= at <= minute(b))
    assert timelines.join_spans(table, "at", held.limit(0), "a", "b", ["k"], "left").count() == len(rows)


def test_pools_give_the_least_squares():
    def max_min(rates, n):   # the textbook formula of isotonic regression
        mean = lambda a, b: sum(rates[a:b + 1]) / sum(n[a:b + 1])
        return [max(min(mean(a, b) for b in range(i, len(n))) for a in range(i + 1)) for i in range(len(n))]
    rng = random.Random(6)
    for size in (1, 2, 9, 30):
        n = [rng.randint(1, 5) for _ in range(size)]
        positive = [rng.randint(0, k) for k in n]
        pools = calibration.pool(positive, n)
        rate = [sum(p for p, q in zip(positive, pools) if q == x) / sum(k for k, q in zip(n, pools) if q == x) for x in pools]
        assert rate == pytest.approx(max_min(positive, n))


@pytest.mark.parametrize("rows_per_range", [5, 50_000])
def test_calibration_matches_one_pass(spark, odd, rows_per_range):
    log = plog.earliest_deliveries(spark.read.parquet(f"{odd}/scored_rows.parquet"))
    found = calibration.calibrated_rates(log, ["run_id"], rows_per_range=rows_per_range).toPandas()
    rows = log.where("label is not null and probability is not null").toPandas()
    assert len(found) == len(rows[["run_id", "probability"]].drop_duplicates())
    for run, part in found.sort_values("probability").groupby("run_id"):
        points = rows[rows.run_id == run].assign(pos=lambda r: r.label == 1).groupby("probability").pos.agg(["sum", "size"])
        pools = calibration.pool(points["sum"], points["size"])
        expected = points.groupby(pools)["sum"].transform("sum") / points.groupby(pools)["size"].transform("sum")
        assert np.allclose(part.calibrated, expected) and (part.n_rows == points["size"].to_numpy()).all()


def test_intervals_repeat_and_cover_the_quantiles(spark, tiny):
    found = jobs.run_metric_intervals(spark, tiny)
    rows = {r.run_id: r for r in found.collect()}
    assert rows == {r.run_id: r for r in found.repartition(3).collect()}
    log = jobs.run_hard_metrics(spark, tiny).collect()
    assert set(rows) == {r.run_id for r in log}
    for r in log:
        if min(r.tp + r.fn, r.fp + r.tn, r.tp + r.fp, r.fn + r.tn) < 100:
            continue
        tp, fp, fn, tn = np.random.default_rng(9).multinomial(
            r.n_rows, np.array([r.tp, r.fp, r.fn, r.tn]) / r.n_rows, 50_000).T
        low, high = np.quantile((1 + tp / (tp + fn) - fp / (fp + tn)) / 2, [0.025, 0.975])
        got = rows[r.run_id]
        assert max(abs(got.roc_low - low), abs(got.roc_high - high)) < 0.2 * (high - low)
        assert got.roc_low < got.area_under_roc < got.roc_high and got.pr_low < got.area_under_pr < got.pr_high


@pytest.mark.parametrize("which", ["small", "odd"])
def test_monthly_quantiles_come_from_daily_summaries(spark, request, tmp_path, which):
    folder = request.getfixturevalue(which)
    found = jobs.probability_quantile_history(spark, folder, str(tmp_path)).collect()
    summaries = spark.read.parquet(f"{tmp_path}/summaries")
    assert summaries.count() == summaries.select("run_id", "day").distinct().count()
    log = plog.earliest_deliveries(spark.read.parquet(f"{folder}/scored_rows.parquet")).where("probability is not null")
    groups = log.select("run_id", F.trunc(plog.utc_day("scored_at"), "month").alias("month"), "probability") \
        .toPandas().groupby(["run_id", "month"]).probability
    assert len(found) == len(groups)
    for r in found:
        values = np.sort(groups.get_group((r.run_id, r.month)).to_numpy())
        assert r.n_rows == len(values) and r.p05 <= r.p50 <= r.p95
        for share, value in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            assert np.searchsorted(values, value, "left") / len(values) <= share + 0.01
            assert np.searchsorted(values, value, "right") / len(values) >= share - 0.01


def test_a_new_setting_needs_no_change(spark, tiny):
    runs = spark.read.parquet(f"{tiny}/model_runs.parquet")
    wider = runs.withColumn("params", F.col("params").withField("depth_limit", F.lit(3)).withField("kind", F.lit("x")))
    found = plog.setting_effects(jobs.compare_models(spark, tiny), wider)
    added = found.where("setting = 'depth_limit'").agg(F.sum("n_runs")).first()[0]
    assert added == jobs.compare_models(spark, tiny).count() and not found.where("setting = 'kind'").count()


def test_overlap_of_runs_is_close(spark):
    log = spark.range(400_000).select(F.when(F.col("id") < 250_000, 1).otherwise(2).cast("long").alias("run_id"),
                                      F.when(F.col("id") < 250_000, F.col("id")).otherwise(F.col("id") - 100_000).alias("row_no"))
    runs = spark.createDataFrame([(1, "test", minute(0)), (2, "test", minute(1))], "run_id long, dataset string, fitted_at timestamp")
    from tabulark.operators.scoring_history import record_overlap
    (row,) = record_overlap(log.union(log), runs).collect()
    assert (row.run_id, row.previous_run_id) == (2, 1)
    assert (row.n_common, row.n_only_run, row.n_only_previous) == pytest.approx((100_000, 50_000, 150_000), rel=0.03)


def test_reconciliation_counts_repeats(spark):
    schema = T.StructType([T.StructField("a", T.IntegerType()), T.StructField("b c", T.StringType())])
    source = spark.createDataFrame([(1, "x")] * 3 + [(2, None), (None, "y"), (4, "z")], schema)
    loaded = spark.createDataFrame([(1, "x")] * 2 + [(2, None), (None, "y"), (5, "z")], schema)
    assert sorted(map(tuple, reconcile(source, loaded).collect())) == [(1, "x", 3, 2), (4, "z", 1, 0), (5, "z", 0, 1)]
    assert sorted(r[2:] for r in reconcile(loaded, source).collect()) == [(0, 1), (1, 0), (2, 3)]
    assert reconcile(source, source).count() == 0
    with pytest.raises(ValueError):
        reconcile(source, loaded.drop("a"))
