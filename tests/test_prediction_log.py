"""Prediction-log jobs against their reference SQL, plus properties of the
approximate and custom operators."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tabulark.operators import curves, prediction_log as plog
from tabulark.plans import reference_sql, reference_sql_names
from tabulark.plans.prediction_log import jobs
from tests.sql_compare import assert_matches_sql


@pytest.mark.parametrize("name", reference_sql_names("prediction_log"))
@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_job_matches_reference_sql(spark, request, name, which):
    folder = request.getfixturevalue(which)
    df = getattr(jobs, name)(spark, folder)
    assert_matches_sql(df, folder, reference_sql("prediction_log", name))


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_binned_roc_is_within_one_percent_of_exact(spark, request, which):
    folder = request.getfixturevalue(which)
    approx = jobs.approx_roc_binned(spark, folder)
    exact = jobs.ranking_roc_from_scores(spark, folder).withColumnRenamed(
        "area_under_roc", "exact")
    rows = approx.join(exact, "run_id", "full").collect()
    assert rows
    for r in rows:
        if r.exact is None:
            continue
        assert abs(r.area_under_roc - r.exact) <= 0.01 * r.exact, r


def test_earliest_delivery_wins_and_ties_break_on_prediction(spark):
    # Made-up log rows: one record delivered three times.
    rows = [
        (1, 7, 1.0, 1.0, 0.9, "2031-01-01 00:00:00", "2031-01-01 02:00:00"),
        (1, 7, 0.0, None, 0.2, "2031-01-01 00:00:00", "2031-01-01 01:00:00"),
        (1, 7, 1.0, 0.0, 0.3, "2031-01-01 00:00:00", "2031-01-01 01:00:00"),
        (2, 7, None, 1.0, None, "2031-01-01 00:00:00", "2031-01-01 01:00:00"),
    ]
    log = spark.createDataFrame(rows, "run_id long, row_no long, label double, prediction double, "
                                      "probability double, scored_at string, ingested_at string")
    log = log.withColumns({c: F.to_timestamp(c) for c in ("scored_at", "ingested_at")})
    got = {r.run_id: r for r in plog.earliest_deliveries(log).collect()}
    assert got[1].prediction == 0.0 and got[1].probability == 0.3
    assert got[2].label is None


def test_hard_areas_match_the_single_point_formula(spark):
    # (tp, fp, fn, tn) -> expected (roc, pr), worked out by hand.
    cases = {(3, 2, 1, 6): (0.75, 0.566667), (0, 0, 4, 6): (0.5, 0.4), (4, 6, 0, 0): (0.5, 0.4),
             (0, 3, 4, 3): (0.25, 0.2), (0, 2, 0, 3): (0.0, 0.0), (2, 0, 3, 0): (1.0, 1.0)}
    rows = []
    for i, (tp, fp, fn, tn) in enumerate(cases):
        rows += [(i, 1.0, 1.0)] * tp + [(i, 0.0, 1.0)] * fp + [(i, 1.0, 0.0)] * fn \
            + [(i, 0.0, 0.0)] * tn
    df = spark.createDataFrame(rows, "g int, label double, prediction double")
    got = {r.g: (r.area_under_roc, r.area_under_pr)
           for r in plog.hard_metrics(df, ["g"]).collect()}
    for i, key in enumerate(cases):
        roc, pr = cases[key]
        assert got[i][0] == pytest.approx(roc, abs=1e-6)
        assert got[i][1] == pytest.approx(pr, abs=1e-6)


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_lateness_profile_against_exact_quantiles(spark, request, which):
    import numpy as np
    folder = request.getfixturevalue(which)
    got = {r.run_id: r for r in jobs.run_lateness_profile(spark, folder).collect()}
    log = spark.read.parquet(f"{folder}/scored_rows.parquet").select(
        "run_id", ((F.unix_micros("ingested_at") - F.unix_micros("scored_at")) / 1e6).alias("d"))
    pdf = log.toPandas()
    for run_id, part in pdf.groupby("run_id"):
        d = np.sort(part["d"].to_numpy())
        r = got[run_id]
        assert r.n_rows == len(d) and r.max_delay_s == pytest.approx(d[-1])
        for q, v in ((0.5, r.median_delay_s), (0.99, r.p99_delay_s)):
            rank = np.searchsorted(d, v, side="right") / len(d)
            assert abs(rank - q) <= 0.01 + 1.0 / len(d)


def _hours(metrics) -> set:
    """(run, seconds since 1970 of the hour, true positives)."""
    return {tuple(r) for r in metrics.select("run_id", F.col("hour").cast("timestamp").cast("long"), "tp").collect()}


def test_hours_do_not_depend_on_the_session_time_zone(spark, tiny):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        shifted = _hours(jobs.hourly_run_metrics(spark, tiny))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert shifted == _hours(jobs.hourly_run_metrics(spark, tiny))


def test_approximate_area_holds_for_scores_close_together(spark):
    rows = spark.range(20_000).select(
        (F.col("id") % 2).alias("g"), (F.hash("id") % 5 == 0).cast("double").alias("label"),
        F.when(F.col("id") % 2 == 0, F.rand(1) / 10_000).otherwise(F.floor(F.rand(2) * 3)).alias("noise"))
    rows = rows.withColumn("probability", F.col("noise") * (1 + F.col("label"))).cache()
    exact = {r.g: r for r in curves.ranking_areas(rows, ["g"]).collect()}
    for r in curves.approximate_roc_area(rows, ["g"]).collect():
        assert r.n_rows == exact[r.g].n_rows == 10_000
        assert r.area_under_roc == pytest.approx(exact[r.g].area_under_roc, rel=0.01)
    one_class = curves.approximate_roc_area(rows.where("label = 1"), ["g"]).collect()
    assert len(one_class) == 2 and all(r.area_under_roc is None for r in one_class)


def test_evaluation_is_written(spark, tiny, tmp_path):
    shown = jobs.prediction_log_evaluation(spark, tiny, str(tmp_path)).collect()
    assert shown and sorted(shown) == sorted(spark.read.parquet(f"{tmp_path}/metrics").collect())
