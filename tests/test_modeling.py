"""Encoding and modelling jobs: deterministic ones against reference SQL,
model fits against closed forms, brute force or quality floors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tabulark.operators import encoding
from tabulark.plans import reference_sql, reference_sql_names
from tabulark.plans.modeling import jobs
from tests.sql_compare import assert_matches_sql


@pytest.mark.parametrize("name", reference_sql_names("modeling"))
@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_job_matches_reference_sql(spark, request, name, which):
    folder = request.getfixturevalue(which)
    df = getattr(jobs, name)(spark, folder)
    assert_matches_sql(df, folder, reference_sql("modeling", name))


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_numeric_target_sets_rows_aside(spark, request, which, tmp_path):
    folder = request.getfixturevalue(which)
    kept = jobs.prepare_numeric_target(spark, folder, str(tmp_path))
    aside = spark.read.parquet(f"{tmp_path}/quarantine")
    assert {r.reason for r in aside.select("reason").distinct().collect()} <= {"null_value", "unseen_value"}
    for split in ("train", "test"):
        total = spark.read.parquet(f"{folder}/census_{split}.parquet").count()
        assert kept.where(F.col("split") == split).count() + aside.where(F.col("split") == split).count() == total


def test_large_tables_are_fitted_in_few_full_partitions():
    assert [encoding.fitting_partitions(n) for n in (0, 20_000, 20_001, 480_000)] == [1, 1, 2, 24]
    assert [encoding.fitting_partitions(n) for n in (20_000_000, 120_000_000)] == [24, 120]


def test_rows_of_one_split_are_encoded_without_reading_the_other(spark, tiny):
    train = jobs.prepared_census(spark, tiny).for_fitting("train")
    assert not [f for f in train.inputFiles() if "census_test" in f]
    assert train.count() == jobs.prepared_census(spark, tiny).rows.where("split = 'train'").count()


def test_encoders_are_fitted_on_train_only(spark, tiny):
    train = spark.read.parquet(f"{tiny}/census_train.parquet")
    test = spark.read.parquet(f"{tiny}/census_test.parquet")
    a = encoding.prepare_splits(train, test, "income").encoder
    b = encoding.prepare_splits(train, test.limit(10), "income").encoder
    assert sorted(map(tuple, a.levels.collect())) == sorted(map(tuple, b.levels.collect()))


def test_many_levels_and_a_single_level_are_encoded(spark):
    rows = spark.range(12_000).select(
        F.concat(F.lit("v"), "id").alias("many"), F.lit("one").alias("single"),
        F.when(F.col("id") % 3 == 0, "a").otherwise("b").alias("y"), F.col("id").cast("double").alias("x"))
    prepared = encoding.prepare_splits(rows, rows.limit(5), "y")
    assert prepared.encoder.n_levels == {"many": 12_000, "single": 1, "y": 2}
    assert prepared.encoder.blocks == ["many"] and prepared.quarantine.count() == 0
    first = prepared.rows.where("split = 'test'").first()
    assert first.features.size == 1 + 11_999


def test_a_single_level_gives_an_empty_one_hot_array(spark, tmp_path):
    for split in ("train", "test"):
        spark.range(3).select(F.lit("x").alias("education")).write.parquet(f"{tmp_path}/census_{split}.parquet")
    assert {tuple(r.education_vec) for r in jobs.one_hot_encode(spark, str(tmp_path)).collect()} == {()}


def test_prepared_tables_are_written_without_sorting_their_rows(spark, tiny, tmp_path, monkeypatch):
    write, plans = jobs.write_table, {}

    def explained(df, folder, name, partition_by):
        df.limit(0).write.partitionBy(*partition_by).saveAsTable(f"prepared_{name}")
        df.createOrReplaceTempView("prepared")
        plans[name] = spark.sql(f"EXPLAIN INSERT INTO prepared_{name} BY NAME SELECT * FROM prepared").first()[0]
        spark.sql(f"DROP TABLE prepared_{name}")
        return write(df, folder, name, partition_by)

    monkeypatch.setattr(jobs, "write_table", explained)
    before = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    rows = jobs.census_feature_preparation(spark, tiny, str(tmp_path))
    assert {r.split for r in rows.select("split").distinct().collect()} == {"train", "test"}
    assert set(plans) == {"rows", "quarantine"}
    assert all("WriteFiles" in plan and "Sort [split" not in plan for plan in plans.values())
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == before


def test_unseen_and_null_rows_are_quarantined(spark, odd):
    prepared = jobs.prepared_census(spark, odd)
    reasons = {r.reason for r in prepared.quarantine.select("reason").distinct().collect()}
    assert reasons <= {"null_value", "unseen_value"} and "null_value" in reasons
    n_rows = prepared.rows.count() + prepared.quarantine.count()
    total = (spark.read.parquet(f"{odd}/census_train.parquet").count()
             + spark.read.parquet(f"{odd}/census_test.parquet").count())
    assert n_rows == total


def test_naive_bayes_matches_closed_form(spark, tiny):
    got = {(r.label, r.feature_index): r.log_prob for r in jobs.naive_bayes_fit(spark, tiny).collect()}
    rows = jobs.prepared_census(spark, tiny).with_array_features().where("split = 'train'")
    x = rows.select("label", "features").toPandas()
    feats = np.array(x["features"].tolist())
    labels = x["label"].to_numpy()
    n, d = feats.shape
    for c in (0.0, 1.0):
        n_c = (labels == c).sum()
        assert got[(c, None)] == pytest.approx(np.log((n_c + 1) / (n + 2)), rel=1e-9)
        s_cj = feats[labels == c].sum(axis=0)
        expect = np.log((s_cj + 1) / (s_cj.sum() + d))
        for j in range(d):
            assert got[(c, j)] == pytest.approx(expect[j], rel=1e-7)


def test_regression_matches_least_squares(spark, tiny):
    got = {r.dataset: r for r in jobs.regression_numeric_target(spark, tiny).collect()}
    rows = jobs.prepare_numeric_target(spark, tiny).toPandas()
    train = rows[rows.split == "train"]
    x = np.column_stack([np.ones(len(train)), np.array(train.features.tolist())])
    coef, *_ = np.linalg.lstsq(x, train.label.to_numpy(), rcond=None)
    for split in ("train", "test"):
        part = rows[rows.split == split]
        xs = np.column_stack([np.ones(len(part)), np.array(part.features.tolist())])
        res = xs @ coef - part.label.to_numpy()
        y = part.label.to_numpy()
        assert got[split].n == len(part)
        assert got[split].rmse == pytest.approx(np.sqrt(np.mean(res ** 2)), rel=1e-4)
        assert got[split].mae == pytest.approx(np.mean(np.abs(res)), rel=1e-4)
        r2 = 1 - (res ** 2).sum() / ((y - y.mean()) ** 2).sum()
        assert got[split].r2 == pytest.approx(r2, rel=1e-3, abs=1e-4)


def test_model_comparison_has_ten_rows_and_useful_fits(spark, tiny):
    rows = jobs.census_model_comparison(spark, tiny).collect()
    assert {(r.model, r.dataset) for r in rows} == {
        (m, d) for m in ("logistic_regression", "random_forest", "boosted_trees", "linear_svm",
                         "naive_bayes") for d in ("train", "test")}
    # A constant prediction has an area of 0.5.
    least = {"logistic_regression": 0.7, "boosted_trees": 0.68, "linear_svm": 0.7, "random_forest": 0.6}
    for r in rows:
        assert least.get(r.model, 0.5) <= r.area_under_roc <= 1.0 and 0.0 <= r.area_under_pr <= 1.0


def test_fit_model_suite_lists_every_model(spark, tiny):
    rows = jobs.fit_model_suite(spark, tiny).collect()
    n_train = jobs.prepared_census(spark, tiny).rows.where("split = 'train'").count()
    assert sorted(r.model_name for r in rows) == sorted(
        ["logistic_regression", "random_forest", "boosted_trees", "linear_svm", "naive_bayes"])
    assert all(r.kind == "classification" and r.n_train == n_train for r in rows)


def test_batch_predict_scores_every_prepared_test_row(spark, tiny):
    scored = jobs.batch_predict(spark, tiny)
    n_test = jobs.prepared_census(spark, tiny).rows.where("split = 'test'").count()
    assert scored.count() == n_test
    bad = scored.where((F.col("probability") < 0) | (F.col("probability") > 1)
                       | (F.col("prediction") != (F.col("probability") > 0.5).cast("double")))
    assert bad.count() == 0


def test_single_model_jobs_give_train_and_test_rows(spark, tiny):
    for job in (jobs.logistic_regression_fit, jobs.linear_svm_fit):
        rows = job(spark, tiny).collect()
        assert sorted(r.dataset for r in rows) == ["test", "train"]


def test_tuning_picks_settings_from_the_candidates(spark, tiny):
    result = {r.model_name: r for r in jobs.census_model_tuning(spark, tiny).collect()}
    grid = spark.read.parquet(f"{tiny}/param_grid.parquet").collect()
    assert set(result) == {g.model_name for g in grid}
    for g in grid:
        r = result[g.model_name]
        assert r.best_params[g.param_name] in g.candidates
        assert 0.0 <= r.cv_area_under_roc <= 1.0 and 0.0 <= r.test_area_under_roc <= 1.0


def test_fit_on_train_leaves_test_out_of_the_fit(spark, tiny):
    from pyspark.ml.feature import StringIndexer
    train = spark.read.parquet(f"{tiny}/census_train.parquet").select("education")
    test = spark.read.parquet(f"{tiny}/census_test.parquet").select("education")
    model, _, scored = encoding.fit_on_train(
        StringIndexer(inputCol="education", outputCol="i", handleInvalid="keep"), train, test)
    train_levels = {r.education for r in train.distinct().collect() if r.education is not None}
    assert set(model.labels) == train_levels
    assert scored.count() == test.count()
    with pytest.raises(ValueError):
        encoding.fit_on_train(StringIndexer(inputCol="education", outputCol="i"), train,
                              test.withColumnRenamed("education", "other"))


def test_feature_importances_cover_every_column_and_sum_to_one(spark, tiny):
    rows = jobs.feature_importance_report(spark, tiny).collect()
    by_model: dict[str, dict[str, float]] = {}
    for r in rows:
        by_model.setdefault(r.model_name, {})[r.column_name] = r.importance
    assert set(by_model) == {"random_forest", "boosted_trees"}
    train = spark.read.parquet(f"{tiny}/census_train.parquet")
    for imp in by_model.values():
        assert set(imp) == set(train.columns) - {"income"}
        assert sum(imp.values()) == pytest.approx(1.0)
        assert all(v >= 0 for v in imp.values())


def test_segment_metrics_partition_the_prepared_rows(spark, tiny):
    rows = jobs.segment_metrics(spark, tiny).collect()
    prepared = jobs.prepared_census(spark, tiny).rows
    for dataset in ("train", "test"):
        got = sum(r.n_rows for r in rows if r.dataset == dataset)
        assert got == prepared.where(f"split = '{dataset}'").count()
    assert {r.segment_value for r in rows} <= {"Male", "Female"}
    assert all(0.0 <= r.area_under_roc <= 1.0 for r in rows)


def test_regressions_share_the_least_squares_result(spark, tiny, tmp_path):
    rows = jobs.census_regression_comparison(spark, tiny, str(tmp_path)).collect()
    assert len(rows) == 6 and {r.model for r in rows} == {"linear_regression", "random_forest", "boosted_trees"}
    alone = {r.dataset: r for r in jobs.regression_numeric_target(spark, tiny).collect()}
    for r in rows:
        assert r.rmse >= r.mae >= 0 and r.r2 <= 1 and (r.dataset == "test" or r.r2 > 0)
        if r.model == "linear_regression":
            assert (r.n, r.rmse, r.r2) == pytest.approx((alone[r.dataset].n, alone[r.dataset].rmse,
                                                         alone[r.dataset].r2), abs=1e-6)
    assert spark.read.parquet(f"{tmp_path}/metrics").count() == 6


def test_records_without_an_income_are_scored(spark, tiny, tmp_path):
    jobs.save_income_model(spark, tiny, f"{tmp_path}/models")
    # Made-up changes of one stored line: no income, an unseen value, a missing number.
    line = spark.read.parquet(f"{tiny}/census_lines.parquet").where("line like '%K'").first().line.split(",")
    lines = [line, line[:14] + [""], line[:6] + ["Lamplighter of old"] + line[7:], [""] + line[1:], ["x"]]
    rows = spark.createDataFrame([("f", i, ",".join(v)) for i, v in enumerate(lines)],
                                 "file_name string, line_no bigint, line string")
    got = {r.line_no: r for r in jobs.score_extract(
        spark, rows, f"{tmp_path}/models", f"{tmp_path}/out").collect()}
    assert [got[i].status for i in range(4)] == ["scored", "scored", "unseen_value", "null_value"]
    assert got[0].probability == got[1].probability and 4 not in got
