"""Profiling jobs against their reference SQL, on regular and irregular tables."""

from __future__ import annotations

import pytest
from pyspark import StorageLevel
from pyspark.sql import functions as F

from tabulark.operators import associations, extracts, imputation, profiles, summaries
from tabulark.plans import reference_sql, reference_sql_names
from tabulark.plans.profiling import jobs
from tests.sql_compare import assert_matches_sql

ORDERED = {"census_wrangling_report", "capital_gain_by_education"}


@pytest.mark.parametrize("name", reference_sql_names("profiling"))
@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_job_matches_reference_sql(spark, request, name, which):
    folder = request.getfixturevalue(which)
    df = getattr(jobs, name)(spark, folder)
    assert_matches_sql(df, folder, reference_sql("profiling", name), ordered=name in ORDERED)


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_approx_distinct_levels_within_five_percent(spark, request, which):
    folder = request.getfixturevalue(which)
    approx = jobs.approx_distinct_levels(spark, folder)
    train = spark.read.parquet(f"{folder}/census_train.parquet")
    test = spark.read.parquet(f"{folder}/census_test.parquet")
    for split, df in (("train", train), ("test", test)):
        n = df.count()
        for r in approx.where(F.col("split") == split).collect():
            exact = df.select(F.count_distinct(r.column_name)).first()[0]
            assert r.n_rows == n
            assert abs(r.n_distinct - exact) <= 0.05 * exact, r


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_bernoulli_sample_size_and_repeatability(spark, request, which):
    folder = request.getfixturevalue(which)
    n = spark.read.parquet(f"{folder}/census_train.parquet").count()
    a = jobs.bernoulli_sample(spark, folder)
    b = jobs.bernoulli_sample(spark, folder)
    k = a.count()
    assert abs(k - 0.1 * n) <= 5 * (0.09 * n) ** 0.5
    assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_clean_extracts_account_for_every_row(spark, request, which, tmp_path):
    folder = request.getfixturevalue(which)
    records = jobs.census_clean_extracts(spark, folder, str(tmp_path))
    removed = spark.read.parquet(f"{tmp_path}/quarantine")
    assert {r.reason for r in removed.select("reason").distinct().collect()} <= {
        "unknown", "conflicting", "repeated"}
    gone = {r.split: r.n for r in removed.groupBy("split").agg(F.count("*").alias("n")).collect()}
    assert "n_rows" not in removed.columns
    for split in ("train", "test"):
        total = spark.read.parquet(f"{folder}/census_{split}.parquet").count()
        assert records.where(F.col("split") == split).count() + gone.get(split, 0) == total
    assert records.dropDuplicates([c for c in records.columns if c not in ("split", "income")]).count() \
        == records.count()


def test_both_clean_tables_are_taken_from_one_count(spark, tiny):
    train, test = (spark.read.parquet(f"{tiny}/census_{split}.parquet") for split in ("train", "test"))
    clean = extracts.clean_extracts(train, test, "income")
    clean.counted.persist(StorageLevel.DISK_ONLY)
    try:
        # What stands before the kept count in a plan is left to do for each table.
        records, quarantine = (df._jdf.queryExecution().executedPlan().toString().split("InMemoryRelation")[0]
                               for df in (clean.records, clean.quarantine))
    finally:
        clean.counted.unpersist()
    assert "Exchange" not in records
    assert "ENSURE_REQUIREMENTS" not in quarantine


def test_clean_extracts_of_odd_rows(spark):
    schema = "age int, job string, income string"
    train = spark.createDataFrame([  # made up: unknowns that repeat, a conflict across splits, copies in both
        (None, " a", "x"), (None, " a", "x"), (1, " ?", "x"), (2, "b", "x"), (2, "b ", "x."), (2, "b", "y"),
        (3, "c", "x"), (3, "c", "x"), (4, "", "x")], schema)
    test = spark.createDataFrame([(2, "b.", "y"), (3, "c", "x."), (5, "d", "x"), (5, "d", "x"), (None, None, "?")], schema)
    clean = extracts.clean_extracts(train, test, "income")
    assert sorted(map(tuple, clean.records.collect())) == [
        ("test", 5, "d", "x"), ("train", 3, "c", "x"), ("train", 4, "", "x")]
    assert sorted(map(tuple, clean.quarantine.collect()), key=repr) == sorted([
        ("train", None, "a", "x", "unknown"), ("train", None, "a", "x", "unknown"), ("train", 1, "?", "x", "unknown"),
        ("test", None, None, "?", "unknown"), ("train", 2, "b", "x", "conflicting"), ("train", 2, "b", "x", "conflicting"),
        ("train", 2, "b", "y", "conflicting"), ("test", 2, "b", "y", "conflicting"), ("train", 3, "c", "x", "repeated"),
        ("test", 3, "c", "x", "repeated"), ("test", 5, "d", "x", "repeated")], key=repr)


def test_an_empty_split_is_listed(spark, tiny):
    train = spark.read.parquet(f"{tiny}/census_train.parquet").select("education", "sex")
    for report in (profiles.unknown_marker_counts, profiles.approx_distinct_levels):
        rows = report(train, train.limit(0)).where("split = 'test'").collect()
        assert sorted((r.column_name, r.n_rows) for r in rows) == [("education", 0), ("sex", 0)]
    assert tuple(summaries.duplicate_summary(train.limit(0)).first()) == (0, 0, 0, 0)


def test_a_frequent_record_is_repeated_by_several_tasks(spark):
    rows = spark.createDataFrame([("hot", 2500), ("b", 1), (None, 3)], "v string, n long")
    repeated = extracts.repeat_rows(rows, "n", chunk_rows=100)
    assert {r.v: r["count"] for r in repeated.groupBy("v").count().collect()} == {"hot": 2500, "b": 1, None: 3}
    chunks = repeated.groupBy(F.spark_partition_id()).count().collect()
    assert len(chunks) == 1 or max(r["count"] for r in chunks) < 2500


def test_wrangling_report_shows_every_column(spark, tiny, capsys):
    jobs.census_wrangling_report(spark, tiny)
    shown = capsys.readouterr().out
    assert all(c in shown for c in spark.read.parquet(f"{tiny}/census_train.parquet").columns)


def test_fill_values_of_ties_even_counts_and_empty_columns(spark):
    schema = "s string, t string, i int, x double, y double"
    train = spark.createDataFrame([("b", None, 1, 1.0, None), ("a", "?", 2, 4.0, None), ("?", "?", None, None, None)], schema)
    fills = imputation.learn_fill_values(train)
    assert {tuple(r) for r in fills.collect()} == {("s", "a", None), ("i", None, 1.0), ("x", None, 2.5)}
    rows = spark.createDataFrame([(None, "?", None, None, None), ("?", "k", 7, 0.0, 3.0)], schema)
    assert [tuple(r) for r in imputation.fill_missing(rows, fills).collect()] == [
        ("a", None, 1, 2.5, None, ["s", "i", "x"]), ("a", "k", 7, 0.0, 3.0, ["s"])]
    nothing = imputation.learn_fill_values(train.limit(0))
    assert nothing.count() == 0
    assert [r.filled for r in imputation.fill_missing(rows, nothing).collect()] == [[], []]


def test_median_of_many_values_equals_the_sorted_middle(spark):
    rows = spark.range(0, 120_001).select((F.xxhash64("id") % 100_003).cast("double").alias("v"))
    ordered = sorted(r.v for r in rows.collect())
    assert imputation.medians(rows, ["v"]).first().median == ordered[60_000]


def test_associations_of_known_relations(spark):
    rows = [(str(i % 3), str(i % 3 + 5), float(i % 3), -2.0 * (i % 3), 1.0, None) for i in range(30)]
    df = spark.createDataFrame(rows, "a string, b string, x double, y double, same double, none string")
    found = {(r.column_a, r.column_b): (r.n, r.strength) for r in associations.column_associations(df).collect()}
    assert len(found) == 15 and found["a", "none"] == (0, None) and found["x", "same"] == (30, None)
    for pair, strength in {("a", "b"): 1, ("x", "y"): -1, ("a", "x"): 1, ("b", "y"): 1}.items():
        assert found[pair] == (30, pytest.approx(strength))
    assert all(r.n == 0 and r.strength is None for r in associations.column_associations(df.limit(0)).collect())


def test_associations_of_rows_with_gaps_and_odd_numbers(spark):
    nan = float("nan")
    rows = [("a", "u", 1, 1.0), ("a", "u", 1, 1.0), ("a", None, 2, nan), (None, "v", 3, 5.0), ("b", "v", None, None), ("b", "", 9, 2.0)]
    found = {(r.column_a, r.column_b): (r.n, r.strength) for r in associations.column_associations(
        spark.createDataFrame(rows, "s string, t string, i int, x double")).collect()}
    assert found["s", "t"] == (4, pytest.approx(1.0))
    assert found["s", "i"] == (4, pytest.approx((529 / 537) ** 0.5))
    assert found["t", "i"][0] == 4 and found["t", "x"][0] == 4
    assert found["s", "x"][0] == 4 and found["s", "x"][1] != found["s", "x"][1]
