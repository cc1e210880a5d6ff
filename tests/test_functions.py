"""Column functions, caller-supplied Python functions and positional renaming."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tabulark.functions.hashing import md5_bucket
from tabulark.functions.strings import strip_chars
from tabulark.functions.udfs import map_rows
from tabulark.operators.columns import column_roles, log_all_columns, rename_by_position
from tabulark.plans.profiling import jobs


def test_map_rows_can_change_the_schema(spark):
    df = spark.createDataFrame([(1, 2, 3), (4, 5, 6)], "a bigint, b bigint, c bigint")
    out = map_rows(df, lambda r: {"total": r["a"] + r["b"] * r["c"]}, "total bigint")
    assert sorted(r.total for r in out.collect()) == [7, 34]


def test_rename_by_position_rules(spark):
    df = spark.createDataFrame([(1, 2, 3)], "x int, y int, z int")
    assert rename_by_position(df, ["a", "b"]).columns == ["a", "b", "z"]
    assert rename_by_position(df, ["a", "b", "c", "d"]).columns == ["a", "b", "c"]
    assert rename_by_position(df, ["y", "x"]).columns == ["y", "x", "z"]
    with pytest.raises(ValueError):
        rename_by_position(df, ["z"])


def test_strip_keeps_inner_characters(spark):
    # Made-up values with blanks, dots and a tab at the ends and inside.
    df = spark.createDataFrame([(" a.b .",), (" . ",), (None,), ("\tx.",)], "v string")
    got = [r.s for r in df.select(strip_chars("v").alias("s")).collect()]
    assert got == ["a.b", "", None, "\tx"]


def test_md5_bucket_matches_known_value(spark):
    df = spark.createDataFrame([(5,)], "row_no bigint")
    assert df.select(md5_bucket("row_no")).first()[0] == 48


def test_log_all_columns_and_roles(spark):
    df = spark.createDataFrame([(1.0, 0, "s", 5)], "a double, b int, c string, d bigint")
    logged = log_all_columns(df.drop("c"))
    assert logged.columns == ["log(a)", "log(b)", "log(d)"]
    assert tuple(logged.first()) == (0.0, None, pytest.approx(1.6094379))
    roles = {r.column_name: (r.position, r.data_type, r.role) for r in column_roles(df).collect()}
    assert roles == {"a": (1, "double", "numeric"), "b": (2, "int", "numeric"),
                     "c": (3, "string", "factor"), "d": (4, "bigint", "none")}


def test_command_line_lists_and_runs_jobs(spark, tiny, capsys):
    from tabulark.__main__ import available_jobs, main
    jobs = available_jobs()
    assert {"census_profile_report", "census_csv_ingest", "compare_models",
            "census_model_comparison"} <= set(jobs)
    assert "prepared_census" not in jobs
    main(["split_value_counts", tiny])
    assert "in_train" in capsys.readouterr().out


def test_sized_settings_scale_with_the_input():
    from tabulark.session import sized_settings
    big = sized_settings(100 * 1024 ** 4)
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 1024 ** 4 // (256 * 1024 ** 2)
    small = sized_settings(1024, total_cores=8)
    assert small["spark.sql.shuffle.partitions"] == "16"


def test_row_functions_see_values_in_their_own_types(spark, odd):
    from tabulark.plans.profiling import jobs
    train = spark.read.parquet(f"{odd}/census_train.parquet")
    numbers = ["age", "fnlwgt", "education_num", "capital_gain", "capital_loss", "hours_per_week"]
    expected = train.select(
        F.col("age").cast("string"), F.col("capital_gain") - F.col("capital_loss"),
        sum((F.col(c).isNull().cast("int") for c in numbers), F.lit(0)))
    got = jobs.map_rows(spark, odd)
    assert got.exceptAll(expected).count() == expected.exceptAll(got).count() == 0
    logs = jobs.log_all_columns(spark, odd)
    assert logs.columns == [f"log({c})" for c in train.columns if c in numbers]
    assert logs.where("`log(capital_loss)` is null").count() == \
        train.where("capital_loss is null or capital_loss <= 0").count()
