"""Physical-plan properties that matter at scale: scans per table, shuffles,
Python evaluation and pushed filters."""

from __future__ import annotations

import pytest

from tabulark.plans.modeling import jobs as modeling
from tabulark.plans.prediction_log import jobs as prediction_log
from tabulark.plans.profiling import jobs as profiling

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _scans(plan: str) -> int:
    return plan.count("FileScan parquet")


@pytest.mark.parametrize("job", [profiling.factor_coverage, profiling.numeric_comparison,
                                 profiling.unknown_marker_counts, profiling.census_profile_report,
                                 profiling.describe_table, profiling.approx_distinct_levels,
                                 profiling.duplicate_record_counts])
def test_profiles_scan_each_table_once_per_part_without_python(spark, tiny, job):
    plan = _plan(job(spark, tiny))
    assert not any(node in plan for node in PYTHON_NODES)
    # One scan per split and per part of the report, however many columns.
    limit = 4 if job is profiling.census_profile_report else 2
    assert _scans(plan) <= limit


def test_associations_scan_the_table_once_per_measure(spark, tiny):
    df = profiling.column_associations(spark, tiny)
    df.collect()
    assert _scans(_plan(df).split("Initial Plan")[0]) == 3


def test_profile_scans_read_only_the_needed_columns(spark, tiny):
    plan = _plan(profiling.split_value_counts(spark, tiny))
    assert "ReadSchema: struct<occupation:string>" in plan


def test_feature_preparation_pushes_null_checks_into_the_scan(spark, tiny):
    plan = _plan(modeling.prepared_census(spark, tiny).with_array_features())
    assert "PushedFilters: [IsNotNull(age)" in plan
    # Small level tables are broadcast by their size; the rows never shuffle.
    assert "Exchange" not in plan.replace("BroadcastExchange", "")


def test_run_metrics_shuffle_on_the_record_key_first(spark, tiny):
    df = prediction_log.run_hard_metrics(spark, tiny)
    df.collect()
    plan = _plan(df)
    first = plan.rfind("Exchange hashpartitioning(")
    assert "run_id" in plan[first:first + 80] and "row_no" in plan[first:first + 80]
    assert not any(node in plan for node in PYTHON_NODES)
