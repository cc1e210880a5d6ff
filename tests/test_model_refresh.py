"""Refitting the saved income model and choosing the one to score with."""

from __future__ import annotations

import pytest

from tabulark.plans.modeling import jobs
from tabulark.sources.tables import write_table


def test_rows_are_encoded_once_to_fit_and_count_them(spark, tiny, tmp_path, monkeypatch):
    plans = []

    def write(df, *place):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return write_table(df, *place)

    monkeypatch.setattr(jobs, "write_table", write)
    jobs.save_income_model(spark, tiny, str(tmp_path / "model"))
    assert [plan.count("InMemoryRelation") for plan in plans] == [1]
