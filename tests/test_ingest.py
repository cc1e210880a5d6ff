"""Raw extract-line parsing against reference SQL, plus hand-made edge lines."""

from __future__ import annotations

import pytest

from tabulark.plans import reference_sql, reference_sql_names
from tabulark.plans.ingest import jobs
from tests.sql_compare import assert_matches_sql


@pytest.mark.parametrize("name", reference_sql_names("ingest"))
@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_job_matches_reference_sql(spark, request, name, which):
    folder = request.getfixturevalue(which)
    df = getattr(jobs, name)(spark, folder)
    assert_matches_sql(df, folder, reference_sql("ingest", name))
