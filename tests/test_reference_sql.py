"""Every job with a reference query returns exactly what the DuckDB formulation states."""

from __future__ import annotations

import pytest

from compare import assert_same, duck
from dockledger.plans import table_jobs
from dockledger.reference_sql import reference_sql

SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_job_matches_reference_sql(spark, request, name, which):
    data_dir = request.getfixturevalue(which)
    df = getattr(table_jobs, name)(spark, data_dir)
    assert_same(df, duck(data_dir), SQL[name], label=f"{name}@{which}")
