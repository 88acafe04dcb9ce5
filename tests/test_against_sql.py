"""Every job that has reference SQL returns exactly what the SQL returns (DuckDB, same tables)."""

from __future__ import annotations

import pytest

from cellscope.plans import jobs, oracles
from tests.conftest import data_dir
from tests.helpers import duckdb_rows, normalise

SQL = oracles.all_sql()


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_job_matches_sql(spark, name, sf):
    folder = data_dir(sf)
    df = getattr(jobs, name)(spark, folder)
    got = normalise(df.collect())
    want = normalise(duckdb_rows(folder, SQL[name], df.columns))
    assert len(got) == len(want), f"{name}: {len(got)} rows, SQL has {len(want)}"
    assert got == want
