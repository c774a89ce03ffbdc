"""Each job with reference SQL returns the same bag of rows as DuckDB over the same
tables, at two scales and on the table copy with NULLs, repeats and odd values."""

from __future__ import annotations

import pytest

from dimforge import jobs
from dimforge.plans import sql
from tests.compare import assert_same, duck


def _job(name: str):
    if name == "fact_sales_without_load_time":
        return lambda s, d: jobs.fact_sales(s, d).drop("loaded_at")
    return getattr(jobs, name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sql.names())
def test_matches_reference_sql(spark, data_dir, name, folder):
    source = data_dir / folder
    got = _job(name)(spark, str(source))
    expected = duck(sql.load(name), source)
    assert_same(got.collect(), expected, f"{name}@{folder}")
