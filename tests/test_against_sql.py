"""Jobs return the same columns and rows as their reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from cardiolens.plans import jobs
from tests.compare import SQL_DIR, assert_same_rows, duckdb_rows, has_top_level_order, spark_rows

# Jobs whose whole result is stated by SQL of the same name.
CASES = sorted(p.stem for p in SQL_DIR.glob("*.sql") if hasattr(jobs, p.stem))
# Load jobs: their SQL states every column except the load time.
LOADS = sorted(p.stem[: -len("_appended")] for p in SQL_DIR.glob("*_appended.sql"))


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_job_matches_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    sql = (SQL_DIR / f"{name}.sql").read_text()
    cols, got = spark_rows(getattr(jobs, name)(spark, data_dir))
    want_cols, want = duckdb_rows(data_dir, sql)
    assert cols == want_cols
    assert_same_rows(got, want, ordered=has_top_level_order(sql))


@pytest.mark.parametrize("name", LOADS)
@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_load_matches_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    loaded = getattr(jobs, name)(spark, data_dir)
    assert loaded.where("created_at IS NULL").count() == 0
    assert loaded.select("created_at").distinct().count() == 1
    cols, got = spark_rows(loaded.drop("created_at"))
    want_cols, want = duckdb_rows(data_dir, (SQL_DIR / f"{name}_appended.sql").read_text())
    assert cols == want_cols
    assert_same_rows(got, want)
