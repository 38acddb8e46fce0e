"""Results that SQL can state, on whole tables."""

from __future__ import annotations

import os
from pathlib import Path

import duckdb
import pytest

from cartwheel.llm import jobs


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["exact_copies", "common_lines"])
def test_jobs_equal_their_sql(spark, table_set, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], table_set)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{folder}/documents.parquet'")
    expected = con.execute((Path(jobs.__file__).parent / f"{name}.sql").read_text()).fetchall()
    assert sorted(map(tuple, getattr(jobs, name)(spark, folder).collect())) == sorted(expected)
