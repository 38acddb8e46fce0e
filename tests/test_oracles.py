"""Each query against independently written DuckDB SQL at sf0.01."""

from __future__ import annotations

import pytest

from cartwheel.plans import jobs
from tests.helpers import SQL_DIR, compare_with_oracle

NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql") if hasattr(jobs, p.stem))


@pytest.mark.parametrize("name", NAMES)
def test_matches_oracle(spark, sf001, duck001, name):
    df = getattr(jobs, name)(spark, sf001)
    compare_with_oracle(df, duck001, name)


@pytest.fixture(scope="module")
def duck_odd(odd):
    from tests.conftest import duck_for

    return duck_for(odd)


@pytest.mark.parametrize("name", NAMES)
def test_matches_oracle_on_odd_data(spark, odd, duck_odd, name):
    df = getattr(jobs, name)(spark, odd)
    compare_with_oracle(df, duck_odd, name)
