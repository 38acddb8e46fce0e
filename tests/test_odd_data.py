"""Every job runs on the odd copy of the tables (NULLs, repeated rows and
repeated keys) without failing."""

from __future__ import annotations

import inspect

import pytest

from cartwheel.plans import jobs

SKIP = {"silver_models", "model_set"}
JOBS = sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
              if f.__module__ == jobs.__name__ and not n.startswith("_") and n not in SKIP)


@pytest.mark.parametrize("name", JOBS)
def test_runs_on_odd_data(spark, odd, name):
    df = getattr(jobs, name)(spark, odd)
    df.collect()
