"""Comparison helpers for tests."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal
from pathlib import Path

import cartwheel.operators as _ops

SQL_DIR = Path(_ops.__file__).parent


def oracle(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def _norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, Decimal):
        return v.normalize() if v == v.to_integral_value() else v
    return v


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(spark_rows, duck_rows, limit: int = 5):
    a, b = normalise(spark_rows), normalise(duck_rows)
    only_spark = a - b
    only_duck = b - a
    msg = (f"{sum(only_spark.values())} rows only in Spark, {sum(only_duck.values())} only in the oracle\n"
           f"spark: {list(only_spark)[:limit]}\noracle: {list(only_duck)[:limit]}")
    assert not only_spark and not only_duck, msg


def compare_with_oracle(df, con, name: str):
    sql = oracle(name)
    duck_rows = con.execute(sql).fetchall()
    duck_cols = [d[0] for d in con.description]
    assert df.columns == duck_cols, f"columns {df.columns} != {duck_cols}"
    assert_same_rows(df.collect(), duck_rows)
