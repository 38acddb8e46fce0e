"""Argument checks of the JDBC sync that need no database."""

from __future__ import annotations

import pytest

from cartwheel.sources import jdbc


def test_split_reads_need_bounds(spark):
    with pytest.raises(ValueError, match="bounds"):
        jdbc.read_table(spark, "jdbc:none://nowhere", "t", {}, split_column="id")


def test_every_gold_mart_is_synced():
    assert jdbc.GOLD_MARTS == ("fct_orders", "dim_customers", "dim_products", "customer_rfm", "customer_clv")
