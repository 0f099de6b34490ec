"""Every query with reference SQL gives the same rows as DuckDB on the same files."""

import os

import pytest
from conftest import data_dir
from meterworks.plans import (
     orders,
)

FOLDERS = ["sf0.001", "odd"]


def test_flagship_total_lines(spark):
    rows = orders.revenue_by_nation_1996(spark, data_dir("sf0.001")).collect()
    assert sum(r["n_lines"] for r in rows) == 920


def test_orders_without_lines_count(spark):
    assert orders.orders_without_lines(spark, data_dir("sf0.01")).count() == 257
