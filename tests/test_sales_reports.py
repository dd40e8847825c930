"""Sales reports against a plain-Python computation over the same star schema."""

from __future__ import annotations

import pytest

from conftest import data_dir
from tidewater.jobs import sales
from tidewater.operators import cleaning
from tidewater.plans.warehouse import UNKNOWN, build_star
from tidewater.sources.tables import read_drop


@pytest.fixture(scope="module")
def star(spark):
    tables = data_dir("odd")
    staged = {e: cleaning.CLEANERS[e](read_drop(spark, tables, e)) for e in cleaning.ENTITY_NAMES}
    built = build_star(spark, staged)
    rows = {name: [r.asDict() for r in df.collect()] for name, df in built.items()}
    return built, rows


def test_reports_read_only_the_columns_they_use(spark, sf0001):
    scans = sales.monthly_revenue(spark, sf0001)._jdf.queryExecution().sparkPlan().collectLeaves()
    read = {name for k in range(scans.size()) for name in scans.apply(k).requiredSchema().fieldNames()}
    assert read == {"order_id", "product_id", "quantity", "unit_price", "order_timestamp", "line_no"}
