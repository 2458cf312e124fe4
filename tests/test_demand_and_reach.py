"""Demand windows, festival windows and customer reach against brute force and worked values."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from hallmark.operators import inventory, timeseries
from hallmark.plans import customers
from hallmark.plans.common import CLEAN_LINES_SQL
from hallmark.plans.inventory import abc_classify, saved_abc
from hallmark.sources import read_table
from tests.oracle import duckdb_rows


def test_demand_of_a_piece_every_tenth_day(spark):
    day = dt.date(2022, 1, 10)
    lines = spark.createDataFrame([(1, "a", day + dt.timedelta(10 * k), 1) for k in range(108)],
                                  "store_id long, item_id string, sale_date date, quantity long")
    position = spark.createDataFrame([(1, "a", 0, 3), (1, "idle", 0, 3), (1, "far", 5, 2000), (1, "unknown", 5, None)],
                                     "store_id long, item_id string, pieces long, supplier_lead_days long")
    found = {r.item_id: r for r in inventory.measured_safety_stock(position, lines).collect()}
    assert abs(found["a"].mean_demand - 0.3) < 0.01
    assert (found["a"].reorder_point, found["a"].safety_stock, found["a"].reorder_now) == (1, 1, True)
    assert (found["idle"].mean_demand, found["idle"].reorder_point, found["idle"].safety_stock, found["idle"].reorder_now) == (0, 0, 0, False)
    for name in ("far", "unknown"):
        assert list(found[name][4:]) == [None] * 4


def test_a_shared_day_counts_for_both_festivals(spark):
    rows = [(1, dt.date(2024, 10, 20), 28000.0), (1, dt.date(2024, 3, 5), 92000.0), (2, dt.date(2023, 1, 1), 5.0)]
    lines = spark.createDataFrame(rows, "store_id long, sale_date date, final_price double").withColumn(
        "final_price", F.col("final_price").cast("decimal(18,2)"))
    found = {(r.store_id, r.festival, r.festival_date.year): r for r in timeseries.festival_date_uplift(lines).collect()}
    assert len(found) == 24
    assert found[1, "Dhanteras", 2024].uplift_pct == pytest.approx(100) == found[1, "Diwali", 2024].uplift_pct
    assert found[2, "Diwali", 2023].uplift_pct is None and found[1, "Ganesh Chaturthi", 2024].window_revenue == 0


@pytest.mark.parametrize("tables", ["root", "odd_root"])
def test_customer_reach_is_close_to_exact_counts(spark, tables, request):
    folder = request.getfixturevalue(tables)
    _, rows = duckdb_rows(f"WITH {CLEAN_LINES_SQL} SELECT store_id, sale_month, customer_id FROM L", folder)
    held, lines = defaultdict(set), defaultdict(int)
    for store, month, customer in rows:
        for key in (store, None):
            lines[key, month] += 1
            held[key, month] |= {customer} - {None}
    months = [dt.date(2022 + m // 12, m % 12 + 1, 1) for m in range(36)]
    found = customers.customer_reach(spark, folder).collect()
    assert len(found) == 666 * (1 + len({r[0] for r in rows}))
    for r in found:
        span = [m for m in months if r.from_month <= m <= r.to_month]
        exact = len(set().union(*(held[r.store_id, m] for m in span)))
        assert r.lines == sum(lines[r.store_id, m] for m in span)
        assert abs(r.approx_customers - exact) <= (2 if exact < 40 else 0.05 * exact), r


def test_saved_classes_are_kept_until_an_input_changes(spark, root, tmp_path):
    for name in ("bill_lines", "stock_counts", "catalogue"):
        read_table(spark, root, name).write.parquet(f"{tmp_path}/{name}.parquet")
    runs = [saved_abc(spark, str(tmp_path), f"{tmp_path}/saved") for _ in range(2)]
    assert [reused for _, reused in runs] == [False, True]
    assert runs[1][0].columns == abc_classify(spark, root).columns
    read_table(spark, root, "catalogue").limit(0).write.mode("append").parquet(f"{tmp_path}/catalogue.parquet")
    assert not saved_abc(spark, str(tmp_path), f"{tmp_path}/saved")[1]
