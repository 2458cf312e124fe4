"""Studies clean the bill lines once, and series take one pass over them. The shop's rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from hallmark.operators import timeseries as ts
from hallmark.plans import common, studies
from hallmark.schemas import BILL_LINES, CATALOGUE, STOCK_COUNTS


@pytest.fixture
def shop(spark, tmp_path):
    """One store that sold a ring in every month of three years, the first line recorded twice."""
    def line(month: int, recorded: int, price: int) -> dict:
        day = dt.date(2022 + month // 12, month % 12 + 1, 5)
        money = dict.fromkeys(("metal_rate_per_gram", "base_metal_value", "making_charges_amt", "gst_amount"), Decimal(10))
        return dict(line_id=f"{month}-1", transaction_id=month, store_id=1, sale_date=day, recorded_at=dt.datetime(2025, 1, recorded),
                    customer_type="Walk-in", metal="Gold", item_id="R1", item_name="Ring", quantity=1, making_charges_pct=Decimal(5),
                    mrp=Decimal(price), discount_pct=Decimal(0), discount_amount=Decimal(0), final_price=Decimal(price), **money)
    rows = [line(0, 2, 500), *(line(m, 1, 100 + 7 * (m * m % 11)) for m in range(36))]
    count = dict(count_id=1, store_id=1, item_id="R1", count_date=dt.date(2024, 12, 31), counted_at=dt.datetime(2025, 1, 1), current_stock_pcs=3,
                 total_stock_weight=Decimal(9), current_rate=Decimal(10))
    item = dict(item_id="R1", serial=1, metal="Gold", item_name="Ring", item_category="Rings", supplier_lead_days=7)
    for name, schema, data in (("bill_lines", BILL_LINES, rows), ("stock_counts", STOCK_COUNTS, [count]), ("catalogue", CATALOGUE, [item])):
        spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in data], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


@pytest.fixture
def cleanings(monkeypatch):
    """The columns of each cleaning of raw lines."""
    found, clean = [], common.ingest.clean_lines

    def counted(lines, columns=None):
        found.append(columns)
        return clean(lines, columns)
    monkeypatch.setattr(common.ingest, "clean_lines", counted)
    return found


def test_series_take_one_pass_over_the_lines(spark, shop):
    series = ts.monthly_series(common.sales(spark, shop, ["store_id", "sale_date", "final_price"]))
    assert series._jdf.queryExecution().optimizedPlan().toString().count("Relation") == 1
    rows = series.orderBy("month_index").collect()
    assert [r["month_index"] for r in rows] == list(range(1, 37))
    assert [r["value"] for r in rows] == [500.0, *(100.0 + 7 * (m * m % 11) for m in range(1, 36))]


def test_demand_study_cleans_the_lines_once(spark, shop, cleanings, tmp_path):
    row = studies.demand_forecasting(spark, shop, f"{tmp_path}/demand").first()
    assert len(cleanings) == 1
    total = 500 + sum(100 + 7 * (m * m % 11) for m in range(1, 36))
    assert row["historical_annual"] == pytest.approx(total / 3)


def test_suite_cleans_the_lines_once_for_all_studies(spark, shop, cleanings, tmp_path):
    outcomes, ok = studies.run_suite(spark, shop, f"{tmp_path}/suite")
    assert ok and len(outcomes) == 3
    assert len(cleanings) == 1
    common.sales(spark, shop, ["mrp"])
    assert len(cleanings) == 2
