"""Reorder forecast, transfers and prices on small tables with results worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hallmark.operators import customers, inventory, pricing, purchases, sales
from hallmark.plans import forecast, inventory as inventory_jobs


def test_price_of_a_new_line(spark):
    day = dt.date(2024, 5, 1)
    lines = spark.createDataFrame(
        [("1-1", "Gold", day, Decimal("10"), Decimal("12"), Decimal("5")), ("1-2", "Gold", day, None, Decimal("12"), Decimal("5"))],
        "line_id string, metal string, sale_date date, weight_grams decimal(18,3), making_charges_pct decimal(5,2), discount_pct decimal(5,2)")
    calendar = spark.createDataFrame([("Gold", day, Decimal("5000"))], "metal string, day date, published_rate decimal(18,2)")
    found = {r[0]: [None if v is None else float(v) for v in r[1:]] for r in pricing.price_lines(lines, calendar).collect()}
    assert found == {"1-1": [5000, 50000, 6000, 1680, 57680, 2884, 54796], "1-2": [5000] + [None] * 6}


def test_pairs_of_items_on_a_bill(spark):
    bills = ["AB", "ABA", "AB", "A", "B", "B", "C", "C", "C", "C"]
    lines = spark.createDataFrame([(i, item) for i, bill in enumerate(bills) for item in bill], "transaction_id long, item_id string")
    assert [tuple(r) for r in sales.items_bought_together(lines).collect()] == [("A", "B", 3, 0.75, 0.6, 1.5)]


def test_transfers_fill_the_greatest_need_first(spark):
    rows = [("x", 1, 5, 0, 100.0, "Dead Stock"), ("x", 2, 2, 0, 10.0, "Dead Stock"), ("x", 3, 0, 144, 0.0, "Critical"),
            ("x", 4, 0, 72, 0.0, "Critical"), ("y", 1, 3, 0, 9.0, "Dead Stock")]
    position = spark.createDataFrame(rows, "item_id string, store_id long, pieces long, units_sold long, stock_value double, stock_status string")
    found = sorted(tuple(r) for r in inventory.transfer_plan(position).collect())
    assert found == [("x", 1, 3, 4, 80.0), ("x", 1, 4, 1, 20.0), ("x", 2, 4, 1, 5.0)]


def test_returning_customers_at_month_ends(spark):
    days = [(1, dt.date(2022, 8, 31)), (1, dt.date(2023, 2, 28)), (2, dt.date(2022, 8, 31)), (2, dt.date(2023, 3, 1)),
            (3, dt.date(2024, 10, 1)), (None, dt.date(2022, 1, 1))]
    found = customers.churn_cohorts(spark.createDataFrame(days, "customer_id long, sale_date date"), dt.date(2024, 12, 31))
    assert sorted(tuple(r)[:5] for r in found.collect()) == [
        (dt.date(2022, 8, 1), 2, 0, 1, 2), (dt.date(2024, 10, 1), 1, None, None, None)]


def test_forecast_repeats_the_usual_month_of_steady_stores(spark):
    # Each year 120 and 60 pieces, of which 20 and 10 in January.
    sold = spark.createDataFrame([(1, "a", 360, 120, 60), (1, "b", 180, 60, 30)],
                                 "store_id long, item_id string, units_sold long, last_year long, like_next long")
    found = {r.item_id: r.forecast_units for r in inventory.next_month_units(sold).collect()}
    assert abs(found["a"] - 20) < 1e-9 and abs(found["b"] - 10) < 1e-9


def test_reorder_quantities_agree_with_their_forecast(spark, odd_root):
    rows = inventory_jobs.sku_reorder_forecast(spark, odd_root).collect()
    assert rows and any(r.reorder_quantity for r in rows)
    for r in rows:
        assert r.forecast_units >= 0
        if r.supplier_lead_days is not None:
            wanted = r.forecast_units / 30 * r.supplier_lead_days + r.safety_stock - r.pieces
            assert max(0, wanted) - 1e-9 <= r.reorder_quantity < max(0, wanted) + 1


def test_every_category_sold_in_training_has_a_forecast(spark, root):
    rows = forecast.category_holdout_accuracy(spark, root).collect()
    assert len({(r.store_id, r.item_category) for r in rows}) == len(rows) > 0
    assert all((r.rmse is not None) == (r.status == "ok") for r in rows)
    assert any(r.status == "ok" for r in rows)


def test_lines_cost_what_their_pieces_cost(spark):
    day = dt.date(2024, 1, 1)
    receipts = spark.createDataFrame([(1, 1, "a", day, 2, Decimal("200")), (2, 1, "a", dt.date(2024, 6, 1), 3, Decimal("450"))],
                                     "receipt_id long, store_id long, item_id string, received_on date, pieces long, cost_amount decimal(18,2)")
    lines = spark.createDataFrame([("1", 1, "a", day, 1, Decimal("500")), ("2", 1, "a", day, 3, Decimal("500")), ("3", 1, "a", day, 2, Decimal("500")),
                                   ("4", 1, "b", day, 2, Decimal("500"))],
                                  "line_id string, store_id long, item_id string, sale_date date, quantity long, final_price decimal(18,2)")
    margins = purchases.sales_margins(lines, receipts)
    assert {r.line_id: tuple(r)[4:] for r in margins.collect()} == {
        "1": (1, 100.0, 400.0), "2": (3, 400.0, 100.0), "3": (1, 150.0, None), "4": (0, 0.0, None)}
    position = spark.createDataFrame([(1, "a", 4, 1.0), (1, "b", 4, 1.0)], "store_id long, item_id string, pieces long, monthly_sales double")
    found = {r.item_id: r for r in purchases.stock_at_purchase_cost(position, margins, receipts).collect()}
    assert found["a"].unit_cost == 137.5 and found["b"].unit_cost is None and found["b"].eoq is None
