"""Results worked out by hand for small tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hallmark.operators import customers, pricing, timeseries
from hallmark.plans import rates


def test_constant_series_has_no_autocorrelation(spark):
    rows = [(1, t, 0.1) for t in range(1, 37)] + [(2, t, float(t % 2)) for t in range(1, 37)]
    series = spark.createDataFrame(rows, "store_id long, month_index int, value double")
    found = {(r.store_id, r.lag): r.acf for r in timeseries.acf(series, by=("store_id",)).collect()}
    assert {v for (store, _), v in found.items() if store == 1} == {None}
    assert found[2, 1] < -0.9 and found[2, 2] > 0.9


def test_segment_totals_keep_their_type(spark):
    rows = [(1, "Champions", Decimal("10.50")), (2, "Champions", Decimal("1.25"))]
    segments = spark.createDataFrame(rows, "customer_id long, segment string, monetary decimal(28,2)")
    summary = customers.rfm_segment_summary(segments)
    assert dict(summary.dtypes)["total_monetary"] == "decimal(28,2)"
    assert summary.first()["total_monetary"] == Decimal("11.75")


def test_walk_in_lines_get_no_first_purchase_bonus(spark):
    day = dt.date(2023, 5, 2)
    lines = spark.createDataFrame(
        [("1-1", 1, 7, "Walk-in", "Silver", day, Decimal(100), 1.0), ("2-1", 2, None, "Walk-in", "Silver", day, Decimal(100), 1.0)],
        "line_id string, transaction_id long, customer_id long, customer_type string, metal string, sale_date date, "
        "mrp decimal(18,2), discount_pct double")
    slabs = spark.createDataFrame([("Walk-in", 2.0, 50.0, None, None, None)],
                                  "customer_type string, base_pct double, max_pct double, volume_above decimal(18,2), "
                                  "volume_bonus double, negotiable_above decimal(18,2)")
    found = {r.line_id: r.allowed_pct for r in pricing.discount_policy(lines, slabs).collect()}
    assert found["2-1"] == 2.0 and found["1-1"] == 2.0 + float(pricing.FIRST_PURCHASE_BONUS)


def test_rate_audit_does_not_shuffle_the_lines(spark, root):
    plan = rates.line_rate_audit(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
