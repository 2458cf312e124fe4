"""Forecast, residual and study jobs on the lines of two stores, checked against figures worked out in Python."""

from __future__ import annotations

import datetime as dt
import math
import statistics
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from hallmark.operators import forecast as fc
from hallmark.plans import forecast, pricing, sales, studies, timeseries
from hallmark.schemas import TABLES
from hallmark.sources import read_table


@pytest.fixture(scope="module")
def two_stores(spark, root, tmp_path_factory) -> str:
    """All tables, with the rows of the two stores that sell most."""
    out = tmp_path_factory.mktemp("two-stores")
    top = read_table(spark, root, "bill_lines").groupBy("store_id").count().orderBy(F.desc("count"), "store_id").limit(2)
    kept = [r.store_id for r in top.collect()]
    for name in TABLES:
        rows = read_table(spark, root, name)
        (rows.where(F.col("store_id").isin(kept)) if "store_id" in rows.columns else rows).write.parquet(f"{out}/{name}.parquet")
    return str(out)


@pytest.fixture(scope="module")
def series(spark, two_stores) -> dict:
    found = defaultdict(list)
    for r in timeseries.monthly_series(spark, two_stores).orderBy("store_id", "period").collect():
        found[r.store_id].append(r.value)
    return found


@pytest.fixture(scope="module")
def final_study(spark, two_stores, tmp_path_factory) -> str:
    out = str(tmp_path_factory.mktemp("final-study"))
    assert len(studies.final_report_analysis(spark, two_stores, out).collect()) == 2
    return out


def by_store(rows) -> dict:
    found = defaultdict(list)
    for r in rows.collect():
        found[r.store_id].append(r)
    return found


def test_growth_calendar_and_report_follow_the_forecast(spark, two_stores, series, tmp_path):
    overview = {r.store_id: r for r in studies.demand_forecasting(spark, two_stores, str(tmp_path)).collect()}
    months = by_store(spark.read.parquet(f"{tmp_path}/sarima_forecast").orderBy("period"))
    calendar = by_store(spark.read.parquet(f"{tmp_path}/procurement_calendar").orderBy("sales_month"))
    report = {(r.store_id, r.metric): r.value for r in spark.read.parquet(f"{tmp_path}/demand_report").collect()}
    assert set(months) == set(series)
    for store, values in series.items():
        total, past = sum(r.forecast for r in months[store]), sum(values) / 3
        assert overview[store].growth_pct == pytest.approx(100 * (total / past - 1))
        assert report[store, "forecast_total"] == pytest.approx(total)
        for i, (r, m) in enumerate(zip(calendar[store], months[store], strict=True), 1):
            first = dt.date(2025, i, 1)
            assert (m.period, r.sales_month, r.order_by_date) == (first, f"2025-{i:02d}", first - dt.timedelta(10))
            assert (r.estimated_items, r.priority) == (int(m.forecast / 3000), "HIGH" if i in (4, 5, 10, 11) else "NORMAL")
    assert {r.store_id: r.growth_pct for r in forecast.forecast_growth(spark, two_stores).collect()} == pytest.approx(
        {s: r.growth_pct for s, r in overview.items()}, rel=1e-3)


def test_partial_autocorrelation_solves_the_equations_of_each_lag(spark, two_stores, final_study):
    acf = {(r.store_id, r.lag): r.acf for r in spark.read.parquet(f"{final_study}/acf").collect()}
    for r in spark.read.parquet(f"{final_study}/pacf").where("lag between 1 and 6").collect():
        rho = [1.0, *(acf[r.store_id, k] for k in range(1, r.lag + 1))]
        square = np.array([[rho[abs(i - j)] for j in range(r.lag)] for i in range(r.lag)])
        assert r.pacf == pytest.approx(np.linalg.solve(square, rho[1:])[-1])
        assert r.band == pytest.approx(1.96 / 6, rel=1e-4)


def test_residual_tables_describe_the_residuals(spark, final_study, series):
    held = by_store(spark.read.parquet(f"{final_study}/model_residuals").orderBy("period"))
    points, bins = (by_store(spark.read.parquet(f"{final_study}/{name}").orderBy(key)) for name, key in (
        ("qq_points", "rank"), ("residual_distribution", "bin")))
    for store, rows in held.items():
        x = [r.residual for r in rows]
        assert [r.burn_in for r in rows] == [True] * 13 + [False] * 23 and x[0] == pytest.approx(series[store][0])
        assert (rows[0].resid_mean, rows[0].resid_std) == pytest.approx((statistics.mean(x), statistics.stdev(x)))
        places = [1 - 0.5 ** (1 / 36), *((i - 0.3175) / 36.365 for i in range(2, 36)), 0.5 ** (1 / 36)]
        normal = [statistics.NormalDist().inv_cdf(p) for p in places]
        slope, intercept = np.polyfit(normal, sorted(x), 1)
        assert [p.theoretical for p in points[store]] == pytest.approx(normal, abs=1e-7)
        assert [p.ordered for p in points[store]] == pytest.approx(sorted(x))
        assert (points[store][0].slope, points[store][0].intercept) == pytest.approx((slope, intercept))
        counts, edges = np.histogram(x, bins=15)
        assert [b["count"] for b in bins[store]] == counts.tolist()
        assert sum(b.density * (b.bin_end - b.bin_start) for b in bins[store]) == pytest.approx(1)
        centre = (edges[7] + edges[8]) / 2
        assert bins[store][7].normal_density == pytest.approx(statistics.NormalDist(np.mean(x), np.std(x)).pdf(centre))


def test_backtest_stands_beside_what_happened(spark, two_stores, final_study, series):
    held = by_store(spark.read.parquet(f"{final_study}/holdout_backtest").orderBy("period"))
    report = {(r.store_id, r.metric): r.value for r in forecast.accuracy_report(spark, two_stores).collect()}
    for store, rows in held.items():
        assert [r.actual for r in rows] == pytest.approx(series[store][24:])
        alone = fc.fit_seasonal_arima(np.array(series[store][:24]))
        assert [r.predicted for r in rows] == pytest.approx(alone["forecast"])
        errors = [100 * abs(r.actual - r.predicted) / r.actual if r.actual else None for r in rows]
        assert report[store, "mape"] == pytest.approx(statistics.mean(e for e in errors if e is not None))
        assert report[store, "train_months"] == 24
        assert [report[store, f"abs_pct_error_{m:02d}"] for m in range(1, 13)] == [e if e is None else pytest.approx(e) for e in errors]


def test_line_sample_is_repeatable_and_uniform(spark, two_stores):
    first, again = (sorted(pricing.discount_value_sample(spark, two_stores).collect()) for _ in range(2))
    assert first == again and len({r.line_id for r in first}) == len(first)


def test_chart_table_holds_every_chart(spark, two_stores, tmp_path):
    points = studies.sales_mix_charts(spark, two_stores, str(tmp_path)).collect()
    assert {p.chart for p in points} == set(studies.CHARTS)
    total = sum(p.value for p in points if p.chart == "metal_mix" and p.measure == "revenue")
    assert total == pytest.approx(sum(p.value for p in points if p.chart == "yoy_growth" and p.measure == "revenue"))


def test_approximate_figures_are_close(spark, two_stores):
    exact = defaultdict(set)
    for r in sales.common.sales(spark, two_stores, ["store_id", "sale_date", "customer_id"]).collect():
        exact[r.store_id, r.sale_month] |= {r.customer_id} - {None}
    for r in sales.approx_distinct_customers(spark, two_stores).collect():
        assert math.isclose(r.approx_customers, len(exact[r.store_id, r.sale_month]), rel_tol=0.1, abs_tol=2), r
    assert sales.approx_discount_quantiles(spark, two_stores).count() > 0


def test_every_store_and_category_has_a_forecast_or_a_reason(spark, two_stores):
    found = defaultdict(list)
    for r in forecast.store_category_forecasts(spark, two_stores).collect():
        found[r.store_id, r.item_category].append(r)
    for rows in found.values():
        assert len(rows) == 12 and rows[0].forecast is not None or len(rows) == 1 and rows[0].forecast is None and rows[0].status != "ok"


def test_suite_runs_all_studies(spark, two_stores):
    assert [r.succeeded for r in studies.analysis_suite_run(spark, two_stores).collect()] == [True] * 3
