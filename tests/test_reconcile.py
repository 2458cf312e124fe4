"""Forecasts of all levels add up, repeat what repeats itself and stay at 0 or above."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from hallmark.operators import reconcile
from hallmark.plans import forecast


def check_sums(rows: list) -> None:
    sums = defaultdict(float)
    for r in rows:
        if r.level != "chain":
            sums["chain" if r.level == "store" else "store", None if r.level == "store" else r.store_id, r.period] += r.forecast
    for r in rows:
        if r.level != "category":
            assert sums[r.level, r.store_id, r.period] == pytest.approx(r.forecast, rel=1e-9, abs=0.01)


def test_steady_series_are_repeated(spark):
    rng = random.Random(2)
    year = {(s, c): [rng.choice([0, rng.random() * 100]) for _ in range(12)] for s in (1, 2, 3) for c in ("Rings", "Chains", "Other")}
    year[3, "Other"] = [0] * 11 + [7]
    year[2, "Idle"] = [0] * 12
    rows = [(s, c, dt.date(y, m + 1, 1), float(v[m])) for (s, c), v in year.items() for y in (2022, 2023, 2024) for m in range(12)]
    series = spark.createDataFrame(rows, "store_id long, item_category string, period date, value double")
    found = reconcile.stacked(reconcile.consistent(reconcile.forecasts(series, 2025)), 2025).collect()
    assert len(found) == 12 * (1 + 3 + len(year))
    check_sums(found)
    for r in found:
        if r.level == "category":
            assert r.forecast == pytest.approx(year[r.store_id, r.item_category][r.period.month - 1], abs=1e-6)


@pytest.mark.parametrize("tables", ["root", "odd_root"])
def test_store_and_category_forecasts_add_up(spark, tables, request, tmp_path):
    folder = request.getfixturevalue(tables)
    found = forecast.consistent_sales_forecasts(spark, folder, str(tmp_path)).collect()
    check_sums(found)
    assert all(r.forecast >= 0 for r in found)
    assert len({(r.level, r.store_id, r.item_category, r.period) for r in found}) == len(found)
    errors = {(r.level, r.stage): r.abs_error_pct for r in spark.read.parquet(f"{tmp_path}/forecast_level_errors").collect()}
    assert len(errors) == 6 and all(0 < e < 200 for e in errors.values()), errors
