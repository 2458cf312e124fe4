"""The fixed-effects fit against plain least squares with one column per item and month, and a planted response."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import numpy as np
import pytest

from hallmark.operators import response
from hallmark.plans import pricing
from hallmark.plans.common import CLEAN_LINES_SQL
from tests.oracle import duckdb_rows

CAPS = {"Walk-in": 3, "Wedding": 8, "Wholesale": 12}


def plain_fit(cells: dict) -> tuple:
    """Response and standard error by least squares on all marks at once."""
    items, months = sorted({k[0] for k in cells}), sorted({k[1] for k in cells})
    marks = np.array([[*(float(k[0] == i) for i in items), *(float(k[1] == m) for m in months)] for k in cells])
    y, d = (np.array([v[j] for v in cells.values()]) for j in (0, 1))
    left = [v - marks @ np.linalg.lstsq(marks, v, rcond=None)[0] for v in (y, d)]
    b = left[0] @ left[1] / (left[1] @ left[1])
    rest = left[0] - b * left[1]
    return b, math.sqrt(rest @ rest / (len(cells) - len(items) - len(months)) / (left[1] @ left[1]))


def test_response_and_savings_equal_plain_least_squares(spark, odd_root):
    _, rows = duckdb_rows(f"WITH {CLEAN_LINES_SQL} SELECT customer_type, item_id, sale_month, quantity, discount_pct, mrp FROM L", odd_root)
    found = {r.customer_type: r for r in pricing.discount_response(spark, odd_root).collect()}
    assert set(found) == set(CAPS)
    for kind, cap in CAPS.items():
        held = defaultdict(list)
        for r in rows:
            if r[0] == kind:
                held[r[1], r[2]].append((r[3], float(r[4])))
        cells = {k: (math.log(sum(q for q, _ in v)), sum(d for _, d in v) / len(v)) for k, v in held.items()}
        b, error = plain_fit(cells)

        def saving(x: float, kind: str = kind, cap: int = cap) -> float:
            return sum(float(m) * ((1 - cap / 100) * math.exp(-x * (float(d) - cap)) - (1 - float(d) / 100))
                       for t, _, _, _, d, m in rows if t == kind and d > cap) / 3

        ends = sorted(saving(b + s * 1.96 * error) for s in (-1, 1))
        assert list(found[kind])[1:] == pytest.approx([len(cells), b, error, saving(0), saving(b), *ends], rel=1e-6)


def test_planted_response_is_found(spark):
    rows = [("Wedding", f"i{i}", dt.date(2022 + m // 12, m % 12 + 1, 1), round(1e6 * math.exp(0.3 * i - 0.01 * m + 0.05 * d)), float(d))
            for i in range(8) for m in range(0, 36, i % 3 + 1) for d in [(i * 7 + m * m) % 11]]
    rows += [("Walk-in", "x", dt.date(2022, 1, 1), 5, 1.0), ("Wholesale", "x", dt.date(2022, 1, 1), 5, 2.0)] + [
        ("Wholesale", i, dt.date(2022, m, 1), 5, 2.0) for i in "xyz" for m in (2, 3, 4)]
    lines = spark.createDataFrame(rows, "customer_type string, item_id string, sale_month date, quantity long, discount_pct double").selectExpr(
        "* except (discount_pct)", "cast(discount_pct as decimal(5,2)) discount_pct")
    found = {r.customer_type: r for r in response.discount_response(lines).collect()}
    assert found["Wedding"].response == pytest.approx(0.05, abs=1e-5) and found["Wedding"].std_error < 1e-5
    assert found["Walk-in"].response is None and found["Wholesale"].response is None and found["Wholesale"].cells == 10
