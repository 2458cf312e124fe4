"""Per-series models checked against brute-force restatements and known behaviour.

Series here are generated by the tests from fixed seeds; they are made up
for the test and stand for no real store.
"""

from __future__ import annotations

import datetime as dt
import math
import time

import numpy as np
import pytest

from hallmark.operators import forecast as fc
from hallmark.operators import timeseries as ts


def _arma_autocov(ar: np.ndarray, ma: np.ndarray, lags: int, terms: int = 4000) -> np.ndarray:
    """Autocovariances (unit noise) of w_t = sum ar_i w_{t-i} + e_t + sum ma_j e_{t-j} from psi weights."""
    psi = np.zeros(terms)
    psi[0] = 1.0
    for k in range(1, terms):
        v = ma[k - 1] if k - 1 < len(ma) else 0.0
        for i in range(1, min(k, len(ar)) + 1):
            v += ar[i - 1] * psi[k - i]
        psi[k] = v
    return np.array([psi[: terms - h] @ psi[h:] for h in range(lags)])


@pytest.mark.parametrize("params", [(0.4, -0.3, 0.5, 0.2), (-0.6, 0.5, -0.3, -0.4)])
def test_likelihood_matches_full_covariance(params):
    s, m = 4, 30
    params = np.array(params)
    w = np.random.default_rng(7).normal(size=m)
    ar, ma = fc._seasonal_polys(params, s)
    gamma = _arma_autocov(ar, ma, m)
    cov = gamma[np.abs(np.subtract.outer(np.arange(m), np.arange(m)))]
    sigma2 = float(w @ np.linalg.solve(cov, w)) / m
    _, logdet = np.linalg.slogdet(cov)
    brute = -0.5 * (m * math.log(2 * math.pi) + m * math.log(sigma2) + logdet + m)
    assert fc._concentrated_loglik(w, params, s) == pytest.approx(brute, rel=1e-8)


def test_forecast_follows_a_seasonal_pattern():
    rng = np.random.default_rng(3)
    months = np.arange(60)
    pattern = np.array([5, 3, 2, 4, 9, 6, 4, 3, 5, 12, 14, 7], dtype=float)
    truth = 100.0 + 0.5 * months + 10.0 * pattern[months % 12]
    x = truth[:48] + rng.normal(scale=1.0, size=48)
    res = fc.fit_seasonal_arima(x, horizon=12)
    assert res["status"] in ("ok", "not converged")
    forecast = np.array(res["forecast"])
    mape = np.mean(np.abs(forecast - truth[48:]) / truth[48:])
    assert mape < 0.05
    assert np.all(np.array(res["lower"]) <= forecast) and np.all(forecast <= np.array(res["upper"]))
    assert len(res["residuals"]) == 48


def test_unfittable_series_report_why():
    assert fc.fit_seasonal_arima(np.arange(10.0))["status"] == "too short"
    assert fc.fit_seasonal_arima(np.full(36, 5.0))["status"] == "constant"


def test_many_series_are_fitted_side_by_side():
    rng = np.random.default_rng(11)
    season = 1 + 0.3 * np.sin(np.arange(36) * np.pi / 6)
    series = [1e5 * season[:n] + rng.normal(0, 2e4, n) for n in (24, 36) * 200] + [np.arange(10.0)]
    start = time.process_time()
    found = fc.fit_seasonal_arimas(series)
    assert time.process_time() - start < 60
    assert found[-1]["status"] == "too short" and len(found) == len(series)
    for i in (0, 1, 398, 399):
        alone = fc.fit_seasonal_arima(series[i])
        assert found[i]["loglik"] == pytest.approx(alone["loglik"], abs=1e-4)
        assert len(found[i]["forecast"]) == 12 and len(found[i]["residuals"]) == len(series[i])


def test_adf_statistic_is_the_lagged_level_t_ratio():
    x = np.cumsum(np.random.default_rng(11).normal(size=80))
    res = fc.adf_values(x, max_lag=0)
    dx, lag = np.diff(x), x[:-1]
    X = np.column_stack([np.ones_like(lag), lag])
    beta, rss = np.linalg.lstsq(X, dx, rcond=None)[0], None
    resid = dx - X @ beta
    rss = float(resid @ resid)
    se = math.sqrt(np.linalg.inv(X.T @ X)[1, 1] * rss / (len(dx) - 2))
    assert res["used_lag"] == 0
    assert res["statistic"] == pytest.approx(beta[1] / se, rel=1e-9)


def test_adf_tells_noise_from_a_random_walk():
    rng = np.random.default_rng(5)
    assert fc.adf_values(rng.normal(size=120))["stationary"] is True
    assert fc.adf_values(np.cumsum(rng.normal(size=120)))["stationary"] is False


def test_shapiro_wilk_separates_normal_from_skewed():
    rng = np.random.default_rng(21)
    w_norm, p_norm = fc.shapiro_wilk_values(rng.normal(size=60))
    w_exp, p_exp = fc.shapiro_wilk_values(rng.exponential(size=60))
    assert 0.9 < w_norm <= 1.0 and p_norm > 0.05
    assert w_exp < w_norm and p_exp < 0.01


def test_more_series_take_no_more_passes(monkeypatch):
    """Search, residuals and forecasts run for all series side by side."""
    calls, known = [], fc._autocovariances
    monkeypatch.setattr(fc, "_autocovariances", lambda *args: calls.append(1) or known(*args))
    x, passes = 100 + np.random.default_rng(4).normal(size=36).cumsum(), []
    for count in (2, 40):
        calls.clear()
        fc.fit_seasonal_arimas([x] * count)
        passes.append(len(calls))
    assert passes[0] == passes[1]


def _series_df(spark, values_by_key):
    rows = []
    for key, values in values_by_key.items():
        for i, v in enumerate(values):
            period = dt.date(2022 + i // 12, i % 12 + 1, 1)
            rows.append((key, period, i + 1, float(v)))
    return spark.createDataFrame(rows, "store_id long, period date, month_index int, value double")


def test_ljung_box_matches_numpy(spark):
    rng = np.random.default_rng(2)
    values = {1: rng.normal(size=36), 2: np.sin(np.arange(36) / 2.0) + rng.normal(scale=0.1, size=36)}
    series = _series_df(spark, values)
    racf = ts.acf(series, max_lag=10, cap_by_length=False)
    residuals = series.select("store_id", "period", series["value"].alias("residual"))
    got = {r["store_id"]: r for r in fc.ljung_box(racf, residuals, 10).collect()}
    for key, x in values.items():
        d = x - x.mean()
        r = np.array([d[k:] @ d[:-k] for k in range(1, 11)]) / (d @ d)
        n = len(x)
        q = n * (n + 2) * np.sum(r * r / (n - np.arange(1, 11)))
        p = math.exp(-q / 2) * sum((q / 2) ** j / math.factorial(j) for j in range(5))
        assert got[key]["statistic"] == pytest.approx(q, rel=1e-9)
        assert got[key]["p_value"] == pytest.approx(p, rel=1e-9, abs=1e-15)
    assert got[1]["no_autocorrelation"] and not got[2]["no_autocorrelation"]


def test_models_for_many_series_keep_failures_as_rows(spark):
    rng = np.random.default_rng(9)
    pattern = np.tile([3, 2, 2, 4, 8, 5, 4, 3, 5, 9, 10, 6], 3).astype(float)
    values = {1: 100 + 10 * pattern + rng.normal(size=36), 2: np.full(36, 7.0), 3: pattern[:8]}
    models = fc.seasonal_models(_series_df(spark, values), horizon=12)
    status = {r["store_id"]: r["status"] for r in models.collect()}
    assert status == {1: status[1], 2: "constant", 3: "too short"} and status[1] in ("ok", "not converged")
    forecast = fc.model_forecast(models).collect()
    assert {r["store_id"] for r in forecast} == {1}
    assert sorted(r["period"] for r in forecast)[0] == dt.date(2025, 1, 1)


# Monthly revenue of one shop, 2022 to 2024, and the forecast for 2025 that was published for it.
SHOP_REVENUE = [
    1696853.29, 1662989.22, 2270173.79, 3413258.53, 3927179.02, 2998443.91, 1580369.39, 1511001.71, 2263597.19, 4481992.46,
    4985594.89, 3659733.0, 2002823.5, 2268628.57, 2617036.69, 4453039.01, 5400693.47, 3747681.21, 1519281.37, 1799610.05,
    2564706.4, 5013932.21, 6434916.35, 3207123.17, 2201628.09, 2155195.5, 2994741.94, 5280699.48, 5434820.21, 4577708.15,
    1613142.59, 2545772.23, 4122555.02, 7289871.62, 7874697.06, 5377796.14]
SHOP_FORECAST = [2111871.04, 2567704.50, 2623360.50, 4571096.22, 5387643.85, 3844045.58, 1504660.38, 2124636.81, 2805649.67,
                 4796225.63, 6353380.99, 2732368.60]


def test_free_coefficients_come_close_to_the_published_forecast():
    """Nine months decide five parameters, so the optimum is flat and the published fit need not be at its top.

    Monthly forecasts agree within 12 percent and the total within 7; the limited model gives 70 million against the published 41.
    """
    found = fc.fit_unconstrained_arima(np.array(SHOP_REVENUE))
    forecast, published = np.array(found["forecast"]), np.array(SHOP_FORECAST)
    assert abs(forecast.sum() / published.sum() - 1) < 0.07
    assert np.max(np.abs(forecast / published - 1)) < 0.12
    assert abs(found["seasonal_phi"]) > 1
    assert all(a < m < b for a, m, b in zip(found["lower"], forecast, found["upper"], strict=True))


def test_filter_of_free_model_equals_the_joint_distribution():
    """One-step errors and variances are those of the full covariance matrix of all months."""
    x, params = np.random.default_rng(3).normal(size=30).cumsum(), np.array([0.4, -0.3, -1.1, 0.5])
    errors, variances, _, _, step, seen, noise = fc._filtered(x, params, 1.0, 0.7, 12)
    ways = [seen @ np.linalg.matrix_power(step, t) for t in range(30)]
    cov = np.array([[0.7 * ways[i] @ ways[j] + sum(ways[i - k] @ noise @ ways[j - k] for k in range(1, min(i, j) + 1))
                     for j in range(30)] for i in range(30)])
    lower = np.linalg.cholesky(cov)
    assert np.allclose(variances, np.diag(lower) ** 2)
    assert np.allclose(errors / np.sqrt(variances), np.linalg.solve(lower, x))


def test_free_model_says_why_it_has_no_fit():
    assert fc.fit_unconstrained_arima(np.arange(30.0))["status"] == "too short"
    assert fc.fit_unconstrained_arima(np.ones(40))["status"] == "constant"
