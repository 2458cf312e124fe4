"""Per-series models: ADF test, seasonal ARIMA fit and forecast, and residual diagnostics.

Series are long tables ``(*by, period, month_index, value)`` with one gap-free
row per month. Iterative work (least-squares lag search, likelihood
maximisation, Shapiro-Wilk coefficients) runs in pandas functions on executors,
so it scales with the number of series; a series holds a few dozen points, so
none is large. Seasonal models are fitted for many series side by side. What is
closed-form over the fitted rows (forecast months, histograms, the Q-Q line,
Ljung-Box) stays in Spark expressions.

A series that cannot be fitted (too short, constant, numerically singular)
yields a row with a ``status`` saying why instead of failing the job.
"""

from __future__ import annotations

import math
import statistics
import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hallmark.functions.columns import inv_norm_cdf

# Grouped pandas functions defined here run on executors; ship this module
# with the task instead of requiring it to be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BY = ("store_id",)
Z95 = 1.959964
SEASON = 12
_NORMAL = statistics.NormalDist()

# MacKinnon (2010) critical values of the ADF t-statistic, constant only, one
# series: b0 + b1/T + b2/T^2 + b3/T^3 at 1%, 5% and 10%.
ADF_CRIT_C = {
    "crit_1": (-3.43035, -6.5393, -16.786, -79.433),
    "crit_5": (-2.86154, -2.8903, -4.234, -40.040),
    "crit_10": (-2.56677, -1.5384, -2.809, 0.0),
}
# MacKinnon (1994) p-value surface, constant only, one series: polynomial in
# tau below and above tau_star, clipped to 0 below tau_min and 1 above tau_max.
ADF_P_SMALL = (2.1659, 1.4412, 0.038269)
ADF_P_LARGE = (1.7339, 0.93202, -0.12745, -0.010368)
ADF_TAU_STAR, ADF_TAU_MIN, ADF_TAU_MAX = -1.61, -18.83, 2.74


def spread_groups(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Hash-partition ``df`` by its series keys over every core of the cluster.

    Series tables are tiny next to the CPU their fits need, so adaptive
    execution would coalesce their shuffle into one task. An explicit
    partition count is kept as it is, and the grouped fit that follows reuses
    this partitioning without another shuffle.
    """
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *by)


def _key_schema(df: DataFrame, by: Sequence[str]) -> list[str]:
    return [f"{df.schema[c].name} {df.schema[c].dataType.simpleString()}" for c in by]


# --------------------------------------------------------------------------- ADF

def _ols(y: np.ndarray, X: np.ndarray):
    beta, _, rank, _ = np.linalg.lstsq(X, y, rcond=None)
    resid = y - X @ beta
    return beta, float(resid @ resid), rank


def _adf_design(x: np.ndarray, p: int, start: int):
    """Rows t = start..n (1-based) of dx_t = a + b x_{t-1} + sum_i c_i dx_{t-i}."""
    n = len(x)
    dx = np.diff(x)                     # dx[t - 2] = x_t - x_{t-1}
    t = np.arange(start, n + 1)
    cols = [np.ones(len(t)), x[t - 2]]
    cols += [dx[t - 2 - i] for i in range(1, p + 1)]
    return dx[t - 2], np.column_stack(cols)


def adf_values(x: np.ndarray, max_lag: int | None = None) -> dict:
    """ADF test with a constant; the lag minimises AIC on a common sample, then is refitted."""
    x = np.asarray(x, dtype=float)
    n = len(x)
    empty = dict(statistic=None, p_value=None, used_lag=None, nobs=None, crit_1=None, crit_5=None,
                 crit_10=None, stationary=None)
    if n < 6 or not np.all(np.isfinite(x)) or np.ptp(x) == 0:
        return empty
    if max_lag is None:
        max_lag = min(int(math.ceil(12.0 * (n / 100.0) ** 0.25)), n // 2 - 2)
    max_lag = max(0, min(max_lag, n - 4))
    best_p, best_aic = 0, math.inf
    for p in range(max_lag + 1):
        y, X = _adf_design(x, p, max_lag + 2)
        if len(y) <= X.shape[1]:
            continue
        _, rss, _ = _ols(y, X)
        aic = len(y) * math.log(rss / len(y)) if rss > 0 else -math.inf
        aic += 2 * X.shape[1]
        if aic < best_aic:
            best_p, best_aic = p, aic
    y, X = _adf_design(x, best_p, best_p + 2)
    beta, rss, rank = _ols(y, X)
    dof = len(y) - X.shape[1]
    if dof <= 0 or rank < X.shape[1]:
        return empty
    cov = np.linalg.inv(X.T @ X) * (rss / dof)
    se = math.sqrt(cov[1, 1]) if cov[1, 1] > 0 else 0.0
    if se == 0.0:
        return empty
    tau = float(beta[1] / se)
    if tau <= ADF_TAU_MIN:
        pv = 0.0
    elif tau >= ADF_TAU_MAX:
        pv = 1.0
    else:
        coef = ADF_P_SMALL if tau <= ADF_TAU_STAR else ADF_P_LARGE
        pv = _NORMAL.cdf(sum(c * tau ** i for i, c in enumerate(coef)))
    nobs = len(y)
    crit = {k: sum(b / nobs ** i for i, b in enumerate(v)) for k, v in ADF_CRIT_C.items()}
    return dict(statistic=tau, p_value=pv, used_lag=best_p, nobs=nobs, stationary=pv < 0.05, **crit)


def adf_test(series: DataFrame, by: Sequence[str] = BY, max_lag: int | None = None) -> DataFrame:
    """Augmented Dickey-Fuller test with a constant on each series, lag chosen by AIC."""
    cols = ["statistic", "p_value", "used_lag", "nobs", "crit_1", "crit_5", "crit_10", "stationary"]
    schema = ", ".join(_key_schema(series, by) + ["statistic double", "p_value double", "used_lag int",
                                                   "nobs int", "crit_1 double", "crit_5 double",
                                                   "crit_10 double", "stationary boolean"])

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("month_index")
        res = adf_values(pdf["value"].to_numpy(dtype=float), max_lag)
        out = pdf[list(by)].iloc[:1].reset_index(drop=True)
        for c in cols:
            out[c] = pd.Series([res[c]], dtype="object")
        return out

    return spread_groups(series.select(*by, "month_index", "value"), by).groupBy(*by).applyInPandas(run, schema)


# ------------------------------------------------------------------- SARIMA fit

def _seasonal_polys(params: np.ndarray, s: int):
    """AR and MA lag coefficients of (1 - phi B)(1 - Phi B^s) w = (1 + theta B)(1 + Theta B^s) e."""
    phi, theta, sphi, stheta = params
    ar = np.zeros(s + 1)
    ar[0], ar[s - 1], ar[s] = phi, sphi, -phi * sphi
    ma = np.zeros(s + 1)
    ma[0], ma[s - 1], ma[s] = theta, stheta, theta * stheta
    return ar, ma


def _state_space(ar: np.ndarray, ma: np.ndarray):
    r = max(len(ar), len(ma) + 1)
    Tm = np.zeros((r, r))
    Tm[:len(ar), 0] = ar
    Tm[:-1, 1:] += np.eye(r - 1)
    R = np.zeros(r)
    R[0] = 1.0
    R[1:len(ma) + 1] = ma
    return Tm, R


def _powers(x: np.ndarray, n: int) -> np.ndarray:
    """Rows x ** 0 to x ** (n - 1), each block of rows from the one before: far cheaper than a power per row.

    Products are kept in extended precision, so that rounding does not add up.
    """
    out = np.ones((n, len(x)), np.longdouble)
    out[1:2] = x
    done = 2
    while done < n:
        more = min(done, n - done)
        np.multiply(out[:more], out[done - 1] * out[1], out=out[done:done + more])
        done += more
    return out.astype(float)


def _autocovariances(params: np.ndarray, s: int, n: int) -> np.ndarray:
    """Autocovariances (lag 0..n-1, model) of stationary seasonal ARMA models with unit noise, in closed form.

    A model is a monthly ARMA(1,1) driven by a seasonal one, so its autocovariance is the sum over
    seasons j of monthly(lag - s j) * seasonal(j). Beyond the seasons next to a lag that is a geometric series.
    """
    phi, theta, sphi, stheta = params.T
    zero, one = (1 + 2 * phi * theta + theta ** 2) / (1 - phi ** 2), (1 + phi * theta) * (phi + theta) / (1 - phi ** 2)
    szero, sone = (1 + 2 * sphi * stheta + stheta ** 2) / (1 - sphi ** 2), (1 + sphi * stheta) * (sphi + stheta) / (1 - sphi ** 2)
    powers = _powers(phi, n + s)
    monthly = np.concatenate([zero[None], one * powers[:-1]])
    tail = one * sone / (1 - sphi * phi ** s)
    out = szero * monthly[:n] + tail * powers[s - 1:s - 1 + n]
    for passed, first in enumerate(range(0, n, s)):
        last = min(first + s, n)
        for j in range(1, passed + 1):
            out[first:last] += sone * sphi ** (j - 1) * monthly[first - s * j:last - s * j]
        out[first:last] += tail * sphi ** passed * powers[s - 1::-1][:last - first]
    return out


def _predictions(w: np.ndarray, params: np.ndarray, s: int, horizon: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One-step errors of each series in ``w`` (month, series), their variances (unit noise) and ``horizon`` months ahead.

    Each month is predicted from all months before it by the Durbin-Levinson recursion, for all series at once.
    Beyond the last month, predictions take the place of values.
    """
    n, m = len(w), len(w) + horizon
    g = _autocovariances(params, s, m)
    w = np.concatenate([w, np.zeros((horizon, w.shape[1]))])
    errors, variances = np.empty((n, w.shape[1])), np.empty((n, w.shape[1]))
    f = g[0]
    errors[0], variances[0] = w[0], f
    a = np.zeros((m, w.shape[1]))      # weights of the months before, latest first
    for t in range(1, m):
        k = (g[t] - np.einsum("ij,ij->j", a[:t - 1], g[t - 1:0:-1])) / f
        a[:t - 1] -= k * a[:t - 1][::-1]
        a[t - 1] = k
        f = f * (1 - k * k)
        expected = np.einsum("ij,ij->j", a[:t], w[t - 1::-1])
        if t < n:
            errors[t], variances[t] = w[t] - expected, f
        else:
            w[t] = expected
    return errors, variances, w[n:]


def _concentrated_logliks(w: np.ndarray, params: np.ndarray, s: int) -> np.ndarray:
    """Exact Gaussian log-likelihood of each series in ``w`` (month, series), the noise variance at its best value."""
    n = len(w)
    with np.errstate(all="ignore"):
        errors, variances, _ = _predictions(w, params, s)
        squares, logs = (errors ** 2 / variances).sum(axis=0), np.log(variances).sum(axis=0)
        value = -0.5 * (n * math.log(2 * math.pi) + n * np.log(squares / n) + logs + n)
    return np.where(np.isfinite(value), value, -math.inf)


def _concentrated_loglik(w: np.ndarray, params: np.ndarray, s: int) -> float:
    return float(_concentrated_logliks(np.asarray(w)[:, None], np.asarray(params)[None], s)[0])


def _nelder_meads(fun, x0: np.ndarray, step: float = 0.5, max_iter: int = 800, tol: float = 1e-9):
    """Minimise many functions side by side, each from its row of ``x0`` by its own Nelder-Mead simplex.

    ``fun(points, which)`` gives the value of function ``which[i]`` at ``points[i]``. Returns (x, f(x), converged), a row each.
    """
    count, d = x0.shape
    pts = np.repeat(x0[:, None], d + 1, axis=1)
    pts[:, 1:] += step * np.eye(d)
    vals = fun(pts.reshape(-1, d), np.repeat(np.arange(count), d + 1)).reshape(count, d + 1)
    best, least, done = np.empty((count, d)), np.empty(count), np.zeros(count, bool)
    which = np.arange(count)
    for turn in range(max_iter + 1):
        order = np.argsort(vals, axis=1)
        pts, vals = np.take_along_axis(pts, order[:, :, None], 1), np.take_along_axis(vals, order, 1)
        best[which], least[which] = pts[:, 0], vals[:, 0]
        if turn == max_iter:
            break
        ready = ((np.abs(vals[:, -1] - vals[:, 0]) <= tol * (np.abs(vals[:, 0]) + tol))
                 & (np.abs(pts[:, 1:] - pts[:, :1]).max(axis=(1, 2)) < 1e-5))
        done[which[ready]] = True
        pts, vals, which = pts[~ready], vals[~ready], which[~ready]
        if not len(which):
            break
        centroid, worst, high = pts[:, :-1].mean(axis=1), pts[:, -1].copy(), vals[:, -1].copy()
        xr = centroid + (centroid - worst)
        fr = fun(xr, which)
        expand, keep = fr < vals[:, 0], (fr >= vals[:, 0]) & (fr < vals[:, -2])
        inner = centroid + 0.5 * (np.where((fr < high)[:, None], xr, worst) - centroid)
        trial = np.where(expand[:, None], centroid + 2.0 * (centroid - worst), inner)
        ft = np.full(len(which), math.inf)
        ft[~keep] = fun(trial[~keep], which[~keep])
        better = ft < np.where(expand, fr, np.minimum(fr, high))
        reflect = keep | (expand & ~better)
        pts[:, -1] = np.where(better[:, None], trial, np.where(reflect[:, None], xr, worst))
        vals[:, -1] = np.where(better, ft, np.where(reflect, fr, high))
        shrink = np.flatnonzero(~better & ~reflect)
        if len(shrink):
            pts[shrink, 1:] = pts[shrink, :1] + 0.5 * (pts[shrink, 1:] - pts[shrink, :1])
            vals[shrink, 1:] = fun(pts[shrink, 1:].reshape(-1, d), np.repeat(which[shrink], d)).reshape(-1, d)
    return best, least, done


def _nelder_mead(fun, x0: np.ndarray, step: float = 0.5, max_iter: int = 800, tol: float = 1e-9):
    """Minimise ``fun`` from ``x0`` by the Nelder-Mead simplex; returns (x, f(x), converged)."""
    x, value, done = _nelder_meads(lambda points, _: np.array([fun(p) for p in points]), x0[None], step, max_iter, tol)
    return x[0], value[0], bool(done[0])


def _psi_weights(params: np.ndarray, s: int, h: int) -> np.ndarray:
    """MA(infinity) weights of the integrated model (1 - B)(1 - B^s) x, for forecast variances."""
    ar, ma = _seasonal_polys(params, s)
    ar_poly = np.concatenate([[1.0], -ar])
    full = np.convolve(np.convolve(ar_poly, [1.0, -1.0]), np.concatenate([[1.0], np.zeros(s - 1), [-1.0]]))
    ma_poly = np.concatenate([[1.0], ma])
    psi = np.zeros(h)
    for j in range(h):
        acc = ma_poly[j] if j < len(ma_poly) else 0.0
        for k in range(1, min(j, len(full) - 1) + 1):
            acc -= full[k] * psi[j - k]
        psi[j] = acc
    return psi


def _differenced(x: np.ndarray, s: int) -> np.ndarray:
    """(1 - B)(1 - B^s) x."""
    d = s + 1
    return x[d:] - x[d - 1:-1] - x[1:len(x) - s] + x[:len(x) - d]


def _best_coefficients(ws: np.ndarray, s: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Likeliest coefficients of each series in ``ws`` (month, series) before tanh, minus log-likelihood, and whether the search ended."""
    count = ws.shape[1]

    def objective(u, which):
        ll = _concentrated_logliks(ws[:, which % count], np.tanh(u), s)
        # Beyond |u| = 3 (|coefficient| > 0.995) a mild penalty keeps the
        # simplex from drifting along the flat tanh tail at the boundary.
        over = np.maximum(np.abs(u) - 3.0, 0.0)
        return np.where(np.isfinite(ll), -ll + (over * over).sum(axis=1), 1e300)

    starts = np.repeat([np.zeros(4), np.array([0.3, -0.3, 0.3, -0.3])], count, axis=0)
    u, value, done = (r.reshape(2, count, *r.shape[1:]) for r in _nelder_meads(objective, starts))
    second, each = (value[1] < value[0]).astype(int), np.arange(count)
    return u[second, each], value[second, each], done[second, each]


def fit_seasonal_arimas(series: Sequence[np.ndarray], horizon: int = 12, s: int = SEASON) -> list[dict]:
    """Fit SARIMA(1,1,1)(1,1,1,s) without constant to each series and forecast ``horizon`` steps.

    The differenced series w = (1 - B)(1 - B^s) x follows a stationary,
    invertible seasonal ARMA; the noise variance is concentrated out of its exact
    Gaussian likelihood. Coefficients are kept inside (-1, 1) through
    tanh and found by Nelder-Mead from two starting points, for all series of one length
    side by side. The first ``s + 1`` residuals are start-up values (the first value, then month-on-month
    changes) because the differencing leaves nothing to predict them from.
    """
    series = [np.asarray(x, dtype=float) for x in series]
    found, lengths = [], {}
    for i, x in enumerate(series):
        found.append(dict(status="ok", nobs=len(x)))
        if len(x) - s - 1 < 6 or not np.all(np.isfinite(x)):
            found[i]["status"] = "too short"
            continue
        w = _differenced(x, s)
        scale = float(np.std(w))
        if not np.isfinite(scale) or scale == 0.0:
            found[i]["status"] = "constant"
            continue
        lengths.setdefault(len(x), []).append((i, w / scale, scale))
    for members in lengths.values():
        ws = np.column_stack([w for _, w, _ in members])
        u, value, done = _best_coefficients(ws, s)
        params = np.tanh(u)
        with np.errstate(all="ignore"):
            logliks = _concentrated_logliks(ws, params, s)
            errors, variances, ahead = _predictions(ws, params, s, horizon)
        for j, (i, _, scale) in enumerate(members):
            if value[j] >= 1e300:
                found[i]["status"] = "likelihood failed"
                continue
            found[i].update(_seasonal_result(series[i], scale, params[j], bool(done[j]), float(logliks[j]), errors[:, j],
                                             variances[:, j], ahead[:, j], s))
    return found


def fit_seasonal_arima(x: np.ndarray, horizon: int = 12, s: int = SEASON) -> dict:
    """The fit of :func:`fit_seasonal_arimas` for one series."""
    return fit_seasonal_arimas([x], horizon, s)[0]


def _seasonal_result(x: np.ndarray, scale: float, params: np.ndarray, ok: bool, loglik: float, v: np.ndarray, f: np.ndarray,
                     ahead: np.ndarray, s: int) -> dict:
    """Criteria, forecast and residuals of a fitted series.

    ``loglik``, the errors ``v`` with their variances ``f``, and the months ``ahead`` are those of the differenced series over ``scale``.
    """
    n, d, m, k, horizon = len(x), s + 1, len(v), 5, len(ahead)
    sigma2_s = float(np.mean(v * v / f))
    loglik -= m * math.log(scale)
    ext = np.concatenate([x, ahead * scale])
    for t in range(n, n + horizon):
        ext[t] += ext[t - 1] + ext[t - s] - ext[t - d]
    sigma2 = sigma2_s * scale * scale
    psi = _psi_weights(params, s, horizon)
    half = Z95 * np.sqrt(sigma2 * np.cumsum(psi * psi))
    mean = ext[n:]
    start_up = np.concatenate([[x[0]], np.diff(x[:d])])
    return dict(status="ok" if ok else "not converged", phi=float(params[0]), theta=float(params[1]),
                seasonal_phi=float(params[2]), seasonal_theta=float(params[3]), sigma2=sigma2,
                loglik=float(loglik), aic=float(-2 * loglik + 2 * k), bic=float(-2 * loglik + k * math.log(m)),
                converged=ok, forecast=mean.tolist(), lower=(mean - half).tolist(),
                upper=(mean + half).tolist(), residuals=np.concatenate([start_up, v * scale]).tolist())


def _published_space(params: np.ndarray, s: int):
    """Transition, observation and noise loading of x itself: its last value, its last s changes, then the ARMA state."""
    ar, ma = _seasonal_polys(params, s)
    arma, load = _state_space(ar, ma)
    d, k = s + 1, s + 1 + len(load)
    seen = np.zeros(k)
    seen[[0, s, d]] = 1.0
    step = np.zeros((k, k))
    step[0] = step[1] = seen
    step[1, 0] = 0.0
    step[np.arange(2, d), np.arange(1, s)] = 1.0
    step[d:, d:] = arma
    return step, seen, np.concatenate([np.zeros(d), load])


def _filtered(x: np.ndarray, params: np.ndarray, sigma2: float, prior: float, s: int):
    """One-step errors and variances of ``x`` from a start at 0 with variance ``prior``, and the final state."""
    step, seen, load = _published_space(params, s)
    a, cov, noise = np.zeros(len(seen)), np.eye(len(seen)) * prior, np.outer(load, load) * sigma2
    errors, variances = np.empty(len(x)), np.empty(len(x))
    for t, value in enumerate(x):
        toward = cov @ seen
        variances[t], errors[t] = seen @ toward, value - seen @ a
        gain = toward / variances[t]
        a = step @ (a + gain * errors[t])
        cov = step @ (cov - np.outer(gain, toward)) @ step.T + noise
    return errors, variances, a, cov, step, seen, noise


def fit_unconstrained_arima(x: np.ndarray, horizon: int = 12, s: int = SEASON, prior_variance: float = 1e6) -> dict:
    """Fit SARIMA(1,1,1)(1,1,1,s) with free coefficients, which may be explosive, and forecast ``horizon`` steps.

    Without a stationary start there is no exact likelihood. The filter starts from
    nothing with variance ``prior_variance`` (in squared units of ``x``), and only months
    after its ``2 s + 3`` states have been seen count in the likelihood. Three years
    leave nine such months for five parameters, so the likelihood is flat: fits of almost
    the same likelihood differ by several percent in the year's total, and an explosive one can
    leave all bounds. The search starts from no dependence at all and stays with the nearest optimum. The
    result has the fields of :func:`fit_seasonal_arima`.
    """
    x, start_up = np.asarray(x, dtype=float), 2 * s + 3
    n = len(x)
    out = dict(status="ok", nobs=n)
    if n < start_up + 6 or not np.all(np.isfinite(x)):
        return out | dict(status="too short")
    scale = float(np.std(x))
    if scale == 0.0:
        return out | dict(status="constant")
    y, prior = x / scale, prior_variance / scale ** 2

    def objective(u):
        with np.errstate(all="ignore"):
            e, f, *_ = _filtered(y, u[:4], u[4] ** 2 + 1e-12, prior, s)
            value = 0.5 * float(np.sum(np.log(2 * math.pi * f[start_up:]) + e[start_up:] ** 2 / f[start_up:]))
        return value if np.isfinite(value) else 1e300

    u, value, done = _nelder_mead(objective, np.array([0.0, 0.0, 0.0, 0.0, 0.5]), 0.1, 1500)
    if value >= 1e300:
        return out | dict(status="likelihood failed")
    e, _, a, cov, step, seen, noise = _filtered(y, u[:4], u[4] ** 2 + 1e-12, prior, s)
    mean, half = np.empty(horizon), np.empty(horizon)
    for h in range(horizon):
        mean[h], half[h] = seen @ a * scale, Z95 * math.sqrt(max(seen @ cov @ seen, 0.0)) * scale
        a, cov = step @ a, step @ cov @ step.T + noise
    used = n - start_up
    loglik = -value - used * math.log(scale)
    return out | dict(status="ok" if done else "not converged", phi=float(u[0]), theta=float(u[1]), seasonal_phi=float(u[2]),
                      seasonal_theta=float(u[3]), sigma2=float(u[4] * scale) ** 2, loglik=loglik, aic=10 - 2 * loglik,
                      bic=5 * math.log(used) - 2 * loglik, converged=bool(done), forecast=mean.tolist(),
                      lower=(mean - half).tolist(), upper=(mean + half).tolist(), residuals=(e * scale).tolist())


MODEL_FIELDS = ["status string", "phi double", "theta double", "seasonal_phi double", "seasonal_theta double",
                "sigma2 double", "loglik double", "aic double", "bic double", "nobs int", "converged boolean",
                "last_period date", "forecast array<double>", "lower array<double>", "upper array<double>",
                "residual_periods array<date>", "residuals array<double>"]


def seasonal_models(series: DataFrame, horizon: int = 12, by: Sequence[str] = BY, s: int = SEASON,
                    constrained: bool = True) -> DataFrame:
    """One row per series: fitted coefficients, criteria, status, forecast path and residuals.

    ``constrained`` keeps the coefficients stationary and invertible; without it they are free.

    The forecast columns hold ``horizon`` values for the months after
    ``last_period``; ``residuals`` align with ``residual_periods``.
    """
    fields = [f for f in MODEL_FIELDS if f.split(" ")[0] not in ("last_period", "residual_periods")]
    names = [f.split(" ")[0] for f in fields]

    def free(x: np.ndarray) -> dict:
        try:
            return fit_unconstrained_arima(x, horizon, s)
        except (np.linalg.LinAlgError, ValueError, FloatingPointError) as err:
            return dict(status=f"failed: {type(err).__name__}", nobs=len(x))

    @F.pandas_udf(", ".join(fields))
    def fit(values: pd.Series) -> pd.DataFrame:
        known = [np.asarray(x, dtype=float) for x in values]
        found = fit_seasonal_arimas(known, horizon, s) if constrained else [free(x) for x in known]
        return pd.DataFrame({c: pd.Series([res.get(c) for res in found], dtype="object") for c in names})

    months = spread_groups(series.select(*by, "period", "month_index", "value"), by).groupBy(*by).agg(
        F.sort_array(F.collect_list(F.struct("month_index", "period", F.col("value").cast("double").alias("value")))).alias("_m"))
    models = months.select(*by, F.col("_m.period").alias("_periods"), fit("_m.value").alias("_fit"))
    periods = {"last_period": F.element_at("_periods", -1), "residual_periods": F.when(F.col("_fit.residuals").isNotNull(), F.col("_periods"))}
    return models.select(*by, *(periods.get(c, F.col(f"_fit.{c}")).alias(c) for c in (f.split(" ")[0] for f in MODEL_FIELDS)))


def model_summary(models: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Coefficients, noise variance, criteria and status of each fitted series."""
    return models.select(*by, "status", "phi", "theta", "seasonal_phi", "seasonal_theta", "sigma2",
                         "loglik", "aic", "bic", "nobs", "converged")


def model_forecast(models: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """One row per series and forecast month: mean and 95% interval."""
    rows = models.filter(F.col("forecast").isNotNull()).select(
        *by, "last_period", F.posexplode(F.arrays_zip("forecast", "lower", "upper")).alias("_h", "_f"))
    return rows.select(*by, F.add_months("last_period", F.col("_h") + 1).alias("period"),
                       F.col("_f.forecast").alias("forecast"), F.col("_f.lower").alias("lower"),
                       F.col("_f.upper").alias("upper"))


def model_residuals(models: DataFrame, by: Sequence[str] = BY, start_up: int = SEASON + 1,
                    summary_includes_start_up: bool = True) -> DataFrame:
    """In-sample residuals per series and month, flagged ``burn_in`` for the start-up months.

    ``resid_mean`` and ``resid_std`` (sample) summarise each series over all
    its residuals, or over the post-start-up ones when
    ``summary_includes_start_up`` is False.
    """
    rows = models.filter(F.col("residuals").isNotNull()).select(
        *by, F.posexplode(F.arrays_zip("residual_periods", "residuals")).alias("_i", "_r"))
    rows = rows.select(*by, F.col("_r.residual_periods").alias("period"), F.col("_r.residuals").alias("residual"),
                       (F.col("_i") < start_up).alias("burn_in"))
    w = Window.partitionBy(*by)
    used = F.col("residual") if summary_includes_start_up else F.when(~F.col("burn_in"), F.col("residual"))
    return rows.select(*by, "period", "residual", "burn_in", F.avg(used).over(w).alias("resid_mean"),
                       F.stddev_samp(used).over(w).alias("resid_std"))


# ----------------------------------------------------------- residual diagnostics

def residual_distribution(residuals: DataFrame, bins: int = 15, by: Sequence[str] = BY) -> DataFrame:
    """Equal-width density histogram of residuals with the fitted normal density at bin centres.

    The normal uses the residuals' mean and population standard deviation.
    The maximum falls in the last bin; a constant series gives one bin of
    width 1 centred on its value.
    """
    stats = residuals.groupBy(*by).agg(F.min("residual").alias("_lo"), F.max("residual").alias("_hi"),
                                       F.count(F.lit(1)).alias("_n"), F.avg("residual").alias("_mu"),
                                       F.stddev_pop("residual").alias("_sd"))
    stats = stats.withColumn("_lo", F.when(F.col("_hi") > F.col("_lo"), F.col("_lo")).otherwise(F.col("_lo") - 0.5)) \
        .withColumn("_hi", F.when(F.col("_hi") > F.col("_lo"), F.col("_hi")).otherwise(F.col("_hi") + 0.5)) \
        .withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.lit(float(bins)))
    binned = residuals.join(stats, list(by)).withColumn(
        "bin", F.least(F.floor((F.col("residual") - F.col("_lo")) / F.col("_w")), F.lit(bins - 1)).cast("int"))
    counts = binned.groupBy(*by, "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = stats.select(*by, "_lo", "_w", "_n", "_mu", "_sd", F.explode(F.sequence(F.lit(0), F.lit(bins - 1)))
                        .alias("bin"))
    out = grid.join(counts, [*by, "bin"], "left").withColumn("count", F.coalesce("count", F.lit(0)))
    centre = F.col("_lo") + (F.col("bin") + F.lit(0.5)) * F.col("_w")
    z = (centre - F.col("_mu")) / F.col("_sd")
    normal = F.when(F.col("_sd") > 0, F.exp(F.lit(-0.5) * z * z) / (F.col("_sd") * F.lit(math.sqrt(2 * math.pi))))
    return out.select(*by, "bin", (F.col("_lo") + F.col("bin") * F.col("_w")).alias("bin_start"),
                      (F.col("_lo") + (F.col("bin") + 1) * F.col("_w")).alias("bin_end"), centre.alias("bin_centre"),
                      F.col("count").cast("long").alias("count"),
                      (F.col("count") / (F.col("_n") * F.col("_w"))).alias("density"), normal.alias("normal_density"))


def _swilk_coefficients(n: int) -> np.ndarray:
    """Royston's (1995) approximation to the Shapiro-Wilk coefficients for 3 <= n <= 5000."""
    if n == 3:
        return np.array([-math.sqrt(0.5), 0.0, math.sqrt(0.5)])
    m = np.array([_NORMAL.inv_cdf((i - 0.375) / (n + 0.25)) for i in range(1, n + 1)])
    mm = float(m @ m)
    u = 1.0 / math.sqrt(n)
    c = m / math.sqrt(mm)
    # Polynomials in u for the last two coefficients (AS R94).
    an = c[-1] + 0.221157 * u - 0.147981 * u ** 2 - 2.071190 * u ** 3 + 4.434685 * u ** 4 - 2.706056 * u ** 5
    a = np.empty(n)
    if n > 5:
        an1 = c[-2] + 0.042981 * u - 0.293762 * u ** 2 - 1.752461 * u ** 3 + 5.682633 * u ** 4 - 3.582633 * u ** 5
        phi = (mm - 2 * m[-1] ** 2 - 2 * m[-2] ** 2) / (1 - 2 * an ** 2 - 2 * an1 ** 2)
        a[2:-2] = m[2:-2] / math.sqrt(phi)
        a[-1], a[-2], a[0], a[1] = an, an1, -an, -an1
    else:
        phi = (mm - 2 * m[-1] ** 2) / (1 - 2 * an ** 2)
        a[1:-1] = m[1:-1] / math.sqrt(phi)
        a[-1], a[0] = an, -an
    return a


def shapiro_wilk_values(x: np.ndarray) -> tuple[float | None, float | None]:
    """Shapiro-Wilk W and its p-value (Royston 1995); NULLs below 3 points or for a constant sample."""
    x = np.sort(np.asarray(x, dtype=float))
    n = len(x)
    if n < 3 or n > 5000 or np.ptp(x) == 0:
        return None, None
    a = _swilk_coefficients(n)
    ssq = float(np.sum((x - x.mean()) ** 2))
    w = min(float((a @ x) ** 2 / ssq), 1.0)
    if n == 3:
        p = max(0.0, min(1.0, 6.0 / math.pi * (math.asin(math.sqrt(w)) - math.asin(math.sqrt(0.75)))))
        return w, p
    if w >= 1.0:
        return w, 1.0
    if n <= 11:
        gamma = -2.273 + 0.459 * n
        mu = 0.5440 - 0.39978 * n + 0.025054 * n ** 2 - 0.0006714 * n ** 3
        sd = math.exp(1.3822 - 0.77857 * n + 0.062767 * n ** 2 - 0.0020322 * n ** 3)
        arg = gamma - math.log(1 - w)
        if arg <= 0:
            return w, 0.0
        z = (-math.log(arg) - mu) / sd
    else:
        ln = math.log(n)
        mu = -1.5861 - 0.31082 * ln - 0.083751 * ln ** 2 + 0.0038915 * ln ** 3
        sd = math.exp(-0.4803 - 0.082676 * ln + 0.0030302 * ln ** 2)
        z = (math.log(1 - w) - mu) / sd
    return w, 1.0 - _NORMAL.cdf(z)


def shapiro_wilk(residuals: DataFrame, by: Sequence[str] = BY, alpha: float = 0.05) -> DataFrame:
    """Shapiro-Wilk normality test per series: W, p-value and whether normality holds at ``alpha``."""
    schema = ", ".join(_key_schema(residuals, by) + ["n int", "w double", "p_value double", "normal boolean"])

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        w, p = shapiro_wilk_values(pdf["residual"].to_numpy(dtype=float))
        out = pdf[list(by)].iloc[:1].reset_index(drop=True)
        out["n"] = len(pdf)
        out["w"] = pd.Series([w], dtype="object")
        out["p_value"] = pd.Series([p], dtype="object")
        out["normal"] = pd.Series([None if p is None else bool(p > alpha)], dtype="object")
        return out

    return residuals.select(*by, "residual").groupBy(*by).applyInPandas(run, schema)


def qq_points(residuals: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Ordered residuals against normal quantiles at Filliben's positions, with the least-squares line.

    Ranks come from a window per series; slope and intercept are Spark's
    regression aggregates over the series.
    """
    w = Window.partitionBy(*by).orderBy("residual", "period")
    ranked = residuals.select(*by, "residual", F.row_number().over(w).alias("rank"),
                              F.count(F.lit(1)).over(Window.partitionBy(*by)).alias("_n"))
    ranked = ranked.withColumn("_pos", F.when(F.col("rank") == F.col("_n"), F.pow(F.lit(0.5), F.lit(1.0) / F.col("_n")))
                               .when(F.col("rank") == 1, F.lit(1.0) - F.pow(F.lit(0.5), F.lit(1.0) / F.col("_n")))
                               .otherwise((F.col("rank") - F.lit(0.3175)) / (F.col("_n") + F.lit(0.365))))
    ranked = ranked.withColumn("theoretical", inv_norm_cdf(F.col("_pos")))
    whole = Window.partitionBy(*by)
    return ranked.select(*by, F.col("rank").cast("int"), "theoretical", F.col("residual").alias("ordered"),
                         F.regr_slope("residual", "theoretical").over(whole).alias("slope"),
                         F.regr_intercept("residual", "theoretical").over(whole).alias("intercept"))


def ljung_box(residual_acf: DataFrame, residuals: DataFrame, lags: int = 10, by: Sequence[str] = BY,
              alpha: float = 0.05) -> DataFrame:
    """Ljung-Box Q at ``lags`` from residual autocorrelations, chi-square p-value with ``lags`` degrees.

    Q = n(n + 2) sum_k r_k^2 / (n - k). For an even number of degrees of
    freedom the chi-square tail is exp(-Q/2) sum_{j < lags/2} (Q/2)^j / j!.
    """
    n = residuals.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"))
    terms = residual_acf.filter(F.col("lag") <= lags).join(n, list(by)) \
        .groupBy(*by, "_n").agg((F.col("_n") * (F.col("_n") + 2) *
                                 F.sum(F.col("acf") * F.col("acf") / (F.col("_n") - F.col("lag")))).alias("q"),
                                F.count(F.lit(1)).alias("_k"))
    half = F.col("q") / F.lit(2.0)
    if lags % 2 == 0:
        series_sum = F.lit(0.0)
        for j in range(lags // 2):
            series_sum = series_sum + F.pow(half, F.lit(float(j))) / F.lit(float(math.factorial(j)))
        p = F.exp(-half) * series_sum
    else:
        raise ValueError("ljung_box supports an even number of lags")
    p = F.when(F.col("_k") == lags, F.least(F.lit(1.0), p))
    q = F.when(F.col("_k") == lags, F.col("q"))
    return terms.select(*by, F.lit(lags).alias("lags"), q.alias("statistic"), p.alias("p_value"),
                        (p > F.lit(alpha)).alias("no_autocorrelation"))


def align_forecast(forecast: DataFrame, series: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Forecast months joined with the actual values of the same months."""
    actual = series.select(*by, "period", F.col("value").alias("actual"))
    return forecast.join(actual, [*by, "period"]).select(*by, "period", "actual",
                                                          F.col("forecast").alias("predicted"), "lower", "upper")

