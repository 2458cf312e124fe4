"""Monthly revenue series and their closed-form statistics, one series per ``by`` key.

A series is a long table ``(*by, period, month_index, value)``. Windows are
partitioned by the series key and order at most one row per month, so
their size is fixed by the calendar while the number of series - stores,
categories, SKUs - can grow without limit.
"""

from __future__ import annotations

import datetime as dt
from calendar import monthrange
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Grouped pandas functions defined here run on executors; ship this module
# with the task instead of requiring it to be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BY = ("store_id",)
# Festival seasons of the chain and the calendar months they cover.
FESTIVALS = {
    "Diwali/Dhanteras": (10, 11),
    "Akshaya Tritiya": (4, 5),
    "Wedding Season": (11, 12, 1, 2),
    "Ganesh Chaturthi": (8, 9),
}
# The days festivals fell on in the years of the sales history.
FESTIVAL_DATES = {
    "Dhanteras": ("2022-10-22", "2023-11-10", "2024-10-29"),
    "Diwali": ("2022-10-24", "2023-11-12", "2024-10-31"),
    "Akshaya Tritiya": ("2022-05-03", "2023-04-22", "2024-05-10"),
    "Ganesh Chaturthi": ("2022-08-31", "2023-09-19", "2024-09-07"),
}
# Months without a festival, used as the baseline.
BASELINE_MONTHS = (3, 6, 7)
Z95 = 1.959964


def monthly_series(lines: DataFrame, start: dt.date = dt.date(2022, 1, 1), months: int = 36,
                   by: Sequence[str] = BY, value: str = "final_price") -> DataFrame:
    """Gap-free monthly sums of ``value`` for every ``by`` key present, ``months`` months from ``start``.

    Each key gets one row per month (0 where it had no lines). Its sums are gathered
    in one map, no longer than the calendar, so the lines are gone through once.
    """
    end = (pd.Timestamp(start) + pd.DateOffset(months=months - 1)).date()
    sums = lines.groupBy(*by, F.col("sale_month").alias("period")).agg(F.sum(value).cast("double").alias("_v"))
    known = reduce(and_, (F.col(c).isNotNull() for c in ("period", *by)))  # lines without a full key make a series of zeros
    month = F.when(known, F.struct("period", "_v"))
    series = sums.groupBy(*by).agg(F.map_from_entries(F.collect_list(month)).alias("_sums"))
    out = series.select(*by, "_sums", F.posexplode(F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 month"))).alias("_i", "period"))
    return out.select(*by, "period", (F.col("_i") + 1).cast("int").alias("month_index"),
                      F.coalesce(F.col("_sums")[F.col("period")], F.lit(0.0)).alias("value"))


def series_profile(series: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """First and last period, number of points, mean and sample standard deviation per series."""
    return series.groupBy(*by).agg(F.min("period").alias("first_period"), F.max("period").alias("last_period"),
                                   F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"),
                                   F.stddev_samp("value").alias("std"))


def seasonal_decompose(series: DataFrame, period: int = 12, by: Sequence[str] = BY) -> DataFrame:
    """Multiplicative decomposition: centred moving-average trend, seasonal factors, residual.

    trend_t = (x_{t-6}/2 + x_{t-5} + ... + x_{t+5} + x_{t+6}/2) / 12 for period
    12 (NULL within half a period of either end); a month's factor is its
    mean of value / trend, scaled so the factors average 1. A series with
    a value <= 0 gets NULL components.
    """
    half = period // 2
    w = Window.partitionBy(*by).orderBy("month_index")
    x = F.col("value")
    terms = [F.lit(0.5) * F.lag(x, half).over(w)]
    terms += [F.lag(x, k).over(w) for k in range(half - 1, 0, -1)] + [x]
    terms += [F.lead(x, k).over(w) for k in range(1, half)] + [F.lit(0.5) * F.lead(x, half).over(w)]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    valid = F.min(x).over(Window.partitionBy(*by)) > 0
    s = series.withColumn("trend", F.when(valid, total / F.lit(float(period)))) \
        .withColumn("_month", F.month("period"))
    raw = s.groupBy(*by, "_month").agg(F.avg(F.col("value") / F.col("trend")).alias("_raw"))
    norm = raw.withColumn("seasonal", F.col("_raw") / F.avg("_raw").over(Window.partitionBy(*by)))
    out = s.join(norm.select(*by, "_month", "seasonal"), [*by, "_month"], "left")
    out = out.withColumn("seasonal", F.when(valid, F.col("seasonal")))
    return out.select(*by, "period", "value", "trend", "seasonal",
                      (F.col("value") / (F.col("trend") * F.col("seasonal"))).alias("residual"))


def seasonal_factors(decomposed: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """The twelve factors per series keyed by calendar month, with their percent effect."""
    per = decomposed.groupBy(*by, F.month("period").cast("int").alias("month")).agg(F.first("seasonal").alias("factor"))
    return per.withColumn("effect_pct", (F.col("factor") - F.lit(1.0)) * F.lit(100.0))


def month_of_year_profile(series: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Mean revenue per calendar month, its ratio to the mean of the twelve, peak and trough."""
    per = series.groupBy(*by, F.month("period").cast("int").alias("month")).agg(F.avg("value").alias("mean_revenue"))
    whole = Window.partitionBy(*by)
    out = per.withColumn("overall_mean", F.avg("mean_revenue").over(whole)) \
        .withColumn("_hi", F.max("mean_revenue").over(whole)).withColumn("_lo", F.min("mean_revenue").over(whole))
    return out.select(*by, "month", "mean_revenue", "overall_mean",
                      F.when(F.col("overall_mean") != 0, F.col("mean_revenue") / F.col("overall_mean"))
                      .alias("ratio_to_mean"),
                      (F.col("mean_revenue") == F.col("_hi")).alias("is_peak"),
                      (F.col("mean_revenue") == F.col("_lo")).alias("is_trough"),
                      F.when(F.col("_lo") != 0, F.col("_hi") / F.col("_lo")).alias("peak_to_trough"))


def year_overlay(series: DataFrame, years: Sequence[int] = (2022, 2023, 2024), by: Sequence[str] = BY) -> DataFrame:
    """Each year's monthly value side by side, aligned by calendar month."""
    s = series.select(*by, F.month("period").cast("int").alias("month"), F.year("period").alias("_y"), "value")
    return s.groupBy(*by, "month").agg(*[F.max(F.when(F.col("_y") == y, F.col("value"))).alias(f"rev_{y}")
                                         for y in years])


def festival_impact(lines: DataFrame, festivals: Mapping[str, Sequence[int]] = FESTIVALS,
                    baseline: Sequence[int] = BASELINE_MONTHS, by: Sequence[str] = BY) -> DataFrame:
    """Mean monthly revenue in each festival's months against the baseline months, as uplift percent.

    Cells are (key, year, month) with sales. A month may belong to two
    festivals. Festival months come from a literal map exploded per key.
    """
    cells = lines.groupBy(*by, F.year("sale_date").alias("_y"), F.month("sale_date").alias("month")) \
        .agg(F.sum("final_price").alias("_rev"))
    base = cells.groupBy(*by).agg(
        (F.sum(F.when(F.col("month").isin(*baseline), F.col("_rev"))).cast("double")
         / F.count(F.when(F.col("month").isin(*baseline), 1)).cast("double")).alias("baseline"))
    fest = F.array(*[F.struct(F.lit(name).alias("festival"), F.array(*[F.lit(m) for m in months]).alias("months"))
                     for name, months in festivals.items()])
    grid = base.select(*by, "baseline", F.explode(fest).alias("_f")) \
        .select(*by, "baseline", "_f.festival", F.explode("_f.months").alias("month"))
    joined = grid.join(cells, [*by, "month"], "left")
    out = joined.groupBy(*by, "festival", "baseline").agg(
        (F.sum("_rev").cast("double") / F.count("_rev").cast("double")).alias("avg_monthly_revenue"))
    impact = F.when(F.col("baseline") != 0,
                    (F.col("avg_monthly_revenue") / F.col("baseline") - F.lit(1.0)) * F.lit(100.0))
    return out.select(*by, "festival", "avg_monthly_revenue", "baseline", impact.alias("impact_pct"))


def festival_date_uplift(lines: DataFrame, dates: Mapping[str, Sequence[str]] = FESTIVAL_DATES, days: int = 14,
                         baseline_months: Sequence[int] = BASELINE_MONTHS, by: Sequence[str] = BY) -> DataFrame:
    """Revenue of the ``days`` up to each festival's date against an ordinary day of that year, per ``by`` key.

    A day that lies before two festivals counts in full for both. The festival calendar is a short fixed
    list: its days are joined with daily revenue by date, so no range join is needed.
    """
    spark = lines.sparkSession
    daily = lines.groupBy(*by, "sale_date").agg(F.sum("final_price").alias("revenue"))
    calendar = spark.createDataFrame([(name, dt.date.fromisoformat(day)) for name, all_ in dates.items() for day in all_],
                                     "festival string, festival_date date")
    before = calendar.select("*", F.explode(F.sequence(F.date_sub("festival_date", days - 1), "festival_date")).alias("sale_date"))
    window = daily.join(F.broadcast(before), "sale_date").groupBy(*by, "festival", "festival_date").agg(F.sum("revenue").alias("in_window"))
    quiet_days = sum(monthrange(2023, m)[1] for m in baseline_months)
    # One row per key with its festivals and the revenue of the quiet months of each year.
    years = daily.groupBy(*by, F.year("sale_date").alias("year")).agg(
        F.sum(F.when(F.month("sale_date").isin(*baseline_months), F.col("revenue"))).alias("quiet"))
    listed = F.array(*(F.struct(F.lit(name).alias("festival"), F.lit(day).cast("date").alias("festival_date"))
                       for name, all_ in dates.items() for day in all_))
    grid = years.select(*by).distinct().select(*by, F.explode(listed).alias("f")).select(*by, "f.*", F.year("f.festival_date").alias("year"))
    out = grid.join(years, [*by, "year"], "left").join(window, [*by, "festival", "festival_date"], "left").select(
        *by, "festival", "festival_date", F.coalesce("in_window", F.lit(0)).cast("decimal(28,2)").alias("window_revenue"),
        (F.coalesce("quiet", F.lit(0)).cast("double") / quiet_days).alias("baseline_daily"))
    per_day = F.col("window_revenue").cast("double") / days
    return out.withColumn("uplift_pct", F.when(F.col("baseline_daily") != 0, (per_day / F.col("baseline_daily") - 1) * 100))


def acf(series: DataFrame, max_lag: int = 17, value: str = "value", index: str = "month_index",
        by: Sequence[str] = BY, cap_by_length: bool = True) -> DataFrame:
    """Sample autocorrelation up to ``min(max_lag, n // 2 - 1)`` with the 95% Bartlett band.

    With ``cap_by_length=False`` lags run to ``min(max_lag, n - 1)``.

    r_k = sum_{t>k} (x_t - m)(x_{t-k} - m) / sum_t (x_t - m)^2 with the whole-series
    mean m. Lagged pairs come from an equi-join of the series with itself on
    (key, t - k); a constant series gives NULL.
    """
    stats = series.groupBy(*by).agg(F.avg(value).alias("_m"), F.count(F.lit(1)).alias("_n"),
                                    (F.min(value) < F.max(value)).alias("_varies"))
    centred = series.join(stats, list(by)).select(*by, F.col(index).alias("_t"), (F.col(value) - F.col("_m"))
                                                   .alias("_d"), "_n", "_varies")
    den = centred.groupBy(*by).agg(F.sum(F.col("_d") * F.col("_d")).alias("_den"), F.first("_n").alias("_n"),
                                     F.first("_varies").alias("_varies"))
    limit = F.floor(F.col("_n") / 2) - 1 if cap_by_length else F.col("_n") - 1
    top = F.least(F.lit(max_lag), limit)
    lags = centred.filter(top >= 1).select(*by, "_t", "_d", F.explode(F.sequence(F.lit(1), top)).alias("lag")) \
        .filter(F.col("_t") > F.col("lag"))
    other = centred.select(*by, F.col("_t").alias("_t2"), F.col("_d").alias("_d2"))
    prods = lags.join(other, [*[lags[c] == other[c] for c in by], other["_t2"] == lags["_t"] - lags["lag"]]) \
        .select(*[lags[c] for c in by], lags["lag"], (lags["_d"] * other["_d2"]).alias("_p"))
    num = prods.groupBy(*by, "lag").agg(F.sum("_p").alias("_num"))
    r = num.join(den, list(by)).withColumn("acf", F.when(F.col("_varies"), F.col("_num") / F.col("_den")))
    w = Window.partitionBy(*by).orderBy("lag").rowsBetween(Window.unboundedPreceding, -1)
    r = r.withColumn("_cum", F.coalesce(F.sum(F.col("acf") * F.col("acf")).over(w), F.lit(0.0)))
    band = F.lit(Z95) * F.sqrt((F.lit(1.0) + F.lit(2.0) * F.col("_cum")) / F.col("_n").cast("double"))
    return r.select(*by, F.col("lag").cast("int"), "acf", F.when(F.col("acf").isNotNull(), band).alias("band"))


def _durbin_levinson(r: np.ndarray) -> np.ndarray:
    """Partial autocorrelations phi_kk from autocorrelations r_1..r_K (Yule-Walker recursion)."""
    k_max = len(r)
    out = np.full(k_max, np.nan)
    if k_max == 0 or not np.all(np.isfinite(r)):
        return out
    phi = np.zeros(k_max + 1)
    rr = np.concatenate([[1.0], r])
    for k in range(1, k_max + 1):
        if k == 1:
            pkk = rr[1]
        else:
            num = rr[k] - np.dot(phi[1:k], rr[k - 1:0:-1])
            den = 1.0 - np.dot(phi[1:k], rr[1:k])
            pkk = num / den if den != 0 else np.nan
        new = phi.copy()
        new[k] = pkk
        for j in range(1, k):
            new[j] = phi[j] - pkk * phi[k - j]
        phi = new
        out[k - 1] = pkk
    return out


def pacf(acf_rows: DataFrame, series: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Partial autocorrelation per series from its ACF rows (Durbin-Levinson), with band 1.96 / sqrt(n).

    The recursion needs the lags in order, so each series' ACF rows (at
    most ``max_lag`` of them) are handed to one Python worker via
    ``applyInPandas``; the ACF itself stays on the JVM.
    """
    n = series.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"))
    rows = acf_rows.select(*by, "lag", "acf").join(n, list(by))
    key_fields = [rows.schema[c] for c in by]
    schema = ", ".join([f"{f.name} {f.dataType.simpleString()}" for f in key_fields] +
                       ["lag int", "pacf double", "band double"])

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("lag")
        r = pdf["acf"].to_numpy(dtype=float)
        p = _durbin_levinson(r)
        nn = float(pdf["_n"].iloc[0])
        out = pdf[list(by)].copy()
        out["lag"] = pdf["lag"].astype("int32").to_numpy()
        out["pacf"] = p
        out["band"] = np.where(np.isfinite(p), Z95 / np.sqrt(nn), np.nan)
        return out

    return rows.groupBy(*by).applyInPandas(run, schema)


def accuracy(aligned: DataFrame, by: Sequence[str] = BY, good: float = 10.0, fair: float = 20.0) -> DataFrame:
    """RMSE, MAE and MAPE of aligned (actual, predicted) rows, graded Excellent, Good or Fair."""
    e = F.col("actual") - F.col("predicted")
    ape = F.when(F.col("actual") != 0, F.abs(e) / F.col("actual"))
    out = aligned.groupBy(*by).agg(F.count(F.lit(1)).cast("int").alias("months"),
                                   F.sqrt(F.avg(e * e)).alias("rmse"), F.avg(F.abs(e)).alias("mae"),
                                   (F.lit(100.0) * F.avg(ape)).alias("mape"))
    grade = F.when(F.col("mape") < good, "Excellent").when(F.col("mape") < fair, "Good") \
        .when(F.col("mape").isNotNull(), "Fair")
    return out.select(*by, "months", "rmse", "mae", "mape", grade.alias("grade"))


def forecast_errors(aligned: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Actual beside predicted per period with the absolute percentage error."""
    ape = F.when(F.col("actual") != 0, F.lit(100.0) * F.abs(F.col("actual") - F.col("predicted"))
                 / F.col("actual"))
    return aligned.select(*by, "period", "actual", "predicted", ape.alias("abs_pct_error"))


def seasonal_naive(series: DataFrame, season: int = 12, by: Sequence[str] = BY) -> DataFrame:
    """Each period's value beside the value one season earlier (NULL for the first season)."""
    w = Window.partitionBy(*by).orderBy("month_index")
    return series.select(*by, "period", F.col("value").alias("actual"),
                         F.lag("value", season).over(w).alias("predicted"))
