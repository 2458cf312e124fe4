"""Model-based demand jobs: stationarity, seasonal ARIMA fits and forecasts, diagnostics and backtests.

Every job starts from the gap-free monthly revenue series of each store
(or each store and item category) and fits one model per series on the
executors. Jobs that need the same fit read it from one model table, so
one job never fits a series twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hallmark.operators import forecast as fc
from hallmark.operators import reconcile, reports
from hallmark.operators import timeseries as ts
from hallmark.plans import common
from hallmark.plans.timeseries import HOLDOUT_YEAR, store_series
from hallmark.session import checkpoint_root, work_dir

HORIZON = 12
# Items to buy per rupee of forecast revenue, order lead before the month,
# and the months whose festivals make procurement urgent.
REVENUE_PER_ITEM = 3000.0
ORDER_LEAD_DAYS = 10
HIGH_PRIORITY_MONTHS = (4, 5, 10, 11)
RESIDUAL_ACF_LAGS = 20
LJUNG_BOX_LAGS = 10


def _fitted(spark: SparkSession, models: DataFrame) -> DataFrame:
    """Write the model table to the shared checkpoint folder so later reads never refit."""
    checkpoint_root(spark)
    return models.checkpoint(eager=True)


def store_models(spark: SparkSession, root: str) -> DataFrame:
    """One fitted SARIMA(1,1,1)(1,1,1,12) per store on all 36 months."""
    return _fitted(spark, fc.seasonal_models(store_series(spark, root), HORIZON))


def holdout_models(spark: SparkSession, root: str) -> DataFrame:
    """One fit per store on the months before the holdout year."""
    train = store_series(spark, root).filter(F.col("period") < F.lit(dt.date(HOLDOUT_YEAR, 1, 1)))
    return _fitted(spark, fc.seasonal_models(train, HORIZON))


def adf_test(spark: SparkSession, root: str) -> DataFrame:
    """Augmented Dickey-Fuller test with a constant on each store's monthly revenue."""
    return fc.adf_test(store_series(spark, root))


def sarima_fit(spark: SparkSession, root: str) -> DataFrame:
    """Coefficients, noise variance, AIC, BIC, log-likelihood and status of each store's model."""
    return fc.model_summary(store_models(spark, root))


def sarima_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Forecast mean and 95% interval of each store's revenue for the twelve months after 2024."""
    return fc.model_forecast(store_models(spark, root))


def unconstrained_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Each store's revenue for the twelve months after 2024 from the seasonal model with free coefficients.

    ``stationary`` and ``invertible`` tell whether the fitted coefficients stay within the limits that
    :func:`sarima_forecast` keeps; beyond them forecasts can drift far from the history. Stores without
    a fit have one row that says why in ``status``.
    """
    models = _fitted(spark, fc.seasonal_models(store_series(spark, root), HORIZON, constrained=False))
    within = {name: F.greatest(F.abs(a), F.abs(b)) < 1 for name, a, b in (
        ("stationary", "phi", "seasonal_phi"), ("invertible", "theta", "seasonal_theta"))}
    return models.select("store_id", "status", *(c.alias(name) for name, c in within.items())).join(
        fc.model_forecast(models), "store_id", "left").select("store_id", "period", "forecast", "lower", "upper", "status", *within)


def forecast_growth(spark: SparkSession, root: str) -> DataFrame:
    """Forecast total and monthly mean against the historical annual mean, as growth percent."""
    return ts_growth(fc.model_forecast(store_models(spark, root)), store_series(spark, root))


def ts_growth(forecast: DataFrame, series: DataFrame, by=("store_id",), years: float = 3.0) -> DataFrame:
    totals = forecast.groupBy(*by).agg(F.sum("forecast").alias("forecast_total"),
                                       F.count(F.lit(1)).alias("_h"))
    hist = series.groupBy(*by).agg((F.sum("value") / F.lit(years)).alias("historical_annual"))
    out = hist.join(totals, list(by), "left")
    return out.select(*by, "forecast_total", (F.col("forecast_total") / F.col("_h")).alias("forecast_monthly_mean"),
                      "historical_annual",
                      F.when(F.col("historical_annual") != 0,
                             (F.col("forecast_total") / F.col("historical_annual") - F.lit(1.0)) * F.lit(100.0))
                      .alias("growth_pct"))


def calendar_rows(forecast: DataFrame, by=("store_id",)) -> DataFrame:
    """Procurement rows per forecast month: items to buy, order-by date and festival priority."""
    month = F.month("period")
    return forecast.select(*by, F.date_format("period", "yyyy-MM").alias("sales_month"),
                           F.date_format("period", "MMM").alias("month_name"),
                           F.col("forecast").alias("forecasted_revenue"),
                           (F.col("forecast") / F.lit(REVENUE_PER_ITEM)).cast("bigint").alias("estimated_items"),
                           F.date_sub("period", ORDER_LEAD_DAYS).alias("order_by_date"),
                           F.when(month.isin(*HIGH_PRIORITY_MONTHS), "HIGH").otherwise("NORMAL").alias("priority"))


def procurement_calendar(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write each store's 2025 procurement calendar and return the written table."""
    rows = calendar_rows(fc.model_forecast(store_models(spark, root)))
    path = f"{out_dir or work_dir(spark, 'procurement')}/procurement_calendar"
    rows.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _residuals(spark: SparkSession, root: str) -> DataFrame:
    return fc.model_residuals(store_models(spark, root))


def model_residuals(spark: SparkSession, root: str) -> DataFrame:
    """In-sample residuals of each store's model on all 36 months; the first 13 flagged burn-in."""
    return _residuals(spark, root)


def residual_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Fifteen-bin density histogram of each store's residuals with the fitted normal density."""
    return fc.residual_distribution(_residuals(spark, root))


def shapiro_wilk(spark: SparkSession, root: str) -> DataFrame:
    """Shapiro-Wilk W, p-value and verdict at 0.05 on each store's residuals."""
    return fc.shapiro_wilk(_residuals(spark, root))


def qq_points(spark: SparkSession, root: str) -> DataFrame:
    """Normal Q-Q points of each store's residuals with the least-squares line."""
    return fc.qq_points(_residuals(spark, root))


def _residual_series(residuals: DataFrame) -> DataFrame:
    w = F.row_number().over(Window.partitionBy("store_id").orderBy("period"))
    return residuals.select("store_id", "period", w.alias("month_index"), F.col("residual").alias("value"))


def residual_acf(spark: SparkSession, root: str) -> DataFrame:
    """Autocorrelation of each store's residuals to lag 20 with the 95% Bartlett band."""
    return ts.acf(_residual_series(_residuals(spark, root)), max_lag=RESIDUAL_ACF_LAGS, cap_by_length=False)


def ljung_box(spark: SparkSession, root: str) -> DataFrame:
    """Ljung-Box test at lag 10 on each store's residuals: statistic, p-value and verdict."""
    res = _residuals(spark, root)
    racf = ts.acf(_residual_series(res), max_lag=LJUNG_BOX_LAGS, cap_by_length=False)
    return fc.ljung_box(racf, res, LJUNG_BOX_LAGS)


def holdout_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Per store and 2024 month: actual revenue beside the forecast of a model fitted on 2022-2023."""
    return fc.align_forecast(fc.model_forecast(holdout_models(spark, root)), store_series(spark, root))


def forecast_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """RMSE, MAE and MAPE of each store's 2024 holdout forecast, graded Excellent, Good or Fair."""
    return ts.accuracy(holdout_backtest(spark, root))


def forecast_errors(spark: SparkSession, root: str) -> DataFrame:
    """Actual, predicted and absolute percentage error per store and 2024 month."""
    return ts.forecast_errors(holdout_backtest(spark, root))


def category_series(spark: SparkSession, root: str) -> DataFrame:
    """Gap-free monthly revenue per store and catalogue category (uncategorised SKUs as Other).

    Lines are summed per (store, SKU, month) before the catalogue join, so
    the join sees one row per SKU-month instead of one per line; Spark picks
    the join strategy from the measured sizes.
    """
    lines = common.sales(spark, root, ["store_id", "item_id", "sale_date", "final_price"])
    per_item = lines.groupBy("store_id", "item_id", "sale_month").agg(F.sum("final_price").alias("final_price"))
    cats = common.catalogue(spark, root).select("item_id", "item_category")
    keyed = per_item.join(cats, "item_id", "left") \
        .withColumn("item_category", F.coalesce("item_category", F.lit("Other")))
    return ts.monthly_series(keyed, by=("store_id", "item_category"))


def store_category_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """Twelve-month forecasts for every store and category series, with a status row per series.

    Series that cannot be fitted keep one row with NULL forecast columns and
    the reason in ``status``.
    """
    by = ("store_id", "item_category")
    models = _fitted(spark, fc.seasonal_models(category_series(spark, root), HORIZON, by=by))
    fcst = fc.model_forecast(models, by=by)
    status = models.select(*by, "status", "aic")
    fitted = fcst.join(status, list(by))
    failed = models.filter(F.col("forecast").isNull()).select(
        *by, F.lit(None).cast("date").alias("period"), F.lit(None).cast("double").alias("forecast"),
        F.lit(None).cast("double").alias("lower"), F.lit(None).cast("double").alias("upper"), "status", "aic")
    return fitted.select(*by, "period", "forecast", "lower", "upper", "status", "aic").unionByName(failed)


def demand_report(spark: SparkSession, root: str, forecast: DataFrame | None = None) -> DataFrame:
    """Per store, the demand KPI report as a long table of named metrics.

    ``forecast`` is the stores' 2025 forecast when the caller already has
    it; otherwise the models are fitted here.
    """
    series = store_series(spark, root)
    if forecast is None:
        forecast = fc.model_forecast(store_models(spark, root))
    growth = ts_growth(forecast, series)
    profile = ts.month_of_year_profile(series)
    peaks = profile.groupBy("store_id").agg(
        F.min(F.when(F.col("is_peak"), F.col("month"))).alias("peak_month"),
        F.min(F.when(F.col("is_trough"), F.col("month"))).alias("trough_month"),
        F.max("peak_to_trough").alias("peak_to_trough"))
    lines = common.sales(spark, root, ["store_id", "sale_date", "final_price"])
    fest = ts.festival_impact(lines)
    labels = {name: name.lower().replace("/", "_").replace(" ", "_") for name in ts.FESTIVALS}
    uplift = reports.pivot_metrics(fest, ["store_id"], "festival", {"uplift_pct": "impact_pct"},
                                   list(ts.FESTIVALS), labels)
    wide = growth.join(peaks, "store_id", "left").join(uplift, "store_id", "left")
    sections = {
        "forecast": ["historical_annual", "forecast_total", "forecast_monthly_mean", "growth_pct"],
        "seasonality": ["peak_month", "trough_month", "peak_to_trough"],
        "festivals": [f"uplift_pct_{labels[n]}" for n in ts.FESTIVALS],
    }
    return reports.long_report(wide, sections, ["store_id"])


def accuracy_report(spark: SparkSession, root: str) -> DataFrame:
    """Per store, the forecast-accuracy KPI report: lengths, error metrics, grade and monthly errors."""
    series = store_series(spark, root)
    cutoff = F.lit(dt.date(HOLDOUT_YEAR, 1, 1))
    lengths = series.groupBy("store_id").agg(F.sum(F.when(F.col("period") < cutoff, 1).otherwise(0))
                                             .alias("train_months"),
                                             F.sum(F.when(F.col("period") >= cutoff, 1).otherwise(0))
                                             .alias("test_months"))
    aligned = fc.align_forecast(fc.model_forecast(holdout_models(spark, root)), series)
    acc = ts.accuracy(aligned)
    grade_code = F.when(F.col("grade") == "Excellent", 1).when(F.col("grade") == "Good", 2) \
        .when(F.col("grade") == "Fair", 3)
    errs = ts.forecast_errors(aligned).withColumn("_m", F.month("period"))
    monthly = reports.pivot_metrics(errs, ["store_id"], "_m", {"abs_pct_error": "abs_pct_error"},
                                    list(range(1, 13)), {m: f"{m:02d}" for m in range(1, 13)})
    wide = lengths.join(acc.withColumn("grade_code", grade_code), "store_id", "left") \
        .join(monthly, "store_id", "left")
    sections = {
        "setup": ["train_months", "test_months"],
        "accuracy": ["rmse", "mae", "mape", "grade_code"],
        "monthly_error": [f"abs_pct_error_{m:02d}" for m in range(1, 13)],
    }
    return reports.long_report(wide, sections, ["store_id"])


def category_holdout_accuracy(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """How well the seasonal model forecasts 2024 for each store and category, beside last year's figures as forecast.

    The forecast months are written as table ``category_holdout`` with their 95 percent interval
    and the actual revenue. Where no model can be fitted, as every month changed by the same amount
    on the year before, the forecast carries the last such change on.
    """
    by = ["store_id", "item_category"]
    series = _fitted(spark, category_series(spark, root))
    models = _fitted(spark, fc.seasonal_models(series.filter(F.col("period") < F.lit(dt.date(HOLDOUT_YEAR, 1, 1))), HORIZON, by=by))
    last = {n: F.max(F.when(F.col("month_index") == n, F.col("value"))) for n in (12, 24)}
    steady = series.groupBy(*by).agg((last[24] - last[12]).alias("change")).join(
        models.filter("status = 'constant'").select(*by), by, "left_semi")
    months = ts.seasonal_naive(series, by=by).filter(F.year("period") == HOLDOUT_YEAR).withColumnRenamed("predicted", "year_before")
    months = (months.join(fc.model_forecast(models, by=by), [*by, "period"], "left").join(steady, by, "left")
              .join(models.select(*by, "status"), by)
              .select(*by, "period", "actual", "year_before",
                      F.when(F.coalesce("forecast", "change").isNotNull(), "ok").otherwise(F.col("status")).alias("status"),
                      *(F.coalesce(c, F.col("year_before") + F.col("change")).alias(name)
                        for c, name in (("forecast", "predicted"), ("lower", "lower"), ("upper", "upper")))))
    months = common.written(months, "category_holdout", out_dir)
    totals = months.groupBy(*by, "status").agg(F.sum(F.col("actual").cast("decimal(18,2)")).cast("decimal(28,2)").alias("actual_total"))
    naive = ts.accuracy(months.withColumn("predicted", F.col("year_before")), by=by).select(*by, F.col("mape").alias("naive_mape"))
    return (totals.join(ts.accuracy(months, by=by), by).join(naive, by)
            .select(*by, "status", "actual_total", "rmse", "mae", "mape", "grade", "naive_mape"))


def forecast_level_errors(series: DataFrame, year: int = HOLDOUT_YEAR) -> DataFrame:
    """Errors of each level's forecast of ``year`` from the years before it, as it was and after all levels were made to add up."""
    own = reconcile.forecasts(series, year)
    found = [reconcile.level_errors(series, reconcile.stacked(levels, year)).withColumn("stage", F.lit(stage))
             for stage, levels in (("own", own), ("adding up", reconcile.consistent(own)))]
    return found[0].unionByName(found[1]).select("level", "stage", "abs_error_pct", "rmse")


def consistent_sales_forecasts(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Forecasts of 2025 revenue for the chain, every store and every store's item categories that add up.

    The same method's errors on 2024, from 2022 and 2023 only, are written as table ``forecast_level_errors``.
    """
    series = _fitted(spark, category_series(spark, root))
    common.written(forecast_level_errors(series), "forecast_level_errors", out_dir)
    return reconcile.stacked(reconcile.consistent(reconcile.forecasts(series, HOLDOUT_YEAR + 1)), HOLDOUT_YEAR + 1)
