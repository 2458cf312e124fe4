"""End-to-end studies: each runs a family of jobs, writes their tables and returns an overview.

A study writes every table it produces as Parquet below its output folder
(default: a new folder under ``spark.checkpoint.dir``), so dashboards and
later jobs read results instead of recomputing them. Inputs a study uses
more than once (the year-end stock position, fitted models) are
materialised once and shared.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hallmark.operators import inventory as inv
from hallmark.operators import pricing as pr
from hallmark.operators import timeseries as ts
from hallmark.plans import common, customers, forecast, inventory, pricing, sales, timeseries
from hallmark.plans.inventory import ABC_CLASSIFY_SQL, REORDER_POINTS_SQL, STOCK_POSITION_SQL
from hallmark.plans.pricing import DISCOUNT_BY_CUSTOMER_TYPE_SQL
from hallmark.session import checkpoint_root, work_dir

log = logging.getLogger(__name__)


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


#: Columns of the bill lines that the demand study reads, and those that all studies of the suite read between them.
DEMAND_LINES = ("store_id", "sale_date", "final_price")
SUITE_LINES = (*DEMAND_LINES, "transaction_id", "customer_type", "metal", "item_id", "item_category", "quantity", "base_metal_value",
               "making_charges_pct", "making_charges_amt", "mrp", "discount_pct", "discount_amount")


# ---------------------------------------------------------------- inventory

INVENTORY_ANALYSIS_COLUMNS = ["store_id", "item_id", "revenue", "cumulative_pct", "abc_category", "stock_status",
                              "stock_value", "safety_stock", "lead_time_reorder_point"]


def inventory_analysis(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """ABC classes with stock status and reorder points per store and SKU; writes the tables.

    Writes ``abc_classification`` (reused while the input files are those it was
    made from), ``inventory_report`` and ``reorder_points``.
    """
    out = out_dir or work_dir(spark, "inventory-analysis")
    checkpoint_root(spark)
    position = common.position(spark, root).checkpoint(eager=True)
    abc, _ = inventory.saved_abc(spark, root, f"{out}/abc_classification", position)
    lines = common.sales(spark, root, ["store_id", "sale_date", "base_metal_value"])
    _write(inv.inventory_report(lines, position), f"{out}/inventory_report")
    points = _write(inv.reorder_points(position), f"{out}/reorder_points")
    status = position.select("store_id", "item_id", "stock_status", "stock_value")
    return abc.join(status, ["store_id", "item_id"], "left") \
        .join(points.select("store_id", "item_id", "safety_stock", "lead_time_reorder_point"),
              ["store_id", "item_id"], "left") \
        .select(*INVENTORY_ANALYSIS_COLUMNS)


INVENTORY_ANALYSIS_SQL = f"""SELECT a.store_id, a.item_id, a.revenue, a.cumulative_pct, a.abc_category, p.stock_status,
       p.stock_value, r.safety_stock, r.lead_time_reorder_point
FROM ({ABC_CLASSIFY_SQL}) a
LEFT JOIN ({STOCK_POSITION_SQL}) p USING (store_id, item_id)
LEFT JOIN ({REORDER_POINTS_SQL}) r USING (store_id, item_id)"""


# ------------------------------------------------------------------ pricing

PRICING_ANALYSIS_COLUMNS = ["customer_type", "mrp_sum", "discount_sum", "revenue_sum", "discount_mean",
                            "discount_min", "discount_max", "discount_std", "transaction_count"]


def pricing_analysis(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Discount summary per customer type; writes it with the pricing report and the lines over the cap."""
    out = out_dir or work_dir(spark, "pricing-analysis")
    lines = common.sales(spark, root, ["line_id", "transaction_id", "customer_type", "mrp", "discount_amount",
                                       "final_price", "discount_pct"])
    summary = _write(pr.discount_by_customer_type(lines).select(*PRICING_ANALYSIS_COLUMNS),
                     f"{out}/discount_summary")
    _write(pricing.pricing_report(spark, root), f"{out}/pricing_report")
    excess = pr.excess_discount_lines(lines.select("line_id", "customer_type", "discount_pct", "mrp"),
                                      pr.caps_table(spark))
    _write(excess.filter(F.col("over_cap")).select(*pricing.EXCESS_COLUMNS), f"{out}/excess_discount_lines")
    _write(pricing.making_charges_by_category(spark, root), f"{out}/making_charges_by_category")
    _write(pricing.basket_profile(spark, root), f"{out}/basket_profile")
    _write(pricing.policy_vs_actual(spark, root), f"{out}/policy_vs_actual")
    return summary


PRICING_ANALYSIS_SQL = f"""SELECT * EXCLUDE (line_count) FROM ({DISCOUNT_BY_CUSTOMER_TYPE_SQL})"""


# ------------------------------------------------------------------- demand

@common.shared_sales(DEMAND_LINES)
def demand_forecasting(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Per store: stationarity, model fit and forecast growth; writes every demand table.

    Writes the ADF test, decomposition, model summary, 2025 forecast,
    festival uplift, procurement calendar and the demand report.
    """
    out = out_dir or work_dir(spark, "demand-forecasting")
    series = timeseries.store_series(spark, root).checkpoint(eager=True)
    models = forecast.store_models(spark, root)
    adf = _write(forecast.fc.adf_test(series), f"{out}/adf_test")
    _write(ts.seasonal_decompose(series), f"{out}/seasonal_decompose")
    fit = _write(forecast.fc.model_summary(models), f"{out}/sarima_fit")
    fcst = _write(forecast.fc.model_forecast(models), f"{out}/sarima_forecast")
    growth = forecast.ts_growth(fcst, series)
    lines = common.sales(spark, root, ["store_id", "sale_date", "final_price"])
    _write(ts.festival_impact(lines), f"{out}/festival_impact")
    _write(forecast.calendar_rows(fcst), f"{out}/procurement_calendar")
    _write(forecast.demand_report(spark, root, fcst), f"{out}/demand_report")
    return adf.select("store_id", F.col("p_value").alias("adf_p_value"), "stationary") \
        .join(fit.select("store_id", F.col("status").alias("model_status"), "aic"), "store_id", "full") \
        .join(growth.select("store_id", "historical_annual", "forecast_total", "growth_pct"), "store_id", "left")


# ------------------------------------------------------------- final report

def final_report_analysis(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Per store: backtest accuracy, residual tests and EOQ shortfall; writes every table behind them.

    Writes ACF and PACF, residual diagnostics (Shapiro-Wilk, Ljung-Box,
    residual ACF, Q-Q points, histogram), the holdout backtest and its accuracy, the
    RFM segments with their summary, and the EOQ table of class-A items.
    """
    out = out_dir or work_dir(spark, "final-report")
    _write(timeseries.acf(spark, root), f"{out}/acf")
    _write(timeseries.pacf(spark, root), f"{out}/pacf")
    residuals = _write(forecast.model_residuals(spark, root), f"{out}/model_residuals")
    shapiro = _write(forecast.fc.shapiro_wilk(residuals), f"{out}/shapiro_wilk")
    racf = ts.acf(forecast._residual_series(residuals), max_lag=forecast.LJUNG_BOX_LAGS, cap_by_length=False)
    ljung = _write(forecast.fc.ljung_box(racf, residuals, forecast.LJUNG_BOX_LAGS), f"{out}/ljung_box")
    _write(forecast.fc.qq_points(residuals), f"{out}/qq_points")
    _write(forecast.fc.residual_distribution(residuals), f"{out}/residual_distribution")
    backtest = _write(forecast.holdout_backtest(spark, root), f"{out}/holdout_backtest")
    accuracy = _write(ts.accuracy(backtest), f"{out}/forecast_accuracy")
    _write(customers.rfm_segments(spark, root), f"{out}/rfm_segments")
    _write(customers.rfm_segment_summary(spark, root), f"{out}/rfm_segment_summary")
    eoq = _write(inventory.eoq_reorder(spark, root), f"{out}/eoq_reorder")
    shortfall = eoq.groupBy("store_id").agg(F.count(F.lit(1)).alias("eoq_items"),
                                            F.count(F.when(F.col("below_reorder"), 1)).alias("eoq_items_below"))
    return accuracy.select("store_id", "rmse", "mae", "mape", "grade") \
        .join(shapiro.select("store_id", F.col("p_value").alias("shapiro_p_value")), "store_id", "full") \
        .join(ljung.select("store_id", F.col("p_value").alias("ljung_box_p_value")), "store_id", "full") \
        .join(shortfall, "store_id", "full")


# ------------------------------------------------------------ sales-mix charts

CHARTS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "metal_mix": sales.metal_mix,
    "category_revenue": sales.category_revenue,
    "yoy_growth": sales.yoy_growth,
    "top_locations": sales.top_locations,
    "payment_mix": sales.payment_mix,
    "weekday_revenue": sales.weekday_revenue,
    "customer_type_mix": sales.customer_type_mix,
    "revenue_vs_gold_rate": sales.revenue_vs_gold_rate,
    "revenue_matrix": sales.revenue_matrix,
}


def _chart_points(chart: str, df: DataFrame) -> DataFrame:
    """One row per (chart row, numeric measure): label columns joined by ' | ', value as double."""
    numeric = [f.name for f in df.schema.fields
               if f.dataType.typeName() in ("integer", "long", "short", "double", "float", "decimal")]
    labels = [c for c in df.columns if c not in numeric] or [numeric[0]]
    measures = [c for c in numeric if c not in labels]
    label = F.concat_ws(" | ", *[F.col(c).cast("string") for c in labels]).alias("label")
    wide = df.select(label, *[F.col(m).cast("double").alias(m) for m in measures])
    return wide.unpivot(["label"], measures, "measure", "value").select(F.lit(chart).alias("chart"), "*")


def sales_mix_charts(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The numbers behind every sales-mix chart as one long table; each chart's table is also written."""
    out = out_dir or work_dir(spark, "sales-mix")
    points = None
    for name, job in CHARTS.items():
        table = _write(job(spark, root), f"{out}/{name}")
        part = _chart_points(name, table)
        points = part if points is None else points.unionByName(part)
    return points


# -------------------------------------------------------------------- suite

SUITE = [("inventory_analysis", inventory_analysis), ("demand_forecasting", demand_forecasting),
         ("pricing_analysis", pricing_analysis)]


@common.shared_sales(SUITE_LINES)
def run_suite(spark: SparkSession, root: str, out_dir: str | None = None) -> tuple[list[tuple], bool]:
    """Run the inventory, demand and pricing studies in order; a failure does not stop the next.

    Returns ``(job, position, succeeded)`` per study and whether all succeeded.
    """
    out = out_dir or work_dir(spark, "analysis-suite")
    outcomes = []
    for position, (name, job) in enumerate(SUITE, start=1):
        try:
            job(spark, root, f"{out}/{name}").count()
            ok = True
        except Exception as err:  # a failed study is reported, and the next one still runs
            log.error("%s failed: %s: %s", name, type(err).__name__, err)
            ok = False
        outcomes.append((name, position, ok))
    return outcomes, all(ok for _, _, ok in outcomes)


def analysis_suite_run(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The outcome of each study of :func:`run_suite` as a three-row table."""
    outcomes, _ = run_suite(spark, root, out_dir)
    return spark.createDataFrame(outcomes, "job string, position int, succeeded boolean")
