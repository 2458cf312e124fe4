"""Store revenue series and their closed-form statistics: profile, decomposition,
seasonal factors and profiles, festival uplift, ACF, PACF and the seasonal-naive baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hallmark.operators import timeseries as ts
from hallmark.plans import common
from hallmark.plans.common import CLEAN_LINES_SQL

HOLDOUT_YEAR = 2024


def store_series(spark: SparkSession, root: str) -> DataFrame:
    return ts.monthly_series(common.sales(spark, root, ["store_id", "sale_date", "final_price"]))


def monthly_series(spark: SparkSession, root: str) -> DataFrame:
    """Gap-free monthly net revenue per store, January 2022 to December 2024."""
    return store_series(spark, root)


SERIES_SQL = f"""{CLEAN_LINES_SQL},
ser AS (
  SELECT s.store_id, m.period, CAST(m.idx AS INTEGER) AS month_index, coalesce(CAST(v.v AS DOUBLE), 0.0) AS value
  FROM (SELECT DISTINCT store_id FROM L) s
  CROSS JOIN (SELECT CAST(d AS DATE) AS period, row_number() OVER (ORDER BY d) AS idx
              FROM range(TIMESTAMP '2022-01-01', TIMESTAMP '2025-01-01', INTERVAL 1 MONTH) t(d)) m
  LEFT JOIN (SELECT store_id, sale_month, sum(final_price) AS v FROM L GROUP BY ALL) v
    ON v.store_id = s.store_id AND v.sale_month = m.period
)"""

MONTHLY_SERIES_SQL = f"""WITH {SERIES_SQL}
SELECT * FROM ser"""


def series_profile(spark: SparkSession, root: str) -> DataFrame:
    """First and last month, points, mean and sample standard deviation of each store's series."""
    return ts.series_profile(store_series(spark, root))


SERIES_PROFILE_SQL = f"""WITH {SERIES_SQL}
SELECT store_id, min(period) AS first_period, max(period) AS last_period, count(*) AS n, avg(value) AS mean,
       stddev_samp(value) AS std FROM ser GROUP BY store_id"""


def seasonal_decompose(spark: SparkSession, root: str) -> DataFrame:
    """Multiplicative period-12 decomposition of each store's revenue: trend, seasonal, residual."""
    return ts.seasonal_decompose(store_series(spark, root))


_TREND = " + ".join(["0.5 * lag(value, 6) OVER w"] + [f"lag(value, {k}) OVER w" for k in range(5, 0, -1)] + ["value"]
                    + [f"lead(value, {k}) OVER w" for k in range(1, 6)] + ["0.5 * lead(value, 6) OVER w"])

_DECOMPOSE_SQL = f"""{SERIES_SQL},
t AS (SELECT *, CASE WHEN min(value) OVER (PARTITION BY store_id) > 0 THEN ({_TREND}) / 12.0 END AS trend,
             month(period) AS mo FROM ser WINDOW w AS (PARTITION BY store_id ORDER BY month_index)),
rw AS (SELECT store_id, mo, avg(value / trend) AS raw FROM t GROUP BY ALL),
nm AS (SELECT store_id, mo, raw / avg(raw) OVER (PARTITION BY store_id) AS seasonal FROM rw),
dc AS (SELECT t.store_id, t.period, t.value, t.trend,
              CASE WHEN min(t.value) OVER (PARTITION BY t.store_id) > 0 THEN nm.seasonal END AS seasonal
       FROM t LEFT JOIN nm USING (store_id, mo))"""

SEASONAL_DECOMPOSE_SQL = f"""WITH {_DECOMPOSE_SQL}
SELECT store_id, period, value, trend, seasonal, value / (trend * seasonal) AS residual FROM dc"""


def seasonal_factors(spark: SparkSession, root: str) -> DataFrame:
    """The twelve seasonal factors of each store by calendar month, with their percent effect."""
    return ts.seasonal_factors(seasonal_decompose(spark, root))


SEASONAL_FACTORS_SQL = f"""WITH {_DECOMPOSE_SQL}
SELECT store_id, CAST(month(period) AS INTEGER) AS month, first(seasonal) AS factor,
       (first(seasonal) - 1.0) * 100.0 AS effect_pct FROM dc GROUP BY ALL"""


def month_of_year_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean revenue per calendar month of each store, with peak and trough months."""
    return ts.month_of_year_profile(store_series(spark, root))


MONTH_OF_YEAR_PROFILE_SQL = f"""WITH {SERIES_SQL},
p AS (SELECT store_id, CAST(month(period) AS INTEGER) AS month, avg(value) AS mean_revenue FROM ser GROUP BY ALL),
q AS (SELECT *, avg(mean_revenue) OVER s AS overall_mean, max(mean_revenue) OVER s AS hi, min(mean_revenue) OVER s AS lo
      FROM p WINDOW s AS (PARTITION BY store_id))
SELECT store_id, month, mean_revenue, overall_mean,
       CASE WHEN overall_mean <> 0 THEN mean_revenue / overall_mean END AS ratio_to_mean,
       mean_revenue = hi AS is_peak, mean_revenue = lo AS is_trough, CASE WHEN lo <> 0 THEN hi / lo END AS peak_to_trough
FROM q"""


def year_overlay(spark: SparkSession, root: str) -> DataFrame:
    """Each year's monthly revenue of each store side by side by calendar month."""
    return ts.year_overlay(store_series(spark, root))


YEAR_OVERLAY_SQL = f"""WITH {SERIES_SQL}
SELECT store_id, CAST(month(period) AS INTEGER) AS month,
       max(value) FILTER (WHERE year(period) = 2022) AS rev_2022, max(value) FILTER (WHERE year(period) = 2023) AS rev_2023,
       max(value) FILTER (WHERE year(period) = 2024) AS rev_2024
FROM ser GROUP BY ALL"""


def festival_impact(spark: SparkSession, root: str) -> DataFrame:
    """Per store, revenue uplift of festival months over the baseline months."""
    return ts.festival_impact(common.sales(spark, root, ["store_id", "sale_date", "final_price"]))


FESTIVAL_IMPACT_SQL = f"""WITH {CLEAN_LINES_SQL},
c AS (SELECT store_id, year(sale_date) AS y, month(sale_date) AS month, sum(final_price) AS rev FROM L GROUP BY ALL),
b AS (SELECT store_id, CAST(sum(rev) FILTER (WHERE month IN (3, 6, 7)) AS DOUBLE)
                       / CAST(count(*) FILTER (WHERE month IN (3, 6, 7)) AS DOUBLE) AS baseline FROM c GROUP BY ALL),
f AS (SELECT * FROM (VALUES ('Diwali/Dhanteras', 10), ('Diwali/Dhanteras', 11), ('Akshaya Tritiya', 4),
                            ('Akshaya Tritiya', 5), ('Wedding Season', 11), ('Wedding Season', 12), ('Wedding Season', 1),
                            ('Wedding Season', 2), ('Ganesh Chaturthi', 8), ('Ganesh Chaturthi', 9)) v(festival, month)),
a AS (SELECT b.store_id, f.festival, b.baseline, CAST(sum(c.rev) AS DOUBLE) / CAST(count(c.rev) AS DOUBLE) AS avg_monthly_revenue
      FROM b CROSS JOIN f LEFT JOIN c ON c.store_id = b.store_id AND c.month = f.month GROUP BY ALL)
SELECT store_id, festival, avg_monthly_revenue, baseline,
       CASE WHEN baseline <> 0 THEN (avg_monthly_revenue / baseline - 1.0) * 100.0 END AS impact_pct FROM a"""


def acf(spark: SparkSession, root: str) -> DataFrame:
    """Autocorrelation of each store's monthly revenue to lag 17 with the 95% Bartlett band."""
    return ts.acf(store_series(spark, root))


_ACF_SQL = f"""{SERIES_SQL},
st AS (SELECT store_id, avg(value) AS m, count(*) AS n FROM ser GROUP BY ALL),
c AS (SELECT ser.store_id, month_index AS t, value - m AS d, n FROM ser JOIN st USING (store_id)),
den AS (SELECT store_id, sum(d * d) AS den, first(n) AS n FROM c GROUP BY ALL),
lg AS (SELECT c.*, unnest(range(1, least(17, n // 2 - 1) + 1)) AS lag FROM c),
num AS (SELECT a.store_id, a.lag, sum(a.d * b.d) AS num FROM lg a JOIN c b ON b.store_id = a.store_id AND b.t = a.t - a.lag
        GROUP BY ALL),
r AS (SELECT num.store_id, num.lag, CASE WHEN den <> 0 THEN num / den END AS acf, n FROM num JOIN den USING (store_id)),
ac AS (SELECT store_id, CAST(lag AS INTEGER) AS lag, acf,
              CASE WHEN acf IS NOT NULL THEN 1.959964 * sqrt((1.0 + 2.0 * coalesce(sum(acf * acf) OVER
                   (PARTITION BY store_id ORDER BY lag ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0.0)) / CAST(n AS DOUBLE)) END AS band
       FROM r)"""

ACF_SQL = f"""WITH {_ACF_SQL}
SELECT * FROM ac"""


def pacf(spark: SparkSession, root: str) -> DataFrame:
    """Partial autocorrelation of each store's monthly revenue to lag 17 with the 95% band."""
    series = store_series(spark, root)
    return ts.pacf(ts.acf(series), series)


def seasonal_naive_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy per store of forecasting each 2024 month by the same month of 2023."""
    naive = ts.seasonal_naive(store_series(spark, root))
    test = naive.filter(F.year("period") == HOLDOUT_YEAR)
    return ts.accuracy(test).select("store_id", "months", "rmse", "mae", "mape", "grade")


SEASONAL_NAIVE_ACCURACY_SQL = f"""WITH {SERIES_SQL},
n AS (SELECT store_id, period, value AS actual, lag(value, 12) OVER (PARTITION BY store_id ORDER BY month_index) AS predicted
      FROM ser),
a AS (SELECT store_id, CAST(count(*) AS INTEGER) AS months, sqrt(avg((actual - predicted) * (actual - predicted))) AS rmse,
             avg(abs(actual - predicted)) AS mae,
             100.0 * avg(CASE WHEN actual <> 0 THEN abs(actual - predicted) / actual END) AS mape
      FROM n WHERE year(period) = 2024 GROUP BY ALL)
SELECT *, CASE WHEN mape < 10 THEN 'Excellent' WHEN mape < 20 THEN 'Good' WHEN mape IS NOT NULL THEN 'Fair' END AS grade FROM a"""


def festival_date_uplift(spark: SparkSession, root: str) -> DataFrame:
    """Revenue uplift of the two weeks before each festival's real date, per store and year."""
    return ts.festival_date_uplift(common.sales(spark, root, ["store_id", "sale_date", "final_price"]))


_FESTIVAL_ROWS = ", ".join(f"('{name}', DATE '{day}')" for name, days in ts.FESTIVAL_DATES.items() for day in days)

FESTIVAL_DATE_UPLIFT_SQL = f"""WITH {CLEAN_LINES_SQL},
g AS (SELECT * FROM (SELECT DISTINCT store_id FROM L) CROSS JOIN (VALUES {_FESTIVAL_ROWS}) f(festival, festival_date)),
r AS (SELECT g.*, CAST(coalesce((SELECT sum(final_price) FROM L WHERE L.store_id = g.store_id
                AND sale_date > festival_date - 14 AND sale_date <= festival_date), 0) AS DECIMAL(28,2)) AS window_revenue,
             CAST(coalesce((SELECT sum(final_price) FROM L WHERE L.store_id = g.store_id AND month(sale_date) IN (3, 6, 7)
                AND year(sale_date) = year(festival_date)), 0) AS DOUBLE) / 92 AS baseline_daily FROM g)
SELECT *, CASE WHEN baseline_daily <> 0 THEN 100 * (CAST(window_revenue AS DOUBLE) / 14 / baseline_daily - 1) END AS uplift_pct FROM r"""
