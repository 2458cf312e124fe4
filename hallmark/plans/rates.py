"""Board-rate jobs: day-on-day change, monthly means and the audit of applied rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hallmark.operators import ingest, rates as rt
from hallmark.plans import common
from hallmark.plans.common import CLEAN_LINES_SQL
from hallmark.sources import read_table

_RATES_SQL = """rt AS (SELECT rate_date, metal, purity, rate_per_gram, published_at FROM metal_rates
       WHERE rate_per_gram IS NOT NULL
       QUALIFY row_number() OVER (PARTITION BY rate_date, metal, purity ORDER BY published_at DESC) = 1)"""


def current_rates(spark: SparkSession, root: str) -> DataFrame:
    return ingest.current_metal_rates(read_table(spark, root, "metal_rates"))


def daily_rate_change(spark: SparkSession, root: str) -> DataFrame:
    """Day-on-day percent change of each published rate series; gaps are skipped, not filled."""
    return rt.daily_rate_change(current_rates(spark, root))


DAILY_RATE_CHANGE_SQL = f"""WITH {_RATES_SQL},
l AS (SELECT *, lag(rate_date) OVER w AS prev_rate_date, lag(rate_per_gram) OVER w AS prev_rate FROM rt
      WINDOW w AS (PARTITION BY metal, purity ORDER BY rate_date))
SELECT rate_date, metal, purity, rate_per_gram, prev_rate_date, prev_rate,
       CASE WHEN CAST(prev_rate AS DOUBLE) = 0 THEN NULL
            ELSE 100.0 * CAST(rate_per_gram - prev_rate AS DOUBLE) / CAST(prev_rate AS DOUBLE) END AS change_pct
FROM l"""


def monthly_rates(spark: SparkSession, root: str) -> DataFrame:
    """Monthly mean gold 24K, gold 22K and silver rates, with 22K implied by 24K."""
    return rt.monthly_rates(current_rates(spark, root))


_M = "CAST(sum(rate_per_gram) FILTER (WHERE {c}) AS DOUBLE) / CAST(count(rate_per_gram) FILTER (WHERE {c}) AS DOUBLE)"

MONTHLY_RATES_SQL = f"""WITH {_RATES_SQL},
m AS (SELECT CAST(year(rate_date) AS INTEGER) AS year, CAST(month(rate_date) AS INTEGER) AS month,
             {_M.format(c="metal = 'Gold' AND purity = '24K'")} AS gold_rate_24k,
             {_M.format(c="metal = 'Gold' AND purity = '22K'")} AS gold_rate_22k,
             {_M.format(c="metal = 'Silver' AND purity = '999'")} AS silver_rate,
             count(DISTINCT rate_date) AS days
      FROM rt GROUP BY ALL)
SELECT year, month, gold_rate_24k, gold_rate_22k, silver_rate, 0.9166 * gold_rate_24k AS implied_22k, days FROM m"""


def line_rate_audit(spark: SparkSession, root: str) -> DataFrame:
    """Each bill line's applied rate against the board rate published for its sale date."""
    lines = common.sales(spark, root, ["line_id", "metal", "sale_date", "metal_rate_per_gram"])
    return rt.line_rate_audit(lines, current_rates(spark, root))


LINE_RATE_AUDIT_SQL = f"""WITH {CLEAN_LINES_SQL}, {_RATES_SQL},
s AS (SELECT * FROM rt WHERE (metal = 'Gold' AND purity = '22K') OR (metal = 'Silver' AND purity = '999')),
a AS (SELECT L.line_id, L.metal, L.sale_date, L.metal_rate_per_gram, s.rate_date AS rate_date_used,
             s.rate_per_gram AS published_rate
      FROM L ASOF LEFT JOIN s ON s.metal = L.metal AND L.sale_date >= s.rate_date)
SELECT *, CASE WHEN CAST(published_rate AS DOUBLE) = 0 THEN NULL
               ELSE 100.0 * CAST(metal_rate_per_gram - published_rate AS DOUBLE) / CAST(published_rate AS DOUBLE) END
            AS rate_gap_pct
FROM a"""
