"""Customer jobs: RFM metrics, scores, segments and their report; new versus
returning buyers; coverage of the customer master."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hallmark.operators import customers as cu
from hallmark.operators.reports import long_report, pivot_metrics
from hallmark.plans import common
from hallmark.plans.common import CLEAN_LINES_SQL
from hallmark.session import checkpoint_root
from hallmark.sources import read_table

_RFM_COLUMNS = ["customer_id", "sale_date", "transaction_id", "final_price"]


def rfm_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Last purchase, bills, spend and days since the last purchase (as of 2024-12-31) per buyer."""
    return cu.rfm_metrics(common.sales(spark, root, _RFM_COLUMNS))


_RFM_SQL = f"""{CLEAN_LINES_SQL},
m AS (SELECT customer_id, max(sale_date) AS last_purchase_date, count(DISTINCT transaction_id) AS frequency,
             sum(final_price) AS monetary, CAST(DATE '2024-12-31' - max(sale_date) AS INTEGER) AS recency
      FROM L WHERE customer_id IS NOT NULL GROUP BY customer_id),
n AS (SELECT count(*) AS n FROM m),
rk AS (SELECT m.*, n.n, rank() OVER (ORDER BY recency) AS rr,
              row_number() OVER (ORDER BY frequency, customer_id) AS fp,
              row_number() OVER (ORDER BY monetary, customer_id) AS mp FROM m, n),
sc AS (SELECT customer_id, recency, frequency, monetary,
              CAST(6 - CASE WHEN n <= 1 THEN 1 ELSE greatest(1, (5 * (rr - 1) + n - 2) // (n - 1)) END AS INTEGER) AS r_score,
              CAST(CASE WHEN n <= 1 THEN 1 ELSE greatest(1, (5 * (fp - 1) + n - 2) // (n - 1)) END AS INTEGER) AS f_score,
              CAST(CASE WHEN n <= 1 THEN 1 ELSE greatest(1, (5 * (mp - 1) + n - 2) // (n - 1)) END AS INTEGER) AS m_score
       FROM rk),
sg AS (SELECT customer_id, r_score, f_score, m_score, frequency, monetary,
              CASE WHEN r_score >= 4 AND f_score >= 4 AND m_score >= 4 THEN 'Champions'
                   WHEN r_score >= 3 AND f_score >= 3 THEN 'Loyal'
                   WHEN r_score <= 2 AND f_score >= 3 THEN 'At Risk'
                   WHEN r_score <= 2 AND f_score <= 2 THEN 'Lost'
                   ELSE 'Others' END AS segment FROM sc)"""

RFM_METRICS_SQL = f"""WITH {_RFM_SQL}
SELECT * FROM m"""


def rfm_scores(spark: SparkSession, root: str) -> DataFrame:
    """Recency, frequency and monetary quintile scores 1-5 per buyer."""
    return cu.rfm_scores(rfm_metrics(spark, root))


RFM_SCORES_SQL = f"""WITH {_RFM_SQL}
SELECT * FROM sc"""


def rfm_segments(spark: SparkSession, root: str) -> DataFrame:
    """RFM segment per buyer: Champions, Loyal, At Risk, Lost or Others."""
    return cu.rfm_segments(rfm_scores(spark, root))


RFM_SEGMENTS_SQL = f"""WITH {_RFM_SQL}
SELECT * FROM sg"""


def rfm_segment_summary(spark: SparkSession, root: str) -> DataFrame:
    """Customers, share, mean and total spend per non-empty segment."""
    return cu.rfm_segment_summary(rfm_segments(spark, root))


RFM_SEGMENT_SUMMARY_SQL = f"""WITH {_RFM_SQL}
SELECT segment, count(*) AS customers, 100.0 * CAST(count(*) AS DOUBLE) / CAST((SELECT count(*) FROM sg) AS DOUBLE)
         AS customer_pct, CAST(sum(monetary) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS avg_monetary,
       sum(monetary) AS total_monetary
FROM sg GROUP BY segment"""


def rfm_business_impact(spark: SparkSession, root: str) -> DataFrame:
    """Champions' revenue and share, At Risk revenue and half of it as recoverable."""
    return cu.rfm_business_impact(rfm_segments(spark, root))


_IMPACT_SQL = f"""{_RFM_SQL},
im AS (SELECT CAST(coalesce(sum(monetary) FILTER (WHERE segment = 'Champions'), 0) AS DECIMAL(28,2)) AS champions_revenue,
              CASE WHEN coalesce(sum(monetary), 0) = 0 THEN 0.0
                   ELSE 100.0 * CAST(coalesce(sum(monetary) FILTER (WHERE segment = 'Champions'), 0) AS DOUBLE)
                        / CAST(sum(monetary) AS DOUBLE) END AS champions_share_pct,
              CAST(coalesce(sum(monetary) FILTER (WHERE segment = 'At Risk'), 0) AS DECIMAL(28,2)) AS at_risk_revenue
       FROM sg)"""

RFM_BUSINESS_IMPACT_SQL = f"""WITH {_IMPACT_SQL}
SELECT champions_revenue, champions_share_pct, at_risk_revenue, 0.5 * CAST(at_risk_revenue AS DOUBLE) AS recoverable
FROM im"""

_SEGMENT_LABELS = ("champions", "loyal", "at_risk", "lost", "others")


def rfm_report(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The segmentation report: customers analysed, segment distribution and business impact.

    The per-customer segment table feeds a count, a pivot and four impact
    figures; it is checkpointed once so the sales lines are read once.
    """
    checkpoint_root(spark)
    segments = rfm_segments(spark, root).checkpoint(eager=True)
    summary = cu.rfm_segment_summary(segments)
    impact = cu.rfm_business_impact(segments)
    counts = pivot_metrics(summary, (), "segment", {"customers": "customers", "pct": "customer_pct"},
                           list(cu.SEGMENTS))
    segment_metrics = [f"{p}_{s}" for s in _SEGMENT_LABELS for p in ("customers", "pct")]
    impact_metrics = ["champions_revenue", "champions_share_pct", "at_risk_revenue", "recoverable"]
    # Both sides are single rows: the summary pivoted to one row, the impact one aggregate row.
    wide = counts.select(
        segments.select(F.count(F.lit(1))).scalar().alias("customers_analysed"),
        *[F.coalesce(F.col(m).cast("double"), F.lit(0.0)).alias(m) for m in segment_metrics],
        *[impact.select(m).scalar().alias(m) for m in impact_metrics])
    sections = {"overview": ["customers_analysed"], "segments": segment_metrics, "impact": impact_metrics}
    return common.written(long_report(wide, sections), "rfm_report", out_dir)


RFM_REPORT_SQL = f"""WITH {_IMPACT_SQL},
ss AS (SELECT segment, count(*) AS customers, 100.0 * CAST(count(*) AS DOUBLE) / CAST((SELECT count(*) FROM sg) AS DOUBLE) AS pct
       FROM sg GROUP BY segment),
labels AS (SELECT * FROM (VALUES ('Champions', 'champions', 1), ('Loyal', 'loyal', 2), ('At Risk', 'at_risk', 3),
                                 ('Lost', 'lost', 4), ('Others', 'others', 5)) t(segment, label, o))
SELECT 'overview' AS section, 'customers_analysed' AS metric, CAST((SELECT count(*) FROM m) AS DOUBLE) AS value
UNION ALL
SELECT 'segments', 'customers_' || label, CAST(coalesce(ss.customers, 0) AS DOUBLE) FROM labels LEFT JOIN ss USING (segment)
UNION ALL
SELECT 'segments', 'pct_' || label, coalesce(ss.pct, 0.0) FROM labels LEFT JOIN ss USING (segment)
UNION ALL
SELECT 'impact', 'champions_revenue', CAST(champions_revenue AS DOUBLE) FROM im
UNION ALL
SELECT 'impact', 'champions_share_pct', champions_share_pct FROM im
UNION ALL
SELECT 'impact', 'at_risk_revenue', CAST(at_risk_revenue AS DOUBLE) FROM im
UNION ALL
SELECT 'impact', 'recoverable', 0.5 * CAST(at_risk_revenue AS DOUBLE) FROM im"""


def new_repeat_customers(spark: SparkSession, root: str) -> DataFrame:
    """Buying customers per month across the chain, split into first-time and returning."""
    return cu.new_repeat_customers(common.sales(spark, root, ["customer_id", "sale_date"]))


NEW_REPEAT_CUSTOMERS_SQL = f"""WITH {CLEAN_LINES_SQL},
p AS (SELECT DISTINCT sale_month, customer_id FROM L WHERE customer_id IS NOT NULL),
f AS (SELECT customer_id, min(sale_month) AS first_month FROM p GROUP BY ALL)
SELECT sale_month, count(*) AS unique_customers, count(*) FILTER (WHERE first_month = sale_month) AS new_customers,
       count(*) - count(*) FILTER (WHERE first_month = sale_month) AS repeat_customers
FROM p JOIN f USING (customer_id) GROUP BY sale_month"""


def customer_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Registered customers who bought, against the customers seen on bills."""
    return cu.customer_coverage(read_table(spark, root, "customer_master"),
                                common.sales(spark, root, ["customer_id"]))


CUSTOMER_COVERAGE_SQL = f"""WITH {CLEAN_LINES_SQL},
r AS (SELECT DISTINCT customer_id FROM customer_master WHERE customer_id IS NOT NULL),
b AS (SELECT DISTINCT customer_id FROM L WHERE customer_id IS NOT NULL)
SELECT (SELECT count(*) FROM r) AS registered, (SELECT count(*) FROM b) AS buyers,
       (SELECT count(*) FROM r SEMI JOIN b USING (customer_id)) AS registered_buyers,
       (SELECT count(*) FROM r) - (SELECT count(*) FROM r SEMI JOIN b USING (customer_id)) AS non_buyers,
       (SELECT count(*) FROM L WHERE customer_id IS NULL) AS anonymous_lines"""


def segment_by_home_store(spark: SparkSession, root: str) -> DataFrame:
    """RFM segment counts and spend per customer's home store."""
    return cu.segment_by_home_store(rfm_segments(spark, root), read_table(spark, root, "customer_master"))


SEGMENT_BY_HOME_STORE_SQL = f"""WITH {_RFM_SQL}
SELECT c.home_store_id, sg.segment, count(*) AS customers, sum(sg.monetary) AS total_monetary
FROM sg JOIN customer_master c USING (customer_id) GROUP BY ALL"""


def customer_churn_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Monthly cohorts of first-time buyers and the share that returns within 3, 6 and 12 months."""
    return cu.churn_cohorts(common.sales(spark, root, ["customer_id", "sale_date"]), common.YEAR_END)


_RETURNED = "CASE WHEN cohort_month <= DATE '{last}' THEN count(*) FILTER (WHERE second <= first + INTERVAL {m} MONTH) END AS returned_{m}m"
CUSTOMER_CHURN_COHORTS_SQL = f"""WITH {CLEAN_LINES_SQL},
f AS (SELECT customer_id, min(sale_date) AS first FROM L WHERE customer_id IS NOT NULL GROUP BY customer_id),
s AS (SELECT f.customer_id, first, min(sale_date) AS second, CAST(date_trunc('month', first) AS DATE) AS cohort_month
      FROM f LEFT JOIN L ON L.customer_id = f.customer_id AND sale_date > first GROUP BY ALL),
c AS (SELECT cohort_month, count(*) AS new_customers, {_RETURNED.format(m=3, last='2024-09-01')},
             {_RETURNED.format(m=6, last='2024-06-01')}, {_RETURNED.format(m=12, last='2023-12-01')}
      FROM s GROUP BY cohort_month)
SELECT *, 100.0 * returned_3m / new_customers AS return_pct_3m, 100.0 * returned_6m / new_customers AS return_pct_6m,
       100.0 * returned_12m / new_customers AS return_pct_12m FROM c"""


def customer_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Every registered customer with bills, spend and preferred category, metal and payment mode."""
    lines = common.sales(spark, root, ["customer_id", "transaction_id", "sale_date", "item_id", "metal", "payment_mode",
                                       "final_price"])
    return cu.customer_profiles(read_table(spark, root, "customer_master"), lines, common.catalogue(spark, root))


_PREFERRED = """(SELECT customer_id, {x} AS v FROM LC WHERE {x} IS NOT NULL AND customer_id IS NOT NULL GROUP BY customer_id, {x}
     QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY sum(final_price) DESC, {x}) = 1)"""
CUSTOMER_PROFILES_SQL = f"""WITH {CLEAN_LINES_SQL},
LC AS (SELECT L.* EXCLUDE (item_category), coalesce(k.item_category, 'Other') AS item_category
       FROM L LEFT JOIN catalogue k USING (item_id)),
h AS (SELECT customer_id, min(sale_date) AS first_purchase, max(sale_date) AS last_purchase,
             count(DISTINCT transaction_id) AS bills, sum(final_price) AS spend FROM L GROUP BY customer_id)
SELECT m.customer_id, CASE lower(trim(customer_type)) WHEN 'walk-in' THEN 'Walk-in' WHEN 'wedding' THEN 'Wedding'
         WHEN 'wholesale' THEN 'Wholesale' ELSE trim(customer_type) END AS customer_type, town, first_purchase, last_purchase,
       coalesce(bills, 0) AS bills, coalesce(spend, 0) AS spend, c.v AS preferred_category, g.v AS preferred_metal,
       p.v AS preferred_payment_mode
FROM customer_master m LEFT JOIN h USING (customer_id) LEFT JOIN {_PREFERRED.format(x='item_category')} c USING (customer_id)
LEFT JOIN {_PREFERRED.format(x='metal')} g USING (customer_id) LEFT JOIN {_PREFERRED.format(x='payment_mode')} p USING (customer_id)"""


def customer_reach(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Different customers reached in any span of months, per store and chain-wide (store_id NULL).

    The monthly summaries are written as table ``customer_reach_summaries``; all spans come from these alone.
    """
    lines = common.sales(spark, root, ["store_id", "sale_date", "customer_id"])
    return cu.customer_reach(common.written(cu.reach_summaries(lines), "customer_reach_summaries", out_dir))
