"""Sales-mix jobs (the numbers behind the mix charts) and the monthly sales summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hallmark.functions.calendar import calendar_columns
from hallmark.functions.columns import pct, ratio
from hallmark.functions.display import display_columns
from hallmark.operators import customers as cu, sales as sa
from hallmark.plans import common
from hallmark.plans.common import CLEAN_LINES_SQL

_EXACT_MEAN = "CAST(sum({x}) AS DOUBLE) / CAST(count({x}) AS DOUBLE)"
_PCT = "CASE WHEN CAST({d} AS DOUBLE) = 0 THEN NULL ELSE 100.0 * CAST({n} AS DOUBLE) / CAST({d} AS DOUBLE) END"


def metal_mix(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, share, weight sold and line count per metal."""
    return sa.metal_mix(common.sales(spark, root, ["metal", "final_price", "weight_grams"]))


METAL_MIX_SQL = f"""WITH {CLEAN_LINES_SQL}
SELECT metal, sum(final_price) AS revenue, {_PCT.format(n="sum(final_price)", d="(SELECT sum(final_price) FROM L)")} AS share_pct,
       sum(weight_grams) AS weight_grams, count(*) AS line_count FROM L GROUP BY metal"""


def category_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per item category, highest first."""
    return sa.category_revenue(common.sales(spark, root, ["item_category", "final_price"]))


CATEGORY_REVENUE_SQL = f"""WITH {CLEAN_LINES_SQL}
SELECT item_category, sum(final_price) AS revenue,
       CAST(row_number() OVER (ORDER BY sum(final_price) DESC, item_category) AS INTEGER) AS rank
FROM L WHERE item_category IS NOT NULL GROUP BY item_category"""


def yoy_growth(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per calendar year and percent change on the previous year."""
    return sa.yoy_growth(common.sales(spark, root, ["sale_date", "final_price"]))


YOY_GROWTH_SQL = f"""WITH {CLEAN_LINES_SQL},
y AS (SELECT CAST(year(sale_date) AS INTEGER) AS year, sum(final_price) AS revenue FROM L GROUP BY ALL)
SELECT year, revenue,
       CASE WHEN lag(revenue) OVER (ORDER BY year) <> 0
            THEN 100.0 * (CAST(revenue AS DOUBLE) / CAST(lag(revenue) OVER (ORDER BY year) AS DOUBLE) - 1.0) END AS growth_pct
FROM y"""


def top_locations(spark: SparkSession, root: str) -> DataFrame:
    """The eight customer towns with the most revenue, with their share of all revenue."""
    return sa.top_locations(common.sales(spark, root, ["customer_location", "final_price"]))


TOP_LOCATIONS_SQL = f"""WITH {CLEAN_LINES_SQL},
t AS (SELECT customer_location, sum(final_price) AS revenue FROM L WHERE customer_location IS NOT NULL GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, customer_location) AS INTEGER) AS rank, customer_location, revenue,
       {_PCT.format(n="revenue", d="(SELECT sum(final_price) FROM L)")} AS share_of_total_pct
FROM t ORDER BY revenue DESC, customer_location LIMIT 8"""


def payment_mix(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, share and mean discount per payment mode."""
    return sa.payment_mix(common.sales(spark, root, ["payment_mode", "final_price", "discount_pct"]))


PAYMENT_MIX_SQL = f"""WITH {CLEAN_LINES_SQL}
SELECT payment_mode, sum(final_price) AS revenue,
       {_PCT.format(n="sum(final_price)", d="(SELECT sum(final_price) FROM L)")} AS share_pct,
       {_EXACT_MEAN.format(x="discount_pct")} AS avg_discount_pct
FROM L WHERE payment_mode IS NOT NULL GROUP BY payment_mode"""


def weekday_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per day of the week, Monday to Sunday, weekends marked."""
    return sa.weekday_revenue(common.sales(spark, root, ["sale_date", "final_price"]))


_WEEKDAY_SQL = f"""{CLEAN_LINES_SQL},
wd AS (SELECT CAST(isodow(sale_date) AS INTEGER) AS weekday_index, dayname(sale_date) AS weekday_name,
              sum(final_price) AS revenue, isodow(sale_date) >= 6 AS is_weekend FROM L GROUP BY ALL)"""

WEEKDAY_REVENUE_SQL = f"""WITH {_WEEKDAY_SQL}
SELECT * FROM wd"""


def weekend_premium(spark: SparkSession, root: str) -> DataFrame:
    """How far an average weekend day's revenue total exceeds an average weekday's."""
    return sa.weekend_premium(weekday_revenue(spark, root))


WEEKEND_PREMIUM_SQL = f"""WITH {_WEEKDAY_SQL},
m AS (SELECT {_EXACT_MEAN.format(x="CASE WHEN is_weekend THEN revenue END")} AS weekend_mean,
             {_EXACT_MEAN.format(x="CASE WHEN NOT is_weekend THEN revenue END")} AS weekday_mean FROM wd)
SELECT weekend_mean, weekday_mean,
       CASE WHEN weekday_mean <> 0 THEN 100.0 * (weekend_mean / weekday_mean - 1.0) END AS premium_pct FROM m"""


def revenue_vs_gold_rate(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue beside the mean gold rate applied on gold lines."""
    return sa.revenue_vs_gold_rate(common.sales(spark, root, ["sale_date", "metal", "final_price",
                                                              "metal_rate_per_gram"]))


REVENUE_VS_GOLD_RATE_SQL = f"""WITH {CLEAN_LINES_SQL}
SELECT sale_month, sum(final_price) AS revenue,
       {_EXACT_MEAN.format(x="CASE WHEN metal = 'Gold' THEN metal_rate_per_gram END")} AS avg_gold_rate
FROM L GROUP BY sale_month"""


def customer_type_mix(spark: SparkSession, root: str) -> DataFrame:
    """Revenue share, distinct bills and mean discount per customer type."""
    return sa.customer_type_mix(common.sales(spark, root, ["customer_type", "final_price", "transaction_id",
                                                           "discount_pct"]))


CUSTOMER_TYPE_MIX_SQL = f"""WITH {CLEAN_LINES_SQL},
k AS (SELECT * FROM L WHERE customer_type IN ('Walk-in', 'Wedding', 'Wholesale'))
SELECT customer_type, sum(final_price) AS revenue,
       {_PCT.format(n="sum(final_price)", d="(SELECT sum(final_price) FROM k)")} AS revenue_share_pct,
       count(DISTINCT transaction_id) AS transaction_count, {_EXACT_MEAN.format(x="discount_pct")} AS avg_discount_pct
FROM k GROUP BY customer_type"""


def revenue_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Year-by-month revenue grid in lakhs."""
    return sa.revenue_matrix(common.sales(spark, root, ["sale_date", "final_price"]))


REVENUE_MATRIX_SQL = f"""WITH {CLEAN_LINES_SQL},
c AS (SELECT CAST(year(sale_date) AS INTEGER) AS year, month(sale_date) AS month, sum(final_price) AS revenue
      FROM L GROUP BY ALL)
SELECT year, {", ".join(f"CAST(max(revenue) FILTER (WHERE month = {m}) AS DOUBLE) / 100000.0 AS m{m:02d}" for m in range(1, 13))}
FROM c GROUP BY year"""


def revenue_extremes(spark: SparkSession, root: str) -> DataFrame:
    """The year-month cells with the highest and the lowest revenue, ties included."""
    return sa.revenue_extremes(common.sales(spark, root, ["sale_date", "final_price"]))


REVENUE_EXTREMES_SQL = f"""WITH {CLEAN_LINES_SQL},
c AS (SELECT CAST(year(sale_date) AS INTEGER) AS year, CAST(month(sale_date) AS INTEGER) AS month,
             sum(final_price) AS revenue FROM L GROUP BY ALL)
SELECT 'highest' AS kind, year, month, revenue FROM c WHERE revenue = (SELECT max(revenue) FROM c)
UNION ALL
SELECT 'lowest', year, month, revenue FROM c WHERE revenue = (SELECT min(revenue) FROM c)"""

_SUMMARY_COLUMNS = ["store_id", "sale_date", "transaction_id", "customer_id", "metal", "quantity", "weight_grams",
                    "final_price", "mrp", "discount_amount", "making_charges_amt", "gst_amount"]


def line_totals(lines: DataFrame, by=("store_id",)) -> DataFrame:
    """The line aggregates of the monthly summary per ``by`` group and month (no customer counts)."""
    metal, w3 = F.col("metal"), F.lit(0).cast("decimal(28,3)")
    zero2 = F.lit(0).cast("decimal(28,2)")
    agg = lines.groupBy(*by, "sale_month").agg(
        F.count_distinct("transaction_id").alias("total_transactions"),
        F.sum("quantity").alias("total_items_sold"),
        F.coalesce(F.sum(F.when(metal == "Gold", F.col("weight_grams"))), w3).alias("gold_weight_sold"),
        F.coalesce(F.sum(F.when(metal == "Silver", F.col("weight_grams"))), w3).alias("silver_weight_sold"),
        F.coalesce(F.sum(F.when(metal == "Gold", F.col("final_price"))), zero2).alias("gold_revenue"),
        F.coalesce(F.sum(F.when(metal == "Silver", F.col("final_price"))), zero2).alias("silver_revenue"),
        F.sum("final_price").alias("total_revenue"), F.sum("mrp").alias("total_mrp"),
        F.sum("discount_amount").alias("total_discount_given"),
        F.sum("making_charges_amt").alias("total_making_charges"), F.sum("gst_amount").alias("total_gst"))
    return agg.withColumn("discount_pct_of_mrp", pct(F.col("total_discount_given"), F.col("total_mrp"))) \
        .withColumn("avg_transaction_value", ratio(F.col("total_revenue"), F.col("total_transactions"))) \
        .withColumn("gold_weight_sold", F.col("gold_weight_sold").cast("decimal(28,3)")) \
        .withColumn("silver_weight_sold", F.col("silver_weight_sold").cast("decimal(28,3)")) \
        .withColumn("gold_revenue", F.col("gold_revenue").cast("decimal(28,2)")) \
        .withColumn("silver_revenue", F.col("silver_revenue").cast("decimal(28,2)"))


CUSTOMER_COUNT_COLUMNS = ("unique_customers", "new_customers", "repeat_customers")


def with_customer_counts(totals: DataFrame, buyers: DataFrame, by=("store_id",)) -> DataFrame:
    """Line totals beside unique, new and repeat customers (0 where a month has no known buyer)."""
    out = totals.join(buyers, [*by, "sale_month"], "left")
    return out.select(*totals.columns,
                      *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in CUSTOMER_COUNT_COLUMNS])


def summarize_months(lines: DataFrame, by=("store_id",)) -> DataFrame:
    """Monthly sales summary per ``by`` group from clean lines (see :func:`monthly_sales_summary`)."""
    return with_customer_counts(line_totals(lines, by), cu.new_repeat_customers(lines, by=tuple(by)), by)


def monthly_sales_summary(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Per store and month: bills, pieces, weight and revenue by metal, list price, discount,
    making charges, tax and new versus repeat customers. The table is written to ``out_dir``."""
    return common.written(summarize_months(common.sales(spark, root, _SUMMARY_COLUMNS)), "monthly_sales_summary", out_dir)


MONTHLY_SALES_SUMMARY_SQL = f"""WITH {CLEAN_LINES_SQL},
p AS (SELECT DISTINCT store_id, sale_month, customer_id FROM L WHERE customer_id IS NOT NULL),
f AS (SELECT customer_id, min(sale_month) AS first_month FROM p GROUP BY ALL),
c AS (SELECT store_id, sale_month, count(*) AS u, count(*) FILTER (WHERE first_month = sale_month) AS nw
      FROM p JOIN f USING (customer_id) GROUP BY ALL),
a AS (SELECT store_id, sale_month, count(DISTINCT transaction_id) AS total_transactions,
             CAST(sum(quantity) AS BIGINT) AS total_items_sold,
             CAST(coalesce(sum(weight_grams) FILTER (WHERE metal = 'Gold'), 0) AS DECIMAL(28,3)) AS gold_weight_sold,
             CAST(coalesce(sum(weight_grams) FILTER (WHERE metal = 'Silver'), 0) AS DECIMAL(28,3)) AS silver_weight_sold,
             CAST(coalesce(sum(final_price) FILTER (WHERE metal = 'Gold'), 0) AS DECIMAL(28,2)) AS gold_revenue,
             CAST(coalesce(sum(final_price) FILTER (WHERE metal = 'Silver'), 0) AS DECIMAL(28,2)) AS silver_revenue,
             sum(final_price) AS total_revenue, sum(mrp) AS total_mrp, sum(discount_amount) AS total_discount_given,
             sum(making_charges_amt) AS total_making_charges, sum(gst_amount) AS total_gst
      FROM L GROUP BY ALL)
SELECT a.*, {_PCT.format(n="total_discount_given", d="total_mrp")} AS discount_pct_of_mrp,
       CAST(total_revenue AS DOUBLE) / CAST(total_transactions AS DOUBLE) AS avg_transaction_value,
       CAST(coalesce(c.u, 0) AS BIGINT) AS unique_customers, CAST(coalesce(c.nw, 0) AS BIGINT) AS new_customers,
       CAST(coalesce(c.u, 0) - coalesce(c.nw, 0) AS BIGINT) AS repeat_customers
FROM a LEFT JOIN c USING (store_id, sale_month)"""


def top_items_by_store(spark: SparkSession, root: str) -> DataFrame:
    """Per store, the ten SKUs with the most revenue over the three years, with units sold."""
    return sa.top_items(common.sales(spark, root, ["store_id", "item_id", "final_price", "quantity"]))


TOP_ITEMS_BY_STORE_SQL = f"""WITH {CLEAN_LINES_SQL},
a AS (SELECT store_id, item_id, sum(final_price) AS revenue, CAST(sum(quantity) AS BIGINT) AS units
      FROM L GROUP BY store_id, item_id),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY store_id ORDER BY revenue DESC, item_id) AS INTEGER) AS rank FROM a)
SELECT store_id, rank, item_id, revenue, units FROM r WHERE rank <= 10"""


def approx_distinct_customers(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct buying customers per store and month, with exact line counts."""
    return sa.approx_distinct_customers(common.sales(spark, root, ["store_id", "sale_date", "customer_id"]))


def approx_discount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles and 90th percentile of line discount per store and customer type."""
    return sa.approx_discount_quantiles(common.sales(spark, root, ["store_id", "customer_type", "discount_pct"]))


def items_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """SKU pairs on the same bill and how much more often than by chance, for displays, sets and cross-selling."""
    return sa.items_bought_together(common.sales(spark, root, ["transaction_id", "item_id"]))


ITEMS_BOUGHT_TOGETHER_SQL = f"""WITH {CLEAN_LINES_SQL},
d AS (SELECT DISTINCT transaction_id, item_id FROM L WHERE item_id IS NOT NULL),
n AS (SELECT item_id, count(*) AS n FROM d GROUP BY item_id),
p AS (SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS bills
      FROM d a JOIN d b ON a.transaction_id = b.transaction_id AND a.item_id < b.item_id GROUP BY ALL)
SELECT item_a, item_b, bills, bills / x.n AS confidence_a_b, bills / y.n AS confidence_b_a,
       bills * (SELECT count(DISTINCT transaction_id) FROM L)::DOUBLE / (x.n::DOUBLE * y.n) AS lift
FROM p JOIN n x ON x.item_id = item_a JOIN n y ON y.item_id = item_b"""


def item_month_labels(spark: SparkSession, root: str) -> DataFrame:
    """Each SKU's monthly revenue and weight as charts and reports print them: month names, short item labels, lakhs and kilograms."""
    lines = common.sales(spark, root, ["item_id", "sale_date", "final_price", "weight_grams"])
    months = lines.groupBy("item_id", "sale_month").agg(F.sum("final_price").alias("revenue"), F.sum("weight_grams").alias("weight"))
    named = months.join(common.catalogue(spark, root).select("item_id", "item_name", "metal"), "item_id", "left")
    return display_columns(calendar_columns(named, "sale_month"), "revenue", "item_name", "metal", "weight").select(
        "item_id", "year_month", "month_abbr", "item_label", "revenue_lakhs", "revenue_text", "weight_kg")


ITEM_MONTH_LABELS_SQL = f"""WITH {CLEAN_LINES_SQL},
m AS (SELECT item_id, sale_month, sum(final_price) AS revenue, sum(weight_grams) AS weight FROM L GROUP BY ALL)
SELECT m.item_id, strftime(sale_month, '%Y-%m') AS year_month, strftime(sale_month, '%b') AS month_abbr,
       substring(item_name, 1, 20) || ' (' || substring(metal, 1, 1) || ')' AS item_label, CAST(revenue AS DOUBLE) / 1e5 AS revenue_lakhs,
       'Rs. ' || format('{{:,}}', CAST(round_even(CAST(revenue AS DOUBLE), 0) AS BIGINT)) AS revenue_text, CAST(weight AS DOUBLE) / 1000 AS weight_kg
FROM m LEFT JOIN catalogue USING (item_id)"""
