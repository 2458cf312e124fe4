"""Pricing jobs: discount summary per customer type, caps and leakage, making
charges, basket effects, discount policy and the price audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hallmark.operators import ingest, pricing as pr, response
from hallmark.operators.rates import rate_calendar
from hallmark.plans import common
from hallmark.plans.common import CLEAN_LINES_SQL, CURRENT_LINES_SQL
from hallmark.sources import read_table

_EXACT_MEAN = "CAST(sum({x}) AS DOUBLE) / CAST(count({x}) AS DOUBLE)"
_PCT = "CASE WHEN CAST({d} AS DOUBLE) = 0 THEN NULL ELSE 100.0 * CAST({n} AS DOUBLE) / CAST({d} AS DOUBLE) END"
_STD = ("CASE WHEN count({x}) > 1 THEN sqrt(greatest(CAST(count({x}) * sum({x} * {x}) - sum({x}) * sum({x}) AS DOUBLE), 0)"
        " / CAST(count({x}) * (count({x}) - 1) AS DOUBLE)) END")
_CAPS_SQL = "caps AS (SELECT * FROM (VALUES ('Walk-in', 3.00::DECIMAL(5,2)), ('Wedding', 8.00::DECIMAL(5,2)), " \
            "('Wholesale', 12.00::DECIMAL(5,2))) t(customer_type, cap_pct))"


def pricing_totals(spark: SparkSession, root: str) -> DataFrame:
    """Chain-wide list price, discount and net revenue with the price-weighted discount percent."""
    return pr.pricing_totals(common.sales(spark, root, ["mrp", "discount_amount", "final_price"]))


PRICING_TOTALS_SQL = f"""WITH {CLEAN_LINES_SQL}
SELECT sum(mrp) AS total_mrp, sum(discount_amount) AS total_discount, sum(final_price) AS net_revenue,
       {_PCT.format(n="sum(discount_amount)", d="sum(mrp)")} AS weighted_discount_pct FROM L"""

_BY_TYPE_COLUMNS = ["customer_type", "mrp", "discount_amount", "final_price", "discount_pct", "transaction_id"]


def discount_by_customer_type(spark: SparkSession, root: str) -> DataFrame:
    """List price, discount and revenue totals, discount statistics and bills per customer type."""
    return pr.discount_by_customer_type(common.sales(spark, root, _BY_TYPE_COLUMNS))


DISCOUNT_BY_CUSTOMER_TYPE_SQL = f"""WITH {CLEAN_LINES_SQL}
SELECT customer_type, sum(mrp) AS mrp_sum, sum(discount_amount) AS discount_sum, sum(final_price) AS revenue_sum,
       {_EXACT_MEAN.format(x="discount_pct")} AS discount_mean, min(discount_pct) AS discount_min,
       max(discount_pct) AS discount_max, {_STD.format(x="discount_pct")} AS discount_std,
       count(DISTINCT transaction_id) AS transaction_count, count(*) AS line_count
FROM L GROUP BY customer_type"""


def _excess(spark: SparkSession, root: str, extra=()) -> DataFrame:
    lines = common.sales(spark, root, ["line_id", "customer_type", "discount_pct", "mrp", *extra])
    return pr.excess_discount_lines(lines, pr.caps_table(spark))


EXCESS_COLUMNS = ["line_id", "customer_type", "discount_pct", "cap_pct", "excess_pct", "leakage", "over_cap"]


def excess_discount_lines(spark: SparkSession, root: str) -> DataFrame:
    """Per line, the discount beyond its customer type's cap and the revenue it cost."""
    return _excess(spark, root).select(*EXCESS_COLUMNS)


_EXCESS_SQL = f"""{CLEAN_LINES_SQL}, {_CAPS_SQL},
x AS (
  SELECT L.line_id, L.customer_type, L.discount_pct, caps.cap_pct, L.mrp,
         CASE WHEN caps.cap_pct IS NOT NULL THEN greatest(L.discount_pct - caps.cap_pct, 0) END AS ex
  FROM L LEFT JOIN caps USING (customer_type)
),
e AS (
  SELECT line_id, customer_type, discount_pct, cap_pct, CAST(ex AS DOUBLE) AS excess_pct,
         CAST(mrp * ex AS DOUBLE) / 100.0 AS leakage, coalesce(ex > 0, false) AS over_cap, mrp * ex AS leak_exact
  FROM x
)"""

EXCESS_DISCOUNT_LINES_SQL = f"""WITH {_EXCESS_SQL}
SELECT line_id, customer_type, discount_pct, cap_pct, excess_pct, leakage, over_cap FROM e"""


def leakage_summary(spark: SparkSession, root: str) -> DataFrame:
    """Chain-wide leakage above the caps, clamped per line, with its annual figure."""
    return pr.leakage_summary(_excess(spark, root))


LEAKAGE_SUMMARY_SQL = f"""WITH {_EXCESS_SQL},
s AS (SELECT coalesce(CAST(sum(leak_exact) AS DOUBLE) / 100.0, 0.0) AS total_leakage,
             count(*) FILTER (WHERE over_cap) AS lines_over_cap, count(*) AS total_lines FROM e)
SELECT total_leakage, lines_over_cap, total_lines,
       {_PCT.format(n="lines_over_cap", d="total_lines")} AS pct_lines_over_cap, total_leakage / 3.0 AS annual_leakage
FROM s"""


def leakage_by_customer_type(spark: SparkSession, root: str) -> DataFrame:
    """Leakage above the cap and lines over it per customer type."""
    return pr.leakage_by_customer_type(_excess(spark, root))


LEAKAGE_BY_CUSTOMER_TYPE_SQL = f"""WITH {_EXCESS_SQL}
SELECT customer_type, CAST(sum(leak_exact) AS DOUBLE) / 100.0 AS leakage,
       count(*) FILTER (WHERE over_cap) AS lines_over_cap, count(*) AS lines FROM e GROUP BY customer_type"""


def discount_histogram(spark: SparkSession, root: str) -> DataFrame:
    """20-bin histogram of line discount percent per customer type over its own range."""
    return pr.discount_histogram(common.sales(spark, root, ["customer_type", "discount_pct"]))


DISCOUNT_HISTOGRAM_SQL = f"""WITH {CLEAN_LINES_SQL},
k AS (SELECT customer_type, CAST(discount_pct * 100 AS BIGINT) AS x FROM L
      WHERE customer_type IN ('Walk-in', 'Wedding', 'Wholesale')),
b0 AS (SELECT customer_type, min(x) AS lo, max(x) AS hi FROM k GROUP BY ALL),
b AS (SELECT customer_type, CASE WHEN lo = hi THEN lo - 50 ELSE lo END AS lo,
             CASE WHEN lo = hi THEN hi + 50 ELSE hi END AS hi FROM b0),
c AS (SELECT k.customer_type, least(20, 1 + (20 * (k.x - b.lo)) // (b.hi - b.lo)) AS bin, count(*) AS n
      FROM k JOIN b USING (customer_type) GROUP BY ALL),
g AS (SELECT customer_type, lo, hi, unnest(range(1, 21)) AS bin FROM b)
SELECT g.customer_type, CAST(g.bin AS INTEGER) AS bin,
       CAST(g.lo AS DOUBLE) / 100.0 + (CAST(g.bin AS DOUBLE) - 1.0) * (CAST(g.hi AS DOUBLE) / 100.0 - CAST(g.lo AS DOUBLE) / 100.0) / 20.0 AS bin_low,
       CAST(g.lo AS DOUBLE) / 100.0 + CAST(g.bin AS DOUBLE) * (CAST(g.hi AS DOUBLE) / 100.0 - CAST(g.lo AS DOUBLE) / 100.0) / 20.0 AS bin_high,
       CAST(coalesce(c.n, 0) AS BIGINT) AS line_count
FROM g LEFT JOIN c ON c.customer_type = g.customer_type AND c.bin = g.bin"""


def discount_box_stats(spark: SparkSession, root: str) -> DataFrame:
    """Quartiles, 1.5 IQR whiskers and outlier count of line discount percent per customer type."""
    return pr.discount_box_stats(common.sales(spark, root, ["customer_type", "discount_pct"]))


DISCOUNT_BOX_STATS_SQL = f"""WITH {CLEAN_LINES_SQL},
k AS (SELECT customer_type, CAST(discount_pct AS DOUBLE) AS x FROM L
      WHERE customer_type IN ('Walk-in', 'Wedding', 'Wholesale')),
q AS (SELECT customer_type, count(*) AS lines, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3 FROM k GROUP BY ALL),
w AS (SELECT q.customer_type, min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
             max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS upper_whisker
      FROM k JOIN q USING (customer_type) GROUP BY ALL),
o AS (SELECT k.customer_type, count(*) FILTER (WHERE x < lower_whisker OR x > upper_whisker) AS outliers
      FROM k JOIN w USING (customer_type) GROUP BY ALL)
SELECT q.customer_type, q.lines, q1, median, q3, q3 - q1 AS iqr, lower_whisker, upper_whisker, outliers
FROM q JOIN w USING (customer_type) JOIN o USING (customer_type)"""


def discount_trend(spark: SparkSession, root: str) -> DataFrame:
    """Mean line discount percent per month, one column per customer type."""
    return pr.discount_trend(common.sales(spark, root, ["sale_date", "customer_type", "discount_pct"]))


DISCOUNT_TREND_SQL = f"""WITH {CLEAN_LINES_SQL}
SELECT sale_month,
       {_EXACT_MEAN.format(x="CASE WHEN customer_type = 'Walk-in' THEN discount_pct END")} AS walk_in,
       {_EXACT_MEAN.format(x="CASE WHEN customer_type = 'Wedding' THEN discount_pct END")} AS wedding,
       {_EXACT_MEAN.format(x="CASE WHEN customer_type = 'Wholesale' THEN discount_pct END")} AS wholesale
FROM L GROUP BY sale_month"""


def discount_value_sample(spark: SparkSession, root: str, n: int = 5000, seed: int = 42) -> DataFrame:
    """A repeatable uniform sample of up to 5,000 lines: type, price in thousands, discount."""
    lines = common.sales(spark, root, ["line_id", "customer_type", "final_price", "discount_pct"])
    return pr.discount_value_sample(lines, n=n, seed=seed)


_MC_COLUMNS = ["item_category", "metal", "making_charges_pct", "making_charges_amt", "base_metal_value", "final_price"]


def making_charges_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Making-charge percent statistics and totals per item category."""
    return pr.making_charges_by_category(common.sales(spark, root, _MC_COLUMNS))


MAKING_CHARGES_BY_CATEGORY_SQL = f"""WITH {CLEAN_LINES_SQL}
SELECT item_category, {_EXACT_MEAN.format(x="making_charges_pct")} AS mc_pct_mean, min(making_charges_pct) AS mc_pct_min,
       max(making_charges_pct) AS mc_pct_max, sum(making_charges_amt) AS making_total,
       sum(base_metal_value) AS metal_value_total
FROM L WHERE item_category IS NOT NULL GROUP BY item_category"""


def making_charges_by_metal(spark: SparkSession, root: str) -> DataFrame:
    """Mean making-charge percent and total making charges per metal."""
    return pr.making_charges_by_metal(common.sales(spark, root, _MC_COLUMNS))


MAKING_CHARGES_BY_METAL_SQL = f"""WITH {CLEAN_LINES_SQL}
SELECT metal, {_EXACT_MEAN.format(x="making_charges_pct")} AS mc_pct_mean, sum(making_charges_amt) AS making_total
FROM L GROUP BY metal"""


def making_charge_share(spark: SparkSession, root: str) -> DataFrame:
    """Making charges as a percent of net revenue per category, lowest first."""
    return pr.making_charge_share(common.sales(spark, root, _MC_COLUMNS))


MAKING_CHARGE_SHARE_SQL = f"""WITH {CLEAN_LINES_SQL},
c AS (SELECT item_category, sum(making_charges_amt) AS making_total, sum(final_price) AS net_revenue
      FROM L WHERE item_category IS NOT NULL GROUP BY ALL),
s AS (SELECT *, {_PCT.format(n="making_total", d="net_revenue")} AS share_pct FROM c)
SELECT item_category, making_total, net_revenue, share_pct,
       CAST(row_number() OVER (ORDER BY share_pct ASC NULLS LAST, item_category) AS INTEGER) AS rank FROM s"""

_BASKET_COLUMNS = ["line_id", "transaction_id", "customer_type", "final_price", "discount_amount", "quantity",
                   "discount_pct"]


def baskets(spark: SparkSession, root: str) -> DataFrame:
    """One row per bill: customer type, value, discount, pieces, mean discount and lines."""
    return pr.baskets(common.sales(spark, root, _BASKET_COLUMNS))


_BASKETS_SQL = f"""{CLEAN_LINES_SQL},
bk AS (
  SELECT transaction_id, arg_min(customer_type, CAST(string_split(line_id, '-')[-1] AS BIGINT)) AS customer_type,
         sum(final_price) AS final_price_sum, sum(discount_amount) AS discount_amount_sum,
         CAST(sum(quantity) AS BIGINT) AS quantity_sum, {_EXACT_MEAN.format(x="discount_pct")} AS discount_pct_mean,
         count(*) AS num_items
  FROM L GROUP BY transaction_id
)"""

BASKETS_SQL = f"""WITH {_BASKETS_SQL}
SELECT * FROM bk"""


def discount_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Correlation across bills of mean discount with bill value and with lines per bill."""
    return pr.discount_correlation(baskets(spark, root))


_R = ("CASE WHEN count(*) >= 2 AND stddev_samp({x}) * stddev_samp({y}) > 0 "
      "THEN covar_samp({x}, {y}) / (stddev_samp({x}) * stddev_samp({y})) END")

DISCOUNT_CORRELATION_SQL = f"""WITH {_BASKETS_SQL},
b AS (SELECT discount_pct_mean AS d, CAST(final_price_sum AS DOUBLE) AS v, CAST(num_items AS DOUBLE) AS n FROM bk)
SELECT count(*) AS bills, {_R.format(x="d", y="v")} AS r_value, {_R.format(x="d", y="n")} AS r_items FROM b"""


def basket_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean bill value, lines per bill and discount percent per customer type."""
    return pr.basket_profile(baskets(spark, root))


BASKET_PROFILE_SQL = f"""WITH {_BASKETS_SQL}
SELECT customer_type, count(*) AS bills, {_EXACT_MEAN.format(x="final_price_sum")} AS avg_value,
       CAST(sum(num_items) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS avg_items, avg(discount_pct_mean) AS avg_discount_pct
FROM bk WHERE customer_type IN ('Walk-in', 'Wedding', 'Wholesale') GROUP BY customer_type"""


def policy_vs_actual(spark: SparkSession, root: str) -> DataFrame:
    """Each customer type's cap beside the mean discount actually given."""
    lines = common.sales(spark, root, ["customer_type", "discount_pct"])
    return pr.policy_vs_actual(lines, pr.caps_table(spark))


POLICY_VS_ACTUAL_SQL = f"""WITH {CLEAN_LINES_SQL}, {_CAPS_SQL},
a AS (SELECT customer_type, {_EXACT_MEAN.format(x="discount_pct")} AS actual_mean_pct FROM L GROUP BY ALL)
SELECT caps.customer_type, caps.cap_pct, a.actual_mean_pct, a.actual_mean_pct - CAST(caps.cap_pct AS DOUBLE) AS gap_pct
FROM caps LEFT JOIN a USING (customer_type)"""


def revenue_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Net revenue, the discount the caps allow, the actual discount and the netted excess."""
    lines = common.sales(spark, root, ["customer_type", "final_price", "mrp", "discount_amount"])
    return pr.revenue_breakdown(lines, pr.caps_table(spark))


REVENUE_BREAKDOWN_SQL = f"""WITH {CLEAN_LINES_SQL}, {_CAPS_SQL},
s AS (SELECT sum(final_price) AS net_revenue, sum(mrp * cap_pct) FILTER (WHERE cap_pct IS NOT NULL) AS std,
             sum(discount_amount) FILTER (WHERE cap_pct IS NOT NULL) AS act
      FROM L LEFT JOIN caps USING (customer_type))
SELECT net_revenue, coalesce(CAST(std AS DOUBLE) / 100.0, 0.0) AS standard_discount,
       CAST(coalesce(act, 0) AS DECIMAL(28,2)) AS actual_discount,
       greatest(0.0, CAST(coalesce(act, 0) AS DOUBLE) - coalesce(CAST(std AS DOUBLE) / 100.0, 0.0)) AS excess_discount
FROM s"""


def discount_policy(spark: SparkSession, root: str) -> DataFrame:
    """Every line checked against the recommended slabs with volume, festival and first-purchase bonuses."""
    lines = common.sales(spark, root, ["line_id", "transaction_id", "customer_id", "customer_type", "metal",
                                       "sale_date", "mrp", "discount_pct"])
    return pr.discount_policy(lines, pr.slabs_table(spark))


DISCOUNT_POLICY_SQL = f"""WITH {CLEAN_LINES_SQL},
sl AS (SELECT * FROM (VALUES ('Walk-in', 2.0, 5.0, 50000, 1.0, NULL), ('Wedding', 5.0, 10.0, 200000, 2.0, NULL),
                             ('Wholesale', 10.0, 15.0, NULL, 0.0, 500000))
       t(customer_type, base_pct, max_pct, volume_above, volume_bonus, negotiable_above)),
b AS (SELECT transaction_id, sum(mrp) AS bill_mrp FROM L GROUP BY ALL),
f AS (SELECT customer_id, min(sale_date) AS first_date FROM L WHERE customer_id IS NOT NULL GROUP BY ALL),
j AS (
  SELECT L.line_id, L.customer_type, sl.base_pct, sl.max_pct, L.discount_pct, b.bill_mrp, sl.negotiable_above,
         (CASE WHEN sl.volume_above IS NOT NULL AND b.bill_mrp > sl.volume_above THEN sl.volume_bonus ELSE 0.0 END)
         + (CASE WHEN month(L.sale_date) IN (10, 11) THEN 2.0 ELSE 0.0 END)
         + (CASE WHEN L.metal = 'Gold' AND month(L.sale_date) IN (4, 5) THEN 1.0 ELSE 0.0 END)
         + (CASE WHEN L.customer_id IS NOT NULL AND L.sale_date = f.first_date THEN 1.0 ELSE 0.0 END) AS bonus
  FROM L JOIN b USING (transaction_id) LEFT JOIN f USING (customer_id) LEFT JOIN sl USING (customer_type)
)
SELECT line_id, customer_type, CAST(base_pct AS DOUBLE) AS base_pct,
       CAST(least(max_pct, base_pct + bonus) AS DOUBLE) AS allowed_pct,
       CASE WHEN base_pct IS NOT NULL THEN coalesce(bill_mrp > negotiable_above, false) END AS negotiable,
       discount_pct, CAST(discount_pct AS DOUBLE) > CAST(least(max_pct, base_pct + bonus) AS DOUBLE) AS over_policy
FROM j"""


def price_check(spark: SparkSession, root: str) -> DataFrame:
    """Current bill lines whose stored amounts disagree with the price arithmetic."""
    current = ingest.current_line_versions(
        read_table(spark, root, "bill_lines"),
        ["base_metal_value", "making_charges_pct", "making_charges_amt", "gst_amount", "mrp", "discount_pct",
         "discount_amount", "final_price"])
    return pr.price_check(current)


PRICE_CHECK_SQL = f"""WITH {CURRENT_LINES_SQL},
f AS (
  SELECT line_id,
         coalesce(making_charges_amt = round(base_metal_value * making_charges_pct * 0.01, 2), false) AS making_ok,
         coalesce(gst_amount = round((base_metal_value + making_charges_amt) * 0.03, 2), false) AS gst_ok,
         coalesce(mrp = base_metal_value + making_charges_amt + gst_amount, false) AS mrp_ok,
         coalesce(discount_amount = round(mrp * discount_pct * 0.01, 2), false) AS discount_ok,
         coalesce(final_price = mrp - discount_amount, false) AS final_ok
  FROM cur
)
SELECT * FROM f WHERE NOT (making_ok AND gst_ok AND mrp_ok AND discount_ok AND final_ok)"""


_TYPE_LABELS = {"Walk-in": "walk_in", "Wedding": "wedding", "Wholesale": "wholesale"}


def pricing_report(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The pricing KPI report: totals, leakage, discounts by type, policy slabs and annual saving.

    Each section is unpivoted from its own one-row (or per-type) aggregate
    and the sections are stacked, so no two aggregates are joined.
    """
    from hallmark.operators import reports
    totals = pr.pricing_totals(common.sales(spark, root, ["mrp", "discount_amount", "final_price"]))
    leak = pr.leakage_summary(_excess(spark, root))
    by_type = pr.discount_by_customer_type(common.sales(spark, root, _BY_TYPE_COLUMNS))
    types = reports.pivot_metrics(by_type, [], "customer_type",
                                  {"mean_discount": "discount_mean", "max_discount": "discount_max"},
                                  list(_TYPE_LABELS), _TYPE_LABELS)
    type_metrics = [f"{p}_{label}" for label in _TYPE_LABELS.values() for p in ("mean_discount", "max_discount")]
    policy_rows = [("policy", f"{k}_{_TYPE_LABELS[t]}", float(pr.POLICY_SLABS[t][field]))
                   for t in _TYPE_LABELS for k, field in (("base", "base"), ("max", "maximum"))]
    policy = spark.createDataFrame(policy_rows, "section string, metric string, value double")
    saving = leak.select(F.lit("policy").alias("section"), F.lit("annual_saving").alias("metric"),
                         F.col("annual_leakage").cast("double").alias("value"))
    parts = [reports.long_report(totals, {"totals": ["total_mrp", "total_discount", "net_revenue",
                                                     "weighted_discount_pct"]}),
             reports.long_report(leak, {"leakage": ["total_leakage", "annual_leakage", "lines_over_cap",
                                                    "pct_lines_over_cap"]}),
             reports.long_report(types, {"types": type_metrics}), policy, saving]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return common.written(out, "pricing_report", out_dir)


PRICING_REPORT_SQL = f"""WITH {_EXCESS_SQL},
t AS (SELECT sum(mrp) AS total_mrp, sum(discount_amount) AS total_discount, sum(final_price) AS net_revenue,
             {_PCT.format(n="sum(discount_amount)", d="sum(mrp)")} AS weighted_discount_pct FROM L),
s AS (SELECT coalesce(CAST(sum(leak_exact) AS DOUBLE) / 100.0, 0.0) AS total_leakage,
             count(*) FILTER (WHERE over_cap) AS lines_over_cap, count(*) AS total_lines FROM e),
k AS (SELECT *, {_PCT.format(n="lines_over_cap", d="total_lines")} AS pct_lines_over_cap,
             total_leakage / 3.0 AS annual_leakage FROM s),
ty AS (SELECT * FROM (VALUES ('Walk-in', 'walk_in', 1), ('Wedding', 'wedding', 2), ('Wholesale', 'wholesale', 3))
       v(customer_type, label, o)),
d AS (SELECT customer_type, {_EXACT_MEAN.format(x="discount_pct")} AS m, CAST(max(discount_pct) AS DOUBLE) AS x
      FROM L GROUP BY customer_type),
pol AS (SELECT * FROM (VALUES ('base_walk_in', 2.0), ('max_walk_in', 5.0), ('base_wedding', 5.0),
                              ('max_wedding', 10.0), ('base_wholesale', 10.0), ('max_wholesale', 15.0)) v(metric, value))
SELECT 'totals' AS section, 'total_mrp' AS metric, CAST(total_mrp AS DOUBLE) AS value FROM t
UNION ALL SELECT 'totals', 'total_discount', CAST(total_discount AS DOUBLE) FROM t
UNION ALL SELECT 'totals', 'net_revenue', CAST(net_revenue AS DOUBLE) FROM t
UNION ALL SELECT 'totals', 'weighted_discount_pct', weighted_discount_pct FROM t
UNION ALL SELECT 'leakage', 'total_leakage', total_leakage FROM k
UNION ALL SELECT 'leakage', 'annual_leakage', annual_leakage FROM k
UNION ALL SELECT 'leakage', 'lines_over_cap', CAST(lines_over_cap AS DOUBLE) FROM k
UNION ALL SELECT 'leakage', 'pct_lines_over_cap', pct_lines_over_cap FROM k
UNION ALL SELECT 'types', 'mean_discount_' || label, d.m FROM ty LEFT JOIN d USING (customer_type)
UNION ALL SELECT 'types', 'max_discount_' || label, d.x FROM ty LEFT JOIN d USING (customer_type)
UNION ALL SELECT 'policy', metric, value FROM pol
UNION ALL SELECT 'policy', 'annual_saving', annual_leakage FROM k"""


def price_lines(spark: SparkSession, root: str) -> DataFrame:
    """Price every sale line from weight, board rate, making charge and discount, as a till does for a new line."""
    lines = common.sales(spark, root, ["line_id", "metal", "sale_date", "weight_grams", "making_charges_pct", "discount_pct"])
    rates = ingest.current_metal_rates(read_table(spark, root, "metal_rates"))
    last_sale = read_table(spark, root, "bill_lines").select(F.max("sale_date")).scalar()
    return pr.price_lines(lines, rate_calendar(rates, last_sale))


PRICE_LINES_SQL = f"""WITH {CLEAN_LINES_SQL},
rt AS (SELECT * FROM metal_rates WHERE rate_per_gram IS NOT NULL AND (metal, purity) IN (('Gold', '22K'), ('Silver', '999'))
       QUALIFY row_number() OVER (PARTITION BY rate_date, metal, purity ORDER BY published_at DESC) = 1),
a AS (SELECT L.line_id, weight_grams, L.making_charges_pct AS mp, L.discount_pct AS dp, rt.rate_per_gram AS rate
      FROM L ASOF LEFT JOIN rt ON rt.metal = L.metal AND L.sale_date >= rt.rate_date),
b AS (SELECT *, CAST(round(CAST(weight_grams AS DECIMAL(18,3)) * rate, 2) AS DECIMAL(18,2)) AS base FROM a),
c AS (SELECT *, CAST(round(base * mp * 0.01, 2) AS DECIMAL(18,2)) AS making FROM b),
d AS (SELECT *, CAST(round((base + making) * 0.03, 2) AS DECIMAL(18,2)) AS gst FROM c),
e AS (SELECT *, CAST(round((base + making + gst) * dp * 0.01, 2) AS DECIMAL(18,2)) AS discount FROM d)
SELECT line_id, rate AS metal_rate_per_gram, base AS base_metal_value, making AS making_charges_amt, gst AS gst_amount,
       base + making + gst AS mrp, discount AS discount_amount, base + making + gst - discount AS final_price FROM e"""


def discount_response(spark: SparkSession, root: str) -> DataFrame:
    """How sales react to discounts per customer type, and what holding discounts to their caps would then save a year."""
    lines = common.sales(spark, root, ["item_id", "customer_type", "sale_date", "quantity", "mrp", "discount_pct"])
    caps = pr.caps_table(spark)
    capped = lines.join(F.broadcast(caps.select("customer_type")), "customer_type", "left_semi")
    return response.capping_effect(lines, caps, response.discount_response(capped))
