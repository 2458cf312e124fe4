"""Pricing and discounts: totals, caps and leakage, distributions, baskets and policy.

Rule tables (caps per customer type, policy slabs) are small literal
DataFrames with a fixed number of rows, so they are broadcast. Money is
summed in decimals; percentages are formed as doubles at the end.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hallmark.functions.columns import CUSTOMER_TYPES, exact_mean, exact_stddev_samp, line_number, pct

# Tax on metal value plus making charge.
GST_RATE = Decimal("0.03")
# Highest discount (percent of list price) each customer type should get.
DISCOUNT_CAPS = {"Walk-in": 3, "Wedding": 8, "Wholesale": 12}
# Recommended policy per customer type: base and maximum discount percent,
# volume bonus (bill list price above which it applies, points added), and
# the bill list price above which wholesale terms become negotiable.
POLICY_SLABS = {
    "Walk-in": {"base": 2, "maximum": 5, "volume_above": 50000, "volume_bonus": 1, "negotiable_above": None},
    "Wedding": {"base": 5, "maximum": 10, "volume_above": 200000, "volume_bonus": 2, "negotiable_above": None},
    "Wholesale": {"base": 10, "maximum": 15, "volume_above": None, "volume_bonus": 0, "negotiable_above": 500000},
}
# Occasion bonuses: +2 in the Diwali months, +1 on gold at Akshaya Tritiya, +1 on a first purchase.
FESTIVE_MONTHS, FESTIVE_BONUS = (10, 11), 2
GOLD_MONTHS, GOLD_BONUS = (4, 5), 1
FIRST_PURCHASE_BONUS = 1


def caps_table(spark: SparkSession, caps: Mapping[str, float] = DISCOUNT_CAPS) -> DataFrame:
    rows = [(t, Decimal(str(c))) for t, c in caps.items()]
    return spark.createDataFrame(rows, "customer_type string, cap_pct decimal(5,2)")


def pricing_totals(lines: DataFrame) -> DataFrame:
    """Total list price, discount and net revenue; discount weighted by list price."""
    return lines.agg(F.sum("mrp").alias("total_mrp"), F.sum("discount_amount").alias("total_discount"),
                     F.sum("final_price").alias("net_revenue")) \
        .withColumn("weighted_discount_pct", pct(F.col("total_discount"), F.col("total_mrp")))


def discount_by_customer_type(lines: DataFrame) -> DataFrame:
    """Per customer type: totals, unweighted discount statistics, distinct bills and lines."""
    return lines.groupBy("customer_type").agg(
        F.sum("mrp").alias("mrp_sum"), F.sum("discount_amount").alias("discount_sum"),
        F.sum("final_price").alias("revenue_sum"), exact_mean("discount_pct").alias("discount_mean"),
        F.min("discount_pct").alias("discount_min"), F.max("discount_pct").alias("discount_max"),
        exact_stddev_samp("discount_pct").alias("discount_std"),
        F.count_distinct("transaction_id").alias("transaction_count"),
        F.count(F.lit(1)).alias("line_count"))


def excess_amounts(lines: DataFrame, caps: DataFrame) -> DataFrame:
    """``lines`` with the type's cap, the discount beyond it and that times the list price; NULL for types without a cap."""
    joined = lines.join(F.broadcast(caps), "customer_type", "left")
    excess = F.when(F.col("cap_pct").isNotNull(),
                    F.greatest(F.col("discount_pct") - F.col("cap_pct"), F.lit(Decimal("0.00"))))
    return joined.withColumn("_excess", excess).withColumn("_leak_exact", F.col("mrp") * F.col("_excess"))


def excess_discount_lines(lines: DataFrame, caps: DataFrame) -> DataFrame:
    """Discount beyond the type's cap per line and what it cost; NULL for types without a cap."""
    out = excess_amounts(lines, caps)
    return out.select(
        "line_id", "customer_type", "discount_pct", "cap_pct",
        F.col("_excess").cast("double").alias("excess_pct"),
        ((F.col("mrp") * F.col("_excess")).cast("double") / F.lit(100.0)).alias("leakage"),
        F.coalesce(F.col("_excess") > 0, F.lit(False)).alias("over_cap"),
        "_leak_exact",
        *[c for c in ("store_id", "sale_date") if c in lines.columns])


def leakage_summary(excess: DataFrame, years: float = 3.0) -> DataFrame:
    """Total leakage (clamped per line), lines over the cap and an annual figure."""
    total = F.coalesce(F.sum("_leak_exact").cast("double") / F.lit(100.0), F.lit(0.0))
    return excess.agg(total.alias("total_leakage"), F.count(F.when(F.col("over_cap"), 1)).alias("lines_over_cap"),
                      F.count(F.lit(1)).alias("total_lines")) \
        .withColumn("pct_lines_over_cap", pct(F.col("lines_over_cap"), F.col("total_lines"))) \
        .withColumn("annual_leakage", F.col("total_leakage") / F.lit(float(years)))


def leakage_by_customer_type(excess: DataFrame) -> DataFrame:
    """Leakage and lines over the cap per customer type; NULL leakage without a cap."""
    return excess.groupBy("customer_type").agg(
        (F.sum("_leak_exact").cast("double") / F.lit(100.0)).alias("leakage"),
        F.count(F.when(F.col("over_cap"), 1)).alias("lines_over_cap"), F.count(F.lit(1)).alias("lines"))


def discount_histogram(lines: DataFrame, bins: int = 20, types: Sequence[str] = CUSTOMER_TYPES) -> DataFrame:
    """Equal-width histogram of line discount percent per type over the type's own range.

    Bin edges come from the type's min and max (widened by 0.5 each way when
    they are equal); bins are assigned exactly in integer hundredths, so the
    maximum lands in the last bin. Empty bins are listed with count 0.
    """
    known = lines.filter(F.col("customer_type").isin(*types)) \
        .select("customer_type", (F.col("discount_pct") * 100).cast("long").alias("_x"))
    bounds = known.groupBy("customer_type").agg(F.min("_x").alias("_lo"), F.max("_x").alias("_hi"))
    bounds = bounds.select(
        "customer_type",
        F.when(F.col("_lo") == F.col("_hi"), F.col("_lo") - 50).otherwise(F.col("_lo")).alias("_lo"),
        F.when(F.col("_lo") == F.col("_hi"), F.col("_hi") + 50).otherwise(F.col("_hi")).alias("_hi"))
    width = F.col("_hi") - F.col("_lo")
    scaled = F.lit(bins) * (F.col("_x") - F.col("_lo"))
    # Exact floor(scaled / width) for non-negative longs.
    raw_bin = F.lit(1) + ((scaled - F.pmod(scaled, width)) / width).cast("long")
    counts = known.join(F.broadcast(bounds), "customer_type") \
        .withColumn("bin", F.least(F.lit(bins).cast("long"), raw_bin).cast("int")) \
        .groupBy("customer_type", "bin").agg(F.count(F.lit(1)).alias("line_count"))
    grid = bounds.select("customer_type", "_lo", "_hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    lo, hi = F.col("_lo").cast("double") / F.lit(100.0), F.col("_hi").cast("double") / F.lit(100.0)
    b = F.col("bin").cast("double")
    return grid.join(counts, ["customer_type", "bin"], "left").select(
        "customer_type", F.col("bin").cast("int"),
        (lo + (b - F.lit(1.0)) * (hi - lo) / F.lit(float(bins))).alias("bin_low"),
        (lo + b * (hi - lo) / F.lit(float(bins))).alias("bin_high"),
        F.coalesce("line_count", F.lit(0)).cast("long").alias("line_count"))


def discount_box_stats(lines: DataFrame, types: Sequence[str] = CUSTOMER_TYPES, whisker: float = 1.5) -> DataFrame:
    """Quartiles (linear interpolation), whiskers at ``whisker`` x IQR and outlier count per type.

    Spark's exact ``percentile`` keeps a count per distinct value, and a
    discount has at most 10,001 distinct values, so memory is bounded
    whatever the number of lines.
    """
    known = lines.filter(F.col("customer_type").isin(*types)) \
        .select("customer_type", F.col("discount_pct").cast("double").alias("x"))
    q = known.groupBy("customer_type").agg(
        F.count(F.lit(1)).alias("lines"),
        F.percentile("x", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("_q"))
    q = q.select("customer_type", "lines", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                 F.col("_q")[2].alias("q3")).withColumn("iqr", F.col("q3") - F.col("q1"))
    lo_fence = F.col("q1") - F.lit(whisker) * F.col("iqr")
    hi_fence = F.col("q3") + F.lit(whisker) * F.col("iqr")
    w = known.join(F.broadcast(q.select("customer_type", lo_fence.alias("_lf"), hi_fence.alias("_hf"))),
                   "customer_type") \
        .groupBy("customer_type").agg(F.min(F.when(F.col("x") >= F.col("_lf"), F.col("x"))).alias("lower_whisker"),
                                      F.max(F.when(F.col("x") <= F.col("_hf"), F.col("x"))).alias("upper_whisker"))
    out = known.join(F.broadcast(w), "customer_type").groupBy("customer_type").agg(
        F.count(F.when((F.col("x") < F.col("lower_whisker")) | (F.col("x") > F.col("upper_whisker")), 1))
        .alias("outliers"))
    return q.join(w, "customer_type").join(out, "customer_type").select(
        "customer_type", "lines", "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker", "outliers")


def discount_trend(lines: DataFrame, types: Sequence[str] = CUSTOMER_TYPES) -> DataFrame:
    """Mean line discount percent per month, one column per known customer type."""
    cols = []
    for t in types:
        x = F.when(F.col("customer_type") == t, F.col("discount_pct"))
        cols.append(exact_mean(x).alias(t.lower().replace("-", "_")))
    return lines.groupBy("sale_month").agg(*cols)


def discount_value_sample(lines: DataFrame, n: int = 5000, seed: int = 42) -> DataFrame:
    """A repeatable uniform sample of ``min(n, lines)`` lines for a price-versus-discount scatter.

    Lines are ordered by a seeded 64-bit hash of ``line_id`` (ties by the id)
    and the first ``n`` kept: every line is equally likely, and the same seed
    and input give the same rows. Spark runs this as a top-``n`` per
    partition followed by one merge of at most ``n`` rows per partition.
    """
    h = F.xxhash64(F.lit(seed), F.col("line_id"))
    return (lines.select("line_id", "customer_type", (F.col("final_price").cast("double") / F.lit(1000.0))
                         .alias("price_thousands"), "discount_pct", h.alias("_h"))
            .orderBy("_h", "line_id").limit(n).drop("_h"))


def making_charges_by_category(lines: DataFrame) -> DataFrame:
    """Making-charge percent statistics and totals per item category."""
    return lines.filter(F.col("item_category").isNotNull()).groupBy("item_category").agg(
        exact_mean("making_charges_pct").alias("mc_pct_mean"), F.min("making_charges_pct").alias("mc_pct_min"),
        F.max("making_charges_pct").alias("mc_pct_max"), F.sum("making_charges_amt").alias("making_total"),
        F.sum("base_metal_value").alias("metal_value_total"))


def making_charges_by_metal(lines: DataFrame) -> DataFrame:
    """Mean making-charge percent and total making charges per metal."""
    return lines.groupBy("metal").agg(exact_mean("making_charges_pct").alias("mc_pct_mean"),
                                      F.sum("making_charges_amt").alias("making_total"))


def making_charge_share(lines: DataFrame) -> DataFrame:
    """Making charges as a percent of net revenue per category, ranked from the lowest."""
    per = lines.filter(F.col("item_category").isNotNull()).groupBy("item_category").agg(
        F.sum("making_charges_amt").alias("making_total"), F.sum("final_price").alias("net_revenue"))
    per = per.withColumn("share_pct", pct(F.col("making_total"), F.col("net_revenue")))
    # One row per category: the category count is bounded by the catalogue's categories.
    w = Window.orderBy(F.col("share_pct").asc_nulls_last(), F.col("item_category").asc())
    return per.withColumn("rank", F.row_number().over(w).cast("int"))


def baskets(lines: DataFrame) -> DataFrame:
    """One row per bill: first line's customer type, totals, mean discount and line count."""
    return lines.groupBy("transaction_id").agg(
        F.min_by("customer_type", line_number("line_id")).alias("customer_type"),
        F.sum("final_price").alias("final_price_sum"), F.sum("discount_amount").alias("discount_amount_sum"),
        F.sum("quantity").alias("quantity_sum"), exact_mean("discount_pct").alias("discount_pct_mean"),
        F.count(F.lit(1)).alias("num_items"))


def _pearson(x: str, y: str) -> F.Column:
    den = F.stddev_samp(x) * F.stddev_samp(y)
    return F.when((F.count(F.lit(1)) >= 2) & (den > 0), F.covar_samp(x, y) / den)


def discount_correlation(bills: DataFrame) -> DataFrame:
    """Pearson r of a bill's mean discount with its value and with its line count."""
    b = bills.select(F.col("discount_pct_mean").alias("d"), F.col("final_price_sum").cast("double").alias("v"),
                     F.col("num_items").cast("double").alias("n"))
    return b.agg(F.count(F.lit(1)).alias("bills"), _pearson("d", "v").alias("r_value"),
                 _pearson("d", "n").alias("r_items"))


def basket_profile(bills: DataFrame, types: Sequence[str] = CUSTOMER_TYPES) -> DataFrame:
    """Mean bill value, lines per bill and discount percent per known customer type."""
    return bills.filter(F.col("customer_type").isin(*types)).groupBy("customer_type").agg(
        F.count(F.lit(1)).alias("bills"), exact_mean("final_price_sum").alias("avg_value"),
        (F.sum("num_items").cast("double") / F.count(F.lit(1)).cast("double")).alias("avg_items"),
        F.avg("discount_pct_mean").alias("avg_discount_pct"))


def policy_vs_actual(lines: DataFrame, caps: DataFrame) -> DataFrame:
    """Each capped type's cap beside the mean discount actually given."""
    actual = lines.groupBy("customer_type").agg(exact_mean("discount_pct").alias("actual_mean_pct"))
    return F.broadcast(caps).join(actual, "customer_type", "left").select(
        "customer_type", "cap_pct", "actual_mean_pct",
        (F.col("actual_mean_pct") - F.col("cap_pct").cast("double")).alias("gap_pct"))


def revenue_breakdown(lines: DataFrame, caps: DataFrame) -> DataFrame:
    """Net revenue, the discount the caps allow, the actual discount and the netted excess."""
    j = lines.join(F.broadcast(caps), "customer_type", "left")
    capped = F.col("cap_pct").isNotNull()
    out = j.agg(F.sum("final_price").alias("net_revenue"),
                F.sum(F.when(capped, F.col("mrp") * F.col("cap_pct"))).alias("_std"),
                F.sum(F.when(capped, F.col("discount_amount"))).alias("actual_discount"))
    std = F.coalesce(F.col("_std").cast("double") / F.lit(100.0), F.lit(0.0))
    actual = F.coalesce(F.col("actual_discount"), F.lit(0).cast("decimal(28,2)"))
    return out.select("net_revenue", std.alias("standard_discount"), actual.alias("actual_discount"),
                      F.greatest(F.lit(0.0), actual.cast("double") - std).alias("excess_discount"))


def slabs_table(spark: SparkSession, slabs: Mapping[str, Mapping] = POLICY_SLABS) -> DataFrame:
    rows = [(t, float(s["base"]), float(s["maximum"]),
             None if s["volume_above"] is None else Decimal(str(s["volume_above"])), float(s["volume_bonus"]),
             None if s["negotiable_above"] is None else Decimal(str(s["negotiable_above"])))
            for t, s in slabs.items()]
    return spark.createDataFrame(rows, "customer_type string, base_pct double, max_pct double, "
                                       "volume_above decimal(18,2), volume_bonus double, negotiable_above decimal(18,2)")


def discount_policy(lines: DataFrame, slabs: DataFrame) -> DataFrame:
    """Apply the policy slabs and occasion bonuses to every line; flag discounts above them.

    ``bill_mrp`` is the bill's total list price (one grouped pass on the
    bill) and the first purchase is the customer's earliest sale date (one
    grouped pass on the customer); both are joined back by key.
    """
    bills = lines.groupBy("transaction_id").agg(F.sum("mrp").alias("bill_mrp"))
    first = lines.filter(F.col("customer_id").isNotNull()).groupBy("customer_id") \
        .agg(F.min("sale_date").alias("_first_date"))
    # Walk-in lines have no customer to look up; as one join key they would all meet in one task.
    known = lines.filter(F.col("customer_id").isNotNull()).join(first, "customer_id", "left")
    walk_in = lines.filter(F.col("customer_id").isNull()).withColumn("_first_date", F.lit(None).cast("date"))
    j = known.unionByName(walk_in).join(bills, "transaction_id").join(F.broadcast(slabs), "customer_type", "left")
    month = F.month("sale_date")
    volume = F.when(F.col("volume_above").isNotNull() & (F.col("bill_mrp") > F.col("volume_above")),
                    F.col("volume_bonus")).otherwise(F.lit(0.0))
    festive = F.when(month.isin(*FESTIVE_MONTHS), F.lit(float(FESTIVE_BONUS))).otherwise(F.lit(0.0))
    gold = F.when((F.col("metal") == "Gold") & month.isin(*GOLD_MONTHS), F.lit(float(GOLD_BONUS))).otherwise(F.lit(0.0))
    first_buy = F.when(F.col("customer_id").isNotNull() & (F.col("sale_date") == F.col("_first_date")),
                       F.lit(float(FIRST_PURCHASE_BONUS))).otherwise(F.lit(0.0))
    allowed = F.least(F.col("max_pct"), F.col("base_pct") + volume + festive + gold + first_buy)
    negotiable = F.when(F.col("base_pct").isNotNull(),
                        F.coalesce(F.col("bill_mrp") > F.col("negotiable_above"), F.lit(False)))
    return j.select("line_id", "customer_type", "base_pct", F.when(F.col("base_pct").isNotNull(), allowed)
                    .alias("allowed_pct"), negotiable.alias("negotiable"), "discount_pct") \
        .withColumn("over_policy", F.col("discount_pct").cast("double") > F.col("allowed_pct"))


def price_check(current: DataFrame) -> DataFrame:
    """Lines whose stored amounts disagree with the price arithmetic (rounded half away from zero)."""
    cent = Decimal("0.01")
    making = F.round(F.col("base_metal_value") * F.col("making_charges_pct") * F.lit(cent), 2)
    gst = F.round((F.col("base_metal_value") + F.col("making_charges_amt")) * F.lit(GST_RATE), 2)
    mrp = F.col("base_metal_value") + F.col("making_charges_amt") + F.col("gst_amount")
    disc = F.round(F.col("mrp") * F.col("discount_pct") * F.lit(cent), 2)
    final = F.col("mrp") - F.col("discount_amount")
    flags = current.select(
        "line_id",
        F.coalesce(F.col("making_charges_amt") == making, F.lit(False)).alias("making_ok"),
        F.coalesce(F.col("gst_amount") == gst, F.lit(False)).alias("gst_ok"),
        F.coalesce(F.col("mrp") == mrp, F.lit(False)).alias("mrp_ok"),
        F.coalesce(F.col("discount_amount") == disc, F.lit(False)).alias("discount_ok"),
        F.coalesce(F.col("final_price") == final, F.lit(False)).alias("final_ok"))
    return flags.filter(~(F.col("making_ok") & F.col("gst_ok") & F.col("mrp_ok") & F.col("discount_ok")
                          & F.col("final_ok")))


def price_lines(lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Price each line from its weight, the day's board rate, making charge, tax and discount.

    ``calendar`` gives the rate of each metal and day (see ``rates.rate_calendar``). Every
    amount is rounded to the paisa, half away from zero, before the next one uses it. Without
    a weight or a rate all amounts are NULL.
    """
    def money(amount: Column) -> Column:
        return F.round(amount, 2).cast("decimal(18,2)")
    percent = F.lit(Decimal("0.01"))
    # One row for each metal and day, however many lines were sold.
    out = lines.join(F.broadcast(calendar.select("metal", F.col("day").alias("sale_date"),
                                                 F.col("published_rate").alias("metal_rate_per_gram"))),
                     ["metal", "sale_date"], "left")
    for name, amount in (
            ("base_metal_value", F.col("weight_grams") * F.col("metal_rate_per_gram")),
            ("making_charges_amt", F.col("base_metal_value") * F.col("making_charges_pct") * percent),
            ("gst_amount", (F.col("base_metal_value") + F.col("making_charges_amt")) * F.lit(GST_RATE)),
            ("mrp", F.col("base_metal_value") + F.col("making_charges_amt") + F.col("gst_amount")),
            ("discount_amount", F.col("mrp") * F.col("discount_pct") * percent),
            ("final_price", F.col("mrp") - F.col("discount_amount"))):
        out = out.withColumn(name, money(amount))
    return out.select("line_id", "metal_rate_per_gram", "base_metal_value", "making_charges_amt", "gst_amount", "mrp",
                      "discount_amount", "final_price")
