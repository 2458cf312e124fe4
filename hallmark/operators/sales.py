"""Sales mix and trends: metal, category, year, town, payment mode, weekday,
customer type, gold rate and the year-by-month grid.

Every result is an aggregate of the sales lines. Chain-wide totals enter as
scalar subqueries (one-row aggregates Spark evaluates once); orderings run
over already aggregated rows whose count is bounded by the domain
(categories, towns, years, months), not by the number of lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hallmark.functions.columns import CUSTOMER_TYPES, exact_mean, pct
from hallmark.session import checkpoint_root


def _total_revenue(lines: DataFrame) -> F.Column:
    return lines.select(F.sum("final_price")).scalar()


def metal_mix(lines: DataFrame) -> DataFrame:
    """Revenue, share, weight and line count per metal."""
    total = _total_revenue(lines)
    return lines.groupBy("metal").agg(
        F.sum("final_price").alias("revenue"), F.sum("weight_grams").alias("weight_grams"),
        F.count(F.lit(1)).alias("line_count")) \
        .select("metal", "revenue", pct(F.col("revenue"), total).alias("share_pct"), "weight_grams", "line_count")


def category_revenue(lines: DataFrame) -> DataFrame:
    """Revenue per item category, ranked from the highest."""
    per = lines.filter(F.col("item_category").isNotNull()).groupBy("item_category") \
        .agg(F.sum("final_price").alias("revenue"))
    w = Window.orderBy(F.col("revenue").desc(), F.col("item_category").asc())
    return per.withColumn("rank", F.row_number().over(w).cast("int"))


def yoy_growth(lines: DataFrame) -> DataFrame:
    """Revenue per calendar year and percent change on the previous year present."""
    per = lines.groupBy(F.year("sale_date").cast("int").alias("year")).agg(F.sum("final_price").alias("revenue"))
    prev = F.lag("revenue").over(Window.orderBy("year"))
    return per.withColumn("growth_pct", F.when(prev != 0, F.lit(100.0) * (
        F.col("revenue").cast("double") / prev.cast("double") - F.lit(1.0))))


def top_locations(lines: DataFrame, k: int = 8) -> DataFrame:
    """The ``k`` towns with the most revenue and each one's share of all revenue."""
    total = _total_revenue(lines)
    per = lines.filter(F.col("customer_location").isNotNull()).groupBy("customer_location") \
        .agg(F.sum("final_price").alias("revenue"))
    top = per.orderBy(F.col("revenue").desc(), F.col("customer_location").asc()).limit(k)
    w = Window.orderBy(F.col("revenue").desc(), F.col("customer_location").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "customer_location", "revenue",
                      pct(F.col("revenue"), total).alias("share_of_total_pct"))


def payment_mix(lines: DataFrame) -> DataFrame:
    """Revenue, share of all revenue and mean discount per payment mode."""
    total = _total_revenue(lines)
    return lines.filter(F.col("payment_mode").isNotNull()).groupBy("payment_mode").agg(
        F.sum("final_price").alias("revenue"), exact_mean("discount_pct").alias("avg_discount_pct")) \
        .select("payment_mode", "revenue", pct(F.col("revenue"), total).alias("share_pct"), "avg_discount_pct")


def weekday_revenue(lines: DataFrame) -> DataFrame:
    """Revenue per weekday (1 = Monday .. 7 = Sunday) with weekends marked."""
    d = F.col("sale_date")
    return lines.groupBy((F.weekday(d) + 1).cast("int").alias("weekday_index"),
                         F.date_format(d, "EEEE").alias("weekday_name")) \
        .agg(F.sum("final_price").alias("revenue")) \
        .withColumn("is_weekend", F.col("weekday_index") >= 6)


def weekend_premium(weekdays: DataFrame) -> DataFrame:
    """How much an average weekend day's total exceeds an average weekday's total, in percent."""
    rev = F.col("revenue")
    out = weekdays.agg(exact_mean(F.when(F.col("is_weekend"), rev)).alias("weekend_mean"),
                       exact_mean(F.when(~F.col("is_weekend"), rev)).alias("weekday_mean"))
    prem = F.when(F.col("weekday_mean") != 0,
                  F.lit(100.0) * (F.col("weekend_mean") / F.col("weekday_mean") - F.lit(1.0)))
    return out.withColumn("premium_pct", prem)


def revenue_vs_gold_rate(lines: DataFrame) -> DataFrame:
    """Monthly revenue of all lines beside the mean rate applied on gold lines."""
    return lines.groupBy("sale_month").agg(
        F.sum("final_price").alias("revenue"),
        exact_mean(F.when(F.col("metal") == "Gold", F.col("metal_rate_per_gram"))).alias("avg_gold_rate"))


def customer_type_mix(lines: DataFrame, types: Sequence[str] = CUSTOMER_TYPES) -> DataFrame:
    """Revenue share, distinct bills and mean discount per known customer type."""
    known = lines.filter(F.col("customer_type").isin(*types))
    total = _total_revenue(known)
    return known.groupBy("customer_type").agg(
        F.sum("final_price").alias("revenue"), F.count_distinct("transaction_id").alias("transaction_count"),
        exact_mean("discount_pct").alias("avg_discount_pct")) \
        .select("customer_type", "revenue", pct(F.col("revenue"), total).alias("revenue_share_pct"),
                "transaction_count", "avg_discount_pct")


def revenue_matrix(lines: DataFrame) -> DataFrame:
    """Year-by-month revenue grid in lakhs; NULL for a month without lines."""
    cells = lines.groupBy(F.year("sale_date").cast("int").alias("year"), F.month("sale_date").alias("month")) \
        .agg(F.sum("final_price").alias("revenue"))
    grid = cells.groupBy("year").pivot("month", list(range(1, 13))).agg(F.first("revenue"))
    return grid.select("year", *[(F.col(str(m)).cast("double") / F.lit(100000.0)).alias(f"m{m:02d}")
                                 for m in range(1, 13)])


def revenue_extremes(lines: DataFrame) -> DataFrame:
    """The (year, month) cells with the highest and lowest revenue, ties included."""
    cells = lines.groupBy(F.year("sale_date").cast("int").alias("year"), F.month("sale_date").cast("int")
                          .alias("month")).agg(F.sum("final_price").alias("revenue"))
    hi = cells.select(F.max("revenue")).scalar()
    lo = cells.select(F.min("revenue")).scalar()
    return (cells.filter(F.col("revenue") == hi).select(F.lit("highest").alias("kind"), "year", "month", "revenue")
            .unionByName(cells.filter(F.col("revenue") == lo)
                         .select(F.lit("lowest").alias("kind"), "year", "month", "revenue")))


def top_items(lines: DataFrame, k: int = 10, by: Sequence[str] = ("store_id",)) -> DataFrame:
    """The ``k`` SKUs with the most revenue per group, with units sold."""
    per = lines.groupBy(*by, "item_id").agg(F.sum("final_price").alias("revenue"), F.sum("quantity").alias("units"))
    w = Window.partitionBy(*by).orderBy(F.col("revenue").desc(), F.col("item_id").asc())
    return per.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k) \
        .select(*by, F.col("rank").cast("int"), "item_id", "revenue", "units")


def approx_distinct_customers(lines: DataFrame, rsd: float = 0.01, by: Sequence[str] = ("store_id",)) -> DataFrame:
    """HyperLogLog++ estimate of distinct buyers per group and month, with exact line counts.

    Each partial aggregate is a fixed-size sketch, so memory does not grow
    with the number of customers; at ``rsd`` 0.01 small counts are exact.
    """
    return lines.groupBy(*by, "sale_month").agg(
        F.approx_count_distinct("customer_id", rsd).alias("approx_customers"),
        F.count(F.lit(1)).alias("lines"))


def approx_discount_quantiles(lines: DataFrame, accuracy: int = 1000, types: Sequence[str] = CUSTOMER_TYPES,
                              by: Sequence[str] = ("store_id",)) -> DataFrame:
    """Approximate quartiles and 90th percentile of line discount per group and customer type.

    ``percentile_approx`` keeps a bounded summary per group (rank error at
    most n / ``accuracy``) and returns values that occur in the data.
    """
    q = F.percentile_approx("discount_pct", [0.25, 0.5, 0.75, 0.9], accuracy)
    out = lines.filter(F.col("customer_type").isin(*types)).groupBy(*by, "customer_type") \
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select(*by, "customer_type", "n", *[F.col("_q")[i].cast("decimal(5,2)").alias(name)
                                                    for i, name in enumerate(("p25", "p50", "p75", "p90"))])


def items_bought_together(lines: DataFrame) -> DataFrame:
    """Every pair of SKUs that share a bill, with confidence both ways and lift over chance.

    A SKU counts once per bill. A bill holds a handful of lines, so its pairs are made from
    its own set of SKUs, without joining the lines to themselves.
    """
    checkpoint_root(lines.sparkSession)
    bills = (lines.where("transaction_id is not null").groupBy("transaction_id")
             .agg(F.sort_array(F.collect_set("item_id")).alias("items")).select("items").checkpoint())
    single = bills.select(F.explode("items").alias("item")).groupBy("item").agg(F.count("*").alias("n"))
    pairs = (bills.select("items", F.posexplode("items").alias("i", "item_a"))
             .select("item_a", F.explode(F.expr("slice(items, i + 2, size(items))")).alias("item_b"))
             .groupBy("item_a", "item_b").agg(F.count("*").alias("bills")))
    both, a, b = (F.col(c).cast("double") for c in ("bills", "na", "nb"))
    return (pairs.join(single.toDF("item_a", "na"), "item_a").join(single.toDF("item_b", "nb"), "item_b")
            .select("item_a", "item_b", "bills", (both / a).alias("confidence_a_b"), (both / b).alias("confidence_b_a"),
                    (both * F.lit(float(bills.count())) / (a * b)).alias("lift")))
