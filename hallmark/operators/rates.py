"""Board metal rates: day-on-day change, monthly means and the as-of lookup for bill lines.

The rate table has one row per day and series, so its size is fixed by the
calendar; windows per series over it stay small however many lines exist.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hallmark.functions.columns import exact_mean, pct

# Board series used to price each metal: gold lines at 22K, silver lines at 999.
LINE_SERIES = {"Gold": "22K", "Silver": "999"}
# Gold 22K as a fraction of 24K.
GOLD_22K_FACTOR = 0.9166


def daily_rate_change(rates: DataFrame) -> DataFrame:
    """Each day's rate beside the previous published day's rate of the same series."""
    w = Window.partitionBy("metal", "purity").orderBy("rate_date")
    out = rates.withColumn("prev_rate_date", F.lag("rate_date").over(w)) \
        .withColumn("prev_rate", F.lag("rate_per_gram").over(w))
    return out.select("rate_date", "metal", "purity", "rate_per_gram", "prev_rate_date", "prev_rate",
                      pct(F.col("rate_per_gram") - F.col("prev_rate"), F.col("prev_rate")).alias("change_pct"))


def monthly_rates(rates: DataFrame, factor: float = GOLD_22K_FACTOR) -> DataFrame:
    """Monthly mean gold 24K, gold 22K and silver rates, and the 22K rate implied by 24K."""
    m, p, r = F.col("metal"), F.col("purity"), F.col("rate_per_gram")
    out = rates.groupBy(F.year("rate_date").cast("int").alias("year"), F.month("rate_date").cast("int").alias("month")) \
        .agg(exact_mean(F.when((m == "Gold") & (p == "24K"), r)).alias("gold_rate_24k"),
             exact_mean(F.when((m == "Gold") & (p == "22K"), r)).alias("gold_rate_22k"),
             exact_mean(F.when((m == "Silver") & (p == "999"), r)).alias("silver_rate"),
             F.count_distinct("rate_date").alias("days"))
    return out.select("year", "month", "gold_rate_24k", "gold_rate_22k", "silver_rate",
                      (F.lit(factor) * F.col("gold_rate_24k")).alias("implied_22k"), "days")


def rate_calendar(rates: DataFrame, last_day) -> DataFrame:
    """For every day of each line series, the latest published day on or before it.

    Days run from the series' first publication to ``last_day`` (a Column
    or date), so the as-of lookup becomes an equi-join on the day.
    """
    series = F.create_map(*[x for metal, purity in LINE_SERIES.items() for x in (F.lit(metal), F.lit(purity))])
    used = rates.filter(series[F.col("metal")] == F.col("purity"))
    bounds = used.groupBy("metal", "purity").agg(F.min("rate_date").alias("_first"), F.max("rate_date").alias("_last"))
    days = bounds.select("metal", "purity", F.explode(F.sequence(F.col("_first"), F.greatest(F.col("_last"), last_day)))
                         .alias("day"))
    joined = days.join(used.select("metal", "purity", F.col("rate_date").alias("day"),
                                   F.col("rate_date").alias("_pub"), "rate_per_gram"),
                       ["metal", "purity", "day"], "left")
    w = Window.partitionBy("metal", "purity").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return joined.select("metal", "day", F.last("_pub", ignorenulls=True).over(w).alias("rate_date_used"),
                         F.last("rate_per_gram", ignorenulls=True).over(w).alias("published_rate"))


def line_rate_audit(lines: DataFrame, rates: DataFrame) -> DataFrame:
    """Each line's applied rate against the board rate of the latest published day on or before its sale."""
    last_sale = lines.select(F.max("sale_date")).scalar()
    # One row for each metal and day, however many lines were sold.
    cal = F.broadcast(rate_calendar(rates, last_sale))
    out = lines.join(cal, (lines.metal == cal.metal) & (lines.sale_date == cal.day), "left") \
        .select(lines.line_id, lines.metal, lines.sale_date, lines.metal_rate_per_gram, cal.rate_date_used,
                cal.published_rate)
    return out.withColumn("rate_gap_pct", pct(F.col("metal_rate_per_gram") - F.col("published_rate"),
                                              F.col("published_rate")))
