"""Customer segmentation (RFM), new versus returning buyers and coverage.

Scores need each customer's rank among all customers. Those ranks are
computed with :mod:`hallmark.operators.ranking` (range parts plus
offsets), never with a window over the whole customer table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hallmark.functions.columns import canonical_customer_type
from hallmark.operators.ranking import global_min_rank, global_positions
from hallmark.session import checkpoint_root

SEGMENTS = ("Champions", "Loyal", "At Risk", "Lost", "Others")


def rfm_metrics(lines: DataFrame, as_of: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    """Last purchase, distinct bills, total spend and days since the last purchase per buyer."""
    return (lines.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.max("sale_date").alias("last_purchase_date"), F.count_distinct("transaction_id").alias("frequency"),
        F.sum("final_price").alias("monetary"))
        .withColumn("recency", F.datediff(F.lit(as_of), F.col("last_purchase_date")).cast("int")))


def quintile_bucket(r: Column, n: Column, q: int = 5) -> Column:
    """Bucket of 1-based rank ``r`` among ``n``: ``max(1, ceil(q (r - 1) / (n - 1)))``, exact.

    This reproduces pandas ``qcut`` on ranks for every table size, which
    ``ntile`` does not; one row scores 1.
    """
    a = (F.lit(q) * (r - 1)).cast("long")
    b = (n - 1).cast("long")
    rem = F.pmod(a, b)
    ceil = ((a - rem) / b).cast("long") + F.when(rem != 0, F.lit(1)).otherwise(F.lit(0))
    return F.when(n <= 1, F.lit(1)).otherwise(F.greatest(F.lit(1), ceil)).cast("int")


def rfm_scores(metrics: DataFrame) -> DataFrame:
    """Recency, frequency and monetary scores 1-5.

    Recency uses the shared lowest rank of equal values (so equal recency
    scores equal, recent buyers score 5); frequency and monetary use
    positions with ties split by ``customer_id``.
    """
    checkpoint_root(metrics.sparkSession)
    metrics = metrics.checkpoint(eager=True)
    n = metrics.select(F.count(F.lit(1))).scalar()
    ranked = global_min_rank(metrics, "recency", rank_col="_r_rank")
    ranked = global_positions(ranked, [F.col("frequency").asc(), F.col("customer_id").asc()],
                              position_col="_f_pos")
    ranked = global_positions(ranked, [F.col("monetary").asc(), F.col("customer_id").asc()],
                              position_col="_m_pos")
    return ranked.select(
        "customer_id", "recency", "frequency", "monetary",
        (F.lit(6) - quintile_bucket(F.col("_r_rank"), n)).cast("int").alias("r_score"),
        quintile_bucket(F.col("_f_pos"), n).alias("f_score"),
        quintile_bucket(F.col("_m_pos"), n).alias("m_score"))


def rfm_segments(scores: DataFrame) -> DataFrame:
    """First matching rule wins: Champions, Loyal, At Risk, Lost, else Others."""
    r, f, m = F.col("r_score"), F.col("f_score"), F.col("m_score")
    seg = (F.when((r >= 4) & (f >= 4) & (m >= 4), "Champions")
           .when((r >= 3) & (f >= 3), "Loyal")
           .when((r <= 2) & (f >= 3), "At Risk")
           .when((r <= 2) & (f <= 2), "Lost")
           .otherwise("Others"))
    return scores.select("customer_id", "r_score", "f_score", "m_score", "frequency", "monetary",
                         seg.alias("segment"))


def rfm_segment_summary(segments: DataFrame) -> DataFrame:
    """Customers, share of customers, mean and total spend per non-empty segment."""
    total = segments.select(F.count(F.lit(1))).scalar()
    return segments.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"),
        (F.sum("monetary").cast("double") / F.count(F.lit(1)).cast("double")).alias("avg_monetary"),
        F.sum("monetary").cast("decimal(28,2)").alias("total_monetary")) \
        .withColumn("customer_pct", F.lit(100.0) * F.col("customers").cast("double") / total.cast("double")) \
        .select("segment", "customers", "customer_pct", "avg_monetary", "total_monetary")


def rfm_business_impact(segments: DataFrame, recovery_rate: float = 0.5) -> DataFrame:
    """Champions' revenue and share, At Risk revenue and the part that could be recovered."""
    zero = F.lit(0).cast("decimal(28,2)")
    seg, money = F.col("segment"), F.col("monetary")
    out = segments.agg(
        F.coalesce(F.sum(F.when(seg == "Champions", money)), zero).alias("champions_revenue"),
        F.coalesce(F.sum(money), zero).alias("_all"),
        F.coalesce(F.sum(F.when(seg == "At Risk", money)), zero).alias("at_risk_revenue"))
    share = F.when(F.col("_all") != 0, F.lit(100.0) * F.col("champions_revenue").cast("double")
                   / F.col("_all").cast("double")).otherwise(F.lit(0.0))
    return out.select(F.col("champions_revenue").cast("decimal(28,2)"), share.alias("champions_share_pct"),
                      F.col("at_risk_revenue").cast("decimal(28,2)"),
                      (F.lit(recovery_rate) * F.col("at_risk_revenue").cast("double")).alias("recoverable"))


def first_purchase_month(lines: DataFrame) -> DataFrame:
    """Each buyer's first purchase month over all stores."""
    return lines.filter(F.col("customer_id").isNotNull()).groupBy("customer_id") \
        .agg(F.min("sale_month").alias("first_month"))


def new_repeat_customers(lines: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Buying customers per month (and ``by``) split into first-time and returning.

    Customer-month pairs are de-duplicated first, so a customer who buys
    every day in every store adds one row per store and month, not per line.
    """
    pairs = (lines.filter(F.col("customer_id").isNotNull())
             .select(*by, "sale_month", "customer_id").distinct())
    joined = pairs.join(first_purchase_month(lines), "customer_id")
    out = joined.groupBy(*by, "sale_month").agg(
        F.count(F.lit(1)).alias("unique_customers"),
        F.count(F.when(F.col("first_month") == F.col("sale_month"), 1)).alias("new_customers"))
    return out.withColumn("repeat_customers", F.col("unique_customers") - F.col("new_customers"))


def customer_coverage(master: DataFrame, lines: DataFrame) -> DataFrame:
    """Registered customers, buyers, registered buyers, non-buyers and anonymous lines."""
    registered = master.select("customer_id").filter(F.col("customer_id").isNotNull()).distinct()
    buyers = lines.filter(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    n_reg = registered.select(F.count(F.lit(1))).scalar()
    n_both = registered.join(buyers, "customer_id", "left_semi").select(F.count(F.lit(1))).scalar()
    n_anon = lines.select(F.count(F.when(F.col("customer_id").isNull(), 1))).scalar()
    return buyers.agg(F.count(F.lit(1)).alias("buyers")).select(
        n_reg.alias("registered"), "buyers", n_both.alias("registered_buyers"),
        (n_reg - n_both).alias("non_buyers"), n_anon.alias("anonymous_lines"))


def segment_by_home_store(segments: DataFrame, master: DataFrame) -> DataFrame:
    """Segment counts and spend per customer's home store; unknown customers are left out."""
    home = master.select("customer_id", "home_store_id")
    return segments.join(home, "customer_id").groupBy("home_store_id", "segment").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("monetary").cast("decimal(28,2)").alias("total_monetary"))


def churn_cohorts(lines: DataFrame, last_day: dt.date, spans: Sequence[int] = (3, 6, 12)) -> DataFrame:
    """First-time buyers per month, and how many bought again within each of ``spans`` months.

    Whether a customer returned in time follows from the first two days with a purchase. Figures
    are NULL for cohorts whose span was not over by ``last_day``.
    """
    days = lines.where("customer_id is not null").select("customer_id", "sale_date").distinct()
    order = Window.partitionBy("customer_id").orderBy("sale_date")
    first = (days.withColumn("n", F.row_number().over(order)).where("n <= 2").groupBy("customer_id")
             .agg(F.min("sale_date").alias("first"), F.max(F.when(F.col("n") == 2, F.col("sale_date"))).alias("second")))
    cohorts = first.groupBy(F.trunc("first", "month").alias("cohort_month")).agg(
        F.count("*").alias("new_customers"),
        *(F.count_if(F.col("second") <= F.add_months("first", m)).alias(f"_{m}") for m in spans))
    seen = {m: F.when(F.add_months(F.last_day("cohort_month"), m) <= F.lit(last_day), F.col(f"_{m}")) for m in spans}
    return cohorts.select("cohort_month", "new_customers", *(seen[m].alias(f"returned_{m}m") for m in spans),
                          *((F.lit(100.0) * seen[m] / F.col("new_customers")).alias(f"return_pct_{m}m") for m in spans))


def customer_profiles(customers: DataFrame, lines: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Each registered customer with purchase history and the category, metal and payment mode most was spent on.

    Equal spending is decided by the first value in code-point order. Customers without lines
    keep a row with no bills.
    """
    lines = lines.where("customer_id is not null")
    history = lines.groupBy("customer_id", "transaction_id").agg(
        F.min("sale_date").alias("first"), F.max("sale_date").alias("last"), F.sum("final_price").alias("spend"))
    history = history.groupBy("customer_id").agg(
        F.min("first").alias("first_purchase"), F.max("last").alias("last_purchase"),
        F.count("transaction_id").alias("bills"), F.sum("spend").alias("spend"))
    parts = (lines.groupBy("customer_id", "item_id", "metal", "payment_mode").agg(F.sum("final_price").alias("spend"))
             .join(catalogue.select("item_id", F.col("item_category").alias("category")), "item_id", "left")
             .withColumn("category", F.coalesce("category", F.lit("Other"))))
    kinds = ("category", "metal", "payment_mode")
    spent = (parts.select("customer_id", "spend", F.explode(F.create_map(*(x for k in kinds for x in (F.lit(k), F.col(k)))))
                          .alias("kind", "value")).where("value is not null")
             .groupBy("customer_id", "kind", "value").agg(F.sum("spend").alias("spend")))
    most = spent.groupBy("customer_id").agg(*(
        F.min(F.when(F.col("kind") == k, F.struct((-F.col("spend")).alias("less"), "value"))).value.alias(f"preferred_{k}")
        for k in kinds))
    return (customers.select("customer_id", canonical_customer_type("customer_type").alias("customer_type"), "town")
            .join(history, "customer_id", "left").join(most, "customer_id", "left")
            .select("customer_id", "customer_type", "town", "first_purchase", "last_purchase",
                    F.coalesce("bills", F.lit(0)).cast("long").alias("bills"),
                    F.coalesce("spend", F.lit(0)).cast("decimal(28,2)").alias("spend"),
                    *(f"preferred_{k}" for k in kinds)))


def reach_summaries(lines: DataFrame, by: Sequence[str] = ("store_id",), lg_size: int = 14) -> DataFrame:
    """One small summary per ``by`` key and month: its lines and a sketch of its different customers (16 KB at most)."""
    return lines.groupBy(*by, "sale_month").agg(F.count("*").alias("lines"), F.hll_sketch_agg("customer_id", lg_size).alias("customers"))


def customer_reach(summaries: DataFrame, start: dt.date = dt.date(2022, 1, 1), months: int = 36,
                   by: Sequence[str] = ("store_id",)) -> DataFrame:
    """Lines and different customers of every span of months, per ``by`` key and for all together (keys NULL).

    Reads only :func:`reach_summaries`. From each first month on, sketches are united month by month, so each
    span costs one union. United sketches estimate from what they hold alone: neither repeated
    purchases nor the order of lines matter. The estimate's standard error is below one percent.
    """
    whole = summaries.groupBy("sale_month").agg(F.sum("lines").alias("lines"), F.hll_union_agg("customers").alias("customers"))
    for c in by:
        whole = whole.withColumn(c, F.lit(None).cast(summaries.schema[c].dataType))
    number = F.months_between("sale_month", F.lit(start)).cast("int")
    keyed = summaries.unionByName(whole).groupBy(*by).agg(F.map_from_entries(F.collect_list(
        F.struct(number.alias("n"), F.struct("lines", "customers").alias("s")))).alias("held"))
    spans = keyed.select(*by, "held", F.explode(F.sequence(F.lit(0), F.lit(months - 1))).alias("first")).withColumn("spans", F.expr(f"""
        aggregate(sequence(first, {months - 1}),
            named_struct('lines', 0L, 'seen', cast(null as binary), 'out', cast(array() as array<struct<lines: bigint, seen: binary>>)),
            (a, n) -> named_struct('lines', a.lines + coalesce(held[n].lines, 0L),
                                   'seen', coalesce(hll_union(a.seen, held[n].customers), a.seen, held[n].customers),
                                   'out', array_append(a.out, named_struct('lines', a.lines, 'seen', a.seen))),
            a -> slice(array_append(a.out, named_struct('lines', a.lines, 'seen', a.seen)), 2, {months}))"""))
    return spans.select(*by, "first", F.posexplode("spans").alias("more", "span")).select(
        *by, F.add_months(F.lit(start), F.col("first")).alias("from_month"),
        F.add_months(F.lit(start), F.col("first") + F.col("more")).alias("to_month"), F.col("span.lines").alias("lines"),
        F.coalesce(F.hll_sketch_estimate(F.hll_union("span.seen", "span.seen")), F.lit(0)).alias("approx_customers"))
