"""What goods cost to buy: first-in-first-out margins, stock at purchase cost and days without stock.

Pieces of a SKU in a store are numbered in the order they came in and in the order they were
sold, so piece n sold is piece n received. Receipts and sales are then ranges on one number line, and
sorting both together finds the receipt that each sale ends in. That takes one sort per store and SKU,
whereas a join of overlapping ranges would pair every sale with every receipt.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hallmark.functions.columns import ratio, snap_whole
from hallmark.operators.ingest import latest_by

KEYS = ("store_id", "item_id")


def current_receipts(receipts: DataFrame) -> DataFrame:
    """The latest version of every delivery, without those that brought nothing."""
    return latest_by(receipts, ["receipt_id"], "recorded_at").where("pieces >= 1")


def sales_margins(lines: DataFrame, receipts: DataFrame, by: Sequence[str] = KEYS) -> DataFrame:
    """Purchase cost of every sales line, first in, first out: (*by, line_id, quantity, costed_pieces, purchase_cost, gross_margin).

    A piece may have been sold before it was recorded as received. Pieces sold beyond all that were received have no cost;
    a line with such pieces has no margin. ``lines`` needs ``sale_date``, ``quantity`` and ``final_price``.
    """
    arrival = Window.partitionBy(*by).orderBy("received_on", "receipt_id")
    came = receipts.select(*by, (F.sum("pieces").over(arrival) - F.col("pieces")).alias("at"), F.struct(
        (F.sum("pieces").over(arrival) - F.col("pieces")).alias("first"), "pieces",
        (F.sum("cost_amount").over(arrival) - F.col("cost_amount")).cast("decimal(28,2)").alias("before"), "cost_amount").alias("lot"))
    sale = Window.partitionBy(*by).orderBy("sale_date", "line_id")
    went = lines.select(*by, F.sum("quantity").over(sale).alias("at"), F.struct("line_id", "quantity", "final_price").alias("line"))
    both = came.unionByName(went, allowMissingColumns=True)
    # The lot that the last piece of a line comes from is the last one that starts before it.
    order = Window.partitionBy(*by).orderBy("at", F.col("line").isNull())
    lot = F.last("lot", ignorenulls=True).over(order)
    ends = both.withColumn("lot", lot).where("line is not null").withColumn("taken", F.least(F.col("at") - F.col("lot.first"), F.col("lot.pieces")))
    ends = ends.select(*by, "line.*", "at", F.coalesce(F.col("lot.first") + F.col("taken"), F.lit(0)).alias("costed"),
                       F.coalesce("lot.before", F.lit(0)).cast("decimal(28,2)").alias("whole"),
                       F.coalesce(F.col("lot.cost_amount").cast("double") * F.col("taken") / F.col("lot.pieces"), F.lit(0.0)).alias("part"))
    before = Window.partitionBy(*by).orderBy("at")
    since = {c: F.col(c) - F.coalesce(F.lag(c).over(before), F.lit(0)) for c in ("costed", "whole", "part")}
    out = ends.select(*by, "line_id", "quantity", "final_price", since["costed"].cast("long").alias("costed_pieces"),
                      (since["whole"].cast("double") + since["part"]).alias("purchase_cost"))
    out = out.withColumn("purchase_cost", F.when(F.col("costed_pieces") > 0, F.col("purchase_cost")).otherwise(0.0))
    margin = F.when(F.col("costed_pieces") == F.col("quantity"), F.col("final_price").cast("double") - F.col("purchase_cost"))
    return out.select(*by, "line_id", "quantity", "costed_pieces", "purchase_cost", margin.alias("gross_margin"))


def stock_at_purchase_cost(position: DataFrame, margins: DataFrame, receipts: DataFrame, as_of: dt.date = dt.date(2024, 12, 31),
                           years: float = 3.0, order_cost: float = 500.0, holding_rate: float = 0.25, by: Sequence[str] = KEYS) -> DataFrame:
    """Stock value, turnover and economic order quantity at what the pieces in stock cost to buy.

    As the oldest pieces are sold first, those in stock are the last ones received; a SKU without stock is priced at its
    last piece. The order quantity is sqrt(2 x yearly pieces x order cost / yearly holding cost), rounded down.
    """
    latest = Window.partitionBy(*by).orderBy(F.desc("received_on"), F.desc("receipt_id"))
    lots = receipts.where(F.col("received_on") <= F.lit(as_of)).select(
        *by, "pieces", "cost_amount", (F.sum("pieces").over(latest) - F.col("pieces")).alias("later"))
    stock = position.select(*by, "monthly_sales", F.col("pieces").alias("held"))
    taken = F.least(F.col("pieces"), F.greatest("held", F.lit(1)) - F.col("later"))
    cost = lots.join(stock, list(by)).withColumn("taken", taken).where("taken > 0").groupBy(*by).agg(
        (F.sum(F.col("cost_amount").cast("double") * F.col("taken") / F.col("pieces")) / F.sum("taken")).alias("unit_cost"))
    sold = margins.groupBy(*by).agg((F.sum("purchase_cost") / years).alias("annual_cost"))
    eoq = F.sqrt(24 * F.col("monthly_sales") * order_cost / (holding_rate * F.col("unit_cost")))
    return (stock.join(cost, list(by), "left").join(sold, list(by), "left")
            .withColumn("stock_cost", F.col("held") * F.col("unit_cost")).fillna(0.0, ["annual_cost"])
            .select(*by, F.col("held").alias("pieces"), "unit_cost", "stock_cost", "annual_cost",
                    ratio(F.col("annual_cost"), F.col("stock_cost")).alias("turnover"),
                    F.when(F.col("unit_cost") > 0, F.floor(snap_whole(eoq)).cast("long")).alias("eoq")))


def stockout_losses(counts: DataFrame, lines: DataFrame, receipts: DataFrame, end: dt.date = dt.date(2024, 12, 31),
                    by: Sequence[str] = KEYS) -> DataFrame:
    """Days that each store was sold out of each SKU since its first count, and the revenue this cost.

    Stock starts from each count and moves with what was received and sold after it. It only changes on days with
    an event, so the days between two events are counted at once. A day with a sale is not one without stock. Revenue is lost at
    the rate of the days with stock; it is NULL where there was none on any day.
    """
    after = F.date_add("count_date", 1)
    known = counts.where(F.col("current_stock_pcs").isNotNull() & (F.col("count_date") < F.lit(end)))
    rows = (known.select(*by, after.alias("day"), F.greatest("current_stock_pcs", F.lit(0)).alias("counted"))
            .unionByName(receipts.select(*by, F.col("received_on").alias("day"), F.col("pieces").alias("received")), allowMissingColumns=True)
            .unionByName(lines.select(*by, F.col("sale_date").alias("day"), F.col("quantity").alias("sold"), F.col("final_price").alias("revenue")),
                         allowMissingColumns=True))
    days = rows.where(F.col("day") <= F.lit(end)).groupBy(*by, "day").agg(
        F.max("counted").alias("counted"), *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("received", "sold", "revenue")))
    order = Window.partitionBy(*by).orderBy("day")
    days = days.withColumns({"count_no": F.count("counted").over(order), "next": F.coalesce(F.lead("day").over(order), F.date_add(F.lit(end), 1))})
    since = Window.partitionBy(*by, "count_no").orderBy("day")
    stock = F.sum(F.coalesce("counted", F.lit(0)) + F.col("received") - F.col("sold")).over(since)
    idle = F.datediff("next", "day") - F.when(F.col("sold") > 0, 1).otherwise(0)
    totals = days.where("count_no > 0").withColumn("out", F.when(stock <= 0, idle).otherwise(0)).groupBy(*by).agg(
        F.datediff(F.date_add(F.lit(end), 1), F.min("day")).cast("long").alias("days"), F.sum("out").cast("long").alias("stockout_days"),
        F.sum("revenue").cast("decimal(28,2)").alias("revenue"))
    lost = ratio(F.col("stockout_days") * F.col("revenue").cast("double"), F.col("days") - F.col("stockout_days"))
    return totals.select(*by, "days", "stockout_days", "revenue", lost.alias("lost_revenue"))
