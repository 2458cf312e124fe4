"""Inventory control: velocity, stock position, ABC classes, blocked capital,
turnover, reorder points and EOQ, per store (or any ``by`` keys).

Per-item work is grouped by ``(*by, item_id)``; per-store windows order at
most one row per counted SKU, a number bounded by the catalogue, not by
the sales volume.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hallmark.functions.columns import ceil_div, ceil_snapped, pct, ratio
from hallmark.operators.ranking import top_k_per_group

BY = ("store_id",)
# Stock statuses in display order.
STATUS_ORDER = ("Critical", "Low", "Normal", "Excess", "Dead Stock")
ACTIVE = ("Critical", "Low", "Normal")
BLOCKED = ("Excess", "Dead Stock")
# Months of cover separating Critical | Low | Normal | Excess | Dead Stock.
COVER_CUTOFFS = (0.5, 1, 3, 6)
REV = "decimal(28,2)"


def _dec(x) -> F.Column:
    return F.lit(Decimal(str(x)))


def item_velocity(lines: DataFrame, by: Sequence[str] = BY, months: int = 36) -> DataFrame:
    """Units, revenue, last sale and average monthly units per (``by``, SKU).

    ``months`` is the span of the sales history (36 for 2022-2024), whatever
    months an item actually sold in.
    """
    keys = [*by, "item_id"]
    return (lines.groupBy(*keys).agg(
        F.sum("quantity").alias("units_sold"),
        F.sum("final_price").alias("revenue"),
        F.max("sale_date").alias("last_sale_date"),
    ).withColumn("monthly_sales", F.col("units_sold").cast("double") / F.lit(float(months))))


def stock_position(counts: DataFrame, velocity: DataFrame, catalogue: DataFrame,
                   as_of: dt.date = dt.date(2024, 12, 31), months: int = 36,
                   cutoffs: Sequence[float] = COVER_CUTOFFS, by: Sequence[str] = BY) -> DataFrame:
    """Stock on hand at ``as_of`` with value, sales velocity, months of cover and status.

    ``counts`` are current counts (one per store, SKU and count date).
    Pieces that are NULL or negative read as 0. Status compares cover with
    ``cutoffs`` exactly (``pieces * months < c * units``); an item that did
    not sell is Dead Stock.
    """
    keys = [*by, "item_id"]
    stock = (counts.filter(F.col("count_date") == F.lit(as_of))
             .select(*keys,
                     F.greatest(F.coalesce("current_stock_pcs", F.lit(0)), F.lit(0)).cast("long").alias("pieces"),
                     "total_stock_weight", "current_rate"))
    stock = stock.withColumn(
        "stock_value",
        F.when((F.col("pieces") == 0) | F.col("total_stock_weight").isNull(), F.lit(0).cast("decimal(18,2)"))
        .otherwise(F.round(F.col("total_stock_weight") * F.col("current_rate"), 2).cast("decimal(18,2)")))
    cat = catalogue.select("item_id", "metal", F.coalesce("item_category", F.lit("Other")).alias("item_category"),
                           "supplier_lead_days")
    vel = velocity.select(*keys, "units_sold", "revenue")
    out = (stock.join(vel, keys, "left").join(cat, "item_id", "left")
           .withColumn("units_sold", F.coalesce("units_sold", F.lit(0)).cast("long"))
           .withColumn("revenue", F.coalesce("revenue", F.lit(0)).cast(REV))
           .withColumn("monthly_sales", F.col("units_sold").cast("double") / F.lit(float(months))))
    units, pieces = F.col("units_sold"), F.col("pieces") * F.lit(months)
    c1, c2, c3, c4 = (_dec(c) for c in cutoffs)
    status = (F.when(units == 0, "Dead Stock")
              .when(pieces < c1 * units, "Critical")
              .when(pieces < c2 * units, "Low")
              .when(pieces < c3 * units, "Normal")
              .when(pieces < c4 * units, "Excess")
              .otherwise("Dead Stock"))
    out = out.withColumn("months_of_stock", ratio(F.col("pieces"), F.col("monthly_sales"))) \
        .withColumn("stock_status", status)
    return out.select(*keys, "metal", "item_category", "supplier_lead_days", "pieces", "stock_value",
                      "units_sold", "revenue", "monthly_sales", "months_of_stock", "stock_status")


def reorder_levels(position: DataFrame, months: int = 36, by: Sequence[str] = BY) -> DataFrame:
    """Reorder level = ceil(monthly sales); quantity = ceil(2.5 x monthly sales), exact in integers."""
    units = F.col("units_sold")
    return position.select(*by, "item_id", "monthly_sales",
                           ceil_div(units, months).alias("reorder_level"),
                           ceil_div(units * 5, months * 2).alias("reorder_quantity"))


def reorder_points(position: DataFrame, z: float = 1.65, cv: float = 0.3, days_per_month: int = 30,
                   by: Sequence[str] = BY) -> DataFrame:
    """Safety stock ``ceil(z x sales x cv x sqrt(lead / 30))`` and the lead-time reorder point.

    ``cv`` stands in for the measured variation of monthly demand. The
    reorder point adds the already rounded safety stock. Values within 1e-9
    of a whole number count as that number before rounding up.
    """
    ms, lead = F.col("monthly_sales"), F.col("supplier_lead_days").cast("double")
    safety = ceil_snapped(F.lit(z) * ms * F.lit(cv) * F.sqrt(lead / F.lit(float(days_per_month))))
    out = position.select(*by, "item_id", "monthly_sales", "supplier_lead_days").withColumn("safety_stock", safety)
    rop = ceil_snapped(ms / F.lit(float(days_per_month)) * lead + F.col("safety_stock").cast("double"))
    return out.withColumn("lead_time_reorder_point", rop)


def abc_classify(position: DataFrame, value: str = "revenue", cutoffs: Sequence[float] = (80, 95),
                 by: Sequence[str] = BY) -> DataFrame:
    """A / B / C by cumulative share of ``value`` within each ``by`` group.

    Order: value descending, then ``item_id``. The cumulative sum includes
    the row itself, so the item that crosses the first cutoff is B. Classes
    are decided exactly in decimals: A when ``100 x cum <= cut_a x total``.
    """
    order = Window.partitionBy(*by).orderBy(F.col(value).desc(), F.col("item_id").asc())
    whole = Window.partitionBy(*by)
    a, b = (_dec(c) for c in cutoffs)
    out = (position.select(*by, "item_id", F.col(value).alias("revenue"))
           .withColumn("position", F.row_number().over(order).cast("long"))
           .withColumn("cumulative_revenue",
                       F.sum("revenue").over(order.rowsBetween(Window.unboundedPreceding, 0)))
           .withColumn("_total", F.sum("revenue").over(whole)))
    cum100, total = F.col("cumulative_revenue") * F.lit(100), F.col("_total")
    return out.select(
        *by, "item_id", "revenue", "position",
        pct(F.col("revenue"), total).alias("revenue_contribution"),
        F.col("cumulative_revenue").cast("decimal(38,2)").alias("cumulative_revenue"),
        pct(F.col("cumulative_revenue"), total).alias("cumulative_pct"),
        F.when(cum100 <= a * total, "A").when(cum100 <= b * total, "B").otherwise("C").alias("abc_category"),
    )


def abc_summary(abc: DataFrame, position: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Per class: items, revenue, stock value and their shares of the group."""
    keys = [*by, "item_id"]
    joined = abc.join(position.select(*keys, "stock_value"), keys)
    per_class = joined.groupBy(*by, "abc_category").agg(
        F.count(F.lit(1)).alias("item_count"),
        F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
        F.sum("stock_value").alias("stock_value"))
    store = per_class.groupBy(*by).agg(F.sum("revenue").alias("_rev"), F.sum("item_count").alias("_items"))
    return per_class.join(store, list(by)).select(
        *by, "abc_category", "item_count", "revenue", "stock_value",
        pct(F.col("revenue"), F.col("_rev")).alias("revenue_pct"),
        pct(F.col("item_count"), F.col("_items")).alias("item_pct"))


def pareto_curve(abc: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Zero-based rank, revenue in lakhs, cumulative share and class per SKU."""
    return abc.select(*by, "item_id", (F.col("position") - 1).cast("long").alias("rank0"),
                      (F.col("revenue").cast("double") / F.lit(100000.0)).alias("revenue_lakhs"),
                      "cumulative_pct", "abc_category")


def slow_stock_items(position: DataFrame, catalogue: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Dead and excess stock items with value, cover and sales."""
    names = catalogue.select("item_id", "item_name")
    return (position.filter(F.col("stock_status").isin("Dead Stock", "Excess")).join(names, "item_id", "left")
            .select(*by, "item_id", "item_name", "metal", "stock_status", "stock_value", "months_of_stock",
                    "units_sold"))


def blocked_capital(position: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Total, dead, excess and blocked stock value with shares of the total."""
    zero = F.lit(0).cast("decimal(18,2)")
    status, value = F.col("stock_status"), F.col("stock_value")
    agg = position.groupBy(*by).agg(
        F.sum("stock_value").alias("total_value"),
        F.sum(F.when(status == "Dead Stock", value).otherwise(zero)).alias("dead_value"),
        F.sum(F.when(status == "Excess", value).otherwise(zero)).alias("excess_value"))
    agg = agg.withColumn("blocked_value", (F.col("dead_value") + F.col("excess_value")).cast("decimal(28,2)"))
    total = F.col("total_value")
    return agg.select(*by, "total_value", "dead_value", "excess_value", "blocked_value",
                      pct(F.col("dead_value"), total).alias("dead_pct"),
                      pct(F.col("excess_value"), total).alias("excess_pct"),
                      pct(F.col("blocked_value"), total).alias("blocked_pct"))


def top_dead_stock(position: DataFrame, catalogue: DataFrame, k: int = 10, by: Sequence[str] = BY) -> DataFrame:
    """The ``k`` dead-stock SKUs holding the most stock value in each group."""
    dead = position.filter(F.col("stock_status") == "Dead Stock")
    top = top_k_per_group(dead, by, [F.col("stock_value").desc(), F.col("item_id").asc()], k)
    return (top.join(catalogue.select("item_id", "item_name"), "item_id", "left")
            .select(*by, "rank", "item_id", "item_name", "metal", "stock_value", "months_of_stock", "units_sold"))


def stock_status_distribution(position: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Five rows per group, one per status in display order, empty statuses included."""
    per = position.groupBy(*by, "stock_status").agg(F.count(F.lit(1)).alias("item_count"),
                                                    F.sum("stock_value").alias("stock_value"))
    groups = position.groupBy(*by).agg(F.count(F.lit(1)).alias("_items"), F.sum("stock_value").alias("_value"))
    # Every group gets the five fixed statuses: expand each group row over the literal list.
    statuses = F.array(*[F.struct(F.lit(s).alias("stock_status"), F.lit(i + 1).alias("status_order"))
                         for i, s in enumerate(STATUS_ORDER)])
    grid = groups.select(*by, "_items", "_value", F.explode(statuses).alias("_s")) \
        .select(*by, "_items", "_value", "_s.stock_status", "_s.status_order")
    out = grid.join(per, [*by, "stock_status"], "left")
    count = F.coalesce("item_count", F.lit(0)).cast("long")
    value = F.coalesce("stock_value", F.lit(0)).cast("decimal(28,2)")
    return out.select(*by, "stock_status", F.col("status_order").cast("int"), count.alias("item_count"),
                      value.alias("stock_value"), pct(count, F.col("_items")).alias("item_pct"),
                      pct(value, F.col("_value")).alias("value_pct"))


def active_vs_blocked(position: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Capital in Active (Critical, Low, Normal) and Blocked (Excess, Dead Stock) items."""
    status, value = F.col("stock_status"), F.col("stock_value")
    blocked = status.isin(*BLOCKED)
    zero = F.lit(0).cast("decimal(18,2)")
    agg = position.groupBy(*by).agg(
        F.sum(F.when(~blocked, value).otherwise(zero)).alias("active_value"),
        F.sum(F.when(blocked, value).otherwise(zero)).alias("blocked_value"),
        F.count(F.when(~blocked, 1)).alias("active_items"),
        F.count(F.when(blocked, 1)).alias("blocked_items"),
        F.sum("stock_value").alias("total_value"))
    share = pct(F.col("blocked_value"), F.col("total_value"))
    pairs = F.array(
        F.struct(F.lit("Active").alias("group_name"), F.col("active_items").alias("item_count"),
                 F.col("active_value").alias("stock_value")),
        F.struct(F.lit("Blocked").alias("group_name"), F.col("blocked_items").alias("item_count"),
                 F.col("blocked_value").alias("stock_value")))
    return agg.select(*by, F.explode(pairs).alias("_g"), share.alias("blocked_pct")).select(
        *by, "_g.group_name", F.col("_g.item_count").cast("long").alias("item_count"),
        F.col("_g.stock_value").cast("decimal(28,2)").alias("stock_value"), "blocked_pct")


def turnover_overall(lines: DataFrame, position: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Mean yearly cost of goods sold over stock value, and days in inventory.

    The mean runs over the calendar years in which the group has sales, so a
    partial year pulls it down.
    """
    yearly = lines.groupBy(*by, F.year("sale_date").alias("_y")).agg(F.sum("base_metal_value").alias("_cogs"))
    cogs = yearly.groupBy(*by).agg(
        (F.sum("_cogs").cast("double") / F.count(F.lit(1)).cast("double")).alias("cogs"))
    stock = position.groupBy(*by).agg(F.sum("stock_value").alias("stock_value"))
    out = stock.join(cogs, list(by), "left").withColumn("cogs", F.coalesce("cogs", F.lit(0.0)))
    turnover = ratio(F.col("cogs"), F.col("stock_value"))
    out = out.withColumn("turnover", turnover)
    return out.select(*by, "cogs", "stock_value", "turnover",
                      ratio(F.lit(365.0), F.col("turnover")).alias("days_in_inventory"))


def turnover_by_metal(lines: DataFrame, position: DataFrame, years: float = 3.0,
                      by: Sequence[str] = BY) -> DataFrame:
    """Annual cost of goods sold over stock value per metal; 0 when there is no stock."""
    stock = position.groupBy(*by, "metal").agg(F.sum("stock_value").alias("stock_value"))
    sales = lines.groupBy(*by, "metal").agg(F.sum("base_metal_value").alias("_cogs"))
    out = stock.join(sales, [*by, "metal"], "left")
    annual = F.coalesce(F.col("_cogs"), F.lit(0)).cast("double") / F.lit(float(years))
    out = out.withColumn("annual_cogs", annual) \
        .withColumn("turnover", F.coalesce(ratio(F.col("annual_cogs"), F.col("stock_value")), F.lit(0.0)))
    return out.select(*by, "metal", "annual_cogs", "stock_value", "turnover",
                      ratio(F.lit(365.0), F.col("turnover")).alias("days_in_inventory"))


def category_turnover(lines: DataFrame, position: DataFrame, catalogue: DataFrame, years: float = 3.0,
                      by: Sequence[str] = BY) -> DataFrame:
    """Turnover of every stocked category (stock value > 0) per group.

    A line's category is its SKU's catalogue category (NULL as 'Other').
    Categories without sales get 0; categories without stock are dropped.
    """
    cats = catalogue.select("item_id", F.coalesce("item_category", F.lit("Other")).alias("item_category"))
    stock = (position.groupBy(*by, "item_category").agg(F.sum("stock_value").alias("stock_value"))
             .filter(F.col("stock_value") > 0))
    sales = (lines.select(*by, "item_id", "base_metal_value").join(cats, "item_id", "left")
             .groupBy(*by, "item_category").agg(F.sum("base_metal_value").alias("_cogs")))
    out = stock.join(sales, [*by, "item_category"], "left")
    annual = F.coalesce(F.col("_cogs"), F.lit(0)).cast("double") / F.lit(float(years))
    return out.select(*by, "item_category", annual.alias("annual_cogs"), "stock_value") \
        .withColumn("turnover", ratio(F.col("annual_cogs"), F.col("stock_value")))


def turnover_by_category(turnover: DataFrame, k: int = 10, by: Sequence[str] = BY) -> DataFrame:
    """The ``k`` stocked categories with the highest turnover per group."""
    top = top_k_per_group(turnover, by, [F.col("turnover").desc(), F.col("item_category").asc()], k)
    return top.select(*by, "rank", "item_category", "annual_cogs", "stock_value", "turnover")


def turnover_bands(turnover: DataFrame, low: float = 1.0, good: float = 2.0, by: Sequence[str] = BY) -> DataFrame:
    """Band each stocked category: low below ``low``, medium below ``good``, else good."""
    t = F.col("turnover")
    band = F.when(t < F.lit(low), "low").when(t < F.lit(good), "medium").otherwise("good")
    return turnover.select(*by, "item_category", "turnover", band.alias("band"))


def reorder_alerts(position: DataFrame, levels: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Critical items to order now and Low items to order soon."""
    keys = [*by, "item_id"]
    urgent = position.filter(F.col("stock_status").isin("Critical", "Low"))
    urgency = F.when(F.col("stock_status") == "Critical", "order now").otherwise("order soon")
    return (urgent.join(levels.select(*keys, "reorder_quantity"), keys, "left")
            .select(*keys, "stock_status", urgency.alias("urgency"), "pieces", "reorder_quantity",
                    "supplier_lead_days", "monthly_sales"))


def eoq_reorder(abc: DataFrame, position: DataFrame, catalogue: DataFrame, k: int = 20,
                order_cost: float = 500.0, holding_rate: float = 0.25, by: Sequence[str] = BY) -> DataFrame:
    """Economic order quantity for the first ``k`` class-A items of each group.

    D = 12 x monthly sales; H = holding_rate x unit stock value; EOQ =
    sqrt(2 D S / H). Without positive D and H the configured reorder
    quantity and level stand in. ``below_reorder`` compares stock with the
    reorder point before truncation.
    """
    keys = [*by, "item_id"]
    class_a = abc.filter(F.col("abc_category") == "A")
    top = top_k_per_group(class_a, by, [F.col("position").asc()], k, rank_col="_r")
    cat = catalogue.select("item_id", F.col("reorder_quantity").alias("_cfg_qty"),
                           F.col("reorder_level").alias("_cfg_level"))
    rows = (top.select(*keys, "position").join(position.select(*keys, "pieces", "stock_value", "monthly_sales"), keys)
            .join(cat, "item_id", "left"))
    d = F.lit(12.0) * F.col("monthly_sales")
    h = F.when(F.col("pieces") != 0,
               F.lit(holding_rate) * F.col("stock_value").cast("double") / F.col("pieces").cast("double"))
    rows = rows.withColumn("annual_demand", d).withColumn("holding_cost", h)
    ok = (F.col("annual_demand") > 0) & F.coalesce(F.col("holding_cost") > 0, F.lit(False))
    e = F.sqrt(F.lit(2.0 * order_cost) * F.col("annual_demand") / F.col("holding_cost"))
    pieces = F.col("pieces")
    return rows.select(
        *keys, "position", "pieces", "annual_demand", "holding_cost",
        F.when(ok, F.floor(e)).otherwise(F.col("_cfg_qty")).cast("long").alias("eoq"),
        F.when(ok, F.floor(e / 2)).otherwise(F.col("_cfg_level")).cast("long").alias("reorder_point"),
        F.when(ok, pieces < e / 2).otherwise(pieces < F.col("_cfg_level")).alias("below_reorder"),
        (~ok).alias("used_fallback"))


def eoq_shortfall(eoq: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """How many EOQ-analysed items sit below their reorder point, out of how many."""
    return eoq.groupBy(*by).agg(F.count(F.lit(1)).alias("items"),
                                F.count(F.when(F.col("below_reorder"), 1)).alias("items_below"))


def chain_abc_classify(lines: DataFrame, catalogue: DataFrame, cutoffs: Sequence[float] = (80, 95)) -> DataFrame:
    """A / B / C of every catalogue SKU by chain-wide revenue in one global order.

    The running sum over all SKUs uses range parts and offsets (see
    :mod:`hallmark.operators.ranking`) rather than a single-task window.
    """
    from hallmark.operators.ranking import global_positions
    rev = lines.groupBy("item_id").agg(F.sum("final_price").alias("_rev"))
    items = catalogue.select("item_id").join(rev, "item_id", "left") \
        .select("item_id", F.coalesce("_rev", F.lit(0)).cast(REV).alias("revenue"))
    total = items.select(F.sum("revenue")).scalar()
    ranked = global_positions(items, [F.col("revenue").desc(), F.col("item_id").asc()], value="revenue",
                              running_col="cumulative_revenue")
    a, b = (_dec(c) for c in cutoffs)
    cum100 = F.col("cumulative_revenue") * F.lit(100)
    return ranked.select(
        "item_id", "revenue", "position", F.col("cumulative_revenue").cast("decimal(38,2)").alias("cumulative_revenue"),
        pct(F.col("cumulative_revenue"), total).alias("cumulative_pct"),
        F.when(cum100 <= a * total, "A").when(cum100 <= b * total, "B").otherwise("C").alias("abc_category"))


def inventory_report(lines: DataFrame, position: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """The inventory KPI report per group: summary, ABC, status and action metrics (23 rows)."""
    from hallmark.operators.reports import long_report, pivot_metrics
    keys = list(by)
    blocked = blocked_capital(position, by).select(*keys, F.col("total_value").alias("total_stock_value"),
                                                   "blocked_value", "blocked_pct")
    turn = turnover_overall(lines, position, by).select(*keys, "turnover", "days_in_inventory")
    abc = abc_classify(position, by=by).groupBy(*keys, "abc_category").agg(
        F.count(F.lit(1)).alias("items"), F.sum("revenue_contribution").alias("revenue_pct"))
    abc_wide = pivot_metrics(abc, keys, "abc_category", {"items": "items", "revenue_pct": "revenue_pct"},
                             ["A", "B", "C"], labels={"A": "A", "B": "B", "C": "C"})
    status = stock_status_distribution(position, by)
    labels = {"Critical": "critical", "Low": "low", "Normal": "normal", "Excess": "excess", "Dead Stock": "dead_stock"}
    status = status.withColumn("stock_status", F.create_map(
        *[x for k, v in labels.items() for x in (F.lit(k), F.lit(v))])[F.col("stock_status")])
    status_wide = pivot_metrics(status, keys, "stock_status", {"items": "item_count", "value": "stock_value"},
                                list(labels.values()))
    wide = blocked.join(turn, keys, "left").join(abc_wide, keys, "left").join(status_wide, keys, "left")
    abc_metrics = [f"{p}_{c}" for c in ("A", "B", "C") for p in ("items", "revenue_pct")]
    wide = wide.select(*keys, "total_stock_value", "blocked_value", "blocked_pct", "turnover", "days_in_inventory",
                       *[F.coalesce(F.col(m).cast("double"), F.lit(0.0)).alias(m) for m in abc_metrics],
                       *[F.col(f"{p}_{s}") for s in labels.values() for p in ("items", "value")],
                       F.col("items_critical").alias("critical_to_reorder"),
                       F.col("value_dead_stock").alias("dead_stock_recoverable"))
    sections = {
        "summary": ["total_stock_value", "blocked_value", "blocked_pct", "turnover", "days_in_inventory"],
        "abc": abc_metrics,
        "status": [f"{p}_{s}" for s in labels.values() for p in ("items", "value")],
        "actions": ["critical_to_reorder", "dead_stock_recoverable"],
    }
    return long_report(wide, sections, by)


def stock_reconciliation(counts: DataFrame, lines: DataFrame) -> DataFrame:
    """Each stock count against the count before it and the pieces sold in between.

    ``counts`` are current counts, ``lines`` current bill lines, valid or not: pieces moved even
    where a price is wrong. Counts and daily sales are put on one time line per store and SKU,
    so that no sale is joined with every count.
    """
    keys = ["store_id", "item_id"]
    counted = counts.where("current_stock_pcs is not null").select(
        *keys, F.col("count_date").alias("day"), F.greatest("current_stock_pcs", F.lit(0)).alias("pieces"), F.lit(0).alias("sold"))
    sold = lines.groupBy(*keys, F.col("sale_date").alias("day")).agg(F.sum("quantity").alias("sold")).select(
        *keys, "day", F.lit(None).cast("long").alias("pieces"), F.coalesce("sold", F.lit(0)).alias("sold"))
    line = Window.partitionBy(*keys).orderBy("day")
    steps = (counted.union(sold).withColumn("sold", F.sum("sold").over(line.rangeBetween(Window.unboundedPreceding, 0)))
             .where("pieces is not null")
             .select(*keys, F.col("day").alias("count_date"), F.lag("day").over(line).alias("previous_count_date"),
                     F.lag("pieces").over(line).alias("opening_pieces"),
                     (F.col("sold") - F.lag("sold").over(line)).alias("sold_pieces"), F.col("pieces").alias("closing_pieces"))
             .where("previous_count_date is not null"))
    gap = F.col("closing_pieces") - F.col("opening_pieces") + F.col("sold_pieces")
    return steps.select("*", F.greatest(gap, F.lit(0)).alias("received_pieces"), F.greatest(-gap, F.lit(0)).alias("missing_pieces"))


def transfer_plan(position: DataFrame, months: int = 36, keep_months: int = 3) -> DataFrame:
    """Pieces to move from stores with excess or dead stock to stores whose stock is critical or low.

    Givers keep ``keep_months`` of sales. Per SKU the spare pieces stand in one row, most spare
    first, and the needed ones in another, greatest need first; piece n fills need n. Both rows
    are cut where a giver or a taker starts, so each store of a SKU is read once, not once per
    partner.
    """
    units, pieces = F.col("units_sold"), F.col("pieces")
    spare, need = pieces - ceil_div(units * keep_months, months), ceil_div(units, months) - pieces
    moved = position.select(
        "item_id", "store_id", "pieces", "stock_value",
        F.col("stock_status").isin("Excess", "Dead Stock").alias("gives"),
        F.when(F.col("stock_status").isin("Excess", "Dead Stock"), spare)
        .when(F.col("stock_status").isin("Critical", "Low"), need).alias("n")).where("n > 0")
    row = Window.partitionBy("item_id", "gives").orderBy(F.col("n").desc(), "store_id")
    store = F.struct("store_id", "stock_value", "pieces")
    item = Window.partitionBy("item_id")
    starts = (moved.withColumn("start", F.sum("n").over(row.rowsBetween(Window.unboundedPreceding, 0)) - F.col("n"))
              .groupBy("item_id", "start").agg(
                  F.max(F.when(F.col("gives"), store)).alias("giver"), F.max(F.when(~F.col("gives"), store)).alias("taker"),
                  F.sum(F.when(F.col("gives"), F.col("n"))).alias("spare"), F.sum(F.when(~F.col("gives"), F.col("n"))).alias("need")))
    so_far = item.orderBy("start").rowsBetween(Window.unboundedPreceding, 0)
    end = F.least(F.coalesce(F.sum("spare").over(item), F.lit(0)), F.coalesce(F.sum("need").over(item), F.lit(0)))
    cut = starts.select(
        "item_id", F.last("giver", True).over(so_far).alias("giver"), F.last("taker", True).over(so_far).alias("taker"),
        (F.least(F.coalesce(F.lead("start").over(item.orderBy("start")), end), end) - F.col("start")).alias("n")).where("n > 0")
    return cut.select("item_id", F.col("giver.store_id").alias("from_store_id"), F.col("taker.store_id").alias("to_store_id"),
                      F.col("n").cast("long").alias("pieces"),
                      (F.col("giver.stock_value").cast("double") * F.col("n") / F.col("giver.pieces")).alias("stock_value"))


def next_month_units(sales: DataFrame, years: float = 3.0, by: Sequence[str] = BY) -> DataFrame:
    """Pieces of each SKU a store should sell next month: its own mean year, at the store's level and season.

    ``sales`` has, per store and SKU, the pieces sold in the whole history (``units_sold``), in
    its last year (``last_year``) and in all months of the year like the next one
    (``like_next``). Single SKUs sell too rarely to show a season, so level and season come from
    the whole store.
    """
    store = sales.groupBy(*by).agg(*(F.sum(c).cast("double").alias(f"_{c}") for c in ("units_sold", "last_year", "like_next")))
    level = F.col("_last_year") * years / F.col("_units_sold")
    season = F.col("_like_next") / F.col("_units_sold")
    return sales.join(store, list(by)).select(*by, "item_id", (F.col("units_sold") / years * level * season).alias("forecast_units"))


def reorder_forecast(position: DataFrame, forecast: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Pieces to reorder: forecast demand over the supplier's lead time plus safety stock, less the stock."""
    safety = reorder_points(position, by=by).select(*by, "item_id", "safety_stock")
    out = (position.select(*by, "item_id", "pieces", "supplier_lead_days").join(safety, [*by, "item_id"])
           .join(forecast, [*by, "item_id"], "left").withColumn("forecast_units", F.coalesce("forecast_units", F.lit(0.0)))
           .withColumn("lead_time_demand", F.col("forecast_units") / 30 * F.col("supplier_lead_days")))
    wanted = ceil_snapped(F.col("lead_time_demand") + F.col("safety_stock") - F.col("pieces"))
    return out.select(*by, "item_id", "pieces", "supplier_lead_days", "safety_stock", "forecast_units", "lead_time_demand",
                      F.greatest(wanted, F.lit(0)).cast("long").alias("reorder_quantity"))


def measured_safety_stock(position: DataFrame, lines: DataFrame, start: dt.date = dt.date(2022, 1, 1),
                          end: dt.date = dt.date(2024, 12, 31), service_pct: int = 95, by: Sequence[str] = BY) -> DataFrame:
    """Safety stock and reorder point from the demand a SKU really had over its supplier's lead time.

    Every run of lead-time days between ``start`` and ``end`` is one observation, those without sales
    included, so rarely sold SKUs need no assumed spread. The reorder point covers ``service_pct`` percent
    of the runs. Demand only changes where a sale enters or leaves the run, so each SKU has at most
    two steps a selling day instead of one row a run. Without a lead time inside the history the result is NULL.
    """
    keys, days = [*by, "item_id"], (end - start).days + 1
    items = position.select(*keys, "pieces", "supplier_lead_days", F.when(
        F.col("supplier_lead_days").between(1, days), F.col("supplier_lead_days")).alias("_lead"))
    items = items.withColumn("_runs", F.lit(days + 1) - F.col("_lead"))
    sold = lines.groupBy(*keys, F.datediff("sale_date", F.lit(start)).alias("_day")).agg(F.sum("quantity").alias("_q"))
    # Runs are numbered by their first day; a sale counts in those that start up to lead - 1 days before it.
    steps = items.where("_lead is not null").join(sold, keys, "left").select(*keys, "_runs", F.explode(F.array(
        F.struct(F.lit(0).cast("long").alias("at"), F.lit(0).cast("long").alias("change")),
        F.struct(F.greatest(F.col("_day") - F.col("_lead") + 1, F.lit(0)).alias("at"), F.col("_q").alias("change")),
        F.struct((F.col("_day") + 1).cast("long").alias("at"), (-F.col("_q")).alias("change")))).alias("s")).select(*keys, "_runs", "s.*")
    steps = steps.where("at < _runs and change is not null").groupBy(*keys, "_runs", "at").agg(F.sum("change").alias("change"))
    order = Window.partitionBy(*keys).orderBy("at")
    spans = steps.select(*keys, "_runs", F.sum("change").over(order).alias("_demand"),
                         (F.coalesce(F.lead("at").over(order), F.col("_runs")) - F.col("at")).alias("_span"))
    levels = spans.groupBy(*keys, "_runs", "_demand").agg(F.sum("_span").alias("_span"))
    covered = F.sum("_span").over(Window.partitionBy(*keys).orderBy("_demand"))
    found = levels.withColumn("_covered", covered).groupBy(*keys, "_runs").agg(
        F.sum(F.col("_demand") * F.col("_span")).alias("_total"),
        F.min(F.when(F.col("_covered") * 100 >= F.col("_runs") * service_pct, F.col("_demand"))).alias("reorder_point"))
    found = found.select(*keys, (F.col("_total") / F.col("_runs")).alias("mean_demand"), "reorder_point")
    safety = F.greatest(ceil_snapped(F.col("reorder_point") - F.col("mean_demand")), F.lit(0).cast("long"))
    return items.join(found, keys, "left").select(
        *keys, "pieces", "supplier_lead_days", "mean_demand", "reorder_point",
        F.when(F.col("mean_demand").isNotNull(), safety).alias("safety_stock"),
        (F.col("pieces") < F.col("reorder_point")).alias("reorder_now"))
