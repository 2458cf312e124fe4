"""Inventory jobs per store: velocity, stock position, ABC, blocked capital,
turnover, reorder points and EOQ."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hallmark.operators import inventory as inv
from hallmark.operators import pricing as pr
from hallmark.operators import reports
from hallmark.operators.ingest import current_line_versions
from hallmark.plans import common
from hallmark.plans.common import CLEAN_LINES_SQL, CURRENT_LINES_SQL, POSITION_SQL
from hallmark.session import checkpoint_root
from hallmark.sources import read_table
from hallmark.sources.batches import path_exists
from hallmark.sources.tables import files_state


def item_velocity(spark: SparkSession, root: str) -> DataFrame:
    """Units, revenue, last sale and average monthly units per store and SKU."""
    return common.velocity(spark, root)


ITEM_VELOCITY_SQL = f"""WITH {CLEAN_LINES_SQL}
SELECT store_id, item_id, sum(quantity) AS units_sold, sum(final_price) AS revenue,
       max(sale_date) AS last_sale_date, CAST(sum(quantity) AS DOUBLE) / 36.0 AS monthly_sales
FROM L GROUP BY store_id, item_id"""


def stock_position(spark: SparkSession, root: str) -> DataFrame:
    """Year-end stock per store and SKU with value, velocity, cover and status."""
    return common.position(spark, root)


STOCK_POSITION_SQL = f"""WITH {POSITION_SQL}
SELECT store_id, item_id, metal, item_category, supplier_lead_days, pieces, stock_value, units_sold,
       revenue, monthly_sales, months_of_stock, stock_status FROM pos"""


def reorder_levels(spark: SparkSession, root: str) -> DataFrame:
    """Reorder level and quantity per store and SKU from monthly sales."""
    return inv.reorder_levels(common.position(spark, root), months=common.HISTORY_MONTHS)


REORDER_LEVELS_SQL = f"""WITH {POSITION_SQL}
SELECT store_id, item_id, monthly_sales,
       CAST((units_sold + 35) // 36 AS BIGINT) AS reorder_level,
       CAST((5 * units_sold + 71) // 72 AS BIGINT) AS reorder_quantity
FROM pos"""


def reorder_points(spark: SparkSession, root: str) -> DataFrame:
    """Safety stock and lead-time reorder point per store and SKU."""
    return inv.reorder_points(common.position(spark, root))


_SNAP = "CASE WHEN abs(({x}) - round({x})) <= 1e-9 THEN round({x}) ELSE ({x}) END"
_SAFETY = "1.65 * monthly_sales * 0.3 * sqrt(CAST(supplier_lead_days AS DOUBLE) / 30.0)"

REORDER_POINTS_SQL = f"""WITH {POSITION_SQL},
ss AS (
  SELECT store_id, item_id, monthly_sales, supplier_lead_days,
         CAST(ceil({_SNAP.format(x=_SAFETY)}) AS BIGINT) AS safety_stock
  FROM pos
)
SELECT store_id, item_id, monthly_sales, supplier_lead_days, safety_stock,
       CAST(ceil({_SNAP.format(x="monthly_sales / 30.0 * CAST(supplier_lead_days AS DOUBLE) + CAST(safety_stock AS DOUBLE)")}) AS BIGINT)
         AS lead_time_reorder_point
FROM ss"""


def abc_classify(spark: SparkSession, root: str) -> DataFrame:
    """A / B / C classes of each store's counted SKUs by cumulative revenue share (80 / 95)."""
    return inv.abc_classify(common.position(spark, root))


ABC_CLASSIFY_SQL = f"""WITH {POSITION_SQL}
SELECT store_id, item_id, revenue, position, revenue_contribution, cumulative_revenue, cumulative_pct,
       abc_category FROM abc2"""


def abc_summary(spark: SparkSession, root: str) -> DataFrame:
    """Items, revenue and stock value per store and ABC class, with shares."""
    pos = common.position(spark, root)
    return inv.abc_summary(inv.abc_classify(pos), pos)


ABC_SUMMARY_SQL = f"""WITH {POSITION_SQL},
j AS (SELECT a.store_id, a.abc_category, a.revenue, p.stock_value FROM abc2 a JOIN pos p USING (store_id, item_id)),
c AS (SELECT store_id, abc_category, count(*) AS item_count, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue,
             CAST(sum(stock_value) AS DECIMAL(28,2)) AS stock_value FROM j GROUP BY ALL),
s AS (SELECT store_id, sum(revenue) AS rev, sum(item_count) AS items FROM c GROUP BY ALL)
SELECT store_id, abc_category, CAST(item_count AS BIGINT) AS item_count, revenue, stock_value,
       CASE WHEN rev = 0 THEN NULL ELSE 100.0 * CAST(revenue AS DOUBLE) / CAST(rev AS DOUBLE) END AS revenue_pct,
       100.0 * CAST(item_count AS DOUBLE) / CAST(items AS DOUBLE) AS item_pct
FROM c JOIN s USING (store_id)"""


def pareto_curve(spark: SparkSession, root: str) -> DataFrame:
    """Pareto curve points per store: zero-based rank, revenue in lakhs, cumulative share, class."""
    return inv.pareto_curve(abc_classify(spark, root))


PARETO_CURVE_SQL = f"""WITH {POSITION_SQL}
SELECT store_id, item_id, position - 1 AS rank0, CAST(revenue AS DOUBLE) / 100000.0 AS revenue_lakhs,
       cumulative_pct, abc_category FROM abc2"""


def slow_stock_items(spark: SparkSession, root: str) -> DataFrame:
    """Dead and excess stock items of each store."""
    return inv.slow_stock_items(common.position(spark, root), common.catalogue(spark, root))


SLOW_STOCK_ITEMS_SQL = f"""WITH {POSITION_SQL}
SELECT p.store_id, p.item_id, k.item_name, p.metal, p.stock_status, p.stock_value, p.months_of_stock, p.units_sold
FROM pos p LEFT JOIN catalogue k USING (item_id) WHERE p.stock_status IN ('Dead Stock', 'Excess')"""


def blocked_capital(spark: SparkSession, root: str) -> DataFrame:
    """Capital tied up in dead and excess stock per store."""
    return inv.blocked_capital(common.position(spark, root))


_PCT = "CASE WHEN CAST({d} AS DOUBLE) = 0 THEN NULL ELSE 100.0 * CAST({n} AS DOUBLE) / CAST({d} AS DOUBLE) END"

BLOCKED_CAPITAL_SQL = f"""WITH {POSITION_SQL},
b AS (
  SELECT store_id, CAST(sum(stock_value) AS DECIMAL(28,2)) AS total_value,
         CAST(sum(CASE WHEN stock_status = 'Dead Stock' THEN stock_value ELSE 0 END) AS DECIMAL(28,2)) AS dead_value,
         CAST(sum(CASE WHEN stock_status = 'Excess' THEN stock_value ELSE 0 END) AS DECIMAL(28,2)) AS excess_value
  FROM pos GROUP BY ALL
)
SELECT store_id, total_value, dead_value, excess_value, CAST(dead_value + excess_value AS DECIMAL(28,2)) AS blocked_value,
       {_PCT.format(n="dead_value", d="total_value")} AS dead_pct,
       {_PCT.format(n="excess_value", d="total_value")} AS excess_pct,
       {_PCT.format(n="dead_value + excess_value", d="total_value")} AS blocked_pct
FROM b"""


def top_dead_stock(spark: SparkSession, root: str) -> DataFrame:
    """The ten dead-stock SKUs holding the most stock value per store."""
    return inv.top_dead_stock(common.position(spark, root), common.catalogue(spark, root))


TOP_DEAD_STOCK_SQL = f"""WITH {POSITION_SQL},
d AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY store_id ORDER BY stock_value DESC, item_id) AS INTEGER) AS rank
  FROM pos WHERE stock_status = 'Dead Stock'
)
SELECT d.store_id, d.rank, d.item_id, k.item_name, d.metal, d.stock_value, d.months_of_stock, d.units_sold
FROM d LEFT JOIN catalogue k USING (item_id) WHERE d.rank <= 10"""


def stock_status_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Item count and value per store and stock status, all five statuses listed."""
    return inv.stock_status_distribution(common.position(spark, root))


STOCK_STATUS_DISTRIBUTION_SQL = f"""WITH {POSITION_SQL},
st AS (SELECT * FROM (VALUES ('Critical', 1), ('Low', 2), ('Normal', 3), ('Excess', 4), ('Dead Stock', 5)) t(stock_status, status_order)),
g AS (SELECT store_id, count(*) AS items, sum(stock_value) AS val FROM pos GROUP BY ALL),
per AS (SELECT store_id, stock_status, count(*) AS n, sum(stock_value) AS v FROM pos GROUP BY ALL)
SELECT g.store_id, st.stock_status, CAST(st.status_order AS INTEGER) AS status_order,
       CAST(coalesce(per.n, 0) AS BIGINT) AS item_count, CAST(coalesce(per.v, 0) AS DECIMAL(28,2)) AS stock_value,
       {_PCT.format(n="coalesce(per.n, 0)", d="g.items")} AS item_pct,
       {_PCT.format(n="coalesce(per.v, 0)", d="g.val")} AS value_pct
FROM g CROSS JOIN st LEFT JOIN per ON per.store_id = g.store_id AND per.stock_status = st.stock_status"""


def active_vs_blocked(spark: SparkSession, root: str) -> DataFrame:
    """Stock capital in active versus blocked items per store."""
    return inv.active_vs_blocked(common.position(spark, root))


ACTIVE_VS_BLOCKED_SQL = f"""WITH {POSITION_SQL},
t AS (
  SELECT store_id, CASE WHEN stock_status IN ('Excess', 'Dead Stock') THEN 'Blocked' ELSE 'Active' END AS group_name,
         stock_value FROM pos
),
g AS (SELECT store_id, sum(stock_value) AS total,
             sum(CASE WHEN group_name = 'Blocked' THEN stock_value ELSE 0 END) AS blocked FROM t GROUP BY ALL),
grp AS (SELECT * FROM (VALUES ('Active'), ('Blocked')) v(group_name))
SELECT g.store_id, grp.group_name,
       CAST((SELECT count(*) FROM t WHERE t.store_id = g.store_id AND t.group_name = grp.group_name) AS BIGINT) AS item_count,
       CAST(coalesce((SELECT sum(stock_value) FROM t WHERE t.store_id = g.store_id AND t.group_name = grp.group_name), 0)
            AS DECIMAL(28,2)) AS stock_value,
       {_PCT.format(n="g.blocked", d="g.total")} AS blocked_pct
FROM g CROSS JOIN grp"""


def turnover_overall(spark: SparkSession, root: str) -> DataFrame:
    """Inventory turnover and days in inventory per store."""
    lines = common.sales(spark, root, ["store_id", "sale_date", "base_metal_value"])
    return inv.turnover_overall(lines, common.position(spark, root))


TURNOVER_OVERALL_SQL = f"""WITH {POSITION_SQL},
y AS (SELECT store_id, year(sale_date) AS yr, sum(base_metal_value) AS c FROM L GROUP BY ALL),
cg AS (SELECT store_id, CAST(sum(c) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS cogs FROM y GROUP BY ALL),
s AS (SELECT store_id, sum(stock_value) AS stock_value FROM pos GROUP BY ALL),
t AS (SELECT s.store_id, coalesce(cg.cogs, 0.0) AS cogs, s.stock_value,
             CASE WHEN CAST(s.stock_value AS DOUBLE) = 0 THEN NULL
                  ELSE coalesce(cg.cogs, 0.0) / CAST(s.stock_value AS DOUBLE) END AS turnover
      FROM s LEFT JOIN cg USING (store_id))
SELECT store_id, cogs, CAST(stock_value AS DECIMAL(28,2)) AS stock_value, turnover,
       CASE WHEN turnover = 0 THEN NULL ELSE 365.0 / turnover END AS days_in_inventory FROM t"""


def turnover_by_metal(spark: SparkSession, root: str) -> DataFrame:
    """Annual cost of goods sold over stock value per store and metal."""
    lines = common.sales(spark, root, ["store_id", "metal", "base_metal_value"])
    return inv.turnover_by_metal(lines, common.position(spark, root))


TURNOVER_BY_METAL_SQL = f"""WITH {POSITION_SQL},
s AS (SELECT store_id, metal, sum(stock_value) AS stock_value FROM pos GROUP BY ALL),
c AS (SELECT store_id, metal, sum(base_metal_value) AS cogs FROM L GROUP BY ALL),
t AS (SELECT s.store_id, s.metal, CAST(coalesce(c.cogs, 0) AS DOUBLE) / 3.0 AS annual_cogs, s.stock_value
      FROM s LEFT JOIN c ON c.store_id = s.store_id AND c.metal IS NOT DISTINCT FROM s.metal),
u AS (SELECT *, CASE WHEN CAST(stock_value AS DOUBLE) = 0 THEN 0.0
                     ELSE annual_cogs / CAST(stock_value AS DOUBLE) END AS turnover FROM t)
SELECT store_id, metal, annual_cogs, CAST(stock_value AS DECIMAL(28,2)) AS stock_value, turnover,
       CASE WHEN turnover = 0 THEN NULL ELSE 365.0 / turnover END AS days_in_inventory FROM u"""


def _category_turnover(spark: SparkSession, root: str) -> DataFrame:
    lines = common.sales(spark, root, ["store_id", "item_id", "base_metal_value"])
    return inv.category_turnover(lines, common.position(spark, root), common.catalogue(spark, root))


def turnover_by_category(spark: SparkSession, root: str) -> DataFrame:
    """The ten stocked categories with the highest turnover per store."""
    return inv.turnover_by_category(_category_turnover(spark, root))


_CATEGORY_TURNOVER_SQL = f"""{POSITION_SQL},
s AS (SELECT store_id, item_category, sum(stock_value) AS stock_value FROM pos GROUP BY ALL HAVING sum(stock_value) > 0),
c AS (SELECT L.store_id, coalesce(k.item_category, 'Other') AS item_category, sum(L.base_metal_value) AS cogs
      FROM L LEFT JOIN catalogue k USING (item_id) GROUP BY ALL),
t AS (SELECT s.store_id, s.item_category, CAST(coalesce(c.cogs, 0) AS DOUBLE) / 3.0 AS annual_cogs,
             CAST(s.stock_value AS DECIMAL(28,2)) AS stock_value
      FROM s LEFT JOIN c USING (store_id, item_category)),
ct AS (SELECT *, annual_cogs / CAST(stock_value AS DOUBLE) AS turnover FROM t)"""

TURNOVER_BY_CATEGORY_SQL = f"""WITH {_CATEGORY_TURNOVER_SQL},
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY store_id ORDER BY turnover DESC, item_category) AS INTEGER) AS rank
      FROM ct)
SELECT store_id, rank, item_category, annual_cogs, stock_value, turnover FROM r WHERE rank <= 10"""


def turnover_bands(spark: SparkSession, root: str) -> DataFrame:
    """Every stocked category of each store banded low, medium or good turnover."""
    return inv.turnover_bands(_category_turnover(spark, root))


TURNOVER_BANDS_SQL = f"""WITH {_CATEGORY_TURNOVER_SQL}
SELECT store_id, item_category, turnover,
       CASE WHEN turnover < 1 THEN 'low' WHEN turnover < 2 THEN 'medium' ELSE 'good' END AS band FROM ct"""


def reorder_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Critical items to order now and low items to order soon, per store."""
    pos = common.position(spark, root)
    return inv.reorder_alerts(pos, inv.reorder_levels(pos, months=common.HISTORY_MONTHS))


REORDER_ALERTS_SQL = f"""WITH {POSITION_SQL}
SELECT store_id, item_id, stock_status,
       CASE WHEN stock_status = 'Critical' THEN 'order now' ELSE 'order soon' END AS urgency,
       pieces, CAST((5 * units_sold + 71) // 72 AS BIGINT) AS reorder_quantity, supplier_lead_days, monthly_sales
FROM pos WHERE stock_status IN ('Critical', 'Low')"""


def eoq_reorder(spark: SparkSession, root: str) -> DataFrame:
    """EOQ and reorder point for each store's top twenty class-A items."""
    pos = common.position(spark, root)
    return inv.eoq_reorder(inv.abc_classify(pos), pos, common.catalogue(spark, root))


_EOQ_SQL = f"""{POSITION_SQL},
a AS (SELECT store_id, item_id, position FROM abc2 WHERE abc_category = 'A'
      QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY position) <= 20),
e0 AS (
  SELECT a.store_id, a.item_id, a.position, p.pieces, 12.0 * p.monthly_sales AS annual_demand,
         CASE WHEN p.pieces = 0 THEN NULL ELSE 0.25 * CAST(p.stock_value AS DOUBLE) / CAST(p.pieces AS DOUBLE) END
           AS holding_cost, k.reorder_quantity, k.reorder_level
  FROM a JOIN pos p USING (store_id, item_id) LEFT JOIN catalogue k USING (item_id)
),
e1 AS (SELECT *, annual_demand > 0 AND coalesce(holding_cost > 0, false) AS ok,
              sqrt(1000.0 * annual_demand / holding_cost) AS e FROM e0),
eoq AS (
  SELECT store_id, item_id, position, pieces, annual_demand, holding_cost,
         CAST(CASE WHEN ok THEN floor(e) ELSE reorder_quantity END AS BIGINT) AS eoq,
         CAST(CASE WHEN ok THEN floor(e / 2) ELSE reorder_level END AS BIGINT) AS reorder_point,
         CASE WHEN ok THEN pieces < e / 2 ELSE pieces < reorder_level END AS below_reorder,
         NOT ok AS used_fallback
  FROM e1
)"""

EOQ_REORDER_SQL = f"""WITH {_EOQ_SQL}
SELECT * FROM eoq"""


def eoq_shortfall(spark: SparkSession, root: str) -> DataFrame:
    """Per store, EOQ-analysed class-A items below their reorder point."""
    return inv.eoq_shortfall(eoq_reorder(spark, root))


EOQ_SHORTFALL_SQL = f"""WITH {_EOQ_SQL}
SELECT store_id, count(*) AS items, count(*) FILTER (WHERE below_reorder) AS items_below FROM eoq GROUP BY ALL"""


def chain_abc_classify(spark: SparkSession, root: str) -> DataFrame:
    """A / B / C classes of every catalogue SKU by chain-wide revenue, in one global order."""
    lines = common.sales(spark, root, ["item_id", "final_price"])
    return inv.chain_abc_classify(lines, common.catalogue(spark, root))


CHAIN_ABC_CLASSIFY_SQL = f"""WITH {CLEAN_LINES_SQL},
r AS (SELECT k.item_id, CAST(coalesce(sum(L.final_price), 0) AS DECIMAL(28,2)) AS revenue
      FROM catalogue k LEFT JOIN L USING (item_id) GROUP BY ALL),
c AS (SELECT item_id, revenue, CAST(row_number() OVER w AS BIGINT) AS position,
             CAST(sum(revenue) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS cumulative_revenue,
             sum(revenue) OVER () AS total
      FROM r WINDOW w AS (ORDER BY revenue DESC, item_id))
SELECT item_id, revenue, position, cumulative_revenue,
       CASE WHEN total = 0 THEN NULL ELSE 100.0 * CAST(cumulative_revenue AS DOUBLE) / CAST(total AS DOUBLE) END AS cumulative_pct,
       CASE WHEN cumulative_revenue * 100 <= 80 * total THEN 'A' WHEN cumulative_revenue * 100 <= 95 * total THEN 'B'
            ELSE 'C' END AS abc_category
FROM c"""


def inventory_report(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Per store, the inventory KPI report as one long table of 23 named metrics.

    The stock position feeds the ABC, status and turnover sections; it is
    checkpointed once so its joins and aggregations run once.
    """
    lines = common.sales(spark, root, ["store_id", "sale_date", "base_metal_value"])
    checkpoint_root(spark)
    return common.written(inv.inventory_report(lines, common.position(spark, root).checkpoint(eager=True)), "inventory_report", out_dir)


INVENTORY_REPORT_SQL = f"""WITH {POSITION_SQL},
y AS (SELECT store_id, year(sale_date) AS yr, sum(base_metal_value) AS c FROM L GROUP BY ALL),
cg AS (SELECT store_id, CAST(sum(c) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS cogs FROM y GROUP BY ALL),
g AS (SELECT store_id, sum(stock_value) AS tv,
             sum(CASE WHEN stock_status IN ('Excess', 'Dead Stock') THEN stock_value ELSE 0 END) AS bv FROM pos GROUP BY ALL),
t AS (SELECT g.*, CASE WHEN CAST(tv AS DOUBLE) = 0 THEN NULL ELSE coalesce(cg.cogs, 0.0) / CAST(tv AS DOUBLE) END AS turnover
      FROM g LEFT JOIN cg USING (store_id)),
cls AS (SELECT * FROM (VALUES ('A'), ('B'), ('C')) v(c)),
st AS (SELECT * FROM (VALUES ('Critical', 'critical'), ('Low', 'low'), ('Normal', 'normal'), ('Excess', 'excess'),
                             ('Dead Stock', 'dead_stock')) v(s, label)),
ab AS (SELECT store_id, abc_category, count(*) AS n, sum(revenue_contribution) AS rp FROM abc2 GROUP BY ALL),
sv AS (SELECT store_id, stock_status, count(*) AS n, sum(stock_value) AS v FROM pos GROUP BY ALL)
SELECT store_id, 'summary' AS section, 'total_stock_value' AS metric, CAST(tv AS DOUBLE) AS value FROM t
UNION ALL SELECT store_id, 'summary', 'blocked_value', CAST(bv AS DOUBLE) FROM t
UNION ALL SELECT store_id, 'summary', 'blocked_pct',
       CASE WHEN CAST(tv AS DOUBLE) = 0 THEN NULL ELSE 100.0 * CAST(bv AS DOUBLE) / CAST(tv AS DOUBLE) END FROM t
UNION ALL SELECT store_id, 'summary', 'turnover', turnover FROM t
UNION ALL SELECT store_id, 'summary', 'days_in_inventory', CASE WHEN turnover = 0 THEN NULL ELSE 365.0 / turnover END FROM t
UNION ALL SELECT t.store_id, 'abc', 'items_' || cls.c, CAST(coalesce(ab.n, 0) AS DOUBLE)
       FROM t CROSS JOIN cls LEFT JOIN ab ON ab.store_id = t.store_id AND ab.abc_category = cls.c
UNION ALL SELECT t.store_id, 'abc', 'revenue_pct_' || cls.c, coalesce(ab.rp, 0.0)
       FROM t CROSS JOIN cls LEFT JOIN ab ON ab.store_id = t.store_id AND ab.abc_category = cls.c
UNION ALL SELECT t.store_id, 'status', 'items_' || st.label, CAST(coalesce(sv.n, 0) AS DOUBLE)
       FROM t CROSS JOIN st LEFT JOIN sv ON sv.store_id = t.store_id AND sv.stock_status = st.s
UNION ALL SELECT t.store_id, 'status', 'value_' || st.label, CAST(coalesce(sv.v, 0) AS DOUBLE)
       FROM t CROSS JOIN st LEFT JOIN sv ON sv.store_id = t.store_id AND sv.stock_status = st.s
UNION ALL SELECT t.store_id, 'actions', 'critical_to_reorder', CAST(coalesce(sv.n, 0) AS DOUBLE)
       FROM t LEFT JOIN sv ON sv.store_id = t.store_id AND sv.stock_status = 'Critical'
UNION ALL SELECT t.store_id, 'actions', 'dead_stock_recoverable', CAST(coalesce(sv.v, 0) AS DOUBLE)
       FROM t LEFT JOIN sv ON sv.store_id = t.store_id AND sv.stock_status = 'Dead Stock'"""


def stock_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """What must have been received, and what is missing, between each stock count and the one before it."""
    lines = current_line_versions(read_table(spark, root, "bill_lines"), ["store_id", "item_id", "sale_date", "quantity"])
    return inv.stock_reconciliation(common.current_counts(spark, root), lines)


STOCK_RECONCILIATION_SQL = f"""WITH {CURRENT_LINES_SQL},
k AS (SELECT * FROM stock_counts
      QUALIFY row_number() OVER (PARTITION BY store_id, item_id, count_date ORDER BY counted_at DESC, count_id DESC) = 1),
c AS (SELECT store_id, item_id, count_date, greatest(current_stock_pcs, 0) AS closing_pieces,
             lag(count_date) OVER w AS previous_count_date, lag(greatest(current_stock_pcs, 0)) OVER w AS opening_pieces
      FROM k WHERE current_stock_pcs IS NOT NULL WINDOW w AS (PARTITION BY store_id, item_id ORDER BY count_date)),
s AS (SELECT c.store_id, c.item_id, count_date, previous_count_date, opening_pieces,
             CAST(coalesce(sum(quantity), 0) AS BIGINT) AS sold_pieces, closing_pieces
      FROM c LEFT JOIN cur ON cur.store_id = c.store_id AND cur.item_id = c.item_id
                          AND sale_date > previous_count_date AND sale_date <= count_date
      WHERE previous_count_date IS NOT NULL GROUP BY ALL)
SELECT *, greatest(closing_pieces - opening_pieces + sold_pieces, 0) AS received_pieces,
       greatest(opening_pieces - sold_pieces - closing_pieces, 0) AS missing_pieces FROM s"""


def store_transfer_plan(spark: SparkSession, root: str) -> DataFrame:
    """Transfers that fill critical and low stock from other stores' excess and dead stock."""
    return inv.transfer_plan(common.position(spark, root))


STORE_TRANSFER_PLAN_SQL = f"""WITH {POSITION_SQL},
g AS (SELECT *, pieces - CAST(ceil(units_sold / 12) AS BIGINT) AS n FROM pos WHERE stock_status IN ('Excess', 'Dead Stock')),
t AS (SELECT *, CAST(ceil(units_sold / 36) AS BIGINT) - pieces AS n FROM pos WHERE stock_status IN ('Critical', 'Low')),
gs AS (SELECT *, sum(n) OVER (PARTITION BY item_id ORDER BY n DESC, store_id) AS last FROM g WHERE n > 0),
ts AS (SELECT *, sum(n) OVER (PARTITION BY item_id ORDER BY n DESC, store_id) AS last FROM t WHERE n > 0),
m AS (SELECT gs.item_id, gs.store_id AS from_store_id, ts.store_id AS to_store_id, gs.stock_value, gs.pieces AS held,
             CAST(least(gs.last, ts.last) - greatest(gs.last - gs.n, ts.last - ts.n) AS BIGINT) AS pieces
      FROM gs JOIN ts USING (item_id))
SELECT item_id, from_store_id, to_store_id, pieces, CAST(stock_value AS DOUBLE) * pieces / held AS stock_value FROM m WHERE pieces > 0"""


def sku_reorder_forecast(spark: SparkSession, root: str) -> DataFrame:
    """What each store must reorder per SKU for next January: forecast demand and safety stock against the stock."""
    lines = common.sales(spark, root, ["store_id", "item_id", "quantity", "final_price", "sale_date"])
    checkpoint_root(spark)
    sold = lines.groupBy("store_id", "item_id").agg(
        F.sum("quantity").alias("units_sold"), F.sum("final_price").alias("revenue"),
        F.coalesce(F.sum(F.when(F.year("sale_date") == common.YEAR_END.year, F.col("quantity"))), F.lit(0)).alias("last_year"),
        F.coalesce(F.sum(F.when(F.month("sale_date") == 1, F.col("quantity"))), F.lit(0)).alias("like_next")).checkpoint()
    position = inv.stock_position(common.year_end_counts(spark, root), sold, common.catalogue(spark, root),
                                  as_of=common.YEAR_END, months=common.HISTORY_MONTHS)
    return inv.reorder_forecast(position, inv.next_month_units(sold))


def measured_safety_stock(spark: SparkSession, root: str) -> DataFrame:
    """Safety stock and reorder point per store and SKU from the demand measured over its own lead time."""
    lines = common.sales(spark, root, ["store_id", "item_id", "sale_date", "quantity"])
    return inv.measured_safety_stock(common.position(spark, root), lines)


MEASURED_SAFETY_STOCK_SQL = f"""WITH {POSITION_SQL},
p AS (SELECT *, CASE WHEN supplier_lead_days BETWEEN 1 AND 1096 THEN supplier_lead_days END AS lead_days FROM pos),
q AS (SELECT store_id, item_id, CAST(sale_date - DATE '2022-01-01' AS BIGINT) AS day, sum(quantity) AS q FROM L GROUP BY ALL),
d AS (SELECT p.store_id, p.item_id, lead_days, r.day, coalesce(q.q, 0) AS q
      FROM p CROSS JOIN range(0, 1096) r(day) LEFT JOIN q ON q.store_id = p.store_id AND q.item_id = p.item_id AND q.day = r.day
      WHERE lead_days IS NOT NULL),
w AS (SELECT *, sum(q) OVER (PARTITION BY store_id, item_id ORDER BY day ROWS BETWEEN lead_days - 1 PRECEDING AND CURRENT ROW) AS demand FROM d),
m AS (SELECT store_id, item_id, CAST(sum(demand) AS DOUBLE) / count(*) AS mean_demand,
             list_sort(list(demand))[(95 * count(*) + 99) // 100] AS reorder_point
      FROM w WHERE day >= lead_days - 1 GROUP BY ALL)
SELECT store_id, item_id, pieces, supplier_lead_days, mean_demand, CAST(reorder_point AS BIGINT) AS reorder_point,
       CAST(greatest(ceil(reorder_point - mean_demand - 1e-9), 0) AS BIGINT) AS safety_stock, pieces < reorder_point AS reorder_now
FROM p LEFT JOIN m USING (store_id, item_id)"""


def saved_abc(spark: SparkSession, root: str, path: str, position: DataFrame | None = None) -> tuple[DataFrame, bool]:
    """The ABC classification kept at ``path``, and whether it was reused as it stood.

    The table carries the state of the files it was made from, written in the same step as its rows. It is
    computed again unless it is complete and that state is still the present one, so a changed input never goes unnoticed,
    also when it changes while the table is being computed. ``position`` spares computing the stock position again.
    """
    inputs = files_state(spark, root, ["bill_lines", "stock_counts", "catalogue"])
    if path_exists(spark, f"{path}/_SUCCESS"):
        held = spark.read.parquet(path)
        first = held.select("inputs").first() if "inputs" in held.columns else None
        if first is not None and first[0] == inputs:
            return held.drop("inputs"), True
    rows = abc_classify(spark, root) if position is None else inv.abc_classify(position)
    rows.withColumn("inputs", F.lit(inputs)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).drop("inputs"), False


def sales_stock_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Sales, discount, leakage and stock at every level from chain to SKU, to follow a total down to its cause."""
    lines = common.sales(spark, root, ["store_id", "item_id", "transaction_id", "customer_type", "mrp", "discount_pct", "discount_amount", "final_price"])
    excess = pr.excess_amounts(lines, pr.caps_table(spark))
    return reports.drill_down(excess, common.position(spark, root), common.catalogue(spark, root))


_DRILL_LEVELS = {"chain": 0, "store": 1, "metal": 2, "category": 3, "item": 4}
_DRILL_KEYS = ("store_id", "metal", "item_category", "item_id")


def _drill_level(name: str, n: int) -> str:
    keys = ", ".join(k if i < n else f"NULL AS {k}" for i, k in enumerate(_DRILL_KEYS))
    return f"""SELECT '{name}' AS level, {keys}, count(DISTINCT transaction_id) AS bills, CAST(coalesce(sum(final_price), 0) AS DECIMAL(28,2)) AS revenue,
       CAST(coalesce(sum(discount_amount), 0) AS DECIMAL(28,2)) AS discount, coalesce(sum(leakage), 0) AS leakage,
       CAST(coalesce(sum(stock_value), 0) AS DECIMAL(28,2)) AS stock_value, CAST(coalesce(sum(blocked_value), 0) AS DECIMAL(28,2)) AS blocked_value
FROM a {"GROUP BY " + ", ".join(_DRILL_KEYS[:n]) if n else ""}"""


SALES_STOCK_ROLLUP_SQL = f"""WITH {POSITION_SQL},
a AS (SELECT store_id, k.metal, coalesce(k.item_category, 'Other') AS item_category, item_id, transaction_id, final_price, discount_amount,
             CAST(mrp * greatest(discount_pct - CASE customer_type WHEN 'Walk-in' THEN 3 WHEN 'Wedding' THEN 8 WHEN 'Wholesale' THEN 12 END, 0)
                  AS DOUBLE) / 100 * CASE WHEN customer_type IN ('Walk-in', 'Wedding', 'Wholesale') THEN 1 END AS leakage,
             NULL AS stock_value, NULL AS blocked_value
      FROM L LEFT JOIN catalogue k USING (item_id)
      UNION ALL SELECT store_id, metal, item_category, item_id, NULL, NULL, NULL, NULL, stock_value,
             CASE WHEN stock_status IN ('Excess', 'Dead Stock') THEN stock_value END FROM pos)
""" + "\nUNION ALL ".join(_drill_level(name, n) for name, n in _DRILL_LEVELS.items())
