"""Purchasing jobs: real margins, stock at purchase cost and revenue lost while sold out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hallmark.operators import purchases as pu
from hallmark.plans import common
from hallmark.plans.common import CLEAN_LINES_SQL, POSITION_SQL
from hallmark.sources import read_table


def _receipts(spark: SparkSession, root: str) -> DataFrame:
    return pu.current_receipts(read_table(spark, root, "purchase_receipts"))


def _margins(spark: SparkSession, root: str) -> DataFrame:
    lines = common.sales(spark, root, ["store_id", "item_id", "sale_date", "quantity", "final_price"])
    return pu.sales_margins(lines, _receipts(spark, root))


def sales_margins(spark: SparkSession, root: str) -> DataFrame:
    """Gross margin of every sales line at what its pieces were bought for, first in, first out."""
    return _margins(spark, root).select("line_id", "quantity", "costed_pieces", "purchase_cost", "gross_margin")


# Every single piece, received and sold, under its number.
_PIECES_SQL = """
R AS (SELECT * FROM (SELECT * FROM purchase_receipts QUALIFY row_number() OVER (PARTITION BY receipt_id ORDER BY recorded_at DESC) = 1)
      WHERE pieces >= 1),
rp AS (SELECT store_id, item_id, CAST(cost_amount AS DOUBLE) / pieces AS cost,
              row_number() OVER (PARTITION BY store_id, item_id ORDER BY received_on, receipt_id, i) AS n
       FROM (SELECT *, unnest(range(pieces)) AS i FROM R)),
sp AS (SELECT store_id, item_id, line_id, row_number() OVER (PARTITION BY store_id, item_id ORDER BY sale_date, line_id, i) AS n
       FROM (SELECT *, unnest(range(quantity)) AS i FROM L)),
lc AS (SELECT line_id, count(rp.n) AS costed_pieces, coalesce(sum(rp.cost), 0.0) AS purchase_cost
       FROM sp LEFT JOIN rp USING (store_id, item_id, n) GROUP BY line_id)"""

SALES_MARGINS_SQL = f"""WITH {CLEAN_LINES_SQL}, {_PIECES_SQL}
SELECT line_id, quantity, costed_pieces, purchase_cost,
       CASE WHEN costed_pieces = quantity THEN CAST(final_price AS DOUBLE) - purchase_cost END AS gross_margin
FROM L JOIN lc USING (line_id)"""


def stock_at_purchase_cost(spark: SparkSession, root: str) -> DataFrame:
    """Year-end stock, turnover and economic order quantity at what the goods cost to buy."""
    return pu.stock_at_purchase_cost(common.position(spark, root), _margins(spark, root), _receipts(spark, root), as_of=common.YEAR_END)


STOCK_AT_PURCHASE_COST_SQL = f"""WITH {POSITION_SQL}, {_PIECES_SQL},
last AS (SELECT store_id, item_id, CAST(cost_amount AS DOUBLE) / pieces AS cost,
                row_number() OVER (PARTITION BY store_id, item_id ORDER BY received_on DESC, receipt_id DESC, i) AS n
         FROM (SELECT *, unnest(range(pieces)) AS i FROM R WHERE received_on <= DATE '2024-12-31')),
u AS (SELECT pos.store_id, pos.item_id, avg(cost) AS unit_cost
      FROM pos JOIN last ON last.store_id = pos.store_id AND last.item_id = pos.item_id AND last.n <= greatest(pos.pieces, 1) GROUP BY ALL),
a AS (SELECT store_id, item_id, sum(purchase_cost) / 3 AS annual_cost FROM L JOIN lc USING (line_id) GROUP BY ALL),
j AS (SELECT pos.store_id, pos.item_id, pieces, monthly_sales, unit_cost, pieces * unit_cost AS stock_cost, coalesce(annual_cost, 0.0) AS annual_cost
      FROM pos LEFT JOIN u USING (store_id, item_id) LEFT JOIN a USING (store_id, item_id))
SELECT store_id, item_id, pieces, unit_cost, stock_cost, annual_cost, CASE WHEN stock_cost <> 0 THEN annual_cost / stock_cost END AS turnover,
       CASE WHEN unit_cost > 0 THEN CAST(floor(sqrt(24 * monthly_sales * 500 / (0.25 * unit_cost)) + 1e-9) AS BIGINT) END AS eoq
FROM j"""


def stockout_losses(spark: SparkSession, root: str) -> DataFrame:
    """Days that each store was sold out of each SKU, and the revenue this cost."""
    lines = common.sales(spark, root, ["store_id", "item_id", "sale_date", "quantity", "final_price"])
    return pu.stockout_losses(common.current_counts(spark, root), lines, _receipts(spark, root), end=common.YEAR_END)


STOCKOUT_LOSSES_SQL = f"""WITH {CLEAN_LINES_SQL}, {_PIECES_SQL},
c AS (SELECT store_id, item_id, count_date, greatest(current_stock_pcs, 0) AS pcs
      FROM (SELECT * FROM stock_counts QUALIFY row_number() OVER (PARTITION BY store_id, item_id, count_date ORDER BY counted_at DESC, count_id DESC) = 1)
      WHERE current_stock_pcs IS NOT NULL AND count_date < DATE '2024-12-31'),
f AS (SELECT store_id, item_id, min(count_date) AS first FROM c GROUP BY ALL),
g AS (SELECT store_id, item_id, CAST(unnest(range(first + INTERVAL 1 DAY, TIMESTAMP '2025-01-01', INTERVAL 1 DAY)) AS DATE) AS day FROM f),
s AS (SELECT store_id, item_id, sale_date AS day, sum(quantity) AS q, sum(final_price) AS revenue FROM L GROUP BY ALL),
rd AS (SELECT store_id, item_id, received_on AS day, sum(pieces) AS p FROM R GROUP BY ALL),
d AS (SELECT g.*, coalesce(q, 0) AS q, coalesce(revenue, 0) AS revenue, coalesce(p, 0) AS p, pcs, c.count_date
      FROM g LEFT JOIN s USING (store_id, item_id, day) LEFT JOIN rd USING (store_id, item_id, day)
      ASOF LEFT JOIN c ON c.store_id = g.store_id AND c.item_id = g.item_id AND c.count_date < g.day),
k AS (SELECT *, pcs + sum(p - q) OVER (PARTITION BY store_id, item_id, count_date ORDER BY day) AS closing FROM d),
t AS (SELECT store_id, item_id, count(*) AS days, count(*) FILTER (WHERE closing <= 0 AND q = 0) AS stockout_days,
             CAST(sum(revenue) AS DECIMAL(28,2)) AS revenue FROM k GROUP BY ALL)
SELECT *, CASE WHEN days > stockout_days THEN stockout_days * CAST(revenue AS DOUBLE) / (days - stockout_days) END AS lost_revenue FROM t"""
