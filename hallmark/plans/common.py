"""Shared inputs of the jobs: the clean sales lines, current stock and the catalogue."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from hallmark.operators import ingest, inventory
from hallmark.schemas import BILL_LINES
from hallmark.session import work_dir
from hallmark.sources import read_table
from hallmark.sources.batches import path_exists
from hallmark.sources.tables import files_state

# Sales history span and year-end count date of the chain's data.
HISTORY_MONTHS = 36
YEAR_END = dt.date(2024, 12, 31)


# Columns to keep and, by root, the folders written so far, while jobs share their clean lines.
_shared: ContextVar[tuple[list[str], dict[str, str]] | None] = ContextVar("shared_sales", default=None)


@contextmanager
def shared_sales(columns: Sequence[str]) -> Iterator[None]:
    """Clean the bill lines once for all jobs in this block that need no other ``columns``.

    The first such job writes them to the shared work folder. All jobs therefore see the lines as they were then. A block
    within another one uses the lines of the outer one.
    """
    token = _shared.set(_shared.get() or (["line_id", *(c for c in columns if c != "line_id")], {}))
    try:
        yield
    finally:
        _shared.reset(token)


def sales(spark: SparkSession, root: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Clean sales lines (latest valid version per line) with the ``columns`` a job needs.

    They come from the table of :func:`publish_sales` if it was made from the present bill lines, or from the lines that
    several jobs share (:func:`shared_sales`), so that no job has to shuffle the history by line again. Otherwise the
    raw lines are cleaned here.
    """
    wanted = list(columns or ingest.LINE_COLUMNS)
    kept, folders = _shared.get() or ([], {})
    path = folders.get(root)
    if path is None and path_exists(spark, f"{root}/clean_sales") and path_exists(spark, f"{_clean_path(spark, root)}/_SUCCESS"):
        path = _clean_path(spark, root)
    elif not set(wanted) <= set(kept):
        return ingest.clean_lines(read_table(spark, root, "bill_lines"), columns)
    elif path is None:
        path = f"{work_dir(spark, 'shared-sales')}/lines"
        ingest.clean_lines(read_table(spark, root, "bill_lines"), kept).write.parquet(path)
        folders[root] = path
    rows = spark.read.schema(T.StructType([*BILL_LINES.fields, T.StructField("sale_month", T.DateType())])).parquet(path)
    return rows.select("line_id", *(c for c in wanted if c != "line_id"), *(["sale_month"] if "sale_date" in wanted else []))


def _clean_path(spark: SparkSession, root: str) -> str:
    return f"{root}/clean_sales/{files_state(spark, root, ['bill_lines'])}"


def publish_sales(spark: SparkSession, root: str) -> str:
    """Clean the bill lines once for all jobs, into a table by month below ``root``; returns its folder.

    The folder is named after the state of the bill-line files. Once these change, jobs clean the raw
    lines again until the table is published anew.
    """
    path = _clean_path(spark, root)
    rows = ingest.clean_lines(read_table(spark, root, "bill_lines"))
    # Only a write of the whole folder leaves the mark of a complete table.
    (rows.hint("rebalance", "sale_month").write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("sale_month").parquet(path))
    return path


def catalogue(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "catalogue")


def current_counts(spark: SparkSession, root: str) -> DataFrame:
    return ingest.current_stock_counts(read_table(spark, root, "stock_counts"))


def year_end_counts(spark: SparkSession, root: str, as_of: dt.date = YEAR_END) -> DataFrame:
    """Current counts of one count date; the date filter reaches the Parquet scan."""
    from pyspark.sql import functions as F
    raw = read_table(spark, root, "stock_counts").filter(F.col("count_date") == F.lit(as_of))
    return ingest.current_stock_counts(raw)


def velocity(spark: SparkSession, root: str) -> DataFrame:
    lines = sales(spark, root, ["store_id", "item_id", "quantity", "final_price", "sale_date"])
    return inventory.item_velocity(lines, months=HISTORY_MONTHS)


def position(spark: SparkSession, root: str) -> DataFrame:
    return inventory.stock_position(year_end_counts(spark, root), velocity(spark, root), catalogue(spark, root),
                                    as_of=YEAR_END, months=HISTORY_MONTHS)


# DuckDB restatement of the clean sales lines, shared by the jobs' DuckDB restatements.
CURRENT_LINES_SQL = """
cur AS (
  SELECT * FROM bill_lines
  QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY recorded_at DESC) = 1
)"""

CLEAN_LINES_SQL = CURRENT_LINES_SQL + """,
L AS (
  SELECT * REPLACE (
      CASE WHEN lower(trim(customer_type)) = 'walk-in' THEN 'Walk-in'
           WHEN lower(trim(customer_type)) = 'wedding' THEN 'Wedding'
           WHEN lower(trim(customer_type)) = 'wholesale' THEN 'Wholesale'
           ELSE trim(customer_type) END AS customer_type,
      CASE WHEN lower(trim(metal)) = 'gold' THEN 'Gold'
           WHEN lower(trim(metal)) = 'silver' THEN 'Silver'
           ELSE trim(metal) END AS metal),
      CAST(date_trunc('month', sale_date) AS DATE) AS sale_month
  FROM cur
  WHERE quantity > 0 AND discount_pct BETWEEN 0 AND 100 AND final_price = mrp - discount_amount
)"""

POSITION_SQL = CLEAN_LINES_SQL + """,
vel AS (
  SELECT store_id, item_id, sum(quantity) AS units_sold, sum(final_price) AS revenue
  FROM L GROUP BY ALL
),
cnt AS (
  SELECT * FROM stock_counts WHERE count_date = DATE '2024-12-31'
  QUALIFY row_number() OVER (PARTITION BY store_id, item_id ORDER BY counted_at DESC, count_id DESC) = 1
),
pos0 AS (
  SELECT c.store_id, c.item_id, k.metal, coalesce(k.item_category, 'Other') AS item_category,
         k.supplier_lead_days,
         CAST(greatest(coalesce(c.current_stock_pcs, 0), 0) AS BIGINT) AS pieces,
         c.total_stock_weight, c.current_rate,
         CAST(coalesce(v.units_sold, 0) AS BIGINT) AS units_sold,
         CAST(coalesce(v.revenue, 0) AS DECIMAL(28,2)) AS revenue
  FROM cnt c LEFT JOIN vel v USING (store_id, item_id) LEFT JOIN catalogue k USING (item_id)
),
pos AS (
  SELECT store_id, item_id, metal, item_category, supplier_lead_days, pieces,
         CAST(CASE WHEN pieces = 0 OR total_stock_weight IS NULL THEN 0
                   ELSE round(total_stock_weight * current_rate, 2) END AS DECIMAL(18,2)) AS stock_value,
         units_sold, revenue, CAST(units_sold AS DOUBLE) / 36.0 AS monthly_sales,
         CASE WHEN units_sold = 0 THEN NULL
              ELSE CAST(pieces AS DOUBLE) / (CAST(units_sold AS DOUBLE) / 36.0) END AS months_of_stock,
         CASE WHEN units_sold = 0 THEN 'Dead Stock'
              WHEN pieces * 36 < 0.5 * units_sold THEN 'Critical'
              WHEN pieces * 36 < 1 * units_sold THEN 'Low'
              WHEN pieces * 36 < 3 * units_sold THEN 'Normal'
              WHEN pieces * 36 < 6 * units_sold THEN 'Excess'
              ELSE 'Dead Stock' END AS stock_status
  FROM pos0
),
abc AS (
  SELECT store_id, item_id, revenue,
         CAST(row_number() OVER w AS BIGINT) AS position,
         CASE WHEN sum(revenue) OVER s = 0 THEN NULL
              ELSE 100.0 * CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER s AS DOUBLE) END AS revenue_contribution,
         CAST(sum(revenue) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS cumulative_revenue,
         sum(revenue) OVER s AS total
  FROM pos
  WINDOW w AS (PARTITION BY store_id ORDER BY revenue DESC, item_id ASC), s AS (PARTITION BY store_id)
),
abc2 AS (
  SELECT store_id, item_id, revenue, position, revenue_contribution, cumulative_revenue,
         CASE WHEN total = 0 THEN NULL
              ELSE 100.0 * CAST(cumulative_revenue AS DOUBLE) / CAST(total AS DOUBLE) END AS cumulative_pct,
         CASE WHEN cumulative_revenue * 100 <= 80 * total THEN 'A'
              WHEN cumulative_revenue * 100 <= 95 * total THEN 'B' ELSE 'C' END AS abc_category
  FROM abc
)"""


def written(rows: DataFrame, name: str, out_dir: str | None) -> DataFrame:
    """Write a result table to ``out_dir``, or to the shared work folder, and read it back."""
    path = f"{out_dir or work_dir(rows.sparkSession, name)}/{name}"
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.parquet(path)
