"""Ingest jobs: clean sales table with quarantine, current stock counts and daily board rates.

Each job writes its input as a batch of a table that later batches are added to (see
:mod:`hallmark.sources.batches`). The latest version of a key holds, so a late batch, a re-sent
batch or a run restarted after a failure all give the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hallmark.operators import ingest
from hallmark.schemas import BILL_LINES, METAL_RATES, STOCK_COUNTS
from hallmark.session import work_dir
from hallmark.sources import read_table
from hallmark.sources.batches import read_batches, write_batch

SALES_SCHEMA = T.StructType(BILL_LINES.fields + [T.StructField("sale_month", T.DateType(), True)])
LINE_STATE_SCHEMA = T.StructType(
    [f for f in BILL_LINES.fields] + [T.StructField("reject_reason", T.StringType(), True),
                                      T.StructField("sale_month", T.DateType(), True)])
STOCK_SCHEMA = T.StructType([STOCK_COUNTS[c] for c in ("store_id", "item_id", "count_id", "counted_at",
                                                       "current_stock_pcs", "total_stock_weight", "current_rate",
                                                       "last_purchase_date", "count_date")])
RATES_SCHEMA = T.StructType([METAL_RATES[c] for c in ("rate_date", "metal", "purity", "rate_per_gram",
                                                      "published_at")])


#: Reason of the rows that take a line out of the month it stood in before.
MOVED = "moved"
_OLD = ["recorded_at", "store_id", "sale_date", "customer_id", "sale_month"]


def line_changes(spark: SparkSession, raw: DataFrame, out_dir: str, batch_id: int) -> DataFrame:
    """The lines that a batch of raw bill lines changes, with the version stored before as ``old`` (NULL for new lines).

    Re-sent and outdated versions change nothing. Of the stored lines, only ids and the columns of ``old`` are read.
    """
    versions = ingest.classify_versions(ingest.current_line_versions(raw))
    stored = read_batches(spark, f"{out_dir}/sales", LINE_STATE_SCHEMA, before=batch_id)
    stored = stored.where(F.coalesce("reject_reason", F.lit("")) != MOVED).join(versions.select("line_id"), "line_id", "left_semi")
    old = ingest.latest_by(stored, ["line_id"], "recorded_at", _OLD).select("line_id", F.struct(*_OLD).alias("old"))
    return versions.join(old, "line_id", "left").where("old is null or recorded_at > old.recorded_at")


def write_changes(changes: DataFrame, out_dir: str, batch_id: int) -> None:
    """Add the lines of :func:`line_changes` to the sales table.

    A month's partition tells by itself which lines stand in it: where a correction changes a line's month, a row
    in the month before takes it out there.
    """
    # Both rows of such a line come from one pass, so that the changes are not worked out twice.
    here, before = F.struct("sale_month", "reject_reason"), F.struct(F.col("old.sale_month").alias("sale_month"), F.lit(MOVED).alias("reject_reason"))
    places = F.when(F.col("old.sale_month") != F.col("sale_month"), F.array(here, before)).otherwise(F.array(here))
    rows = changes.withColumn("place", F.explode(places)).withColumns({c: F.col(f"place.{c}") for c in ("sale_month", "reject_reason")})
    write_batch(rows.select(*LINE_STATE_SCHEMA.fieldNames()), f"{out_dir}/sales", batch_id, "sale_month")


def ingest_line_batch(spark: SparkSession, raw: DataFrame, out_dir: str, batch_id: int = 0) -> None:
    """Add a batch of raw bill lines to the sales table under ``out_dir``.

    The latest ``recorded_at`` per ``line_id`` decides. An invalid version is kept with its reason and
    hides older valid ones.
    """
    write_changes(line_changes(spark, raw, out_dir, batch_id), out_dir, batch_id)


def _current(spark: SparkSession, out_dir: str, months: Sequence | None = None, columns: Sequence[str] | None = None) -> DataFrame:
    key, wanted = ["line_id", "sale_month"], list(columns or SALES_SCHEMA.fieldNames())
    carried = [c for c in LINE_STATE_SCHEMA.fieldNames() if c not in key and (c in wanted or c == "reject_reason")]
    rows = read_batches(spark, f"{out_dir}/sales", LINE_STATE_SCHEMA)
    if months is not None:
        rows = rows.where(F.col("sale_month").isin(list(months)))
    # A batch has a line once in each month, so only several batches can hold versions to choose from.
    if len(rows.select("batch_id").distinct().take(2)) < 2:
        return rows.select(*key, *carried)
    return ingest.latest_by(rows, key, "recorded_at", carried)


def read_sales(spark: SparkSession, out_dir: str, months: Sequence | None = None, columns: Sequence[str] | None = None) -> DataFrame:
    """The clean sales lines, of some months or all: the latest version of each line, where it is valid.

    ``columns`` limits what is read and carried to these columns.
    """
    return _current(spark, out_dir, months, columns).where("reject_reason is null").select(*(columns or SALES_SCHEMA.fieldNames()))


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """Lines whose latest version is invalid, with the reason."""
    return _current(spark, out_dir).where(F.col("reject_reason") != MOVED).select(*LINE_STATE_SCHEMA.fieldNames())


def ingest_bill_lines(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Validate the till lines, quarantine bad current versions and write the clean sales table.

    The table is partitioned by ``sale_month``; the result is read back from it.
    """
    out_dir = out_dir or work_dir(spark, "sales")
    ingest_line_batch(spark, read_table(spark, root, "bill_lines"), out_dir)
    return read_sales(spark, out_dir)


INGEST_BILL_LINES_SQL = """WITH cur AS (
  SELECT * FROM bill_lines
  QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY recorded_at DESC) = 1
)
SELECT * REPLACE (
    CASE WHEN lower(trim(customer_type)) = 'walk-in' THEN 'Walk-in'
         WHEN lower(trim(customer_type)) = 'wedding' THEN 'Wedding'
         WHEN lower(trim(customer_type)) = 'wholesale' THEN 'Wholesale'
         ELSE trim(customer_type) END AS customer_type,
    CASE WHEN lower(trim(metal)) = 'gold' THEN 'Gold' WHEN lower(trim(metal)) = 'silver' THEN 'Silver'
         ELSE trim(metal) END AS metal),
    CAST(date_trunc('month', sale_date) AS DATE) AS sale_month
FROM cur WHERE quantity > 0 AND discount_pct BETWEEN 0 AND 100 AND final_price = mrp - discount_amount"""


def ingest_count_batch(raw: DataFrame, path: str, batch_id: int = 0) -> None:
    """Add a batch of stock counts to the stock table."""
    write_batch(raw.select(*STOCK_SCHEMA.fieldNames()), path, batch_id, "count_date")


STOCK_COLUMNS = ["store_id", "item_id", "count_date", "count_id", "counted_at", "current_stock_pcs",
                 "total_stock_weight", "current_rate", "last_purchase_date"]


def read_stock(spark: SparkSession, path: str) -> DataFrame:
    """Current stock: per (store, SKU, count date) the latest ``counted_at`` (then ``count_id``) holds."""
    return ingest.current_stock_counts(read_batches(spark, path, STOCK_SCHEMA)).select(*STOCK_COLUMNS)


def ingest_stock_counts(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The current stock table: one valid count per store, SKU and count date."""
    path = f"{out_dir or work_dir(spark, 'stock')}/stock"
    ingest_count_batch(read_table(spark, root, "stock_counts"), path)
    return read_stock(spark, path)


INGEST_STOCK_COUNTS_SQL = """SELECT store_id, item_id, count_date, count_id, counted_at, current_stock_pcs,
       total_stock_weight, current_rate, last_purchase_date
FROM stock_counts
QUALIFY row_number() OVER (PARTITION BY store_id, item_id, count_date ORDER BY counted_at DESC, count_id DESC) = 1"""


def ingest_rate_batch(raw: DataFrame, path: str, batch_id: int = 0) -> None:
    """Add a batch of board rates to the rate table."""
    write_batch(raw.where("rate_per_gram is not null").select(*RATES_SCHEMA.fieldNames()), path, batch_id)


def ingest_metal_rates(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The daily rate table: the last publication per day and rate series; gaps stay gaps."""
    path = f"{out_dir or work_dir(spark, 'rates')}/rates"
    ingest_rate_batch(read_table(spark, root, "metal_rates"), path)
    return ingest.current_metal_rates(read_batches(spark, path, RATES_SCHEMA)).select(*RATES_SCHEMA.fieldNames())


INGEST_METAL_RATES_SQL = """SELECT rate_date, metal, purity, rate_per_gram, published_at FROM metal_rates
WHERE rate_per_gram IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY rate_date, metal, purity ORDER BY published_at DESC) = 1"""
