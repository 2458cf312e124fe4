"""Continuous ingest of till lines and stock counts, and the tables derived from them.

Every job reads a folder of arriving Parquet files with Structured Streaming and handles
each micro-batch in ``foreachBatch``:

1. the batch's new line versions are added to the sales table as a partition of their own;
2. a derived job restates only what the batch touched -- the days, lines or store-months of the
   new versions *and* of those they replace -- and adds these rows to its own table, where
   the latest batch holds.

What a batch writes depends only on its rows and on earlier batches, so repeating it after a stop
gives the same tables (see :mod:`hallmark.sources.batches`). No watermark is set: a
line recorded months after its sale, or a correction of it, is applied like any other. Progress lives
in the query's checkpoint folder; a new progress folder needs new output tables.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hallmark.operators import pricing as pr
from hallmark.operators.customers import new_repeat_customers
from hallmark.operators.ingest import latest_by
from hallmark.plans.ingest import ingest_count_batch, ingest_line_batch, line_changes, read_sales, write_changes
from hallmark.plans.sales import line_totals, summarize_months, with_customer_counts
from hallmark.schemas import BILL_LINES, STOCK_COUNTS
from hallmark.session import checkpoint_root
from hallmark.sources.batches import read_batches, write_batch

Handler = Callable[[DataFrame, int], None]


# ------------------------------------------------------------------ sources

def line_arrivals(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Bill lines arriving as Parquet files in ``source_dir``, oldest file first.

    A micro-batch takes all files that have arrived, or ``files_per_batch`` of them.
    """
    reader = spark.readStream.schema(BILL_LINES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def count_arrivals(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Stock counts arriving as Parquet files in ``source_dir``, oldest file first.

    A micro-batch takes all files that have arrived, or ``files_per_batch`` of them.
    """
    reader = spark.readStream.schema(STOCK_COUNTS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def run_stream(stream: DataFrame, handler: Handler, checkpoint_dir: str,
               trigger: dict | None = None) -> None:
    """Run ``handler`` on each micro-batch until the query stops.

    The default trigger processes everything that has arrived and stops, as
    a scheduled job would; pass ``{"processingTime": "1 minute"}`` to keep a
    query running. Either way progress is saved in ``checkpoint_dir`` and a
    restart resumes after the last committed batch.
    """
    query = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint_dir)
             .trigger(**(trigger or {"availableNow": True})).start())
    query.awaitTermination()


# ---------------------------------------------------------------- raw tables

def sales_handler(spark: SparkSession, out_dir: str) -> Handler:
    """Add each batch of line versions to the sales table."""
    return lambda batch, batch_id: ingest_line_batch(spark, batch, out_dir, batch_id)


def stock_handler(stock_path: str) -> Handler:
    """Add each batch of stock counts to the stock table."""
    return lambda batch, batch_id: ingest_count_batch(batch, stock_path, batch_id)


def _applied(spark: SparkSession, batch: DataFrame, out_dir: str, batch_id: int) -> DataFrame:
    """Add a batch to the sales table and return the lines it changed, kept for the derived tables."""
    checkpoint_root(spark)
    changes = line_changes(spark, batch, out_dir, batch_id).checkpoint()
    write_changes(changes, out_dir, batch_id)
    return changes


def _touched(changes: DataFrame, *columns: str) -> DataFrame:
    """Different values of ``columns`` in the changed lines, before and after."""
    old = changes.where("old is not null").select(*(F.col(f"old.{c}").alias(c) for c in columns))
    return changes.select(*columns).union(old).distinct()


def _sales_of(spark: SparkSession, out_dir: str, touched: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Some columns of the clean lines of the months in ``touched``: the calendar bounds their number."""
    return read_sales(spark, out_dir, [r[0] for r in touched.select("sale_month").distinct().collect()], columns)


def _latest(spark: SparkSession, path: str, schema: str, key: list[str], before: int | None = None) -> DataFrame:
    """A derived table as of its last batch, or as it stood before a given one."""
    layout = T.StructType.fromDDL(schema)
    rows = read_batches(spark, path, layout, before)
    return latest_by(rows, key, "batch_id", [c for c in layout.fieldNames() if c not in key]).select(*layout.fieldNames())


# ---------------------------------------------------------- daily revenue

DAILY_SCHEMA = "store_id long, sale_date date, revenue decimal(28,2), lines long, bills long"


def daily_revenue_handler(spark: SparkSession, out_dir: str) -> Handler:
    """Keep daily revenue, lines and bills per store current, restating every touched day."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        days = _touched(_applied(spark, batch, out_dir, batch_id), "store_id", "sale_date", "sale_month")
        keys = ["store_id", "sale_date"]
        sums = _sales_of(spark, out_dir, days, [*keys, "transaction_id", "final_price"]).join(days, keys, "left_semi").groupBy(*keys).agg(
            F.sum("final_price").cast("decimal(28,2)").alias("revenue"), F.count("*").alias("lines"), F.count_distinct("transaction_id").alias("bills"))
        write_batch(days.select(*keys).join(sums, keys, "left"), f"{out_dir}/daily_store_revenue", batch_id)
    return handle


def read_daily_revenue(spark: SparkSession, out_dir: str) -> DataFrame:
    """Days with sales; one that lost its last line drops out."""
    return _latest(spark, f"{out_dir}/daily_store_revenue", DAILY_SCHEMA, ["store_id", "sale_date"]).where("lines > 0")


# ---------------------------------------------------------- leakage alerts

ALERT_SCHEMA = ("line_id string, store_id long, sale_date date, customer_type string, discount_pct decimal(5,2), cap_pct decimal(5,2), "
                "leakage double, over_cap boolean")


def leakage_alert_handler(spark: SparkSession, out_dir: str) -> Handler:
    """Raise an alert per line over its type's cap; withdraw it when a newer version is not.

    Besides the current alerts, each batch adds those it raised and withdrew to ``alert_events``, for whoever must be notified.
    """
    caps = pr.caps_table(spark)

    def handle(batch: DataFrame, batch_id: int) -> None:
        changes = _applied(spark, batch, out_dir, batch_id)
        excess = pr.excess_discount_lines(changes, caps).select("line_id", "cap_pct", "leakage", "over_cap")
        over = F.col("over_cap") & F.col("reject_reason").isNull()
        rows = changes.join(excess, "line_id").withColumn("over_cap", over).select(*T.StructType.fromDDL(ALERT_SCHEMA).fieldNames())
        raised = _latest(spark, f"{out_dir}/leakage_alerts", ALERT_SCHEMA, ["line_id"], batch_id).where("over_cap").select("line_id", F.lit(True).alias("was"))
        action = F.when(F.col("over_cap"), "raise").when(F.col("was"), "withdraw")
        events = rows.join(raised, "line_id", "left").withColumn("action", action).where("action is not null").drop("was", "over_cap")
        write_batch(events, f"{out_dir}/alert_events", batch_id)
        write_batch(rows, f"{out_dir}/leakage_alerts", batch_id)
    return handle


def read_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    return _latest(spark, f"{out_dir}/leakage_alerts", ALERT_SCHEMA, ["line_id"]).where("over_cap").drop("over_cap")


# ---------------------------------------------------------- monthly summary

#: Columns of the bill lines that the monthly summary is made from.
SUMMARY_COLUMNS = ("store_id", "sale_date", "transaction_id", "customer_id", "metal", "quantity", "weight_grams", "final_price", "mrp",
                   "discount_amount", "making_charges_amt", "gst_amount")
PRESENCE_SCHEMA = "customer_id long, store_id long, sale_month date, lines long"


def monthly_summary_handler(spark: SparkSession, out_dir: str) -> Handler:
    """Keep the per-store monthly summary current, restating every month a batch can change.

    A month changes when one of its lines changes, and also when a customer who bought in it gains (or loses) an
    earlier first purchase anywhere in the chain, turning new into repeat. Three tables carry this:

    * ``month_totals`` - line totals, restated for the months of changed lines;
    * ``customer_months`` - the lines each customer has in a store and month, restated for the customers of changed lines;
    * ``month_buyers`` - new and repeat customers, restated for all months in which one of these customers bought.

    So only the sales lines of touched months are read; customers' histories come from the second, much smaller table.
    """
    cell, triple = ["store_id", "sale_month"], ["customer_id", "store_id", "sale_month"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        touched = _touched(_applied(spark, batch, out_dir, batch_id), *triple)
        cells = touched.select(*cell).distinct()
        sales = _sales_of(spark, out_dir, cells, [*SUMMARY_COLUMNS, "sale_month"]).join(cells, cell, "left_semi")
        write_batch(cells.join(line_totals(sales), cell, "left"), f"{out_dir}/month_totals", batch_id)

        known = touched.where("customer_id is not null")
        counts = sales.groupBy(*triple).agg(F.count("*").alias("lines"))
        write_batch(known.join(counts, triple, "left").fillna(0, ["lines"]), f"{out_dir}/customer_months", batch_id)
        bought = _latest(spark, f"{out_dir}/customer_months", PRESENCE_SCHEMA, triple).where("lines > 0").select(*triple)
        theirs = bought.join(known.select("customer_id").distinct(), "customer_id", "left_semi").select(*cell)
        changed = cells.union(theirs).distinct().checkpoint()
        buyers = bought.join(changed, cell, "left_semi").select("customer_id").distinct()
        counted = new_repeat_customers(bought.join(buyers, "customer_id", "left_semi"), by=("store_id",))
        write_batch(changed.join(counted, cell, "left"), f"{out_dir}/month_buyers", batch_id)
    return handle


def read_monthly_summary(spark: SparkSession, out_dir: str) -> DataFrame:
    """The summary of every store and month with sales, as :func:`hallmark.plans.sales.monthly_sales_summary` gives it."""
    lines = spark.createDataFrame([], T.StructType([*(BILL_LINES[c] for c in SUMMARY_COLUMNS), T.StructField("sale_month", T.DateType())]))
    cell, held = ["store_id", "sale_month"], []
    for name, like in (("month_totals", line_totals(lines)), ("month_buyers", new_repeat_customers(lines, by=("store_id",)))):
        rows = read_batches(spark, f"{out_dir}/{name}", like.schema)
        held.append(latest_by(rows, cell, "batch_id", [c for c in like.columns if c not in cell]))
    return with_customer_counts(held[0].where("total_transactions > 0"), held[1]).select(*summarize_months(lines).columns)
