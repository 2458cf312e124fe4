"""Declared schemas of the input tables; reads never infer types."""

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
WEIGHT = T.DecimalType(18, 3)
PCT = T.DecimalType(5, 2)


def _schema(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


BILL_LINES = _schema(
    ("line_id", T.StringType()), ("transaction_id", T.LongType()), ("store_id", T.LongType()),
    ("sale_date", T.DateType()), ("recorded_at", T.TimestampNTZType()), ("customer_id", T.LongType()),
    ("customer_type", T.StringType()), ("customer_location", T.StringType()), ("payment_mode", T.StringType()),
    ("metal", T.StringType()), ("item_id", T.StringType()), ("item_category", T.StringType()),
    ("item_name", T.StringType()), ("quantity", T.LongType()), ("weight_grams", WEIGHT),
    ("metal_rate_per_gram", MONEY), ("base_metal_value", MONEY), ("making_charges_pct", PCT),
    ("making_charges_amt", MONEY), ("gst_amount", MONEY), ("mrp", MONEY), ("discount_pct", PCT),
    ("discount_amount", MONEY), ("final_price", MONEY),
)

STOCK_COUNTS = _schema(
    ("count_id", T.LongType()), ("store_id", T.LongType()), ("item_id", T.StringType()),
    ("count_date", T.DateType()), ("counted_at", T.TimestampNTZType()), ("current_stock_pcs", T.LongType()),
    ("total_stock_weight", WEIGHT), ("current_rate", MONEY), ("last_purchase_date", T.DateType()),
)

CATALOGUE = _schema(
    ("item_id", T.StringType()), ("serial", T.LongType()), ("metal", T.StringType()),
    ("item_name", T.StringType()), ("item_category", T.StringType()), ("purity", T.StringType()),
    ("avg_weight_per_pc", T.DoubleType()), ("making_charges_pct", PCT), ("supplier_code", T.StringType()),
    ("supplier_lead_days", T.LongType()), ("reorder_level", T.LongType()), ("reorder_quantity", T.LongType()),
    ("introduced_on", T.DateType()),
)

CUSTOMER_MASTER = _schema(
    ("customer_id", T.LongType()), ("full_name", T.StringType()), ("customer_type", T.StringType()),
    ("town", T.StringType()), ("phone_masked", T.StringType()), ("registered_on", T.DateType()),
    ("home_store_id", T.LongType()),
)

METAL_RATES = _schema(
    ("rate_date", T.DateType()), ("metal", T.StringType()), ("purity", T.StringType()),
    ("rate_per_gram", MONEY), ("published_at", T.TimestampNTZType()),
)

PURCHASE_RECEIPTS = _schema(
    ("receipt_id", T.LongType()), ("store_id", T.LongType()), ("item_id", T.StringType()),
    ("received_on", T.DateType()), ("recorded_at", T.TimestampNTZType()), ("pieces", T.LongType()),
    ("cost_amount", MONEY),
)

TABLES = {
    "bill_lines": BILL_LINES,
    "stock_counts": STOCK_COUNTS,
    "catalogue": CATALOGUE,
    "customer_master": CUSTOMER_MASTER,
    "metal_rates": METAL_RATES,
    "purchase_receipts": PURCHASE_RECEIPTS,
}

# Columns of the clean sales table: every bill line column plus its month.
SALES_COLUMNS = [f.name for f in BILL_LINES.fields] + ["sale_month"]
