"""Cleaning the till feed, stock counts and board rates.

Every table arrives with re-sends and corrections. "Latest version per key"
is written as one grouped ``max_by`` over a struct of the needed columns:
it shuffles once on the key, combines map-side, and never sorts a whole
partition the way a ``row_number`` window would. Keys here (a line, a
count, a day's rate) carry a handful of versions each, so no group is hot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hallmark.functions.columns import canonical_customer_type, canonical_metal
from hallmark.schemas import BILL_LINES

LINE_COLUMNS = [f.name for f in BILL_LINES.fields]
# Columns the validity rule reads.
_VALIDITY_COLUMNS = ("quantity", "discount_pct", "mrp", "discount_amount", "final_price")


def latest_by(df: DataFrame, key: Sequence[str], order: Column | str,
              columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order``.

    Ties on ``order`` must be exact copies (the feeds promise this), so any
    of them may win. ``columns`` limits the carried columns, which keeps
    the Parquet scan pruned to what the caller needs.
    """
    key = list(key)
    cols = [c for c in (columns or df.columns) if c not in key]
    order_col = F.col(order) if isinstance(order, str) else order
    picked = df.groupBy(*key).agg(F.max_by(F.struct(*cols), order_col).alias("_latest"))
    return picked.select(*key, *[F.col(f"_latest.{c}").alias(c) for c in cols])


def current_line_versions(lines: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Each line's latest version (greatest ``recorded_at``); exact re-sends count once."""
    wanted = list(dict.fromkeys(list(columns or LINE_COLUMNS) + ["recorded_at"]))
    return latest_by(lines, ["line_id"], "recorded_at", [c for c in wanted if c != "line_id"])


def reject_reason() -> Column:
    """Why a current line version is invalid, or NULL when it is valid."""
    bad_qty = F.coalesce(F.col("quantity") <= 0, F.lit(True))
    bad_disc = F.coalesce(~F.col("discount_pct").between(0, 100), F.lit(True))
    bad_final = F.coalesce(F.col("final_price") != F.col("mrp") - F.col("discount_amount"), F.lit(True))
    reasons = F.concat_ws(
        ";",
        F.when(bad_qty, F.lit("quantity_not_positive")),
        F.when(bad_disc, F.lit("discount_out_of_range")),
        F.when(bad_final, F.lit("final_price_mismatch")),
    )
    return F.when(reasons != "", reasons)


def canonicalize_lines(df: DataFrame) -> DataFrame:
    """Trim and spell customer type and metal canonically; add ``sale_month``."""
    out = df
    if "customer_type" in df.columns:
        out = out.withColumn("customer_type", canonical_customer_type("customer_type"))
    if "metal" in df.columns:
        out = out.withColumn("metal", canonical_metal("metal"))
    if "sale_date" in df.columns:
        out = out.withColumn("sale_month", F.trunc("sale_date", "month"))
    return out


def classify_versions(current: DataFrame) -> DataFrame:
    """Current versions with ``reject_reason`` (NULL = valid) and canonical text columns."""
    return canonicalize_lines(current.withColumn("reject_reason", reject_reason()))


def clean_lines(lines: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """The clean sales lines: latest version per ``line_id``, kept only when valid.

    A line whose latest version is invalid is left out even when an older
    version was valid. ``columns`` (default: all) are carried through, plus
    ``sale_month`` when ``sale_date`` is among them.
    """
    cols = list(columns or LINE_COLUMNS)
    needed = list(dict.fromkeys(cols + list(_VALIDITY_COLUMNS)))
    current = current_line_versions(lines, needed)
    valid = current.filter(reject_reason().isNull())
    out = canonicalize_lines(valid.select(*["line_id"] + [c for c in cols if c != "line_id"]))
    return out


def split_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean sales, quarantine) from raw lines; quarantine keeps the reason."""
    classified = classify_versions(current_line_versions(lines))
    clean = classified.filter(F.col("reject_reason").isNull()).drop("reject_reason")
    quarantine = classified.filter(F.col("reject_reason").isNotNull())
    return clean.select(*LINE_COLUMNS, "sale_month"), quarantine


def current_stock_counts(counts: DataFrame) -> DataFrame:
    """One count per (store, SKU, count date): greatest ``counted_at``, then greatest ``count_id``."""
    cols = ["count_id", "counted_at", "current_stock_pcs", "total_stock_weight", "current_rate",
            "last_purchase_date"]
    return latest_by(counts, ["store_id", "item_id", "count_date"],
                     F.struct("counted_at", "count_id"), cols)


def current_metal_rates(rates: DataFrame) -> DataFrame:
    """One board rate per (day, metal, purity): the last non-NULL publication."""
    published = rates.filter(F.col("rate_per_gram").isNotNull())
    return latest_by(published, ["rate_date", "metal", "purity"], "published_at",
                     ["rate_per_gram", "published_at"])
