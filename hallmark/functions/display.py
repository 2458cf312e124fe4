"""Display scaling used in the reports: thousands, lakhs (1e5), crores (1e7), kilograms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def to_thousands(c: Column) -> Column:
    return c.cast("double") / F.lit(1e3)


def to_lakhs(c: Column) -> Column:
    return c.cast("double") / F.lit(1e5)


def to_crore(c: Column) -> Column:
    return c.cast("double") / F.lit(1e7)


def display_columns(df: DataFrame, amount_col: str, name_col: str | None = None,
                    metal_col: str | None = None, weight_col: str | None = None) -> DataFrame:
    """Add scaled amounts, a formatted rupee string and a short item label.

    The label is the first 20 characters of the name followed by the metal's
    initial in parentheses, as the charts print it.
    """
    amount = F.col(amount_col)
    out = df.withColumns({
        f"{amount_col}_thousands": to_thousands(amount),
        f"{amount_col}_lakhs": to_lakhs(amount),
        f"{amount_col}_crore": to_crore(amount),
        f"{amount_col}_text": F.concat(F.lit("Rs. "), F.format_number(amount.cast("double"), 0)),
    })
    if name_col and metal_col:
        out = out.withColumn("item_label", F.concat(
            F.substring(F.col(name_col), 1, 20), F.lit(" ("), F.substring(F.col(metal_col), 1, 1), F.lit(")")))
    if weight_col:
        out = out.withColumn(f"{weight_col}_kg", F.col(weight_col).cast("double") / F.lit(1000.0))
    return out
