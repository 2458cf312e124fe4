"""Calendar columns of a sale date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def month_start(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.trunc(c, "month")


def calendar_columns(df: DataFrame, date_col: str = "sale_date") -> DataFrame:
    """Year, month, weekday index (1 = Monday) and name, month start, month label and abbreviation."""
    d = F.col(date_col)
    return df.withColumns({
        "year": F.year(d),
        "month": F.month(d),
        "weekday_index": F.weekday(d) + 1,
        "weekday_name": F.date_format(d, "EEEE"),
        "month_start": F.trunc(d, "month"),
        "year_month": F.date_format(d, "yyyy-MM"),
        "month_abbr": F.date_format(d, "MMM"),
    })
