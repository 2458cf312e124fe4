"""Column expressions shared by the operators (all JVM-side, codegen friendly)."""

from hallmark.functions.columns import (
    canonical_customer_type, canonical_metal, ceil_div, ceil_snapped, exact_mean,
    exact_stddev_samp, inv_norm_cdf, line_number, pct, ratio, snap_whole,
)
from hallmark.functions.calendar import calendar_columns, month_start
from hallmark.functions.display import display_columns, to_crore, to_lakhs, to_thousands

__all__ = [
    "canonical_customer_type", "canonical_metal", "ceil_div", "ceil_snapped", "exact_mean",
    "exact_stddev_samp", "inv_norm_cdf", "line_number", "pct", "ratio", "snap_whole",
    "calendar_columns", "month_start", "display_columns", "to_crore", "to_lakhs", "to_thousands",
]
