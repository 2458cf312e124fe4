"""What discounts do to demand, and what holding them to their caps would then save."""

from __future__ import annotations

import datetime as dt
import math
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hallmark.functions.columns import exact_mean
from hallmark.operators.pricing import excess_amounts

# Functions defined here run on executors; ship this module with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _month_effects(cells: DataFrame, months: int) -> DataFrame:
    """Cross products of month marks, discount and demand after taking out item means: (customer_type, i, j, value).

    Rows and columns below ``months`` are the months, then come discount and demand. At (-1, 0) and (-1, 1) stand the
    numbers of cells and of items. A task adds up its items before anything is shuffled.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        counts: dict[str, list[int]] = {}
        for batch in batches:
            for kind, held in zip(batch["customer_type"], batch["cells"], strict=True):
                at = np.array([c["month"] for c in held])
                x = np.zeros((len(held), months + 2))
                x[np.arange(len(held)), at] = 1.0
                x[:, months], x[:, months + 1] = [c["d"] for c in held], [c["y"] for c in held]
                x -= x.mean(axis=0)
                sums[kind] = sums.get(kind, 0.0) + x.T @ x
                counts.setdefault(kind, [0, 0])
                counts[kind][0] += len(held)
                counts[kind][1] += 1
        for kind, total in sums.items():
            i, j = np.indices(total.shape)
            yield pd.DataFrame({"customer_type": kind, "i": [*i.ravel(), -1, -1], "j": [*j.ravel(), 0, 1], "value": [*total.ravel(), *map(float, counts[kind])]})

    items = cells.groupBy("customer_type", "item_id").agg(F.collect_list(F.struct("month", "d", "y")).alias("cells"))
    return items.select("customer_type", "cells").mapInPandas(run, "customer_type string, i int, j int, value double").groupBy(
        "customer_type", "i", "j").agg(F.sum("value").alias("value"))


def discount_response(lines: DataFrame, start: dt.date = dt.date(2022, 1, 1), months: int = 36) -> DataFrame:
    """How demand reacts to discounts per customer type: (customer_type, cells, response, std_error).

    The pieces sold of an item in a month are explained by the item, the month and the mean discount. Items can be many, so
    their effect is taken out by subtracting each item's own means; the months' effects then are one small
    system of equations. ``response`` is the change in log pieces for a point of discount. It is NULL, like its error, when too
    few cells or no varying discounts are left.
    """
    cells = lines.groupBy("customer_type", "item_id", F.months_between("sale_month", F.lit(start)).cast("int").alias("month")).agg(
        F.log(F.sum("quantity").cast("double")).alias("y"), exact_mean("discount_pct").alias("d"))

    def solve(part: pd.DataFrame) -> pd.DataFrame:
        held, counts = part[part["i"] >= 0], part[part["i"] < 0].sort_values("j")["value"].astype(int).tolist()
        a = np.zeros((months + 2, months + 2))
        a[held["i"], held["j"]] = held["value"]
        seen = int(part["months"].iloc[0])
        effects = np.linalg.pinv(a[:months, :months], rcond=1e-10, hermitian=True)
        rest = a[months:, months:] - a[months:, :months] @ effects @ a[:months, months:]
        free, spread = counts[0] - counts[1] - seen, rest[0, 0]
        response = error = None
        if free >= 1 and spread > 1e-9 * max(1.0, a[months, months]):
            response = rest[0, 1] / spread
            error = math.sqrt(max(0.0, rest[1, 1] - response * rest[0, 1]) / free / spread)
        return pd.DataFrame({"customer_type": [part["customer_type"].iloc[0]], "cells": [counts[0]], "response": pd.Series([response], dtype="float64"),
                             "std_error": pd.Series([error], dtype="float64")})

    present = cells.groupBy("customer_type").agg(F.count_distinct("month").alias("months"))
    return _month_effects(cells, months).join(present, "customer_type").groupBy("customer_type").applyInPandas(
        solve, "customer_type string, cells long, response double, std_error double")


def capping_effect(lines: DataFrame, caps: DataFrame, response: DataFrame, years: float = 3.0) -> DataFrame:
    """What holding discounts to their caps would save a year, as customers then buy less: one row for each capped type.

    ``annual_leakage`` assumes that nobody reacts; ``saving_low`` and ``saving_high`` bound the saving at two standard errors
    of :func:`discount_response`. Lines are first added up per discount, of which there are 10,001 at most.
    """
    over = excess_amounts(lines, caps).where("_excess > 0").groupBy("customer_type", "cap_pct", "discount_pct").agg(F.sum("mrp").cast("double").alias("mrp"))
    over = over.join(response, "customer_type", "left")
    cap, given = F.col("cap_pct").cast("double") / 100, F.col("discount_pct").cast("double") / 100

    def saving(b: Column) -> Column:
        return F.sum(F.col("mrp") * ((1 - cap) * F.exp(-b * (given - cap) * 100) - (1 - given))) / years

    b, width = F.col("response"), F.col("std_error") * 1.96
    sums = over.groupBy("customer_type").agg(saving(F.lit(0.0)).alias("annual_leakage"), saving(b).alias("annual_saving"),
                                             saving(b - width).alias("_less"), saving(b + width).alias("_more"))
    known = [F.when(F.col("response").isNotNull(), F.coalesce(c, F.lit(0.0))).alias(name) for name, c in (
        ("annual_saving", F.col("annual_saving")), ("saving_low", F.least("_less", "_more")), ("saving_high", F.greatest("_less", "_more")))]
    return caps.select("customer_type").join(response, "customer_type", "left").join(sums, "customer_type", "left").select(
        "customer_type", F.coalesce("cells", F.lit(0)).cast("long").alias("cells"), "response", "std_error",
        F.coalesce("annual_leakage", F.lit(0.0)).alias("annual_leakage"), *known)
