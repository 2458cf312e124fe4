"""Yearly revenue forecasts for the chain, its stores and their item categories that add up.

Every series, however sparse, is forecast from its own years: the months' usual shares of a
year, at the level of the last year and with half of its growth, so a series that repeats itself
is forecast to do so again. Each level sees what the others cannot: totals are steadier, details know
the mix. Going up, every total is set halfway between its own forecast and the sum
of its parts; going down, the parts are moved to it by their size. All of it is grouping
and joining of one row per series and month, never of sales lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STORE, CATEGORY = ["store_id"], ["store_id", "item_category"]
LEVELS = {"chain": [], "store": STORE, "category": CATEGORY}


def year_ahead(series: DataFrame, by: Sequence[str], year: int) -> DataFrame:
    """Monthly forecast of ``year`` for every series (*by, period, value): (*by, month, forecast).

    Later years weigh more in the months' shares: the first 1, the second 2 and so on. Growth is the last year's
    total against the one before, between a half and double, and its square root is carried on.
    """
    by, names = [*by, "_all"], by  # the chain is one series without a key of its own
    years = series.withColumn("_all", F.lit(1)).select(*by, F.year("period").alias("y"), F.month("period").alias("month"), "value")
    years = years.where(F.col("y") < year)
    first = years.agg(F.min("y")).first()[0]
    totals = years.groupBy(*by, "y").agg(F.sum("value").alias("total"))
    level = totals.groupBy(*by).agg(F.coalesce(F.sum(F.when(F.col("y") == year - 1, F.col("total"))), F.lit(0.0)).alias("last"),
                                    F.sum(F.when(F.col("y") == year - 2, F.col("total"))).alias("before"))
    growth = F.when((F.col("last") > 0) & (F.col("before") > 0), F.sqrt(F.greatest(F.lit(0.5), F.least(F.lit(2.0), F.col("last") / F.col("before")))))
    weight = F.when(F.col("total") != 0, F.col("y") - (first or year) + 1)
    share = F.sum(weight * F.col("value") / F.col("total")) / F.sum(weight)
    keys = [*by, "y"]
    shares = years.join(totals, keys).groupBy(*by, "month").agg(share.alias("share"))
    return shares.join(level, by).select(*names, "month", F.coalesce(F.col("share") * F.col("last") * F.coalesce(growth, F.lit(1.0)), F.lit(0.0)).alias("forecast"))


def _moved(parts: DataFrame, totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``parts`` changed so that ``forecast`` adds up to ``target`` of ``totals``, by size; equally where all are 0."""
    sums = parts.groupBy(*keys).agg(F.sum("forecast").alias("_sum"), F.sum(F.abs("forecast")).alias("_size"), F.count("*").alias("_n"))
    share = F.when(F.col("_size") > 0, F.abs("forecast") / F.col("_size")).otherwise(1 / F.col("_n"))
    return parts.join(sums.join(totals, list(keys)), list(keys)).withColumn(
        "forecast", F.col("forecast") + (F.col("target") - F.col("_sum")) * share).select(*parts.columns)


def forecasts(series: DataFrame, year: int) -> dict[str, DataFrame]:
    """Each level's own forecast of ``year`` from the series of store categories; the levels need not agree yet."""
    out = {}
    for name, keys in LEVELS.items():
        level = series.groupBy(*keys, "period").agg(F.sum("value").alias("value"))
        out[name] = year_ahead(level, keys, year)
    return out


def consistent(own: dict[str, DataFrame], trust: float = 0.5) -> dict[str, DataFrame]:
    """The forecasts of :func:`forecasts`, changed so that categories add up to stores and stores to the chain.

    ``trust`` is the weight of a total's own forecast against the sum of its parts. Forecasts stay at 0 or above where all are.
    """
    def halfway(total: DataFrame, parts: DataFrame, keys: Sequence[str]) -> DataFrame:
        sums = parts.groupBy(*keys).agg(F.sum("forecast").alias("_parts"))
        return total.join(sums, list(keys)).select(*keys, (trust * F.col("forecast") + (1 - trust) * F.col("_parts")).alias("target"))

    store = halfway(own["store"], own["category"], [*STORE, "month"]).withColumnRenamed("target", "forecast")
    chain = halfway(own["chain"], store, ["month"])
    store = _moved(store, chain, ["month"])
    category = _moved(own["category"], store.withColumnRenamed("forecast", "target"), [*STORE, "month"])
    return {"chain": chain.withColumnRenamed("target", "forecast"), "store": store, "category": category}


def stacked(levels: dict[str, DataFrame], year: int) -> DataFrame:
    """All levels as one table: (level, store_id, item_category, period, forecast)."""
    out = None
    for name, rows in levels.items():
        for key in CATEGORY:
            if key not in rows.columns:
                rows = rows.withColumn(key, F.lit(None).cast("long" if key == "store_id" else "string"))
        rows = rows.select(F.lit(name).alias("level"), *CATEGORY, F.make_date(F.lit(year), "month", F.lit(1)).alias("period"), "forecast")
        out = rows if out is None else out.unionByName(rows)
    return out


def level_errors(series: DataFrame, forecast: DataFrame) -> DataFrame:
    """Per level, how far :func:`stacked` forecasts are from what happened: absolute errors as percent of revenue, and RMSE."""
    actual = None
    for name, keys in LEVELS.items():
        rows = series.groupBy(*keys, "period").agg(F.sum("value").alias("actual")).withColumn("level", F.lit(name))
        actual = rows if actual is None else actual.unionByName(rows, allowMissingColumns=True)
    actual = actual.withColumnsRenamed({c: f"_{c}" for c in ("level", "period", *CATEGORY)})
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in ("level", "period", *CATEGORY)]
    error = F.col("forecast") - F.col("actual")
    return forecast.join(actual, same).groupBy("level").agg(
        (100 * F.sum(F.abs(error)) / F.sum(F.abs("actual"))).alias("abs_error_pct"), F.sqrt(F.avg(error * error)).alias("rmse"))
