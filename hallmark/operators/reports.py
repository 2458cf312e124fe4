"""KPI reports as long tables ``(*by, section, metric, value)``.

A report is first built as one wide row per group (a join of small
aggregates on the group key) and then unpivoted, so it is computed on
Spark and can be written with any sink.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def long_report(wide: DataFrame, sections: Mapping[str, Sequence[str]], by: Sequence[str] = ()) -> DataFrame:
    """Unpivot ``wide`` into one row per (group, metric); ``sections`` maps section -> metric columns."""
    metrics = [m for ms in sections.values() for m in ms]
    section_of = {m: s for s, ms in sections.items() for m in ms}
    cast = wide.select(*by, *[F.col(m).cast("double").alias(m) for m in metrics])
    long = cast.unpivot(list(by), metrics, "metric", "value")
    mapping = F.create_map(*[x for m in metrics for x in (F.lit(m), F.lit(section_of[m]))])
    return long.select(*by, mapping[F.col("metric")].alias("section"), "metric", "value")


def pivot_metrics(df: DataFrame, by: Sequence[str], key: str, values: Mapping[str, str],
                  keys: Sequence[str], labels: Mapping[str, str] | None = None) -> DataFrame:
    """One row per ``by`` group with a column ``<value>_<k>`` for each ``k`` in ``keys``.

    ``values`` maps the output prefix to the source column. Missing keys
    give NULL; callers coalesce where the report wants 0.
    """
    aggs = []
    for k in keys:
        label = labels[k] if labels else k.lower().replace(" ", "_").replace("-", "_")
        for prefix, col in values.items():
            aggs.append(F.max(F.when(F.col(key) == k, F.col(col))).alias(f"{prefix}_{label}"))
    if by:
        return df.groupBy(*by).agg(*aggs)
    return df.agg(*aggs)


# Levels from a total down to its causes; each groups by one more of the keys than the one before.
LEVELS = ("chain", "store", "metal", "category", "item")
LEVEL_KEYS = ("store_id", "metal", "item_category", "item_id")


def drill_down(excess: DataFrame, position: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Sales, discount, leakage and stock figures at every level from the chain to the SKU, in one table.

    ``excess`` has one row a sales line with its bill, prices and ``_leak_exact``. Sums are first taken per store
    and SKU and only then rolled up. Bills cannot be added up, as one may hold several items: they are counted
    anew at each level, from the bills' different items alone.
    """
    items = catalogue.select("item_id", "metal", F.coalesce("item_category", F.lit("Other")).alias("item_category"))
    money = "decimal(28,2)"
    sold = excess.groupBy("store_id", "item_id").agg(
        F.sum("final_price").cast(money).alias("revenue"), F.sum("discount_amount").cast(money).alias("discount"), F.sum("_leak_exact").alias("leakage"))
    blocked = F.when(F.col("stock_status").isin("Excess", "Dead Stock"), F.col("stock_value"))
    stock = position.select("store_id", "item_id", F.col("stock_value").cast(money).alias("stock_value"), blocked.cast(money).alias("blocked_value"))
    bills = excess.select("store_id", "item_id", "transaction_id").distinct().join(items, "item_id", "left")
    figures = ("revenue", "discount", "leakage", "stock_value", "blocked_value")
    sums = sold.unionByName(stock, allowMissingColumns=True).join(items, "item_id", "left")
    sums = sums.rollup(*LEVEL_KEYS).agg(*(F.sum(c).alias(c) for c in figures), F.grouping_id().alias("_level"))
    counts = bills.rollup(*LEVEL_KEYS).agg(F.count_distinct("transaction_id").alias("bills"), F.grouping_id().alias("_level"))
    out = sums.unionByName(counts, allowMissingColumns=True).groupBy("_level", *LEVEL_KEYS).agg(*(F.sum(c).alias(c) for c in ("bills", *figures)))
    names = F.array(*map(F.lit, LEVELS))
    amount = {c: F.coalesce(c, F.lit(0)).cast(money) for c in figures} | {"leakage": F.coalesce(F.col("leakage").cast("double") / 100, F.lit(0.0))}
    return out.select(F.element_at(names, len(LEVELS) - F.bit_count("_level")).alias("level"), *LEVEL_KEYS,
                      F.coalesce("bills", F.lit(0)).alias("bills"), *(amount[c].alias(c) for c in figures))
