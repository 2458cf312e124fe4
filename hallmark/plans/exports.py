"""Result tables exported as headered CSV for spreadsheets and other tools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from hallmark.operators import inventory as inv
from hallmark.plans import common
from hallmark.plans.inventory import ABC_CLASSIFY_SQL
from hallmark.session import work_dir
from hallmark.sources.csv import read_csv, write_csv

ABC_EXPORT_COLUMNS = ["store_id", "item_id", "item_name", "revenue", "position", "revenue_contribution",
                      "cumulative_revenue", "cumulative_pct", "abc_category"]


def abc_with_names(spark: SparkSession, root: str) -> DataFrame:
    """ABC classes of each store's counted SKUs with the catalogue name of each SKU."""
    abc = inv.abc_classify(common.position(spark, root))
    names = common.catalogue(spark, root).select("item_id", "item_name")
    return abc.join(names, "item_id", "left").select(*ABC_EXPORT_COLUMNS)


def export_csv(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a headered CSV folder over ``path`` and return it read back with ``df``'s types."""
    flat = T.StructType([T.StructField(f.name, f.dataType, True) for f in df.schema.fields])
    write_csv(df, path, mode="overwrite")
    return read_csv(spark, path, flat)


def export_result_csv(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Export the named ABC classification as CSV and return the rows read back from it."""
    path = f"{out_dir or work_dir(spark, 'export')}/abc_classification_csv"
    return export_csv(spark, abc_with_names(spark, root), path)


EXPORT_RESULT_CSV_SQL = f"""SELECT a.store_id, a.item_id, c.item_name, a.revenue, a.position, a.revenue_contribution,
       a.cumulative_revenue, a.cumulative_pct, a.abc_category
FROM ({ABC_CLASSIFY_SQL}) a LEFT JOIN catalogue c USING (item_id)"""
