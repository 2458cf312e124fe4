"""Headered CSV that reads back exactly.

Names carry inch marks (``10.5"``), commas, line breaks and non-Latin text,
so fields are quoted with ``"`` and quotes are doubled (RFC 4180); a NULL is
written as an unquoted empty field and an empty string as ``""``, which the
reader tells apart. Reading takes the declared schema instead of inferring.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hallmark.schemas import TABLES
from hallmark.sources.tables import table_path

_EMPTY_MARK = "\u0000"
#: Texts may hold line breaks, so one task has to read a whole file; a file therefore takes at most so many rows.
ROWS_PER_FILE = 200_000

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as a headered CSV folder; ``mode='overwrite'`` replaces it."""
    df.write.mode(mode).options(**CSV_OPTIONS).option("quoteAll", "false").option("maxRecordsPerFile", ROWS_PER_FILE).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a folder written by :func:`write_csv` with the declared ``schema``.

    On reading, a field equal to ``nullValue`` (the empty text) becomes NULL,
    and ``emptyValue`` names what a quoted empty field becomes. The quoted
    empty field is read as a NUL character first and then turned back into
    the empty string, so NULL and '' stay apart.
    """
    return _with_empty_text(_reader(spark, schema).option("mode", "FAILFAST").csv(path), schema)


def _reader(spark: SparkSession, schema: T.StructType) -> DataFrameReader:
    return spark.read.schema(schema).options(**dict(CSV_OPTIONS, emptyValue=_EMPTY_MARK)).option("multiLine", "true")


def _with_empty_text(raw: DataFrame, schema: T.StructType) -> DataFrame:
    return raw.select(*[F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
                        if isinstance(f.dataType, T.StringType) else F.col(f.name) for f in schema.fields])


def load_tables(spark: SparkSession, csv_root: str, out_root: str, schemas: Mapping[str, T.StructType] = TABLES) -> None:
    """Turn the headered CSV folders ``<csv_root>/<table>`` into typed tables ``<out_root>/<table>.parquet``.

    The jobs read ``out_root`` like any other folder of tables. Rows that do not fit the declared
    types go to ``<out_root>/rejected/<table>`` as they stood, with a reason.
    """
    for name, schema in schemas.items():
        rows = _reader(spark, T.StructType([*schema.fields, T.StructField("_line", T.StringType())])).option(
            "mode", "PERMISSIVE").option("columnNameOfCorruptRecord", "_line").csv(f"{csv_root}/{name}")
        typed = _with_empty_text(rows.where("_line is null"), schema)
        typed.write.mode("overwrite").parquet(table_path(out_root, name))
        # All columns are parsed here too: whether a row fits depends on each of them.
        rejected = rows.where("_line is not null").withColumn("reason", F.lit("does not fit the declared types"))
        rejected.write.mode("overwrite").parquet(f"{out_root}/rejected/{name}")


def control_totals(spark: SparkSession, root: str, schemas: Mapping[str, T.StructType] = TABLES) -> DataFrame:
    """Rows, NULLs and a control total for each column of the tables in ``root``, to prove that a load lost nothing.

    The total adds up numbers (doubles rounded to three decimals), the lengths of texts, days
    since 1970 and, for timestamps, microseconds since 1970.
    """
    def value(field: T.StructField) -> Column:
        col = F.col(field.name)
        if isinstance(field.dataType, T.StringType):
            return F.length(col)
        if isinstance(field.dataType, T.DateType):
            return F.unix_date(col)
        if isinstance(field.dataType, T.TimestampNTZType):
            seconds = F.unix_date(col.cast("date")).cast("long") * 86400 + F.hour(col) * 3600 + F.minute(col) * 60
            return seconds * 1000000 + (F.extract(F.lit("SECOND"), col) * 1000000).cast("long")
        return col

    out = None
    for name, schema in schemas.items():
        columns = [F.struct(F.lit(f.name).alias("column_name"), F.count_if(F.col(f.name).isNull()).alias("null_count"),
                            F.sum(value(f).cast("decimal(28,3)")).cast("decimal(38,3)").alias("control_total")) for f in schema.fields]
        table = (spark.read.schema(schema).parquet(table_path(root, name)).agg(F.count("*").alias("row_count"), F.array(*columns).alias("c"))
                 .select(F.lit(name).alias("table_name"), "row_count", F.explode("c").alias("c"))
                 .select("table_name", "c.column_name", "row_count", "c.null_count", "c.control_total"))
        out = table if out is None else out.union(table)
    return out
