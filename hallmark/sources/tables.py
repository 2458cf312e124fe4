"""Declared-schema reads of the chain's tables.

A table lives at ``<root>/<name>.parquet`` (a file or a folder of files).
Reads use the schema in :mod:`hallmark.schemas`, so a column that drifts in
type fails loudly instead of changing every result downstream; Parquet
filter pushdown and column pruning then apply to whatever the plan selects.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hallmark.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one of the chain's tables with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


def files_state(spark: SparkSession, root: str, names: Sequence[str]) -> str:
    """A short text that changes whenever a file of these tables is added, rewritten or withdrawn.

    It sums up the files' names, sizes and times of change, which Spark lists without reading any of them.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load([table_path(root, n) for n in names])
    mark = F.xxhash64("path", "length", "modificationTime")
    found = files.agg(F.count("*"), F.bit_xor(mark), F.sum(mark % 1000000007)).first()
    return "-".join(map(str, found))
