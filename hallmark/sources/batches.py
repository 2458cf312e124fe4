"""Parquet tables that grow by batches.

Each batch is a partition of its own, so writing one again after a stop replaces it by the same
rows. Nothing stored is ever rewritten: readers take the latest version of each key. What stood before a
batch are the partitions with smaller numbers, also while the batch is being repeated.
Numbers must therefore go on growing for as long as a table lives, as those of a stream do with one progress folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def path_exists(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def write_batch(rows: DataFrame, path: str, batch_id: int, partition_col: str | None = None) -> None:
    """Write ``rows`` as batch ``batch_id``, in place of an earlier try."""
    folders = [partition_col, "batch_id"] if partition_col else ["batch_id"]
    (rows.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*folders).parquet(path))


def read_batches(spark: SparkSession, path: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """All rows with their ``batch_id``, or those of the batches before a given one; none if there is no table yet."""
    schema = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).parquet(path)
    return rows if before is None else rows.where(F.col("batch_id") < before)
