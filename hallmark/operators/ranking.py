"""Positions, ranks and running sums in one global order, without a one-partition window.

A window with no partition key runs in a single task. For an order over
all items or all customers we instead:

1. range-partition the rows on the full order key into ``buckets`` parts
   and tag each row with its part (pinned by a reliable checkpoint, so
   every later branch of the plan sees the same assignment);
2. count (and sum) each part - one small row per part;
3. turn those into exclusive offsets with a window over the part rows;
4. number the rows inside each part and add the part's offset.

The order key must be total (end it with a unique column); then the
result equals ``row_number()`` / a running ``sum`` over the whole table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hallmark.session import checkpoint_root


def _bucketed(df: DataFrame, order: Sequence[Column], buckets: int | None) -> DataFrame:
    spark = df.sparkSession
    checkpoint_root(spark)
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return (df.repartitionByRange(max(1, n), *order)
            .withColumn("_bucket", F.spark_partition_id())
            .checkpoint(eager=True))


def global_positions(df: DataFrame, order: Sequence[Column], value: str | None = None,
                     position_col: str = "position", running_col: str = "running_total",
                     buckets: int | None = None) -> DataFrame:
    """Add a 1-based ``position`` in ``order`` and, given ``value``, its running sum.

    ``running_total`` includes the row itself (a ROWS frame from the start).
    """
    tagged = _bucketed(df, order, buckets)
    aggs = [F.count(F.lit(1)).alias("_n")]
    if value:
        aggs.append(F.sum(value).alias("_s"))
    stats = tagged.groupBy("_bucket").agg(*aggs)
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stats.select(
        "_bucket",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off_n"),
        *([F.sum("_s").over(before).alias("_off_s")] if value else []),
    )
    # One row per part: the offsets table is bounded by the number of parts.
    joined = tagged.join(F.broadcast(offsets), "_bucket")
    within = Window.partitionBy("_bucket").orderBy(*order)
    out = joined.withColumn(position_col, (F.col("_off_n") + F.row_number().over(within)).cast("long"))
    if value:
        run = F.sum(value).over(within.rowsBetween(Window.unboundedPreceding, 0))
        zero = F.lit(0).cast(tagged.schema[value].dataType)
        out = out.withColumn(running_col, F.coalesce(F.col("_off_s"), zero) + run)
    return out.drop("_bucket", "_off_n", "_off_s", "_n", "_s")


def global_min_rank(df: DataFrame, value: str, rank_col: str = "rank", buckets: int | None = None) -> DataFrame:
    """Add ``rank`` = 1 + number of rows with a smaller ``value`` (ties share the lowest rank).

    Ranks are computed over the distinct values and joined back, so the
    work scales with the number of distinct values, not rows.
    """
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("_cnt"))
    ranked = global_positions(counts, [F.col(value).asc_nulls_first()], value="_cnt",
                              position_col="_pos", running_col="_run", buckets=buckets)
    ranks = ranked.select(value, (F.col("_run") - F.col("_cnt") + 1).cast("long").alias(rank_col))
    return df.join(ranks, value, "left")


def top_k_per_group(df: DataFrame, by: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1..k.

    ``row_number() <= k`` over a partitioned window; Spark plans it with a
    per-partition group limit before the shuffle.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k) \
        .withColumn(rank_col, F.col(rank_col).cast("int"))
