"""What the text operators share: tables in the shared work folder, word hashes and linked groups."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hallmark.session import checkpoint_root, work_dir

#: Bits of a ``bit_table``, as a power of two.
TABLE_BITS = 27


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table below ``spark.checkpoint.dir`` and read it back.

    The copy outlives lost executors, ends the lineage, and its size is known
    to the planner, which then broadcasts it only if it is small.
    """
    path = f"{work_dir(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cut(df: DataFrame) -> DataFrame:
    """Checkpoint a small table to the shared folder; its files go when it is no longer used."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One Parquet table of a data folder."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def with_keys(docs: DataFrame, **keys: Column) -> DataFrame:
    """The rows of ``docs`` as one column ``row`` beside keys of our own, so that no names can clash; ``row.*`` gives them back."""
    return docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), *(c.alias(name) for name, c in keys.items()))


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash of every word: lower-case A-Z, split on ASCII white space."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def bit_table(values: DataFrame) -> np.ndarray:
    """A table that tells which 64-bit values a one-column table may hold: 16 MB for any number of them.

    It is put together from equal slices, so it can be sent to every executor at any size of the input.
    """
    def fill(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        bits = np.zeros(1 << 16, np.uint8)
        bits[group["bit"]] = 1
        return pd.DataFrame({"slice": [key[0]], "bits": [np.packbits(bits, bitorder="little").tobytes()]})
    low = F.col(values.columns[0]).bitwiseAND((1 << TABLE_BITS) - 1)
    slices = values.select(F.shiftright(low, 16).alias("slice"), low.bitwiseAND(65535).cast("int").alias("bit")).distinct()
    table = np.zeros((1 << TABLE_BITS - 16, 8192), np.uint8)
    for row in slices.groupBy("slice").applyInPandas(fill, "slice long, bits binary").collect():
        table[row["slice"]] = np.frombuffer(row["bits"], np.uint8)
    return table.ravel()


def maybe_in(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For each 64-bit value, whether a ``bit_table`` may hold it; those that it holds are never missed."""
    bit = values.astype(np.uint64) & np.uint64((1 << TABLE_BITS) - 1)
    return ((table[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1).astype(bool)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Distinct, sorted hashes of all runs of ``size`` words; a shorter text is one run."""
    if not len(words):
        return words
    size = min(size, len(words))
    total = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        total = (total ^ words[k:len(words) - size + 1 + k]) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(31)
    return np.unique(mixed(total))


def components(links: DataFrame) -> DataFrame:
    """Connected groups of ``links`` (a, b): one row (node, component) per linked node.

    ``component`` is the smallest node of the group. Edges are re-hung on ever
    smaller neighbours, from larger to smaller nodes and back, until each group
    is a star; this takes a number of steps logarithmic in the group's size and
    never gathers a group in one place.
    """
    edges = cut(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    state = None
    while True:
        mark = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.xxhash64("v", "u") % 1000003)).first()
        if mark == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct())
        state = mark
        both = edges.union(edges.select("v", "u"))
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        hung = both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).union(
            low.where("m < u")).distinct()
        low = hung.groupBy("u").agg(F.min("v").alias("m"))
        edges = cut(hung.join(low, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                    .union(low).distinct())


def shared_buckets(buckets: DataFrame) -> DataFrame:
    """The rows of ``buckets`` (bucket, node, ...) whose bucket holds at least two nodes."""
    own = Window.partitionBy("bucket")
    return buckets.withColumns({"_lo": F.min("node").over(own), "_hi": F.max("node").over(own)}).where("_lo < _hi").drop("_lo", "_hi")


def linked_groups(buckets: DataFrame, verify: Callable[[DataFrame], DataFrame], rounds: int = 2) -> DataFrame:
    """Groups of nodes linked by verified pairs: one row (node, component) per linked node.

    ``buckets`` has (bucket, band, node); two nodes can only link when they
    share a bucket. ``verify`` takes distinct pairs (a, b), a < b, and returns
    those that link. First each member is held against one member of its bucket
    and band, which joins large groups of near copies at a linear cost. Then all
    pairs that share a bucket and are still in different groups are held against
    each other, so no link between groups is lost.
    """
    links = labels = None
    for step in range(rounds + 1):
        now = buckets.withColumn("component", F.col("node"))
        if labels is not None:
            now = (buckets.join(labels, "node", "left")
                   .withColumn("component", F.coalesce("component", "node")))
        open_ = now.groupBy("bucket").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo < hi")
        now = cut(now.join(open_.select("bucket"), "bucket"))
        if now.isEmpty():
            break
        if step < rounds:
            first = now.groupBy("bucket", "band").agg(F.min_by(
                F.struct("node", "component"), F.xxhash64("node", F.lit(step)) if step else F.col("node")).alias("p"))
            pairs = now.join(first, ["bucket", "band"]).where("component <> p.component").select(
                F.least("node", "p.node").alias("a"), F.greatest("node", "p.node").alias("b"))
        else:
            left = now.select("bucket", F.col("node").alias("x"), F.col("component").alias("cx"))
            right = now.select("bucket", F.col("node").alias("y"), F.col("component").alias("cy"))
            pairs = left.join(right, "bucket").where("cx < cy").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
        found = cut(verify(pairs.distinct()))
        links = found if links is None else links.union(found)
        labels = components(links)
    return labels if labels is not None else buckets.select("node", F.col("node").alias("component")).limit(0)
