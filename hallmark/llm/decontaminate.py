"""Benchmark passages in training text, found by spaced seeds that tolerate replaced words.

A seed is a mask over a run of words: it hashes some positions and ignores the
others, so a changed word at an ignored position does not hide the passage. The
seeds of the training text that a benchmark item may hold are joined with those
of the benchmark, and the words around each hit are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hallmark.llm.common import bit_table, maybe_in, mixed, read_table, stored, with_keys, word_hashes

#: Positions that count (1) and that are ignored (0).
MASKS = ("11111111", "1101100101011", "1110010110111", "101110100111001")
#: Words compared on either side of a hit.
AROUND = 24


def _seeds(words: np.ndarray, mask: int) -> np.ndarray:
    """Hash of every run of words under a mask, by the run's first word."""
    taken = [k for k, c in enumerate(MASKS[mask]) if c == "1"]
    n = len(words) - len(MASKS[mask]) + 1
    total = np.full(max(n, 0), mask + 1, np.uint64)
    for k in taken if n > 0 else ():
        total = (total ^ words[k:k + n]) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(31)
    return mixed(total)


def _window(words: np.ndarray, at: int) -> bytes:
    """32-bit hashes of the words from ``AROUND`` before a position to ``AROUND`` + 16 after; 0 beyond the text."""
    part = words[max(at - AROUND, 0):at + AROUND + 16]
    out = np.zeros(2 * AROUND + 16, np.uint32)
    start = max(AROUND - at, 0)
    out[start:start + len(part)] = (part >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    return out.tobytes()


def _hits(rows: DataFrame, key: str, wanted=None) -> DataFrame:
    """(key, at, seed, near) of the seeds of every text, or of those that the table ``wanted`` may hold."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = wanted.value if wanted is not None else None
        for batch in batches:
            out = []
            for i, text in zip(batch["k"], batch["text"], strict=True):
                words = word_hashes(text)
                for mask in range(len(MASKS)):
                    seeds = _seeds(words, mask)
                    at = np.arange(len(seeds))
                    if table is not None:
                        at = np.flatnonzero(maybe_in(table, seeds))
                    out += [(i, p, s, _window(words, p)) for p, s in zip(at.tolist(), seeds[at].view(np.int64).tolist(), strict=True)]
            yield pd.DataFrame(out, columns=[key, "at", "seed", "near"])
    return rows.select(F.col(key).cast("long").alias("k"), "text").where("k is not null").mapInPandas(
        run, f"{key} long, at int, seed long, near binary")


def leaks(docs: DataFrame, benchmark: DataFrame, least: int = 13, similarity: float = 0.8) -> DataFrame:
    """Benchmark passages in documents: (doc_id, item_id, at, n_same), one row for each pair.

    A document holds a passage when ``least`` words in a row of both, or the whole
    of a shorter item, agree in a share of ``similarity`` or more, replaced words
    counting against it. ``at`` is the word of the document where the hit lies.
    Rows without an id or without words, and items shorter than the shortest seed
    (eight words), match nothing. Repeated rows give one row.
    """
    spark = docs.sparkSession
    items = stored(_hits(benchmark, "item_id"), "benchmark-seeds")
    wanted = spark.sparkContext.broadcast(bit_table(items.select("seed")))
    both = _hits(docs, "doc_id", wanted).join(items.select("seed", "item_id", F.col("near").alias("item_near")), "seed")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            a, b = (np.frombuffer(b"".join(batch[c]), np.uint32).reshape(len(batch), -1) for c in ("near", "item_near"))
            same = np.pad(np.cumsum((a == b) & (b > 0), 1), ((0, 0), (1, 0)))
            size = np.minimum((b > 0).sum(1), least)
            ends = np.minimum(np.arange(same.shape[1])[None, :] + size[:, None], same.shape[1] - 1)
            most = (np.take_along_axis(same, ends, 1) - same).max(1)
            keep = most >= similarity * size
            yield batch.loc[keep, ["doc_id", "item_id", "at"]].assign(n_same=most[keep])

    found = both.select("doc_id", "item_id", "at", "near", "item_near").mapInPandas(
        compare, "doc_id long, item_id long, at int, n_same int")
    return found.groupBy("doc_id", "item_id").agg(F.min("at").alias("at"), F.max("n_same").alias("n_same"))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text holds a passage of ``benchmark``, whatever their doc_id."""
    key = F.xxhash64("text")
    found = leaks(docs.select(key.alias("doc_id"), "text"), benchmark).select(F.col("doc_id").alias("_key")).distinct()
    return with_keys(docs, _key=key).join(found, "_key", "left_anti").select("row.*")


def document_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds a passage of the benchmark, with the item."""
    return leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
