"""How quality filters overlap: what each removes in every order of applying them.

Each document becomes a 32-bit word with one bit per subset of the five filters,
set where the document passes the whole subset. Adding up the words bit by bit
gives the survivors of every subset, and all orders follow from these 32 numbers:
a filter removes the survivors of those before it less the survivors with it.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hallmark.llm.common import read_table, stored

FILTERS = "ABCDE"
SUBSETS = 1 << len(FILTERS)
#: By the filters that a document fails, as bits: the word of the subsets that it passes.
WORDS = np.array([sum(1 << s for s in range(SUBSETS) if not s & fails) for fails in range(SUBSETS)], np.uint32)
_MARKS = re.compile(rb"[#$%&*|]")
_CAPITALS = bytes(range(65, 91))
_STEPS = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
          "good_lost long, toxic_lost long, shapley long")


def own_fails(text: bytes | None) -> int:
    """Bits of the filters A to D that a text fails: short, repetitive, much in capitals, with marks of code or tables.

    Words stand between ASCII white space. An empty text is short and passes the others.
    """
    text = text or b""
    words = text.split()
    capitals = len(text) - len(text.translate(None, _CAPITALS))
    points = len(text.decode("utf-8", "replace"))
    return ((len(words) < 200) | (100 * len(set(words)) < 50 * len(words)) << 1
            | (100 * capitals > 3 * points) << 2 | bool(_MARKS.search(text)) << 3)


def survival_words(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row (part, word, good, toxic) for each row of ``docs`` (doc_id, text, lang).

    Filter E fails copies: texts that also stand under a smaller doc_id. Rows
    without a doc_id neither fail it nor make others fail. A NULL text counts as
    empty and a NULL ``lang`` as ''. ``labels`` (doc_id, quality, toxic) may lack
    documents; a document labelled more than once is good or toxic if any row says so.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "part": batch["part"], "fails": [own_fails(t) for t in batch["text"]],
                "digest": [hashlib.sha256(t or b"").digest()[:16] for t in batch["text"]]})

    rows = docs.select(F.col("doc_id").cast("string").alias("doc_id"), F.coalesce("lang", F.lit("")).alias("part"),
                       F.col("text").cast("binary").alias("text"))
    rows = rows.mapInPandas(run, "doc_id string, part string, fails int, digest binary")
    rows = stored(rows.withColumn("doc_id", F.col("doc_id").cast("long")), "filter-fails")
    # A text's first document is looked up by its id as well, so many copies of one text meet in no single task.
    first = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    copy = F.col("doc_id").isNotNull() & F.col("first").isNull()
    fails = F.col("fails") + F.when(copy, 16).otherwise(0)
    return rows.join(first, ["digest", "doc_id"], "left").join(marks, "doc_id", "left").select(
        "part", F.element_at(F.array(*(F.lit(int(w)) for w in WORDS)), fails + 1).cast("long").alias("word"),
        *(F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")))


def bit_counts(words: np.ndarray) -> np.ndarray:
    """How many words have each of the 32 bits set.

    Carry-save adders turn three words of one weight into a sum of that weight and
    a carry of twice the weight, for all bits at once, until two words a weight are left.
    """
    total, weight, words = np.zeros(32, np.int64), 1, words.astype(np.uint32)
    while len(words):
        carries = [words[:0]]
        while len(words) > 2:
            k = len(words) // 3
            a, b, c = words[:3 * k].reshape(3, k)
            half = a ^ b
            carries.append(a & b | half & c)
            words = np.concatenate([half ^ c, words[3 * k:]])
        for word in words:
            total += weight * (int(word) >> np.arange(32) & 1)
        words, weight = np.concatenate(carries), 2 * weight
    return total


def subset_survivors(words: DataFrame) -> DataFrame:
    """Documents that pass each subset of the filters: (part, subset, docs, good, toxic), 32 rows a part."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, rows in batch.groupby("part"):
                word = rows["word"].to_numpy()
                yield pd.DataFrame({"part": part, "subset": range(SUBSETS), "docs": bit_counts(word),
                                    **{c: bit_counts(word[rows[c].to_numpy(bool)]) for c in ("good", "toxic")}})

    counts = words.mapInPandas(run, "part string, subset int, docs long, good long, toxic long")
    return counts.groupBy("part", "subset").agg(*(F.sum(c).alias(c) for c in ("docs", "good", "toxic")))


def order_steps(survivors: DataFrame) -> DataFrame:
    """Every step of every order of the filters, per part, from ``subset_survivors``.

    ``redundant`` documents fail the step's filter but were removed before;
    ``unique_fails`` fail no other; ``shapley`` is what the filter removes, summed over all orders.
    """
    def run(part: pd.DataFrame) -> pd.DataFrame:
        docs, good, toxic = part.sort_values("subset")[["docs", "good", "toxic"]].to_numpy().T
        rows, share = [], dict.fromkeys(FILTERS, 0)
        for order in permutations(FILTERS):
            before = 0
            for step, name in enumerate(order, 1):
                own = 1 << FILTERS.index(name)
                after, others = before | own, SUBSETS - 1 - own
                removed = docs[before] - docs[after]
                share[name] += removed
                rows.append(("".join(order), step, docs[after], removed, docs[0] - docs[own] - removed,
                             docs[others] - docs[-1], good[before] - good[after], toxic[before] - toxic[after]))
                before = after
        out = pd.DataFrame(rows, columns=["filter_order", "step", "kept", "removed", "redundant", "unique_fails",
                                          "good_lost", "toxic_lost"])
        out["shapley"] = [share[order[step - 1]] for order, step in zip(out["filter_order"], out["step"], strict=True)]
        return out.assign(part=part["part"].iloc[0])

    return survivors.groupBy("part").applyInPandas(run, _STEPS)


def audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter removes, good and toxic documents included, at each step of every order, per language."""
    return order_steps(subset_survivors(survival_words(docs, labels)))


def document_filters(spark: SparkSession, root: str) -> DataFrame:
    """The filter audit of all documents."""
    return audit(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
