"""Documents whose sets of word n-grams overlap: an exact Jaccard join, partitioned by n-gram.

All n-grams are put in one global order, the most frequent last. Two sets can
only reach the threshold if they share one of their first n-grams in that
order, which gives the candidate pairs. The order is then cut into fragments;
the overlap of a pair is counted in each fragment separately and summed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hallmark.llm.common import bit_table, linked_groups, maybe_in, read_table, shingle_hashes, stored, with_keys, word_hashes

#: An n-gram is put late in the order if so many documents read together hold it, and last at the second number.
OFTEN = (2, 8)
#: Fragments in which overlaps are counted.
FRAGMENTS = 8
#: 64-bit words of a set's marks: one bit for each bin of n-grams, set where the bin holds an odd number.
MARKS = 8


def odd_bins(grams: np.ndarray) -> np.ndarray:
    """The marks of a set of n-gram hashes."""
    counts = np.bincount((grams >> np.uint64(8)).astype(np.int64) % (64 * MARKS), minlength=64 * MARKS)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64)


def _sets(docs: DataFrame, size: int) -> DataFrame:
    """(doc_id, n, digest, marks, frequent0, frequent1) of every document.

    Equal sets have equal digests; without words the digest is NULL. Where the ``marks``
    of two sets differ, one of them has an n-gram that the other lacks. One row of each batch names, in ``frequent0`` and ``frequent1``, the n-grams that several documents of the batch hold.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_hashes(word_hashes(t), size) for t in batch["text"]]
            held, n = np.unique(np.concatenate(sets), return_counts=True) if sets else (np.empty(0, np.uint64), np.empty(0, int))
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "n": [len(s) for s in sets],
                "digest": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets],
                "marks": [odd_bins(s) for s in sets],
                **{f"frequent{k}": ([held[n >= least].view(np.int64)] + [None] * len(sets))[:len(sets)] for k, least in enumerate(OFTEN)}})
    return docs.mapInPandas(read, "doc_id long, n long, digest binary, marks array<long>, frequent0 array<long>, frequent1 array<long>")


def ngram_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents whose n-gram sets have a Jaccard similarity of ``percent`` or more.

    Takes ``docs`` with ``doc_id`` and ``text`` (further columns are ignored) and
    returns one row (doc_id, n_shingles, component_id) for each of its rows.
    ``component_id`` is the smallest doc_id reachable by links, its own included.
    A NULL, empty or blank text has no n-grams and links with nothing; a text of
    fewer than ``size`` words is one n-gram. Rows that repeat a doc_id count as
    one document when links are followed. A row without doc_id links with
    nothing and gets a NULL component_id.
    """
    docs, spark = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), docs.sparkSession
    sets = stored(_sets(docs, size), "ngram-sets")
    heads = sets.where("doc_id is not null and digest is not null").groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    nodes = stored(sets.select("doc_id", "digest", "n", "marks").join(heads, ["doc_id", "digest"], "left_semi")
                   .withColumnRenamed("doc_id", "node").dropDuplicates(["node", "digest"]), "ngram-nodes")
    # A wrong entry of these tables changes only which pairs are looked at: any order finds all links.
    frequent = [spark.sparkContext.broadcast(bit_table(sets.select(F.explode(c)))) for c in ("frequent0", "frequent1")]

    def texts_of(wanted: DataFrame, make: Callable[[int, np.ndarray], pd.DataFrame], schema: str) -> DataFrame:
        """Rows made from the sets of the wanted documents, and perhaps of a few others."""
        table = spark.sparkContext.broadcast(bit_table(wanted))

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                batch = batch[maybe_in(table.value, batch["doc_id"].to_numpy(np.int64))]
                for start in range(0, len(batch), 500):
                    part = batch.iloc[start:start + 500]
                    yield pd.concat([make(i, shingle_hashes(word_hashes(t), size)) for i, t in zip(part["doc_id"], part["text"], strict=True)])
        return docs.where("doc_id is not null").mapInPandas(run, schema)

    def first(node: int, grams: np.ndarray) -> pd.DataFrame:
        """The n-grams of which one at least is shared with any set that is similar enough."""
        late = sum(maybe_in(table.value, grams).astype(np.int8) for table in frequent)
        early = grams[np.argsort(late, kind="stable")][:len(grams) - (percent * len(grams) + 99) // 100 + 1]
        return pd.DataFrame({"bucket": early.view(np.int64), "node": node, "n": len(grams)})

    def segments(node: int, grams: np.ndarray) -> pd.DataFrame:
        bounds = np.arange(1, FRAGMENTS, dtype=np.uint64) * np.uint64(2**64 // FRAGMENTS)
        parts = np.split(grams.view(np.int64), np.searchsorted(grams, bounds))
        return pd.DataFrame({"node": node, "fragment": range(FRAGMENTS), "grams": parts})

    # An n-gram leads to candidates only where it is shared by sets of about the same size.
    by_size = Window.partitionBy("bucket").orderBy("n")
    shared = (texts_of(nodes.select("node"), first, "bucket long, node long, n long")
              .withColumns({"less": F.lag("n").over(by_size), "more": F.lead("n").over(by_size)})
              .where(f"100 * less >= {percent} * n or 100 * n >= {percent} * more"))
    shared = stored(shared.select("bucket", F.floor(F.log("n") / float(np.log(100 / percent))).cast("int").alias("band"), "node")
                    .join(nodes.select("node"), "node", "left_semi").distinct(), "ngram-shared")

    def verify(pairs: DataFrame) -> DataFrame:
        """Pairs that reach the threshold: first by their marks, then by the summed overlaps of their fragments."""
        least = F.ceil(percent * (F.col("na") + F.col("nb")) / (100 + percent))
        differ = sum(F.bit_count(F.col("ma")[k].bitwiseXOR(F.col("mb")[k])) for k in range(MARKS))
        own = nodes.select("node", "n", "marks")
        near = stored(pairs.join(own.toDF("a", "na", "ma"), "a").join(own.toDF("b", "nb", "mb"), "b")
                      .where((F.least("na", "nb") >= least) & (F.col("na") + F.col("nb") - differ >= 2 * least)).select("a", "b", "na", "nb"), "ngram-pairs")
        parts = stored(texts_of(near.select("a").union(near.select("b")).distinct(), segments,
                                "node long, fragment int, grams array<long>"), "ngram-segments")
        both = (near.join(parts.toDF("a", "fragment", "ga"), "a").join(parts.toDF("b", "fragment", "gb"), ["b", "fragment"]))
        return (both.groupBy("a", "b", "na", "nb").agg(F.sum(F.size(F.array_intersect("ga", "gb"))).alias("same"))
                .where(100 * F.col("same") >= percent * (F.col("na") + F.col("nb") - F.col("same"))).select("a", "b"))

    groups = linked_groups(shared, verify, rounds=1)
    named = stored(nodes.join(groups, "node", "left").select("digest", F.coalesce("component", "node").alias("component")), "ngram-groups")
    return _same_document(sets.select("doc_id", "n", "digest").join(named, "digest", "left"))


def _same_document(rows: DataFrame) -> DataFrame:
    """Fill in the group of rows without n-grams, and hide that of rows without an id."""
    return rows.select("doc_id", F.col("n").alias("n_shingles"), F.expr(
        "case when doc_id is not null then coalesce(component, doc_id) end").alias("component_id"))


def one_per_group(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document, the one of smallest doc_id, of each group that ``ngram_groups`` finds.

    Texts are told apart by themselves, so different texts under one doc_id are different documents. A row
    without doc_id stays only where its group has no other. Of a repeated row all copies stay, as do texts without words.
    """
    text = F.xxhash64("text")
    groups = ngram_groups(docs.select(text.alias("doc_id"), "text"), size, percent).where("n_shingles > 0").select(
        F.col("doc_id").alias("text_id"), "component_id").distinct()
    # Rows without an id come after all others.
    place = docs.select(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", text.alias("text_id")).alias("place"))
    kept = place.join(groups, F.col("place.text_id") == F.col("text_id")).groupBy("component_id").agg(F.min("place").alias("place"))
    gone = groups.select("text_id", "component_id").join(kept, "component_id").select("text_id", F.col("place").alias("first"))
    rows = with_keys(docs, text_id=text, id=F.col("doc_id")).join(gone, "text_id", "left")
    return rows.where("first is null or first.text_id = text_id and first.doc_id <=> id").select("row.*")


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-copy group of every document: four-word n-grams, Jaccard similarity of 85 percent or more."""
    return ngram_groups(read_table(spark, root, "documents"), size=4, percent=85)
