"""Exact top-k search by inner product, with vectors grouped by length.

Vectors are put in buckets of about the same Euclidean length and packed into
blocks. A query's k-th best score so far, divided by both lengths, is the cosine
that a vector of a bucket must reach. Above 1, the whole block is skipped. Where
it is high, a bound on a few of the query's largest coordinates rules vectors
out; where it is low, only their lengths do. What is left is multiplied out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hallmark.llm.common import read_table, stored

#: Vectors in a block, and queries in one.
BLOCK, QUERIES = 4096, 512
#: From this local cosine on, coordinates prune better than lengths; so many coordinates are looked at.
HIGH_COSINE, FOCUS = 0.6, 12


def _blocks(rows: DataFrame, per_block: int, name: str) -> tuple[DataFrame, DataFrame]:
    """Pack (vec_id, v) into blocks (bucket, part, ids, data), and list the buckets (bucket, high, parts).

    A bucket holds the vectors of about the same length. It is split over as many
    blocks as its vectors need. There are never more buckets than twenty for each
    power of e that a length can reach.
    """
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x.cast("double") * x))
    rows = rows.withColumn("norm", norm).withColumn("bucket", F.floor(F.log1p("norm") * 20).cast("int"))
    buckets = stored(rows.groupBy("bucket").agg(F.max("norm").alias("high"), F.ceil(F.count("*") / per_block).cast("int").alias(
        "parts")), f"{name}-lengths")
    dealt = rows.join(buckets, "bucket").withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts").cast("int"))

    def pack(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        width = max(map(len, group["v"]))
        data = np.stack([np.pad(np.asarray(v, np.int64), (0, width - len(v))) for v in group["v"]])
        return pd.DataFrame({"bucket": [key[0]], "part": [key[1]], "ids": [group["vec_id"].to_numpy(np.int64).tobytes()],
                             "data": [data.tobytes()]})

    packed = dealt.select("bucket", "part", "vec_id", "v").groupBy("bucket", "part").applyInPandas(
        pack, "bucket int, part int, ids binary, data binary")
    return stored(packed, name), buckets


def _unpack(ids: bytes, data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, vectors and their lengths."""
    ids = np.frombuffer(ids, np.int64)
    v = np.frombuffer(data, np.int64).reshape(len(ids), -1)
    return ids, v, np.sqrt((v.astype(float) ** 2).sum(1))


def _products(q: np.ndarray, v: np.ndarray) -> np.ndarray:
    """Integer inner products; by floating point only where it holds them exactly."""
    exact = float(np.abs(q).max(initial=0)) * float(np.abs(v).max(initial=0)) * q.shape[1] < 2**53
    return (q.astype(float) @ v.T.astype(float)).astype(np.int64) if exact else q @ v.T


def _reachable(q: np.ndarray, q_norm: np.ndarray, v: np.ndarray, v_norm: np.ndarray, beat: np.ndarray) -> np.ndarray:
    """Which vectors can reach ``beat`` for some query: coordinates decide, with a bound for those not looked at."""
    focus = np.argsort(-np.abs(q).sum(0))[:FOCUS]
    q, v = q[:, focus].astype(float), v[:, focus].astype(float)
    rest = np.outer(np.sqrt(np.maximum(q_norm**2 - (q**2).sum(1), 0)), np.sqrt(np.maximum(v_norm**2 - (v**2).sum(1), 0)))
    return ((q @ v.T + rest) * (1 + 1e-9) + 1e-3 >= beat[:, None]).any(0)


def _best(queries: tuple, beat: np.ndarray, vectors: tuple, k: int) -> pd.DataFrame:
    """The ``k`` best of a block of vectors for each query, of those that reach its score to beat."""
    (qid, q, q_norm), (vid, v, v_norm) = queries, vectors
    width = min(q.shape[1], v.shape[1])
    q, v, found = q[:, :width], v[:, :width], [pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype=np.int64)]
    cosine = beat / np.maximum(q_norm * v_norm.max(), 1e-9)
    for high in (False, True):
        mine = np.flatnonzero((cosine <= 1 + 1e-9) & ((cosine >= HIGH_COSINE) == high))
        if not len(mine):
            continue
        some = np.flatnonzero(v_norm * (1 + 1e-9) >= (beat[mine] / np.maximum(q_norm[mine], 1e-9)).min())
        if high:
            some = some[_reachable(q[mine], q_norm[mine], v[some], v_norm[some], beat[mine])]
        for m, scores in zip(mine, _products(q[mine], v[some]), strict=True):
            able = np.flatnonzero((scores >= beat[m]) & (vid[some] != qid[m]))
            best = able[np.lexsort((vid[some][able], -scores[able]))[:k]]
            found.append(pd.DataFrame({"query_id": qid[m], "vec_id": vid[some][best], "score": scores[best]}))
    return pd.concat(found)


def top_k(vectors: DataFrame, queries: Column, k: int) -> DataFrame:
    """The ``k`` rows of highest inner product for each query: (query_id, rank, vec_id, score).

    ``vectors`` has (vec_id, v), v an array of whole numbers; rows where
    ``queries`` holds are the queries. A query is not held against rows of its own
    vec_id. Ties go to the smaller vec_id, and a repeated query is answered once.
    Rows with a NULL id or vector take no part; a shorter vector counts as filled
    up with zeros.
    """
    vectors = stored(vectors.where("vec_id is not null and v is not null").select("vec_id", "v"), "vectors")
    blocks, buckets = _blocks(vectors, BLOCK, "vector-blocks")
    asked, _ = _blocks(vectors.where(queries).dropDuplicates(["vec_id"]), QUERIES, "query-blocks")
    asked = asked.select(F.monotonically_increasing_id().alias("q"), F.col("ids").alias("q_ids"), F.col("data").alias("q_data"))
    far = buckets.agg(F.max("bucket")).first()[0]

    def scores_to_beat(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                own = _unpack(row.q_ids, row.q_data)
                none = np.full(len(own[0]), -(2**62))
                found = _best(own, none, _unpack(row.ids, row.data), k)
                kth = found.groupby("query_id")["score"].agg(lambda x: x.min() if len(x) == k else -(2**62))
                beat = kth.reindex(own[0]).fillna(-(2**62)).to_numpy(np.int64)
                yield pd.DataFrame({"q_ids": [row.q_ids], "q_data": [row.q_data], "beat": [beat.tobytes()],
                                    "need": [float((beat / np.maximum(own[2], 1e-9)).min())]})

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                yield _best(_unpack(row.q_ids, row.q_data), np.frombuffer(row.beat, np.int64), _unpack(row.ids, row.data), k)

    # One block of the longest vectors gives every query scores to beat, and so the length a vector needs.
    longest = asked.withColumns({"bucket": F.lit(far).cast("int"), "part": F.lit(0)}).join(blocks, ["bucket", "part"], "left")
    longest = longest.where("ids is not null").repartition("q")
    started = stored(longest.mapInPandas(scores_to_beat, "q_ids binary, q_data binary, beat binary, need double"), "asked")
    meets = started.join(F.broadcast(buckets), F.col("high") * (1 + 1e-9) >= F.col("need")).withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    found = (meets.join(blocks, ["bucket", "part"]).select("q_ids", "q_data", "beat", "ids", "data")
             .mapInPandas(search, "query_id long, vec_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest rows of every fiftieth embedding, components rounded down to 256ths."""
    rows = read_table(spark, root, "embeddings")
    valid = "embedding is not null and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    return top_k(rows.where(valid).select(F.col("vec_id").cast("long").alias("vec_id"), whole.alias("v")), F.col("vec_id") % 50 == 0, 5)
