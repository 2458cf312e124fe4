"""Repeated passages, found by content-defined chunks and told apart byte by byte.

Every run of ``least`` bytes is a window, named by the smallest hash of the short
runs in it. Neighbouring windows of one name form a chunk, so equal windows lie in
chunks of one name wherever they stand. Chunks of equal digest are repeats as a whole;
where chunks of one name differ, as at both ends of a passage, the windows in their
bytes are compared. So every repeat of ``least`` bytes or more is found, to the byte.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hallmark.llm.common import bit_table, maybe_in, mixed, read_table, stored, with_keys

#: Most bytes in the short runs that name a window.
SHORT = 32
#: Bytes of differing chunks that are compared together.
GROUP_BYTES = 1 << 20
#: One random 64-bit value for each byte value.
GEAR = np.random.default_rng(2024).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
FACTOR = 0x9E3779B97F4A7C15


def rolled(data: bytes, size: int) -> np.ndarray:
    """A 64-bit hash of every run of ``size`` bytes, by the run's first byte."""
    if len(data) < size:
        return np.zeros(0, np.uint64)
    part, total, done, width = GEAR[np.frombuffer(data, np.uint8)], None, 0, 1
    while True:  # part covers twice as many bytes after each step
        by = np.uint64(pow(FACTOR, width, 2**64))
        if size & width:
            n = len(data) - done - width + 1
            total = part if total is None else total[:n] * by + part[done:done + n]
            done += width
        if done == size:
            return mixed(total)
        part = part[:-width] * by + part[width:]
        width *= 2


def chunks(data: bytes, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First window, number of windows and name of every chunk of ``data``."""
    short = min(SHORT, (least + 1) // 2)
    if len(data) < least:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    low, width, span = rolled(data, short), least - short + 1, 1
    while span < width:
        step = min(span, width - span)
        low = np.minimum(low[:-step], low[step:])
        span += step
    starts = np.flatnonzero(np.append(True, low[1:] != low[:-1]))
    return starts, np.diff(np.append(starts, len(low))), low[starts]


def _again(digests: np.ndarray, starts: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
    """Whether the same bytes stand before in the text, without overlap."""
    _, first, which = np.unique(digests, return_index=True, return_inverse=True)
    return starts >= starts[first[which]] + sizes


def _read(docs: DataFrame, one: Callable[[int, bytes], tuple], columns: str) -> DataFrame:
    """The rows that ``one`` finds in each text, as arrays of equal length, behind the text's doc_id."""
    names = [c.split()[0] for c in columns.split(", ")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first in range(0, len(batch), 200):
                part = batch.iloc[first:first + 200]
                found = [one(i, (text or "").encode("utf-8", "surrogatepass")) for i, text in zip(part["doc_id"], part["text"], strict=True)]
                yield pd.DataFrame({"doc_id": np.repeat(part["doc_id"].to_numpy(np.int64), [len(x[0]) for x in found])} | {
                    name: np.concatenate(column) for name, column in zip(names, zip(*found, strict=True), strict=True)})
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null").mapInPandas(run, f"doc_id long, {columns}")


def _digested(data: bytes, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First byte, number of bytes, digest and name of every chunk."""
    starts, count, names = chunks(data, least)
    sizes = count + least - 1
    digests = np.fromiter((xxhash.xxh3_64_intdigest(data[a:a + n]) for a, n in zip(starts.tolist(), sizes.tolist(), strict=True)),
                          np.uint64, len(starts))
    return starts, sizes, digests.view(np.int64), names.view(np.int64)


def _whole_chunks(docs: DataFrame, least: int) -> DataFrame:
    """Every chunk, and whether the same bytes stand before in its text."""
    def one(doc_id: int, data: bytes) -> tuple:
        starts, sizes, digests, names = _digested(data, least)
        return starts, sizes, digests, _again(digests, starts, sizes), names
    return _read(docs, one, "start int, size int, digest long, again boolean, name long")


def _chunk_bytes(docs: DataFrame, least: int, wanted: Broadcast) -> DataFrame:
    """The bytes of the chunks whose digest, combined with doc_id, the table ``wanted`` may hold; ``source`` tells texts of one doc_id apart."""
    def one(doc_id: int, data: bytes) -> tuple:
        starts, sizes, digests, names = _digested(data, least)
        held = np.flatnonzero(maybe_in(wanted.value, digests ^ np.int64(doc_id)))
        pieces = np.empty(len(held), object)
        pieces[:] = [data[a:a + n] for a, n in zip(starts[held].tolist(), sizes[held].tolist(), strict=True)]
        source = np.full(len(held), xxhash.xxh3_64_intdigest(data) if len(held) else 0, np.uint64).view(np.int64)
        return source, starts[held], names[held], pieces
    return _read(docs, one, "source long, start int, name long, data binary")


def _windows(pieces: pd.DataFrame, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row of ``pieces``, first byte in the text and hash of every window in them."""
    sizes = pieces["data"].map(len).to_numpy(np.int64)
    count = sizes - least + 1
    row = np.repeat(np.arange(len(pieces)), count)
    inside = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    hashes = rolled(b"".join(pieces["data"]), least)[np.repeat(np.cumsum(sizes) - sizes, count) + inside]
    return row, pieces["start"].to_numpy(np.int64)[row] + inside, hashes


def _repeated_windows(pieces: DataFrame, least: int, total: int) -> DataFrame:
    """Runs of windows that stand before: (doc_id, start, end, kept), from chunks of ``total`` bytes.

    Equal windows lie in chunks of one name. So chunks are dealt by name into groups of about
    ``GROUP_BYTES``, and each group gives its runs. The chunks of a name that alone has more than that are
    compared by single windows, which spread over all tasks.
    """
    def runs(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "source", "start"], ignore_index=True)
        row, start, hashes = _windows(group, least)
        doc, source = group["doc_id"].to_numpy()[row], group["source"].to_numpy()[row]
        order = np.argsort(hashes, kind="stable")

        def firsts(*keys: np.ndarray) -> np.ndarray:
            """For each window in order, the first one of equal keys."""
            new = np.ones(len(order), bool)
            new[1:] = np.any([k[order][1:] != k[order][:-1] for k in keys], axis=0)
            return order[np.flatnonzero(new)[np.cumsum(new) - 1]]
        kept, before = np.empty_like(doc), np.empty_like(start)
        kept[order], before[order] = doc[firsts(hashes)], start[firsts(hashes, doc, source)]
        found = np.flatnonzero((doc > kept) | (start >= before + least))
        new = np.flatnonzero(np.append(True, (np.diff(found) > 1) | (np.diff(row[found]) > 0))[:len(found)])
        last = np.append(new[1:], len(found))[:len(new)] - 1
        return pd.DataFrame({"doc_id": doc[found[new]], "start": start[found[new]], "end": start[found[last]] + least,
                             "kept": np.minimum.reduceat(kept[found], new) if len(new) else kept[:0]})

    def single(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first in range(0, len(batch), 1000):
                part = batch.iloc[first:first + 1000]
                row, start, hashes = _windows(part, least)
                yield pd.DataFrame({"doc_id": part["doc_id"].to_numpy()[row], "source": part["source"].to_numpy()[row],
                                    "start": start, "hash": hashes.view(np.int64)})

    large = stored(pieces.groupBy("name").agg(F.sum(F.length("data")).alias("n")).where(F.col("n") > GROUP_BYTES).select("name"), "large-names")
    dealt = pieces.join(large, "name", "left_anti").withColumn("part", F.pmod(F.xxhash64("name"), F.lit(total // GROUP_BYTES + 1)))
    windows = pieces.join(large, "name", "left_semi").select("doc_id", "source", "start", "data").mapInPandas(
        single, "doc_id long, source long, start int, hash long")
    windows = windows.withColumns({"kept": F.min("doc_id").over(Window.partitionBy("hash")),
                                   "before": F.min("start").over(Window.partitionBy("hash", "doc_id", "source"))})
    return dealt.groupBy("part").applyInPandas(runs, "doc_id long, start int, end int, kept long").union(
        windows.where((F.col("doc_id") > F.col("kept")) | (F.col("start") >= F.col("before") + least))
        .select("doc_id", "start", (F.col("start") + least).alias("end"), "kept"))


def repeated_passages(docs: DataFrame, least: int = 120) -> DataFrame:
    """Passages that an earlier document has: (doc_id, start, n_bytes, kept_doc_id), offsets in UTF-8 bytes.

    Every byte that lies in a repeated run of ``least`` bytes or more is in a passage;
    shorter phrases stay. The document of smallest doc_id keeps a run, at its first place
    there; ``kept_doc_id`` is the smallest of those that keep the passage's runs.
    Rows without doc_id and texts of fewer bytes have no runs. Rows that repeat
    a doc_id count as one document and keep their text.
    """
    whole = stored(_whole_chunks(docs, least), "text-chunks")
    held = [F.min("doc_id").alias("kept"), F.max("doc_id").alias("last"), F.max("again").alias("twice"), F.max("size").alias("size")]
    # Most names have one digest, so that one grouping tells both which chunks repeat and which names need a closer look.
    # A chunk of twice the length, as in text of a short period, can repeat its own windows.
    names = stored(whole.groupBy("name").agg(F.min("digest").alias("digest"), F.max("digest").alias("other"), *held)
                   .withColumn("mixed", (F.col("digest") < F.col("other")) | (F.col("size") >= 2 * least)).where("mixed or kept < last or twice"), "chunk-names")
    # Of equal chunks, the first document's stands for all: the others are repeats as a whole.
    differing = stored(whole.join(names.where("mixed").select("name"), "name", "left_semi").groupBy("digest").agg(*held), "differing-chunks")
    table = docs.sparkSession.sparkContext.broadcast(bit_table(differing.select(F.col("digest").bitwiseXOR(F.col("kept")))))
    pieces = stored(_chunk_bytes(docs, least, table), "chunk-bytes")
    total = pieces.agg(F.sum(F.length("data"))).first()[0] or 0
    known = names.where("not mixed").select("digest", "kept").union(differing.where("kept < last or twice").select("digest", "kept"))
    repeats = whole.join(known, "digest").where("doc_id > kept or again").select(
        "doc_id", "start", (F.col("start") + F.col("size")).alias("end"), "kept").union(
        _repeated_windows(pieces, least, total))
    order = Window.partitionBy("doc_id").orderBy("start")
    before = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    runs = repeats.withColumn("gap", F.coalesce(F.col("start") > before, F.lit(True)).cast("int")).withColumn("run", F.sum("gap").over(order))
    return (runs.groupBy("doc_id", "run").agg(F.min("start").alias("start"), (F.max("end") - F.min("start")).alias("n_bytes"),
                                              F.min("kept").alias("kept_doc_id")).drop("run"))


def without_repeats(docs: DataFrame, least: int = 120) -> DataFrame:
    """``docs`` with the repeated passages cut out of ``text``; other columns stay as they are.

    A character of which a passage holds only some bytes stays. Rows that share a doc_id keep their texts, since
    their passages cannot be told apart.
    """
    shared = docs.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1").select("doc_id")
    spans = repeated_passages(docs, least).join(shared, "doc_id", "left_anti").groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "n_bytes")).alias("spans"))

    @F.pandas_udf("string")
    def kept(text: pd.Series, spans: pd.Series) -> pd.Series:
        def one(value, cuts):
            if value is None or cuts is None:
                return value
            data = value.encode("utf-8", "surrogatepass")
            for span in sorted(cuts, key=lambda x: -x["start"]):
                start, end = span["start"], span["start"] + span["n_bytes"]
                while start < end and data[start] & 0xC0 == 0x80:
                    start += 1
                while start < end < len(data) and data[end] & 0xC0 == 0x80:
                    end -= 1
                data = data[:start] + data[end:]
            return data.decode("utf-8", "ignore")
        return pd.Series([one(*x) for x in zip(text, spans, strict=True)], dtype=object)

    rows = with_keys(docs, doc_id=F.col("doc_id"), text=F.col("text")).join(spans, "doc_id", "left").withColumn("text", kept("text", "spans"))
    return rows.select(*((F.col("text") if c == "text" else F.col(f"row.`{c}`")).alias(c) for c in docs.columns))


def document_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every passage of a document that an earlier document, or an earlier place in it, has."""
    return repeated_passages(read_table(spark, root, "documents"))
