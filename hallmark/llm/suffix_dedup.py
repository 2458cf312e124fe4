"""Exact removal of long byte strings that occur more than once, by suffix sorting.

Every window of the searched length is keyed by the smallest hash of its short
strings, so equal windows meet under one key wherever they occur. Neighbouring
windows of one key form a passage, and equal passages are held once. The passages
that share a key with others are sorted together as suffixes, in two stages: only
suffixes smaller than their successors are sorted directly, the others follow
from them in one scan over the buckets of first bytes. Neighbours in that order
with a long enough common prefix are the repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hallmark.llm.common import mixed, read_table, shared_buckets, stored

#: Bytes of the short strings whose hashes key a window.
GRAM = 64
#: Passages that are sorted together at most for one key; where more differ, every window is its own passage.
TOGETHER = 1500
#: Bytes that one suffix sort takes in, beyond the key that it has begun.
SORTED_BYTES = 1 << 20
#: Between passages; no byte of UTF-8.
SEPARATOR = b"\xff"
_BASE = 0x9E3779B97F4A7C15
_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base % 2**64, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash of every string of ``size`` bytes."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(_VALUES[data] * _powers(_BASE, len(data)))])
    return mixed((sums[size:] - sums[:-size]) * _powers(pow(_BASE, -1, 2**64), len(data) - size + 1))


def passages(data: bytes, least: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Key, start and length of each run of windows of ``least`` bytes that have the same key.

    The last array tells where the key's short string stands in a passage more
    than once, so that the passage may repeat a window itself.
    """
    hashes = _gram_hashes(np.frombuffer(data, np.uint8), gram)
    low, width, have = hashes, least - gram + 1, 1
    while have < width:
        step = min(have, width - have)
        low, have = np.minimum(low[:-step], low[step:]), have + step
    first = np.flatnonzero(np.r_[True, low[1:] != low[:-1]])
    keys, sizes = low[first], np.diff(np.append(first, len(low))) - 1 + least
    inner = [np.count_nonzero(hashes[a:a + n - gram + 1] == k) > 1 for k, a, n in zip(keys, first.tolist(), sizes.tolist(), strict=True)]
    return keys.view(np.int64), first, sizes, np.array(inner)


def suffix_order(data: bytes, wanted: np.ndarray, depth: int) -> np.ndarray:
    """Positions of the ``wanted`` suffixes (and a few more), ordered by their first ``depth`` bytes at least.

    Each run of wanted positions must be followed by a larger byte somewhere
    before the end, as the separator is.
    """
    text = np.frombuffer(data, np.uint8)
    rise = np.append(text[1:].astype(np.int16) - text[:-1], -1)
    changes = np.where(rise != 0, np.arange(len(text)), len(text) - 1)
    smaller = rise[np.minimum.accumulate(changes[::-1])[::-1]] > 0  # than its successor
    # A larger suffix follows from its successor, so the run is carried on to one that is sorted directly.
    next_smaller = np.minimum.accumulate(np.where(smaller, np.arange(len(text)), len(text) - 1)[::-1])[::-1]
    ends = np.flatnonzero(wanted & ~np.append(wanted[1:], False))
    edge = np.zeros(len(text) + 1, np.int32)
    np.add.at(edge, ends, 1)
    np.add.at(edge, next_smaller[ends] + 1, -1)
    held = wanted | (np.cumsum(edge[:-1]) > 0)

    direct = np.array(sorted(np.flatnonzero(held & smaller).tolist(), key=lambda i: data[i:i + depth]), np.int64)
    direct = np.split(direct, np.searchsorted(text[direct], np.arange(1, 256)))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    order = []

    def before(scanned: np.ndarray, byte: int) -> np.ndarray:
        """Put the larger suffixes that start one byte before the scanned ones in their buckets; return those of this bucket."""
        left = scanned[scanned > 0] - 1
        left = left[held[left] & ~smaller[left]]
        left = left[np.argsort(text[left], kind="stable")]
        starts = np.flatnonzero(np.r_[True, text[left[1:]] != text[left[:-1]]]) if len(left) else []
        own = left[:0]
        for part in np.split(left, starts[1:]) if len(left) else ():
            if text[part[0]] == byte:
                own = part
            else:
                induced[text[part[0]]].append(part)
        return own

    for byte in range(256):
        scanned = np.concatenate(induced[byte]) if induced[byte] else direct[byte][:0]
        while len(scanned):
            order.append(scanned)
            scanned = before(scanned, byte)
        order.append(direct[byte])
        before(direct[byte], byte)
    return np.concatenate(order)


def repeated_starts(parts: list[bytes], least: int) -> list[np.ndarray]:
    """For each part, the starts of strings of ``least`` bytes that start anywhere else in the parts."""
    data, sizes = SEPARATOR.join([*parts, b""]), np.array([len(p) for p in parts])
    begins = np.cumsum(np.append(0, sizes[:-1] + 1))
    edge = np.zeros(len(data) + 1, np.int32)
    np.add.at(edge, begins, 1)
    np.add.at(edge, begins + np.maximum(sizes - least + 1, 0), -1)
    wanted = np.cumsum(edge[:-1]) > 0
    order = suffix_order(data, wanted, least)
    order = order[wanted[order]]
    # Common prefixes of neighbours, eight bytes at a time and the last eight of the string once more.
    padded = np.frombuffer(data + bytes(8), np.uint8)
    eight = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(padded, 8)).view(np.uint64).ravel()
    alike = np.arange(len(order) - 1)
    for at in [*range(0, least - 7, 8), least - 8]:
        alike = alike[eight[order[alike] + at] == eight[order[alike + 1] + at]]
    found = np.unique(np.concatenate([order[alike], order[alike + 1]])) if len(alike) else alike
    cuts = np.searchsorted(found, begins[1:])
    return [x - b for x, b in zip(np.split(found, cuts), begins, strict=True)]


def _spans(starts: np.ndarray, least: int) -> list[tuple[int, int]]:
    """Covered stretches (from, to) of strings of ``least`` bytes at ``starts``."""
    if not len(starts):
        return []
    new = np.flatnonzero(np.diff(starts) > least)
    return list(zip(starts[np.append(0, new + 1)].tolist(), (starts[np.append(new, len(starts) - 1)] + least).tolist(), strict=True))


def _with_key(docs: DataFrame, name: str) -> DataFrame:
    """Texts under a hash of their own, so that repeated ids and rows need no care."""
    return docs.withColumn(name, F.xxhash64("text", F.octet_length("text")))


def repeated_spans(docs: DataFrame, least: int = 400) -> DataFrame:
    """Stretches of each text covered by byte strings that occur elsewhere: (t, spans).

    ``t`` is the key that ``_with_key`` gives a text, ``spans`` a list of (from, to).
    """
    texts = _with_key(docs.select("text"), "t").where(F.octet_length("text") >= least)

    def keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first in range(0, len(batch), 500):
                out = []
                for t, text in zip(batch["t"][first:first + 500], batch["text"][first:first + 500], strict=True):
                    data = text.encode("utf-8", "surrogatepass")
                    keys, starts, sizes, inner = passages(data, least, min(GRAM, least))
                    out.append(pd.DataFrame({"bucket": keys, "t": t, "start": starts, "size": sizes, "inner": inner, "node": np.fromiter((
                        xxhash.xxh3_64_intdigest(data[a:a + n]) for a, n in zip(starts.tolist(), sizes.tolist(), strict=True)),
                        np.uint64, len(starts)).view(np.int64)}))
                yield pd.concat(out)

    found = stored(texts.mapInPandas(keyed, "bucket long, t long, start int, size int, inner boolean, node long"), "passages")
    held = stored(found.groupBy("bucket", "node").agg(F.count("*").alias("n"), *(F.first(c).alias(c) for c in ("t", "start", "size", "inner"))), "held")
    equal = found.join(held.where("n > 1").select("bucket", "node"), ["bucket", "node"]).select(
        "t", F.col("start").alias("from"), (F.col("start") + F.col("size")).alias("to")).distinct()

    open_ = stored(shared_buckets(held).unionByName(held.where("inner")).dropDuplicates(["bucket", "node"]), "open-passages")
    many = open_.groupBy("bucket").agg((F.count("*") > TOGETHER).alias("many"))
    asked = stored(open_.join(many, "bucket").groupBy("t").agg(F.collect_list(F.struct("bucket", "start", "size", "many")).alias("asked")), "asked-texts")

    def cut_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for t, text, asked in zip(batch["t"], batch["text"], batch["asked"], strict=True):
                data = text.encode("utf-8", "surrogatepass")
                rows = []
                for p in asked:
                    part = data[p["start"]:p["start"] + p["size"]]
                    if p["many"]:  # one window each, under a hash of its whole content
                        keys = _gram_hashes(np.frombuffer(part, np.uint8), least).view(np.int64)
                        rows += [(int(k), t, p["start"] + i, None) for i, k in enumerate(keys)]
                    else:
                        rows.append((p["bucket"], t, p["start"], part))
                yield pd.DataFrame(rows, columns=["bucket", "t", "start", "part"])

    parts = stored(texts.dropDuplicates(["t"]).join(asked, "t").select("t", "text", "asked").mapInPandas(
        cut_out, "bucket long, t long, start int, part binary"), "passage-texts")

    def sort(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def result(rows: list) -> pd.DataFrame:
            starts = repeated_starts([bytes(r.part) for r in rows], least)
            return pd.DataFrame([(r.t, r.start + a, r.start + b) for r, s in zip(rows, starts, strict=True) for a, b in _spans(s, least)],
                                columns=["t", "from", "to"])
        rows, size = [], 0
        for batch in batches:
            for row in batch.itertuples(index=False):
                if size > SORTED_BYTES and row.bucket != rows[-1].bucket:
                    yield result(rows)
                    rows, size = [], 0
                rows.append(row)
                size += len(row.part)
        if rows:
            yield result(rows)

    spans = "t long, from int, to int"
    by_suffix = parts.where("part is not null").repartition("bucket").sortWithinPartitions("bucket").mapInPandas(sort, spans)
    single = parts.where("part is null").select("bucket", "t", "start")
    twice = stored(single.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket"), "repeated-windows")
    by_window = single.join(twice, "bucket").select("t", F.col("start").alias("from"), (F.col("start") + least).alias("to"))
    return equal.union(by_suffix).union(by_window).groupBy("t").agg(F.collect_list(F.struct("from", "to")).alias("spans"))


def without_repeated_strings(docs: DataFrame, least: int = 400) -> DataFrame:
    """``docs`` with its UTF-8 bytes cut: adds (n_bytes, n_removed, n_spans, kept).

    Each byte covered by a string of ``least`` bytes that also starts anywhere else,
    in the same row or another, is removed; what counts is the input, not what is
    left. ``kept`` holds the other bytes. A NULL text counts as empty, repeated rows
    as texts of their own.
    """
    spans = stored(repeated_spans(docs, least), "repeated-spans").toDF("_text_key", "_spans")

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for text, cuts in zip(batch["text"], batch["_spans"], strict=True):
                data, at, kept, n = (text or "").encode("utf-8", "surrogatepass"), 0, [], 0
                for a, b in sorted((s["from"], s["to"]) for s in cuts) if cuts is not None else ():
                    if a > at or not n:
                        kept.append(data[at:a])
                        n += 1
                    at = max(at, b)
                kept = b"".join([*kept, data[at:]])
                out.append((len(data), len(data) - len(kept), n, kept))
            columns = ["n_bytes", "n_removed", "n_spans", "kept"]
            yield batch.drop(columns=["_text_key", "_spans", *columns], errors="ignore").assign(**dict(zip(columns, map(list, zip(*out)), strict=True)) if out else {
                c: [] for c in columns})

    own = [f"{f.name} {f.dataType.simpleString()}" for f in docs.schema if f.name not in ("n_bytes", "n_removed", "n_spans", "kept")]
    return _with_key(docs, "_text_key").join(spans, "_text_key", "left").mapInPandas(
        remove, ", ".join([*own, "n_bytes long, n_removed long, n_spans long, kept binary"]))


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What goes from every document when strings of 400 bytes may stand only once."""
    return without_repeated_strings(read_table(spark, root, "documents").select("doc_id", "text")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
