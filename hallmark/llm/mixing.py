"""Mix sources to target weights by pivotal dependent rounding, in DataFrame functions.

Every document of a source starts with the same expected number of copies. Its
fractional part is rounded in pairs: words are moved at random from one document
to the other until one of the two fractions is 0 or 1. A pair's expected words
never change, so a source misses its target by less than one document. Blocks of
documents are rounded at the same time, and what is left of each block is
rounded again with others, up to one document for each source, which takes the
nearer side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hallmark.llm.common import cut, read_table, stored, with_keys

#: Documents that one step of the reduction rounds together, on average.
BLOCK = 128

_HELD = "struct<key: bigint, size: bigint, p: double>"
_DONE = "array<struct<key: bigint, size: bigint, more: int>>"


def _settled(one: str, more: int, other: str, p: str) -> str:
    """State after one document got its last copy or none, and the other goes on with fraction ``p``."""
    return (f"struct(struct({other}.key as key, {other}.size as size, {p} as p) as held, "
            f"concat(s.done, array(struct({one}.key as key, {one}.size as size, {more} as more))) as done)")


#: One step: ``h`` is the document still open, ``x`` the next. ``up`` and ``down`` are the words that can move
#: to ``h`` and from it; the coin weighs them so that neither document's expectation changes.
_STEP = f"""
transform(array(struct(s.held as h,
    least(s.held.size * (1 - s.held.p), x.size * x.p) as up, least(s.held.size * s.held.p, x.size * (1 - x.p)) as down,
    pmod(xxhash64(s.held.key, x.key, s.held.size, x.size, {{seed}}), 9007199254740992) / 9007199254740992D as coin)), v ->
  case when v.h is null then struct(struct(x.key as key, x.size as size, x.p as p) as held, s.done as done)
       when v.coin * (v.up + v.down) < v.down and v.h.size * (1 - v.h.p) <= x.size * x.p
         then {_settled("v.h", 1, "x", "x.p - v.h.size * (1 - v.h.p) / x.size")}
       when v.coin * (v.up + v.down) < v.down
         then {_settled("x", 0, "v.h", "v.h.p + x.size * x.p / v.h.size")}
       when v.h.size * v.h.p <= x.size * (1 - x.p)
         then {_settled("v.h", 0, "x", "x.p + v.h.size * v.h.p / x.size")}
       else {_settled("x", 1, "v.h", "v.h.p - x.size * (1 - x.p) / v.h.size")} end)[0]"""


def source_targets(sizes: DataFrame, weights: tuple[float, ...], total: float, most: float) -> DataFrame:
    """Target of every source: (source, source_no, source_size, n, target).

    ``sizes`` has a row (source, size) for each document. Sources in code-point
    order, NULL last, take ``weights`` in turn and share ``total`` times all
    words by weight. No target exceeds ``most`` times its source's size; what is
    over goes to the others by weight.
    """
    rows = cut(sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n")))
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    rows = rows.withColumn("source_no", number).withColumn("weight", F.element_at(
        F.array(*(F.lit(float(w)) for w in weights)), (F.col("source_no") - 1) % len(weights) + 1))
    # Sources reach their limit in this order while the level rises; the level that places all words is the largest quotient.
    order = Window.orderBy(F.col("source_size") / F.col("weight"), "source_no")
    full = most * F.coalesce(F.sum("source_size").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    level = (total * F.sum("source_size").over(Window.partitionBy()) - full) / F.sum("weight").over(
        order.rowsBetween(0, Window.unboundedFollowing))
    return rows.withColumn("level", level).withColumn("level", F.max("level").over(Window.partitionBy())).select(
        "source", "source_no", "source_size", "n",
        F.least(F.col("source_size") * float(most), F.col("level") * F.col("weight")).alias("target"))


def copies(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), total: float = 1.5, most: float = 2,
           seed: int = 7) -> DataFrame:
    """How often the mix takes each document: (doc_id, source, size, source_size, target, copies).

    One row for each row of ``docs`` (doc_id, source, text), repeated rows
    included. ``size`` counts the words between ASCII white space; a NULL or
    blank text has none and is taken 0 times. The same rows give the same mix.
    """
    sized = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source", F.coalesce(
        F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size")), "mix-sizes")
    targets = stored(source_targets(sized, weights, total, most), "mix-targets")
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = (sized.withColumnRenamed("source", "of").join(targets, F.col("of").eqNullSafe(F.col("source"))).drop("of")
            .withColumn("whole", F.floor(share).cast("int")).withColumn("p", share - F.floor(share)))
    split = (F.col("size") > 0) & (F.col("p") > 0)
    open_ = rows.where(split).select("source_no", F.pmod(F.xxhash64("doc_id", "size", F.lit(seed)), F.ceil(
        F.col("n") / BLOCK)).alias("block"), F.col("doc_id").alias("key"), "size", "p")
    settled, left = [], targets.agg(F.max("n")).first()[0] or 0
    while left:
        left = -(-left // BLOCK) if left > 1 else 0
        items = open_.groupBy("source_no", "block").agg(F.sort_array(F.collect_list(F.struct(
            (-F.col("size")).alias("largest"), F.xxhash64("key", F.lit(seed)).alias("mix"), "key", "size", "p"))).alias("items"))
        folded = stored(items.select("source_no", "block", F.expr(
            f"aggregate(items, struct(cast(null as {_HELD}) as held, cast(array() as {_DONE}) as done), "
            f"(s, x) -> {_STEP.format(seed=seed)})").alias("s")), "mix-step")
        settled.append(folded.select("source_no", F.explode("s.done").alias("d")).select("source_no", "d.*"))
        open_ = folded.select("source_no", F.expr(f"block div {BLOCK}").alias("block"), "s.held.*")
        if left <= 1:
            settled.append(open_.select("source_no", "key", "size", (F.col("p") >= 0.5).cast("int").alias("more")))
            break
    columns = ["doc_id", "source", "size", "source_size", "target"]
    result = rows.where(~split).select(*columns, F.when(F.col("size") > 0, F.col("whole")).otherwise(0).alias("copies"))
    for part in settled:
        result = result.union(part.withColumnRenamed("key", "doc_id").join(targets, "source_no").select(
            *columns, (F.floor(share).cast("int") + F.col("more")).alias("copies")))
    return result


def mix(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), total: float = 1.5, most: float = 2, seed: int = 7) -> DataFrame:
    """The mixed corpus: rows of ``docs`` as often as ``copies`` takes them, with the columns of ``docs``."""
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    keys = ["id", "of", "size"]
    rows = with_keys(docs, id=F.col("doc_id").cast("long"), of=F.col("source"), size=size, text=F.xxhash64("text"))
    # Rows that agree in id, source and size are numbered, so that each gets its own count.
    rows = rows.withColumn("no", F.row_number().over(Window.partitionBy(*keys).orderBy("text"))).alias("d")
    taken = copies(docs, weights, total, most, seed).select(
        F.col("doc_id").alias("id"), F.col("source").alias("of"), "size", "copies")
    taken = taken.withColumn("no", F.row_number().over(Window.partitionBy(*keys).orderBy("copies"))).where("copies > 0").alias("t")
    same = [F.col(f"d.{k}").eqNullSafe(F.col(f"t.{k}")) for k in (*keys, "no")]
    return rows.join(taken, same).select("d.row", F.explode(F.sequence(F.lit(1), "t.copies")).alias("copy")).select("row.*")


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that the mix takes of every document: (doc_id, size, source_size, target, taken, source)."""
    return copies(read_table(spark, root, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).cast("long").alias("taken"), "source")
