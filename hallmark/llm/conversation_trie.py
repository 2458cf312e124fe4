"""Shared beginnings of conversations, as a tree of turns.

Conversations are rebuilt from the head of a base conversation and their own later
turns. A text never moves for this: every turn is a digest, a beginning of a
conversation is a product of its turns' hashes, and products compose. The hash
of a rebuilt beginning follows from the base's product and the conversation's own
alone. Beginnings with equal hashes form one node; each keeps the digests of its last
turn and of its parent, which must agree in the whole node.

Every node belongs to its smallest conversation, so the nodes of a conversation
form one chain from some depth to its end. A node's subtree is then what the
chains of its members hold from its depth on, which one grouped sum finds.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hallmark.llm.common import read_table, stored

#: Hashes are polynomials modulo this prime.
PRIME = (1 << 127) - 1
#: Turns of the base that a rebuilt conversation starts with, at most.
MOST_HEAD = 5
#: Depths of a conversation that are summed up together, so that a very long one is spread over tasks.
SPAN = 4096
#: Characters of an id list that are hashed at once.
CHUNK = 1 << 16

Run = tuple[int, int]


class TurnHash:
    """Hashes of runs of turns, as (length, hash). Runs compose: the hash of two joined runs follows from theirs."""

    def __init__(self, seed: int) -> None:
        self.base = int.from_bytes(hashlib.sha256(str(seed).encode()).digest()[:15], "big")
        self.inverse = pow(self.base, -1, PRIME)

    def join(self, left: Run, right: Run) -> Run:
        return left[0] + right[0], (left[1] * pow(self.base, right[0], PRIME) + right[1]) % PRIME

    def without_start(self, whole: Run, start: Run) -> Run:
        """What is left of a run after its start."""
        size = whole[0] - start[0]
        return size, (whole[1] - start[1] * pow(self.base, size, PRIME)) % PRIME

    def without_last(self, whole: Run, turn: int) -> Run:
        return whole[0] - 1, (whole[1] - turn) * self.inverse % PRIME


def _bytes(value: int) -> bytes:
    return value.to_bytes(16, "big")


def _int(value: bytes | None) -> int:
    return int.from_bytes(value or b"", "big")


def _turn_id(role: str, text: str) -> bytes:
    role, text = role.encode(), text.encode()
    return hashlib.sha256(len(role).to_bytes(8, "big") + role + text).digest()[:15]


def turn_runs(turns: DataFrame, hashes: TurnHash) -> DataFrame:
    """Position of every turn and hash of its conversation up to it: (conv_id, pos, run, turn_id, points).

    ``turns`` has (conv_id, turn, role, text). Tasks take the rows in order, so a long conversation may
    span many: each task hashes its own rows, then what earlier tasks hold of its first conversation is
    put in front. For that, one row a task is gathered.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task, now, so_far = TaskContext.get().partitionId(), None, (0, 0)
        for batch in batches:
            rows = []
            for conv, role, text in zip(batch["conv_id"], batch["role"], batch["text"], strict=True):
                now, so_far = conv, so_far if conv == now else (0, 0)
                turn = _turn_id(role, text)
                so_far = hashes.join(so_far, (1, _int(turn)))
                rows.append((task, conv, so_far[0], _bytes(so_far[1]), turn, len(text)))
            yield pd.DataFrame(rows, columns=["task", "conv_id", "pos", "run", "turn_id", "points"])

    rows = turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), "turn", *(
        F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    order = ["conv_id", F.col("turn").asc_nulls_first(), "role", "text"]
    tasks = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    local = stored(rows.repartitionByRange(tasks, *order).sortWithinPartitions(*order).mapInPandas(
        run, "task int, conv_id long, pos long, run binary, turn_id binary, points long"), "conversation-turns")
    ends = local.groupBy("task").agg(F.min("conv_id").alias("first"), F.max(F.struct("conv_id", "pos", "run")).alias("last"))
    before, open_conv, so_far = {}, None, (0, 0)
    for task, first, (last, pos, end) in ends.orderBy("task").collect():
        if first == open_conv:
            before[task] = first, so_far
        goes_on = first == last == open_conv
        open_conv, so_far = last, hashes.join(so_far if goes_on else (0, 0), (pos, _int(end)))

    def put_in_front(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i, (task, conv) in enumerate(zip(batch["task"], batch["conv_id"], strict=True)):
                if task in before and before[task][0] == conv:
                    pos, whole = hashes.join(before[task][1], (int(batch.at[i, "pos"]), _int(batch.at[i, "run"])))
                    batch.at[i, "pos"], batch.at[i, "run"] = pos, _bytes(whole)
            yield batch.drop(columns="task")

    return local.mapInPandas(put_in_front, "conv_id long, pos long, run binary, turn_id binary, points long") if before else local.drop("task")


def rebuilt_starts(runs: DataFrame, hashes: TurnHash) -> DataFrame:
    """Every start of every rebuilt conversation: (conv_id, depth, node, parent, turn_id, points, ends), depth 0 included.

    ``node`` and ``parent`` are hashes of the start and of the same without its last turn.
    """
    convs = runs.groupBy("conv_id").agg(F.max("pos").alias("n")).withColumns({
        "base": F.expr("conv_id - conv_id % 100"), "h": F.crc32(F.col("conv_id").cast("string")) % (MOST_HEAD + 1)})
    first = runs.where(F.col("pos") <= MOST_HEAD).groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("pos", "run", "turn_id", "points"))).alias("first"))
    convs = (convs.join(first.withColumnRenamed("first", "own"), "conv_id")
             .join(first.withColumnRenamed("conv_id", "base"), "base", "left")
             .withColumn("head", F.expr("slice(coalesce(first, array()), 1, cast(h as int))"))
             .select("conv_id", "h", "head", F.expr("get(own, cast(h as int) - 1).run").alias("skipped"),
                     F.expr("size(head) + greatest(n - h, 0)").alias("length")))
    convs = stored(convs, "conversation-heads")
    none = F.lit(None).cast("binary")
    heads = convs.select("conv_id", "length", F.explode("head").alias("t")).select(
        "conv_id", "length", F.lit(0).alias("h"), none.alias("skipped"), F.lit(0).alias("b"), none.alias("head"), "t.*")
    tails = runs.join(convs, "conv_id").where("pos > h").select(
        "conv_id", "length", "h", "skipped", F.size("head").alias("b"), F.expr("get(head, size(head) - 1).run").alias("head"),
        "pos", "run", "turn_id", "points")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for r in batch.itertuples(index=False):
                own = hashes.without_start((r.pos, _int(r.run)), (r.h, _int(r.skipped)))
                depth, node = hashes.join((r.b, _int(r.head)), own)
                _, parent = hashes.without_last((depth, node), _int(r.turn_id))
                rows.append((r.conv_id, depth, _bytes(node), _bytes(parent), r.turn_id, r.points, depth == r.length))
            yield pd.DataFrame(rows, columns=["conv_id", "depth", "node", "parent", "turn_id", "points", "ends"])

    roots = convs.select("conv_id", F.lit(0).cast("long"), F.lit(bytearray(16)), none, none, F.lit(0).cast("long"), F.col("length") == 0)
    return heads.unionByName(tails).mapInPandas(
        run, "conv_id long, depth long, node binary, parent binary, turn_id binary, points long, ends boolean").union(roots)


def id_lists(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined conv_ids of every node: (node, ends_sha256) from (node, conv_id).

    Tasks first write their share of each list as a few long strings; these are then hashed in order, so the
    list of a node with very many conversations is never held as a whole.
    """
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for node, rows in batch.groupby("node", sort=False):
                ids = rows["conv_id"].tolist()
                yield pd.DataFrame([(node, ids[i], ",".join(map(str, ids[i:i + CHUNK // 8]))) for i in range(0, len(ids), CHUNK // 8)],
                                   columns=["node", "first", "ids"])

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, sha = None, None
        for batch in batches:
            done = []
            for node, ids in zip(batch["node"], batch["ids"], strict=True):
                if node == now:
                    sha.update(b",")
                else:
                    done += [(now, sha.hexdigest())] if sha else []
                    now, sha = node, hashlib.sha256()
                sha.update(ids.encode())
            yield pd.DataFrame(done, columns=["node", "ends_sha256"])
        if sha:
            yield pd.DataFrame([(now, sha.hexdigest())], columns=["node", "ends_sha256"])

    tasks = int(ends.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = ends.repartitionByRange(tasks, "node", "conv_id").sortWithinPartitions("node", "conv_id").mapInPandas(
        write, "node binary, first long, ids string")
    return shares.repartition(tasks, "node").sortWithinPartitions("node", "first").mapInPandas(digest, "node binary, ends_sha256 string")


def chain_sums(starts: DataFrame, nodes: DataFrame) -> DataFrame:
    """Savings and leaves that each conversation's own nodes hold from each depth on, summed per node of that depth."""
    own = nodes.select("conv_id", "depth", ((F.col("n_convs") - 1) * F.col("points")).alias("saved"),
                       (F.col("n_convs") == F.col("n_ends")).cast("long").alias("leaf"))
    rows = starts.select("conv_id", "depth", "node").join(own, ["conv_id", "depth"], "left").withColumn("span", F.expr(f"depth div {SPAN}"))
    rows = rows.fillna(0, ["saved", "leaf"])
    later = Window.partitionBy("conv_id").orderBy(F.desc("span")).rowsBetween(Window.unboundedPreceding, -1)
    spans = own.where(F.col("depth") >= SPAN).withColumn("span", F.expr(f"depth div {SPAN}")).groupBy("conv_id", "span").agg(
        F.sum("saved").alias("saved"), F.sum("leaf").alias("leaf"))
    # A span also needs a row where only later ones have sums: the first one.
    spans = spans.union(spans.select("conv_id", F.lit(0).cast("long"), F.lit(0).cast("long"), F.lit(0).cast("long")).distinct())
    spans = spans.select("conv_id", "span", F.sum("saved").over(later).alias("later_saved"), F.sum("leaf").over(later).alias("later_leaf"))
    deeper = Window.partitionBy("conv_id", "span").orderBy(F.desc("depth"))
    rows = rows.join(spans, ["conv_id", "span"], "left").fillna(0, ["later_saved", "later_leaf"])
    return rows.select("node", *((F.sum(c).over(deeper) + F.col(f"later_{c}")).alias(c) for c in ("saved", "leaf"))).groupBy("node").agg(
        F.sum("saved").alias("saved_tokens"), F.sum("leaf").alias("n_leaves"))


def shared_turns(turns: DataFrame) -> DataFrame:
    """The tree of all starts of the rebuilt conversations: one row for each distinct sequence of turns.

    Conversation c starts with the first turns of conversation c - c % 100, as many as crc32 of its id modulo 6,
    and goes on with its own turns after as many. Turns go by number, NULL first, then by role and text; NULL
    roles and texts are empty. Rows without conv_id take no part. An empty table has no tree. Columns:
    conv_id (the smallest that starts so), depth, parent_conv_id, n_convs, n_children, n_leaves (below it, or itself),
    saved_tokens (characters that its subtree stores once instead of once a conversation), ends_sha256 (ids that end here).
    """
    seed = 0
    while True:
        hashes = TurnHash(seed := seed + 1)
        starts = stored(rebuilt_starts(turn_runs(turns, hashes), hashes), "conversation-starts")
        last = F.struct("depth", "parent", "turn_id", "points")
        nodes = stored(starts.groupBy("node").agg(
            F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.count_if("ends").alias("n_ends"),
            F.min(last).alias("last"), (F.min(last) == F.max(last)).alias("equal")).select("*", "last.*").drop("last"), "conversation-nodes")
        # Different starts with one hash show in their last turns or in those of a shorter start; other hashes part them.
        if nodes.where("not equal").isEmpty():
            break
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    found = (nodes.join(chain_sums(starts, nodes), "node").join(children, "node", "left")
             .join(id_lists(starts.where("ends").select("node", "conv_id")), "node", "left").join(parents, "parent", "left"))
    return found.select("conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves",
                        "saved_tokens", F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))


def conversation_tree(spark: SparkSession, root: str) -> DataFrame:
    """The tree of shared beginnings of all conversations."""
    return shared_turns(read_table(spark, root, "conversations"))
