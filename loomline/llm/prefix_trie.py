"""The tree of shared beginnings of conversations that branch off one another.

A conversation may start with the head of another one and go on with turns of its own.  Such
conversations are never written out.  Every turn is a reference (the SHA-256 of its role and
text) and stands for a number; a sequence of turns has the fingerprint ``sum(x[i] * B**i)``.
Fingerprints form a monoid: that of a head followed by a suffix is
``head + B**len(head) * suffix``, and a suffix's own fingerprint follows from those of two
beginnings.  So the fingerprint of every rebuilt beginning comes from numbers stored once per turn.

Beginnings with equal fingerprints are one node.  Each node then checks through the turn
references of its members that they are equal indeed; should two ever collide, everything is
done again with other numbers.

A long conversation is spread over tasks: each numbers its stretch of turns, and the stretches
are joined by the same composition.  Sums over subtrees take a number of rounds that grows with
the logarithm of the depth.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomline.session import checkpoint_root, new_work_dir

WORD = r"[^\x20\x09-\x0D]+"
NODE = ["depth", "a", "b"]
_EMPTY = hashlib.sha256(b"").hexdigest()


class Fingerprints:
    """Two independent 64-bit fingerprints of turn sequences; ``attempt`` chooses their bases."""

    def __init__(self, attempt: int = 0):
        seed = hashlib.sha256(f"turns {attempt}".encode()).digest()
        self.bases = [int.from_bytes(seed[i : i + 8], "little") & ~7 | 5 for i in (0, 8)]

    def power(self, lane: int, n: np.ndarray) -> np.ndarray:
        """The base to whole powers, negative ones included."""
        out, size = np.ones(len(n), np.uint64), np.abs(n)
        for sign in (1, -1):
            square, left = pow(self.bases[lane], sign, 1 << 64), np.where(np.sign(n) == sign, size, 0)
            while left.any():
                out = np.where(left & 1, out * np.uint64(square), out)
                square, left = square * square % (1 << 64), left >> 1
        return out

    def follow(self, head: np.ndarray, n_head: np.ndarray, suffix: np.ndarray) -> np.ndarray:
        """Fingerprints of heads of ``n_head`` turns with a suffix behind them; rows are the two lanes."""
        return head + np.stack([self.power(lane, n_head) for lane in (0, 1)]) * suffix


def _lanes(batch: pa.RecordBatch, a: str, b: str) -> np.ndarray:
    return np.stack([batch[name].fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64) for name in (a, b)])


def _turn_numbers(batch: pa.RecordBatch) -> np.ndarray:
    content = np.frombuffer(b"".join(v[:16] for v in batch["content"].to_pylist()), "<u8")
    return content.reshape(-1, 2).T


def _numbers(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    return [batch[n].fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64) for n in names]


def _signed(lanes: np.ndarray, *names: str) -> dict[str, np.ndarray]:
    return dict(zip(names, lanes.view(np.int64)))


def turn_references(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, the SHA-256 of role and text as ``content``, and the text's ``words``."""
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text"))
    content = F.unhex(F.sha2(F.concat_ws(":", F.char_length(role), role, text), 256))
    return turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", content.alias("content"), F.regexp_count(text, F.lit(WORD)).alias("words")
    )


def fingerprint_beginnings(references: DataFrame, prints: Fingerprints, folder: str) -> DataFrame:
    """Every turn with its ``place`` (from 1) and the fingerprint ``a``, ``b`` of its conversation up to there."""
    spark = references.sparkSession

    def stretch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, place, total = None, 0, np.zeros((2, 1), np.uint64)
        for batch in batches:
            ids = batch["conv_id"].to_numpy()
            if not len(ids):
                continue
            opens = np.flatnonzero(np.r_[ids[0] != conv, ids[1:] != ids[:-1]])
            run = np.searchsorted(opens, np.arange(len(ids)), side="right")
            places = np.arange(len(ids)) + 1 - np.r_[-place, opens][run]
            sums = np.cumsum(_turn_numbers(batch) * np.stack([prints.power(lane, places) for lane in (0, 1)]), axis=1)
            before = np.concatenate([np.zeros((2, 1), np.uint64) - total, np.where(opens > 0, sums[:, opens - 1], 0)], axis=1)
            sums = sums - before[:, run]
            conv, place, total = ids[-1], int(places[-1]), sums[:, -1:]
            yield pa.RecordBatch.from_pydict(
                {n: batch[n] for n in ("part", "conv_id", "content", "words")} | {"place": places} | _signed(sums, "a", "b")
            )

    order = ["conv_id", "turn", "content"]
    references.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("part", F.spark_partition_id()).mapInArrow(
        stretch, "part int, conv_id long, content binary, words int, place long, a long, b long"
    ).write.parquet(f"{folder}/stretches")
    stretches = spark.read.parquet(f"{folder}/stretches")

    # One row per partition: where its last conversation stands, for the case that it goes on in the next.
    last = stretches.groupBy("part").agg(F.max(F.struct("conv_id", "place", "a", "b")).alias("end")).orderBy("part").collect()
    carried, state = [], None
    for part, end in last:
        ends = np.array([[end.a], [end.b]], np.int64).view(np.uint64)
        if state is not None:
            carried.append((part, state[0], state[1], *state[2].view(np.int64).ravel().tolist()))
            if state[0] == end.conv_id:
                state = (end.conv_id, state[1] + end.place, prints.follow(state[2], np.array([state[1]]), ends))
                continue
        state = (end.conv_id, end.place, ends)
    before = spark.createDataFrame(carried, "part int, conv_id long, turns_before long, before_a long, before_b long")

    def join_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place, turns_before = _numbers(batch, "place", "turns_before")
            sums = prints.follow(_lanes(batch, "before_a", "before_b"), turns_before, _lanes(batch, "a", "b"))
            yield pa.RecordBatch.from_pydict(
                {n: batch[n] for n in ("conv_id", "content", "words")} | {"place": place + turns_before} | _signed(sums, "a", "b")
            )

    stretches.join(F.broadcast(before), ["part", "conv_id"], "left").mapInArrow(
        join_stretches, "conv_id long, content binary, words int, place long, a long, b long"
    ).write.parquet(f"{folder}/beginnings")
    return spark.read.parquet(f"{folder}/beginnings")


def rebuilt_beginnings(turns: DataFrame, base: Column, head_turns: Column, prints: Fingerprints) -> DataFrame:
    """Every beginning of every rebuilt conversation, the empty one included.

    Columns: ``conv_id``, ``depth``, fingerprint ``a``, ``b``, that of one turn less ``up_a``, ``up_b``, the last
    turn's ``content`` and ``words``, and whether the conversation ``ends`` there.
    """
    own_head = F.when(F.col("place") <= F.col("head_turns"), F.struct("place", "a", "b"))
    convs = (
        turns.withColumn("head_turns", head_turns.cast("long"))
        .groupBy("conv_id", base.cast("long").alias("base"), "head_turns")
        .agg(F.max("place").alias("n_turns"), F.max(own_head).alias("own"))
    )
    longest = convs.agg(F.max("head_turns")).first()[0] or 0
    heads = (
        convs.select("conv_id", "base", "head_turns")
        .join(turns.where(F.col("place") <= longest).withColumnRenamed("conv_id", "base"), "base")
        .where(F.col("place") <= F.col("head_turns"))
    )
    taken = heads.groupBy("conv_id").agg(F.max(F.struct("place", "a", "b")).alias("head"))
    own_turns = F.greatest(F.col("n_turns") - F.col("head_turns"), F.lit(0))
    convs = convs.join(taken, "conv_id", "left").select(
        "conv_id",
        "head_turns",
        F.coalesce("head.place", F.lit(0)).alias("n_head"),
        F.col("head.a").alias("head_a"),
        F.col("head.b").alias("head_b"),
        F.col("own.a").alias("own_a"),
        F.col("own.b").alias("own_b"),
        (F.coalesce("head.place", F.lit(0)) + own_turns).alias("n_rebuilt"),
    )

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place, head_turns, n_head, n_rebuilt = _numbers(batch, "place", "head_turns", "n_head", "n_rebuilt")
            own = _lanes(batch, "a", "b") - _lanes(batch, "own_a", "own_b")
            depth = place - head_turns + n_head
            whole = prints.follow(_lanes(batch, "head_a", "head_b"), n_head - head_turns, own)
            less = prints.follow(whole, depth, np.zeros_like(own) - _turn_numbers(batch))
            yield pa.RecordBatch.from_pydict(
                {n: batch[n] for n in ("conv_id", "content", "words")}
                | {"depth": depth, "ends": depth == n_rebuilt}
                | _signed(whole, "a", "b")
                | _signed(less, "up_a", "up_b")
            )

    in_suffix = turns.join(convs, "conv_id").where(F.col("place") > F.col("head_turns"))
    in_head = heads.select("conv_id", "place", "a", "b", "content", "words").join(convs.select("conv_id", "n_rebuilt"), "conv_id")
    schema = "conv_id long, content binary, words int, depth long, ends boolean, a long, b long, up_a long, up_b long"
    zero = F.lit(0).cast("long")
    empty = convs.select("conv_id", zero.alias("depth"), (F.col("n_rebuilt") == 0).alias("ends"), zero.alias("a"), zero.alias("b"))
    return in_suffix.unionByName(in_head, allowMissingColumns=True).mapInArrow(combine, schema).unionByName(empty, allowMissingColumns=True)


def member_digests(ends: DataFrame) -> DataFrame:
    """Per node, the SHA-256 of the ascending ``conv_id`` of ``ends``, comma-joined.

    Ids are first joined to long pieces wherever they lie, so the task that hashes a node reads few rows.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [batch[name].to_numpy() for name in (*NODE, "conv_id")]
            if not len(rows[0]):
                continue
            new = np.any([r[1:] != r[:-1] for r in rows[:3]], axis=0)
            cuts = np.r_[0, np.flatnonzero(new) + 1, len(new) + 1]
            text = [",".join(map(str, rows[3][i:j].tolist())) for i, j in itertools.pairwise(cuts)]
            yield pa.RecordBatch.from_pydict(dict(zip((*NODE, "first"), (r[cuts[:-1]] for r in rows))) | {"ids": text})

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for *key, ids in zip(*(batch[name].to_pylist() for name in (*NODE, "ids"))):
                if key == node:
                    state.update(b",")
                else:
                    if node is not None:
                        done.append((*node, state.hexdigest()))
                    node, state = key, hashlib.sha256()
                state.update(ids.encode())
            yield _digest_rows(done)
        if node is not None:
            yield _digest_rows([(*node, state.hexdigest())])

    def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [()] * 4
        types = [pa.int64()] * 3 + [pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], [*NODE, "ends_sha256"])

    order = [*NODE, "conv_id"]
    pieces = ends.select(order).repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        join, "depth long, a long, b long, first long, ids string"
    )
    return pieces.repartition(*NODE).sortWithinPartitions(*NODE, "first").mapInArrow(
        digest, "depth long, a long, b long, ends_sha256 string"
    )


def subtree_sums(nodes: DataFrame, columns: list[str]) -> DataFrame:
    """Replace ``columns`` of nodes (``conv_id``, ``depth``, ``parent_conv_id``) by their sums over each subtree.

    After a round with reach ``r``, a node has the sum over all nodes less than ``2 * r`` below it, and knows its
    ancestor ``2 * r`` above.
    """
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    key, reach = ["conv_id", "depth"], 1
    state = nodes.select(*key, F.col("parent_conv_id").alias("above"), *columns)
    while reach <= deepest:
        offers = (
            state.where(F.col("depth") >= reach)
            .groupBy(F.col("above").alias("conv_id"), (F.col("depth") - reach).alias("depth"))
            .agg(*(F.sum(c).alias(f"_{c}") for c in columns))
        )
        higher = state.select(F.col("conv_id").alias("above"), (F.col("depth") + reach).alias("depth"), F.col("above").alias("_above"))
        higher = higher.where(F.col("_above").isNotNull())
        state = (
            state.join(offers, key, "left")
            .join(higher, ["above", "depth"], "left")
            .select(*key, F.col("_above").alias("above"), *((F.col(c) + F.coalesce(f"_{c}", F.lit(0))).alias(c) for c in columns))
            .checkpoint()
        )
        reach *= 2
    return nodes.drop(*columns).join(state.drop("above"), key)


def prefix_trie(turns: DataFrame, base: Column, head_turns: Column) -> DataFrame:
    """One row per distinct beginning of the rebuilt conversations.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; turns go by ``turn``, null first, and equal ones
    by their content.  Conversation ``conv_id`` becomes the first ``head_turns`` turns of conversation ``base``
    followed by its own turns after as many; both are expressions over ``conv_id``.  A null role or text is
    empty, rows without a ``conv_id`` are left out, repeated rows are turns of their own, and a table without
    turns has no nodes.

    Columns: ``conv_id`` (the least member, which names the node together with ``depth``), ``depth``,
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves``, ``saved_tokens`` (words that storing shared turns
    once saves in the subtree), ``ends_sha256`` (digest of the members that end here) and ``content``, the reference
    of the last turn.
    """
    spark, folder = turns.sparkSession, new_work_dir(turns.sparkSession, "prefix-trie")
    checkpoint_root(spark)
    turn_references(turns).write.parquet(f"{folder}/references")
    references = spark.read.parquet(f"{folder}/references")
    for attempt in itertools.count():
        prints, at = Fingerprints(attempt), f"{folder}/{attempt}"
        rebuilt_beginnings(fingerprint_beginnings(references, prints, at), base, head_turns, prints).write.parquet(f"{at}/members")
        members = spark.read.parquet(f"{at}/members")
        grouped = members.groupBy(*NODE).agg(
            F.min("conv_id").alias("conv_id"),
            F.count("*").alias("n_convs"),
            F.max("words").alias("words"),
            F.min(F.struct("content", "up_a", "up_b")).alias("least"),
            F.max(F.struct("content", "up_a", "up_b")).alias("most"),
        )
        grouped.write.parquet(f"{at}/nodes")
        nodes = spark.read.parquet(f"{at}/nodes")
        if nodes.where(~F.col("least").eqNullSafe(F.col("most"))).isEmpty():
            break
    return _describe(nodes.select(*NODE, "conv_id", "n_convs", "words", "least.*"), members)


def _describe(nodes: DataFrame, members: DataFrame) -> DataFrame:
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv_id").alias("parent_conv_id"))
    linked = nodes.join(parents, ["depth", "up_a", "up_b"], "left").join(member_digests(members.where("ends")), NODE, "left")
    linked = linked.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "words", "content", F.coalesce("ends_sha256", F.lit(_EMPTY)).alias("ends_sha256")
    ).checkpoint()
    children = linked.where("depth > 0").groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth"))
    whole = linked.join(children.agg(F.count("*").alias("n_children")), ["conv_id", "depth"], "left").fillna(0, ["n_children", "words"])
    whole = whole.withColumns(
        {
            "n_leaves": F.when(F.col("n_children") == 0, 1).otherwise(0).cast("long"),
            "saved_tokens": (F.col("n_convs") - 1) * F.col("words"),
        }
    )
    return subtree_sums(whole, ["n_leaves", "saved_tokens"]).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256", "content"
    )


def conversation_trie(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The prefix tree of conversations that take up to three turns from the first of their twenty."""
    conv = F.col("conv_id")
    turns = spark.read.parquet(f"{sf_dir}/conversations.parquet")
    return prefix_trie(turns, base=conv - conv % 20, head_turns=F.crc32(conv.cast("string")) % 4).drop("content")
