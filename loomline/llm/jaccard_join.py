"""Near-duplicate documents by the Jaccard similarity of their word shingles, exactly.

A document's set holds its distinct five-word shingles.  Two sets whose similarity is at
least the threshold share many shingles, so a search for one set counts how often every
other set occurs on the inverted lists of its shingles.  The longest lists can be left out
of that merge: whatever reaches the required count must also stand on a short list, and the
long ones are then only probed for the sets found there (the DivideSkip algorithm).

Over a cluster this runs in two parts:

* every set posts its shingles with the shortest lists, enough of them that two similar sets
  must meet on a number of lists that grows with their size.  A set that shares fewer lists
  with any others has no similar one and is done.  List lengths come from a sketch of fixed
  size over all documents.  Documents with equal sets post once.
* sets that meet form families around the set they meet most often.  Families are cut into
  blocks of bounded size, and blocks of families that share enough lists are searched against
  each other, every pair of sets once.  A search returns how many similar documents each set
  found, and just enough links to connect what is similar.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomline.llm.text_arrays import Texts, mix, texts_of
from loomline.operators.graph import components
from loomline.session import new_work_dir

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80

#: Counters of the list-length sketch, and the pieces it travels in.
COUNTERS = 1 << 20
PIECES = 64
#: Shingles in a block of sets, on average.
BLOCK_SHINGLES = 1 << 16
#: Two similar sets meet on one posted list, and on one more for so many shingles of the smaller set.
MEETING_SHARE = 20
#: Bits of a posted list's number.  Two lists that share one only add a candidate.
LIST_BITS = 48
#: Slots of the filter that passes over texts not asked for, of 64 bits each; it is never larger than this.
FILTER_SLOTS = 1 << 19

_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: Texts) -> list[np.ndarray]:
    """The sorted distinct 64-bit shingle hashes of every text.

    A text with fewer than five words has its whole word sequence as its only shingle, one
    without words has none.
    """
    starts, ends, owner = texts.words()
    words = texts.hashes(starts, ends)
    n = len(words)
    counts = np.bincount(owner, minlength=len(texts.bounds) - 1)
    rolled = np.zeros(max(0, n - SHINGLE_WORDS + 1), np.uint64)
    for i in range(SHINGLE_WORDS):
        rolled = rolled * _STEP + words[i : i + len(rolled)]
    rolled = mix(rolled)
    sets, at = [], 0
    for count in counts.tolist():
        if count >= SHINGLE_WORDS:
            sets.append(np.unique(rolled[at : at + count - SHINGLE_WORDS + 1]))
        elif count:
            whole = np.full(1, count, np.uint64)
            for word in words[at : at + count]:
                whole = whole * _STEP + word
            sets.append(mix(whole))
        else:
            sets.append(np.zeros(0, np.uint64))
        at += count
    return sets


def set_print(shingles: np.ndarray) -> int:
    """A 64-bit hash of a whole set."""
    return mix((shingles * _STEP).sum(keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0]


def _counter(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - COUNTERS.bit_length() + 1)).astype(np.int64)


def measure_sets(docs: DataFrame, folder: str) -> tuple[DataFrame, np.ndarray]:
    """``doc_id``, ``n_shingles`` and ``set_id`` of every document, and a sketch of how many documents hold a shingle.

    The sketch has a shingle's level, by its first bits.  Every document is counted into a fixed
    number of counters.  Level 0 is the usual load of a counter, higher levels are powers of two
    above it.  There is a byte per counter.
    """
    piece = COUNTERS // PIECES

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for texts in texts_of(batch["text"]):
                sets = shingle_sets(texts)
                total += np.bincount(_counter(np.concatenate(sets)), minlength=COUNTERS)
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": batch["doc_id"].slice(texts.first, len(sets)),
                        "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                        "set_id": pa.array([set_print(s) for s in sets], pa.int64()),
                        "piece": pa.nulls(len(sets), pa.int32()),
                        "counts": pa.nulls(len(sets), pa.binary()),
                    }
                )
        if total.any():
            compress = zstandard.ZstdCompressor().compress
            none = pa.nulls(PIECES, pa.int64())
            counts = [compress(p.astype("<u4").tobytes()) for p in total.reshape(-1, piece)]
            yield pa.RecordBatch.from_pydict(
                {"doc_id": none, "n_shingles": none, "set_id": none, "piece": np.arange(PIECES, dtype=np.int32), "counts": counts}
            )

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for number, counts in zip(batch["piece"].to_pylist(), batch["counts"]):
                totals[number] = totals.get(number, 0) + np.frombuffer(unpack(counts.as_py()), "<u4").astype("<i8")
        for number, counts in totals.items():
            yield pa.RecordBatch.from_pydict({"piece": pa.array([number], pa.int32()), "counts": [counts.tobytes()]})

    docs.mapInArrow(count, "doc_id long, n_shingles long, set_id long, piece int, counts binary").write.parquet(f"{folder}/measured")
    measured = docs.sparkSession.read.parquet(f"{folder}/measured")
    pieces = measured.where("piece is not null").select("piece", "counts")
    total = np.zeros(COUNTERS)
    for row in pieces.repartition("piece").mapInArrow(add, "piece int, counts binary").collect():
        total[row.piece * piece : (row.piece + 1) * piece] = np.frombuffer(row.counts, "<i8")
    usual = np.median(total)
    above = np.maximum(1, total - (usual + 8 * np.sqrt(usual) + 8))
    return measured.where("piece is null").drop("piece", "counts"), np.ceil(np.log2(above)).astype(np.uint8)


def short_lists(shingles: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """The numbers of the shortest lists, ascending, as many as it takes to meet every similar set often enough.

    Of ``n`` shingles a similar set lacks at most a fifth.  So among the first ``n / 5 + m`` in
    an order that all sets keep, the two have ``m`` in common, if both post that many.  A list's
    number is the first ``LIST_BITS`` bits of its shingle.
    """
    n = len(shingles)
    needed = n - (SIMILAR_PERCENT * n + 99) // 100 + 1 + n // MEETING_SHARE if n else 0
    level = levels[_counter(shingles)]
    rare = shingles[level == 0]
    chosen = rare[:needed] if len(rare) >= needed else np.sort(shingles[np.lexsort((shingles, level))[:needed]])
    return (chosen >> np.uint64(64 - LIST_BITS)).view(np.int64)


class InvertedIndex:
    """Inverted lists over some sets of shingles."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        shingles = np.concatenate(sets)
        owner = np.repeat(np.arange(len(sets)), self.sizes)
        order = np.lexsort((owner, shingles))
        self.owner = owner[order]
        self.shingles, self.starts, self.lengths = np.unique(shingles[order], return_index=True, return_counts=True)
        self.entries = np.repeat(np.arange(len(self.shingles)), self.lengths) * len(sets) + self.owner

    def search(self, query: np.ndarray) -> np.ndarray:
        """The sets whose similarity to ``query`` reaches the threshold."""
        at = np.minimum(np.searchsorted(self.shingles, query), len(self.shingles) - 1)
        lists = at[self.shingles[at] == query]
        required = (SIMILAR_PERCENT * len(query) + 99) // 100
        if len(lists) < max(1, required):
            return np.zeros(0, np.int64)
        lists = lists[np.argsort(self.lengths[lists], kind="stable")]
        n_long = int(required / (0.01 * np.log2(self.lengths[lists[-1]] + 1) + 1)) // 2
        short, long = lists[: len(lists) - n_long], lists[len(lists) - n_long :]
        lengths = self.lengths[short]
        flat = np.arange(lengths.sum()) + np.repeat(self.starts[short] - (np.cumsum(lengths) - lengths), lengths)
        shared = np.bincount(self.owner[flat], minlength=len(self.sizes))
        found = np.flatnonzero(shared >= max(1, required - n_long))
        probes = long[:, None] * len(self.sizes) + found
        place = np.minimum(np.searchsorted(self.entries, probes), len(self.entries) - 1)
        overlap = shared[found] + (self.entries[place] == probes).sum(axis=0)
        union = len(query) + self.sizes[found] - overlap
        return found[100 * overlap >= SIMILAR_PERCENT * union]


@dataclass
class Block:
    """Some sets of a family, each with the id it goes by, its hash and the number of documents that have it."""

    ids: list[int]
    prints: list[int]
    copies: np.ndarray
    sets: list[np.ndarray]

    @classmethod
    def of(cls, rows: pa.ListScalar) -> Block:
        """The sets of compressed texts.

        A text that another row has under the same id doesn't stand for the set, and a repeated
        row does so once.
        """
        unpack = zstandard.ZstdDecompressor().decompress
        packed = pa.array([unpack(t.as_py()) for t in rows.values.field("packed")], pa.large_binary()).cast(pa.large_string())
        sets = [s for texts in texts_of(packed) for s in shingle_sets(texts)]
        chosen: dict[tuple[int, int], tuple[int, np.ndarray]] = {}
        for i, set_id, copies, shingles in zip(*(rows.values.field(k).to_pylist() for k in ("id", "set_id", "copies")), sets, strict=True):
            if set_print(shingles) == set_id:
                chosen[i, set_id] = copies, shingles
        return cls(
            [i for i, _ in chosen],
            [set_id for _, set_id in chosen],
            np.array([copies for copies, _ in chosen.values()], np.int64),
            [shingles for _, shingles in chosen.values()],
        )


def search_blocks(ours: Block, theirs: Block, same: bool) -> tuple[list[tuple[int, int]], np.ndarray, np.ndarray]:
    """Links between similar sets, just enough to connect all that are linked, and the similar documents of every set.

    If both are the ``same`` block, the second counts stay 0 and no set counts itself.
    """
    index, parent = InvertedIndex(theirs.sets), {i: i for i in [*ours.ids, *theirs.ids]}

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    links = []
    similar, their_similar = np.zeros(len(ours.ids), np.int64), np.zeros(len(theirs.ids), np.int64)
    for n, (i, shingles) in enumerate(zip(ours.ids, ours.sets, strict=True)):
        found = index.search(shingles)
        similar[n] = theirs.copies[found].sum()
        if same:
            similar[n] -= ours.copies[n]
        else:
            their_similar[found] += ours.copies[n]
        for j in found:
            a, b = root(i), root(theirs.ids[j])
            if a != b:
                parent[max(a, b)] = min(a, b)
                links.append((i, theirs.ids[j]))
    return links, similar, their_similar


def mark_likely(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` with a column ``_likely``: true for every ``doc_id`` that is in ``ids``, and for few others.

    The filter has a fixed greatest size, so it goes to every task, and rows that it leaves out need no join.
    """
    bit = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(64 * FILTER_SLOTS))
    slot, place = F.floor(bit / 64).alias("_slot"), (bit % 64).cast("int").alias("_place")
    slots = ids.select(slot, place).groupBy("_slot").agg(F.bit_or(F.expr("shiftleft(1L, _place)")).alias("_bits"))
    return docs.select("*", slot, place).join(F.broadcast(slots), "_slot", "left").select(
        *(docs[c] for c in docs.columns), F.coalesce(F.getbit("_bits", "_place") == 1, F.lit(False)).alias("_likely")
    )


def link_sets(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` of every document.

    ``n_links`` is the number of other rows whose text is similar.  ``component_id`` is the least
    ``doc_id`` reachable over pairs of similar documents.  A document without words, or with a null
    text, is linked with nothing.  Rows that share a ``doc_id`` are judged one by one; rows without
    one are left out.  Other columns are ignored.
    """
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "shingle-sets")
    docs = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    measured, levels = measure_sets(docs, folder)

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # sets this task has posted; their further copies post nothing
        for batch in batches:
            for texts in texts_of(batch["text"]):
                sets = {int(set_print(s)): s for s in shingle_sets(texts) if len(s)}
                fresh = [number for number in sets if number not in seen]
                seen.update(fresh)
                if fresh:
                    lists = [short_lists(sets[number], levels) for number in fresh]
                    least_similar = np.array([(SIMILAR_PERCENT * len(sets[number]) + 99) // 100 for number in fresh])
                    n = [len(numbers) for numbers in lists]
                    yield pa.RecordBatch.from_pydict(
                        {
                            "list": np.concatenate(lists),
                            "set_id": np.repeat(np.array(fresh, np.int64), n),
                            "meetings": np.repeat((1 + least_similar // MEETING_SHARE).astype(np.int32), n),
                        }
                    )

    # Copies of one text may be a large part of all rows, so they are dealt over shares of their set.
    shares = int(spark.conf.get("spark.sql.shuffle.partitions"))
    members = measured.where("n_shingles > 0").select(
        "doc_id", "n_shingles", "set_id", F.pmod(F.xxhash64("doc_id"), F.lit(shares)).alias("share")
    )
    in_share = members.groupBy("set_id", "n_shingles", "share").agg(F.min("doc_id").alias("least"), F.count("*").alias("rows"))
    first = in_share.groupBy("set_id", "n_shingles").agg(F.min("least").alias("id"), F.sum("rows").alias("copies"))

    on_list = Window.partitionBy("list")
    shared = (
        docs.select("text")
        .mapInArrow(post, "list long, set_id long, meetings int")
        .withColumns({"leader": F.min("set_id").over(on_list), "last": F.max("set_id").over(on_list)})
        .where(F.col("leader") < F.col("last"))
        .drop("last")
        .dropDuplicates(["list", "set_id"])
    )
    # A set's lists stand on many tasks one by one: they are sent as they are, and gathered once.
    shared.repartition("set_id").groupBy("set_id").agg(
        F.mode("leader", True).alias("family"), F.collect_list("list").alias("lists"), F.min("meetings").alias("meetings")
    ).where(F.size("lists") >= F.col("meetings")).write.parquet(f"{folder}/families")
    families = spark.read.parquet(f"{folder}/families")

    found = search_families(docs, families, first, folder)
    similar = found.where("similar > 0").groupBy(F.col("a").alias("id"), "set_id").agg(F.sum("similar").alias("similar"))
    counted = first.join(similar, ["id", "set_id"], "left").select(
        "set_id", "n_shingles", "id", (F.col("copies") - 1 + F.coalesce("similar", F.lit(0))).alias("n_links")
    )
    groups = members.join(in_share.join(counted, ["set_id", "n_shingles"]).drop("least", "rows"), ["set_id", "n_shingles", "share"])
    linked = components(
        found.where("b is not null").select(F.explode(F.array("a", "b")).alias("node"), F.struct("a", "b").alias("group"))
    ).select(F.col("node").alias("id"), "component")
    return (
        groups.join(linked, "id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "id").alias("component_id"), "n_links")
        .unionByName(
            measured.where("n_shingles = 0").select(
                "doc_id", "n_shingles", F.col("doc_id").alias("component_id"), F.lit(0).cast("long").alias("n_links")
            )
        )
    )


def search_families(docs: DataFrame, families: DataFrame, first: DataFrame, folder: str) -> DataFrame:
    """What searches between families that share a list find.

    Rows with ``b`` are links ``a``, ``b`` between similar sets.  Rows without it have the
    number of ``similar`` documents that one search found for the set ``a``, ``set_id``.
    """
    spark = docs.sparkSession

    # A family may be a large part of all sets, so its sets learn the number of blocks in shares.
    shares = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = families.select("set_id", "family").join(first, "set_id").withColumn("share", F.pmod(F.xxhash64("id"), F.lit(shares)))
    sizes = dealt.groupBy("family", "share").agg(F.sum("n_shingles").alias("size"))
    cuts = sizes.groupBy("family").agg(F.ceil(F.sum("size") / BLOCK_SHINGLES).alias("blocks"))
    dealt.join(sizes.drop("size").join(cuts, "family"), ["family", "share"]).select(
        "id", "set_id", "copies", "family", F.pmod(F.xxhash64("id"), "blocks").alias("block")
    ).write.parquet(f"{folder}/dealt")
    dealt = spark.read.parquet(f"{folder}/dealt")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor().compress
        for batch in batches:
            packed = [compress((text or "").encode()) for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(packed, pa.binary())], ["id", "packed"])

    # Texts travel compressed; their sets, which hold a hash for every word, would be several times larger.
    likely = mark_likely(docs, dealt.select(F.col("id").alias("doc_id"))).where("_likely").select(F.col("doc_id").alias("id"), "text")
    likely.mapInArrow(pack, "id long, packed binary").join(dealt, "id").write.parquet(f"{folder}/sets")
    blocks = (
        spark.read.parquet(f"{folder}/sets")
        .groupBy("family", "block")
        .agg(F.collect_list(F.struct("id", "set_id", "copies", "packed")).alias("sets"))
    )
    on_lists = (
        families.select(F.explode("lists").alias("list"), "family", "meetings")
        .groupBy("list", "family")
        .agg(F.min("meetings").alias("fewest"))
    )
    others = on_lists.select("list", F.col("family").alias("other"), F.col("fewest").alias("other_fewest"))
    meeting = (
        on_lists.join(others, "list")
        .where(F.col("family") <= F.col("other"))
        .groupBy("family", "other")
        .agg(F.count("list").alias("lists"), F.min(F.least("fewest", "other_fewest")).alias("fewest"))
        .where(F.col("lists") >= F.col("fewest"))
        .select("family", "other")
    )
    left = blocks.select("family", "block", F.col("sets").alias("ours"))
    right = blocks.select(F.col("family").alias("other"), F.col("block").alias("other_block"), F.col("sets").alias("theirs"))
    # Blocks meet by family and number, so a large family spreads over as many tasks as it has blocks.
    numbers = cuts.select("family", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    other_numbers = numbers.select(F.col("family").alias("other"), F.col("block").alias("other_block"))
    pairs = (
        meeting.join(numbers, "family")
        .join(other_numbers, "other")
        .where((F.col("family") < F.col("other")) | (F.col("block") <= F.col("other_block")))
        .withColumn("same", (F.col("family") == F.col("other")) & (F.col("block") == F.col("other_block")))
        .join(left, ["family", "block"])
    )
    # A block that meets itself is not sent a second time.
    pairs = (
        pairs.where(~F.col("same"))
        .join(right, ["other", "other_block"])
        .select("ours", "theirs", "same")
        .unionByName(pairs.where("same").select("ours", F.lit(None).cast(left.schema["ours"].dataType).alias("theirs"), "same"))
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for *blocks, same in zip(batch["ours"], batch["theirs"], batch["same"].to_pylist()):
                ours = Block.of(blocks[0])
                theirs = ours if same else Block.of(blocks[1])
                links, *counts = search_blocks(ours, theirs, same)
                rows = [(a, b, None, None) for a, b in links]
                for block, similar in zip((ours, theirs), counts):
                    rows += [
                        (block.ids[i], None, block.prints[i], int(similar[i])) for i in np.flatnonzero((similar > 0) & (block.copies > 0))
                    ]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], ["a", "b", "set_id", "similar"])

    pairs.mapInArrow(search, "a long, b long, set_id long, similar long").write.parquet(f"{folder}/found")
    return spark.read.parquet(f"{folder}/found")


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The component of near duplicates that each document belongs to, and how many documents it is similar to."""
    return link_sets(spark.read.parquet(f"{sf_dir}/documents.parquet"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is the least of its component."""
    gone = f"{new_work_dir(docs.sparkSession, 'near-duplicates')}/gone"
    link_sets(docs).groupBy("doc_id").agg(F.bool_or(F.col("doc_id") == F.col("component_id")).alias("first")).where(
        "not first"
    ).select("doc_id").write.parquet(gone)
    repeated = docs.sparkSession.read.parquet(gone)
    # Most rows are surely kept; only texts that may have to go are sent to the join.
    marked = mark_likely(docs.where(F.col("doc_id").isNotNull()), repeated)
    doubtful = marked.where("_likely").join(repeated, "doc_id", "left_anti")
    return marked.where("not _likely").unionByName(doubtful).drop("_likely")
