"""Remove passages that an earlier document already has, byte for byte.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts in a document with a
smaller id.  Such strings are found by sorting suffixes: equal beginnings become neighbours,
and the common prefix of neighbours tells how far they agree.  Sorting is in two stages: only
suffixes smaller than the one that starts a byte later are sorted directly, all others follow
from them by a scan over the buckets of first bytes.

Texts are dealt into blocks of a few megabytes, and equal strings must meet:

* inside a block all suffixes that may repeat are sorted together;
* for strings in different blocks, each window of ``LENGTH`` bytes has an anchor, the least hash of
  the ``GRAM`` bytes long strings in it.  Equal windows have equal anchors.  Blocks post their anchors,
  learn which ones other blocks hold too, and send the text around those, where no earlier document
  of the block has it already, to the task of the anchor.  There the suffixes are sorted again.

So a passage that many documents share is sent once per block, not once per document.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomline.llm.text_arrays import mix

LENGTH = 50
GRAM = 24

#: Bytes of text in a block, bytes of text whose anchors share a task, bytes sorted at once.
BLOCK_BYTES = 4 << 20
ANCHOR_BYTES = 16 << 20
SORT_BYTES = 2 << 20
_SLICE = 1 << 20
_NO_ID = (1 << 63) - 1


def _words(data: np.ndarray, order: str = "<") -> np.ndarray:
    """The eight bytes from every position on as one number; ``data`` needs seven bytes more than positions."""
    return np.ndarray(max(0, len(data) - 7), f"{order}u8", np.ascontiguousarray(data), strides=(1,))


# ------------------------------------------------------------------- suffix order


def _sorted_directly(words: np.ndarray, at: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes ``at`` by their first ``depth`` bytes; each round looks at those still tied."""
    keys = words[at]
    order = np.argsort(keys)
    at, keys = at[order], keys[order]
    new = np.r_[True, keys[1:] != keys[:-1]]
    for offset in range(8, depth, 8):
        tied = np.flatnonzero(~new | ~np.r_[new[1:], True])
        if not len(tied):
            break
        group = np.cumsum(new[tied]).astype(np.uint64)
        keys = words[np.minimum(at[tied] + offset, len(words) - 1)]
        by_key = np.argsort(keys)
        rank = np.empty(len(tied), np.uint64)
        rank[by_key] = np.cumsum(np.r_[False, keys[by_key][1:] != keys[by_key][:-1]])
        both = group << np.uint64(32) | rank
        order = np.argsort(both)
        at[tied], both = at[tied][order], both[order]
        new[tied] = np.r_[True, both[1:] != both[:-1]]
    return at


def suffix_order(text: np.ndarray, depth: int = LENGTH) -> np.ndarray:
    """All suffixes of ``text`` in order of their first ``depth`` bytes at least."""
    n = len(text)
    if not n:
        return np.zeros(0, np.int64)
    run_ends = np.r_[np.flatnonzero(text[1:] != text[:-1]), n - 1]
    run_lengths = np.diff(run_ends, prepend=-1)
    after = np.r_[text[run_ends[:-1] + 1], 0]
    rising = text[run_ends] < after
    rising[-1] = False  # the end of the text comes before every byte
    padded = np.r_[text, np.zeros(depth + 8, np.uint8)]
    direct = _sorted_directly(_words(padded, ">"), np.flatnonzero(np.repeat(rising, run_lengths)), depth)
    run_length_at = np.zeros(n, np.int32)
    run_length_at[run_ends] = run_lengths

    starts = np.searchsorted(text[direct], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[text[-1]].append(np.array([n - 1]))
    out = []
    for byte in np.unique(text):
        induced = np.concatenate([np.zeros(0, np.int64), *waiting[byte]])
        lengths = run_length_at[induced]
        if len(induced) and lengths.max() > 1:
            # Longer runs of the byte sort behind shorter ones, each in the order of what follows the run.
            back = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            induced = (np.repeat(induced, lengths) - back)[np.argsort(back, kind="stable")]
        bucket = np.concatenate([induced, direct[starts[byte] : starts[byte + 1]]])
        out.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[text[before] > byte]
        if len(before):
            first = text[before]
            before = before[np.argsort(first, kind="stable")]
            cuts = np.cumsum(np.bincount(first, minlength=256))
            for higher in np.flatnonzero(np.diff(cuts, prepend=0)):
                waiting[higher].append(before[cuts[higher - 1] if higher else 0 : cuts[higher]])
    return np.concatenate(out)


def common_prefixes(text: np.ndarray, ours: np.ndarray, theirs: np.ndarray, limit: int = LENGTH) -> np.ndarray:
    """How many bytes two suffixes share from their start on, up to ``limit``."""
    words = _words(np.r_[text, np.zeros(limit + 8, np.uint8)])
    length = np.full(len(ours), limit)
    open_ = np.arange(len(ours))
    for offset in range(0, limit, 8):
        differ = words[ours[open_] + offset] ^ words[theirs[open_] + offset]
        ended = differ != 0
        lowest = differ[ended] & (~differ[ended] + np.uint64(1))
        length[open_[ended]] = offset + (np.bitwise_count(lowest - np.uint64(1)) >> 3)
        open_ = open_[~ended]
    return np.minimum(length, limit)


# ------------------------------------------------------------------- texts and windows


class Texts(NamedTuple):
    """Texts laid end to end; text ``i`` is ``data[bounds[i]:bounds[i + 1]]`` of document ``doc_ids[i]``."""

    data: np.ndarray
    bounds: np.ndarray
    doc_ids: np.ndarray

    @classmethod
    def of(cls, values: pa.ChunkedArray | pa.Array, doc_ids: np.ndarray) -> Texts:
        chunks = values.chunks if isinstance(values, pa.ChunkedArray) else [values]
        parts, sizes = [np.zeros(0, np.uint8)], [np.zeros(1, np.int64)]
        for chunk in chunks:
            chunk = chunk.cast(pa.large_binary()).fill_null(b"")
            offsets = np.frombuffer(chunk.buffers()[1], np.int64)[chunk.offset : chunk.offset + len(chunk) + 1] if len(chunk) else np.zeros(1, np.int64)
            if chunk.buffers()[2] is not None:
                parts.append(np.frombuffer(chunk.buffers()[2], np.uint8)[offsets[0] : offsets[-1]])
            sizes.append(np.diff(offsets))
        return cls(np.concatenate(parts), np.cumsum(np.concatenate(sizes)), doc_ids)


class Windows(NamedTuple):
    """Runs of windows with one anchor: those that start in ``[first, stop)``, and their text's number."""

    first: np.ndarray
    stop: np.ndarray
    anchor: np.ndarray
    owner: np.ndarray

    def take(self, which: np.ndarray) -> Windows:
        return Windows(*(column[which] for column in self))


def windows_of(texts: Texts) -> Windows:
    """All windows of ``LENGTH`` bytes that lie inside one text."""
    runs = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))]
    for at in range(0, len(texts.data) - LENGTH + 1, _SLICE):
        words = _words(texts.data[at : at + _SLICE + LENGTH - 1])
        grams = words[: len(words) - GRAM + 8] * np.uint64(0x9E3779B97F4A7C15)
        for offset in range(8, GRAM, 8):
            grams = (grams ^ (grams >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + words[offset : offset + len(grams)]
        least, width, wanted = mix(grams), 1, LENGTH - GRAM + 1
        while width < wanted:
            step = min(width, wanted - width)
            least, width = np.minimum(least[:-step], least[step:]), width + step
        inside = np.zeros(len(least) + 1, np.int32)
        ends = texts.bounds[1:]
        ends = ends[(ends > at) & (ends < at + len(least) + LENGTH)] - at
        np.add.at(inside, np.clip(ends - LENGTH + 1, 0, len(least)), 1)
        np.add.at(inside, np.minimum(ends, len(least)), -1)
        fits = np.cumsum(inside[:-1]) == 0
        breaks = np.r_[True, (least[1:] != least[:-1]) | (fits[1:] != fits[:-1]), True]
        edges = np.flatnonzero(breaks)
        first, stop = edges[:-1], edges[1:]
        kept = fits[first]
        runs.append((first[kept] + at, stop[kept] + at, least[first[kept]]))
    first, stop, anchor = (np.concatenate(c) for c in zip(*runs))
    return Windows(first, stop, anchor, np.searchsorted(texts.bounds, first, side="right") - 1)


def _positions(first: np.ndarray, stop: np.ndarray) -> np.ndarray:
    lengths = stop - first
    return np.arange(lengths.sum()) + np.repeat(first - (np.cumsum(lengths) - lengths), lengths)


def repeated_windows(texts: Texts, windows: Windows) -> np.ndarray:
    """Marks the positions at which a window starts that an earlier document of ``texts`` has too."""
    found = np.zeros(len(texts.data) + 1, bool)
    if not len(windows.first):
        return found
    # Only anchors of several documents can belong to such windows.
    order = np.argsort(windows.anchor)
    anchor, doc = windows.anchor[order], texts.doc_ids[windows.owner[order]]
    groups = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
    several = np.minimum.reduceat(doc, groups) < np.maximum.reduceat(doc, groups)
    windows = windows.take(order[np.repeat(several, np.diff(groups, append=len(doc)))])
    parts = max(1, math.ceil((windows.stop - windows.first + LENGTH).sum() / SORT_BYTES))
    for part in range(parts):
        _mark_repeated(texts, windows.take(windows.anchor % np.uint64(parts) == part), found)
    return found


def _mark_repeated(texts: Texts, windows: Windows, found: np.ndarray) -> None:
    if not len(windows.first):
        return
    starts = np.zeros(len(texts.data) + 1, bool)
    starts[_positions(windows.first, windows.stop)] = True
    steps = np.zeros(len(texts.data) + 1, np.int32)
    np.add.at(steps, windows.first, 1)
    np.add.at(steps, windows.stop + LENGTH - 1, -1)
    source = np.flatnonzero(np.cumsum(steps, dtype=np.int32) > 0)
    text = texts.data[source]
    order = suffix_order(text)
    order = order[starts[source[order]]]
    at = source[order]
    groups = np.flatnonzero(np.r_[True, common_prefixes(text, order[:-1], order[1:]) < LENGTH])
    doc = texts.doc_ids[np.searchsorted(texts.bounds, at, side="right") - 1]
    earliest = np.repeat(np.minimum.reduceat(doc, groups), np.diff(groups, append=len(doc)))
    found[at[doc > earliest]] = True


# ------------------------------------------------------------------- blocks of documents


def _block(rows: pa.Table) -> Texts:
    return Texts.of(rows["text"], rows["order"].to_numpy())


def _split_by_task(tasks: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(tasks, kind="stable")
    cuts = np.flatnonzero(np.diff(tasks[order])) + 1
    for part in np.split(order, cuts):
        if len(part):
            yield int(tasks[part[0]]), part


def _covered(texts: Texts, first: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The union of ranges that each lie in one text: text number, start and end of every separate range."""
    shifted = texts.bounds + np.arange(len(texts.bounds))  # a gap keeps ranges of neighbouring texts apart
    owner = np.searchsorted(texts.bounds, first, side="right") - 1
    steps = np.zeros(shifted[-1] + 1, np.int32)
    np.add.at(steps, first + owner, 1)
    np.add.at(steps, stop + owner, -1)
    inside = np.r_[False, np.cumsum(steps, dtype=np.int32) > 0]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    owner = np.searchsorted(shifted, edges[::2], side="right") - 1
    return owner, edges[::2] - owner, edges[1::2] - owner


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, the removed ``spans`` (``start``, ``stop`` in bytes) and the ``kept`` bytes of every row.

    Bytes are those of the UTF-8 text, so ``kept`` may begin or end inside a character.  What counts is the
    input: a passage also goes if the earlier copy is itself removed.  A null text is empty.  Rows that share
    a ``doc_id`` do not remove anything from one another; rows without one come last in order.  Only ``doc_id``
    and ``text`` are read.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks, n_tasks = math.ceil((size + 1) / BLOCK_BYTES), math.ceil((size + 1) / ANCHOR_BYTES)
    key = F.xxhash64("doc_id", "text")
    blocks = docs.select(
        "doc_id", "text", F.coalesce("doc_id", F.lit(_NO_ID)).alias("order"), key.alias("key"), F.pmod(key, F.lit(n_blocks)).alias("block")
    ).repartition("block")

    def short(anchors: np.ndarray) -> np.ndarray:
        """The anchors' tasks, then 32 of the bits that tell the anchors of one task apart, in one number."""
        task, rest = anchors % np.uint64(n_tasks), anchors // np.uint64(n_tasks)
        return task << np.uint64(32) | rest & np.uint64(0xFFFFFFFF)

    def post(group: tuple, rows: pa.Table) -> pa.Table:
        anchors = np.unique(short(windows_of(_block(rows)).anchor))
        parts = [(task, anchors[part].astype(np.uint32).tobytes()) for task, part in _split_by_task(anchors >> np.uint64(32))]
        columns = [[task for task, _ in parts], [group[0].as_py()] * len(parts), [held for _, held in parts]]
        return pa.table([pa.array(c, t) for c, t in zip(columns, posted_types)], ["task", "block", "anchors"])

    def compare(rows: pa.Table) -> pa.Table:
        posted = [np.frombuffer(a, np.uint32) for a in rows["anchors"].to_pylist()]
        anchors, counts = np.unique(np.concatenate(posted), return_counts=True)
        shared = anchors[counts > 1]
        held = [p[np.isin(p, shared, assume_unique=True)].tobytes() for p in posted]
        return pa.table({"block": rows["block"], "task": rows["task"], "anchors": pa.array(held, pa.binary())})

    def send(rows: pa.Table, answers: pa.Table) -> pa.Table:
        held = [np.frombuffer(a, np.uint32) for a in answers["anchors"].to_pylist()]
        tasks = np.repeat(answers["task"].to_numpy(), [len(h) for h in held]).astype(np.uint64)
        shared = tasks << np.uint64(32) | np.concatenate([np.zeros(0, np.uint32), *held])
        texts, out = _block(rows), []
        windows = windows_of(texts)
        new = ~repeated_windows(texts, windows)
        windows = windows.take(np.isin(short(windows.anchor), shared))
        # Of each run of windows, the stretches that no earlier document of the block has.
        at = _positions(windows.first, windows.stop)
        run = np.repeat(np.arange(len(windows.first)), windows.stop - windows.first)
        at, run = at[new[at]], run[new[at]]
        opens = np.flatnonzero(np.r_[True, (run[1:] != run[:-1]) | (at[1:] != at[:-1] + 1)][: len(at)])
        first, stop, run = at[opens], at[np.r_[opens[1:], len(at)][: len(opens)] - 1] + LENGTH, run[opens]
        owner, keys = windows.owner[run], rows["key"].to_numpy()
        for task, part in _split_by_task(windows.anchor[run] % np.uint64(n_tasks)):
            lengths = stop[part] - first[part]
            out.append(
                {
                    "task": task,
                    "block": rows["block"][0].as_py(),
                    "keys": keys[owner[part]],
                    "orders": texts.doc_ids[owner[part]],
                    "starts": first[part] - texts.bounds[owner[part]],
                    "lengths": lengths,
                    "text": zstandard.compress(texts.data[_positions(first[part], stop[part])].tobytes(), 1),
                }
            )
        return pa.Table.from_pylist(out, sent)

    def meet(rows: pa.Table) -> pa.Table:
        keys, orders, starts, lengths = (
            np.concatenate([v.values.to_numpy() for v in rows[name]]) for name in ("keys", "orders", "starts", "lengths")
        )
        blocks = np.repeat(rows["block"].to_numpy(), [len(v) for v in rows["keys"]])
        data = np.frombuffer(b"".join(map(zstandard.decompress, rows["text"].to_pylist())), np.uint8)
        bounds = np.r_[0, np.cumsum(lengths)]
        # A piece that an earlier document has in whole is done; where pieces differ, their suffixes are sorted.
        same = pa.Array.from_buffers(
            pa.large_binary(), len(orders), [None, pa.py_buffer(bounds), pa.py_buffer(data)]
        ).dictionary_encode().indices.to_numpy()
        earliest = np.full(len(orders), _NO_ID)
        np.minimum.at(earliest, same, orders)
        whole = orders > earliest[same]
        open_ = np.flatnonzero(~whole)
        texts = Texts(
            data[_positions(bounds[open_], bounds[open_ + 1])], np.r_[0, np.cumsum(lengths[open_])], orders[open_]
        )
        at = np.flatnonzero(repeated_windows(texts, windows_of(texts)))
        owner, first, stop = _covered(texts, at, at + LENGTH)
        piece, shift = np.r_[open_[owner], np.flatnonzero(whole)], texts.bounds[owner]
        first, stop = np.r_[first - shift, np.zeros(whole.sum(), np.int64)], np.r_[stop - shift, lengths[whole]]
        return pa.table(
            {"block": blocks[piece], "key": keys[piece], "start": first + starts[piece], "stop": stop + starts[piece]}
        )

    def finish(rows: pa.Table, elsewhere: pa.Table) -> pa.Table:
        texts = _block(rows)
        at = np.flatnonzero(repeated_windows(texts, windows_of(texts)))
        keys = rows["key"].to_numpy()
        by_key = np.argsort(keys, kind="stable")
        far = elsewhere["key"].to_numpy()
        low, high = (np.searchsorted(keys[by_key], far, side=side) for side in ("left", "right"))
        owner, of = by_key[_positions(low, high)], np.repeat(np.arange(len(far)), high - low)
        shift = texts.bounds[owner]
        owner, first, stop = _covered(
            texts,
            np.r_[at, elsewhere["start"].to_numpy()[of] + shift],
            np.r_[at + LENGTH, elsewhere["stop"].to_numpy()[of] + shift],
        )
        gone = np.zeros(len(texts.data), bool)
        gone[_positions(first, stop)] = True
        kept, left = np.r_[0, np.cumsum(~gone)][texts.bounds], texts.data[~gone]
        spans = pa.StructArray.from_arrays(
            [pa.array(first - texts.bounds[owner]), pa.array(stop - texts.bounds[owner])], ["start", "stop"]
        )
        return pa.table(
            {
                "doc_id": rows["doc_id"],
                "n_bytes": np.diff(texts.bounds),
                "spans": pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(len(rows) + 1)), pa.int32()), spans),
                "kept": pa.array([left[i:j].tobytes() for i, j in itertools.pairwise(kept)], pa.binary()),
            }
        )

    posted_types = [pa.int64(), pa.int64(), pa.binary()]
    sent = pa.schema(
        [("task", pa.int64()), ("block", pa.int64()), *((n, pa.list_(pa.int64())) for n in ("keys", "orders", "starts", "lengths")), ("text", pa.binary())]
    )
    posted = blocks.groupBy("block").applyInArrow(post, "task long, block long, anchors binary")
    shared = posted.groupBy("task").applyInArrow(compare, "block long, task long, anchors binary")
    pieces = blocks.groupBy("block").cogroup(shared.groupBy("block")).applyInArrow(
        send, "task long, block long, keys array<long>, orders array<long>, starts array<long>, lengths array<long>, text binary"
    )
    elsewhere = pieces.groupBy("task").applyInArrow(meet, "block long, key long, start long, stop long")
    return (
        blocks.groupBy("block")
        .cogroup(elsewhere.groupBy("block"))
        .applyInArrow(finish, "doc_id long, n_bytes long, spans array<struct<start:long,stop:long>>, kept binary")
    )


def document_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without the passages that earlier documents have."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["stop"] - s["start"])
    return remove_repeated_passages(spark.read.parquet(f"{sf_dir}/documents.parquet")).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )
