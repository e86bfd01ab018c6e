"""Draw the documents that look most like a target text collection.

Every run of one to three words is a feature and falls into one of ``BUCKETS`` buckets by its
CRC-32.  A bucket's gain says how much more frequent it is in the target than in the corpus;
a document's weight is the sum of its features' gains.  Seeded noise on the weights turns
"take the highest" into a draw without replacement in proportion to importance.

CRC-32 is linear: the checksum of a run of bytes is the XOR of one value per byte, which
depends only on the byte and its distance from the end, and of a constant for the length.
So a table of those values and one ``bitwise_xor.reduceat`` give the checksums of all features
of many texts at once.  Features longer than the table fold block by block.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomline.llm.text_arrays import LOWER, Texts, texts_of
from loomline.session import new_work_dir

BUCKETS = 10_000
LONGEST_RUN = 3
MIN_WORDS = 20
SEED = 42

#: Distances from the end that the table covers, and bytes of features handled at once.
REACH = 64
SLICE_BYTES = 1 << 20

_code = np.arange(256)
IS_WORD = ((_code >= 48) & (_code <= 57)) | ((_code >= 97) & (_code <= 122)) | (_code >= 128)


def _position_table() -> np.ndarray:
    """What a byte adds to a CRC-32, by its distance from the end and its value."""
    last = np.array([zlib.crc32(bytes([b])) ^ zlib.crc32(b"\0") for b in range(256)], np.uint32)
    rows = [last]
    while len(rows) < REACH:
        rows.append((rows[-1] >> np.uint32(8)) ^ last[rows[-1] & np.uint32(255)])
    return np.stack(rows)


_TABLE = _position_table()
_LENGTH = np.array([zlib.crc32(bytes(n)) for n in range(REACH + 1)], np.uint32)


def _byte_sums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """XOR of the table's values over spans of 1 to ``REACH`` bytes."""
    lengths = ends - starts
    firsts = np.cumsum(lengths) - lengths
    at = np.arange(lengths.sum()) + np.repeat(starts - firsts, lengths)
    from_end = np.repeat(ends - 1, lengths) - at
    return np.bitwise_xor.reduceat(_TABLE.ravel().take(from_end * 256 + data[at]), firsts)


def _crc_of_long(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of spans longer than the table, folded over blocks that are counted from the end."""
    blocks = -(-(ends - starts) // REACH)
    firsts = np.cumsum(blocks) - blocks
    left = np.repeat(firsts + blocks, blocks) - np.arange(blocks.sum())
    block_ends = np.repeat(ends, blocks) - (left - 1) * REACH
    values = _byte_sums(data, np.maximum(np.repeat(starts, blocks), block_ends - REACH), block_ends)
    crc = values[firsts]
    for k in range(1, int(blocks.max())):
        more = np.flatnonzero(blocks > k)
        moved = values[firsts[more] + k]
        for byte in range(4):
            moved = moved ^ _TABLE[REACH - 1 - byte, (crc[more] >> np.uint32(8 * byte)) & np.uint32(255)]
        crc[more] = moved
    lengths, which = np.unique(ends - starts, return_inverse=True)
    return crc ^ np.array([zlib.crc32(bytes(int(n))) for n in lengths], np.uint32)[which]


def span_crcs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of every non-empty span ``data[starts[i]:ends[i]]``."""
    out = np.empty(len(starts), np.uint32)
    long = ends - starts > REACH
    if long.any():
        out[long] = _crc_of_long(data, starts[long], ends[long])
    short = np.flatnonzero(~long)
    taken = np.cumsum(ends[short] - starts[short])
    cuts = np.searchsorted(taken, np.arange(SLICE_BYTES, taken[-1] if len(taken) else 0, SLICE_BYTES))
    for part in np.split(short, np.unique(cuts)):
        if len(part):
            out[part] = _byte_sums(data, starts[part], ends[part]) ^ _LENGTH[ends[part] - starts[part]]
    return out


def word_runs(texts: Texts) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For runs of 1, 2 and 3 words: the texts as words with single spaces, starts, ends and text numbers.

    Words are runs of digits, letters and non-ASCII characters; A-Z counts as a-z.
    """
    lower = LOWER[texts.data]
    inside = IS_WORD[lower]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    opens = texts.bounds[:-1][texts.bounds[:-1] < len(inside)]
    first[opens] = inside[opens]  # a word never runs on into the next text
    at = np.flatnonzero(inside)
    word = np.cumsum(first[at]) - 1
    n = int(word[-1]) + 1 if len(word) else 0
    joined = np.full(len(at) + n, 32, np.uint8)
    joined[np.arange(len(at)) + word] = lower[at]
    lengths = np.bincount(word, minlength=n)
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    owner = np.searchsorted(texts.bounds, at[first[at]], side="right") - 1
    for extra in range(LONGEST_RUN):
        whole = np.flatnonzero(owner[extra:] == owner[: max(0, n - extra)])
        yield joined, starts[whole], ends[whole + extra], owner[whole]


def bucket_counts(docs: DataFrame) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for texts in texts_of(batch["text"]):
                for joined, starts, ends, _ in word_runs(texts):
                    total += np.bincount(span_crcs(joined, starts, ends) % BUCKETS, minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": pa.array(used, pa.int64()), "n": pa.array(total[used], pa.int64())})

    texts = docs.select(F.col("text").cast("string").alias("text"))
    out = np.zeros(BUCKETS, np.int64)
    for row in texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row.bucket] = row.n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, a thousand times the logarithm of its smoothed share of the target over that of the corpus."""
    all_corpus, all_target = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array(
        [
            math.floor(1000 * math.log((float(t + 1) * all_corpus) / (float(s + 1) * all_target)))
            for s, t in zip(corpus.tolist(), target.tolist())
        ]
    )


def importance(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight`` of every row of ``docs``."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in texts_of(batch["text"]):
                n = len(texts.bounds) - 1
                counts, weight = [], np.zeros(n)
                for joined, starts, ends, owner in word_runs(texts):
                    counts.append(np.bincount(owner, minlength=n))
                    weight += np.bincount(owner, gains[span_crcs(joined, starts, ends) % BUCKETS], minlength=n)
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": batch["doc_id"].slice(texts.first, n),
                        "n_words": pa.array(counts[0], pa.int64()),
                        "n_features": pa.array(np.sum(counts, axis=0), pa.int64()),
                        "weight": pa.array(weight.astype(np.int64)),
                    }
                )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")


def seeded_noise(doc_id: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, fixed by the seed and the document."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    return F.floor(-1000 * F.log(-F.log(uniform)))


def numbered(rows: DataFrame, *order: Column) -> DataFrame:
    """``rows`` with ``rank`` 1, 2, 3 ... in the given order, sorted and counted over all partitions."""
    path = new_work_dir(rows.sparkSession, "ranks")
    at = F.monotonically_increasing_id()
    rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumns(
        {"_part": F.shiftright(at, 33), "_row": at.bitwiseAND(F.lit((1 << 33) - 1))}
    ).write.parquet(path)
    stored = rows.sparkSession.read.parquet(path)
    before, total = [], 0
    for part, n in stored.groupBy("_part").count().orderBy("_part").collect():
        before.append((part, total))
        total += n
    offsets = rows.sparkSession.createDataFrame(before, "_part long, _before long")
    return (
        stored.join(F.broadcast(offsets), "_part")
        .withColumn("rank", F.col("_before") + F.col("_row") + 1)
        .drop("_part", "_row", "_before")
    )


def resample(docs: DataFrame, target: DataFrame, percent: int, seed: int = SEED, min_words: int = MIN_WORDS) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``min_words`` words, those most like ``target`` first.

    Returns ``doc_id``, ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank`` for every row of
    ``docs``; ``rank`` counts the drawn rows from the highest score on, ties to the smaller ``doc_id``,
    and is null for the others.  Null texts have no features.  Repeated rows are drawn one by one.  Rows
    without a ``doc_id`` share one value of noise.  Only ``doc_id`` and ``text`` are read; the target needs
    ``text`` alone.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    path = new_work_dir(docs.sparkSession, "importance")
    importance(docs, gains).write.parquet(path)  # sorting looks at its rows twice
    scored = docs.sparkSession.read.parquet(path).withColumns(
        {"score": F.col("weight") + seeded_noise(F.col("doc_id"), seed), "_fit": F.col("n_words") >= min_words}
    )
    ranked = numbered(scored, F.desc("_fit"), F.desc("score"), F.asc("doc_id"), F.asc("n_features"))
    drawn = ranked.where("_fit").count() * percent // 100
    return ranked.select(
        "doc_id", "n_words", "n_features", "weight", "score", F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank")
    )


def documents_like_benchmark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Importance of every document for text like the benchmark's, and the twentieth of them drawn by it."""
    docs, target = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return resample(docs, target, percent=5).select("doc_id", "n_features", "weight", "score", "rank", "n_words")
