"""Document quality from a chain model over its lines.

A linear-chain conditional random field labels every line good or bad from the line's
own shape and that of its neighbours.  The marginal probability of each line, weighted
by the line's length, adds up to the share of good text, and a logistic curve fitted on
the training documents turns that share into the document's score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomline.llm import crf
from loomline.llm.text_arrays import IS_SPACE, Texts, texts_of

#: Labelled documents the model is fitted on at most; all of their lines are read.
TRAINING_DOCUMENTS = 3000

SYMBOLS = b"#*$%&|<>"
_byte = np.arange(256)
_KIND = np.select(
    [
        IS_SPACE,
        (_byte >= 97) & (_byte <= 122),
        (_byte >= 65) & (_byte <= 90),
        (_byte >= 48) & (_byte <= 57),
        np.isin(_byte, list(SYMBOLS)),
        _byte < 128,
        _byte < 192,
    ],
    [0, 1, 2, 3, 4, 5, 6],
    7,
).astype(np.int64)
N_SHAPES = 11


def line_shapes(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shape features, length in bytes and text number of every line.

    Lines are split at line feeds; an empty text has one empty line.
    """
    feeds = np.flatnonzero(texts.data == 10) + 1
    starts = np.sort(np.concatenate([texts.bounds[:-1], feeds]))
    owner = np.searchsorted(texts.bounds[1:], starts, side="right")
    # a line feed that ends a text opens a last, empty line of that text
    closing = np.isin(feeds, texts.bounds[1:])
    if closing.any() or (np.diff(texts.bounds) == 0).any():
        owner = np.concatenate(
            [np.arange(len(texts.bounds) - 1), np.searchsorted(texts.bounds[1:], feeds - 1, side="right")]
        )
        at = np.concatenate([texts.bounds[:-1], feeds])
        order = np.lexsort((at, owner))
        starts, owner = at[order], owner[order]
    ends = np.append(starts[1:], len(texts.data))
    size = ends - starts
    line_of = np.repeat(np.arange(len(starts)), size)
    counts = np.bincount(line_of * 8 + _KIND[texts.data], minlength=8 * len(starts)).reshape(-1, 8).astype(float)
    begin, end, _ = texts.words()
    hashes = texts.hashes(begin, end)
    word_line = np.searchsorted(starts, begin, side="right") - 1
    n_words = np.bincount(word_line, minlength=len(starts)).astype(float)
    again = np.zeros(len(begin))
    again[1:] = (hashes[1:] == hashes[:-1]) & (word_line[1:] == word_line[:-1])
    repeats = np.bincount(word_line, weights=again, minlength=len(starts))
    whole = texts.hashes(starts, ends)
    order = np.lexsort((np.arange(len(starts)), whole, owner))
    copied = np.zeros(len(starts))
    same = (whole[order][1:] == whole[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    copied[order[1:][same & (n_words[order][1:] > 0)]] = 1
    letters = np.maximum(1, counts[:, 1] + counts[:, 2] + counts[:, 7])
    solid = np.maximum(1, size - counts[:, 0])
    words = np.maximum(1, n_words)
    shapes = np.stack(
        [
            np.ones(len(starts)),
            np.minimum(1, counts[:, 2] / letters),
            np.minimum(4, counts[:, 4] / words),
            np.minimum(4, counts[:, 5] / words),
            counts[:, 3] / solid,
            counts[:, 7] / solid,
            np.log1p(solid / words) - 1.8,
            np.log1p(n_words) / 4,
            repeats / words,
            copied,
            (n_words == 0).astype(float),
        ],
        axis=1,
    )
    return shapes, size, owner


def with_neighbours(shapes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Each line's shape beside the shapes of the lines before and after it, zeros at the ends."""
    before, after = np.zeros_like(shapes), np.zeros_like(shapes)
    before[1:], after[:-1] = shapes[:-1], shapes[1:]
    starts = np.cumsum(lengths) - lengths
    before[starts[lengths > 0]] = 0
    after[(starts + lengths - 1)[lengths > 0]] = 0
    return np.concatenate([shapes, before, after], axis=1)


@dataclass(frozen=True)
class QualityModel:
    chain: crf.ChainModel
    slope: float
    offset: float


def good_shares(chain: crf.ChainModel, shapes: np.ndarray, size: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Length-weighted mean probability of a good line, per document."""
    good = crf.marginals(chain, with_neighbours(shapes, lengths), lengths)
    owner = np.repeat(np.arange(len(lengths)), lengths)
    weight = size + 1.0
    return np.bincount(owner, weight * good, len(lengths)) / np.bincount(owner, weight, len(lengths))


def _logit(p: np.ndarray) -> np.ndarray:
    p = np.clip(p, 1e-6, 1 - 1e-6)
    return np.log(p / (1 - p))


def fit_model(documents: list[tuple[np.ndarray, np.ndarray, int]]) -> QualityModel:
    """Fit on (line shapes, line sizes, label) per document; each line starts from its document's label.

    Without documents of both labels every text scores the only label seen, or one half.
    """
    labels = np.array([y for _, _, y in documents])
    if len(set(labels.tolist())) < 2:
        flat = crf.ChainModel(np.zeros(3 * N_SHAPES), np.zeros((2, 2)))
        return QualityModel(flat, 0.0, 0.0 if not len(labels) else (4.0 if labels[0] else -4.0))
    lengths = np.array([len(s) for s, _, _ in documents])
    shapes = np.concatenate([s for s, _, _ in documents])
    size = np.concatenate([z for _, z, _ in documents])
    chain = crf.fit(with_neighbours(shapes, lengths), np.repeat(labels, lengths), lengths)
    x = _logit(good_shares(chain, shapes, size, lengths))
    slope, offset = 1.0, 0.0
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(slope * x + offset, -30, 30)))
        w = p * (1 - p) + 1e-6
        design = np.stack([x, np.ones_like(x)], axis=1)
        step = np.linalg.solve(design.T @ (design * w[:, None]) + np.eye(2) * 1e-2, design.T @ (labels - p) - 1e-2 * np.array([slope - 1, offset]))
        slope, offset = max(0.05, slope + step[0]), offset + step[1]
    return QualityModel(chain, float(slope), float(offset))


def held_out(doc_id: Column) -> Column:
    """Marks the third of all ids that no model may learn from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def train(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on at most ``TRAINING_DOCUMENTS`` labelled documents outside the held-out third.

    ``labels`` has ``doc_id`` and ``quality``; rows with nulls are passed over.  The
    sample is drawn by a hash of the id, so reruns see the same documents.
    """
    chosen = (
        labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
        .select("doc_id", "quality")
        .orderBy(F.xxhash64("doc_id"), "quality")
        .limit(TRAINING_DOCUMENTS)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("quality", "text")

    def shapes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in texts_of(batch["text"]):
                shape, size, owner = line_shapes(texts)
                starts = np.searchsorted(owner, np.arange(len(texts.bounds) - 1))
                ends = np.searchsorted(owner, np.arange(len(texts.bounds) - 1), side="right")
                yield pa.RecordBatch.from_pydict(
                    {
                        "quality": pa.array(batch["quality"][texts.first : texts.first + len(starts)].cast(pa.int32())),
                        "shapes": pa.array([shape[a:b].astype(np.float32).tobytes() for a, b in zip(starts, ends)], pa.binary()),
                        "sizes": pa.array([size[a:b].astype(np.int64).tobytes() for a, b in zip(starts, ends)], pa.binary()),
                    }
                )

    rows = texts.mapInArrow(shapes, "quality int, shapes binary, sizes binary").collect()
    return fit_model(
        [
            (
                np.frombuffer(row.shapes, np.float32).reshape(-1, N_SHAPES).astype(float),
                np.frombuffer(row.sizes, np.int64),
                int(row.quality > 0),
            )
            for row in rows
        ]
    )


def score_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every row; null texts score as empty ones."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in texts_of(batch["text"]):
                shape, size, owner = line_shapes(texts)
                n = len(texts.bounds) - 1
                share = good_shares(model.chain, shape, size, np.bincount(owner, minlength=n))
                value = 1 / (1 + np.exp(-np.clip(model.slope * _logit(share) + model.offset, -30, 30)))
                yield pa.RecordBatch.from_pydict(
                    {"doc_id": batch["doc_id"][texts.first : texts.first + n], "score": pa.array(value)}
                )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(score, "doc_id long, score double")


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled documents that are not held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_documents(docs, model).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"),
    )
