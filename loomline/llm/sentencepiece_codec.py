"""Encode and decode texts with a SentencePiece model run by the tokenizers library.

The model file's own description is parsed and rebuilt: its normaliser, the marker that
stands for a space, the pieces with their scores, and single bytes for characters without
a piece.  No piece may run over into the next word, which is checked, so every distinct
word is encoded once per worker, in multithreaded batches.  Each new word is also encoded
by the SentencePiece library itself; where the two differ its ids are used and the
documents that hold the word are marked.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from sentencepiece import sentencepiece_model_pb2
from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

from loomline.session import new_work_dir

MARK = "▁"
KNOWN_WORDS = 400_000
UNIGRAM, PAIRS = 1, 2
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, BYTE = 1, 2, 3, 4, 6


def read_model(path: str) -> sentencepiece_model_pb2.ModelProto:
    model = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    return model


def build_tokenizer(proto: sentencepiece_model_pb2.ModelProto) -> Tokenizer:
    """The same model for the tokenizers library.

    Unigram models keep their piece scores.  Pair-merging models have their merges
    rebuilt: every way to join two pieces into a third, best-scored result first.
    """
    pieces = [(p.piece, p.score) for p in proto.pieces]
    unknown = next(i for i, p in enumerate(proto.pieces) if p.type == UNKNOWN)
    byte_fallback = any(p.type == BYTE for p in proto.pieces)
    if proto.trainer_spec.model_type == UNIGRAM:
        model = models.Unigram(pieces, unk_id=unknown, byte_fallback=byte_fallback)
    elif proto.trainer_spec.model_type == PAIRS:
        vocabulary = {piece: i for i, (piece, _) in enumerate(pieces)}
        joined = {p.piece: p.score for p in proto.pieces if p.type in (NORMAL, USER_DEFINED)}
        merges = [
            (-score, len(piece) - cut, piece[:cut], piece[cut:])
            for piece, score in joined.items()
            for cut in range(1, len(piece))
            if piece[:cut] in joined and piece[cut:] in joined
        ]
        model = models.BPE(
            vocabulary,
            [(a, b) for _, _, a, b in sorted(merges)],
            unk_token=pieces[unknown][0],
            fuse_unk=True,
            byte_fallback=byte_fallback,
        )
    else:
        raise ValueError("only unigram and pair-merging models can be rebuilt")
    tokenizer = Tokenizer(model)
    spec = proto.normalizer_spec
    steps = [normalizers.Precompiled(spec.precompiled_charsmap)] if spec.precompiled_charsmap else []
    if spec.remove_extra_whitespaces:
        steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    tokenizer.normalizer = normalizers.Sequence(steps)
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(MARK, "never", split=False)
    tokenizer.decoder = decoders.Sequence([decoders.Replace(MARK, " "), decoders.ByteFallback(), decoders.Fuse()])
    return tokenizer


class Codec:
    """Encodes texts by distinct words, and decodes ids by joining the bytes of their pieces."""

    def __init__(self, path: str):
        proto = read_model(path)
        if any(re.search(f"[^{MARK}]{MARK}", p.piece) for p in proto.pieces):
            raise ValueError("a piece of this model runs over into the next word")
        self.tokenizer = build_tokenizer(proto)
        self.original = sentencepiece.SentencePieceProcessor(model_file=path)
        self.prefix = " " if proto.normalizer_spec.add_dummy_prefix else ""
        self.whole = bool(proto.normalizer_spec.precompiled_charsmap) or proto.normalizer_spec.remove_extra_whitespaces
        self.bytes = pa.array(
            bytes([int(p.piece[3:-1], 16)])
            if p.type == BYTE
            else b"" if p.type == CONTROL else p.piece.replace(MARK, " ").encode()
            for p in proto.pieces
        )
        self.known: dict[str, bytes] = {}
        self.differing: set[str] = set()

    def split(self, text: str) -> list[str]:
        """Words with the spaces before them, as the model sees them."""
        if self.whole:
            text = self.original.normalize(text).replace(MARK, " ")
        elif text:
            text = self.prefix + text
        return re.findall(" *[^ ]+| +", text)

    def learn(self, words: set[str]) -> None:
        new = list(words - self.known.keys())
        if len(self.known) + len(new) > KNOWN_WORDS:
            self.known.clear()
            self.differing.clear()
            new = list(words)
        cut = len(self.prefix)
        encoded = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)
        # the library puts the first space back itself
        plain = [w[cut:] if w.startswith(" ") else None for w in new]
        checked = iter(self.original.encode([p for p in plain if p], num_threads=1))
        for word, found, bare in zip(new, encoded, plain):
            ids = found.ids
            if bare and (expected := next(checked)) != ids and not self.whole:
                ids = expected
                self.differing.add(word)
            self.known[word] = np.array(ids, "<i4").tobytes()

    def encode(self, texts: list[str | None]) -> tuple[list[bytes], list[bool]]:
        """Ids of each text as 32-bit integers, and whether both libraries agreed on all its words."""
        split = [self.split(text or "") for text in texts]
        self.learn(set().union(*split))
        ids = [b"".join(map(self.known.__getitem__, words)) for words in split]
        return ids, [not self.differing or self.differing.isdisjoint(words) for words in split]

    def decode(self, ids: pa.ListArray) -> list[str]:
        """The text of each list of ids; bytes that form no character become the replacement character."""
        ends = np.cumsum([0, *pc.list_value_length(ids).fill_null(0).to_pylist()])
        pieces = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), self.bytes.take(ids.flatten()))
        return [t.decode("utf-8", "replace").removeprefix(self.prefix) for t in pc.binary_join(pieces, b"").to_pylist()]


@lru_cache(maxsize=1)
def codec(path: str) -> Codec:
    """One codec per worker process; it keeps the words it has seen from task to task."""
    return Codec(path)


def _runs(batch: pa.RecordBatch, rows: int = 256) -> Iterator[pa.RecordBatch]:
    for at in range(0, len(batch), rows):
        yield batch.slice(at, rows)


def encode_documents(docs: DataFrame, model: str, threads: int = 2, keep: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id``, ``ids``, ``n_tokens`` and ``same_as_original`` of every row of ``docs``.

    Null and empty texts have no ids.  Of the other columns those in ``keep`` follow, repeated rows all stay.
    ``threads`` bounds the encoding threads of a worker process.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "true" if threads > 1 else "false"
        os.environ["RAYON_NUM_THREADS"] = str(threads)
        own = codec(model)
        for batch in batches:
            for part in _runs(batch):
                ids, same = own.encode(part["text"].to_pylist())
                ends = np.cumsum([0, *(len(i) // 4 for i in ids)])
                flat = pa.array(np.frombuffer(b"".join(ids), "<i4"))
                yield pa.RecordBatch.from_arrays(
                    [
                        part["doc_id"],
                        pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat),
                        pa.array(np.diff(ends)),
                        pa.array(same),
                        *(part[name] for name in keep),
                    ],
                    ["doc_id", "ids", "n_tokens", "same_as_original", *keep],
                )

    schema = StructType.fromDDL("doc_id long, ids array<int>, n_tokens long, same_as_original boolean")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), *keep).mapInArrow(
        encode, StructType([*schema, *(docs.schema[name] for name in keep)])
    )


def decode_documents(encoded: DataFrame, model: str) -> DataFrame:
    """The rows of ``encoded`` with the ``text`` of their ``ids``; null ids give an empty text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(model)
        for batch in batches:
            for part in _runs(batch):
                texts = pa.array(own.decode(part["ids"]), pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns, texts], [*part.schema.names, "text"])

    return encoded.mapInArrow(decode, StructType([*encoded.schema, StructField("text", StringType())]))


def model_path(tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Piece ids of every document, and what the stored ids decode to.

    ``text_sha256`` is the digest of the decoded text, ``same_text`` tells whether that is
    the document's own text; a null text counts as empty.
    """
    stored, model = f"{new_work_dir(spark, 'piece-ids')}/ids", model_path()
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    source = F.sha2(F.coalesce(F.col("text").cast("string"), F.lit("")), 256)
    encode_documents(docs.withColumn("source_sha256", source), model, keep=("source_sha256",)).write.parquet(stored)
    return (
        decode_documents(spark.read.parquet(stored), model)
        .withColumn("text_sha256", F.sha2("text", 256))
        .withColumn("same_text", F.col("text_sha256") == F.col("source_sha256"))
        .drop("text", "source_sha256")
    )
