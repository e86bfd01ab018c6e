"""Token ids in compact binary files, written and read in document order.

Each file holds the ids of consecutive documents.  A file's ids are replaced by their
frequency rank within the file, so common tokens become small numbers, and the ranks are
stored in one to four bytes each.  How many bytes a number takes stands apart from the
bytes themselves: a control byte describes four numbers, which lets a reader decode with
table lookups over whole arrays.

A file is, in little-endian order: a magic word, the numbers of documents, ids and ranked
ids (unsigned 64-bit), the documents' ids (signed 64-bit) and token counts (unsigned 64-bit),
the ranked ids (unsigned 32-bit), the control bytes, the data bytes.
"""

from __future__ import annotations

import os
import re
import unicodedata
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from loomline.session import new_work_dir

MAGIC = b"RANKIDS1"
END_ID = 2
FILE_IDS = 4_000_000
KNOWN_WORDS = 400_000

_LENGTHS = ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3) + 1
_KEEP = np.array([0, 0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF], np.uint32)


def pack_numbers(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Control bytes and data bytes of unsigned 32-bit numbers."""
    numbers = numbers.astype("<u4")
    size = 1 + (numbers > 0xFF) + (numbers > 0xFFFF) + (numbers > 0xFFFFFF)
    codes = np.zeros(-(-len(numbers) // 4) * 4, np.uint8)
    codes[: len(numbers)] = size - 1
    control = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1).astype(np.uint8)
    used = np.arange(4) < size[:, None]
    return control, numbers.view(np.uint8).reshape(-1, 4)[used]


def unpack_numbers(control: np.ndarray, data: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` numbers that :func:`pack_numbers` wrote."""
    size = _LENGTHS[control].ravel()[:n]
    at = np.cumsum(size) - size
    padded = np.concatenate([data, np.zeros(3, np.uint8)]).astype(np.uint32)
    value = padded[at] | (padded[at + 1] << 8) | (padded[at + 2] << 16) | (padded[at + 3] << 24)
    return value & _KEEP[size]


#: Stands in a file for a missing doc_id.
_NO_ID = -(1 << 63)


def encode_file(doc_ids: np.ndarray, counts: np.ndarray, ids: np.ndarray) -> bytes:
    """One file's bytes."""
    distinct = pa.array(ids).dictionary_encode()
    ranked, place = distinct.dictionary.to_numpy(), distinct.indices.to_numpy()
    order = np.lexsort((ranked, -np.bincount(place, minlength=len(ranked))))
    rank = np.empty(len(order), np.uint32)
    rank[order] = np.arange(len(order), dtype=np.uint32)
    control, data = pack_numbers(rank[place])
    return b"".join(
        [
            MAGIC,
            np.array([len(doc_ids), len(ids), len(ranked)], "<u8").tobytes(),
            doc_ids.astype("<i8").tobytes(),
            counts.astype("<u8").tobytes(),
            ranked[order].astype("<u4").tobytes(),
            control.tobytes(),
            data.tobytes(),
        ]
    )


def decode_file(content: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document ids, token counts and all token ids of one file."""
    if content[:8] != MAGIC:
        raise ValueError("not a file of ranked token ids")
    n_docs, n_ids, n_ranked = map(int, np.frombuffer(content, "<u8", 3, 8))
    at = 32
    doc_ids = np.frombuffer(content, "<i8", n_docs, at)
    counts = np.frombuffer(content, "<u8", n_docs, at := at + 8 * n_docs)
    ranked = np.frombuffer(content, "<u4", n_ranked, at := at + 8 * n_docs)
    control = np.frombuffer(content, np.uint8, -(-n_ids // 4), at := at + 4 * n_ranked)
    data = np.frombuffer(content, np.uint8, offset=at + len(control))
    return doc_ids, counts, ranked[unpack_numbers(control, data, n_ids)]


class WordEncoder:
    """Encodes texts with a tokenizer whose tokens never cross white space, word by word.

    Words that were seen before are looked up, and so are the pieces of new ones.  New words of Latin text are cut as the
    tokenizer cuts them and go to its vocabulary model directly; texts with any other
    character, with a capital whose small letter is not Latin text here, or with what may
    be a special token, go through the whole tokenizer.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        latin = [chr(c) for c in [*range(0x21, 0x7F), *range(0xA1, 0x250)] if c not in (0xAD, 0x130)]
        letters = "".join(c for c in latin if unicodedata.category(c)[0] == "L")
        digits = "".join(c for c in latin if unicodedata.category(c)[0] == "N")
        self.pieces = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{letters}]+|[{digits}]|[^\\s{letters}{digits}]+")
        plain = re.escape("".join(c for c in latin if c.lower() in latin))
        self.other = re.compile(f"[^\t-\r {plain}]|<\\|")
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.written = str.maketrans({c: byte_level.pre_tokenize_str(c)[0][0] for c in latin})
        self.known = _Known(self._encode_word)
        self.known_pieces = _Known(self._encode_piece)

    def _encode_piece(self, piece: str) -> bytes:
        return np.array([t.id for t in self.tokenizer.model.tokenize(piece.translate(self.written))], "<u4").tobytes()

    def _encode_word(self, word: str) -> bytes:
        return b"".join(map(self.known_pieces.__getitem__, self.pieces.findall(word)))

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        if self.other.search(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        if len(self.known_pieces) > KNOWN_WORDS:
            self.known_pieces.clear()
        return b"".join(map(self.known.__getitem__, text.lower().split()))


class _Known(dict):
    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        ids = self[word] = self.encode(word)
        return ids


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """One encoder per worker process; it keeps the words it has seen from task to task."""
    return WordEncoder(path)


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int = END_ID) -> DataFrame:
    """Encode ``docs`` (``doc_id``, ``text``) into files below ``folder``; returns the written files' list.

    Documents go in ascending ``doc_id`` order, those without an id first, and get
    ``end_id`` appended.  A null text is empty.  ``folder`` is a path or URI that every
    executor reaches.  The list has ``file``, ``first_doc`` and ``n_ids``; it is stored
    beside the files, and a file that a failed task left behind is not on it.
    """
    parts = docs.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ordered = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
        .repartitionByRange(int(parts), "doc_id")
        .sortWithinPartitions("doc_id", "text")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(f"{root}/ids", recursive=True)
        end = np.array([end_id], "<u4").tobytes()
        doc_ids: list[int | None] = []
        held: list[bytes] = []

        def flush() -> pa.RecordBatch:
            name = f"{uuid.uuid4().hex}.ids"
            ids = np.array([_NO_ID if d is None else d for d in doc_ids], np.int64)
            counts = np.array([len(h) // 4 for h in held])
            with store.open_output_stream(f"{root}/ids/{name}") as out:
                out.write(encode_file(ids, counts, np.frombuffer(b"".join(held), "<u4")))
            row = {"file": [name], "first_doc": [doc_ids[0]], "last_doc": [doc_ids[-1]], "n_ids": [int(counts.sum())]}
            doc_ids.clear()
            held.clear()
            return pa.RecordBatch.from_pydict(row, schema)

        schema = pa.schema([("file", pa.string()), ("first_doc", pa.int64()), ("last_doc", pa.int64()), ("n_ids", pa.int64())])
        size = 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                doc_ids.append(doc_id)
                held.append(encoder.encode(text.as_py() or "") + end)
                size += len(held[-1]) // 4
                if size >= FILE_IDS:
                    size = 0
                    yield flush()
        if held:
            yield flush()

    listed = f"{folder}/list"
    ordered.mapInArrow(write, "file string, first_doc long, last_doc long, n_ids long").write.parquet(listed)
    return docs.sparkSession.read.parquet(listed)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32`` from written files.

    Spark reads the files; each is decoded whole by the task that holds it.
    """
    order = Window.orderBy(F.col("first_doc").asc_nulls_first(), F.col("last_doc").asc_nulls_first(), "file")
    files = spark.read.parquet(f"{folder}/list").select(
        "file", (F.sum("n_ids").over(order) - F.col("n_ids")).alias("before")
    )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                doc_ids, counts, ids = decode_file(content.as_py())
                ends = np.cumsum(counts).astype(np.int64)
                starts = ends - counts.astype(np.int64)
                ids = ids.astype("<u4")
                yield pa.RecordBatch.from_pydict(
                    {
                        "file": [os.path.basename(path)] * len(doc_ids),
                        "doc_id": doc_ids,
                        "at": starts,
                        "n_tokens": ends - starts,
                        "ids_crc32": [zlib.crc32(ids[a:b]) for a, b in zip(starts, ends)],
                    }
                )

    if files.isEmpty():
        return spark.createDataFrame([], "doc_id long, start long, n_tokens long, ids_crc32 long")
    content = spark.read.format("binaryFile").load(f"{folder}/ids").select("path", "content")
    decoded = content.mapInArrow(decode, "file string, doc_id long, at long, n_tokens long, ids_crc32 long")
    return decoded.join(files, "file").select(
        F.nullif("doc_id", F.lit(_NO_ID)).alias("doc_id"),
        (F.col("before") + F.col("at")).alias("start"),
        "n_tokens",
        "ids_crc32",
    )


def document_token_files(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write every document's token ids to compact files and report what the files hold."""
    folder = new_work_dir(spark, "token-files")
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    write_token_files(docs, tokenizer, folder)
    return read_token_files(spark, folder)
