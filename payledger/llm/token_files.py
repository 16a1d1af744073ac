"""Token ids of a corpus in compressed blocks, written in document order and read back.

A segment holds whole documents. Its ids are cut into blocks of 128. From
each block its smallest id is subtracted, and the rest is packed at the bit
width that fits nine tenths of the block; larger values stand in the block's
list of exceptions. A table of block starts lets a reader unpack any block on
its own. Segments are rows of a Parquet dataset, so Spark's committer decides
which attempt of a task counts, on any storage that Spark can write.

Segment layout, little-endian: four unsigned 32-bit counts (documents, ids,
blocks, bytes of packed data); per document its id (signed 64 bits), its
number of ids (unsigned 32 bits) and whether its id is known (8 bits); per
block its smallest id and the start of its data (unsigned 32 bits each), its
width and its number of exceptions (8 bits each); then each block's data:
packed values, positions of the exceptions (8 bits each) and their values
(unsigned 32 bits each).
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payledger.llm.tokens import encoded_documents, lasting_encoder, tokenizer_file
from payledger.session import work_dir
from payledger.sources.tables import read_table

BLOCK = 128
FITTING = BLOCK * 9 // 10  # values of a block that its width must fit
SEGMENT_IDS = 1 << 18


def pack(values: np.ndarray, width: int) -> np.ndarray:
    """Rows of 128 values below 2**width as rows of 4 * width unsigned 32-bit numbers."""
    columns = np.ascontiguousarray(values.T).astype(np.uint64)
    out = np.zeros((4 * width + 1, len(values)), np.uint64)
    for i in range(BLOCK):
        word, shift = divmod(i * width, 32)
        moved = columns[i] << np.uint64(shift)
        out[word] |= moved & np.uint64(0xFFFFFFFF)
        out[word + 1] |= moved >> np.uint64(32)
    return out[:-1].T.astype("<u4", order="C")


def unpack(words: np.ndarray, width: int) -> np.ndarray:
    columns = np.vstack([words.T.astype(np.uint64), np.zeros((1, len(words)), np.uint64)])
    out = np.empty((BLOCK, len(words)), np.uint32)
    for i in range(BLOCK):
        word, shift = divmod(i * width, 32)
        out[i] = (columns[word] | columns[word + 1] << np.uint64(32)) >> np.uint64(shift) & np.uint64((1 << width) - 1)
    return out.T


def write_segment(doc_ids: list[int | None], documents: list[bytes]) -> bytes:
    """One segment from each document's ids as unsigned 32-bit bytes."""
    ids = np.frombuffer(b"".join(documents), "<u4")
    n_blocks = -(-len(ids) // BLOCK)
    padded = np.append(ids, np.full(n_blocks * BLOCK - len(ids), ids[-1] if len(ids) else 0, np.uint32)).reshape(-1, BLOCK)
    least = padded.min(1)
    rest = padded - least[:, None]
    width = np.frexp(np.partition(rest, FITTING - 1, axis=1)[:, FITTING - 1].astype(float))[1].astype(np.int64)
    outside = rest.astype(np.uint64) >> width[:, None].astype(np.uint64) > 0
    exceptions = outside.sum(1)
    size = 16 * width + 5 * exceptions
    starts = np.cumsum(size) - size
    data = np.zeros(int(size.sum()), np.uint8)
    for w in np.unique(width[width > 0]):
        rows = np.flatnonzero(width == w)
        packed = pack(np.where(outside[rows], 0, rest[rows]), int(w)).view(np.uint8)
        data[starts[rows][:, None] + np.arange(16 * w)] = packed
    block, place = np.nonzero(outside)
    rank = np.arange(len(block)) - np.repeat(np.cumsum(exceptions) - exceptions, exceptions)
    at = starts[block] + 16 * width[block]
    data[at + rank] = place
    data[(at + exceptions[block] + 4 * rank)[:, None] + np.arange(4)] = rest[block, place].astype("<u4").view(np.uint8).reshape(-1, 4)
    known = np.array([d is not None for d in doc_ids], np.uint8)
    return b"".join(x.tobytes() for x in (
        np.array([len(doc_ids), len(ids), n_blocks, len(data)], "<u4"), np.array([d or 0 for d in doc_ids], "<i8"),
        np.array([len(d) // 4 for d in documents], "<u4"), known, least.astype("<u4"), starts.astype("<u4"),
        width.astype(np.uint8), exceptions.astype(np.uint8), data))


def read_segment(segment: bytes) -> Iterator[tuple[int | None, np.ndarray]]:
    """The documents of a segment: id and token ids."""
    n_docs, n_ids, n_blocks, n_data = np.frombuffer(segment, "<u4", 4)
    at = 16
    columns = []
    for kind, n in (("<i8", n_docs), ("<u4", n_docs), ("u1", n_docs), ("<u4", n_blocks), ("<u4", n_blocks), ("u1", n_blocks), ("u1", n_blocks), ("u1", n_data)):
        columns.append(np.frombuffer(segment, kind, n, at))
        at += columns[-1].nbytes
    doc_ids, lengths, known, least, starts, width, exceptions, data = columns
    rest = np.zeros((n_blocks, BLOCK), np.uint32)
    starts, wide, many = starts.astype(np.int64), width.astype(np.int64), exceptions.astype(np.int64)
    for w in np.unique(wide[wide > 0]):
        rows = np.flatnonzero(wide == w)
        rest[rows] = unpack(data[starts[rows][:, None] + np.arange(16 * w)].view("<u4"), int(w))
    block = np.repeat(np.arange(n_blocks), many)
    rank = np.arange(len(block)) - np.repeat(np.cumsum(many) - many, many)
    at = starts[block] + 16 * wide[block]
    values = data[(at + many[block] + 4 * rank)[:, None] + np.arange(4)].reshape(-1, 4)
    rest[block, data[at + rank]] = np.ascontiguousarray(values).view("<u4").ravel()
    ids = (rest + least[:, None]).ravel()[:n_ids].astype("<u4")
    ends = np.cumsum(lengths, dtype=np.int64)
    for doc_id, is_known, end, length in zip(doc_ids.tolist(), known.tolist(), ends.tolist(), lengths.tolist()):
        yield (doc_id if is_known else None), ids[end - length:end]


def write_tokens(documents: DataFrame, path: str, tokenizer: str | None = None) -> None:
    """Encode whole texts, each with the end id, and write them to ``path`` in ascending ``doc_id`` order.

    A null text counts as empty, rows with a null id come first, and repeated
    ids stay side by side. Column ``part`` numbers the tasks in document
    order, ``before`` counts the ids of the task's earlier segments.
    """
    definition = tokenizer_file(tokenizer)
    schema = pa.schema([("part", pa.int32()), ("before", pa.int64()), ("n_ids", pa.int64()), ("segment", pa.binary())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        doc_ids, held, size = [], [], 0

        def segment() -> pa.RecordBatch:
            return pa.record_batch([[part], [before], [size], [write_segment(doc_ids, held)]], schema=schema)

        for found, encoded in encoded_documents(batches, lasting_encoder(definition)):
            for doc_id, ids in zip(found, encoded):
                doc_ids.append(doc_id)
                held.append(ids)
                size += len(ids) // 4
                if size >= SEGMENT_IDS:
                    yield segment()
                    before, doc_ids, held, size = before + size, [], [], 0
        if held:
            yield segment()

    (documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
     .mapInArrow(encode, "part int, before bigint, n_ids bigint, segment binary")
     .write.option("compression", "uncompressed").parquet(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Every document read back from ``path``: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before it, ``ids_crc32`` is the
    checksum of its ids as unsigned 32-bit numbers.
    """
    segments = spark.read.parquet(path)
    # One number for each task that wrote the files.
    sizes = sorted(segments.groupBy("part").agg(F.sum("n_ids").alias("n")).collect())
    ends = np.cumsum([r["n"] for r in sizes]).tolist()
    first = {r["part"]: end - r["n"] for r, end in zip(sizes, ends)}
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, before, segment in zip(*(batch.column(c) for c in ("part", "before", "segment"))):
                start, rows = first[part.as_py()] + before.as_py(), []
                for doc_id, ids in read_segment(segment.as_py()):
                    rows.append((doc_id, start, len(ids), zlib.crc32(ids)))
                    start += len(ids)
                yield pa.record_batch([list(c) for c in zip(*rows)], schema=schema)

    return segments.select("part", "before", "segment").mapInArrow(decode, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def encoded_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Write the token ids of all documents to the shared work folder and return what is read back."""
    path = f"{work_dir(spark)}/payledger/token-files/{uuid.uuid4().hex}"
    write_tokens(read_table(spark, root, "documents"), path)
    return read_tokens(spark, path)
