"""Token sequences of fixed length, filled with neighbouring documents.

Each document's token counts are hashed into a short vector and projected to three dimensions.
The position along a Hilbert curve through that space is the sort key, so documents of like
vocabulary come together. The table is range-partitioned by the key and each partition packs
its documents along the curve, cutting them where a sequence is full. Equal documents share a
key; the document id as second key lets a very large group of copies spread over partitions.

What is left at the end of a partition is cut into sequences whose lengths are powers of two,
so no sequence needs padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warestar.llm.tokens import tokenizer_file, word_encoder
from warestar.session import scratch_path
from warestar.sources.tables import read_table

SEQUENCE_TOKENS = 1024
HASHED_SIZE = 256
DIMENSIONS, BITS = 3, 10
#: Output rows that a task holds before it hands them on.
_BATCH_ROWS = 4096

PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def hilbert_key(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Positions along the Hilbert curve of integer points ``[n, dimensions]`` below ``2**bits``.

    Works on one bit of all coordinates at a time: each bit decides whether the lower bits of
    the first coordinate are mirrored or change places with another coordinate's, and the
    Gray-coded bits in between give the position.
    """
    x = points.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for axis in range(len(x)):
            mirrored = x[axis] >> bit & 1 == 1
            swapped = np.where(mirrored, 0, (x[0] ^ x[axis]) & below)
            x[0] ^= np.where(mirrored, below, swapped)
            x[axis] ^= swapped
    for axis in range(1, len(x)):
        x[axis] ^= x[axis - 1]
    turned = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        turned ^= np.where(x[-1] >> bit & 1 == 1, (1 << bit) - 1, 0)
    x ^= turned
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in range(len(x)):
            key = key << 1 | x[axis] >> bit & 1
    return key


def _projection() -> np.ndarray:
    """Fixed random directions; each sums to zero, so that an even spread of words lies at the centre."""
    directions = np.random.default_rng(17).normal(size=(HASHED_SIZE, DIMENSIONS))
    return directions - directions.mean(axis=0)


def curve_point(ids: np.ndarray, projection: np.ndarray) -> np.ndarray:
    """A document's cell in the projected space."""
    slots = (ids.astype(np.uint32) * np.uint32(2654435761)) >> np.uint32(24)
    vector = np.sqrt(np.bincount(slots, minlength=HASHED_SIZE))
    place = vector @ projection / max(np.linalg.norm(vector), 1e-9)
    return ((np.tanh(place) + 1) / 2 * ((1 << BITS) - 1)).astype(np.int64)


def _with_key(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """``(key, doc_id, ids)``: each text's ids with the end id, and its place on the curve."""

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, projection = word_encoder(tokenizer), _projection()
        for whole in batches:
            for at in range(0, len(whole), 512):
                batch = whole.slice(at, 512)
                ids = [np.append(i, encoder.dtype(end_id)) for i in encoder.encode_all([t or "" for t in batch.column(1).to_pylist()])]
                keys = hilbert_key(np.array([curve_point(i, projection) for i in ids]))
                yield pa.RecordBatch.from_arrays([pa.array(keys), batch.column(0), pa.array([i.tobytes() for i in ids], pa.binary())], ["key", "doc_id", "ids"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(encoded, "key long, doc_id long, ids binary")


def _cut(sizes: list[int], total: int) -> Iterator[tuple[int, int, int, int]]:
    """Cut pieces that hold ``total`` ids together into sequences of decreasing powers of two.

    Yields ``(piece, first id, length, sequence)``.
    """
    sequence, room = 0, 1 << total.bit_length() - 1
    for piece, size in enumerate(sizes):
        first = 0
        while first < size:
            take = min(room, size - first)
            yield piece, first, take, sequence
            first, room, total = first + take, room - take, total - take
            if not room and total:
                sequence, room = sequence + 1, 1 << total.bit_length() - 1


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 0, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of documents in sequences of at most ``sequence_tokens`` ids.

    Every row of ``docs(doc_id, text)`` gives its text's ids and ``end_id``, in one or more
    pieces: ``start`` counts the document's ids before the piece, ``offset`` the sequence's,
    ``doc_tokens`` all ids of the document, and ``ids`` holds the piece as little-endian
    unsigned 32-bit integers. Null and empty texts consist of the end id. Other columns are
    ignored. The encoded documents are written once to the shared checkpoint folder.
    """
    spark = docs.sparkSession
    width = word_encoder(tokenizer).dtype
    path = scratch_path(spark, "encoded-documents")
    _with_key(docs, tokenizer, end_id).write.option("compression", "zstd").parquet(path)
    along = spark.read.schema("key long, doc_id long, ids binary").parquet(path).repartitionByRange("key", "doc_id").sortWithinPartitions("key", "doc_id")

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 33
        rows: list[tuple] = []
        open_pieces: list[tuple] = []
        filled = 0

        def handed_on() -> pa.RecordBatch:
            columns = [pa.array(c, pa.int64()) for c in list(zip(*rows))[:-1]]
            batch = pa.RecordBatch.from_arrays([*columns, pa.array([r[-1] for r in rows], pa.binary())], ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])
            rows.clear()
            return batch

        for batch in batches:
            for doc_id, raw in zip(batch.column(1).to_pylist(), batch.column(2)):
                ids = np.frombuffer(raw.as_buffer(), width).astype("<u4")
                start = 0
                while start < len(ids):
                    take = min(sequence_tokens - filled, len(ids) - start)
                    open_pieces.append((doc_id, start, take, len(ids), sequence, filled, ids[start : start + take].tobytes()))
                    start, filled = start + take, filled + take
                    if filled == sequence_tokens:
                        rows += open_pieces
                        open_pieces.clear()
                        sequence, filled = sequence + 1, 0
                if len(rows) >= _BATCH_ROWS:
                    yield handed_on()
        offset, last = 0, -1
        for piece, first, take, own in _cut([p[2] for p in open_pieces], filled) if filled else ():
            doc_id, start, _, doc_tokens, _, _, raw = open_pieces[piece]
            offset, last = offset if own == last else 0, own
            rows.append((doc_id, start + first, take, doc_tokens, sequence + own, offset, raw[4 * first : 4 * (first + take)]))
            offset += take
        if rows:
            yield handed_on()

    return along.mapInArrow(packed, PIECES)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences, with a checksum of each piece's ids."""
    pieces = pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
