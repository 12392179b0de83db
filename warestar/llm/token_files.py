"""Files of token ids: compressed, checksummed blocks of whole documents in doc_id order.

A token folder is a Parquet table with a row per block. ``part`` and ``start`` place the block:
parts follow each other in document order, and ``start`` counts the part's ids before the
block. ``docs`` holds the block's documents with their token counts, and ``block`` their ids
(see :mod:`warestar.llm.id_coder`). Parquet carries the blocks to whatever store Spark writes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from warestar.llm.id_coder import decode_ids, encode_ids
from warestar.llm.tokens import WordEncoder, tokenizer_file, word_encoder
from warestar.session import scratch_path
from warestar.sources.tables import read_table

END_ID = 1
#: A block closes once it holds this many ids; no document is split over blocks.
BLOCK_IDS = 1 << 20

BLOCKS = "part int, start long, n_tokens long, docs array<struct<doc_id: long, n_tokens: long>>, block binary"


def each_encoded(batches: Iterator[pa.RecordBatch], encoder: WordEncoder) -> Iterator[tuple[int | None, np.ndarray]]:
    """``(doc_id, ids)`` of the rows of ``(doc_id, text)`` batches; null texts count as empty."""
    for whole in batches:
        for at in range(0, len(whole), 512):
            batch = whole.slice(at, 512)
            yield from zip(batch.column(0).to_pylist(), encoder.encode_all([t or "" for t in batch.column(1).to_pylist()]))


def write_token_files(docs: DataFrame, tokenizer: str, path: str, end_id: int = END_ID) -> None:
    """Encode every row of ``docs(doc_id, text)`` and write its ids and ``end_id`` to ``path``.

    Documents come in ascending doc_id order, those without an id first. Null texts count as
    empty and consist of the end id. Other columns are ignored.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = word_encoder(tokenizer), TaskContext.get().partitionId()
        held: list[tuple[int | None, np.ndarray]] = []
        start = size = 0

        def closed() -> pa.RecordBatch:
            listed = [[{"doc_id": doc_id, "n_tokens": len(ids)} for doc_id, ids in held]]
            block = encode_ids(np.concatenate([ids for _, ids in held]))
            held.clear()
            kinds = pa.list_(pa.struct([("doc_id", pa.int64()), ("n_tokens", pa.int64())]))
            columns = [pa.array([part], pa.int32()), pa.array([start]), pa.array([size]), pa.array(listed, kinds), pa.array([block], pa.binary())]
            return pa.RecordBatch.from_arrays(columns, ["part", "start", "n_tokens", "docs", "block"])

        for doc_id, encoded in each_encoded(batches, encoder):
            ids = np.append(encoded, encoder.dtype(end_id))
            held.append((doc_id, ids))
            size += len(ids)
            if size >= BLOCK_IDS:
                yield closed()
                start, size = start + size, 0
        if held:
            yield closed()

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    # The blocks are compressed already.
    ordered.mapInArrow(blocks, BLOCKS).write.option("compression", "none").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, ids)`` of a token folder's documents.

    ``start`` counts the ids of all documents before this one; ``ids`` are little-endian
    unsigned 32-bit integers. A damaged block fails the job.
    """
    blocks = spark.read.schema(BLOCKS).parquet(path)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, start, docs, block in zip(*batch.columns):
                ids = decode_ids(block.as_buffer().to_pybytes()).astype("<u4")
                rows = docs.values
                sizes = rows.field("n_tokens").to_numpy()
                ends = np.cumsum(sizes)
                cuts = pa.py_buffer(np.concatenate([[0], 4 * ends]).astype("<i4"))
                each = pa.Array.from_buffers(pa.binary(), len(ends), [None, cuts, pa.py_buffer(ids)])
                columns = [pa.array(np.full(len(ends), part.as_py(), np.int32)), rows.field("doc_id"), pa.array(start.as_py() + ends - sizes), each]
                yield pa.RecordBatch.from_arrays(columns, ["part", "doc_id", "start", "ids"])

    rows = blocks.select("part", "start", "docs", "block").mapInArrow(documents, "part int, doc_id long, start long, ids binary")
    # One row per part of the file: as many as the writer had partitions.
    sizes = blocks.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    return rows.join(F.broadcast(offsets), "part").select("doc_id", (F.col("before") + F.col("start")).alias("start"), "ids")


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, read them back and digest each document's ids."""
    path = scratch_path(spark, "token-files")
    write_token_files(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"), path)
    back = read_token_files(spark, path)
    return back.select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
