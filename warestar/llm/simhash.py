"""Near-duplicate documents by the bit distance of SimHash fingerprints.

Two fingerprints at most ``max_bits`` apart share a value that lies within ``max_bits / 2`` of
both, so every fingerprint stands for all its variants within that half radius and the pairs
are those that meet in a variant. Sending each variant as a row would cost thousands of rows
a fingerprint. Instead the 64 bits are dealt into groups, and the parities of the groups name the
region of a variant. A flipped bit changes one parity, so the variants of a fingerprint lie in few
regions, however many there are. The fingerprint itself travels once to each of these, and the
task of a region lists the variants that belong there.

Fingerprints that meet in one variant are all within ``max_bits`` of each other. They are
linked in a chain rather than pairwise, and each region returns only a spanning forest, so a
group of thousands of near copies adds as many links as it has members.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warestar.llm.links import local_roots
from warestar.operators.components import connected_components
from warestar.session import checkpoint_root, scratch_path
from warestar.sources.tables import read_table

SHINGLE_WORDS = 4
MAX_BITS = 4
#: Variants that one region's task holds in memory; more fingerprints make more regions.
VARIANTS_PER_REGION = 1 << 24
LEAST_REGION_BITS = 6
_CHUNK = 1 << 16


def fingerprint(raw: bytes, shingle_words: int = SHINGLE_WORDS) -> bytes:
    """The 8 bytes (highest first) of the SimHash of a UTF-8 text.

    Letters A-Z are lower-cased and words end at ASCII white space. Shingles count as often as
    they occur; a shorter text is one shingle, and a text without words gives zero.
    """
    words = raw.lower().split()
    if not words:
        return bytes(8)
    text = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends]
    size = min(shingle_words, len(words))
    ends = ends[size - 1 :]
    ones = np.zeros(64, np.int64)
    digest = xxhash.xxh64_digest
    for at in range(0, len(ends), _CHUNK):
        hashes = b"".join([digest(text[a : b - 1], 42) for a, b in zip(starts[at : at + _CHUNK], ends[at : at + _CHUNK])])
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.uint32)
    return np.packbits(ones * 2 > len(ends)).tobytes()


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, ids: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``(*ids, bits)``: each document's fingerprint as a signed 64-bit integer."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *keys, texts = batch.columns
            raw = b"".join(fingerprint(t.as_py() or b"", shingle_words) for t in texts.cast(pa.binary()))
            bits = np.frombuffer(raw, ">u8").astype(np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([*keys, pa.array(bits)], [*ids, "bits"])

    rows = docs.select(*(F.col(i).cast("long").alias(i) for i in ids), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(hashed, ", ".join(f"{c} long" for c in (*ids, "bits")))


def _flips(radius: int) -> np.ndarray:
    """All 64-bit masks with at most ``radius`` bits set."""
    return np.array([sum(1 << i for i in c) for r in range(radius + 1) for c in combinations(range(64), r)], np.uint64)


def _parity_tables(bits: int) -> np.ndarray:
    """Lookup tables, one per byte, of the parities of ``bits`` groups of bits."""
    values = np.arange(256)
    tables = np.zeros((8, 256), np.int64)
    for i in range(64):
        tables[i // 8] ^= (values >> (i % 8) & 1) << i % bits
    return tables


def _region_of(values: np.ndarray, tables: np.ndarray) -> np.ndarray:
    out = np.zeros(len(values), np.int64)
    for byte in range(8):
        out ^= tables[byte][(values >> np.uint64(8 * byte) & np.uint64(255)).astype(np.int64)]
    return out


def reached_regions(region_bits: int, max_bits: int) -> np.ndarray:
    """By how much the regions of a fingerprint's variants differ from its own; each is sent one copy."""
    return np.unique(_region_of(_flips(max_bits // 2), _parity_tables(region_bits)))


def region_links(region: int, prints: np.ndarray, max_bits: int, region_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links ``(index, index of its root)`` between distinct fingerprints that meet in a region."""
    tables, flips = _parity_tables(region_bits), _flips(max_bits // 2)
    need = _region_of(prints, tables) ^ region
    by_need = np.argsort(need, kind="stable")
    cuts = np.searchsorted(need[by_need], np.arange((1 << region_bits) + 1))
    flip_region = _region_of(flips, tables)
    variants, owners = [], []
    for value in np.unique(flip_region):
        rows, own = by_need[cuts[value] : cuts[value + 1]], flips[flip_region == value]
        variants.append((prints[rows][:, None] ^ own[None, :]).ravel())
        owners.append(np.repeat(rows.astype(np.int32), len(own)))
    variant, owner = np.concatenate(variants), np.concatenate(owners)
    del variants, owners
    order = np.argsort(variant)
    variant, owner = variant[order], owner[order]
    met = np.flatnonzero(variant[1:] == variant[:-1])
    a, b = owner[met], owner[met + 1]
    near = np.bitwise_count(prints[a] ^ prints[b]) <= max_bits
    root = local_roots(len(prints), a[near], b[near])
    linked = np.flatnonzero(root != np.arange(len(prints)))
    return linked, root[linked]


def _linked(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Adds ``component_id``, the smallest ``first_id`` reachable, to ``distinct(bits, first_id)`` with unique values."""
    if max_bits % 2:
        raise ValueError("max_bits must be even: half of it is the radius of the variants")
    variants = distinct.count() * len(_flips(max_bits // 2))
    region_bits = max(LEAST_REGION_BITS, (variants // VARIANTS_PER_REGION).bit_length())

    def linked(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        bits, ids = rows["bits"].to_numpy().view(np.uint64), rows["first_id"].to_numpy()
        node, root = region_links(key[0], bits, max_bits, region_bits)
        return pd.DataFrame({"src": ids[node], "dst": ids[root]})

    tables, reach = _parity_tables(region_bits), reached_regions(region_bits, max_bits)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = batch.column(0).to_numpy()
            region = (_region_of(bits.view(np.uint64), tables)[:, None] ^ reach[None, :]).astype(np.int32)
            take = pa.array(np.repeat(np.arange(len(bits)), len(reach)))
            yield pa.RecordBatch.from_arrays([pa.array(region.ravel()), batch.column(0).take(take), batch.column(1).take(take)], ["region", "bits", "first_id"])

    regions = distinct.select("bits", "first_id").mapInArrow(spread, "region int, bits long, first_id long")
    links = regions.groupBy("region").applyInPandas(linked, "src long, dst long")
    groups = connected_components(links).withColumnRenamed("node", "first_id")
    return distinct.join(groups, "first_id", "left").withColumn("component_id", F.coalesce("component", "first_id")).drop("component")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs(doc_id, text)``.

    ``component_id`` is the smallest doc_id reachable over fingerprints at most ``max_bits``
    bits apart (an even number). Null texts count as empty. Rows without a doc_id get their
    fingerprint and a null component, and link nothing. Other columns of ``docs`` are ignored.
    """
    checkpoint_root(docs.sparkSession)
    prints = fingerprints(docs, shingle_words).checkpoint()
    distinct = prints.where("doc_id is not null").groupBy("bits").agg(F.min("doc_id").alias("first_id")).checkpoint()
    labelled = _linked(distinct, max_bits).select("bits", "component_id")
    return prints.join(labelled, "bits", "left").select(
        "doc_id",
        F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its fingerprint and the smallest doc_id of its near-duplicate group."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def without_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row of ``docs`` for each group of near copies, with all its columns.

    The row with the smallest doc_id stays, one without a doc_id only if no other has one. Ids
    may repeat: rows are told apart by a key of their own, which is written once with them so
    that a repeated task sees the same keys.
    """
    path = scratch_path(docs.sparkSession, "keyed-documents")
    docs.select(F.monotonically_increasing_id().alias("key"), F.struct("*").alias("row")).write.parquet(path)
    keyed = docs.sparkSession.read.parquet(path)
    prints = fingerprints(keyed.select("key", "row.doc_id", "row.text"), shingle_words, ("key", "doc_id")).checkpoint()
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key")).alias("first")
    distinct = prints.groupBy("bits").agg(F.min("key").alias("first_id"), first).checkpoint()
    kept = _linked(distinct, max_bits).groupBy("component_id").agg(F.min("first").alias("first")).select("first.key")
    later = prints.join(kept, "key", "left_anti").select("key")
    return keyed.join(later, "key", "left_anti").select("row.*")
