"""Near-duplicate vectors of equal label, by lattice hashing.

Each table projects the unit vectors to two times eight random dimensions and decodes either half
to the nearest point of the E8 lattice. Vectors that share both points, a cell, are compared; each
one also visits the neighbouring cells it lies closest to, so that pairs on either side of a cell's
border meet as well. Every candidate's cosine is computed in double precision. Two wide lattice
cells together part unlike vectors far better than a narrow one that keeps as many near pairs.

A cell may hold a very large group of near copies. Its rows are dealt into chunks that are
compared two at a time, so no task holds the whole cell. Pairs are counted where they stand and
not written out: a pair that meets in several cells counts in the one with the smallest key.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warestar.llm.links import local_roots
from warestar.operators.components import connected_components
from warestar.session import checkpoint_root
from warestar.sources.tables import read_table

LEAST_COSINE = 0.93
TABLES = 24
#: Cells that a vector visits in each table, its own included.
PROBES = 2
#: Lattice cells per unit length: higher means fewer candidates and more missed pairs.
SCALE = 0.5
#: Rows of a cell that are compared with each other in one piece.
CHUNK = 1024


@lru_cache(maxsize=4)
def _directions(size: int, tables: int) -> np.ndarray:
    return np.random.default_rng(23).normal(size=(size, tables, 2, 8))


def _nearest_even(x: np.ndarray) -> np.ndarray:
    """The nearest point with whole coordinates and an even sum (the lattice D8)."""
    near = np.rint(x)
    off = x - near
    worst = np.abs(off).argmax(axis=-1)[..., None]
    step = np.where(np.take_along_axis(off, worst, -1) < 0, -1.0, 1.0)
    odd = near.sum(axis=-1, keepdims=True) % 2 != 0
    np.put_along_axis(near, worst, np.take_along_axis(near, worst, -1) + np.where(odd, step, 0.0), -1)
    return near


def nearest_lattice_point(x: np.ndarray) -> np.ndarray:
    """The nearest E8 point along the last axis: D8, or D8 shifted by one half."""
    whole, half = _nearest_even(x), _nearest_even(x - 0.5) + 0.5
    closer = ((x - whole) ** 2).sum(-1, keepdims=True) <= ((x - half) ** 2).sum(-1, keepdims=True)
    return np.where(closer, whole, half)


def cell_keys(units: np.ndarray, tables: int, probes: int, scale: float) -> np.ndarray:
    """``[vector, table, probe]`` keys of the cells that each vector visits."""
    directions = _directions(units.shape[1], tables)
    x = np.zeros((len(units), *directions.shape[1:]))
    # Added up in one fixed order: a vector must visit the same cells whatever rows stand beside it.
    for component, direction in zip(units.T, directions * scale):
        x += component[:, None, None, None] * direction
    home = nearest_lattice_point(x)
    away = x - home
    far = np.linalg.norm(away, axis=-1, keepdims=True)
    # The half that lies further from its point is closer to a border, and is moved first.
    moved = far == far.max(axis=2, keepdims=True)
    points = [home]
    for probe in range(1, probes):
        # Stepping on from the cell's centre crosses the nearest borders first.
        push = away * (1 + 0.7 * ((probe + 1) // 2)) / np.maximum(far, 1e-9)
        points.append(np.where(moved if probe % 2 else ~moved, nearest_lattice_point(home + push), home))
    cells = (np.stack(points, axis=2) * 2).astype(np.int64).reshape(len(units), tables, probes, 16)
    key = np.broadcast_to(np.arange(1, tables + 1)[None, :, None], cells.shape[:3]).astype(np.uint64)
    for axis in range(16):
        key = (key ^ cells[..., axis].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        key = key ^ key >> np.uint64(29)
    return key.view(np.int64)


def _vectors(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    return values.reshape(len(column), -1)


def _scaled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Unit vectors of the rows whose components are all finite and not all zero."""
    for batch in batches:
        units, usable = [], []
        for v in batch.column(2):
            v = v.values.to_numpy(zero_copy_only=False).astype(float)
            # Divided by the largest component first, so that no square over- or underflows.
            top = np.abs(v).max()
            usable.append(bool(np.isfinite(v).all() and top > 0))
            if usable[-1]:
                v = v / top
                # Adding zero turns a negative zero into an ordinary one.
                units.append(v / np.linalg.norm(v) + 0.0)
        kept = batch.filter(pa.array(usable, pa.bool_()))
        yield pa.RecordBatch.from_arrays([kept.column(0), kept.column(1), pa.array(units, pa.list_(pa.float64()))], ["vec_id", "label", "unit"])


def _cells(rows: DataFrame, tables: int, probes: int, scale: float) -> DataFrame:
    """One row per vector and visited cell."""

    def visited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                keys = cell_keys(_vectors(batch.column(2)), tables, probes, scale).reshape(len(batch), -1)
                keys.sort(axis=1)
                fresh = np.concatenate([np.ones((len(keys), 1), bool), keys[:, 1:] != keys[:, :-1]], axis=1)
                row, _ = np.nonzero(fresh)
                take = pa.array(row)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(take), batch.column(1).take(take), pa.array(keys[fresh])], ["node", "label", "cell"])

    return rows.select("node", "label", "unit").mapInArrow(visited, "node long, label long, cell long")


def _compared(pieces: DataFrame, least: float, tables: int, probes: int, scale: float) -> DataFrame:
    """Links inside pieces of cells: ``(node, root, links)`` with the copies that each node links to."""

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Batches that end where a piece ends."""
        rest: list[pa.RecordBatch] = []
        for batch in batches:
            if not len(batch):
                continue
            piece = batch.column("piece").to_numpy()
            begin = int(np.searchsorted(piece, piece[-1]))
            if begin or rest and rest[-1].column("piece")[-1].as_py() != piece[0]:
                yield pa.Table.from_batches([*rest, batch.slice(0, begin)]).combine_chunks()
                rest.clear()
            rest.append(batch.slice(begin))
        if rest:
            yield pa.Table.from_batches(rest).combine_chunks()

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in runs(batches):
            piece, node, cell, copies, side = (rows.column(n).to_numpy() for n in ("piece", "node", "cell", "copies", "side"))
            units = _vectors(pa.concat_arrays(rows.column("unit").chunks))
            label = rows.column("label").to_numpy()
            # Cells of the rows that have a near one so far.
            keys, known = np.zeros((len(rows), tables, probes), np.int64), np.zeros(len(rows), bool)
            links = np.zeros(len(rows), np.int64)
            ends_a, ends_b, apart = [], [], 1
            while apart < len(rows) and len(a := np.flatnonzero(piece[apart:] == piece[:-apart])):
                b = a + apart
                # Two chunks of one cell are compared across, a single chunk within.
                a, b = (x[(side[a] != side[b]) | (side[a] == 0)] for x in (a, b))
                near = (np.einsum("ij,ij->i", units[a], units[b]) >= least) & (cell[a] == cell[b]) & (label[a] == label[b])
                a, b = a[near], b[near]
                ends = np.zeros(len(rows), bool)
                ends[a] = ends[b] = True
                if len(fresh := np.flatnonzero(ends & ~known)):
                    keys[fresh], known[fresh] = cell_keys(units[fresh], tables, probes, scale), True
                for at in range(0, len(a), 4096):
                    p, q = a[at : at + 4096], b[at : at + 4096]
                    common = (keys[p][:, :, :, None] == keys[q][:, :, None, :]).any(axis=3)
                    first = np.where(common, keys[p], np.iinfo(np.int64).max).min(axis=(1, 2)) == cell[p]
                    np.add.at(links, p[first], copies[q[first]])
                    np.add.at(links, q[first], copies[p[first]])
                    ends_a.append(p[first])
                    ends_b.append(q[first])
                apart += 1
            if ends_a:
                root = local_roots(len(rows), np.concatenate(ends_a), np.concatenate(ends_b))
                some = np.flatnonzero(links)
                yield pa.RecordBatch.from_arrays([pa.array(node[some]), pa.array(node[root[some]]), pa.array(links[some])], ["node", "root", "links"])

    return pieces.mapInArrow(linked, "node long, root long, links long")


def near_vectors(vectors: DataFrame, least: float = LEAST_COSINE, tables: int = TABLES, probes: int = PROBES, scale: float = SCALE) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``vectors(vec_id, embedding, label)``.

    Rows link if their labels are equal and the cosine is at least ``least``. Vectors that are
    null, empty, zero or hold a null or non-finite component, and rows without a label, link
    with nothing; so do vectors of different length. ``n_links`` counts the other rows linked
    directly, copies included; ``component_id`` is the smallest vec_id reachable and ``kept``
    marks the row that carries it. Rows without a vec_id are returned without a component.
    """
    checkpoint_root(vectors.sparkSession)
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), F.col("embedding").cast("array<double>").alias("v"))
    units = rows.where("vec_id is not null and label is not null and size(v) > 0").mapInArrow(_scaled, "vec_id long, label long, unit array<double>").checkpoint()
    # Exact copies are compared once, as one node.
    nodes = units.groupBy("label", "unit").agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies")).checkpoint()
    by_size = nodes.select(F.size("unit").alias("n")).distinct().orderBy("n").collect()

    found = None
    for (size,) in by_size:
        same = nodes.where(F.size("unit") == size)
        cells = _cells(same, tables, probes, scale).checkpoint()
        crowds = cells.groupBy("label", "cell").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        chunks = F.ceil(F.col("n") / CHUNK).cast("long")
        dealt = cells.join(crowds, ["label", "cell"]).withColumn("chunks", chunks).withColumn("own", F.pmod(F.xxhash64("node"), F.col("chunks")))
        # A row goes to its own chunk (side 0) and to the pairs of its chunk with each other one.
        others = F.transform(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1), lambda o: F.struct(F.least(o, "own").alias("a"), F.greatest(o, "own").alias("b"), F.when(o == F.col("own"), 0).when(o > F.col("own"), 1).otherwise(2).alias("side")))
        pieces = dealt.select("node", "label", "cell", F.inline(others)).withColumn("piece", F.xxhash64("label", "cell", "a", "b"))
        full = pieces.select("piece", "node", "cell", "side").join(same, "node").repartition("piece").sortWithinPartitions("piece")
        links = _compared(full, least, tables, probes, scale)
        found = links if found is None else found.unionByName(links)
    if found is None:
        found = vectors.sparkSession.createDataFrame([], "node long, root long, links long")
    found = found.checkpoint()
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(found, "node", "root")
    labelled = nodes.join(counts, "node", "left").join(groups, "node", "left").select(
        "label", "unit", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id")
    )
    linked = units.join(labelled, ["label", "unit"]).select("vec_id", "n_links", "component_id")
    alone = rows.join(units.select("vec_id"), "vec_id", "left_anti").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings with their links and near-duplicate groups."""
    return near_vectors(read_table(spark, data_dir, "embeddings"))
