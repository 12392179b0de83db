"""Fill-in-the-middle texts: a text cut in three, with its middle moved behind the other parts.

Where to cut is a rank among the text's units. Units are code points or, with a pattern, its
matches (words, say) and the stretches between them. An indexable skip list leads from a rank to
the place in the text: its lowest lane has a node per unit, and each express lane joins
:data:`LANE_STEP` nodes of the lane below into one. Every node carries its width both in units and
in code points, so going down the lanes while adding up widths ends at the cut exactly, after a
few steps per lane.

Formats, with the text's parts in order P, M and S::

    plain   the text as it is
    psm     <P>P<S>S<M>M
    spm     <S>S<P>P<M>M
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from warestar.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Nodes that one node of the next express lane spans.
LANE_STEP = 32
#: Share of texts (in percent) that are cut at all, and among them of those with the suffix first.
CUT_PERCENT = 90
SUFFIX_FIRST_PERCENT = 20

_MARKS = re.compile("<[PSM]>")


class SkipList:
    """Finds the place of a unit in a text by its rank."""

    def __init__(self, points: np.ndarray):
        """``points`` holds the code points of each unit, in order."""
        units = np.ones(len(points), np.uint8)
        self.length = len(points)
        # From the lowest lane up; a node is its width in units and in code points.
        self.lanes = [(units, points)]
        while len(points) > LANE_STEP:
            starts = np.arange(0, len(points), LANE_STEP)
            units, points = (np.add.reduceat(w, starts, dtype=np.int64) for w in (units, points))
            self.lanes.append((units, points))

    @classmethod
    def of(cls, text: str, unit: re.Pattern[str] | None = None) -> SkipList:
        if unit is None:
            return cls(np.ones(len(text), np.uint8))
        ends = sorted({len(text), *(end for m in unit.finditer(text) for end in m.span())} - {0})
        return cls(np.diff([0, *ends]))

    def place(self, rank: int) -> int:
        """How many code points the first ``rank`` units take."""
        left, node, place = rank, 0, 0
        for units, points in reversed(self.lanes):
            widths = units[node : node + LANE_STEP].cumsum(dtype=np.int64)
            passed = int(np.searchsorted(widths, left, side="right"))
            if passed:
                left -= int(widths[passed - 1])
                place += int(points[node : node + passed].sum(dtype=np.int64))
            # The first node of the lane below that lies under the one where this lane stopped.
            node = (node + passed) * LANE_STEP
        return place


def draws(doc_id: int | None, seed: int) -> list[int]:
    """Four repeatable numbers below 2**32 for a document."""
    digest = sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[i : i + 4], "big") for i in range(0, 16, 4)]


def rearrange(text: str, numbers: list[int], unit: re.Pattern[str] | None = None) -> tuple[int, str, int | None, int | None, str]:
    """``(units, form, prefix_chars, middle_chars, output)`` of one text."""
    units = SkipList.of(text, unit)
    one, two, cut, order = numbers
    if not text or _MARKS.search(text) or cut % 100 >= CUT_PERCENT:
        return units.length, "plain", None, None, text
    a, b = (units.place(rank) for rank in sorted((one % (units.length + 1), two % (units.length + 1))))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if order % 100 < SUFFIX_FIRST_PERCENT:
        return units.length, "spm", a, b - a, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return units.length, "psm", a, b - a, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def original(output: str, form: str) -> str:
    """The text that an output was made from."""
    if form == "plain":
        return output
    first, rest = output[len(PREFIX) :].split(SUFFIX if form == "psm" else PREFIX, 1)
    second, middle = rest.split(MIDDLE, 1)
    return first + middle + second if form == "psm" else second + middle + first


def fill_in_middle(docs: DataFrame, seed: int = 1, unit: str | None = None) -> DataFrame:
    """``(doc_id, n, form, prefix_chars, middle_chars, output)`` for every row of ``docs(doc_id, text)``.

    ``n`` counts the text's units: code points, or with the pattern ``unit`` its matches and what
    lies between them. A text stays ``plain`` if it is empty or null, holds one of the marks, or
    is not drawn for cutting; then both lengths are null. What is drawn depends on ``seed`` and
    ``doc_id`` alone, so rows with the same id and text, or without an id, come out alike. Other
    columns of ``docs`` are ignored.
    """
    pattern = unit and re.compile(unit)
    schema = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]

    def rearranged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                part = whole.slice(at, 256)
                rows = [(key, *rearrange(text or "", draws(key, seed), pattern)) for key, text in zip(*(c.to_pylist() for c in part.columns))]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], schema.replace(",", "").split()[::2])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(rearranged, schema)


def restore_texts(outputs: DataFrame) -> DataFrame:
    """Adds ``text``, the text before it was rearranged, to ``outputs(output, form, ...)``.

    A text that was null comes back empty.
    """
    output, form = outputs.columns.index("output"), outputs.columns.index("form")

    def restored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [original(o.as_py(), f.as_py()) for o, f in zip(batch.column(output), batch.column(form))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "text"])

    return outputs.mapInArrow(restored, T.StructType([*outputs.schema, T.StructField("text", T.StringType())]))


def fill_in_middle_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents rearranged and restored, with a digest of both texts."""
    rows = restore_texts(fill_in_middle(read_table(spark, data_dir, "documents")))
    return rows.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"), F.sha2(F.col("text").cast("binary"), 256).alias("restored_sha256"),
    )
