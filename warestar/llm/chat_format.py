"""Conversations as training text, with a mask over what the assistant says.

A turn reads ``### role``, a line break, the text and ``</turn>`` with a line break. Control
strings inside roles and texts get a backslash in front, so the format can be read back.

A batch is assembled by columns: the lengths of all segments give their offsets by cumulative
sum, and every segment's bytes are scattered to their place in one buffer that becomes the
Arrow column. No text is joined in Python.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HEAD, BREAK, END = b"### ", b"\n", b"</turn>\n"
LEARNED_ROLE = "assistant"
#: Bytes of text in one part of a conversation, unless a single turn is longer.
PART_BYTES = 8 << 20

PARTS = "conv_id long, part long, n_turns long, text string, loss_starts array<long>, loss_ends array<long>"

_TURN = re.compile(rb"### ((?:[^\\\n]|\\(?:\\|###|</turn>|\n))*)\n((?:[^\\<]|\\(?:\\|###|</turn>)|<(?!/turn>))*+)</turn>\n")
_ESCAPED = re.compile(rb"\\(\\|###|</turn>|\n)")


def _bytes_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A string column's bytes and the lengths of its values."""
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    return (np.frombuffer(data, np.uint8)[ends[0] : ends[-1]] if data else np.zeros(0, np.uint8)), np.diff(ends)


def _scatter(out: np.ndarray, places: np.ndarray, data: np.ndarray, sizes: np.ndarray) -> None:
    """Copy consecutive segments of ``data`` to the given places."""
    out[np.repeat(places - (np.cumsum(sizes) - sizes), sizes) + np.arange(len(data))] = data


def assemble(conv: np.ndarray, role: pa.Array, text: pa.Array) -> tuple[np.ndarray, pa.Array, list[np.ndarray], list[np.ndarray]]:
    """Format turns that lie in conversation order.

    Returns the first row of each conversation, the formatted texts, and the byte ranges of
    each one's learned texts.
    """
    learned = pc.fill_null(pc.equal(role, LEARNED_ROLE), False).to_numpy(zero_copy_only=False)
    roles = pc.replace_substring_regex(pc.fill_null(role, "").cast(pa.large_string()), r"(\\|###|</turn>|\n)", r"\\\1")
    texts = pc.replace_substring_regex(pc.fill_null(text, "").cast(pa.large_string()), r"(\\|###|</turn>)", r"\\\1")
    (role_data, role_sizes), (text_data, text_sizes) = _bytes_of(roles), _bytes_of(texts)
    ends = np.cumsum(len(HEAD + BREAK + END) + role_sizes + text_sizes)
    buffer = np.empty(ends[-1], np.uint8)
    text_at = ends - len(END) - text_sizes
    role_at = text_at - len(BREAK) - role_sizes
    for places, constant in ((role_at - len(HEAD), HEAD), (text_at - len(BREAK), BREAK), (ends - len(END), END)):
        buffer[places[:, None] + np.arange(len(constant))] = np.frombuffer(constant, np.uint8)
    _scatter(buffer, role_at, role_data, role_sizes)
    _scatter(buffer, text_at, text_data, text_sizes)
    firsts = np.flatnonzero(np.concatenate([[True], conv[1:] != conv[:-1]]))
    begins = np.concatenate([[0], ends])[firsts]
    cuts = np.append(begins, ends[-1])
    formatted = pa.Array.from_buffers(pa.large_string(), len(firsts), [None, pa.py_buffer(cuts), pa.py_buffer(buffer)])
    shift = np.repeat(begins, np.diff(np.append(firsts, len(conv))))
    starts = [s[m] for s, m in zip(np.split(text_at - shift, firsts[1:]), np.split(learned, firsts[1:]))]
    stops = [s[m] for s, m in zip(np.split(text_at + text_sizes - shift, firsts[1:]), np.split(learned, firsts[1:]))]
    return firsts, formatted, starts, stops


def format_conversations(turns: DataFrame) -> DataFrame:
    """Training text for ``turns(conv_id, turn, role, text)``, in turn order.

    Each row is a conversation, or a part of one: where the table's partitions or a long
    conversation are cut, its parts follow each other by ``part``. ``loss_starts`` and
    ``loss_ends`` are the byte ranges of the assistant's texts in the UTF-8 ``text``. Null roles
    and texts count as empty; equal turn numbers are ordered by role and text. Rows without a
    conv_id form one conversation. Other columns are ignored.
    """

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId() << 33
        held: list[pa.RecordBatch] = []

        def out(rows: pa.RecordBatch | pa.Table) -> pa.RecordBatch:
            nonlocal part
            ids = rows.column("conv_id").combine_chunks() if isinstance(rows, pa.Table) else rows.column("conv_id")
            role, text = (pa.concat_arrays(c.chunks) if isinstance(c := rows.column(n), pa.ChunkedArray) else c for n in ("role", "text"))
            # Rows without an id stand together at the front; the marker only has to differ from the next id.
            first_id = next((i.as_py() for i in ids if i.is_valid), 0)
            firsts, texts, starts, stops = assemble(pc.fill_null(ids, first_id - 1).to_numpy(), role, text)
            count = np.diff(np.append(firsts, len(ids)))
            columns = [ids.take(pa.array(firsts)), pa.array(part + np.arange(len(firsts))), pa.array(count), texts.cast(pa.string()), pa.array(starts, pa.list_(pa.int64())), pa.array(stops, pa.list_(pa.int64()))]
            part += len(firsts)
            return pa.RecordBatch.from_arrays(columns, ["conv_id", "part", "n_turns", "text", "loss_starts", "loss_ends"])

        for whole in batches:
            step = max(1, PART_BYTES * len(whole) // max(whole.nbytes, 1))
            for at in range(0, len(whole), step):
                batch = whole.slice(at, step)
                ids = batch.column("conv_id")
                # The last conversation may go on in the next rows; it waits unless it is long.
                last = pc.index(ids, ids[-1]).as_py() if ids[-1].is_valid else 0
                if last > 0 or held and held[-1].column("conv_id")[-1] != ids[0]:
                    yield out(pa.Table.from_batches([*held, batch.slice(0, last)]))
                    held.clear()
                held.append(batch.slice(last))
                if sum(b.nbytes for b in held) >= PART_BYTES:
                    yield out(pa.Table.from_batches(held))
                    held.clear()
        if held:
            yield out(pa.Table.from_batches(held))

    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), F.col("role").cast("string").alias("role"), F.col("text").cast("string").alias("text"))
    # Range partitions by turn as well, so that a very long conversation spreads over tasks.
    ordered = rows.repartitionByRange("conv_id", "turn").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(formatted, PARTS)


def unescaped(raw: bytes) -> bytes:
    return _ESCAPED.sub(rb"\1", raw)


def read_turns(text: bytes) -> list[tuple[bytes, bytes]]:
    """The ``(role, text)`` of each turn of a formatted text."""
    turns, at = [], 0
    while at < len(text):
        turn = _TURN.match(text, at)
        if turn is None:
            raise ValueError(f"no turn at byte {at}")
        turns.append((unescaped(turn[1]), unescaped(turn[2])))
        at = turn.end()
    return turns


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back and digest each one's turns and learned texts.

    A conversation's digest runs over its parts in order, so they meet in one task, which holds
    one part at a time.
    """

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, done = None, []

        def close() -> None:
            if current:
                conv_id, n, turns, loss_chars, loss, chars = current
                done.append({"conv_id": conv_id, "n_turns": n, "turns_sha256": turns.hexdigest(), "loss_chars": loss_chars, "loss_sha256": loss.hexdigest(), "formatted_chars": chars})

        for batch in batches:
            for conv_id, text, starts, ends in zip(*batch.columns):
                if current is None or current[0] != conv_id.as_py():
                    close()
                    current = [conv_id.as_py(), 0, sha256(), 0, sha256(), 0]
                raw = text.as_buffer().to_pybytes()
                for role, said in read_turns(raw):
                    current[1] += 1
                    current[2].update(b"\n".join([role, said, b""]))
                for a, b in zip(starts.as_py(), ends.as_py()):
                    said = unescaped(raw[a:b])
                    current[3] += len(said.decode())
                    current[4].update(said)
                current[5] += len(raw.decode())
            if done:
                yield pa.RecordBatch.from_pylist(done, schema)
                done.clear()
        close()
        if done:
            yield pa.RecordBatch.from_pylist(done, schema)

    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "part").select("conv_id", "text", "loss_starts", "loss_ends")
    return ordered.mapInArrow(digested, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
