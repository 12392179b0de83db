"""Secrets in texts: assigned passwords and tokens, access key ids, long hex strings and keys.

Fixed patterns find the first three kinds. Base64 and hex strings are also decoded and
reported only if their structure confirms them: a private key whose nested lengths add up,
or a signed token whose header names its algorithm.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warestar.sources.tables import read_table

KINDS = ("assign", "access", "hex")
CONFIRMED = ("private_key", "signed_token")

Span = tuple[str, int, int]

_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")
_SIGNED = re.compile(r"(?<![A-Za-z0-9_-])([A-Za-z0-9_-]++)\.([A-Za-z0-9_-]++)\.([A-Za-z0-9_-]++)")
# Base64 of a key: on one line, or folded into lines.
_ENCODED = re.compile(r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{40,}+(?:\r?\n[A-Za-z0-9+/]++)*+={0,2}")
_LONG_HEX = re.compile(r"(?<![0-9A-Fa-f])(?:[0-9A-Fa-f]{2}){32,}+(?![0-9A-Fa-f])")
_OPENSSH = b"openssh-key-v1\x00"


def pattern_spans(text: str) -> list[Span]:
    """Matches from left to right within each kind; one that is too short is dropped whole."""
    spans = [("hex", *m.span()) for m in _HEX.finditer(text)]
    if ":" in text or "=" in text:
        spans += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 8]
    if "AKIA" in text:
        spans += [("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 16]
    return spans


def _elements(raw: bytes) -> list[tuple[int, bytes]] | None:
    """The tagged elements that fill ``raw`` exactly, or None if their lengths don't."""
    found, at = [], 0
    while at < len(raw):
        if at + 2 > len(raw):
            return None
        tag, size, at = raw[at], raw[at + 1], at + 2
        if size >= 0x80:
            wide = size - 0x80
            if not 0 < wide <= 4 or at + wide > len(raw):
                return None
            size, at = int.from_bytes(raw[at : at + wide], "big"), at + wide
        if at + size > len(raw):
            return None
        found.append((tag, raw[at : at + size]))
        at += size
    return found


def is_private_key(raw: bytes) -> bool:
    """Whether bytes are a private key: a sequence with a version and key material, or OpenSSH's own form."""
    if raw.startswith(_OPENSSH):
        at, parts = len(_OPENSSH), 0
        while parts < 3 and at + 4 <= len(raw):
            at, parts = at + 4 + int.from_bytes(raw[at : at + 4], "big"), parts + 1
        return parts == 3 and at + 4 <= len(raw)
    outer = _elements(raw) if raw[:1] == b"\x30" else None
    inner = _elements(outer[0][1]) if outer and len(outer) == 1 else None
    if not inner or len(inner) < 3 or inner[0] not in ((2, b"\x00"), (2, b"\x01")):
        return False
    tags = [tag for tag, _ in inner[1:]]
    numbers = len(tags) >= 8 and set(tags[:8]) == {2} or tags == [2] * 5
    wrapped = tags[:2] == [0x30, 4] and _elements(inner[1][1]) is not None
    curve = tags[0] == 4 and tags[1] in (0xA0, 0xA1)
    return numbers or wrapped or curve


def key_size(raw: bytes) -> int:
    """How many bytes the key that begins ``raw`` takes by its own lengths; 0 if none can begin so."""
    if raw.startswith(_OPENSSH):
        # Three texts, the number of keys, their public halves and one private block.
        at, left = len(_OPENSSH), 3
        while left and at + 4 <= len(raw):
            at, left = at + 4 + int.from_bytes(raw[at : at + 4], "big"), left - 1
        left = int.from_bytes(raw[at : at + 4], "big") + 1 if at + 4 <= len(raw) else 0
        at += 4
        while left and at + 4 <= len(raw):
            at, left = at + 4 + int.from_bytes(raw[at : at + 4], "big"), left - 1
        return 0 if left else at
    if len(raw) < 6 or raw[0] != 0x30:
        return 0
    wide = max(raw[1] - 0x80, 0)
    return 2 + wide + int.from_bytes(raw[2 : 2 + wide], "big") if wide else 2 + raw[1]


def _key_end(text: str, at: int, end: int) -> int | None:
    """Where the base64 key that begins at ``at`` ends, if there is one before ``end``."""
    openssh = text.startswith("b3BlbnNzaC1r", at)
    if not openssh and not 0 < key_size(_from_base64(text[at : at + 8])) <= end - at:
        return None
    lines = text[at:end].splitlines(keepends=True)
    letters = "".join(line.rstrip("\r\n=") for line in lines)
    size = key_size(_from_base64(letters[: len(letters) // 4 * 4] if openssh else letters[:8]))
    left = -(-size * 4 // 3)
    if not 0 < left <= len(letters) or not is_private_key(_from_base64(letters[:left])):
        return None
    for line in lines:
        own = len(line.rstrip("\r\n="))
        if left <= own:
            # The key has to end with its line, but for the padding.
            return at + len(line.rstrip("\r\n")) if left == own else None
        left, at = left - own, at + len(line)
    return None


def _encoded_keys(text: str) -> Iterator[Span]:
    """Base64 keys. A key ends where its own lengths say, whatever base64 lines follow it."""
    for m in _ENCODED.finditer(text):
        at, end = m.span()
        while at < end:
            if stop := _key_end(text, at, end):
                yield "private_key", at, stop
            at = text.find("\n", stop or at, end) + 1 or end


def _from_base64(text: str) -> bytes:
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), altchars=b"-_" if "-" in text or "_" in text else None, validate=True)
    except (binascii.Error, ValueError):
        return b""


def is_signed_token(head: str, body: str) -> bool:
    """Whether two base64 parts are the JSON header and claims of a signed token."""
    try:
        header, claims = json.loads(_from_base64(head)), json.loads(_from_base64(body))
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str) and isinstance(claims, dict)


def confirmed_spans(text: str) -> list[Span]:
    """Keys and signed tokens whose structure has been checked."""
    spans: list[Span] = []
    # Every JSON object begins with a brace, which base64 writes as "ey" or "ew".
    if "ey" in text or "ew" in text:
        spans += [("signed_token", *m.span()) for m in _SIGNED.finditer(text) if m[1][:2] in ("ey", "ew") and is_signed_token(m[1], m[2])]
    spans += _encoded_keys(text)
    spans += [("private_key", *m.span()) for m in _LONG_HEX.finditer(text) if is_private_key(bytes.fromhex(m[0]))]
    return spans


def _joined(spans: list[Span]) -> str:
    order = (*KINDS, *CONFIRMED)
    return ",".join(f"{k}:{s}:{e}" for k, s, e in sorted(spans, key=lambda s: (s[1], order.index(s[0]), s[2])))


def find_secrets(docs: DataFrame) -> DataFrame:
    """Counts and spans of secrets for every row of ``docs(doc_id, text)``.

    ``n_<kind>`` and ``base_sha256`` describe the pattern matches; ``spans`` lists those and the
    confirmed keys and tokens as ``kind:start:end`` in code points. Null texts count as empty.
    """

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            base = [pattern_spans(t) for t in texts]
            counts = [pa.array([sum(s[0] == kind for s in spans) for spans in base], pa.int64()) for kind in KINDS]
            digests = pa.array([sha256(_joined(spans).encode()).hexdigest() for spans in base], pa.string())
            every = pa.array([_joined(spans + confirmed_spans(t)) for t, spans in zip(texts, base)], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), *counts, digests, every], ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(found, f"doc_id long, {', '.join(f'n_{k} long' for k in KINDS)}, base_sha256 string, spans string")


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets found in every document."""
    return find_secrets(read_table(spark, data_dir, "documents"))
