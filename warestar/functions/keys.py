"""Repeatable surrogate identifiers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _encode_part(col: Column) -> Column:
    text = col.cast("string")
    return F.coalesce(F.concat(F.char_length(text).cast("string"), F.lit(":"), text), F.lit("~"))


def guid_key(cols: Sequence[str | Column]) -> Column:
    """A GUID-shaped identifier that is a pure function of the given columns.

    Each part is encoded as ``~`` when null and ``<length>:<text>`` otherwise (dates as
    yyyy-MM-dd, integers in decimal), so the encoding is injective; the parts are joined with
    ``|`` and hashed with MD5, printed as upper-case 8-4-4-4-12 hex groups. Unlike a random
    GUID the same key always gets the same identifier, so a rebuild is reproducible.
    """
    parts = [_encode_part(F.col(c) if isinstance(c, str) else c) for c in cols]
    return _dashed(F.upper(F.md5(F.concat_ws("|", *parts))))


def _dashed(digest: Column) -> Column:
    return F.concat_ws(
        "-",
        digest.substr(1, 8),
        digest.substr(9, 4),
        digest.substr(13, 4),
        digest.substr(17, 4),
        digest.substr(21, 12),
    )


_GUID, _OTHER = b"\x01", b"\x00"


def packed_text(text: Column) -> Column:
    """Text as bytes, in which a GUID takes 17 bytes instead of 36; equal only for equal texts."""
    guid = F.concat(F.lit(_GUID), F.unhex(F.translate(text, "-", "")))
    return F.when(text.rlike(r"\A[0-9A-F]{8}(-[0-9A-F]{4}){3}-[0-9A-F]{12}\z"), guid).otherwise(F.concat(F.lit(_OTHER), text.cast("binary")))


def unpacked_text(packed: Column) -> Column:
    """The text that :func:`packed_text` was given."""
    rest = F.substring(packed, 2, 2**31 - 1)
    return F.when(F.substring(packed, 1, 1) == F.lit(_GUID), _dashed(F.hex(rest))).otherwise(rest.cast("string"))
