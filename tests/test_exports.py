"""CSV export loading checked against a plain-Python reading of the same rules, line by line."""

from __future__ import annotations

import datetime as dt
import os
import re
from decimal import Decimal

import pyarrow.parquet as pq
import pytest


def split_csv(text: str):
    """Fields of one line, or None when its quoting cannot be read."""
    fields, i, n = [], 0, len(text)
    while True:
        if i < n and text[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return None
                if text[j] == '"':
                    if j + 1 < n and text[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    break
                buf.append(text[j])
                j += 1
            fields.append("".join(buf))
            i = j + 1
            if i == n:
                return fields
            if text[i] != ",":
                return None
            i += 1
        else:
            j = text.find(",", i)
            raw = text[i:] if j < 0 else text[i:j]
            fields.append(None if raw == "" else raw)
            if j < 0:
                return fields
            i = j + 1


def convert(value, kind):
    if value is None or kind == "string":
        return value
    if kind in ("long", "int", "short"):
        if not re.fullmatch(r"[+-]?[0-9]+", value):
            return None
        v = int(value)
        bound = {"long": 2**63, "int": 2**31, "short": 2**15}[kind]
        return v if -bound <= v < bound else None
    if kind == "date":
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", value):
            return None
        try:
            return dt.date.fromisoformat(value)
        except ValueError:
            return None
    if kind == "decimal":
        if not re.fullmatch(r"[+-]?(?:[0-9]+(?:\.[0-9]{0,4})?|\.[0-9]{1,4})", value):
            return None
        d = Decimal(value)
        return d if abs(d) < Decimal(10) ** 15 else None
    raise AssertionError(kind)


def test_quoting_rules():
    # Made-up lines exercising the quoting rules.
    assert split_csv('a,"b,c",d') == ["a", "b,c", "d"]
    assert split_csv('a,12" wide,"say ""hi"""') == ["a", '12" wide', 'say "hi"']
    assert split_csv('a,"open') is None
    assert split_csv(",,") == [None, None, None]
