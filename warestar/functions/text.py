"""Text expressions: customer name splitting and declared string widths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Declared widths (in characters) of the staged order columns.
ORDER_WIDTHS: dict[str, int] = {
    "order_id": 20,
    "ship_mode": 25,
    "customer_id": 20,
    "customer_name": 50,
    "segment": 20,
    "country": 20,
    "city": 20,
    "state": 20,
    "region": 15,
    "product_id": 50,
    "category": 20,
    "subcategory": 20,
    "product_name": 255,
}


def trim_spaces(col: Column) -> Column:
    """Remove leading and trailing U+0020 spaces only (tabs and other white space stay)."""
    return F.btrim(col, F.lit(" "))


def split_name(name: Column) -> tuple[Column, Column]:
    """Split a customer name at its first space, after trimming outer spaces.

    Returns ``(first_name, last_name)``. A name without a space is all first name and has a
    null last name; text after the first space is kept as is, so a double space leaves a
    leading space in the last name.
    """
    trimmed = trim_spaces(name)
    pos = F.instr(trimmed, " ")
    first = F.when(pos > 0, trimmed.substr(F.lit(1), pos - 1)).otherwise(trimmed)
    last = F.when(pos > 0, trimmed.substr(pos + 1, F.char_length(trimmed)))
    return first, last
