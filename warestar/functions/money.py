"""Money and rate expressions on exact decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(19,4)"


def round_money(col: Column, scale: int = 2) -> Column:
    """Round a money value to ``scale`` decimals, halves away from zero, kept as decimal(19,4)."""
    return F.round(col, scale).cast(MONEY)


def whole_percent(fraction: Column) -> Column:
    """A discount fraction as a whole percent, halves away from zero (0.285 gives 29)."""
    return F.round(fraction * F.lit(100), 0).try_cast("int")


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double; null when the denominator is 0 or null."""
    return F.when(denominator != 0, numerator.cast("double") / denominator.cast("double"))
