"""Setting aside the rows that cannot match any of many keys, without moving them.

A join of a large table with some of its keys shuffles every row, though most find nothing. Here
the keys are hashed to bits of a map that is small enough for every task, whatever their number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The whole map takes 16 MB. With 10 million keys, 7% of the rows without a match stay in.
MAP_BITS = 27
# Spark's bitmaps hold 2^15 bits each.
_ROW_BITS = 15


def _bit(columns: Sequence[str]) -> Column:
    return F.xxhash64(*columns).bitwiseAND(F.lit(2**MAP_BITS - 1))


def mark_candidates(df: DataFrame, columns: Sequence[str], keys: DataFrame, mark: str) -> DataFrame:
    """Add the boolean column ``mark``: true where ``columns`` equal a row of ``keys``, and on a few other rows.

    Nulls are equal here. ``keys`` is read once and needs columns of the same names and types.
    """
    bits = keys.select(_bit(columns).alias("_bit"))
    bits = bits.select(F.shiftright("_bit", _ROW_BITS).alias("_map_row"), F.col("_bit").bitwiseAND(F.lit(2**_ROW_BITS - 1)).alias("_at"))
    # Dealt out first, so that no task builds a map for another task's keys.
    maps = bits.repartition("_map_row").groupBy("_map_row").agg(F.bitmap_construct_agg("_at").alias("_map"))
    at = _bit(columns).bitwiseAND(F.lit(2**_ROW_BITS - 1))
    byte = F.conv(F.hex(F.substring(F.col("_map"), (F.shiftright(at, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    found = F.coalesce(F.getbit(byte, at.bitwiseAND(F.lit(7)).cast("int")) == 1, F.lit(False))
    # At most 4,096 rows of 4 KB.
    joined = df.join(F.broadcast(maps), F.shiftright(_bit(columns), _ROW_BITS) == F.col("_map_row"), "left")
    return joined.select(*df.columns, found.alias(mark))
