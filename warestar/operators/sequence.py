"""Gap-free sequence keys (the warehouse's identity columns) computed in parallel.

A global ``row_number()`` without a partition moves every row into one task, and
``monotonically_increasing_id()`` alone leaves gaps. Instead the rows are range-partitioned
on the ordering columns and sorted within each partition, the result is written to the shared
checkpoint folder with each row's partition and position (so they are fixed even if executors
are lost and tasks rerun), each partition's row count is taken, and every row gets

    start + (rows in earlier partitions + position inside its partition) * step.

Only the per-partition counts (one row per partition) are combined on one task and
broadcast, so the work stays parallel whatever the table size.

The number of range partitions follows the row count, so each sorted partition stays a modest
task however large the table grows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from warestar.session import stored

# monotonically_increasing_id() puts the partition index in the upper 31 bits and the row
# position inside the partition in the lower 33 bits.
_POSITION_BITS = 33
_POSITION_MASK = (1 << _POSITION_BITS) - 1


def _order(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in cols]


ROWS_PER_RANGE_PARTITION = 200_000


def sequence_key(
    df: DataFrame,
    order_by: Sequence[str | Column],
    key: str,
    start: int,
    step: int = 1,
    key_type: str = "int",
    partitions: int | None = None,
) -> DataFrame:
    """Add column ``key`` numbering the rows ``start, start+step, ...`` in ``order_by`` order.

    ``order_by`` items are column names (ascending, nulls first) or sort expressions. Rows
    that tie on every ordering column get consecutive numbers in an unspecified order.
    """
    order = _order(order_by)
    # The input is stored: it is counted, and range partitioning samples it in a separate
    # job, neither of which should compute the upstream plan again.
    source = stored(df, "unnumbered")
    n = partitions or -(-source.count() // ROWS_PER_RANGE_PARTITION)
    ordered = source.repartitionByRange(max(n, 1), *order).sortWithinPartitions(*order)
    positioned = stored(ordered.withColumn("_ws_mid", F.monotonically_increasing_id()), "ordered")
    positioned = positioned.withColumn("_ws_part", F.shiftright("_ws_mid", _POSITION_BITS))
    counts = positioned.groupBy("_ws_part").agg(F.count(F.lit(1)).alias("_ws_rows"))
    before = Window.orderBy("_ws_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_ws_part", F.coalesce(F.sum("_ws_rows").over(before), F.lit(0)).alias("_ws_offset")
    )
    # One row per partition: a size bound known before the job runs.
    numbered = positioned.join(F.broadcast(offsets), "_ws_part")
    position = F.col("_ws_offset") + F.col("_ws_mid").bitwiseAND(F.lit(_POSITION_MASK))
    value = (F.lit(start) + position * F.lit(step)).cast(key_type)
    return numbered.withColumn(key, value).drop("_ws_mid", "_ws_part", "_ws_offset")
