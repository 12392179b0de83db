"""De-duplication and latest-row selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def unique_lines(order_export: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Order lines with each ``row_id`` counted once, projected to ``row_id`` + ``cols``.

    Lines repeated under one row ID are exact copies, so distinct projected rows are exactly
    one row per row ID. Projecting first keeps the de-duplication shuffle to the columns a
    report needs; a distinct is a hash aggregate whose map-side half collapses copies before
    they are shuffled (a keep-first on the row ID would plan a sort-based aggregate instead).
    """
    wanted = ["row_id"] + [c for c in cols if c != "row_id"]
    return order_export.select(*wanted).distinct()


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_desc: Sequence[str], rank_col: str | None = None
) -> DataFrame:
    """Keep the row with the greatest ``order_desc`` values within each ``keys`` group.

    Spark plans ``row_number() == 1`` as a group limit, so each group keeps one running
    candidate per partition before the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last() for c in order_desc])
    rn = rank_col or "_ws_rn"
    out = df.withColumn(rn, F.row_number().over(w)).where(F.col(rn) == 1)
    return out if rank_col else out.drop(rn)


def max_by_struct(order: Sequence[str | Column], value_cols: Sequence[str]) -> Column:
    """An aggregate returning the struct of ``value_cols`` from the row with the greatest order.

    ``max`` over a struct compares fields left to right, so this is an arg-max that runs as a
    partial + final hash aggregate (no sort, no per-group buffering).
    """
    fields = [F.col(c) if isinstance(c, str) else c for c in order]
    names = [f"_o{i}" for i in range(len(fields))]
    packed = F.struct(*[f.alias(n) for f, n in zip(fields, names)], *[F.col(c) for c in value_cols])
    return F.max(packed)
