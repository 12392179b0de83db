"""Row updates as DataFrame -> DataFrame functions.

Parquet tables take no UPDATE, so each in-place change of a warehouse table becomes a join
with the change rows and a ``when`` per changed column; the result is written as a new
version. Joins are left joins on the target's key, so unknown keys in the changes do nothing
and no target row is lost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def patch_by_key(df: DataFrame, key: str, patches: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Set ``columns`` from ``patches`` (one row per key) on matching keys, a null included."""
    renamed = patches.select(
        F.col(key).alias("_pk_key"), F.lit(True).alias("_pk_hit"), *[F.col(c).alias(f"_pk_{c}") for c in columns]
    )
    joined = df.join(renamed, F.col(key) == F.col("_pk_key"), "left")
    hit = F.col("_pk_hit").isNotNull()
    out = [F.when(hit, F.col(f"_pk_{c}")).otherwise(F.col(c)).alias(c) if c in columns else F.col(c) for c in df.columns]
    return joined.select(*out)


def fill_null(df: DataFrame, column: str, value) -> DataFrame:
    """Replace nulls of one column by a constant."""
    return df.withColumn(column, F.coalesce(F.col(column), F.lit(value)))


def update_from_join(df: DataFrame, key: str, source: DataFrame, source_key: str, columns: dict[str, str]) -> DataFrame:
    """Copy ``columns`` (target -> source column) from the matching source row.

    Unmatched rows keep their value; a matched null overwrites. ``source`` must have at most
    one row per key, as a key lookup does.
    """
    src = source.select(
        F.col(source_key).alias("_uj_key"), F.lit(True).alias("_uj_hit"),
        *[F.col(s).alias(f"_uj_{t}") for t, s in columns.items()],
    )
    joined = df.join(src, F.col(key) == F.col("_uj_key"), "left")
    hit = F.col("_uj_hit").isNotNull()
    out = [F.when(hit, F.col(f"_uj_{c}")).otherwise(F.col(c)).alias(c) if c in columns else F.col(c) for c in df.columns]
    return joined.select(*out)


def backfill_if_null(df: DataFrame, key: str, source: DataFrame, source_key: str, column: str, pick: Column | None = None) -> DataFrame:
    """Fill nulls of ``column`` from the source rows with the same key.

    Several source rows may match; ``pick`` chooses among them (the greatest value by default),
    computed as one partial aggregate per key before the join.
    """
    chosen = source.groupBy(F.col(source_key).alias("_bf_key")).agg((pick if pick is not None else F.max(column)).alias("_bf_value"))
    joined = df.join(chosen, F.col(key) == F.col("_bf_key"), "left")
    return joined.select(*[F.coalesce(F.col(c), F.col("_bf_value")).alias(c) if c == column else F.col(c) for c in df.columns])


def add_column(df: DataFrame, name: str, data_type: str) -> DataFrame:
    """Add a nullable column of the given type."""
    return df.withColumn(name, F.lit(None).cast(data_type))


def retype_column(df: DataFrame, name: str, data_type: str, nullable: bool = True) -> DataFrame:
    """Change a column's type; with ``nullable=False`` a row that would hold null fails the job."""
    value = F.col(name).cast(data_type)
    if not nullable:
        value = F.coalesce(value, F.raise_error(F.lit(f"{name} would hold null")).cast(data_type))
    return df.withColumn(name, value)
