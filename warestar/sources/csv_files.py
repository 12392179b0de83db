"""Reading export CSV files from storage.

Two routes, with the same conversion and width rules as :mod:`warestar.sources.export_csv`:

* :func:`read_export_files` turns files into export-line rows (file_name, line_no, line), so
  the line-level parser gives exact line numbers, header handling per file and the reject
  report. A large file is read in splits by many tasks.
* :func:`csv_load` reads with Spark's CSV reader and a declared all-text schema, then converts
  and width-checks the fields. It reads the input once, at the cost of line numbers; rows the
  reader cannot split are rejected through the corrupt-record column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from warestar.session import scratch_path
from warestar.sources.export_csv import FILE_KINDS, convert

CORRUPT = "_corrupt_record"


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Files under ``path`` as (line_id, file_name, line_no, line) rows, one per physical line.

    A line feed ends a line, also inside quotes. However Spark cuts a file, a line's number is the
    number of lines in the splits before its own plus its place there. The lines are written once
    with their split, since a second read might cut the files elsewhere.
    """
    held = scratch_path(spark, "file-lines")
    spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("line"),
    ).write.parquet(held)
    lines = spark.read.parquet(held)
    # One row per split, of which Spark's driver holds a list anyway. A split lies in one task, so its places follow each other.
    splits = lines.groupBy("file_name", "split").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("file_name").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    starts = splits.select("file_name", "split", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift"))
    numbered = lines.join(F.broadcast(starts), ["file_name", "split"]).withColumn("line_no", F.col("place") + F.col("shift"))
    return numbered.select(F.xxhash64("file_name", "line_no").alias("line_id"), "file_name", "line_no", "line")


def text_schema(kind: str) -> T.StructType:
    fields = [T.StructField(f.name, T.StringType()) for f in FILE_KINDS[kind]]
    return T.StructType(fields + [T.StructField(CORRUPT, T.StringType())])


def conform(raw: DataFrame, kind: str) -> DataFrame:
    """Typed columns plus ``reject_reason`` ('field_count', 'bad_value', 'too_wide' or null)."""
    spec = FILE_KINDS[kind]
    values_ok = F.lit(True)
    widths_ok = F.lit(True)
    for f in spec:
        text = F.col(f.name)
        if f.kind != "string":
            values_ok = values_ok & (text.isNull() | convert(text, f).isNotNull())
        if f.width is not None:
            widths_ok = widths_ok & (text.isNull() | (F.char_length(text) <= f.width))
    reason = (
        F.when(F.col(CORRUPT).isNotNull(), F.lit("field_count"))
        .when(~values_ok, F.lit("bad_value"))
        .when(~widths_ok, F.lit("too_wide"))
    )
    return raw.select(*[convert(F.col(f.name), f).alias(f.name) for f in spec], CORRUPT, reason.alias("reject_reason"))


def csv_load(spark: SparkSession, path: str, kind: str) -> tuple[DataFrame, DataFrame]:
    """Load CSV files of one kind: returns (accepted typed rows, rejected raw rows with reason)."""
    raw = (
        spark.read.schema(text_schema(kind))
        .option("header", True)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT)
        .option("quote", '"')
        .option("escape", '"')
        .csv(path)
    )
    checked = conform(raw, kind).cache()
    accepted = checked.where(F.col("reject_reason").isNull()).drop(CORRUPT, "reject_reason")
    rejected = checked.where(F.col("reject_reason").isNotNull())
    return accepted, rejected
