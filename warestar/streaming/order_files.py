"""Load order CSV files as they land, with the same rows and rejects as the batch load.

Each micro-batch parses the lines of the files that arrived in it (a file arrives whole), so
a file's header is in the same batch as its lines. Output is committed through an append-only
file log: a batch writes its typed rows and rejects into a fresh attempt folder, then appends
(file_name, attempt) rows to the log. Readers only see attempts named in the log. A file name
already in the log adds nothing, which also makes a replayed batch after a restart a no-op.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from warestar.sources.export_csv import classify_lines, rejected_lines, typed_rows

FILE_LOG = "_file_log"
FILE_LOG_SCHEMA = T.StructType([T.StructField("file_name", T.StringType()), T.StructField("attempt", T.StringType())])


def _loaded_files(spark: SparkSession, output_path: str) -> DataFrame:
    try:
        return spark.read.schema(FILE_LOG_SCHEMA).parquet(f"{output_path}/{FILE_LOG}")
    except AnalysisException as error:
        # Any other error must stop the load: without the log it would take all files again.
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], FILE_LOG_SCHEMA)


def load_batch(batch: DataFrame, output_path: str) -> None:
    """Parse one micro-batch of export lines and commit its new files."""
    spark = batch.sparkSession
    loaded = _loaded_files(spark, output_path).select("file_name")
    fresh = batch.join(loaded, "file_name", "left_anti").dropDuplicates(["file_name", "line_no"])
    attempt = uuid.uuid4().hex
    classified = classify_lines(fresh)
    orders = typed_rows(classified, "orders")
    orders.write.parquet(f"{output_path}/orders/attempt={attempt}")
    rejected_lines(classified).write.parquet(f"{output_path}/rejects/attempt={attempt}")
    files = fresh.select("file_name").distinct().withColumn("attempt", F.lit(attempt))
    files.coalesce(1).write.mode("append").parquet(f"{output_path}/{FILE_LOG}")


def start_order_files(
    export_lines: DataFrame, output_path: str, checkpoint_path: str, available_now: bool = False
) -> StreamingQuery:
    writer = (
        export_lines.writeStream.option("checkpointLocation", checkpoint_path)
        .foreachBatch(lambda batch, _batch_id: load_batch(batch, output_path))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _committed(spark: SparkSession, output_path: str, table: str) -> DataFrame:
    attempts = _loaded_files(spark, output_path).select("attempt").distinct()
    try:
        rows = spark.read.parquet(f"{output_path}/{table}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return rows.join(attempts, "attempt", "left_semi").drop("attempt")


def read_loaded_orders(spark: SparkSession, output_path: str) -> DataFrame:
    """Typed order lines of every committed file."""
    return _committed(spark, output_path, "orders")


def read_quarantine(spark: SparkSession, output_path: str) -> DataFrame:
    """Rejected lines of every committed file, with the reason."""
    return _committed(spark, output_path, "rejects")
