"""Monthly sales totals kept current while order lines arrive, late and repeated lines included."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

TOTAL_COLUMNS = ["month_start", "total_sales", "total_profit", "line_count"]


def monthly_totals(lines: DataFrame) -> DataFrame:
    """Sales, profit and distinct lines per order month; works on a stream or a batch.

    On a stream, de-duplication by row ID keeps every seen ID in the state store (a re-sent
    line can come at any time, so no watermark can expire it), and the monthly aggregate is
    updated for late lines whatever their order date.
    """
    once = lines.select("row_id", "order_date", "sales", "profit").dropDuplicates(["row_id"])
    return once.groupBy(F.trunc("order_date", "month").alias("month_start")).agg(
        F.sum("sales").alias("total_sales"),
        F.sum("profit").alias("total_profit"),
        F.count(F.lit(1)).alias("line_count"),
    )


COMMIT_LOG = "_commits"
COMMIT_SCHEMA = T.StructType([T.StructField("batch_id", T.LongType()), T.StructField("attempt", T.StringType())])


def start_monthly_totals(
    lines: DataFrame, output_path: str, checkpoint_path: str, available_now: bool = False
) -> StreamingQuery:
    """Write the full monthly table after every micro-batch into a fresh attempt folder.

    The table has one row per month, so rewriting it is cheap. After the folder is written,
    (batch_id, attempt) is appended to a commit log; readers take the committed attempt of the
    highest batch. A batch replayed after a restart writes a new attempt and commits it, and
    nothing already written is changed or removed.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        attempt = uuid.uuid4().hex
        batch.where(F.col("month_start").isNotNull()).coalesce(1).write.parquet(f"{output_path}/attempt={attempt}")
        spark = batch.sparkSession
        spark.createDataFrame([(batch_id, attempt)], COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(
            f"{output_path}/{COMMIT_LOG}"
        )

    writer = (
        monthly_totals(lines)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(write_batch)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_monthly_totals(spark: SparkSession, output_path: str) -> DataFrame:
    """The totals of the latest committed micro-batch."""
    commits = spark.read.schema(COMMIT_SCHEMA).parquet(f"{output_path}/{COMMIT_LOG}")
    latest = commits.orderBy(F.col("batch_id").desc(), F.col("attempt").desc()).limit(1).select("attempt")
    # Folders starting with an underscore (the commit log) are not read as data.
    written = spark.read.parquet(output_path)
    return written.join(latest, "attempt", "left_semi").select(*TOTAL_COLUMNS)


# The batch result the stream converges to, as plain SQL over the staged order lines.
MONTHLY_TOTALS_SQL = """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month_start, sum(sales) AS total_sales,
       sum(profit) AS total_profit, count(*) AS line_count
FROM (SELECT DISTINCT * FROM order_export) WHERE order_date IS NOT NULL GROUP BY 1
"""
