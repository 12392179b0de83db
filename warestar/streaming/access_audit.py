"""Judge change requests as they are logged, with the same verdicts as the batch audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from warestar.plans.access import judge_requests

AUDIT_COLUMNS = ["request_id", "user_name", "table_name", "privilege", "allowed"]


def audit_stream(requests: DataFrame, privileges: DataFrame) -> DataFrame:
    """Verdicts for a stream of request rows against static resolved privileges.

    The rights table is small and static, so this is a stream-static left join: every
    logged row, late or repeated, gets exactly one verdict.
    """
    return judge_requests(requests.select("request_id", "user_name", "table_name", "privilege"), privileges).select(
        *AUDIT_COLUMNS
    )


def start_audit(
    requests: DataFrame, privileges: DataFrame, output_path: str, checkpoint_path: str, available_now: bool = False
) -> StreamingQuery:
    """Append verdicts to a Parquet audit table with Spark's exactly-once file sink."""
    writer = (
        audit_stream(requests, privileges)
        .writeStream.format("parquet")
        .option("path", output_path)
        .option("checkpointLocation", checkpoint_path)
        .outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_audit(spark: SparkSession, output_path: str) -> DataFrame:
    """The audit table; the file sink's log makes uncommitted files invisible."""
    return spark.read.parquet(output_path).select(*AUDIT_COLUMNS)
