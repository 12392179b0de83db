"""Streams give the batch results, also when stopped and restarted between deliveries."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from table_compare import norm_rows
from warestar.plans import access
from warestar.session import scratch_path
from warestar.sources.tables import CHANGE_REQUESTS, ORDER_EXPORT, read_table
from warestar.streaming.access_audit import read_audit, start_audit
from warestar.streaming.monthly_sales import monthly_totals, read_monthly_totals, start_monthly_totals
from warestar.streaming.order_files import load_batch


def run_in_two_deliveries(spark, df, schema, split_col, start, base):
    """Deliver half the rows, run to completion, deliver the rest (plus a repeat), run again."""
    first = df.where(F.xxhash64(split_col) % 2 == 0)
    second = df.where(F.xxhash64(split_col) % 2 != 0)
    first.repartition(3, split_col).write.parquet(f"{base}/landing/a")
    source = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true")
    start(source.parquet(f"{base}/landing"), f"{base}/out", f"{base}/ckpt", True).awaitTermination()
    second.repartition(3, split_col).write.parquet(f"{base}/landing/b")
    first.limit(50).write.parquet(f"{base}/landing/c")
    start(source.parquet(f"{base}/landing"), f"{base}/out", f"{base}/ckpt", True).awaitTermination()
    return spark.read.parquet(f"{base}/landing/c").count()


def test_monthly_totals_stream_equals_batch(spark, small_dir):
    lines = read_table(spark, small_dir, "order_export")
    base = scratch_path(spark, "test-monthly")
    run_in_two_deliveries(spark, lines, ORDER_EXPORT, "row_id", start_monthly_totals, base)
    got = read_monthly_totals(spark, f"{base}/out")
    want = monthly_totals(lines).where(F.col("month_start").isNotNull())
    assert Counter(norm_rows(got.collect())) == Counter(norm_rows(want.collect()))


def test_audit_stream_equals_batch(spark, small_dir):
    requests = read_table(spark, small_dir, "change_requests")
    privileges = access.effective_privileges(spark, small_dir)
    base = scratch_path(spark, "test-audit")

    def start(source, out, ckpt, now):
        return start_audit(source, privileges, out, ckpt, now)

    resent = run_in_two_deliveries(spark, requests, CHANGE_REQUESTS, "request_id", start, base)
    got = read_audit(spark, f"{base}/out")
    want = access.audit_access(spark, small_dir)
    # The re-delivered rows are logged again, so they are judged again.
    repeat = Counter(norm_rows(got.collect())) - Counter(norm_rows(want.collect()))
    assert sum(repeat.values()) == resent > 0
    assert not (Counter(norm_rows(want.collect())) - Counter(norm_rows(got.collect())))


def test_unreadable_file_log_stops_the_load(spark, tmp_path):
    """A damaged log (made up for the test) is no sign that nothing was loaded."""
    log = tmp_path / "_file_log"
    log.mkdir()
    (log / "part-0.parquet").write_text("not a Parquet file")
    lines = spark.createDataFrame([(1, "b/orders_2017_01.csv", 1, "header")], "line_id long, file_name string, line_no int, line string")
    with pytest.raises(Exception):
        load_batch(lines, str(tmp_path))
    assert not (tmp_path / "orders").exists()
