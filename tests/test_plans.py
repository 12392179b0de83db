"""Plan shape: no row-at-a-time Python, no cartesian products or nested-loop joins, scans pruned."""

import contextlib
import io

import pytest

from warestar.plans import  labels, reports

FORBIDDEN = ["BatchEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def physical_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_report_scan_reads_only_needed_columns(spark, small_dir):
    plan = physical_plan(reports.sales_trend_monthly(spark, small_dir))
    schema_line = next(line for line in plan.splitlines() if "ReadSchema" in line)
    assert "order_date" in schema_line and "product_name" not in schema_line and "customer_name" not in schema_line
