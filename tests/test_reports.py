"""Sales reports against their plain-SQL statements."""

import pytest
from pyspark.sql import functions as F

from warestar.plans import reports as r
from warestar.plans import reports_sql as q

CASES = [
    (r.sales_summary, q.SALES_SUMMARY_SQL, False),
    (r.sales_summary_by_region_year, q.SALES_SUMMARY_BY_REGION_YEAR_SQL, False),
    (r.product_performance, q.PRODUCT_PERFORMANCE_SQL, True),
    (r.top_customers, q.TOP_CUSTOMERS_SQL, True),
    (r.category_performance, q.CATEGORY_PERFORMANCE_SQL, False),
    (r.segment_performance, q.SEGMENT_PERFORMANCE_SQL, False),
    (r.region_performance, q.REGION_PERFORMANCE_SQL, False),
    (r.manager_performance, q.MANAGER_PERFORMANCE_SQL, False),
    (r.loss_making_products, q.LOSS_MAKING_PRODUCTS_SQL, False),
    (r.sales_by_state_city, q.SALES_BY_STATE_CITY_SQL, False),
    (r.discount_band_profit, q.DISCOUNT_BAND_PROFIT_SQL, False),
    (r.return_rate_by_category, q.RETURN_RATE_BY_CATEGORY_SQL, False),
    (r.ship_delay_by_mode, q.SHIP_DELAY_BY_MODE_SQL, False),
    (r.customer_order_history, q.CUSTOMER_ORDER_HISTORY_SQL, False),
    (r.sales_trend_monthly, q.SALES_TREND_MONTHLY_SQL, False),
    (r.sales_trend_yearly, q.SALES_TREND_YEARLY_SQL, False),
    (r.running_sales_by_year, q.RUNNING_SALES_BY_YEAR_SQL, False),
    (r.category_yoy_growth, q.CATEGORY_YOY_GROWTH_SQL, False),
    (r.new_customers_per_month, q.NEW_CUSTOMERS_PER_MONTH_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_report_matches_sql(spark, small_dir, odd_dir, assert_matches_sql, job, sql, ordered, which):
    data_dir = small_dir if which == "small" else odd_dir
    assert_matches_sql(job(spark, data_dir), sql, data_dir, ordered=ordered)


def test_region_totals_add_up(spark, small_dir):
    total = r.sales_summary(spark, small_dir).first()["total_sales"]
    by_group = r.sales_summary_by_region_year(spark, small_dir).groupBy().sum("total_sales").first()[0]
    assert total == by_group


def test_generic_forms_agree_with_specific_reports(spark, small_dir):
    from collections import Counter

    from table_compare import norm_rows

    lines = r.order_line_facts(spark, small_dir)
    overall = r.summarize(lines).first()
    assert overall.total_sales == r.sales_summary(spark, small_dir).first().total_sales
    by_region = r.summarize(lines, ["region"]).select("region", "total_sales", "order_count", "return_rate")
    specific = r.region_performance(spark, small_dir).select("region", "total_sales", "order_count", "return_rate")
    assert Counter(norm_rows(by_region.collect())) == Counter(norm_rows(specific.collect()))
    west = r.summarize(lines, where=F.col("region") == "West").first()
    assert west.line_count == lines.where("region = 'West'").count()
    top = r.sales_performance(lines, ["product_id"], top_n=10).where("product_id is not null").select("product_id").collect()
    assert len(top) <= 10
    monthly = r.sales_trend(lines, "month").select("period_start", "total_sales", "prev_sales").collect()
    want = r.sales_trend_monthly(spark, small_dir).select("month_start", "total_sales", "prev_sales").collect()
    assert Counter(norm_rows(monthly)) == Counter(norm_rows(want))


def test_trends_read_the_lines_once(spark, small_dir):
    from warestar.plans import reports

    for job in (reports.sales_trend_monthly, reports.sales_trend_yearly, reports.category_yoy_growth):
        df = job(spark, small_dir)
        df.collect()
        assert df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0].count("FileScan parquet") == 1


def test_summary_of_no_rows(spark, small_dir):
    summary = r.summarize(r.order_line_facts(spark, small_dir), where=F.col("region") == "Nowhere").first()
    assert summary.line_count == 0 and summary.return_rate is None and summary.margin is None
