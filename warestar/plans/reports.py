"""Sales reports for the dashboard: headline figures, performance tables and trends.

Every report counts each exported line once (lines re-exported under the same row ID are
exact copies), sums money as exact decimals, and treats an order as returned when its ID
appears on the returns sheet. Reports aggregate with partial (map-side) aggregation, so a
hot product or region collapses before the shuffle; only the small aggregated tables meet in
windows and self-joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from warestar.functions.money import safe_ratio, whole_percent
from warestar.operators.dedupe import unique_lines
from warestar.operators.sequence import sequence_key
from warestar.sources.tables import read_table, table_reader


def _lines(spark: SparkSession, data_dir: str, cols: list[str]) -> DataFrame:
    return unique_lines(read_table(spark, data_dir, "order_export"), cols)


def returned_orders(return_export: DataFrame) -> DataFrame:
    """Distinct order IDs named on the returns sheet, whatever the returned text."""
    return return_export.where(F.col("order_id").isNotNull()).select("order_id").distinct()


def with_return_flag(lines: DataFrame, return_export: DataFrame) -> DataFrame:
    flags = returned_orders(return_export).select(F.col("order_id").alias("_ret_order"), F.lit(True).alias("_ret"))
    joined = lines.join(flags, F.col("order_id") == F.col("_ret_order"), "left")
    return joined.withColumn("is_returned", F.coalesce(F.col("_ret"), F.lit(False))).drop("_ret_order", "_ret")


def _money_sums() -> list[Column]:
    return [F.sum("sales").alias("total_sales"), F.sum("profit").alias("total_profit")]


def _margin() -> Column:
    return safe_ratio(F.col("total_profit"), F.col("total_sales")).alias("margin")


def _return_rate() -> Column:
    returned = F.countDistinct(F.when(F.col("is_returned"), F.col("order_id")))
    return safe_ratio(returned, F.countDistinct("order_id")).alias("return_rate")


def _growth_pct(current: Column, previous: Column) -> Column:
    return F.when(previous != 0, (current - previous).cast("double") / previous.cast("double") * F.lit(100.0))


# ----------------------------------------------------------------------------- headline


def sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total sales, profit, quantity, lines, orders, margin and order return rate."""
    read = table_reader(spark, data_dir)
    lines = with_return_flag(
        _lines(spark, data_dir, ["order_id", "sales", "profit", "quantity"]), read("return_export")
    )
    agg = lines.agg(
        *_money_sums(),
        F.sum("quantity").alias("total_quantity"),
        F.count(F.lit(1)).alias("line_count"),
        F.countDistinct("order_id").alias("order_count"),
        _return_rate(),
    )
    return agg.select(
        "total_sales", "total_profit", "total_quantity", "line_count", "order_count", _margin(), "return_rate"
    )


def sales_summary_by_region_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The headline figures per region (as exported) and order year."""
    read = table_reader(spark, data_dir)
    lines = with_return_flag(
        _lines(spark, data_dir, ["order_id", "order_date", "region", "sales", "profit", "quantity"]),
        read("return_export"),
    )
    agg = lines.groupBy("region", F.year("order_date").alias("order_year")).agg(
        *_money_sums(),
        F.sum("quantity").alias("total_quantity"),
        F.countDistinct("order_id").alias("order_count"),
        _return_rate(),
    )
    return agg.select(
        "region", "order_year", "total_sales", "total_profit", "total_quantity", "order_count", _margin(), "return_rate"
    )


# ----------------------------------------------------------------------------- performance


def product_performance(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    """The ``top_n`` best-selling product IDs (a distributed top-k, not a global sort)."""
    lines = _lines(spark, data_dir, ["product_id", "sales", "profit", "quantity"]).where(
        F.col("product_id").isNotNull()
    )
    per_product = lines.groupBy("product_id").agg(*_money_sums(), F.sum("quantity").alias("total_quantity"))
    order = [F.col("total_sales").desc_nulls_last(), F.col("product_id").asc()]
    top = per_product.orderBy(*order).limit(top_n)
    ranked = top.withColumn("sales_rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("sales_rank", "product_id", "total_sales", "total_profit", "total_quantity")


def top_customers(spark: SparkSession, data_dir: str, top_n: int = 20) -> DataFrame:
    """The ``top_n`` customers by total sales, with profit and order count."""
    lines = _lines(spark, data_dir, ["customer_id", "order_id", "sales", "profit"])
    per_customer = lines.groupBy("customer_id").agg(*_money_sums(), F.countDistinct("order_id").alias("order_count"))
    order = [F.col("total_sales").desc_nulls_last(), F.col("customer_id").asc_nulls_last()]
    top = per_customer.orderBy(*order).limit(top_n)
    ranked = top.withColumn("sales_rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("sales_rank", "customer_id", "total_sales", "total_profit", "order_count")


def category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales, profit, quantity, lines and margin per category and subcategory."""
    lines = _lines(spark, data_dir, ["category", "subcategory", "sales", "profit", "quantity"])
    agg = lines.groupBy("category", "subcategory").agg(
        *_money_sums(), F.sum("quantity").alias("total_quantity"), F.count(F.lit(1)).alias("line_count")
    )
    return agg.select("category", "subcategory", "total_sales", "total_profit", "total_quantity", "line_count", _margin())


def segment_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales, profit, customers, orders and margin per customer segment."""
    lines = _lines(spark, data_dir, ["segment", "customer_id", "order_id", "sales", "profit"])
    agg = lines.groupBy("segment").agg(
        *_money_sums(),
        F.countDistinct("customer_id").alias("customer_count"),
        F.countDistinct("order_id").alias("order_count"),
    )
    return agg.select("segment", "total_sales", "total_profit", "customer_count", "order_count", _margin())


def region_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales, profit, orders and return rate per region, ranked best first."""
    read = table_reader(spark, data_dir)
    lines = with_return_flag(_lines(spark, data_dir, ["region", "order_id", "sales", "profit"]), read("return_export"))
    agg = lines.groupBy("region").agg(*_money_sums(), F.countDistinct("order_id").alias("order_count"), _return_rate())
    rank = Window.orderBy(F.col("total_sales").desc_nulls_last(), F.col("region").asc_nulls_last())
    return agg.select(
        "region", "total_sales", "total_profit", "order_count", "return_rate",
        F.row_number().over(rank).alias("sales_rank"),
    )


def manager_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales and profit per regional manager through the region they manage."""
    read = table_reader(spark, data_dir)
    lines = _lines(spark, data_dir, ["region", "sales", "profit"])
    per_region = lines.groupBy("region").agg(*_money_sums(), F.count(F.lit(1)).alias("line_count"))
    managers = read("region_managers").select("regional_manager", "region").distinct()
    joined = managers.join(per_region, "region", "left")
    zero = F.lit(0).cast("decimal(29,4)")
    unmatched = F.col("line_count").isNull()
    return joined.select(
        "regional_manager",
        "region",
        F.when(unmatched, zero).otherwise(F.col("total_sales")).alias("total_sales"),
        F.when(unmatched, zero).otherwise(F.col("total_profit")).alias("total_profit"),
        F.coalesce("line_count", F.lit(0).cast("bigint")).alias("line_count"),
    )


def loss_making_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product IDs whose total profit is negative, with sales, lines and mean discount."""
    lines = _lines(spark, data_dir, ["product_id", "sales", "profit", "discount"]).where(F.col("product_id").isNotNull())
    agg = lines.groupBy("product_id").agg(
        *_money_sums(),
        F.count(F.lit(1)).alias("line_count"),
        F.avg(F.col("discount").cast("double")).alias("avg_discount"),
    )
    return agg.where(F.col("total_profit") < 0).select(
        "product_id", "total_sales", "total_profit", "line_count", "avg_discount"
    )


def sales_by_state_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales, profit, customers and lines per (state, city)."""
    lines = _lines(spark, data_dir, ["state", "city", "customer_id", "sales", "profit"])
    return lines.groupBy("state", "city").agg(
        *_money_sums(),
        F.countDistinct("customer_id").alias("customer_count"),
        F.count(F.lit(1)).alias("line_count"),
    )


def discount_band_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profit and margin per whole-percent discount."""
    lines = _lines(spark, data_dir, ["discount", "sales", "profit"])
    agg = lines.groupBy(whole_percent(F.col("discount")).alias("discount_pct")).agg(
        F.count(F.lit(1)).alias("line_count"), *_money_sums()
    )
    return agg.select("discount_pct", "line_count", "total_sales", "total_profit", _margin())


def return_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of lines that belong to returned orders, per category."""
    read = table_reader(spark, data_dir)
    lines = with_return_flag(_lines(spark, data_dir, ["order_id", "category", "sales"]), read("return_export"))
    agg = lines.groupBy("category").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count(F.when(F.col("is_returned"), F.lit(1))).alias("returned_lines"),
        F.sum(F.when(F.col("is_returned"), F.col("sales"))).alias("_returned_sales"),
    )
    return agg.select(
        "category",
        "line_count",
        "returned_lines",
        (F.col("returned_lines").cast("double") / F.col("line_count").cast("double")).alias("return_rate"),
        F.when(F.col("returned_lines") == 0, F.lit(0).cast("decimal(29,4)"))
        .otherwise(F.col("_returned_sales"))
        .alias("returned_sales"),
    )


def ship_delay_by_mode(spark: SparkSession, data_dir: str, late_after_days: int = 7) -> DataFrame:
    """Days from order to shipment per ship mode; late means more than ``late_after_days``."""
    lines = _lines(spark, data_dir, ["ship_mode", "order_date", "ship_date"]).where(
        F.col("order_date").isNotNull() & F.col("ship_date").isNotNull()
    )
    delay = F.datediff("ship_date", "order_date")
    lines = lines.withColumn("delay", delay)
    return lines.groupBy("ship_mode").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.avg(F.col("delay").cast("double")).alias("avg_delay"),
        F.min("delay").alias("min_delay"),
        F.max("delay").alias("max_delay"),
        F.avg(F.when(F.col("delay") > late_after_days, 1.0).otherwise(0.0)).alias("late_share"),
    )


def customer_order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last order date, orders, lines, sales and profit per customer."""
    lines = _lines(spark, data_dir, ["customer_id", "order_id", "order_date", "sales", "profit"])
    return lines.groupBy("customer_id").agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.countDistinct("order_id").alias("order_count"),
        F.count(F.lit(1)).alias("line_count"),
        *_money_sums(),
    )


# ----------------------------------------------------------------------------- trends


def _monthly(lines: DataFrame) -> DataFrame:
    return lines.groupBy(F.trunc("order_date", "month").alias("month_start")).agg(*_money_sums())


def sales_trend_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales and profit per month with the change from the previous calendar month."""
    monthly = _monthly(_lines(spark, data_dir, ["order_date", "sales", "profit"])).where(
        F.col("month_start").isNotNull()
    )
    # One row per month is left here, so a single ordered window is small.
    before = Window.orderBy("month_start")
    follows = F.add_months(F.lag("month_start").over(before), 1) == F.col("month_start")
    joined = monthly.withColumn("prev_sales", F.when(follows, F.lag("total_sales").over(before)))
    return joined.select(
        "month_start", "total_sales", "total_profit", "prev_sales",
        (F.col("total_sales") - F.col("prev_sales")).alias("sales_change"),
    )


def sales_trend_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales, profit and orders per year with growth over the previous calendar year."""
    lines = _lines(spark, data_dir, ["order_date", "order_id", "sales", "profit"])
    yearly = (
        lines.groupBy(F.year("order_date").alias("order_year"))
        .agg(*_money_sums(), F.countDistinct("order_id").alias("order_count"))
        .where(F.col("order_year").isNotNull())
    )
    before = Window.orderBy("order_year")
    follows = F.lag("order_year").over(before) + 1 == F.col("order_year")
    joined = yearly.withColumn("prev_sales", F.when(follows, F.lag("total_sales").over(before)))
    return joined.select(
        "order_year", "total_sales", "total_profit", "order_count", "prev_sales",
        _growth_pct(F.col("total_sales"), F.col("prev_sales")).alias("growth_pct"),
    )


def running_sales_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales with the running total inside each calendar year."""
    lines = _lines(spark, data_dir, ["order_date", "sales"]).where(F.col("order_date").isNotNull())
    monthly = lines.groupBy(
        F.year("order_date").alias("order_year"), F.month("order_date").alias("order_month")
    ).agg(F.sum("sales").alias("total_sales"))
    ytd = Window.partitionBy("order_year").orderBy("order_month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.select("order_year", "order_month", "total_sales", F.sum("total_sales").over(ytd).alias("ytd_sales"))


def category_yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per category and year with growth over the same category's previous year."""
    lines = _lines(spark, data_dir, ["category", "order_date", "sales"])
    yearly = lines.groupBy("category", F.year("order_date").alias("order_year")).agg(
        F.sum("sales").alias("total_sales")
    )
    before = Window.partitionBy("category").orderBy("order_year")
    follows = F.lag("order_year").over(before) + 1 == F.col("order_year")
    joined = yearly.withColumn("prev_sales", F.when(follows, F.lag("total_sales").over(before)))
    return joined.select(
        "category", "order_year", "total_sales", "prev_sales",
        _growth_pct(F.col("total_sales"), F.col("prev_sales")).alias("growth_pct"),
    )


def new_customers_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose first order falls in each month, and the running total."""
    orders = read_table(spark, data_dir, "order_export").select("customer_id", "order_date")
    first = orders.groupBy("customer_id").agg(F.min("order_date").alias("first_order"))
    monthly = (
        first.where(F.col("first_order").isNotNull())
        .groupBy(F.trunc("first_order", "month").alias("month_start"))
        .agg(F.count(F.lit(1)).alias("new_customers"))
    )
    running = Window.orderBy("month_start").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.select("month_start", "new_customers", F.sum("new_customers").over(running).alias("total_customers"))


# ----------------------------------------------------------------------------- generic forms


def order_line_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines (each row ID once) with the return flag, ready for the generic reports."""
    read = table_reader(spark, data_dir)
    return with_return_flag(unique_lines(read("order_export"), [f for f in read("order_export").columns]), read("return_export"))


def summarize(lines: DataFrame, by: list[str] | None = None, where: Column | None = None) -> DataFrame:
    """Sales, profit, quantity, lines, orders, margin and return rate, optionally per ``by``
    columns and under a filter (for example ``F.col("region") == "West"``).

    ``lines`` are order lines with each row ID once and an ``is_returned`` flag, as given by
    :func:`order_line_facts`, or by :func:`warestar.plans.dashboard.sheet_lines` from the warehouse.
    """
    rows = lines.where(where) if where is not None else lines
    grouped = rows.groupBy(*(by or []))
    agg = grouped.agg(
        *_money_sums(),
        F.sum("quantity").alias("total_quantity"),
        F.count(F.lit(1)).alias("line_count"),
        F.countDistinct("order_id").alias("order_count"),
        _return_rate(),
    )
    return agg.select(*(by or []), "total_sales", "total_profit", "total_quantity", "line_count", "order_count", _margin(), "return_rate")


def sales_performance(lines: DataFrame, by: list[str], top_n: int | None = None) -> DataFrame:
    """The summary per ``by`` group, best-selling first; ``top_n`` keeps the first n groups."""
    summary = summarize(lines, by)
    order = [F.col("total_sales").desc_nulls_last(), *[F.col(c).asc_nulls_last() for c in by]]
    if top_n is None:
        return sequence_key(summary, order, "sales_rank", 1)
    top = summary.orderBy(*order).limit(top_n)
    return top.withColumn("sales_rank", F.row_number().over(Window.orderBy(*order)))


def sales_trend(lines: DataFrame, grain: str = "month", by: list[str] | None = None) -> DataFrame:
    """Sales and profit per period (``month`` or ``year``) with the change from the previous
    calendar period of the same group."""
    if grain not in ("month", "year"):
        raise ValueError("grain must be 'month' or 'year'")
    period = F.trunc("order_date", grain).alias("period_start")
    keys = by or []
    per = lines.where(F.col("order_date").isNotNull()).groupBy(*keys, period).agg(*_money_sums())
    step = 1 if grain == "month" else 12
    prev = per.select(
        *[F.col(c).alias(f"_p_{c}") for c in keys],
        F.add_months("period_start", step).alias("_p_period"),
        F.col("total_sales").alias("prev_sales"),
    )
    cond = F.col("period_start") == F.col("_p_period")
    for c in keys:
        cond = cond & F.col(c).eqNullSafe(F.col(f"_p_{c}"))
    joined = per.join(prev, cond, "left")
    return joined.select(
        *keys, "period_start", "total_sales", "total_profit", "prev_sales",
        (F.col("total_sales") - F.col("prev_sales")).alias("sales_change"),
        _growth_pct(F.col("total_sales"), F.col("prev_sales")).alias("growth_pct"),
    )
