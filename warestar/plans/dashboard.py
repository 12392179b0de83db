"""The finished warehouse as its dashboard reads it: one wide sheet, and every total it can filter to.

Both jobs start from the six warehouse tables, either those of a published version, which needs
none of the staged inputs, or freshly built ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warestar.functions.keys import guid_key, packed_text, unpacked_text
from warestar.functions.money import safe_ratio
from warestar.operators.publish import read_published
from warestar.plans.checks import warehouse_tables
from warestar.plans.migrate import PUBLISHED
from warestar.plans.warehouse import ORDER_COLUMNS, ORDER_KEY, build

SHEET = [
    "order_sales_id", "order_id", "order_date", "ship_date", "ship_mode", "is_returned", "customer_id", "first_name",
    "last_name", "gender", "segment", "country", "city", "state", "postal_code", "region", "regional_manager",
    "product_id", "category", "subcategory", "product_name", "sales", "quantity", "discount_rate_pct", "profit",
]
# What each dimension adds to the sheet, by the key that leads to it. The order comes first: it
# holds the keys of its customer and address.
LOOKUPS = {
    "dim_orders": ("order_id", ORDER_COLUMNS),
    "dim_people": ("region_id", ["region", "regional_manager"]),
    "dim_products": ("product_id", ["category", "subcategory", "product_name"]),
    "dim_customer_details": ("customer_details_id", ["country", "city", "state", "postal_code"]),
    "dim_customers": ("customer_id", ["first_name", "last_name", "gender", "segment"]),
}
# Dimensions in which an ID can stand for several rows.
REPEATED = {"dim_customers", "dim_products"}
FILTERS = ["order_year", "region", "category", "segment"]


def located_customers(details: DataFrame, customers: DataFrame) -> DataFrame:
    """Each address with its customer's values, and each customer without an address.

    An order with an address finds both by ``_address``, any other its customer by ``_customer``, so
    the sheet's rows move once for the two dimensions.
    """
    named = customers.withColumnRenamed("customer_id", "_customer").where("_customer is not null")
    at_address = details.withColumnRenamed("customer_details_id", "_address").where("_address is not null")
    at_address = at_address.join(named, F.col("customer_id") == F.col("_customer"), "left").drop("customer_id", "region_id")
    return at_address.withColumn("_customer", F.lit(None).cast("string")).unionByName(named, allowMissingColumns=True)


def sales_sheet(tables: dict[str, DataFrame], columns: Sequence[str] = SHEET) -> DataFrame:
    """One row per fact row with the values of its dimensions; missing ones are null.

    Only dimensions that give one of ``columns`` are joined. A fact that comes with the columns of
    its orders needs neither these nor an order ID, which is hashed from them. Of repeated customer
    and product IDs the first row counts, by all columns with nulls first, so no fact row is doubled.
    """
    fact = tables["fact_order_sales"]
    # GUIDs hardly compress, so they travel as bytes or not at all.
    packed = "order_id" in fact.columns
    sheet = fact.withColumn("order_id", packed_text(F.col("order_id"))) if packed else fact
    dims = {}
    for name, (key, values) in LOOKUPS.items():
        if name == "dim_orders" and packed:
            dims[name] = tables[name].select(packed_text(F.col(key)).alias(key), *values)
        elif name != "dim_orders" and set(values) & set(columns):
            rows = tables[name]
            if name in REPEATED:
                rows = rows.groupBy(key).agg(F.min(F.struct(*values)).alias("first")).select(key, "first.*")
            dims[name] = rows
    located = None
    if {"dim_customers", "dim_customer_details"} <= set(dims):
        located = located_customers(dims.pop("dim_customer_details"), dims.pop("dim_customers"))
    for name, rows in dims.items():
        key, values = LOOKUPS[name]
        sheet = sheet.join(rows.select(F.col(key).alias("_key"), *values), F.col(key) == F.col("_key"), "left").drop("_key")
    if located is not None:
        customer = F.when(F.col("customer_details_id").isNull(), F.col("customer_id"))
        same = F.col("customer_details_id").eqNullSafe(F.col("_address")) & customer.eqNullSafe(F.col("_customer"))
        sheet = sheet.join(located, same, "left")
    order_id = unpacked_text(F.col("order_id")) if packed else guid_key(ORDER_KEY)
    return sheet.withColumn("order_id", order_id).select(*columns)


def sheet_lines(sheet: DataFrame) -> DataFrame:
    """The sheet as order lines for the generic reports: summaries, rankings and trends of the warehouse."""
    return sheet.withColumn("is_returned", F.coalesce(F.col("is_returned") != "No", F.lit(False)))


def sales_cube(sheet: DataFrame) -> DataFrame:
    """Totals for every subset of order year, region, category and segment.

    An order has one product, customer and address, so it lies in one cell of the four columns.
    Rows are added up per order, where the sheet has them together by customer, and then per cell;
    only the few cells are combined into subsets, and their order counts can be added like sales.
    """
    rows = sheet.withColumn("order_year", F.year("order_date"))
    orders = rows.groupBy("customer_id", *FILTERS, "order_id").agg(
        F.sum("sales").alias("sales"), F.sum("profit").alias("profit"), F.sum("quantity").alias("quantity"), F.max("is_returned").alias("is_returned")
    )
    cells = orders.groupBy(*FILTERS).agg(
        F.sum("sales").alias("sales"),
        F.sum("profit").alias("profit"),
        F.sum("quantity").alias("quantity"),
        F.count("order_id").alias("orders"),
        F.count(F.when(F.col("is_returned") != "No", F.col("order_id"))).alias("returned"),
    )
    totals = cells.cube(*FILTERS).agg(
        F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in FILTERS]).alias("grouped_by"),
        F.sum("sales").cast("decimal(29,4)").alias("total_sales"),
        F.sum("profit").cast("decimal(29,4)").alias("total_profit"),
        F.sum("quantity").alias("total_quantity"),
        F.sum("orders").alias("order_count"),
        F.sum("returned").alias("returned_orders"),
    )
    margin = safe_ratio(F.col("total_profit"), F.col("total_sales")).alias("margin")
    return totals.select("grouped_by", *FILTERS, "total_sales", "total_profit", "total_quantity", "order_count", "returned_orders", margin)


def _sheet(spark: SparkSession, data_dir: str | None, root: str | None, columns: Sequence[str]) -> DataFrame:
    if root is not None:
        return sales_sheet({t: read_published(spark, root, t) for t in PUBLISHED}, columns)
    wh = build(spark, data_dir, with_customers=True, shared=True)
    # The build holds each fact row beside its order, so the two are not joined again.
    dimensions = warehouse_tables(wh, [name for name in LOOKUPS if name != "dim_orders"])
    return sales_sheet(dimensions | {"fact_order_sales": wh.fact_with_orders()}, columns)


def dashboard_sales_sheet(spark: SparkSession, data_dir: str | None, root: str | None = None) -> DataFrame:
    """The wide sales sheet of the version published under ``root``, or of the tables staged in ``data_dir``."""
    return _sheet(spark, data_dir, root, SHEET)


def warehouse_sales_cube(spark: SparkSession, data_dir: str | None, root: str | None = None) -> DataFrame:
    """All totals the dashboard can filter to, from the version under ``root`` or the tables in ``data_dir``."""
    columns = ["customer_id", "order_id", "order_date", "is_returned", "region", "category", "segment", "sales", "quantity", "profit"]
    return sales_cube(_sheet(spark, data_dir, root, columns))
