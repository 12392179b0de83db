"""Integrity checks and reconciliations over a built warehouse."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warestar.operators.publish import mark_complete, version_path
from warestar.operators.quality import check_foreign_key, check_primary_key, reconcile_columns
from warestar.plans.warehouse import ORDER_KEY, Warehouse, build, fact_rows, keyed_lines
from warestar.session import stored
from warestar.sources.tables import read_table

# Published tables and their primary keys; order_returns is checked though not published.
PRIMARY_KEYS: dict[str, str] = {
    "dim_people": "region_id",
    "dim_products": "product_id",
    "dim_customers": "customer_id",
    "dim_customer_details": "customer_details_id",
    "dim_orders": "order_id",
    "order_returns": "return_id",
    "fact_order_sales": "order_sales_id",
}

# The nine declared references: (child table, child column, parent table, parent column).
FOREIGN_KEYS: list[tuple[str, str, str, str]] = [
    ("dim_customer_details", "customer_id", "dim_customers", "customer_id"),
    ("dim_customer_details", "region_id", "dim_people", "region_id"),
    ("dim_orders", "customer_id", "dim_customers", "customer_id"),
    ("dim_orders", "customer_details_id", "dim_customer_details", "customer_details_id"),
    ("dim_orders", "product_id", "dim_products", "product_id"),
    ("dim_orders", "region_id", "dim_people", "region_id"),
    ("fact_order_sales", "order_id", "dim_orders", "order_id"),
    ("fact_order_sales", "product_id", "dim_products", "product_id"),
    ("fact_order_sales", "region_id", "dim_people", "region_id"),
]


def warehouse_tables(wh: Warehouse, names: list[str] | None = None) -> dict[str, DataFrame]:
    """The tables of a build under their warehouse names (all seven, or just ``names``).

    Tables are built on demand: numbering the order returns or the fact runs jobs, so a
    check that does not read a table does not pay for it.
    """
    makers = {
        "dim_people": lambda: wh.dim_people,
        "dim_products": lambda: wh.dim_products,
        "dim_customers": wh.dim_customers,
        "dim_customer_details": lambda: wh.dim_customer_details,
        "dim_orders": wh.orders_with_return_flag,
        "order_returns": wh.order_returns,
        "fact_order_sales": wh.fact_order_sales,
    }
    return {name: makers[name]() for name in (names or list(makers))}


def referenced_columns() -> dict[str, list[str]]:
    """The columns of each table that take part in a reference, as child or as parent."""
    ends = {(child, col) for child, col, _, _ in FOREIGN_KEYS} | {(parent, col) for _, _, parent, col in FOREIGN_KEYS}
    return {table: sorted(c for t, c in ends if t == table) for table in sorted({t for t, _ in ends})}


def primary_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    checks = [check_primary_key(tables[t], t, k) for t, k in PRIMARY_KEYS.items() if t in tables]
    return reduce(DataFrame.unionByName, checks)


def foreign_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Orphans of the references; ``tables`` must hold all tables that take part in one."""
    checks = [
        check_foreign_key(tables[child], child, col, tables[parent], pcol)
        for child, col, parent, pcol in FOREIGN_KEYS
    ]
    return reduce(DataFrame.unionByName, checks)


def publish_checked(
    spark: SparkSession,
    root: str,
    version: str,
    paths: dict[str, str | list[str]],
    accept_violations: bool = False,
    based_on: str | None = None,
) -> tuple[DataFrame, bool]:
    """Check the keys of a written version and make it the visible one if they hold.

    The violating rows are written beside the tables as ``_violations_pk`` and
    ``_violations_fk``. With ``accept_violations`` a version with violations is published all
    the same, for sources whose faults are known. References are checked once all tables
    that they name are there. ``based_on`` names the version that this one changes, which must
    still be the newest. Returns the violations per table and whether readers see the version.
    """
    tables = {t: spark.read.parquet(*([p] if isinstance(p, str) else p)) for t, p in paths.items()}
    base = version_path(root, version)
    found = []
    if any(t in tables for t in PRIMARY_KEYS):
        primary_key_violations(tables).write.parquet(f"{base}/_violations_pk")
        found.append(spark.read.parquet(f"{base}/_violations_pk").select("table_name"))
    if all(t in tables for t in referenced_columns()):
        foreign_key_violations(tables).write.parquet(f"{base}/_violations_fk")
        found.append(spark.read.parquet(f"{base}/_violations_fk").select(F.col("child_table").alias("table_name")))
    per_table = reduce(DataFrame.unionByName, found).groupBy("table_name").agg(F.count(F.lit(1)).alias("key_violations"))
    visible = accept_violations or per_table.isEmpty()
    if visible:
        mark_complete(spark, root, version, paths, based_on)
    return per_table, visible


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null or repeated primary keys in the seven built tables."""
    return primary_key_violations(warehouse_tables(build(spark, data_dir, with_customers=True, shared=True)))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orphan values of the nine declared foreign keys."""
    wh = build(spark, data_dir, with_customers=True, shared=True)
    columns = referenced_columns()
    # No reference names a fact row, so the fact stays without numbers.
    tables = warehouse_tables(wh, [t for t in columns if t != "fact_order_sales"]) | {"fact_order_sales": wh.fact_rows()}
    # Tables are read several times, as child and as parent. Only the customers are not read from stored rows.
    tables["dim_customers"] = stored(tables["dim_customers"].select(*columns["dim_customers"]), "keys")
    return foreign_key_violations(tables)


def reconcile_return_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order's folded flag against the return rows it came from, 'YES' when equal."""
    wh = build(spark, data_dir, shared=True)
    orders = wh.orders_with_return_flag().select("order_id", "is_returned")
    returns = wh.order_returns()
    pairs = reconcile_columns(orders, returns, "order_id", "returned", "is_returned", "flag_match")
    return pairs.select("order_id", "return_id", "returned", "is_returned", "flag_match")


def migration_sales_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and total sales of the staged lines, the order-line view and the fact, in one row."""
    wide = stored(build(spark, data_dir).order_lines_wide, "order-lines")
    staged = read_table(spark, data_dir, "order_export").select(F.lit("staged").alias("src"), "sales")
    lines = wide.select(F.lit("line").alias("src"), "sales")
    fact = fact_rows(keyed_lines(wide)).select(F.lit("fact").alias("src"), "sales")
    stacked = staged.unionByName(lines).unionByName(fact)

    def rows(src: str):
        return F.count(F.when(F.col("src") == src, F.lit(1))).alias(f"{src}_rows")

    def sales(src: str):
        return F.sum(F.when(F.col("src") == src, F.col("sales"))).alias(f"{src}_sales")

    return stacked.agg(rows("staged"), sales("staged"), rows("line"), sales("line"), rows("fact"), sales("fact"))


def order_key_null_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-line view rows with a null order-key part, per key column."""
    lines = build(spark, data_dir).order_lines
    aggs = []
    for c in ORDER_KEY:
        aggs.append(F.count(F.when(F.col(c).isNull(), F.lit(1))).alias(f"{c}__rows"))
        aggs.append(F.sum(F.when(F.col(c).isNull(), F.col("sales"))).alias(f"{c}__sales"))
    one_row = lines.agg(*aggs)
    parts = F.array(
        *[
            F.struct(
                F.lit(c).alias("key_column"),
                F.col(f"{c}__rows").alias("null_rows"),
                F.col(f"{c}__sales").alias("null_sales"),
            )
            for c in ORDER_KEY
        ]
    )
    return one_row.select(F.explode(parts).alias("p")).select("p.*")


def orders_sharing_order_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order keys into which two or more source orders fall (their flags and sales merge)."""
    lines = build(spark, data_dir).order_lines
    per_key = lines.groupBy(*ORDER_KEY).agg(
        F.countDistinct("order_id").alias("source_orders"),
        F.min("order_id").alias("min_order_id"),
        F.max("order_id").alias("max_order_id"),
    )
    return per_key.where(F.col("source_orders") >= 2)


def customers_missing_last_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer-dimension rows still without a last name after splitting and fixes."""
    customers = build(spark, data_dir, with_customers=True).dim_customers()
    return customers.where(F.col("last_name").isNull()).select("customer_id", "first_name", "gender", "segment")


def star_sales_by_category_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales, profit and fact rows per product category and region, read from the built star.

    The fact is joined to the product dimension on its product ID and to the region
    dimension on its region ID (left joins, so fact rows without a product or region keep a
    null group). Compared with the same figures on the staged lines, this shows what the
    migration's merges and doublings do to the dashboard's totals.
    """
    wh = build(spark, data_dir)
    fact = wh.fact_rows()
    # An ID can stand for several products; its first row in column order gives the category.
    first = F.min(F.struct("category", "subcategory", "product_name"))
    products = wh.dim_products.groupBy(F.col("product_id").alias("_pid")).agg(first.alias("_p")).select("_pid", "_p.category")
    regions = wh.dim_people.select(F.col("region_id").alias("_rid"), "region")
    joined = (
        fact.join(products, F.col("product_id") == F.col("_pid"), "left")
        .join(regions, F.col("region_id") == F.col("_rid"), "left")
    )
    return joined.groupBy("category", "region").agg(
        F.sum("sales").alias("total_sales"),
        F.sum("profit").alias("total_profit"),
        F.count(F.lit(1)).alias("fact_rows"),
    )


def migration_sales_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged and fact rows and sales per people-sheet region, with the difference.

    Staged lines take the region whose name equals theirs exactly (null when none); fact rows
    take the region of their region ID. The difference per region shows where the build's
    merges (identical lines, null order-key parts) and doublings (shared addresses, a region
    with two managers) land.
    """
    wh = build(spark, data_dir)
    people = wh.dim_people
    names = people.select("region").distinct().select(F.col("region").alias("_name"))
    staged = read_table(spark, data_dir, "order_export").select("region", "sales")
    staged = staged.join(names, F.col("region") == F.col("_name"), "left").select(
        F.col("_name").alias("region"), F.lit("staged").alias("src"), "sales"
    )
    fact = wh.fact_rows().join(people.select("region_id", "region"), "region_id", "left").select(
        "region", F.lit("fact").alias("src"), "sales"
    )
    stacked = staged.unionByName(fact)
    per_region = stacked.groupBy("region").agg(
        F.count(F.when(F.col("src") == "staged", F.lit(1))).alias("staged_rows"),
        F.sum(F.when(F.col("src") == "staged", F.col("sales"))).alias("staged_sales"),
        F.count(F.when(F.col("src") == "fact", F.lit(1))).alias("fact_rows"),
        F.sum(F.when(F.col("src") == "fact", F.col("sales"))).alias("fact_sales"),
    )
    return per_region.withColumn("sales_difference", F.col("fact_sales") - F.col("staged_sales"))
