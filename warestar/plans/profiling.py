"""Data-quality profiling of the staged exports: the conflicts that make the build lose,
merge or double rows, reported before (or instead of) failing the build.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warestar.functions.text import ORDER_WIDTHS
from warestar.plans.warehouse import latest_patches
from warestar.session import scratch_path
from warestar.sources.tables import ORDER_EXPORT, read_table, table_reader


def product_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product IDs carrying more than one (category, subcategory, name) description."""
    lines = read_table(spark, data_dir, "order_export").where(F.col("product_id").isNotNull())
    tuples = lines.groupBy("product_id", "category", "subcategory", "product_name").agg(
        F.count(F.lit(1)).alias("_n")
    )
    per_id = tuples.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("tuple_count"),
        F.countDistinct("product_name").alias("name_count"),
        F.sum("_n").alias("line_count"),
    )
    return per_id.where(F.col("tuple_count") >= 2)


def product_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product names listed under more than one product ID."""
    lines = read_table(spark, data_dir, "order_export").where(
        F.col("product_id").isNotNull() & F.col("product_name").isNotNull()
    )
    pairs = lines.select("product_name", "product_id").distinct()
    per_name = pairs.groupBy("product_name").agg(
        F.count(F.lit(1)).alias("id_count"),
        F.min("product_id").alias("min_product_id"),
        F.max("product_id").alias("max_product_id"),
    )
    return per_name.where(F.col("id_count") >= 2)


def customer_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer IDs exported with more than one name or segment (null counts as a value)."""
    lines = read_table(spark, data_dir, "order_export")
    pairs = lines.select("customer_id", "customer_name", "segment").distinct()
    # count(DISTINCT ...) skips nulls; counting distinct (value, is-null) pairs keeps them.
    name_key = F.struct(F.col("customer_name"))
    segment_key = F.struct(F.col("segment"))
    per_customer = pairs.groupBy("customer_id").agg(
        F.countDistinct(name_key).alias("name_count"), F.countDistinct(segment_key).alias("segment_count")
    )
    return per_customer.where((F.col("name_count") >= 2) | (F.col("segment_count") >= 2))


def address_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(customer, postal code) pairs mapping to several addresses; they double lines in the build."""
    lines = read_table(spark, data_dir, "order_export").where(
        F.col("customer_id").isNotNull() & F.col("postal_code").isNotNull()
    )
    tuples = lines.groupBy("customer_id", "postal_code", "country", "city", "state", "region").agg(
        F.count(F.lit(1)).alias("_n")
    )
    per_pair = tuples.groupBy("customer_id", "postal_code").agg(
        F.count(F.lit(1)).alias("address_count"), F.sum("_n").alias("line_count")
    )
    return per_pair.where(F.col("address_count") >= 2)


def label_file_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers listed more than once in the label file, with their distinct labels."""
    labels = read_table(spark, data_dir, "name_labels")
    per_customer = labels.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.countDistinct("gender_label").alias("label_count"),
        F.array_join(F.array_sort(F.collect_set("gender_label")), ",").alias("labels"),
    )
    return per_customer.where(F.col("row_count") >= 2)


def unlabeled_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers of the order lines with no label row; they drop out of the customer dimension."""
    read = table_reader(spark, data_dir)
    per_customer = read("order_export").groupBy("customer_id").agg(F.count(F.lit(1)).alias("line_count"))
    labelled = read("name_labels").select("customer_id")
    return per_customer.join(labelled, "customer_id", "left_anti")


def unmatched_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region spellings of the order lines that match no region of the people sheet."""
    read = table_reader(spark, data_dir)
    per_region = read("order_export").groupBy("region").agg(F.count(F.lit(1)).alias("line_count"))
    known = read("region_managers").select("region").distinct()
    return per_region.join(known, per_region["region"] == known["region"], "left_anti")


def returns_without_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returned order IDs that match no exported order line."""
    read = table_reader(spark, data_dir)
    returns = read("return_export").where(F.col("order_id").isNotNull())
    per_order = returns.groupBy("order_id").agg(F.count(F.lit(1)).alias("return_rows"))
    orders = read("order_export").select("order_id").distinct()
    return per_order.join(orders, "order_id", "left_anti")


def case_variant_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer and product IDs that differ only in letter case."""
    lines = read_table(spark, data_dir, "order_export")

    def variants(kind: str, col: str) -> DataFrame:
        per_id = lines.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
        folded = per_id.groupBy(F.lower(col).alias("folded_id")).agg(
            F.count(F.lit(1)).alias("variant_count"), F.sum("_n").alias("line_count")
        )
        return folded.where(F.col("variant_count") >= 2).select(
            F.lit(kind).alias("id_kind"), "folded_id", "variant_count", "line_count"
        )

    return variants("customer", "customer_id").unionByName(variants("product", "product_id"))


def repeated_export_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row IDs exported more than once, and whether the copies are identical.

    Only the lines of repeated IDs are compared as a whole.
    """
    lines = read_table(spark, data_dir, "order_export")
    repeated = lines.groupBy(F.col("row_id").alias("_id")).agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")
    whole_row = F.struct(*[F.col(f.name) for f in ORDER_EXPORT.fields])
    copies = lines.join(repeated, F.col("row_id").eqNullSafe(F.col("_id")))
    per_id = copies.groupBy("row_id", "copies").agg(F.countDistinct(F.struct(whole_row.alias("r"))).alias("_versions"))
    return per_id.select("row_id", "copies", (F.col("_versions") == 1).alias("identical"))


def ship_date_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose ship date is missing or earlier than the order date."""
    lines = read_table(spark, data_dir, "order_export").where(
        F.col("ship_date").isNull() | (F.col("ship_date") < F.col("order_date"))
    )
    # Rows repeated under one row ID are identical, so distinct rows are one per row ID.
    return lines.select(
        "row_id", "order_id", "order_date", "ship_date", F.datediff("ship_date", "order_date").alias("days")
    ).distinct()


def conform_order_export(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Every order value longer than its declared width, one row per (row_id, column).

    These are the rejects of the staging load, written as a table of their own under ``root``
    (a fresh folder under the checkpoint folder when not given) and returned from there.
    """
    lines = read_table(spark, data_dir, "order_export")
    checks = F.array(
        *[
            F.when(F.char_length(c) > limit, F.struct(F.lit(c).alias("column_name"), F.char_length(c).alias("char_length")))
            for c, limit in ORDER_WIDTHS.items()
        ]
    )
    exploded = lines.select("row_id", F.explode(F.filter(checks, lambda x: x.isNotNull())).alias("v"))
    target = f"{(root or scratch_path(spark, 'staging')).rstrip('/')}/order_rejects-{uuid.uuid4().hex}"
    exploded.select("row_id", "v.column_name", "v.char_length").distinct().write.parquet(target)
    return spark.read.parquet(target)


def latest_customer_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The winning manual name fix per customer, and whether the customer is known."""
    read = table_reader(spark, data_dir)
    winners = latest_patches(read("customer_patches"))
    known = read("order_export").select("customer_id").distinct().withColumn("known", F.lit(True))
    joined = winners.join(known, "customer_id", "left")
    return joined.select(
        "customer_id", "patch_id", "first_name", "last_name", "patch_count",
        F.coalesce("known", F.lit(False)).alias("known"),
    )

