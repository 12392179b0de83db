"""Customers as they were at any time: each name and segment with the dates on which it held."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from warestar.operators.dedupe import max_by_struct, unique_lines
from warestar.sources.tables import read_table

ATTRIBUTES = ["customer_name", "segment"]


def customer_versions(order_export: DataFrame) -> DataFrame:
    """A row per customer and unbroken run of order dates with the same name and segment.

    Of several lines on one date the one with the greatest row ID tells the name and segment.
    Columns: customer_id, valid_from, valid_to (null for the last version), customer_name, segment
    and total_sales. Lines are added up per customer and date first, so the windows hold at most a
    row per day and customer.
    """
    lines = unique_lines(order_export, ["customer_id", "order_date", *ATTRIBUTES, "sales"]).where("order_date is not null")
    days = lines.groupBy("customer_id", "order_date").agg(max_by_struct(["row_id"], ATTRIBUTES).alias("v"), F.sum("sales").alias("sales"))
    by_date = Window.partitionBy("customer_id").orderBy("order_date")
    now, before = F.struct("v.customer_name", "v.segment"), F.lag(F.struct("v.customer_name", "v.segment")).over(by_date)
    runs = days.withColumn("changed", F.when(now.eqNullSafe(before), 0).otherwise(1)).withColumn("version", F.sum("changed").over(by_date))
    versions = runs.groupBy("customer_id", "version").agg(
        F.min("order_date").alias("valid_from"), F.first("v").alias("v"), F.sum("sales").cast("decimal(29,4)").alias("total_sales")
    )
    following = F.lead("valid_from").over(Window.partitionBy("customer_id").orderBy("version"))
    return versions.select("customer_id", "valid_from", F.date_sub(following, 1).alias("valid_to"), "v.customer_name", "v.segment", "total_sales")


def customer_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer's names and segments with the dates they held and the sales made under them."""
    return customer_versions(read_table(spark, data_dir, "order_export"))
