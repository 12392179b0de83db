"""Declared schemas of the staged inputs and a typed Parquet reader.

Every job reads its inputs through :func:`read_table`, so Parquet column pruning and filter
pushdown apply: a report that needs three of the 21 order columns reads only those three.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Order lines as exported from the sales sheet, in sheet order.
ORDER_EXPORT = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("ship_date", T.DateType()),
        T.StructField("ship_mode", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("segment", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("postal_code", T.IntegerType()),
        T.StructField("region", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("subcategory", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("sales", T.DecimalType(19, 4)),
        T.StructField("quantity", T.ShortType()),
        T.StructField("discount", T.DecimalType(19, 4)),
        T.StructField("profit", T.DecimalType(19, 4)),
    ]
)

RETURN_EXPORT = T.StructType(
    [T.StructField("returned", T.StringType()), T.StructField("order_id", T.StringType())]
)

REGION_MANAGERS = T.StructType(
    [T.StructField("regional_manager", T.StringType()), T.StructField("region", T.StringType())]
)

NAME_LABELS = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("gender_label", T.StringType()),
    ]
)

CUSTOMER_PATCHES = T.StructType(
    [
        T.StructField("patch_id", T.LongType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("patched_at", T.TimestampType()),
    ]
)

EXPORT_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

CHANGE_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("privilege", T.StringType()),
        T.StructField("record_key", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("new_value", T.StringType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "order_export": ORDER_EXPORT,
    "return_export": RETURN_EXPORT,
    "region_managers": REGION_MANAGERS,
    "name_labels": NAME_LABELS,
    "customer_patches": CUSTOMER_PATCHES,
    "export_lines": EXPORT_LINES,
    "change_requests": CHANGE_REQUESTS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one staged table; tables with a declared schema are read with it."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def table_reader(spark: SparkSession, data_dir: str):
    """A one-argument reader bound to ``data_dir``: ``table_reader(spark, d)("orders")``."""

    def read(name: str) -> DataFrame:
        return read_table(spark, data_dir, name)

    return read
