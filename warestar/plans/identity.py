"""Product identities: product IDs and names linked through shared IDs or shared names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warestar.operators.components import bipartite_components
from warestar.sources.tables import read_table


def product_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product ID with its identity group (smallest ID of the component) and group sizes."""
    lines = read_table(spark, data_dir, "order_export").select("product_id", "product_name")
    edges = lines.where(F.col("product_id").isNotNull() & F.col("product_name").isNotNull()).distinct()
    ids = lines.where(F.col("product_id").isNotNull()).select("product_id").distinct()
    id_labels, name_labels = bipartite_components(edges, "product_id", "product_name", left_nodes=ids)
    id_counts = id_labels.groupBy("label").agg(F.count(F.lit(1)).alias("id_count"))
    name_counts = name_labels.groupBy("label").agg(F.count(F.lit(1)).alias("name_count"))
    grouped = id_labels.join(id_counts, "label").join(name_counts, "label", "left")
    return grouped.select(
        F.col("node").alias("product_id"),
        F.col("label").alias("group_id"),
        "id_count",
        F.coalesce("name_count", F.lit(0).cast("bigint")).alias("name_count"),
    )
