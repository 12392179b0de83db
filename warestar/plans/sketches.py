"""Cheap estimates at scale: distinct counts, quantiles, heavy hitters and a repeatable sample.

All of them aggregate in one pass with partial (map-side) aggregation: HyperLogLog++ sketches
for distinct counts, Greenwald-Khanna summaries for quantiles, and exact partial counts for
heavy hitters (whose output is small by construction).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warestar.operators.dedupe import unique_lines
from warestar.sources.tables import read_table

# Relative standard deviation of the HyperLogLog++ sketches (about 1%).
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10000


def approx_customers_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct customers per region as exported."""
    lines = read_table(spark, data_dir, "order_export")
    return lines.groupBy("region").agg(
        F.approx_count_distinct("customer_id", DISTINCT_RSD).cast("double").alias("est_customers")
    )


def approx_distinct_products_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct product IDs sold per month."""
    lines = read_table(spark, data_dir, "order_export").where(F.col("product_id").isNotNull())
    return (
        lines.groupBy(F.trunc("order_date", "month").alias("month_start"))
        .agg(F.approx_count_distinct("product_id", DISTINCT_RSD).cast("double").alias("est_products"))
        .where(F.col("month_start").isNotNull())
    )


def approx_sales_quantiles_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line sales per category."""
    lines = unique_lines(read_table(spark, data_dir, "order_export"), ["category", "sales"]).where(
        F.col("sales").isNotNull()
    )
    q = F.percentile_approx(F.col("sales").cast("double"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = lines.groupBy("category").agg(F.count(F.lit(1)).alias("line_count"), q.alias("q"))
    return agg.select(
        "category", "line_count",
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"),
    )


def heavy_hitter_products(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    """Products on at least ``min_share`` of all order lines, with their share.

    Counting per product with partial aggregation is exact and collapses a hot product on
    each partition before the shuffle; the line total is a scalar subquery, not a join.
    """
    lines = unique_lines(read_table(spark, data_dir, "order_export"), ["product_id"])
    total = lines.agg(F.count(F.lit(1))).scalar()
    per_product = lines.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    share = F.col("n").cast("double") / total.cast("double")
    return per_product.select("product_id", share.alias("est_share")).where(F.col("est_share") >= min_share)


def hash_uniform(col: str, seed: int) -> F.Column:
    """A repeatable uniform number in [0, 1) from a column value and a seed."""
    bits = F.xxhash64(F.col(col), F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1))
    return bits.cast("double") / F.lit(float(1 << 53))


def sample_lines(order_export: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Each line kept with probability ``fraction``, decided by a hash of its row ID.

    The decision depends only on (row_id, seed), so it is the same in every region, on every
    run and whatever the partitioning; copies of a line are decided together, and only the
    sampled lines are de-duplicated.
    """
    picked = order_export.where(hash_uniform("row_id", seed) < F.lit(fraction))
    return picked.select("row_id", "region", "order_id", "sales").distinct()


def stratified_line_sample(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A repeatable one-percent sample of order lines within every region."""
    return sample_lines(read_table(spark, data_dir, "order_export"), fraction, seed)
