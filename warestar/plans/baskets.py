"""Products that are ordered together, and how much more often than chance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warestar.sources.tables import read_table

#: Products of an order that are paired in one place; larger orders are cut into parts.
PART_PRODUCTS = 256


def product_pairs(baskets: DataFrame, part_products: int = PART_PRODUCTS) -> DataFrame:
    """``(product_a, product_b)`` for each two products of an order in distinct ``baskets(order_id, product_id)``.

    An order of many products is cut into parts by a hash of the product. Each two parts (and each
    part with itself) meet under a key of their own, so the pairs of one order spread over many
    tasks. A product travels once per part of its order.
    """
    sizes = baskets.groupBy("order_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > part_products)
    parts = sizes.select("order_id", F.ceil(F.col("n") / part_products).cast("int").alias("parts"))
    placed = baskets.join(parts, "order_id", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    placed = placed.withColumn("part", F.pmod(F.hash("product_id"), F.col("parts")))
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")
    spread = placed.select("order_id", "product_id", "part", other)
    meeting = spread.select("order_id", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "product_id", "part")
    a, b = (meeting.withColumnsRenamed({"product_id": f"product_{x}", "part": f"part_{x}"}) for x in "ab")
    # Products of the same part also meet beside every other part, but count only in their own place.
    own = (F.col("low") == F.col("high")) | (F.col("part_a") != F.col("part_b"))
    return a.join(b, ["order_id", "low", "high"]).where((F.col("product_a") < F.col("product_b")) & own).select("product_a", "product_b")


def pair_lift(order_export: DataFrame, part_products: int = PART_PRODUCTS) -> DataFrame:
    """``(product_a, product_b, order_count, lift)`` for every two products that an order holds together."""
    baskets = order_export.where("order_id is not null and product_id is not null").select("order_id", "product_id").distinct()
    orders = order_export.agg(F.countDistinct("order_id")).first()[0]
    holding = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    pairs = product_pairs(baskets, part_products).groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("order_count"))
    for x in "ab":
        pairs = pairs.join(holding.select(F.col("product_id").alias(f"product_{x}"), F.col("n").alias(f"n_{x}")), f"product_{x}")
    lift = F.col("order_count").cast("double") * F.lit(orders) / (F.col("n_a").cast("double") * F.col("n_b"))
    return pairs.select("product_a", "product_b", "order_count", lift.alias("lift"))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of products ordered together, with its number of orders and lift."""
    return pair_lift(read_table(spark, data_dir, "order_export"))
