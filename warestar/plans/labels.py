"""Customer name labels derived from a name-frequency table.

A label guessed from a first name is an estimate, not a fact about the person; these jobs
exist to rebuild and check the label file that the customer dimension reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from warestar.functions.text import split_name
from warestar.sources.tables import read_table, table_reader

UNKNOWN = "Unknown"


def name_label_totals(name_counts: DataFrame) -> DataFrame:
    """(first_name, gender_label, total) summed over birth years."""
    return name_counts.groupBy("first_name", "gender_label").agg(F.sum("n").alias("total"))


def most_frequent_label(name_counts: DataFrame) -> DataFrame:
    """(first_name, label): the label with the largest total, 'Unknown' when two share it."""
    totals = name_label_totals(name_counts)
    per_name = Window.partitionBy("first_name")
    ranked = totals.withColumn("_best", F.max("total").over(per_name))
    best = ranked.where(F.col("total") == F.col("_best")).groupBy("first_name").agg(
        F.count(F.lit(1)).alias("_winners"), F.first("gender_label").alias("_label")
    )
    return best.select(
        "first_name", F.when(F.col("_winners") == 1, F.col("_label")).otherwise(F.lit(UNKNOWN)).alias("label")
    )


def customer_names(order_export: DataFrame) -> DataFrame:
    customers = order_export.where(F.col("customer_name").isNotNull()).select("customer_id", "customer_name").distinct()
    first, last = split_name(F.col("customer_name"))
    return customers.select("customer_id", first.alias("first_name"), last.alias("last_name"))


def label_customers(order_export: DataFrame, name_counts: DataFrame) -> DataFrame:
    labels = most_frequent_label(name_counts)
    joined = customer_names(order_export).join(labels, "first_name", "left")
    return joined.select(
        "customer_id", "first_name", "last_name", F.coalesce("label", F.lit(UNKNOWN)).alias("gender_label")
    )


def label_by_first_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer label file rebuilt from the name-frequency table."""
    read = table_reader(spark, data_dir)
    return label_customers(read("order_export"), read("name_counts"))


def gender_label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulation of delivered labels against labels derived from name frequencies."""
    delivered = read_table(spark, data_dir, "name_labels").select(
        "customer_id", F.col("gender_label").alias("file_label")
    )
    derived = label_by_first_name(spark, data_dir).select("customer_id", F.col("gender_label").alias("derived_label"))
    pairs = delivered.join(derived, "customer_id", "inner")
    return pairs.groupBy("file_label", "derived_label").agg(F.count(F.lit(1)).alias("pair_count"))


def gender_label_model(spark: SparkSession, data_dir: str, prior_weight: float = 1.0) -> DataFrame:
    """Label every customer first name, including names the frequency table lacks.

    Known names use their own totals; unknown names back off to the totals of names sharing
    their last three, two or one letters (lower-cased), then to the overall share. Estimates
    are smoothed towards the backed-off share with ``prior_weight`` pseudo-counts, which never
    flips the label of a known name whose two totals differ.
    """
    read = table_reader(spark, data_dir)
    totals = name_label_totals(read("name_counts"))
    female = F.when(F.col("gender_label") == "Female", F.col("total")).otherwise(F.lit(0))
    per_name = totals.groupBy("first_name").agg(
        F.sum(female).cast("double").alias("f"), F.sum("total").cast("double").alias("t")
    )
    overall = per_name.agg((F.sum("f") / F.sum("t")).alias("p")).scalar()

    def suffix_model(k: int) -> DataFrame:
        key = F.right(F.lower("first_name"), F.lit(k))
        return per_name.groupBy(key.alias(f"_s{k}")).agg(
            F.sum("f").alias(f"_f{k}"), F.sum("t").alias(f"_t{k}")
        )

    names = customer_names(read("order_export")).select("first_name").distinct()
    scored = names.join(per_name, "first_name", "left")
    prior = overall
    for k in (1, 2, 3):
        key = F.right(F.lower("first_name"), F.lit(k))
        scored = scored.withColumn(f"_s{k}", key).join(suffix_model(k), f"_s{k}", "left")
        prior = (F.coalesce(F.col(f"_f{k}"), F.lit(0.0)) + F.lit(prior_weight) * prior) / (
            F.coalesce(F.col(f"_t{k}"), F.lit(0.0)) + F.lit(prior_weight)
        )
    p_female = (F.coalesce("f", F.lit(0.0)) + F.lit(prior_weight) * prior) / (
        F.coalesce("t", F.lit(0.0)) + F.lit(prior_weight)
    )
    out = scored.select("first_name", p_female.alias("p_female"))
    return out.select(
        "first_name",
        F.when(F.col("p_female") > 0.5, F.lit("Female")).otherwise(F.lit("Male")).alias("predicted_label"),
        "p_female",
    )
