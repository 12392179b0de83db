"""Late corrections: returns and customer name fixes that arrive after the warehouse was published.

Only the values that they change are worked out, and every one is listed with what it was before.
A correction's effect follows from all returns and fixes known so far, which the warehouse keeps,
and not from what the tables held last. So the order of arrival doesn't matter, and corrections
that arrive again change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warestar.operators.candidates import mark_candidates
from warestar.operators.publish import all_published_paths, new_version_id, newest_version, read_published, version_path
from warestar.operators.updates import patch_by_key, update_from_join
from warestar.plans.checks import publish_checked
from warestar.plans.migrate import publish_sources, staged_sources
from warestar.plans.warehouse import dim_products, keyed_lines, latest_patches, order_lines_wide, orders_with_return_flag, product_tuples
from warestar.session import scratch_path, stored

NAMES = ["first_name", "last_name"]


def changed_values(old: DataFrame, new: DataFrame, table_name: str, key: str, columns: list[str]) -> DataFrame:
    """A row per distinct value of ``columns`` that ``new(key, columns)`` replaces by another one.

    ``new`` has a row per key. Two nulls are the same value, and keys that ``old`` lacks change nothing.
    """
    after = new.select(F.col(key).alias("_key"), *[F.col(c).alias(f"_new_{c}") for c in columns])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("old_value"), F.col(f"_new_{c}").alias("new_value")) for c in columns])
    values = old.join(after, F.col(key) == F.col("_key")).select(F.lit(table_name).alias("table_name"), F.col(key).alias("record_key"), F.explode(pairs).alias("v"))
    return values.select("table_name", "record_key", "v.*").where(~F.col("old_value").eqNullSafe(F.col("new_value"))).distinct()


def return_flags(lines: DataFrame, returns: DataFrame, late: DataFrame, people: DataFrame, details: DataFrame) -> DataFrame:
    """``(order_id, is_returned)`` of the orders that a late return can touch.

    An order has one customer and date, so all lines of the customers and dates with a late return decide.
    A few others come along, whose flags stay what they are.
    """
    day = ["customer_id", "order_date"]
    touched = mark_candidates(lines, ["order_id"], late, "_touched").where("_touched").select(*day)
    theirs = stored(mark_candidates(lines, day, touched, "_touched").where("_touched").drop("_touched"), "touched-lines")
    products = dim_products(stored(product_tuples(lines), "exported-products"))
    wide = order_lines_wide(theirs, returns, people, products, details)
    return orders_with_return_flag(keyed_lines(wide)).select("order_id", "is_returned")


def apply_corrections(spark: SparkSession, root: str, returns: DataFrame, fixes: DataFrame, accept_violations: bool = True) -> DataFrame:
    """Fold late ``returns(order_id, returned)`` and name ``fixes`` into the warehouse under ``root``.

    The corrected order and customer dimensions are written as a new version, which keeps the
    folders of all other tables; without a change there is none. Returns of unknown orders and
    fixes for unknown customers are kept for later refreshes and change nothing now. Returns the
    changed values: table_name, record_key, column_name, old_value, new_value.
    """
    version, start = new_version_id(), newest_version(spark, root)
    base = version_path(root, version)
    tables = ["staged_returns", "staged_fixes", "staged_orders", "dim_people", "dim_customer_details", "dim_orders", "dim_customers"]
    current = {t: read_published(spark, root, t) for t in tables}

    late = {}
    for name, rows in (("staged_returns", returns), ("staged_fixes", fixes)):
        late[name] = rows.select(*current[name].columns).subtract(current[name]).checkpoint()
    all_returns, all_fixes = (current[name].unionByName(late[name]) for name in late)

    orders, customers = current["dim_orders"], current["dim_customers"]
    flags = return_flags(current["staged_orders"], all_returns, late["staged_returns"], current["dim_people"], current["dim_customer_details"])
    flags = stored(flags, "return-flags")
    flagged = mark_candidates(orders, ["order_id"], flags, "_flagged").where("_flagged")
    winners = latest_patches(all_fixes.join(late["staged_fixes"].select("customer_id").distinct(), "customer_id", "left_semi"))
    changes = {
        "dim_orders": changed_values(flagged, flags, "dim_orders", "order_id", ["is_returned"]).checkpoint(),
        "dim_customers": changed_values(customers, winners, "dim_customers", "customer_id", NAMES).checkpoint(),
    }
    written = {name: rows for name, rows in late.items() if not rows.isEmpty()}
    paths = all_published_paths(spark, root)
    for name, rows in written.items():
        rows.write.parquet(f"{base}/{name}")
        paths[name] = [*paths[name], f"{base}/{name}"]
    if not changes["dim_orders"].isEmpty():
        new_flags = changes["dim_orders"].select(F.col("record_key").alias("order_id"), F.col("new_value").alias("is_returned"))
        # Only orders that may have a new flag are brought together with it; the others are copied as they lie.
        marked = mark_candidates(orders, ["order_id"], new_flags, "_changed")
        corrected = update_from_join(marked.where("_changed"), "order_id", new_flags, "order_id", {"is_returned": "is_returned"})
        corrected = corrected.unionByName(marked.where("not _changed")).drop("_changed")
        corrected.write.option("compression", "zstd").parquet(f"{base}/dim_orders")
        paths["dim_orders"] = [f"{base}/dim_orders"]
    if not changes["dim_customers"].isEmpty():
        patch_by_key(customers, "customer_id", winners, NAMES).write.parquet(f"{base}/dim_customers")
        paths["dim_customers"] = [f"{base}/dim_customers"]
    if written:
        publish_checked(spark, root, version, paths, accept_violations, start)
    return changes["dim_orders"].unionByName(changes["dim_customers"])


def apply_late_corrections(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Publish the warehouse without returns and name fixes, then fold them all in.

    Returns every value of the order and customer dimensions that they change.
    """
    root = root or scratch_path(spark, "warehouse")
    sources = staged_sources(spark, data_dir)
    returns, fixes = sources["return_export"], sources["customer_patches"]
    publish_sources(spark, sources | {"return_export": returns.limit(0), "customer_patches": fixes.limit(0)}, root)
    return apply_corrections(spark, root, returns, fixes)
