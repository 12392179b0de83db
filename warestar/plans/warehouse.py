"""The flat-file to star-schema build.

Dependency order::

    region_managers ---------------------------> dim_people
    order_export ------------------------------> dim_products
    order_export + name_labels + patches ------> dim_customers
    order_export + dim_people -----------------> dim_customer_details
    order_export + return_export + dims -------> order_lines (view)
    order_lines -------------------------------> dim_orders, order_returns, fact_order_sales

The order dimension is keyed by a hash of the six-column order key, so its identifier can be
computed on the order lines themselves. The order returns, the folded return flag and the
fact therefore derive from the order lines with one aggregate each, instead of joining the
distinct order keys back to the lines on six columns. A build that needs several of them
stores one table, :func:`order_rows`, from which each can be read without another shuffle.

By default a null part in an order key never matches, as in a plain SQL join: such an order
keeps a single fact row with null measures and no return flag. ``null_safe=True`` treats two
nulls as equal instead, so every order keeps its own measures and return flag.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from warestar.functions.keys import guid_key, packed_text, unpacked_text
from warestar.functions.money import MONEY, round_money, whole_percent
from warestar.functions.text import split_name
from warestar.operators.dedupe import max_by_struct
from warestar.operators.free_ids import free_ids
from warestar.operators.sequence import sequence_key
from warestar.operators.updates import patch_by_key
from warestar.session import stored
from warestar.sources.tables import read_table, table_reader

ORDER_KEY = ["order_date", "ship_date", "ship_mode", "customer_id", "product_id", "customer_details_id"]

# What an order adds to its fact rows.
ORDER_COLUMNS = ["order_date", "ship_date", "ship_mode", "is_returned", "customer_id", "customer_details_id"]

ADDRESS = ["customer_id", "country", "city", "state", "postal_code", "region_id"]

ORDER_LINE_COLUMNS = [
    "order_id",
    "order_date",
    "ship_date",
    "ship_mode",
    "customer_id",
    "region_id",
    "product_id",
    "customer_details_id",
    "returned",
    "sales",
    "quantity",
    "discount",
    "profit",
]

PEOPLE_START = 101
CUSTOMER_DETAILS_START = 2000
RETURNS_START = 30001
FACT_START = 4000001
REPAIRED_ID_OFFSET = 1000000
# Orders are dealt out by the first digits of their GUID: 65,536 ranges of about equal size.
RANGE_DIGITS = 4
# Up to so many product IDs that differ from the exported ones are sent to every task (about 50 MB).
SENT_PRODUCT_IDS = 500_000
MEASURES = ["sales", "quantity", "discount_rate_pct", "profit"]


# ----------------------------------------------------------------------------- dimensions


def dim_people(region_managers: DataFrame) -> DataFrame:
    """One row per people-sheet row, numbered from 101 by (region, manager)."""
    rows = region_managers.select("region", "regional_manager")
    keyed = sequence_key(rows, ["region", "regional_manager"], "region_id", PEOPLE_START)
    return keyed.select("region_id", "region", "regional_manager")


def product_tuples(order_export: DataFrame) -> DataFrame:
    """Distinct (product_id, category, subcategory, product_name) with an ID and a name."""
    return (
        order_export.where(F.col("product_id").isNotNull() & F.col("product_name").isNotNull())
        .select("product_id", "category", "subcategory", "product_name")
        .distinct()
    )


def repaired_product_id(product_id: F.Column, id_rank: F.Column) -> F.Column:
    """Keep the ID on its first tuple; later tuples get the numeric suffix shifted by 1,000,000.

    The repaired ID is the first 7 characters followed by (last 8 characters as an integer +
    1000000); a suffix that is not an integer gives null.
    """
    suffix = F.right(product_id, F.lit(8)).try_cast("bigint")
    shifted = F.concat(product_id.substr(1, 7), (suffix + F.lit(REPAIRED_ID_OFFSET)).cast("string"))
    return F.when(id_rank == 1, product_id).otherwise(shifted)


def _asc(*cols: str) -> list[F.Column]:
    return [F.col(c).asc_nulls_first() for c in cols]


def rank_product_tuples(tuples: DataFrame) -> DataFrame:
    """Rank each tuple within its product ID and within its product name; add the repaired ID."""
    by_id = Window.partitionBy("product_id").orderBy(*_asc("product_name", "category", "subcategory"))
    by_name = Window.partitionBy("product_name").orderBy(*_asc("product_id", "category", "subcategory"))
    ranked = tuples.withColumn("id_rank", F.row_number().over(by_id)).withColumn(
        "name_rank", F.row_number().over(by_name)
    )
    return ranked.withColumn("repaired_id", repaired_product_id(F.col("product_id"), F.col("id_rank")))


def first_per_name(tuples: DataFrame) -> DataFrame:
    """The first tuple of each product name (by ID, category, subcategory, nulls first).

    ``row_number() == 1`` is planned as a group limit applied on each map task before the
    shuffle, so a name shared by a huge number of tuples sends one row per task, not all.
    """
    by_name = Window.partitionBy("product_name").orderBy(*_asc("product_id", "category", "subcategory"))
    return tuples.withColumn("_rn", F.row_number().over(by_name)).where(F.col("_rn") == 1).drop("_rn")


def named_products(order_export: DataFrame) -> DataFrame:
    """One row per product name, with its exported ID and ``id_rank``: 1 for the first tuple of that ID.

    Only two facts per tuple matter here: whether it is the first tuple of its product ID
    (ordered by name, category, subcategory) and whether it is the first of its product name
    (ordered by ID, category, subcategory); both are taken on all tuples before filtering.
    """
    tuples = product_tuples(order_export)
    first_of_id = tuples.groupBy(F.col("product_id").alias("_fk")).agg(
        F.min(F.struct("product_name", "category", "subcategory")).alias("_first")
    )
    kept = first_per_name(tuples).join(first_of_id, F.col("product_id") == F.col("_fk"), "inner")
    is_first = (
        F.col("product_name").eqNullSafe(F.col("_first.product_name"))
        & F.col("category").eqNullSafe(F.col("_first.category"))
        & F.col("subcategory").eqNullSafe(F.col("_first.subcategory"))
    )
    id_rank = F.when(is_first, F.lit(1)).otherwise(F.lit(2))
    return kept.select("product_id", "category", "subcategory", "product_name", id_rank.alias("id_rank"))


def dim_products(order_export: DataFrame) -> DataFrame:
    """One row per product name; repeated IDs repaired before the name filter."""
    repaired = repaired_product_id(F.col("product_id"), F.col("id_rank"))
    return named_products(order_export).select(repaired.alias("product_id"), "category", "subcategory", "product_name")


def uniquely_named_products(order_export: DataFrame) -> DataFrame:
    """The product dimension with an ID of its own for every product.

    The first product of an exported ID keeps it. Others get its first seven characters and free
    digits, where the offset rule can give an ID that is taken, or none.
    """
    products = named_products(order_export).withColumn("prefix", F.substring("product_id", 1, 7))
    new = free_ids(products.where("id_rank > 1"), "product_name", "prefix", order_export.select("product_id"))
    return products.join(new, "product_name", "left").select(
        F.coalesce("new_id", "product_id").alias("product_id"), F.col("product_id").alias("exported_id"), "category", "subcategory", "product_name"
    )


def latest_patches(customer_patches: DataFrame) -> DataFrame:
    """The winning manual fix per customer: greatest patched_at, then greatest patch_id."""
    best = max_by_struct(["patched_at", "patch_id"], ["patch_id", "first_name", "last_name"])
    return (
        customer_patches.groupBy("customer_id")
        .agg(best.alias("p"), F.count(F.lit(1)).alias("patch_count"))
        .select(
            "customer_id",
            F.col("p.patch_id").alias("patch_id"),
            F.col("p.first_name").alias("first_name"),
            F.col("p.last_name").alias("last_name"),
            "patch_count",
        )
    )


def dim_customers(order_export: DataFrame, name_labels: DataFrame, customer_patches: DataFrame) -> DataFrame:
    """Customers with split names, the label file's label, and the latest manual name fix.

    The inner join drops customers without a label row and repeats customers with several.
    """
    customers = order_export.select("customer_id", "customer_name", "segment").distinct()
    first, last = split_name(F.col("customer_name"))
    split = customers.select("customer_id", first.alias("first_name"), last.alias("last_name"), "segment")
    labels = name_labels.select("customer_id", F.col("gender_label").alias("gender"))
    labelled = split.join(labels, "customer_id", "inner").select(
        "customer_id", "first_name", "last_name", "gender", "segment"
    )
    fixes = latest_patches(customer_patches)
    return patch_by_key(labelled, "customer_id", fixes, ["first_name", "last_name"])


def customer_addresses(order_export: DataFrame, people: DataFrame) -> DataFrame:
    """Distinct customer addresses with the region replaced by its ID."""
    addresses = order_export.select("customer_id", "country", "city", "state", "postal_code", "region").distinct()
    return addresses.join(people.select("region", "region_id"), "region", "inner").select(*ADDRESS)


def dim_customer_details(order_export: DataFrame, people: DataFrame) -> DataFrame:
    """The customer addresses, numbered from 2000."""
    keyed = sequence_key(customer_addresses(order_export, people), ADDRESS, "customer_details_id", CUSTOMER_DETAILS_START)
    return keyed.select("customer_details_id", *ADDRESS)


# ----------------------------------------------------------------------------- order lines


def changed_product_ids(order_export: DataFrame, products: DataFrame) -> DataFrame:
    """Exported pairs of product ID and name whose product has another ID in the dimension."""
    pairs = order_export.where("product_name is not null").select("product_id", "product_name").distinct()
    ids = products.select(F.col("product_name").alias("_lk_name"), F.col("product_id").alias("_lk_product_id"))
    found = pairs.join(ids, F.col("product_name") == F.col("_lk_name"), "left")
    changed = found.where(~F.col("product_id").eqNullSafe(F.col("_lk_product_id")))
    changed = stored(changed.select(F.col("product_id").alias("_lk_exported"), F.col("product_name").alias("_lk_name"), "_lk_product_id"), "product-ids")
    return F.broadcast(changed) if changed.count() <= SENT_PRODUCT_IDS else changed


def linked_lines(order_export: DataFrame, return_export: DataFrame | None, changed: DataFrame, details: DataFrame) -> DataFrame:
    """All order lines with the keys that an order needs, and the region of the address.

    Three left lookups by exact equality: product by name, return flag by source order ID, address
    by (customer_id, postal_code). Most lines carry the ID that their product has in the dimension,
    so only the other IDs are looked up (``changed``, from :func:`changed_product_ids`). Addresses and returned orders are brought to the lines of
    their customer, so lines move once for both, and what is grouped by ``customer_part`` afterwards
    need not move them again. Without ``return_export`` no flag is looked up and ``returned`` is null.
    """
    part = F.hash("customer_id").alias("customer_part")
    lines = order_export.select(
        "order_id", "order_date", "ship_date", "ship_mode", "customer_id", "postal_code", "region",
        "product_id", "product_name", "sales", "quantity", "discount", "profit",
    )
    same_product = F.col("product_id").eqNullSafe(F.col("_lk_exported")) & (F.col("product_name") == F.col("_lk_name"))
    product_id = F.when(F.col("_lk_name").isNotNull(), F.col("_lk_product_id")).when(F.col("product_name").isNotNull(), F.col("product_id"))
    lines = (
        lines.join(changed, same_product, "left")
        .withColumn("product_id", product_id)
        .drop("product_name", "_lk_exported", "_lk_name", "_lk_product_id")
        .select("*", part, F.lit(True).alias("_is_line"))
    )
    address = F.struct("customer_details_id", F.col("region_id").alias("address_region_id")).alias("_addresses")
    located = details.where("customer_id is not null and postal_code is not null").select(part, "customer_id", "postal_code", address)
    together = lines.unionByName(located, allowMissingColumns=True)
    if return_export is None:
        together = together.drop("order_id").withColumns({"order_id": F.lit(None).cast("string"), "returned": F.lit(None).cast("string")})
    else:
        # Repeated return rows would only fan out and merge again among distinct lines.
        flags = return_export.select("order_id", "returned").distinct()
        flagged = order_export.select("order_id", part).join(flags, "order_id").distinct()
        together = together.unionByName(flagged.select("customer_part", "order_id", F.struct("returned").alias("_flags")), allowMissingColumns=True)

    together = together.repartition("customer_part")
    at_address = Window.partitionBy("customer_part", "customer_id", "postal_code")
    found = together.withColumn("_addresses", F.collect_list("_addresses").over(at_address))
    if return_export is not None:
        found = found.withColumn("_flags", F.collect_list("_flags").over(Window.partitionBy("customer_part", "order_id")))
    found = found.where("_is_line").select("*", F.explode_outer("_addresses").alias("_address")).select("*", "_address.*")
    if return_export is not None:
        found = found.select("*", F.explode_outer("_flags").alias("_flag")).select("*", "_flag.*")
    return found.select("region", *[c for c in ORDER_LINE_COLUMNS if c != "region_id"], "address_region_id", "customer_part")


def order_lines_wide(
    order_export: DataFrame,
    return_export: DataFrame,
    people: DataFrame,
    products: DataFrame,
    details: DataFrame,
) -> DataFrame:
    """The order-line view plus ``address_region_id`` (the region of the matched address) and ``customer_part``.

    The linked lines with the region's ID, looked up by name, then distinct rows. The address
    region rides along for the order dimension; it is a function of customer_details_id, so
    carrying it does not change which rows are distinct.
    """
    return with_region_ids(linked_lines(order_export, return_export, changed_product_ids(order_export, products), details), people)


def with_region_ids(linked: DataFrame, people: DataFrame) -> DataFrame:
    region_ids = people.select(F.col("region").alias("_lk_region"), "region_id")
    joined = linked.join(region_ids, F.col("region") == F.col("_lk_region"), "left")
    return joined.select(*ORDER_LINE_COLUMNS, "address_region_id", "customer_part").distinct()


def order_lines(wide: DataFrame) -> DataFrame:
    return wide.select(*ORDER_LINE_COLUMNS)


def keyed_lines(wide: DataFrame, null_safe: bool = False) -> DataFrame:
    """Order lines with the order dimension's GUID and the per-line values an order keeps.

    ``_matched`` says whether the order's join back to its lines would find this line: always
    with ``null_safe``, otherwise only when no order-key part is null.
    """
    complete = F.lit(True)
    for c in ORDER_KEY:
        complete = complete & F.col(c).isNotNull()
    matched = F.lit(True) if null_safe else complete
    return wide.withColumn("order_guid", guid_key(ORDER_KEY)).withColumn("_matched", matched)


# ----------------------------------------------------------------------------- order facts


def dim_orders(keyed: DataFrame) -> DataFrame:
    """One row per distinct order key with its GUID and the address's region."""
    orders = keyed.select(
        "customer_part", F.col("order_guid").alias("order_id"), *ORDER_KEY, F.col("address_region_id").alias("region_id")
    )
    return orders.distinct().drop("customer_part")


def orders_with_return_flag(keyed: DataFrame) -> DataFrame:
    """The published order dimension: each order with the greatest return flag of its lines.

    Unmatched lines (and lines without a return row) count as 'No', so 'Yes' wins for an
    order key shared by a returned and an unreturned source order.
    """
    flag = F.coalesce(F.when(F.col("_matched"), F.col("returned")), F.lit("No"))
    return (
        keyed.groupBy("customer_part", F.col("order_guid").alias("order_id"), *ORDER_KEY, F.col("address_region_id").alias("region_id"))
        .agg(F.max(flag).alias("is_returned"))
        .drop("customer_part")
    )


def order_returns(keyed: DataFrame) -> DataFrame:
    """Distinct (order, return flag) pairs numbered from 30001; a missing flag becomes 'No'."""
    pairs = keyed.select(
        "customer_part", F.col("order_guid").alias("order_id"), F.when(F.col("_matched"), F.col("returned")).alias("returned")
    ).distinct()
    return numbered_returns(pairs.drop("customer_part"))


def numbered_returns(pairs: DataFrame) -> DataFrame:
    """Distinct ``(order_id, returned)`` pairs numbered from 30001; a missing flag becomes 'No'.

    GUIDs hardly compress, so the pairs move once, as bytes, to the range of GUIDs they are numbered in.
    """
    packed = pairs.select(F.substring("order_id", 1, RANGE_DIGITS).alias("guid_range"), packed_text(F.col("order_id")).alias("guid"), "returned")
    in_range = Window.partitionBy("guid_range").orderBy(*_asc("guid", "returned"))
    placed = packed.repartition("guid_range").distinct().withColumn("position", F.row_number().over(in_range))
    placed = stored(placed, "returns")
    number = (F.lit(RETURNS_START - 1) + F.col("offset") + F.col("position")).cast("int").alias("return_id")
    numbered = placed.join(rows_before(placed, "position"), "guid_range")
    return numbered.select(number, unpacked_text(F.col("guid")).alias("order_id"), F.coalesce("returned", F.lit("No")).alias("returned"))


def rows_before(rows: DataFrame, position: str) -> DataFrame:
    """The number of rows in earlier ranges of GUIDs, where ``position`` counts those of a range."""
    sizes = rows.groupBy("guid_range").agg(F.max(position).alias("size"))
    earlier = Window.orderBy("guid_range").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range of GUIDs: a size bound known before the job runs.
    return F.broadcast(sizes.select("guid_range", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("offset")))


def fact_rows(keyed: DataFrame) -> DataFrame:
    """The sales fact without its sequence key: distinct rounded measures per order, with the order's region."""
    m = F.col("_matched")
    rows = keyed.select(
        "customer_part",
        F.col("order_guid").alias("order_id"),
        "product_id",
        F.when(m, round_money(F.col("sales"))).alias("sales"),
        F.when(m, F.col("quantity")).alias("quantity"),
        F.when(m, whole_percent(F.col("discount"))).alias("discount_rate_pct"),
        F.when(m, round_money(F.col("profit"))).alias("profit"),
        F.col("address_region_id").alias("region_id"),
    )
    return rows.distinct().drop("customer_part")


def order_rows(keyed: DataFrame) -> DataFrame:
    """Distinct measures and return flags per order, in the order in which the fact is numbered.

    All rows of an order meet in one range of GUIDs. ``new_order`` and ``new_fact`` mark the first
    row of an order and of a fact row; ``fact_position`` counts the fact rows of the range so far.
    """
    m = F.col("_matched")
    rows = keyed.select(
        F.substring("order_guid", 1, RANGE_DIGITS).alias("guid_range"), *ORDER_KEY, F.col("address_region_id").alias("region_id"),
        F.when(m, F.round("sales", 2)).alias("sales"),
        F.when(m, F.col("quantity")).alias("quantity"),
        F.when(m, whole_percent(F.col("discount"))).alias("discount_rate_pct"),
        F.when(m, F.round("profit", 2)).alias("profit"),
        F.when(m, F.col("returned")).alias("returned"),
    )
    rows = rows.repartition("guid_range").distinct().withColumn("order_id", guid_key(ORDER_KEY))
    in_range = Window.partitionBy("guid_range").orderBy(*_asc("order_id", *MEASURES, "returned"))
    fact_key = F.struct("order_id", *MEASURES)
    marked = rows.withColumns({
        "new_order": ~F.lag("order_id").over(in_range).eqNullSafe(F.col("order_id")),
        "new_fact": ~F.lag(fact_key).over(in_range).eqNullSafe(fact_key),
    })
    so_far = in_range.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    flag = F.max(F.coalesce("returned", F.lit("No"))).over(Window.partitionBy("guid_range", "order_id"))
    return marked.withColumn("fact_position", F.sum(F.col("new_fact").cast("int")).over(so_far)).withColumn("is_returned", flag)


def fact_of(rows: DataFrame) -> DataFrame:
    """The sales fact without its sequence key, from stored :func:`order_rows`."""
    money = {c: F.col(c).cast(MONEY) for c in ("sales", "profit")}
    return rows.where("new_fact").withColumns(money).select("order_id", "product_id", *MEASURES, "region_id")


def numbered_fact(rows: DataFrame, more: Sequence[str] = ()) -> DataFrame:
    """The rows of the sales fact, numbered from 4000001, from stored :func:`order_rows`.

    ``more`` names columns of their orders to add.
    """
    offsets = rows_before(rows, "fact_position")
    number = (F.lit(FACT_START - 1) + F.col("offset") + F.col("fact_position")).cast("int").alias("order_sales_id")
    money = {c: F.col(c).cast(MONEY) for c in ("sales", "profit")}
    return rows.where("new_fact").join(offsets, "guid_range").withColumns(money).select(number, "order_id", "product_id", *MEASURES, "region_id", *more)


# ----------------------------------------------------------------------------- whole build


@dataclass
class Warehouse:
    """The built tables of one run (lazy DataFrames, some of them stored)."""

    dim_people: DataFrame
    dim_products: DataFrame
    dim_customer_details: DataFrame
    order_lines_wide: DataFrame
    keyed: DataFrame
    # The same without return flags, for tables that hold none.
    unflagged: DataFrame
    inputs: dict
    shared: bool = False

    @cached_property
    def order_rows(self) -> DataFrame:
        """The rows behind orders, returns and fact, stored when first needed.

        Only a shared table needs the return flags. The GUID is left out of the files, as it takes more space there than all that it is hashed from.
        """
        lines = self.keyed if self.shared else self.unflagged
        return stored(order_rows(lines).drop("order_id"), "order-rows").withColumn("order_id", guid_key(ORDER_KEY))

    @property
    def order_lines(self) -> DataFrame:
        return order_lines(self.order_lines_wide)

    def dim_customers(self) -> DataFrame:
        i = self.inputs
        return dim_customers(i["order_export"], i["name_labels"], i["customer_patches"])

    def dim_orders(self) -> DataFrame:
        return dim_orders(self.unflagged)

    def orders_with_return_flag(self) -> DataFrame:
        if not self.shared:
            return orders_with_return_flag(self.keyed)
        return self.order_rows.where("new_order").select("order_id", *ORDER_KEY, "region_id", "is_returned")

    def order_returns(self) -> DataFrame:
        if not self.shared:
            return order_returns(self.keyed)
        return numbered_returns(self.order_rows.select("order_id", "returned"))

    def fact_order_sales(self) -> DataFrame:
        return numbered_fact(self.order_rows)

    def fact_with_orders(self) -> DataFrame:
        """The numbered fact with the columns of each row's order in place of its ID, which is hashed from them."""
        return numbered_fact(self.order_rows, ORDER_COLUMNS).drop("order_id")

    def fact_rows(self) -> DataFrame:
        return fact_of(self.order_rows) if self.shared else fact_rows(self.unflagged)


def build_from_frames(
    order_export: DataFrame,
    return_export: DataFrame,
    region_managers: DataFrame,
    name_labels: DataFrame | None = None,
    customer_patches: DataFrame | None = None,
    null_safe: bool = False,
) -> Warehouse:
    people = dim_people(region_managers)
    # The lines are read once for their products; all that follows needs only the distinct ones.
    exported = order_export.where("product_name is not null").select("product_id", "category", "subcategory", "product_name")
    exported = stored(exported.distinct(), "exported-products")
    products = stored(dim_products(exported), "products")
    details = dim_customer_details(order_export, people)
    changed = changed_product_ids(exported, products)
    linked = linked_lines(order_export, return_export, changed, details)
    return Warehouse(
        dim_people=people,
        dim_products=products,
        dim_customer_details=details,
        order_lines_wide=with_region_ids(linked, people),
        keyed=keyed_lines(linked, null_safe),
        unflagged=keyed_lines(linked_lines(order_export, None, changed, details), null_safe),
        inputs={
            "order_export": order_export,
            "return_export": return_export,
            "region_managers": region_managers,
            "name_labels": name_labels,
            "customer_patches": customer_patches,
        },
    )


def materialise(wh: Warehouse) -> Warehouse:
    """Let the order dimension, the return table and the fact share one stored table.

    It keeps the three from repeating the four lookups and from bringing each order's rows
    together again.
    """
    wh.shared = True
    return wh


def build(
    spark: SparkSession,
    data_dir: str,
    null_safe: bool = False,
    with_customers: bool = False,
    shared: bool = False,
) -> Warehouse:
    """Build the warehouse tables (lazily) from the staged tables in ``data_dir``.

    ``shared=True`` stores the orders' rows for jobs that use several derived tables.
    """
    read = table_reader(spark, data_dir)
    wh = build_from_frames(
        read("order_export"),
        read("return_export"),
        read("region_managers"),
        read("name_labels") if with_customers else None,
        read("customer_patches") if with_customers else None,
        null_safe=null_safe,
    )
    return materialise(wh) if shared else wh


# ----------------------------------------------------------------------------- queries


def build_dim_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region dimension from the people sheet, numbered from 101."""
    return dim_people(read_table(spark, data_dir, "region_managers"))


def build_dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product dimension: one row per name, repeated IDs repaired by the offset rule."""
    return dim_products(read_table(spark, data_dir, "order_export"))


def assign_unique_product_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product dimension in which no two products share an ID, with the ID each was exported under."""
    return uniquely_named_products(read_table(spark, data_dir, "order_export"))


def repair_product_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct product tuple with its ranks and repaired ID, before the name filter."""
    ranked = rank_product_tuples(product_tuples(read_table(spark, data_dir, "order_export")))
    return ranked.select(
        "product_id", "category", "subcategory", "product_name", "id_rank", "name_rank", "repaired_id"
    )


def build_dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer dimension: split names, label-file label, latest manual fix."""
    read = table_reader(spark, data_dir)
    return dim_customers(read("order_export"), read("name_labels"), read("customer_patches"))


def build_dim_customer_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer address dimension with region IDs, numbered from 2000."""
    read = table_reader(spark, data_dir)
    return dim_customer_details(read("order_export"), dim_people(read("region_managers")))


def build_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide order-line view linking lines to product, address, return and region keys."""
    return build(spark, data_dir).order_lines


def build_dim_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order dimension: one row per distinct order key, repeatable GUID, address region."""
    return build(spark, data_dir).dim_orders()


def build_order_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transient order-return table numbered from 30001."""
    return build(spark, data_dir).order_returns()


def build_orders_with_return_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published order dimension with the folded return flag."""
    return build(spark, data_dir).orders_with_return_flag()


def build_fact_order_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales fact with rounded measures, numbered from 4000001."""
    return build(spark, data_dir).fact_order_sales()


def build_fact_order_sales_null_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales fact where null order-key parts match each other, so no order loses its measures."""
    return build(spark, data_dir, null_safe=True).fact_order_sales()


def split_customer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct staged customer name split at its first space."""
    names = read_table(spark, data_dir, "order_export").where(F.col("customer_name").isNotNull())
    names = names.select("customer_name").distinct()
    first, last = split_name(F.col("customer_name"))
    return names.select("customer_name", first.alias("first_name"), last.alias("last_name"))


def orders_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders of the order dimension per region, largest first (null region is its own group)."""
    orders = build(spark, data_dir).dim_orders()
    counts = orders.groupBy("region_id").agg(F.count(F.lit(1)).alias("order_count"))
    return counts.orderBy(F.col("order_count").desc(), F.col("region_id").asc_nulls_first())


def fact_rows_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales fact rows per region, largest first."""
    fact = build(spark, data_dir).fact_rows()
    counts = fact.groupBy("region_id").agg(F.count(F.lit(1)).alias("fact_count"))
    return counts.orderBy(F.col("fact_count").desc(), F.col("region_id").asc_nulls_first())
