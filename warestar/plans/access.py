"""Access rights held as tables: resolve grants, audit logged requests, apply allowed changes.

These jobs report and filter; they are not a security boundary. Rights only add up: a user
holds every grant made to them directly or to a role they belong to, and a schema-wide grant
covers every table the catalog lists in that schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from warestar.operators.dedupe import max_by_struct
from warestar.operators.publish import all_published_paths, new_version_id, newest_version, write_version
from warestar.plans.checks import publish_checked
from warestar.plans.warehouse import dim_products
from warestar.session import scratch_path
from warestar.sources.tables import read_table, table_reader


def resolve_privileges(role_members: DataFrame, grants: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct (user_name, table_name, privilege) rights from role, direct and schema grants."""
    roles = role_members.select(F.col("role_name").alias("_role")).distinct()
    by_role = grants.join(roles, F.col("principal") == F.col("_role"), "left_semi")
    direct = grants.join(roles, F.col("principal") == F.col("_role"), "left_anti")
    members = role_members.select(F.col("role_name").alias("_member_role"), "user_name")
    via_roles = by_role.join(members, F.col("principal") == F.col("_member_role"), "inner").select(
        "user_name", "grant_scope", "object_name", "privilege"
    )
    held = via_roles.unionByName(
        direct.select(F.col("principal").alias("user_name"), "grant_scope", "object_name", "privilege")
    )
    on_tables = held.where(F.col("grant_scope") == "table").select(
        "user_name", F.col("object_name").alias("table_name"), "privilege"
    )
    schema_tables = catalog.select(F.col("schema_name").alias("_schema"), "table_name")
    on_schemas = (
        held.where(F.col("grant_scope") == "schema")
        .join(schema_tables, F.col("object_name") == F.col("_schema"), "inner")
        .select("user_name", "table_name", "privilege")
    )
    return on_tables.unionByName(on_schemas).distinct()


def _privileges(spark: SparkSession, data_dir: str) -> DataFrame:
    read = table_reader(spark, data_dir)
    return resolve_privileges(read("role_members"), read("access_grants"), read("catalog_tables"))


def judge_requests(requests: DataFrame, privileges: DataFrame) -> DataFrame:
    """Each request row with ``allowed``: the user holds the privilege (any letter case) on the table.

    The rights are reduced to distinct (user, table, upper-case privilege) first, so a request
    matches at most one right and no request row is repeated or lost.
    """
    rights = privileges.select(
        F.col("user_name").alias("_u"),
        F.col("table_name").alias("_t"),
        F.upper("privilege").alias("_p"),
    ).distinct().withColumn("_ok", F.lit(True))
    cond = (
        (F.col("user_name") == F.col("_u"))
        & (F.col("table_name") == F.col("_t"))
        & (F.upper(F.col("privilege")) == F.col("_p"))
    )
    judged = requests.join(rights, cond, "left")
    return judged.withColumn("allowed", F.coalesce(F.col("_ok"), F.lit(False))).drop("_u", "_t", "_p", "_ok")


def effective_privileges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rights each user holds on each table."""
    return _privileges(spark, data_dir)


def audit_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged request marked allowed or denied, repeated log rows included."""
    requests = read_table(spark, data_dir, "change_requests").select(
        "request_id", "user_name", "table_name", "privilege"
    )
    judged = judge_requests(requests, _privileges(spark, data_dir))
    return judged.select("request_id", "user_name", "table_name", "privilege", "allowed")


def authorized_changes(requests: DataFrame, privileges: DataFrame) -> DataFrame:
    """Allowed UPDATE requests resolved to the latest change per (table, record, column)."""
    # Log rows repeated under one request ID are identical copies.
    once = requests.distinct()
    updates = once.where(F.upper("privilege") == "UPDATE")
    allowed = judge_requests(updates, privileges).where(F.col("allowed"))
    latest = max_by_struct(["requested_at", "request_id"], ["new_value", "request_id", "requested_at"])
    resolved = allowed.groupBy("table_name", "record_key", "column_name").agg(latest.alias("c"))
    return resolved.select(
        "table_name", "record_key", "column_name",
        F.col("c.new_value").alias("new_value"),
        F.col("c.request_id").alias("request_id"),
        F.col("c.requested_at").alias("requested_at"),
    )


def authorized_change_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest allowed update per record and column."""
    requests = read_table(spark, data_dir, "change_requests")
    return authorized_changes(requests, _privileges(spark, data_dir))


def apply_product_renames(products: DataFrame, changes: DataFrame) -> DataFrame:
    """Set product names from allowed renames keyed by product ID; other rows stay as they are."""
    renames = changes.where(
        (F.col("table_name") == "dim_products") & (F.col("column_name") == "product_name")
    ).select(F.col("record_key").alias("_key"), F.col("new_value").alias("_new_name"), F.lit(True).alias("_hit"))
    joined = products.join(renames, F.col("product_id") == F.col("_key"), "left")
    changed = F.coalesce(F.col("_hit"), F.lit(False))
    return joined.select(
        "product_id", "category", "subcategory",
        F.when(changed, F.col("_new_name")).otherwise(F.col("product_name")).alias("product_name"),
        changed.alias("changed"),
    )


def publish_products(spark: SparkSession, products: DataFrame, root: str, accept_violations: bool = True) -> str:
    """Write an updated product dimension as a new version under ``root``.

    The new version reuses the folders of every other table of the newest published version
    (if any), so only the product dimension is rewritten. The rows marked ``changed`` are also
    kept as ``renamed_products``, from which a later refresh renames them again. Key
    violations keep the version from readers unless ``accept_violations``. Returns the
    version name.
    """
    start = newest_version(spark, root)
    current = all_published_paths(spark, root)
    version = new_version_id()
    renamed = products.where("changed").select("product_id", "product_name").distinct()
    products = products.select("product_id", "category", "subcategory", "product_name")
    written = write_version({"dim_products": products, "renamed_products": renamed}, root, version)
    publish_checked(spark, root, version, current | written, accept_violations, start)
    return version


def apply_authorized_changes(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The product dimension after the allowed product renames of the request log.

    The updated dimension is written as a new version under ``root`` (a fresh folder under
    the checkpoint folder when not given); ``changed`` is told here and not stored with it.
    """
    read = table_reader(spark, data_dir)
    changes = authorized_changes(read("change_requests"), _privileges(spark, data_dir))
    updated = apply_product_renames(dim_products(read("order_export")), changes)
    root = root or scratch_path(spark, "warehouse")
    publish_products(spark, updated, root)
    return updated


def denied_requests_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: requests, denied requests and the denied share (each request ID once)."""
    audit = audit_access(spark, data_dir)
    per_user = audit.groupBy("user_name").agg(
        F.countDistinct("request_id").alias("request_count"),
        F.countDistinct(F.when(~F.col("allowed"), F.col("request_id"))).alias("denied_count"),
    )
    return per_user.withColumn(
        "denied_share", F.col("denied_count").cast("double") / F.col("request_count").cast("double")
    )


def privilege_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many users hold each privilege on each table."""
    return _privileges(spark, data_dir).groupBy("table_name", "privilege").agg(
        F.countDistinct("user_name").alias("user_count")
    )


def orphan_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grants naming an unknown principal or object, or repeating an earlier grant."""
    read = table_reader(spark, data_dir)
    grants = read("access_grants")
    members = read("role_members")
    catalog = read("catalog_tables")
    principals = (
        members.select(F.col("role_name").alias("_name"))
        .unionByName(members.select(F.col("user_name").alias("_name")))
        .distinct()
        .withColumn("_known_principal", F.lit(True))
    )
    tables = catalog.select(F.col("table_name").alias("_obj")).distinct().withColumn("_scope", F.lit("table"))
    schemas = catalog.select(F.col("schema_name").alias("_obj")).distinct().withColumn("_scope", F.lit("schema"))
    objects = tables.unionByName(schemas).withColumn("_known_object", F.lit(True))
    same_grant = Window.partitionBy("principal", "grant_scope", "object_name", "privilege")
    checked = (
        grants.join(principals, F.col("principal") == F.col("_name"), "left")
        .join(objects, (F.col("object_name") == F.col("_obj")) & (F.col("grant_scope") == F.col("_scope")), "left")
        .withColumn("_first_id", F.min("grant_id").over(same_grant))
    )
    scoped = F.col("grant_scope").isin("table", "schema")
    problem = (
        F.when(F.col("_known_principal").isNull(), F.lit("unknown_principal"))
        .when(scoped & F.col("_known_object").isNull(), F.lit("unknown_object"))
        .when(F.col("_first_id") < F.col("grant_id"), F.lit("duplicate"))
    )
    return checked.select("grant_id", "principal", "object_name", problem.alias("problem")).where(
        F.col("problem").isNotNull()
    )
