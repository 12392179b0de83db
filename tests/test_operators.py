"""Operators on small rows built here, odd rows included."""

import hashlib
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from warestar.functions.keys import guid_key
from warestar.functions.money import round_money, whole_percent
from warestar.functions.text import split_name
from warestar.operators.candidates import mark_candidates
from warestar.operators.dedupe import latest_per_key, max_by_struct
from warestar.operators.sequence import sequence_key
from warestar.operators.updates import backfill_if_null, fill_null, patch_by_key, update_from_join


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_sequence_key_is_gap_free_and_ordered(spark, partitions):
    rows = [(i % 13 if i % 5 else None, f"v{i % 7}") for i in range(200)]
    df = spark.createDataFrame(rows, "a int, b string")
    keyed = sequence_key(df, ["a", "b"], "k", 1000, partitions=partitions).collect()
    keys = sorted(r.k for r in keyed)
    assert keys == list(range(1000, 1200))
    ordered = sorted(keyed, key=lambda r: r.k)
    sort_key = [((r.a is not None), r.a if r.a is not None else 0, r.b) for r in ordered]
    assert sort_key == sorted(sort_key)


def test_sequence_key_step_and_empty(spark):
    df = spark.createDataFrame([(3,), (1,), (2,)], "x int")
    assert [r.k for r in sequence_key(df, ["x"], "k", 10, step=5).orderBy("x").collect()] == [10, 15, 20]
    empty = spark.createDataFrame([], "x int")
    assert sequence_key(empty, ["x"], "k", 1).count() == 0


def test_guid_key_matches_documented_encoding(spark):
    df = spark.createDataFrame([("2017-01-01", None, "Ground", 2000)], "d string, s string, m string, n int")
    df = df.select(F.to_date("d").alias("d"), "s", "m", "n")
    got = df.select(guid_key(["d", "s", "m", "n"]).alias("g")).first().g
    digest = hashlib.md5("10:2017-01-01|~|6:Ground|4:2000".encode()).hexdigest().upper()
    assert got == "-".join([digest[:8], digest[8:12], digest[12:16], digest[16:20], digest[20:]])


def test_split_name_cases(spark):
    # Made-up names covering the splitting rules.
    names = ["Ann Lee", "Bo van Dyk", "Cy-Ray", "  Dee  Fox ", "", "Éva  Nagy", None]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    first, last = split_name(F.col("name"))
    got = [(r.f, r.l) for r in df.select(first.alias("f"), last.alias("l")).collect()]
    assert got == [
        ("Ann", "Lee"), ("Bo", "van Dyk"), ("Cy-Ray", None), ("Dee", " Fox"), ("", None), ("Éva", " Nagy"), (None, None),
    ]


def test_money_rounding_halves_away_from_zero(spark):
    df = spark.createDataFrame(
        [(Decimal("10.005"), Decimal("0.285")), (Decimal("-2.675"), Decimal("0.2")), (None, None)],
        "m decimal(19,4), d decimal(19,4)",
    )
    got = [(r.m, r.p) for r in df.select(round_money(F.col("m")).alias("m"), whole_percent(F.col("d")).alias("p")).collect()]
    assert got == [(Decimal("10.0100"), 29), (Decimal("-2.6800"), 20), (None, None)]


def test_updates(spark):
    people = spark.createDataFrame([(1, "a", None), (2, "b", "x"), (3, None, "y")], "id int, name string, tag string")
    patches = spark.createDataFrame([(2, None), (9, "zz")], "id int, name string")
    patched = {r.id: r.name for r in patch_by_key(people, "id", patches, ["name"]).collect()}
    assert patched == {1: "a", 2: None, 3: None}
    assert [r.tag for r in fill_null(people, "tag", "No").orderBy("id").collect()] == ["No", "x", "y"]
    src = spark.createDataFrame([(1, "t1"), (3, None)], "sid int, tag string")
    updated = {r.id: r.tag for r in update_from_join(people, "id", src, "sid", {"tag": "tag"}).collect()}
    assert updated == {1: "t1", 2: "x", 3: None}
    many = spark.createDataFrame([(1, "No"), (1, "Yes"), (2, "No")], "sid int, tag string")
    filled = {r.id: r.tag for r in backfill_if_null(people, "id", many, "sid", "tag").collect()}
    assert filled == {1: "Yes", 2: "x", 3: "y"}


def test_latest_per_key_and_arg_max(spark):
    df = spark.createDataFrame([("a", 1, 5, "x"), ("a", 2, 5, "y"), ("b", 1, None, "z")], "k string, id int, t int, v string")
    assert {r.k: r.v for r in latest_per_key(df, ["k"], ["t", "id"]).collect()} == {"a": "y", "b": "z"}
    best = df.groupBy("k").agg(max_by_struct(["t", "id"], ["v"]).alias("m")).select("k", "m.v").collect()
    assert {r.k: r.v for r in best} == {"a": "y", "b": "z"}


def test_table_scans_are_pruned_and_not_shuffled(spark, small_dir):
    import contextlib
    import io

    from warestar.sources.tables import read_table

    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        read_table(spark, small_dir, "order_export").select("row_id", "sales").explain()
    plan = out.getvalue()
    read_schema = next(line for line in plan.splitlines() if "ReadSchema" in line)
    assert "row_id" in read_schema and "customer_name" not in read_schema
    assert "Exchange" not in plan


def test_retype_refuses_nulls_instead_of_dropping_rows(spark):
    from warestar.operators.updates import retype_column

    df = spark.createDataFrame([("1",), (None,)], "x string")
    assert [r.x for r in retype_column(df, "x", "int").collect()] == [1, None]
    assert retype_column(df.where("x is not null"), "x", "int", nullable=False).collect()[0].x == 1
    with pytest.raises(Exception, match="x would hold null"):
        retype_column(df, "x", "int", nullable=False).collect()


def test_candidates_keep_every_match_and_move_no_rows(spark):
    rows = spark.range(100_000).select("id", F.when(F.col("id") % 1000 > 0, F.col("id").cast("string")).alias("name"))
    keys = rows.where("id % 100 = 0")
    marked = mark_candidates(rows, ["id", "name"], keys, "candidate")
    assert marked.columns == ["id", "name", "candidate"]
    assert marked.where("id % 100 = 0 and not candidate").isEmpty()
    assert 1000 <= marked.where("candidate").count() < 1100
    assert mark_candidates(rows, ["name"], keys.where("name is null"), "candidate").where("candidate").count() == 100
    assert mark_candidates(rows, ["id"], keys.limit(0), "candidate").where("candidate").isEmpty()
    # Only the keys are dealt out.
    plan = marked._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
