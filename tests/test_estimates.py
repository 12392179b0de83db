"""Sketches, samples, labels and identity groups checked against exact brute-force answers."""

from __future__ import annotations

import os
from collections import defaultdict

import duckdb
import pytest

from warestar.plans import identity, labels, sketches
from warestar.plans import labels_sql


@pytest.fixture(params=["small", "odd"])
def data_dir(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


def exact(data_dir, sql):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW order_export AS SELECT * FROM read_parquet('{os.path.join(data_dir, 'order_export.parquet')}')")
    return con.execute(sql).fetchall()


def test_distinct_customers_within_5_percent(spark, data_dir):
    want = dict(exact(data_dir, "SELECT region, count(DISTINCT customer_id) FROM order_export GROUP BY 1"))
    got = {r.region: r.est_customers for r in sketches.approx_customers_per_region(spark, data_dir).collect()}
    assert set(got) == set(want)
    for k, v in want.items():
        assert abs(got[k] - v) <= 0.05 * v


def test_distinct_products_within_5_percent(spark, data_dir):
    want = dict(
        exact(
            data_dir,
            "SELECT CAST(date_trunc('month', order_date) AS DATE), count(DISTINCT product_id) FROM order_export "
            "WHERE product_id IS NOT NULL GROUP BY 1",
        )
    )
    got = {r.month_start: r.est_products for r in sketches.approx_distinct_products_per_month(spark, data_dir).collect()}
    assert set(got) == set(want)
    for k, v in want.items():
        assert abs(got[k] - v) <= 0.05 * v


def test_quantiles_are_values_of_the_right_rank(spark, data_dir):
    groups = defaultdict(list)
    for cat, sales in exact(data_dir, "SELECT category, CAST(sales AS DOUBLE) FROM (SELECT DISTINCT * FROM order_export) WHERE sales IS NOT NULL"):
        groups[cat].append(sales)
    rows = sketches.approx_sales_quantiles_by_category(spark, data_dir).collect()
    assert {r.category for r in rows} == set(groups)
    for r in rows:
        values = sorted(groups[r.category])
        assert r.line_count == len(values)
        for target, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in values
            fraction = sum(1 for x in values if x <= v) / len(values)
            lower = sum(1 for x in values if x < v) / len(values)
            # Any value whose rank band comes within 0.01 of the target qualifies.
            assert lower - 0.01 <= target <= fraction + 0.01


def test_heavy_hitters(spark, data_dir):
    rows = exact(
        data_dir,
        "WITH l AS (SELECT DISTINCT * FROM order_export) "
        "SELECT product_id, count(*) / (SELECT count(*) FROM l) FROM l WHERE product_id IS NOT NULL GROUP BY 1",
    )
    share = dict(rows)
    got = {r.product_id: r.est_share for r in sketches.heavy_hitter_products(spark, data_dir).collect()}
    assert {p for p, s in share.items() if s >= 0.01} <= set(got)
    for p, s in got.items():
        assert share[p] >= 0.005 and abs(s - share[p]) <= 0.1 * share[p]


def test_sample_is_repeatable_and_sized(spark, data_dir):
    a = sketches.stratified_line_sample(spark, data_dir).collect()
    b = sketches.stratified_line_sample(spark, data_dir).collect()
    assert sorted(a) == sorted(b)
    assert len({r.row_id for r in a}) == len(a)
    sizes = defaultdict(int)
    for r in a:
        sizes[r.region] += 1
    for region, n in exact(data_dir, "SELECT region, count(DISTINCT row_id) FROM order_export GROUP BY 1"):
        sd = (n * 0.01 * 0.99) ** 0.5
        assert n * 0.01 - 3 * sd - 1 <= sizes[region] <= n * 0.01 + 3 * sd + 1


def test_sample_depends_on_seed(spark, small_dir):
    a = {r.row_id for r in sketches.stratified_line_sample(spark, small_dir, seed=1).collect()}
    b = {r.row_id for r in sketches.stratified_line_sample(spark, small_dir, seed=2).collect()}
    assert a != b


def test_label_by_first_name_matches_sql(spark, data_dir, assert_matches_sql):
    assert_matches_sql(labels.label_by_first_name(spark, data_dir), labels_sql.LABEL_BY_FIRST_NAME_SQL, data_dir)


def test_label_agreement_matches_sql(spark, data_dir, assert_matches_sql):
    assert_matches_sql(labels.gender_label_agreement(spark, data_dir), labels_sql.GENDER_LABEL_AGREEMENT_SQL, data_dir)


def test_label_model_follows_clear_majorities(spark, data_dir, oracle_for):
    totals = oracle_for(data_dir).rows(
        "SELECT first_name, sum(n) FILTER (WHERE gender_label = 'Female'), sum(n) FILTER (WHERE gender_label = 'Male') "
        "FROM name_counts GROUP BY 1"
    )
    majority = {n: ("Female" if (f or 0) > (m or 0) else "Male") for n, f, m in totals if (f or 0) != (m or 0)}
    rows = labels.gender_label_model(spark, data_dir).collect()
    assert len({r.first_name for r in rows}) == len(rows)
    for r in rows:
        assert 0.0 <= r.p_female <= 1.0
        assert (r.predicted_label == "Female") == (r.p_female > 0.5)
    judged = [r for r in rows if r.first_name in majority]
    if judged:
        hits = sum(r.predicted_label == majority[r.first_name] for r in judged)
        assert hits >= 0.95 * len(judged)


def union_find_groups(pairs, ids):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for i in ids:
        find(("id", i))
    for i, n in pairs:
        a, b = find(("id", i)), find(("name", n))
        if a != b:
            parent[a] = b
    members = defaultdict(list)
    for node in list(parent):
        members[find(node)].append(node)
    out = {}
    for group in members.values():
        id_nodes = sorted(v for k, v in group if k == "id")
        names = [v for k, v in group if k == "name"]
        for i in id_nodes:
            out[i] = (id_nodes[0], len(id_nodes), len(names))
    return out


def test_identity_groups_match_union_find(spark, data_dir):
    pairs = exact(data_dir, "SELECT DISTINCT product_id, product_name FROM order_export WHERE product_id IS NOT NULL AND product_name IS NOT NULL")
    ids = [r[0] for r in exact(data_dir, "SELECT DISTINCT product_id FROM order_export WHERE product_id IS NOT NULL")]
    want = union_find_groups(pairs, ids)
    got = {r.product_id: (r.group_id, r.id_count, r.name_count) for r in identity.product_identity_groups(spark, data_dir).collect()}
    assert got == want


def test_identity_groups_follow_long_chains(spark):
    # A made-up chain id0 - n0 - id1 - n1 - ... - id5 plus a lone id.
    edges = [(f"id{i}", f"n{i}") for i in range(5)] + [(f"id{i + 1}", f"n{i}") for i in range(5)]
    df = spark.createDataFrame(edges + [("zz", None)], "product_id string, product_name string")
    from warestar.operators.components import bipartite_components

    ids = df.select("product_id").distinct()
    left, right = bipartite_components(df.where("product_name is not null"), "product_id", "product_name", left_nodes=ids)
    labels_by_id = {r.node: r.label for r in left.collect()}
    assert labels_by_id == {**{f"id{i}": "id0" for i in range(6)}, "zz": "zz"}
    assert {r.label for r in right.collect()} == {"id0"}


def test_components_fold_long_chains_in_few_rounds(spark):
    from warestar.operators.components import component_rounds

    # A chain of 1,000 links in shuffled order, a loop on one node and a null end.
    links = [((i * 377) % 1000, (i * 377) % 1000 + 1) for i in range(1000)] + [(5000, 5000), (7000, None)]
    found, rounds = component_rounds(spark.createDataFrame(links, "src long, dst long"))
    assert {r.node: r.component for r in found.collect()} == {i: 0 for i in range(1001)}
    assert rounds <= 24
