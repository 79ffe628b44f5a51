"""Co-purchase components and rank against brute-force computations."""

import os
from collections import defaultdict

import numpy as np
import pytest

from souk import jobs
from souk.warehouse import Warehouse


@pytest.fixture(scope="module")
def memberships(spark, data_dir):
    source = os.path.join(data_dir, "sf0.01")
    items = Warehouse(spark, source).stg_order_items
    rows = items.select("order_id", "product_id").distinct().collect()
    return source, rows


def test_components_match_union_find(spark, memberships):
    source, rows = memberships
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_order = defaultdict(list)
    for order, product in rows:
        parent.setdefault(product, product)
        by_order[order].append(product)
    for products in by_order.values():
        for p in products[1:]:
            a, b = find(products[0]), find(p)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for p in parent:
        members[find(p)].append(p)
    expected = {p: (min(ms), len(ms)) for ms in members.values() for p in ms}
    got = {r.product_id: (r.component_id, r.component_size) for r in jobs.product_copurchase_components(spark, source).collect()}
    assert got == expected


def test_rank_matches_power_iteration(spark, memberships):
    source, rows = memberships
    products = sorted({p for _, p in rows})
    index = {p: i for i, p in enumerate(products)}
    n = len(products)
    by_order = defaultdict(set)
    for order, product in rows:
        by_order[order].add(index[product])
    w = np.zeros((n, n))
    for ps in by_order.values():
        ps = list(ps)
        for a in ps:
            for b in ps:
                if a != b:
                    w[a, b] += 1
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(500):
        flow = np.where(out > 0, r / np.where(out > 0, out, 1), 0.0) @ w
        r = 0.15 / n + 0.85 * (flow + r[out == 0].sum() / n)
    got = {row.product_id: (row.rank, row.degree) for row in jobs.product_copurchase_rank(spark, source).collect()}
    assert len(got) == n
    degree = (w > 0).sum(axis=1)
    for p, i in index.items():
        rank, deg = got[p]
        assert abs(rank - r[i]) <= 1e-3 * r[i]
        assert deg == degree[i]


def test_components_of_a_long_chain(spark):
    from pyspark.sql import functions as F

    from souk.operators.graph import connected_components

    # A made-up chain: order i holds products i and i+1, so one component spans 201 products.
    df = spark.range(200).select(
        F.col("id").cast("string").alias("order_id"),
        F.explode(F.array(F.col("id"), F.col("id") + 1)).alias("p"),
    ).select("order_id", F.lpad(F.col("p").cast("string"), 6, "0").alias("product_id"))
    got = connected_components(df, "product_id", "order_id").collect()
    assert len(got) == 201 and {r.component for r in got} == {"000000"}


def test_rank_of_a_long_chain_needs_few_rounds(spark, monkeypatch):
    from souk.operators.graph import weighted_pagerank

    # A made-up chain of 60 products; order i holds products i and i+1, and product 99 is bought alone.
    rows = [(i, p) for i in range(59) for p in (i, i + 1)] + [(100, 99)]
    frame = type(spark.range(1))
    written, checkpoint = [], frame.checkpoint
    monkeypatch.setattr(frame, "checkpoint", lambda df, *a: written.append(1) or checkpoint(df, *a))
    got = {r.p: r.rank for r in weighted_pagerank(spark.createDataFrame(rows, "o int, p int"), "p", "o", rel_error=2e-4).collect()}
    w = np.zeros((61, 61))
    for i in range(59):
        w[i, i + 1] = w[i + 1, i] = 1
    walk = np.vstack([w[:60] / w[:60].sum(axis=1)[:, None], np.full((1, 61), 1 / 61)])
    exact = np.linalg.solve(np.eye(61) - 0.85 * walk.T, np.full(61, 0.15 / 61))
    assert np.allclose([got[p] for p in [*range(60), 99]], exact, rtol=2e-4)
    assert len(written) <= 25
