"""Distinct customers from stored bitmaps, and sketches against exact counts."""

import math
import os

import pytest
from pyspark.sql import functions as F

from souk import jobs
from souk.plans import buyers
from tests.oracle import duckdb_rows


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_shared_customers_within_the_stated_error(spark, data_dir, sample):
    source = os.path.join(data_dir, sample)
    got = {(r.category_a, r.category_b): (r.shared_approx, r.either_approx) for r in jobs.category_shared_customers(spark, source).collect()}
    _, rows = duckdb_rows(source, buyers.CATEGORY_SHARED_CUSTOMERS_SQL)
    assert len(rows) == len(got) > 100
    for a, b, shared, either in rows:
        near, all_near = got[a, b]
        assert abs(near - shared) <= 0.02 * math.sqrt(shared * either) + 2 and abs(all_near - either) <= 0.02 * either + 2


def test_sketches_stay_near_beyond_their_size(spark):
    """More persons than a sketch keeps hashes, so the numbers are estimates."""
    person = F.col("id").cast("string").alias("person")
    found = spark.range(400_000).select(person, F.explode(F.expr("filter(array('a', 'b', 'c'), (c, k) -> id % (k + 2) = 0)")).alias("category_en"))
    got = {(r.category_a, r.category_b): (r.shared_approx, r.either_approx) for r in buyers.category_shared_customers(found).collect()}
    for (a, b), (x, y) in {("a", "b"): (2, 3), ("a", "c"): (2, 4), ("b", "c"): (3, 4)}.items():
        shared = len(range(0, 400_000, math.lcm(x, y)))
        either = len(range(0, 400_000, x)) + len(range(0, 400_000, y)) - shared
        assert abs(got[a, b][0] - shared) <= 0.02 * math.sqrt(shared * either) + 2 and abs(got[a, b][1] - either) <= 0.02 * either + 2


def test_bitmaps_count_any_set_of_groups(spark):
    # 70,000 made-up persons, more than two bitmaps hold.
    found = spark.range(210_000).selectExpr(
        "CAST(id % 70000 AS string) AS person", "IF(id % 7 = 0, NULL, 'S' || id % 3) AS state", "make_date(2018, CAST(id % 5 + 1 AS int), 1) AS month",
        "'c' || id % 4 AS category_en",
    ).distinct()
    bitmaps = buyers.buyer_bitmaps(found)
    chosen = "state IN ('S1', 'S2') AND month < DATE'2018-04-01' AND category_en <> 'c2'"
    want = found.where(chosen).select("person").distinct().count()
    assert buyers.count_persons(bitmaps.where(chosen)).first().customers == want
    empty = buyers.distinct_customer_cube(buyers.buyer_bitmaps(found.limit(0))).collect()
    assert [(r.level, r.customers) for r in empty] == [("all", 0)]
