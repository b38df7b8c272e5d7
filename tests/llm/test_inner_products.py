"""Exact inner-product search against brute force."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from concordia.llm import inner_products as ip

SCHEMA = "vec_id long, embedding array<float>, label int"


def brute_force(rows, k, scale, is_query):
    """``(query, rank, id, score)`` by plain Python integers; ``rows`` hold usable vectors with distinct ids."""
    whole = {i: [math.floor(scale * float(x)) for x in v] for i, v in rows}
    out = []
    for q in filter(is_query, whole):
        scored = sorted((-sum(x * y for x, y in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        out += [(q, r + 1, i, -s) for r, (s, i) in enumerate(scored[:k])]
    return sorted(out)


@pytest.mark.parametrize("spread", [0.0, 1.5])
def test_best_products_match_brute_force(spark, spread, monkeypatch):
    # small blocks and passes, so that limits, bounds and several passes all take part
    monkeypatch.setattr(ip, "BLOCK", 32)
    monkeypatch.setattr(ip, "HEAD_BYTES", 40 * 8 * 12)
    monkeypatch.setattr(ip, "PASS_BYTES", 20 * 8 * 12)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(5, 12))
    data = centres[rng.integers(0, 5, 600)] + rng.normal(size=(600, 12)) * 0.2
    data *= np.exp(rng.normal(size=(600, 1)) * spread)
    data[100:300] = data[7]  # a third of all rows are copies, so ids decide
    data = data.astype("float32")
    rows = [(i * 3, v.tolist()) for i, v in enumerate(data)]
    table = spark.createDataFrame([(i, v, 0) for i, v in rows], SCHEMA).repartition(5)
    found = ip.largest_products(table, F.col("vec_id") % 10 == 0, k=7, scale=1024)
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    assert sorted(map(tuple, found.collect())) == brute_force(rows, 7, 1024, lambda i: i % 10 == 0)


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(100, [1.0, 2.0]), (1, [3.0]), (2, []), (3, [-1.0, 0.0]), (200, [0.0, 0.0])]
    unusable = [(300, None), (4, [nan, 1.0]), (5, [inf, 1.0]), (6, [None, 1.0]), (None, [9.0, 9.0])]
    repeated = [(100, [1.0, 2.0]), (1, [5.0])]  # 3 is the smaller vector of id 1
    table = spark.createDataFrame([(i, v, None) for i, v in rows + unusable + repeated], SCHEMA)
    found = sorted(map(tuple, ip.largest_products(table, F.col("vec_id") % 100 == 0, k=10, scale=10).collect()))
    assert found == [
        (100, 1, 1, 300), (100, 2, 2, 0), (100, 3, 200, 0), (100, 4, 3, -100),
        (200, 1, 1, 0), (200, 2, 2, 0), (200, 3, 3, 0), (200, 4, 100, 0),
    ]
    assert ip.largest_products(table.where("vec_id < 0"), F.col("vec_id") % 100 == 0, k=10).count() == 0
    assert ip.largest_products(table.where("vec_id = 1"), F.col("vec_id") % 100 == 0, k=10).count() == 0


def test_huge_products_are_exact_or_held_at_the_limit():
    a, b = np.array([[3.0e9, 1.0], [4.0e18, 0.0]]), np.array([[3.0e9, 1.0], [4.0e18, 4.0e18]])
    limit = 2**63 - 1
    assert ip.products(a, b).tolist() == [[9 * 10**18 + 1, limit], [limit, limit]]
