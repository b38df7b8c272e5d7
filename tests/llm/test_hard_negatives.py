"""Hard negatives against brute force."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from concordia.llm import hard_negatives as hn
from concordia.llm import inner_products as ip

SCHEMA = "vec_id long, embedding array<float>, label int"


def brute_force(rows, is_anchor, scale=256):
    whole = {i: ([math.floor(scale * float(x)) for x in v], label) for i, v, label in rows}
    out = []
    for a in filter(is_anchor, whole):
        scored = sorted((-sum(x * y for x, y in zip(whole[a][0], v)), i) for i, (v, _) in whole.items() if i != a)
        alike = [(i, -s) for s, i in scored if whole[i][1] == whole[a][1]][:5]
        for p, ps in alike:
            fit = [(i, -s) for s, i in scored if whole[i][1] != whole[a][1] and 80 * ps <= -100 * s <= 100 * ps]
            out += [(a, p, r + 1, i, ps, s) for r, (i, s) in enumerate(fit[:5])]
    return sorted(out)


@pytest.mark.parametrize("copies", [0, 150])
def test_negatives_match_brute_force(spark, copies, monkeypatch):
    for module in (hn, ip):
        monkeypatch.setattr(module, "BLOCK", 32)
    monkeypatch.setattr(ip, "PASS_BYTES", 12 * 8 * 8)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(4, 8))
    at = rng.integers(0, 4, 400)
    data = (centres[at] + rng.normal(size=(400, 8)) * 0.4).astype("float32")
    data[50 : 50 + copies] = data[3]  # equal scores on both sides of a window's end
    labels = np.where(rng.random(400) < 0.2, (at + 1) % 4, at)
    rows = [(i, v.tolist(), int(label)) for i, (v, label) in enumerate(zip(data, labels))]
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = hn.hard_negatives(table, F.col("vec_id") % 10 == 0)
    expected = brute_force(rows, lambda i: i % 10 == 0)
    assert len(expected) > 100
    assert sorted(map(tuple, found.collect())) == expected


def test_odd_rows(spark):
    nan = float("nan")
    rows = [(100, [1.0, 1.0], 1), (1, [1.0, 1.0], 1), (2, [1.0, 1.0], 2), (3, [0.9, 0.9], 2), (4, [], 1),
            (200, [-1.0], 3), (5, [1.0], 3), (6, [1.0, 0.0], 4)]
    unusable = [(7, [1.0, 1.0], None), (8, None, 2), (9, [nan, 1.0], 2), (10, [None, 1.0], 2), (None, [1.0, 1.0], 2)]
    repeated = [(2, [1.0, 1.0], 2), (3, [1.0, 1.0], 3)]
    table = spark.createDataFrame(rows + unusable + repeated, SCHEMA)
    found = hn.hard_negatives(table, F.col("vec_id") % 100 == 0, scale=10)
    # 0.9 is stored as slightly less, and so becomes 8. The empty vector scores 0, so only other zeros would be its negatives; 200's positive scores below 0
    assert sorted(map(tuple, found.collect())) == [(100, 1, 1, 2, 200, 200), (100, 1, 2, 3, 200, 160)]
    assert hn.hard_negatives(table.where("vec_id < 0"), F.col("vec_id") % 100 == 0).count() == 0
    assert hn.hard_negatives(table.where("vec_id = 1"), F.col("vec_id") % 100 == 0).count() == 0


def test_no_window_above_the_positive(spark):
    with pytest.raises(ValueError):
        hn.hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True), margins=hn.Margins(80, 120))
