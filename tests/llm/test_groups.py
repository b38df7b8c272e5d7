"""Components, SimHash groups and embedding groups against brute force."""

import numpy as np
import pytest
import xxhash

from concordia.llm import simhash, vectors
from concordia.llm.components import connected_components


def reachable(ids, linked):
    """The smallest id reachable from each position over a matrix of links."""
    least = list(ids)
    while True:
        new = [min([least[i], *(least[j] for j in np.flatnonzero(linked[i]))]) for i in range(len(ids))]
        if new == least:
            return least
        least = new


def test_components_of_chain_loops_and_nulls(spark):
    links = [(i, i + 1) for i in range(30)] + [(101, 100), (100, 101), (5, 5), (7, None)]
    rows = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert sorted(map(tuple, rows)) == [(i, 0) for i in range(1, 31)] + [(101, 100)]
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_simhash_of_short_and_blank_texts():
    one = xxhash.xxh64_intdigest(b"just two", 42)
    assert simhash.simhash("  Just\tTWO ") % 2**64 == one
    assert simhash.simhash(None) == simhash.simhash("") == simhash.simhash(" \n") == 0
    assert simhash.simhash("Ä b") != simhash.simhash("ä b")


def test_close_fingerprints_match_brute_force(spark):
    rng = np.random.default_rng(1)
    values = rng.integers(-(2**63), 2**63 - 1, 60)
    for bits in range(1, 7):
        flips = [sum(1 << int(b) for b in rng.choice(63, bits, replace=False)) for _ in range(20)]
        values = np.concatenate([values, values[:20] ^ np.array(flips)])
    values = np.unique(values)
    found = simhash.close_fingerprints(spark.createDataFrame([(int(v),) for v in values], "fingerprint long"))
    rows = [tuple(r) for r in found.collect()]
    values = [int(v) for v in values]
    close = lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count() <= 4
    expected = {(a, b) for a in values for b in values if a < b and close(a, b)}
    assert len(rows) == len(set(rows)) and set(rows) == expected


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"word{i}" for i in range(400))
    rows = [(3, text, "a"), (1, text, "b"), (1, text, "b"), (2, text + " end", "c"), (None, text, "d"),
            (9, "something else entirely is written here", "e"), (7, None, "f"), (8, "", "g")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.fingerprint) for r in kept.collect()) == [(1, "b"), (7, "f"), (9, "e")]
    assert simhash.drop_near_duplicates(docs.where("doc_id < 0")).count() == 0


def test_vector_groups_match_brute_force(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(150, 16))
    noisy = base[:60] + rng.normal(size=(60, 16)) * 0.18
    data = np.concatenate([base, noisy, base[:20], base[:5] * 3]).astype("float32")
    labels = [i % 2 for i in range(len(base))]
    labels += labels[:60] + labels[:20] + labels[:5]
    rows = [(i, v.tolist(), lab) for i, (v, lab) in enumerate(zip(data, labels))]
    found = {r.vec_id: r for r in vectors.group_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    unit = data.astype("float64") / np.linalg.norm(data.astype("float64"), axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.98) & np.equal.outer(labels, labels)
    np.fill_diagonal(linked, False)
    recall = sum(r.n_links for r in found.values()) / linked.sum()
    assert 0.97 <= recall <= 1
    least = reachable(range(len(rows)), linked)
    assert sum(found[i].component_id == least[i] for i in found) >= 0.97 * len(rows)


def test_unusable_vectors_link_with_nothing(spark):
    rows = [(1, [1.0, 0.0], 1), (2, [2.0, 0.0], 1), (3, [float("nan"), 1.0], 1), (4, None, 1), (5, [0.0, 0.0], 1),
            (6, [1.0, 0.0], None), (7, [1.0, 0.0, 0.0], 1), (8, [1.0, None], 1), (9, [], 1), (10, [1.0, 0.0], 1)]
    found = vectors.group_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"))
    linked = {r.vec_id: (r.n_links, r.component_id) for r in found.collect()}
    assert linked == {i: (2, 1) if i in (1, 2, 10) else (0, i) for i in range(1, 11)}
    assert vectors.group_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


@pytest.mark.parametrize("visits", [1, 7, 30])
def test_nearest_cells_match_full_grid(visits):
    rng = np.random.default_rng(3)
    units, books = rng.normal(size=(20, 8)), (rng.normal(size=(9, 4)), rng.normal(size=(9, 4)))
    grid = ((units[:, None, :4] - books[0]) ** 2).sum(2)[:, :, None] + ((units[:, None, 4:] - books[1]) ** 2).sum(2)[:, None]
    expected = grid.reshape(20, -1).argsort(axis=1)[:, :visits]
    assert (vectors.nearest_cells(units, books, visits) == expected).all()
