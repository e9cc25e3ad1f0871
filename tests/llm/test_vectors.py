"""Vector links and nearest vectors, against all pairs."""

import math
import time

import numpy as np
import pytest

from cardsentry.llm import nearest, vector_links
from cardsentry.llm.small_world import SmallWorld

SCHEMA = "vec_id long, embedding array<float>, label int, id long, links long"


def vectors():
    """Random vectors, near and exact copies, and odd ones; ids in no order."""
    pick = np.random.default_rng(8)
    base = pick.standard_normal((120, 16)).astype(np.float32)
    near = base[:60] + pick.standard_normal((60, 16)).astype(np.float32) * 0.15
    rows = [(i * 7 % 241, v.tolist(), i % 3) for i, v in enumerate([*base, *near, *base[:30], *(2 * base[:20])])]
    rows += [(300, None, 0), (320, [0.0] * 16, 0), (340, [None] + [1.0] * 15, 0), (360, [math.nan] + [1.0] * 15, 0), (380, base[0].tolist(), None), (400, [1.0, 2.0], 0), (420, [math.inf] * 16, 1)]
    return [(*row, 0, 0) for row in rows]


def fine(vector):
    return vector is not None and all(x is not None and math.isfinite(x) for x in vector) and any(vector)


@pytest.mark.parametrize("shard", [8192, 20])
def test_links_equal_all_pairs(spark, monkeypatch, shard):
    monkeypatch.setattr(vector_links, "SHARD", shard)
    rows = vectors()
    near = {row[0]: {row[0]} for row in rows}
    for a, u, label, *_ in rows:
        for b, v, other, *_ in rows:
            if a != b and label is not None and label == other and fine(u) and fine(v) and len(u) == len(v):
                u64, v64 = np.array(u, np.float32).astype(float), np.array(v, np.float32).astype(float)
                if u64 @ v64 / np.linalg.norm(u64) / np.linalg.norm(v64) >= 0.93:
                    near[a].add(b)
    reach = dict(near)
    while (wider := {a: set().union(*[reach[b] for b in own]) for a, own in reach.items()}) != reach:
        reach = wider
    found = vector_links.linked_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {tuple(row) for row in found} == {(a, len(near[a]) - 1, min(reach[a]), a == min(reach[a])) for a in near}
    assert len(found) == len(rows)


@pytest.mark.parametrize("block", [16384, 50])
def test_nearest_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(nearest, "INDEX_BLOCK", block)
    table = spark.createDataFrame(vectors(), SCHEMA)
    found = nearest.nearest_vectors(table.where("vec_id % 20 = 0"), table, 20, confidence=0.9999).collect()
    usable = [(a, np.array(v, np.float32).astype(float)) for a, v, *_ in vectors() if fine(v) and len(v) == 16]
    expected = []
    for query, v in usable:
        if query % 20 == 0:
            best = sorted((-float((v * u).sum()), a) for a, u in usable if a != query)[:20]
            expected += [(query, rank, a, pytest.approx(-s)) for rank, (s, a) in enumerate(best, 1)]
    assert sorted(map(tuple, found)) == sorted(expected, key=lambda row: row[:2])


def test_empty_vector_tables(spark):
    table = spark.createDataFrame([], SCHEMA)
    assert vector_links.linked_vectors(table).count() == 0
    assert nearest.nearest_vectors(table, table).count() == 0


def test_graph_finds_nearest_vectors():
    points = np.random.default_rng(2).standard_normal((3000, 24))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    found, _ = SmallWorld(points).search(points[:200], 64)
    exact = np.argsort(-(points[:200] @ points.T), 1)[:, :10]
    assert np.mean([len(set(a) & set(b)) / 10 for a, b in zip(found, exact, strict=True)]) > 0.9


def test_chi_square_points():
    assert nearest.chi_square_point(0.95, 8) == pytest.approx(15.507, abs=1e-3)


def test_dense_groups_are_linked_in_full(spark):
    pick = np.random.default_rng(2)
    centre = pick.normal(size=16)
    rows = [(i, (centre + 0.02 * pick.normal(size=16)).tolist(), 1) for i in range(8000)] + [(9000, (-centre).tolist(), 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    started = time.perf_counter()
    found = {(row.n_links, row.component_id): row["count"] for row in vector_links.linked_vectors(table).groupBy("n_links", "component_id").count().collect()}
    assert found == {(7999, 0): 8000, (0, 9000): 1}
    assert time.perf_counter() - started < 120


def test_usual_confidence_finds_nearly_all_nearest(spark):
    pick = np.random.default_rng(5)
    vectors = pick.standard_normal((40, 32))[pick.integers(0, 40, 4000)] + 0.4 * pick.standard_normal((4000, 32))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = nearest.nearest_vectors(table.where("vec_id % 20 = 0"), table).collect()
    product = vectors[::20] @ vectors.T
    product[np.arange(200), np.arange(0, 4000, 20)] = -np.inf
    best = np.argsort(-product, 1)[:, :20]
    right = sum(row.vec_id in best[row.query_id // 20] for row in found)
    assert len(found) == 4000 and right >= 0.9 * 4000
