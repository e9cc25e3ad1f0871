"""Whitening against numpy on the full matrix."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardsentry.llm import whitening

ROWS = "id long, v array<double>"


def whiten(table, **options):
    return whitening.whiten(table.select("id", whitening.on_steps(F.col("v"), 64, 1_000_000).alias("x")), **options)


def vectors(count=300, width=6):
    pick = np.random.default_rng(5)
    different = pick.normal(size=(count, width)) @ np.diag(range(1, width + 1))
    copied = np.concatenate([different, np.repeat(different[:1], count, 0)])
    return [(i, row.tolist()) for i, row in enumerate(copied)]


@pytest.mark.parametrize("weigh_copies", [False, True])
@pytest.mark.parametrize("frequent", [1, whitening.FREQUENT])
def test_whitening_equals_numpy(spark, monkeypatch, weigh_copies, frequent):
    monkeypatch.setattr(whitening, "FREQUENT", frequent)
    rows = vectors()
    odd = [(1000, None), (1001, [1.0, None] * 3), (1002, [float("nan")] * 6), (1003, [float("inf")] * 6), (None, rows[1][1]), (7, rows[7][1])]
    found = whiten(spark.createDataFrame(rows + odd, ROWS), most=4, weigh_copies=weigh_copies).collect()
    x = np.floor(np.array([v for _, v in rows + odd[4:]]) * 64).astype(int) + 1_000_000
    listed = x if weigh_copies else np.unique(x, axis=0)
    n, sums = len(listed), listed.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(listed.T, bias=True))
    assert len(found) == 4 * len(x)
    by_row = {}
    for row in found:
        by_row.setdefault((row.id, row.deviation), []).append(row)
    signs = {}
    for (i, _), v in zip(rows + odd[4:], x):
        got = sorted(by_row[(i, int(((n * v - sums) ** 2).sum()))], key=lambda row: row.component)
        for row in got:
            expected = (v - sums / n) @ axes[:, -row.component] / np.sqrt(values[-row.component])
            sign = signs.setdefault(row.component, np.sign(expected * row.whitened))
            assert row.whitened == pytest.approx(sign * expected, abs=1e-9)
            assert row.explained == pytest.approx(values[-row.component] / values.sum(), rel=1e-9)
            assert row.n == n and row.identity_error < 1e-9


def test_large_deviations_are_exact_or_null(spark):
    rows = [(1, [3e7, 0.0]), (2, [-3e7, 1.0]), (3, [1e14, 2.0])]
    found = {row.id: row.deviation for row in whiten(spark.createDataFrame(rows, ROWS)).where("component = 1").collect()}
    x = [[int(c * 64) + 1_000_000 for c in v] for _, v in rows]
    sums = [sum(column) for column in zip(*x)]
    exact = [sum((3 * c - s) ** 2 for c, s in zip(v, sums)) for v in x]
    assert [found[i] for i in (1, 2, 3)] == [value if value < 1 << 63 else None for value in exact]


def test_nothing_to_whiten(spark):
    for rows in ([], [(1, None)], [(1, [])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]):
        assert whiten(spark.createDataFrame(rows, ROWS)).count() == 0
    with pytest.raises(ValueError):
        whiten(spark.createDataFrame([(1, [1.0]), (2, [1.0, 2.0])], ROWS))
