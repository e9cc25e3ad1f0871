"""Nearest vectors by inner product, with stable projections in kd-trees.

Appending one coordinate makes all vectors of a block equally long, so the
largest inner product is the smallest Euclidean distance. A few random Gaussian
directions keep distances up to a known spread: the projected squared distance
over the true one follows a chi-square distribution. A kd-tree over the
projections gives its leaves in order of projected distance. All vectors of a
leaf are verified on the original numbers. The search stops when a vector nearer
than the current last one would, with the wanted confidence, have come up in an
earlier leaf.

Every row is indexed, in blocks; every block answers every query, and the best
answers of the blocks are merged.

Defined results: vectors that are null, zero or hold null or non-finite numbers
neither ask nor answer; of rows with the same ``vec_id`` one counts; vectors are
compared only with those of the same length.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsentry.llm.vectors import matrix, packed, unpacked, usable, with_blocks
from cardsentry.session import cut_lineage

INDEX_BLOCK = 16384
QUERY_BLOCK = 512
LEAF = 256
DIRECTIONS = 8


def chi_square_point(share: float, freedom: int = DIRECTIONS) -> float:
    """The value below which a chi-square variable with an even number of degrees falls with probability ``share``."""
    below = lambda x: 1 - math.exp(-x / 2) * sum((x / 2) ** k / math.factorial(k) for k in range(freedom // 2))
    low, high = 0.0, 1000.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if below(middle) < share else (low, middle)
    return high


def directions(width: int) -> np.ndarray:
    return np.random.default_rng(width).standard_normal((width + 1, DIRECTIONS))


def leaves(points: np.ndarray) -> list[np.ndarray]:
    """Row numbers of the leaves of a kd-tree: halves along the widest side, down to ``LEAF`` rows."""
    todo, done = [np.arange(len(points))], []
    while todo:
        rows = todo.pop()
        if len(rows) <= LEAF:
            done.append(rows)
            continue
        side = np.argmax(np.ptp(points[rows], 0))
        order = np.argpartition(points[rows, side], len(rows) // 2)
        todo += [rows[order[: len(rows) // 2]], rows[order[len(rows) // 2 :]]]
    return done


def _read(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors in ascending order of id, each id once."""
    ids, vectors = table["id"].to_numpy(), matrix(table["embedding"])
    order = np.lexsort([*vectors.T[::-1], ids])
    ids, vectors = ids[order], vectors[order]
    first = np.concatenate([[True], ids[1:] != ids[:-1]])
    return ids[first], vectors[first]


def pack(table: pa.Table) -> pa.Table:
    """One row with all ids and vectors of a block."""
    ids, vectors = _read(table)
    return pa.table({
        "width": table["width"][:1], "block": table["block"][:1],
        "ids": [packed(ids)], "vectors": [packed(vectors)],
    })


class ProjectedTree:
    """The index of one block."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, wanted: int):
        # Equal vectors tie, and of those only the smallest ids can be among the nearest.
        order = np.lexsort([ids, *vectors.T])
        ids, vectors = ids[order], vectors[order]
        start = np.flatnonzero(np.concatenate([[True], (vectors[1:] != vectors[:-1]).any(1)]))
        place = np.arange(len(ids)) - np.repeat(start, np.diff([*start, len(ids)]))
        ids, vectors = ids[place <= wanted], vectors[place <= wanted]
        self.square = (vectors**2).sum(1)
        self.longest = self.square.max()
        level = np.sqrt(np.maximum(0, self.longest - self.square))
        points = np.column_stack([vectors, level]) @ directions(vectors.shape[1])
        parts = leaves(points)
        self.low = np.array([points[rows].min(0) for rows in parts])
        self.high = np.array([points[rows].max(0) for rows in parts])
        self.members = parts
        self.ids, self.vectors = ids, vectors

    def search(self, query_ids: np.ndarray, queries: np.ndarray, wanted: int, confidence: float) -> tuple[np.ndarray, ...]:
        """Query number, inner product and id of each query's nearest vectors, nearest first."""
        count = len(queries)
        points = np.column_stack([queries, np.zeros(count)]) @ directions(queries.shape[1])
        away = np.zeros((count, len(self.low)))
        for k in range(DIRECTIONS):
            away += np.maximum(0, np.maximum(self.low[:, k] - points[:, k, None], points[:, k, None] - self.high[:, k])) ** 2
        order = np.argsort(away, 1, kind="stable")
        bound = np.take_along_axis(away, order, 1)
        spread, length = chi_square_point(confidence), (queries**2).sum(1)
        found = (np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64))  # query, inner product, id
        last = np.full(count, -np.inf)
        active = np.arange(count)
        for step in range(order.shape[1]):
            distance = np.maximum(0, length[active] + self.longest - 2 * last[active])
            active = active[~np.isfinite(last[active]) | (bound[active, step] <= spread * distance)]
            if not len(active):
                break
            fresh = [found]
            leaf = order[active, step]
            for number in np.unique(leaf):
                fresh.append(self._verify(self.members[number], active[leaf == number], query_ids, queries, last, wanted))
            found, last = best_of([np.concatenate(part) for part in zip(*fresh, strict=True)], count, wanted)
        return found

    def _verify(self, rows, asking, query_ids, queries, last, wanted):
        """Vectors of one leaf that are at least as near as what some queries have."""
        product = queries[asking] @ self.vectors[rows].T
        product[self.ids[rows] == query_ids[asking, None]] = -np.inf
        bar = last[asking]
        if len(rows) > wanted:
            bar = np.maximum(bar, np.partition(product, -wanted, 1)[:, -wanted])
        slack = 1e-12 * self.longest + 1e-9 * np.abs(product)  # of a product by rounding
        query, row = np.nonzero(np.isfinite(product) & (product >= bar[:, None] - slack))
        query, row = asking[query], rows[row]
        # Summed in one fixed order, so that equal vectors get equal scores.
        return query, (self.vectors[row] * queries[query]).sum(1), self.ids[row]


def best_of(found: list[np.ndarray], count: int, wanted: int) -> tuple[tuple[np.ndarray, ...], np.ndarray]:
    """The ``wanted`` best of each query, and each query's last score (-inf while there are fewer)."""
    query, score, name = found
    order = np.lexsort([name, -score, query])
    query, score, name = query[order], score[order], name[order]
    place = np.arange(len(query)) - np.searchsorted(query, query)
    last = np.full(count, -np.inf)
    last[query[place == wanted - 1]] = score[place == wanted - 1]
    keep = place < wanted
    return (query[keep], score[keep], name[keep]), last


def _search_block(wanted: int, confidence: float):
    def search(asked: pa.Table, indexed: pa.Table) -> pa.Table:
        if not len(asked) or not len(indexed):
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        width = asked["width"][0].as_py()
        read = lambda table: (unpacked(table["ids"][0], np.int64), unpacked(table["vectors"][0], np.float64, width))
        query_ids, queries = read(asked)
        query, score, name = ProjectedTree(*read(indexed), wanted).search(query_ids, queries, wanted, confidence)
        return pa.table({"query_id": query_ids[query], "vec_id": name, "score": score})

    return search


def nearest_vectors(queries: DataFrame, vectors: DataFrame, wanted: int = 20, confidence: float = 0.97) -> DataFrame:
    """For each query the ``wanted`` nearest other vectors: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both tables have ``vec_id`` and ``embedding``. ``confidence`` is the chance
    that a nearer vector would have been seen before the search stopped.
    """
    packed_row = "width int, block int, ids binary, vectors binary"

    def blocks(table: DataFrame, most: int) -> DataFrame:
        usable_rows = table.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).select(
            F.col("vec_id").alias("id"), "embedding", F.size("embedding").alias("width")
        )
        return cut_lineage(with_blocks(usable_rows, ["width"], most).groupBy("width", "block").applyInArrow(pack, packed_row))

    asked, indexed = blocks(queries, QUERY_BLOCK), blocks(vectors, INDEX_BLOCK)
    numbers = lambda table, name: table.groupBy("width").agg(F.collect_set("block").alias(name))
    pair = ["width", "asked", "indexed"]
    every_index = asked.withColumnRenamed("block", "asked").join(numbers(indexed, "all"), "width").withColumn("indexed", F.explode("all")).drop("all")
    every_query = indexed.withColumnRenamed("block", "indexed").join(numbers(asked, "all"), "width").withColumn("asked", F.explode("all")).drop("all")
    found = every_index.groupBy(*pair).cogroup(every_query.groupBy(*pair)).applyInArrow(
        _search_block(wanted, confidence), "query_id long, vec_id long, score double"
    )
    nearest = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= wanted).select("query_id", "rank", "vec_id", "score")
