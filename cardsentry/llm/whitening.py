"""Whitening: vectors centred, turned to their principal components and scaled to unit variance.

Equal vectors are collapsed first. The covariance is fitted on each different
vector, weighted by its copies or by one, and each different vector is whitened
once; the results are then joined back to all rows.

Vectors hold whole numbers, so that sums are exact: a deviation ``n * x - S`` has
no rounding, with ``n`` the total weight and ``S`` the weighted sum of a dimension.

Defined results: all vectors need the same length, otherwise an error is raised.
Without two different vectors there are no components and no rows. Only components
with variance are returned. Ids may be null or repeat; every row has its own result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsentry.llm.vectors import matrix
from cardsentry.session import cut_lineage

#: A vector with more than a share of 1 in this many of all rows is frequent; there can't be more of them than this.
FREQUENT = 1000
WIDEST_EXACT = 1 << 62
ROWS_AT_ONCE = 4096


def on_steps(vector: Column, steps: int, shift: int) -> Column:
    """Entries as whole numbers of ``steps`` to one, plus ``shift``; null if an entry is null, not finite or beyond 2**50."""
    fits = F.forall(vector, lambda c: c.isNotNull() & (F.abs(c.cast("double")) < float(1 << 50)))
    return F.when(fits, F.transform(vector, lambda c: F.floor(c.cast("double") * steps).cast("long") + shift))


@dataclass
class Whitening:
    """``total`` weight and weighted ``sums``; ``projection`` has one column for each component."""

    total: int
    sums: list[int]
    projection: np.ndarray
    explained: list[float]

    def deviations(self, x: np.ndarray) -> np.ndarray:
        """``n * x - S``, in Python's numbers where 64 bits could be too few."""
        widest = max(map(abs, self.sums), default=0) + self.total * int(np.abs(x).max(initial=0))
        kind = np.int64 if widest < WIDEST_EXACT else object
        return x.astype(kind) * self.total - np.array(self.sums, kind)

    def squares(self, deviations: np.ndarray) -> list[int | None]:
        """Sum of squares of each row; null where 64 bits can't hold it."""
        if (np.square(deviations.astype(float)).sum(axis=1) < WIDEST_EXACT).all():
            return np.square(deviations).sum(axis=1).tolist()
        exact = np.square(deviations.astype(object)).sum(axis=1)
        return [value if value < 1 << 63 else None for value in exact]


def weighted_products(vectors: DataFrame, column: str, centred: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of weight times the outer product of each centred vector with itself.

    Each task adds up its own matrix; matrices are summed row by row.
    """

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for start in range(0, len(batch), ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                x = centred(part[column].flatten().to_numpy().reshape(len(part), -1))
                total = total + (x * part["weight"].to_numpy()[:, None]).T @ x
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total))), pa.array(list(total))], ["place", "amounts"])

    def add(rows: pa.Table) -> pa.Table:
        return pa.table({"place": rows["place"][:1], "amounts": pa.array([matrix(rows["amounts"]).sum(axis=0)])})

    schema = "place long, amounts array<double>"
    parts = vectors.select(column, "weight").mapInArrow(multiply, schema)
    rows = parts.groupBy("place").applyInArrow(add, schema).orderBy("place").collect()  # one for each dimension
    return np.array([row.amounts for row in rows])


def weighted_sums(vectors: DataFrame, column: str, kind: str) -> list:
    """Weighted sum of each dimension."""
    entries = vectors.select(F.posexplode(column).alias("place", "entry"), "weight")
    sums = entries.groupBy("place").agg(F.sum(F.col("entry").cast(kind) * F.col("weight")).alias("sum"), F.count("*").alias("n"))
    found = sums.orderBy("place").collect()  # one for each dimension
    if len({row.n for row in found}) > 1:
        raise ValueError("all vectors need the same length")
    return [row["sum"] for row in found]


def fit(vectors: DataFrame, most: int) -> Whitening | None:
    """Fit the whitening to ``vectors`` (``x``, ``weight``); None if there is no variance."""
    total = vectors.agg(F.sum("weight")).first()[0] or 0
    sums = [int(value) for value in weighted_sums(vectors, "x", "decimal(20,0)")] if total else []
    if not sums:
        return None
    centring = Whitening(total, sums, np.zeros(0), [])
    covariance = weighted_products(vectors, "x", lambda x: centring.deviations(x).astype(float) / total) / total
    values, components = np.linalg.eigh(covariance)
    order = np.argsort(-values)[:most]
    order = order[values[order] > len(values) * np.finfo(float).eps * values.max()]
    if not len(order):
        return None
    projection = components[:, order] / np.sqrt(values[order])
    return Whitening(total, sums, projection, (values[order] / np.trace(covariance)).tolist())


def whiten(vectors: DataFrame, most: int = 16, weigh_copies: bool = False) -> DataFrame:
    """``id`` and whitened values of ``vectors`` (``id``, ``x``: array of long), one row for each of up to ``most`` components.

    Components are numbered from 1 by falling variance, of which ``explained`` is
    their share. ``deviation`` is the squared distance from the mean in units of
    ``1 / n``. ``identity_error`` tells how far the covariance of all whitened
    vectors is from the identity matrix.
    """
    rows = vectors.select("id", "x").where("x IS NOT NULL")
    weight = F.count("*") if weigh_copies else F.lit(1).cast("long")
    distinct = cut_lineage(rows.groupBy("x").agg(F.count("*").alias("copies"), weight.alias("weight")))
    fitted = fit(distinct, most)
    empty = "id {}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if fitted is None:
        return vectors.sparkSession.createDataFrame([], empty.format(vectors.schema["id"].dataType.simpleString()))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                deviations = fitted.deviations(part["x"].flatten().to_numpy().reshape(len(part), -1))
                whitened = deviations.astype(float) / fitted.total @ fitted.projection
                columns = [*part.columns, pa.array(fitted.squares(deviations), pa.int64()), pa.array(list(whitened))]
                yield pa.RecordBatch.from_arrays(columns, [*part.schema.names, "deviation", "whitened"])

    whitened = cut_lineage(distinct.mapInArrow(project, "x array<long>, copies long, weight long, deviation long, whitened array<double>"))
    means = np.array(weighted_sums(whitened, "whitened", "double")) / fitted.total
    covariance = weighted_products(whitened, "whitened", lambda w: w - means) / fitted.total
    error = float(np.abs(covariance - np.eye(len(covariance))).max())

    # Frequent vectors reach every task; no other one is hot in the shuffle.
    total = whitened.agg(F.sum("copies")).first()[0]
    is_frequent = F.col("copies") * FREQUENT > total
    results = whitened.select("x", "copies", "deviation", "whitened")
    frequent = F.broadcast(results.where(is_frequent))
    others = rows.join(frequent.select("x"), "x", "left_anti").join(results.where(~is_frequent), "x")
    found = rows.join(frequent, "x").unionByName(others)
    place = F.col("place")
    return found.select("id", "deviation", F.posexplode("whitened").alias("place", "value")).select(
        "id",
        (place + 1).alias("component"),
        F.lit(fitted.total).cast("long").alias("n"),
        "deviation",
        F.col("value").alias("whitened"),
        F.lit(fitted.explained)[place].alias("explained"),
        F.lit(error).alias("identity_error"),
    )
