"""Blocks of vectors: rows of a few thousand vectors each, packed for matrix work in tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """True for vectors that are not null or zero and hold only finite numbers."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def with_blocks(vectors: DataFrame, keys: list[str], most: int) -> DataFrame:
    """Add ``block`` and ``blocks``: vectors of equal ``keys`` fall evenly into blocks of about ``most`` rows."""
    counts = vectors.groupBy(*keys).agg(F.ceil(F.count("*") / most).cast("int").alias("blocks"))
    return vectors.join(counts, keys).withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists as a double matrix."""
    return column.combine_chunks().flatten().to_numpy().astype(np.float64).reshape(len(column), -1)


def packed(array: np.ndarray) -> bytes:
    return np.ascontiguousarray(array).tobytes()


def unpacked(value: pa.Scalar, kind: type, width: int = 1) -> np.ndarray:
    flat = np.frombuffer(value.as_buffer(), kind)
    return flat if width == 1 else flat.reshape(-1, width)
