"""Small helpers that several operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_row(table: DataFrame, *columns: str | Column) -> DataFrame:
    """The whole row as one column ``row``, and ``columns``: no name of the table can clash with others then."""
    return table.select(F.struct("*").alias("row"), *columns)


def unpack_row(table: DataFrame, names: list[str], *added: str) -> DataFrame:
    """The columns ``names`` of ``row``, and ``added``, which replace those of the same name in their place."""
    kept = [F.col(name) if name in added else F.col("row")[name].alias(name) for name in names]
    return table.select(*kept, *[name for name in added if name not in names])
