"""Projection of flagged transactions to the alert layout."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.schema import ALERT_WIRE_FIELDS


def tag_alerts(df: DataFrame, label: str, id_cols: tuple[str, ...] = ("txn_id",)) -> DataFrame:
    """Project rows to ``id_cols`` plus the alert fields in wire order, with ``anomaly``
    set to ``label`` whatever it was before."""
    cols = [F.lit(label).alias("anomaly") if c == "anomaly" else F.col(c) for c in ALERT_WIRE_FIELDS]
    return df.select(*id_cols, *cols)
