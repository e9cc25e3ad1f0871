"""Small landed-transaction tables built inside tests.

Rows are given in arrival order; times are seconds after 2024-01-01 00:00:00
UTC. Unless stated there is one user and one card with a limit of 100. The
rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cardsentry.operators.validate import clean_transactions

BASE = dt.datetime(2024, 1, 1)
SCHEMA = (
    "txn_id BIGINT, ingest_ts TIMESTAMP, card_id BIGINT, user_id BIGINT, latitude DOUBLE, longitude DOUBLE, "
    "value DOUBLE, `limit` DOUBLE, `timestamp` STRING"
)


def wire(seconds: int) -> str:
    return (BASE + dt.timedelta(seconds=seconds)).strftime("%Y-%m-%d %H:%M:%S")


def landed(spark: SparkSession, rows: list[dict]) -> DataFrame:
    out = []
    for i, r in enumerate(rows, start=1):
        out.append((
            i,
            dt.datetime(2030, 1, 1) + dt.timedelta(seconds=i),
            r.get("card", 1),
            r.get("user", 1),
            r.get("lat", 0.0),
            r.get("lon", 0.0),
            float(r.get("value", 150.0)),
            float(r.get("limit", 100.0)),
            wire(r["at"]),
        ))
    return spark.createDataFrame(out, SCHEMA)


def clean(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return clean_transactions(landed(spark, rows))
