"""Reading the landed tables.

Every table is one Parquet dataset named after the table inside a folder the
caller names. Reads go through ``spark.read.parquet`` so that column pruning
and filter pushdown reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = ("card_txns", "txn_feed", "alert_feed", "location_store", "card_accounts", "user_homes")


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` under ``tables_dir``."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``name`` from ``tables_dir`` as a DataFrame."""
    return spark.read.parquet(table_path(tables_dir, name))
