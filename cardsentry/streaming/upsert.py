"""A table with one row per key, merged by micro-batches.

Keys are dealt into buckets. A batch writes new versions of the buckets that it
touches, under ``v<batch>/bucket=<n>``, and marks the batch as complete. Readers
take each bucket's newest complete version. A batch that is run again after a
failure finds the same earlier versions and writes the same result.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.sources import paths

BUCKETS = 64
COMPLETE = "complete"


def _newest(spark: SparkSession, folder: str, before: str = "w") -> dict[str, str]:
    """The newest complete version of each bucket, by bucket."""
    found = {}
    for version in sorted(v for v in paths.list_names(spark, folder) if v < before):
        names = paths.list_names(spark, os.path.join(folder, version))
        if COMPLETE in names:
            found |= {name: os.path.join(folder, version, name) for name in names if name.startswith("bucket=")}
    return found


def upsert_writer(folder: str, key: str, order: str, buckets: int = BUCKETS) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that keeps the row with the greatest ``order`` of each key; null comes first."""
    replaced: list[str] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, version = batch.sparkSession, f"v{batch_id + 1:010d}"
        rows = batch.withColumn("bucket", F.pmod(F.hash(key), F.lit(buckets)))
        touched = {f"bucket={row.bucket}" for row in rows.select("bucket").distinct().collect()}  # at most ``buckets``
        known = {name: path for name, path in _newest(spark, folder, version).items() if name in touched}
        if known:
            stored = spark.read.schema(batch.schema).parquet(*known.values())
            rows = rows.unionByName(stored.withColumn("bucket", F.pmod(F.hash(key), F.lit(buckets))))
        place = F.coalesce(F.col(order), F.lit(-(2**63)))
        latest = rows.groupBy("bucket", key).agg(F.max_by(F.struct(*batch.columns), place).alias("row"))
        target = os.path.join(folder, version)
        latest.select("bucket", "row.*").repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(target)
        paths.create_marker(spark, os.path.join(target, COMPLETE))
        # The last batch may run again, so what it replaced goes only now.
        while replaced:
            paths.delete_folder(spark, replaced.pop())
        replaced.extend(path for path in known.values() if path.startswith(tuple(own)))
        own.append(os.path.join(target, ""))

    own: list[str] = []
    return write


def read_upserted(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """All rows of the table."""
    newest = _newest(spark, folder)
    return spark.read.schema(schema).parquet(*newest.values()) if newest else spark.createDataFrame([], schema)
