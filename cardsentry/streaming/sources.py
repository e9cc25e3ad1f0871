"""Streaming sources: the transaction and alert topics, or landed tables replayed as streams.

A message stream has the columns msg_id, topic_partition, topic_offset,
record_ts and payload, read from the earliest message. In production it comes
from Kafka; a replay reads the same columns from Parquet files, one
micro-batch per file when ``max_files_per_trigger`` is 1.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardsentry.sources import paths as fs_paths
from cardsentry.sources.tables import table_path

MESSAGE_SCHEMA = "msg_id BIGINT, topic_partition INT, topic_offset BIGINT, record_ts TIMESTAMP, payload STRING"
LANDED_SCHEMA = (
    "txn_id BIGINT, ingest_ts TIMESTAMP, card_id BIGINT, user_id BIGINT, latitude DOUBLE, longitude DOUBLE, "
    "value DOUBLE, `limit` DOUBLE, `timestamp` STRING"
)


#: Files and messages that a micro-batch takes at most, so that one key's share of it fits a worker.
FILES_PER_BATCH = 64
MESSAGES_PER_BATCH = 5_000_000


def parquet_stream(
    spark: SparkSession, location: str, schema: str | StructType, max_files_per_trigger: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the Parquet data at ``location``: a folder of files, or a single file."""
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
    if fs_paths.is_file(spark, location):
        folder, name = os.path.split(location)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(location)


def table_stream(
    spark: SparkSession, tables_dir: str, name: str, schema: str, max_files_per_trigger: int = FILES_PER_BATCH
) -> DataFrame:
    """Replay the landed table ``name`` as a stream, from its first row."""
    return parquet_stream(spark, table_path(tables_dir, name), schema, max_files_per_trigger)


def message_stream(
    spark: SparkSession, tables_dir: str, topic: str = "txn_feed", max_files_per_trigger: int = FILES_PER_BATCH
) -> DataFrame:
    """Raw messages of a topic stored as a table, undecoded, from the earliest one."""
    return table_stream(spark, tables_dir, topic, MESSAGE_SCHEMA, max_files_per_trigger)


def kafka_message_stream(spark: SparkSession, bootstrap_servers: str, topic: str) -> DataFrame:
    """Raw messages of a Kafka topic from the earliest offset, in the message layout.

    Needs the Spark Kafka connector on the classpath.
    """
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .option("failOnDataLoss", "true")
        .option("maxOffsetsPerTrigger", MESSAGES_PER_BATCH)
        .load()
    )
    return from_kafka(raw)


def from_kafka(records: DataFrame) -> DataFrame:
    """Kafka records in the message layout.

    Offsets repeat across partitions. ``msg_id`` has the partition above the
    offset, so it is unique and keeps the order inside a partition, which is
    where a keyed topic has all messages of one user.
    """
    return records.select(
        (F.shiftleft(F.col("partition").cast("long"), 44) + F.col("offset")).alias("msg_id"),
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("topic_offset"),
        F.col("timestamp").alias("record_ts"),
        F.col("value").cast("string").alias("payload"),
    )
