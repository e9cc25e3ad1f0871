"""Streaming sinks with checkpoints, and helpers to run a query over everything available."""

from __future__ import annotations

import os
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

#: Partitions of a query's state, or two for each core if that is more.
STATE_PARTITIONS = 32


@dataclass(frozen=True)
class SinkPaths:
    """Where one streaming query writes its output and keeps its checkpoint."""

    output: str
    checkpoint: str

    @classmethod
    def under(cls, folder: str, name: str) -> "SinkPaths":
        return cls(os.path.join(folder, name, "data"), os.path.join(folder, name, "checkpoint"))


@contextmanager
def bounded_state(spark: SparkSession):
    """Queries started inside keep their state in a bounded number of partitions.

    Every micro-batch opens and commits the state of each partition, and starts a Python
    worker for it, however few rows it has. With the session's shuffle partitions, which
    are set for the size of a whole table, that would take longer than the rows do. A
    query that goes on from a checkpoint keeps the number that it began with.
    """
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, str(min(int(before), max(STATE_PARTITIONS, 2 * spark.sparkContext.defaultParallelism))))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def start_file_sink(
    df: DataFrame,
    paths: SinkPaths,
    output_mode: str = "append",
    available_now: bool = True,
    fmt: str = "parquet",
) -> StreamingQuery:
    """Append ``df`` to files at ``paths.output``, checkpointing progress and state.

    The file sink commits each micro-batch through its own log, so a restart
    from the checkpoint neither loses nor repeats rows.
    """
    writer = (
        df.writeStream.format(fmt)
        .option("path", paths.output)
        .option("checkpointLocation", paths.checkpoint)
        .outputMode(output_mode)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    with bounded_state(df.sparkSession):
        return writer.start()


def to_kafka(messages: DataFrame, key: str = "user_id") -> DataFrame:
    """Messages with a ``payload`` as Kafka records keyed by ``key``, so that a key's messages stay in order."""
    return messages.select(F.col(key).cast("string").alias("key"), F.col("payload").alias("value"))


def start_kafka_sink(
    messages: DataFrame, bootstrap_servers: str, topic: str, checkpoint: str, key: str = "user_id"
) -> StreamingQuery:
    """Publish messages to a Kafka topic until the query is stopped; a restart may repeat the last batch.

    Needs the Spark Kafka connector on the classpath.
    """
    return (
        to_kafka(messages, key).writeStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
        .start()
    )


def start_batch_writer(df: DataFrame, checkpoint: str, write_batch, output_mode: str = "append", available_now: bool = True):
    """Run ``write_batch(batch_df, batch_id)`` for every micro-batch, with a checkpoint."""
    writer = df.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint).outputMode(output_mode)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    with bounded_state(df.sparkSession):
        return writer.start()


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait until an ``availableNow`` query has processed everything available."""
    query.awaitTermination()
    return query


def read_sink(spark: SparkSession, paths: SinkPaths, schema: str | None = None) -> DataFrame:
    """The committed content of a file sink."""
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    return reader.parquet(paths.output)


def dropped_as_late(query: StreamingQuery) -> int:
    """Rows the query's stateful operators dropped for being behind the watermark."""
    total = 0
    for progress in query.recentProgress:
        for op in progress.get("stateOperators", []) if isinstance(progress, dict) else progress.stateOperators:
            value = op.get("numRowsDroppedByWatermark", 0) if isinstance(op, dict) else op.numRowsDroppedByWatermark
            total += int(value or 0)
    return total
