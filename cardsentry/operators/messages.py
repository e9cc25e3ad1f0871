"""Transaction and alert messages: decoding, rejecting, encoding and summarising."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.functions.json_codec import decode_alerts, decode_transactions, encode_object
from cardsentry.functions.timefmt import epoch_seconds, floor_to_seconds
from cardsentry.schema import ALERT_WIRE_FIELDS, TXN_WIRE_FIELDS

DECODED_COLUMNS = (
    "msg_id", "record_ts", "card_id", "user_id", "latitude", "longitude", "value", "limit", "timestamp", "event_time",
)


def ingest_transactions(feed: DataFrame) -> DataFrame:
    """Accepted transaction messages as typed rows, with ``event_time``.

    Every message stands alone: a redelivered message is a second row. Works on
    a batch or a streaming DataFrame; a bad message never fails the job.
    """
    needed = feed.select("msg_id", "record_ts", "payload")
    return decode_transactions(needed).where(F.col("reason").isNull()).select(*DECODED_COLUMNS)


def ingest_rejects(feed: DataFrame) -> DataFrame:
    """Messages that decoding rejects, with the raw payload and the reason."""
    return decode_transactions(feed).where(F.col("reason").isNotNull()).select("msg_id", "record_ts", "payload", "reason")


def with_event_seconds(decoded: DataFrame) -> DataFrame:
    """Add ``t``, whole epoch seconds of ``event_time``, the clock the rules use."""
    return decoded.withColumn("t", epoch_seconds(F.col("event_time")))


def read_alerts(feed: DataFrame, keep_payload: bool = False) -> DataFrame:
    """Alert messages that are one JSON object, decoded by field name; others are left out.

    ``keep_payload`` also keeps the raw text, for summaries of repeated messages.
    """
    return decode_alerts(feed).select(
        "msg_id", "topic_partition", "topic_offset", "record_ts", *ALERT_WIRE_FIELDS, "event_time",
        *(["payload"] if keep_payload else []),
    )


def encode_alerts(alerts: DataFrame, id_cols: tuple[str, ...] = ("msg_id",)) -> DataFrame:
    """Alert rows as JSON messages, keys in wire order with the label before the time."""
    return alerts.select(*id_cols, encode_object(ALERT_WIRE_FIELDS).alias("payload"))


def publish_messages(clean: DataFrame) -> DataFrame:
    """Valid transactions as transaction messages keyed by user, as the producer sends them."""
    return clean.select(
        "txn_id",
        F.col("user_id").cast("string").alias("msg_key"),
        encode_object(TXN_WIRE_FIELDS).alias("payload"),
    )


def alert_feed_summary(alerts: DataFrame) -> DataFrame:
    """Messages and distinct payload texts per (label, UTC hour of record time).

    ``alerts`` is :func:`read_alerts` with ``keep_payload=True``.
    """
    hour = floor_to_seconds(F.col("record_ts"), 3600)
    return alerts.groupBy("anomaly", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("n_messages"), F.countDistinct("payload").alias("n_distinct")
    )
