"""Batch jobs over the landed tables.

Each job takes a SparkSession and the folder holding the tables and returns a
lazy DataFrame; nothing is collected. Detectors read the valid, deduplicated
rows of ``card_txns`` (see :func:`clean`), feed jobs the decoded ``txn_feed``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.functions.json_codec import encode_object
from cardsentry.functions.timefmt import render_wire_time
from cardsentry.operators import alerts as alert_ops
from cardsentry.operators import (
    breaches,
    bursts,
    cascade,
    enrich,
    incidents,
    locations,
    messages,
    revisions,
    sweep,
    travel,
    validate,
)
from cardsentry.schema import ALERT_WIRE_FIELDS, DEFAULT_SETTINGS, LABEL_TRAVEL, RuleSettings
from cardsentry.session import cut_lineage
from cardsentry.sources.tables import read_table

FILES_PER_DAY = 16


def clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid landed transactions, one per txn_id, with event_time and epoch seconds ``t``."""
    return validate.clean_transactions(read_table(spark, tables_dir, "card_txns"))


def landed_valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid landed transactions with ``t``, copies not yet collapsed.

    The detectors shuffle by their own keys (user or card and a time segment)
    and collapse identical copies inside that shuffle, which saves a
    data-sized shuffle by txn_id.
    """
    return validate.clean_transactions(read_table(spark, tables_dir, "card_txns"), dedupe=False)


def feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted feed messages with epoch seconds ``t``."""
    return messages.with_event_seconds(messages.ingest_transactions(read_table(spark, tables_dir, "txn_feed")))


# Validation -------------------------------------------------------------------------------------


def clean_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The valid landed transactions, every source column plus event_time."""
    return clean(spark, tables_dir).drop("t")


def quarantine_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed transactions failing validation, with the first failed check."""
    return validate.quarantine_transactions(read_table(spark, tables_dir, "card_txns"))


def event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed event time, its epoch seconds and its wire text rendered back."""
    return clean(spark, tables_dir).select(
        "txn_id", "timestamp", "event_time", "t", render_wire_time(F.col("event_time")).alias("rendered")
    )


def over_limit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid transactions whose amount is strictly over their own limit."""
    rows = clean(spark, tables_dir)
    return rows.where(F.col("value") > F.col("limit")).select("txn_id", "card_id", "user_id", "value", "limit", "timestamp")


def tag_alerts(spark: SparkSession, tables_dir: str, label: str = LABEL_TRAVEL) -> DataFrame:
    """Every valid transaction projected to the alert layout with ``label``."""
    return alert_ops.tag_alerts(clean(spark, tables_dir), label)


# Travel -----------------------------------------------------------------------------------------


def previous_location(spark: SparkSession, tables_dir: str, settings: RuleSettings = DEFAULT_SETTINGS) -> DataFrame:
    return travel.previous_location(landed_valid(spark, tables_dir), settings)


def travel_distance(spark: SparkSession, tables_dir: str, settings: RuleSettings = DEFAULT_SETTINGS) -> DataFrame:
    return travel.travel_distance(landed_valid(spark, tables_dir), settings)


def travel_speed(spark: SparkSession, tables_dir: str, settings: RuleSettings = DEFAULT_SETTINGS) -> DataFrame:
    return travel.travel_speed(landed_valid(spark, tables_dir), settings)


def impossible_travel(spark: SparkSession, tables_dir: str, settings: RuleSettings = DEFAULT_SETTINGS) -> DataFrame:
    return travel.impossible_travel(landed_valid(spark, tables_dir), settings)


def impossible_travel_arrival_order(
    spark: SparkSession, tables_dir: str, settings: RuleSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """The travel rule over each user's rows in arrival order, as a live job sees them."""
    return travel.impossible_travel(landed_valid(spark, tables_dir), settings, order="arrival")


def seeded_impossible_travel(
    spark: SparkSession, tables_dir: str, settings: RuleSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """The travel rule continuing from the last-location store of an earlier run."""
    stored = locations.load_location_store(read_table(spark, tables_dir, "location_store"))
    return travel.seeded_impossible_travel(landed_valid(spark, tables_dir), stored, settings)


# Bursts -----------------------------------------------------------------------------------------


def user_minute_counts(spark: SparkSession, tables_dir: str, settings: RuleSettings = DEFAULT_SETTINGS) -> DataFrame:
    return bursts.user_minute_counts(landed_valid(spark, tables_dir), settings)


def burst_minutes(spark: SparkSession, tables_dir: str, settings: RuleSettings = DEFAULT_SETTINGS) -> DataFrame:
    return bursts.burst_minutes(landed_valid(spark, tables_dir), settings)


def transaction_bursts(spark: SparkSession, tables_dir: str, settings: RuleSettings = DEFAULT_SETTINGS) -> DataFrame:
    return bursts.transaction_bursts(landed_valid(spark, tables_dir), settings)


def bursts_by_arrival_time(
    spark: SparkSession, tables_dir: str, settings: RuleSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """The burst rule on the broker's record clock instead of the payload time."""
    rows = landed_valid(spark, tables_dir)
    rows = rows.withColumn("_arrival_s", bursts.arrival_seconds(rows))
    return bursts.transaction_bursts(rows, settings, time_col="_arrival_s")


# Limit breaches ---------------------------------------------------------------------------------


def recent_card_history(spark: SparkSession, tables_dir: str, settings: RuleSettings = DEFAULT_SETTINGS) -> DataFrame:
    return breaches.recent_card_history(landed_valid(spark, tables_dir), settings)


def trailing_breach_counts(
    spark: SparkSession, tables_dir: str, settings: RuleSettings = DEFAULT_SETTINGS
) -> DataFrame:
    return breaches.trailing_breach_counts(landed_valid(spark, tables_dir), settings).drop("t")


def breach_triggers(spark: SparkSession, tables_dir: str, settings: RuleSettings = DEFAULT_SETTINGS) -> DataFrame:
    return breaches.breach_triggers(landed_valid(spark, tables_dir), settings).drop("t")


def limit_breaches(spark: SparkSession, tables_dir: str, settings: RuleSettings = DEFAULT_SETTINGS) -> DataFrame:
    return breaches.limit_breaches(landed_valid(spark, tables_dir), settings)


def limit_breaches_once(spark: SparkSession, tables_dir: str, settings: RuleSettings = DEFAULT_SETTINGS) -> DataFrame:
    return breaches.limit_breaches_once(landed_valid(spark, tables_dir), settings)


# Rules combined ---------------------------------------------------------------------------------


def anomaly_cascade(spark: SparkSession, tables_dir: str, settings: RuleSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The serial detector: travel, bursts among those, limit breaches among those."""
    return cascade.anomaly_cascade(landed_valid(spark, tables_dir), settings, "each_trigger", keep=cut_lineage)


def anomaly_cascade_once(spark: SparkSession, tables_dir: str, settings: RuleSettings = DEFAULT_SETTINGS) -> DataFrame:
    return cascade.anomaly_cascade(landed_valid(spark, tables_dir), settings, "once")


def travel_then_burst(spark: SparkSession, tables_dir: str, settings: RuleSettings = DEFAULT_SETTINGS) -> DataFrame:
    return cascade.travel_then_burst(landed_valid(spark, tables_dir), settings)


def independent_anomalies(spark: SparkSession, tables_dir: str, settings: RuleSettings = DEFAULT_SETTINGS) -> DataFrame:
    return cascade.independent_anomalies(landed_valid(spark, tables_dir), settings)


def alert_counts_per_card(spark: SparkSession, tables_dir: str, settings: RuleSettings = DEFAULT_SETTINGS) -> DataFrame:
    return cascade.alert_counts_per_card(cascade.independent_anomalies(landed_valid(spark, tables_dir), settings))


def rule_threshold_sweep(spark: SparkSession, tables_dir: str, settings: RuleSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Transactions and users that each rule would flag at other thresholds, to tune the detector on past traffic."""
    return sweep.rule_threshold_sweep(landed_valid(spark, tables_dir), settings)


def alert_incidents(spark: SparkSession, tables_dir: str, settings: RuleSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Flagged transactions of a user grouped into cases for review, split by pauses of over half an hour."""
    return incidents.alert_incidents(landed_valid(spark, tables_dir), settings)


def daily_alert_changes(spark: SparkSession, tables_dir: str, settings: RuleSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Alerts that each day's arrivals raise or, with rows that came late, withdraw."""
    return revisions.daily_alert_changes(landed_valid(spark, tables_dir), settings, keep=cut_lineage)


def export_alerts(spark: SparkSession, tables_dir: str, settings: RuleSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Cascade alerts of the landed transactions as JSON alert messages."""
    alerts = cascade.anomaly_cascade(landed_valid(spark, tables_dir), settings, "each_trigger", keep=cut_lineage)
    return messages.encode_alerts(alerts, ("trigger_id", "txn_id"))


def feed_anomaly_cascade(spark: SparkSession, tables_dir: str, settings: RuleSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The whole detection job replayed over the raw feed, message ids in place of txn ids."""
    alerts = cascade.anomaly_cascade(
        feed(spark, tables_dir), settings, "each_trigger", id_col="msg_id", keep=cut_lineage
    )
    return alerts.withColumn("payload", encode_object(ALERT_WIRE_FIELDS))


# Lookups and locations --------------------------------------------------------------------------


def enrich_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich.enrich_transactions(
        clean(spark, tables_dir), read_table(spark, tables_dir, "card_accounts"), read_table(spark, tables_dir, "user_homes")
    )


def home_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich.home_distance(clean(spark, tables_dir), read_table(spark, tables_dir, "user_homes"))


def jitter_locations(spark: SparkSession, tables_dir: str, radius_m: float = 100.0, seed: int = 7) -> DataFrame:
    return enrich.jitter_locations(clean(spark, tables_dir), radius_m, seed)


def last_known_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return locations.last_known_location(landed_valid(spark, tables_dir))


def load_location_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return locations.load_location_store(read_table(spark, tables_dir, "location_store"))


def last_location_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The location store after merging this batch's last positions."""
    stored = locations.load_location_store(read_table(spark, tables_dir, "location_store"))
    return locations.last_location_upsert(stored, locations.last_known_location(landed_valid(spark, tables_dir)))


# Messages ---------------------------------------------------------------------------------------


def ingest_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messages.ingest_transactions(read_table(spark, tables_dir, "txn_feed"))


def ingest_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messages.ingest_rejects(read_table(spark, tables_dir, "txn_feed"))


def read_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messages.read_alerts(read_table(spark, tables_dir, "alert_feed"))


def encode_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messages.encode_alerts(read_alerts(spark, tables_dir))


def publish_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messages.publish_messages(clean(spark, tables_dir))


def alert_feed_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messages.alert_feed_summary(messages.read_alerts(read_table(spark, tables_dir, "alert_feed"), keep_payload=True))


# Writers ----------------------------------------------------------------------------------------


def write_clean_table(spark: SparkSession, tables_dir: str, clean_path: str, quarantine_path: str) -> None:
    """Write the valid rows and the quarantine of ``card_txns`` as two Parquet tables.

    The clean table is partitioned by event day so that later jobs prune by
    UTC day, in up to ``FILES_PER_DAY`` files a day; both writes replace what was
    there.
    """
    rows = clean(spark, tables_dir).drop("t").withColumn("event_day", F.date_from_unix_date(F.floor(F.unix_micros("event_time") / 86_400_000_000).cast("int")))
    spread = rows.repartition("event_day", F.pmod(F.xxhash64("txn_id"), F.lit(FILES_PER_DAY)))
    spread.write.mode("overwrite").partitionBy("event_day").parquet(clean_path)
    quarantine_transactions(spark, tables_dir).write.mode("overwrite").parquet(quarantine_path)


def write_messages(messages_df: DataFrame, folder: str) -> None:
    """Write messages (a key column, optionally, and ``payload``) as a folder of JSON-lines text.

    Each line is one message's payload; a ``msg_key`` column, when present,
    partitions nothing and is kept beside the payload in a Parquet copy.
    """
    messages_df.select("payload").write.mode("overwrite").text(f"{folder}/payloads")
    messages_df.write.mode("overwrite").parquet(f"{folder}/messages")


def publish_to_folder(spark: SparkSession, tables_dir: str, folder: str) -> None:
    """Publish the valid landed transactions as transaction messages into ``folder``."""
    write_messages(publish_transactions(spark, tables_dir), folder)


def export_alerts_to_folder(spark: SparkSession, tables_dir: str, folder: str) -> None:
    """Write the serial detector's alerts of the landed transactions as alert messages."""
    write_messages(export_alerts(spark, tables_dir), folder)


def export_feed_alerts_to_folder(spark: SparkSession, tables_dir: str, folder: str) -> None:
    """Write the serial detector's alerts of the raw feed as alert messages, and the messages that were rejected."""
    write_messages(feed_anomaly_cascade(spark, tables_dir), folder)
    ingest_rejects(spark, tables_dir).write.mode("overwrite").parquet(f"{folder}/rejects")


def write_location_store(spark: SparkSession, tables_dir: str, store_path: str) -> None:
    """Write the last-location store after this batch: one value per user, other keys untouched.

    Keys that are not user ids (other tenants of the store) and entries that do
    not parse are carried over byte for byte.
    """
    raw = read_table(spark, tables_dir, "location_store")
    merged = locations.store_entries(last_location_upsert(spark, tables_dir))
    untouched = raw.join(merged.select("user_key"), "user_key", "left_anti")
    merged.unionByName(untouched.select("user_key", "stored")).write.mode("overwrite").parquet(store_path)
