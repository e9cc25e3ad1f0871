"""Streaming jobs over the transaction and alert feeds.

The query builders take any message stream; :func:`alert_messages` turns one
into alert messages for a sink. Each job of the form ``name(spark, tables_dir)``
replays a stored feed through a query with an ``availableNow`` trigger in a fresh
folder under the shared work folder and returns the committed sink content.
"""

from __future__ import annotations

import functools
import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardsentry.functions.json_codec import encode_object
from cardsentry.functions.timefmt import epoch_seconds
from cardsentry.operators import enrich, lateness, messages, validate
from cardsentry.operators.locations import load_location_store
from cardsentry.schema import ALERT_WIRE_FIELDS, DEFAULT_SETTINGS, LABEL_BURST, RuleSettings
from cardsentry.session import work_folder
from cardsentry.sources.tables import read_table
from cardsentry.streaming import sources
from cardsentry.streaming.replay import arriving_parts, part_bounds, write_part
from cardsentry.streaming.sinks import SinkPaths, dropped_as_late, read_sink, run_to_end, start_batch_writer, start_file_sink
from cardsentry.streaming.stateful import ALERT_OUTPUT, BREACH_OUTPUT, LastPositionTravel, RecentBreaches, bucketed
from cardsentry.streaming.upsert import read_upserted, upsert_writer

LOG = logging.getLogger(__name__)
STATE_STORE_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
DECODED_SCHEMA = (
    "msg_id BIGINT, record_ts TIMESTAMP, card_id BIGINT, user_id BIGINT, latitude DOUBLE, longitude DOUBLE, "
    "value DOUBLE, `limit` DOUBLE, `timestamp` STRING, event_time TIMESTAMP"
)
STATE_COLUMNS = ("msg_id", "card_id", "user_id", "latitude", "longitude", "value", "limit", "timestamp", "t")
UNIQUE_OUTPUT = ALERT_OUTPUT.replace("card_id", "record_ts TIMESTAMP, card_id", 1)
#: More files than a part of a replay has.
WHOLE_PART = 1_000_000
TAGGED_OUTPUT = ALERT_OUTPUT + ", t BIGINT, record_ts TIMESTAMP, event_time TIMESTAMP"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keyed-state queries run only on the RocksDB state store; this sets it for queries started later."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE_PROVIDER)


# Query builders ---------------------------------------------------------------------------------


def decoded_feed(raw_messages: DataFrame) -> DataFrame:
    """Accepted transactions of a message stream, with ``t`` for the rules."""
    return messages.with_event_seconds(messages.ingest_transactions(raw_messages))


def shared_feed(raw_messages: DataFrame) -> DataFrame:
    """Accepted transactions behind a shuffle of their own, for several readers in one streaming query.

    Spark runs equal shuffles of a query once, so the messages are read and decoded
    once. Each reader has to use all columns, or its shuffle is another one.
    """
    columns = [c for c in STATE_COLUMNS if c != "t"]
    decoded = messages.ingest_transactions(raw_messages).select(*columns, "event_time")
    return messages.with_event_seconds(decoded.repartition("msg_id"))


def watermarked(decoded: DataFrame, settings: RuleSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Event time with the tolerated disorder, dropping rows whose time has already passed.

    ``withWatermark`` alone drops nothing in a stateless query, so a
    watermark-bounded deduplication on the unique msg_id does the dropping; its
    state holds only the last minute of ids. A row at the watermark counts as
    passed, so the watermark trails by a millisecond more than is tolerated.
    """
    delay = f"{settings.lookback_seconds * 1000 + 1} milliseconds"
    return decoded.withWatermark("event_time", delay).dropDuplicatesWithinWatermark(["msg_id"])


def tumbling_counts(decoded: DataFrame, settings: RuleSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Rows per user and one-minute window of event time, emitted once when the window closes."""
    width = f"{settings.burst_window_seconds} seconds"
    counts = (
        decoded.withWatermark("event_time", f"{settings.lookback_seconds} seconds")
        .groupBy("user_id", F.window("event_time", width))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return counts.select("user_id", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "n")


def window_bursts(
    decoded: DataFrame,
    settings: RuleSettings = DEFAULT_SETTINGS,
    set_watermark: bool = True,
    carry: tuple[str, ...] = (),
    clock: str = "event_time",
    closing_time: str | None = None,
) -> DataFrame:
    """Every row of a closed user-minute holding more than three rows, as burst alerts.

    The rows of one user-minute are held until the window closes; a user's
    rate per minute bounds that group, not the size of the feed. Pass
    ``set_watermark=False`` when the input already carries a watermark from an
    earlier stage; ``carry`` keeps extra columns after the alert columns;
    ``clock`` names the time column that minutes and lateness go by.
    ``closing_time`` adds a column with the time of the window, which carries the
    watermark to a later stage. Rows without a user only move the clock.
    """
    width = f"{settings.burst_window_seconds} seconds"
    alert = F.struct("msg_id", *[F.col(c) for c in ALERT_WIRE_FIELDS if c != "anomaly"], *carry)
    timed = decoded.withWatermark(clock, f"{settings.lookback_seconds} seconds") if set_watermark else decoded
    grouped = (
        timed
        .groupBy("user_id", F.window(clock, width))
        .agg(F.count("user_id").alias("n"), F.collect_list(F.when(F.col("user_id").isNotNull(), alert)).alias("rows"))
    )
    closed = [F.window_time("window").alias(closing_time)] if closing_time else []
    rows = grouped.where(F.col("n") >= settings.burst_min_count).select(*closed, F.inline("rows"))
    carry += (closing_time,) if closing_time else ()
    labelled = [F.lit(LABEL_BURST).alias(c) if c == "anomaly" else F.col(c) for c in ALERT_WIRE_FIELDS]
    return rows.select("msg_id", *labelled, *carry)


def without_times(decoded: DataFrame, times: tuple[str, ...]) -> DataFrame:
    """The columns for a keyed processor, with ``times`` as microseconds.

    Spark hands rows to Python one by one. A time costs more there than all numbers of
    its row together, and pandas has none before 1677 or after 2262.
    """
    return decoded.select(*STATE_COLUMNS, *[F.unix_micros(c).alias(c) for c in times])


def with_times(processed: DataFrame, times: tuple[str, ...]) -> DataFrame:
    """Undo :func:`without_times` behind the processor."""
    return processed.withColumns({c: F.timestamp_micros(c) for c in times})


def travel_alerts(
    decoded: DataFrame, settings: RuleSettings = DEFAULT_SETTINGS, initial: DataFrame | None = None,
    extra_columns: tuple[str, ...] = (), last_rows: bool = False,
) -> DataFrame:
    """Impossible travel per user in arrival order, one stored position per user in state.

    ``extra_columns`` (of record_ts and event_time) follow the alert columns. With
    ``last_rows``, the row of each user's last position in a micro-batch comes too,
    marked in ``is_last``.
    """
    kwargs = {}
    if initial is not None:
        kwargs["initialState"] = bucketed(initial.select("user_id", "latitude", "longitude", "t"), "user_id")
    output = [ALERT_OUTPUT, *[f"{c} BIGINT" for c in extra_columns], *(["is_last BOOLEAN"] if last_rows else [])]
    alerts = bucketed(without_times(decoded, extra_columns), "user_id").transformWithStateInPandas(
        statefulProcessor=LastPositionTravel(settings.max_speed_kmh, extra_columns, last_rows=last_rows),
        outputStructType=", ".join(output),
        outputMode="Append",
        timeMode="None",
        **kwargs,
    )
    return with_times(alerts, extra_columns)


def tagged_travel(decoded: DataFrame, settings: RuleSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Every decoded row, with the travel label in ``anomaly`` where the rule flags it.

    Rows for several sinks come from one read and one decoding this way, and are
    split when they are written.
    """
    times = ("record_ts", "event_time")
    tagged = bucketed(without_times(decoded, times), "user_id").transformWithStateInPandas(
        statefulProcessor=LastPositionTravel(settings.max_speed_kmh, ("t", *times), every_row=True),
        outputStructType=TAGGED_OUTPUT.replace("TIMESTAMP", "BIGINT"),
        outputMode="Append",
        timeMode="None",
    )
    return with_times(tagged, times)


def breach_alerts(decoded: DataFrame, settings: RuleSettings = DEFAULT_SETTINGS, clock: str | None = None) -> DataFrame:
    """Repeated limit breaches per card, the card's recent rows in state.

    ``clock`` names a time column with a watermark, which then also drops the
    state of idle cards. Spark leaves out rows behind that watermark, so it suits
    only input that has none, such as the rows of closed windows.
    """
    # Closed windows release rows that are up to a window and the tolerated disorder old.
    keep = 2 * settings.lookback_seconds + settings.burst_window_seconds if clock else None
    return bucketed(decoded.select(*STATE_COLUMNS, *([clock] if clock else [])), "card_id").transformWithStateInPandas(
        statefulProcessor=RecentBreaches(settings.lookback_seconds, settings.breach_min_count, keep),
        outputStructType=BREACH_OUTPUT,
        outputMode="Append",
        timeMode="EventTime" if clock else "None",
    )


POSITION_SCHEMA = (
    "user_id BIGINT, msg_id BIGINT, latitude DOUBLE, longitude DOUBLE, `timestamp` STRING, event_time TIMESTAMP"
)


def positions(decoded: DataFrame) -> DataFrame:
    """The positioned messages, as candidates for their user's row in the location store."""
    positioned = decoded.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return positioned.select("user_id", "msg_id", "latitude", "longitude", "timestamp", "event_time")


def start_travel_stage(raw_messages: DataFrame, paths: SinkPaths, settings: RuleSettings = DEFAULT_SETTINGS, available_now: bool = False) -> StreamingQuery:
    """First query of the serial detector: travel alerts of a message stream, stored for the second one.

    It has no watermark, so a row moves its user's position however late it comes.
    Of rows that are not flagged only the time is stored; it moves the clock of the
    next stage.
    """
    use_rocksdb_state(raw_messages.sparkSession)
    tagged = tagged_travel(decoded_feed(raw_messages), settings)
    handed_over = [c if c == "event_time" else F.when(F.col("anomaly").isNotNull(), F.col(c)).alias(c) for c in tagged.columns]
    return start_file_sink(tagged.select(*handed_over), paths, available_now=available_now)


def cascade_alerts(spark: SparkSession, travel_stage: SinkPaths, settings: RuleSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Second query of the serial detector: bursts of the stored travel alerts, then limit breaches among those.

    Every row keeps its own event time. Rows arriving after their minute has
    closed are left out here; they have moved their user's position already.
    """
    use_rocksdb_state(spark)
    travelled = sources.parquet_stream(spark, travel_stage.output, TAGGED_OUTPUT)
    return breach_alerts(window_bursts(travelled, settings, carry=("t",), closing_time="closed_at"), settings, "closed_at")


def alert_messages(spark: SparkSession, travel_stage: SinkPaths, settings: RuleSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Alerts of the serial detector as messages (``user_id``, ``payload``) for a sink."""
    return cascade_alerts(spark, travel_stage, settings).select("user_id", encode_object(ALERT_WIRE_FIELDS).alias("payload"))


def unique_alerts(alerts: DataFrame) -> DataFrame:
    """Each different alert once, as first received, however often it is repeated; runs in update mode.

    The time of a micro-batch is the same for all its rows and on a repeated run,
    so an alert first met in this batch is known by it.
    """
    first = alerts.withColumn("batch_time", F.current_timestamp()).groupBy(*ALERT_WIRE_FIELDS).agg(
        F.min("msg_id").alias("msg_id"), F.min_by("record_ts", "msg_id").alias("record_ts"), F.min("batch_time").alias("met")
    )
    return first.where(F.col("met") == F.current_timestamp()).select("msg_id", "record_ts", *ALERT_WIRE_FIELDS)


# Jobs over stored feeds -------------------------------------------------------------------------


def _run(spark: SparkSession, name: str, df: DataFrame, output_mode: str = "append") -> tuple[DataFrame, object]:
    paths = SinkPaths.under(work_folder(spark, name), "sink")
    query = run_to_end(start_file_sink(df, paths, output_mode))
    return read_sink(spark, paths), query


def stream_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw feed message delivered once to a checkpointed sink, undecoded."""
    out, _ = _run(spark, "stream_source", sources.message_stream(spark, tables_dir))
    return out


def stream_ingest_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded feed to one sink and rejects with reasons to a second, sharing one checkpointed read."""
    folder = work_folder(spark, "stream_ingest_transactions")
    accepted_paths = SinkPaths.under(folder, "accepted")
    rejected_paths = SinkPaths.under(folder, "rejected")
    decoded = messages.decode_transactions(sources.message_stream(spark, tables_dir))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        ok = batch.where(F.col("reason").isNull()).select(*messages.DECODED_COLUMNS)
        bad = batch.where(F.col("reason").isNotNull()).select("msg_id", "record_ts", "payload", "reason")
        ok.write.mode("overwrite").parquet(os.path.join(accepted_paths.output, f"batch={batch_id}"))
        bad.write.mode("overwrite").parquet(os.path.join(rejected_paths.output, f"batch={batch_id}"))
        batch.unpersist()

    run_to_end(start_batch_writer(decoded, accepted_paths.checkpoint, write))
    return spark.read.schema(DECODED_SCHEMA).parquet(os.path.join(accepted_paths.output, "batch=*"))


def stream_tap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every decoded row copied to an inspection sink beside the travel alerts, from one read and one decoding."""
    use_rocksdb_state(spark)
    folder = work_folder(spark, "stream_tap")
    tap, main = SinkPaths.under(folder, "tap"), SinkPaths.under(folder, "alerts")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        batch.select(*messages.DECODED_COLUMNS).write.mode("overwrite").parquet(os.path.join(tap.output, f"batch={batch_id}"))
        alerts = batch.where("anomaly IS NOT NULL").select("msg_id", *ALERT_WIRE_FIELDS)
        alerts.write.mode("overwrite").parquet(os.path.join(main.output, f"batch={batch_id}"))
        batch.unpersist()

    tagged = tagged_travel(decoded_feed(sources.message_stream(spark, tables_dir)))
    run_to_end(start_batch_writer(tagged, main.checkpoint, write))
    return spark.read.schema(DECODED_SCHEMA).parquet(os.path.join(tap.output, "batch=*"))


def stream_over_limit(spark: SparkSession, tables_dir: str) -> DataFrame:
    decoded = decoded_feed(sources.message_stream(spark, tables_dir))
    over = decoded.where(F.col("value") > F.col("limit")).select("msg_id", "card_id", "user_id", "value", "limit", "timestamp")
    out, _ = _run(spark, "stream_over_limit", over)
    return out


def stream_enrich_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream-static joins of the live feed with the card and holder tables."""
    decoded = decoded_feed(sources.message_stream(spark, tables_dir))
    cards = read_table(spark, tables_dir, "card_accounts")
    homes = read_table(spark, tables_dir, "user_homes")
    out, _ = _run(spark, "stream_enrich_transactions", enrich.enrich_transactions(decoded, cards, homes, "msg_id"))
    return out


def stream_read_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    alerts = messages.read_alerts(sources.message_stream(spark, tables_dir, "alert_feed"))
    out, _ = _run(spark, "stream_read_alerts", alerts)
    return out


def watermark_feed(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, int]:
    """Run the watermarked feed to its sink; return the committed rows and the rows dropped as late."""
    decoded = decoded_feed(sources.message_stream(spark, tables_dir)).drop("t")
    out, query = _run(spark, "stream_watermark", watermarked(decoded))
    dropped = dropped_as_late(query)
    LOG.info("stream_watermark: %d rows dropped behind the watermark", dropped)
    return out, dropped


def stream_watermark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """On-time decoded rows; the number dropped as late is logged (see :func:`watermark_feed`)."""
    return watermark_feed(spark, tables_dir)[0]


def stream_tumbling_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    decoded = decoded_feed(sources.message_stream(spark, tables_dir))
    out, _ = _run(spark, "stream_tumbling_counts", tumbling_counts(decoded))
    return out


def stream_transaction_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    decoded = decoded_feed(sources.message_stream(spark, tables_dir))
    out, _ = _run(spark, "stream_transaction_bursts", window_bursts(decoded))
    return out


def stream_bursts_by_record_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live burst rule on the broker's record clock: payload times, however old, make no row late."""
    decoded = decoded_feed(sources.message_stream(spark, tables_dir))
    out, _ = _run(spark, "stream_bursts_by_record_time", window_bursts(decoded, clock="record_ts"))
    return out


def stream_impossible_travel(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_rocksdb_state(spark)
    decoded = decoded_feed(sources.message_stream(spark, tables_dir))
    out, _ = _run(spark, "stream_impossible_travel", travel_alerts(decoded))
    return out


def stream_alert_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live travel alerts appended to a checkpointed sink as JSON alert messages."""
    use_rocksdb_state(spark)
    decoded = decoded_feed(sources.message_stream(spark, tables_dir))
    alerts = travel_alerts(decoded)
    out, _ = _run(spark, "stream_alert_sink", alerts.select("msg_id", encode_object(ALERT_WIRE_FIELDS).alias("payload")))
    return out


def stream_restart_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The travel detector stopped halfway through the feed and resumed from its checkpoint.

    The first half of the messages is there when the first run starts; the rest
    arrives while the query is down, and the second run continues from the
    checkpoint with the stored positions.
    """
    use_rocksdb_state(spark)
    folder = work_folder(spark, "stream_restart_recovery")
    raw = read_table(spark, tables_dir, "txn_feed")
    paths = SinkPaths.under(folder, "alerts")
    for number, (low, high) in enumerate(part_bounds(raw, "msg_id", 2)):
        write_part(raw, "msg_id", os.path.join(folder, "feed"), number, low, high)
        arrived = sources.parquet_stream(spark, os.path.join(folder, "feed", "part-*"), sources.MESSAGE_SCHEMA)
        run_to_end(start_file_sink(travel_alerts(decoded_feed(arrived)), paths))
    return read_sink(spark, paths)


def stream_last_known_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live location store: per user, the last arrived positioned message, upserted per batch."""
    folder = work_folder(spark, "stream_last_known_location")
    decoded = decoded_feed(sources.message_stream(spark, tables_dir))
    table = os.path.join(folder, "table")
    run_to_end(start_batch_writer(positions(decoded), os.path.join(folder, "checkpoint"), upsert_writer(table, "user_id", "msg_id")))
    return read_upserted(spark, table, POSITION_SCHEMA)


def stream_seeded_travel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live travel detector starting from the stored last positions, writing them back.

    The store is read once when the query starts and seeds each user's state.
    The detector also hands on every user's last position of a micro-batch, which
    is upserted into a copy of the store; users absent from the feed keep their
    stored values.
    """
    use_rocksdb_state(spark)
    folder = work_folder(spark, "stream_seeded_travel")
    stored = load_location_store(read_table(spark, tables_dir, "location_store"))
    decoded = decoded_feed(sources.message_stream(spark, tables_dir))
    alerts = SinkPaths.under(folder, "alerts")
    upsert = upsert_writer(os.path.join(folder, "store"), "user_id", "msg_id")
    upsert(positions(stored.withColumn("msg_id", F.lit(None).cast("bigint"))), -1)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        flagged = batch.where("anomaly IS NOT NULL").select("msg_id", *ALERT_WIRE_FIELDS)
        flagged.write.mode("overwrite").parquet(os.path.join(alerts.output, f"batch={batch_id}"))
        upsert(positions(batch.where("is_last")), batch_id)
        batch.unpersist()

    initial = stored.withColumn("t", epoch_seconds(F.col("event_time")))
    travelled = travel_alerts(decoded, initial=initial, extra_columns=("event_time",), last_rows=True)
    run_to_end(start_batch_writer(travelled, alerts.checkpoint, write))
    return spark.read.schema(ALERT_OUTPUT).parquet(os.path.join(alerts.output, "batch=*"))


def stream_limit_breaches(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_rocksdb_state(spark)
    decoded = decoded_feed(sources.message_stream(spark, tables_dir))
    out, _ = _run(spark, "stream_limit_breaches", breach_alerts(decoded))
    return out


def card_txns_late_stream(spark: SparkSession, tables_dir: str, parts: int = 4) -> DataFrame:
    """Batch alerts of the landed transactions that the live burst and breach rules miss, and which rows came late.

    The valid rows are replayed in order of arrival, in ``parts`` or more parts. Both
    live rules take each part as a whole and go on from their checkpoints.
    """
    use_rocksdb_state(spark)
    folder = work_folder(spark, "card_txns_late_stream")
    clean, feed = os.path.join(folder, "clean"), os.path.join(folder, "feed")
    validate.clean_transactions(read_table(spark, tables_dir, "card_txns")).write.parquet(clean)
    rows = spark.read.parquet(clean)
    bursts, breaches = SinkPaths.under(folder, "bursts"), SinkPaths.under(folder, "breaches")
    n = rows.count()
    bounds = part_bounds(rows, "txn_id", max(parts, -(-n // sources.MESSAGES_PER_BATCH))) if n else []
    for _ in arriving_parts(rows, "txn_id", bounds, feed, os.path.join(folder, "staging")) if n else []:
        stream = sources.parquet_stream(spark, os.path.join(feed, "part-*"), rows.schema, max_files_per_trigger=WHOLE_PART)
        stream = stream.withColumnRenamed("txn_id", "msg_id")
        for query in [start_file_sink(window_bursts(stream), bursts), start_file_sink(breach_alerts(stream), breaches)]:
            run_to_end(query)
    live = [spark.read.schema(ALERT_OUTPUT).parquet(paths.output) for paths in (bursts, breaches)] if n else [spark.createDataFrame([], ALERT_OUTPUT)]
    flagged = functools.reduce(DataFrame.unionByName, live).withColumnRenamed("msg_id", "txn_id")
    return lateness.compare_with_live(rows, flagged)


def stream_publish_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed transactions replayed into the transaction topic, each valid txn_id published once.

    Invalid rows go to a second sink with their reason. Files of a table may be
    read in any order, so all published ids stay in the (on-disk) state store: a
    limit by time would lose rows or publish copies.
    """
    use_rocksdb_state(spark)
    folder = work_folder(spark, "stream_publish_transactions")
    published, quarantine = os.path.join(folder, "published"), os.path.join(folder, "quarantine")
    landed = sources.table_stream(spark, tables_dir, "card_txns", sources.LANDED_SCHEMA)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        valid = messages.publish_messages(batch.where(F.col("reason").isNull()))
        valid.write.mode("overwrite").parquet(os.path.join(published, f"batch={batch_id}"))
        invalid = batch.where(F.col("reason").isNotNull()).drop("event_time")
        invalid.write.mode("overwrite").parquet(os.path.join(quarantine, f"batch={batch_id}"))
        batch.unpersist()

    once = validate.judged(landed).dropDuplicates(["txn_id"])
    run_to_end(start_batch_writer(once, os.path.join(folder, "checkpoint"), write))
    return spark.read.schema("txn_id BIGINT, msg_key STRING, payload STRING").parquet(os.path.join(published, "batch=*"))


def stream_anomaly_cascade(spark: SparkSession, tables_dir: str, settings: RuleSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The whole live job: feed, decoding, the three stages in series, JSON alerts to the alert sink."""
    travel_stage = SinkPaths.under(work_folder(spark, "stream_anomaly_cascade"), "travel")
    run_to_end(start_travel_stage(sources.message_stream(spark, tables_dir), travel_stage, settings, available_now=True))
    alerts = cascade_alerts(spark, travel_stage, settings)
    out, _ = _run(spark, "stream_anomaly_cascade", alerts.select("trigger_id", "msg_id", encode_object(ALERT_WIRE_FIELDS).alias("payload")))
    return out


def run_unique_alerts(raw_messages: DataFrame, folder: str) -> DataFrame:
    """Deliver the different alerts of a message stream to ``folder``, going on from its checkpoint."""
    spark = raw_messages.sparkSession
    paths = SinkPaths.under(folder, "alerts")

    def write(batch: DataFrame, batch_id: int) -> None:
        # A batch that is run again replaces what it wrote before.
        batch.write.mode("overwrite").parquet(os.path.join(paths.output, f"batch={batch_id}"))

    use_rocksdb_state(spark)
    run_to_end(start_batch_writer(unique_alerts(messages.read_alerts(raw_messages)), paths.checkpoint, write, "update"))
    return spark.read.schema(UNIQUE_OUTPUT).parquet(os.path.join(paths.output, "batch=*"))


def stream_unique_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each alert of the alert feed delivered once, however often the detector, the sink or the broker repeats it."""
    return run_unique_alerts(sources.message_stream(spark, tables_dir, "alert_feed"), work_folder(spark, "stream_unique_alerts"))


def stream_independent_anomalies(spark: SparkSession, tables_dir: str, settings: RuleSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The three rules on the live feed side by side, merged into one alert sink, from one read and one decoding."""
    use_rocksdb_state(spark)
    decoded = shared_feed(sources.message_stream(spark, tables_dir))
    # One breach alert per (trigger, member), as the live rule emits them.
    breaches = breach_alerts(decoded, settings).drop("trigger_id")
    merged = travel_alerts(decoded, settings).unionByName(window_bursts(decoded, settings)).unionByName(breaches)
    out, _ = _run(spark, "stream_independent_anomalies", merged)
    return out
