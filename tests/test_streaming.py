"""Streaming jobs against their batch forms, over several micro-batches and a restart."""

import datetime as dt
import json
import os
import time

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cardsentry.operators import bursts, travel
from cardsentry.operators.enrich import enrich_transactions
from cardsentry.plans import batch
from cardsentry.session import checkpoint_root
from cardsentry.streaming import jobs, sources
from cardsentry.streaming.sinks import SinkPaths, dropped_as_late, read_sink, run_to_end, start_file_sink, to_kafka
from cardsentry.streaming.upsert import read_upserted, upsert_writer


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


def run(spark, df, folder, name):
    paths = SinkPaths.under(folder, name)
    run_to_end(start_file_sink(df, paths))
    return read_sink(spark, paths)


def batch_feed(spark, tables):
    decoded = batch.feed(spark, tables)
    return decoded.withColumn("ingest_ts", F.col("record_ts"))


def test_restart_gives_the_uninterrupted_result(spark, tables):
    jobs.use_rocksdb_state(spark)
    resumed = {r.msg_id for r in jobs.stream_restart_recovery(spark, tables).collect()}
    whole = {r.msg_id for r in jobs.stream_impossible_travel(spark, tables).collect()}
    assert resumed == whole and resumed


def brute_force_breaches(rows: pd.DataFrame, lookback=60, min_count=3):
    out = []
    for card, g in rows.sort_values("msg_id").groupby("card_id"):
        kept, max_t = [], None
        for r in g.itertuples():
            if max_t is not None and r.t <= max_t - lookback:
                continue
            kept.append(r)
            max_t = r.t if max_t is None else max(max_t, r.t)
            members = [m for m in kept if r.t - lookback < m.t <= r.t and m.value > r.limit]
            if len(members) >= min_count:
                out.extend((r.msg_id, m.msg_id) for m in members)
    return sorted(out)


def test_stream_ingest_equals_batch(spark, tables):
    streamed = jobs.stream_ingest_transactions(spark, tables)
    expected = batch.ingest_transactions(spark, tables)
    assert streamed.count() == expected.count()
    assert streamed.exceptAll(expected).count() == 0


def test_stream_source_delivers_every_message(spark, tables):
    out = jobs.stream_source(spark, tables)
    raw = spark.read.parquet(os.path.join(tables, "txn_feed.parquet"))
    assert out.count() == raw.count()
    assert out.exceptAll(raw.select(*out.columns)).count() == 0


def test_latest_positions_upserted(spark, tables):
    got = {r.user_id: r.msg_id for r in jobs.stream_last_known_location(spark, tables).collect()}
    decoded = batch.feed(spark, tables)
    want = {
        r.user_id: r.msg_id
        for r in decoded.where("latitude IS NOT NULL AND longitude IS NOT NULL")
        .groupBy("user_id").agg(F.max("msg_id").alias("msg_id")).collect()
    }
    assert got == want


def test_publish_stream_equals_batch(spark, tables):
    streamed = jobs.stream_publish_transactions(spark, tables)
    expected = batch.publish_transactions(spark, tables)
    assert streamed.count() == expected.count()
    got = {r.txn_id: (r.msg_key, json.loads(r.payload)) for r in streamed.collect()}
    want = {r.txn_id: (r.msg_key, json.loads(r.payload)) for r in expected.collect()}
    assert got == want


def test_tumbling_counts_equal_batch_on_closed_windows(spark, tables):
    got = {(r.user_id, r.window_start): r.n for r in jobs.stream_tumbling_counts(spark, tables).collect()}
    decoded = batch.feed(spark, tables)
    exact = {(r.user_id, r.window_start): r.n for r in bursts.user_minute_counts(decoded, id_col="msg_id").collect()}
    horizon = decoded.agg(F.max("event_time")).first()[0] - dt.timedelta(seconds=60)
    closed = {key for key in exact if key[1] + dt.timedelta(seconds=60) < horizon}
    assert closed and closed <= set(got)
    assert all(exact[key] == n for key, n in got.items())


# Hand-made transactions, one micro-batch per list, times in seconds after 2024-01-01 00:00:00.
DISORDER = [[0, 10, 20], [90], [95], [30], [100_000]]
CLOSED = [[0, 10, 20], [200], [210], [30], [100_000]]


def _message_batches(spark, folder, batches):
    base = dt.datetime(2024, 1, 1)
    msg = 0
    for i, times in enumerate(batches):
        rows = []
        for t in times:
            msg += 1
            user = 2 if t == 100_000 else 1
            payload = json.dumps({"card_id": user, "user_id": user, "latitude": 0.0, "longitude": 0.0, "value": 1.0,
                                  "limit": 100.0, "timestamp": (base + dt.timedelta(seconds=t)).strftime("%Y-%m-%d %H:%M:%S")})
            rows.append((msg, 0, msg, base, payload))
        spark.createDataFrame(rows, sources.MESSAGE_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, f"part-{i:05d}"))
    return os.path.join(folder, "part-*", "*.parquet")


@pytest.mark.parametrize("batches, want", [(DISORDER, [1, 2, 3, 6]), (CLOSED, [])], ids=["tolerated", "closed"])
def test_burst_windows_and_lateness(spark, scratch_dir, batches, want):
    glob = _message_batches(spark, os.path.join(scratch_dir, "feed"), batches)
    decoded = jobs.decoded_feed(sources.parquet_stream(spark, glob, sources.MESSAGE_SCHEMA, max_files_per_trigger=1))
    out = run(spark, jobs.window_bursts(decoded), scratch_dir, "bursts")
    assert sorted(r.msg_id for r in out.collect()) == want


def test_seeded_travel_writes_positions_back(spark, tables):
    import glob

    from cardsentry.operators.locations import load_location_store

    alerts = jobs.stream_seeded_travel(spark, tables)
    stored_users = {r.user_id for r in load_location_store(spark.read.parquet(os.path.join(tables, "location_store.parquet"))).collect()}
    unseeded = {(r.user_id, r.msg_id) for r in jobs.stream_impossible_travel(spark, tables).collect()}
    seeded = {(r.user_id, r.msg_id) for r in alerts.collect()}
    # Users without a stored position behave as in the unseeded detector.
    assert {a for a in seeded if a[0] not in stored_users} == {a for a in unseeded if a[0] not in stored_users}
    # Stored users can only gain alerts on their first message.
    assert {a for a in unseeded if a[0] in stored_users} <= {a for a in seeded if a[0] in stored_users}
    root = checkpoint_root(spark).removeprefix("file:")
    folder = sorted(glob.glob(os.path.join(root, "runs", "stream_seeded_travel-*")))[-1]
    store = read_upserted(spark, os.path.join(folder, "store"), jobs.POSITION_SCHEMA)
    stored = load_location_store(spark.read.parquet(os.path.join(tables, "location_store.parquet")))
    want = {r.user_id: r.timestamp for r in stored.collect()}
    want.update({r.user_id: r.timestamp for r in jobs.positions(batch.feed(spark, tables)).orderBy("msg_id").collect()})
    assert {r.user_id: r.timestamp for r in store.collect()} == want


def test_stream_bursts_equal_batch_on_closed_windows(spark, tables):
    from cardsentry.operators.bursts import transaction_bursts

    decoded = batch.feed(spark, tables)
    horizon = decoded.agg(F.max("t")).first()[0] - 60
    closed = decoded.where(F.floor(F.col("t") / 60) * 60 + 60 <= horizon)
    want = {r.msg_id for r in transaction_bursts(closed, id_col="msg_id").collect()}
    got = {r.msg_id for r in jobs.stream_transaction_bursts(spark, tables).collect()}
    assert want and want <= got
    late_minutes = got - want
    assert all(r.t // 60 * 60 + 60 > horizon for r in decoded.where(F.col("msg_id").isin(list(late_minutes) or [-1])).collect())


def test_watermark_drops_and_counts_late_rows(spark, scratch_dir):
    glob = _message_batches(spark, os.path.join(scratch_dir, "feed"), CLOSED)
    decoded = jobs.decoded_feed(sources.parquet_stream(spark, glob, sources.MESSAGE_SCHEMA, max_files_per_trigger=1))
    paths = SinkPaths.under(scratch_dir, "wm")
    query = run_to_end(start_file_sink(jobs.watermarked(decoded.drop("t")), paths))
    kept = sorted(r.msg_id for r in read_sink(spark, paths).collect())
    assert kept == [1, 2, 3, 4, 5, 7]
    assert dropped_as_late(query) == 1


def _payments(spark, folder, batches, first=0):
    """Made-up payments of 150 on one card each, as (seconds, user, longitude); one file per batch, ids from 10 times its number."""
    base = dt.datetime(2024, 1, 1)
    for number, rows in enumerate(batches, first):
        out = []
        for i, (t, user, lon) in enumerate(rows, 10 * number):
            payload = {"card_id": user, "user_id": user, "latitude": 0.0, "longitude": float(lon), "value": 150.0, "limit": 100.0,
                       "timestamp": (base + dt.timedelta(seconds=t)).strftime("%Y-%m-%d %H:%M:%S")}
            out.append((i, 0, i, base, json.dumps(payload)))
        spark.createDataFrame(out, sources.MESSAGE_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, f"part-{number:05d}"))
    return sources.parquet_stream(spark, os.path.join(folder, "part-*", "*.parquet"), sources.MESSAGE_SCHEMA, 1)


def _cascade(spark, folder, stream):
    stage = SinkPaths.under(folder, "travel")
    run_to_end(jobs.start_travel_stage(stream, stage, available_now=True))
    return sorted((r.trigger_id, r.msg_id, r.anomaly) for r in run(spark, jobs.cascade_alerts(spark, stage), folder, "cascade").collect())


def test_live_cascade_chains_three_stateful_stages(spark, scratch_dir):
    # Five payments alternate between two points a degree apart; another user closes the minute.
    rows = [(10 * i, 1, i % 2) for i in range(5)] + [(100_000, 2, 0)]
    got = _cascade(spark, scratch_dir, _payments(spark, os.path.join(scratch_dir, "feed"), [rows[:2], rows[2:4], rows[4:]]))
    assert got == [(t, m, "Limit breach detected") for t, m in [(11, 1), (11, 10), (11, 11), (20, 1), (20, 10), (20, 11), (20, 20)]]


def test_late_rows_move_positions_in_the_cascade(spark, scratch_dir):
    # A row 2 minutes late and far away is the last one before four that alternate, so the first of the four is flagged too.
    batches = [[(0, 1, 0), (300, 2, 0)], [(180, 1, 90)], [(420 + 10 * i, 1, i % 2) for i in range(4)], [(100_000, 2, 0)]]
    late = _cascade(spark, scratch_dir, _payments(spark, os.path.join(scratch_dir, "feed"), batches))
    assert {m for _, m, _ in late} == {20, 21, 22, 23}


def test_idle_cards_leave_the_state_by_event_time(spark, scratch_dir):
    # Every run is a restart, and the clock of the state is that of the payments: the card stays until theirs has moved on.
    stage, sink, kept = SinkPaths.under(scratch_dir, "travel"), SinkPaths.under(scratch_dir, "cascade"), []
    for number, rows in enumerate([[(10 * i, 1, i % 2) for i in range(5)] + [(130, 2, 0)], [(135, 2, 0)], [(5000, 2, 0)], [(5010, 2, 0)]]):
        stream = _payments(spark, os.path.join(scratch_dir, "feed"), [rows], number)
        run_to_end(jobs.start_travel_stage(stream, stage, available_now=True))
        query = run_to_end(start_file_sink(jobs.cascade_alerts(spark, stage), sink))
        kept.append(query.lastProgress["stateOperators"][0]["numRowsTotal"])
    assert read_sink(spark, sink).count() == 7
    assert kept[1] > 0 and kept[-1] == 0


def test_rows_at_the_edge_of_tolerated_disorder_stay(spark, scratch_dir):
    glob = _message_batches(spark, os.path.join(scratch_dir, "feed"), [[0, 100], [40], [101], [101], [40], [41], [300]])
    decoded = jobs.decoded_feed(sources.parquet_stream(spark, glob, sources.MESSAGE_SCHEMA, max_files_per_trigger=1))
    kept = run(spark, jobs.watermarked(decoded.drop("t")), scratch_dir, "edge")
    assert sorted(r.msg_id for r in kept.collect()) == [1, 2, 3, 4, 5, 7, 8]


def test_stateless_jobs_equal_their_batch_forms(spark, tables):
    feed = batch.feed(spark, tables)
    same = lambda a, b: a.count() == b.count() and a.exceptAll(b.select(*a.columns)).count() == 0
    assert same(jobs.stream_tap(spark, tables), feed)
    assert same(jobs.stream_over_limit(spark, tables), feed.where("value > limit"))
    cards, homes = (spark.read.parquet(f"{tables}/{name}.parquet") for name in ("card_accounts", "user_homes"))
    assert same(jobs.stream_enrich_transactions(spark, tables), enrich_transactions(feed, cards, homes, "msg_id"))
    assert same(jobs.stream_read_alerts(spark, tables), batch.read_alerts(spark, tables))


def test_tap_keeps_times_of_any_year(spark, scratch_dir):
    # Payments made up for this test; pandas has no times in these years.
    times = ["0001-01-01 00:00:00", "1500-02-03 04:05:06", "2026-03-01 00:00:00", "9999-12-31 23:59:59"]
    fields = {"card_id": 1, "user_id": 2, "latitude": 3.5, "longitude": None, "value": 4.0, "limit": 5.0}
    received = dt.datetime(2026, 3, 1, 0, 0, 1, 234567)
    feed = [(i, 0, i, received if i else None, json.dumps(fields | {"timestamp": t})) for i, t in enumerate(times)]
    spark.createDataFrame(feed, sources.MESSAGE_SCHEMA).write.parquet(f"{scratch_dir}/txn_feed.parquet")
    expected = batch.feed(spark, scratch_dir)
    texts = lambda df: sorted(map(str, df.select("msg_id", F.col("record_ts").cast("string"), F.col("event_time").cast("string"), "timestamp").collect()))
    tapped = jobs.stream_tap(spark, scratch_dir)
    assert tapped.count() == len(times) and texts(tapped) == texts(expected)


def test_alert_sink_has_the_travel_alerts_as_messages(spark, tables):
    sent = {r.msg_id: json.loads(r.payload) for r in jobs.stream_alert_sink(spark, tables).collect()}
    alerts = {r.msg_id: r.asDict() for r in jobs.stream_impossible_travel(spark, tables).collect()}
    assert {k: {"msg_id": k} | v for k, v in sent.items()} == alerts
    assert list(next(iter(sent.values())))[-2:] == ["anomaly", "timestamp"]


def test_independent_live_rules_are_merged(spark, tables):
    merged = jobs.stream_independent_anomalies(spark, tables).groupBy("anomaly").count().collect()
    single = {
        "High speed detected": jobs.stream_impossible_travel, "High frequency of transactions": jobs.stream_transaction_bursts,
        "Limit breach detected": jobs.stream_limit_breaches,
    }
    assert {r.anomaly: r["count"] for r in merged} == {label: job(spark, tables).count() for label, job in single.items()}


@pytest.mark.parametrize("job", [jobs.stream_independent_anomalies, jobs.stream_seeded_travel])
def test_live_jobs_with_several_results_read_the_feed_once(spark, tables, monkeypatch, job):
    read, message_stream = spark.sparkContext.accumulator(0), sources.message_stream

    def counted(frames):
        for frame in frames:
            read.add(len(frame))
            yield frame

    monkeypatch.setattr(sources, "message_stream", lambda *args: message_stream(*args).mapInPandas(counted, sources.MESSAGE_SCHEMA))
    assert job(spark, tables).count() > 0
    assert read.value == spark.read.parquet(f"{tables}/txn_feed.parquet").count()


def test_record_clock_makes_old_payloads_no_later(spark, tables):
    feed = spark.read.parquet(f"{tables}/txn_feed.parquet")
    on_record = batch.feed(spark, tables).withColumn("minute", F.date_trunc("minute", "record_ts"))
    busy = on_record.groupBy("user_id", "minute").count().where("count > 3").drop("count")
    last = feed.agg(F.max("record_ts")).first()[0] - dt.timedelta(minutes=2)
    want = {r.msg_id for r in on_record.join(busy, ["user_id", "minute"]).where(F.col("minute") < F.lit(last)).collect()}
    got = {r.msg_id for r in jobs.stream_bursts_by_record_time(spark, tables).collect()}
    assert want and want <= got


def test_kafka_records_of_two_partitions_keep_apart(spark):
    now = dt.datetime(2024, 1, 1)
    records = spark.createDataFrame(
        [(0, 5, now, bytearray(b"a")), (1, 5, now, bytearray(b"b")), (1, 6, now, bytearray(b"c"))],
        "partition INT, offset BIGINT, timestamp TIMESTAMP, value BINARY",
    )
    found = sources.from_kafka(records).orderBy("msg_id").collect()
    assert [r.payload for r in found] == ["a", "b", "c"] and len({r.msg_id for r in found}) == 3
    assert [tuple(r) for r in to_kafka(sources.from_kafka(records), "topic_offset").collect()] == [("5", "a"), ("5", "b"), ("6", "c")]


def test_upserts_keep_the_last_row_of_each_key(spark, scratch_dir):
    write = upsert_writer(scratch_dir, "k", "n", buckets=4)
    table = lambda rows: spark.createDataFrame(rows, "k BIGINT, n BIGINT, v STRING")
    write(table([(1, None, "seed"), (2, None, "seed"), (3, None, "seed")]), -1)
    write(table([(1, 5, "a"), (1, 7, "b"), (4, 1, "c")]), 0)
    for _ in range(2):  # a batch that is run again gives the same table
        write(table([(1, 6, "late"), (2, 9, "d")]), 1)
        found = {tuple(r) for r in read_upserted(spark, scratch_dir, "k BIGINT, n BIGINT, v STRING").collect()}
        assert found == {(1, 7, "b"), (2, 9, "d"), (3, None, "seed"), (4, 1, "c")}


def test_live_rules_against_batch_alerts(spark, tables):
    found = jobs.card_txns_late_stream(spark, tables).toPandas()
    rows = batch.clean(spark, tables).select("txn_id", "card_id", "t", "value", "limit").toPandas().sort_values("txn_id")
    alerts = {label: {r.txn_id for r in job(spark, tables).collect()} for label, job in
              [("High frequency of transactions", batch.transaction_bursts), ("Limit breach detected", batch.limit_breaches_once)]}
    newest = rows["t"].cummax().shift()
    late = {
        "High frequency of transactions": set(rows["txn_id"][rows["t"] < newest - 60]),
        "Limit breach detected": set(rows["txn_id"][rows["t"] <= rows.groupby("card_id")["t"].cummax() - 60]),
    }
    live = {m for _, m in brute_force_breaches(rows.rename(columns={"txn_id": "msg_id"}))}
    for label, part in found.groupby("anomaly"):
        assert sorted(part["txn_id"]) == sorted(alerts[label])
        assert set(part["txn_id"][part["late"]]) == alerts[label] & late[label]
    breaches = found[found["anomaly"] == "Limit breach detected"]
    assert set(breaches["txn_id"][breaches["live"]]) == live and not (breaches["late"] & breaches["live"]).any()
    # Bursts may be missed only in minutes with late rows and in the last minutes.
    minute = dict(zip(rows["txn_id"], rows["t"] // 60))
    disturbed = {minute[i] for i in late["High frequency of transactions"]}
    missed = found[(found["anomaly"] != "Limit breach detected") & ~found["live"]]["txn_id"]
    assert all(minute[i] in disturbed or minute[i] * 60 + 120 > rows["t"].max() for i in missed)
