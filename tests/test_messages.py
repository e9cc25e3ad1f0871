"""Decoding and encoding of transaction and alert messages."""

import datetime as dt
import json
import re

import pytest

from cardsentry.operators import messages
from cardsentry.operators.validate import clean_transactions
from tests.landed import landed

FEED_SCHEMA = "msg_id BIGINT, topic_partition INT, topic_offset BIGINT, record_ts TIMESTAMP, payload STRING"
GOOD = {"card_id": 17, "user_id": 4, "latitude": 52.1, "longitude": 21.0, "value": 150.0, "limit": 100.0,
        "timestamp": "2024-01-01 00:00:10"}


def feed(spark, payloads):
    now = dt.datetime(2024, 1, 1)
    return spark.createDataFrame([(i, 0, i, now, p) for i, p in enumerate(payloads)], FEED_SCHEMA)


def with_field(**changes):
    d = dict(GOOD)
    for k, v in changes.items():
        if v is ...:
            d.pop(k)
        else:
            d[k] = v
    return json.dumps(d)


# Messages made up for the test, each breaking one rule of the wire format.
CASES = [
    (json.dumps(GOOD), None),
    ("{oops", "not_json"),
    (None, "not_json"),
    ("[1, 2]", "not_json"),
    (json.dumps(GOOD) + " trailing", "not_json"),
    (json.dumps(GOOD) * 2, "not_json"),
    (json.dumps(GOOD) + "}", "not_json"),
    (json.dumps(GOOD) + " junk }", "not_json"),
    (json.dumps(GOOD) + ", " + json.dumps(GOOD), "not_json"),
    ("", "not_json"),
    (with_field(note='ratio: NaN, "Infinity": -Infinity}').replace("52.1", "NaN"), "non_finite"),
    (with_field(note="x" * 20_000 + ': NaN, \\"').replace("150.0", "-Infinity"), "non_finite"),
    (with_field(user_id=...), "missing_field"),
    (with_field(user_id=None), "missing_field"),
    (with_field(card_id="1"), "wrong_type"),
    (with_field(card_id=1.5), "wrong_type"),
    (with_field(limit=True), "wrong_type"),
    (with_field(value="10.5"), "wrong_type"),
    (with_field(latitude="NaN"), "wrong_type"),
    (json.dumps(GOOD).replace('"latitude": 52.1', '"latitude": NaN'), "non_finite"),
    (json.dumps(GOOD).replace('"limit": 100.0', '"limit": Infinity'), "non_finite"),
    (json.dumps(GOOD).replace('"value": 150.0', '"value": -Infinity'), "non_finite"),
    (with_field(timestamp="junk"), "bad_time"),
    (with_field(timestamp="2024-01-01 00:00:05.5"), "bad_time"),
    (with_field(timestamp="2024-1-1 0:0:5"), "bad_time"),
    (with_field(timestamp="2024-02-30 00:00:05"), "bad_time"),
    (with_field(timestamp="2024-01-01 00:00:60"), "bad_time"),
    (with_field(timestamp="2024-01-01 00:00:05\n"), "bad_time"),
    (with_field(timestamp="2024-01-01T00:00:05"), "bad_time"),
    (with_field(z=3), None),
    (with_field(latitude=..., longitude=...), None),
    (with_field(latitude=None, longitude=None), None),
    (with_field(value=150), None),
    ("\n  " + json.dumps(GOOD, indent=2) + "\n", None),
    (json.dumps(dict(reversed(list(GOOD.items())))), None),
    (with_field(note="ratio: NaN, ok", merchant="Bäckerei ☕"), None),
]


def test_decoding_reasons(spark):
    df = feed(spark, [p for p, _ in CASES])
    ok = {r.msg_id for r in messages.ingest_transactions(df).collect()}
    bad = {r.msg_id: r.reason for r in messages.ingest_rejects(df).collect()}
    for i, (payload, reason) in enumerate(CASES):
        if reason is None:
            assert i in ok and i not in bad, payload
        else:
            assert bad.get(i) == reason and i not in ok, payload


def test_decoded_values(spark):
    payload = with_field(latitude=-1.9671214803348391, longitude=44.53584070429196, value=38)
    row = messages.ingest_transactions(feed(spark, [payload])).first()
    assert (row.card_id, row.user_id, row.latitude, row.longitude, row.value, row.limit) == (
        17, 4, -1.9671214803348391, 44.53584070429196, 38.0, 100.0)
    assert row.event_time == dt.datetime(2024, 1, 1, 0, 0, 10)


def test_alert_round_trip(spark):
    alert = {"card_id": 1, "user_id": 2, "latitude": None, "longitude": 0.1 + 0.2, "value": 1e-05,
             "limit": 5.0, "anomaly": 'Limit "breach"\n', "timestamp": "2024-01-01 00:00:00"}
    decoded = messages.read_alerts(feed(spark, [json.dumps(alert), "{broken"]))
    assert decoded.count() == 1
    encoded = messages.encode_alerts(decoded).first()
    back = json.loads(encoded.payload)
    assert list(back) == ["card_id", "user_id", "latitude", "longitude", "value", "limit", "anomaly", "timestamp"]
    assert back == alert


def test_published_messages_decode_to_the_same_rows(spark):
    rows = [dict(at=0, lat=None, lon=None), dict(at=5, lat=1.0000000000000002, lon=-179.99999999999997, value=0.1)]
    clean = clean_transactions(landed(spark, rows))
    published = messages.publish_messages(clean)
    replay = published.selectExpr("txn_id AS msg_id", "0 AS topic_partition", "txn_id AS topic_offset",
                                  "TIMESTAMP'2024-01-01 00:00:00' AS record_ts", "payload")
    decoded = {r.msg_id: r for r in messages.ingest_transactions(replay).collect()}
    assert messages.ingest_rejects(replay).count() == 0
    for r in clean.collect():
        d = decoded[r.txn_id]
        assert (d.card_id, d.user_id, d.latitude, d.longitude, d.value, d.limit, d.timestamp) == (
            r.card_id, r.user_id, r.latitude, r.longitude, r.value, r.limit, r.timestamp)
    assert {r.msg_key for r in published.collect()} == {"1"}


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_accepted_and_rejected_partition_the_feed(spark, data_root, name):
    raw = spark.read.parquet(f"{data_root}/{name}/txn_feed.parquet")
    ok = messages.ingest_transactions(raw).select("msg_id")
    bad = messages.ingest_rejects(raw).select("msg_id")
    assert ok.count() + bad.count() == raw.count()
    assert ok.intersect(bad).count() == 0


def test_alert_feed_round_trips(spark, data_root):
    raw = spark.read.parquet(f"{data_root}/odd/alert_feed.parquet")
    decoded = messages.read_alerts(raw)
    encoded = messages.encode_alerts(decoded).withColumnRenamed("payload", "encoded")
    replay = raw.drop("payload").join(encoded, "msg_id").withColumnRenamed("encoded", "payload")
    again = messages.read_alerts(replay)
    cols = ["msg_id", "card_id", "user_id", "latitude", "longitude", "value", "limit", "anomaly", "timestamp", "event_time"]
    assert again.count() == decoded.count()
    assert again.select(cols).exceptAll(decoded.select(cols)).count() == 0


def test_repeated_keys_take_the_last_value(spark):
    # A made-up message whose extra key and amount are given twice.
    payload = '{"card_id": 1, "user_id": 2, "z": 1, "value": 5, "limit": 9.5, "z": {"a": 2}, "value": 7, "timestamp": "2024-01-01 00:00:10"}'
    feed = spark.createDataFrame([(1, None, payload)], "msg_id BIGINT, record_ts TIMESTAMP, payload STRING")
    assert messages.ingest_rejects(feed).count() == 0
    assert messages.ingest_transactions(feed).first()["value"] == 7.0


def test_decoding_stays_small_enough_to_be_compiled(spark, capsys):
    # The JVM only interprets methods of more than 8000 bytes.
    rows = feed(spark, [json.dumps(GOOD)])
    messages.with_event_seconds(messages.ingest_transactions(rows)).explain(mode="codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000
