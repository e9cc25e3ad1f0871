"""The feed decoder against a plain-Python reading of the same messages."""

import datetime as dt
import json
import math
import os
import re

import pytest

from cardsentry.operators import messages

STRICT = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}")
NON_FINITE = object()


def classify(payload):
    """The first failed check of a transaction message, or None when it is accepted."""
    if payload is None:
        return "not_json"
    try:
        obj = json.loads(payload, parse_constant=lambda _: NON_FINITE)
    except ValueError:
        return "not_json"
    if not isinstance(obj, dict):
        return "not_json"
    required = ("card_id", "user_id", "value", "limit", "timestamp")
    if any(obj.get(k) is None for k in required):
        return "missing_field"

    def is_number(v):
        return v is NON_FINITE or (isinstance(v, (int, float)) and not isinstance(v, bool))

    for k in ("card_id", "user_id"):
        v = obj[k]
        if not isinstance(v, int) or isinstance(v, bool) or not -(2**63) <= v < 2**63:
            return "wrong_type"
    if not isinstance(obj["timestamp"], str):
        return "wrong_type"
    if not all(is_number(obj[k]) for k in ("value", "limit")):
        return "wrong_type"
    if not all(obj.get(k) is None or is_number(obj[k]) for k in ("latitude", "longitude")):
        return "wrong_type"
    for k in ("value", "limit", "latitude", "longitude"):
        v = obj.get(k)
        if v is NON_FINITE or (v is not None and not math.isfinite(float(v))):
            return "non_finite"
    ts = obj["timestamp"]
    if not STRICT.fullmatch(ts):
        return "bad_time"
    try:
        if dt.datetime.strptime(ts, "%Y-%m-%d %H:%M:%S").year < 1:
            return "bad_time"
    except ValueError:
        return "bad_time"
    return None


@pytest.mark.parametrize("name", ["sf0.01", "odd", "sf0.1"])
def test_reasons_match_plain_python(spark, data_root, name):
    raw = spark.read.parquet(os.path.join(data_root, name, "txn_feed.parquet"))
    want = {r.msg_id: classify(r.payload) for r in raw.select("msg_id", "payload").collect()}
    got = {r.msg_id: r.reason for r in messages.ingest_rejects(raw).collect()}
    got.update({r.msg_id: None for r in messages.ingest_transactions(raw).select("msg_id").collect()})
    diff = {k: (got.get(k), v) for k, v in want.items() if got.get(k) != v}
    assert not diff, list(diff.items())[:5]


def test_accepted_values_match_plain_python(spark, data_root):
    raw = spark.read.parquet(os.path.join(data_root, "odd", "txn_feed.parquet"))
    payloads = {r.msg_id: r.payload for r in raw.collect()}
    for r in messages.ingest_transactions(raw).collect():
        obj = json.loads(payloads[r.msg_id])
        assert (r.card_id, r.user_id, r.timestamp) == (obj["card_id"], obj["user_id"], obj["timestamp"])
        for k in ("latitude", "longitude", "value", "limit"):
            want = obj.get(k)
            assert getattr(r, k) == (None if want is None else float(want))
