"""Alerts under late arrivals, incidents and other thresholds, on made-up traffic that is dense in odd cases."""

import datetime as dt
import random
from dataclasses import replace

import duckdb
import pytest

from cardsentry.operators import incidents, revisions, sweep
from cardsentry.operators.ordering import previous_row
from cardsentry.operators.validate import clean_transactions
from cardsentry.plans import reference_sql
from cardsentry.schema import DEFAULT_SETTINGS
from tests.frames import duck_rows, spark_rows
from tests.landed import SCHEMA, wire

SHORT_SEGMENTS = replace(DEFAULT_SETTINGS, travel_segment_seconds=50, breach_segment_seconds=60)


def traffic(seed: int, rows: int = 400) -> list[tuple]:
    """Few users and seconds over three days; most rows arrive late, some even before their own time."""
    pick = random.Random(seed)
    out = []
    for i in range(rows):
        at = pick.choice([0, 86_395, 172_800]) + pick.randint(0, 150)
        arrived = dt.datetime(2024, 1, 1) + dt.timedelta(seconds=at, days=pick.choice([-1, 0, 0, 0, 1, 1, 2, 5]))
        user = pick.choice([1, 1, 1, 2, 3])
        place = (None, None) if pick.random() < 0.1 else (pick.choice([0.0, 0.01, 3.0]), 0.0)
        row = (i, arrived, user * 10 + pick.randint(0, 1), user, *place, float(pick.choice([-5, 50, 150, 250])), float(pick.choice([100, 200])), wire(at))
        out += [row] * pick.choice([1, 1, 1, 2])
    return out


def compare(spark, rows, found, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(
        'CREATE TABLE card_txns (txn_id BIGINT, ingest_ts TIMESTAMP, card_id BIGINT, user_id BIGINT, latitude DOUBLE, '
        'longitude DOUBLE, value DOUBLE, "limit" DOUBLE, "timestamp" VARCHAR)'
    )
    if rows:
        con.executemany("INSERT INTO card_txns VALUES (?, ?, ?, ?, ?, ?, ?, ?, ?)", rows)
    assert spark_rows(found) == duck_rows(con, sql, found.columns)


@pytest.fixture(params=[1, 2, None])
def rows(request):
    return traffic(request.param) if request.param else []


def clean(spark, rows):
    return clean_transactions(spark.createDataFrame(rows, SCHEMA), dedupe=False)


def test_daily_changes(spark, rows):
    found = revisions.daily_alert_changes(clean(spark, rows), SHORT_SEGMENTS)
    compare(spark, rows, found, reference_sql.DAILY_ALERT_CHANGES)


def test_thresholds(spark, rows):
    found = sweep.rule_threshold_sweep(clean(spark, rows), SHORT_SEGMENTS)
    assert found.count() == 15
    compare(spark, rows, found, reference_sql.RULE_THRESHOLD_SWEEP)


def test_incidents(spark, rows):
    flagged = incidents.flagged_transactions(clean(spark, rows), SHORT_SEGMENTS)
    sql = reference_sql.ALERT_INCIDENTS.replace("> 1800", "> 5")
    compare(spark, rows, incidents.group_incidents(flagged, gap_seconds=5, segment_seconds=7), sql)


def test_both_neighbours_come_from_one_shuffle(spark):
    times = [0, 1, 1, 9, 10, 35, 36, 70]
    rows = [(user, t, i) for user in (1, 2) for i, t in enumerate(times[user:])]
    table = spark.createDataFrame(rows + rows[:3], "user_id INT, t BIGINT, id BIGINT")
    found = previous_row(table, "user_id", ("t", "id"), ("id",), 10, next_prefix="next_")
    want = {(u, i, i - 1 if i else None, i + 1 if i + 1 < len(times) - u else None) for u, _, i in rows}
    assert sorted(map(str, want)) == sorted(str((r.user_id, r.id, r.prev_id, r.next_id)) for r in found.collect())
