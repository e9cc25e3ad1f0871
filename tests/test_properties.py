"""Properties of distance, masking and partitioning, and the shape of batch plans."""

import math
import os

import pytest
from hypothesis import  strategies as st
from pyspark.sql import functions as F

from cardsentry.functions.geo import haversine_km
from cardsentry.operators.enrich import jitter_locations
from cardsentry.plans import batch
from tests.landed import clean

lat = st.floats(-90, 90, allow_nan=False)
lon = st.floats(-180, 180, allow_nan=False)


@pytest.mark.parametrize("partitions", ["3", "29"])
def test_results_do_not_depend_on_partitioning(spark, data_root, partitions):
    tables = os.path.join(data_root, "sf0.01")
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        got = {r.txn_id for r in batch.limit_breaches_once(spark, tables).collect()}
        got_travel = {r.txn_id for r in batch.impossible_travel(spark, tables).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert got == {r.txn_id for r in batch.limit_breaches_once(spark, tables).collect()}
    assert got_travel == {r.txn_id for r in batch.impossible_travel(spark, tables).collect()}


PLANNED = ["impossible_travel", "transaction_bursts", "trailing_breach_counts", "limit_breaches", "limit_breaches_once",
           "recent_card_history", "independent_anomalies", "ingest_transactions", "enrich_transactions"]


@pytest.mark.parametrize("name", PLANNED)
def test_batch_plans_stay_in_the_jvm(spark, data_root, name):
    df = getattr(batch, name)(spark, os.path.join(data_root, "sf0.01"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for banned in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in plan, banned


def test_scans_are_pruned(spark, data_root):
    df = batch.transaction_bursts(spark, os.path.join(data_root, "sf0.01"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema" in plan and "home_latitude" not in plan


def test_segment_widths_do_not_change_results(spark, data_root):
    from cardsentry.operators import breaches, travel
    from cardsentry.schema import RuleSettings

    rows = batch.landed_valid(spark, os.path.join(data_root, "sf0.01"))
    fine = RuleSettings(travel_segment_seconds=60, breach_segment_seconds=60)
    off = RuleSettings(travel_segment_seconds=10**9, breach_segment_seconds=10**9)
    for op in (travel.impossible_travel, breaches.limit_breaches_once):
        assert {r.txn_id for r in op(rows, fine).collect()} == {r.txn_id for r in op(rows, off).collect()}
    got = breaches.trailing_breach_counts(rows, fine).select("txn_id", "n_over")
    want = breaches.trailing_breach_counts(rows, off).select("txn_id", "n_over")
    assert got.exceptAll(want).count() == 0 and got.count() == want.count()


def test_jitter_is_uniform_on_the_disc(spark, data_root):
    rows = batch.landed_valid(spark, os.path.join(data_root, "sf0.01")).where("abs(latitude) < 60")
    moved = jitter_locations(rows.dropDuplicates(["txn_id"]), 100.0, seed=11).withColumnRenamed("latitude", "jlat")
    moved = moved.withColumnRenamed("longitude", "jlon").join(rows.dropDuplicates(["txn_id"]), "txn_id")
    km = haversine_km(F.col("latitude"), F.col("longitude"), F.col("jlat"), F.col("jlon"))
    stats = moved.select((km <= 0.05).cast("double").alias("inner"), (F.col("jlat") > F.col("latitude")).cast("double").alias("north"))
    inner, north = stats.agg(F.avg("inner"), F.avg("north")).first()
    assert abs(inner - 0.25) < 0.03  # a quarter of a uniform disc lies within half its radius
    assert abs(north - 0.5) < 0.03
