"""Jobs that write tables and message folders."""

import json
import os

from cardsentry.plans import batch


def test_clean_table_and_quarantine_are_written(spark, data_root, scratch_dir):
    tables = os.path.join(data_root, "odd")
    batch.write_clean_table(spark, tables, f"{scratch_dir}/clean", f"{scratch_dir}/quarantine")
    written = spark.read.parquet(f"{scratch_dir}/clean")
    assert written.count() == batch.clean_transactions(spark, tables).count()
    assert written.select("txn_id").distinct().count() == written.count()
    ids = spark.read.parquet(f"{scratch_dir}/quarantine").select("txn_id").union(written.select("txn_id"))
    landed = spark.read.parquet(f"{tables}/card_txns.parquet").select("txn_id").distinct()
    assert ids.count() == landed.count() and ids.exceptAll(landed).count() == 0


def test_store_write_back_keeps_other_tenants(spark, data_root, scratch_dir):
    tables = os.path.join(data_root, "sf0.01")
    batch.write_location_store(spark, tables, f"{scratch_dir}/store")
    out = {r.user_key: r.stored for r in spark.read.parquet(f"{scratch_dir}/store").collect()}
    raw = {r.user_key: r.stored for r in spark.read.parquet(f"{tables}/location_store.parquet").collect()}
    foreign = {k: v for k, v in raw.items() if not k.isdigit()}
    assert all(out[k] == v for k, v in foreign.items())
    merged = {r.user_id: r for r in batch.last_location_upsert(spark, tables).collect()}
    assert len(out) == len(merged) + len(raw) - len({k for k in raw if k.isdigit() and int(k) in merged})
    for user_id, r in merged.items():
        lat, lon, ts = out[str(user_id)].split(",")
        assert (float(lat), float(lon), ts) == (r.latitude, r.longitude, r.timestamp)


def test_alert_messages_are_written(spark, data_root, scratch_dir):
    tables = os.path.join(data_root, "sf0.01")
    batch.export_alerts_to_folder(spark, tables, scratch_dir)
    lines = [r.value for r in spark.read.text(f"{scratch_dir}/payloads").collect()]
    assert len(lines) == batch.anomaly_cascade(spark, tables).count()
    assert all(json.loads(x)["anomaly"] == "Limit breach detected" for x in lines)
