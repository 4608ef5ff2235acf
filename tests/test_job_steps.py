"""Steps that jobs take besides returning rows."""

import datetime as dt
import os
import shutil

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from hotspot_analytics.operators import revenue
from hotspot_analytics.plans import jobs
from hotspot_analytics.sources import sinks
from hotspot_analytics.sources.tables import stream_log


def test_acks_without_token_are_quarantined(spark, folder, tmp_path):
    good = jobs.ingest_acks(spark, folder, f"{tmp_path}/bad")
    assert good.columns == ["seq", "event_ts", "rhid"] and good.where("rhid is null").isEmpty()
    bad = spark.read.parquet(f"{tmp_path}/bad")
    log = spark.read.parquet(f"{folder}/acks.parquet").select("seq").distinct()
    assert bad.count() > 0 and bad.select("seq").distinct().count() + good.select("seq").distinct().count() == log.count()


def test_one_acknowledgement_for_each_granted_token(spark, folder, tmp_path):
    granted = jobs.new_auth_decisions(spark, folder, f"{tmp_path}/acks").where("decision = 'AUTH'")
    written = spark.read.parquet(f"{tmp_path}/acks")
    assert written.count() == granted.select("gateway_hash", "rhid").distinct().count() > 0


def test_csv_keeps_spaces_and_order(spark):
    rows = spark.createDataFrame([(1, " cafe ", "b"), (2, "name", "note"), (3, "", None)], "position long, name string, note string")
    path = sinks.write_activity_csv(rows, ["name", "note"])
    back = sinks.read_activity_csv(spark, path, rows.select("name", "note").schema)
    assert sorted(tuple(r)[:2] for r in back.collect()) == [(1, " cafe "), (2, "name"), (3, "")]


def test_alerts_count_sales_before_the_first_tick(spark):
    day = dt.datetime(2025, 3, 1)
    sales = [(9, 65), (13, 20), (14, 5)]
    payments = spark.createDataFrame([(day + dt.timedelta(hours=h), "PAID", str(a)) for h, a in sales],
                                     "created_at timestamp, status string, amount string").withColumn(
        "amount", F.col("amount").cast("decimal(18,2)"))
    found = revenue.revenue_alerts(payments, "2025-03-01 18:00:00", "2025-03-01 12:00:00").orderBy("tick").collect()
    assert [int(r.day_total) for r in found] == [85, 90]


def test_a_stream_reads_a_folder_named_without_a_scheme(spark, folder, tmp_path):
    spark.read.parquet(f"{folder}/acks.parquet").repartition(3).write.parquet(f"{tmp_path}/acks.parquet")
    query = stream_log(spark, str(tmp_path), "acks").writeStream.format("memory").queryName("acks_seen").trigger(availableNow=True)
    query.option("checkpointLocation", f"{tmp_path}/checkpoint").start().awaitTermination()
    assert spark.table("acks_seen").count() == spark.read.parquet(f"{folder}/acks.parquet").count()


def test_new_input_gets_a_new_settlement(spark, folder, tmp_path):
    names = ("client_sessions", "payments", "packages", "handshakes", "purchases", "callbacks")
    for name in names:
        shutil.copyfile(os.path.join(folder, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    payments = lambda: {r.output: r.rows for r in jobs.purchase_settlement_batch(spark, str(tmp_path)).collect()}["payments"]
    first = payments()
    assert payments() == first
    pq.write_table(pq.read_table(f"{folder}/payments.parquet").slice(0, 50), tmp_path / "payments.parquet")
    assert payments() < first


def test_every_transition_of_a_payment_is_reported_once(spark, folder):
    rows = jobs.stream_payment_status(spark, folder).collect()
    steps = {}
    for r in rows:
        steps.setdefault(r.payment_id, []).append(r.transition)
    new = [s for s in steps.values() if "PENDING" in s]
    assert all(len(s) == len(set(s)) for s in steps.values())
    assert any({"PENDING", "PAID"} <= set(s) for s in new)


def test_the_token_key_is_not_in_plans(spark, folder):
    spark.conf.set("spark.hotspot.rhidKey", "made-up-key")
    try:
        plan = jobs.settle_payments.__globals__["maintenance"].issue_session_tokens(
            jobs._t(spark, folder, "client_sessions"), jobs.match_callbacks(spark, folder), jobs.token_key(spark))
        assert "made-up-key" not in plan._jdf.queryExecution().toString()
    finally:
        spark.conf.unset("spark.hotspot.rhidKey")
        spark.conf.unset("spark.sql.redaction.string.regex")
