"""Streams over files landing in a folder equal the batch jobs, also across a restart."""

import datetime as dt
import os
import random
import shutil
from collections import Counter
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hotspot_analytics.operators import access, maintenance, revenue
from hotspot_analytics.schemas import CLIENT_SESSIONS
from hotspot_analytics.sources import ingest
from hotspot_analytics.sources.tables import scan_table, stream_log
from hotspot_analytics.streaming import jobs as sj
from hotspot_analytics.streaming.balances import GRANT, Balances, balances_query
from hotspot_analytics.streaming.runner import read_all_batches, run_to_end


def _split(src_folder, name, dst, parts):
    """Copy a table as ``parts`` files of a folder named after it, in arrival order."""
    table = pq.read_table(os.path.join(src_folder, f"{name}.parquet"))
    if "seq" in table.column_names:
        table = table.sort_by("seq")
    os.makedirs(os.path.join(dst, f"{name}.parquet"), exist_ok=True)
    n = table.num_rows
    for i in range(parts):
        pq.write_table(table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts),
                       os.path.join(dst, f"{name}.parquet", f"part-{i:03d}.parquet"))


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stream_sessions_equal_batch_across_restart(spark, folder, tmp_path):
    land = str(tmp_path / "land")
    _split(folder, "handshakes", land, 4)
    moved = os.path.join(land, "handshakes.parquet", "part-003.parquet")
    held = str(tmp_path / "held.parquet")
    shutil.move(moved, held)
    base = str(tmp_path / "out")
    run_to_end(sj.sessions_query(stream_log(spark, land, "handshakes", 1), f"{base}/snap", f"{base}/ckpt"))
    shutil.move(held, moved)
    run_to_end(sj.sessions_query(stream_log(spark, land, "handshakes", 1), f"{base}/snap", f"{base}/ckpt"))
    got = sj.session_table(spark, f"{base}/snap").read()
    empty = spark.createDataFrame([], CLIENT_SESSIONS)
    want = maintenance.upsert_sessions(empty, ingest.ingest_handshakes(scan_table(spark, folder, "handshakes")))
    assert _same(got, want)


def test_a_few_devices_change_a_few_sessions(spark, folder, tmp_path):
    table, empty = sj.session_table(spark, str(tmp_path / "sessions")), spark.createDataFrame([], CLIENT_SESSIONS)
    table.write(maintenance.upsert_sessions(empty, ingest.ingest_handshakes(scan_table(spark, folder, "handshakes"))), 0)
    written = lambda: sum(pq.read_metadata(path).num_rows for path in (tmp_path / "sessions" / "rows").rglob("*.parquet"))
    before = written()
    table.write(table.read().limit(3).withColumn("token", F.lit("new")), 1)
    assert before == table.read().count() > 100 and written() == before + 3
    assert table.read().filter("token = 'new'").count() == 3


def test_stream_balances_equal_batch_metering(spark, folder, tmp_path):
    """Also across a restart: the last heartbeats arrive when the first query has ended."""
    land, base, since = str(tmp_path / "land"), str(tmp_path / "out"), "2025-03-31 00:00:00"
    _split(folder, "heartbeats", land, 3)
    _split(folder, "payments", land, 1)
    moved, held = os.path.join(land, "heartbeats.parquet", "part-002.parquet"), str(tmp_path / "held.parquet")
    shutil.move(moved, held)

    def run():
        grants = stream_log(spark, land, "payments").filter("status = 'PAID' and processed = 1").selectExpr(
            "id as payment_id", "gateway_hash", "duration_minutes as minutes", "cast(null as timestamp) as connected_at")
        beats = stream_log(spark, land, "heartbeats", 1).filter(F.col("event_ts") >= F.lit(since))
        run_to_end(balances_query(grants, beats, base, f"{base}/ckpt"))

    run()
    shutil.move(held, moved)
    run()
    payments = scan_table(spark, folder, "payments")
    batch = maintenance.meter_balances(payments, maintenance.heartbeat_counts(
        ingest.ingest_heartbeats(scan_table(spark, folder, "heartbeats")), since))
    grants = payments.filter((F.col("status") == "PAID") & (F.col("processed") == 1) & (F.col("duration_minutes") > 0))
    want = batch.join(grants.select("id"), "id").select(F.col("id").alias("payment_id"), "gateway_hash",
                                                        F.col("duration_minutes").alias("minutes_left"))
    assert _same(Balances(spark, base).read(), want)
    assert Balances(spark, base).live.read().count() == want.filter("minutes_left > 0").count() > 0


def test_payments_connected_while_the_stream_runs(spark, tmp_path):
    """Grants and heartbeats in any order, late and repeated ones included; all are made up for the test."""
    pick, start = random.Random(5), dt.datetime(2025, 1, 1)
    at = lambda minute: start + dt.timedelta(minutes=minute)
    grants = [(i, pick.choice(["a", "b", None]), pick.choice([None, 0, 3, 20, 90]), pick.choice([None, at(pick.randrange(100))]))
              for i in range(60)]
    beats = [(i, at(pick.randrange(100)), pick.choice(["a", "a", "b", "c"])) for i in range(120)]
    balances, sent = Balances(spark, str(tmp_path)), []
    schema = "seq bigint, event_ts timestamp, gateway_hash string, reject_reason string"
    for version in range(4):
        now = beats[version * 30:version * 30 + 30]
        copies = pick.sample(sent, 5) if sent else []
        rows = [(*beat, None) for beat in now + copies] + [(1000 + version, at(5), None, "bad_json")]
        balances.update(spark.createDataFrame(grants[version * 15:version * 15 + 15], GRANT), spark.createDataFrame(rows, schema), version)
        sent += now
    want = set()
    for i, gateway, minutes, connected in grants:
        if minutes:
            charged = sum(g == gateway and (connected is None or moment >= connected) for _, moment, g in beats) if connected else None
            if charged is None:  # connected from the start: every heartbeat counts
                charged = sum(g == gateway for _, _, g in beats)
            want.add((i, gateway, max(0, minutes - 2 * charged)))
    assert {tuple(r) for r in balances.read().collect()} == want
    assert {r.payment_id for r in balances.live.read().collect()} == {i for i, _, left in want if left}


def test_stream_auth_queue_equals_pending_queue(spark, folder, tmp_path):
    land = str(tmp_path / "land")
    _split(folder, "payments", land, 3)
    base = str(tmp_path / "out")
    packages = scan_table(spark, folder, "packages")
    stream = spark.readStream.schema(scan_table(spark, folder, "payments").schema).option("maxFilesPerTrigger", 1) \
        .parquet(os.path.join(land, "payments.parquet"))
    run_to_end(sj.auth_queue_query(stream, packages, f"{base}/q", f"{base}/ckpt"))
    got = spark.read.parquet(f"{base}/q")
    want = access.pending_auth_queue(scan_table(spark, folder, "payments"), packages)
    assert _same(got.select(*want.columns), want)


def test_stream_hourly_revenue_equals_batch_on_ordered_input(spark, folder, tmp_path):
    land = str(tmp_path / "land")
    table = pq.read_table(os.path.join(folder, "payments.parquet")).sort_by("created_at")
    os.makedirs(os.path.join(land, "payments.parquet"))
    n = table.num_rows
    for i in range(3):
        path = os.path.join(land, "payments.parquet", f"part-{i}.parquet")
        pq.write_table(table.slice(i * n // 3, (i + 1) * n // 3 - i * n // 3), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))  # a stream takes files in the order of their times
    base = str(tmp_path / "out")
    stream = spark.readStream.schema(scan_table(spark, folder, "payments").schema).option("maxFilesPerTrigger", 1) \
        .parquet(os.path.join(land, "payments.parquet"))
    run_to_end(sj.hourly_revenue_query(stream, base, f"{base}/ckpt"))
    got = sj.hourly_revenue(spark, base)
    paid = scan_table(spark, folder, "payments").filter(F.upper("status") == "PAID")
    want = paid.groupBy(F.window("created_at", "1 hour")).agg(
        F.sum("amount").cast("decimal(28,2)").alias("revenue"),
        F.coalesce(F.sum("duration_minutes"), F.lit(0)).cast("bigint").alias("minutes"),
        F.count(F.lit(1)).alias("payments")).select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "revenue", "minutes", "payments")
    assert _same(got, want)
    closed = read_all_batches(spark, f"{base}/closed", sj.HOURLY_SCHEMA)
    assert closed.count() == closed.select("window_start").distinct().count() >= want.count() - 3


def _sales(spark, folder, batches):
    """Payments made up for the test as a stream of one file for each list of (time, amount)."""
    os.makedirs(folder)
    for i, rows in enumerate(batches):
        path = os.path.join(folder, f"part-{i}.parquet")
        pq.write_table(pa.table({"created_at": pa.array([t for t, _ in rows], pa.timestamp("us", "UTC")),
                                 "amount": pa.array([Decimal(a) for _, a in rows], pa.decimal128(18, 2)),
                                 "status": ["PAID"] * len(rows)}), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    return spark.readStream.schema("created_at timestamp, amount decimal(18,2), status string").option("maxFilesPerTrigger", 1).parquet(folder)


@pytest.mark.parametrize("reset_daily", [False, True])
def test_alerts_equal_the_batch_report(spark, tmp_path, reset_daily):
    """Every refresh of two days is a micro-batch of its own; late sales of the first day never alert."""
    since, pick = dt.datetime(2025, 3, 1, 12), random.Random(3)
    before = [(since - dt.timedelta(hours=h), 10) for h in (1, 3, 20)]
    sales = [(since + dt.timedelta(hours=h, seconds=15), pick.randrange(5, 40)) for h in (1, 5, 9, 14, 17, 20, 30, 33)]
    schema = "created_at timestamp, amount decimal(18,2), status string"
    table = lambda rows: spark.createDataFrame([(t, Decimal(a), "PAID") for t, a in rows], schema)
    want = {r.day_total for r in revenue.revenue_alerts(table(before + sales), since + dt.timedelta(hours=35), since,
                                                        reset_daily=reset_daily).collect()}
    late = [[(since + dt.timedelta(hours=2), 10_000)]]
    stream = _sales(spark, str(tmp_path / "land"), [[sale] for sale in sales[:6]] + late + [[sale] for sale in sales[6:]])
    base = str(tmp_path / "out")
    run_to_end(sj.revenue_alerts_query(stream, base, f"{base}/ckpt", table(before), since, reset_daily))
    alerts = read_all_batches(spark, f"{base}/alerts", sj.ALERT_SCHEMA).collect()
    assert {r.day_total for r in alerts} == want and len(alerts) == len(want) > 2


def test_logs_land_once(spark, folder, tmp_path):
    """The same messages sent again in a later file are copies."""
    _split(folder, "handshakes", str(tmp_path / "land"), 2)
    path = tmp_path / "land" / "handshakes.parquet"
    shutil.copyfile(path / "part-000.parquet", path / "part-002.parquet")
    run_to_end(sj.log_ingestion_query("handshakes", stream_log(spark, str(tmp_path / "land"), "handshakes", 1), str(tmp_path / "out"),
                                      str(tmp_path / "ckpt")))
    want = ingest.ingest_handshakes(scan_table(spark, folder, "handshakes"))
    for kind, rejected in (("accepted", "reject_reason is null"), ("quarantine", "reject_reason is not null")):
        landed = read_all_batches(spark, str(tmp_path / "out" / kind), want.schema)
        assert Counter(landed.collect()) == Counter(want.filter(rejected).collect())
