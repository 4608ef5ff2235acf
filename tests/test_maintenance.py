"""Table maintenance: brute-force comparisons on the sf0.01 tables and the laws each job keeps."""

import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from hotspot_analytics.operators import admin, asof, maintenance
from hotspot_analytics.plans import jobs
from hotspot_analytics.schemas import ADMIN_ACTIONS, PACKAGES
from hotspot_analytics.sources import ingest
from hotspot_analytics.sources.tables import scan_table


def _rows(df, key="id"):
    return df.toPandas().sort_values(key).reset_index(drop=True)


def test_upsert_sessions_latest_sighting_wins(spark, folder):
    sessions = scan_table(spark, folder, "client_sessions")
    sightings = ingest.ingest_handshakes(scan_table(spark, folder, "handshakes"))
    out = _rows(maintenance.upsert_sessions(sessions, sightings), "mac_address")
    s = sightings.filter("reject_reason IS NULL").toPandas().sort_values(["event_ts", "seq"])
    last = s.groupby("mac_address").tail(1).set_index("mac_address")
    first = s.groupby("mac_address").head(1).set_index("mac_address")
    old = sessions.toPandas().set_index("mac_address")
    assert len(out) == len(set(old.index) | set(last.index))
    for r in out.itertuples():
        if r.mac_address in last.index:
            l = last.loc[r.mac_address]
            assert (r.token, r.gateway_hash, r.client_ip) == (l.token, l.gateway_hash, l.client_ip)
            assert r.created_at == l.event_ts.floor("s")
            want_id = old.loc[r.mac_address].id if r.mac_address in old.index else first.loc[r.mac_address].seq
            assert r.id == want_id
        else:
            assert r.token == old.loc[r.mac_address].token
        if r.mac_address in old.index:
            o = old.loc[r.mac_address].rhid
            assert (r.rhid == o) or (pd.isna(r.rhid) and pd.isna(o))
        else:
            assert pd.isna(r.rhid)


def test_upsert_twice_changes_nothing_more(spark, folder):
    sessions = scan_table(spark, folder, "client_sessions")
    sightings = ingest.ingest_handshakes(scan_table(spark, folder, "handshakes"))
    once = maintenance.upsert_sessions(sessions, sightings)
    twice = maintenance.upsert_sessions(once, sightings)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_metering_laws(spark, folder):
    payments = scan_table(spark, folder, "payments")
    beats = ingest.ingest_heartbeats(scan_table(spark, folder, "heartbeats"))
    cut = dt.datetime(2025, 3, 31, 12, tzinfo=dt.timezone.utc)
    since = "2025-03-31 00:00:00"
    one = maintenance.meter_balances(payments, maintenance.heartbeat_counts(beats, since))
    first = maintenance.meter_balances(payments, maintenance.heartbeat_counts(beats.filter(F.col("event_ts") < cut), since))
    two = maintenance.meter_balances(first, maintenance.heartbeat_counts(beats.filter(F.col("event_ts") >= cut), since))
    assert one.exceptAll(two).count() == 0
    assert one.filter(F.col("duration_minutes") < 0).count() == 0
    changed = one.join(payments.select("id", F.col("duration_minutes").alias("before"), F.col("status").alias("s0")), "id") \
        .filter(~F.col("duration_minutes").eqNullSafe(F.col("before")))
    assert changed.filter((F.col("s0") != "PAID") | (F.col("processed") != 1)).count() == 0


def test_acks_idempotent_and_exact_status(spark, folder):
    payments = scan_table(spark, folder, "payments")
    acks = ingest.ingest_acks(scan_table(spark, folder, "acks"))
    once = maintenance.apply_acks(payments, acks)
    assert maintenance.apply_acks(once, acks).exceptAll(once).count() == 0
    flipped = once.join(payments.select("id", F.col("processed").alias("p0")), "id").filter(F.col("processed") != F.col("p0"))
    assert flipped.filter(F.col("status") != "PAID").count() == 0


def test_pending_payments_idempotent(spark, folder):
    payments = scan_table(spark, folder, "payments")
    priced = jobs.price_purchases(spark, folder)
    once = maintenance.create_pending_payments(payments, priced)
    twice = maintenance.create_pending_payments(once, priced)
    assert twice.count() == once.count()
    assert once.groupBy("id").count().filter("count > 1").count() == 0


def test_as_of_join_matches_brute_force(spark, folder):
    got = jobs.attach_session_as_of(spark, folder).toPandas().set_index("seq")
    s = ingest.ingest_handshakes(scan_table(spark, folder, "handshakes")).filter("reject_reason IS NULL").toPandas()
    p = ingest.ingest_purchases(scan_table(spark, folder, "purchases")).toPandas()[["seq", "event_ts", "mac_address"]]
    by_mac = {m: g.sort_values(["event_ts", "seq"]) for m, g in s.groupby("mac_address")}
    for r in p.sample(min(len(p), 300), random_state=1).itertuples():
        g = by_mac.get(r.mac_address)
        want = None
        if g is not None:
            before = g[(g.event_ts < r.event_ts) | ((g.event_ts == r.event_ts) & (g.seq < r.seq))]
            if len(before):
                want = before.iloc[-1]
        row = got.loc[r.seq]
        if want is None:
            assert pd.isna(row.handshake_seq)
        else:
            assert row.handshake_seq == want.seq and row.token == want.token


def test_package_actions_in_arrival_order(spark):
    # Made-up admin log: an edit that arrives before its package exists is ignored.
    ts = [dt.datetime(2025, 3, 1, h) for h in range(6)]
    log = spark.createDataFrame([
        (10, ts[0], '{"action":"editPackage","id":13,"name":"early","amount":1,"duration":1}'),
        (13, ts[1], '{"action":"addPackage","name":"New","amount":30,"duration":2,"upload":1,"download":2}'),
        (14, ts[2], '{"action":"editPackage","id":13,"name":"Renamed","amount":35,"duration":2}'),
        (15, ts[3], '{"action":"deletePackage","id":1}'),
        (16, ts[4], '{"action":"editPackage","id":1,"name":"ghost","amount":1,"duration":1}'),
    ], ADMIN_ACTIONS)
    packages = spark.createDataFrame([(1, "Hour", 10, 1, None, None, ts[0]), (2, "Day", 50, 24, 1, 1, ts[0])],
                                     "id long, name string, amount int, duration_hours int, upload_rate int, download_rate int, created_at timestamp")
    packages = packages.select(*[F.col(f.name).cast(f.dataType) for f in PACKAGES.fields])
    out = {r.id: r for r in admin.apply_package_actions(packages, ingest.ingest_admin_actions(log)).collect()}
    assert set(out) == {2, 13}
    assert out[13].name == "Renamed" and str(out[13].amount) == "35.00" and out[13].upload_rate is None


def test_stored_rows_kept_by_as_of_helper(spark):
    ev = spark.createDataFrame([(1, dt.datetime(2025, 1, 2), "a"), (2, dt.datetime(2025, 1, 5), "a"),
                                (3, dt.datetime(2025, 1, 1), "b")], "seq long, event_ts timestamp, mac_address string")
    sg = spark.createDataFrame([(10, dt.datetime(2025, 1, 1), "a", "t1"), (11, dt.datetime(2025, 1, 3), "a", "t2"),
                                (12, dt.datetime(2025, 1, 1), "b", "t3")],
                               "seq long, event_ts timestamp, mac_address string, token string")
    got = {r.seq: (r.match.token if r.match else None)
           for r in asof.attach_latest_before(ev, sg, ["token"], bucket_seconds=86400).collect()}
    assert got == {1: "t1", 2: "t2", 3: None}
