"""Expired access and unpaid devices, against the messages applied one by one in Python."""

import datetime as dt
import os

import pyarrow.parquet as pq

from hotspot_analytics.plans import jobs
from tests.test_advance_ledger import replay


def test_access_ends_at_the_heartbeat_that_uses_up_the_minutes(spark, folder, tmp_path):
    connected, want = {}, {}

    def watch(what, at, p, _):
        if what == "connected":
            connected[p["id"]] = at
        elif what == "expired":
            want[p["id"]] = (p["checkout_id"], p["gateway_hash"], connected[p["id"]], at, (at - connected[p["id"]]) // dt.timedelta(minutes=1))

    replay(spark, folder, dt.datetime(2000, 1, 1), start=False, watch=watch)
    # The logs come in two parts, cut by arrival, with a stop between them.
    land = tmp_path / "land"
    land.mkdir()
    for name in ("packages", "payments", "client_sessions"):
        pq.write_table(pq.read_table(f"{folder}/{name}.parquet"), land / f"{name}.parquet")
    for part in range(2):
        for name in ("handshakes", "purchases", "callbacks", "acks", "heartbeats"):
            log = pq.read_table(f"{folder}/{name}.parquet")
            os.makedirs(land / f"{name}.parquet", exist_ok=True)
            half = log.num_rows // 2
            pq.write_table(log.slice(part * half, half if part == 0 else None), land / f"{name}.parquet" / f"part-{part}.parquet")
        rows = jobs.stream_access_expiry(spark, str(land), str(tmp_path / "out")).collect()
        assert part or 0 < len(rows) != len(want)
    got = {r.payment_id: (r.checkout_id, r.gateway_hash, r.connected_at, r.expired_at, r.minutes_lasted) for r in rows}
    assert len(got) == len(rows) and got == want
    bought = {int(p.duration_hours * 60) for p in jobs.package_catalog(spark, folder).collect()}
    assert {r.minutes_bought for r in rows} <= bought


def test_unpaid_devices_are_those_no_payment_covers_at_that_moment(spark, folder):
    clients = [r for r in spark.read.parquet(f"{folder}/router_clients.parquet").dropDuplicates(["seq"]).collect()
               if (r.state or "").lower() == "authenticated"]
    seen, paid = {}, set()

    def watch(what, at, m, payments):
        if what != "seen":
            return
        device = (m.gateway_hash, m.mac_address.lower())
        if any(p["status"] == "PAID" and p["rhid"] is not None and (p["duration_minutes"] or 0) > 0 and p["gateway_hash"] == device[0]
               and (p["mac_address"] or "").lower() == device[1] for p in payments):
            paid.add(device)
        else:
            seen.setdefault(device, []).append(at)

    replay(spark, folder, clients=clients, watch=watch)
    rows = jobs.unpaid_devices_online(spark, folder).collect()
    got = {(r.gateway_hash, r.mac_address): (r.first_seen, r.last_seen, r.sightings) for r in rows}
    assert len(got) == len(rows) and got == {d: (min(at), max(at), len(at)) for d, at in seen.items()}
    assert got and paid
