"""The payments table carried forward, against the messages applied one by one in Python."""

import datetime as dt
import hashlib
from decimal import Decimal

from hotspot_analytics.plans import jobs

SINCE = dt.datetime(2025, 3, 31)
HALF = Decimal("0.5")


def token(text):
    return hashlib.sha256(f"{text.strip()}{jobs.DEVELOPMENT_KEY}\n".encode()).hexdigest() if text else None


def replay(spark, folder, since=SINCE, start=True, clients=(), watch=lambda what, at, row, payments: None):
    """The payments after all messages; ``watch`` is told of each connection, expiry and router report."""
    packages = {r.id: r for r in jobs.package_catalog(spark, folder).collect()}
    sessions = {r.mac_address: r.asDict() for r in spark.read.parquet(f"{folder}/client_sessions.parquet").collect() if start}
    payments = [r.asDict() for r in jobs.typed_table_scan(spark, folder).collect() if start]
    logs = (jobs.ingest_handshakes, jobs.ingest_purchases, jobs.ingest_callbacks, jobs.ingest_acks, jobs.ingest_heartbeats)
    messages = [(r.event_ts, i, r.seq, r) for i, log in enumerate(logs) for r in log(spark, folder).where(f"event_ts >= '{since}'").collect()]
    messages += [(r.event_ts, len(logs), r.seq, r) for r in clients]
    for at, kind, seq, m in sorted(messages, key=lambda x: x[:3]):
        if kind == len(logs):
            watch("seen", at, m, payments)
            continue
        if kind != 3 and m.reject_reason:
            continue
        if kind == 0:
            session = sessions.setdefault(m.mac_address, {"id": seq})
            session.update(token=m.token, gateway_hash=m.gateway_hash)
        elif kind == 1:
            known = m.checkout_id is None or any(p["checkout_id"] == m.checkout_id for p in payments)
            if m.accepted and m.package_id in packages and not known:
                package = packages[m.package_id]
                payments.append(dict(
                    id=seq, checkout_id=m.checkout_id, phone=m.phone, amount=package.amount, status="PENDING",
                    mac_address=m.mac_address, duration_minutes=int(package.duration_hours * 60 + HALF), processed=0,
                    gateway_hash=sessions.get(m.mac_address, {"gateway_hash": ""})["gateway_hash"], session_id=None, rhid=None,
                    created_at=at.replace(microsecond=0)))
        elif kind == 2:
            rows = [p for p in payments if p["checkout_id"] is not None and p["checkout_id"] == m.checkout_id]
            session = sessions.get(min(rows, key=lambda p: p["id"])["mac_address"]) if rows else None
            for p in rows:
                if not m.success:
                    p["status"] = "FAILED"
                elif session:
                    p.update(status="PAID", session_id=session["id"], rhid=token(session["token"]))
        for p in payments if kind > 2 else ():
            if p["status"] != "PAID":
                continue
            if kind == 3 and p["rhid"] == m.rhid and p["processed"] != 1:
                p["processed"] = 1
                watch("connected", at, p, payments)
            if kind == 4 and p["gateway_hash"] == m.gateway_hash and p["processed"] == 1 and (p["duration_minutes"] or 0) > 0:
                p["duration_minutes"] = max(0, p["duration_minutes"] - 2)
                if not p["duration_minutes"]:
                    watch("expired", at, p, payments)
    return payments


def test_equals_the_messages_applied_one_by_one(spark, folder):
    out = jobs.advance_ledger(spark, folder)
    got = {r.id: r.asDict() for r in out.collect()}
    want = {p["id"]: p for p in replay(spark, folder)}
    assert out.count() == len(got) == len(want)
    wrong = [(got.get(i), p) for i, p in want.items() if got.get(i) != p]
    assert not wrong, (len(wrong), wrong[:3])
    assert got != {r.id: r.asDict() for r in jobs.typed_table_scan(spark, folder).collect()}
