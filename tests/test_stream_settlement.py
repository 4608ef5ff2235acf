"""The settlement stream against its messages applied one by one, in one micro-batch and in several."""

import datetime as dt
import os
import uuid
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hotspot_analytics.plans import jobs
from hotspot_analytics.plans.settlement import purchase_settlement_batch
from hotspot_analytics.sources.tables import scan_table
from hotspot_analytics.streaming import settlement
from hotspot_analytics.streaming.runner import read_all_batches, run_to_end
from tests.test_advance_ledger import HALF, SINCE, token

LOGS = ("handshakes", "purchases", "callbacks", "acks")


def replay(spark, folder, kinds=4):
    """Payments, and every (checkout_id, transition), from the first ``kinds`` logs in the order they happened."""
    packages = {r.id: r for r in jobs.package_catalog(spark, folder).collect()}
    sessions = {r.mac_address: r.asDict() for r in scan_table(spark, folder, "client_sessions").collect()}
    payments = [r.asDict() for r in scan_table(spark, folder, "payments").collect()]
    steps = Counter()
    parse = (jobs.ingest_handshakes, jobs.ingest_purchases, jobs.ingest_callbacks, jobs.ingest_acks)
    messages = [(r.event_ts, i, r.seq, r) for i, log in enumerate(parse[:kinds]) for r in log(spark, folder).where(f"event_ts >= '{SINCE}'").collect()]
    for at, kind, seq, m in sorted(messages, key=lambda x: x[:3]):
        if kind != 3 and m.reject_reason:
            continue
        before = {p["id"]: (p["status"], p["processed"]) for p in payments}
        if kind == 0:
            sessions.setdefault(m.mac_address, {"id": seq}).update(token=m.token, gateway_hash=m.gateway_hash)
        elif kind == 1:
            if m.accepted and m.package_id in packages and m.checkout_id and not any(p["checkout_id"] == m.checkout_id for p in payments):
                package = packages[m.package_id]
                payments.append(dict(
                    id=seq, checkout_id=m.checkout_id, phone=m.phone, amount=package.amount, status="PENDING", mac_address=m.mac_address,
                    duration_minutes=int(package.duration_hours * 60 + HALF), processed=0, session_id=None, rhid=None,
                    gateway_hash=sessions.get(m.mac_address, {"gateway_hash": ""})["gateway_hash"], created_at=at.replace(microsecond=0)))
        elif kind == 2:
            rows = [p for p in payments if p["checkout_id"] is not None and p["checkout_id"] == m.checkout_id]
            session = sessions.get(min(rows, key=lambda p: p["id"])["mac_address"]) if rows else None
            for p in rows:
                if not m.success:
                    p["status"] = "FAILED"
                elif session:
                    p.update(status="PAID", session_id=session["id"], rhid=token(session["token"]))
        else:
            for p in payments:
                if p["status"] == "PAID" and p["rhid"] == m.rhid:
                    p["processed"] = 1
        for p in payments:
            old, new = before.get(p["id"], (None, 0)), (p["status"], p["processed"])
            if old[0] != new[0]:
                steps[p["checkout_id"], new[0]] += 1
            if new == ("PAID", 1) != old:
                steps[p["checkout_id"], "CONNECTED"] += 1
    return {p["id"]: p for p in payments}, steps


@pytest.mark.parametrize("batches", [1, 3])
def test_equals_the_messages_one_by_one(spark, folder, tmp_path, batches):
    """Each log is cut at the same moments, so that micro-batches follow one another in time."""
    cuts = [SINCE + dt.timedelta(days=i / batches) for i in range(batches + 1)]
    for name in LOGS:
        os.makedirs(tmp_path / f"{name}.parquet")
        log = pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pandas()
        schema = pq.read_schema(os.path.join(folder, f"{name}.parquet"))
        at = log.event_ts.dt.tz_localize(None)
        for i in range(batches):
            part = pa.Table.from_pandas(log[(at >= cuts[i]) & (at < cuts[i + 1])], schema=schema, preserve_index=False)
            path = tmp_path / f"{name}.parquet" / f"part-{i}.parquet"
            pq.write_table(part, path)
            os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    stream = lambda name: spark.readStream.schema(scan_table(spark, folder, name).schema).option("maxFilesPerTrigger", 1).parquet(
        str(tmp_path / f"{name}.parquet"))
    base = str(tmp_path / "out")
    run_to_end(settlement.payment_status_query(
        settlement.interleave(*map(stream, LOGS)), scan_table(spark, folder, "client_sessions"), scan_table(spark, folder, "payments"),
        scan_table(spark, folder, "packages"), jobs.DEVELOPMENT_KEY, base, f"{base}/checkpoint"))
    want, steps = replay(spark, folder)
    got = {r.id: r.asDict() for r in settlement.Books(spark, base).payments.read().drop("place").collect()}
    wrong = [(got.get(i), p) for i, p in want.items() if got.get(i) != p]
    assert len(got) == len(want) and not wrong, (len(wrong), wrong[:2])
    rows = read_all_batches(spark, f"{base}/transitions", settlement.TRANSITIONS)
    assert Counter({(r.checkout_id, r.transition): r["count"] for r in rows.groupBy("checkout_id", "transition").count().collect()}) == steps
    assert rows.select("batch_id").distinct().count() == batches
    assert rows.filter(F.col("transition") == "CONNECTED").count() > 0


def test_the_daily_batch_equals_the_messages_one_by_one(spark, folder):
    inputs = [scan_table(spark, folder, name) for name in ("client_sessions", "payments", "packages", *LOGS[:3])]
    out = purchase_settlement_batch(spark, *inputs, jobs.DEVELOPMENT_KEY, uuid.uuid4().hex, SINCE)
    want, steps = replay(spark, folder, 3)
    assert {r.id: r.asDict() for r in out["payments"].collect()} == want
    assert Counter(r.transition for r in out["transitions"].collect()) == Counter(t for _, t in steps.elements())
