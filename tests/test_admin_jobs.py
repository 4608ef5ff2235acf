"""Prices and the admin log against their messages applied one by one in Python."""

from decimal import Decimal

from pyspark.sql import functions as F

from hotspot_analytics.plans import jobs
from hotspot_analytics.sources.tables import scan_table


def _by_id(df):
    return {r.id: r.asDict() for r in df.collect()}


def _actions(spark, folder, name):
    rows = jobs.ingest_admin_actions(spark, folder).filter((F.col("action") == name) & F.col("reject_reason").isNull()).collect()
    assert rows
    return sorted(rows, key=lambda r: (r.event_ts, r.seq))


def test_purchases_get_price_minutes_and_gateway(spark, folder):
    packages = {p.id: p for p in scan_table(spark, folder, "packages").collect()}
    gateways = {s.mac_address: s.gateway_hash for s in scan_table(spark, folder, "client_sessions").collect()}
    got = {r.seq: r for r in jobs.price_purchases(spark, folder).collect()}
    bought = jobs.ingest_purchases(spark, folder).collect()
    assert len(got) == len(bought)
    for p in bought:
        package, row = packages.get(p.package_id), got[p.seq]
        minutes = int(package.duration_hours * 60 + Decimal("0.5")) if package else None
        assert (row.amount, row.duration_minutes) == (package.amount if package else None, minutes)
        assert row.gateway_hash == gateways.get(p.mac_address, "")
        assert row.reject_reason == (p.reject_reason or (None if package else "unknown_package"))


def test_session_overrides(spark, folder):
    want = _by_id(scan_table(spark, folder, "client_sessions"))
    for a in _actions(spark, folder, "updateStatus"):
        for row in want.values():
            if row["mac_address"] == a.mac:
                at = a.event_ts
                row["rhid"] = f"MANUAL_{int(at.timestamp()) * 1000 + at.microsecond // 1000}" if a.status == "AUTHENTICATED" else None
    assert _by_id(jobs.override_session_auth(spark, folder)) == want


def test_package_changes(spark, folder):
    start = _by_id(scan_table(spark, folder, "packages"))
    values = lambda a: {c: a[c] for c in ("name", "amount", "duration_hours", "upload_rate", "download_rate")}
    added = {a.seq: {"id": a.seq, **values(a), "created_at": a.event_ts.replace(microsecond=0)} for a in _actions(spark, folder, "addPackage")}
    assert _by_id(jobs.add_packages(spark, folder)) == start | added
    edited = {i: dict(row) for i, row in start.items()}
    for a in _actions(spark, folder, "editPackage"):
        if a.package_id in edited:
            edited[a.package_id].update(values(a))
    assert _by_id(jobs.edit_packages(spark, folder)) == edited != start
    deleted = {a.package_id for a in _actions(spark, folder, "deletePackage")}
    assert _by_id(jobs.delete_packages(spark, folder)) == {i: row for i, row in start.items() if i not in deleted}


def test_the_whole_admin_log(spark, folder):
    rows = {r.table: r for r in jobs.apply_admin_actions(spark, folder).collect()}
    for table, job in (("client_sessions", jobs.override_session_auth), ("payments", jobs.override_processed)):
        before, after = _by_id(scan_table(spark, folder, table)), _by_id(job(spark, folder))
        assert (rows[table].rows_before, rows[table].rows_after) == (len(before), len(after))
        assert rows[table].rows_changed == sum(before[i] != row for i, row in after.items())
    assert rows["quarantine"].rows_after == jobs.ingest_admin_actions(spark, folder).filter("reject_reason is not null").count()
