"""Forecast, stored totals, the dashboard document and the router cycle against plainer ways to the same figures."""

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from hotspot_analytics.operators import bookkeeping
from hotspot_analytics.plans import jobs
from hotspot_analytics.sources.tables import scan_table
from tests.conftest import data_dir


def test_forecast_beats_last_week(spark):
    """On the larger tables, where chance evens out."""
    payments = scan_table(spark, os.path.join(data_dir(), "sf0.1"), "payments")
    start = dt.date(2025, 3, 24)
    revenue = Counter()
    for r in payments.filter("upper(status) = 'PAID'").select("gateway_hash", F.to_date("created_at").alias("day"), "amount").collect():
        revenue[r.gateway_hash, r.day] += float(r.amount or 0)
    rows = bookkeeping.revenue_forecast(payments, start).collect()
    sellers = {gateway for gateway, day in revenue if day < start}
    assert {(r.gateway_hash, r.day) for r in rows} == {(g, start + dt.timedelta(days=i)) for g in sellers for i in range(7)}
    error = sum(abs(r.forecast - revenue[r.gateway_hash, r.day]) for r in rows)
    naive = sum(abs(revenue[r.gateway_hash, r.day - dt.timedelta(days=7)] - revenue[r.gateway_hash, r.day]) for r in rows)
    assert min(r.forecast for r in rows) >= 0 and error < 0.9 * naive
    later = payments.withColumn("amount", F.when(F.col("created_at") < F.lit(start), F.col("amount")).otherwise(10**6))
    assert {tuple(r) for r in bookkeeping.revenue_forecast(later, start).collect()} == {tuple(r) for r in rows}


def test_changed_totals_add_up(spark, folder):
    """A sale that fails late lowers the hour it was made in."""
    before = scan_table(spark, folder, "payments")
    sold = before.filter("status = 'PAID' and amount > 0 and gateway_hash is not null").orderBy("id").first()
    after = before.withColumn("status", F.when(F.col("id") == sold.id, "FAILED").otherwise(F.col("status")))
    old, new = bookkeeping.hourly_totals(before), bookkeeping.hourly_totals(after)
    row, = bookkeeping.changed_totals(old, new).collect()
    assert (row.gateway_hash, row.hour_start) == (sold.gateway_hash, sold.created_at.replace(minute=0, second=0))
    assert row.revenue_before - row.revenue_after == sold.amount and row.payments_before - row.payments_after == 1
    assert bookkeeping.changed_totals(new, new).count() == 0


@pytest.mark.parametrize("filters", [{}, {"status": "pending", "minutes": "zero_minutes", "start": "2025-02-01"}])
def test_dashboard_holds_the_single_reports(spark, folder, filters):
    doc = jobs.export_dashboard(spark, folder, page=2, page_size=7, **filters).first()
    assert doc.activeCount == jobs.active_device_count(spark, folder).first()[0]
    assert doc.earnings == jobs.revenue_summary(spark, folder).first()
    for period in ("daily", "weekly", "monthly"):
        series = jobs.cumulative_revenue(spark, folder).filter(F.col("period") == period).drop("period").orderBy("time").collect()
        assert [tuple(r) for r in doc.chartData[period]] == [tuple(r) for r in series]
    assert [tuple(r) for r in doc.chartData.minutes] == [tuple(r) for r in jobs.hourly_minutes(spark, folder).orderBy("time").collect()]
    rows = jobs.activity.ordered_activity(jobs.activity.apply_filters(jobs._activity(spark, folder), **filters)).orderBy("position").collect()
    assert list(doc.records) == rows[7:14] and len(rows) > 14
    assert (doc.pagination.total_rows, doc.pagination.total_pages) == (len(rows), -(-len(rows) // 7))
    assert jobs.export_activity_csv(spark, folder, **filters).count() == len(rows)


def test_router_cycle_counts(spark, folder):
    got = {r.gateway_hash: r for r in jobs.gateway_sync_cycle(spark, folder).collect()}
    beats = Counter(r.gateway_hash for r in jobs.ingest_heartbeats(spark, folder).filter(
        F.col("reject_reason").isNull() & (F.col("event_ts") >= F.lit(jobs.SNAPSHOT_AT).cast("timestamp"))).collect())
    metered = [p for p in jobs.meter_balances(spark, folder).collect() if p.status == "PAID" and p.rhid is not None and (p.duration_minutes or 0) > 0]
    packages = Counter(p.amount for p in scan_table(spark, folder, "packages").collect())
    grants, pending = Counter(), Counter()
    for p in metered:
        rows = max(packages[p.amount], 1)
        grants[p.gateway_hash] += rows
        pending[p.gateway_hash] += rows * (p.processed == 0)
    assert {g: r.heartbeats for g, r in got.items() if r.heartbeats} == dict(beats)
    assert {g: r.recovery_grants for g, r in got.items() if r.recovery_grants} == dict(grants)
    assert {g: r.pending_grants for g, r in got.items() if r.pending_grants} == {g: n for g, n in pending.items() if n}
    assert all(r.authorized + r.waiting == r.pending_grants for r in got.values())
