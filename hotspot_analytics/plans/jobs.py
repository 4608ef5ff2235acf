"""Entry points: each job reads the tables under ``folder`` and returns one report or snapshot.

The defaults are those of the fleet export: snapshots taken at 2025-03-31 00:00 UTC, reports
as of 2025-03-30 18:00 UTC, the metering batch being the heartbeats received after the export.
The token key comes from the session setting ``spark.hotspot.rhidKey`` and falls back to the
development key, so production runs must set it.  Jobs that produce a new snapshot write it to
a fresh folder under the checkpoint root and return it read back.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotspot_analytics.functions.timeutil import parse_instant
from hotspot_analytics.operators import (access, access_time, activity, admin, asof, bookkeeping, catalog, customers, gateways,
                                         maintenance, revenue)
from hotspot_analytics.sources import ingest, sinks
from hotspot_analytics.session import fresh_path
from hotspot_analytics.sources.tables import scan_table
from hotspot_analytics.streaming import balances, settlement
from hotspot_analytics.streaming import jobs as sj
from hotspot_analytics.streaming.runner import completed_batches, read_all_batches, run_to_end

REPORT_AS_OF = "2025-03-30 18:00:00"
SNAPSHOT_AT = "2025-03-31 00:00:00"
ALERTS_SINCE = "2025-03-23 00:00:00"
FORECAST_START = "2025-03-24"
DEVELOPMENT_KEY = "test-key"
HOT_GATEWAY = "hotspot-default"


def token_key(spark: SparkSession) -> str:
    """The key that tokens are hashed with; from here on Spark blanks it out in printed plans."""
    key = spark.conf.get("spark.hotspot.rhidKey", None) or DEVELOPMENT_KEY
    spark.conf.set("spark.sql.redaction.string.regex", re.escape(key.strip()))
    return key


LOG_NAMES = {"handshakes", "purchases", "callbacks", "acks", "heartbeats", "admin_actions", "auth_feed"}


def _t(spark, folder, name):
    if name in LOG_NAMES:
        # Message JSON with a repeated key keeps the last value, as the sending side reads it.
        if spark.conf.get("spark.sql.variant.allowDuplicateKeys", "false") != "true":
            spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return scan_table(spark, folder, name)


# ---- scans and ingestion -------------------------------------------------------------------

def typed_table_scan(spark: SparkSession, folder: str) -> DataFrame:
    return _t(spark, folder, "payments")


def ingest_handshakes(spark, folder):
    return ingest.ingest_handshakes(_t(spark, folder, "handshakes"))


def ingest_purchases(spark, folder):
    return ingest.ingest_purchases(_t(spark, folder, "purchases"))


def ingest_callbacks(spark, folder):
    return ingest.ingest_callbacks(_t(spark, folder, "callbacks"))


def ingest_acks(spark, folder, quarantine=None):
    """Acknowledged tokens; payloads without one are written to the folder ``quarantine``."""
    rows = ingest.ingest_acks(_t(spark, folder, "acks"), with_rejects=True)
    rows.where("reject_reason is not null").write.parquet(quarantine or fresh_path(spark, "quarantine/acks"))
    return rows.where("reject_reason is null").drop("reject_reason")


def ingest_heartbeats(spark, folder):
    return ingest.ingest_heartbeats(_t(spark, folder, "heartbeats"))


def ingest_admin_actions(spark, folder):
    return ingest.ingest_admin_actions(_t(spark, folder, "admin_actions"))


def ingest_auth_feed(spark, folder):
    return ingest.ingest_auth_feed(_t(spark, folder, "auth_feed"))


def validate_package_changes(spark, folder):
    return ingest.validate_package_changes(_t(spark, folder, "admin_actions"))


# ---- catalog and revenue -------------------------------------------------------------------

def distinct_gateways(spark, folder):
    return activity.distinct_gateways(_t(spark, folder, "client_sessions"))


def package_catalog(spark, folder):
    return catalog.package_catalog(_t(spark, folder, "packages"))


def package_menu(spark, folder):
    return catalog.package_menu(_t(spark, folder, "packages"))


def paid_payments(spark, folder, as_of=REPORT_AS_OF):
    return revenue.paid_payments(_t(spark, folder, "payments"), as_of)


def revenue_summary(spark, folder, as_of=REPORT_AS_OF):
    return revenue.revenue_summary(_t(spark, folder, "payments"), as_of)


def revenue_change(spark, folder, as_of=REPORT_AS_OF):
    return revenue.revenue_change(_t(spark, folder, "payments"), as_of)


def hourly_revenue(spark, folder, as_of=REPORT_AS_OF):
    return revenue.hourly_revenue(_t(spark, folder, "payments"), as_of)


def weekly_revenue(spark, folder, as_of=REPORT_AS_OF):
    return revenue.weekly_revenue(_t(spark, folder, "payments"), as_of)


def monthly_revenue(spark, folder, as_of=REPORT_AS_OF):
    return revenue.monthly_revenue(_t(spark, folder, "payments"), as_of)


def hourly_minutes(spark, folder, as_of=REPORT_AS_OF):
    return revenue.hourly_minutes(_t(spark, folder, "payments"), as_of)


def cumulative_revenue(spark, folder, as_of=REPORT_AS_OF):
    return revenue.cumulative_revenue(_t(spark, folder, "payments"), as_of)


def revenue_alerts(spark, folder, as_of=REPORT_AS_OF, since=ALERTS_SINCE):
    return revenue.revenue_alerts(_t(spark, folder, "payments"), as_of, since)


def gateway_revenue_summary(spark, folder, as_of=REPORT_AS_OF):
    return revenue.gateway_revenue_summary(_t(spark, folder, "payments"), as_of)


def gateway_daily_revenue(spark, folder):
    return revenue.gateway_daily_revenue(_t(spark, folder, "payments"))


# ---- activity ------------------------------------------------------------------------------

def _activity(spark, folder):
    return activity.session_activity(_t(spark, folder, "client_sessions"), _t(spark, folder, "payments"))


def session_activity(spark, folder):
    return _activity(spark, folder)


def filter_by_auth_status(spark, folder):
    return activity.label_auth_status(_activity(spark, folder))


def filter_by_minutes(spark, folder):
    return activity.label_minutes(_activity(spark, folder))


def filter_by_gateway(spark, folder, gateway=HOT_GATEWAY):
    return activity.filter_by_gateway(_activity(spark, folder), gateway)


def search_activity(spark, folder, text="e_:3"):
    return activity.search_activity(_activity(spark, folder), text)


def filter_by_date_range(spark, folder, start="2025-03-01", end="2025-03-15"):
    return activity.filter_by_date_range(_activity(spark, folder), start, end)


def label_activity(spark, folder):
    return activity.label_activity(_activity(spark, folder))


def ordered_activity(spark, folder):
    return activity.ordered_activity(_activity(spark, folder))


def activity_page(spark, folder, page=3, page_size=5):
    return activity.activity_page(_activity(spark, folder), page, page_size)


def activity_count(spark, folder):
    filtered = activity.apply_filters(_activity(spark, folder), status="authenticated", minutes="has_minutes")
    return activity.activity_count(filtered)


def active_device_count(spark, folder):
    return activity.active_device_count(_activity(spark, folder))


def filtered_activity(spark, folder):
    filtered = activity.apply_filters(_activity(spark, folder), status="pending", minutes="zero_minutes",
                                      gateway=HOT_GATEWAY, search="", start="2025-02-01", end="2025-03-31")
    return activity.ordered_activity(filtered)


def gateway_active_devices(spark, folder):
    return activity.gateway_active_devices(_activity(spark, folder))


def approx_gateway_active_devices(spark, folder):
    return activity.approx_gateway_active_devices(_activity(spark, folder))


def export_activity_csv(spark, folder, path=None, **filters):
    """The activity rows as CSV; ``filters`` are those of :func:`activity.apply_filters`."""
    ordered = activity.ordered_activity(activity.apply_filters(_activity(spark, folder), **filters))
    target = sinks.write_activity_csv(ordered, activity.ACTIVITY_COLUMNS, path)
    schema = ordered.select(*activity.ACTIVITY_COLUMNS).schema
    return sinks.read_activity_csv(spark, target, schema)


# ---- access --------------------------------------------------------------------------------

def recovery_auth_queue(spark, folder):
    return access.recovery_auth_queue(_t(spark, folder, "payments"), _t(spark, folder, "packages"))


def pending_auth_queue(spark, folder):
    return access.pending_auth_queue(_t(spark, folder, "payments"), _t(spark, folder, "packages"))


def payment_status(spark, folder):
    return access.payment_status(_t(spark, folder, "purchases"), _t(spark, folder, "payments"))


def _router_clients(spark, folder):
    return _t(spark, folder, "router_clients").dropDuplicates(["seq"])


def reconnect_candidates(spark, folder):
    return access.reconnect_candidates(recovery_auth_queue(spark, folder), _router_clients(spark, folder))


def new_auth_decisions(spark, folder, acknowledgements=None):
    """Decisions for all new grants; the routers' answers are written to the folder ``acknowledgements``."""
    decisions = access.new_auth_decisions(pending_auth_queue(spark, folder), _router_clients(spark, folder))
    access.acknowledgements(decisions).write.parquet(acknowledgements or fresh_path(spark, "acknowledgements"))
    return decisions


def grant_price_audit(spark, folder):
    return access.grant_price_audit(_t(spark, folder, "payments"), _t(spark, folder, "packages"))


def duplicate_checkouts(spark, folder):
    return access.duplicate_checkouts(_t(spark, folder, "payments"))


def _feed(spark, folder, queue, path=None):
    lines = sinks.feed_lines(queue, _t(spark, folder, "client_sessions"), _t(spark, folder, "payments"))
    return sinks.write_feeds(lines, path)


def export_auth_feed(spark, folder, path=None):
    return _feed(spark, folder, recovery_auth_queue(spark, folder), path)


def export_pending_feed(spark, folder, path=None):
    return _feed(spark, folder, pending_auth_queue(spark, folder), path)


# ---- customers and gateways ----------------------------------------------------------------

def purchase_funnel(spark, folder):
    return customers.purchase_funnel(_sightings(spark, folder), ingest.ingest_purchases(_t(spark, folder, "purchases")),
                                     ingest.ingest_callbacks(_t(spark, folder, "callbacks")))


def paid_without_access(spark, folder, until=SNAPSHOT_AT):
    """Paid checkouts without access, from the callbacks received before the payments were exported."""
    log = _t(spark, folder, "callbacks").filter(F.col("event_ts") < F.lit(parse_instant(until)))
    return customers.paid_without_access(ingest.ingest_receipts(log), _t(spark, folder, "payments"))


def package_sales(spark, folder):
    return customers.package_sales(_t(spark, folder, "payments"), ingest.ingest_purchases(_t(spark, folder, "purchases")),
                                   _t(spark, folder, "packages"))


def payer_retention(spark, folder):
    return customers.payer_retention(_t(spark, folder, "payments"))


def gateway_outages(spark, folder, silent_minutes=60):
    return gateways.gateway_outages(ingest.ingest_heartbeats(_t(spark, folder, "heartbeats")), silent_minutes)


def gateway_peak_load(spark, folder, last_day=SNAPSHOT_AT):
    return gateways.gateway_peak_load(ingest.ingest_auth_feed(_t(spark, folder, "auth_feed")), last_day)


def unpaid_devices_online(spark, folder, since=SNAPSHOT_AT):
    clients = ingest.ingest_router_clients(_t(spark, folder, "router_clients"))
    return access_time.unpaid_devices_online(clients, *_tables_and_logs(spark, folder, since), token_key(spark))


# ---- bookkeeping ---------------------------------------------------------------------------

def receipt_reconciliation(spark, folder, until=SNAPSHOT_AT):
    """Receipts from the callbacks before the payments were exported, against these payments."""
    log = _t(spark, folder, "callbacks").filter(F.col("event_ts") < F.lit(parse_instant(until)))
    return bookkeeping.receipt_reconciliation(ingest.ingest_receipts(log), _t(spark, folder, "payments"))


def location_statements(spark, folder, path=None):
    """Every location's monthly sales statement, written as CSV and read back."""
    return sinks.write_statements(bookkeeping.statement_lines(_t(spark, folder, "payments")), path)


def refresh_revenue_totals(spark, folder, since=SNAPSHOT_AT):
    """Stored hourly totals brought up to date with the messages from ``since`` on; returns those that changed."""
    stored = sinks.write_parquet(bookkeeping.hourly_totals(_t(spark, folder, "payments")), "totals/hourly")
    updated = sinks.write_parquet(bookkeeping.hourly_totals(advance_ledger(spark, folder, since)), "totals/hourly")
    return bookkeeping.changed_totals(stored, updated)


def revenue_forecast(spark, folder, start=FORECAST_START):
    return bookkeeping.revenue_forecast(_t(spark, folder, "payments"), start)


# ---- maintenance ---------------------------------------------------------------------------

def _sightings(spark, folder):
    return ingest.ingest_handshakes(_t(spark, folder, "handshakes"))


def upsert_sessions(spark, folder):
    out = maintenance.upsert_sessions(_t(spark, folder, "client_sessions"), _sightings(spark, folder))
    return sinks.write_snapshot(out, "client_sessions")


def _priced(spark, folder):
    return maintenance.price_purchases(ingest.ingest_purchases(_t(spark, folder, "purchases")),
                                       _t(spark, folder, "packages"), _t(spark, folder, "client_sessions"))


def price_purchases(spark, folder):
    return _priced(spark, folder)


def create_pending_payments(spark, folder):
    out = maintenance.create_pending_payments(_t(spark, folder, "payments"), _priced(spark, folder))
    return sinks.write_snapshot(out, "payments")


def _matched(spark, folder):
    return maintenance.match_callbacks(ingest.ingest_callbacks(_t(spark, folder, "callbacks")),
                                       _t(spark, folder, "payments"), _t(spark, folder, "client_sessions"))


def match_callbacks(spark, folder):
    return _matched(spark, folder)


def issue_session_tokens(spark, folder):
    out = maintenance.issue_session_tokens(_t(spark, folder, "client_sessions"), _matched(spark, folder),
                                           token_key(spark))
    return sinks.write_snapshot(out, "client_sessions")


def settle_payments(spark, folder):
    out = maintenance.settle_payments(_t(spark, folder, "payments"), _matched(spark, folder), token_key(spark))
    return sinks.write_snapshot(out, "payments")


def apply_acks(spark, folder):
    out = maintenance.apply_acks(_t(spark, folder, "payments"), ingest.ingest_acks(_t(spark, folder, "acks")))
    return sinks.write_snapshot(out, "payments")


def meter_balances(spark, folder, since=SNAPSHOT_AT):
    beats = _t(spark, folder, "heartbeats").filter(F.col("event_ts") >= F.lit(parse_instant(since)))
    counts = maintenance.heartbeat_counts(ingest.ingest_heartbeats(beats))
    out = maintenance.meter_balances(_t(spark, folder, "payments"), counts)
    return sinks.write_snapshot(out, "payments")


def attach_session_as_of(spark, folder):
    return asof.attach_session_as_of(
        ingest.ingest_purchases(_t(spark, folder, "purchases")), ingest.ingest_callbacks(_t(spark, folder, "callbacks")),
        _t(spark, folder, "payments"), _sightings(spark, folder))


def _admin(spark, folder):
    return ingest.ingest_admin_actions(_t(spark, folder, "admin_actions"))


def override_session_auth(spark, folder):
    out = admin.override_session_auth(_t(spark, folder, "client_sessions"), _admin(spark, folder))
    return sinks.write_snapshot(out, "client_sessions")


def override_processed(spark, folder):
    out = admin.override_processed(_t(spark, folder, "payments"), _admin(spark, folder))
    return sinks.write_snapshot(out, "payments")


def add_packages(spark, folder):
    return sinks.write_snapshot(admin.add_packages(_t(spark, folder, "packages"), _admin(spark, folder)), "packages")


def edit_packages(spark, folder):
    return sinks.write_snapshot(admin.edit_packages(_t(spark, folder, "packages"), _admin(spark, folder)), "packages")


def delete_packages(spark, folder):
    return sinks.write_snapshot(admin.delete_packages(_t(spark, folder, "packages"), _admin(spark, folder)), "packages")


# ---- multi-step jobs -----------------------------------------------------------------------

def export_dashboard(spark, folder, as_of=REPORT_AS_OF, page=1, page_size=activity.PAGE_SIZE, **filters):
    """The dashboard document; ``filters`` are those of :func:`activity.apply_filters`."""
    from hotspot_analytics.plans.dashboard import export_dashboard as build

    return build(_t(spark, folder, "client_sessions"), _t(spark, folder, "payments"), _t(spark, folder, "packages"),
                 as_of, page=page, page_size=page_size, **filters)


def gateway_sync_cycle(spark, folder, since=SNAPSHOT_AT):
    from hotspot_analytics.plans.sync_cycle import gateway_sync_cycle as cycle

    out = cycle(_t(spark, folder, "payments"), _t(spark, folder, "packages"), _t(spark, folder, "client_sessions"),
                _t(spark, folder, "heartbeats"), _router_clients(spark, folder), _t(spark, folder, "acks"), since)
    return out["summary"]


def apply_admin_actions(spark, folder):
    from hotspot_analytics.plans.admin_log import apply_admin_actions as apply_log, change_summary

    before = {t: _t(spark, folder, t) for t in ("client_sessions", "payments", "packages")}
    after = apply_log(before["client_sessions"], before["payments"], before["packages"], _admin(spark, folder))
    return change_summary(before, after)


def purchase_settlement_batch(spark, folder, batch_id=None, since=SNAPSHOT_AT):
    from hotspot_analytics.plans.settlement import batch_summary, input_id, purchase_settlement_batch as run

    inputs = [_t(spark, folder, name) for name in
              ("client_sessions", "payments", "packages", "handshakes", "purchases", "callbacks")]
    out = run(spark, *inputs, token_key(spark), batch_id or input_id(spark, inputs, since), since)
    return batch_summary(out)


# ---- streaming -----------------------------------------------------------------------------

def _stream(spark, folder, name):
    from hotspot_analytics.sources.tables import stream_log

    return stream_log(spark, folder, name)


def stream_sessions(spark, folder):
    base = fresh_path(spark, "streams/sessions")
    run_to_end(sj.sessions_query(_stream(spark, folder, "handshakes"), f"{base}/sessions", f"{base}/checkpoint"))
    return sj.session_table(spark, f"{base}/sessions").read()


def stream_balances(spark, folder, since=SNAPSHOT_AT):
    """Minutes left of the payments connected at ``since``, after all heartbeats from then on."""
    base = fresh_path(spark, "streams/balances")
    grants = _stream(spark, folder, "payments").filter("status = 'PAID' and processed = 1").select(
        F.col("id").alias("payment_id"), "gateway_hash", F.col("duration_minutes").alias("minutes"),
        F.lit(None).cast("timestamp").alias("connected_at"))
    beats = _stream(spark, folder, "heartbeats").filter(F.col("event_ts") >= F.lit(parse_instant(since)))
    run_to_end(balances.balances_query(grants, beats, base, f"{base}/checkpoint"))
    return balances.Balances(spark, base).read()


def stream_auth_queue(spark, folder):
    base = fresh_path(spark, "streams/auth_queue")
    query = sj.auth_queue_query(_stream(spark, folder, "payments"), _t(spark, folder, "packages"),
                                f"{base}/output", f"{base}/checkpoint")
    run_to_end(query)
    return spark.read.parquet(f"{base}/output").select(*access.GRANT_COLUMNS)


def stream_hourly_revenue(spark, folder):
    base = fresh_path(spark, "streams/hourly_revenue")
    run_to_end(sj.hourly_revenue_query(_stream(spark, folder, "payments"), base, f"{base}/checkpoint"))
    return sj.hourly_revenue(spark, base)


def stream_revenue_alerts(spark, folder, since=ALERTS_SINCE, reset_daily=False):
    """Alerts over the payments streamed from ``since`` on, whose day began with what was sold before."""
    base = fresh_path(spark, "streams/revenue_alerts")
    later = _stream(spark, folder, "payments").filter(F.col("created_at") > F.lit(parse_instant(since)))
    run_to_end(sj.revenue_alerts_query(later, base, f"{base}/checkpoint", _t(spark, folder, "payments"), since, reset_daily))
    return read_all_batches(spark, f"{base}/alerts", sj.ALERT_SCHEMA)


def stream_log_ingestion(spark, folder):
    base = fresh_path(spark, "streams/log_ingestion")
    names = ["handshakes", "purchases", "callbacks", "acks", "heartbeats", "admin_actions", "auth_feed", "router_clients"]
    parts = []
    for name in names:
        run_to_end(sj.log_ingestion_query(name, _stream(spark, folder, name), f"{base}/{name}", f"{base}/{name}/_checkpoint"))
        for kind in ("accepted", "quarantine"):
            paths = completed_batches(spark, f"{base}/{name}/{kind}")
            rows = spark.read.parquet(*paths).agg(F.count(F.lit(1)).alias("rows")) if paths else \
                spark.range(1).select(F.lit(0).cast("bigint").alias("rows"))
            parts.append(rows.select(F.lit(name).alias("log"), F.lit(kind).alias("landed"), "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stream_access_expiry(spark, folder, base=None):
    """When each customer's paid time ran out, from the logs as they are received.

    The logs land below ``base`` as typed tables, each from its own checkpoint, so a later run with the same
    ``base`` reads only what is new.  The report follows the order in which messages happened: a late message
    corrects earlier rows.
    """
    base = base or fresh_path(spark, "streams/access_expiry")
    landed = []
    for name in ("handshakes", "purchases", "callbacks", "acks", "heartbeats"):
        run_to_end(sj.log_ingestion_query(name, _stream(spark, folder, name), f"{base}/{name}", f"{base}/{name}/_checkpoint"))
        landed.append(sj.landed_messages(name, _t(spark, folder, name), f"{base}/{name}"))
    empty = [_t(spark, folder, name).limit(0) for name in ("payments", "client_sessions")]
    return access_time.access_expiry(*empty, _t(spark, folder, "packages"), *landed, token_key(spark))


# ---- ledger --------------------------------------------------------------------------------

def _rebuilt(spark, folder, as_of):
    from hotspot_analytics.operators.ledger import rebuild_ledger as rebuild

    return rebuild(_t(spark, folder, "packages"), _sightings(spark, folder),
                   ingest.ingest_purchases(_t(spark, folder, "purchases")),
                   ingest.ingest_callbacks(_t(spark, folder, "callbacks")), ingest.ingest_acks(_t(spark, folder, "acks")),
                   ingest.ingest_heartbeats(_t(spark, folder, "heartbeats")), token_key(spark), as_of)


def rebuild_ledger(spark, folder, as_of=SNAPSHOT_AT):
    return sinks.write_snapshot(_rebuilt(spark, folder, as_of), "payments")


def _tables_and_logs(spark, folder, since):
    """Payments, sessions and packages as exported, and the five kinds of message received from ``since`` on."""
    cut = F.col("event_ts") >= F.lit(parse_instant(since))
    log = lambda name: _t(spark, folder, name).filter(cut)
    return (_t(spark, folder, "payments"), _t(spark, folder, "client_sessions"), _t(spark, folder, "packages"),
            ingest.ingest_handshakes(log("handshakes")), ingest.ingest_purchases(log("purchases")),
            ingest.ingest_callbacks(log("callbacks")), ingest.ingest_acks(log("acks")), ingest.ingest_heartbeats(log("heartbeats")))


def advance_ledger(spark, folder, since=SNAPSHOT_AT):
    """Payments carried forward by the messages from ``since`` on; the new sessions are written beside them."""
    from hotspot_analytics.operators.ledger import advance_ledger as advance

    payments, sessions = advance(*_tables_and_logs(spark, folder, since), token_key(spark))
    sinks.write_snapshot(sessions, "client_sessions")
    return sinks.write_snapshot(payments, "payments")


def ledger_reconciliation(spark, folder, as_of=SNAPSHOT_AT):
    from hotspot_analytics.operators.ledger import ledger_reconciliation as reconcile

    return reconcile(_t(spark, folder, "payments"), _rebuilt(spark, folder, as_of))


def stream_payment_status(spark, folder, since=SNAPSHOT_AT):
    """Transitions caused by the messages received after the snapshot export, streamed."""
    base = fresh_path(spark, "streams/payment_status")
    cut = F.col("event_ts") >= F.lit(parse_instant(since))
    messages = settlement.interleave(*[_stream(spark, folder, n).filter(cut) for n in ("handshakes", "purchases", "callbacks", "acks")])
    run_to_end(settlement.payment_status_query(messages, _t(spark, folder, "client_sessions"), _t(spark, folder, "payments"),
                                       _t(spark, folder, "packages"), token_key(spark), base, f"{base}/checkpoint"))
    return read_all_batches(spark, f"{base}/transitions", settlement.TRANSITIONS)
