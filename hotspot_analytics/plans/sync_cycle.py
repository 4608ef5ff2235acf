"""One fleet-wide router cycle, for every gateway in one job.

1. Meter: heartbeats received since the snapshot charge acknowledged paid payments.
2. Serve: the recovery feed (all live grants) and the pending feed (unacknowledged ones).
3. Match: grants against the routers' client lists -- reconnect candidates and new decisions.
4. Acknowledge: ACKs received since the snapshot plus one per AUTH decision mark payments processed.

Outputs are written to fresh folders (payments snapshot, two feed folders); the returned frame
counts what happened per gateway.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotspot_analytics.functions.timeutil import parse_instant
from hotspot_analytics.operators import access, maintenance
from hotspot_analytics.sources import ingest, sinks

SUMMARY_KINDS = ["heartbeats", "recovery_grants", "pending_grants", "reconnects", "authorized", "waiting"]


def gateway_sync_cycle(payments: DataFrame, packages: DataFrame, sessions: DataFrame, heartbeats: DataFrame,
                       router_clients: DataFrame, acks: DataFrame, since, write: bool = True) -> dict[str, DataFrame]:
    """Run one cycle; ``heartbeats`` and ``acks`` are raw logs, of which only messages from ``since`` on are parsed.

    Returns the named outputs.  What several of them need is written once and read back.
    """
    recent = F.col("event_ts") >= F.lit(parse_instant(since))
    counts = maintenance.heartbeat_counts(ingest.ingest_heartbeats(heartbeats.filter(recent)))
    metered = maintenance.meter_balances(payments, counts)
    if write:
        metered = sinks.write_snapshot(metered, "payments")
    recovery = access.recovery_auth_queue(metered, packages)
    if write:
        recovery = sinks.write_parquet(recovery, "queues/recovery")
    pending = access.pending_auth_queue(metered, packages)
    if write:
        pending = sinks.write_parquet(pending, "queues/pending")
    reconnects = access.reconnect_candidates(recovery, router_clients)
    decisions = access.new_auth_decisions(pending, router_clients)
    if write:
        decisions = sinks.write_parquet(decisions, "queues/decisions")
    new_acks = access.acknowledgements(decisions).select("rhid")
    received = ingest.ingest_acks(acks.filter(recent)).select("rhid")
    acknowledged = maintenance.apply_acks(metered, received.unionByName(new_acks))
    outputs = {"payments": acknowledged, "recovery": recovery, "pending": pending, "reconnects": reconnects,
               "decisions": decisions}
    if write:
        outputs["payments"] = sinks.write_snapshot(acknowledged, "payments")
        outputs["recovery_feed"] = sinks.write_feeds(sinks.feed_lines(recovery, sessions, payments))
        outputs["pending_feed"] = sinks.write_feeds(sinks.feed_lines(pending, sessions, payments))
    tagged = (
        counts.select("gateway_hash", F.lit("heartbeats").alias("kind"), F.col("beats").alias("n"))
        .unionByName(_count(recovery, "recovery_grants"))
        .unionByName(_count(pending, "pending_grants"))
        .unionByName(_count(reconnects, "reconnects"))
        .unionByName(_count(decisions.filter(F.col("decision") == "AUTH"), "authorized"))
        .unionByName(_count(decisions.filter(F.col("decision") == "WAITING"), "waiting"))
    )
    summary = tagged.groupBy("gateway_hash").pivot("kind", SUMMARY_KINDS).agg(F.sum("n"))
    outputs["summary"] = summary.select("gateway_hash", *[F.coalesce(F.col(k), F.lit(0)).cast("bigint").alias(k)
                                                          for k in SUMMARY_KINDS])
    return outputs


def _count(df: DataFrame, kind: str) -> DataFrame:
    return df.groupBy("gateway_hash").agg(F.count(F.lit(1)).alias("n")).select(
        "gateway_hash", F.lit(kind).alias("kind"), "n")
