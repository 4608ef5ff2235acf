"""Table maintenance: each job takes a snapshot and a batch of one kind of message and returns
the whole next snapshot, as the server would hold it after handling the batch in arrival order.

Parquet has no UPDATE or MERGE, so every change is a join that produces a new snapshot; the
caller writes it to a fresh folder (:mod:`hotspot_analytics.sources.sinks`) and never over the
input.  Arrival order is ascending ``(event_ts, seq)``.  Per-key "last message wins" uses
``max_by`` over that order, which aggregates map-side before the shuffle, so a hot key costs a
partial aggregate per task rather than one giant group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotspot_analytics.functions.timeutil import whole_seconds
from hotspot_analytics.functions.tokens import rhid_for
from hotspot_analytics.operators.access import first_payment_per_checkout
from hotspot_analytics.operators.common import arrival_key
from hotspot_analytics.schemas import CLIENT_SESSIONS, PACKAGES, PAYMENTS

SESSION_COLUMNS = [f.name for f in CLIENT_SESSIONS.fields]
PAYMENT_COLUMNS = [f.name for f in PAYMENTS.fields]
PACKAGE_COLUMNS = [f.name for f in PACKAGES.fields]

HEARTBEAT_STEP_MINUTES = 2


def _cast_like(df: DataFrame, schema) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def latest_sightings(sightings: DataFrame) -> DataFrame:
    """Per MAC: the latest sighting (token, gateway, IP, time) and the seq of the earliest one."""
    good = sightings.filter(F.col("reject_reason").isNull())
    key = arrival_key()
    return good.groupBy("mac_address").agg(
        F.max_by(F.struct("token", "gateway_hash", "client_ip", "event_ts", "seq"), key).alias("_last"),
        F.min_by(F.col("seq"), key).alias("_first_seq"),
    )


def upsert_sessions(sessions: DataFrame, sightings: DataFrame) -> DataFrame:
    """Apply accepted handshake sightings: the latest per MAC sets token, gateway, IP, created_at.

    Existing sessions keep ``id`` and ``rhid``; a new MAC gets ``id`` = seq of its earliest
    sighting and ``rhid`` NULL.  Idempotent.
    """
    latest = latest_sightings(sightings)
    merged = sessions.join(latest, "mac_address", "full")
    seen = F.col("_last").isNotNull()
    return _cast_like(merged.select(
        F.coalesce(F.col("id"), F.col("_first_seq")).alias("id"),
        "mac_address",
        F.when(seen, F.col("_last.token")).otherwise(F.col("token")).alias("token"),
        F.when(seen, F.col("_last.gateway_hash")).otherwise(F.col("gateway_hash")).alias("gateway_hash"),
        F.when(seen, F.col("_last.client_ip")).otherwise(F.col("client_ip")).alias("client_ip"),
        F.col("rhid"),
        F.when(seen, whole_seconds(F.col("_last.event_ts"))).otherwise(F.col("created_at")).alias("created_at"),
    ), CLIENT_SESSIONS)


def price_purchases(purchases: DataFrame, packages: DataFrame, sessions: DataFrame) -> DataFrame:
    """Price each ingested purchase: package amount, minutes = hours x 60 (half up), session gateway.

    Rejects: 'no_phone' (from ingestion), then 'unknown_package'.
    """
    prices = packages.select(
        F.col("id").alias("package_id"), F.col("amount").alias("_price"),
        F.round(F.col("duration_hours") * 60, 0).cast("bigint").alias("_minutes"))
    gw = sessions.select("mac_address", F.col("gateway_hash").alias("_gw"), F.lit(True).alias("_has_session"))
    matched = purchases.join(prices.withColumn("_hit", F.lit(True)), "package_id", "left").join(gw, "mac_address", "left")
    reason = F.coalesce(F.col("reject_reason"), F.when(F.col("_hit").isNull(), F.lit("unknown_package")))
    return matched.select(
        "seq", "event_ts", "phone", "mac_address", "package_id",
        F.when(F.col("_hit"), F.col("_price")).alias("amount"),
        F.when(F.col("_hit"), F.col("_minutes")).alias("duration_minutes"),
        F.when(F.col("_has_session"), F.col("_gw")).otherwise(F.lit("")).alias("gateway_hash"),
        "checkout_id", "accepted", reason.alias("reject_reason"),
    )


def create_pending_payments(payments: DataFrame, priced: DataFrame) -> DataFrame:
    """Append accepted, priced purchases as PENDING rows; a known or repeated checkout_id is skipped."""
    candidates = priced.filter(F.col("accepted") & F.col("reject_reason").isNull() & F.col("checkout_id").isNotNull())
    firsts = candidates.groupBy("checkout_id").agg(F.min_by(F.struct(*[c for c in priced.columns if c != "checkout_id"]),
                                                            arrival_key()).alias("_c")).select("checkout_id", "_c.*")
    known = payments.select("checkout_id").filter(F.col("checkout_id").isNotNull()).distinct()
    fresh = firsts.join(known, "checkout_id", "left_anti")
    new_rows = fresh.select(
        F.col("seq").alias("id"), "checkout_id", "phone", "amount", F.lit("PENDING").alias("status"), "mac_address",
        "duration_minutes", F.lit(0).alias("processed"), "gateway_hash", F.lit(None).alias("session_id"),
        F.lit(None).alias("rhid"), whole_seconds(F.col("event_ts")).alias("created_at"),
    )
    return _cast_like(payments, PAYMENTS).unionByName(_cast_like(new_rows, PAYMENTS))


def match_callbacks(callbacks: DataFrame, payments: DataFrame, sessions: DataFrame) -> DataFrame:
    """Outcome of each accepted callback: PAID, FAILED, NO_SESSION or UNKNOWN_CHECKOUT.

    The payment is the lowest-id row of the checkout id; the session is the one whose MAC equals
    the payment's exactly.
    """
    good = callbacks.filter(F.col("reject_reason").isNull()).select("seq", "event_ts", "checkout_id", "success")
    pay = first_payment_per_checkout(payments, "mac_address")
    sess = sessions.select("mac_address", F.col("id").alias("_sid"), F.col("token").alias("_token"))
    joined = good.join(pay, "checkout_id", "left").join(sess, "mac_address", "left")
    outcome = (
        F.when(F.col("payment_id").isNull(), F.lit("UNKNOWN_CHECKOUT"))
        .when(~F.coalesce(F.col("success"), F.lit(False)), F.lit("FAILED"))
        .when(F.col("_sid").isNotNull(), F.lit("PAID"))
        .otherwise(F.lit("NO_SESSION"))
    )
    return joined.withColumn("outcome", outcome).select(
        "seq", "event_ts", "checkout_id", "success", "outcome",
        F.when(F.col("outcome") == "PAID", F.col("_sid")).alias("session_id"),
        F.when(F.col("outcome") == "PAID", F.col("_token")).alias("token"),
    )


def issue_session_tokens(sessions: DataFrame, matched: DataFrame, key: str) -> DataFrame:
    """Sessions named by a PAID callback get rhid = H(their token); an empty token clears it."""
    paid = matched.filter(F.col("outcome") == "PAID").select(F.col("session_id").alias("id")).distinct() \
        .withColumn("_paid", F.lit(True))
    joined = sessions.join(paid, "id", "left")
    return _cast_like(joined.withColumn(
        "rhid", F.when(F.col("_paid"), rhid_for(F.col("token"), key)).otherwise(F.col("rhid"))), CLIENT_SESSIONS)


def settlements(matched: DataFrame, key: str) -> DataFrame:
    """Per checkout id: the final status and, from the last PAID callback, session_id and rhid."""
    effective = matched.filter(F.col("outcome").isin("PAID", "FAILED"))
    order = arrival_key()
    paid_order = F.when(F.col("outcome") == "PAID", order)
    return effective.groupBy("checkout_id").agg(
        F.max_by(F.col("outcome"), order).alias("_status"),
        F.max_by(F.struct(F.col("session_id").alias("sid"), rhid_for(F.col("token"), key).alias("rhid")),
                 paid_order).alias("_paid"),
    )


def settle_payments(payments: DataFrame, matched: DataFrame, key: str) -> DataFrame:
    """Apply callbacks: the last effective one sets the status; the last success sets session and token.

    A failure after a success keeps the session and token.  Every row of the checkout id changes.
    """
    settled = settlements(matched, key)
    joined = payments.join(settled, "checkout_id", "left")
    has_paid = F.col("_paid").isNotNull()
    return _cast_like(joined.select(
        *[c for c in PAYMENT_COLUMNS if c not in ("status", "session_id", "rhid")],
        F.coalesce(F.col("_status"), F.col("status")).alias("status"),
        F.when(has_paid, F.col("_paid.sid")).otherwise(F.col("session_id")).alias("session_id"),
        F.when(has_paid, F.col("_paid.rhid")).otherwise(F.col("rhid")).alias("rhid"),
    ), PAYMENTS)


def apply_acks(payments: DataFrame, acks: DataFrame) -> DataFrame:
    """processed = 1 on every exactly-'PAID' row whose rhid a router acknowledged (any gateway)."""
    tokens = acks.select("rhid").filter(F.col("rhid").isNotNull()).distinct().withColumn("_acked", F.lit(True))
    joined = payments.join(tokens, "rhid", "left")
    hit = F.coalesce(F.col("_acked"), F.lit(False)) & (F.col("status") == "PAID")
    return _cast_like(joined.withColumn("processed", F.when(hit, F.lit(1)).otherwise(F.col("processed"))), PAYMENTS)


def heartbeat_counts(heartbeats: DataFrame, since=None) -> DataFrame:
    """Accepted heartbeat messages per gateway (one row each), optionally from ``since`` on."""
    from hotspot_analytics.functions.timeutil import parse_instant

    good = heartbeats.filter(F.col("reject_reason").isNull())
    if since is not None:
        good = good.filter(F.col("event_ts") >= F.lit(parse_instant(since)))
    return good.groupBy("gateway_hash").agg(F.count(F.lit(1)).alias("beats"))


def meter_balances(payments: DataFrame, counts: DataFrame, step: int = HEARTBEAT_STEP_MINUTES) -> DataFrame:
    """Charge ``step`` minutes per heartbeat of the payment's gateway to acknowledged paid rows.

    Only rows with status exactly 'PAID', processed = 1 and minutes > 0 change, and never below 0.
    ``counts`` has one row per gateway.
    """
    joined = payments.join(counts.select("gateway_hash", "beats"), "gateway_hash", "left")
    eligible = (F.col("status") == "PAID") & (F.col("processed") == 1) & (F.col("duration_minutes") > 0)
    charged = F.greatest(F.lit(0).cast("bigint"), F.col("duration_minutes") - F.lit(step) * F.coalesce(F.col("beats"), F.lit(0)))
    return _cast_like(joined.withColumn(
        "duration_minutes", F.when(eligible, charged).otherwise(F.col("duration_minutes"))), PAYMENTS)
