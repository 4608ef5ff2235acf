"""When paid access time runs out, and which devices are online without any.

Both reports follow payments through the messages in the order they happened.  A heartbeat charges
every live payment of its gateway, so the two are never joined pair by pair: each gateway's
heartbeats are numbered, the number of the one that uses up a payment follows from how many it can
pay for, and that one is looked up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hotspot_analytics.functions.text import ascii_lower
from hotspot_analytics.operators.asof import DEFAULT_BUCKET_SECONDS
from hotspot_analytics.operators.ledger import count_before, count_slices, in_one_order, own_number, replay_logs
from hotspot_analytics.operators.maintenance import HEARTBEAT_STEP_MINUTES


def number_events(events: DataFrame, key: str, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """``events`` with their ``number`` among those of the same ``key``, from 1, by (event_ts, seq).

    Events are put in order within slices of time only, on top of the count of earlier slices.
    """
    rows = events.withColumn("_slice", F.floor(F.unix_seconds("event_ts") / F.lit(bucket_seconds)))
    earlier = Window.partitionBy(key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = count_slices(events, key, bucket_seconds).select(F.col("_k").alias(key), F.col("_b").alias("_slice"), "_cnt").select(
        key, "_slice", F.coalesce(F.sum("_cnt").over(earlier), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy(key, "_slice").orderBy("event_ts", "seq"))
    return rows.withColumn("_within", within).join(slices, [key, "_slice"]).select(
        *events.columns, (F.col("_before") + F.col("_within")).alias("number"))


def used_up(metered: DataFrame, heartbeats: DataFrame, step: int = HEARTBEAT_STEP_MINUTES) -> DataFrame:
    """(id, expired_at) of every payment that the heartbeats bring to zero minutes.

    ``metered`` has the stretches in which each payment is charged, as :func:`replay_logs` gives them.
    """
    beats = heartbeats.filter(F.col("reject_reason").isNull()).select("gateway_hash", "event_ts", "seq")
    bound = lambda at, opens: metered.filter(F.col(at).isNotNull()).select(
        "id", "gateway_hash", "bought", F.lit(opens).alias("opens"), f"{at}.event_ts", f"{at}.seq")
    # Stretches of a payment don't overlap: in order, each beginning is followed by its end, if it has one.
    order = Window.partitionBy("id").orderBy("event_ts", "seq", "opens")
    stretches = count_before(bound("_from", True).unionByName(bound("_end", False)), beats, "gateway_hash").withColumn(
        "until", F.lead("n_before").over(order)).filter("opens")
    earlier = F.sum(F.col("until") - F.col("n_before")).over(order.rowsBetween(Window.unboundedPreceding, -1))
    missing = F.ceil(F.col("bought") / F.lit(step)) - F.coalesce(earlier, F.lit(0))
    last = stretches.withColumn("missing", missing).withColumn("number", F.col("n_before") + F.col("missing")).filter(
        (F.col("missing") > 0) & (F.col("until").isNull() | (F.col("number") <= F.col("until"))))
    return last.select("id", "gateway_hash", "number").join(number_events(beats, "gateway_hash"), ["gateway_hash", "number"]).select(
        "id", F.col("event_ts").alias("expired_at"))


def access_expiry(payments: DataFrame, sessions: DataFrame, packages: DataFrame, sightings: DataFrame, purchases: DataFrame,
                  callbacks: DataFrame, acks: DataFrame, heartbeats: DataFrame, key: str,
                  step: int = HEARTBEAT_STEP_MINUTES) -> DataFrame:
    """Every payment whose minutes ran out: when its access began and ended, and how long it really lasted.

    Routers that share a gateway name all charge, so minutes may last far shorter than bought.
    """
    logs = in_one_order(sessions, sightings, purchases, callbacks, acks, heartbeats)
    ledger, _, acknowledged, metered = replay_logs(packages, *logs, key, payments, step)
    bought = metered.select("id", "bought").distinct()
    lasted = F.floor((F.unix_micros("expired_at") - F.unix_micros("connected_at")) / F.lit(60_000_000)).cast("bigint")
    return used_up(metered, logs[-1], step).join(bought, "id").join(acknowledged, "id").join(ledger, "id").select(
        own_number("id").alias("payment_id"), "checkout_id", "phone", "mac_address", "gateway_hash",
        F.col("bought").alias("minutes_bought"), F.col("_ack.event_ts").alias("connected_at"), "expired_at").withColumn(
        "minutes_lasted", lasted)


def unpaid_devices_online(clients: DataFrame, payments: DataFrame, sessions: DataFrame, packages: DataFrame, sightings: DataFrame,
                          purchases: DataFrame, callbacks: DataFrame, acks: DataFrame, heartbeats: DataFrame, key: str,
                          step: int = HEARTBEAT_STEP_MINUTES) -> DataFrame:
    """Devices that a gateway reported as authenticated at moments which no payment there covers.

    A payment covers its device while it is paid, has a token and has minutes left, all messages up to
    and including the moment applied.  ``clients`` are the routers' ingested reports.
    """
    logs = in_one_order(sessions, sightings, purchases, callbacks, acks, heartbeats)
    ledger, outcomes, _, metered = replay_logs(packages, *logs, key, payments, step)
    paid = outcomes.filter((F.col("outcome") == "PAID") & F.col("rhid").isNotNull()).select(
        "id", F.col("_at.event_ts").alias("covered_from"), F.col("_end.event_ts").alias("ended"))
    # Without minutes left at the end, a payment that no heartbeat brought to zero never had any.
    covered = paid.join(ledger.select("id", "gateway_hash", ascii_lower(F.col("mac_address")).alias("mac_key"), "duration_minutes"), "id").join(
        used_up(metered, logs[-1], step), "id", "left").filter("duration_minutes > 0 or expired_at is not null").select(
        "gateway_hash", "mac_key", "covered_from", F.least("ended", "expired_at").alias("covered_to"))
    online = clients.filter("authenticated").select("gateway_hash", "mac_key", "event_ts")
    then = (online.event_ts >= covered.covered_from) & (covered.covered_to.isNull() | (online.event_ts < covered.covered_to))
    unpaid = online.join(covered, (online.gateway_hash == covered.gateway_hash) & (online.mac_key == covered.mac_key) & then, "left_anti")
    return unpaid.groupBy("gateway_hash", F.col("mac_key").alias("mac_address")).agg(
        F.min("event_ts").alias("first_seen"), F.max("event_ts").alias("last_seen"), F.count("*").alias("sightings"))
