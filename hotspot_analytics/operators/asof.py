"""As-of join: give each event the latest earlier sighting of the same device.

Spark has no as-of join, so it is composed from windows in two levels to stay safe under skew:

1. Within each (device, time bucket) a window over the union of events and sightings, ordered
   by arrival, carries the last sighting forward.  A busy device is split across buckets.
2. For events with no earlier sighting in their own bucket, the last sighting of the device's
   earlier buckets comes from a window over one row per (device, bucket) -- a table bounded by
   the number of buckets, not by the number of messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_SECONDS = 86400


def attach_latest_before(events: DataFrame, sightings: DataFrame, payload: list[str],
                         key: str = "mac_address", bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Add ``match`` = struct(seq, *payload) of the latest sighting strictly before each event.

    ``events`` needs (seq, event_ts, key); ``sightings`` needs (seq, event_ts, key, *payload).
    Arrival order is (event_ts, seq).  NULL keys never match and take no part in the windows, so that
    many of them don't meet in one task.
    """
    bucket = F.floor(F.unix_seconds(F.col("event_ts")) / F.lit(bucket_seconds)).alias("_bucket")
    sight = F.struct(F.col("seq").alias("seq"), *[F.col(c) for c in payload])
    s = sightings.filter(F.col(key).isNotNull()).select(
        F.col(key).alias("_k"), "event_ts", "seq", bucket, sight.alias("_sight"))
    ev_cols = [c for c in events.columns]
    e = events.filter(F.col(key).isNotNull()).select(*ev_cols, F.col(key).alias("_k"), bucket, F.lit(None).cast(s.schema["_sight"].dataType).alias("_sight"),
                      F.lit(True).alias("_is_event"))
    s_rows = s.select(*[F.lit(None).cast(events.schema[c].dataType).alias(c) if c not in ("seq", "event_ts") else F.col(c)
                        for c in ev_cols], "_k", "_bucket", "_sight", F.lit(False).alias("_is_event"))
    both = e.unionByName(s_rows)
    within = Window.partitionBy("_k", "_bucket").orderBy("event_ts", "seq").rowsBetween(Window.unboundedPreceding, -1)
    level1 = both.withColumn("_in", F.last("_sight", ignorenulls=True).over(within)).filter(F.col("_is_event"))

    last_per_bucket = s.groupBy("_k", "_bucket").agg(F.max_by("_sight", F.struct("event_ts", "seq")).alias("_lastb"))
    # In each bucket the row that asks, without a sighting, comes before the one with the bucket's last sighting.
    asked = e.select("_k", "_bucket").distinct().withColumn("_lastb", F.lit(None).cast(s.schema["_sight"].dataType))
    earlier = Window.partitionBy("_k").orderBy("_bucket", F.col("_lastb").isNotNull()).rowsBetween(Window.unboundedPreceding, -1)
    dated = F.when(F.col("_bucket").isNotNull(), F.col("_lastb"))
    carried = asked.unionByName(last_per_bucket).withColumn(
        "_prev", F.last(dated, ignorenulls=True).over(earlier)).filter(F.col("_lastb").isNull()).drop("_lastb")

    joined = level1.join(carried, ["_k", "_bucket"], "left").select(*ev_cols, F.coalesce(F.col("_in"), F.col("_prev")).alias("match"))
    return joined.unionByName(events.filter(F.col(key).isNull()).withColumn("match", F.lit(None).cast(joined.schema["match"].dataType)))


def attach_session_as_of(purchases: DataFrame, callbacks: DataFrame, payments: DataFrame,
                         sightings: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """For each purchase and accepted callback: token and gateway of the device's latest earlier handshake.

    A purchase's device is its MAC; a callback's is the MAC of the lowest-id payment of its
    checkout id.
    """
    from hotspot_analytics.operators.access import first_payment_per_checkout

    p = purchases.select("seq", "event_ts", F.lit("purchase").alias("kind"), "mac_address")
    first = first_payment_per_checkout(payments, "mac_address")
    c = callbacks.filter(F.col("reject_reason").isNull()).join(first, "checkout_id", "left").select(
        "seq", "event_ts", F.lit("callback").alias("kind"), "mac_address")
    good = sightings.filter(F.col("reject_reason").isNull())
    out = attach_latest_before(p.unionByName(c), good, ["token", "gateway_hash"], bucket_seconds=bucket_seconds)
    return out.select("seq", "kind", "mac_address", F.col("match.seq").alias("handshake_seq"),
                      F.col("match.token").alias("token"), F.col("match.gateway_hash").alias("gateway_hash"))
