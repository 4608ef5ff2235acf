"""Gateway monitoring: silent periods and peak load.

Both reports follow a gateway through time.  Messages are first summed up per gateway and slice
of time, so a gateway name that many routers share is spread over its slices, and only the
slices are put in order per gateway.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hotspot_analytics.functions.timeutil import midnight, parse_day

MINUTE = 60_000_000
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def gateway_outages(heartbeats: DataFrame, silent_minutes: int = 60) -> DataFrame:
    """Gaps of more than ``silent_minutes`` between a gateway's heartbeats, open ones included.

    Two heartbeats in one slice of ``silent_minutes`` are never that far apart, so the first and
    last heartbeat of each slice are enough.  A gap still open at the latest heartbeat of any
    gateway has no ``silent_to`` and is measured up to there.
    """
    at = F.unix_micros("event_ts")
    accepted = heartbeats.where("reject_reason is null")
    slices = accepted.groupBy("gateway_hash", F.floor(at / F.lit(silent_minutes * MINUTE)).alias("slice")).agg(
        F.min(at).alias("first"), F.max(at).alias("last"))
    # With its gateway, the latest heartbeat needs the columns that the slices need, so Spark shuffles the messages once for both.
    log_end = accepted.select(F.max(F.struct(at.alias("at"), "gateway_hash"))["at"]).scalar()
    following = F.lead("first").over(Window.partitionBy("gateway_hash").orderBy("slice"))
    gaps = slices.select("gateway_hash", "last", following.alias("next")).withColumn(
        "length", F.coalesce("next", log_end) - F.col("last"))
    return gaps.where(F.col("length") > silent_minutes * MINUTE).select(
        "gateway_hash", F.timestamp_micros("last").alias("silent_from"), F.timestamp_micros("next").alias("silent_to"),
        F.floor(F.col("length") / MINUTE).cast("bigint").alias("minutes"))


def access_periods(grants: DataFrame, end: int) -> DataFrame:
    """(gateway_hash, mac_address, start, stop) in microseconds, overlapping grants of a device merged.

    Periods are cut off at ``end``.
    """
    start = F.unix_micros("event_ts")
    left = F.ceil((F.lit(end) - F.col("start")) / MINUTE)
    valid = grants.where("minutes > 0 and mac_address != 'null'").select(
        "gateway_hash", "mac_address", start.alias("start"), "minutes").where(F.col("start") < end)
    valid = valid.withColumn("stop", F.least(F.lit(end), F.col("start") + F.least("minutes", left) * MINUTE))
    device = Window.partitionBy("gateway_hash", "mac_address").orderBy("start", "stop")
    reached = F.max("stop").over(device.rowsBetween(Window.unboundedPreceding, -1))
    marked = valid.withColumn("opens", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int"))
    return (marked.withColumn("period", F.sum("opens").over(device.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("gateway_hash", "mac_address", "period")
            .agg(F.min("start").alias("start"), F.max("stop").alias("stop")).drop("period"))


def gateway_peak_load(grants: DataFrame, last_day) -> DataFrame:
    """The most devices with access at one moment of each day, and the first such moment.

    A grant gives access from its time for its minutes; ``last_day`` is the last day reported.
    The number of devices is a running sum of arrivals and departures: within each hour, on top of
    the sum of the day's earlier hours.
    """
    end = int(midnight(parse_day(last_day)).timestamp()) * 1_000_000 + DAY
    periods = access_periods(grants, end)
    days = F.sequence(F.floor(F.col("start") / DAY), F.floor((F.col("stop") - 1) / DAY))
    daily = periods.withColumn("day", F.explode(days)).withColumn("midnight", F.col("day") * DAY)
    change = F.array(
        F.struct(F.greatest("start", "midnight").alias("at"), F.lit(1).alias("by")),
        F.struct(F.col("stop").alias("at"), F.lit(-1).alias("by")))
    changes = (daily.select("gateway_hash", "day", "midnight", F.explode(change).alias("c"))
               .where(F.col("c.at") < F.col("midnight") + DAY)
               .groupBy("gateway_hash", "day", F.floor(F.col("c.at") / HOUR).alias("hour"), F.col("c.at").alias("at"))
               .agg(F.sum("c.by").alias("by")))
    within = Window.partitionBy("gateway_hash", "day", "hour").orderBy("at")
    hours = changes.withColumn("level", F.sum("by").over(within)).groupBy("gateway_hash", "day", "hour").agg(
        F.sum("by").alias("by"), F.max(F.struct("level", (-F.col("at")).alias("before"))).alias("top"))
    earlier = Window.partitionBy("gateway_hash", "day").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = F.coalesce(F.sum("by").over(earlier), F.lit(0))
    peaks = hours.select("gateway_hash", "day", F.struct(
        (F.col("top.level") + carried).alias("level"), F.col("top.before").alias("before")).alias("top"))
    return peaks.groupBy("gateway_hash", "day").agg(F.max("top").alias("top")).select(
        "gateway_hash", F.date_from_unix_date(F.col("day").cast("int")).alias("day"),
        F.col("top.level").alias("peak_devices"), F.timestamp_micros(-F.col("top.before")).alias("peak_at"))
