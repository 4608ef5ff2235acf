"""Session activity: the dashboard's table of settled payments joined to their device session.

An activity row is a payment whose ``session_id`` names a session (inner join), carrying the
session's *current* MAC, gateway and ``rhid``.  The dashboard filters compose with AND and
Catalyst pushes each one to the scan of the table it reads.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hotspot_analytics.functions.text import ascii_lower, ascii_upper, like_contains_pattern
from hotspot_analytics.functions.timeutil import midnight, parse_day
from hotspot_analytics.operators.common import with_position

ACTIVITY_COLUMNS = ["mac_address", "gateway_hash", "rhid", "payment_id", "session_time", "amount",
                    "p_status", "phone", "duration_minutes", "processed"]
PAGE_SIZE = 5


def session_activity(sessions: DataFrame, payments: DataFrame) -> DataFrame:
    """Inner join of sessions and payments on ``s.id = p.session_id``."""
    s = sessions.select(F.col("id").alias("_sid"), "mac_address", "gateway_hash", "rhid")
    p = payments.select(
        F.col("session_id").alias("_sid"), F.col("id").alias("payment_id"), F.col("created_at").alias("session_time"),
        "amount", F.col("status").alias("p_status"), "phone", "duration_minutes", "processed",
    )
    return s.join(p, "_sid", "inner").select(*ACTIVITY_COLUMNS)


def is_authenticated(df: DataFrame | None = None) -> Column:
    return F.col("rhid").isNotNull() & (ascii_upper(F.col("p_status")) == "PAID") & (F.col("processed") == 1)


def filter_by_auth_status(activity: DataFrame, status: str) -> DataFrame:
    """'authenticated': rhid set, paid and processed; 'all': no filter; anything else: rhid NULL."""
    if status in ("all", "", None):
        return activity
    if status == "authenticated":
        return activity.filter(is_authenticated())
    return activity.filter(F.col("rhid").isNull())


def label_auth_status(activity: DataFrame) -> DataFrame:
    """Both filters at once: auth_filter 'authenticated' or 'pending'; rows in neither are dropped."""
    label = F.when(is_authenticated(), F.lit("authenticated")).when(F.col("rhid").isNull(), F.lit("pending"))
    return activity.withColumn("auth_filter", label).filter(F.col("auth_filter").isNotNull())


def filter_by_minutes(activity: DataFrame, minutes: str) -> DataFrame:
    """'has_minutes': duration_minutes > 0; 'zero_minutes': <= 0 or NULL; other values: no filter."""
    if minutes == "has_minutes":
        return activity.filter(F.col("duration_minutes") > 0)
    if minutes == "zero_minutes":
        return activity.filter(~F.coalesce(F.col("duration_minutes") > 0, F.lit(False)))
    return activity


def label_minutes(activity: DataFrame) -> DataFrame:
    has = F.coalesce(F.col("duration_minutes") > 0, F.lit(False))
    return activity.withColumn("minutes_filter", F.when(has, F.lit("has_minutes")).otherwise(F.lit("zero_minutes")))


def filter_by_gateway(activity: DataFrame, gateway: str | None) -> DataFrame:
    """Rows whose session's current gateway equals ``gateway`` exactly; 'all' or '' keep all."""
    if gateway in (None, "", "all"):
        return activity
    return activity.filter(F.col("gateway_hash") == F.lit(gateway))


def search_activity(activity: DataFrame, text: str | None) -> DataFrame:
    """MAC or phone contains ``text`` with LIKE semantics: '%' and '_' are wildcards, ASCII case ignored."""
    if not text:
        return activity
    pattern = like_contains_pattern(text)
    return activity.filter(
        F.coalesce(ascii_lower(F.col("mac_address")).like(pattern), F.lit(False))
        | F.coalesce(ascii_lower(F.col("phone")).like(pattern), F.lit(False))
    )


def filter_by_date_range(activity: DataFrame, start=None, end=None) -> DataFrame:
    """UTC purchase date within [start, end], both inclusive and optional."""
    out = activity
    if start:
        out = out.filter(F.col("session_time") >= F.lit(midnight(parse_day(start))))
    if end:
        out = out.filter(F.col("session_time") < F.lit(midnight(parse_day(end) + dt.timedelta(days=1))))
    return out


def apply_filters(activity: DataFrame, status="all", minutes="all", gateway="all", search="",
                  start=None, end=None) -> DataFrame:
    """All dashboard filters together (defaults mean no filter)."""
    out = filter_by_auth_status(activity, status)
    out = filter_by_minutes(out, minutes)
    out = filter_by_gateway(out, gateway)
    out = search_activity(out, search)
    return filter_by_date_range(out, start, end)


def label_activity(activity: DataFrame) -> DataFrame:
    """Display labels: payer, auth_label, processed_label, has_time, minutes, status."""
    def blank(c):
        return F.col(c).isNull() | (F.col(c) == "")

    return activity.select(
        "payment_id",
        F.when(blank("phone"), F.lit("Guest")).otherwise(F.col("phone")).alias("payer"),
        F.when(blank("rhid"), F.lit("PENDING")).otherwise(F.lit("ACTIVE")).alias("auth_label"),
        F.when(F.coalesce(F.col("processed") != 0, F.lit(False)), F.lit("PROCESSED")).otherwise(F.lit("PENDING")).alias("processed_label"),
        F.coalesce(F.col("duration_minutes") > 0, F.lit(False)).alias("has_time"),
        F.coalesce(F.col("duration_minutes"), F.lit(0)).cast("bigint").alias("minutes"),
        F.when(blank("p_status"), F.lit("Unknown")).otherwise(F.col("p_status")).alias("status"),
    )


def display_order() -> list[Column]:
    """Live authorized rows first (flag true, false, then NULL), newest purchase, highest id."""
    flag = F.col("rhid").isNotNull() & (F.col("duration_minutes") > 0)
    return [flag.desc_nulls_last(), F.col("session_time").desc_nulls_last(), F.col("payment_id").desc_nulls_last()]


def ordered_activity(activity: DataFrame) -> DataFrame:
    """Every activity row with its 1-based ``position`` in display order."""
    return with_position(activity, display_order()).select("position", *ACTIVITY_COLUMNS)


def activity_page(activity: DataFrame, page: int = 1, page_size: int = PAGE_SIZE) -> DataFrame:
    """Rows ``(page-1)*page_size+1 .. page*page_size`` of the display order, with positions.

    Planned as a top-k (``TakeOrderedAndProject``): no full sort of the activity.
    """
    if page < 1 or page_size < 1:
        raise ValueError("page and page_size start at 1")
    skip = (page - 1) * page_size
    top = activity.orderBy(*display_order()).limit(skip + page_size)
    from pyspark.sql import Window

    numbered = top.withColumn("position", F.row_number().over(Window.orderBy(*display_order())).cast("bigint"))
    return numbered.filter(F.col("position") > skip).select("position", *ACTIVITY_COLUMNS)


def activity_count(activity: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """row_count and total_pages = ceil(row_count / page_size) of the (filtered) activity."""
    return activity.agg(F.count(F.lit(1)).alias("row_count")).select(
        "row_count", F.ceil(F.col("row_count") / F.lit(page_size)).cast("bigint").alias("total_pages"))


def _online(activity: DataFrame) -> DataFrame:
    return activity.filter(is_authenticated() & (F.col("duration_minutes") > 0))


def active_device_count(activity: DataFrame) -> DataFrame:
    """Distinct MACs online now: rhid set, paid, acknowledged and minutes left."""
    return _online(activity).agg(F.countDistinct("mac_address").alias("active_devices"))


def gateway_active_devices(activity: DataFrame) -> DataFrame:
    """Online devices per session gateway (exact count)."""
    return _online(activity).groupBy("gateway_hash").agg(F.countDistinct("mac_address").alias("active_devices"))


def approx_gateway_active_devices(activity: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Online devices per session gateway, estimated with HyperLogLog++ (mergeable per partition)."""
    return _online(activity).groupBy("gateway_hash").agg(
        F.approx_count_distinct("mac_address", rsd).cast("bigint").alias("active_devices"))


def distinct_gateways(sessions: DataFrame) -> DataFrame:
    """Distinct non-NULL session gateways (the empty name included), as ``gatewayname``."""
    return sessions.filter(F.col("gateway_hash").isNotNull()).select(
        F.col("gateway_hash").alias("gatewayname")).distinct()
