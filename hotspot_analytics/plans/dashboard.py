"""The admin dashboard document: one nested row built from one snapshot and one ``as_of``.

All revenue figures and charts come from a single (day offset, hour) aggregate of the paid
rows (at most 61 x 24 rows), which is written once, so ``payments`` is scanned once for them.  The
activity page is a top-k.  Each part is a one-row frame, and the parts are joined on a constant key (one row per
side), so assembling the document never multiplies rows.  ``locations`` holds one name per
gateway, which is inherent to the document (the dashboard's location filter).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotspot_analytics.operators import activity, catalog, revenue
from hotspot_analytics.session import checkpoint_root


def _one_row(df: DataFrame, *cols) -> DataFrame:
    return df.select(F.lit(0).alias("_k"), *cols)


def _array_of(df: DataFrame, name: str, sort_key: str, fields: list[str]) -> DataFrame:
    """One row holding ``df``'s rows as an array of structs ordered by ``sort_key``."""
    packed = df.select(F.struct(F.col(sort_key).alias("_sort"), *[F.col(c) for c in fields]).alias("_r"))
    agg = packed.agg(F.array_sort(F.collect_list("_r")).alias("_a"))
    return _one_row(agg, F.transform("_a", lambda r: r.dropFields("_sort")).alias(name))


def export_dashboard(sessions: DataFrame, payments: DataFrame, packages: DataFrame, as_of,
                     status="all", minutes="all", gateway="all", search="", start=None, end=None,
                     page: int = 1, page_size: int = activity.PAGE_SIZE) -> DataFrame:
    """activeCount, earnings, chartData, records, locations, packages and pagination in one row.

    The filters affect only ``records`` and ``pagination``.
    """
    checkpoint_root(payments.sparkSession)
    ages = revenue.paid_by_age_hour(payments, as_of).coalesce(1).checkpoint()
    earnings = _one_row(revenue.summary_from_ages(ages), F.struct("*").alias("earnings"))
    cumulative = revenue.cumulative_from_ages(ages, as_of)
    minutes_series = revenue.hourly_series(ages).select(F.format_string("%02d:00", "hour").alias("time"), "total_mins")
    charts = [
        _array_of(cumulative.filter(F.col("period") == p), p, "time", ["time", "total", "prev_total"])
        for p in ("daily", "weekly", "monthly")
    ] + [_array_of(minutes_series, "minutes", "time", ["time", "total_mins"])]
    chart = charts[0]
    for part in charts[1:]:
        chart = chart.join(part, "_k")
    chart = chart.select("_k", F.struct("daily", "weekly", "monthly", "minutes").alias("chartData"))

    act = activity.session_activity(sessions, payments)
    active = _one_row(activity.active_device_count(act), F.col("active_devices").alias("activeCount"))
    filtered = activity.apply_filters(act, status, minutes, gateway, search, start, end)
    page_rows = activity.activity_page(filtered, page, page_size)
    records = _array_of(page_rows, "records", "position", ["position", *activity.ACTIVITY_COLUMNS])
    counts = activity.activity_count(filtered, page_size)
    pagination = _one_row(counts, F.struct(
        F.lit(page).alias("page"), F.lit(page_size).alias("page_size"), F.col("row_count").alias("total_rows"),
        F.col("total_pages")).alias("pagination"))
    locations = _one_row(activity.distinct_gateways(sessions).agg(F.array_sort(F.collect_list("gatewayname")).alias("l")),
                         F.col("l").alias("locations"))
    pk = catalog.package_catalog(packages)
    packs = _array_of(pk, "packages", "position", [c for c in pk.columns if c != "position"])

    doc = active
    for part in (earnings, chart, records, locations, packs, pagination):
        doc = doc.join(part, "_k")
    return doc.select("activeCount", "earnings", "chartData", "records", "locations", "packages", "pagination")


def dashboard_json(document: DataFrame) -> DataFrame:
    """The document as one JSON text, NULL fields included."""
    return document.select(F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("document"))
