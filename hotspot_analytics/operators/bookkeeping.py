"""Bookkeeping: receipts against booked revenue, location statements, stored totals and the forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hotspot_analytics.functions.timeutil import day_index, midnight, parse_day, utc_date
from hotspot_analytics.operators.common import arrival_key
from hotspot_analytics.operators.revenue import is_paid
from hotspot_analytics.schemas import MONEY, MONEY_SUM
from hotspot_analytics.session import checkpoint_root

HOUR = 3600
#: Days that a gateway's level, and the fleet's weekdays, are taken from.
LEVEL_DAYS, WEEKDAY_DAYS = 28, 56


def receipt_reconciliation(receipts: DataFrame, payments: DataFrame) -> DataFrame:
    """Checkouts where the money received, by the provider's latest message, differs from what is booked as paid.

    ``received`` is NULL where a success names no amount, which always differs.  Paid payments without a
    checkout id are one group.  Each side has one row for a checkout before they meet.
    """
    latest = receipts.filter("reject_reason is null and checkout_id is not null").groupBy("checkout_id").agg(
        F.max_by(F.struct("success", "event_ts", "amount"), arrival_key()).alias("last"))
    good = F.coalesce(F.col("last.success"), F.lit(False))
    money = latest.select("checkout_id", F.when(good, F.col("last.event_ts")).alias("received_at"),
                          F.when(good, F.col("last.amount")).otherwise(0).cast(MONEY).alias("received"), F.lit(True).alias("_told"))
    booked = payments.filter(is_paid(F.col("status"))).groupBy("checkout_id").agg(
        F.sum("amount").alias("booked"), F.count("*").alias("bookings"))
    both = money.join(booked, "checkout_id", "full").select(
        "checkout_id", "received_at", F.when(F.col("_told"), F.col("received")).otherwise(0).cast(MONEY).alias("received"),
        F.coalesce("booked", F.lit(0)).cast(MONEY_SUM).alias("booked"), F.coalesce("bookings", F.lit(0)).alias("bookings"))
    return both.filter(F.col("received").isNull() | (F.col("received") != F.col("booked")))


def statement_lines(payments: DataFrame) -> DataFrame:
    """Every sale as a line of its location's monthly statement, with the running total, and its ``document``.

    Sales are sorted over all tasks, so a location with very many of them is spread out: lines and totals
    run within a task's part of a statement, and each part starts where those before it end.
    """
    checkpoint_root(payments.sparkSession)
    month = F.trunc(utc_date(F.col("created_at")), "month")
    # NULL and '' are locations of their own.
    document = F.concat_ws("_", F.when(F.col("gateway_hash").isNull(), "unnamed").otherwise(
        F.concat(F.lit("at-"), F.url_encode("gateway_hash"))), F.date_format(month, "yyyy-MM"))
    sales = payments.filter(is_paid(F.col("status"))).select(
        document.alias("document"), "gateway_hash", month.alias("month"), F.col("id").alias("payment_id"),
        F.col("created_at").alias("sold_at"), "checkout_id", "amount")
    sales = sales.orderBy("document", "sold_at", "payment_id").withColumn("_part", F.spark_partition_id()).checkpoint()
    parts = sales.groupBy("document", "_part").agg(F.count("*").alias("_lines"), F.sum("amount").alias("_sum"))
    earlier = Window.partitionBy("document").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("document", "_part", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)).alias("_lines"),
                         F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_sum"))
    running = Window.partitionBy("document", "_part").orderBy("sold_at", "payment_id").rowsBetween(Window.unboundedPreceding, 0)
    numbered = sales.withColumn("_line", F.row_number().over(running)).withColumn("_total", F.coalesce(F.sum("amount").over(running), F.lit(0)))
    return numbered.join(parts, ["document", "_part"]).select(
        "document", "gateway_hash", "month", (F.col("_lines") + F.col("_line")).cast("bigint").alias("line"), "payment_id", "sold_at",
        "checkout_id", "amount", (F.col("_sum") + F.col("_total")).cast(MONEY_SUM).alias("total"))


def hourly_totals(payments: DataFrame) -> DataFrame:
    """(gateway_hash, hour_start, revenue, payments) over all paid payments by UTC hour of purchase."""
    hour = F.timestamp_seconds(F.floor(F.unix_seconds(F.col("created_at")) / HOUR) * HOUR)
    return payments.filter(is_paid(F.col("status"))).groupBy("gateway_hash", hour.alias("hour_start")).agg(
        F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY_SUM).alias("revenue"), F.count("*").alias("payments"))


def changed_totals(before: DataFrame, after: DataFrame) -> DataFrame:
    """Groups of :func:`hourly_totals` that differ between two tables; a missing group counts as 0."""
    values = ("revenue", "payments")
    kinds = {"revenue": MONEY_SUM, "payments": "bigint"}
    rows = [table.select("gateway_hash", "hour_start", *[
        (F.col(name) if side == own else F.lit(0)).cast(kinds[name]).alias(f"{name}_{side}") for side in ("before", "after") for name in values])
        for own, table in (("before", before), ("after", after))]
    names = rows[0].columns[2:]
    both = rows[0].unionByName(rows[1]).groupBy("gateway_hash", "hour_start").agg(*[
        F.sum(name).cast(kinds[name.split("_")[0]]).alias(name) for name in names])
    return both.filter((F.col("revenue_before") != F.col("revenue_after")) | (F.col("payments_before") != F.col("payments_after")))


def revenue_forecast(payments: DataFrame, start, days: int = 7) -> DataFrame:
    """(gateway_hash, day, forecast) for ``days`` days from ``start`` on, from the sales before it.

    A gateway's mean of the last four weeks, or of the days since its first sale if fewer, is scaled by
    what the day of the week brings in over the whole fleet.  Every gateway that ever sold gets rows.
    """
    first = parse_day(start)
    ago = F.lit((first - parse_day("1970-01-01")).days) - day_index(F.col("created_at"))
    sales = payments.filter(is_paid(F.col("status")) & (F.col("created_at") < F.lit(midnight(first)))).groupBy(
        "gateway_hash", ago.alias("ago")).agg(F.coalesce(F.sum("amount").cast("double"), F.lit(0.0)).alias("revenue"))
    level = sales.groupBy("gateway_hash").agg(
        (F.coalesce(F.sum(F.when(F.col("ago") <= LEVEL_DAYS, F.col("revenue"))), F.lit(0.0)) / F.least(F.max("ago"), F.lit(LEVEL_DAYS))).alias("level"))
    recent = sales.filter(F.col("ago") <= WEEKDAY_DAYS)
    # Days ago modulo 7 tells the day of the week; ahead counts from start.
    weekdays = recent.groupBy(F.pmod(-F.col("ago"), F.lit(7)).alias("weekday")).agg(F.sum("revenue").alias("part"))
    whole = F.sum("part").over(Window.partitionBy())  # of seven rows
    factors = weekdays.select("weekday", (F.col("part") * 7 / F.nullif(whole, F.lit(0.0))).alias("factor"))
    ahead = level.select("gateway_hash", "level", F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("ahead"))
    return ahead.join(F.broadcast(factors), F.pmod(F.col("ahead"), F.lit(7)) == F.col("weekday"), "left").select(
        "gateway_hash", F.date_add(F.lit(first), F.col("ahead")).alias("day"),
        F.greatest(F.col("level") * F.coalesce("factor", F.lit(1.0)), F.lit(0.0)).alias("forecast"))
