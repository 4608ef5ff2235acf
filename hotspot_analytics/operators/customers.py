"""Customer reports: who asks to buy, who pays and gets no access, what sells, and who comes back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hotspot_analytics.functions.text import ascii_lower
from hotspot_analytics.functions.timeutil import day_index, utc_date
from hotspot_analytics.operators.common import arrival_key
from hotspot_analytics.operators.revenue import is_paid
from hotspot_analytics.schemas import MONEY_SUM


def _revenue(amount: str = "amount") -> Column:
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_SUM)


def purchase_funnel(sightings: DataFrame, purchases: DataFrame, callbacks: DataFrame) -> DataFrame:
    """Devices per gateway and day that opened the login page, asked to buy, were accepted and paid.

    Purchases are first summed up per device and day, so a device counts once on each gateway it
    was seen on, however often it asked.
    """
    device = ascii_lower(F.col("mac_address")).alias("device")
    day = utc_date(F.col("event_ts")).alias("day")
    visits = sightings.where("reject_reason is null").select("gateway_hash", day, device).distinct()
    successes = callbacks.where("success and checkout_id is not null").select("checkout_id").distinct()
    bought = (purchases.where("mac_address is not null").join(successes.withColumn("paid", F.lit(True)), "checkout_id", "left")
              .groupBy(device, day)
              .agg(F.bool_or("accepted").alias("accepted"),
                   F.bool_or(F.col("accepted") & F.coalesce("paid", F.lit(False))).alias("paid"))
              .withColumn("requested", F.lit(True)))
    return visits.join(bought, ["device", "day"], "left").groupBy("gateway_hash", "day").agg(
        F.count("*").alias("visitors"),
        *[F.count_if(F.coalesce(step, F.lit(False))).alias(step) for step in ("requested", "accepted", "paid")])


def paid_without_access(receipts: DataFrame, payments: DataFrame) -> DataFrame:
    """Checkouts whose latest callback is a success but that no router ever acknowledged, with the reason.

    ``receipts`` are callbacks with the amount and phone that the provider reported.
    """
    latest = (receipts.where("reject_reason is null and checkout_id is not null").groupBy("checkout_id")
              .agg(F.max_by(F.struct("success", "event_ts", "amount", "phone"), arrival_key()).alias("last"))
              .where("last.success"))
    stored = payments.where("checkout_id is not null").groupBy("checkout_id").agg(
        F.max(F.col("processed") == 1).alias("connected"),
        F.min_by(F.struct("id", is_paid(F.col("status")).alias("paid"), "rhid"), "id").alias("payment"))
    reason = (F.when(F.col("payment").isNull(), "no_payment")
              .when(~F.coalesce("payment.paid", F.lit(False)), "not_settled")
              .when(F.col("payment.rhid").isNull(), "no_token").otherwise("not_acknowledged"))
    return latest.join(stored, "checkout_id", "left").where(~F.coalesce("connected", F.lit(False))).select(
        "checkout_id", F.col("last.event_ts").alias("paid_at"), "last.amount", "last.phone",
        F.col("payment.id").alias("payment_id"), reason.alias("reason"))


def package_sales(payments: DataFrame, purchases: DataFrame, packages: DataFrame) -> DataFrame:
    """Monthly sales and revenue by the package that was asked for, which prices alone do not tell.

    A payment's package is that of the earliest accepted purchase request with its checkout id.
    """
    asked = purchases.where("accepted and checkout_id is not null").groupBy("checkout_id").agg(
        F.min_by("package_id", arrival_key()).alias("package_id"))
    month = F.trunc(utc_date(F.col("created_at")), "month").alias("month")
    sales = payments.where(is_paid(F.col("status"))).join(asked, "checkout_id", "left").groupBy(month, "package_id").agg(
        F.count("*").alias("sales"), _revenue().alias("revenue"))
    names = packages.select(F.col("id").alias("package_id"), "name")
    return sales.join(names, "package_id", "left").select("month", "package_id", "name", "sales", "revenue")


def payer_retention(payments: DataFrame) -> DataFrame:
    """Customers of each first-purchase week who bought again in the weeks after, and their spending.

    Purchases are summed up per customer and week before a customer's first week is looked up.
    """
    week = F.floor((day_index(F.col("created_at")) + 3) / 7).cast("int")  # weeks since Monday 1969-12-29
    weekly = payments.where(is_paid(F.col("status"))).groupBy("phone", week.alias("week")).agg(_revenue().alias("revenue"))
    first = F.min("week").over(Window.partitionBy("phone"))
    cohorts = weekly.withColumn("cohort", first).groupBy("cohort", (F.col("week") - F.col("cohort")).alias("weeks_later")).agg(
        F.count("*").alias("payers"), _revenue("revenue").alias("revenue"))
    customers = F.max(F.when(F.col("weeks_later") == 0, F.col("payers"))).over(Window.partitionBy("cohort"))
    return cohorts.select(
        F.date_from_unix_date(F.col("cohort") * 7 - 3).alias("cohort_week"), "weeks_later", "payers",
        (F.col("payers") / customers).alias("share"), "revenue")
