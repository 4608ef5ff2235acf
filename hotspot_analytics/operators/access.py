"""Router access control: live grants, authorization feeds and router-side decisions.

A live grant is a payment with status exactly 'PAID', minutes left and an ``rhid``.  Speed
limits come from the package of the same *price* (the only link back to a package), so a price
shared by two packages yields two grant rows and a price without a package yields rates 0.
The package list is joined as a broadcast only after a count proves it small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotspot_analytics.functions.jsonx import as_text, field, parse
from hotspot_analytics.functions.text import ascii_lower
from hotspot_analytics.schemas import GRANT_COLUMNS


def live_grant_filter():
    return (F.col("status") == "PAID") & (F.col("duration_minutes") > 0) & F.col("rhid").isNotNull()


def price_rates(packages: DataFrame) -> DataFrame:
    """(amount, package_id, upload_rate, download_rate) per package, NULL rates as 0."""
    return packages.select(
        "amount", F.col("id").alias("package_id"),
        F.coalesce("upload_rate", F.lit(0)).alias("upload_rate"),
        F.coalesce("download_rate", F.lit(0)).alias("download_rate"),
    )


def grants_with_rates(grants: DataFrame, packages: DataFrame) -> DataFrame:
    """Left join of grant payments to packages on amount; no match gives package_id NULL, rates 0."""
    rates = price_rates(packages)
    return grants.join(rates, "amount", "left").select(
        F.col("id").alias("payment_id"), "package_id", "gateway_hash", "rhid", "duration_minutes", "mac_address",
        F.coalesce("upload_rate", F.lit(0)).alias("upload_rate"),
        F.coalesce("download_rate", F.lit(0)).alias("download_rate"),
        "processed",
    )


def recovery_auth_queue(payments: DataFrame, packages: DataFrame, gateway: str | None = None) -> DataFrame:
    """Every live grant with its speed limits; ``gateway`` restricts to one gateway."""
    grants = payments.filter(live_grant_filter())
    if gateway is not None:
        grants = grants.filter(F.col("gateway_hash") == F.lit(gateway))
    return grants_with_rates(grants, packages).select(*GRANT_COLUMNS)


def pending_auth_queue(payments: DataFrame, packages: DataFrame, gateway: str | None = None) -> DataFrame:
    """Live grants that no router has acknowledged yet (processed = 0)."""
    grants = payments.filter(live_grant_filter() & (F.col("processed") == 0))
    if gateway is not None:
        grants = grants.filter(F.col("gateway_hash") == F.lit(gateway))
    return grants_with_rates(grants, packages).select(*GRANT_COLUMNS)


def grant_price_audit(payments: DataFrame, packages: DataFrame) -> DataFrame:
    """Live grants whose amount matches zero or several packages (wrong or doubled limits)."""
    per_price = packages.filter(F.col("amount").isNotNull()).groupBy("amount").agg(
        F.count(F.lit(1)).alias("matching_packages"))
    grants = payments.filter(live_grant_filter()).select(F.col("id").alias("payment_id"), "amount")
    return (
        grants.join(per_price, "amount", "left")
        .select("payment_id", "amount", F.coalesce("matching_packages", F.lit(0)).cast("bigint").alias("matching_packages"))
        .filter(F.col("matching_packages") != 1)
    )


def duplicate_checkouts(payments: DataFrame) -> DataFrame:
    """Checkout ids held by two or more payment rows, which one callback updates together."""
    return (
        payments.filter(F.col("checkout_id").isNotNull())
        .groupBy("checkout_id")
        .agg(
            F.count(F.lit(1)).alias("row_count"), F.min("id").alias("first_id"), F.max("id").alias("last_id"),
            F.array_sort(F.collect_set("status")).alias("statuses"),
        )
        .filter(F.col("row_count") >= 2)
    )


def first_payment_per_checkout(payments: DataFrame, *columns: str) -> DataFrame:
    """The lowest-id payment row of each checkout id: (checkout_id, payment_id, *columns)."""
    picked = F.min_by(F.struct(F.col("id").alias("payment_id"), *[F.col(c) for c in columns]), F.col("id"))
    return (
        payments.filter(F.col("checkout_id").isNotNull())
        .groupBy("checkout_id").agg(picked.alias("_p"))
        .select("checkout_id", "_p.*")
    )


def payment_status(purchases: DataFrame, payments: DataFrame) -> DataFrame:
    """Status poll answer for every checkout id the provider issued in a purchase response."""
    issued = purchases.select(as_text(field(parse(F.col("response")), "$.CheckoutRequestID")).alias("checkout_id")) \
        .filter(F.col("checkout_id").isNotNull()).distinct()
    first = first_payment_per_checkout(payments, "status", "processed")
    return issued.join(first, "checkout_id", "left").select(
        "checkout_id",
        F.when(F.col("payment_id").isNull(), F.lit("NOT_FOUND")).otherwise(F.col("status")).alias("status"),
        F.when(F.col("payment_id").isNotNull(), F.col("processed")).alias("processed"),
        F.coalesce((F.col("status") == "PAID") & (F.col("processed") == 1), F.lit(False)).alias("connected"),
    )


def router_view(router_clients: DataFrame) -> DataFrame:
    """Per (gateway_hash, lower-cased MAC): listed at all, and listed as authenticated."""
    return router_clients.groupBy(
        "gateway_hash", ascii_lower(F.col("mac_address")).alias("mac_key")
    ).agg(F.max((ascii_lower(F.col("state")) == "authenticated").cast("int")).alias("_auth"))


def _router_matchable(queue: DataFrame) -> DataFrame:
    """Grants keyed as the router reads its feed: MAC lower-cased, NULL printed 'null'."""
    key = ascii_lower(F.coalesce(F.col("mac_address"), F.lit("null")))
    return queue.withColumn("mac_address", key).filter(~F.col("mac_address").isin("", "n/a"))


def reconnect_candidates(recovery_queue: DataFrame, router_clients: DataFrame) -> DataFrame:
    """Live grants whose device is listed on its gateway but not as authenticated there."""
    view = router_view(router_clients)
    grants = _router_matchable(recovery_queue)
    joined = grants.join(view, (grants.gateway_hash == view.gateway_hash) & (grants.mac_address == view.mac_key), "inner")
    return joined.filter(F.col("_auth") == 0).select(*[grants[c] for c in GRANT_COLUMNS])


def new_auth_decisions(pending_queue: DataFrame, router_clients: DataFrame) -> DataFrame:
    """'AUTH' when the grant's device is listed on its gateway in any state, else 'WAITING'."""
    view = router_view(router_clients).select("gateway_hash", "mac_key", F.lit(True).alias("_listed"))
    grants = _router_matchable(pending_queue)
    joined = grants.join(view, (grants.gateway_hash == view.gateway_hash) & (grants.mac_address == view.mac_key), "left")
    return joined.select(
        *[grants[c] for c in GRANT_COLUMNS],
        F.when(F.col("_listed"), F.lit("AUTH")).otherwise(F.lit("WAITING")).alias("decision"),
    )


def acknowledgements(decisions: DataFrame) -> DataFrame:
    """The ACK messages a router sends after authorizing: one '* <rhid>' per token."""
    return decisions.filter(F.col("decision") == "AUTH").select(
        "gateway_hash", "rhid", F.concat(F.lit("* "), F.col("rhid")).alias("payload")).distinct()
