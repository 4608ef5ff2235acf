"""Manual changes from the admin dashboard: session overrides, processed flags, the package list.

``actions`` are rows of :func:`hotspot_analytics.sources.ingest.ingest_admin_actions`; rejected
rows (non-NULL ``reject_reason``) are ignored here and quarantined by the callers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotspot_analytics.functions.timeutil import whole_seconds
from hotspot_analytics.functions.tokens import manual_rhid
from hotspot_analytics.operators.common import arrival_key
from hotspot_analytics.operators.maintenance import _cast_like
from hotspot_analytics.schemas import CLIENT_SESSIONS, PACKAGES, PAYMENTS

PACKAGE_ATTRS = ["name", "amount", "duration_hours", "upload_rate", "download_rate"]


def _accepted(actions: DataFrame, action: str) -> DataFrame:
    return actions.filter(F.col("reject_reason").isNull() & (F.col("action") == action))


def override_session_auth(sessions: DataFrame, actions: DataFrame) -> DataFrame:
    """Last updateStatus per MAC: 'AUTHENTICATED' sets rhid 'MANUAL_<epoch ms>', anything else clears it."""
    last = _accepted(actions, "updateStatus").filter(F.col("mac").isNotNull()).groupBy("mac").agg(
        F.max_by(F.struct("status", "event_ts"), arrival_key()).alias("_a"))
    joined = sessions.join(last, sessions.mac_address == last.mac, "left")
    new_rhid = F.when(F.col("_a.status") == "AUTHENTICATED", manual_rhid(F.col("_a.event_ts")))
    return _cast_like(joined.withColumn(
        "rhid", F.when(F.col("_a").isNotNull(), new_rhid).otherwise(F.col("rhid"))), CLIENT_SESSIONS)


def override_processed(payments: DataFrame, actions: DataFrame) -> DataFrame:
    """Last updateProcessed per payment id sets processed (1 or 0), whatever the status."""
    last = _accepted(actions, "updateProcessed").filter(F.col("payment_id").isNotNull()).groupBy(
        F.col("payment_id").alias("id")).agg(F.max_by("processed", arrival_key()).alias("_processed"))
    joined = payments.join(last, "id", "left")
    return _cast_like(joined.withColumn("processed", F.coalesce(F.col("_processed"), F.col("processed"))), PAYMENTS)


def _new_packages(actions: DataFrame) -> DataFrame:
    return _accepted(actions, "addPackage").select(
        F.col("seq").alias("id"), *PACKAGE_ATTRS, whole_seconds(F.col("event_ts")).alias("created_at"),
        "event_ts", "seq")


def add_packages(packages: DataFrame, actions: DataFrame) -> DataFrame:
    """Append one package per addPackage action: id = seq, created_at = its time in whole seconds."""
    return _cast_like(packages, PACKAGES).unionByName(_cast_like(_new_packages(actions), PACKAGES))


def edit_packages(packages: DataFrame, actions: DataFrame) -> DataFrame:
    """Last editPackage per id overwrites the five attributes (NULLs included); unknown ids add nothing."""
    last = _accepted(actions, "editPackage").filter(F.col("package_id").isNotNull()).groupBy(
        F.col("package_id").alias("id")).agg(F.max_by(F.struct(*PACKAGE_ATTRS), arrival_key()).alias("_e"))
    joined = packages.join(last, "id", "left")
    edited = F.col("_e").isNotNull()
    return _cast_like(joined.select(
        "id", *[F.when(edited, F.col(f"_e.{c}")).otherwise(F.col(c)).alias(c) for c in PACKAGE_ATTRS], "created_at",
    ), PACKAGES)


def delete_packages(packages: DataFrame, actions: DataFrame) -> DataFrame:
    """Remove packages named by a deletePackage action; payments keep their prices."""
    gone = _accepted(actions, "deletePackage").select(F.col("package_id").alias("id")).filter(F.col("id").isNotNull())
    return _cast_like(packages.join(gone.distinct(), "id", "left_anti"), PACKAGES)


def apply_package_actions(packages: DataFrame, actions: DataFrame) -> DataFrame:
    """Add, edit and delete actions in arrival order.

    A package exists from its creation (always, for snapshot rows); only edits and deletes that
    arrive after the creation count.  Any such delete removes it; otherwise its last such edit
    overwrites the attributes.
    """
    born_type = "struct<event_ts:timestamp,seq:bigint>"
    snapshot = _cast_like(packages, PACKAGES).withColumn("_born", F.lit(None).cast(born_type))
    added = _new_packages(actions).select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in PACKAGES.fields],
                                          arrival_key().alias("_born"))
    born = snapshot.unionByName(added)
    changes = actions.filter(F.col("reject_reason").isNull() & F.col("action").isin("editPackage", "deletePackage")
                             & F.col("package_id").isNotNull()).select(
        F.col("package_id").alias("id"), "action", arrival_key().alias("_at"), F.struct(*PACKAGE_ATTRS).alias("_e"))
    after = changes.join(born.select("id", "_born"), "id").filter(F.col("_born").isNull() | (F.col("_at") > F.col("_born")))
    fate = after.groupBy("id").agg(
        F.max((F.col("action") == "deletePackage").cast("int")).alias("_deleted"),
        F.max_by(F.col("_e"), F.when(F.col("action") == "editPackage", F.col("_at"))).alias("_e"),
    )
    joined = born.join(fate, "id", "left").filter(F.coalesce(F.col("_deleted"), F.lit(0)) == 0)
    edited = F.col("_e").isNotNull()
    return _cast_like(joined.select(
        "id", *[F.when(edited, F.col(f"_e.{c}")).otherwise(F.col(c)).alias(c) for c in PACKAGE_ATTRS], "created_at",
    ), PACKAGES)
