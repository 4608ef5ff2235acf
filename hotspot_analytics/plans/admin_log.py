"""The whole admin log applied to sessions, payments and packages; rejected actions quarantined."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotspot_analytics.operators import admin
from hotspot_analytics.sources import sinks


def apply_admin_actions(sessions: DataFrame, payments: DataFrame, packages: DataFrame, actions: DataFrame,
                        write: bool = True) -> dict[str, DataFrame]:
    """New snapshots of the three tables and the quarantine of rejected actions.

    Session overrides, processed flags and package changes touch different tables, so each
    table's changes are applied in arrival order independently of the others.
    """
    out = {
        "client_sessions": admin.override_session_auth(sessions, actions),
        "payments": admin.override_processed(payments, actions),
        "packages": admin.apply_package_actions(packages, actions),
        "quarantine": actions.filter(F.col("reject_reason").isNotNull()).select("seq", "event_ts", "reject_reason"),
    }
    if write:
        for table in ("client_sessions", "payments", "packages"):
            out[table] = sinks.write_snapshot(out[table], table)
        out["quarantine"] = sinks.write_parquet(out["quarantine"], "quarantine/admin_actions")
    return out


def change_summary(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """Rows per table before and after, and rows whose values changed (by id)."""
    parts = []
    for table in ("client_sessions", "payments", "packages"):
        b, a = before[table], after[table]
        cols = b.columns
        changed = a.select(*cols).exceptAll(b.select(*cols)).select("id").distinct()
        counts = [df.agg(F.count(F.lit(1)).alias(n)).withColumn("_k", F.lit(0))
                  for df, n in ((b, "rows_before"), (a, "rows_after"), (changed, "rows_changed"))]
        parts.append(counts[0].join(counts[1], "_k").join(counts[2], "_k").select(
            F.lit(table).alias("table"), "rows_before", "rows_after", "rows_changed"))
    q = after["quarantine"].agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("quarantine").alias("table"), F.lit(0).cast("bigint").alias("rows_before"),
        F.col("n").alias("rows_after"), F.col("n").alias("rows_changed"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(q)
