"""The package catalog: admin list and captive-portal menu.

``packages`` is a price list of a few rows; the orderings below still run as ordinary
distributed sorts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def package_catalog(packages: DataFrame) -> DataFrame:
    """Newest first (ties by id descending), NULL rates shown as 0, with ``position``."""
    order = Window.orderBy(F.col("created_at").desc_nulls_last(), F.col("id").desc())
    return packages.select(
        F.row_number().over(order).cast("bigint").alias("position"), "id", "name", "amount", "duration_hours",
        F.coalesce("upload_rate", F.lit(0)).alias("upload_rate"),
        F.coalesce("download_rate", F.lit(0)).alias("download_rate"),
        "created_at",
    )


def speed_label(download_rate) -> F.Column:
    """Download kbps as whole Mbps rounded half up, or 'Max' for 0 or NULL (unlimited)."""
    mbps = F.round(F.col(download_rate).cast("decimal(20,3)") / 1000, 0).cast("bigint").cast("string")
    return F.when(F.coalesce(F.col(download_rate), F.lit(0)) == 0, F.lit("Max")).otherwise(mbps)


def package_menu(packages: DataFrame) -> DataFrame:
    """Cheapest first (NULL prices first, ties by id); the first is the default choice."""
    order = Window.orderBy(F.col("amount").asc_nulls_first(), F.col("id").asc())
    ranked = packages.select(F.row_number().over(order).cast("bigint").alias("position"), "id", "name", "amount",
                             speed_label("download_rate").alias("speed"))
    return ranked.withColumn("is_default", F.col("position") == 1)
