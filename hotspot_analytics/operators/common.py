"""Helpers shared by the operators: ordered positions, arrival order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hotspot_analytics.session import checkpoint_root

def arrival_key(ts: str = "event_ts", seq: str = "seq") -> Column:
    """Sort key of the arrival order: (event_ts, seq)."""
    return F.struct(F.col(ts), F.col(seq))


def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Number the rows 1.. in ``order`` without gathering them into one partition.

    The rows are range-partitioned and sorted; each partition's row count gives its offset (a
    table with one row per partition, so its size is bounded by the partition count) and a
    row's position is its partition offset plus its index within the partition.  The sorted
    rows are checkpointed to the shared folder so that counts and indexes see the same layout.
    """
    checkpoint_root(df.sparkSession)
    tagged = (
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_idx", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    )
    low_bits = F.col("_idx").bitwiseAND(F.lit((1 << 33) - 1))
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.coalesce(F.col("_off"), F.lit(0)) + low_bits + 1).cast("bigint"))
        .drop("_part", "_idx", "_off")
    )
