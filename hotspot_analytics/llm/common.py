"""Helpers shared by the corpus operators: table reads, partition counts, lineage cuts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotspot_analytics.session import checkpoint_root


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` below ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and go on from there.

    Later steps then survive the loss of executors and do not repeat the work before this one.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


#: A table of one row for each source or language is broadcast up to this many rows.
BROADCAST_ROWS = 100_000


def attach_groups(rows: DataFrame, groups: DataFrame, on: str) -> DataFrame:
    """``rows`` left-joined with ``groups``, a table with one short row for each value of ``on``.

    Counted first, a short table is broadcast, so that texts stay where they are and a value that
    many rows share does not gather them; a longer table is joined by a shuffle.
    """
    groups = materialize(groups)
    return rows.join(F.broadcast(groups) if groups.count() <= BROADCAST_ROWS else groups, on, "left")
