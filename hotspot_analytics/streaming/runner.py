"""Snapshot folders written per micro-batch, and running a query over all available input."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

_BATCH = re.compile(r"batch=(\d+)-")


def hadoop_path(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path there."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def _completed(spark: SparkSession, folder: str) -> list[tuple[int, str]]:
    """(batch id, path) of every completely written folder under ``folder``, in order."""
    files, root = hadoop_path(spark, folder)
    if not files.exists(root):
        return []
    found = []
    for status in files.listStatus(root):
        batch = _BATCH.search(status.getPath().getName())
        if batch and files.exists(hadoop_path(spark, f"{status.getPath()}/_SUCCESS")[1]):
            found.append((int(batch.group(1)), status.getPath().toString()))
    return sorted(found)


def write_batch_snapshot(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write one micro-batch's snapshot to ``folder/batch=<id>-<attempt>``; earlier files stay."""
    df.write.mode("errorifexists").parquet(f"{folder}/batch={batch_id:012d}-{uuid.uuid4().hex}")


def latest_snapshot_path(spark: SparkSession, folder: str, below: int | None = None) -> str | None:
    """The completed snapshot of the highest batch id (under ``below`` if given) in ``folder``, or None.

    A micro-batch that is run again after a stop passes its own id, so it starts from the snapshot
    before it and not from what its first try left.
    """
    found = [path for batch, path in _completed(spark, folder) if below is None or batch < below]
    return found[-1] if found else None


def completed_batches(spark: SparkSession, folder: str, below: int | None = None, start: int = 0) -> list[str]:
    """One completed folder per batch id from ``start`` to ``below`` under ``folder`` (a retried batch counts once)."""
    return list({batch: path for batch, path in _completed(spark, folder)
                 if start <= batch and (below is None or batch < below)}.values())


def read_all_batches(spark: SparkSession, folder: str, schema, below: int | None = None, start: int = 0) -> DataFrame:
    """Everything that the micro-batches from ``start`` to ``below`` (left out) appended under ``folder``, each once."""
    paths = completed_batches(spark, folder, below, start)
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def read_latest(spark: SparkSession, folder: str, schema, below: int | None = None) -> DataFrame:
    path = latest_snapshot_path(spark, folder, below)
    if path is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def run_to_end(writer: DataStreamWriter, timeout_seconds: int | None = None) -> StreamingQuery:
    """Start with an available-now trigger and wait until all input present at start is processed."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination(timeout_seconds)
    if query.exception() is not None:
        raise query.exception()
    return query
