"""Typed scans of the snapshot tables and message logs.

Tables are read with their declared schema (no inference), so column pruning and filter
pushdown reach the Parquet scan.  A log may hold stored copies of a message (equal ``seq``);
:func:`one_per_message` keeps one row per ``seq`` after the caller has projected the log down
to the columns it needs, so the de-duplication shuffle moves narrow rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hotspot_analytics import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a snapshot table or a log (``name``) under ``folder`` with its declared schema."""
    return spark.read.schema(schemas.ALL[name]).parquet(table_path(folder, name))


def scan_path(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a table of kind ``name`` stored at an explicit path (a written snapshot)."""
    return spark.read.schema(schemas.ALL[name]).parquet(path)


def stream_log(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The log ``name`` under ``folder`` as a streaming source with its declared schema.

    The source watches ``folder`` for files named ``<name>.parquet`` (or a folder of that name
    holding part files), so new files landing there are picked up by later micro-batches.
    """
    reader = spark.readStream.schema(schemas.ALL[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(folder, name)
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.exists(place) and files.getFileStatus(place).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder.rstrip("/"))


def one_per_message(log: DataFrame) -> DataFrame:
    """One row per stored message: rows with the same ``seq`` are copies of one message."""
    return log.dropDuplicates(["seq"])


def load(spark: SparkSession, folder: str, *names: str) -> dict[str, DataFrame]:
    return {name: scan_table(spark, folder, name) for name in names}
