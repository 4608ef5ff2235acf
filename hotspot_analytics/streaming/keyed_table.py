"""A table with one row for each key, changed by writing the changed rows only.

Rows lie in buckets by a hash of one column.  Each change writes its rows as new files, bucket by
bucket, and then the list of files that make up every bucket: the *version*.  A reader takes the
last version's files and of each key the row written last.  A bucket that has gathered enough
changes is rewritten without the superseded rows, so a change costs about as much as its own rows,
whatever the size of the table.

Files are never changed or removed, so a version can be read while the next one is written, and a
micro-batch that is run again starts from the version before it.
"""

from __future__ import annotations

import uuid
from collections import Counter
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructType

from hotspot_analytics.streaming.runner import hadoop_path, latest_snapshot_path, read_latest, write_batch_snapshot

FILES = "bucket int, path string"
BUCKETS = 16
MERGE_AFTER = 8


class KeyedTable:
    """The table of ``schema`` below ``folder``, with one row for each value of the ``key`` columns.

    ``by`` is the column whose hash decides the bucket; rows of one key always have the same value
    there.  ``merge_after`` is the number of changes after which a bucket is rewritten.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: StructType | str, key: list[str], by: str,
                 buckets: int = BUCKETS, merge_after: int = MERGE_AFTER) -> None:
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.spark, self.folder, self.columns, self.key, self.by = spark, folder, schema.names, key, by
        self.buckets, self.merge_after = buckets, merge_after
        self.stored = StructType([*schema.fields]).add("_version", LongType()).add("_gone", BooleanType())

    def exists(self, below: int | None = None) -> bool:
        return latest_snapshot_path(self.spark, f"{self.folder}/versions", below) is not None

    def _bucket(self):
        return F.pmod(F.xxhash64(F.col(self.by)), F.lit(self.buckets)).cast("int")

    def _files(self, below: int | None) -> list[tuple[int, str]]:
        """(bucket, path), at most ``buckets * merge_after`` of them."""
        return [tuple(row) for row in read_latest(self.spark, f"{self.folder}/versions", FILES, below).collect()]

    def _latest(self, files: list[tuple[int, str]]) -> DataFrame:
        """The last row of each key; buckets without changes since they were rewritten are read as they are."""
        times = Counter(bucket for bucket, _ in files)
        parts = []
        for changed in (False, True):
            paths = [path for bucket, path in files if (times[bucket] > 1) == changed]
            if not paths:
                continue
            rows = self.spark.read.schema(self.stored).parquet(*paths)
            if changed:
                rows = rows.groupBy(*self.key).agg(F.max_by(F.struct(*self.stored.names), "_version").alias("_row")).select("_row.*")
            parts.append(rows.filter(~F.col("_gone")))
        return reduce(DataFrame.unionByName, parts) if parts else self.spark.createDataFrame([], self.stored)

    def read(self, below: int | None = None) -> DataFrame:
        """The whole table, as of the last version or the last one under ``below``."""
        return self._latest(self._files(below)).select(self.columns)

    def lookup(self, wanted: DataFrame, below: int | None = None) -> DataFrame:
        """The rows whose ``by`` column is among the values of ``wanted``, from their buckets only."""
        files = self._files(below)
        if not files:
            return self._latest(files).select(self.columns)
        wanted = wanted.select(F.col(wanted.columns[0]).alias(self.by)).filter(F.col(self.by).isNotNull()).distinct()
        touched = {row[0] for row in wanted.select(self._bucket()).distinct().collect()}
        rows = self._latest([(bucket, path) for bucket, path in files if bucket in touched])
        return rows.select(self.columns).join(wanted, self.by, "left_semi").select(self.columns)

    def write(self, changed: DataFrame, version: int, gone: DataFrame | None = None) -> None:
        """Make ``version``: ``changed`` rows are added or replace those of their keys, ``gone`` ones leave."""
        rows = changed.select(*self.columns, F.lit(False).alias("_gone"))
        if gone is not None:
            rows = rows.unionByName(gone.select(*self.columns, F.lit(True).alias("_gone")))
        files = self._files(version)
        files += self._write_rows(rows.withColumn("_version", F.lit(version).cast("long")), version)
        times = Counter(bucket for bucket, _ in files)
        due = {bucket for bucket, n in times.items() if n >= self.merge_after}
        if due:
            merged = self._latest([(bucket, path) for bucket, path in files if bucket in due])
            files = [(bucket, path) for bucket, path in files if bucket not in due] + self._write_rows(merged, version)
        write_batch_snapshot(self.spark.createDataFrame(files, FILES).coalesce(1), f"{self.folder}/versions", version)

    def _write_rows(self, rows: DataFrame, version: int) -> list[tuple[int, str]]:
        target = f"{self.folder}/rows/version={version:012d}-{uuid.uuid4().hex}"
        rows.withColumn("bucket", self._bucket()).repartition(F.col("bucket")).write.partitionBy("bucket").parquet(target)
        files, place = hadoop_path(self.spark, target)
        names = [status.getPath().getName() for status in files.listStatus(place) if status.isDirectory()]
        return [(int(name.split("=")[1]), f"{target}/{name}") for name in names if name.startswith("bucket=")]


class SeenNumbers:
    """Which message numbers were received before: one bit each, in pages of 32,768 numbers."""

    SCHEMA = "page bigint, bits binary"

    def __init__(self, spark: SparkSession, folder: str, buckets: int = BUCKETS) -> None:
        self.pages = KeyedTable(spark, folder, self.SCHEMA, ["page"], "page", buckets)

    @staticmethod
    def _placed(messages: DataFrame, seq: str) -> DataFrame:
        return messages.withColumn("_page", F.bitmap_bucket_number(F.col(seq))).withColumn("_bit", F.bitmap_bit_position(F.col(seq)))

    def unseen(self, messages: DataFrame, below: int | None = None, seq: str = "seq") -> DataFrame:
        """The messages whose number no version under ``below`` holds, one for each number.

        Only the pages of these numbers are read; earlier messages are not.
        """
        if not self.pages.exists(below):
            return messages.dropDuplicates([seq])
        placed = self._placed(messages.dropDuplicates([seq]), seq)
        known = self.pages.lookup(placed.select("_page"), below).withColumnRenamed("page", "_page")
        byte = F.conv(F.hex(F.substring("bits", F.floor(F.col("_bit") / 8).cast("int") + 1, 1)), 16, 10).cast("int")
        # A shift by a column needs SQL.
        seen = F.expr("shiftright(_byte, cast(_bit % 8 as int)) & 1") == 1
        return placed.join(known, "_page", "left").withColumn("_byte", byte).filter(F.col("bits").isNull() | ~seen).select(messages.columns)

    def add(self, messages: DataFrame, version: int, seq: str = "seq") -> None:
        """Make ``version``, which holds the numbers of ``messages`` too."""
        new = self._placed(messages.select(seq), seq).groupBy(F.col("_page").alias("page")).agg(
            F.bitmap_construct_agg("_bit").alias("bits"))
        old = self.pages.lookup(new.select("page"), version)
        self.pages.write(new.unionByName(old).groupBy("page").agg(F.bitmap_or_agg("bits").alias("bits")), version)
