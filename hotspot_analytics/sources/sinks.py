"""File sinks: snapshots, router feeds and the activity CSV.

Every output goes to a fresh folder under the shared checkpoint root (or a caller-given path)
and is read back from there, so a job's result is what a reader of the files would see and
the lineage of the next step starts at the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hotspot_analytics import schemas
from hotspot_analytics.session import checkpoint_root, fresh_path
from hotspot_analytics.sources.tables import scan_path

FEED_LINE_TEMPLATE = "* %s %s %s %s 0 0 %s"


def write_snapshot(df: DataFrame, table: str, path: str | None = None) -> DataFrame:
    """Write a new snapshot of ``table`` to a fresh folder and return it read back."""
    spark = df.sparkSession
    target = path or fresh_path(spark, f"snapshots/{table}")
    df.write.mode("errorifexists").parquet(target)
    return scan_path(spark, target, table)


def write_parquet(df: DataFrame, label: str, path: str | None = None) -> DataFrame:
    spark = df.sparkSession
    target = path or fresh_path(spark, label)
    df.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def feed_lines(queue: DataFrame, sessions: DataFrame, payments: DataFrame) -> DataFrame:
    """(gateway_hash, line) for a grant queue: one line per grant, a lone '*' for idle gateways.

    Gateways are the non-empty names found in sessions or payments; grants whose gateway is
    NULL or '' are not written.  A NULL MAC prints as 'null'.
    """
    line = F.format_string(
        FEED_LINE_TEMPLATE, F.col("rhid"), F.col("duration_minutes").cast("string"),
        F.col("upload_rate").cast("string"), F.col("download_rate").cast("string"),
        F.coalesce(F.col("mac_address"), F.lit("null")),
    )
    grants = queue.filter(F.col("gateway_hash").isNotNull() & (F.col("gateway_hash") != "")).select(
        "gateway_hash", line.alias("line"))
    gateways = sessions.select("gateway_hash").unionByName(payments.select("gateway_hash")).filter(
        F.col("gateway_hash").isNotNull() & (F.col("gateway_hash") != "")).distinct()
    idle = gateways.join(grants.select("gateway_hash").distinct(), "gateway_hash", "left_anti").select(
        "gateway_hash", F.lit("*").alias("line"))
    return grants.unionByName(idle)


def write_feeds(lines: DataFrame, path: str | None = None) -> DataFrame:
    """Write one text folder per gateway (``gateway_hash=<name>``) and read the lines back."""
    spark = lines.sparkSession
    target = path or fresh_path(spark, "feeds")
    # Rebalancing keeps a gateway's lines together but splits those of a very large one.
    lines.hint("rebalance", "gateway_hash").write.mode("errorifexists").partitionBy("gateway_hash").text(target)
    return spark.read.option("basePath", target).schema("line string, gateway_hash string").text(target) \
        .select(F.col("gateway_hash").cast("string"), "line")


def read_feeds_as_log(spark, path: str) -> DataFrame:
    """Written feeds as an auth_feed log (seq, event_ts, gateway_hash, line) for the feed parser."""
    lines = spark.read.option("basePath", path).schema("line string, gateway_hash string").text(path)
    return lines.select(
        F.monotonically_increasing_id().alias("seq"), F.current_timestamp().alias("event_ts"),
        F.col("gateway_hash").cast("string"), "line")


CSV_TIMESTAMP = "yyyy-MM-dd HH:mm:ss"


def write_activity_csv(ordered: DataFrame, columns: list[str], path: str | None = None) -> str:
    """Write ordered rows (with ``position``) as RFC 4180 CSV: a header line, then rows in order.

    NULL is an empty cell and the empty string a quoted empty cell, so both survive a read.
    The rows stay range-partitioned by position, so part files concatenated in name order form
    the single CSV document; the header is the first line of the first part.  No rows: an
    empty folder, so the document is empty, without a header.
    """
    spark = ordered.sparkSession
    target = path or fresh_path(spark, "exports/activity_csv")
    as_text = [
        (F.date_format(F.col(c), CSV_TIMESTAMP) if isinstance(ordered.schema[c].dataType, schemas.TimestampType)
         else F.col(c).cast("string")).alias(c)
        for c in columns
    ]
    body = ordered.select(F.col("position").cast("bigint").alias("_pos"), *as_text)
    if body.isEmpty():
        spark.createDataFrame([], "value string").write.mode("errorifexists").text(target)
        return target
    header = spark.range(1).select(F.lit(0).cast("bigint").alias("_pos"), *[F.lit(c).alias(c) for c in columns])
    document = header.unionByName(body).repartitionByRange("_pos").sortWithinPartitions("_pos").drop("_pos")
    (document.write.mode("errorifexists")
     .option("header", False).option("quote", '"').option("escape", '"').option("quoteAll", False)
     .option("nullValue", "").option("emptyValue", '""')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(target))
    return target


def read_activity_csv(spark, path: str, schema) -> DataFrame:
    """Read an activity CSV written by :func:`write_activity_csv` with the given column types.

    ``position`` is the place in the document: part files in name order, rows as they stand in
    them, and the header at 0, which is left out.
    """
    checkpoint_root(spark)
    text_schema = ", ".join(f"`{f.name}` string" for f in schema.fields)
    raw = spark.read.schema(text_schema).option("header", False).option("quote", '"').option("escape", '"') \
        .option("multiLine", True).option("nullValue", "\u0000").csv(path)
    raw = raw.withColumn("_file", F.input_file_name()).withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    parts = raw.groupBy("_file").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    parts = parts.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    rows = raw.join(parts, "_file").withColumn("position", F.col("_before") + F.col("_row") - F.col("_first"))
    return rows.where("position > 0").select("position", *[
        (F.to_timestamp(F.col(f.name), CSV_TIMESTAMP) if isinstance(f.dataType, schemas.TimestampType)
         else F.col(f.name).cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ])


def write_statements(lines: DataFrame, path: str | None = None) -> DataFrame:
    """Write each ``document`` of ``lines`` as an RFC 4180 CSV file in a folder of its name, and read all back.

    A file has a header and its lines by ``line``.  One task sorts and writes a document, in a stream.
    """
    spark = lines.sparkSession
    target = path or fresh_path(spark, "exports/statements")
    columns = [c for c in lines.columns if c != "document"]
    as_text = [F.date_format(c, CSV_TIMESTAMP).alias(c) if isinstance(lines.schema[c].dataType, schemas.TimestampType) else F.col(c)
               for c in columns]
    (lines.repartition("document").sortWithinPartitions("document", "line").select("document", *as_text)
     .write.mode("errorifexists").partitionBy("document").option("header", True).option("quote", '"').option("escape", '"')
     .option("nullValue", "").option("emptyValue", '""').option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(target))
    schema = ", ".join(f"`{c}` {lines.schema[c].dataType.simpleString()}" for c in columns)
    return (spark.read.schema(schema).option("header", True).option("quote", '"').option("escape", '"').option("multiLine", True)
            .option("nullValue", "\u0000").option("timestampFormat", CSV_TIMESTAMP).option("recursiveFileLookup", True).csv(target))
