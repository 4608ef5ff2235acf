"""The continuous jobs.

Each ``*_query`` function builds and starts nothing: it returns a configured
:class:`DataStreamWriter`, so callers choose the trigger (``run_to_end`` for available-now).
Checkpoints and outputs are folders given by the caller.
"""

from __future__ import annotations

from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from hotspot_analytics import schemas
from hotspot_analytics.functions.timeutil import midnight, parse_instant, utc_date, whole_seconds
from hotspot_analytics.operators.access import grants_with_rates, live_grant_filter
from hotspot_analytics.operators.common import arrival_key
from hotspot_analytics.operators.revenue import is_paid
from hotspot_analytics.sources import ingest
from hotspot_analytics.streaming.keyed_table import KeyedTable, SeenNumbers
from hotspot_analytics.streaming.runner import read_all_batches, read_latest, write_batch_snapshot


def session_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Device sessions as :func:`sessions_query` keeps them."""
    return KeyedTable(spark, folder, schemas.CLIENT_SESSIONS, ["mac_address"], "mac_address")


def sessions_query(handshakes: DataFrame, folder: str, checkpoint: str) -> DataStreamWriter:
    """Device sessions kept current from the handshake stream, as :func:`session_table`.

    Per MAC the state holds the latest sighting by (event_ts, seq) -- however late it arrives --
    and the seq of the earliest one, which is the session id.  Copies of a message change
    neither, so no de-duplication state is needed.  A micro-batch writes the sessions it changes.
    """
    table = session_table(handshakes.sparkSession, folder)
    sightings = ingest.ingest_handshakes(handshakes, dedupe=False).filter(F.col("reject_reason").isNull())
    state = sightings.groupBy("mac_address").agg(
        F.max_by(F.struct("token", "gateway_hash", "client_ip", "event_ts"), arrival_key()).alias("last"),
        F.min_by(F.col("seq"), arrival_key()).alias("first_seq"),
    )

    def update(batch: DataFrame, batch_id: int) -> None:
        table.write(batch.select(
            F.col("first_seq").alias("id"), "mac_address", F.col("last.token").alias("token"),
            F.col("last.gateway_hash").alias("gateway_hash"), F.col("last.client_ip").alias("client_ip"),
            F.lit(None).cast("string").alias("rhid"), whole_seconds(F.col("last.event_ts")).alias("created_at"),
        ), batch_id)

    return state.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(update)


def auth_queue_query(payments: DataFrame, packages: DataFrame, output: str, checkpoint: str) -> DataStreamWriter:
    """Each newly paid, unacknowledged grant with its speed limits, appended once."""
    grants = payments.filter(live_grant_filter() & (F.col("processed") == 0))
    rows = grants_with_rates(grants, packages).select(*schemas.GRANT_COLUMNS)
    return rows.writeStream.outputMode("append").format("parquet").option("checkpointLocation", checkpoint) \
        .option("path", output)


HOURLY_SCHEMA = "window_start timestamp, window_end timestamp, revenue decimal(28,2), minutes bigint, payments bigint"
OPEN_HOURS = HOURLY_SCHEMA + ", last_sale timestamp"


def hourly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """All hours that :func:`hourly_revenue_query` wrote to ``folder``: the closed ones and those still open."""
    closed, still = (read(spark, f"{folder}/{name}", schema) for name, read, schema in (
        ("closed", read_all_batches, HOURLY_SCHEMA), ("open", read_latest, OPEN_HOURS)))
    return closed.unionByName(still.drop("last_sale"))


def hourly_revenue_query(payments: DataFrame, folder: str, checkpoint: str, watermark_hours: int = 2) -> DataStreamWriter:
    """Hourly paid revenue, minutes and count; hours older than the watermark leave the state.

    An hour is written once to ``closed``, by the micro-batch after which no sale can reach it any more.
    The few younger hours are kept in ``open``, which every micro-batch writes anew.
    """
    spark = payments.sparkSession
    agg = (
        payments.filter(is_paid(F.col("status")))
        .withWatermark("created_at", f"{watermark_hours} hours")
        .groupBy(F.window("created_at", "1 hour"))
        .agg(F.sum("amount").cast(schemas.MONEY_SUM).alias("revenue"),
             F.coalesce(F.sum("duration_minutes"), F.lit(0)).cast("bigint").alias("minutes"),
             F.count(F.lit(1)).alias("payments"), F.max("created_at").alias("last_sale"))
        .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                "revenue", "minutes", "payments", "last_sale")
    )

    def close(batch: DataFrame, batch_id: int) -> None:
        before = read_latest(spark, f"{folder}/open", OPEN_HOURS, batch_id)
        hours = before.join(batch.select("window_start"), "window_start", "left_anti").unionByName(batch).persist()
        # The youngest hour is always open, so the last sale of all is known.
        last = hours.agg(F.max("last_sale")).first()[0]
        over = F.col("window_end") <= F.lit(last) - F.expr(f"interval {watermark_hours} hours")
        write_batch_snapshot(hours.filter(over).drop("last_sale"), f"{folder}/closed", batch_id)
        write_batch_snapshot(hours.filter(~over), f"{folder}/open", batch_id)
        hours.unpersist()

    return agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(close)


ALERT_SCHEMA = "tick timestamp, day date, day_total decimal(28,2), mark decimal(28,2)"
MARK_SCHEMA = "day date, mark decimal(28,2)"


def revenue_alerts_query(payments: DataFrame, folder: str, checkpoint: str, earlier: DataFrame | None = None, since=None,
                         reset_daily: bool = False) -> DataStreamWriter:
    """An alert row in ``alerts`` whenever today's paid revenue passes the highest total seen so far.

    Each micro-batch is one refresh tick.  Today is the latest day that has a sale; sales of earlier
    days change no mark and raise no alert, and once they are a day late they leave the state.
    ``earlier`` holds the payments before the stream began, at ``since``: what they brought in on that day
    counts towards its total and is the first mark.  ``reset_daily`` starts each day with a mark of 0.
    """
    spark, start = payments.sparkSession, parse_instant(since) if since is not None else None
    first_day, so_far = start.date() if start else None, Decimal(0)
    if earlier is not None:
        so_far = earlier.filter(is_paid(F.col("status")) & (F.col("created_at") >= F.lit(midnight(first_day)))
                                & (F.col("created_at") <= F.lit(start))).agg(F.sum("amount")).first()[0] or so_far
    daily = (
        payments.filter(is_paid(F.col("status")))
        .withWatermark("created_at", "1 day")
        .groupBy(F.window("created_at", "1 day"))
        .agg(F.sum("amount").cast(schemas.MONEY_SUM).alias("day_total"), F.max("created_at").alias("tick"))
        .select(utc_date(F.col("window.start")).alias("day"), "day_total", "tick")
    )

    def compare(batch: DataFrame, batch_id: int) -> None:
        state = read_latest(spark, f"{folder}/mark", MARK_SCHEMA, batch_id).first()
        day, mark = state or (first_day, so_far)
        today = batch.orderBy(F.desc("day")).first()
        fired = []
        if today and (day is None or today.day >= day):
            total = (today.day_total or Decimal(0)) + (so_far if today.day == first_day else 0)
            mark = Decimal(0) if reset_daily and today.day != day else mark
            if total > mark:
                fired = [(today.tick, today.day, total, total)]
            day, mark = today.day, max(total, mark)
        write_batch_snapshot(spark.createDataFrame(fired, ALERT_SCHEMA), f"{folder}/alerts", batch_id)
        write_batch_snapshot(spark.createDataFrame([(day, mark)], MARK_SCHEMA), f"{folder}/mark", batch_id)

    return daily.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(compare)


INGESTERS = {
    "handshakes": ingest.ingest_handshakes,
    "purchases": ingest.ingest_purchases,
    "callbacks": ingest.ingest_callbacks,
    "acks": partial(ingest.ingest_acks, with_rejects=True),
    "heartbeats": ingest.ingest_heartbeats,
    "admin_actions": ingest.ingest_admin_actions,
    "auth_feed": ingest.ingest_auth_feed,
    "router_clients": ingest.ingest_router_clients,
}


def log_ingestion_query(name: str, log: DataFrame, output: str, checkpoint: str) -> DataStreamWriter:
    """Land one log as typed rows, rejected rows in ``quarantine`` and the rest in ``accepted``.

    A message whose number was received before, in whatever micro-batch, is a stored copy and is left
    out.  An index of one bit for each number tells, so earlier messages are not read again.
    """
    seen = SeenNumbers(log.sparkSession, f"{output}/seen")

    def land(batch: DataFrame, batch_id: int) -> None:
        # Typed rows are much smaller than their messages, but only whole messages have one number each.
        if name == "acks":
            parsed = INGESTERS[name](seen.unseen(batch, batch_id), dedupe=False)
        else:
            parsed = seen.unseen(INGESTERS[name](batch, dedupe=False), batch_id)
        if "reject_reason" not in parsed.columns:
            parsed = parsed.withColumn("reject_reason", F.lit(None).cast("string"))
        parsed.persist()
        try:
            write_batch_snapshot(parsed.filter(F.col("reject_reason").isNull()), f"{output}/accepted", batch_id)
            write_batch_snapshot(parsed.filter(F.col("reject_reason").isNotNull()), f"{output}/quarantine", batch_id)
            seen.add(batch, batch_id)
        finally:
            parsed.unpersist()

    return log.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(land)


def landed_messages(name: str, log: DataFrame, output: str) -> DataFrame:
    """What :func:`log_ingestion_query` accepted of the log so far; ``log`` gives the columns only."""
    return read_all_batches(log.sparkSession, f"{output}/accepted", INGESTERS[name](log).schema)
