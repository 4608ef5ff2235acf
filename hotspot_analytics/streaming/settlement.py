"""Continuous settlement: micro-batches of interleaved messages bring payments and sessions forward.

Handshakes, purchases, callbacks and ACKs arrive as one stream (a union of the four logs in a
common shape).  A micro-batch applies its messages in the order they happened, whatever their kind,
to the payments and sessions they name, and reports every step a payment took: PENDING when it is
bought, PAID or FAILED when a callback changes its status, CONNECTED when it comes to be both paid
and acknowledged.  A message that arrives in a later micro-batch than a younger one is applied when
it arrives, as the server does.

Payments, sessions and issued tokens are :class:`KeyedTable` tables: a micro-batch reads the buckets
its messages touch and writes the rows that changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StringType, StructType

from hotspot_analytics.operators.ledger import advance_with_steps
from hotspot_analytics.schemas import CLIENT_SESSIONS, PAYMENTS
from hotspot_analytics.sources import ingest
from hotspot_analytics.streaming.keyed_table import BUCKETS, KeyedTable
from hotspot_analytics.streaming.runner import write_batch_snapshot

MESSAGE_COLUMNS = ["kind", "seq", "event_ts", "fas", "phone", "mac", "pkg", "response", "body", "payload"]
TRANSITIONS = "batch_id bigint, payment_id bigint, checkout_id string, transition string, event_ts timestamp, step int"
PAYMENT_COLUMNS = PAYMENTS.names
NO_HEARTBEATS = "seq bigint, event_ts timestamp, gateway_hash string, reject_reason string"


def interleave(handshakes: DataFrame, purchases: DataFrame, callbacks: DataFrame, acks: DataFrame) -> DataFrame:
    """The four logs as one stream of messages with a ``kind`` column."""
    def shape(df, kind):
        return df.select(*[F.lit(kind).alias("kind") if c == "kind" else
                           (F.col(c) if c in df.columns else F.lit(None).cast("string").alias(c)) for c in MESSAGE_COLUMNS])

    return shape(handshakes, "handshake").unionByName(shape(purchases, "purchase")) \
        .unionByName(shape(callbacks, "callback")).unionByName(shape(acks, "ack"))


class Books:
    """Payments, sessions and the payments of each issued token, as tables below ``folder``.

    A payment lies in the bucket of its checkout id, or of its own id without one.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int = BUCKETS) -> None:
        placed = StructType([*PAYMENTS.fields]).add("place", StringType())
        self.payments = KeyedTable(spark, f"{folder}/payments", placed, ["id"], "place", buckets)
        self.sessions = KeyedTable(spark, f"{folder}/sessions", CLIENT_SESSIONS, ["mac_address"], "mac_address", buckets)
        self.tokens = KeyedTable(spark, f"{folder}/tokens", "rhid string, place string", ["rhid", "place"], "rhid", buckets)

    @staticmethod
    def placed(payments: DataFrame) -> DataFrame:
        return payments.select(*PAYMENT_COLUMNS, F.coalesce("checkout_id", F.concat(F.lit("#"), F.col("id").cast("string"))).alias("place"))

    def write(self, payments: DataFrame, sessions: DataFrame, version: int) -> None:
        """Add or replace these rows.  A token stays known for every payment that ever had it."""
        payments = self.placed(payments)
        self.tokens.write(payments.filter(F.col("rhid").isNotNull()).select("rhid", "place").distinct(), version)
        self.sessions.write(sessions, version)
        self.payments.write(payments, version)


def _changed(after: DataFrame, before: DataFrame, key: str) -> DataFrame:
    """Rows of ``after`` that ``before`` lacks or has otherwise."""
    names = [name for name in after.columns if name != key]
    old = before.select(key, F.struct(*names).alias("_old"))
    return after.join(old, key, "left").filter(~F.struct(*names).eqNullSafe(F.col("_old"))).select(after.columns)


def payment_status_query(messages: DataFrame, sessions: DataFrame, payments: DataFrame, packages: DataFrame, key: str,
                         folder: str, checkpoint: str, buckets: int = BUCKETS) -> DataStreamWriter:
    """Bring the tables under ``folder`` forward by each micro-batch and append its steps to ``transitions``.

    ``sessions`` and ``payments`` are where the tables start from; they are copied once.
    """
    spark, books = messages.sparkSession, Books(messages.sparkSession, folder, buckets)

    def step(batch: DataFrame, batch_id: int) -> None:
        # Version 0 is the start, and version n + 1 what micro-batch n made of version n.
        version = batch_id + 1
        if not books.payments.exists(version):
            books.write(payments, sessions, 0)
        batch, kept = batch.persist(), []

        def keep(rows: DataFrame) -> DataFrame:
            kept.append(rows.persist())
            return kept[-1]

        try:
            def of(kind, cols):
                return batch.filter(F.col("kind") == kind).select("seq", "event_ts", *cols)

            sightings = ingest.ingest_handshakes(of("handshake", ["fas"]))
            purchases = ingest.ingest_purchases(of("purchase", ["phone", "mac", "pkg", "response"]))
            callbacks = ingest.ingest_callbacks(of("callback", ["body"]))
            acks = ingest.ingest_acks(of("ack", ["payload"]))
            named = purchases.select("checkout_id").unionByName(callbacks.select("checkout_id")).unionByName(
                books.tokens.lookup(acks.select("rhid"), version).select(F.col("place").alias("checkout_id")))
            old_payments = keep(books.payments.lookup(named, version).select(PAYMENT_COLUMNS))
            devices = sightings.select("mac_address").unionByName(purchases.select("mac_address")).unionByName(
                old_payments.select("mac_address"))
            old_sessions = keep(books.sessions.lookup(devices, version))
            new_payments, new_sessions, steps = advance_with_steps(
                old_payments, old_sessions, packages, sightings, purchases, callbacks, acks,
                spark.createDataFrame([], NO_HEARTBEATS), key)
            new_payments, new_sessions = keep(new_payments), keep(new_sessions)
            out = steps.join(new_payments.select(F.col("id").alias("payment_id"), "checkout_id"), "payment_id").select(
                F.lit(batch_id).cast("bigint").alias("batch_id"), "payment_id", "checkout_id", "transition", "event_ts",
                F.expr("row_number() over (partition by payment_id order by place)").alias("step"))
            write_batch_snapshot(out, f"{folder}/transitions", batch_id)
            books.write(_changed(new_payments, old_payments, "id"), _changed(new_sessions, old_sessions, "mac_address"), version)
        finally:
            for rows in (batch, *kept):
                rows.unpersist()

    return messages.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(step)
