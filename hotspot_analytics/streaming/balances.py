"""Minutes left of every connected payment, metered from the heartbeats of its gateway.

A heartbeat charges all live payments of its gateway, and one gateway name may hold a great share of
them.  So a micro-batch does not touch them: it counts heartbeats, one number for each gateway, and
a payment remembers that number as it was when it was connected.  The difference is what the payment
has been charged.  Live payments leave their table when nothing is left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from hotspot_analytics.operators.ledger import count_before
from hotspot_analytics.operators.maintenance import HEARTBEAT_STEP_MINUTES
from hotspot_analytics.sources import ingest
from hotspot_analytics.streaming.keyed_table import BUCKETS, KeyedTable, SeenNumbers
from hotspot_analytics.streaming.runner import read_all_batches, write_batch_snapshot

GRANT = "payment_id bigint, gateway_hash string, minutes bigint, connected_at timestamp"
BEAT = "gateway_hash string, event_ts timestamp, seq bigint"


class Balances:
    """The tables below ``folder``: live and used-up payments, heartbeats for each gateway, and their log."""

    def __init__(self, spark: SparkSession, folder: str, step: int = HEARTBEAT_STEP_MINUTES, buckets: int = BUCKETS) -> None:
        self.spark, self.step, self.log = spark, step, f"{folder}/beats"
        self.live = KeyedTable(spark, f"{folder}/live", GRANT + ", base bigint", ["payment_id"], "payment_id", buckets)
        self.used = KeyedTable(spark, f"{folder}/used", "payment_id bigint, gateway_hash string", ["payment_id"], "payment_id", buckets)
        self.counts = KeyedTable(spark, f"{folder}/counts", "gateway_hash string, beats bigint", ["gateway_hash"], "gateway_hash", buckets)
        self.seen = SeenNumbers(spark, f"{folder}/seen", buckets)

    def _left(self, grants: DataFrame, counts: DataFrame) -> DataFrame:
        charged = F.coalesce(F.col("beats") - F.col("base"), F.lit(0))
        return grants.join(counts, "gateway_hash", "left").withColumn("minutes_left", F.col("minutes") - self.step * charged)

    def read(self) -> DataFrame:
        """(payment_id, gateway_hash, minutes_left) of every payment, 0 for those used up."""
        columns = ["payment_id", "gateway_hash", "minutes_left"]
        return self._left(self.live.read(), self.counts.read()).select(columns).unionByName(
            self.used.read().withColumn("minutes_left", F.lit(0).cast("bigint")).select(columns))

    def _bases(self, grants: DataFrame, counts: DataFrame, version: int) -> DataFrame:
        """New payments with the heartbeats their gateway had sent before; those connected from the start have 0."""
        dated = F.col("connected_at").isNotNull() & F.col("gateway_hash").isNotNull()
        timed = grants.filter(dated)
        first = timed.agg(F.min("connected_at")).first()[0]
        fixed = grants.filter(~dated).withColumn("base", F.lit(0).cast("bigint"))
        if first is None:
            return fixed
        # Only heartbeats since the earliest of these connections are read; the count has all others.
        recent = read_all_batches(self.spark, self.log, BEAT, version + 1).filter(F.col("event_ts") >= F.lit(first))
        total = recent.groupBy("gateway_hash").agg(F.count("*").alias("recent"))
        placed = count_before(self._moments(timed), recent, "gateway_hash").join(counts, "gateway_hash", "left").join(
            total, "gateway_hash", "left")
        base = F.coalesce("beats", F.lit(0)) - F.coalesce("recent", F.lit(0)) + F.col("n_before")
        return fixed.unionByName(placed.select(*grants.columns, base.alias("base")))

    @staticmethod
    def _moments(grants: DataFrame) -> DataFrame:
        """A connection comes before the heartbeats of its moment."""
        return grants.withColumn("event_ts", F.col("connected_at")).withColumn("seq", F.lit(-1).cast("bigint"))

    def update(self, grants: DataFrame, heartbeats: DataFrame, version: int) -> None:
        """Count ``heartbeats`` (ingested, copies included), add ``grants`` and let go of what is used up."""
        new = self.seen.unseen(heartbeats, version).filter(F.col("reject_reason").isNull())
        write_batch_snapshot(new.select("gateway_hash", "event_ts", "seq"), self.log, version)
        beats = read_all_batches(self.spark, self.log, BEAT, version + 1, version)
        added = beats.groupBy("gateway_hash").agg(F.count("*").alias("added"), F.min("event_ts").alias("first")).persist()
        before = self.counts.lookup(added.select("gateway_hash"), version)
        self.counts.write(added.join(before, "gateway_hash", "left").select(
            "gateway_hash", (F.coalesce("beats", F.lit(0)) + F.col("added")).alias("beats")), version)
        counts = self.counts.read(version + 1)

        known = grants.select("payment_id")
        old = self.live.lookup(known, version).select("payment_id").unionByName(self.used.lookup(known, version).select("payment_id"))
        fresh = grants.filter(F.col("minutes") > 0).dropDuplicates(["payment_id"]).join(old, "payment_id", "left_anti")
        fresh = self._bases(fresh, counts, version)
        # Late heartbeats from before a payment was connected are counted, but not charged.
        live = self.live.read(version)
        late = live.join(added, "gateway_hash").filter(F.col("first") < F.col("connected_at")).select(live.columns)
        late = count_before(self._moments(late), beats, "gateway_hash").filter("n_before > 0").select(
            *[c for c in live.columns if c != "base"], (F.col("base") + F.col("n_before")).alias("base"))
        changed = fresh.unionByName(late.select(fresh.columns)).persist()
        now = live.join(changed.select("payment_id"), "payment_id", "left_anti").unionByName(changed)
        gone = self._left(now, counts).filter("minutes_left <= 0").select(live.columns).persist()
        self.used.write(gone.select("payment_id", "gateway_hash"), version)
        self.live.write(changed.join(gone.select("payment_id"), "payment_id", "left_anti"), version, gone)
        self.seen.add(heartbeats, version)
        for rows in (added, changed, gone):
            rows.unpersist()


def balances_query(grants: DataFrame, heartbeats: DataFrame, folder: str, checkpoint: str,
                   step: int = HEARTBEAT_STEP_MINUTES) -> DataStreamWriter:
    """Meter payments from two streams into the :class:`Balances` of ``folder``.

    ``grants`` has (payment_id, gateway_hash, minutes, connected_at), one row when a payment is paid and
    acknowledged; without a ``connected_at`` every heartbeat counts.  ``heartbeats`` is their raw log.  A
    heartbeat charges the payments that were connected when it was sent, in whatever order both arrive.
    """
    kinds = (grants.withColumn("is_grant", F.lit(True)), heartbeats.withColumn("is_grant", F.lit(False)))
    balances = Balances(grants.sparkSession, folder, step)

    def update(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        balances.update(batch.filter("is_grant").select("payment_id", "gateway_hash", "minutes", "connected_at"),
                        ingest.ingest_heartbeats(batch.filter("not is_grant").select("seq", "event_ts", "body"), dedupe=False), batch_id)
        batch.unpersist()

    return kinds[0].unionByName(kinds[1], allowMissingColumns=True).writeStream.outputMode("append").option(
        "checkpointLocation", checkpoint).foreachBatch(update)
