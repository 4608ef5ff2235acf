"""Daily purchase-and-settlement job: handshakes, purchases and callbacks into new snapshots.

Rejected messages are quarantined.  The others are applied to sessions and payments in the order they
happened, whatever their kind: a payment gets the gateway its device was on when it bought, and the
token it had when the provider called back.  Each output is written to its own folder under
``<root>/settlement/<batch_id>/``.

Each attempt of a step writes a new folder; a step with a completed attempt (``_SUCCESS``) is
read back instead of recomputed, so a rerun with the same ``batch_id`` after a failure resumes where it stopped and
never rewrites a finished output.
"""

from __future__ import annotations

import hashlib
import uuid
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotspot_analytics.functions.timeutil import parse_instant
from hotspot_analytics.operators import maintenance
from hotspot_analytics.operators.ledger import advance_with_steps
from hotspot_analytics.session import checkpoint_root
from hotspot_analytics.sources import ingest
from hotspot_analytics.sources.tables import scan_path


def _finished_attempt(spark: SparkSession, step_dir: str) -> str | None:
    """A completed attempt folder of a step (one holding ``_SUCCESS``), or None."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(step_dir)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return None
    for status in fs.listStatus(root):
        attempt = status.getPath()
        if fs.exists(jvm.org.apache.hadoop.fs.Path(attempt, "_SUCCESS")):
            return attempt.toString()
    return None


def _step(spark: SparkSession, step_dir: str, build, table: str | None = None) -> DataFrame:
    """Read the step's completed attempt, or write a new attempt folder (nothing is deleted)."""
    path = _finished_attempt(spark, step_dir)
    if path is None:
        path = f"{step_dir}/attempt-{uuid.uuid4().hex}"
        build().write.mode("errorifexists").parquet(path)
    return scan_path(spark, path, table) if table else spark.read.parquet(path)


def input_id(spark: SparkSession, inputs: list[DataFrame], since=None) -> str:
    """An id for a batch over exactly these files: it changes with any file's path, size or time."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    seen = [str(since)]
    for name in sorted(name for df in inputs for name in df.inputFiles()):
        path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(name))
        status = path.getFileSystem(conf).getFileStatus(path)
        seen.append(f"{name} {status.getLen()} {status.getModificationTime()}")
    return hashlib.sha256("\n".join(seen).encode()).hexdigest()[:16]


def purchase_settlement_batch(spark: SparkSession, sessions: DataFrame, payments: DataFrame, packages: DataFrame,
                              handshakes: DataFrame, purchases: DataFrame, callbacks: DataFrame, key: str,
                              batch_id: str, since=None) -> dict[str, DataFrame]:
    """Run (or resume) batch ``batch_id`` over the raw logs; messages from ``since`` on when given."""
    base = f"{checkpoint_root(spark)}/settlement/{batch_id}"
    if since is not None:
        cut = F.col("event_ts") >= F.lit(parse_instant(since))
        handshakes, purchases, callbacks = handshakes.filter(cut), purchases.filter(cut), callbacks.filter(cut)
    sightings, bought = ingest.ingest_handshakes(handshakes), ingest.ingest_purchases(purchases)
    parsed_callbacks = ingest.ingest_callbacks(callbacks)
    priced = maintenance.price_purchases(bought, packages, sessions)
    out = {f"quarantine_{name}": _step(spark, f"{base}/quarantine_{name}", lambda: rows.filter(F.col("reject_reason").isNotNull()))
           for name, rows in (("handshakes", sightings), ("purchases", priced), ("callbacks", parsed_callbacks))}

    @cache
    def settled() -> tuple[DataFrame, DataFrame, DataFrame]:
        none = [spark.createDataFrame([], f"seq bigint, event_ts timestamp, {column} string, reject_reason string")
                for column in ("rhid", "gateway_hash")]
        return advance_with_steps(payments, sessions, packages, sightings, bought, parsed_callbacks, *none, key)

    out["payments"] = _step(spark, f"{base}/payments", lambda: settled()[0], "payments")
    out["client_sessions"] = _step(spark, f"{base}/client_sessions", lambda: settled()[1], "client_sessions")
    out["transitions"] = _step(spark, f"{base}/transitions", lambda: settled()[2])
    return out


def batch_summary(outputs: dict[str, DataFrame]) -> DataFrame:
    """Rows per output of a batch, as (output, rows)."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("output"), "rows")
             for name, df in sorted(outputs.items())]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
