"""The payments ledger rebuilt from the interleaved message logs, and its reconciliation.

Running the single-kind maintenance jobs one after another over a whole history is wrong: it
would hash the final token, let an early ACK mark a later payment and charge heartbeats from
before the ACK.  The rebuild keeps the order across kinds instead:

1. Each purchase takes the gateway of its device's latest earlier handshake (as-of join) and
   becomes a PENDING row (first message per checkout id, unless the snapshot has it).
2. Each accepted callback takes the token of its device's latest earlier handshake.  A payment's
   callbacks in order cut time into stretches; it is paid in those that a success begins.
3. The first ACK of the token that was valid at its time sets ``processed``, for good.
4. Heartbeats of the payment's gateway after that ACK, while it is paid, charge 2 minutes each:
   counted as differences of a running count per gateway, so no payments x heartbeats range
   join is formed.  Running counts are computed per (gateway, day) and carried across days;
   stretches that are still open take the gateway's total instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hotspot_analytics.functions.timeutil import parse_instant, whole_seconds
from hotspot_analytics.functions.tokens import rhid_for
from hotspot_analytics.operators.asof import DEFAULT_BUCKET_SECONDS, attach_latest_before
from hotspot_analytics.operators.common import arrival_key
from hotspot_analytics.operators.maintenance import HEARTBEAT_STEP_MINUTES, PAYMENT_COLUMNS, _cast_like, upsert_sessions
from hotspot_analytics.schemas import CLIENT_SESSIONS, PAYMENTS
from hotspot_analytics.session import checkpoint_root


def count_slices(events: DataFrame, key: str, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """(_k, _b, _cnt): how many ``events`` each ``key`` has in each slice of time.

    All who count the same events this way have the same plan, which Spark runs once.
    """
    bucket = F.floor(F.unix_seconds(F.col("event_ts")) / F.lit(bucket_seconds))
    return events.groupBy(F.col(key).alias("_k"), bucket.alias("_b")).agg(F.count(F.lit(1)).alias("_cnt"))


def count_before(points: DataFrame, events: DataFrame, key: str, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Add ``n_before`` to each point: events with the same ``key`` strictly earlier in arrival order.

    ``points`` and ``events`` carry (key, event_ts, seq); a point's (event_ts, seq) is its
    position in the arrival order.  NULL point times count every event (+infinity is not used).
    """
    bucket = F.floor(F.unix_seconds(F.col("event_ts")) / F.lit(bucket_seconds))
    pcols = points.columns
    p = points.select(*pcols, F.col(key).alias("_k"), bucket.alias("_b"), F.lit(0).alias("_is_event"))
    e = events.select(F.col(key).alias("_k"), "event_ts", "seq", bucket.alias("_b"), F.lit(1).alias("_is_event"))
    e_rows = e.select(*[F.lit(None).cast(points.schema[c].dataType).alias(c) if c not in ("event_ts", "seq") else F.col(c)
                        for c in pcols], "_k", "_b", "_is_event")
    both = p.unionByName(e_rows)
    within = Window.partitionBy("_k", "_b").orderBy("event_ts", "seq", "_is_event").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    level1 = both.withColumn("_in", F.sum("_is_event").over(within)).filter(F.col("_is_event") == 0)
    # In each bucket the row that asks, without a count of its own, comes before the one with the bucket's count.
    asked = p.select("_k", "_b").distinct().withColumn("_cnt", F.lit(None).cast("bigint"))
    earlier = Window.partitionBy("_k").orderBy("_b", F.col("_cnt").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    dated = F.when(F.col("_b").isNotNull(), F.col("_cnt"))
    carried = asked.unionByName(count_slices(events, key, bucket_seconds)).withColumn(
        "_prev", F.sum(dated).over(earlier)).filter(F.col("_cnt").isNull()).drop("_cnt")
    out = level1.join(carried, ["_k", "_b"], "left")
    return out.select(*pcols, (F.coalesce("_in", F.lit(0)) + F.coalesce("_prev", F.lit(0))).cast("bigint").alias("n_before"))


def rebuild_ledger(packages: DataFrame, sightings: DataFrame, purchases: DataFrame, callbacks: DataFrame,
                   acks: DataFrame, heartbeats: DataFrame, key: str, as_of, snapshot: DataFrame | None = None,
                   step: int = HEARTBEAT_STEP_MINUTES) -> DataFrame:
    """The ``payments`` table at ``as_of`` from ingested logs (and an optional starting snapshot)."""
    cut = F.col("event_ts") <= F.lit(parse_instant(as_of))
    logs = [log.filter(cut) for log in (sightings, purchases, callbacks, acks, heartbeats)]
    return replay_logs(packages, *logs, key, snapshot, step)[0]


#: Messages of one moment apply log by log: the log's number is put above its seqs, which stay below this bit.
SEQ_BITS = 56


def in_one_order(sessions: DataFrame, *logs: DataFrame) -> list[DataFrame]:
    """The logs with numbers that order messages of one moment by log; stored sessions are sightings before all others."""
    logs = [log.withColumn("seq", F.col("seq") + F.lit(i << SEQ_BITS)) for i, log in enumerate(logs)]
    stored = sessions.select(
        F.col("id").alias("seq"), F.timestamp_seconds(F.lit(0)).alias("event_ts"), "mac_address", "token", "gateway_hash",
        F.lit(None).cast("string").alias("reject_reason"))
    return [stored.unionByName(logs[0].select(stored.columns)), *logs[1:]]


def own_number(number: str) -> Column:
    """A message's number within its log again."""
    return F.when(F.col(number) >= 1 << SEQ_BITS, F.col(number).bitwiseAND(F.lit((1 << SEQ_BITS) - 1))).otherwise(F.col(number))


def advance_ledger(payments: DataFrame, sessions: DataFrame, packages: DataFrame, sightings: DataFrame, purchases: DataFrame,
                   callbacks: DataFrame, acks: DataFrame, heartbeats: DataFrame, key: str,
                   step: int = HEARTBEAT_STEP_MINUTES) -> tuple[DataFrame, DataFrame]:
    """``payments`` and ``sessions`` after all messages of the logs, applied in the order they happened."""
    return advance_with_steps(payments, sessions, packages, sightings, purchases, callbacks, acks, heartbeats, key, step)[:2]


def advance_with_steps(payments: DataFrame, sessions: DataFrame, packages: DataFrame, sightings: DataFrame, purchases: DataFrame,
                       callbacks: DataFrame, acks: DataFrame, heartbeats: DataFrame, key: str,
                       step: int = HEARTBEAT_STEP_MINUTES) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Like :func:`advance_ledger`, and every step a payment took: (payment_id, transition, event_ts, place).

    A payment becomes PENDING when it is bought, PAID or FAILED when a callback changes its status, and
    CONNECTED when it comes to be both paid and acknowledged.  ``place`` orders the steps of a payment.

    A stored session counts as a sighting before all others, whose number is the session's id.
    """
    logs = in_one_order(sessions, sightings, purchases, callbacks, acks, heartbeats)
    ledger, outcomes, acknowledged, _ = replay_logs(packages, *logs, key, payments, step)
    steps = _steps(payments, ledger, outcomes, acknowledged).withColumn("id", own_number("id")).withColumnRenamed("id", "payment_id")
    ledger = ledger.withColumn("id", own_number("id"))
    issued = outcomes.filter((F.col("outcome") == "PAID") & (F.col("_at.seq") >= 0)).groupBy(F.col("sid").alias("id")).agg(
        F.max_by(F.struct("rhid"), "_at").alias("_issued"))
    after = upsert_sessions(sessions, sightings).join(issued, "id", "left").withColumn(
        "rhid", F.when(F.col("_issued").isNotNull(), F.col("_issued.rhid")).otherwise(F.col("rhid")))
    return _cast_like(ledger, PAYMENTS), _cast_like(after, CLIENT_SESSIONS), steps


def _steps(payments: DataFrame, ledger: DataFrame, outcomes: DataFrame, acknowledged: DataFrame) -> DataFrame:
    bought = ledger.filter(F.col("id") >= 1 << SEQ_BITS).select(
        "id", F.lit("PENDING").alias("transition"), F.struct(F.col("created_at").alias("event_ts"), F.lit(0).cast("bigint").alias("seq"),
                                                             F.lit(0).alias("step")).alias("place"))
    before = F.lag("outcome").over(Window.partitionBy("id").orderBy("_at"))
    changed = outcomes.withColumn("_before", before).join(payments.select("id", F.col("status").alias("_stored")), "id", "left").filter(
        (F.col("_at.seq") >= 0) & ~F.col("outcome").eqNullSafe(F.coalesce("_before", "_stored"))).join(acknowledged, "id", "left")
    place = lambda at, step: F.struct(F.col(f"{at}.event_ts").alias("event_ts"), F.col(f"{at}.seq").alias("seq"), F.lit(step).alias("step"))
    settled = changed.select("id", F.col("outcome").alias("transition"), place("_at", 1).alias("place"))
    connected = F.lit("CONNECTED").alias("transition")
    again = changed.filter((F.col("outcome") == "PAID") & (F.col("_ack") < F.col("_at"))).select("id", connected, place("_at", 2).alias("place"))
    first = acknowledged.filter(F.col("_ack.seq") >= 0).select("id", connected, place("_ack", 2).alias("place"))
    return bought.unionByName(settled).unionByName(again).unionByName(first).withColumn("event_ts", F.col("place.event_ts"))


def replay_logs(packages: DataFrame, sightings: DataFrame, purchases: DataFrame, callbacks: DataFrame, acks: DataFrame,
                heartbeats: DataFrame, key: str, snapshot: DataFrame | None,
                step: int) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """The ``payments`` table after all messages, what callbacks made of each payment, its acknowledgement and its metering.

    The second table has (id, outcome, _at, sid, rhid, _end): the outcome holds from ``_at`` to ``_end``.
    The third has (id, _ack), the first acknowledgement of each payment that has one.  The fourth has
    (id, gateway_hash, bought, _from, _end, _ack): heartbeats between ``_from`` and ``_end`` charge the payment,
    which had ``bought`` minutes before all of them.
    """
    sightings = sightings.filter(F.col("reject_reason").isNull())
    heartbeats = heartbeats.filter(F.col("reject_reason").isNull())
    # Each input feeds several joins below; materialise them once in the shared checkpoint folder.
    checkpoint_root(packages.sparkSession)
    sightings = sightings.select("seq", "event_ts", "mac_address", "token", "gateway_hash").checkpoint()

    # 1. purchases -> PENDING rows, gateway as of the purchase
    prices = packages.select(
        F.col("id").alias("package_id"), F.col("amount").alias("_price"),
        F.round(F.col("duration_hours") * 60, 0).cast("bigint").alias("_minutes"))
    ok = purchases.filter(F.col("accepted") & F.col("reject_reason").isNull() & F.col("checkout_id").isNotNull()) \
        .join(prices, "package_id", "inner")
    firsts = ok.groupBy("checkout_id").agg(F.min_by(F.struct("seq", "event_ts", "phone", "mac_address", "_price", "_minutes"),
                                                    arrival_key()).alias("_c")).select("checkout_id", "_c.*")
    if snapshot is not None:
        firsts = firsts.join(snapshot.select("checkout_id").distinct(), "checkout_id", "left_anti")
    firsts = firsts.checkpoint()
    placed = attach_latest_before(firsts, sightings, ["gateway_hash"])
    new_rows = placed.select(
        F.col("seq").alias("id"), "checkout_id", "phone", F.col("_price").alias("amount"), F.lit("PENDING").alias("status"),
        "mac_address", F.col("_minutes").alias("duration_minutes"), F.lit(0).alias("processed"),
        F.when(F.col("match").isNotNull(), F.col("match.gateway_hash")).otherwise("").alias("gateway_hash"),
        F.lit(None).alias("session_id"),
        F.lit(None).alias("rhid"), whole_seconds(F.col("event_ts")).alias("created_at"))
    ledger = _cast_like(new_rows, PAYMENTS).checkpoint()
    if snapshot is not None:
        ledger = _cast_like(snapshot, PAYMENTS).unionByName(ledger)

    # 2. callbacks -> outcome with the token of the device's session at that moment
    first_pay = ledger.filter(F.col("checkout_id").isNotNull()).groupBy("checkout_id").agg(
        F.min_by(F.col("mac_address"), F.col("id")).alias("mac_address"))
    good = callbacks.filter(F.col("reject_reason").isNull()).join(first_pay, "checkout_id", "inner")
    # A callback that comes before its purchase finds no payment.
    bought = firsts.select("checkout_id", arrival_key().alias("_bought"))
    good = good.join(bought, "checkout_id", "left").filter(F.col("_bought").isNull() | (arrival_key() > F.col("_bought")))
    good = good.select("seq", "event_ts", "checkout_id", "success", "mac_address").checkpoint()
    session_ids = sightings.groupBy("mac_address").agg(F.min_by("seq", arrival_key()).alias("_sid"))
    cb = attach_latest_before(good, sightings, ["token"]) \
        .join(session_ids, "mac_address", "left")
    outcome = F.when(~F.coalesce(F.col("success"), F.lit(False)), F.lit("FAILED")) \
        .when(F.col("match").isNotNull(), F.lit("PAID"))
    effective = cb.withColumn("outcome", outcome).filter(F.col("outcome").isNotNull())
    outcomes = ledger.select("id", "checkout_id").join(effective.select(
        "checkout_id", "outcome", arrival_key().alias("_at"), F.col("_sid").alias("sid"),
        rhid_for(F.col("match.token"), key).alias("rhid")), "checkout_id").drop("checkout_id")
    # Rows that the snapshot holds as paid, or as acknowledged, are so from the beginning.
    beginning = F.struct(F.timestamp_seconds(F.lit(0)).alias("event_ts"), F.lit(-1).cast("bigint").alias("seq"))
    outcomes = outcomes.unionByName(ledger.filter(F.col("status") == "PAID").select(
        "id", F.lit("PAID").alias("outcome"), beginning.alias("_at"), F.col("session_id").alias("sid"), "rhid"))
    outcomes = outcomes.withColumn("_end", F.lead("_at").over(Window.partitionBy("id").orderBy("_at"))).checkpoint()
    settled = outcomes.groupBy("id").agg(
        F.max_by("outcome", "_at").alias("_status"),
        F.max_by(F.struct("sid", "rhid"), F.when(F.col("outcome") == "PAID", F.col("_at"))).alias("_paid"))
    paid = outcomes.filter(F.col("outcome") == "PAID").select("id", "rhid", F.col("_at").alias("_start"), "_end")

    # 3. the first ACK of the token that was valid at the time; the mark outlives later callbacks
    acked = paid.join(acks.select("rhid", F.struct("event_ts", "seq").alias("_a")), "rhid").filter(
        (F.col("_a") > F.col("_start")) & (F.col("_end").isNull() | (F.col("_a") < F.col("_end")))).select("id", "_a")
    acked = acked.unionByName(ledger.filter(F.col("processed") == 1).select("id", beginning.alias("_a")))
    acked = acked.groupBy("id").agg(F.min("_a").alias("_ack")).checkpoint()

    has_paid = F.col("_paid").isNotNull()
    ledger = ledger.join(settled, "id", "left").join(acked, "id", "left").select(
        *[c for c in PAYMENT_COLUMNS if c not in ("status", "session_id", "rhid", "processed")],
        F.coalesce("_status", "status").alias("status"),
        F.when(has_paid, F.col("_paid.sid")).otherwise(F.col("session_id")).alias("session_id"),
        F.when(has_paid, F.col("_paid.rhid")).otherwise(F.col("rhid")).alias("rhid"),
        F.when(F.col("_ack").isNotNull(), F.lit(1)).otherwise(F.col("processed")).alias("processed"), "_ack").checkpoint()

    # 4. heartbeats of the gateway while the payment was paid and acknowledged
    metered = paid.join(ledger.filter(F.col("duration_minutes") > 0).select(
        "id", "gateway_hash", F.col("duration_minutes").alias("bought"), "_ack"), "id").select(
        "id", "gateway_hash", "bought", F.greatest("_start", "_ack").alias("_from"), "_end", "_ack").filter(
        F.col("_ack").isNotNull() & (F.col("_end").isNull() | (F.col("_from") < F.col("_end"))))
    metered = metered.checkpoint()
    beats = heartbeats.select("gateway_hash", "event_ts", "seq")
    bounds = metered.filter(F.col("_from.seq") >= 0).select("id", "gateway_hash", "_from.event_ts", "_from.seq", F.lit(-1).alias("sign"))
    bounds = bounds.unionByName(metered.filter(F.col("_end").isNotNull()).select(
        "id", "gateway_hash", "_end.event_ts", "_end.seq", F.lit(1).alias("sign")))
    counted = count_before(bounds, beats, "gateway_hash").select("id", (F.col("sign") * F.col("n_before")).alias("n"))
    # What is still open ends with the log: all of the gateway's heartbeats, taken from one total.
    totals = beats.groupBy("gateway_hash").agg(F.count(F.lit(1)).alias("n"))
    counted = counted.unionByName(metered.filter(F.col("_end").isNull()).join(totals, "gateway_hash").select("id", "n"))
    charged = counted.groupBy("id").agg(F.sum("n").alias("_beats"))
    ledger = ledger.join(charged, "id", "left").withColumn(
        "duration_minutes",
        F.when(F.col("_beats").isNotNull() & (F.col("duration_minutes") > 0),
               F.greatest(F.lit(0).cast("bigint"), F.col("duration_minutes") - F.lit(step) * F.col("_beats")))
        .otherwise(F.col("duration_minutes")))
    return _cast_like(ledger, PAYMENTS), outcomes, acked, metered


RECONCILED = ["checkout_id", "phone", "amount", "status", "mac_address", "duration_minutes", "processed",
              "gateway_hash", "rhid", "created_at"]


def ledger_reconciliation(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Every stored or rebuilt payment whose counterpart differs, keyed by ``checkout_id``.

    Generated ids, those of sessions included, differ between the two tables and do not count, so rows pair up by the provider's checkout id
    (a stored checkout id held by several rows pairs each of them with the rebuilt row).
    ``side`` is 'both', 'stored_only' or 'rebuilt_only'; ``differences`` names the columns whose
    values differ (NULL-safe) for rows present on both sides.
    """
    s = stored.select(F.col("id").alias("stored_id"), "checkout_id", *[F.col(c).alias(f"s_{c}") for c in RECONCILED[1:]],
                      F.lit(True).alias("_s"))
    r = rebuilt.select(F.col("id").alias("rebuilt_id"), "checkout_id", *[F.col(c).alias(f"r_{c}") for c in RECONCILED[1:]],
                       F.lit(True).alias("_r"))
    j = s.join(r, s.checkout_id.eqNullSafe(r.checkout_id) & s.checkout_id.isNotNull(), "full").select(
        F.coalesce(s.checkout_id, r.checkout_id).alias("checkout_id"), *[c for c in s.columns if c != "checkout_id"],
        *[c for c in r.columns if c != "checkout_id"])
    diffs = F.filter(F.array(*[F.when(~F.col(f"s_{c}").eqNullSafe(F.col(f"r_{c}")), F.lit(c)) for c in RECONCILED[1:]]),
                     lambda x: x.isNotNull())
    side = F.when(F.col("_s") & F.col("_r"), F.lit("both")).when(F.col("_s"), F.lit("stored_only")).otherwise(F.lit("rebuilt_only"))
    out = j.select("checkout_id", "stored_id", "rebuilt_id", side.alias("side"), diffs.alias("differences"),
                   *[F.col(f"s_{c}") for c in ("status", "duration_minutes", "processed", "rhid")],
                   *[F.col(f"r_{c}") for c in ("status", "duration_minutes", "processed", "rhid")])
    return out.filter((F.col("side") != "both") | (F.size("differences") > 0))
