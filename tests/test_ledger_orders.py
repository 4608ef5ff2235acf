"""The rebuilt ledger against a replay of the messages one by one, on small logs made up for the test."""

import datetime as dt
import hashlib
import random

from hotspot_analytics.functions import jsonx
from hotspot_analytics.operators.ledger import rebuild_ledger
from pyspark.sql import functions as F

START = dt.datetime(2025, 1, 1)
KEY = "k"


def token(hid):
    return hashlib.sha256(f"{hid}{KEY}\n".encode()).hexdigest()


def replay(messages, snapshot):
    rows = {checkout: dict(row) for checkout, row in snapshot.items()}
    for kind, value in messages:
        if kind == "buy":
            rows.setdefault(value, {"status": "PENDING", "processed": 0, "minutes": 60, "rhid": None})
        elif kind in ("good", "bad") and value in rows:
            rows[value]["status"] = "PAID" if kind == "good" else "FAILED"
            if kind == "good":
                rows[value]["rhid"] = token("hid-" + value)
        for row in rows.values():
            if kind == "ack" and row["rhid"] == token("hid-" + value) and row["status"] == "PAID":
                row["processed"] = 1
            if kind == "beat" and row["status"] == "PAID" and row["processed"] == 1 and row["minutes"] > 0:
                row["minutes"] = max(0, row["minutes"] - 2)
    return {c: (r["status"], r["processed"], r["minutes"]) for c, r in rows.items()}


def rebuild(spark, messages, snapshot, watch=lambda callbacks: callbacks):
    names = sorted({v for _, v in messages if v} | set(snapshot))
    at = lambda i: START + dt.timedelta(minutes=i)
    table = lambda rows, schema: spark.createDataFrame(rows, schema)
    log = list(enumerate(messages, 100))
    sightings = table([(i, at(i), n, "hid-" + n, "g", None) for i, n in enumerate(names)],
                      "seq long, event_ts timestamp, mac_address string, token string, gateway_hash string, reject_reason string")
    purchases = table([(i, at(i), "254700000001", v, 1, v, True, None) for i, (k, v) in log if k == "buy"],
                      "seq long, event_ts timestamp, phone string, mac_address string, package_id long, checkout_id string, "
                      "accepted boolean, reject_reason string")
    callbacks = table([(i, at(i), v, k == "good", None) for i, (k, v) in log if k in ("good", "bad")],
                      "seq long, event_ts timestamp, checkout_id string, success boolean, reject_reason string")
    acks = table([(i, at(i), token("hid-" + v)) for i, (k, v) in log if k == "ack"], "seq long, event_ts timestamp, rhid string")
    beats = table([(i, at(i), "g", None) for i, (k, _) in log if k == "beat"],
                  "seq long, event_ts timestamp, gateway_hash string, reject_reason string")
    packages = table([(1, 1.0)], "id long, duration_hours double").withColumn("amount", F.lit(10).cast("decimal(18,2)"))
    before = table([(i, c, r["status"], c, r["minutes"], r["processed"], "g", r["rhid"]) for i, (c, r) in enumerate(snapshot.items())],
                   "id long, checkout_id string, status string, mac_address string, duration_minutes long, processed int, "
                   "gateway_hash string, rhid string")
    before = before.selectExpr("*", "'254700000001' phone", "cast(10 as decimal(18,2)) amount", "0L session_id",
                               "timestamp'2024-12-31' created_at")
    out = rebuild_ledger(packages, sightings, purchases, watch(callbacks), acks, beats, KEY, "2025-02-01 00:00:00",
                         before if snapshot else None)
    return {r.checkout_id: (r.status, r.processed, r.duration_minutes) for r in out.collect()}


def test_repeated_success_keeps_acknowledgement_and_metering(spark):
    messages = [("buy", "a"), ("good", "a"), ("ack", "a"), ("beat", None), ("good", "a"), ("beat", None),
                ("buy", "b"), ("good", "b"), ("ack", "b"), ("bad", "b"), ("beat", None), ("good", "b"), ("beat", None)]
    assert rebuild(spark, messages, {}) == replay(messages, {}) == {"a": ("PAID", 1, 52), "b": ("PAID", 1, 58)}


def test_callbacks_are_read_once(spark):
    reads = spark.sparkContext.accumulator(0)

    def watched(success):
        reads.add(1)
        return success

    messages = [("buy", "a"), ("good", "a"), ("ack", "a"), ("bad", "a"), ("good", "a"), ("beat", None)]
    watch = lambda callbacks: callbacks.withColumn("success", F.udf(watched, "boolean")("success"))
    assert rebuild(spark, messages, {}, watch) == replay(messages, {})
    assert reads.value == 3


def test_random_orders_and_a_starting_snapshot(spark):
    pick = random.Random(11)
    for start in (False, True):
        snapshot = {f"s{i}": {"status": s, "processed": p, "minutes": 30, "rhid": token(f"hid-s{i}") if s == "PAID" else None}
                    for i, (s, p) in enumerate((("PAID", 1), ("PAID", 0), ("PENDING", 0), ("FAILED", 1)))} if start else {}
        names = [f"c{i}" for i in range(12)] + list(snapshot)
        messages = [("buy", n) for n in names if n[0] == "c"]
        messages += [(k, None if k == "beat" else pick.choice(names)) for k in pick.choices(("good", "bad", "ack", "beat"), k=150)]
        assert rebuild(spark, messages, snapshot) == replay(messages, snapshot)


def test_only_whole_json_texts_are_read(spark):
    texts = ['{"a":1}', ' {"a":[1]} ', '"x"', "null", '{"a":1} x', '{"a":1}{"b":2}', '{"a":1},{"b":2}', '{"a":1}}', "1],[2",
             '1},{"v":2', '1,"w":2', "", "{", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, t string").withColumn("ok", jsonx.parse(F.col("t")).isNotNull())
    assert [r.ok for r in rows.orderBy("i").collect()] == [True] * 4 + [False] * 10
