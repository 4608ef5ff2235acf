"""Log ingestion against hand-built messages (all values are made up for the tests)."""

import base64
import datetime as dt
import re
import urllib.parse

import pytest

from pyspark.sql import functions as F

from hotspot_analytics import schemas
from hotspot_analytics.functions import jsonx
from hotspot_analytics.sources import ingest

TS = dt.datetime(2025, 3, 1, 12, 0, 0)


def log(spark, name, rows):
    return spark.createDataFrame([(i + 1, TS, *r) for i, r in enumerate(rows)], schemas.LOGS[name])


def js_like_decode(fas):
    """Brute-force reading of a handshake blob the way a browser worker reads it."""
    s = re.sub(r"[\t\n\f\r]", "", fas.replace(" ", "+").replace("-", "+").replace("_", "/"))
    if not re.fullmatch(r"(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}(?:==)?|[A-Za-z0-9+/]{3}=?)?", s):
        return None
    raw = base64.b64decode(s + "=" * (-len(s.rstrip("=")) % 4 if "=" not in s else 0))
    text = raw.decode("latin-1").replace(", ", "&")
    fields = {}
    for pair in text.split("&"):
        k, _, v = pair.partition("=")
        if k not in fields:
            fields[k] = urllib.parse.unquote_plus(v, encoding="utf-8", errors="replace")
    return fields


def blob(text, urlsafe=False):
    enc = base64.urlsafe_b64encode if urlsafe else base64.b64encode
    return enc(text.encode("utf-8")).decode()


HANDSHAKES = [
    blob("clientip=10.0.0.1, clientmac=AA:BB:CC:00:00:01, gatewayname=Caf%C3%A9%20One, hid=tok-1"),
    blob("clientmac=aa:bb:cc:00:00:02, hid=first, hid=second, gatewayname=100%"),
    blob("hid=tok-3, gatewayname=x+y"),                      # no MAC
    "not*base64!",                                            # corrupt
    blob("clientmac=m4, gatewayname=Café raw, hid="),        # raw UTF-8 bytes, empty token
    blob("clientmac=m5??>>, gatewayname=g~~~~", urlsafe=True),  # URL-safe alphabet
    blob("clientmac=m6, gatewayname=a b>>>").replace("+", " "),  # space-mangled
    blob("clientmac=m7, hid, gatewayname=g").rstrip("="),    # bare key, no padding
]


def test_handshakes_match_brute_force(spark):
    got = {r.seq: r for r in ingest.ingest_handshakes(log(spark, "handshakes", [(b,) for b in HANDSHAKES])).collect()}
    for i, fas in enumerate(HANDSHAKES, start=1):
        want = js_like_decode(fas)
        row = got[i]
        if want is None:
            assert row.reject_reason == "bad_base64"
            continue
        mac = want.get("clientmac", "")
        if mac == "":
            assert row.reject_reason == "no_mac" and row.mac_address is None
            continue
        assert row.reject_reason is None
        assert (row.mac_address, row.token, row.gateway_hash, row.client_ip) == (
            mac, want.get("hid", ""), want.get("gatewayname", ""), want.get("clientip", ""))
    assert got[1].gateway_hash == "Café One" and got[2].token == "first" and got[2].gateway_hash == "100%"
    assert got[5].gateway_hash == "CafÃ© raw"


def test_handshake_copies_give_one_row(spark):
    df = spark.createDataFrame([(7, TS, HANDSHAKES[0]), (7, TS, HANDSHAKES[0])], schemas.HANDSHAKES)
    assert ingest.ingest_handshakes(df).count() == 1


@pytest.mark.parametrize("raw,want", [
    ("0712345678", "254712345678"),
    ("712345678", "254712345678"),
    ("112345678", "254112345678"),
    ("+254 712 345 678", "254712345678"),
    ("+254 712 345﻿678", "254712345678"),
    ("07-12", "2547-12"),
    ("0", "254"),
    ("812345678", "812345678"),
    ("++254712", "+254712"),
])
def test_phone_rules(spark, raw, want):
    df = log(spark, "purchases", [(raw, "m", "1", '{"ResponseCode":"0","CheckoutRequestID":"c"}')])
    assert ingest.ingest_purchases(df).first().phone == want


def test_purchase_acceptance_is_strict(spark):
    rows = [("0712345678", "m", " 3 ", '{"ResponseCode":"0","CheckoutRequestID":"c1"}'),
            ("0712345678", "m", "x", '{"ResponseCode":0,"CheckoutRequestID":"c2"}'),
            (None, None, None, None),
            ("0712345678", "m", "", '{"ResponseCode":"0", "CheckoutRequestID": 12}'),
            ("0712345678", "m", "2", "{bad")]
    out = {r.seq: r for r in ingest.ingest_purchases(log(spark, "purchases", rows)).collect()}
    assert (out[1].accepted, out[1].checkout_id, out[1].package_id) == (True, "c1", 3)
    assert (out[2].accepted, out[2].package_id) == (False, None)
    assert out[3].reject_reason == "no_phone" and out[3].accepted is False
    assert out[4].checkout_id == "12" and out[4].package_id is None
    assert (out[5].accepted, out[5].checkout_id) == (False, None)


def test_callbacks_result_code_rule(spark):
    bodies = ['{"Body":{"stkCallback":{"CheckoutRequestID":"a","ResultCode":0}}}',
              '{"Body":{"stkCallback":{"CheckoutRequestID":"b","ResultCode":"0"}}}',
              '{"Body":{"stkCallback":{"CheckoutRequestID":"c"}}}',
              '{"Body":{"stkCallback":{"CheckoutRequestID":"d","ResultCode":1032}}}',
              '{"Body":{"stkCallback":{"CheckoutRequestID":"e","ResultCode":0',
              '{"Body":{}}']
    out = {r.seq: r for r in ingest.ingest_callbacks(log(spark, "callbacks", [(b,) for b in bodies])).collect()}
    assert [out[i].success for i in range(1, 5)] == [True, False, False, False]
    assert out[5].reject_reason == "bad_json" and out[6].reject_reason == "bad_json"
    assert out[1].checkout_id == "a"


def test_each_message_is_parsed_once(spark):
    for name, column, read in (("callbacks", "body", ingest.ingest_callbacks), ("heartbeats", "body", ingest.ingest_heartbeats),
                               ("purchases", "response", ingest.ingest_purchases)):
        messages = spark.createDataFrame([], schemas.LOGS[name])
        parses = lambda df: df._jdf.queryExecution().optimizedPlan().toString().count("parseJson")
        messages = messages.union(spark.range(1).select(*[F.lit("{}").cast(f.dataType).alias(f.name) if f.name == column
                                                          else F.lit(None).cast(f.dataType).alias(f.name) for f in messages.schema]))
        assert parses(read(messages.repartition(2))) == parses(messages.repartition(2).select(jsonx.parse(F.col(column)))) > 0


@pytest.mark.parametrize("size", range(9))
def test_base64_padding(spark, size):
    texts = ["A" * size + "=" * padding for padding in range(5)]
    want = [js_like_decode(text) is not None for text in texts]
    out = ingest.ingest_handshakes(log(spark, "handshakes", [(text,) for text in texts])).orderBy("seq").collect()
    assert [r.reject_reason != "bad_base64" for r in out] == want


def test_ack_payloads(spark):
    payloads = ["*  aa bb", "*aa*bb", "*", "aa", "* cc cc\r\n", "", "* dd　ee"]
    got = sorted((r.seq, r.rhid) for r in ingest.ingest_acks(log(spark, "acks", [(p,) for p in payloads])).collect())
    assert got == [(1, "aa"), (1, "bb"), (2, "aabb"), (5, "cc"), (7, "dd"), (7, "ee")]


def test_heartbeats(spark):
    bodies = ['{"gateway_hash": "Gw One "}', '{"gateway_hash": ""}', '{"gateway_hash": null}', '{}',
              '{"gateway_hash": 5}', '{"gateway_hash": "x"', '["gateway_hash"]', '{"gateway_hash":"Caf\\u00e9"}']
    out = {r.seq: r for r in ingest.ingest_heartbeats(log(spark, "heartbeats", [(b,) for b in bodies])).collect()}
    assert out[1].gateway_hash == "Gw One " and out[1].reject_reason is None
    assert [out[i].reject_reason for i in (2, 3, 4, 5)] == ["no_gateway"] * 4
    assert out[6].reject_reason == "bad_json" and out[7].reject_reason == "bad_json"
    assert out[8].gateway_hash == "Café"


def test_admin_actions_typing(spark):
    bodies = ['{"action":"updateProcessed","paymentId":"12","processed":"0"}',
              '{"action":"updateProcessed","paymentId":12,"processed":0}',
              '{"action":"updateProcessed","paymentId":12}',
              '{"action":"updateStatus","mac":"AA","status":"AUTHENTICATED"}',
              '{"action":"addPackage","name":"Day","amount":"50","duration":24,"upload":"","download":"x"}',
              '{"action":"dropTable"}', "{oops"]
    out = {r.seq: r for r in ingest.ingest_admin_actions(log(spark, "admin_actions", [(b,) for b in bodies])).collect()}
    assert (out[1].payment_id, out[1].processed) == (12, 1)
    assert (out[2].processed, out[3].processed) == (0, 0)
    assert (out[4].mac, out[4].status, out[4].processed) == ("AA", "AUTHENTICATED", None)
    assert (str(out[5].amount), str(out[5].duration_hours), out[5].upload_rate, out[5].download_rate) == ("50.00", "24.00", None, None)
    assert out[6].reject_reason == "unknown_action" and out[7].reject_reason == "bad_json"


def test_package_change_validation(spark):
    bodies = ['{"action":"addPackage","name":"Day","amount":"0","duration":"1","upload":"","download":null}',
              '{"action":"editPackage","id":3,"name":"","amount":10,"duration":1}',
              '{"action":"addPackage","name":"X","amount":"ten","duration":1}',
              '{"action":"updateStatus","mac":"a"}']
    out = {r.seq: r for r in ingest.validate_package_changes(log(spark, "admin_actions", [(b,) for b in bodies])).collect()}
    assert set(out) == {1, 2, 3}
    assert (out[1].change, out[1].reject_reason, out[1].upload_rate, out[1].download_rate) == ("add", None, 0, 0)
    assert (out[2].change, out[2].reject_reason, out[2].package_id) == ("edit", "missing_field", 3)
    assert out[3].reject_reason == "bad_number"


def test_auth_feed_lines(spark):
    rows = [("g", "* r1 60 1024 2048 0 0 AA:BB\r"), ("g", "*"), ("g", "* r2 10 1 2 0 0 N/A"),
            ("g", "* r3 x 1 2 0 0 null"), ("g", "<html>"), ("g", ""), ("g", "* r4 5")]
    out = {r.seq: r for r in ingest.ingest_auth_feed(log(spark, "auth_feed", rows)).collect()}
    assert set(out) == {1, 4}
    assert (out[1].rhid, out[1].minutes, out[1].upload_rate, out[1].download_rate, out[1].mac_address) == (
        "r1", 60, 1024, 2048, "aa:bb")
    assert (out[4].minutes, out[4].mac_address) == (None, "null")


def test_token_hash_example(spark):
    from pyspark.sql import functions as F

    from hotspot_analytics.functions.tokens import rhid_for

    df = spark.createDataFrame([("tok-1",), ("",), (" tok-1\n",)], "token string")
    got = [r[0] for r in df.select(rhid_for(F.col("token"), "test-key")).collect()]
    assert got == ["e499c738180cea55173c2226bd5583fef55c456a418a7889c514e39d5c387f13", None, got[0]]
