"""Ingestion of the whole sample logs (sf0.01 and the odd-rows copy) against brute-force Python."""

import json
import os
import re

import pytest

from hotspot_analytics.sources import ingest
from hotspot_analytics.sources.tables import scan_table
from tests.test_ingest import js_like_decode

JS_SPACE = "\t\n\x0b\f\r                  　﻿"


def phone_rule(p):
    if p is None:
        return None
    p = "".join(ch for ch in p if ch not in JS_SPACE).replace("+", "", 1)
    if p.startswith("0"):
        return "254" + p[1:]
    if len(p) == 9 and p[0] in "71":
        return "254" + p
    return p


def folders(spark_folder, odd):
    return [spark_folder] + ([odd] if odd and os.path.exists(os.path.join(odd, "handshakes.parquet")) else [])


@pytest.fixture(scope="module")
def all_folders(folder):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    return folders(folder, odd)


def test_handshakes_whole_table(spark, all_folders):
    for f in all_folders:
        raw = {r.seq: r.fas for r in scan_table(spark, f, "handshakes").collect()}
        got = {r.seq: r for r in ingest.ingest_handshakes(scan_table(spark, f, "handshakes")).collect()}
        assert set(raw) == set(got)
        for seq, fas in raw.items():
            want = js_like_decode(fas)
            row = got[seq]
            if want is None:
                assert row.reject_reason == "bad_base64", (seq, fas)
            elif want.get("clientmac", "") == "":
                assert row.reject_reason == "no_mac", seq
            else:
                assert (row.mac_address, row.token, row.gateway_hash, row.client_ip) == (
                    want["clientmac"], want.get("hid", ""), want.get("gatewayname", ""), want.get("clientip", "")), seq


def test_purchases_whole_table(spark, all_folders):
    for f in all_folders:
        raw = {r.seq: r for r in scan_table(spark, f, "purchases").collect()}
        got = {r.seq: r for r in ingest.ingest_purchases(scan_table(spark, f, "purchases")).collect()}
        for seq, r in raw.items():
            row = got[seq]
            assert row.phone == phone_rule(r.phone), (seq, r.phone)
            try:
                resp = json.loads(r.response) if r.response is not None else None
            except ValueError:
                resp = None
            code = resp.get("ResponseCode") if isinstance(resp, dict) else None
            assert row.accepted == (code == "0"), seq
            pkg = (r.pkg or "").strip(" ")
            assert row.package_id == (int(pkg) if re.fullmatch(r"[+-]?\d+", pkg) else None), seq
            assert row.reject_reason == ("no_phone" if r.phone is None else None)


def test_acks_whole_table(spark, all_folders):
    for f in all_folders:
        raw = {r.seq: r.payload for r in scan_table(spark, f, "acks").collect()}
        want = set()
        for seq, p in raw.items():
            if p.startswith("*") and len(p) > 1:
                body = p.replace("*", "").strip(JS_SPACE)
                for tok in re.split("[" + re.escape(JS_SPACE) + "]+", body):
                    if tok:
                        want.add((seq, tok))
        got = [(r.seq, r.rhid) for r in ingest.ingest_acks(scan_table(spark, f, "acks")).collect()]
        assert len(got) == len(set(got)) and set(got) == want
