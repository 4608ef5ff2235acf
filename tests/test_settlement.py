"""Callback matching, token issuing and settlement against a brute-force pandas version."""

import hashlib

import pandas as pd

from hotspot_analytics.operators import maintenance
from hotspot_analytics.sources import ingest
from hotspot_analytics.sources.tables import scan_table
from tests.test_ingest_tables import JS_SPACE

KEY = "test-key"


def H(token):
    if token is None or token == "":
        return None
    return hashlib.sha256((token.strip(JS_SPACE) + KEY + "\n").encode()).hexdigest()


def test_match_and_settle(spark, folder):
    payments = scan_table(spark, folder, "payments")
    sessions = scan_table(spark, folder, "client_sessions")
    callbacks = ingest.ingest_callbacks(scan_table(spark, folder, "callbacks"))
    matched = maintenance.match_callbacks(callbacks, payments, sessions)

    pay = payments.toPandas()
    sess = sessions.toPandas().set_index("mac_address")
    cbs = callbacks.toPandas()
    cbs = cbs[cbs.reject_reason.isna()].sort_values(["event_ts", "seq"])
    first = pay.dropna(subset=["checkout_id"]).sort_values("id").groupby("checkout_id").head(1).set_index("checkout_id")
    want = {}
    for r in cbs.itertuples():
        if r.checkout_id is None or r.checkout_id not in first.index:
            want[r.seq] = ("UNKNOWN_CHECKOUT", None, None)
        elif not r.success:
            want[r.seq] = ("FAILED", None, None)
        else:
            mac = first.loc[r.checkout_id].mac_address
            if mac is not None and mac in sess.index:
                want[r.seq] = ("PAID", int(sess.loc[mac].id), sess.loc[mac].token)
            else:
                want[r.seq] = ("NO_SESSION", None, None)
    got = {r.seq: (r.outcome, r.session_id, r.token) for r in matched.collect()}
    assert got == want

    settled = {r.id: r for r in maintenance.settle_payments(payments, matched, KEY).collect()}
    m = pd.DataFrame([(s, *v) for s, v in want.items()], columns=["seq", "outcome", "sid", "token"]).merge(
        cbs[["seq", "event_ts", "checkout_id"]], on="seq").sort_values(["event_ts", "seq"])
    m = m[m.outcome.isin(["PAID", "FAILED"])]
    for p in pay.itertuples():
        rows = m[m.checkout_id == p.checkout_id] if p.checkout_id is not None else m.iloc[0:0]
        s = settled[p.id]
        if len(rows) == 0:
            assert (s.status, s.session_id, s.rhid) == (p.status, None if pd.isna(p.session_id) else p.session_id,
                                                       None if pd.isna(p.rhid) else p.rhid)
            continue
        assert s.status == rows.iloc[-1].outcome
        paid = rows[rows.outcome == "PAID"]
        if len(paid):
            assert s.session_id == paid.iloc[-1].sid and s.rhid == H(paid.iloc[-1].token)

    tokens = {r.id: r.rhid for r in maintenance.issue_session_tokens(sessions, matched, KEY).collect()}
    paid_sessions = {v[1] for v in want.values() if v[0] == "PAID"}
    for r in sessions.collect():
        assert tokens[r.id] == (H(r.token) if r.id in paid_sessions else r.rhid)
