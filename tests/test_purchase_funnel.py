"""The purchase funnel against counts made with Python sets over the same ingested messages."""

from collections import defaultdict

from hotspot_analytics.plans import jobs


def test_funnel_counts_each_device_once_per_gateway_and_day(spark, folder):
    visits, steps = defaultdict(set), defaultdict(set)
    successes = {r.checkout_id for r in jobs.ingest_callbacks(spark, folder).collect() if r.success}
    for r in jobs.ingest_handshakes(spark, folder).collect():
        if r.reject_reason is None:
            visits[r.gateway_hash, r.event_ts.date()].add(r.mac_address.lower())
    for r in jobs.ingest_purchases(spark, folder).collect():
        reached = ["requested"] + ["accepted"] * r.accepted + ["paid"] * (r.accepted and r.checkout_id in successes)
        for step in reached:
            steps[step, r.event_ts.date()].add((r.mac_address or "").lower())
    want = {(gateway, day, len(devices), *(len(devices & steps[step, day]) for step in ("requested", "accepted", "paid")))
            for (gateway, day), devices in visits.items()}
    got = [tuple(r) for r in jobs.purchase_funnel(spark, folder).collect()]
    assert len(got) == len(want) and set(got) == want
    assert any(row[5] for row in got)
