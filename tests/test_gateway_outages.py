"""Silent gateways: odd heartbeats, and how often the messages are shuffled."""

import datetime as dt

from hotspot_analytics.operators import gateways
from hotspot_analytics.plans import jobs


def test_nulls_repeats_and_rejects_keep_their_part_in_the_log(spark):
    at = lambda hour, minute=0, second=0: dt.datetime(2025, 3, 1, hour, minute, second)
    # Made up for the test.
    beats = [("a", at(0), None), ("a", at(0, 30), None), ("a", at(3), None), ("a", at(3), None), ("b", at(0, 10), None),
             ("c", None, None), (None, at(4, 0, 30), None), ("a", at(9), "no_gateway")]
    schema = "gateway_hash string, event_ts timestamp, reject_reason string"
    found = gateways.gateway_outages(spark.createDataFrame(beats, schema)).collect()
    assert sorted(map(tuple, found)) == [("a", at(0, 30), at(3), 150), ("a", at(3), None, 60), ("b", at(0, 10), None, 230)]
    assert gateways.gateway_outages(spark.createDataFrame([], schema)).isEmpty()


def test_the_end_of_the_log_shares_the_shuffled_messages(spark, folder):
    report = jobs.gateway_outages(spark, folder)
    assert report.collect()
    plan = report._jdf.queryExecution()
    assert plan.optimizedPlan().toString().count("Aggregate [gateway_hash") == 1
    assert "ReusedExchange [seq" in plan.executedPlan().toString()
