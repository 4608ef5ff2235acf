"""How often logs are read to put messages in order, and what becomes of null keys and times; all rows are made up for the test."""

import datetime as dt

from hotspot_analytics.operators.asof import attach_latest_before
from hotspot_analytics.operators.ledger import count_before

DAY = lambda number, hour=0: dt.datetime(2025, 3, number, hour)
EVENTS = [(1, "a", DAY(1)), (2, "a", None), (3, None, DAY(1)), (4, "a", DAY(2)), (5, "a", DAY(2, 5)), (6, "b", DAY(4))]
POINTS = [(10, "a", DAY(1)), (11, "a", DAY(2, 3)), (12, "a", DAY(9)), (13, "a", DAY(9)), (14, None, DAY(3)), (15, "a", None), (16, "b", DAY(1)),
          (17, "c", DAY(3))]
SCHEMA = "seq bigint, k string, event_ts timestamp"


def relations(df) -> int:
    return df._jdf.queryExecution().optimizedPlan().toString().count("Relation [")


def test_running_counts_read_the_events_twice(spark, tmp_path):
    spark.createDataFrame(EVENTS, SCHEMA).write.parquet(f"{tmp_path}/events")
    found = count_before(spark.createDataFrame(POINTS, SCHEMA), spark.read.parquet(f"{tmp_path}/events"), "k")
    assert {r.seq: r.n_before for r in found.collect()} == {10: 1, 11: 2, 12: 3, 13: 3, 14: 0, 15: 1, 16: 0, 17: 0}
    assert relations(found) == 2


def test_the_latest_sighting_reads_the_sightings_twice(spark, tmp_path):
    spark.createDataFrame(EVENTS, SCHEMA).write.parquet(f"{tmp_path}/seen")
    found = attach_latest_before(spark.createDataFrame(POINTS, SCHEMA), spark.read.parquet(f"{tmp_path}/seen"), [], key="k")
    assert {r.seq: r.match and r.match.seq for r in found.collect()} == {
        10: 1, 11: 4, 12: 5, 13: 5, 14: None, 15: 2, 16: None, 17: None}
    assert relations(found) == 2
