"""File round trips and report laws."""

from pyspark.sql import functions as F

from hotspot_analytics.operators import activity
from hotspot_analytics.plans import jobs
from hotspot_analytics.sources import ingest, sinks


def test_feed_round_trip(spark, folder, tmp_path):
    lines = jobs.export_auth_feed(spark, folder, str(tmp_path / "feeds"))
    back = ingest.ingest_auth_feed(sinks.read_feeds_as_log(spark, str(tmp_path / "feeds")), dedupe=False)
    grants = lines.filter(F.col("line") != "*")
    usable = grants.filter(~F.lower(F.element_at(F.split("line", " "), 8)).isin("", "n/a"))
    assert back.count() == usable.count()
    assert lines.filter(F.col("line") == "*").groupBy("gateway_hash").count().filter("count > 1").count() == 0


def test_csv_round_trip(spark, folder, tmp_path):
    out = jobs.export_activity_csv(spark, folder, str(tmp_path / "csv"))
    ordered = jobs.ordered_activity(spark, folder)
    assert out.exceptAll(ordered).count() == 0 and ordered.exceptAll(out).count() == 0
    text = "".join(p.read_text() for p in sorted((tmp_path / "csv").glob("part-*")))
    assert text.splitlines()[0] == ",".join(activity.ACTIVITY_COLUMNS)


def test_pages_concatenate_to_ordered_list(spark, folder):
    ordered = jobs.ordered_activity(spark, folder).orderBy("position").limit(23).collect()
    act = jobs.session_activity(spark, folder)
    pages = []
    for page in range(1, 6):
        pages += activity.activity_page(act, page, 5).orderBy("position").collect()
    assert [r.payment_id for r in pages[:23]] == [r.payment_id for r in ordered]
    assert [r.position for r in ordered] == list(range(1, 24))


def test_cumulative_last_point_is_series_sum(spark, folder):
    cum = {(r.period, r.time): r for r in jobs.cumulative_revenue(spark, folder).collect()}
    monthly = jobs.monthly_revenue(spark, folder).agg(F.sum("current_sub"), F.sum("prev_sub")).first()
    last = max(t for p, t in cum if p == "monthly")
    assert cum[("monthly", last)].total == monthly[0] and cum[("monthly", last)].prev_total == monthly[1]


def test_gateway_summary_sums_to_fleet(spark, folder):
    per = jobs.gateway_revenue_summary(spark, folder).agg(*[F.sum(c).alias(c) for c in
                                                            ["daily", "weekly", "monthly", "prev_monthly"]]).first()
    fleet = jobs.revenue_summary(spark, folder).first()
    assert [per.daily, per.weekly, per.monthly, per.prev_monthly] == [fleet.daily, fleet.weekly, fleet.monthly, fleet.prev_monthly]


def test_approx_counts_within_bounds(spark, folder):
    exact = {r.gateway_hash: r.active_devices for r in jobs.gateway_active_devices(spark, folder).collect()}
    approx = {r.gateway_hash: r.active_devices for r in jobs.approx_gateway_active_devices(spark, folder).collect()}
    assert set(exact) == set(approx)
    for g, n in exact.items():
        assert abs(approx[g] - n) <= (2 if n < 40 else 0.05 * n)


def test_batch_plans_have_no_python_udf(spark, folder):
    for name in ["cumulative_revenue", "ingest_handshakes", "ingest_purchases", "recovery_auth_queue",
                 "attach_session_as_of", "gateway_daily_revenue", "match_callbacks"]:
        plan = getattr(jobs, name)(spark, folder)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_scan_prunes_columns_and_pushes_time_filter(spark, folder):
    plan = jobs.revenue_summary(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(created_at,2025-01-29" in plan
    assert "ReadSchema: struct<amount:decimal(18,2),status:string,created_at:timestamp" in plan
