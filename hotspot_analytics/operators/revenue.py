"""Revenue reports of the admin dashboard.

"Paid" means ``upper(status) = 'PAID'`` in ASCII, so 'paid' and 'Paid' count.  Days are UTC
dates; ``as_of`` bounds every report from above and rows created after it are ignored.  All
dashboard series come from one aggregate of paid rows per (day offset, hour): at most 61 x 24
rows however large ``payments`` is, so the dense series, spines and running sums work on a
handful of rows after a single pass with map-side partial aggregation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hotspot_analytics.functions.text import ascii_upper
from hotspot_analytics.functions.timeutil import (
    day_index, epoch_day, hour_of_day, midnight, parse_instant,
)
from hotspot_analytics.schemas import MONEY_SUM

LOOKBACK_DAYS = 60


def _zero():
    return F.lit(0).cast(MONEY_SUM)

# (current first day offset, current last, previous first, previous last), offsets back from D.
SUMMARY_PERIODS = {
    "daily": (0, 0, 1, 1),
    "weekly": (0, 7, 8, 14),
    "monthly": (0, 30, 31, 60),
}


def is_paid(status: Column) -> Column:
    return ascii_upper(status) == "PAID"


def _bounds(as_of, lookback_days: int):
    as_of_ts = parse_instant(as_of)
    day = as_of_ts.date()
    start = midnight(day - dt.timedelta(days=lookback_days))
    return as_of_ts, day, start


def paid_payments(payments: DataFrame, as_of, since=None) -> DataFrame:
    """Paid rows created from midnight of ``since`` (default: D - 60 days) up to ``as_of``."""
    as_of_ts, day, start = _bounds(as_of, LOOKBACK_DAYS)
    if since is not None:
        start = midnight(parse_instant(since).date())
    return payments.filter(
        (F.col("created_at") >= F.lit(start)) & (F.col("created_at") <= F.lit(as_of_ts)) & is_paid(F.col("status"))
    )


def paid_by_age_hour(payments: DataFrame, as_of, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """(age, hour, amount, minutes): paid sums per day offset back from D and UTC hour."""
    as_of_ts, day, start = _bounds(as_of, lookback_days)
    age = F.lit(epoch_day(day)) - day_index(F.col("created_at"))
    return (
        payments.filter((F.col("created_at") >= F.lit(start)) & (F.col("created_at") <= F.lit(as_of_ts)))
        .filter(is_paid(F.col("status")))
        .groupBy(age.alias("age"), hour_of_day(F.col("created_at")).alias("hour"))
        .agg(F.sum("amount").alias("amount"), F.sum("duration_minutes").alias("minutes"))
    )


def _conditional_sums(ages: DataFrame, group: list[str] | None = None) -> DataFrame:
    sums = []
    for period, (c0, c1, p0, p1) in SUMMARY_PERIODS.items():
        cur = "daily" if period == "daily" else period
        sums.append(F.coalesce(F.sum(F.when(F.col("age").between(c0, c1), F.col("amount"))), _zero()).cast(MONEY_SUM).alias(cur))
        sums.append(F.coalesce(F.sum(F.when(F.col("age").between(p0, p1), F.col("amount"))), _zero()).cast(MONEY_SUM).alias(f"prev_{period}"))
    order = ["daily", "prev_daily", "weekly", "prev_weekly", "monthly", "prev_monthly"]
    grouped = ages.groupBy(*group).agg(*sums) if group else ages.agg(*sums)
    return grouped.select(*(group or []), *order)


def revenue_summary(payments: DataFrame, as_of) -> DataFrame:
    """One row: daily, prev_daily, weekly, prev_weekly, monthly, prev_monthly (0 when empty)."""
    return _conditional_sums(paid_by_age_hour(payments, as_of))


def summary_from_ages(ages: DataFrame) -> DataFrame:
    return _conditional_sums(ages)


def revenue_change(payments: DataFrame, as_of, summary: DataFrame | None = None) -> DataFrame:
    """Per period: current, previous, trend ('up', 'down' or 'New') and percent change."""
    summary = summary if summary is not None else revenue_summary(payments, as_of)
    stacked = summary.select(F.explode(F.array(*[
        F.struct(F.lit(p).alias("period"), F.col(p).alias("current"), F.col(f"prev_{p}").alias("previous"))
        for p in SUMMARY_PERIODS
    ])).alias("r")).select("r.*")
    cur, prev = F.col("current"), F.col("previous")
    pct = F.round(F.abs(cur - prev) / prev * 100, 1).cast("double")
    return stacked.select(
        "period", "current", "previous",
        F.when(prev == 0, F.lit("New")).when(cur >= prev, F.lit("up")).otherwise(F.lit("down")).alias("trend"),
        F.when(prev != 0, pct).alias("pct_change"),
    )


def _spine(spark, n: int, name: str) -> DataFrame:
    return spark.range(n).select(F.col("id").cast("int").alias(name))


def hourly_series(ages: DataFrame) -> DataFrame:
    """(hour, current_sub, prev_sub, total_mins) for D and D - 1 from the age/hour aggregate."""
    by_hour = ages.filter(F.col("age") <= 1).groupBy("hour").agg(
        F.sum(F.when(F.col("age") == 0, F.col("amount"))).alias("current_sub"),
        F.sum(F.when(F.col("age") == 1, F.col("amount"))).alias("prev_sub"),
        F.sum(F.when(F.col("age") == 0, F.col("minutes"))).alias("total_mins"),
    )
    return _spine(ages.sparkSession, 24, "hour").join(by_hour, "hour", "left").select(
        "hour",
        F.coalesce("current_sub", _zero()).cast(MONEY_SUM).alias("current_sub"),
        F.coalesce("prev_sub", _zero()).cast(MONEY_SUM).alias("prev_sub"),
        F.coalesce("total_mins", F.lit(0)).cast("bigint").alias("total_mins"),
    )


def _hour_label(hour: Column) -> Column:
    return F.format_string("%02d:00", hour)


def hourly_revenue(payments: DataFrame, as_of) -> DataFrame:
    """24 rows: paid amounts per hour of D (current_sub) and of D - 1 (prev_sub)."""
    return hourly_series(paid_by_age_hour(payments, as_of, 1)).select(
        _hour_label(F.col("hour")).alias("time"), "current_sub", "prev_sub")


def hourly_minutes(payments: DataFrame, as_of) -> DataFrame:
    """24 rows: remaining minutes of D's paid purchases per purchase hour."""
    return hourly_series(paid_by_age_hour(payments, as_of, 0)).select(
        _hour_label(F.col("hour")).alias("time"), "total_mins")


def daily_series(ages: DataFrame, as_of, days: int) -> DataFrame:
    """``days`` rows (day, current_sub, prev_sub): D-days+1..D, each against ``days`` earlier."""
    d = parse_instant(as_of).date()
    by_slot = ages.filter(F.col("age") < 2 * days).groupBy((F.col("age") % days).alias("slot")).agg(
        F.sum(F.when(F.col("age") < days, F.col("amount"))).alias("current_sub"),
        F.sum(F.when(F.col("age") >= days, F.col("amount"))).alias("prev_sub"),
    )
    return _spine(ages.sparkSession, days, "slot").join(by_slot, "slot", "left").select(
        F.date_sub(F.lit(d), F.col("slot")).alias("day"),
        F.coalesce("current_sub", _zero()).cast(MONEY_SUM).alias("current_sub"),
        F.coalesce("prev_sub", _zero()).cast(MONEY_SUM).alias("prev_sub"),
    )


def weekly_revenue(payments: DataFrame, as_of) -> DataFrame:
    return daily_series(paid_by_age_hour(payments, as_of, 13), as_of, 7)


def monthly_revenue(payments: DataFrame, as_of) -> DataFrame:
    return daily_series(paid_by_age_hour(payments, as_of, 59), as_of, 30)


#: The points of the three charts in one row of numbers: 24 hours, 7 days and 30 days.
CHARTS = {"daily": (0, 24), "weekly": (24, 7), "monthly": (31, 30)}


def cumulative_from_ages(ages: DataFrame, as_of) -> DataFrame:
    """All three charts from one pass over ``ages``: each of its rows goes to the points it counts for."""
    d, age, hour = parse_instant(as_of).date(), F.col("age"), F.col("hour")
    points = [F.when(age < 2, F.struct(hour.alias("point"), (age == 0).alias("now")))]
    points += [F.when(age < 2 * n, F.struct((F.lit(first) + age % n).alias("point"), (age < n).alias("now")))
               for first, n in (CHARTS["weekly"], CHARTS["monthly"])]
    sums = ages.select("amount", F.explode(F.array_compact(F.array(*points))).alias("at")).groupBy(F.col("at.point").alias("point")).agg(
        F.sum(F.when(F.col("at.now"), F.col("amount"))).alias("current_sub"),
        F.sum(F.when(~F.col("at.now"), F.col("amount"))).alias("prev_sub"))
    point = F.col("point")
    period, time = F.lit("daily"), _hour_label(point)
    for name in ("weekly", "monthly"):
        first = CHARTS[name][0]
        period = F.when(point >= first, F.lit(name)).otherwise(period)
        time = F.when(point >= first, F.date_format(F.date_sub(F.lit(d), point - first), "yyyy-MM-dd")).otherwise(time)
    series = _spine(ages.sparkSession, sum(n for _, n in CHARTS.values()), "point").join(sums, "point", "left").select(
        period.alias("period"), time.alias("time"), "current_sub", "prev_sub")
    running = Window.partitionBy("period").orderBy("time").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return series.select("period", "time", *[F.coalesce(F.sum(c).over(running), _zero()).cast(MONEY_SUM).alias(total)
                                             for c, total in (("current_sub", "total"), ("prev_sub", "prev_total"))])


def cumulative_revenue(payments: DataFrame, as_of, period: str | None = None) -> DataFrame:
    """Running totals of the daily (24 h), weekly (7 d) and monthly (30 d) charts.

    ``period`` picks one series; the default returns all three (61 rows).  The running sums run
    over at most 30 aggregated points per series.
    """
    out = cumulative_from_ages(paid_by_age_hour(payments, as_of), as_of)
    return out.filter(F.col("period") == period) if period else out


def gateway_revenue_summary(payments: DataFrame, as_of) -> DataFrame:
    """The six summary sums for every gateway with a paid row in D-60..as_of."""
    as_of_ts, day, start = _bounds(as_of, LOOKBACK_DAYS)
    ages = payments.filter(
        (F.col("created_at") >= F.lit(start)) & (F.col("created_at") <= F.lit(as_of_ts)) & is_paid(F.col("status"))
    ).select("gateway_hash", "amount", (F.lit(epoch_day(day)) - day_index(F.col("created_at"))).alias("age"))
    return _conditional_sums(ages, ["gateway_hash"])


def gateway_daily_revenue(payments: DataFrame) -> DataFrame:
    """Per (gateway_hash, UTC day) over all history: revenue, paid rows and distinct payers."""
    return (
        payments.filter(is_paid(F.col("status")))
        .groupBy("gateway_hash", F.date_from_unix_date(day_index(F.col("created_at"))).alias("day"))
        .agg(
            F.coalesce(F.sum("amount"), _zero()).cast(MONEY_SUM).alias("revenue"),
            F.count(F.lit(1)).alias("payments"),
            F.countDistinct("phone").alias("payers"),
        )
    )


def revenue_alerts(payments: DataFrame, as_of, since, tick_seconds: int = 30, reset_daily: bool = False) -> DataFrame:
    """Refresh ticks at which the day's revenue so far beat every figure seen since ``since``.

    Ticks are ``since + k * tick_seconds`` up to ``as_of``; a tick's figure is the sum of paid
    amounts created on the tick's UTC date no later than the tick.  The tick at ``since`` seeds
    the mark, which never resets at midnight unless ``reset_daily`` starts each day with 0.  Only ticks where a figure can change are
    materialised -- ticks that follow a payment, and each midnight -- so the window over ticks
    is bounded by the length of the period, not by the number of payments.
    """
    as_of_ts = parse_instant(as_of)
    since_ts = parse_instant(since)
    spark = payments.sparkSession
    t0 = int(since_ts.timestamp())
    secs = F.unix_seconds(F.col("created_at"))
    # First tick at or after the payment; a payment after a day's last tick belongs to no tick.
    k = F.ceil((secs - F.lit(t0)) / F.lit(tick_seconds)).cast("bigint")
    # Sales earlier on the first day belong to the tick at ``since``.
    tick_secs = F.greatest(F.lit(t0) + k * tick_seconds, F.lit(t0))
    paid = payments.filter(
        (F.col("created_at") >= F.lit(midnight(since_ts.date()))) & (F.col("created_at") <= F.lit(as_of_ts))
        & is_paid(F.col("status")) & F.col("amount").isNotNull()
    ).select(tick_secs.alias("tick_s"), secs.alias("s"), F.col("amount"))
    paid = paid.filter((F.floor(F.col("tick_s") / 86400) == F.floor(F.col("s") / 86400))
                       & (F.col("tick_s") <= F.lit(int(as_of_ts.timestamp()))) & (F.col("tick_s") >= F.lit(t0)))
    per_tick = paid.groupBy("tick_s").agg(F.sum("amount").alias("added"))
    first_day = since_ts.date()
    n_days = (as_of_ts.date() - first_day).days + 1
    starts = spark.range(n_days).select(
        (F.lit(int(midnight(first_day).timestamp())) + F.col("id") * 86400).alias("day_s"))
    # Midnight ticks (and the seed) hold a figure even when nothing was sold at that instant.
    anchors = starts.select(
        F.greatest(F.col("day_s") + F.pmod(F.lit(t0) - F.col("day_s"), F.lit(tick_seconds)), F.lit(t0)).alias("tick_s"),
    ).filter(F.col("tick_s") <= F.lit(int(as_of_ts.timestamp())))
    anchors = anchors.unionByName(spark.range(1).select(F.lit(t0).cast("bigint").alias("tick_s")))
    ticks = anchors.distinct().join(per_tick, "tick_s", "full").select(
        "tick_s", F.coalesce("added", F.lit(0).cast("decimal(18,2)")).alias("added"))
    by_day = Window.partitionBy(F.floor(F.col("tick_s") / 86400)).orderBy("tick_s").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    totals = ticks.select("tick_s", F.sum("added").over(by_day).cast(MONEY_SUM).alias("day_total"))
    day = [F.floor(F.col("tick_s") / 86400)] if reset_daily else []
    earlier = Window.partitionBy(*day).orderBy("tick_s").rowsBetween(Window.unboundedPreceding, -1)
    marked = totals.select("tick_s", "day_total", F.coalesce(F.max("day_total").over(earlier), F.lit(0)).alias("mark"))
    return marked.filter((F.col("tick_s") > F.lit(t0)) & (F.col("day_total") > F.col("mark"))).select(
        F.timestamp_seconds("tick_s").alias("tick"), "day_total")
