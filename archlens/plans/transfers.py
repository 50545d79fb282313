"""Transfer-time and throughput reports over the downloads that carry transfer lines, and
straight-line models of transfer time and daily volume per serving host.

Every report is a grouped aggregate with map-side combining.  Percentiles are exact and
come from a per-value histogram (``operators.quantiles``); the straight-line fits use
Spark's numerically stable regression aggregates or, for the daily trend, closed-form
sums over the calendar, so no group is ever gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from archlens.functions.time import DAY_US, HOUR_US, utc_day
from archlens.operators.ordered import running_totals
from archlens.operators.quantiles import nearest_rank, with_median

MB = 1_000_000
SLOW_MIN_SIZE = 100_000_000
SLOW_RATE_MB_S = 1.0


def slow_transfers(stats: DataFrame, min_size: int = SLOW_MIN_SIZE, max_rate: float = SLOW_RATE_MB_S) -> DataFrame:
    """Downloads of at least ``min_size`` bytes that moved slower than ``max_rate`` MB/s."""
    rate = F.col("size") / F.lit(MB) / F.col("seconds")
    slow = stats.where((F.col("size") >= min_size) & (F.col("seconds") > 0)).withColumn("effective_rate", rate)
    return slow.where(F.col("effective_rate") < max_rate).select(
        "source_file", "thread", "ts", "file", "ip", "host", "size", "seconds", "effective_rate",
        F.col("rate").alias("reported_rate"),
    )


def transfer_rate_by_host_day(stats: DataFrame) -> DataFrame:
    """Transfers, bytes, seconds, throughput (MB/s) and mean reported rate per (UTC day, host)."""
    timed = stats.where(F.col("seconds") > 0)
    daily = timed.groupBy(utc_day(F.col("ts")).alias("day"), "host").agg(
        F.count("*").alias("transfers"),
        F.sum("size").alias("bytes"),
        F.sum("seconds").alias("seconds"),
        F.avg("rate").alias("mean_reported_rate"),
    )
    return daily.select(
        "day", "host", "transfers", "bytes", "seconds",
        (F.col("bytes") / F.lit(MB) / F.col("seconds")).alias("throughput"), "mean_reported_rate",
    )


def transfer_percentiles_by_host(stats: DataFrame) -> DataFrame:
    """Exact nearest-rank median and 95th percentile, and the maximum, of transfer seconds
    per (UTC day, host)."""
    timed = stats.where(F.col("seconds").isNotNull()).select(utc_day(F.col("ts")).alias("day"), "host", "seconds")
    ranks = nearest_rank(timed, ["day", "host"], "seconds", {"p50": 0.5, "p95": 0.95})
    return ranks.select("day", "host", "n", "p50", "p95", F.col("max_value").alias("max_s"))


def transfer_rate_outliers(stats: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Downloads far slower than usual for their host on that UTC day.

    Rates differ by factors, so their logarithms are compared: ``z`` is the distance from
    the median in units of the median absolute deviation, scaled by 0.6745 so that it reads
    like standard deviations of a normal distribution.  Rows with ``z < -threshold`` are
    returned.  A day whose rates are mostly equal has no deviation, and so no outliers.
    """
    c = F.col
    rates = stats.where((c("size") > 0) & (c("seconds") > 0)).withColumn("rate", c("size") / F.lit(MB) / c("seconds"))
    group = ["_day", "_host"]
    logs = rates.withColumns(
        {"_day": utc_day(c("ts")), "_host": F.coalesce("host", F.lit("")), "_log": F.ln("rate")}
    )
    centred = with_median(logs, group, "_log", "_usual").withColumn("_off", F.abs(c("_log") - c("_usual")))
    scored = with_median(centred, group, "_off", "_mad").where(c("_mad") > 0).withColumn(
        "z", F.lit(0.6745) * (c("_log") - c("_usual")) / c("_mad")
    )
    return scored.where(c("z") < -threshold).select(
        "source_file", "thread", "ts", "file", "ip", "host", "size", "seconds", "rate",
        F.exp("_usual").alias("usual_rate"), "n", "z",
    )


def peak_concurrent_downloads(stats: DataFrame) -> DataFrame:
    """Per host and UTC day: the most downloads under way at once, since when, and the seconds with any under way.

    A download is under way from its time stamp up to, but not including, its end; one that passes
    midnight counts on every day it touches, and one of 0 ms never.  Downloads without a host form
    a group.  Starts and ends at the same millisecond are summed first, and the running count is
    taken per hour, so a busy host's day is spread over many tasks.
    """
    c = F.col
    taken = F.round(c("seconds").cast("decimal(38,9)"), 3) * F.lit(1_000_000)
    spans = stats.select("host", F.unix_micros("ts").alias("begin"), taken.cast("bigint").alias("taken")).where(c("taken") > 0)
    ended = c("begin") + c("taken")
    days = spans.select("host", "begin", ended.alias("end"), F.explode(F.sequence(F.floor(c("begin") / DAY_US), F.floor((ended - 1) / DAY_US))).alias("day"))
    changes = F.array(
        F.struct(F.greatest("begin", c("day") * DAY_US).alias("at"), F.lit(1).alias("change")),
        F.struct(F.least("end", (c("day") + 1) * DAY_US).alias("at"), F.lit(-1).alias("change")),
    )
    group = ["day", "named", "name"]  # a missing host is no join key
    moments = (
        days.select("day", c("host").isNotNull().alias("named"), F.coalesce("host", F.lit("")).alias("name"), F.inline(changes))
        .groupBy(*group, "at").agg(F.sum("change").alias("change"))
    )
    counted = running_totals(moments, group, ["at"], {"busy": c("change")}, F.floor(c("at") / HOUR_US))
    # Busy time is the sum of the moments at which it ends, less those at which it begins.
    idle_before, idle_now = c("busy") == c("change"), c("busy") == 0
    edge = F.when(idle_now & ~idle_before, c("at")).when(idle_before & ~idle_now, -c("at")).otherwise(0)
    peaks = counted.groupBy(*group).agg(F.max(F.struct("busy", (-c("at")).alias("before"))).alias("top"), F.sum(edge - F.sign(edge).cast("bigint") * c("day") * DAY_US).alias("busy_us"))
    return peaks.select(
        F.when(c("named"), c("name")).alias("host"), F.date_from_unix_date(c("day").cast("int")).alias("day"), c("top.busy").alias("peak"),
        F.timestamp_micros(-c("top.before")).alias("peak_ts"), (c("busy_us") / 1_000_000).alias("busy_s"),
    )


def transfer_time_model(stats: DataFrame) -> DataFrame:
    """Per host, the least-squares line ``seconds = intercept + slope * size_mb``.

    ``slope`` and ``intercept`` are NULL when fewer than two rows or all sizes are equal;
    ``r2`` is also NULL when all seconds are equal.
    """
    rows = stats.where(F.col("seconds").isNotNull() & F.col("size").isNotNull()).select(
        "host", F.col("seconds").alias("y"), (F.col("size") / F.lit(MB)).alias("x")
    )
    fit = rows.groupBy("host").agg(
        F.count("*").alias("n"),
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
        F.regr_r2("y", "x").alias("_r2"),
        F.var_pop("y").alias("_var_y"),
    )
    return fit.select(
        "host", "n", "slope", "intercept",
        F.when(F.col("slope").isNotNull() & (F.col("_var_y") > 0), F.col("_r2")).alias("r2"),
    )


def daily_volume_trend(daily: DataFrame, first_day: Column, last_day: Column) -> DataFrame:
    """Per host, the least-squares line of daily bytes against days since ``first_day``, over
    every date from ``first_day`` to ``last_day``; days without downloads count as 0 bytes.

    ``daily`` holds ``day, host, bytes`` (one row per day and host with downloads); the
    bounds are scalar columns (e.g. scalar subqueries).  The calendar's days without a row
    enter the fit in closed form: with ``n`` dates, ``k`` of them observed, the centred
    cross product is the sum over observed days only, and the total sum of squares adds
    ``k (n - k) / n`` times the squared observed mean to the observed days' own sum of
    squares.  So no host-by-date grid is ever built.
    """
    n = (F.datediff(last_day, first_day) + F.lit(1)).cast("double")
    x_mean = (n - F.lit(1.0)) / F.lit(2.0)
    sxx = n * (n * n - F.lit(1.0)) / F.lit(12.0)
    d = F.datediff(F.col("day"), first_day).cast("double")
    y = F.col("bytes").cast("double")
    per_host = daily.groupBy("host").agg(
        F.count("*").alias("_k"),
        F.sum("bytes").alias("total_bytes"),
        F.sum((d - x_mean) * y).alias("_sxy"),
        F.avg(y).alias("_mean_k"),
        F.var_pop(y).alias("_var_k"),
    )
    k = F.col("_k")
    sstot = F.col("_var_k") * k + F.col("_mean_k") * F.col("_mean_k") * k * (n - k) / n
    several = n > F.lit(1.0)
    slope = F.when(several, F.col("_sxy") / sxx)
    intercept = F.when(several, F.col("total_bytes") / n - slope * x_mean).otherwise(F.col("total_bytes") / n)
    r2 = F.when(several & (sstot > 0), F.col("_sxy") * F.col("_sxy") / (sxx * sstot))
    return per_host.select(
        "host",
        n.cast("bigint").alias("days"),
        F.col("total_bytes").cast("bigint").alias("total_bytes"),
        slope.cast("double").alias("slope"),
        intercept.cast("double").alias("intercept"),
        r2.cast("double").alias("r2"),
    )
