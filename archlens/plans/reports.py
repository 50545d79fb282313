"""Usage reports over the fact tables: daily and hourly volumes, top lists, sessions,
rolling and cumulative series, searches and network breakdowns.

Every function takes fact DataFrames (``accesses``, ``ingests`` or the stored ``facts``
with ``doc_type``) and returns a lazy DataFrame.  Grouped reports rely on Spark's
partial aggregation, so a busy client or file is collapsed on the map side before any
shuffle.  Calendar series (one row per day) are small by construction, bounded by the
length of the period rather than by the data, and may use windows without a partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from archlens.functions.grammar import ipv4_to_long, valid_ipv4
from archlens.functions.time import bucket_start, day_start, month_start, utc_day, utc_hour
from archlens.operators.ordered import running_max

SESSION_GAP_S = 30 * 60


def _zero(total: Column) -> Column:
    return F.coalesce(total, F.lit(0)).cast("bigint")


def host_daily_served(accesses: DataFrame) -> DataFrame:
    """Downloads and bytes per (UTC day, serving host); an unknown host is its own group."""
    return accesses.groupBy(utc_day(F.col("ts")).alias("day"), "host").agg(
        F.count("*").alias("downloads"), F.sum("size").alias("bytes")
    )


def client_daily_downloads(accesses: DataFrame) -> DataFrame:
    """Downloads, bytes and distinct files per (UTC day, client address as written)."""
    return accesses.groupBy(utc_day(F.col("ts")).alias("day"), "ip").agg(
        F.count("*").alias("downloads"), F.sum("size").alias("bytes"), F.count_distinct("file").alias("files")
    )


def top_clients_by_bytes(accesses: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` clients with the most bytes downloaded (ties by address), ranked 1..n.

    ``orderBy().limit()`` plans as a distributed top-k: each task keeps its own best ``n``.
    """
    per_ip = accesses.groupBy("ip").agg(F.sum("size").alias("bytes"), F.count("*").alias("downloads"))
    top = per_ip.orderBy(F.desc("bytes"), F.asc("ip")).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("bytes"), F.asc("ip")))
    return top.select(rank.alias("rank"), "ip", "bytes", "downloads")


def top_files_per_month(accesses: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` most downloaded files of each UTC calendar month.

    The filter on ``row_number`` lets Spark apply a per-partition group limit before the
    window's shuffle, so each month sends at most ``n`` candidates per task.
    """
    per_file = accesses.groupBy(month_start(utc_day(F.col("ts"))).alias("month"), "file").agg(
        F.count("*").alias("downloads"), F.sum("size").alias("bytes")
    )
    order = Window.partitionBy("month").orderBy(F.desc("downloads"), F.desc("bytes"), F.asc("file"))
    ranked = per_file.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= n).select("month", "rank", "file", "downloads", "bytes")


def ingest_daily_volume(ingests: DataFrame) -> DataFrame:
    """Uploads, bytes, uploads of unknown size and observations touched per UTC day."""
    return ingests.groupBy(utc_day(F.col("ts")).alias("day")).agg(
        F.count("*").alias("uploads"),
        _zero(F.sum("size")).alias("bytes"),
        F.count_if(F.col("size").isNull()).alias("unknown_size"),
        F.count_distinct("obs_id").alias("observations"),
    )


def _directional(facts: DataFrame) -> list[Column]:
    is_access = F.col("doc_type") == "access"
    is_ingest = F.col("doc_type") == "ingest"
    return [
        F.count_if(is_access).alias("downloads"),
        _zero(F.sum(F.when(is_access, F.col("size")))).alias("download_bytes"),
        F.count_if(is_ingest).alias("uploads"),
        _zero(F.sum(F.when(is_ingest, F.col("size")))).alias("upload_bytes"),
    ]


def hourly_traffic(facts: DataFrame) -> DataFrame:
    """Downloads and uploads with their bytes per UTC hour that has any."""
    return facts.groupBy(utc_hour(F.col("ts")).alias("hour")).agg(*_directional(facts))


def observation_access_stats(accesses: DataFrame) -> DataFrame:
    """Per downloaded observation: downloads, distinct clients, bytes, first and last download."""
    return accesses.groupBy("obs_id").agg(
        F.count("*").alias("downloads"),
        F.count_distinct("ip").alias("clients"),
        F.sum("size").alias("bytes"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def never_downloaded_ingests(ingests: DataFrame, accesses: DataFrame) -> DataFrame:
    """Archived files that no download names (exact file comparison)."""
    downloaded = accesses.select("file").distinct()
    return ingests.join(downloaded, "file", "left_anti").select("file", "ts", "ip", "size", "obs_id")


def time_to_first_access(ingests: DataFrame, accesses: DataFrame) -> DataFrame:
    """Delay from each upload to the first download of the same file at or after it.

    Downloads are first reduced to one row per (file, ts) so a busy file joins with its
    distinct download times only; ingests hold one row per file.
    """
    times = accesses.select("file", F.col("ts").alias("access_ts")).distinct()
    up = ingests.select("file", F.col("ts").alias("ingest_ts"))
    later = up.join(times, "file", "inner").where(F.col("access_ts") >= F.col("ingest_ts"))
    first = later.groupBy("file", "ingest_ts").agg(F.min("access_ts").alias("first_access_ts"))
    delay = (F.unix_micros(F.col("first_access_ts")) - F.unix_micros(F.col("ingest_ts"))) / F.lit(1_000_000.0)
    return first.select("file", "ingest_ts", "first_access_ts", delay.alias("delay_s"))


def daily_access_profile(accesses: DataFrame) -> DataFrame:
    """A daily dashboard row: volume, clients, files, redirected and hostless shares."""
    daily = accesses.groupBy(utc_day(F.col("ts")).alias("day")).agg(
        F.count("*").alias("downloads"),
        F.sum("size").alias("bytes"),
        F.count_distinct("ip").alias("clients"),
        F.count_distinct("file").alias("files"),
        F.count_if(F.col("redirected")).alias("redirected"),
        F.count_if(F.col("host").isNull()).alias("hostless"),
    )
    return daily.select(
        "*",
        (F.col("redirected") / F.col("downloads")).alias("redirected_share"),
        (F.col("hostless") / F.col("downloads")).alias("hostless_share"),
    )


def usage_summary(facts: DataFrame, bucket: str = "week", by: list[str] | None = None) -> DataFrame:
    """Events, bytes, distinct clients and files, and events without a client, per time bucket.

    ``bucket`` is hour, day, week (Monday 00:00 UTC) or month; ``by`` the grouping columns
    (default ``doc_type``).
    """
    by = ["doc_type"] if by is None else by
    return facts.groupBy(bucket_start(F.col("ts"), bucket).alias("bucket_start"), *by).agg(
        F.count("*").alias("events"),
        _zero(F.sum("size")).alias("bytes"),
        F.count_distinct("ip").alias("clients"),
        F.count_distinct("file").alias("files"),
        F.count_if(F.col("ip").isNull()).alias("unknown_ip"),
    )


def cidr_range(cidr: str) -> tuple[int, int]:
    """First and last address of an IPv4 CIDR block as unsigned 32-bit integers."""
    base, _, bits = cidr.partition("/")
    octets = [int(x) for x in base.split(".")]
    if len(octets) != 4 or not all(0 <= o <= 255 for o in octets):
        raise ValueError(f"not an IPv4 block: {cidr!r}")
    width = 32 - int(bits or 32)
    start = (octets[0] << 24 | octets[1] << 16 | octets[2] << 8 | octets[3]) >> width << width
    return start, start + (1 << width) - 1


def search_facts(
    facts: DataFrame,
    time_from: str = "2024-02-01T00:00:00Z",
    time_to: str = "2024-02-08T00:00:00Z",
    cidr: str | None = "172.16.0.0/12",
    **equals: object,
) -> DataFrame:
    """Stored facts with ``time_from <= ts < time_to``, a valid IPv4 client inside ``cidr``,
    and equal to each given value among host, file, obs_id and doc_type."""
    allowed = {"host", "file", "obs_id", "doc_type"}
    unknown = set(equals) - allowed
    if unknown:
        raise ValueError(f"cannot search on {sorted(unknown)}; use {sorted(allowed)}")
    cond = (F.col("ts") >= F.to_timestamp(F.lit(time_from))) & (F.col("ts") < F.to_timestamp(F.lit(time_to)))
    if cidr is not None:
        lo, hi = cidr_range(cidr)
        cond = cond & F.coalesce(ipv4_to_long(F.col("ip")).between(lo, hi), F.lit(False))
    for name, value in equals.items():
        if value is not None:
            cond = cond & (F.col(name) == F.lit(value))
    return facts.where(cond).select("doc_type", "ts", "ip", "host", "size", "file", "obs_id", "thread")


def client_network_usage(accesses: DataFrame) -> DataFrame:
    """Downloads, bytes and distinct clients per client /24 network; invalid addresses left out."""
    parts = F.split(F.col("ip"), r"\.")
    network = F.concat_ws(".", *[parts[i].cast("int").cast("string") for i in range(3)], F.lit("0/24"))
    valid = accesses.where(valid_ipv4(F.col("ip")))
    return valid.groupBy(network.alias("network")).agg(
        F.count("*").alias("downloads"), F.sum("size").alias("bytes"), F.count_distinct("ip").alias("clients")
    )


def _calendar(daily: DataFrame) -> DataFrame:
    """Every date from the first to the last day of ``daily`` (a one-row range, then exploded)."""
    bounds = daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    return bounds.select(F.explode(F.sequence("lo", "hi")).alias("day"))


def rolling_7day_volume(accesses: DataFrame) -> DataFrame:
    """Downloads and bytes of each day and of the trailing seven days, empty days included."""
    daily = accesses.groupBy(utc_day(F.col("ts")).alias("day")).agg(
        F.count("*").alias("downloads"), F.sum("size").alias("bytes")
    )
    series = _calendar(daily).join(daily, "day", "left").select(
        "day", _zero(F.col("downloads")).alias("downloads"), _zero(F.col("bytes")).alias("bytes")
    )
    # One row per calendar day: the window without a partition holds the period, not the data.
    trailing = Window.orderBy("day").rowsBetween(-6, 0)
    return series.select(
        "day", "downloads", "bytes",
        F.sum("downloads").over(trailing).alias("downloads_7d"), F.sum("bytes").over(trailing).alias("bytes_7d"),
    )


def cumulative_archive_growth(ingests: DataFrame) -> DataFrame:
    """Files and bytes archived per day and their running totals, empty days included."""
    daily = ingests.groupBy(utc_day(F.col("ts")).alias("day")).agg(
        F.count("*").alias("files"), F.sum("size").alias("bytes")
    )
    series = _calendar(daily).join(daily, "day", "left").select(
        "day", _zero(F.col("files")).alias("files"), _zero(F.col("bytes")).alias("bytes")
    )
    upto = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return series.select(
        "day", "files", "bytes",
        F.sum("files").over(upto).alias("total_files"), F.sum("bytes").over(upto).alias("total_bytes"),
    )


def client_sessions(accesses: DataFrame, gap_s: int = SESSION_GAP_S) -> DataFrame:
    """Each client's downloads cut into sessions at gaps of more than ``gap_s`` seconds.

    The previous download of a client and the start of its current session are running
    maxima along time, computed per (client, hour) chunk so a busy client is spread over
    many tasks (see ``operators.ordered``).
    """
    rows = accesses.select("ip", "ts", "size", "file", F.unix_micros("ts").alias("_us"))
    hour = F.floor(F.col("_us") / F.lit(3_600_000_000))
    with_prev = running_max(rows, ["ip"], "_us", F.col("_us"), hour, "_prev_us", inclusive=False)
    starts = with_prev.withColumn(
        "_start_us",
        F.when(F.col("_prev_us").isNull() | (F.col("_us") - F.col("_prev_us") > F.lit(gap_s * 1_000_000)), F.col("_us")),
    )
    sessions = running_max(starts, ["ip"], "_us", F.col("_start_us"), hour, "_session_us", inclusive=True)
    # Distinct files first, keyed by (client, session, file), so a long session is spread out.
    per_file = sessions.groupBy("ip", "_session_us", "file").agg(
        F.count("*").alias("n"), F.sum("size").alias("bytes"), F.max("_us").alias("last_us")
    )
    per_session = per_file.groupBy("ip", "_session_us").agg(
        F.sum("n").alias("downloads"), F.sum("bytes").alias("bytes"), F.count("*").alias("files"),
        F.max("last_us").alias("last_us"),
    )
    return per_session.select(
        "ip",
        F.timestamp_micros("_session_us").alias("session_start"),
        F.timestamp_micros("last_us").alias("session_end"),
        F.col("downloads").cast("bigint").alias("downloads"),
        F.col("bytes").cast("bigint").alias("bytes"),
        "files",
    )


def anomalous_client_days(accesses: DataFrame, min_days: int = 7, z: float = 3.0) -> DataFrame:
    """Client days whose downloads exceed the client's mean over its active days by ``z`` standard deviations."""
    daily = client_daily_downloads(accesses).select("ip", "day", "downloads")
    stats = daily.groupBy("ip").agg(
        F.count("*").alias("_days"), F.avg("downloads").alias("mean"), F.stddev_pop("downloads").alias("std")
    ).where((F.col("_days") >= min_days) & (F.col("std") > 0))
    joined = daily.join(stats, "ip", "inner")
    return joined.where(F.col("downloads") > F.col("mean") + F.lit(z) * F.col("std")).select(
        "ip", "day", "downloads", "mean", "std", ((F.col("downloads") - F.col("mean")) / F.col("std")).alias("z")
    )


def day_start_of(ts: Column) -> Column:
    """Midnight UTC of the day holding an instant."""
    return day_start(utc_day(ts))
