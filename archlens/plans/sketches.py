"""Cheap summaries for long periods: distinct clients, size quantiles, heavy hitters and
the most downloaded files.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles the
Greenwald-Khanna sketch (``percentile_approx``); both are mergeable aggregate buffers of
fixed size, combined on the map side, so memory per group does not grow with the data.
Heavy hitters and top files need counts per key, which a grouped count already gives
with bounded memory per task and map-side combining; the total they are compared with
is a scalar subquery, evaluated once and never joined row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from archlens.functions.time import utc_day

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000


def approx_distinct_clients_daily(accesses: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct client addresses (relative standard deviation ``rsd``) and exact
    downloads per UTC day."""
    return accesses.groupBy(utc_day(F.col("ts")).alias("day")).agg(
        F.approx_count_distinct("ip", rsd).alias("clients"), F.count("*").alias("downloads")
    )


def approx_size_quantiles(accesses: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per host: exact row count and sizes at ranks within ``n / accuracy`` of the median and
    the 95th and 99th percentile (values that occur, not interpolated)."""
    q = F.percentile_approx("size", [0.5, 0.95, 0.99], accuracy)
    per_host = accesses.groupBy("host").agg(F.count("*").alias("n"), q.alias("_q"))
    return per_host.select(
        "host", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99")
    )


def heavy_hitter_clients(accesses: DataFrame, share: float = 0.01) -> DataFrame:
    """Client addresses that make at least ``share`` of all downloads, with their counts."""
    total = accesses.select(F.count("*")).scalar()
    per_ip = accesses.groupBy("ip").agg(F.count("*").alias("downloads"))
    return per_ip.where(F.col("downloads") >= F.lit(share) * total).select(
        "ip", "downloads", (F.col("downloads") / total).alias("share")
    )


def approx_top_files(accesses: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most downloaded files, ranked by downloads (ties by file).

    ``orderBy().limit()`` runs as a distributed top-k: each task keeps its best ``n``.
    """
    per_file = accesses.groupBy("file").agg(F.count("*").alias("downloads"))
    top = per_file.orderBy(F.desc("downloads"), F.asc("file")).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("downloads"), F.asc("file")))
    return top.select(rank.alias("rank"), "file", "downloads")
