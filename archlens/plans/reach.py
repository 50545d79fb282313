"""How many clients an archive reaches, from small daily summaries instead of the logs.

A summary has the day's number of downloads and two theta sketches, of its clients and its
files.  Sketches of any days can be united and intersected, so months, weeks and returning
clients all come from the same stored rows, at most a few hundred kilobytes for each day.
Up to 2**14 distinct values a sketch is exact; beyond that its standard error is under 1 %.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from archlens.functions.time import month_start, utc_day, week_start
from archlens.session import configure

LOG_ENTRIES = 14
SUMMARY = "downloads long, clients binary, files binary, day date"


def store_daily_summaries(accesses: DataFrame, path: str) -> None:
    """Summarise downloads by UTC day.  Days in ``accesses`` replace their stored summaries, others stay."""
    configure(accesses.sparkSession)
    daily = accesses.groupBy(utc_day(F.col("ts")).alias("day")).agg(
        F.count("*").alias("downloads"), F.theta_sketch_agg("ip", LOG_ENTRIES).alias("clients"), F.theta_sketch_agg("file", LOG_ENTRIES).alias("files")
    )
    daily.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)


def client_reach(spark: SparkSession, path: str) -> DataFrame:
    """Per week and month: exact downloads, and estimates of distinct clients, distinct files, and the clients that
    also came in the week or month just before."""
    days = spark.read.schema(SUMMARY).parquet(path)
    day = F.col("day")
    starts = F.array(*(F.struct(F.lit(name).alias("period"), start.alias("period_start")) for name, start in (("week", week_start(day)), ("month", month_start(day)))))
    periods = days.select("*", F.inline(starts)).groupBy("period", "period_start").agg(
        F.sum("downloads").alias("downloads"), F.theta_union_agg("clients", LOG_ENTRIES).alias("clients"), F.theta_union_agg("files", LOG_ENTRIES).alias("files")
    )
    following = F.when(F.col("period") == "week", F.date_add("period_start", 7)).otherwise(F.add_months("period_start", 1))
    before = periods.select("period", following.alias("period_start"), F.col("clients").alias("_before"))
    returning = F.theta_sketch_estimate(F.theta_intersection("clients", "_before"))
    return periods.join(before, ["period", "period_start"], "left").select(
        "period", "period_start", "downloads", F.theta_sketch_estimate("clients").alias("clients"), F.theta_sketch_estimate("files").alias("files"),
        F.coalesce(returning, F.lit(0)).alias("returning"),
    )
