"""Reports that relate the rebuilt facts to the catalogues: observations, projects and
archive servers.

The observation catalogue is an export with repeated rows and later corrections, so it
is first reduced to one row per ``obs_id`` (``observation_attributes``); a fact is then
joined to at most one catalogue row and never multiplied.  That reduction is a grouped
aggregate with map-side combining, and the join on ``obs_id`` is left to the planner:
a broadcast when the measured catalogue fits the broadcast threshold, a shuffle join
with AQE skew splitting otherwise (a few calibration observations are requested far
more often than the rest).  The project register and the server list do not grow with
the logs and are broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from archlens.functions.time import month_start, utc_day

AGE_BANDS = [(0, 7, "0-6"), (7, 30, "7-29"), (30, 90, "30-89"), (90, 365, "90-364")]


def normalised_code(code: Column) -> Column:
    """A project code trimmed of blanks and upper-cased."""
    return F.upper(F.trim(code))


def only_value(value: Column) -> Column:
    """Aggregate: the one distinct non-NULL value of a group, NULL when there are none or several."""
    return F.when(F.min(value) == F.max(value), F.min(value))


def observation_attributes(observations: DataFrame) -> DataFrame:
    """One row per ``obs_id``: ``project_code`` and ``obs_mode`` when the catalogue agrees on
    a single non-NULL value (NULL when missing or conflicting), and the earliest ``obs_start``.

    Agreement is tested as ``min == max``, so the aggregate keeps two values per group and
    combines on the map side however often an id was exported.
    """
    return observations.groupBy("obs_id").agg(
        only_value(normalised_code(F.col("project_code"))).alias("project_code"),
        only_value(F.col("obs_mode")).alias("obs_mode"),
        F.min("obs_start").alias("obs_start"),
    )


def _with_attributes(facts: DataFrame, observations: DataFrame) -> DataFrame:
    return facts.join(observation_attributes(observations), "obs_id", "left")


def _directional(distinct_col: str, distinct_name: str) -> list[Column]:
    is_access = F.col("doc_type") == "access"
    is_ingest = F.col("doc_type") == "ingest"
    return [
        F.count_if(is_access).alias("downloads"),
        F.coalesce(F.sum(F.when(is_access, F.col("size"))), F.lit(0)).cast("bigint").alias("download_bytes"),
        F.count_if(is_ingest).alias("uploads"),
        F.coalesce(F.sum(F.when(is_ingest, F.col("size"))), F.lit(0)).cast("bigint").alias("upload_bytes"),
        F.count_distinct(distinct_col).alias(distinct_name),
    ]


def project_usage(facts: DataFrame, observations: DataFrame) -> DataFrame:
    """Per project (NULL for unknown or disputed ownership): downloads, uploads, their bytes
    and distinct client addresses over both directions."""
    joined = _with_attributes(facts, observations)
    return joined.groupBy("project_code").agg(*_directional("ip", "clients"))


def project_monthly_usage(accesses: DataFrame, observations: DataFrame) -> DataFrame:
    """Downloads, bytes, distinct clients and observations per (UTC month, project)."""
    joined = _with_attributes(accesses, observations)
    return joined.groupBy(month_start(utc_day(F.col("ts"))).alias("month"), "project_code").agg(
        F.count("*").alias("downloads"),
        F.sum("size").alias("bytes"),
        F.count_distinct("ip").alias("clients"),
        F.count_distinct("obs_id").alias("observations"),
    )


def science_area_usage(facts: DataFrame, observations: DataFrame, projects: DataFrame) -> DataFrame:
    """Downloads and uploads per science area of the owning project (NULL when the project
    is unknown, disputed or not registered), with the number of projects seen."""
    areas = F.broadcast(projects.select("project_code", "science_area"))
    joined = _with_attributes(facts, observations).join(areas, "project_code", "left")
    return joined.groupBy("science_area").agg(*_directional("project_code", "projects"))


def orphan_observations(facts: DataFrame, observations: DataFrame) -> DataFrame:
    """Observation ids named by stored facts that the catalogue does not list."""
    known = observations.select("obs_id").distinct()
    orphans = facts.where(F.col("obs_id").isNotNull()).join(known, "obs_id", "left_anti")
    return orphans.groupBy("obs_id").agg(
        F.count_if(F.col("doc_type") == "access").alias("downloads"),
        F.count_if(F.col("doc_type") == "ingest").alias("uploads"),
        F.count_distinct("file").alias("files"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def site_daily_traffic(accesses: DataFrame, hosts: DataFrame) -> DataFrame:
    """Downloads, bytes and distinct serving hosts per (UTC day, site); NULL site for
    downloads whose host is unknown or not registered."""
    sites = F.broadcast(hosts.select(F.col("host_id").alias("host"), "site"))
    joined = accesses.join(sites, "host", "left")
    return joined.groupBy(utc_day(F.col("ts")).alias("day"), "site").agg(
        F.count("*").alias("downloads"), F.sum("size").alias("bytes"), F.count_distinct("host").alias("hosts")
    )


def inactive_host_traffic(accesses: DataFrame, hosts: DataFrame) -> DataFrame:
    """Downloads attributed to hosts that are not registered ('unknown') or decommissioned
    ('inactive'), with bytes and the first and last such download."""
    registry = F.broadcast(hosts.select(F.col("host_id").alias("host"), "active"))
    joined = accesses.where(F.col("host").isNotNull()).join(registry, "host", "left")
    status = F.when(F.col("active").isNull(), F.lit("unknown")).when(~F.col("active"), F.lit("inactive"))
    flagged = joined.select("host", status.alias("status"), "size", "ts").where(F.col("status").isNotNull())
    return flagged.groupBy("host", "status").agg(
        F.count("*").alias("downloads"),
        F.sum("size").alias("bytes"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def age_band(age_days: Column) -> Column:
    """The band of an observation age in whole days."""
    band = F.when(age_days < 0, F.lit("before_start"))
    for lo, hi, name in AGE_BANDS:
        band = band.when((age_days >= lo) & (age_days < hi), F.lit(name))
    return band.otherwise(F.lit("365+"))


def access_age_profile(accesses: DataFrame, observations: DataFrame) -> DataFrame:
    """Downloads, bytes and distinct observations per band of observation age at download
    time (from the earliest catalogued start); uncatalogued observations are left out."""
    starts = observations.groupBy("obs_id").agg(F.min("obs_start").alias("obs_start"))
    joined = accesses.join(starts, "obs_id", "inner")
    age_days = F.floor((F.unix_micros("ts") - F.unix_micros("obs_start")) / F.lit(86_400_000_000))
    return joined.groupBy(age_band(age_days).alias("band")).agg(
        F.count("*").alias("downloads"), F.sum("size").alias("bytes"), F.count_distinct("obs_id").alias("observations")
    )


def obs_mode_usage(facts: DataFrame, observations: DataFrame) -> DataFrame:
    """Downloads and uploads per observation capture mode (NULL when missing or conflicting)."""
    joined = _with_attributes(facts, observations)
    return joined.groupBy("obs_mode").agg(*_directional("obs_id", "observations"))


def catalogue_conflicts(observations: DataFrame) -> DataFrame:
    """Observation ids whose catalogue rows disagree once project codes are normalised.

    Exact repeats of one row are not a conflict; two NULLs compare equal.
    """
    normal = F.struct(
        normalised_code(F.col("project_code")).alias("project_code"), "obs_start", "duration_s", "obs_mode"
    )
    per_id = observations.groupBy("obs_id").agg(
        F.count("*").alias("rows"),
        F.count_distinct(normal).alias("distinct_rows"),
        F.count_distinct(normalised_code(F.col("project_code"))).alias("projects"),
    )
    return per_id.where(F.col("distinct_rows") > 1)


def observation_archive_status(ingests: DataFrame, observations: DataFrame) -> DataFrame:
    """Per catalogued observation: archived files and bytes, first and last upload, and the delay in seconds
    from the observation's start to its first upload (negative if that is logged before the start)."""
    archived = ingests.groupBy("obs_id").agg(
        F.count("*").alias("files"), F.sum("size").alias("bytes"),
        F.min("ts").alias("first_archived"), F.max("ts").alias("last_archived"),
    )
    delay_us = F.unix_micros("first_archived") - F.unix_micros("obs_start")
    return observation_attributes(observations).join(archived, "obs_id", "left").select(
        "obs_id", "obs_start", F.coalesce("files", F.lit(0)).alias("files"), F.coalesce("bytes", F.lit(0)).alias("bytes"),
        "first_archived", "last_archived", (delay_us / F.lit(1_000_000)).alias("delay_s"),
    )
