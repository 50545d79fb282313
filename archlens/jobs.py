"""Ready-to-run jobs: each reads the tables of a folder and returns its result as a DataFrame.

Every function takes ``(spark, tables_dir)``, where ``tables_dir`` holds one Parquet
table per name (``log_lines.parquet``, ``observations.parquet``, ...).  The work itself
lives in the operator and plan modules; these functions only wire tables to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from archlens.functions.time import utc_day
from archlens.operators import assemble, correlate, extract
from archlens.plans import audit, caching, catalogue, clients, importing, log_health, networks, reach, reports, sketches, templates, transfers
from archlens.plans import facts as fact_plans
from archlens.session import configure, scratch_path, staged
from archlens.sinks import search, tables
from archlens.sources import structured_log
from archlens.sources.log_tree import files_modified_since, read_log_tree, read_table, scan_log_tree, scan_log_tree_since
from archlens.streaming import alerts
from archlens.streaming import importer as stream_importer

DEFAULT_CUTOFF_S = 1709251200  # 2024-03-01T00:00:00Z


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return read_table(spark, tables_dir, "log_lines")


def _frags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract.fragments(scan_log_tree(_lines(spark, tables_dir), distinct=False))


def _staged_frags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fragments for plans that use them several times: the log text is read and parsed once.

    The text stays only where it is still needed, on redirect lines.
    """
    frags = _frags(spark, tables_dir)
    return staged(frags.withColumn("line", F.when(F.col("is_redirect"), F.col("line"))), "fragments")


# Scans and request lines ------------------------------------------------------------


def scan_log_tree_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of log files (by suffix), one row per (source_file, line_no)."""
    return scan_log_tree(_lines(spark, tables_dir))


def scan_log_tree_since_job(spark: SparkSession, tables_dir: str, since_s: int = DEFAULT_CUTOFF_S) -> DataFrame:
    """Lines of log files modified after the cutoff, by the listing of the log tree."""
    listing = read_table(spark, tables_dir, "log_files")
    return scan_log_tree_since(_lines(spark, tables_dir), listing, since_s)


def request_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request lines with their thread key and one flag per request kind."""
    return extract.request_lines(scan_log_tree(_lines(spark, tables_dir), distinct=False))


def retrieve_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed download request lines."""
    return extract.retrieve_requests(_frags(spark, tables_dir))


def located_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines naming the storage host where a requested file was found."""
    return extract.located_hosts(_frags(spark, tables_dir))


def redirects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Redirect lines of download requests."""
    return extract.redirects(_frags(spark, tables_dir))


def data_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sizes of data sent back to downloading clients."""
    return extract.data_replies(_frags(spark, tables_dir))


def archive_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed upload request lines."""
    return extract.archive_requests(_frags(spark, tables_dir))


def archive_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sizes of uploads."""
    return extract.archive_sizes(_frags(spark, tables_dir))


def archived_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored file names of successful uploads."""
    return extract.archived_files(_frags(spark, tables_dir))


def reply_ips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses upload replies were sent to."""
    return extract.reply_ips(_frags(spark, tables_dir))


def parse_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request lines that carry a marker but do not parse, one row per failed kind."""
    return extract.parse_rejects(_frags(spark, tables_dir))


def reject_templates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected lines grouped by the words that they share."""
    return templates.line_templates(staged(parse_rejects(spark, tables_dir), "rejects"))


# Facts ------------------------------------------------------------------------------


def accesses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed downloads rebuilt from the log lines."""
    return fact_plans.accesses(_lines(spark, tables_dir))


def ingests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successful uploads rebuilt from the log lines, one row per archived file."""
    return fact_plans.ingests(_lines(spark, tables_dir))


def served_not_redirected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Downloads served without any redirect."""
    return fact_plans.served_not_redirected(_lines(spark, tables_dir))


def accesses_by_millisecond(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One download per millisecond, as a store keyed by request time keeps them."""
    return fact_plans.accesses_by_millisecond(_lines(spark, tables_dir))


def failed_retrievals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily download requests that never sent data."""
    return fact_plans.failed_retrievals(_lines(spark, tables_dir))


def failed_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily upload requests that never logged success."""
    return fact_plans.failed_archives(_lines(spark, tables_dir))


def repeated_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files archived more than once."""
    return fact_plans.repeated_archives(_lines(spark, tables_dir))


def reused_threads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Thread names reused for several requests in one file."""
    return fact_plans.reused_threads(_lines(spark, tables_dir))


def transfer_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Downloads with their transfer time and reported rate."""
    return fact_plans.transfer_stats(_lines(spark, tables_dir)).drop("ip", "host")


# Import and export ------------------------------------------------------------------


def import_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Import all log lines into fresh fact tables below the checkpoint folder; returns the stored rows."""
    target = scratch_path(spark, "import")
    importing.import_logs(spark, _lines(spark, tables_dir), target)
    return tables.stored_facts(spark, target)


def import_logs_since(spark: SparkSession, tables_dir: str, since_s: int = DEFAULT_CUTOFF_S) -> DataFrame:
    """A full import, then an incremental one of the files modified after the cutoff; returns the stored rows."""
    target = scratch_path(spark, "import-since")
    lines = _lines(spark, tables_dir)
    listing = read_table(spark, tables_dir, "log_files")
    importing.import_logs(spark, lines, target)
    importing.import_logs(spark, lines, target, listing=listing, since_s=since_s)
    return tables.stored_facts(spark, target)


def replace_stored_tables(spark: SparkSession, tables_dir: str, since_s: int = DEFAULT_CUTOFF_S) -> DataFrame:
    """Start a store afresh: fill it from all log lines, delete it, and import only the files modified after
    the cutoff; returns the stored rows.  The deleted store is the one that this run filled."""
    target = scratch_path(spark, "import-replaced")
    lines = _lines(spark, tables_dir)
    importing.import_logs(spark, lines, target)
    tables.remove_own_folder(spark, target)
    importing.import_logs(spark, lines, target, listing=read_table(spark, tables_dir, "log_files"), since_s=since_s)
    return tables.stored_facts(spark, target)


def withdraw_log_files(spark: SparkSession, tables_dir: str, since_s: int = DEFAULT_CUTOFF_S) -> DataFrame:
    """Import all log lines, then take the files modified after the cutoff back out; returns the stored rows."""
    target = scratch_path(spark, "import-withdrawn")
    lines = _lines(spark, tables_dir)
    importing.import_logs(spark, lines, target)
    importing.withdraw_log_files(spark, lines, files_modified_since(read_table(spark, tables_dir, "log_files"), since_s), target)
    return tables.stored_facts(spark, target)


def import_text_tree(spark: SparkSession, root: str) -> DataFrame:
    """Import a directory tree of text log files twice into fresh tables, the second time to no effect;
    returns the stored downloads and uploads, and the rejected lines with their place in their file."""
    configure(spark)
    target = scratch_path(spark, "import-tree")
    for _ in range(2):
        importing.import_logs(spark, read_log_tree(spark, root), target)
    return tables.stored_rows(spark, target)


def import_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What became of every request line of an import, counted per log file."""
    return audit.import_audit(_staged_frags(spark, tables_dir))


def export_search_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search documents of both fact kinds, also written as bulk files below the checkpoint folder."""
    frags = _staged_frags(spark, tables_dir)
    summary = correlate.key_summary(frags)
    found = search.search_docs(correlate.accesses_from(frags, summary), correlate.ingests_from(frags, summary))
    docs = staged(found, "search-docs")
    search.export_search_docs(docs, scratch_path(spark, "search-export"))
    return docs


# Usage reports ----------------------------------------------------------------------


def _accesses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fact_plans.accesses(_lines(spark, tables_dir))


def _staged_accesses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Downloads for reports that use them several times, computed once."""
    return staged(_accesses(spark, tables_dir), "accesses")


def _ingests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fact_plans.ingests(_lines(spark, tables_dir))


def _stored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows an import into empty tables stores, computed without writing them."""
    return fact_plans.stored_facts(_lines(spark, tables_dir))


def host_daily_served(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Downloads and bytes per day and serving host."""
    return reports.host_daily_served(_accesses(spark, tables_dir))


def client_daily_downloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Downloads, bytes and distinct files per day and client."""
    return reports.client_daily_downloads(_accesses(spark, tables_dir))


def top_clients_by_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten clients with the most bytes downloaded."""
    return reports.top_clients_by_bytes(_accesses(spark, tables_dir))


def top_files_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most downloaded files of each month."""
    return reports.top_files_per_month(_accesses(spark, tables_dir))


def ingest_daily_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily upload volume."""
    return reports.ingest_daily_volume(_ingests(spark, tables_dir))


def hourly_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly downloads and uploads over the stored facts."""
    return reports.hourly_traffic(_stored(spark, tables_dir))


def observation_access_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per downloaded observation: downloads, clients, bytes, first and last download."""
    return reports.observation_access_stats(_accesses(spark, tables_dir))


def never_downloaded_ingests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived files nobody downloaded."""
    frags = _staged_frags(spark, tables_dir)
    return reports.never_downloaded_ingests(correlate.ingests_from(frags), correlate.accesses_from(frags))


def time_to_first_access(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delay from upload to first download per archived file."""
    frags = _staged_frags(spark, tables_dir)
    return reports.time_to_first_access(correlate.ingests_from(frags), correlate.accesses_from(frags))


def daily_access_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily download dashboard row."""
    return reports.daily_access_profile(_accesses(spark, tables_dir))


def usage_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly usage per direction over the stored facts."""
    return reports.usage_summary(_stored(spark, tables_dir))


def search_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored facts of the first week of February from clients in 172.16.0.0/12."""
    return reports.search_facts(_stored(spark, tables_dir))


def client_network_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Download volume per client /24 network."""
    return reports.client_network_usage(_accesses(spark, tables_dir))


def rolling_7day_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily and trailing seven-day download volume."""
    return reports.rolling_7day_volume(_staged_accesses(spark, tables_dir))


def cumulative_archive_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily and running totals of archived files and bytes."""
    return reports.cumulative_archive_growth(_ingests(spark, tables_dir))


def client_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Client download sessions cut at thirty-minute gaps."""
    return reports.client_sessions(_accesses(spark, tables_dir))


def anomalous_client_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Client days far above the client's usual download count."""
    return reports.anomalous_client_days(_accesses(spark, tables_dir))


def cache_size_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Downloads and bytes that caches of several sizes would have served."""
    return caching.cache_size_curve(_staged_accesses(spark, tables_dir))


def upload_retry_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each client's sequence of uploads of the files that were archived more than once."""
    return audit.upload_retry_chains(_staged_frags(spark, tables_dir))


def host_redirect_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Downloads that each server redirected to each other host, per day."""
    frags = _staged_frags(spark, tables_dir)
    return audit.host_redirect_matrix(extract.retrieve_requests(frags), audit.redirect_targets(frags))


def client_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clients and files per week and month, and returning clients, from stored daily summaries."""
    summaries = scratch_path(spark, "daily-summaries")
    reach.store_daily_summaries(_accesses(spark, tables_dir), summaries)
    return reach.client_reach(spark, summaries)


def heavy_client_networks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Networks of any size with at least a hundredth of all downloads, not counting the heavy ones inside them."""
    return networks.heavy_networks(_accesses(spark, tables_dir))


# Catalogue reports ------------------------------------------------------------------


def _observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "observations")


def project_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Downloads and uploads per owning project."""
    return catalogue.project_usage(_stored(spark, tables_dir), _observations(spark, tables_dir))


def project_monthly_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly downloads per owning project."""
    return catalogue.project_monthly_usage(_accesses(spark, tables_dir), _observations(spark, tables_dir))


def science_area_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Download and upload volume per science area."""
    projects = read_table(spark, tables_dir, "projects")
    return catalogue.science_area_usage(_stored(spark, tables_dir), _observations(spark, tables_dir), projects)


def orphan_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observation ids in the facts that the catalogue lacks."""
    return catalogue.orphan_observations(_stored(spark, tables_dir), _observations(spark, tables_dir))


def site_daily_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes served per site and day."""
    return catalogue.site_daily_traffic(_accesses(spark, tables_dir), read_table(spark, tables_dir, "archive_hosts"))


def inactive_host_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Downloads served by decommissioned or unregistered hosts."""
    return catalogue.inactive_host_traffic(_accesses(spark, tables_dir), read_table(spark, tables_dir, "archive_hosts"))


def access_age_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Downloads per band of observation age."""
    return catalogue.access_age_profile(_accesses(spark, tables_dir), _observations(spark, tables_dir))


def obs_mode_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Downloads and uploads per capture mode."""
    return catalogue.obs_mode_usage(_stored(spark, tables_dir), _observations(spark, tables_dir))


def catalogue_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observation ids whose catalogue rows disagree."""
    return catalogue.catalogue_conflicts(_observations(spark, tables_dir))


def observation_archive_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether, and how late, the data of each catalogued observation reached the archive."""
    return catalogue.observation_archive_status(_ingests(spark, tables_dir), _observations(spark, tables_dir))


# Log health -------------------------------------------------------------------------


def log_file_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per log file: lines, untimed lines, time span, warnings and errors."""
    return log_health.log_file_summary(_lines(spark, tables_dir))


def duplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: re-delivered rows and lines the writer repeated."""
    return log_health.duplicate_lines(_lines(spark, tables_dir))


def out_of_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines stamped earlier than a line before them."""
    return log_health.out_of_order_lines(_lines(spark, tables_dir))


def error_counts_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warnings and errors per node and hour."""
    return log_health.error_counts_hourly(_lines(spark, tables_dir))


def error_rate_by_node(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily error lines per request line for each node."""
    return log_health.error_rate_by_node(_lines(spark, tables_dir))


# Transfers and trends ---------------------------------------------------------------


def _transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fact_plans.transfer_stats(_lines(spark, tables_dir))


def slow_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Large downloads slower than 1 MB/s."""
    return transfers.slow_transfers(_transfers(spark, tables_dir))


def transfer_rate_by_host_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Download throughput per host and day."""
    return transfers.transfer_rate_by_host_day(_transfers(spark, tables_dir))


def transfer_percentiles_by_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact transfer-time percentiles per host and day."""
    return transfers.transfer_percentiles_by_host(_transfers(spark, tables_dir))


def transfer_time_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per host, transfer time as a straight line of file size."""
    return transfers.transfer_time_model(_transfers(spark, tables_dir))


def transfer_rate_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Downloads far slower than usual for their host on that day."""
    return transfers.transfer_rate_outliers(staged(_transfers(spark, tables_dir), "transfers"))


def peak_concurrent_downloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many downloads each host serves at once at its daily peak, and how long it is busy."""
    return transfers.peak_concurrent_downloads(_transfers(spark, tables_dir))


def daily_volume_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per host, the linear trend of daily bytes served over the whole period."""
    access = _staged_accesses(spark, tables_dir)
    days = access.select(utc_day(F.col("ts")).alias("day"))
    first, last = days.select(F.min("day")).scalar(), days.select(F.max("day")).scalar()
    return transfers.daily_volume_trend(reports.host_daily_served(access), first, last)


# Sketches ---------------------------------------------------------------------------


def approx_distinct_clients_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct clients per day."""
    return sketches.approx_distinct_clients_daily(_accesses(spark, tables_dir))


def approx_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate download size percentiles per host."""
    return sketches.approx_size_quantiles(_accesses(spark, tables_dir))


def heavy_hitter_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clients making at least one percent of all downloads."""
    return sketches.heavy_hitter_clients(_staged_accesses(spark, tables_dir))


def approx_top_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty most downloaded files."""
    return sketches.approx_top_files(_accesses(spark, tables_dir))


# Requests and structured logs -------------------------------------------------------


def assemble_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One wide record per request line."""
    return assemble.assemble_requests(_frags(spark, tables_dir))


def structured_log_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """JSON records that fail the declared schema, with the reason."""
    configure(spark)
    return structured_log.structured_log_rejects(read_table(spark, tables_dir, "structured_log"))


def import_structured_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Import the JSON request records into fresh fact tables below the checkpoint folder; returns the stored rows."""
    configure(spark)
    target = scratch_path(spark, "import-structured")
    importing.import_records(spark, read_table(spark, tables_dir, "structured_log"), target)
    return tables.stored_facts(spark, target)


# Streaming --------------------------------------------------------------------------


def _line_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    table = f"{tables_dir.rstrip('/')}/log_lines.parquet"
    if tables.is_folder(spark, table):
        return stream_importer.read_line_stream(spark, table)
    return stream_importer.read_line_stream(spark, tables_dir, glob="log_lines.parquet")


def stream_import(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the log lines into fresh fact tables, stop, and resume from the checkpoint; returns the stored rows."""
    configure(spark)
    run = scratch_path(spark, "stream-import")
    for _ in range(2):
        stream_importer.stream_import(spark, _line_stream(spark, tables_dir), f"{run}/target", f"{run}/checkpoint")
    return tables.stored_facts(spark, f"{run}/target")


def stream_host_hourly_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly download volume per host, kept current by the streaming import."""
    configure(spark)
    run = scratch_path(spark, "stream-hourly")
    target = f"{run}/target"
    hook = stream_importer.hourly_bytes_hook(target)
    for _ in range(2):
        stream_importer.stream_import(spark, _line_stream(spark, tables_dir), target, f"{run}/checkpoint", [hook])
    return spark.read.parquet(f"{target}/host_hourly").select("hour", "host", "downloads", "bytes")


def stream_failed_request_alerts(spark: SparkSession, tables_dir: str, threshold: int = 5) -> DataFrame:
    """Fifteen-minute windows in which a node logged at least ``threshold`` unanswered download requests."""
    configure(spark)
    run = scratch_path(spark, "stream-failures")
    book = alerts.WindowAlerts(f"{run}/alerts", threshold)
    for _ in range(2):
        stream_importer.stream_import(
            spark, _line_stream(spark, tables_dir), f"{run}/target", f"{run}/checkpoint", failure_windows="15 minutes", failure_alerts=book
        )
    book.close(spark)
    return book.current(spark).select("node", "window_start", "window_end", F.col("n").alias("failed"))


def stream_error_alerts(spark: SparkSession, tables_dir: str, threshold: int = 20) -> DataFrame:
    """Five-minute windows in which a node logged at least ``threshold`` lines of one alert level."""
    configure(spark)
    run = scratch_path(spark, "stream-errors")
    for _ in range(2):
        book = alerts.error_alerts(spark, _line_stream(spark, tables_dir), f"{run}/alerts", f"{run}/checkpoint", threshold)
    book.close(spark)
    return book.current(spark)


# Client analytics -------------------------------------------------------------------


def co_download_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Co-download families of observations (connected components)."""
    return clients.co_download_components(_staged_accesses(spark, tables_dir))


def similar_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Client pairs with largely the same downloaded observations."""
    return clients.similar_clients(_staged_accesses(spark, tables_dir))


def client_usage_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Client addresses grouped into usage profiles."""
    return clients.client_usage_clusters(_staged_accesses(spark, tables_dir))
