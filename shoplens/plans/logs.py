"""Access-log jobs over the `access_lines` table (source, line_no, line), with reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.functions.logfields import parse_lines
from shoplens.operators import logs
from shoplens.sources.files import read_log_files, read_shipped_lines
from shoplens.sources.storage import output_path
from shoplens.sources.tables import read_table
from shoplens.sources.writers import overwrite_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "access_lines")


def _lines_to_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text of the raw lines alone."""
    return _lines(spark, data_dir).select("line")


def ingest_access_log(lines: DataFrame, out_path: str) -> DataFrame:
    """Parse raw lines into the request table, drop re-shipped repeats and write it partitioned
    by log_date, replacing any earlier output; returns the table read back."""
    table = logs.ingest_lines(lines)
    written = overwrite_table(table, out_path, partition_by=["log_date"])
    return written.select("source", "line_no", "line", "ip", "log_date", "hour", "status", "bytes")


def ingest_log_files(spark: SparkSession, logs_path: str, out_path: str) -> DataFrame:
    """The request table from raw log files under `logs_path` (see `read_log_files`)."""
    return ingest_access_log(read_log_files(spark, logs_path, base=logs_path), out_path)


def load_log_files(spark: SparkSession, logs_path: str, out_path: str) -> DataFrame:
    """The lines of all raw log files under `logs_path` with their file and line number, written as a table
    that a rerun replaces (see `read_log_files`)."""
    return overwrite_table(read_log_files(spark, logs_path, base=logs_path), out_path)


def ingest_shipped_lines(spark: SparkSession, lines_path: str, out_path: str) -> DataFrame:
    """The request table from a log shipper's text files (see `read_shipped_lines`)."""
    return ingest_access_log(read_shipped_lines(spark, lines_path), out_path)


def log_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of log lines and of distinct client IPs."""
    return logs.log_overview(_lines(spark, data_dir))


def lines_with_status(spark: SparkSession, data_dir: str, code: int = 404) -> DataFrame:
    """Raw log lines whose parsed status equals `code`."""
    return logs.lines_with_status(_lines_to_parse(spark, data_dir), code)


def top_clients(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The `n` client IPs with the most requests."""
    return logs.top_clients(_lines(spark, data_dir), n)


def hourly_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per hour of day as written in the log."""
    return logs.hourly_requests(parse_lines(_lines_to_parse(spark, data_dir), fields=("hour",)))


def status_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes sent per HTTP status."""
    return logs.status_bytes(parse_lines(_lines_to_parse(spark, data_dir), fields=("status", "bytes")))


def error_rate_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour, requests, server and client errors and the server-error share."""
    return logs.error_rate_by_hour(parse_lines(_lines_to_parse(spark, data_dir), fields=("hour", "status")))


def approx_distinct_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct client IPs per day (HyperLogLog++)."""
    return logs.approx_distinct_clients(_lines_to_parse(spark, data_dir))


def session_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client sessions (30-minute gaps) over the deduplicated request lines."""
    return logs.client_sessions(_lines(spark, data_dir))


def daily_traffic_report(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Per day and hour traffic from the deduplicated request table, written as a table."""
    report = logs.daily_traffic_report(logs.parsed_requests(_lines(spark, data_dir)))
    return overwrite_table(report, out_path or output_path(spark, data_dir, "daily_traffic_report"))


# Reference SQL (DuckDB). The parsing rules are restated with DuckDB's string functions.

_AFTER = "CASE WHEN instr(line, '[') > 0 THEN substr(line, instr(line, '[') + 1) END"
_TOKS = r"CASE WHEN regexp_replace(line, '^\s+|\s+$', '', 'g') = '' THEN []::VARCHAR[] ELSE string_split_regex(regexp_replace(line, '^\s+|\s+$', '', 'g'), '\s+') END"

PARSED_LINES_SQL = f"""
WITH a AS (SELECT *, {_AFTER} AS after, {_TOKS} AS toks FROM access_lines),
     b AS (SELECT *, string_split(after, ':') AS parts,
                  CASE WHEN len(toks) >= 2 THEN toks[len(toks) - 1] END AS st,
                  CASE WHEN len(toks) >= 2 THEN toks[len(toks)] END AS bt FROM a)
SELECT source, line_no, line,
       NULLIF(split_part(line, ' ', 1), '') AS ip,
       CAST(try_strptime(NULLIF(regexp_extract(after, '^([0-9]{{2}}/[A-Za-z]{{3}}/[0-9]{{4}})', 1), ''), '%d/%b/%Y') AS DATE) AS log_date,
       CASE WHEN len(parts) >= 3 AND regexp_full_match(parts[2], '[+-]?[0-9]+')
                 AND TRY_CAST(parts[2] AS INTEGER) BETWEEN 0 AND 23 THEN TRY_CAST(parts[2] AS INTEGER) END AS hour,
       CASE WHEN regexp_full_match(st, '[+-]?[0-9]+') THEN TRY_CAST(st AS INTEGER) END AS status,
       CASE WHEN bt = '-' THEN CAST(0 AS BIGINT) WHEN regexp_full_match(bt, '[+-]?[0-9]+') THEN TRY_CAST(bt AS BIGINT) END AS bytes
FROM b
"""

ACCESS_LOG_INGEST_SQL = f"""
WITH p AS ({PARSED_LINES_SQL})
SELECT DISTINCT ON (source, line_no) source, line_no, line, ip, log_date, hour, status, bytes FROM p
"""

LOG_OVERVIEW_SQL = """
SELECT COUNT(*) AS total_lines, COUNT(DISTINCT NULLIF(split_part(line, ' ', 1), '')) AS distinct_ips FROM access_lines
"""

LINES_WITH_STATUS_SQL = f"""
SELECT line FROM ({PARSED_LINES_SQL}) p WHERE status = 404
"""

TOP_CLIENTS_SQL = """
SELECT NULLIF(split_part(line, ' ', 1), '') AS ip, COUNT(*) AS requests FROM access_lines
WHERE NULLIF(split_part(line, ' ', 1), '') IS NOT NULL
GROUP BY 1 ORDER BY requests DESC, ip ASC LIMIT 10
"""

HOURLY_REQUESTS_SQL = f"""
SELECT hour, COUNT(*) AS requests FROM ({PARSED_LINES_SQL}) p WHERE hour IS NOT NULL GROUP BY hour
"""

STATUS_BYTES_SQL = f"""
SELECT status, CAST(SUM(bytes) AS BIGINT) AS total_bytes FROM ({PARSED_LINES_SQL}) p
WHERE status IS NOT NULL AND bytes IS NOT NULL GROUP BY status
"""

ERROR_RATE_BY_HOUR_SQL = f"""
SELECT hour, COUNT(*) AS requests,
       COUNT(CASE WHEN status BETWEEN 500 AND 599 THEN 1 END) AS server_errors,
       COUNT(CASE WHEN status BETWEEN 400 AND 499 THEN 1 END) AS client_errors,
       CAST(COUNT(CASE WHEN status BETWEEN 500 AND 599 THEN 1 END) AS DOUBLE) / CAST(COUNT(*) AS DOUBLE) AS error_share
FROM ({PARSED_LINES_SQL}) p WHERE hour IS NOT NULL AND status IS NOT NULL GROUP BY hour
"""

DAILY_TRAFFIC_REPORT_SQL = f"""
SELECT log_date, hour, COUNT(*) AS requests, COUNT(DISTINCT ip) AS distinct_ips,
       COUNT(CASE WHEN status BETWEEN 400 AND 599 THEN 1 END) AS error_requests,
       COUNT(CASE WHEN status BETWEEN 500 AND 599 THEN 1 END) AS server_errors,
       CAST(COALESCE(SUM(bytes), 0) AS BIGINT) AS total_bytes
FROM ({ACCESS_LOG_INGEST_SQL}) i WHERE log_date IS NOT NULL AND hour IS NOT NULL GROUP BY log_date, hour
"""

SESSION_REQUESTS_SQL = r"""
WITH d AS (SELECT DISTINCT ON (source, line_no) line FROM access_lines),
     p AS (SELECT NULLIF(split_part(line, ' ', 1), '') AS ip,
                  CAST(try_strptime(regexp_extract(line, '^[^\[]*\[([0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2})', 1),
                                    '%d/%b/%Y:%H:%M:%S') AS TIMESTAMP) AS ts FROM d),
     q AS (SELECT ip, ts, CASE WHEN ts - lag(ts) OVER (PARTITION BY ip ORDER BY ts) > INTERVAL 1800 SECOND THEN 1 ELSE 0 END AS new
           FROM p WHERE ip IS NOT NULL AND ts IS NOT NULL),
     r AS (SELECT ip, ts, SUM(new) OVER (PARTITION BY ip ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM q)
SELECT ip, MIN(ts) AS session_start, MAX(ts) AS session_end, COUNT(*) AS requests,
       CAST(epoch(MAX(ts)) - epoch(MIN(ts)) AS BIGINT) AS duration_seconds
FROM r GROUP BY ip, sid
"""


def endpoint_report(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Requests, clients, errors and bytes per method and endpoint, written as a table."""
    return overwrite_table(logs.endpoint_report(_lines(spark, data_dir)), out_path or output_path(spark, data_dir, "endpoint_report"))


ENDPOINT_REPORT_SQL = f"""
WITH r AS (SELECT *, regexp_extract(line, '^[^"]*"([^ "]+) ([^ "]+) [^ "]+"', ['method', 'target']) AS request FROM ({ACCESS_LOG_INGEST_SQL}) i)
SELECT request.method AS method, regexp_replace(split_part(request.target, '?', 1), '[0-9]+', '#', 'g') AS endpoint,
       COUNT(*) AS requests, COUNT(DISTINCT ip) AS distinct_ips, COUNT(*) FILTER (status BETWEEN 400 AND 499) AS client_errors,
       COUNT(*) FILTER (status BETWEEN 500 AND 599) AS server_errors, CAST(COALESCE(SUM(bytes), 0) AS BIGINT) AS total_bytes
FROM r WHERE request.method <> '' GROUP BY ALL
"""
