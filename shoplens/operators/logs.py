"""Access-log reports over parsed lines (see `functions.logfields`).

Every report is a grouped aggregate: Spark aggregates partially inside each map task, so the
crawler IP that writes a tenth of all lines reaches the shuffle as one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.logfields import client_ip, log_seconds, parse_lines
from shoplens.operators.timelines import as_time, with_session


def dedupe_lines(lines: DataFrame) -> DataFrame:
    """One row per (source, line_no): re-shipped repeats are identical, so any copy will do."""
    return lines.dropDuplicates(["source", "line_no"])


def ingest_lines(lines: DataFrame) -> DataFrame:
    """The typed request table: one row per distinct (source, line_no), parsed, with NULL where
    a field cannot be read. No line fails."""
    return parse_lines(dedupe_lines(lines)).select(
        "source",
        F.col("line_no").cast("bigint").alias("line_no"),
        "line",
        "ip",
        "log_date",
        "hour",
        "status",
        "bytes",
    )


def parsed_requests(lines: DataFrame, fields: tuple[str, ...] = ("ip", "log_date", "hour", "status", "bytes")) -> DataFrame:
    """One row per distinct (source, line_no) with the parsed `fields` but without the raw line.

    Re-shipped repeats are identical lines, so parsing before dropping them gives the same rows;
    parsing first runs in the scan tasks and lets the deduplication shuffle carry a few small
    fields instead of lines that can be kilobytes long."""
    parsed = parse_lines(lines, fields=fields).select("source", "line_no", *fields)
    return parsed.dropDuplicates(["source", "line_no"])


def log_overview(lines: DataFrame) -> DataFrame:
    """Number of lines (all of them) and the exact number of distinct non-NULL client IPs."""
    return lines.agg(
        F.count(F.lit(1)).alias("total_lines"),
        F.count_distinct(client_ip("line")).alias("distinct_ips"),
    )


def lines_with_status(lines: DataFrame, code: int = 404) -> DataFrame:
    """Raw lines whose parsed status (second-to-last token) equals `code`."""
    parsed = parse_lines(lines.select("line"), fields=("status",))
    return parsed.where(F.col("status") == F.lit(code)).select("line")


def top_clients(lines: DataFrame, n: int = 10) -> DataFrame:
    """The `n` IPs with the most requests, ties by IP in code-point order (a top-k plan)."""
    return (
        lines.select(client_ip("line").alias("ip"))
        .where(F.col("ip").isNotNull())
        .groupBy("ip")
        .agg(F.count(F.lit(1)).alias("requests"))
        .orderBy(F.col("requests").desc(), F.col("ip").asc())
        .limit(n)
    )


def _is_null_group(key: str):
    """True for the group of NULL keys. Reports group every line and drop that group after
    aggregating: a filter on a parsed field before the aggregate would be pushed below the
    projection into the scan, where Spark evaluates the parse again for the filter."""
    return F.max(F.col(key).isNull()).alias("_null_key")


def hourly_requests(parsed: DataFrame) -> DataFrame:
    """Requests per hour of day as written in the log; empty hours are absent."""
    return (
        parsed.groupBy("hour")
        .agg(F.count(F.lit(1)).alias("requests"), _is_null_group("hour"))
        .where(~F.col("_null_key"))
        .drop("_null_key")
    )


def status_bytes(parsed: DataFrame) -> DataFrame:
    """Bytes sent per status, over lines where both parse."""
    return (
        parsed.groupBy("status")
        .agg(F.sum("bytes").cast("bigint").alias("total_bytes"), F.count("bytes").alias("_n"), _is_null_group("status"))
        .where(~F.col("_null_key") & (F.col("_n") > 0))
        .drop("_null_key", "_n")
    )


def daily_traffic_report(requests: DataFrame) -> DataFrame:
    """Per (log_date, hour) of the request table: requests, distinct IPs, client and server
    error requests (4xx and 5xx), server errors (5xx) and bytes (0 if none)."""
    s = F.col("status")
    return (
        requests.where(F.col("log_date").isNotNull() & F.col("hour").isNotNull())
        .groupBy("log_date", "hour")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_distinct("ip").alias("distinct_ips"),
            F.count(F.when(s.between(400, 599), 1)).alias("error_requests"),
            F.count(F.when(s.between(500, 599), 1)).alias("server_errors"),
            F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("total_bytes"),
        )
    )


def error_rate_by_hour(parsed: DataFrame) -> DataFrame:
    """Per hour: requests with a status, server (5xx) and client (4xx) errors, and the share
    of server errors."""
    st = F.col("status")
    return (
        parsed.groupBy("hour")
        .agg(
            F.count(st).alias("requests"),
            F.count(F.when(st.between(500, 599), 1)).alias("server_errors"),
            F.count(F.when(st.between(400, 499), 1)).alias("client_errors"),
            _is_null_group("hour"),
        )
        .where(~F.col("_null_key") & (F.col("requests") > 0))
        .drop("_null_key")
        .withColumn("error_share", F.col("server_errors").cast("double") / F.col("requests").cast("double"))
    )


def approx_distinct_clients(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct IPs per log date, by HyperLogLog++ with relative standard
    deviation `rsd` (one small sketch per day, merged across tasks)."""
    return (
        parse_lines(lines.select("line"), fields=("ip", "log_date"))
        .groupBy("log_date")
        .agg(
            F.approx_count_distinct("ip", rsd).cast("bigint").alias("approx_ips"),
            F.count("ip").alias("_n"),
            _is_null_group("log_date"),
        )
        .where(~F.col("_null_key") & (F.col("_n") > 0))
        .drop("_null_key", "_n")
    )


def client_sessions(lines: DataFrame, gap_seconds: int = 1800, bucket_seconds: int = 3600) -> DataFrame:
    """Sessions of each client IP: a client's lines in the order of their written time, with a
    new session whenever more than `gap_seconds` pass between two consecutive lines. One row
    per session: ip, session_start and session_end (written local time), requests and
    duration_seconds. Lines without an IP or a valid time are left out. When the lines carry
    source and line_no, re-shipped repeats are counted once.

    A crawler can write a large share of all lines, so sessions are not found with a window
    over a whole IP but within slices of time (see `timelines.with_session`)."""
    keys = [c for c in ("source", "line_no") if c in lines.columns]
    rows = lines.select(*keys, client_ip("line").alias("ip"), log_seconds("line").alias("at"))
    if keys:
        # Re-shipped repeats are identical lines: drop them after the narrow parse, so the
        # shuffle carries (source, line_no, ip, time) rather than whole lines.
        rows = rows.dropDuplicates(keys).drop(*keys)
    rows = rows.where(F.col("ip").isNotNull() & F.col("at").isNotNull())
    return (
        with_session(rows, "ip", "at", gap_seconds, bucket_seconds)
        .groupBy("ip", "session")
        .agg(F.min("at").alias("_s"), F.max("at").alias("_e"), F.count(F.lit(1)).alias("requests"))
        .select(
            "ip",
            as_time(F.col("_s")).alias("session_start"),
            as_time(F.col("_e")).alias("session_end"),
            "requests",
            (F.col("_e") - F.col("_s")).alias("duration_seconds"),
        )
    )


#: Method and target of a request of exactly three parts between the first two double quotes.
REQUEST = r'^[^"]*+"([^ "]++) ([^ "]++) [^ "]++"'


def endpoint_report(lines: DataFrame) -> DataFrame:
    """Per method and endpoint of the deduplicated lines: requests, distinct clients, errors and bytes.
    An endpoint is the path without its query and with every number as `#`."""
    target = F.substring_index(F.regexp_extract("line", REQUEST, 2), "?", 1)
    requests = (
        parse_lines(lines, fields=("ip", "status", "bytes"))
        .withColumn("method", F.regexp_extract("line", REQUEST, 1))
        .withColumn("endpoint", F.regexp_replace(target, "[0-9]+", "#"))
        .select("source", "line_no", "method", "endpoint", "ip", "status", "bytes")
        .dropDuplicates(["source", "line_no"])
    )
    s = F.col("status")
    return requests.where("method <> ''").groupBy("method", "endpoint").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("ip").alias("distinct_ips"),
        F.count(F.when(s.between(400, 499), 1)).alias("client_errors"),
        F.count(F.when(s.between(500, 599), 1)).alias("server_errors"),
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("total_bytes"),
    )
