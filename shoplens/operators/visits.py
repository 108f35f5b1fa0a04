"""What visitors do in the shop and how its servers fare, read from access-log lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.logfields import client_ip, log_seconds, status_code
from shoplens.functions.text import normalize_text
from shoplens.operators.logs import REQUEST
from shoplens.operators.timelines import as_time, nearest_events, sums_within, with_session
from shoplens.sources.writers import written_once

DAY = 86400


def _distinct_requests(lines: DataFrame, **fields: Column) -> DataFrame:
    """The given fields of every distinct line. Lines are parsed before repeats are dropped, so the
    shuffle carries small fields."""
    parsed = lines.select("source", "line_no", *[c.alias(name) for name, c in fields.items()])
    return parsed.dropDuplicates(["source", "line_no"])


def request_target() -> Column:
    """The target of a well-formed request, else an empty text."""
    return F.regexp_extract("line", REQUEST, 2)


def checkout_funnel(lines: DataFrame) -> DataFrame:
    """Per day of first product view: clients (IPs), how many of them later opened the cart, and how
    many the checkout after that. Each step counts from the earliest time strictly after the one before."""
    steps = _distinct_requests(lines, ip=client_ip("line"), at=log_seconds("line"), path=F.substring_index(request_target(), "?", 1))
    steps = steps.where("ip IS NOT NULL AND at IS NOT NULL AND (path LIKE '/products/%' OR path IN ('/cart', '/checkout'))")
    steps = written_once(steps.select("ip", "at", "path"))
    views = steps.where("path LIKE '/products/%'").groupBy("ip").agg(F.min("at").alias("at")).withColumn("viewed", F.col("at"))

    def then(clients: DataFrame, path: str) -> DataFrame:
        opened = steps.where(F.col("path") == path).select("ip", "at", F.lit(0).alias("any")).distinct()
        return nearest_events(clients, opened, "ip", "at", "any", DAY).select("ip", "viewed", F.col("after.time").alias("at"))

    carts = then(views, "/cart")
    checkouts = then(carts.where("at IS NOT NULL"), "/checkout")
    day = F.date_from_unix_date(F.expr(f"cast(viewed div {DAY} AS int)")).alias("log_date")
    report = carts.groupBy(day).agg(F.count(F.lit(1)).alias("viewers"), F.count("at").alias("carts"))
    report = report.join(checkouts.groupBy(day).agg(F.count("at").alias("checkouts")), "log_date", "left")
    report = report.withColumn("checkouts", F.coalesce("checkouts", F.lit(0).cast("long")))
    return report.withColumn("checkout_rate", F.col("checkouts") / F.col("viewers"))


def server_incidents(lines: DataFrame, gap: int = 300) -> DataFrame:
    """Bursts of server errors per log source: at least two errors, each at most `gap` seconds after the
    one before, with the clients they hit and the traffic of this and of all other sources meanwhile."""
    requests = _distinct_requests(lines, ip=client_ip("line"), at=log_seconds("line"), status=status_code("line"))
    failed = F.coalesce(F.col("status").between(500, 599), F.lit(False))
    requests = written_once(requests.where("at IS NOT NULL").select("source", "ip", "at", failed.alias("failed")))
    errors = requests.where("failed").select("source", "ip", "at")
    incidents = (
        with_session(errors, "source", "at", gap, 3600).groupBy("source", "session")
        .agg(F.min("at").alias("start"), F.max("at").alias("end"), F.count(F.lit(1)).alias("server_errors"), F.count_distinct("ip").alias("clients"))
        .where("server_errors > 1").drop("session")
    )
    traffic = requests.select("source", "at", F.lit(1).alias("lines"), F.col("failed").cast("int").alias("errors"))
    spans = incidents.select("source", "start", "end")
    own = sums_within(spans, traffic, ["source"], ["lines"]).withColumnRenamed("lines", "requests")
    everywhere = sums_within(spans.select("start", "end"), traffic, [], ["lines", "errors"])
    return incidents.join(own, ["source", "start", "end"]).join(everywhere, ["start", "end"]).select(
        "source", as_time(F.col("start")).alias("start_time"), as_time(F.col("end")).alias("end_time"), "server_errors", "clients",
        "requests", (F.col("lines") - F.col("requests")).alias("other_requests"),
        (F.col("errors") - F.col("server_errors")).alias("other_server_errors"),
    )


def decoded(value: Column) -> Column:
    """URL text decoded once as UTF-8, with `+` as a space. Text with a `%` that lacks its two digits or
    with bytes that are not UTF-8 stays as written."""
    unknown = "�"
    plain = F.try_url_decode(value)
    # The decoder writes U+FFFD for bytes that are not UTF-8; the text may also hold that letter itself.
    held = F.regexp_count(value, F.lit(f"{unknown}|(?i)%EF%BF%BD"))
    broken = value.rlike("%(?![0-9A-Fa-f]{2})") | (F.regexp_count(plain, F.lit(unknown)) > held)
    return F.when(broken, value).otherwise(plain)


def query_parameter(target: Column, name: str) -> Column:
    """Value of the first parameter of that exact name in a request target, as written; null if it has none."""
    query = F.when(F.contains(target, F.lit("?")), F.regexp_replace(target, r"(?s)^[^?]*+\?", ""))
    own = F.get(F.filter(F.split(query, "&"), lambda p: F.substring_index(p, "=", 1) == name), F.lit(0))
    return F.when(F.contains(own, F.lit("=")), F.regexp_replace(own, r"(?s)^[^=]*+=", "")).otherwise(F.when(own.isNotNull(), ""))


def search_terms(lines: DataFrame) -> DataFrame:
    """Requests, clients and failures per normalized search term of the shop's search page."""
    requests = _distinct_requests(
        lines, ip=client_ip("line"), status=status_code("line"), path=F.substring_index(request_target(), "?", 1),
        written=query_parameter(request_target(), "q"),
    )
    found = requests.where("path = '/search' AND written IS NOT NULL").select("ip", "status", normalize_text(decoded(F.col("written"))).alias("term"))
    return found.groupBy("term").agg(
        F.count(F.lit(1)).alias("requests"), F.count_distinct("ip").alias("clients"),
        F.count(F.when(F.col("status").between(400, 599), 1)).alias("failed"),
    )
