"""Jobs on visitors and servers over the `access_lines` table, with reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import visits
from shoplens.plans.logs import ACCESS_LOG_INGEST_SQL
from shoplens.sources.storage import output_path
from shoplens.sources.tables import read_table
from shoplens.sources.writers import overwrite_table


def checkout_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clients who viewed a product, then opened the cart, then the checkout, by day of the view."""
    return visits.checkout_funnel(read_table(spark, data_dir, "access_lines"))


def server_incidents(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Bursts of server errors per log source with the traffic meanwhile, written as a table."""
    found = visits.server_incidents(read_table(spark, data_dir, "access_lines"))
    return overwrite_table(found, out_path or output_path(spark, data_dir, "server_incidents"))


def search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, clients and failures per search term."""
    return visits.search_terms(read_table(spark, data_dir, "access_lines"))


# Reference SQL (DuckDB).

_REQUESTS = f"""
r AS (SELECT *, regexp_extract(line, '^[^"]*"([^ "]+) ([^ "]+) [^ "]+"', 2) AS target,
             CAST(try_strptime(regexp_extract(line, '^[^\\[]*\\[([0-9]{{2}}/[A-Za-z]{{3}}/[0-9]{{4}}:[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})', 1),
                               '%d/%b/%Y:%H:%M:%S') AS TIMESTAMP) AS moment
      FROM ({ACCESS_LOG_INGEST_SQL}) i)
"""

CHECKOUT_FUNNEL_SQL = f"""
WITH {_REQUESTS},
     s AS (SELECT ip, moment, split_part(target, '?', 1) AS path FROM r WHERE ip IS NOT NULL AND moment IS NOT NULL AND target <> ''),
     v AS (SELECT ip, MIN(moment) AS viewed FROM s WHERE starts_with(path, '/products/') GROUP BY ip),
     c AS (SELECT v.ip, v.viewed, MIN(s.moment) AS cart FROM v LEFT JOIN s ON s.ip = v.ip AND s.path = '/cart' AND s.moment > v.viewed GROUP BY ALL),
     k AS (SELECT c.ip, c.viewed, c.cart, MIN(s.moment) AS checkout FROM c LEFT JOIN s ON s.ip = c.ip AND s.path = '/checkout' AND s.moment > c.cart GROUP BY ALL)
SELECT CAST(viewed AS DATE) AS log_date, COUNT(*) AS viewers, COUNT(cart) AS carts, COUNT(checkout) AS checkouts,
       COUNT(checkout) / CAST(COUNT(*) AS DOUBLE) AS checkout_rate
FROM k GROUP BY 1
"""

SERVER_INCIDENTS_SQL = f"""
WITH {_REQUESTS},
     t AS (SELECT source, ip, moment, coalesce(status BETWEEN 500 AND 599, false) AS failed FROM r WHERE moment IS NOT NULL),
     g AS (SELECT *, coalesce(moment - lag(moment) OVER (PARTITION BY source ORDER BY moment) > INTERVAL 300 SECOND, true) AS opens FROM t WHERE failed),
     n AS (SELECT *, SUM(CAST(opens AS INT)) OVER (PARTITION BY source ORDER BY moment ROWS UNBOUNDED PRECEDING) AS number FROM g),
     i AS (SELECT source, MIN(moment) AS start_time, MAX(moment) AS end_time, COUNT(*) AS server_errors, COUNT(DISTINCT ip) AS clients
           FROM n GROUP BY source, number HAVING COUNT(*) > 1)
SELECT i.source, start_time, end_time, server_errors, clients, COUNT(*) FILTER (t.source = i.source) AS requests,
       COUNT(*) FILTER (t.source <> i.source) AS other_requests, COUNT(*) FILTER (t.source <> i.source AND failed) AS other_server_errors
FROM i JOIN t ON t.moment BETWEEN start_time AND end_time GROUP BY ALL
"""
