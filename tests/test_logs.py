"""Log parsing and log reports on small hand-made lines, including malformed ones."""

import datetime as dt

from pyspark.sql import Row

from shoplens.functions.logfields import parse_lines
from shoplens.operators import logs

# Made-up log lines for the test, covering the odd shapes a front server writes.
LINES = [
    ("a.log", 1, '10.0.0.1 - - [01/Oct/2023:09:10:11 -0700] "GET /status/404 HTTP/1.1" 200 512'),
    ("a.log", 2, '10.0.0.2 - u1 [01/Oct/2023:23:59:59 +0900] "GET /x HTTP/1.1" 404 -'),
    ("a.log", 2, '10.0.0.2 - u1 [01/Oct/2023:23:59:59 +0900] "GET /x HTTP/1.1" 404 -'),
    ("a.log", 3, ""),
    ("a.log", 4, "   "),
    ("a.log", 5, "10.0.0.3"),
    ("a.log", 6, '10.0.0.3 - - [02/Oct/2023:10:5'),
    ("b.log", 1, '10.0.0.4 - - [02/Oct/2023:00:00:01 +0000] "GET /a HTTP/1.1" 500 10 "-" "agent/1.0"'),
    ("b.log", 2, '10.0.0.4 - - [31/Feb/2023:25:00:01 +0000] "\\x16\\x03\\x01" 400 7  '),
    ("b.log", 3, ' 10.0.0.5 - - [02/Oct/2023:01:02:03 +0000] "GET / HTTP/1.1" 304 -'),
]


def _lines(spark):
    return spark.createDataFrame(LINES, "source string, line_no bigint, line string")


def test_parse_fields(spark):
    rows = {(r.source, r.line_no): r for r in parse_lines(_lines(spark)).collect()}
    r = rows[("a.log", 1)]
    assert (r.ip, r.log_date, r.hour, r.status, r.bytes) == ("10.0.0.1", dt.date(2023, 10, 1), 9, 200, 512)
    r = rows[("a.log", 2)]
    assert (r.hour, r.status, r.bytes) == (23, 404, 0)
    for key in [("a.log", 3), ("a.log", 4)]:
        r = rows[key]
        assert (r.ip, r.log_date, r.hour, r.status, r.bytes) == (None, None, None, None, None)
    assert rows[("a.log", 5)].status is None and rows[("a.log", 5)].ip == "10.0.0.3"
    r = rows[("a.log", 6)]
    assert (r.log_date, r.hour, r.status, r.bytes) == (dt.date(2023, 10, 2), 10, None, None)
    r = rows[("b.log", 1)]
    assert r.hour == 0 and r.status is None
    r = rows[("b.log", 2)]
    assert (r.log_date, r.hour, r.status, r.bytes) == (None, None, 400, 7)
    assert rows[("b.log", 3)].ip is None and rows[("b.log", 3)].status == 304


def test_overview_counts_every_line(spark):
    out = logs.log_overview(_lines(spark)).first()
    assert out == Row(total_lines=10, distinct_ips=4)


def test_lines_with_status_ignores_numbers_in_path(spark):
    got = [r.line for r in logs.lines_with_status(_lines(spark), 404).collect()]
    assert len(got) == 2 and all('" 404 -' in line for line in got)


def test_top_clients_ties_by_ip(spark):
    got = [tuple(r) for r in logs.top_clients(_lines(spark), 3).collect()]
    assert got == [("10.0.0.2", 2), ("10.0.0.3", 2), ("10.0.0.4", 2)]


def test_ingest_drops_reshipped_repeats(spark):
    assert logs.ingest_lines(_lines(spark)).count() == 9


def test_traffic_report(spark):
    report = logs.daily_traffic_report(logs.ingest_lines(_lines(spark)))
    rows = {(r.log_date, r.hour): r for r in report.collect()}
    r = rows[(dt.date(2023, 10, 2), 0)]
    assert (r.requests, r.distinct_ips, r.error_requests, r.server_errors, r.total_bytes) == (1, 1, 0, 0, 0)
    r = rows[(dt.date(2023, 10, 1), 23)]
    assert (r.requests, r.error_requests, r.server_errors, r.total_bytes) == (1, 1, 0, 0)


def test_empty_input(spark):
    empty = spark.createDataFrame([], "source string, line_no bigint, line string")
    assert logs.log_overview(empty).first() == Row(total_lines=0, distinct_ips=0)
    assert logs.top_clients(empty).count() == 0
    assert logs.hourly_requests(parse_lines(empty)).count() == 0


def _brute_sessions(rows, gap):
    out = []
    by_ip = {}
    for ip, t in rows:
        by_ip.setdefault(ip, []).append(t)
    for ip, ts in by_ip.items():
        ts.sort()
        start = prev = ts[0]
        n = 1
        for t in ts[1:]:
            if (t - prev).total_seconds() > gap:
                out.append((ip, start, prev, n))
                start, n = t, 0
            n += 1
            prev = t
        out.append((ip, start, prev, n))
    return sorted(out)


def test_sessions_match_brute_force(spark):
    base = dt.datetime(2023, 10, 1, 0, 0, 0)
    offsets = {
        # Made-up clients: a busy one crossing many hour buckets, one with gaps exactly on the
        # limit and one second over it, and a line stamped late.
        "10.0.0.9": [i * 600 for i in range(40)] + [40 * 600 + 1801, 40 * 600 + 1801 + 3600 * 5],
        "10.0.0.8": [0, 1800, 3600, 5401, 5401, 9000],
        "10.0.0.7": [7200, 100, 7300],
    }
    lines, truth = [], []
    n = 0
    for ip, offs in offsets.items():
        for o in offs:
            t = base + dt.timedelta(seconds=o)
            stamp = t.strftime("%d/%b/%Y:%H:%M:%S")
            lines.append(("s.log", n, f'{ip} - - [{stamp} +0900] "GET / HTTP/1.1" 200 1'))
            truth.append((ip, t))
            n += 1
    lines.append(("s.log", n, "garbage line"))
    df = spark.createDataFrame(lines, "source string, line_no bigint, line string")
    got = sorted((r.ip, r.session_start, r.session_end, r.requests) for r in logs.client_sessions(df).collect())
    assert got == _brute_sessions(truth, 1800)
    assert all(r.duration_seconds >= 0 for r in logs.client_sessions(df).collect())


def test_ingest_log_files_writes_the_request_table(spark, tmp_path):
    from shoplens.plans.logs import ingest_log_files

    # Made-up log files for the test, one per server.
    logs_dir = tmp_path / "logs"
    (logs_dir / "edge01").mkdir(parents=True)
    (logs_dir / "edge02").mkdir(parents=True)
    (logs_dir / "edge01" / "access.log").write_text(
        '10.0.0.1 - - [01/Oct/2023:09:00:00 +0900] "GET /a HTTP/1.1" 200 10\n'
        '10.0.0.2 - - [02/Oct/2023:10:00:00 +0900] "GET /b HTTP/1.1" 404 -\n'
    )
    (logs_dir / "edge02" / "access.log").write_text("cut short\n")
    out = ingest_log_files(spark, str(logs_dir), str(tmp_path / "requests"))
    rows = sorted((r.source, r.line_no, r.status, r.bytes, r.hour) for r in out.collect())
    assert rows == [("edge01/access.log", 1, 200, 10, 9), ("edge01/access.log", 2, 404, 0, 10),
                    ("edge02/access.log", 1, None, None, None)]
    assert sorted(p.name for p in (tmp_path / "requests").iterdir() if p.name.startswith("log_date=")) == [
        "log_date=2023-10-01", "log_date=2023-10-02", "log_date=__HIVE_DEFAULT_PARTITION__"]
