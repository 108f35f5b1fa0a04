"""Streaming jobs: a run that stops and restarts from its checkpoint, with repeats arriving in
later batches, ends with the same tables as one uninterrupted run and as the batch jobs."""

import tempfile

from pyspark.sql import functions as F

from shoplens.functions.logfields import parse_lines
from shoplens.operators import logs
from shoplens.sources.tables import read_table
from shoplens.streaming import jobs


def _split(df, folder, parts):
    """Write `df` as `parts` separate arrivals in `folder`, one file each."""
    for i, piece in enumerate(parts):
        df.where(piece).coalesce(1).write.mode("append").parquet(folder)
        yield i


def _run(start, spark, src, out, ckpt):
    jobs.run_to_end(start(spark, src, out, ckpt, once=True, files_per_batch=1))
    return jobs.read_report(spark, out)


def _rows(df):
    return sorted(map(str, df.collect()))


def test_log_ingest_survives_restart(spark, sf001):
    lines = read_table(spark, sf001, "access_lines")
    src, base = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="run-")
    # First arrivals, then a stop; the rest (and every line again, re-shipped) after a restart.
    halves = [F.col("line_no") % 2 == 0, F.col("line_no") % 2 == 1]
    list(_split(lines, src, halves[:1]))
    run = (spark, src, f"{base}/out", f"{base}/ckpt")
    jobs.run_to_end(jobs.start_access_log_ingest(*run, files_per_batch=1))
    list(_split(lines, src, halves[1:] + [F.lit(True)]))
    jobs.run_to_end(jobs.start_access_log_ingest(*run, files_per_batch=1))
    got = spark.read.parquet(f"{base}/out")
    cols = ["source", "line_no", "line", "ip", "log_date", "hour", "status", "bytes"]
    assert _rows(got.select(*cols)) == _rows(logs.ingest_lines(lines).select(*cols))


def test_status_counts_and_order_revenue_survive_restart(spark, sf001):
    lines = read_table(spark, sf001, "access_lines")
    src, base = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="run-")
    list(_split(lines, src, [F.col("line_no") < 100]))
    _run(jobs.start_status_counts, spark, src, f"{base}/out", f"{base}/ckpt")
    list(_split(lines, src, [F.col("line_no") >= 100]))
    got = _run(jobs.start_status_counts, spark, src, f"{base}/out", f"{base}/ckpt")
    want = (parse_lines(lines).where("log_date is not null and hour is not null and status is not null")
            .groupBy("log_date", "hour", "status").agg(F.count(F.lit(1)).alias("requests")))
    assert _rows(got.select(*want.columns)) == _rows(want)

    orders = read_table(spark, sf001, "shop_orders")
    src2, base2 = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="run-")
    list(_split(orders, src2, [F.col("region") == "Brennmoor"]))
    _run(jobs.start_order_revenue, spark, src2, f"{base2}/out", f"{base2}/ckpt")
    # Everything again: repeats of rows already counted must not count twice.
    list(_split(orders, src2, [F.col("region") != "Brennmoor", F.lit(True)]))
    got2 = _run(jobs.start_order_revenue, spark, src2, f"{base2}/out", f"{base2}/ckpt")
    src3, base3 = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="run-")
    list(_split(orders, src3, [F.lit(True)]))
    once = _run(jobs.start_order_revenue, spark, src3, f"{base3}/out", f"{base3}/ckpt")
    assert _rows(got2) == _rows(once)


def test_price_latest_with_late_corrections(spark, sf001):
    bars = read_table(spark, sf001, "price_bars")
    src, base = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="run-")
    list(_split(bars, src, [F.col("trade_date") >= "2023-01-01", F.col("trade_date") < "2023-01-01"]))
    got = _run(jobs.start_price_latest, spark, src, f"{base}/out", f"{base}/ckpt")
    clean = (bars.where("close is not null and close <> 0").groupBy("symbol", "trade_date")
             .agg(F.max("close").alias("close")))
    want = clean.groupBy("symbol").agg(
        F.max("trade_date").alias("last_date"), F.max_by("close", "trade_date").alias("last_close"),
        F.count(F.lit(1)).alias("trading_days"))
    assert _rows(got.select(*want.columns)) == _rows(want)


def test_report_stays_readable_while_the_next_one_is_published(spark, sf001):
    orders = read_table(spark, sf001, "shop_orders")
    src, base = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="run-")
    list(_split(orders, src, [F.col("region") == "Brennmoor"]))
    first = _run(jobs.start_order_revenue, spark, src, f"{base}/out", f"{base}/ckpt")
    before = _rows(first)
    list(_split(orders, src, [F.col("region") != "Brennmoor"]))
    second = _run(jobs.start_order_revenue, spark, src, f"{base}/out", f"{base}/ckpt")
    assert _rows(first) == before != _rows(second)


def test_refunds_match_once_across_a_restart_with_one_state_store_per_join(spark):
    src, base = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="run-")

    def arrive(orders, refunds):
        sold = spark.createDataFrame(orders, "order_id string, customer_id string, order_date string")
        paid = spark.createDataFrame(refunds, jobs.REFUND_SCHEMA)
        sold.coalesce(1).write.mode("append").parquet(f"{src}/orders")
        paid.coalesce(1).write.mode("append").parquet(f"{src}/refunds")
        query = jobs.start_refund_matches(spark, f"{src}/orders", f"{src}/refunds", f"{base}/out", f"{base}/ckpt", files_per_batch=1)
        jobs.run_to_end(query)
        return query.lastProgress["stateOperators"]

    first = ("o1", "c1", "2023-03-01")
    arrive([first, first, ("o2", "c2", "2023-03-02"), (None, "c3", "2023-03-01"), ("o4", None, "2023-03-01"), ("o5", "c5", "2023-02-30")],
           [("r1", "o1", "c1", 5.0, "2023-03-03"), ("r3", "o3", "c3", 7.0, "2023-03-03"), ("r4", "o4", None, 1.0, "2023-03-03"),
            ("r6", "o5", "c5", 1.0, "2023-03-03")])
    # Repeats of both, the order of a refund that came before it, refunds without id and one that is too late.
    state = arrive([first, ("o3", "c3", "2023-03-01")],
                   [("r1", "o1", "c1", 5.0, "2023-03-03"), ("r2", "o2", "c2", None, "2023-03-05"), (None, "o2", "c2", 9.0, "2023-03-05"),
                    (None, "o2", "c2", 9.0, "2023-03-05"), ("r5", "o1", "c1", 2.0, "2023-07-01")])
    got = spark.read.parquet(f"{base}/out").select("return_id", "order_id", "days", "refund_amount").collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, [("r1", "o1", 2, 5.0), ("r3", "o3", 2, 7.0), ("r2", "o2", 3, None), (None, "o2", 3, 9.0)]))
    assert [x["numStateStoreInstances"] for x in state] == [x["numShufflePartitions"] for x in state]
    # Rows are written without being looked up only to count them.
    assert not any(x["numRowsTotal"] for x in state)
