"""The streaming jobs.

Exactly-once output:
- the ingest appends to a Parquet file sink, whose commit log lists the files of every
  finished batch, so a batch replayed after a crash never shows up twice;
- running reports are aggregates in the state store, and each batch publishes the complete current
  result as a new version of the report, so replaying a batch only publishes the same result again.

Repeats are dropped with streaming deduplication: the keys seen so far live in the state
store, partitioned over the shuffle partitions, so a repeat arriving much later, or after a
restart, is still recognised. No watermark is used, because a repeat may arrive any time
later; the state therefore grows with the number of distinct keys, which is why the
RocksDB state store (kept on local disk, checkpointed incrementally) is selected when the
session has not chosen one.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shoplens.functions.dates import month_text, parse_iso_date
from shoplens.functions.logfields import parse_lines
from shoplens.functions.money import as_money

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

ACCESS_LINE_SCHEMA = "source string, line_no bigint, line string"
ORDER_SCHEMA = (
    "order_id string, customer_id string, product_id string, category string, amount double, "
    "quantity int, order_date string, delivery_date string, status string, region string"
)
REFUND_SCHEMA = "return_id string, order_id string, customer_id string, refund_amount double, refund_date string"
PRICE_SCHEMA = (
    "symbol string, trade_date date, open double, high double, low double, close double, volume bigint"
)


def _use_rocksdb(spark: SparkSession) -> None:
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB)


def _use_one_store_per_join(spark: SparkSession) -> None:
    """Joins keep both sides in one state store a partition, where the older default has four to open, commit and
    upload in every batch. Needs RocksDB; a job restarted from an older checkpoint keeps the stores it has."""
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass") == ROCKSDB:
        spark.conf.set("spark.sql.streaming.join.stateFormatVersion", "3")


def _write_state_without_counting(spark: SparkSession) -> None:
    """RocksDB looks a key up before each write and removal only to count the rows it holds. Sessions that monitor
    `numRowsTotal` set this option to true and keep the count."""
    key = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, "false")


def read_stream(spark: SparkSession, folder: str, schema: str | StructType, files_per_batch: int | None = None) -> DataFrame:
    """A stream over the Parquet files arriving in `folder`, oldest first."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _trigger(writer, once: bool, interval: str):
    return writer.trigger(availableNow=True) if once else writer.trigger(processingTime=interval)


def _publish_to(path: str):
    """Writes each batch's complete report to a folder of its own and then names that folder in the
    report's list of versions, so a reader never meets a half-written report."""

    def write(batch: DataFrame, batch_id: int) -> None:
        version = f"{batch_id}-{uuid.uuid4().hex}"
        batch.write.parquet(f"{path}/versions/{version}")
        entry = batch.sparkSession.range(1).select(
            F.lit(version).alias("version"), F.lit(time.time_ns()).alias("published")
        )
        entry.coalesce(1).write.mode("append").parquet(f"{path}/published")

    return write


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """The report that a streaming job last finished at `path`. It stays readable while the job
    publishes newer ones; older versions are kept until storage rules expire them."""
    latest = spark.read.schema("version string, published long").parquet(f"{path}/published")
    return spark.read.parquet(f"{path}/versions/{latest.agg(F.max_by('version', 'published')).first()[0]}")


def start_access_log_ingest(spark: SparkSession, source: str, out_path: str, checkpoint: str,
                            once: bool = True, files_per_batch: int | None = None,
                            interval: str = "1 minute") -> StreamingQuery:
    """Parse arriving log lines into the request table at `out_path` (partitioned by log_date),
    one row per (source, line_no) across all batches and restarts."""
    _use_rocksdb(spark)
    lines = read_stream(spark, source, ACCESS_LINE_SCHEMA, files_per_batch)
    parsed = parse_lines(lines.dropDuplicates(["source", "line_no"])).select(
        "source", "line_no", "line", "ip", "log_date", "hour", "status", "bytes"
    )
    writer = (
        parsed.writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("log_date")
        .option("checkpointLocation", checkpoint)
        .option("path", out_path)
    )
    return _trigger(writer, once, interval).start()


def start_status_counts(spark: SparkSession, source: str, out_path: str, checkpoint: str,
                        once: bool = True, files_per_batch: int | None = None,
                        interval: str = "1 minute") -> StreamingQuery:
    """Running request counts per (log_date, hour, status) over arriving log lines; every line
    counts, late ones in the hour written on them. The report has one row per day, hour and
    status, so writing it whole each batch stays cheap."""
    _use_rocksdb(spark)
    parsed = parse_lines(read_stream(spark, source, ACCESS_LINE_SCHEMA, files_per_batch))
    counts = (
        parsed.where(F.col("log_date").isNotNull() & F.col("hour").isNotNull() & F.col("status").isNotNull())
        .groupBy("log_date", "hour", "status")
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(_publish_to(out_path))
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, once, interval).start()


def start_price_latest(spark: SparkSession, source: str, out_path: str, checkpoint: str,
                       once: bool = True, files_per_batch: int | None = None,
                       interval: str = "1 minute") -> StreamingQuery:
    """Latest clean close per symbol over arriving bars and corrections: NULL and 0 closes are
    dropped; the latest date wins and, on that date, the greatest close. trading_days counts the
    distinct dates with a clean bar, from a per-symbol set that the calendar bounds."""
    _use_rocksdb(spark)
    bars = read_stream(spark, source, PRICE_SCHEMA, files_per_batch)
    latest = (
        bars.where(F.col("close").isNotNull() & (F.col("close") != 0))
        .groupBy("symbol")
        .agg(
            F.max(F.struct("trade_date", "close")).alias("_last"),
            F.size(F.collect_set("trade_date")).cast("bigint").alias("trading_days"),
        )
        .select(
            "symbol",
            F.col("_last.trade_date").alias("last_date"),
            F.col("_last.close").alias("last_close"),
            "trading_days",
        )
    )
    writer = (
        latest.writeStream.outputMode("complete")
        .foreachBatch(_publish_to(out_path))
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, once, interval).start()


def start_order_revenue(spark: SparkSession, source: str, out_path: str, checkpoint: str,
                        once: bool = True, files_per_batch: int | None = None,
                        interval: str = "1 minute") -> StreamingQuery:
    """Revenue and rows per (month, category) over arriving order exports; rows equal in every
    column count once, however late the repeat. Rows without a valid order date are left out."""
    _use_rocksdb(spark)
    orders = read_stream(spark, source, ORDER_SCHEMA, files_per_batch).dropDuplicates()
    dated = orders.withColumn("_d", parse_iso_date("order_date")).where(F.col("_d").isNotNull())
    report = (
        dated.groupBy(month_text("_d").alias("month"), F.col("category"))
        .agg(F.sum(as_money("amount")).alias("_rev"), F.count(F.lit(1)).alias("order_rows"))
        .select("month", "category", F.col("_rev").cast("double").alias("revenue"), "order_rows")
    )
    writer = (
        report.writeStream.outputMode("complete")
        .foreachBatch(_publish_to(out_path))
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, once, interval).start()


def start_refund_matches(spark: SparkSession, orders: str, refunds: str, out_path: str, checkpoint: str,
                         late_days: int = 7, within_days: int = 90, once: bool = True,
                         files_per_batch: int | None = None, interval: str = "1 minute") -> StreamingQuery:
    """Append a row to the table at `out_path` for every refund and the day of an order that it matches: same
    order and customer, ordered at most `within_days` before the refund.

    Both streams arrive in the order of their dates, any row up to `late_days` late. Repeats count
    once. An order is forgotten once no refund can match it any more, and a refund once no order
    can, so the state follows the window and not the history."""
    _use_rocksdb(spark)
    _use_one_store_per_join(spark)
    _write_state_without_counting(spark)
    # A row of the last allowed day must not count as late, so the watermark waits one day more.
    delay = f"{late_days + 1} days"
    day = lambda column: parse_iso_date(column).cast("timestamp")
    sold = (
        read_stream(spark, orders, ORDER_SCHEMA, files_per_batch)
        .select("order_id", "customer_id", day("order_date").alias("ordered"))
        .where("order_id IS NOT NULL AND ordered IS NOT NULL")
        .withWatermark("ordered", delay).dropDuplicates(["order_id", "customer_id", "ordered"])
    )
    paid = (
        read_stream(spark, refunds, REFUND_SCHEMA, files_per_batch)
        .select("return_id", F.col("order_id").alias("refunded"), F.col("customer_id").alias("payee"), "refund_amount", day("refund_date").alias("paid"))
        .where("paid IS NOT NULL")
        .withWatermark("paid", delay).dropDuplicates(["return_id", "paid"])
    )
    match = F.expr(f"""order_id = refunded AND customer_id = payee
                       AND paid >= ordered AND paid <= ordered + INTERVAL {within_days} DAYS""")
    order_date, refund_date = F.to_date("ordered"), F.to_date("paid")
    matches = sold.join(paid, match).select(
        "return_id", "order_id", "customer_id", order_date.alias("order_date"), refund_date.alias("refund_date"),
        F.date_diff(refund_date, order_date).alias("days"), "refund_amount",
    )
    writer = (
        matches.writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", checkpoint).option("path", out_path)
    )
    return _trigger(writer, once, interval).start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for a query started with `once=True` to consume what is available and stop; raise
    its error if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
