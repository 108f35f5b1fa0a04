"""Account-transaction jobs over the `account_txns` table, with reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import layout, txns
from shoplens.sources.storage import output_path, shared_root
from shoplens.sources.tables import read_table
from shoplens.sources.writers import overwrite_table


def _txns(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "account_txns")


def load_transactions(raw: DataFrame, out_path: str) -> DataFrame:
    """Drop retries, write invalid-date rows to `<out>/quarantine` and clean rows partitioned
    by tx_month to `<out>/clean`, replacing earlier output; returns the clean table."""
    clean, quarantine = txns.split_txns(raw)
    overwrite_table(quarantine, f"{out_path}/quarantine")
    written = overwrite_table(clean, f"{out_path}/clean", partition_by=["tx_month"])
    return written.select(*clean.columns)


def txn_clean_load(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """The transaction load: retries dropped, invalid dates quarantined, clean rows written by month."""
    return load_transactions(_txns(spark, data_dir), out_path or output_path(spark, data_dir, "transactions"))


def account_running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's balance after each transaction, in date order."""
    clean, _ = txns.split_txns(_txns(spark, data_dir))
    return txns.running_balance(clean)


def account_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account and month: inflow, outflow, net change and transactions."""
    clean, _ = txns.split_txns(_txns(spark, data_dir))
    return txns.account_monthly_summary(clean)


def transaction_reports(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Load and clean the transactions once (the written clean table is the shared input), then
    write the reports by month and type, month and category, and account and month. Returns
    the report by month and type."""
    out = out_path or output_path(spark, data_dir, "transaction_reports")
    clean = load_transactions(_txns(spark, data_dir), f"{out}/load")
    by_type = overwrite_table(txns.monthly_report(clean, "tx_type"), f"{out}/by_type")
    overwrite_table(txns.monthly_report(clean, "category"), f"{out}/by_category")
    overwrite_table(txns.account_monthly_summary(clean), f"{out}/by_account")
    return by_type.select("tx_month", "tx_type", "tx_count", "total_amount")


def shared_table(spark: SparkSession, data_dir: str, level: str = "MEMORY_AND_DISK") -> DataFrame:
    """Deduplicate the transactions once, keep them at `level`, build the category and type
    reports from the kept table and checkpoint them before the table is released."""
    shared_root(spark)
    with layout.shared_table(_txns(spark, data_dir).distinct(), level) as kept:
        reports = layout_reports(kept)
        done = reports.checkpoint(eager=True)
    return done


def layout_reports(kept: DataFrame) -> DataFrame:
    """The category and type reports over one kept transaction table."""
    return txns.group_report(kept, "category", "category").unionByName(txns.group_report(kept, "tx_type", "tx_type"))


def iterate_table(spark: SparkSession, data_dir: str, n: int = 10, state_path: str | None = None) -> DataFrame:
    """amount x i for i = 1..n over the current input, its lineage cut every fifth step. With a
    `state_path` of its own, a run that stopped is resumed from its last cut."""
    txns_df = _txns(spark, data_dir)
    return layout.iterate_table(txns_df, n, state_path=state_path)


# Reference SQL (DuckDB).

_CLEAN = """
SELECT tx_id, account_id, amount, tx_type, CAST(try_strptime(tx_date, '%Y-%m-%d') AS DATE) AS tx_date, category,
       strftime(CAST(try_strptime(tx_date, '%Y-%m-%d') AS DATE), '%Y-%m') AS tx_month
FROM (SELECT DISTINCT ON (tx_id) * FROM account_txns) t
WHERE regexp_full_match(tx_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(tx_date, '%Y-%m-%d') IS NOT NULL
"""

TXN_CLEAN_LOAD_SQL = _CLEAN

ACCOUNT_RUNNING_BALANCE_SQL = f"""
SELECT tx_id, account_id, tx_date, amount,
       CAST(SUM(CAST(amount AS DECIMAL(18,2))) OVER (PARTITION BY account_id ORDER BY tx_date, tx_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS running_balance
FROM ({_CLEAN}) c
"""

ACCOUNT_MONTHLY_SUMMARY_SQL = f"""
SELECT account_id, tx_month,
       CAST(COALESCE(SUM(CASE WHEN amount > 0 THEN CAST(amount AS DECIMAL(18,2)) END), 0) AS DOUBLE) AS inflow,
       CAST(COALESCE(SUM(CASE WHEN amount < 0 THEN CAST(amount AS DECIMAL(18,2)) END), 0) AS DOUBLE) AS outflow,
       CAST(COALESCE(SUM(CASE WHEN amount > 0 THEN CAST(amount AS DECIMAL(18,2)) END), 0)
            + COALESCE(SUM(CASE WHEN amount < 0 THEN CAST(amount AS DECIMAL(18,2)) END), 0) AS DOUBLE) AS net,
       COUNT(*) AS tx_count
FROM ({_CLEAN}) c GROUP BY account_id, tx_month
"""

TRANSACTION_REPORTS_SQL = f"""
SELECT tx_month, tx_type, COUNT(*) AS tx_count, CAST(SUM(CAST(amount AS DECIMAL(18,2))) AS DOUBLE) AS total_amount
FROM ({_CLEAN}) c GROUP BY tx_month, tx_type
"""

SHARED_TABLE_SQL = """
WITH d AS (SELECT DISTINCT * FROM account_txns)
SELECT 'category' AS report, CAST(category AS VARCHAR) AS group_value, COUNT(*) AS tx_count,
       CAST(SUM(CAST(amount AS DECIMAL(18,2))) AS DOUBLE) AS total_amount FROM d GROUP BY category
UNION ALL
SELECT 'tx_type', CAST(tx_type AS VARCHAR), COUNT(*), CAST(SUM(CAST(amount AS DECIMAL(18,2))) AS DOUBLE) FROM d GROUP BY tx_type
"""

ITERATE_TABLE_SQL = """
SELECT *, amount * 1.0 AS iter_1, amount * 2.0 AS iter_2, amount * 3.0 AS iter_3, amount * 4.0 AS iter_4,
       amount * 5.0 AS iter_5, amount * 6.0 AS iter_6, amount * 7.0 AS iter_7, amount * 8.0 AS iter_8,
       amount * 9.0 AS iter_9, amount * 10.0 AS iter_10
FROM account_txns
"""


def average_daily_balance(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Mean and closing balance and overdrawn days per account and month, written as a table."""
    clean, _ = txns.split_txns(_txns(spark, data_dir))
    out = out_path or output_path(spark, data_dir, "average_daily_balance")
    return overwrite_table(txns.average_daily_balance(clean), out)


AVERAGE_DAILY_BALANCE_SQL = f"""
WITH c AS ({_CLEAN}),
     e AS (SELECT last_day(MAX(tx_date)) AS last FROM c),
     f AS (SELECT account_id, date_trunc('month', MIN(tx_date)) AS first FROM c GROUP BY account_id),
     d AS (SELECT account_id, CAST(unnest(generate_series(CAST(first AS TIMESTAMP), CAST(last AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day FROM f, e),
     t AS (SELECT account_id, tx_date AS day, SUM(CAST(amount AS DECIMAL(18,2))) AS total FROM c GROUP BY account_id, tx_date),
     b AS (SELECT account_id, day, SUM(COALESCE(total, 0)) OVER (PARTITION BY account_id ORDER BY day) AS balance FROM d LEFT JOIN t USING (account_id, day))
SELECT account_id, strftime(day, '%Y-%m') AS month, CAST(SUM(balance) AS DOUBLE) / COUNT(*) AS avg_balance,
       CAST(arg_max(balance, day) AS DOUBLE) AS closing_balance, COUNT(*) FILTER (balance < 0) AS overdrawn_days
FROM b GROUP BY ALL
"""
