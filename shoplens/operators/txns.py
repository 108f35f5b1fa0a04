"""Account transactions: cleaning, running balances and monthly reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.dates import month_text, parse_iso_date
from shoplens.functions.money import as_money, exact_sum


def split_txns(txns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine). Retries repeat a row whole, so distinct rows are kept. Rows whose
    tx_date is not a valid yyyy-MM-dd date go to the quarantine with reason 'tx_date'; the
    others get a typed tx_date and tx_month."""
    once = txns.distinct().withColumn("_d", parse_iso_date("tx_date"))
    clean = once.where(F.col("_d").isNotNull()).select(
        "tx_id", "account_id", "amount", "tx_type", F.col("_d").alias("tx_date"), "category",
        month_text("_d").alias("tx_month"),
    )
    quarantine = once.where(F.col("_d").isNull()).drop("_d").withColumn("reason", F.lit("tx_date"))
    return clean, quarantine


def running_balance(clean: DataFrame) -> DataFrame:
    """Balance of each account after each transaction, in (tx_date, tx_id) order, exact.

    An account with many rows is not one task: the balance is the account's total of earlier
    days (a window over one row per account and day, which the calendar bounds) plus the
    running total within the day (a window over one account-day). Both read one shuffle of
    the rows by (account, day)."""
    x = as_money("amount")
    rows = clean.select("tx_id", "account_id", "tx_date", "amount").repartition("account_id", "tx_date")
    daily = rows.groupBy("account_id", "tx_date").agg(F.sum(x).alias("_day_total"))
    before = F.sum("_day_total").over(
        Window.partitionBy("account_id").orderBy("tx_date").rowsBetween(Window.unboundedPreceding, -1)
    )
    daily = daily.select("account_id", "tx_date", F.coalesce(before, F.lit(0).cast("decimal(38,2)")).alias("_before"))
    within = F.sum(x).over(
        Window.partitionBy("account_id", "tx_date").orderBy("tx_id").rowsBetween(Window.unboundedPreceding, 0)
    )
    return rows.withColumn("_within", within).join(daily, ["account_id", "tx_date"], "inner").select(
        "tx_id", "account_id", "tx_date", "amount",
        (F.col("_before") + F.col("_within")).cast("double").alias("running_balance"),
    )


def account_monthly_summary(clean: DataFrame) -> DataFrame:
    """Per (account_id, tx_month): inflow, outflow (negative or 0), net and transactions."""
    x = as_money("amount")
    zero = F.lit(0).cast("decimal(18,2)")
    inflow = F.coalesce(F.sum(F.when(F.col("amount") > 0, x)), zero)
    outflow = F.coalesce(F.sum(F.when(F.col("amount") < 0, x)), zero)
    return clean.groupBy("account_id", "tx_month").agg(
        inflow.alias("_in"), outflow.alias("_out"), F.count(F.lit(1)).alias("tx_count")
    ).select(
        "account_id", "tx_month",
        F.col("_in").cast("double").alias("inflow"),
        F.col("_out").cast("double").alias("outflow"),
        (F.col("_in") + F.col("_out")).cast("double").alias("net"),
        "tx_count",
    )


def monthly_report(clean: DataFrame, by: str) -> DataFrame:
    """Per (tx_month, `by`): transactions and exact total amount (NULL `by` is a group)."""
    return clean.groupBy("tx_month", by).agg(
        F.count(F.lit(1)).alias("tx_count"), exact_sum("amount").alias("total_amount")
    )


def group_report(df: DataFrame, report: str, by: str) -> DataFrame:
    """(report, group_value, tx_count, total_amount) with `by` as text."""
    return df.groupBy(by).agg(F.count(F.lit(1)).alias("tx_count"), exact_sum("amount").alias("total_amount")).select(
        F.lit(report).alias("report"), F.col(by).cast("string").alias("group_value"), "tx_count", "total_amount"
    )


def average_daily_balance(clean: DataFrame) -> DataFrame:
    """Per account and month, from its first transaction to the latest month of all: mean balance over
    the calendar days, closing balance and days below zero.

    A balance holds until the account's next transaction or month, so the window runs over one row per
    day with transactions and month, which the calendar bounds, however many rows an account has."""
    last = clean.select(F.last_day(F.max("tx_date"))).scalar()
    daily = clean.groupBy("account_id", "tx_date").agg(F.sum(as_money("amount")).alias("_total"))
    first = daily.groupBy("account_id").agg(F.trunc(F.min("tx_date"), "month").alias("_first"))
    starts = F.explode(F.sequence(F.col("_first"), last, F.expr("INTERVAL 1 MONTH")))
    months = first.select("account_id", starts.alias("tx_date"), F.lit(0).cast("decimal(28,2)").alias("_total"))
    steps = daily.unionByName(months).groupBy("account_id", "tx_date").agg(F.sum("_total").alias("_total"))
    by_date = Window.partitionBy("account_id").orderBy("tx_date")
    until = F.coalesce(F.lead("tx_date").over(by_date), F.date_add(F.last_day("tx_date"), 1))
    held = steps.select(
        "account_id", "tx_date", month_text("tx_date").alias("month"),
        F.sum("_total").over(by_date).cast("decimal(28,2)").alias("_balance"),
        F.date_diff(until, "tx_date").alias("_days"),
    )
    return held.groupBy("account_id", "month").agg(
        (F.sum(F.col("_balance") * F.col("_days")).cast("double") / F.sum("_days")).alias("avg_balance"),
        F.max_by("_balance", "tx_date").cast("double").alias("closing_balance"),
        F.sum(F.when(F.col("_balance") < 0, F.col("_days")).otherwise(0)).cast("int").alias("overdrawn_days"),
    )
