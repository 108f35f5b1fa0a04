"""Reports on single customers over clean orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.dates import parse_iso_date
from shoplens.functions.money import as_money
from shoplens.operators.timelines import nearest_events
from shoplens.sources.writers import written_once

#: Categories with a column of their own in the wide table.
CATEGORIES = ["Electronics", "Clothing", "Books", "Food", "Sports", "Home", "Beauty", "Toys"]


def refund_reorders(payments: DataFrame, returns: DataFrame, orders: DataFrame) -> DataFrame:
    """Per paid refund the customer's last order up to that day and the first one after it. Orders of a day
    count as one event and a customer's refunds of a day as one point, so one customer with
    many of either is no large group."""
    paid = payments.select("return_id", parse_iso_date("refund_date").alias("refund_date")).where("refund_date IS NOT NULL").distinct()
    refunds = returns.select("return_id", "customer_id").join(paid, "return_id")
    refunds = refunds.withColumn("day", F.unix_date("refund_date"))
    ids = F.struct(F.max("order_id").alias("greatest"), F.min("order_id").alias("smallest"))
    days = orders.groupBy("customer_id", F.unix_date("order_date").alias("day")).agg(ids.alias("ids"))
    near = nearest_events(refunds.select("customer_id", "day").distinct(), days, "customer_id", "day", "ids", 90)
    date = lambda event: F.date_from_unix_date(F.col(f"{event}.time"))
    return refunds.join(near, ["customer_id", "day"]).select(
        "return_id", "customer_id", "refund_date",
        date("before").alias("last_order_date"), F.col("before.value.greatest").alias("last_order_id"),
        date("after").alias("next_order_date"), F.col("after.value.smallest").alias("next_order_id"),
        (F.col("after.time") - F.col("day")).alias("days_to_next"),
    )


def ranked(rows: DataFrame, order: list, amount: str) -> DataFrame:
    """`rows` with their `position` from 0 in the given total order, the `running` sum of the decimal
    `amount` up to each row, and the `count` and `total` of all rows.

    Rows are dealt to ranges of the order, which are stored, and numbered inside each range; one row per
    range carries the counts and sums of the ranges before it."""
    dealt = written_once(rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    everywhere = Window.partitionBy()
    ranges = dealt.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"), F.sum(amount).alias("_sum")).select(
        "_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_ahead"),
        F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_spent"),
        F.sum("_n").over(everywhere).alias("count"), F.sum("_sum").over(everywhere).alias("total"),
    )
    inside = Window.partitionBy("_range").orderBy(*order)
    running = F.sum(amount).over(inside.rowsBetween(Window.unboundedPreceding, 0))
    numbered = dealt.withColumns({"_place": F.row_number().over(inside), "_running": running})
    return numbered.join(F.broadcast(ranges), "_range").select(
        *rows.columns, (F.col("_ahead") + F.col("_place") - 1).alias("position"), (F.col("_spent") + F.col("_running")).alias("running"), "count", "total"
    )


def spending_groups(orders: DataFrame, groups: int = 10) -> DataFrame:
    """Customers in equal groups by spending: group 1 spends most, sizes differ by one at most and larger
    groups come first. `cumulative_share` is the part of all revenue up to each customer."""
    spent = orders.groupBy("customer_id").agg(F.sum(as_money("amount")).alias("spent"))
    placed = ranked(spent, [F.desc("spent"), F.asc("customer_id")], "spent")
    size, larger = F.expr(f"count div {groups}"), F.col("count") % groups
    in_larger = larger * (size + 1)
    tenth = F.when(F.col("position") < in_larger, F.floor(F.col("position") / (size + 1))).otherwise(
        larger + F.floor((F.col("position") - in_larger) / F.greatest(size, F.lit(1)))
    )
    share = F.try_divide(F.col("running").cast("double"), F.col("total").cast("double"))
    return placed.select("customer_id", F.col("spent").cast("double").alias("total_spent"), (tenth + 1).cast("int").alias("tenth"), share.alias("cumulative_share"))


def category_spend(orders: DataFrame) -> DataFrame:
    """One row per customer with the spending on each of CATEGORIES in its own column, on all `other` ones,
    and in `total`. The columns are stated, so no pass looks for them and they never change."""
    money = as_money("amount")
    own = {c.lower(): F.col("category") == c for c in CATEGORIES}
    own |= {"other": F.coalesce(~F.col("category").isin(CATEGORIES), F.lit(True)), "total": F.lit(True)}
    sums = [F.coalesce(F.sum(F.when(chosen, money)), F.lit(0)).cast("double").alias(name) for name, chosen in own.items()]
    return orders.groupBy("customer_id").agg(*sums)
