"""Checks of exports before they are used: against each other and against the export before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.dates import parse_iso_date
from shoplens.functions.money import as_money

#: Rules of the shop's exports and the table that each one checks.
RULES = {
    "order_id_missing": "shop_orders",
    "order_id_conflict": "shop_orders",
    "customer_unknown": "shop_orders",
    "product_unknown": "shop_orders",
    "category_differs": "shop_orders",
    "delivered_too_early": "shop_orders",
    "return_without_order": "order_returns",
    "refund_too_high": "order_returns",
}


def _failures(table: str, rows: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """One row per row and broken rule: `rule`, `table`, and the row as JSON."""
    broken = F.filter(F.array(*[F.when(broken, rule) for rule, broken in rules.items()]), F.isnotnull)
    return rows.select(F.explode(broken).alias("rule"), F.lit(table).alias("table"), F.to_json("row").alias("row"))


def order_failures(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Rows of the order export that break a rule, once per rule: no order id; an id that another row has
    with other values; a customer or product that its export lacks; a category that the catalog never
    gives the product; a delivery before the order."""
    # Only the ids that conflict, few of all, are joined back.
    conflicts = (
        orders.where("order_id IS NOT NULL").groupBy("order_id")
        .agg(F.min(F.struct(*orders.columns)).alias("least"), F.max(F.struct(*orders.columns)).alias("most"))
        .where("NOT least <=> most").select(F.col("order_id").alias("conflict"))
    )
    known = customers.select(F.col("customer_id").alias("known")).distinct()
    catalog = products.groupBy(F.col("product_id").alias("listed")).agg(F.collect_set("category").alias("categories"))
    days = F.date_diff(parse_iso_date("row.delivery_date"), parse_iso_date("row.order_date"))
    rows = (
        orders.select(F.struct("*").alias("row"))
        .join(conflicts, F.col("row.order_id") == F.col("conflict"), "left")
        .join(known, F.col("row.customer_id") == F.col("known"), "left")
        .join(catalog, F.col("row.product_id") == F.col("listed"), "left")
    )
    return _failures("shop_orders", rows, {
        "order_id_missing": F.col("row.order_id").isNull(),
        "order_id_conflict": F.col("conflict").isNotNull(),
        "customer_unknown": F.col("known").isNull(),
        "product_unknown": F.col("listed").isNull(),
        "category_differs": F.col("listed").isNotNull() & ~F.array_contains("categories", F.col("row.category")),
        "delivered_too_early": days < 0,
    })


def return_failures(returns: DataFrame, orders: DataFrame) -> DataFrame:
    """Refunds without an order, and refunds of orders whose refunds exceed the order's largest amount
    together."""
    sold = orders.where("order_id IS NOT NULL").groupBy(F.col("order_id").alias("sold")).agg(F.max(as_money("amount")).alias("most"))
    refunded = returns.groupBy(F.col("order_id").alias("refunded")).agg(F.sum(as_money("refund_amount")).alias("sum"))
    rows = (
        returns.select(F.struct("*").alias("row"))
        .join(sold, F.col("row.order_id") == F.col("sold"), "left")
        .join(refunded, F.col("row.order_id") == F.col("refunded"), "left")
    )
    return _failures("order_returns", rows, {"return_without_order": F.col("sold").isNull(), "refund_too_high": F.col("sum") > F.col("most")})


def export_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows added, removed and kept between two exports with the same columns, repeats counted: `change`,
    the row, and how many `copies` of it changed or stayed. Null equals null."""
    both = old.withColumns({"_old": F.lit(1), "_new": F.lit(0)}).unionByName(new.withColumns({"_old": F.lit(0), "_new": F.lit(1)}))
    counts = both.groupBy(*old.columns).agg(F.sum("_old").alias("_old"), F.sum("_new").alias("_new"))
    copies = {
        "kept": F.least("_old", "_new"), "removed": F.greatest(F.col("_old") - F.col("_new"), F.lit(0)),
        "added": F.greatest(F.col("_new") - F.col("_old"), F.lit(0)),
    }
    changes = F.array(*[F.struct(F.lit(change).alias("change"), n.alias("copies")) for change, n in copies.items()])
    each = counts.select(*old.columns, F.explode(changes).alias("_found")).where("_found.copies > 0")
    return each.select("_found.change", *old.columns, "_found.copies")
