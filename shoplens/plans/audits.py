"""Jobs that check exports, with reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import audits
from shoplens.sources.storage import output_path
from shoplens.sources.tables import read_table
from shoplens.sources.writers import overwrite_table


def shop_export_audit(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Rows checked and failed per rule of the shop's exports. The failing rows are written as a table with
    their rule, which a rerun replaces."""
    tables = {name: read_table(spark, data_dir, name) for name in ("shop_orders", "order_returns", "shop_customers", "product_catalog")}
    orders, returns, customers, products = tables.values()
    failing = audits.order_failures(orders, customers, products).union(audits.return_failures(returns, orders))
    written = overwrite_table(failing, out_path or output_path(spark, data_dir, "shop_export_audit"), ["rule"])
    rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(t).alias("table")) for r, t in audits.RULES.items()])
    sizes = orders.select(F.lit("shop_orders").alias("table")).union(returns.select(F.lit("order_returns")))
    sizes = sizes.groupBy("table").agg(F.count(F.lit(1)).alias("checked"))
    failed = written.groupBy("rule").agg(F.count(F.lit(1)).alias("failed"))
    report = spark.range(1).select(F.inline(rules)).join(sizes, "table", "left").join(failed, "rule", "left")
    return report.select("rule", *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("checked", "failed")])


def compare_exports(old: DataFrame, new: DataFrame, out_path: str) -> DataFrame:
    """Differences between two exports (see `audits.export_diff`), written as a table."""
    return overwrite_table(audits.export_diff(old, new), out_path)


# Reference SQL (DuckDB).

_DATE = "CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END"

SHOP_EXPORT_AUDIT_SQL = f"""
WITH conflicts AS (SELECT order_id FROM (SELECT DISTINCT * FROM shop_orders) d WHERE order_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1),
     refunds AS (SELECT order_id, SUM(CAST(refund_amount AS DECIMAL(18,2))) AS refunded FROM order_returns GROUP BY 1),
     sales AS (SELECT order_id, MAX(CAST(amount AS DECIMAL(18,2))) AS most FROM shop_orders GROUP BY 1)
SELECT 'order_id_missing' AS rule, COUNT(*) AS checked, COUNT(*) FILTER (order_id IS NULL) AS failed FROM shop_orders
UNION ALL SELECT 'order_id_conflict', COUNT(*), COUNT(*) FILTER (order_id IS NOT NULL AND order_id IN (FROM conflicts)) FROM shop_orders
UNION ALL SELECT 'customer_unknown', COUNT(*), COUNT(*) FILTER (customer_id NOT IN (SELECT customer_id FROM shop_customers)) FROM shop_orders
UNION ALL SELECT 'product_unknown', COUNT(*), COUNT(*) FILTER (product_id NOT IN (SELECT product_id FROM product_catalog)) FROM shop_orders
UNION ALL SELECT 'category_differs', COUNT(*), COUNT(*) FILTER (category IS NOT NULL AND product_id IN (SELECT product_id FROM product_catalog)
       AND NOT EXISTS (SELECT 1 FROM product_catalog p WHERE p.product_id = o.product_id AND p.category = o.category)) FROM shop_orders o
UNION ALL SELECT 'delivered_too_early', COUNT(*), COUNT(*) FILTER ({_DATE.format(c='delivery_date')} < {_DATE.format(c='order_date')}) FROM shop_orders
UNION ALL SELECT 'return_without_order', COUNT(*), COUNT(*) FILTER (order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)) FROM order_returns
UNION ALL SELECT 'refund_too_high', (SELECT COUNT(*) FROM order_returns), COUNT(*)
  FROM order_returns JOIN refunds USING (order_id) JOIN sales USING (order_id) WHERE refunded > most
"""
