"""Layout jobs over the order export: skew reports, salting, partition counts, partitioned,
spread and bucketed writes, and scans that read one partition. With reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import joins, layout, sales
from shoplens.sources.storage import output_path
from shoplens.sources.tables import read_table
from shoplens.sources.writers import filtered_scan, read_partitioned, save_bucketed, write_partitioned

ORDER_COLUMNS = [
    "order_id", "customer_id", "product_id", "category", "amount", "quantity",
    "order_date", "delivery_date", "status", "region",
]


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shop_orders")


def key_skew(spark: SparkSession, data_dir: str, column: str = "category") -> DataFrame:
    """Rows and share of rows per value of `column`, to find skewed keys."""
    return layout.key_skew(_orders(spark, data_dir), column)


def salt_key(spark: SparkSession, data_dir: str, column: str = "category", num_salts: int = 4) -> DataFrame:
    """Every order row with a salted key spreading `column` over `num_salts` salts."""
    return layout.salt_key(_orders(spark, data_dir), column, num_salts)


def resize_partitions(spark: SparkSession, data_dir: str, n: int = 8, compact: bool = False) -> DataFrame:
    """The orders in exactly `n` partitions, or at most `n` when compacting."""
    return layout.resize_partitions(_orders(spark, data_dir), n, compact)


def partitioned_write(spark: SparkSession, data_dir: str, target: str | None = None,
                      column: str = "region") -> DataFrame:
    """Write the orders with one directory per `column` value, replacing the target, and return
    the data set read back in the export's column order."""
    path = target or output_path(spark, data_dir, "orders_by_region")
    write_partitioned(_orders(spark, data_dir), path, column)
    return read_partitioned(spark, path, _orders(spark, data_dir).schema, column).select(*ORDER_COLUMNS)


def read_region(spark: SparkSession, path: str, column: str = "region", value: str = "Calderwick") -> DataFrame:
    """Orders of a region-partitioned data set where `column` equals `value`, reading only the
    matching directory (or row groups), in the export's column order."""
    return filtered_scan(spark, path, column, value).select(*ORDER_COLUMNS)


def enrich_region(spark: SparkSession, path: str, data_dir: str, region: str = "Calderwick",
                  out_path: str | None = None) -> DataFrame:
    """Orders of one region of the partitioned data set at `path`, enriched as `star_enrich`,
    written and returned read back."""
    orders = read_region(spark, path, "region", region)
    enriched = joins.star_enrich(
        orders, read_table(spark, data_dir, "shop_customers"), read_table(spark, data_dir, "category_info")
    )
    out = out_path or output_path(spark, data_dir, "region_enrichment", region)
    enriched.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def skewed_order_layout(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Share of rows per region with a skew level; the orders are written partitioned by region
    with every region spread over several tasks."""
    orders = _orders(spark, data_dir)
    write_partitioned(orders, target or output_path(spark, data_dir, "orders_spread"), "region")
    return layout.region_skew(orders, "region")


def bucketed_order_store(spark: SparkSession, data_dir: str, table: str = "shop_orders_by_customer",
                         buckets: int = 32) -> DataFrame:
    """Save the orders as a catalog table bucketed by customer_id (replacing it), read back."""
    path = output_path(spark, data_dir, "tables", table)
    return save_bucketed(_orders(spark, data_dir), table, "customer_id", buckets, path).select(*ORDER_COLUMNS)


def bucketed_customer_revenue(spark: SparkSession, data_dir: str, buckets: int = 32) -> DataFrame:
    """customer_revenue over orders and customers saved as tables bucketed by customer_id with
    the same bucket count: the aggregation and the join read the buckets in place, so neither
    table is shuffled."""
    orders = save_bucketed(_orders(spark, data_dir), "shop_orders_by_customer", "customer_id", buckets,
                           output_path(spark, data_dir, "tables", "shop_orders_by_customer"))
    customers = save_bucketed(
        read_table(spark, data_dir, "shop_customers").select("customer_id", "name"),
        "shop_customer_names_by_customer", "customer_id", buckets,
        output_path(spark, data_dir, "tables", "shop_customer_names_by_customer"),
    )
    return sales.customer_revenue(orders, customers)


# Reference SQL (DuckDB).

KEY_SKEW_SQL = """
SELECT CAST(category AS VARCHAR) AS key_value, COUNT(*) AS row_count,
       CAST(COUNT(*) AS DOUBLE) / CAST((SELECT COUNT(*) FROM shop_orders) AS DOUBLE) * 100.0 AS percentage
FROM shop_orders GROUP BY category ORDER BY row_count DESC, key_value NULLS FIRST
"""

SKEWED_ORDER_LAYOUT_SQL = """
WITH k AS (SELECT region, COUNT(*) AS row_count,
                  CAST(COUNT(*) AS DOUBLE) / CAST((SELECT COUNT(*) FROM shop_orders) AS DOUBLE) * 100.0 AS percentage
           FROM shop_orders GROUP BY region)
SELECT region, row_count, percentage,
       CASE WHEN percentage > 50 THEN 'severe' WHEN percentage > 30 THEN 'suspect' ELSE 'ok' END AS level
FROM k ORDER BY row_count DESC, region NULLS FIRST
"""

ORDERS_AS_IS_SQL = """
SELECT * FROM shop_orders
"""

CALDERWICK_ORDERS_SQL = """
SELECT * FROM shop_orders WHERE region = 'Calderwick'
"""

CALDERWICK_ENRICHMENT_SQL = """
SELECT o.order_id, o.customer_id, o.amount, o.category, c.name, c.city, d.description
FROM shop_orders o
JOIN (SELECT DISTINCT customer_id, name, city FROM shop_customers) c ON o.customer_id = c.customer_id
JOIN (SELECT DISTINCT category, description FROM category_info) d ON o.category = d.category
WHERE o.region = 'Calderwick'
"""

BUCKETED_CUSTOMER_REVENUE_SQL = """
SELECT o.customer_id, c.name, CAST(SUM(CAST(o.amount AS DECIMAL(18,2))) AS DOUBLE) AS total_revenue,
       COUNT(o.order_id) AS order_count
FROM shop_orders o JOIN (SELECT DISTINCT customer_id, name FROM shop_customers) c ON o.customer_id = c.customer_id
GROUP BY o.customer_id, c.name
"""
