"""Jobs on single customers, with reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import customers, reorders
from shoplens.operators.loads import split_orders
from shoplens.sources.storage import output_path
from shoplens.sources.tables import read_table
from shoplens.sources.writers import overwrite_table


def _clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_orders(read_table(spark, data_dir, "shop_orders"))[0]


def refund_reorders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer's last order before and first order after each paid refund."""
    tables = (read_table(spark, data_dir, name) for name in ("refund_payments", "order_returns"))
    return customers.refund_reorders(*tables, _clean_orders(spark, data_dir))


def spending_tenths(spark: SparkSession, data_dir: str, groups: int = 10) -> DataFrame:
    """Customers in ten equal groups by spending, with their cumulative share of revenue."""
    return customers.spending_groups(_clean_orders(spark, data_dir), groups)


def customer_category_spend(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Spending per customer with one column per category, written as a table."""
    wide = customers.category_spend(_clean_orders(spark, data_dir))
    return overwrite_table(wide, out_path or output_path(spark, data_dir, "customer_category_spend"))


def reorder_prediction(spark: SparkSession, data_dir: str, cutoff: str = "2023-10-01", out_path: str | None = None) -> DataFrame:
    """Probability per customer of an order in the three months from `cutoff` on, written as a table
    `predictions`, with its quality in `quality` beside it, as far as the outcome is known."""
    orders = _clean_orders(spark, data_dir)
    path = out_path or output_path(spark, data_dir, "reorder_prediction")
    predicted = overwrite_table(reorders.reorder_probabilities(orders, cutoff), f"{path}/predictions")
    overwrite_table(reorders.reorder_quality(predicted, orders, cutoff), f"{path}/quality")
    return predicted


# Reference SQL (DuckDB).

_DATE = "CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END"
_CLEAN = f"""
clean AS (SELECT DISTINCT * REPLACE ({_DATE.format(c='order_date')} AS order_date, {_DATE.format(c='delivery_date')} AS delivery_date) FROM
          (SELECT DISTINCT * FROM shop_orders) o
          WHERE order_id IS NOT NULL AND {_DATE.format(c='order_date')} IS NOT NULL AND amount >= 0)
"""

REFUND_REORDERS_SQL = f"""
WITH {_CLEAN},
     p AS (SELECT DISTINCT return_id, {_DATE.format(c='refund_date')} AS refund_date FROM refund_payments),
     r AS (SELECT return_id, customer_id, refund_date FROM order_returns JOIN p USING (return_id) WHERE refund_date IS NOT NULL)
SELECT r.return_id, r.customer_id, r.refund_date,
       MAX((order_date, order_id)) FILTER (order_date <= refund_date)[1] AS last_order_date,
       MAX((order_date, order_id)) FILTER (order_date <= refund_date)[2] AS last_order_id,
       MIN((order_date, order_id)) FILTER (order_date > refund_date)[1] AS next_order_date,
       MIN((order_date, order_id)) FILTER (order_date > refund_date)[2] AS next_order_id,
       CAST(MIN(order_date) FILTER (order_date > refund_date) - refund_date AS INTEGER) AS days_to_next
FROM r LEFT JOIN clean c ON c.customer_id = r.customer_id GROUP BY r.return_id, r.customer_id, r.refund_date
"""

SPENDING_TENTHS_SQL = f"""
WITH {_CLEAN},
     t AS (SELECT customer_id, SUM(CAST(amount AS DECIMAL(18,2))) AS spent FROM clean GROUP BY 1)
SELECT customer_id, CAST(spent AS DOUBLE) AS total_spent, CAST(NTILE(10) OVER o AS INTEGER) AS tenth,
       CAST(SUM(spent) OVER (o ROWS UNBOUNDED PRECEDING) AS DOUBLE) / NULLIF(CAST(SUM(spent) OVER () AS DOUBLE), 0) AS cumulative_share
FROM t WINDOW o AS (ORDER BY spent DESC, customer_id)
"""

CUSTOMER_CATEGORY_SPEND_SQL = f"""
WITH {_CLEAN},
     m AS (SELECT customer_id, CAST(amount AS DECIMAL(18,2)) AS money, CASE WHEN category IN {tuple(customers.CATEGORIES)} THEN category ELSE 'other' END AS kind FROM clean)
SELECT customer_id, {", ".join(f"CAST(COALESCE(SUM(money) FILTER (kind = '{c}'), 0) AS DOUBLE) AS {c.lower()}" for c in [*customers.CATEGORIES, 'other'])},
       CAST(SUM(money) AS DOUBLE) AS total
FROM m GROUP BY customer_id
"""
