"""Order, customer and product reports over the shop's exports, with their reference SQL.

The SQL constants state, in DuckDB's dialect over views named after the tables, what each
report returns; the tests compare the Spark jobs with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import columns, joins, sales
from shoplens.operators.loads import split_orders
from shoplens.sources.storage import output_path
from shoplens.sources.tables import read_table
from shoplens.sources.writers import overwrite_table

ORDER_COLUMNS = [
    "order_id", "customer_id", "product_id", "category", "amount", "quantity",
    "order_date", "delivery_date", "status", "region",
]


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shop_orders")


def line_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order row with total = amount x quantity."""
    return columns.add_line_total(_orders(spark, data_dir))


def filter_sort(spark: SparkSession, data_dir: str, min_amount: float = 100, sort_col: str = "amount") -> DataFrame:
    """Order rows with amount at or above `min_amount`, ascending by `sort_col` (NULLs first)."""
    return columns.filter_sort(_orders(spark, data_dir), min_amount, sort_col)


def order_tiers(spark: SparkSession, data_dir: str, high: float = 500, low: float = 100) -> DataFrame:
    """Every order row with its tier: Premium at or above `high`, Standard at or above `low`, else Basic."""
    return columns.add_order_tier(_orders(spark, data_dir), high, low)


def delivery_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order row with the days from order date to delivery date, negative values kept."""
    return columns.add_delivery_days(_orders(spark, data_dir))


def category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact revenue per order category, NULL category included."""
    return sales.category_revenue(_orders(spark, data_dir))


def customer_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order rows per customer, repeats included."""
    return sales.customer_order_counts(_orders(spark, data_dir))


def top_per_category(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The `n` largest order records of each category with their products."""
    return sales.top_per_category(_orders(spark, data_dir), n)


def net_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales minus refunds per order category; refund-only categories are dropped."""
    return sales.net_revenue(_orders(spark, data_dir), read_table(spark, data_dir, "order_returns"))


def category_refund_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales and refunds per category side by side, categories of either side kept."""
    return sales.category_refund_full(_orders(spark, data_dir), read_table(spark, data_dir, "order_returns"))


def category_diversity(spark: SparkSession, data_dir: str, total_categories: int = 8) -> DataFrame:
    """Per customer, distinct categories bought over `total_categories`."""
    return sales.category_diversity(_orders(spark, data_dir), total_categories)


def customer_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and order count per known customer with orders, revenue descending."""
    return sales.customer_revenue(_orders(spark, data_dir), read_table(spark, data_dir, "shop_customers"))


def inactive_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers (id and name) who never placed an order."""
    return sales.inactive_customers(read_table(spark, data_dir, "shop_customers"), _orders(spark, data_dir))


def category_city_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue by the product's category and the customer's city, long form."""
    return sales.category_city_revenue(
        _orders(spark, data_dir),
        read_table(spark, data_dir, "product_catalog"),
        read_table(spark, data_dir, "shop_customers"),
    )


def category_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: revenue, mean amount, order count and distinct customers."""
    return sales.category_metrics(_orders(spark, data_dir))


def order_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days between each order and the same customer's previous order."""
    return sales.order_gaps(_orders(spark, data_dir))


def top_orders(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The `n` whole order rows with the largest amounts."""
    return sales.top_orders(_orders(spark, data_dir), n)


def categories_over(spark: SparkSession, data_dir: str, threshold: float = 100000) -> DataFrame:
    """Categories whose revenue is at or above `threshold`, descending."""
    return sales.categories_over(_orders(spark, data_dir), threshold)


def above_average_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose mean order amount is above the mean of all orders."""
    return sales.above_average_customers(_orders(spark, data_dir), read_table(spark, data_dir, "shop_customers"))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ordering customer's total spend and segment: VIP, Regular or Occasional."""
    return sales.customer_segments(_orders(spark, data_dir), read_table(spark, data_dir, "shop_customers"))


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue and percent change from the previous month with data."""
    return sales.monthly_growth(_orders(spark, data_dir))


def return_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each category's orders refunded at least once."""
    return sales.return_rate_by_category(_orders(spark, data_dir), read_table(spark, data_dir, "order_returns"))


def customer_lifetime_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer over clean orders: first and last order, orders, spend and mean gap."""
    clean, _ = split_orders(_orders(spark, data_dir))
    return sales.customer_lifetime_summary(clean)


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly cohorts of first orders and how many of each cohort order in later months."""
    clean, _ = split_orders(_orders(spark, data_dir))
    return sales.cohort_retention(clean)


def customer_return_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: orders, refunded orders, refund total, spend and refund share."""
    return sales.customer_return_profile(_orders(spark, data_dir), read_table(spark, data_dir, "order_returns"))


def delivery_sla_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery region: delivered rows, measured, mean and longest delivery, impossible dates."""
    return sales.delivery_sla_by_region(columns.add_delivery_days(_orders(spark, data_dir)))


def product_sales_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per product and its rank within its catalog category."""
    return sales.product_sales_ranking(_orders(spark, data_dir), read_table(spark, data_dir, "product_catalog"))


def approx_unique_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct customers per order category (HyperLogLog++)."""
    return sales.approx_unique_customers(_orders(spark, data_dir))


def order_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of order amount per category."""
    return sales.order_amount_quantiles(_orders(spark, data_dir))


def lookup_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders joined to the broadcast category lookup."""
    return joins.lookup_join(_orders(spark, data_dir), read_table(spark, data_dir, "category_info"))


def salted_join(spark: SparkSession, data_dir: str, salts: int | None = None) -> DataFrame:
    """Orders joined to the category lookup with every key spread over `salts` salts."""
    return joins.salted_join(_orders(spark, data_dir), read_table(spark, data_dir, "category_info"), salts=salts)


def copartitioned_join(spark: SparkSession, data_dir: str, n: int = 16) -> DataFrame:
    """Orders joined to refunds on order id after hashing both into `n` partitions."""
    o = _orders(spark, data_dir).select("order_id", "customer_id", "category", "amount")
    r = read_table(spark, data_dir, "order_returns").select("order_id", "return_id", "refund_amount")
    return joins.copartitioned_join(o, r, "order_id", n)


def star_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders with customer name and city and category description."""
    return joins.star_enrich(
        _orders(spark, data_dir),
        read_table(spark, data_dir, "shop_customers"),
        read_table(spark, data_dir, "category_info"),
    )


def tax_enriched_orders(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Orders with tax rate, tax and gross amount, written as a table and returned read back."""
    taxed = joins.tax_enrich(_orders(spark, data_dir), read_table(spark, data_dir, "category_info"))
    return overwrite_table(taxed, out_path or output_path(spark, data_dir, "tax_enriched_orders"))


# Reference SQL. Money sums are exact: each value as DECIMAL(18,2), the sum cast to DOUBLE.

CATEGORY_REVENUE_SQL = """
SELECT category, CAST(SUM(CAST(amount AS DECIMAL(18,2))) AS DOUBLE) AS total_revenue
FROM shop_orders GROUP BY category
"""

CUSTOMER_ORDER_COUNTS_SQL = """
SELECT customer_id, COUNT(*) AS order_count FROM shop_orders GROUP BY customer_id
"""

LINE_TOTAL_SQL = """
SELECT *, CAST(amount * quantity AS DOUBLE) AS total FROM shop_orders
"""

FILTER_SORT_SQL = """
SELECT * FROM shop_orders WHERE amount >= 100 ORDER BY amount NULLS FIRST
"""

ORDER_TIERS_SQL = """
SELECT *, CASE WHEN amount >= 500 THEN 'Premium' WHEN amount >= 100 THEN 'Standard' ELSE 'Basic' END AS order_tier
FROM shop_orders
"""

_ISO = "CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END"

DELIVERY_DAYS_SQL = f"""
SELECT *, CAST(date_diff('day', {_ISO.format(c='order_date')}, {_ISO.format(c='delivery_date')}) AS INTEGER) AS delivery_days
FROM shop_orders
"""

TOP_PER_CATEGORY_SQL = """
SELECT category, CAST(rn AS INTEGER) AS rank, product_id, amount FROM (
  SELECT category, product_id, amount,
         row_number() OVER (PARTITION BY category ORDER BY amount DESC, product_id ASC NULLS FIRST) AS rn
  FROM shop_orders WHERE amount IS NOT NULL) t
WHERE rn <= 3
"""

NET_REVENUE_SQL = """
WITH s AS (SELECT category, SUM(CAST(amount AS DECIMAL(18,2))) AS sales FROM shop_orders GROUP BY category),
     r AS (SELECT category, SUM(CAST(refund_amount AS DECIMAL(18,2))) AS refunds FROM order_returns GROUP BY category)
SELECT s.category, CAST(COALESCE(s.sales, 0) - COALESCE(r.refunds, 0) AS DOUBLE) AS net_revenue
FROM s LEFT JOIN r ON s.category IS NOT DISTINCT FROM r.category
"""

CATEGORY_REFUND_FULL_SQL = """
WITH s AS (SELECT category, SUM(CAST(amount AS DECIMAL(18,2))) AS sales FROM shop_orders GROUP BY category),
     r AS (SELECT category, SUM(CAST(refund_amount AS DECIMAL(18,2))) AS refunds FROM order_returns GROUP BY category)
SELECT COALESCE(s.category, r.category) AS category, CAST(s.sales AS DOUBLE) AS sales, CAST(r.refunds AS DOUBLE) AS refunds
FROM s FULL OUTER JOIN r ON s.category IS NOT DISTINCT FROM r.category
"""

CATEGORY_DIVERSITY_SQL = """
SELECT customer_id, CAST(COUNT(*) AS DOUBLE) / 8.0 AS diversity
FROM (SELECT DISTINCT customer_id, category FROM shop_orders) t GROUP BY customer_id
"""

CUSTOMER_REVENUE_SQL = """
SELECT o.customer_id, c.name, CAST(SUM(CAST(o.amount AS DECIMAL(18,2))) AS DOUBLE) AS total_revenue,
       COUNT(o.order_id) AS order_count
FROM shop_orders o JOIN (SELECT DISTINCT customer_id, name FROM shop_customers) c ON o.customer_id = c.customer_id
GROUP BY o.customer_id, c.name
ORDER BY total_revenue DESC NULLS LAST, o.customer_id, c.name
"""

INACTIVE_CUSTOMERS_SQL = """
SELECT DISTINCT customer_id, name FROM shop_customers c
WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.customer_id = c.customer_id)
"""

CATEGORY_CITY_REVENUE_SQL = """
SELECT p.category, c.city, CAST(SUM(CAST(o.amount AS DECIMAL(18,2))) AS DOUBLE) AS total_revenue
FROM shop_orders o
JOIN (SELECT DISTINCT product_id, category FROM product_catalog) p ON o.product_id = p.product_id
JOIN (SELECT DISTINCT customer_id, city FROM shop_customers) c ON o.customer_id = c.customer_id
GROUP BY p.category, c.city
"""

CATEGORY_METRICS_SQL = """
SELECT category,
       CAST(SUM(CAST(amount AS DECIMAL(18,2))) AS DOUBLE) AS total_revenue,
       CAST(SUM(CAST(amount AS DECIMAL(18,2))) AS DOUBLE) / CAST(COUNT(amount) AS DOUBLE) AS avg_amount,
       COUNT(order_id) AS order_count,
       COUNT(DISTINCT customer_id) AS unique_customers
FROM shop_orders GROUP BY category
ORDER BY total_revenue DESC NULLS LAST, category NULLS FIRST
"""

ORDER_GAPS_SQL = f"""
WITH v AS (SELECT customer_id, order_id, {_ISO.format(c='order_date')} AS order_date FROM shop_orders),
     w AS (SELECT customer_id, order_id, order_date,
                  lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date, order_id NULLS FIRST) AS prev_order_date,
                  row_number() OVER (PARTITION BY customer_id ORDER BY order_date, order_id NULLS FIRST) AS rn
           FROM v WHERE order_date IS NOT NULL)
SELECT customer_id, order_id, order_date, prev_order_date,
       CAST(date_diff('day', prev_order_date, order_date) AS INTEGER) AS days_since_last_order
FROM w WHERE rn > 1
"""

TOP_ORDERS_SQL = """
SELECT * FROM shop_orders WHERE amount IS NOT NULL
ORDER BY amount DESC, order_id ASC NULLS LAST, customer_id NULLS FIRST, product_id NULLS FIRST, category NULLS FIRST,
         quantity NULLS FIRST, order_date NULLS FIRST, delivery_date NULLS FIRST, status NULLS FIRST, region NULLS FIRST
LIMIT 3
"""

CATEGORIES_OVER_SQL = """
SELECT * FROM (
  SELECT category, CAST(SUM(CAST(amount AS DECIMAL(18,2))) AS DOUBLE) AS total_revenue FROM shop_orders GROUP BY category
) t WHERE total_revenue >= 100000 ORDER BY total_revenue DESC, category NULLS FIRST
"""

ABOVE_AVERAGE_CUSTOMERS_SQL = """
WITH t AS (SELECT customer_id, SUM(CAST(amount AS DECIMAL(18,2))) AS s, COUNT(amount) AS n FROM shop_orders GROUP BY customer_id),
     m AS (SELECT CAST(SUM(CAST(amount AS DECIMAL(18,2))) AS DOUBLE) / CAST(COUNT(amount) AS DOUBLE) AS overall FROM shop_orders)
SELECT c.customer_id, c.name, c.city, CAST(t.s AS DOUBLE) / CAST(t.n AS DOUBLE) AS avg_amount
FROM t JOIN (SELECT DISTINCT customer_id, name, city FROM shop_customers) c ON t.customer_id = c.customer_id, m
WHERE CAST(t.s AS DOUBLE) / CAST(t.n AS DOUBLE) > m.overall
ORDER BY avg_amount DESC, c.customer_id, c.name, c.city
"""

CUSTOMER_SEGMENTS_SQL = """
WITH t AS (SELECT customer_id, CAST(SUM(CAST(amount AS DECIMAL(18,2))) AS DOUBLE) AS total_spent FROM shop_orders GROUP BY customer_id)
SELECT t.customer_id, c.name, t.total_spent,
       CASE WHEN t.total_spent >= 2000 THEN 'VIP' WHEN t.total_spent >= 500 THEN 'Regular' ELSE 'Occasional' END AS segment
FROM t JOIN (SELECT DISTINCT customer_id, name FROM shop_customers) c ON t.customer_id = c.customer_id
ORDER BY total_spent DESC NULLS LAST, t.customer_id, c.name
"""

MONTHLY_GROWTH_SQL = f"""
WITH m AS (SELECT strftime({_ISO.format(c='order_date')}, '%Y-%m') AS month,
                  CAST(SUM(CAST(amount AS DECIMAL(18,2))) AS DOUBLE) AS monthly_revenue
           FROM shop_orders WHERE {_ISO.format(c='order_date')} IS NOT NULL GROUP BY 1),
     l AS (SELECT month, monthly_revenue, lag(monthly_revenue) OVER (ORDER BY month) AS prev_revenue FROM m)
SELECT month, monthly_revenue, prev_revenue,
       CASE WHEN prev_revenue <> 0 THEN (monthly_revenue - prev_revenue) / prev_revenue * 100.0 END AS growth_rate
FROM l ORDER BY month
"""

RETURN_RATE_BY_CATEGORY_SQL = """
WITH ids AS (SELECT DISTINCT category, order_id FROM shop_orders WHERE order_id IS NOT NULL),
     r AS (SELECT DISTINCT order_id FROM order_returns)
SELECT category, COUNT(*) AS orders, COUNT(r.order_id) AS returned_orders,
       CAST(COUNT(r.order_id) AS DOUBLE) / CAST(COUNT(*) AS DOUBLE) AS return_rate
FROM ids LEFT JOIN r ON ids.order_id = r.order_id GROUP BY category
"""

CUSTOMER_LIFETIME_SUMMARY_SQL = f"""
WITH c AS (SELECT DISTINCT * FROM shop_orders),
     v AS (SELECT customer_id, order_id, amount, {_ISO.format(c='order_date')} AS d FROM c),
     ok AS (SELECT * FROM v WHERE order_id IS NOT NULL AND d IS NOT NULL AND amount IS NOT NULL AND amount >= 0)
SELECT customer_id, MIN(d) AS first_order_date, MAX(d) AS last_order_date, COUNT(DISTINCT order_id) AS n_orders,
       CAST(SUM(CAST(amount AS DECIMAL(18,2))) AS DOUBLE) AS total_spent,
       CASE WHEN COUNT(DISTINCT order_id) > 1
            THEN CAST(date_diff('day', MIN(d), MAX(d)) AS DOUBLE) / CAST(COUNT(DISTINCT order_id) - 1 AS DOUBLE) END AS avg_gap_days
FROM ok GROUP BY customer_id
"""

DELIVERY_SLA_BY_REGION_SQL = f"""
WITH d AS (SELECT region, status,
                  CAST(date_diff('day', {_ISO.format(c='order_date')}, {_ISO.format(c='delivery_date')}) AS INTEGER) AS dd
           FROM shop_orders)
SELECT region, COUNT(*) AS delivered, COUNT(CASE WHEN dd >= 0 THEN 1 END) AS measured,
       CAST(SUM(CASE WHEN dd >= 0 THEN dd END) AS DOUBLE) / CAST(COUNT(CASE WHEN dd >= 0 THEN 1 END) AS DOUBLE) AS avg_days,
       CAST(MAX(CASE WHEN dd >= 0 THEN dd END) AS INTEGER) AS max_days,
       COUNT(CASE WHEN dd < 0 THEN 1 END) AS impossible
FROM d WHERE status = 'delivered' GROUP BY region
"""

PRODUCT_SALES_RANKING_SQL = """
WITH r AS (SELECT product_id, CAST(SUM(CAST(amount AS DECIMAL(18,2))) AS DOUBLE) AS revenue FROM shop_orders GROUP BY product_id)
SELECT r.product_id, p.category, r.revenue,
       CAST(rank() OVER (PARTITION BY p.category ORDER BY r.revenue DESC) AS INTEGER) AS category_rank
FROM r JOIN (SELECT DISTINCT product_id, category FROM product_catalog) p ON r.product_id = p.product_id
WHERE r.revenue IS NOT NULL
"""

LOOKUP_JOIN_SQL = """
SELECT o.*, c.description, c.tax_rate FROM shop_orders o JOIN category_info c ON o.category = c.category
"""

COPARTITIONED_JOIN_SQL = """
SELECT o.order_id, o.customer_id, o.category, o.amount, r.return_id, r.refund_amount
FROM shop_orders o JOIN order_returns r ON o.order_id = r.order_id
"""

STAR_ENRICH_SQL = """
SELECT o.order_id, o.customer_id, o.amount, o.category, c.name, c.city, d.description
FROM shop_orders o
JOIN (SELECT DISTINCT customer_id, name, city FROM shop_customers) c ON o.customer_id = c.customer_id
JOIN (SELECT DISTINCT category, description FROM category_info) d ON o.category = d.category
"""

TAX_ENRICHED_ORDERS_SQL = """
SELECT o.order_id, o.customer_id, o.category, o.amount, r.tax_rate,
       o.amount * r.tax_rate AS tax_amount, o.amount + o.amount * r.tax_rate AS gross_amount
FROM shop_orders o LEFT JOIN (SELECT category, MAX(tax_rate) AS tax_rate FROM category_info GROUP BY category) r
  ON o.category = r.category
"""

CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH c AS (SELECT DISTINCT * FROM shop_orders),
     v AS (SELECT customer_id, order_id, amount, {_ISO.format(c='order_date')} AS d FROM c),
     ok AS (SELECT * FROM v WHERE order_id IS NOT NULL AND d IS NOT NULL AND amount IS NOT NULL AND amount >= 0),
     a AS (SELECT DISTINCT customer_id, date_trunc('month', d) AS m FROM ok),
     f AS (SELECT customer_id, MIN(m) AS cohort FROM a GROUP BY customer_id),
     s AS (SELECT cohort, COUNT(*) AS cohort_size FROM f GROUP BY cohort),
     g AS (SELECT f.cohort, CAST(date_diff('month', f.cohort, a.m) AS INTEGER) AS months_since_first, COUNT(*) AS active_customers
           FROM a JOIN f ON a.customer_id = f.customer_id GROUP BY 1, 2)
SELECT strftime(g.cohort, '%Y-%m') AS cohort_month, g.months_since_first, g.active_customers, s.cohort_size,
       CAST(g.active_customers AS DOUBLE) / CAST(s.cohort_size AS DOUBLE) AS retention
FROM g JOIN s ON g.cohort = s.cohort
"""

CUSTOMER_RETURN_PROFILE_SQL = """
WITH s AS (SELECT customer_id, SUM(CAST(amount AS DECIMAL(18,2))) AS spent FROM shop_orders GROUP BY customer_id),
     ids AS (SELECT DISTINCT customer_id, order_id FROM shop_orders WHERE order_id IS NOT NULL),
     r AS (SELECT order_id, customer_id, SUM(CAST(refund_amount AS DECIMAL(18,2))) AS refund
           FROM order_returns GROUP BY order_id, customer_id),
     c AS (SELECT ids.customer_id, COUNT(*) AS n, COUNT(r.order_id) AS refunded, SUM(r.refund) AS refund_total
           FROM ids LEFT JOIN r ON ids.order_id = r.order_id AND ids.customer_id = r.customer_id
           GROUP BY ids.customer_id)
SELECT s.customer_id, COALESCE(c.n, 0) AS orders, COALESCE(c.refunded, 0) AS refunded_orders,
       CAST(COALESCE(c.refund_total, 0) AS DOUBLE) AS refund_total, CAST(s.spent AS DOUBLE) AS spent,
       CASE WHEN s.spent <> 0 THEN CAST(COALESCE(c.refund_total, 0) AS DOUBLE) / CAST(s.spent AS DOUBLE) END AS refund_share
FROM s LEFT JOIN c ON s.customer_id = c.customer_id
"""


def sales_cube(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Revenue, orders and customers by month, region and category with every subtotal, as a table."""
    clean, _ = split_orders(_orders(spark, data_dir))
    return overwrite_table(sales.sales_cube(clean), out_path or output_path(spark, data_dir, "sales_cube"))


def refund_lag_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from order to paid refund per category of the returns."""
    returns, payments = (read_table(spark, data_dir, t) for t in ("order_returns", "refund_payments"))
    return sales.refund_lag_days(returns, payments, _orders(spark, data_dir))


def customer_master(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """One clean record per customer, written to `<out>/master`; all records of customers whose records
    contradict each other go to `<out>/review`."""
    out = out_path or output_path(spark, data_dir, "customer_master")
    customers = read_table(spark, data_dir, "shop_customers")
    master = overwrite_table(sales.customer_master(customers), f"{out}/master")
    overwrite_table(customers.join(master.where("disputed"), "customer_id", "left_semi"), f"{out}/review")
    return master


_CLEAN_ORDERS = """
SELECT DISTINCT * REPLACE (CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) AS order_date),
       strftime(try_strptime(order_date, '%Y-%m-%d'), '%Y-%m') AS order_month
FROM shop_orders
WHERE order_id IS NOT NULL AND amount >= 0 AND regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND try_strptime(order_date, '%Y-%m-%d') IS NOT NULL
"""

SALES_CUBE_SQL = f"""
SELECT order_month, region, category, GROUPING(order_month) = 1 AS all_months, GROUPING(region) = 1 AS all_regions,
       GROUPING(category) = 1 AS all_categories, CAST(SUM(CAST(amount AS DECIMAL(18,2))) AS DOUBLE) AS revenue,
       COUNT(DISTINCT order_id) AS orders, COUNT(DISTINCT customer_id) AS customers
FROM ({_CLEAN_ORDERS}) o GROUP BY CUBE (order_month, region, category)
"""

REFUND_LAG_DAYS_SQL = """
WITH o AS (SELECT order_id, customer_id, MIN(CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE)) AS ordered FROM shop_orders
           WHERE regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') GROUP BY order_id, customer_id),
     p AS (SELECT DISTINCT return_id, CAST(try_strptime(refund_date, '%Y-%m-%d') AS DATE) AS paid FROM refund_payments
           WHERE regexp_full_match(refund_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')),
     l AS (SELECT r.category, paid - ordered AS lag FROM order_returns r LEFT JOIN p USING (return_id)
           LEFT JOIN o ON o.order_id = r.order_id AND o.customer_id = r.customer_id)
SELECT category, COUNT(*) AS returns, COUNT(*) FILTER (lag >= 0) AS measured, AVG(lag) FILTER (lag >= 0) AS avg_days,
       MAX(lag) FILTER (lag >= 0) AS max_days, COUNT(*) FILTER (lag < 0) AS impossible
FROM l GROUP BY category
"""

CUSTOMER_MASTER_SQL = """
WITH c AS (SELECT customer_id, name, NULLIF(lower(trim(email, ' ')), '') AS email,
                  NULLIF(upper(substr(trim(city, ' '), 1, 1)) || lower(substr(trim(city, ' '), 2)), '') AS city,
                  CASE WHEN age > 0 THEN age END AS age,
                  CASE WHEN regexp_full_match(address.zip, '[0-9]{5}') THEN address.zip END AS zip FROM shop_customers),
     n AS (SELECT customer_id, list(DISTINCT name) FILTER (name IS NOT NULL) AS a, list(DISTINCT email) FILTER (email IS NOT NULL) AS b,
                  list(DISTINCT city) FILTER (city IS NOT NULL) AS c, list(DISTINCT age) FILTER (age IS NOT NULL) AS d,
                  list(DISTINCT zip) FILTER (zip IS NOT NULL) AS e FROM c GROUP BY customer_id)
SELECT customer_id, CASE WHEN len(a) = 1 THEN a[1] END AS name, CASE WHEN len(b) = 1 THEN b[1] END AS email,
       CASE WHEN len(c) = 1 THEN c[1] END AS city, CASE WHEN len(d) = 1 THEN d[1] END AS age,
       CASE WHEN len(e) = 1 THEN e[1] END AS zip,
       greatest(coalesce(len(a), 0), coalesce(len(b), 0), coalesce(len(c), 0), coalesce(len(d), 0), coalesce(len(e), 0)) > 1 AS disputed
FROM n
"""
