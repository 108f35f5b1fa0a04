"""Order, refund and customer analytics.

Money is summed exactly (see `functions.money`). Wherever a report joins orders to customers
or products, the orders are aggregated to the join key first: the big side shrinks to one row
per key before the shuffle, and a customer holding a large share of all orders costs one
partial-aggregate row per map task instead of one hot join partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.dates import month_text, parse_iso_date
from shoplens.functions.labels import spend_segment
from shoplens.functions.money import as_money, exact_mean, exact_sum
from shoplens.operators.series import ranks_within


def category_revenue(orders: DataFrame, category: str = "category", amount: str = "amount") -> DataFrame:
    """Per category (NULL is a group): exact sum of non-NULL amounts as `total_revenue`."""
    return orders.groupBy(category).agg(exact_sum(amount).alias("total_revenue"))


def customer_order_counts(orders: DataFrame, customer: str = "customer_id") -> DataFrame:
    """Rows per customer; repeated rows and NULL order ids count each time."""
    return orders.groupBy(customer).agg(F.count(F.lit(1)).alias("order_count"))


def top_per_category(orders: DataFrame, n: int = 3) -> DataFrame:
    """The `n` largest order records of each category (amount descending, then product_id),
    as (category, rank, product_id, amount). Records are not summed by product.

    The rank filter becomes a WindowGroupLimit: each map task keeps only its top `n` rows per
    category before the shuffle, so a category holding most rows moves `n` rows per task."""
    w = Window.partitionBy("category").orderBy(F.col("amount").desc(), F.col("product_id").asc_nulls_first())
    return (
        orders.where(F.col("amount").isNotNull())
        .select("category", "product_id", "amount")
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("category", F.col("rank").cast("int").alias("rank"), "product_id", "amount")
    )


def _money_by_category(df: DataFrame, amount: str, alias: str) -> DataFrame:
    return df.groupBy("category").agg(F.sum(as_money(amount)).alias(alias))


def net_revenue(orders: DataFrame, returns: DataFrame) -> DataFrame:
    """Sales minus refunds per order category; a category without refunds nets its sales and
    one found only in returns is dropped. NULL category is a group matching NULL refunds.

    Both sides are aggregated before the join, so the join sees one row per category."""
    sales = _money_by_category(orders, "amount", "sales")
    refunds = _money_by_category(returns, "refund_amount", "refunds").withColumnRenamed("category", "r_category")
    joined = sales.join(refunds, sales["category"].eqNullSafe(refunds["r_category"]), "left")
    zero = F.lit(0).cast("decimal(18,2)")
    net = F.coalesce(F.col("sales"), zero) - F.coalesce(F.col("refunds"), zero)
    return joined.select("category", net.cast("double").alias("net_revenue"))


def category_refund_full(orders: DataFrame, returns: DataFrame) -> DataFrame:
    """Sales and refunds per category side by side, keeping categories found on one side only
    (NULL on the missing side). NULL category is one group on both sides."""
    sales = _money_by_category(orders, "amount", "sales")
    refunds = _money_by_category(returns, "refund_amount", "refunds").withColumnRenamed("category", "r_category")
    joined = sales.join(refunds, sales["category"].eqNullSafe(refunds["r_category"]), "full")
    return joined.select(
        F.when(F.col("sales").isNotNull() | F.col("category").isNotNull(), F.col("category"))
        .otherwise(F.col("r_category")).alias("category"),
        F.col("sales").cast("double").alias("sales"),
        F.col("refunds").cast("double").alias("refunds"),
    )


def category_diversity(orders: DataFrame, total_categories: int = 8) -> DataFrame:
    """Distinct categories bought per customer (NULL counts as one) over `total_categories`.
    Not clamped, so it may exceed 1."""
    pairs = orders.select("customer_id", "category").distinct()
    return pairs.groupBy("customer_id").agg(
        (F.count(F.lit(1)).cast("double") / F.lit(float(total_categories))).alias("diversity")
    )


def _customer_totals(orders: DataFrame) -> DataFrame:
    return orders.groupBy("customer_id").agg(
        F.sum(as_money("amount")).alias("_spent"),
        F.count("amount").alias("_n_amounts"),
        F.count("order_id").alias("_n_ids"),
    )


def customer_revenue(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per (customer_id, name) with orders: exact revenue and the count of non-NULL order ids,
    revenue descending. Orders without a known customer are left out."""
    pairs = customers.select("customer_id", "name").distinct()
    totals = _customer_totals(orders)
    return (
        totals.join(pairs, "customer_id", "inner")
        .select(
            "customer_id",
            "name",
            F.col("_spent").cast("double").alias("total_revenue"),
            F.col("_n_ids").alias("order_count"),
        )
        .orderBy(F.col("total_revenue").desc_nulls_last(), "customer_id", "name")
    )


def inactive_customers(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """(customer_id, name) pairs whose id appears in no order row (a NULL order id still counts
    as an order). The order side is reduced to distinct ids before the anti join."""
    pairs = customers.select("customer_id", "name").distinct()
    ordered = orders.select("customer_id").distinct()
    return pairs.join(ordered, "customer_id", "left_anti")


def category_city_revenue(orders: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue by the product's category and the customer's city, long form. Each order joins
    every (product_id, category) and (customer_id, city) pair; unmatched orders are dropped."""
    prod = products.select("product_id", "category").distinct()
    cust = customers.select("customer_id", "city").distinct()
    # A customer buys many products of few categories, so this leaves far fewer rows for the second join.
    by_category = (
        orders.select("product_id", "customer_id", "amount").join(prod, "product_id")
        .groupBy("customer_id", "category").agg(F.sum(as_money("amount")).alias("_sum"))
    )
    return by_category.join(cust, "customer_id").groupBy("category", "city").agg(F.sum("_sum").cast("double").alias("total_revenue"))


def category_metrics(orders: DataFrame) -> DataFrame:
    """Per category: exact revenue and mean amount, rows with an order id, and the exact number
    of distinct customers; revenue descending."""
    return (
        orders.groupBy("category")
        .agg(
            exact_sum("amount").alias("total_revenue"),
            exact_mean("amount").alias("avg_amount"),
            F.count("order_id").alias("order_count"),
            F.count_distinct("customer_id").alias("unique_customers"),
        )
        .orderBy(F.col("total_revenue").desc_nulls_last(), F.col("category").asc_nulls_first())
    )


def top_orders(orders: DataFrame, n: int = 3) -> DataFrame:
    """The `n` whole rows with the largest amount (NULL amounts left out); ties broken by
    order_id (NULLs last) and then every other column. Planned as a top-k, not a full sort."""
    rest = [c for c in orders.columns if c not in ("amount", "order_id")]
    order = [F.col("amount").desc(), F.col("order_id").asc_nulls_last()] + [F.col(c).asc_nulls_first() for c in rest]
    return orders.where(F.col("amount").isNotNull()).orderBy(*order).limit(n)


def categories_over(orders: DataFrame, threshold: float = 100000) -> DataFrame:
    """Categories whose exact total revenue is at or above `threshold`, descending."""
    return (
        category_revenue(orders)
        .where(F.col("total_revenue") >= F.lit(float(threshold)))
        .orderBy(F.col("total_revenue").desc(), F.col("category").asc_nulls_first())
    )


def above_average_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """(customer_id, name, city) triples whose mean order amount is strictly above the mean of
    all non-NULL amounts (matched to a customer or not), descending.

    The overall mean is an uncorrelated scalar subquery, so nothing is collected eagerly."""
    overall = orders.select(exact_mean("amount")).scalar()
    triples = customers.select("customer_id", "name", "city").distinct()
    totals = _customer_totals(orders)
    avg_amount = F.try_divide(F.col("_spent").cast("double"), F.col("_n_amounts").cast("double"))
    return (
        totals.join(triples, "customer_id", "inner")
        .select("customer_id", "name", "city", avg_amount.alias("avg_amount"))
        .where(F.col("avg_amount") > overall)
        .orderBy(F.col("avg_amount").desc(), "customer_id", "name", "city")
    )


def customer_segments(orders: DataFrame, customers: DataFrame, vip: float = 2000,
                      regular: float = 500) -> DataFrame:
    """Per ordering (customer_id, name): exact total spend and its segment, spend descending."""
    pairs = customers.select("customer_id", "name").distinct()
    totals = _customer_totals(orders)
    spent = F.col("_spent").cast("double")
    return (
        totals.join(pairs, "customer_id", "inner")
        .select("customer_id", "name", spent.alias("total_spent"))
        .withColumn("segment", spend_segment("total_spent", vip, regular))
        .orderBy(F.col("total_spent").desc_nulls_last(), "customer_id", "name")
    )


def monthly_growth(orders: DataFrame) -> DataFrame:
    """Revenue per 'yyyy-MM' month with a valid order date, and the percent change from the
    latest earlier month that has rows. The look-back runs over one row per month, so the
    unpartitioned window holds a calendar's worth of rows whatever the data size."""
    monthly = (
        orders.withColumn("_d", parse_iso_date("order_date"))
        .where(F.col("_d").isNotNull())
        .groupBy(month_text("_d").alias("month"))
        .agg(exact_sum("amount").alias("monthly_revenue"))
    )
    prev = F.lag("monthly_revenue").over(Window.orderBy("month"))
    growth = F.when(
        F.col("prev_revenue") != 0,
        (F.col("monthly_revenue") - F.col("prev_revenue")) / F.col("prev_revenue") * F.lit(100.0),
    )
    return (
        monthly.withColumn("prev_revenue", prev)
        .withColumn("growth_rate", growth)
        .orderBy("month")
    )


def order_gaps(orders: DataFrame) -> DataFrame:
    """Days between each order row and the same customer's previous one, ordered by order date
    and then order id (NULL first); each customer's first row is absent.

    Built without a window over whole customers, so a customer with a third of all orders is
    never one task: rows of one (customer, date) share their date, so only the first row of a
    day looks back, to the customer's previous order day. The look-back runs over the distinct
    order days of each customer, which a calendar bounds."""
    rows = (
        orders.select("customer_id", "order_id", parse_iso_date("order_date").alias("order_date"))
        .where(F.col("order_date").isNotNull())
        .repartition("customer_id", "order_date")
    )
    # One shuffle by (customer, day) serves the per-order-id counts, the per-day summary and
    # the join between them.
    groups = rows.groupBy("customer_id", "order_date", "order_id").agg(F.count(F.lit(1)).alias("_k"))
    days = groups.groupBy("customer_id", "order_date").agg(
        (F.count(F.lit(1)) > F.count("order_id")).alias("_has_null"),
        F.min("order_id").alias("_min_id"),
    )
    by_customer = Window.partitionBy("customer_id").orderBy("order_date")
    days = days.select(
        "customer_id",
        "order_date",
        F.when(~F.col("_has_null"), F.col("_min_id")).alias("_first_id"),
        F.lag("order_date").over(by_customer).alias("_prev_day"),
    )
    joined = groups.join(days, ["customer_id", "order_date"], "inner")
    is_first = F.col("order_id").eqNullSafe(F.col("_first_id"))
    same_day = F.array_repeat(F.col("order_date"), (F.col("_k") - F.when(is_first, 1).otherwise(0)).cast("int"))
    looks_back = F.when(is_first & F.col("_prev_day").isNotNull(), F.array(F.col("_prev_day"))).otherwise(
        F.array().cast("array<date>")
    )
    return joined.select(
        "customer_id",
        "order_id",
        "order_date",
        F.explode(F.concat(looks_back, same_day)).alias("prev_order_date"),
    ).withColumn("days_since_last_order", F.datediff("order_date", "prev_order_date").cast("int"))


def return_rate_by_category(orders: DataFrame, returns: DataFrame) -> DataFrame:
    """Per order category: distinct non-NULL order ids, how many were refunded at least once,
    and their ratio. An order id under two categories counts in both."""
    ids = orders.where(F.col("order_id").isNotNull()).select("category", "order_id").distinct()
    refunded = returns.select("order_id").distinct().withColumn("_refunded", F.lit(1))
    return (
        ids.join(refunded, "order_id", "left")
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("orders"), F.count("_refunded").alias("returned_orders"))
        .withColumn("return_rate", F.col("returned_orders").cast("double") / F.col("orders").cast("double"))
    )


def customer_lifetime_summary(clean_orders: DataFrame) -> DataFrame:
    """Per customer over clean orders (typed dates): first and last order date, distinct order
    ids, exact total spend and mean days between orders (NULL for a single order)."""
    s = clean_orders.groupBy("customer_id").agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.count_distinct("order_id").alias("n_orders"),
        exact_sum("amount").alias("total_spent"),
    )
    gap = F.when(
        F.col("n_orders") > 1,
        F.datediff("last_order_date", "first_order_date").cast("double") / (F.col("n_orders") - 1).cast("double"),
    )
    return s.withColumn("avg_gap_days", gap)


def delivery_sla_by_region(orders_with_days: DataFrame) -> DataFrame:
    """Per region over delivered rows: rows, rows with a non-negative delivery time, its mean and
    maximum, and rows whose delivery precedes the order."""
    d = F.col("delivery_days")
    ok = F.when(d >= 0, d)
    return (
        orders_with_days.where(F.col("status") == "delivered")
        .groupBy("region")
        .agg(
            F.count(F.lit(1)).alias("delivered"),
            F.count(ok).alias("measured"),
            F.try_divide(F.sum(ok).cast("double"), F.count(ok).cast("double")).alias("avg_days"),
            F.max(ok).cast("int").alias("max_days"),
            F.count(F.when(d < 0, 1)).alias("impossible"),
        )
    )


def product_sales_ranking(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Exact revenue per product joined to its (product_id, category) pairs, ranked within the
    category (ties share a rank). Ranks run over one row per product, sliced by revenue, since one
    category may hold most products (see `series.ranks_within`)."""
    revenue = (
        orders.groupBy("product_id")
        .agg(exact_sum("amount").alias("revenue"))
        .where(F.col("revenue").isNotNull())
    )
    pairs = products.select("product_id", "category").distinct()
    ranked = ranks_within(revenue.join(pairs, "product_id", "inner"), "category", "revenue", ("rank",))
    return ranked.select("product_id", "category", "revenue", F.col("rank").alias("category_rank"))


def approx_unique_customers(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct customers per category by HyperLogLog++ with relative standard deviation `rsd`:
    one fixed-size sketch per group, merged across tasks, never a set of ids."""
    return orders.groupBy("category").agg(
        F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("approx_customers")
    )


def order_amount_quantiles(orders: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per category: exact count of amounts and approximate median and 90th percentile; the rank
    error is at most n / `accuracy`. Quantile sketches merge across tasks."""
    q = F.percentile_approx("amount", [0.5, 0.9], accuracy)
    return (
        orders.where(F.col("amount").isNotNull())
        .groupBy("category")
        .agg(F.count("amount").alias("n"), q.alias("_q"))
        .select("category", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


def cohort_retention(clean_orders: DataFrame) -> DataFrame:
    """Monthly cohorts over clean orders (typed order_date): a customer's cohort is the month of
    their first order. Per (cohort_month, months_since_first): the customers of the cohort
    who ordered in that month, the cohort size and their ratio. Only aggregates and joins on
    the customer: no window over a customer's orders, so a very active customer costs one row
    per month."""
    active = clean_orders.select(
        "customer_id", F.trunc("order_date", "month").alias("_month")
    ).distinct()
    first = active.groupBy("customer_id").agg(F.min("_month").alias("_cohort"))
    sizes = first.groupBy("_cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    return (
        active.join(first, "customer_id")
        .groupBy("_cohort", F.months_between("_month", "_cohort").cast("int").alias("months_since_first"))
        .agg(F.count(F.lit(1)).alias("active_customers"))
        .join(sizes, "_cohort")
        .select(
            F.date_format("_cohort", "yyyy-MM").alias("cohort_month"),
            "months_since_first",
            "active_customers",
            "cohort_size",
            (F.col("active_customers").cast("double") / F.col("cohort_size").cast("double")).alias("retention"),
        )
    )



def customer_return_profile(orders: DataFrame, returns: DataFrame) -> DataFrame:
    """Per customer with order rows: distinct non-NULL order ids (`orders`), how many of them
    appear in the returns (`refunded_orders`), the exact total of non-NULL refund amounts on
    those orders (`refund_total`, 0 when none), the exact spend over all the customer's order
    rows (`spent`, NULL when every amount is NULL) and `refund_share` = refund_total / spent
    (NULL when spent is NULL or 0).

    A refund belongs to the order with its order id and customer id. Refunds are summed per order before the join and orders are reduced to distinct
    (customer, order id) pairs, so the join holds one row per order on each side, and every
    aggregate by customer is combined inside the map tasks before its shuffle."""
    zero = F.lit(0).cast("decimal(38,2)")
    spend = orders.groupBy("customer_id").agg(F.sum(as_money("amount")).alias("_spent"))
    ids = orders.where(F.col("order_id").isNotNull()).select("customer_id", "order_id").distinct()
    refunds = returns.groupBy("order_id", "customer_id").agg(F.sum(as_money("refund_amount")).alias("_refund"))
    per_customer = (
        ids.join(refunds.withColumn("_hit", F.lit(1)), ["order_id", "customer_id"], "left")
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("_orders"),
            F.count("_hit").alias("_refunded"),
            F.sum("_refund").alias("_refund_total"),
        )
    )
    total = F.coalesce(F.col("_refund_total"), zero)
    return spend.join(per_customer, "customer_id", "left").select(
        "customer_id",
        F.coalesce(F.col("_orders"), F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce(F.col("_refunded"), F.lit(0)).cast("bigint").alias("refunded_orders"),
        total.cast("double").alias("refund_total"),
        F.col("_spent").cast("double").alias("spent"),
        F.when(F.col("_spent") != 0, total.cast("double") / F.col("_spent").cast("double")).alias("refund_share"),
    )


def sales_cube(clean: DataFrame) -> DataFrame:
    """Revenue, orders and customers for every subset of month, region and category. A dimension that
    is summed over is NULL and has its flag set, so it differs from the group of orders without
    category. Distinct orders and customers are counted anew at each level.

    An order or customer counts in the first of its cells (month, region, category) in each group. Such
    counts add up over cells, so only the small table of cells is cubed and not every order."""
    dims = {"order_month": "all_months", "region": "all_regions", "category": "all_categories"}
    month, region, category = dims
    cells = (
        clean.select(*dims, as_money("amount").alias("_money"), "order_id", "customer_id")
        .unpivot([*dims, "_money"], ["order_id", "customer_id"], "_kind", "_id")
        .groupBy((F.col("_kind") == "order_id").alias("_is_order"), "_id", *dims)
        .agg(F.sum("_money").alias("_money"))
    )
    # Levels are numbered as by grouping_id(): the bits of the dimensions that are summed over.
    bits = {month: 4, region: 2, category: 1}
    known = F.col("_id").isNotNull()
    counts_at = {0: known}
    # These three orders begin with every subset of the dimensions; levels of one order share its sort.
    for order in ((month, region, category), (region, category, month), (category, month, region)):
        for n in range(3):
            level = sum(bits[d] for d in order[n:])
            if level not in counts_at:
                group = Window.partitionBy("_is_order", "_id", *order[:n]).orderBy(*order[n:])
                cells = cells.withColumn(f"_first_{level}", F.row_number().over(group) == 1)
                counts_at[level] = known & F.col(f"_first_{level}")

    is_order = F.col("_is_order")
    by_cell = cells.groupBy(*dims).agg(
        F.sum(F.when(is_order, F.col("_money"))).alias("_money"),
        *(F.count_if(is_order & first).alias(f"orders_{level}") for level, first in counts_at.items()),
        *(F.count_if(~is_order & first).alias(f"customers_{level}") for level, first in counts_at.items()),
    )

    def count(name: str):
        return F.get(F.array(*(F.sum(f"{name}_{level}") for level in range(8))), F.grouping_id()).alias(name)

    flags = [(F.grouping(d) == 1).alias(flag) for d, flag in dims.items()]
    cube = by_cell.cube(*dims).agg(*flags, F.sum("_money").cast("double").alias("revenue"), count("orders"), count("customers"))
    return cube.select(*dims, *dims.values(), "revenue", "orders", "customers")


def refund_lag_days(returns: DataFrame, payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Per category of the returns: how many there are and how long after the order they were paid.

    Orders and payments are reduced to one date per key before they are joined, so an order exported
    twice never multiplies a return. Negative lags are counted as `impossible` and left out of the
    mean and the maximum."""
    ordered = orders.groupBy("order_id", "customer_id").agg(F.min(parse_iso_date("order_date")).alias("_ordered"))
    paid = payments.groupBy("return_id").agg(F.max(parse_iso_date("refund_date")).alias("_paid"))
    lag = F.date_diff("_paid", "_ordered")
    measured = F.when(lag >= 0, lag)
    return (
        returns.select("return_id", "order_id", "customer_id", "category")
        .join(paid, "return_id", "left")
        .join(ordered, ["order_id", "customer_id"], "left")
        .groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("returns"),
            F.count(measured).alias("measured"),
            F.avg(measured).alias("avg_days"),
            F.max(measured).alias("max_days"),
            F.count(F.when(lag < 0, 1)).alias("impossible"),
        )
    )


def customer_master(customers: DataFrame) -> DataFrame:
    """One record per customer: each value on which all of the customer's cleaned records that have
    one agree. A value on which they differ is NULL and marks the customer as disputed.

    Least and greatest value tell whether there is one, so no list of records is gathered."""
    email, city, postcode = F.trim("email"), F.trim("city"), F.col("address.zip")
    values = {
        "name": F.col("name"),
        "email": F.when(email != "", F.lower(email)),
        "city": F.when(city != "", F.concat(F.upper(F.substring(city, 1, 1)), F.lower(F.substr(city, F.lit(2))))),
        "age": F.when(F.col("age") > 0, F.col("age")),
        "zip": F.when(postcode.rlike(r"\A[0-9]{5}\z"), postcode),
    }
    clean = customers.select("customer_id", *[v.alias(c) for c, v in values.items()])
    ends = clean.groupBy("customer_id").agg(
        *[F.min(c).alias(f"_min_{c}") for c in values], *[F.max(c).alias(f"_max_{c}") for c in values]
    )
    agreed = {c: F.col(f"_min_{c}").eqNullSafe(F.col(f"_max_{c}")) for c in values}
    return ends.select(
        "customer_id",
        *[F.when(same, F.col(f"_min_{c}")).alias(c) for c, same in agreed.items()],
        (~F.least(*agreed.values())).alias("disputed"),
    )
