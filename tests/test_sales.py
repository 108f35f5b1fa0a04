"""Order analytics on small hand-made tables with boundary values, NULLs and repeats."""

import datetime as dt

from shoplens.operators import columns, joins, sales

ORDER_SCHEMA = (
    "order_id string, customer_id string, product_id string, category string, amount double, quantity int, "
    "order_date string, delivery_date string, status string, region string"
)
# Made-up orders for the test: boundary amounts, NULL ids and amounts, a repeated row, bad dates.
ORDERS = [
    ("O1", "C1", "P1", "Books", 100.0, 2, "2023-01-05", "2023-01-07", "delivered", "R1"),
    ("O2", "C1", "P2", "Books", 500.0, 1, "2023-01-05", "2023-01-03", "delivered", "R1"),
    ("O2", "C1", "P2", "Books", 500.0, 1, "2023-01-05", "2023-01-03", "delivered", "R1"),
    (None, "C2", "P3", "Toys", 2000.0, None, "2023-03-01", None, "processing", "R2"),
    ("O4", "C2", "P3", None, None, 3, "2023-02-30", None, "cancelled", "R2"),
    ("O5", "C3", "P1", "Toys", 99.99, 1, "12/03/2023", "2023-03-20", "delivered", "R2"),
    ("O6", "C1", "P1", "Books", 0.01, 1, "2023-03-10", "", "shipped", "R1"),
]


def _orders(spark):
    return spark.createDataFrame(ORDERS, ORDER_SCHEMA)


def test_tiers_on_boundaries(spark):
    tiers = [r.order_tier for r in columns.add_order_tier(_orders(spark)).collect()]
    assert tiers == ["Standard", "Premium", "Premium", "Premium", "Basic", "Basic", "Basic"]


def test_delivery_days_keep_negatives_and_null_bad_dates(spark):
    days = [r.delivery_days for r in columns.add_delivery_days(_orders(spark)).collect()]
    assert days == [2, -2, -2, None, None, None, None]


def test_category_revenue_is_exact(spark):
    rows = {r.category: r.total_revenue for r in sales.category_revenue(_orders(spark)).collect()}
    assert rows == {"Books": 1100.01, "Toys": 2099.99, None: None}


def test_net_revenue_null_group_and_refund_only(spark):
    returns = spark.createDataFrame(
        [("R1", "O1", "C1", "Books", 50.0), ("R2", "O9", "C1", "Gift Cards", 5.0), ("R3", "O4", "C2", None, 1.5)],
        "return_id string, order_id string, customer_id string, category string, refund_amount double",
    )
    rows = {r.category: r.net_revenue for r in sales.net_revenue(_orders(spark), returns).collect()}
    assert rows == {"Books": 1050.01, "Toys": 2099.99, None: -1.5}
    full = {r.category: (r.sales, r.refunds) for r in sales.category_refund_full(_orders(spark), returns).collect()}
    assert full["Gift Cards"] == (None, 5.0) and full[None] == (None, 1.5)


def test_order_gaps_match_a_window_per_customer(spark):
    rows = sorted(tuple(r) for r in sales.order_gaps(_orders(spark)).collect())
    d = dt.date
    assert rows == sorted([
        ("C1", "O2", d(2023, 1, 5), d(2023, 1, 5), 0),
        ("C1", "O2", d(2023, 1, 5), d(2023, 1, 5), 0),
        ("C1", "O6", d(2023, 3, 10), d(2023, 1, 5), 64),
    ])


def test_order_gaps_same_day_null_id_first(spark):
    data = [("C1", None, "2023-01-01"), ("C1", "A", "2023-01-01"), ("C1", "A", "2023-01-01"), ("C1", "B", "2023-01-03")]
    df = spark.createDataFrame(data, "customer_id string, order_id string, order_date string")
    rows = sorted((r.order_id or "", r.prev_order_date, r.days_since_last_order) for r in sales.order_gaps(df).collect())
    d = dt.date(2023, 1, 1)
    assert rows == [("A", d, 0), ("A", d, 0), ("B", d, 2)]


def test_top_orders_and_top_per_category(spark):
    top = [r.order_id for r in sales.top_orders(_orders(spark), 3).collect()]
    assert top == [None, "O2", "O2"]
    per = {(r.category, r.rank): (r.product_id, r.amount) for r in sales.top_per_category(_orders(spark), 2).collect()}
    assert per[("Books", 1)] == ("P2", 500.0) and per[("Books", 2)] == ("P2", 500.0)
    assert per[("Toys", 1)] == ("P3", 2000.0) and ("Toys", 3) not in per


def test_segments_and_above_average(spark):
    # Made-up customers for the test.
    customers = spark.createDataFrame(
        [("C1", "Ann", "X"), ("C1", "Ann", "X"), ("C2", "Bo", None), ("C9", "Nobody", "Y")],
        "customer_id string, name string, city string",
    )
    seg = {r.customer_id: (r.total_spent, r.segment) for r in sales.customer_segments(_orders(spark), customers).collect()}
    assert seg == {"C1": (1100.01, "Regular"), "C2": (2000.0, "VIP")}
    above = [r.customer_id for r in sales.above_average_customers(_orders(spark), customers).collect()]
    assert above == ["C2"]
    inactive = [r.customer_id for r in sales.inactive_customers(customers, _orders(spark)).collect()]
    assert inactive == ["C9"]


def test_joins_are_plain_inner_joins(spark):
    lookup = spark.createDataFrame(
        [("Books", "b", 0.05), ("Books", "b", 0.1), ("Toys", "t", 0.1)], "category string, description string, tax_rate double"
    )
    plain = sorted(map(tuple, _orders(spark).join(lookup, "category").select(*_orders(spark).columns, "description", "tax_rate").collect()), key=str)
    for got in (joins.lookup_join(_orders(spark), lookup), joins.salted_join(_orders(spark), lookup, salts=3)):
        assert sorted(map(tuple, got.collect()), key=str) == plain
    taxed = {r.order_id: r.tax_rate for r in joins.tax_enrich(_orders(spark), lookup).collect()}
    assert taxed["O1"] == 0.1 and taxed["O4"] is None


def test_empty_orders(spark):
    empty = spark.createDataFrame([], ORDER_SCHEMA)
    assert sales.category_revenue(empty).count() == 0
    assert sales.order_gaps(empty).count() == 0
    assert sales.monthly_growth(empty).count() == 0


def test_customer_master_keeps_only_agreed_values(spark):
    # Made-up customer records.
    rows = [("C1", "Ann", " A@x.org", "oslo", 0, ("s", "01234")), ("C1", "Ann", "a@X.org ", " OSLO", 41, ("t", "012345")),
            ("C2", "Bo", None, "Rome", 5, None), ("C2", "Bo", "", "Pisa", None, None)]
    schema = "customer_id string, name string, email string, city string, age bigint, address struct<street: string, zip: string>"
    got = sales.customer_master(spark.createDataFrame(rows, schema)).orderBy("customer_id").collect()
    assert [tuple(r) for r in got] == [
        ("C1", "Ann", "a@x.org", "Oslo", 41, "01234", False), ("C2", "Bo", None, None, 5, None, True),
    ]


def test_cube_counts_anew_at_each_level_but_cubes_only_cells(spark):
    rows = [
        ("O1", "C1", "2023-01", "R1", "Books", 1.1), ("O1", "C1", "2023-01", "R1", "Toys", 2.2), ("O1", "C2", "2023-02", "R1", "Books", 3.3),
        ("O2", "C1", "2023-02", "R2", "Toys", 0.0), ("O3", "C1", "2023-01", "R2", None, 5.5), ("O3", "C1", "2023-01", "R2", None, 5.5),
        (None, "C3", "2023-01", "R1", "Books", 7.0), ("O4", None, None, None, None, None), ("O5", "C2", "2023-02", None, "Books", None),
        ("C1", "O1", "2023-03", "", "", 1.0), (None, None, "2023-04", "R1", "Toys", 4.0),
    ]
    clean = spark.createDataFrame(rows, "order_id string, customer_id string, order_month string, region string, category string, amount double")
    cube = sales.sales_cube(clean)
    want = spark.sql("""
        SELECT order_month, region, category, grouping(order_month) = 1 AS all_months, grouping(region) = 1 AS all_regions,
               grouping(category) = 1 AS all_categories, CAST(sum(CAST(amount AS DECIMAL(18, 2))) AS DOUBLE) AS revenue,
               count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers
        FROM {clean} GROUP BY CUBE (order_month, region, category)""", clean=clean)
    assert [(f.name, f.dataType) for f in cube.schema] == [(f.name, f.dataType) for f in want.schema]
    assert sorted(map(str, cube.collect())) == sorted(map(str, want.collect()))
    assert sales.sales_cube(clean.limit(0)).count() == 0
    plan = cube._jdf.queryExecution().optimizedPlan().toString()
    cubed = [line for line in plan.splitlines() if "Expand" in line and "spark_grouping_id" in line]
    assert cubed and not any("customer_id" in line for line in cubed)
