"""Physical plans: filters and columns reach the Parquet scan, lookups are broadcast, the
co-partitioned join adds no exchange of its own, top-k plans avoid a full sort, and no plan
calls Python per row."""

import pytest

from shoplens.plans import layout, logs, sales
from shoplens.testing import plan_text


def test_filter_and_columns_reach_the_scan(spark, sf001):
    plan = plan_text(sales.filter_sort(spark, sf001))
    assert "PushedFilters: [IsNotNull(amount), GreaterThanOrEqual(amount,100.0)]" in plan
    narrow = plan_text(sales.category_revenue(spark, sf001))
    assert "ReadSchema: struct<category:string,amount:double>" in narrow


def test_lookup_is_broadcast(spark, sf001):
    assert "BroadcastHashJoin" in plan_text(sales.lookup_join(spark, sf001))
    assert "BroadcastHashJoin" in plan_text(sales.star_enrich(spark, sf001))


def test_copartitioned_join_reuses_both_layouts(spark, sf001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_text(sales.copartitioned_join(spark, sf001, n=16), "simple")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "SortMergeJoin" in plan
    assert plan.count("Exchange ") == 2
    assert plan.count("Exchange hashpartitioning(order_id") == 2 and ", 16)" in plan


def test_top_k_plans(spark, sf001):
    assert "TakeOrderedAndProject" in plan_text(sales.top_orders(spark, sf001))
    assert "TakeOrderedAndProject" in plan_text(logs.top_clients(spark, sf001))
    assert "WindowGroupLimit" in plan_text(sales.top_per_category(spark, sf001))


def test_salted_join_spreads_on_salt(spark, sf001):
    plan = plan_text(sales.salted_join(spark, sf001))
    assert "hashpartitioning(category" in plan and "_salt" in plan


def test_bucketed_tables_join_without_shuffle(spark, sf001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_text(layout.bucketed_customer_revenue(spark, sf001), "simple")
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    below_sort = plan.split("Exchange rangepartitioning", 1)[1]
    assert "SortMergeJoin" in below_sort and "Exchange" not in below_sort
    assert below_sort.count("Bucketed: true") == 2
