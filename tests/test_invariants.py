"""Results do not depend on how the input is split into partitions, and row-preserving
operators keep every row."""

import pytest

from shoplens.operators import joins, logs, sales
from shoplens.sources.tables import read_table


def _rows(df):
    return sorted(map(str, df.collect()))


def test_joins_keep_inner_join_rows(spark, sf001):
    orders = read_table(spark, sf001, "shop_orders")
    lookup = read_table(spark, sf001, "category_info")
    plain = orders.join(lookup, "category").select(*orders.columns, "description", "tax_rate")
    want = _rows(plain)
    assert _rows(joins.lookup_join(orders, lookup)) == want
    assert _rows(joins.salted_join(orders, lookup, salts=5)) == want
    returns = read_table(spark, sf001, "order_returns")
    co = joins.copartitioned_join(orders.select("order_id", "amount"), returns.select("order_id", "return_id"), n=5)
    assert _rows(co) == _rows(orders.select("order_id", "amount").join(returns.select("order_id", "return_id"), "order_id"))
