"""Jobs whose result is an estimate or a model: checked against exact brute-force values and
held-out accuracy."""

import os

import pytest
from pyspark.sql import functions as F

from shoplens.functions.logfields import parse_lines
from shoplens.plans import logs, reviews, sales
from shoplens.sources.tables import read_table


@pytest.fixture(scope="module")
def sf01():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def test_approx_unique_customers_within_5_percent(spark, sf01):
    orders = read_table(spark, sf01, "shop_orders")
    exact = {r.category: r.n for r in orders.groupBy("category").agg(F.count_distinct("customer_id").alias("n")).collect()}
    for r in sales.approx_unique_customers(spark, sf01).collect():
        assert abs(r.approx_customers - exact[r.category]) <= 0.05 * exact[r.category]


def test_approx_distinct_clients_within_5_percent(spark, sf01):
    raw = read_table(spark, sf01, "access_lines")
    lines = parse_lines(raw, fields=("ip", "log_date")).select("ip", F.col("log_date").alias("d"))
    exact = {r.d: r.n for r in lines.where("ip is not null and d is not null").groupBy("d")
             .agg(F.count_distinct("ip").alias("n")).collect()}
    got = {r.log_date: r.approx_ips for r in logs.approx_distinct_clients(spark, sf01).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_quantiles_within_rank_error(spark, sf001):
    orders = read_table(spark, sf001, "shop_orders").where("amount is not null")
    values = {}
    for r in orders.select("category", "amount").collect():
        values.setdefault(r.category, []).append(r.amount)
    for r in sales.order_amount_quantiles(spark, sf001).collect():
        xs = sorted(values[r.category])
        n = len(xs)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_sentiment_model_beats_the_bar(spark, sf001):
    score = reviews.review_sentiment_accuracy(spark, sf001).first()
    assert score.accuracy >= 0.80 and score.accuracy >= score.majority_accuracy + 0.05
    predicted = reviews.review_sentiment_model(spark, sf001)
    assert predicted.where(~F.col("review_id").endswith("0")).count() == 0
    assert {r.predicted for r in predicted.collect()} <= {"positive", "neutral", "negative"}
