"""Predictions of repeat orders: no look into the future, and better than chance on held-out quarters."""

import datetime as dt
import os

import pytest

from shoplens.operators.reorders import quarter_histories, reorder_probabilities, reorder_quality
from shoplens.plans.customers import reorder_prediction

CUTOFF = "2023-10-01"


def _orders(spark, rows):
    return spark.createDataFrame([(c, dt.date.fromisoformat(d)) for c, d in rows], "customer_id string, order_date date")


def test_histories_count_what_was_known(spark):
    rows = [("a", "2023-09-30"), ("a", "2023-07-01"), ("b", "2023-06-30"), ("c", "2023-10-01")]
    found = {(r.customer_id, r.back): r for r in quarter_histories(_orders(spark, rows), CUTOFF, 1).collect()}
    assert set(found) == {("a", 0), ("b", 0), ("b", 1)}
    assert found["b", 1].again is False
    assert found["a", 0].facts[0] == pytest.approx(1.0986, abs=1e-3)


def test_later_orders_change_nothing(spark):
    # Made-up customers: `often` orders every month, `once` long ago.
    past = [(f"often{i}", f"2023-{m:02}-{i + 1:02}") for i in range(9) for m in range(1, 10)]
    past += [(f"once{i}", f"2022-0{i + 1}-05") for i in range(9)]
    later = [(f"once{i}", "2023-11-05") for i in range(9)]
    known, more = (reorder_probabilities(_orders(spark, r), CUTOFF).collect() for r in (past, past + later))
    assert sorted(known) == sorted(more) and len(known) == 18
    chance = {r.customer_id: r.probability for r in known}
    assert min(v for k, v in chance.items() if k[:2] == "of") > max(v for k, v in chance.items() if k[:2] == "on")


def test_no_history(spark):
    assert reorder_probabilities(_orders(spark, []), CUTOFF).collect() == []
    only = reorder_probabilities(_orders(spark, [("a", "2023-09-30")]), CUTOFF).collect()
    assert [tuple(r) for r in only] == [("a", 0.5)]


def test_unknown_outcome_has_no_quality(spark):
    orders = _orders(spark, [("a", "2023-09-30"), ("b", "2023-11-02")])
    predicted = spark.createDataFrame([("a", 0.25)], "customer_id string, probability double")
    assert tuple(reorder_quality(predicted, orders, CUTOFF).first()) == (None, 0.25, None)


def test_quality_on_the_shop(spark, tmp_path):
    reorder_prediction(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"), out_path=str(tmp_path))
    quality = spark.read.parquet(f"{tmp_path}/quality").first()
    assert quality.pairs_in_order >= 0.6
    assert abs(quality.mean_probability - quality.true_share) <= 0.05
