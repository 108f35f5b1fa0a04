"""Layout operators: skew reports, salting, partition counts, spread and partitioned writes,
shared tables and iterative jobs with lineage cuts."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from shoplens.operators import columns, layout
from shoplens.sources.tables import read_table
from shoplens.testing import plan_text
from shoplens.plans import txns as txn_plans
from shoplens.sources.writers import filtered_scan, overwrite_table, read_partitioned, write_partitioned


def _orders(spark, sf001):
    return read_table(spark, sf001, "shop_orders")


def test_key_skew_laws(spark, sf001):
    rows = layout.key_skew(_orders(spark, sf001), "category").collect()
    assert sum(r.row_count for r in rows) == _orders(spark, sf001).count()
    assert sum(r.percentage for r in rows) == pytest.approx(100.0)
    assert [r.row_count for r in rows] == sorted((r.row_count for r in rows), reverse=True)


def test_salt_key_laws(spark, sf001):
    salted = layout.salt_key(_orders(spark, sf001), "category", 4)
    rows = salted.select("category", "salted_key").collect()
    for r in rows:
        if r.category is None:
            assert r.salted_key is None
        else:
            key, salt = r.salted_key.rsplit("_", 1)
            assert key == r.category and 0 <= int(salt) < 4
    hot = {r.salted_key for r in rows if r.category == "Electronics"}
    assert len(hot) == 4
    again = layout.salt_key(_orders(spark, sf001), "category", 4).select("salted_key").collect()
    assert again == salted.select("salted_key").collect()


def test_resize_partitions(spark, sf001):
    df = _orders(spark, sf001)
    assert layout.resize_partitions(df, 5).rdd.getNumPartitions() == 5
    assert layout.resize_partitions(df, 5, compact=True).rdd.getNumPartitions() <= min(5, df.rdd.getNumPartitions())
    assert sorted(map(str, layout.resize_partitions(df, 3).collect())) == sorted(map(str, df.collect()))


def test_spread_write_splits_hot_region(spark, sf001):
    path = tempfile.mkdtemp(prefix="spread-")
    df = _orders(spark, sf001)
    write_partitioned(df, path, "region", slices=4)
    hot = [f for f in os.listdir(os.path.join(path, "region=Brennmoor")) if f.endswith(".parquet")]
    cold = [f for f in os.listdir(os.path.join(path, "region=Ironvale")) if f.endswith(".parquet")]
    assert 2 <= len(hot) <= 4 and len(cold) <= 4
    back = spark.read.parquet(path).select(*df.columns)
    assert sorted(map(str, back.collect())) == sorted(map(str, df.collect()))


def test_partitioned_write_prunes(spark, sf001):
    path = tempfile.mkdtemp(prefix="parts-")
    write_partitioned(_orders(spark, sf001), path)
    scan = filtered_scan(spark, path, "region", "Calderwick")
    plan = plan_text(scan)
    assert "PartitionFilters: [isnotnull(region" in plan and "Calderwick" in plan
    assert scan.count() == _orders(spark, sf001).where(F.col("region") == "Calderwick").count()
    by_status = filtered_scan(spark, path, "status", "cancelled")
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,cancelled)]" in plan_text(by_status)


def test_shared_table_releases_on_failure(spark, sf001):
    df = _orders(spark, sf001)
    with pytest.raises(RuntimeError):
        with layout.shared_table(df, "no such level") as kept:
            assert kept.storageLevel.useDisk and kept.storageLevel.useMemory
            raise RuntimeError("report failed")
    assert not df.storageLevel.useMemory


def test_iterate_table_resumes_and_does_not_depend_on_cuts(spark, sf001):
    df = read_table(spark, sf001, "account_txns")
    state = tempfile.mkdtemp(prefix="iter-")
    half = layout.iterate_table(df.withColumn("run", F.lit(1)), 5)
    half.drop("run").write.parquet(os.path.join(state, "step=5"))  # as a run leaves it that stopped after step 5
    resumed = layout.iterate_table(df, 7, state_path=state)
    first = layout.iterate_table(df, 7)
    with pytest.raises(ValueError):
        layout.iterate_table(df, 7, state_path=state)
    plain = df
    for i in range(1, 8):
        plain = layout.amount_times_step(plain, i)
    key = sorted(map(str, plain.collect()))
    assert sorted(map(str, first.collect())) == key and sorted(map(str, resumed.collect())) == key
    assert first.columns == df.columns + [f"iter_{i}" for i in range(1, 8)]


def test_flatten_and_union_errors(spark):
    df = spark.createDataFrame([(1, (2, 3), 4)], "id int, a struct<b: int, c: int>, a_b int")
    with pytest.raises(ValueError):
        columns.flatten_structs(df)
    ok = spark.createDataFrame([(1, (2, (3, 4)))], "id int, a struct<b: int, c: struct<d: int, e: int>>")
    assert columns.flatten_structs(ok).columns == ["id", "a_b", "a_c"]
    left = spark.createDataFrame([("1", "12.50")], "order_id string, amount string")
    right = spark.createDataFrame([(7.0, "2")], "amount double, order_id string")
    assert [tuple(r) for r in columns.aligned_union(left, right).collect()] == [("1", 12.5), ("2", 7.0)]
    bad = spark.createDataFrame([("x",)], "amount string")
    assert columns.aligned_union(bad, right.select("amount")).first().amount is None
    with pytest.raises(AnalysisException):
        columns.aligned_union(left, bad)


def test_partitioned_write_spreads_large_and_null_values(spark):
    # Made-up rows for the test: one value with most rows, a NULL value, a small value.
    rows = [(i, "hot" if i % 10 < 7 else ("cold" if i % 10 < 9 else None)) for i in range(200)]
    df = spark.createDataFrame(rows, "id int, region string")
    path = tempfile.mkdtemp(prefix="spread-null-")
    write_partitioned(df, path, "region", slices=8)
    hot = [f for f in os.listdir(os.path.join(path, "region=hot")) if f.endswith(".parquet")]
    assert len(hot) > 1
    back = spark.read.parquet(path).select("id", "region")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_partition_values_stay_text(spark):
    df = spark.createDataFrame([(1, "01"), (2, "1")], "id int, region string")
    path = tempfile.mkdtemp(prefix="text-")
    assert sorted(map(tuple, overwrite_table(df, path, ["region"]).select("id", "region").collect())) == [(1, "01"), (2, "1")]
    assert [r.id for r in filtered_scan(spark, path, "region", "1").collect()] == [2]


def test_iterate_table_follows_its_input(spark):
    folder = tempfile.mkdtemp(prefix="txns-")
    for amount in (1.0, 7.0):
        spark.createDataFrame([(amount,)], "amount double").write.mode("overwrite").parquet(f"{folder}/account_txns.parquet")
        assert txn_plans.iterate_table(spark, folder).first().iter_10 == amount * 10


def test_empty_and_null_partition_values_stay_apart(spark, tmp_path):
    df = spark.createDataFrame([(1, ""), (2, None), (3, "north"), (4, "01")], "id int, region string")
    write_partitioned(df, str(tmp_path / "t"), "region", slices=2)
    assert sorted(read_partitioned(spark, str(tmp_path / "t"), df.schema).collect()) == sorted(df.collect())
    assert [tuple(r) for r in filtered_scan(spark, str(tmp_path / "t"), "region", "").collect()] == [(1, "")]
    assert [tuple(r) for r in filtered_scan(spark, str(tmp_path / "t"), "region", "01").collect()] == [(4, "01")]
