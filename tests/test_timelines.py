"""As-of joins, range joins, sessions, stored parts and URL texts against plain Python."""

import random

import pytest
from pyspark.sql import functions as F

from shoplens.operators.timelines import nearest_events, sums_within
from shoplens.operators.visits import decoded, query_parameter
from shoplens.sources import part_store
from shoplens.testing import plan_text


def test_nearest_events_equal_brute_force(spark):
    rnd = random.Random(2)
    # One key holds most rows; times repeat.
    key = lambda: "hot" if rnd.random() < 0.7 else rnd.choice("abc")
    events = [(key(), rnd.randrange(300), rnd.randrange(5)) for _ in range(400)] + [(None, 1, 1), ("a", None, 1)]
    points = [(key(), rnd.randrange(-20, 320)) for _ in range(300)] + [("none", 5)]
    got = nearest_events(
        spark.createDataFrame(points, "k string, t long"), spark.createDataFrame(events, "k string, t long, v int"), "k", "t", "v", 17
    ).collect()
    assert sorted((r.k, r.t) for r in got) == sorted(points)
    for row in got:
        own = [(t, v) for k, t, v in events if k == row.k and t is not None]
        assert (row.before and tuple(row.before)) == max((x for x in own if x[0] <= row.t), default=None)
        assert (row.after and tuple(row.after)) == min((x for x in own if x[0] > row.t), default=None)


def test_sums_within_equal_brute_force(spark):
    rnd = random.Random(4)
    events = [(rnd.choice("ab"), rnd.randrange(500), 1) for _ in range(600)]
    spans = [(k, s, s + rnd.choice([0, 3, 40, 300])) for k in "ab" for s in rnd.sample(range(450), 20)]
    found = sums_within(
        spark.createDataFrame(spans, "k string, start long, end long"), spark.createDataFrame(events, "k string, at long, n int"), ["k"], ["n"], width=30
    )
    assert "NestedLoop" not in plan_text(found) and "Cartesian" not in plan_text(found)
    got = {tuple(r)[:3]: r.n for r in found.collect()}
    for span in set(spans):
        assert got.get(span, 0) == sum(k == span[0] and span[1] <= t <= span[2] for k, t, _ in events)


def test_url_text(spark):
    # Made-up request targets: repeated, empty, badly encoded and missing parameters.
    targets = {
        "/s?q=a+b%20c": "a b c", "/s?x=1&q=%C3%A9&q=2": "é", "/s?q": "", "/s?q=": "", "/s?Q=1": None, "/s": None, "/s?q=100%": "100%",
        "/s?q=%zz+1": "%zz+1", "/s?q=%C3+x": "%C3+x", "/s?q=%EF%BF%BD": "�", "/s?q=a=b?c": "a=b?c", "/s?q=%+1": "%+1",
    }
    rows = spark.createDataFrame([(t,) for t in targets], "target string")
    got = rows.select("target", decoded(query_parameter(F.col("target"), "q")).alias("q")).collect()
    assert {r.target: r.q for r in got} == targets


def test_merge_rewrites_only_touched_parts(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "store")
    schema = "month string, id string, v int"
    stored = [("01", "a", 1), ("01", "b", 1), ("02", "c", 1), ("03", "d", 1)]
    part_store.write_store(spark.createDataFrame(stored, schema), path, "month")
    before = {e.part: e.folder for e in part_store._parts(spark, path)}
    update = spark.createDataFrame([("02", "a", 2), ("02", "a", 3), ("04", "e", 2)], schema)

    def rows():
        return sorted(map(tuple, part_store.read_store(spark, path, "month").collect()))

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(part_store, "_publish", stop)
        part_store.merge_store(update, path, "month", "id")
    assert rows() == sorted(stored)

    merged = [("01", "b", 1), ("02", "a", 2), ("02", "a", 3), ("02", "c", 1), ("03", "d", 1), ("04", "e", 2)]
    for _ in range(2):
        part_store.merge_store(update, path, "month", "id")
        assert rows() == merged
    after = {e.part: e.folder for e in part_store._parts(spark, path)}
    assert after["03"] == before["03"] and after["01"] != before["01"]
