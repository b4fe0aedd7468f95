"""Leaves, folds, metric merging and specification checks."""

from __future__ import annotations

import json

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from featurefold.operators import metrics as M
from featurefold.operators import specs as Sp
from featurefold.operators.specs import MetricSpec


@pytest.fixture(scope="module")
def ordered(spark):
    rows = [("A", "k1", 100, "aaa"), ("A", "k1", 100, None), ("A", "k1", 50, "z"),
            ("A", "k2", None, "p"), ("A", "k2", None, "q"),
            ("A", "k3", 9, None), ("A", "k3", 1, "k"), ("A", "k3", None, "n")]
    return spark.createDataFrame(rows, "ifa string, k string, ord bigint, value string")


def _tree(df, name):
    return {r["ifa"]: json.loads(r[name]) for r in df.withColumn(name, F.to_json(name)).collect()}


def test_latest_and_earliest(ordered):
    latest = MetricSpec("latest", "struct_json", ("ifa", "k"), ("value", "ord"), "max_by")
    earliest = MetricSpec("earliest", "struct_json", ("ifa", "k"), ("value", "ord"), "min_by")
    assert _tree(M.nested_metric(ordered, latest), "latest") == {
        "A": {"k1": "aaa", "k2": "q", "k3": None}}
    assert _tree(M.nested_metric(ordered, earliest), "earliest") == {
        "A": {"k1": "z", "k2": "p", "k3": "k"}}


def test_top1_per_group(ordered):
    out = M.top1_per_group(ordered, ["ifa", "k"], ["ord", "value"]).collect()
    assert sorted((r["k"], r["ord"], r["value"]) for r in out) == [
        ("k1", 100, "aaa"), ("k2", None, "q"), ("k3", 9, None)]


def test_passthrough_maps_and_duplicate_paths(spark):
    df = spark.createDataFrame([("A", "y", {"q": 2}), ("A", "x", {"p": 1})],
                               "ifa string, k string, v map<string,int>")
    spec = MetricSpec("m", "struct_json", ("ifa", "k"), ("v",), None)
    out = M.nested_metric(df, spec).select(F.to_json("m").alias("j")).collect()
    assert out[0]["j"] == '{"x":{"p":1},"y":{"q":2}}'
    dup = df.union(df)
    with pytest.raises((PySparkException, Exception)):
        M.nested_metric(dup, spec).collect()


def test_null_keys_drop_subtree_not_parent(spark):
    df = spark.createDataFrame([("A", "e", None, 3), ("A", None, "x", 4), (None, "e", "y", 1)],
                               "ifa string, a string, b string, n bigint")
    spec = MetricSpec("m", "struct_json", ("ifa", "a", "b"), ("n",), "sum")
    out = {r["ifa"]: r["j"] for r in
           M.nested_metric(df, spec).select("ifa", F.to_json("m").alias("j")).collect()}
    assert out == {"A": '{"e":{}}', None: '{"e":{"y":1}}'}


def test_union_and_coalesce(spark):
    m1 = spark.createDataFrame([("A", 1), ("B", 2)], "ifa string, m1 bigint")
    m2 = spark.createDataFrame([("B", "x"), (None, "y")], "ifa string, m2 string")
    stacked = M.union_by_name([m1, m2])
    assert stacked.count() == 4
    merged = {r["ifa"]: (r["m1"], r["m2"]) for r in
              M.coalesce_per_entity(stacked, ["ifa"], ["m1", "m2"]).collect()}
    assert merged == {"A": (1, None), "B": (2, "x"), None: (None, "y")}


def test_multi_metric_mixes_scalar_and_nested(spark):
    df = spark.createDataFrame([("A", "e1", 2, 10), ("A", "e2", 3, 20), ("B", "e1", 1, 5)],
                               "ifa string, ex string, n bigint, t bigint")
    specs = [MetricSpec("tree", "struct_json", ("ifa", "ex"), ("n",), "sum"),
             MetricSpec("total", "columnar", ("ifa",), ("n",), "sum"),
             MetricSpec("last", "columnar", ("ifa",), ("t",), "max")]
    out = {r["ifa"]: (r["tree"], r["total"], r["last"]) for r in
           M.multi_metric(df, specs).withColumn("tree", F.to_json("tree")).collect()}
    assert out == {"A": ('{"e1":2,"e2":3}', 5, 20), "B": ('{"e1":1}', 1, 5)}


def test_any_aggregate_function_is_a_metric(spark):
    df = spark.createDataFrame([("A", "e1", 2, 10), ("A", "e1", 3, 20), ("A", "e2", 7, 20), ("B", "e1", 1, 5)],
                               "ifa string, ex string, n bigint, t bigint")
    specs = [MetricSpec("mean_tree", "struct_json", ("ifa", "ex"), ("n",), F.avg),
             MetricSpec("mean", "columnar", ("ifa",), ("n",), F.avg),
             MetricSpec("times", "columnar", ("ifa",), ("t",), F.approx_count_distinct),
             MetricSpec("weighted", "columnar", ("ifa",), ("n", "t"), lambda n, t: F.sum(n * t))]
    out = {r["ifa"]: tuple(r)[1:] for r in
           M.multi_metric(df, specs).withColumn("mean_tree", F.to_json("mean_tree")).collect()}
    assert out == {"A": ('{"e1":2.5,"e2":7.0}', 4.0, 2, 220), "B": ('{"e1":1.0}', 1.0, 1, 5)}


@pytest.mark.parametrize("agg_type, group, metric, func, reason", [
    ("json_struct", ["ifa", "x"], ["n"], "sum", "unknown_agg_type"),
    ("columnar", [], ["n"], "sum", "no_group_cols"),
    ("struct_json", ["ifa"], ["n"], "sum", "no_nesting_level"),
    ("struct_json", ["ifa", "x"], None, "sum", "no_metric_cols"),
    ("struct_json", ["ifa", "x"], ["n"], "avg", "unknown_agg_func"),
    ("struct_json", ["ifa", "x"], ["n"], "max_by", "bad_arity"),
    ("columnar", ["ifa", "x"], ["n"], "sum", "not_per_entity"),
    ("struct_json", ["ifa", "x"], ["n"], "sum", None),
])
def test_spec_checks_agree(spark, agg_type, group, metric, func, reason):
    assert Sp.rejection_reason(agg_type, group, metric, func) == reason
    df = spark.createDataFrame([("m", agg_type, group, metric, func, True)],
                               "metric_name string, agg_type string, group_cols array<string>, "
                               "metric_cols array<string>, agg_func string, enabled boolean")
    row = Sp.validate_specs(df).collect()[0]
    assert row["reason"] == reason and row["accepted"] == (reason is None)
    if reason is not None:
        with pytest.raises(ValueError):
            MetricSpec("m", agg_type, tuple(group), tuple(metric or ()), func)


def test_fold_needs_a_level(spark):
    df = spark.createDataFrame([("A", 1)], "ifa string, n bigint")
    with pytest.raises(ValueError):
        M.fold(df, ["ifa"], [], "n", "m")


def test_unique_paths_skip_gives_the_same_tree(spark):
    df = spark.createDataFrame([("A", "e1", "x", 2, 9), ("A", "e1", None, 3, 4), ("B", "e2", "y", 1, 5)],
                               "ifa string, ex string, app string, n bigint, t bigint")
    specs = [MetricSpec("tree", "struct_json", ("ifa", "ex", "app"), ("n",), "sum"),
             MetricSpec("last", "columnar", ("ifa",), ("t",), "max")]
    full = M.multi_metric(df, specs).withColumn("tree", F.to_json("tree"))
    skip = M.multi_metric(df, specs, unique_paths=("ifa", "ex", "app")).withColumn("tree", F.to_json("tree"))
    assert sorted(map(tuple, full.collect())) == sorted(map(tuple, skip.collect()))
    assert {r["ifa"]: r["tree"] for r in skip.collect()} == {"A": '{"e1":{"x":2}}', "B": '{"e2":{"y":1}}'}
