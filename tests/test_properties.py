"""Properties of the fold and the feature document over generated impressions."""

from __future__ import annotations

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from featurefold import COUNT_METRIC
from featurefold.functions.runtime import parse_run_time
from featurefold.plans import impressions as J
from featurefold.sources.tables import IMPRESSION_SCHEMA

RUN = parse_run_time("2026-02-20T07:50:00")
# Generated rows are made up for the test; keys include quotes, backslashes and braces.
keys = st.sampled_from(["a", "b", 'q"x', "s\\t", "{APP}", "é", None])
rows = st.lists(st.tuples(
    st.sampled_from(["1" * 32, "2" * 32, "F" * 32]),
    st.sampled_from(["unity", "adx", "Unity", None]),
    keys, keys, keys,
    st.integers(RUN.epoch - 700000, RUN.epoch + 10),
    st.sampled_from(["app", None, "site"])), min_size=1, max_size=40)


def _raw(spark, data, parts):
    full = [(i, ifa, ex, "top", f, app, act, "paid", t, pub, "ios", 0, "2026-02-20")
            for i, (ifa, ex, f, app, act, t, pub) in enumerate(data)]
    return spark.createDataFrame(full, IMPRESSION_SCHEMA).repartition(parts)


def _leaf_total(tree, depth=5):
    if depth == 0:
        return tree
    return sum(_leaf_total(v, depth - 1) for v in tree.values())


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(data=rows)
def test_documents_parse_and_sum_to_window_counts(spark, data):
    window = J.window_rows(_raw(spark, data, 3), RUN)
    docs = {r["ifa"]: json.loads(r["amp_imp_data"]) for r in J.feature_rows(window, RUN).collect()}
    totals = {}
    for r in window.where("app_id IS NOT NULL").collect():
        totals[r["ifa"]] = totals.get(r["ifa"], 0) + r[COUNT_METRIC]
    for ifa, doc in docs.items():
        assert doc["updated_at"] == RUN.millis
        assert _leaf_total(doc[COUNT_METRIC]) == totals.get(ifa, 0)
    reordered = J.feature_rows(J.window_rows(_raw(spark, list(reversed(data)), 1), RUN), RUN)
    first = sorted(tuple(r) for r in J.feature_rows(window, RUN).collect())
    assert sorted(tuple(r) for r in reordered.collect()) == first
