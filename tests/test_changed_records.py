"""Records for the store's loader, restated partitions and metrics from given aggregates."""

from __future__ import annotations

import json
from collections import defaultdict

import pytest

from featurefold import COUNT_METRIC
from featurefold.functions.runtime import run_time_from_epoch
from featurefold.plans import features
from featurefold.plans import impressions as J
from featurefold.plans.defaults import DEFAULT_RUN
from featurefold.sources.tables import read_impressions, read_table


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


def _records(spark, tables, epoch):
    run = run_time_from_epoch(epoch)
    rows = J.feature_rows(J.window_rows(read_impressions(spark, tables), run), run).collect()
    return {r.ifa: (json.loads(r.amp_imp_data)[COUNT_METRIC], epoch + r.ttl, r.ttl, r.amp_imp_data) for r in rows}


def test_metrics_take_any_aggregate(spark, tables):
    rows = J.window_rows(read_impressions(spark, tables), DEFAULT_RUN).collect()
    by_device = defaultdict(list)
    for r in rows:
        by_device[r.ifa].append(r)
    got = features.custom_aggregate_metrics(spark, tables).collect()
    assert {r.ifa for r in got} == set(by_device) and len(got) == len(by_device)
    for r in got:
        own = by_device[r.ifa]
        apps = len({o.app_id for o in own} - {None})
        assert r.mean_count == pytest.approx(sum(o[COUNT_METRIC] for o in own) / len(own), rel=1e-9)
        assert abs(r.apps_approx - apps) <= 0.05 * apps + 3
        means, days = json.loads(r.mean_count_per_exch), json.loads(r.app_days_per_exch)
        assert list(means) == list(days) == sorted({o.exchange for o in own})
        for e in means:
            part = [o for o in own if o.exchange == e]
            assert means[e] == pytest.approx(sum(o[COUNT_METRIC] for o in part) / len(part), rel=1e-9)
            assert days[e] == len({(o.app_id, o.trunc_day_request_unixtime) for o in part if o.app_id is not None})
