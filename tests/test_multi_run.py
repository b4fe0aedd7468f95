"""Several runs computed together equal each run computed alone."""

from __future__ import annotations

from pyspark.sql import functions as F

from featurefold.functions.runtime import run_time_from_epoch
from featurefold.plans import impressions as J
from featurefold.sources.tables import read_impressions

# Runs with whole and partial days, a one-day look-back, seconds, and a midnight end.
RUNS = [(0, 1771573800, 604800, 15), (1, 1771574700, 86400, 60),
        (2, 1771488000, 604800, 15), (3, 1771573830, 604800, 15), (4, 1771545599, 604800, 15)]


def test_runs_together_equal_runs_alone(spark, small_dir):
    raw = read_impressions(spark, small_dir)
    together = J.window_rows_for_runs(spark, raw, RUNS)
    features = J.feature_rows_for_runs(together)
    for run_id, epoch, lookback, interval in RUNS:
        cfg = J.JobConfig(lookback_seconds=lookback, interval_min=interval)
        run = run_time_from_epoch(epoch)
        alone = J.window_rows(raw, run, cfg)
        got = together.where(F.col("run_id") == run_id).drop("run_id", "run_unixtime")
        assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, alone.collect()), key=str)
        docs = features.where(F.col("run_id") == run_id).select("ifa", "ttl", "amp_imp_data")
        assert sorted(map(tuple, docs.collect())) == sorted(map(tuple, J.feature_rows(alone, run).collect()))


def test_short_lived_shuffles_restore_the_setting(spark):
    from featurefold.session import short_lived_shuffles

    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    with short_lived_shuffles(spark):
        assert spark.conf.get(setting) == "true"
    assert spark.conf.get(setting) == "false"
