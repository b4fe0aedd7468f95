"""Snapshot writes, reruns, empty results, typed read-back and partition registration."""

from __future__ import annotations

import os


from featurefold.functions.runtime import PARTITION_COLUMNS, parse_run_time
from featurefold.plans import impressions as J
from featurefold.sources import snapshots as S
from featurefold.sources.tables import read_impressions


def _data_files(folder):
    return [f for f in os.listdir(folder) if f.endswith(".parquet")]


def _window(spark, data_dir, run_time):
    run = parse_run_time(run_time)
    return run, J.window_table(read_impressions(spark, data_dir), run)


def test_rerun_replaces_only_its_partition(spark, small_dir, scratch_dir):
    root = f"{scratch_dir}/w"
    r1, w1 = _window(spark, small_dir, "2026-02-20T07:50:00")
    r2, w2 = _window(spark, small_dir, "2026-02-20T08:05:00")
    S.write_snapshot(w1, root)
    S.write_snapshot(w2, root)
    p1 = S.partition_location(root, r1.partition_values)
    p2 = S.partition_location(root, r2.partition_values)
    for p in (p1, p2):
        assert 1 <= len(_data_files(p)) <= 4
    assert not S.has_marker_files(spark, root)
    before = sorted(_data_files(p2))
    S.write_snapshot(w1.limit(3), root)
    back = S.read_snapshot(spark, root, J.WINDOW_SCHEMA)
    assert back.where(J.partition_filter(r1)).count() == 3
    assert back.where(J.partition_filter(r2)).count() == w2.count()
    assert sorted(_data_files(p2)) == before
    S.write_snapshot(w1.limit(0), root)
    assert S.read_snapshot(spark, root, J.WINDOW_SCHEMA).where(J.partition_filter(r1)).count() == 3


def test_read_back_keeps_padded_text(spark, small_dir, scratch_dir):
    root = f"{scratch_dir}/f"
    run, window = _window(spark, small_dir, "2026-02-20T07:50:00")
    S.write_snapshot(J.feature_table(window.drop(*PARTITION_COLUMNS), run), root)
    row = S.read_snapshot(spark, root, J.FEATURE_SCHEMA).select(*PARTITION_COLUMNS).first()
    assert tuple(row) == (2026, "02", "20", "07", "50")


def test_register_twice_is_harmless(spark, small_dir, scratch_dir):
    root = f"{scratch_dir}/r"
    run, window = _window(spark, small_dir, "2026-02-20T07:50:00")
    S.write_snapshot(window, root)
    S.create_snapshot_table(spark, "reg_test", J.WINDOW_SCHEMA, PARTITION_COLUMNS, root)
    assert spark.table("reg_test").count() == 0
    for _ in range(2):
        S.register_partition(spark, "reg_test", run.partition_values,
                             S.partition_location(root, run.partition_values))
    assert spark.table("reg_test").count() == window.count()
    try:
        S.register_partition(spark, "no_such_table", run.partition_values, root)
    except Exception as exc:
        assert "no_such_table" in str(exc) or "TABLE_OR_VIEW_NOT_FOUND" in str(exc)
    else:
        raise AssertionError("registering into a missing table must fail")


def test_write_tasks_bound_files(spark, small_dir, scratch_dir):
    run, window = _window(spark, small_dir, "2026-02-20T07:50:00")
    for n in (1, 2):
        root = f"{scratch_dir}/n{n}"
        S.write_snapshot(window, root, write_tasks=n)
        assert 1 <= len(_data_files(S.partition_location(root, run.partition_values))) <= n
        assert S.read_snapshot(spark, root, J.WINDOW_SCHEMA).count() == window.count()


def test_command_line_refresh(spark, small_dir, scratch_dir, capsys):
    from featurefold import cli
    code = cli.main(["refresh", "--execution-datetime", "2026-02-20T07:50:00",
                     "--impressions-path", f"{small_dir}/impressions.parquet",
                     "--prefix", f"{scratch_dir}/out", "--window-table", "cli_window",
                     "--feature-table", "cli_features"])
    assert code == 0
    lines = capsys.readouterr().out.strip().splitlines()
    assert [ln.split("\t")[0] for ln in lines] == ["sliding_window", "sliding_window_base_columns"]
    assert spark.table("cli_features").count() == int(lines[1].split("\t")[1])


def test_command_line_keeps_a_running_session(spark):
    from featurefold import cli
    before = spark.conf.get("spark.sql.shuffle.partitions")
    assert cli.session() is spark
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
