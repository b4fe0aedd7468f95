"""Streams: landed files and window counts equal the batch results, restarts add nothing."""

from __future__ import annotations

from featurefold.plans import slices
from featurefold.streaming import ingest, window_counts


def _multiset(df):
    return sorted(tuple("" if v is None else v for v in r) for r in df.collect())


def test_ingest_is_exactly_once(spark, small_dir, scratch_dir):
    target, cp = f"{scratch_dir}/landed", f"{scratch_dir}/cp"
    ingest.land_impressions(spark, small_dir, target, cp)
    ingest.land_impressions(spark, small_dir, target, cp)
    landed = ingest.read_landed(spark, target)
    assert _multiset(landed) == _multiset(slices.catalog_scan(spark, small_dir))


def test_window_stream_matches_batch_after_restart(spark, small_dir, scratch_dir):
    root, cp = f"{scratch_dir}/counts", f"{scratch_dir}/cp2"
    window_counts.stream_window_counts(spark, small_dir, root, cp)
    window_counts.stream_window_counts(spark, small_dir, root, cp)
    got = window_counts.current_window_counts(spark, root)
    assert _multiset(got) == _multiset(slices.minimum_slice_counts(spark, small_dir))


def test_store_stream_refreshes_touched_devices(spark, small_dir, scratch_dir):
    import json

    from featurefold import COUNT_METRIC
    from featurefold.functions.runtime import run_time_from_epoch
    from featurefold.plans import impressions as J
    from featurefold.sources.tables import read_impressions, read_table
    from featurefold.streaming import store_updates

    root, cp = f"{scratch_dir}/s", f"{scratch_dir}/cp3"
    initial = read_table(spark, small_dir, "device_profiles")
    store_updates.stream_store_updates(spark, small_dir, root, cp, initial)
    store_updates.stream_store_updates(spark, small_dir, root, cp, initial)
    got = {r["ifa"]: r for r in store_updates.current_store(spark, root, initial).collect()}
    raw = read_impressions(spark, small_dir)
    newest = raw.agg({"ingest_unixtime": "max"}).first()[0]
    run = run_time_from_epoch(newest + -newest % 900)
    feats = {r["ifa"]: r for r in J.feature_rows(J.window_rows(raw, run), run).collect()}
    assert set(got) == set(feats) | {r["ifa"] for r in initial.collect()}
    for ifa, f in feats.items():
        assert got[ifa]["ttl"] == f["ttl"]
        assert json.loads(got[ifa]["amp_imp_data"])[COUNT_METRIC] == json.loads(f["amp_imp_data"])[COUNT_METRIC]


def test_streams_resume_when_new_files_arrive(spark, small_dir, scratch_dir):
    import os

    import pyarrow.parquet as pq
    from pyspark.sql import functions as F

    from featurefold.sources.tables import read_impressions

    raw = read_impressions(spark, small_dir)
    cut = raw.approxQuantile("ingest_unixtime", [0.5], 0.0)[0]
    source = f"{scratch_dir}/arrivals"
    os.makedirs(source)
    pq.write_table(raw.where(F.col("ingest_unixtime") <= cut).toArrow(), f"{source}/impressions_1.parquet")
    root, cp = f"{scratch_dir}/counts", f"{scratch_dir}/cp_counts"
    target, cp2 = f"{scratch_dir}/landed", f"{scratch_dir}/cp_landed"
    window_counts.stream_window_counts(spark, source, root, cp)
    ingest.land_impressions(spark, source, target, cp2)
    first = window_counts.current_window_counts(spark, root).count()
    pq.write_table(raw.where(F.col("ingest_unixtime") > cut).toArrow(), f"{source}/impressions_2.parquet")
    window_counts.stream_window_counts(spark, source, root, cp)
    ingest.land_impressions(spark, source, target, cp2)
    got = window_counts.current_window_counts(spark, root)
    assert 0 < first <= got.count()
    assert _multiset(got) == _multiset(slices.minimum_slice_counts(spark, small_dir))
    assert _multiset(ingest.read_landed(spark, target)) == _multiset(raw)


def test_late_rows_are_dropped_after_their_window_closed(spark, small_dir, scratch_dir):
    import os

    import duckdb
    import pyarrow.parquet as pq
    from pyspark.sql import functions as F

    from featurefold.functions import predicates as P
    from featurefold.sources.tables import read_impressions

    raw = read_impressions(spark, small_dir)
    valid = raw.where(P.is_in_app() & P.is_valid_device_id() & P.is_allowed_exchange()
                      & (F.col("request_unixtime") <= F.col("ingest_unixtime")))
    newest = valid.agg(F.max("request_unixtime")).first()[0]
    source = f"{scratch_dir}/arrivals"
    os.makedirs(source)
    pq.write_table(raw.toArrow(), f"{source}/impressions_1.parquet")
    # Made up for the test: one valid row an hour after the newest event, then copies of the oldest valid rows re-delivered much later.
    bump = valid.limit(1).withColumns({"request_unixtime": F.lit(newest + 3600),
                                        "ingest_unixtime": F.lit(newest + 3601)})
    late = (valid.orderBy("request_unixtime").limit(5)
            .withColumn("ingest_unixtime", F.lit(newest + 86400)))
    pq.write_table(bump.toArrow(), f"{source}/impressions_2.parquet")
    pq.write_table(late.toArrow(), f"{source}/impressions_3.parquet")
    got = window_counts.stream_late_drop_counts(spark, source, 7200, f"{scratch_dir}/late")
    con = duckdb.connect()
    con.execute(f"""CREATE VIEW v AS SELECT *, request_unixtime - request_unixtime % 900 AS w
        FROM read_parquet(['{source}/impressions_1.parquet', '{source}/impressions_2.parquet'])
        WHERE (publisher_type IS NULL OR lower(publisher_type) = 'app')
          AND ifa IS NOT NULL AND length(ifa) = 32 AND ifa <> repeat('0', 32)
          AND exchange IN ('ironsource','vungle','unity','applovin','fyber','chartboost','adx')
          AND request_unixtime <= ingest_unixtime
          AND ingest_unixtime <= request_unixtime - request_unixtime % 900 + 900 + 7200""")
    want = dict(((r[0], r[1]), r[2]) for r in con.sql(
        "SELECT exchange, w, count(*) FROM v GROUP BY exchange, w").fetchall())
    assert {(r["exchange"], r["window_start"]): r["impressions"] for r in got.collect()} == want


def test_every_stream_reads_a_table_stored_as_a_folder(spark, small_dir, scratch_dir):
    from featurefold.sources.tables import read_impressions, read_table
    from featurefold.streaming import store_updates

    raw = read_impressions(spark, small_dir)
    raw.repartition(3).write.parquet(f"{scratch_dir}/data/impressions.parquet")
    read_table(spark, small_dir, "device_profiles").write.parquet(f"{scratch_dir}/data/device_profiles.parquet")
    for query in (ingest.impression_stream_ingest, window_counts.window_table_stream,
                  window_counts.stream_late_drop_counts, store_updates.feature_stream_upsert):
        assert _multiset(query(spark, f"{scratch_dir}/data")) == _multiset(query(spark, small_dir)), query


def test_replaying_a_finished_batch_changes_nothing(spark, small_dir, scratch_dir):
    from pyspark.sql import functions as F

    from featurefold.sources.tables import read_impressions, read_table
    from featurefold.streaming import store_updates

    raw = read_impressions(spark, small_dir)
    middle = raw.approxQuantile("ingest_unixtime", [0.5], 0.0)[0]
    initial = read_table(spark, small_dir, "device_profiles")
    later = raw.where(F.col("ingest_unixtime") > middle)
    store_updates.refresh_batch(spark, raw.where(F.col("ingest_unixtime") <= middle), 0, scratch_dir, initial)
    store_updates.refresh_batch(spark, later, 1, scratch_dir, initial)
    once = _multiset(store_updates.current_store(spark, scratch_dir, initial))
    store_updates.refresh_batch(spark, later, 1, scratch_dir, initial)
    assert _multiset(store_updates.current_store(spark, scratch_dir, initial)) == once


def test_batches_write_only_what_they_change(spark, scratch_dir):
    from featurefold.streaming.versions import add_version, newest_rows

    want = {}
    for number in range(7):
        changed = {None if i == 3 else i: number for i in range(number, 2 * number + 1)}
        want |= changed
        rows = spark.createDataFrame([*changed.items()], "key long, value long")
        add_version(rows, number, scratch_dir, ["key"], merge_after=3)
        assert spark.read.parquet(f"{scratch_dir}/changes/batch={number}").count() == len(changed)
        assert {r.key: r.value for r in newest_rows(spark, scratch_dir, ["key"], rows.schema).collect()} == want
    add_version(rows, 6, scratch_dir, ["key"], merge_after=3)
    assert {r.key: r.value for r in newest_rows(spark, scratch_dir, ["key"], rows.schema).collect()} == want


def test_store_batches_leave_other_devices_alone(spark, small_dir, scratch_dir):
    from pyspark.sql import functions as F

    from featurefold.sources.tables import read_impressions, read_table
    from featurefold.streaming import store_updates

    raw = read_impressions(spark, small_dir)
    initial = read_table(spark, small_dir, "device_profiles")
    some = raw.where(F.col("ifa") < "4")
    store_updates.refresh_batch(spark, some, 0, scratch_dir, initial)
    written = spark.read.parquet(f"{scratch_dir}/store/changes/batch=0")
    assert written.count() > 0 and written.where("ifa >= '4'").count() == 0
