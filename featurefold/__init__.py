"""Per-device ad-impression features on Spark.

The package turns a large impression table into per-device features: it keeps
valid in-app impressions of a trailing window, counts them per exchange, ad
unit, activity, app and UTC day, gives every device a time-to-live for the
key-value store that serves the features, folds the counts into nested JSON
documents and publishes both results as partitioned Parquet snapshots that are
registered in the Spark catalog.

Sub-packages:

* ``functions``  column expressions (predicates, derived keys, run times).
* ``operators``  ``DataFrame -> DataFrame`` building blocks (filters, metrics,
  folds into nested maps, time-to-live, reports).
* ``sources``    reading tables, writing and registering snapshots.
* ``plans``      end-to-end jobs and reports over the impression tables.
* ``streaming``  Structured Streaming versions of the ingest and window counts.
"""

COUNT_METRIC = "impressions__count_impression_7d_per_exch_adunit_activity_appid_impression_date"
