"""Session helpers: the shared folder for checkpoints and written tables."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    The folder named by ``spark.checkpoint.dir`` is used for checkpoints and
    for the intermediate and published tables the jobs write. A local session
    without one gets a fresh temporary folder; a cluster session without one is
    an error, because a machine-local folder would not survive a lost executor.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            return configured
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        ) from None
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="featurefold-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
    )


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared root, for one run of a job."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def unique_table_name(prefix: str) -> str:
    """A catalog table name that no earlier run used."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within it, a query's shuffle files go when the query ends, not when the session happens to forget them."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, "false")
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def mark_done(spark: SparkSession, folder: str, marker: str = "_COMPLETED") -> None:
    """Leave an empty marker file in ``folder`` once its contents are complete."""
    p, fs = _fs(spark, f"{folder}/{marker}")
    fs.create(p, True).close()


def is_done(spark: SparkSession, folder: str, marker: str = "_COMPLETED") -> bool:
    p, fs = _fs(spark, f"{folder}/{marker}")
    return bool(fs.exists(p))


def finished_numbers(spark: SparkSession, folder: str) -> list[int]:
    """The numbers of the completed subfolders of ``folder`` that are named ``<name>=<number>``, in order."""
    p, fs = _fs(spark, folder)
    if not fs.exists(p):
        return []
    found = [str(s.getPath()) for s in fs.listStatus(p) if "=" in s.getPath().getName()]
    return sorted(int(path.rsplit("=", 1)[1]) for path in found if is_done(spark, path))
