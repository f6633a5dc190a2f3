"""Session helpers: a tuned local session and the shared work folder."""

from __future__ import annotations

import logging
import math
import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"

log = logging.getLogger(__name__)


def build_session(master: str = "local[8]", shuffle_partitions: int = 8, app: str = "clientele",
                  checkpoint_dir: str | None = None, extra: dict | None = None) -> SparkSession:
    """A session configured the way the jobs expect: UTC, ANSI, adaptive execution.

    ``checkpoint_dir`` is only applied when the session has none configured, so a
    cluster's shared folder always wins.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .config("spark.driver.memory", "16g")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not checkpoint_folder(spark):
        spark.conf.set(CHECKPOINT_KEY, checkpoint_dir)
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_folder(spark: SparkSession) -> str | None:
    """The shared folder named by ``spark.checkpoint.dir``, if any."""
    value = spark.conf.get(CHECKPOINT_KEY, None)
    if value:
        return value
    value = spark.sparkContext.getConf().get(CHECKPOINT_KEY, None)
    return value or None


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint folder.

    Each call gets a new path, so a run never overwrites or deletes another run's
    output. Without ``spark.checkpoint.dir`` the session's warehouse folder is
    used instead, with a warning.
    """
    base = checkpoint_folder(spark)
    if base:
        sc = spark.sparkContext
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(base)
    else:
        base = spark.conf.get("spark.sql.warehouse.dir")
        log.warning("%s is not set; writing job outputs under %s", CHECKPOINT_KEY, base)
    return os.path.join(base, "clientele-runs", name, uuid.uuid4().hex)


def materialize(df):
    """Compute ``df`` once and cut its lineage, so several passes over it do not recompute it.

    Uses a reliable checkpoint in the session's checkpoint folder, which
    survives the loss of executors; without a checkpoint folder the rows are
    persisted in memory and on disk instead.
    """
    from pyspark import StorageLevel

    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        folder = checkpoint_folder(df.sparkSession)
        if folder:
            sc.setCheckpointDir(folder)
    if sc.getCheckpointDir() is not None:
        return df.checkpoint(eager=True)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    kept.count()
    return kept


# Rows that one task of a shuffle gets on average where ``tasks_for`` holds.
SHUFFLED_ROWS = 500_000


@contextmanager
def tasks_for(spark: SparkSession, rows: int) -> Iterator[None]:
    """What runs inside deals its shuffles to as many tasks as ``rows`` ask for, or the session's number if that is more.

    With a fixed number of tasks, what each of them holds would grow with the table.
    """
    key = "spark.sql.shuffle.partitions"
    usual = spark.conf.get(key)
    spark.conf.set(key, str(max(int(usual), math.ceil(rows / SHUFFLED_ROWS))))
    try:
        yield
    finally:
        spark.conf.set(key, usual)


# Bytes of table files that one task reads where ``small_reads`` holds.
READ_BYTES = 8 << 20


@contextmanager
def small_reads(spark: SparkSession) -> Iterator[None]:
    """What runs inside reads table files in pieces of at most ``READ_BYTES``.

    Spark reads larger pieces of a larger table, and a task that deals out rows holds those of its piece.
    """
    key = "spark.sql.files.maxPartitionBytes"
    usual = spark.conf.get(key)
    spark.conf.set(key, str(READ_BYTES))
    try:
        yield
    finally:
        spark.conf.set(key, usual)


_SHIPPED: set[str] = set()


def ship_code(spark: SparkSession) -> None:
    """Make this package importable by the session's Python workers, once per application.

    Steps that run Python on executors (``mapInPandas``, ``applyInPandas``)
    pickle functions of this package by reference. The package is zipped into
    the application's own Spark files folder and added with ``addPyFile``, so
    workers can import it wherever they run.
    """
    import io
    import zipfile

    from pyspark import SparkFiles

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as archive:
        for root, _, files in os.walk(package):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    archive.write(full, os.path.relpath(full, os.path.dirname(package)))
    target = os.path.join(SparkFiles.getRootDirectory(), f"clientele-{uuid.uuid4().hex}.zip")
    with open(target, "wb") as fh:
        fh.write(buf.getvalue())
    sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)
