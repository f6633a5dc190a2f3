"""Load-by-load cleaning with a durable commit log.

A load is the set of lines sharing one landing file; loads are taken in order
of their first arrival time, then file name. Each run cleans the next pending
loads and writes them to a new folder, then records the loads in the commit
log with one file, which appears whole or not at all. A run that stops before its log entry leaves a folder nobody reads; the
next run redoes those loads into a fresh folder. Committed folders are never
touched again, so the table is append-only.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.operators import cleaning
from clientele.operators.ranking import global_positions
from clientele.sources.versions import log_once, read_if_present

LOADS_PER_COMMIT = 1000


def load_order(raw: DataFrame) -> DataFrame:
    """(source_file, first_received) of every load."""
    return raw.groupBy("source_file").agg(F.min("received_at").alias("first_received"))


def commit_log(spark: SparkSession, table: str) -> DataFrame | None:
    return read_if_present(spark, os.path.join(table, "_commits"))


def clean_next_loads(raw: DataFrame, table: str, loads_per_commit: int = LOADS_PER_COMMIT) -> int:
    """Clean and commit the next ``loads_per_commit`` pending loads; returns how many were committed."""
    spark = raw.sparkSession
    loads = load_order(raw)
    log = commit_log(spark, table)
    commit_no = 0
    if log is not None:
        loads = loads.join(log.select("source_file"), "source_file", "left_anti")
        commit_no = (log.agg(F.max("commit")).first()[0] or 0) + 1
    ranked = global_positions(loads, ["first_received", "source_file"], position="_pos")
    chosen = ranked.where(F.col("_pos") <= loads_per_commit).select("source_file").cache()
    count = chosen.count()
    if count == 0:
        chosen.unpersist()
        return 0
    folder = f"{commit_no:08d}-{uuid.uuid4().hex}"
    # At most loads_per_commit rows: a bounded broadcast.
    lines = raw.join(F.broadcast(chosen), "source_file")
    clean = cleaning.clean_lines(lines, carry=["source_file", "received_at"])
    clean.write.parquet(os.path.join(table, "data", folder))
    log_once(chosen.withColumns({"commit": F.lit(commit_no), "folder": F.lit(folder)}), os.path.join(table, "_commits"))
    chosen.unpersist()
    return count


def incremental_clean(raw: DataFrame, table: str, loads_per_commit: int = LOADS_PER_COMMIT,
                      max_commits: int | None = None) -> int:
    """Commit pending loads until none is left (or ``max_commits`` is reached); returns commits made."""
    made = 0
    while max_commits is None or made < max_commits:
        if clean_next_loads(raw, table, loads_per_commit) == 0:
            break
        made += 1
    return made


def committed_lines(spark: SparkSession, table: str) -> DataFrame:
    """The clean table: the folders named by the commit log, and only those."""
    log = commit_log(spark, table)
    if log is None:
        return None
    folders = [r["folder"] for r in log.select("folder").distinct().collect()]
    return spark.read.parquet(*[os.path.join(table, "data", f) for f in folders])
