"""Tables kept in versions, of which readers always see one whole one.

A version is written to a folder of its own and becomes current by one small log entry,
a file that appears whole or not at all. So a write that fails, or is still running,
changes nothing for readers, and earlier versions stay readable. Old versions are never
removed here: delete the folders that the log no longer needs at a time when nobody reads
them. One job at a time may publish to a table.
"""

from __future__ import annotations

import json
import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

LOG = "_versions"
_LOG_SCHEMA = "version int, name string, folder string, schema string"


def log_once(entries: DataFrame, log: str) -> None:
    """Add a few rows to a log as one file in a folder of its own, where it appears whole or not at all."""
    entries.coalesce(1).write.parquet(os.path.join(log, f"entry={uuid.uuid4().hex}"))


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing has been written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def versions(spark: SparkSession, table: str) -> DataFrame:
    """``version`` (from 1), ``name``, ``folder`` and ``schema`` of every published version."""
    log = read_if_present(spark, os.path.join(table, LOG))
    return spark.createDataFrame([], _LOG_SCHEMA) if log is None else log.drop("entry")


def publish(df: DataFrame, table: str, partition_by: list[str] | None = None, name: str | None = None) -> DataFrame:
    """Write ``df`` as the next version of ``table``, make it current and return it as stored."""
    spark = df.sparkSession
    folder = uuid.uuid4().hex
    writer = df.write.partitionBy(*partition_by) if partition_by else df.write
    writer.parquet(os.path.join(table, folder))
    last = versions(spark, table).agg(F.max("version")).first()[0] or 0
    log_once(spark.createDataFrame([(last + 1, name, folder, df.schema.json())], _LOG_SCHEMA), os.path.join(table, LOG))
    return read_table(spark, table, last + 1)


def read_table(spark: SparkSession, table: str, version: int | None = None) -> DataFrame:
    """The current version of ``table``, or the one asked for."""
    known = versions(spark, table)
    if version is not None:
        known = known.where(F.col("version") == version)
    entry = known.orderBy(F.desc("version"), "folder").first()
    if entry is None:
        raise FileNotFoundError(f"{table} has no published version" + (f" {version}" if version else ""))
    schema = StructType.fromJson(json.loads(entry["schema"]))
    return spark.read.schema(schema).parquet(os.path.join(table, entry["folder"])).select(*[F.col(f"`{c}`") for c in schema.names])
