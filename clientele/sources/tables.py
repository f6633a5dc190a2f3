"""Readers of the input tables with fixed schemas.

Reading with an explicit schema keeps types stable whatever the files infer,
and lets Catalyst push filters and column pruning into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele import schemas


def table_path(tables_dir: str, name: str) -> str:
    """Path of one table in a folder holding ``<name>.parquet`` files."""
    return os.path.join(tables_dir, f"{name}.parquet")


def _read(spark: SparkSession, path: str, schema) -> DataFrame:
    frame = spark.read.parquet(path)
    return frame.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_invoice_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw invoice lines with the fixed raw schema (times without zone)."""
    return _read(spark, table_path(tables_dir, "invoice_lines"), schemas.RAW_LINES)


def read_workbook_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uploaded ZIP archives: id, path, upload time and bytes."""
    return _read(spark, table_path(tables_dir, "workbook_archives"), schemas.WORKBOOK_ARCHIVES)


def read_model_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored replies of the language model."""
    return _read(spark, table_path(tables_dir, "model_replies"), schemas.MODEL_REPLIES)
