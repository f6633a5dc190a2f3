"""Intermediate results as tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from clientele.session import run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet under ``spark.checkpoint.dir`` and read back.

    Later steps read the files, so nothing is computed twice and the loss of an
    executor costs no more than the tasks that it was running.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
