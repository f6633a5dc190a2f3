"""Retention by cohort, the audit of model replies, and the load report, against DuckDB."""

from __future__ import annotations

import json
import os
import uuid

import pytest
from pyspark.sql import functions as F

from clientele.operators import cleaning, retention
from clientele.plans import queries
from oracle_helpers import assert_same_rows, duck


@pytest.mark.parametrize("folder", ["tables_dir", "odd_dir"])
@pytest.mark.parametrize("query, sql", [
    (queries.cohort_retention, retention.COHORT_RETENTION_SQL),
    (queries.transactions_load_report, cleaning.KEY_VIOLATIONS_SQL),
])
def test_reports_match_duckdb(spark, request, folder, query, sql):
    where = request.getfixturevalue(folder)
    assert_same_rows(query(spark, where), duck(where), sql)


def _scored(spark):
    """Customers of six countries with made-up scores and labels."""
    rows = [(f"c{k}", f"Land {k % 6}", k, k % 5, 10.0 * k, k % 2, (k % 10) / 10, "Champions" if k % 2 else "Em risco") for k in range(60)]
    return spark.createDataFrame(rows, "customer_id string, country string, recency bigint, frequency bigint, monetary double, "
                                       "churn int, churn_probability double, label string").withColumn("monetary", F.col("monetary").cast("decimal(38,4)"))
