"""Cleaning and customer-feature queries agree with their DuckDB statements."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clientele import session
from clientele.operators import cleaning, features
from clientele.plans import queries


def test_feature_job_plan_stays_in_the_jvm(spark, small_dir):
    plan = queries._features(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    for marker in ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "MapInPandas"):
        assert marker not in plan


def test_key_check_spreads_many_lines_over_more_tasks(spark, monkeypatch):
    # Made-up lines: one key three times, twice the same, and keys of one line.
    monkeypatch.setattr(cleaning, "LINES_PER_TASK", 10, raising=False)
    lines = spark.range(97).selectExpr(
        "CAST(id AS string) AS invoice", "'A' AS stock_code", "'cup' AS description", "1 AS quantity", "timestamp_ntz'2021-01-01' AS invoice_date",
        "CAST(1 AS decimal(18,4)) AS price", "'c' AS customer_id", "'EIRE' AS country")
    again = lines.where("invoice = '5'")
    found = cleaning.key_violations(lines.unionByName(again).unionByName(again.withColumn("quantity", F.lit(2))))
    assert found.rdd.getNumPartitions() == 10
    assert [tuple(r) for r in found.collect()] == [("5", "A", 3, 2)]


def test_key_check_deals_a_million_lines_to_more_tasks(spark, monkeypatch):
    lines = spark.range(1_000_001).selectExpr(
        "CAST(id AS string) AS invoice", "'A' AS stock_code", "'cup' AS description", "1 AS quantity", "timestamp_ntz'2021-01-01' AS invoice_date",
        "CAST(1 AS decimal(18,4)) AS price", "'c' AS customer_id", "'EIRE' AS country")
    dealt, repartition = [], type(lines).repartition
    monkeypatch.setattr(type(lines), "repartition", lambda self, n, *by: dealt.append(n) or repartition(self, n, *by))
    cleaning.key_violations(lines)
    assert dealt == [5, 5]


def test_key_check_reads_a_table_in_small_pieces(spark, small_dir, monkeypatch):
    def pieces():
        return queries._raw(spark, small_dir).rdd.getNumPartitions()

    monkeypatch.setattr(session, "READ_BYTES", 10_000)
    inside, store, usual = [], cleaning.materialize, pieces()
    monkeypatch.setattr(cleaning, "materialize", lambda rows: inside.append(pieces()) or store(rows))
    cleaning.key_violations(queries._clean(spark, small_dir))
    assert inside[0] > 5 * usual and pieces() == usual
