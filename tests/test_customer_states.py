"""Many states of the customer table from one set of passes over the lines."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clientele import schemas, session
from clientele.operators import cleaning, features
from clientele.plans import base_versions, queries
from clientele.session import run_folder
from clientele.sources.versions import read_table

T = dt.datetime


@pytest.fixture(scope="module")
def late_lines(spark):
    """Made-up lines, of which many land months after their sale; some lack a time, invoice, product or country."""
    rows = []
    for i in range(600):
        at = None if i % 41 == 0 else T(2021, 1, 1) + dt.timedelta(hours=(i * 37) % 4000)
        landed = T(2021, 1 + (i * 7 + i // 50) % 5, 3)
        invoice, product = None if i % 53 == 0 else str(i % 90), None if i % 59 == 0 else str(i % 23)
        country = None if i % 17 == 0 or i % 11 == 3 else ("UK", "EIRE", "France")[i * i % 3]
        rows.append((invoice, product, None, i % 9, at, 1.25 + i % 7, f"c{i % 11}", country, landed, "f"))
    return spark.createDataFrame(rows, schemas.RAW_LINES)


def test_every_month_is_the_table_of_the_lines_known_by_then(spark, late_lines):
    table = run_folder(spark, "versions")
    base_versions.publish_monthly(late_lines, table)
    for k in range(5):
        known = late_lines.where(F.col("received_at") < F.lit(str(T(2021, 2 + k, 1))).cast("timestamp_ntz"))
        expected = features.customer_features(cleaning.clean_lines(known))
        found = read_table(spark, table, k + 1)
        assert found.dtypes == expected.dtypes
        assert sorted(map(repr, found.collect())) == sorted(map(repr, expected.collect()))


def test_more_months_do_not_read_the_lines_again(spark, small_dir, monkeypatch):
    calls, build = [], features.line_features
    monkeypatch.setattr(features, "line_features", lambda clean: calls.append(1) or build(clean))
    base_versions.publish_monthly(queries._raw(spark, small_dir).where("received_at < timestamp_ntz'2020-03-01'"), run_folder(spark, "versions"))
    assert not calls


def test_more_lines_are_dealt_to_more_tasks(spark, late_lines, monkeypatch):
    key, dealt, store = "spark.sql.shuffle.partitions", [], features.materialize
    usual = spark.conf.get(key)
    monkeypatch.setattr(session, "SHUFFLED_ROWS", 50, raising=False)
    monkeypatch.setattr(features, "materialize", lambda rows: dealt.append(int(spark.conf.get(key))) or store(rows))
    clean = cleaning.clean_lines(late_lines)
    features.features_as_of(clean, [T(2021, 3, 1), T(2021, 5, 1)])
    assert dealt[0] == -(-2 * clean.count() // 50) and spark.conf.get(key) == usual
