"""Hand-worked cases: cleaning edge rows, elapsed days, modes, quintiles, curves."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from clientele import schemas
from clientele.functions import columns as kpis
from clientele.operators import cleaning, features
from clientele.sources.tables import read_invoice_lines

T = dt.datetime

# Made-up invoice lines: the last four rows must be removed by cleaning.
LINES = [
    ("1001", "P1", None, 2, T(2011, 1, 1, 23), 5.0, "A", "UK"),
    ("1001", "P2", None, 1, T(2011, 1, 1, 23), 10.0, "A", "UK"),
    ("1002", "P1", None, 4, T(2011, 2, 3, 1), 5.0, "A", "France"),
    ("1003", "P3", None, 1, T(2011, 3, 10, 12), 7.5, "B", "Spain"),
    ("1004", "P3", None, 2, T(2011, 6, 1, 8), 7.5, "B", "France"),
    ("1005", "P1", None, 1, T(2011, 3, 4, 8), 5.0, "C", "UK"),
    ("1006", "P1", None, 1, T(2011, 4, 1, 9), 5.0, None, "UK"),
    ("1007", "P1", None, -1, T(2011, 4, 1, 9), 5.0, "A", "UK"),
    ("1008", "P2", None, 1, T(2011, 4, 1, 9), 0.0, "B", "UK"),
    ("C1009", "P1", None, 1, T(2011, 7, 1, 9), 5.0, "C", "UK"),
]


@pytest.fixture()
def raw(spark):
    rows = [(*r, T(2011, 8, 1), "f1") for r in LINES]
    return spark.createDataFrame(rows, schemas.RAW_LINES)


def test_cleaning_and_features(spark, raw):
    audit = cleaning.cleaning_audit(raw).first()
    assert (audit.rows_in, audit.missing_customer, audit.bad_quantity, audit.bad_price, audit.cancelled,
            audit.kept) == (10, 1, 1, 1, 1, 6)
    clean = cleaning.clean_lines(raw)
    assert features.snapshot_date(clean).first().snapshot == T(2011, 6, 2, 8)
    rows = {r.customer_id: r for r in features.customer_features(clean).collect()}
    a, b, c = rows["A"], rows["B"], rows["C"]
    assert (a.recency, a.frequency, a.monetary, a.n_products, a.country, a.favorite_month, a.churn) == (
        119, 2, Decimal("40.0000"), 2, "UK", 1, 1)
    assert a.avg_basket == pytest.approx(40 / 3)
    assert a.avg_days_between_purchases == pytest.approx(16.0)  # 0 and 32 whole days, not 33
    assert (b.recency, b.country, b.favorite_month, b.avg_days_between_purchases) == (1, "France", 3, 82.0)
    assert (c.recency, c.churn, c.avg_days_between_purchases) == (90, 0, 90.0)


def test_cleaning_keeps_null_invoice_and_lower_case(spark):
    rows = [(None, "P", None, 1, T(2011, 1, 1), 1.0, "A", "UK", T(2011, 1, 2), "f"),
            ("c5", "P", None, 1, T(2011, 1, 1), 1.0, "", "UK", T(2011, 1, 2), "f"),
            (" C5", "P", None, 1, T(2011, 1, 1), float("nan"), "A", "UK", T(2011, 1, 2), "f"),
            ("C5", "P", None, 1, T(2011, 1, 1), 1.0, "A", "UK", T(2011, 1, 2), "f")]
    raw = spark.createDataFrame(rows, schemas.RAW_LINES)
    kept = [r.invoice for r in cleaning.clean_lines(raw).collect()]
    assert sorted(kept, key=str) == sorted([None, "c5"], key=str)
    reasons = {r.invoice: r.reason for r in cleaning.rejected_lines(raw).collect()}
    assert reasons == {" C5": "bad_price", "C5": "cancelled"}


def _customers(spark, values, column):
    rows = [(cid, v) for cid, v in values]
    return spark.createDataFrame(rows, f"customer_id string, {column} {'decimal(38,4)' if column == 'monetary' else 'bigint'}")


def test_quintiles(spark):
    spend = _customers(spark, [(f"c{i}", Decimal(i * 10)) for i in range(7)], "monetary")
    got = [r.m_score for r in features.with_position_score(spend, "monetary", "m_score").orderBy("monetary").collect()]
    assert got == [1, 1, 2, 3, 4, 5, 5]
    freq = _customers(spark, [(c, 3) for c in ["1", "10", "2", "3", "9"]], "frequency")
    got = {r.customer_id: r.f_score for r in features.with_position_score(freq, "frequency", "f_score").collect()}
    assert [got[c] for c in ["1", "10", "2", "3", "9"]] == [1, 2, 3, 4, 5]
    rec = _customers(spark, [("a", 1), ("b", 1), ("c", 1), ("d", 1), ("e", 9)], "recency")
    got = {r.customer_id: r.r_score for r in features.with_recency_score(rec).collect()}
    assert [got[c] for c in "abcde"] == [5, 5, 5, 5, 1]


def test_exact_means_round_once(spark):
    # 1.005 exactly: a half that a mean rounded to six places first would also reach.
    df = spark.createDataFrame([(Decimal("1.00"),), (Decimal("1.01"),)], "m decimal(12,2)")
    row = df.agg(F.sum("m").alias("s"), F.count(F.lit(1)).alias("n")).select(
        kpis.exact_mean_half_up("s", "n", 2, 2).alias("up")).first()
    assert row.up == Decimal("1.01")


def test_customers_without_dates_rank_last(spark):
    from clientele.operators.features import with_recency_score

    rows = spark.createDataFrame([(str(k), r) for k, r in enumerate([1, 2, 3, 4, 9, None])], "customer_id string, recency bigint")
    scores = {r.customer_id: r.r_score for r in with_recency_score(rows).collect()}
    assert [scores[str(k)] for k in range(6)] == [5, 5, 4, 3, 2, 1]


def test_customer_features_read_the_lines_three_times(spark, small_dir):
    lines = features.line_features(cleaning.clean_lines(read_invoice_lines(spark, small_dir)))
    assert lines._jdf.queryExecution().executedPlan().toString().count("FileScan parquet") == 3


def test_distinct_invoices_and_products_are_counted_without_copying_lines(spark):
    # Made-up lines: an invoice of two moments, a line without invoice and one without product.
    rows = [("1", "P1", 0, "A"), ("1", "P2", 30, "A"), (None, "P2", 40, "A"), ("2", "P1", 50, "A"), ("3", None, 0, "B")]
    lines = spark.createDataFrame(
        [(invoice, product, None, 1, T(2011, 1, 1) + dt.timedelta(days=day), 2.0, customer, "UK", T(2011, 8, 1), "f1") for invoice, product, day, customer in rows],
        schemas.RAW_LINES)
    counted = features.line_features(cleaning.clean_lines(lines))
    got = {r.customer_id: (r.frequency, r.n_products, r.lines, r.monetary, r.avg_gap_days) for r in counted.collect()}
    assert got == {"A": (2, 2, 4, Decimal(8), pytest.approx(50 / 3)), "B": (1, 0, 1, Decimal(2), None)}
    assert "Expand" not in counted._jdf.queryExecution().executedPlan().toString()
