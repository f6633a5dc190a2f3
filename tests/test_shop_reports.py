"""Baskets, churn by month, returns, merged transactions, versions of the customer base and the spend forecast."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from clientele import schemas
from clientele.operators import baskets, retention, returns
from clientele.plans import base_versions, forecast, queries
from clientele.session import run_folder
from clientele.sources import versions
from clientele.streaming import merging
from oracle_helpers import assert_same_rows, duck

T = dt.datetime
CASES = {
    "product_companions": (queries.product_companions, baskets.PRODUCT_COMPANIONS_SQL),
    "churn_trend": (queries.churn_trend, retention.CHURN_TREND_SQL),
    "transactions_merge": (queries.transactions_merge, merging.MERGED_TRANSACTIONS_SQL),
}


@pytest.mark.parametrize("folder", ["tables_dir", "odd_dir"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, request, name, folder):
    run, sql = CASES[name]
    path = request.getfixturevalue(folder)
    assert_same_rows(run(spark, path), duck(path), sql)


def _lines(spark, rows):
    """Made-up invoice lines: (invoice, product, quantity, time, price, customer)."""
    return spark.createDataFrame([(i, p, None, q, at, price, c, "UK", T(2021, 9, 1), "f") for i, p, q, at, price, c in rows], schemas.RAW_LINES)


def test_reports_of_no_lines_are_empty(spark, small_dir):
    raw = queries._raw(spark, small_dir).where("false")
    clean = queries._clean(spark, small_dir).where("false")
    for found in (baskets.product_companions(clean), retention.churn_trend(clean), returns.returns_reconciliation(raw),
                  forecast.customer_value_forecast(clean)):
        assert found.count() == 0
    assert merging.merge_transactions(raw, run_folder(spark, "merge")) is None


def test_a_customer_is_lost_on_the_ninety_first_day(spark):
    # 91 days before the first of May is the thirtieth of January.
    rows = [("1", "1", 1, T(2021, 1, 30), 2.0, "a"), ("2", "1", 1, T(2021, 1, 30, 0, 1), 3.0, "b"), ("3", "1", 1, T(2021, 6, 5), 1.0, "a")]
    found = {r.month: r for r in retention.churn_trend(queries.cleaning.clean_lines(_lines(spark, rows))).collect()}
    assert [found[f"2021-0{m}"].newly_churned for m in range(1, 7)] == [0, 0, 0, 1, 1, 0]
    assert found["2021-04"].revenue_lost == 2 and found["2021-05"].revenue_lost == 3
    assert (found["2021-06"].churned, found["2021-06"].won_back) == (1, 1)


def test_returns_are_covered_by_earlier_purchases_only(spark):
    day = [T(2021, 1, d) for d in range(1, 8)]
    rows = [
        ("C1", "p", -2, day[0], 5.0, "a"),  # nothing bought yet
        ("2", "p", 3, day[1], 5.0, "a"), ("C3", "p", -2, day[1], 5.0, "a"),  # the purchase of that moment counts first
        ("C4", "p", 4, day[2], 4.0, "a"),  # keyed as positive; one unit is left to return
        ("C5", "p", -1, None, 1.0, "a"), ("6", "q", 1, day[3], 7.0, "a"), ("C7", "p", -1, day[4], 2.0, "b"),
    ]
    found = {r.customer_id: tuple(r)[1:] for r in returns.returns_reconciliation(_lines(spark, rows)).collect()}
    assert found == {"a": (22, 14, 23, 8), "b": (0, 0, 2, 0)}


@pytest.mark.parametrize("folder", ["tables_dir", "odd_dir"])
def test_returns_equal_a_walk_through_the_lines(spark, request, folder):
    raw = queries._raw(spark, request.getfixturevalue(folder))
    walks, want = defaultdict(list), defaultdict(lambda: [Decimal(0)] * 3)
    for r in queries.cleaning.clean_lines(raw).collect():
        want[r.customer_id] = [want[r.customer_id][0] + r.revenue, *want[r.customer_id][1:]]
        if r.invoice_date and r.stock_code is not None:
            walks[r.customer_id, r.stock_code].append((r.invoice_date, 0, Decimal(0), r.quantity))
    for r in returns.return_lines(raw).collect():
        if r.invoice_date and r.stock_code is not None:
            walks[r.customer_id, r.stock_code].append((r.invoice_date, 1, r.price, r.units))
        else:
            want[r.customer_id][2] += r.price * r.units
    for (customer, _), events in walks.items():
        left = 0
        for _, back, price, units in sorted(events):
            covered = min(units, left) if back else 0
            left += -covered if back else units
            if back:
                want[customer][1] += covered * price
                want[customer][2] += (units - covered) * price
    found = {r.customer_id: tuple(r)[1:] for r in returns.returns_reconciliation(raw).collect()}
    assert found == {c: (g, r, u, g - r) for c, (g, r, u) in want.items()}


def test_merging_survives_stops_and_repeats(spark, small_dir, monkeypatch):
    raw, table = queries._raw(spark, small_dir), run_folder(spark, "merge")
    loads = raw.select("source_file").distinct().count()
    step = -(-loads // 3)
    merging.merge_transactions(raw, table, step, max_commits=1)
    before = merging.read_table(spark, f"{table}/merged").count()
    # Stopped after the next loads were committed and before their merge was published.
    with monkeypatch.context() as stopped:
        stopped.setattr(merging, "publish", lambda *a, **k: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            merging.merge_transactions(raw, table, step, max_commits=1)
    assert merging.read_table(spark, f"{table}/merged").count() == before
    merged = merging.merge_transactions(raw, table, step)
    assert_same_rows(merged, duck(small_dir), merging.MERGED_TRANSACTIONS_SQL)
    published = versions.versions(spark, f"{table}/merged").count()
    merging.merge_transactions(raw, table, step)
    assert versions.versions(spark, f"{table}/merged").count() == published
    unkeyed = queries._clean(spark, small_dir).where("invoice IS NULL OR stock_code IS NULL")
    assert merging.unkeyed_lines(spark, table).count() == unkeyed.count()


def test_months_are_published_once_whatever_the_stops(spark, small_dir, monkeypatch):
    raw = queries._raw(spark, small_dir).where(F.col("received_at") < F.lit("2020-03-01").cast("timestamp_ntz"))
    table, publish, made = run_folder(spark, "versions"), base_versions.publish, []

    def stop_at_second(*args, **named):
        if made:
            raise InterruptedError
        made.append(named["name"])
        return publish(*args, **named)

    with monkeypatch.context() as stopped:
        stopped.setattr(base_versions, "publish", stop_at_second)
        with pytest.raises(InterruptedError):
            base_versions.publish_monthly(raw, table)
    first = base_versions.version_summary(spark, table).collect()
    base_versions.publish_monthly(raw, table)
    base_versions.publish_monthly(raw, table)
    found = sorted(base_versions.version_summary(spark, table).collect())
    assert [(r.version, r.landed_month) for r in found] == [(1, "2019-12"), (2, "2020-01"), (3, "2020-02")] and found[:1] == first
    whole = queries.features.customer_features(queries.cleaning.clean_lines(raw))
    assert tuple(whole.agg(F.count("*"), F.sum("churn"), F.sum("monetary")).first()) == found[-1][2:]


def test_forecast_beats_the_mean_and_ignores_later_lines(spark, tables_dir):
    clean = queries._clean(spark, tables_dir).cache()
    snapshot = queries.features.snapshot_date(clean).first().snapshot
    found = forecast.customer_value_forecast(clean, snapshot)
    tested = found.where("actual IS NOT NULL")
    cutoff = tested.first().cutoff
    assert cutoff == snapshot - dt.timedelta(days=forecast.DAYS)
    # What customers spent in the period that the model learnt from.
    learnt = forecast._spend(clean, [cutoff - dt.timedelta(days=forecast.DAYS)], forecast.DAYS)
    known = clean.where(F.col("invoice_date") < F.lit(str(cutoff - dt.timedelta(days=forecast.DAYS))).cast("timestamp_ntz"))
    mean = learnt.join(known.select("customer_id").distinct(), "customer_id").agg(F.avg(F.col("_spend")[0].cast("double"))).first()[0]
    assert forecast.forecast_error(found) < tested.agg(F.avg(F.abs(F.col("actual").cast("double") - mean))).first()[0]
    earlier = clean.where(F.col("invoice_date") < F.lit(str(cutoff)).cast("timestamp_ntz"))
    again = forecast.customer_value_forecast(earlier, snapshot).where(F.col("cutoff") == F.lit(str(cutoff)).cast("timestamp_ntz"))
    assert {r.customer_id: r.forecast for r in again.collect()} == pytest.approx({r.customer_id: r.forecast for r in tested.collect()})


def test_merge_deals_the_lines_out_once(spark, small_dir):
    plan = merging.one_row_per_key(queries._clean(spark, small_dir))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
