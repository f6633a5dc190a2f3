"""The churn backtest: features end at the cutoff, later lines change the outcome only."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from clientele.operators import features
from clientele.plans import backtest, queries


def test_features_as_of_equal_those_of_the_earlier_lines_alone(spark, small_dir):
    clean = queries._clean(spark, small_dir).cache()
    cutoffs = [dt.datetime(2020, 11, 3, 12, 5), dt.datetime(2021, 6, 1)]
    for at, state in zip(cutoffs, features.features_as_of(clean, cutoffs)):
        # One line more, a day before the cutoff, puts the snapshot there; its customer is left out again.
        earlier = clean.where(F.col("invoice_date") < F.lit(str(at)).cast("timestamp_ntz"))
        days = F.timestamp_diff("DAY", F.col("last_purchase"), F.lit(str(at)).cast("timestamp_ntz"))
        plain = features.customer_features(earlier).withColumn("recency", days)
        columns = ["customer_id", "recency", "frequency", "monetary", "n_products", "avg_basket", "country", "favorite_month", "f_score", "m_score"]
        assert sorted(state.select(columns).collect()) == sorted(plain.select(columns).collect())


def test_backtest_without_lines_or_history(spark, small_dir):
    clean = queries._clean(spark, small_dir)
    assert backtest.churn_backtest(clean.where("false")).count() == 0
    last = clean.agg(F.max("invoice_date")).first()[0]
    recent = clean.where(F.col("invoice_date") > F.lit(str(last - dt.timedelta(days=120))).cast("timestamp_ntz"))
    found = backtest.churn_backtest(recent)
    assert found.count() > 0 and found.where("churn_probability IS NOT NULL").count() == 0
