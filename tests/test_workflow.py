"""The whole workflow runs from raw lines to KPIs through real models."""

from __future__ import annotations

import pytest
from clientele.plans import jobs
from clientele.session import run_folder


def test_a_spend_beyond_the_column_is_served_as_null(spark):
    rows = [("big", 12_000_000_000.0), ("small", 12.345)]
    scored = spark.createDataFrame(rows, "customer_id string, monetary double").selectExpr(
        "customer_id", "CAST(monetary AS DECIMAL(38,4)) AS monetary", "1 AS recency", "1 AS frequency", "1 AS r_score", "1 AS f_score",
        "1 AS m_score", "3 AS rfm_score", "0 AS segment", "'Leais' AS label", "0 AS churn", "0.25D AS churn_probability", "0 AS churn_predicted",
        "1.5D AS avg_days_between_purchases", "'Italy' AS country", "TIMESTAMP_NTZ'2021-01-01' AS last_purchase", "TIMESTAMP_NTZ'2021-01-01' AS first_purchase")
    served = jobs.customers_load(scored, run_folder(spark, "big"))
    assert {r.customer_id: r.monetary and float(r.monetary) for r in served.collect()} == {"big": None, "small": 12.35}
