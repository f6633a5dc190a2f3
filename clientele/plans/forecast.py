"""What customers will spend in the coming months, and how well that could have been said before.

The forecast for a moment is learnt from the last period whose outcome was known by then. The
same is done one period earlier, where the outcome is known by now and measures the method.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientele.operators import features
from clientele.schemas import CHURN_FEATURES
from clientele.session import materialize

log = logging.getLogger(__name__)

#: Days that a forecast covers.
DAYS = 90
#: Few shallow trees: the past only hints at what a customer will spend.
TREES, DEPTH, SEED = 40, 3, 42
_INPUTS = [*CHURN_FEATURES, "recent"]
_RESULT = "cutoff timestamp_ntz, customer_id string, past_spend decimal(38,4), forecast double, actual decimal(38,4)"


def _spend(clean: DataFrame, starts: list[dt.datetime], days: int) -> DataFrame:
    """Per customer an array: exact revenue in the ``days`` from each start on, 0 if none."""
    at, length = F.col("invoice_date"), dt.timedelta(days=days)
    sums = [F.sum(F.when((at >= features.moment(s)) & (at < features.moment(s + length)), F.col("revenue")).otherwise(0)) for s in starts]
    return clean.groupBy("customer_id").agg(F.array(*[s.cast("decimal(38,4)") for s in sums]).alias("_spend"))


def customer_value_forecast(clean: DataFrame, snapshot: dt.datetime | None = None, days: int = DAYS) -> DataFrame:
    """Per cutoff (``days`` before the snapshot, and the snapshot) and customer: past spend, forecast and actual spend.

    Customers are known at a cutoff by their lines before it. ``forecast`` is null if there
    was nobody to learn from; ``actual`` is null at the snapshot. Spend is learnt on a log
    scale, because a few accounts spend thousands of times more than most. The mean
    absolute error is logged and can be computed with ``forecast_error``.
    """
    snapshot = snapshot or features.snapshot_date(clean).first()["snapshot"]
    if snapshot is None:
        return clean.sparkSession.createDataFrame([], _RESULT)
    # Spend of period k is the recent spend at cutoff k and the outcome of cutoff k - 1.
    cutoffs = [snapshot - dt.timedelta(days=k * days) for k in (2, 1, 0)]
    spend = materialize(_spend(clean, [c - dt.timedelta(days=days) for c in [*cutoffs, snapshot + dt.timedelta(days=days)]], days))
    states = [
        materialize(state.join(spend, "customer_id").select(
            "customer_id", F.col("monetary").cast("decimal(38,4)").alias("past_spend"), F.col("_spend")[k + 1].alias("actual"),
            *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in CHURN_FEATURES],
            F.log1p(F.col("_spend")[k].cast("double")).alias("recent"),
        )) for k, state in enumerate(features.features_as_of(clean, cutoffs))
    ]
    results = []
    for k, known, asked in ((1, states[0], states[1]), (2, states[1], states[2])):
        if known.isEmpty():
            forecast = asked.withColumn("forecast", F.lit(None).cast("double"))
        else:
            trees = GBTRegressor(labelCol="_label", maxIter=TREES, maxDepth=DEPTH, seed=SEED)
            model = Pipeline(stages=[VectorAssembler(inputCols=_INPUTS, outputCol="features"), trees]).fit(
                known.withColumn("_label", F.log1p(F.col("actual").cast("double"))))
            forecast = model.transform(asked).withColumn("forecast", F.greatest(F.expm1("prediction"), F.lit(0.0)))
        actual = F.col("actual") if k == 1 else F.lit(None).cast("decimal(38,4)")
        results.append(forecast.select(features.moment(cutoffs[k]).alias("cutoff"), "customer_id", "past_spend", "forecast", actual.alias("actual")))
    result = materialize(results[0].unionByName(results[1]))
    log.info("mean absolute error of the forecast at %s: %s", cutoffs[1], forecast_error(result))
    return result


def forecast_error(result: DataFrame) -> float | None:
    """Mean absolute error over the customers whose spend is known, None without any."""
    return result.agg(F.avg(F.abs(F.col("forecast") - F.col("actual").cast("double")))).first()[0]
