"""An honest test of churn prediction: learn from an earlier date, score at a later one, compare with what happened.

The churn flag of the customer table is a function of recency, which is also a model
input, so a model of it says nothing about the future. Here the inputs end at a cutoff and
the outcome is read from the days after it.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientele.operators import churn_model, evaluation, features, sampling
from clientele.operators.churn_model import BoostingParams
from clientele.session import materialize

log = logging.getLogger(__name__)

#: Days without a purchase after which a customer counts as lost.
OUTCOME_DAYS = 90
#: Few shallow trees: the outcome is noisy, and features that end at the cutoff only hint at it.
PARAMS = BoostingParams(n_estimators=100, max_depth=3, learning_rate=0.1, scale_pos_weight=1.0)


def usual_cutoffs(clean: DataFrame, days: int = OUTCOME_DAYS) -> tuple[dt.datetime, dt.datetime] | None:
    """The latest training and test cutoffs whose outcome is known; None without dated lines."""
    snapshot = features.snapshot_date(clean).first()["snapshot"]
    return None if snapshot is None else (snapshot - dt.timedelta(days=2 * days), snapshot - dt.timedelta(days=days))


def churn_backtest(clean: DataFrame, cutoffs: tuple[dt.datetime, dt.datetime] | None = None, days: int = OUTCOME_DAYS,
                   params: BoostingParams = PARAMS) -> DataFrame:
    """Per customer at the test cutoff: recency, frequency, monetary, ``churn_probability`` and ``churned``.

    ``churned`` is 1 if the customer has no line in the ``days`` from the cutoff on. The
    model learns it from all customers at the training cutoff. Probabilities are null if
    there are none. The exact ROC AUC is logged and can be computed with ``backtest_auc``.
    """
    cutoffs = cutoffs or usual_cutoffs(clean, days)
    if cutoffs is None:
        return clean.sparkSession.createDataFrame([], "customer_id string, recency bigint, frequency bigint, "
                                                      "monetary decimal(38,4), churn_probability double, churned int")
    states = []
    for at, state in zip(cutoffs, features.features_as_of(clean, list(cutoffs))):
        stayed = features.bought_between(clean, at, at + dt.timedelta(days=days)).withColumn("_stayed", F.lit(True))
        states.append(state.join(stayed, "customer_id", "left").withColumn("churned", F.col("_stayed").isNull().cast("int")).drop("churn"))
    known, asked = (s.withColumnRenamed("churned", "churn") for s in states)
    train = materialize(sampling.feature_matrix(known))
    asked = materialize(asked)
    if train.isEmpty():
        scores = asked.select("customer_id", F.lit(None).cast("double").alias("churn_probability"))
    else:
        model = churn_model.train_churn(train, params)
        scores = churn_model.churn_scores(model, sampling.feature_matrix(asked)).select("customer_id", "churn_probability")
    result = materialize(asked.join(scores, "customer_id").select(
        "customer_id", F.col("recency").cast("long").alias("recency"), F.col("frequency").cast("long").alias("frequency"),
        F.col("monetary").cast("decimal(38,4)").alias("monetary"), "churn_probability", F.col("churn").alias("churned"),
    ))
    log.info("churn backtest at %s: AUC %s", cutoffs[1], backtest_auc(result))
    return result


def backtest_auc(result: DataFrame) -> float | None:
    """Exact ROC AUC of a backtest, None if all customers ended alike."""
    return evaluation.roc_auc(result.select(F.col("churned").alias("label"), F.col("churn_probability").alias("score"))).first()["auc"]
