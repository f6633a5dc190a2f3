"""The customer table as it stood after every month of landed lines, each state as a version of one table."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientele.operators import cleaning, features
from clientele.session import run_folder, tasks_for
from clientele.sources import versions as store
from clientele.sources.versions import publish, read_table, versions

# Months whose customers are ranked at a time.
PARALLEL_MONTHS = 6
_SUMMARY = "version int, landed_month string, customers bigint, churned bigint, monetary decimal(38,4)"


def publish_monthly(raw: DataFrame, table: str) -> None:
    """Publish the customer table for each calendar month in which lines landed, the earliest first.

    A month's version is built from all lines received up to its end, so a line that lands
    late counts from the version in which it landed. Months that already have a version are
    passed over: a run that was stopped goes on where it ended. However many months are
    due, the lines are read as for one.
    """
    spark, landed = raw.sparkSession, F.date_format("received_at", "yyyy-MM")
    # One short text for each month of the data's time span.
    months = sorted(r[0] for r in raw.where("received_at IS NOT NULL").select(landed).distinct().collect())
    done = {r["name"] for r in versions(spark, table).select("name").collect()}
    due = [month for month in months if month not in done]
    if not due:
        return
    # A row for each month: the number of due months that its lines come too late for.
    arrivals = spark.createDataFrame([(month, sum(d < month for d in due)) for month in months if month <= due[-1]], "_landed string, _since int")
    known = raw.withColumn("_landed", landed).join(F.broadcast(arrivals), "_landed")
    states = features.line_features_by_state(cleaning.clean_lines(known, carry=["_since"]), len(due))
    with tasks_for(spark, raw.count()):
        # In a folder for each month, so that a month reads its own customers only.
        stored = store.publish(states, run_folder(spark, "customer_states"), ["_state"])

    def customers(k: int) -> DataFrame:
        return features.compared_customers(features.with_recency(stored.where(F.col("_state") == k).drop("_state")))

    # Ranking the customers of a month takes many small jobs: later months are ranked while one is published.
    pool = ThreadPoolExecutor(max_workers=PARALLEL_MONTHS)
    try:
        for month, table_then in zip(due, pool.map(customers, range(len(due)))):
            publish(table_then, table, name=month)
    finally:
        pool.shutdown(cancel_futures=True)


def version_summary(spark, table: str) -> DataFrame:
    """Per version, read back whole: its month, customers, churned customers and their exact spend."""
    known = versions(spark, table).orderBy("version").collect()
    if not known:
        return spark.createDataFrame([], _SUMMARY)
    return reduce(DataFrame.unionByName, [
        read_table(spark, table, v["version"]).agg(
            F.count(F.lit(1)).alias("customers"), F.count_if(F.col("churn") == 1).alias("churned"),
            F.coalesce(F.sum("monetary"), F.lit(0)).cast("decimal(38,4)").alias("monetary"),
        ).select(F.lit(v["version"]).alias("version"), F.lit(v["name"]).alias("landed_month"), "customers", "churned", "monetary")
        for v in known
    ])
