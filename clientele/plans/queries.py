"""Named queries: each takes (spark, tables_dir) and returns a DataFrame.

``tables_dir`` is a folder holding the input tables as ``<name>.parquet``.
Queries that write tables write them under a fresh folder in the shared
checkpoint folder of the session (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.operators import (baskets, cleaning, features,
                                  retention, returns, segmentation)
from clientele.plans import backtest, base_versions, forecast, jobs
from clientele.session import materialize, run_folder
from clientele.schemas import MODEL_REPLIES, RAW_LINES, WORKBOOK_ARCHIVES
from clientele.streaming import incremental, merging
from clientele.streaming import jobs as streaming
from clientele.sources.tables import read_invoice_lines, read_model_replies, read_workbook_archives


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_invoice_lines(spark, tables_dir)


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_lines(_raw(spark, tables_dir))


def _features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.customer_features(_clean(spark, tables_dir))


def _rfm(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.rfm_metrics(_clean(spark, tables_dir))


# Cleaning -------------------------------------------------------------------

def clean_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.clean_transactions(_raw(spark, tables_dir), run_folder(spark, "clean_transactions"))


def drop_missing_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.drop_missing_customer(_raw(spark, tables_dir))


def keep_positive_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.keep_positive_lines(_raw(spark, tables_dir))


def drop_cancellations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.drop_cancellations(_raw(spark, tables_dir))


def line_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.line_revenue(_raw(spark, tables_dir))


def cleaning_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.cleaning_audit(_raw(spark, tables_dir))


def rejected_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.rejected_lines(_raw(spark, tables_dir))


def key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.key_violations(_clean(spark, tables_dir))


def transactions_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    table, _ = jobs.transactions_load(_clean(spark, tables_dir), run_folder(spark, "transactions"))
    return table


# Customer features ----------------------------------------------------------

def snapshot_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.snapshot_date(_clean(spark, tables_dir))


def rfm_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _rfm(spark, tables_dir)


def customer_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.customer_profile(_clean(spark, tables_dir))


def modal_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.modal_country(_clean(spark, tables_dir))


def favorite_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.favorite_month(_clean(spark, tables_dir))


def purchase_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.purchase_gaps(_clean(spark, tables_dir))


def attach_behavior(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.behavior(_clean(spark, tables_dir))


def churn_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.churn_label(_rfm(spark, tables_dir))


def churn_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.churn_rate(features.churn_label(_rfm(spark, tables_dir)))


def recency_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.recency_score(_rfm(spark, tables_dir))


def frequency_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.frequency_score(_rfm(spark, tables_dir))


def monetary_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.monetary_score(_rfm(spark, tables_dir))


def rfm_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.rfm_score(_rfm(spark, tables_dir))


def customer_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.customer_features(_clean(spark, tables_dir), run_folder(spark, "customer_features"))


# Narrative replies -------------------------------------------------------------


# Archives and workbooks ---------------------------------------------------------


def workbook_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines, _ = jobs.workbook_ingest(read_workbook_archives(spark, tables_dir), run_folder(spark, "workbook_lines"))
    return lines


# Churn model -----------------------------------------------------------------


def churn_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Churn learnt 180 days before the last sale, predicted 90 days before it, beside what happened."""
    return backtest.churn_backtest(_clean(spark, tables_dir))


# Segmentation ------------------------------------------------------------------

def _standardized(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segmentation.standardize(_features(spark, tables_dir))


def standardize(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _standardized(spark, tables_dir).select("customer_id", *segmentation.Z_RFM)


# Streaming and incremental jobs --------------------------------------------------
# Each query runs its job over everything that has landed (availableNow) and
# returns the resulting table.

def _stream_folders(spark: SparkSession, name: str) -> tuple[str, str]:
    base = run_folder(spark, name)
    return f"{base}/out", f"{base}/checkpoint"


def _lines_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return streaming.read_stream(spark, tables_dir, RAW_LINES, table="invoice_lines")


def stream_clean_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ckpt = _stream_folders(spark, "stream_clean_lines")
    streaming.stream_clean_lines(_lines_stream(spark, tables_dir), out, ckpt).awaitTermination()
    return spark.read.parquet(out)


def stream_cleaning_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ckpt = _stream_folders(spark, "stream_cleaning_audit")
    streaming.stream_cleaning_audit(_lines_stream(spark, tables_dir), out, ckpt).awaitTermination()
    return streaming.latest_audit(spark, out)


def stream_customer_rfm(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ckpt = _stream_folders(spark, "stream_customer_rfm")
    streaming.stream_customer_rfm(_lines_stream(spark, tables_dir), out, ckpt).awaitTermination()
    return streaming.current_rfm(spark, out)


def compact_customer_rfm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The streamed RFM state, compacted and read from the compacted table alone."""
    out, ckpt = _stream_folders(spark, "compact_customer_rfm")
    streaming.stream_customer_rfm(_lines_stream(spark, tables_dir), out, ckpt).awaitTermination()
    streaming.compact_customer_rfm(spark, out)
    return streaming.current_rfm(spark, out)


def stream_reply_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ckpt = _stream_folders(spark, "stream_reply_parse")
    replies = streaming.read_stream(spark, tables_dir, MODEL_REPLIES, table="model_replies")
    streaming.stream_reply_parse(replies, out, ckpt).awaitTermination()
    return spark.read.parquet(out)


def archive_incremental_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ckpt = _stream_folders(spark, "archive_incremental_ingest")
    uploads = streaming.read_stream(spark, tables_dir, WORKBOOK_ARCHIVES, table="workbook_archives")
    streaming.archive_incremental_ingest(uploads, out, ckpt).awaitTermination()
    return streaming.ingested_lines(spark, out)


def incremental_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    table = run_folder(spark, "incremental_clean")
    incremental.incremental_clean(_raw(spark, tables_dir), table)
    return incremental.committed_lines(spark, table)


def transactions_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per invoice and product, merged from all loads."""
    return merging.merge_transactions(_raw(spark, tables_dir), run_folder(spark, "transactions_merge"))


# Reports for the shop ---------------------------------------------------------------

def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retention.cohort_retention(_clean(spark, tables_dir))


def churn_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retention.churn_trend(_clean(spark, tables_dir))


def product_companions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baskets.product_companions(_clean(spark, tables_dir))


def returns_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return returns.returns_reconciliation(_raw(spark, tables_dir))


def customer_value_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend forecast for the 90 days after the last sale, and the same forecast tested on the 90 days before."""
    return forecast.customer_value_forecast(_clean(spark, tables_dir))


def customer_base_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer table published for every month of landed lines, each version read back and summed up."""
    table = run_folder(spark, "customer_versions")
    base_versions.publish_monthly(_raw(spark, tables_dir), table)
    return base_versions.version_summary(spark, table)


def transactions_load_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The key violations that loading the transactions table reports beside it."""
    _, report = jobs.transactions_load(_clean(spark, tables_dir), run_folder(spark, "transactions"))
    return report
