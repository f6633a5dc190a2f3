"""Jobs that write the stage tables of the customer analytics workload.

Each job takes its input DataFrame and an output path, publishes the next version of the
table there, and returns it as stored, which also cuts the lineage for whatever runs
next. ``sources.versions.read_table`` reads the current version; a job that fails leaves
the one before it current.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientele.operators import cleaning, features
from clientele.schemas import RAW_LINES
from clientele.sources import archives as archive_sources
from clientele.sources.versions import publish

log = logging.getLogger(__name__)


def clean_transactions(raw: DataFrame, output_path: str) -> DataFrame:
    """Raw lines to the clean line table; logs rows in, kept, removed and share removed."""
    cleaning.log_audit(cleaning.cleaning_audit(raw).first())
    return publish(cleaning.clean_lines(raw), output_path)


def customer_features(clean: DataFrame, output_path: str,
                      threshold_days: int = features.CHURN_THRESHOLD_DAYS) -> DataFrame:
    """Clean lines to the 16-column customer table; logs the churn rate."""
    table = publish(features.customer_features(clean, threshold_days), output_path)
    rate = features.churn_rate(table).first()
    log.info("churn rate: %s of %s customers", rate["churn_rate"], rate["customers"])
    return table


def transactions_load(clean: DataFrame, output_path: str) -> tuple[DataFrame, DataFrame]:
    """Load clean lines into the typed transactions table and report key violations.

    No line is dropped; keys that repeat or have a null part are written to a
    report table beside the serving table (``<output_path>_key_violations``).
    """
    served = clean.select(
        "invoice", "stock_code", "description", "quantity", "invoice_date",
        F.round("price", 2).try_cast("decimal(10,2)").alias("price"),
        "customer_id", "country",
        F.round("revenue", 2).try_cast("decimal(10,2)").alias("revenue"),
    )
    table = publish(served, output_path)
    violations = publish(cleaning.key_violations(clean), output_path.rstrip("/") + "_key_violations")
    return table, violations


def serve_customers(scored: DataFrame) -> DataFrame:
    """The 17-column customers serving table from features and churn scores."""
    small = ["r_score", "f_score", "m_score", "rfm_score", "segment", "churn", "churn_predicted"]
    return scored.select(
        "customer_id",
        F.col("recency").cast("int").alias("recency"),
        F.col("frequency").cast("int").alias("frequency"),
        F.round("monetary", 2).try_cast("decimal(12,2)").alias("monetary"),
        *[F.col(c).cast("smallint").alias(c) for c in small[:5]],
        "label",
        F.col("churn").cast("smallint").alias("churn"),
        F.col("churn_probability").cast("decimal(5,4)").alias("churn_probability"),
        F.col("churn_predicted").cast("smallint").alias("churn_predicted"),
        F.round("avg_days_between_purchases", 2).try_cast("decimal(8,2)").alias("avg_days_between_purchases"),
        "country", "last_purchase", "first_purchase",
    )


def customers_load(scored: DataFrame, output_path: str) -> DataFrame:
    """Write the customers serving table laid out by label and predicted churn.

    The two partition columns replace the indexes of a row store: KPI queries
    that filter on a segment or on predicted churners read only those folders.
    A spend beyond the column's ten billion is null.
    """
    return publish(serve_customers(scored), output_path, ["label", "churn_predicted"])


def workbook_ingest(archives: DataFrame, output_path: str) -> tuple[DataFrame, DataFrame]:
    """Decode every sheet of every uploaded workbook into one raw line table.

    One pass writes the lines and, in a partition of their own
    (``readable=false``), the archives and members that yielded no rows, with
    the reason. Returns both tables.
    """
    decoded = archive_sources.workbook_line_rows(archives).withColumn("readable", F.col("reason").isNull())
    stored = publish(decoded, output_path, ["readable"])
    lines = readable_lines(stored).drop("received_at")
    problems = stored.where("NOT readable").select("archive_id", "member", "reason")
    # The table holds every problem; the log shows the first hundred.
    for row in problems.take(100):
        log.warning("unreadable upload %s %s: %s", row["archive_id"], row["member"], row["reason"])
    return lines, problems


def readable_lines(decoded: DataFrame) -> DataFrame:
    """The lines in the table that ``workbook_ingest`` publishes."""
    return decoded.where("readable").select("archive_id", "member", "sheet", "row_number", "received_at", *archive_sources.LINE_FIELDS)


def union_batches(landed: DataFrame, workbook: DataFrame) -> DataFrame:
    """Landed lines and workbook lines as one raw table, aligned by column name.

    Workbook rows carry their archive's id and upload time; landed rows carry
    their source file. Every row is kept.
    """
    columns = [f.name for f in RAW_LINES.fields]
    book = workbook.select(*archive_sources.LINE_FIELDS, "received_at", "archive_id")
    return landed.select(*columns).unionByName(book, allowMissingColumns=True).select(
        *columns, F.col("archive_id").cast("bigint").alias("archive_id")
    )


# DuckDB statement of the transactions serving table over a view named invoice_lines.
TRANSACTIONS_SQL = """
WITH clean AS (
  SELECT invoice, stock_code, description, quantity, invoice_date,
         CAST(price AS DECIMAL(18,4)) AS price, customer_id, country,
         CAST(quantity * CAST(price AS DECIMAL(18,4)) AS DECIMAL(29,4)) AS revenue
  FROM invoice_lines
  WHERE customer_id IS NOT NULL AND quantity > 0 AND price > 0 AND NOT isnan(price)
    AND coalesce(NOT starts_with(invoice, 'C'), true))
SELECT invoice, stock_code, description, quantity, invoice_date,
       TRY_CAST(round(price, 2) AS DECIMAL(10,2)) AS price, customer_id, country,
       TRY_CAST(round(revenue, 2) AS DECIMAL(10,2)) AS revenue
FROM clean
"""
