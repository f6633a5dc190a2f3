"""Cleaning of raw invoice lines: the four rules, revenue, audit and quarantine.

A raw line is kept when it names a customer (an empty string counts as a
name), has a positive quantity and a positive, non-NaN price, and is not a
cancellation (its invoice starts with an upper-case ``C``; a null invoice is
kept). Nothing is trimmed or de-duplicated. All of this is a narrow projection
and filter, so it runs inside the scan stage with no shuffle.
"""

from __future__ import annotations

import logging
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientele.functions import exact_price
from clientele.schemas import LINE_COLUMNS
from clientele.session import materialize, small_reads

log = logging.getLogger(__name__)

# Cleaning rules in the order they are applied; a line is charged to the first
# rule it fails.
RULES = ["missing_customer", "bad_quantity", "bad_price", "cancelled"]
# Lines that a task holds while it looks for repeated ones.
LINES_PER_TASK = 250_000


def rule_failures() -> dict[str, Column]:
    """One boolean column per rule, true when the line fails it (never null)."""
    quantity, price, invoice = F.col("quantity"), F.col("price"), F.col("invoice")
    return {
        "missing_customer": F.col("customer_id").isNull(),
        "bad_quantity": quantity.isNull() | (quantity <= 0),
        "bad_price": price.isNull() | F.isnan(price) | (price <= 0),
        "cancelled": F.coalesce(invoice.startswith("C"), F.lit(False)),
    }


def is_clean() -> Column:
    """True for a line that passes every rule."""
    fails = rule_failures()
    failed = fails[RULES[0]]
    for name in RULES[1:]:
        failed = failed | fails[name]
    return ~failed


def first_failed_rule() -> Column:
    """Name of the first rule a line fails, null for a clean line."""
    fails = rule_failures()
    reason = F.when(fails[RULES[0]], F.lit(RULES[0]))
    for name in RULES[1:]:
        reason = reason.when(fails[name], F.lit(name))
    return reason


def drop_missing_customer(raw: DataFrame) -> DataFrame:
    """Lines that name a customer; blank ids count as present."""
    return raw.where(~rule_failures()["missing_customer"])


def keep_positive_lines(raw: DataFrame) -> DataFrame:
    """Lines with quantity > 0 and a price > 0 that is not NaN."""
    fails = rule_failures()
    return raw.where(~fails["bad_quantity"] & ~fails["bad_price"])


def drop_cancellations(raw: DataFrame) -> DataFrame:
    """Every line except those whose invoice starts with upper-case ``C``."""
    return raw.where(~rule_failures()["cancelled"])


def with_revenue(lines: DataFrame) -> DataFrame:
    """Replace the double price by its exact decimal and add revenue = quantity x price."""
    price = exact_price("price")
    return lines.withColumn("price", price).withColumn(
        "revenue", F.col("quantity") * F.col("price")
    )


def line_revenue(raw: DataFrame) -> DataFrame:
    """Every raw line, with the decimal price and exact revenue; nothing dropped."""
    return with_revenue(raw).select(*raw.columns, "revenue")


def clean_lines(raw: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """The lines that pass all rules: the eight line columns, decimal price, revenue.

    ``carry`` names extra raw columns to keep (such as landing metadata).
    """
    kept = raw.where(is_clean())
    return with_revenue(kept).select(*LINE_COLUMNS, "revenue", *(carry or []))


def rejected_lines(raw: DataFrame) -> DataFrame:
    """The lines cleaning removes, unchanged, with the first rule each fails."""
    return raw.withColumn("reason", first_failed_rule()).where(F.col("reason").isNotNull())


def cleaning_audit(raw: DataFrame) -> DataFrame:
    """One row: lines in, lines removed by each rule in order, lines kept, share removed."""
    reason = first_failed_rule()
    counts = [F.count(F.lit(1)).alias("rows_in")] + [
        F.count_if(reason == F.lit(name)).alias(name) for name in RULES
    ]
    audit = raw.agg(*counts)
    removed = sum((F.col(name) for name in RULES[1:]), F.col(RULES[0]))
    return audit.select(
        "rows_in",
        *RULES,
        (F.col("rows_in") - removed).alias("kept"),
        F.try_divide(removed.cast("double"), F.col("rows_in").cast("double")).alias("removed_share"),
    )


def key_violations(clean: DataFrame) -> DataFrame:
    """(invoice, stock_code) keys of clean lines that break a primary key.

    A key is reported when it has more than one line or a null part. ``lines``
    counts its rows and ``distinct_rows`` its distinct rows over the eight line
    columns (nulls compare equal).

    Hardly two lines are alike, so grouping them holds nearly all of them. They are dealt
    out first, to as many tasks as their number asks for, and read in small pieces, as
    dealing them out holds a piece too. So a task holds no more of them in a large table
    than in a small one. The result is stored.
    """
    tasks = max(int(clean.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(clean.count() / LINES_PER_TASK))
    rows = clean.repartition(tasks, *LINE_COLUMNS).groupBy(*LINE_COLUMNS).agg(F.count(F.lit(1)).alias("_lines"))
    grouped = rows.select("invoice", "stock_code", "_lines").repartition(tasks, "invoice", "stock_code").groupBy(
        "invoice", "stock_code").agg(F.sum("_lines").alias("lines"), F.count(F.lit(1)).alias("distinct_rows"))
    broken = (F.col("lines") > 1) | F.col("invoice").isNull() | F.col("stock_code").isNull()
    with small_reads(clean.sparkSession):
        return materialize(grouped.where(broken))


def log_audit(audit_row) -> None:
    """Log the figures of a cleaning audit row."""
    log.info(
        "cleaning: %s lines in, %s kept, %s removed (share %s)",
        audit_row["rows_in"], audit_row["kept"], audit_row["rows_in"] - audit_row["kept"],
        audit_row["removed_share"],
    )


# DuckDB statements over a view named invoice_lines, stating what the cleaning
# operators return.
CLEAN_LINES_SQL = """
SELECT invoice, stock_code, description, quantity, invoice_date,
       CAST(price AS DECIMAL(18,4)) AS price, customer_id, country,
       CAST(quantity * CAST(price AS DECIMAL(18,4)) AS DECIMAL(29,4)) AS revenue
FROM invoice_lines
WHERE customer_id IS NOT NULL
  AND quantity > 0
  AND price > 0 AND NOT isnan(price)
  AND coalesce(NOT starts_with(invoice, 'C'), true)
"""

FIRST_FAILED_RULE_SQL = """
CASE WHEN customer_id IS NULL THEN 'missing_customer'
     WHEN quantity IS NULL OR quantity <= 0 THEN 'bad_quantity'
     WHEN price IS NULL OR isnan(price) OR price <= 0 THEN 'bad_price'
     WHEN coalesce(starts_with(invoice, 'C'), false) THEN 'cancelled'
END
"""

REJECTED_LINES_SQL = f"""
SELECT * FROM (
  SELECT invoice, stock_code, description, quantity, invoice_date, price, customer_id,
         country, received_at, source_file, {FIRST_FAILED_RULE_SQL} AS reason
  FROM invoice_lines)
WHERE reason IS NOT NULL
"""

CLEANING_AUDIT_SQL = f"""
WITH r AS (SELECT {FIRST_FAILED_RULE_SQL} AS reason FROM invoice_lines)
SELECT CAST(count(*) AS BIGINT) AS rows_in,
       CAST(count(*) FILTER (WHERE reason = 'missing_customer') AS BIGINT) AS missing_customer,
       CAST(count(*) FILTER (WHERE reason = 'bad_quantity') AS BIGINT) AS bad_quantity,
       CAST(count(*) FILTER (WHERE reason = 'bad_price') AS BIGINT) AS bad_price,
       CAST(count(*) FILTER (WHERE reason = 'cancelled') AS BIGINT) AS cancelled,
       CAST(count(*) FILTER (WHERE reason IS NULL) AS BIGINT) AS kept,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE CAST(count(*) FILTER (WHERE reason IS NOT NULL) AS DOUBLE) / count(*) END
         AS removed_share
FROM r
"""

DROP_MISSING_CUSTOMER_SQL = "SELECT * FROM invoice_lines WHERE customer_id IS NOT NULL"

KEEP_POSITIVE_LINES_SQL = """
SELECT * FROM invoice_lines WHERE quantity > 0 AND price > 0 AND NOT isnan(price)
"""

DROP_CANCELLATIONS_SQL = """
SELECT * FROM invoice_lines WHERE coalesce(NOT starts_with(invoice, 'C'), true)
"""

LINE_REVENUE_SQL = """
SELECT invoice, stock_code, description, quantity, invoice_date,
       CASE WHEN isnan(price) THEN NULL ELSE TRY_CAST(price AS DECIMAL(18,4)) END AS price,
       customer_id, country, received_at, source_file,
       CAST(quantity * CASE WHEN isnan(price) THEN NULL ELSE TRY_CAST(price AS DECIMAL(18,4)) END
            AS DECIMAL(29,4)) AS revenue
FROM invoice_lines
"""

KEY_VIOLATIONS_SQL = f"""
WITH clean AS ({CLEAN_LINES_SQL})
SELECT invoice, stock_code, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(DISTINCT (invoice, stock_code, description, quantity, invoice_date, price,
                            customer_id, country)) AS BIGINT) AS distinct_rows
FROM clean
GROUP BY invoice, stock_code
HAVING count(*) > 1 OR invoice IS NULL OR stock_code IS NULL
"""
