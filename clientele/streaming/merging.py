"""A transactions table with one row per invoice and product, merged load by load.

Loads are cleaned and committed as in ``incremental``: each whole or not at all, each
once. The merged table is then published as a new version named after the last commit, so
readers see the state before or after a merge and nothing between. A run that stops
between the two steps is made good by the next one, which finds a commit without a version.

The same line is often delivered again in a later file. Which lines are repeats can only be
told from the lines themselves, not from sums over them, so a merge reads the committed
lines; loads that wait together are merged together.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientele.functions.columns import exact_mean_half_up
from clientele.operators.cleaning import CLEAN_LINES_SQL
from clientele.schemas import LINE_COLUMNS
from clientele.sources.versions import publish, read_table, versions
from clientele.streaming import incremental

KEY = ["invoice", "stock_code"]


def has_key():
    """True for a line that names its invoice and product."""
    return F.col(KEY[0]).isNotNull() & F.col(KEY[1]).isNotNull()


def one_row_per_key(lines: DataFrame) -> DataFrame:
    """Clean lines with a full key as one row per key.

    Lines that agree in all line columns are one line delivered repeatedly and count once.
    Quantities and revenue are added up, the price is their quotient, and of other columns
    the smallest value stays. Equal lines have equal keys, so dealing the lines out by key
    once serves both steps.
    """
    distinct = lines.where(has_key()).select(*LINE_COLUMNS, "revenue").repartition(*KEY).distinct()
    smallest = ["description", "invoice_date", "customer_id", "country"]
    merged = distinct.groupBy(*KEY).agg(
        *[F.min(c).alias(c) for c in smallest], F.sum(F.col("quantity").cast("long")).alias("quantity"),
        F.sum("revenue").cast("decimal(38,4)").alias("revenue"), F.count(F.lit(1)).alias("lines"),
    )
    price = exact_mean_half_up("revenue", "quantity", 4, 4).try_cast("decimal(18,4)")
    return merged.select(*KEY, "description", "quantity", "invoice_date", price.alias("price"), "customer_id", "country", "revenue", "lines")


def merge_transactions(raw: DataFrame, table: str, loads_per_commit: int = incremental.LOADS_PER_COMMIT,
                       max_commits: int | None = None) -> DataFrame | None:
    """Merge the loads of ``raw`` that ``table`` doesn't hold yet and return the merged table.

    Lines without an invoice or a product can't be merged; ``unkeyed_lines`` reads them.
    The result is None while no load has ever been committed.
    """
    spark, landed = raw.sparkSession, os.path.join(table, "landed")
    incremental.incremental_clean(raw, landed, loads_per_commit, max_commits)
    log = incremental.commit_log(spark, landed)
    if log is None:
        return None
    state = f"commit {log.agg(F.max('commit')).first()[0]}"
    lines = incremental.committed_lines(spark, landed)
    # The merged table comes last: once it has a version for this state, so has the other.
    for part, rows in (("unkeyed", lines.where(~has_key())), ("merged", one_row_per_key(lines))):
        if versions(spark, os.path.join(table, part)).where(F.col("name") == state).isEmpty():
            publish(rows, os.path.join(table, part), name=state)
    return read_table(spark, os.path.join(table, "merged"))


def unkeyed_lines(spark, table: str) -> DataFrame:
    """The clean lines without a full key, as of the last merge, with their landing file and time."""
    return read_table(spark, os.path.join(table, "unkeyed"))


# DuckDB statement of the merged table over a view named invoice_lines.
MERGED_TRANSACTIONS_SQL = f"""
WITH merged AS (
  SELECT invoice, stock_code, min(description) AS description, CAST(sum(quantity) AS BIGINT) AS quantity,
         min(invoice_date) AS invoice_date, min(customer_id) AS customer_id, min(country) AS country,
         CAST(sum(revenue) AS DECIMAL(38,4)) AS revenue, count(*) AS lines
  FROM (SELECT DISTINCT * FROM ({CLEAN_LINES_SQL}))
  WHERE invoice IS NOT NULL AND stock_code IS NOT NULL GROUP BY invoice, stock_code)
SELECT invoice, stock_code, description, quantity, invoice_date,
       CAST((2 * CAST(revenue * 10000 AS HUGEINT) + quantity) // (2 * quantity) AS DECIMAL(22,0)) * 0.0001 AS price,
       customer_id, country, revenue, lines
FROM merged
"""
