"""Streaming jobs over landing folders of invoice lines, archives and model replies.

Sources are Parquet files read with a fixed schema: all in a landing folder, or
those of one table. Sinks are the file sink (exactly-once
through its own log) or ``foreachBatch`` writes into a new folder per batch
attempt. An attempt counts once its files are complete and a log entry, one small
file put in place by a rename, names it. A batch replayed after a stop writes its
rows again under a new attempt, and readers take one logged attempt per batch id, so
outputs stay exactly-once across restarts without deleting anything.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clientele.operators import cleaning, insights
from clientele.sources import archives as archive_sources
from clientele.sources.versions import log_once, publish, read_if_present, read_table, versions


def read_stream(spark: SparkSession, folder: str, schema, table: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """The files that land in ``folder``, or in ``table`` there, which is one file or a folder of part files."""
    reader = spark.readStream.schema(schema)
    if table:
        # As a pattern the name matches a single file, which a stream can't take as a plain path, and a folder.
        folder = os.path.join(folder, f"[{table[0]}]{table[1:]}.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


ATTEMPTS = "_attempts"


def write_batch(rows: DataFrame, output: str, batch_id: int) -> None:
    """Write one attempt at one batch to a new folder, then log it as complete."""
    attempt = uuid.uuid4().hex
    rows.write.parquet(os.path.join(output, f"batch={batch_id}", f"attempt={attempt}"))
    done = rows.sparkSession.createDataFrame([(batch_id, attempt)], "batch int, attempt string")
    log_once(done, os.path.join(output, ATTEMPTS))


def _per_batch(output: str):
    """A foreachBatch writer that puts each batch attempt in its own folder."""
    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, output, batch_id)
    return write


def read_batches(spark: SparkSession, output: str) -> DataFrame | None:
    """Rows written by ``write_batch``: one complete attempt per batch id (attempts of a batch are equal)."""
    done = read_if_present(spark, os.path.join(output, ATTEMPTS))
    if done is None:
        return None
    # One row per batch id; Spark broadcasts the list only while it is small.
    first = done.groupBy("batch").agg(F.min("attempt").alias("attempt"))
    return spark.read.parquet(output).join(first, ["batch", "attempt"]).drop("attempt")


# Clean lines ---------------------------------------------------------------------

def stream_clean_lines(lines: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Clean landed lines as they arrive and append them, with received_at, to ``table``."""
    clean = cleaning.clean_lines(lines, carry=["received_at"])
    return _start(clean.writeStream.format("parquet").option("path", table).outputMode("append"),
                  checkpoint, available_now)


# Cleaning audit ------------------------------------------------------------------

AUDIT_SCHEMA = ("rows_in bigint, missing_customer bigint, bad_quantity bigint, bad_price bigint, "
                "cancelled bigint, kept bigint, removed_share double, batch int")


def stream_cleaning_audit(lines: DataFrame, output: str, checkpoint: str, available_now: bool = True
                          ) -> StreamingQuery:
    """Running counts per cleaning rule; one row per batch holds the totals so far."""
    reason = cleaning.first_failed_rule()
    counts = lines.agg(
        F.count(F.lit(1)).alias("rows_in"),
        *[F.count_if(reason == F.lit(r)).alias(r) for r in cleaning.RULES],
    )
    return _start(counts.writeStream.outputMode("complete").foreachBatch(_per_batch(output)),
                  checkpoint, available_now)


def latest_audit(spark: SparkSession, output: str) -> DataFrame:
    """The totals of the newest batch, in the shape of ``cleaning_audit``."""
    counts = read_batches(spark, output)
    newest = counts.orderBy(F.desc("batch")).limit(1)
    removed = sum((F.col(r) for r in cleaning.RULES[1:]), F.col(cleaning.RULES[0]))
    return newest.select(
        "rows_in", *cleaning.RULES, (F.col("rows_in") - removed).alias("kept"),
        F.try_divide(removed.cast("double"), F.col("rows_in").cast("double")).alias("removed_share"),
    )


# Customer RFM ----------------------------------------------------------------------

def stream_customer_rfm(lines: DataFrame, output: str, checkpoint: str, available_now: bool = True
                        ) -> StreamingQuery:
    """Keep per-(customer, invoice) state: last sale time and spend of its clean lines.

    The state is keyed by (customer, invoice), so an account with very many
    invoices is spread over the state store's partitions; each batch writes
    the keys it changed. ``current_rfm`` folds the newest state per key into
    per-customer recency, frequency and spend.
    """
    clean = cleaning.clean_lines(lines)
    state = clean.groupBy("customer_id", "invoice").agg(
        F.max("invoice_date").alias("last_purchase"), F.sum("revenue").alias("spend")
    )
    return _start(state.writeStream.outputMode("update").foreachBatch(_per_batch(output)),
                  checkpoint, available_now)


#: Where a compaction keeps the state, inside the folder of the updates; readers of those skip it.
COMPACTED = "_compacted"


def _last_compacted(spark: SparkSession, output: str) -> int:
    """The last batch that the newest compaction holds, -1 without one."""
    last = versions(spark, os.path.join(output, COMPACTED)).agg(F.max(F.col("name").cast("int"))).first()[0]
    return -1 if last is None else last


def _last_batch(spark: SparkSession, output: str) -> int:
    """The last batch written, -1 without one."""
    done = read_if_present(spark, os.path.join(output, ATTEMPTS))
    return -1 if done is None else done.agg(F.max("batch")).first()[0]


def rfm_state(spark: SparkSession, output: str) -> DataFrame:
    """The newest state per (customer, invoice), from the last compaction and the updates since.

    An update holds an invoice's whole state, so lines that land late replace what was
    counted before and are never added to it.
    """
    compacted = _last_compacted(spark, output)
    held = read_table(spark, os.path.join(output, COMPACTED)) if compacted >= 0 else None
    if held is not None and _last_batch(spark, output) <= compacted:
        return held
    # A filter on folders: updates that the compaction replaced are not read.
    updates = read_batches(spark, output).where(F.col("batch") > compacted).select("customer_id", "invoice", "last_purchase", "spend", "batch")
    state = updates if held is None else updates.unionByName(held)
    newest = F.max_by(F.struct("last_purchase", "spend", "batch"), "batch").alias("s")
    return state.groupBy("customer_id", "invoice").agg(newest).select("customer_id", "invoice", "s.*")


def compact_customer_rfm(spark: SparkSession, output: str) -> bool:
    """Replace all updates written so far by one table of the newest states; False if there are none since the last time.

    The compacted table becomes current by one log entry that also names its last batch.
    Stopped at any moment before, the run has changed nothing. It may run between any
    two batches.
    """
    last = _last_batch(spark, output)
    if last <= _last_compacted(spark, output):
        return False
    publish(rfm_state(spark, output).where(F.col("batch") <= last), os.path.join(output, COMPACTED), name=str(last))
    return True


def current_rfm(spark: SparkSession, output: str) -> DataFrame:
    """Per customer: last purchase, recency against the latest sale + 1 day, invoices, spend."""
    latest = rfm_state(spark, output)
    per_customer = latest.groupBy("customer_id").agg(
        F.max("last_purchase").alias("last_purchase"),
        F.count("invoice").alias("frequency"),
        F.sum("spend").cast("decimal(38,4)").alias("monetary"),
    )
    snapshot = per_customer.agg((F.max("last_purchase") + F.expr("INTERVAL 1 DAY")).alias("snapshot")).scalar()
    return per_customer.select(
        "customer_id", "last_purchase",
        F.timestamp_diff("DAY", F.col("last_purchase"), snapshot).alias("recency"),
        "frequency", "monetary",
    )


# Model replies ----------------------------------------------------------------------

def stream_reply_parse(replies: DataFrame, table: str, checkpoint: str, available_now: bool = True
                       ) -> StreamingQuery:
    """Parse replies into insight documents as they are stored."""
    parsed = insights.insight_parse(replies)
    return _start(parsed.writeStream.format("parquet").option("path", table).outputMode("append"),
                  checkpoint, available_now)


# Archives ---------------------------------------------------------------------------

def archive_incremental_ingest(archives: DataFrame, output: str, checkpoint: str,
                               available_now: bool = True) -> StreamingQuery:
    """Decode newly uploaded archives once each; lines, processed ids and problems per batch.

    Each batch skips archive ids already recorded as processed, decodes the
    rest on the executors, and writes the lines, together with a reason for
    each unreadable archive or member, and then the processed ids.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        done_path = os.path.join(output, "processed")
        fresh = batch
        done = read_batches(spark, done_path)
        if done is not None:
            done = done.where(F.col("batch") != batch_id).select("archive_id")
            fresh = batch.join(done, "archive_id", "left_anti")
        write_batch(archive_sources.workbook_line_rows(fresh), os.path.join(output, "decoded"), batch_id)
        write_batch(fresh.select("archive_id"), done_path, batch_id)

    return _start(archives.writeStream.foreachBatch(process), checkpoint, available_now)


def ingested_lines(spark: SparkSession, output: str) -> DataFrame:
    """Raw invoice lines of every archive ingested so far, with its upload time."""
    decoded = read_batches(spark, os.path.join(output, "decoded"))
    return decoded.where(F.col("reason").isNull()).drop("batch", "reason")


def ingest_problems(spark: SparkSession, output: str) -> DataFrame:
    """Archives and workbook members that could not be read so far, with the reason."""
    decoded = read_batches(spark, os.path.join(output, "decoded"))
    return decoded.where(F.col("reason").isNotNull()).select("archive_id", "member", "reason")


__all__ = [
    "read_stream", "stream_clean_lines", "stream_cleaning_audit", "latest_audit", "stream_customer_rfm",
    "current_rfm", "compact_customer_rfm", "stream_reply_parse", "archive_incremental_ingest", "ingested_lines",
    "ingest_problems", "read_if_present",
    "read_batches", "write_batch", "log_once",
]


# DuckDB statements of the final state of each job over a view named invoice_lines.
CLEAN_LINES_WITH_ARRIVAL_SQL = f"""
SELECT invoice, stock_code, description, quantity, invoice_date,
       CAST(price AS DECIMAL(18,4)) AS price, customer_id, country,
       CAST(quantity * CAST(price AS DECIMAL(18,4)) AS DECIMAL(29,4)) AS revenue, received_at
FROM invoice_lines
WHERE {cleaning.CLEAN_LINES_SQL.split("WHERE", 1)[1]}
"""

CLEAN_LINES_WITH_LOAD_SQL = f"""
SELECT invoice, stock_code, description, quantity, invoice_date,
       CAST(price AS DECIMAL(18,4)) AS price, customer_id, country,
       CAST(quantity * CAST(price AS DECIMAL(18,4)) AS DECIMAL(29,4)) AS revenue, source_file, received_at
FROM invoice_lines
WHERE {cleaning.CLEAN_LINES_SQL.split("WHERE", 1)[1]}
"""

CURRENT_RFM_SQL = f"""
WITH clean AS ({cleaning.CLEAN_LINES_SQL}),
c AS (SELECT customer_id, max(invoice_date) AS last_purchase, count(DISTINCT invoice) AS frequency,
             CAST(sum(revenue) AS DECIMAL(38,4)) AS monetary FROM clean GROUP BY customer_id),
s AS (SELECT max(last_purchase) + INTERVAL 1 DAY AS snapshot FROM c)
SELECT customer_id, last_purchase, CAST(date_sub('day', last_purchase, snapshot) AS BIGINT) AS recency,
       CAST(frequency AS BIGINT) AS frequency, monetary
FROM c CROSS JOIN s
"""
