"""Streaming and incremental jobs survive stops and equal the batch results."""

from __future__ import annotations

import os

import pyarrow.parquet as pq

from clientele import schemas
from clientele.operators import cleaning
from clientele.plans import jobs as batch_jobs
from clientele.plans import queries
from clientele.streaming import incremental
from clientele.streaming import jobs as streaming
from oracle_helpers import assert_same_rows, duck, spark_rows


def _split_landing(tables_dir: str, folder: str, parts: int = 3) -> list[str]:
    """Cut invoice_lines into ``parts`` files by arrival time (a landing folder)."""
    table = pq.read_table(os.path.join(tables_dir, "invoice_lines.parquet")).sort_by("received_at")
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"lines_{i}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def test_stream_clean_lines_resumes_without_loss_or_repeats(spark, tables_dir, tmp_path):
    staged = tmp_path / "staged"
    staged.mkdir()
    landing = tmp_path / "landing"
    landing.mkdir()
    files = _split_landing(tables_dir, str(staged))
    out, ckpt = str(tmp_path / "clean"), str(tmp_path / "ckpt")
    for i, path in enumerate(files):
        os.link(path, landing / os.path.basename(path))
        lines = streaming.read_stream(spark, str(landing), schemas.RAW_LINES, max_files_per_trigger=1)
        streaming.stream_clean_lines(lines, out, ckpt).awaitTermination()
        if i == 0:
            # Stopping and restarting on the same files adds nothing.
            again = streaming.read_stream(spark, str(landing), schemas.RAW_LINES)
            streaming.stream_clean_lines(again, out, ckpt).awaitTermination()
    assert_same_rows(spark.read.parquet(out), duck(tables_dir), streaming.CLEAN_LINES_WITH_ARRIVAL_SQL)


def test_stream_rfm_and_audit_equal_batch(spark, tables_dir, tmp_path):
    con = duck(tables_dir)
    assert_same_rows(queries.stream_customer_rfm(spark, tables_dir), con, streaming.CURRENT_RFM_SQL)
    assert_same_rows(queries.stream_cleaning_audit(spark, tables_dir), con, cleaning.CLEANING_AUDIT_SQL)


def test_incremental_clean_commits_whole_loads(spark, tables_dir, tmp_path):
    raw = queries._raw(spark, tables_dir)
    table = str(tmp_path / "incremental")
    assert incremental.incremental_clean(raw, table, loads_per_commit=700, max_commits=2) == 2
    assert incremental.commit_log(spark, table).count() == 1400
    partial = incremental.committed_lines(spark, table)
    committed = {r.source_file for r in incremental.commit_log(spark, table).collect()}
    assert {r.source_file for r in partial.select("source_file").distinct().collect()} <= committed
    # Restart until done; committed loads are not redone.
    incremental.incremental_clean(raw, table, loads_per_commit=700)
    assert_same_rows(incremental.committed_lines(spark, table), duck(tables_dir),
                     streaming.CLEAN_LINES_WITH_LOAD_SQL)


def test_transactions_load_matches_duckdb(spark, tables_dir):
    assert_same_rows(queries.transactions_load(spark, tables_dir), duck(tables_dir), batch_jobs.TRANSACTIONS_SQL)


def test_archive_incremental_ingest_equals_batch(spark, tables_dir):
    streamed = spark_rows(queries.archive_incremental_ingest(spark, tables_dir).drop("received_at"))
    batch = spark_rows(queries.workbook_ingest(spark, tables_dir))
    assert sorted(streamed, key=str) == sorted(batch, key=str)



def test_archive_ingest_decodes_each_archive_once(spark, tables_dir, tmp_path):
    landing = tmp_path / "uploads"
    landing.mkdir()
    table = pq.read_table(os.path.join(tables_dir, "workbook_archives.parquet"))
    pq.write_table(table.slice(0, 2), str(landing / "batch_0.parquet"))
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")

    def run():
        uploads = streaming.read_stream(spark, str(landing), schemas.WORKBOOK_ARCHIVES, max_files_per_trigger=1)
        streaming.archive_incremental_ingest(uploads, out, ckpt).awaitTermination()
        return streaming.ingested_lines(spark, out)

    first = run().count()
    assert run().count() == first  # a restart with nothing new adds nothing
    # The rest of the uploads, plus the first archive uploaded again under its old id.
    pq.write_table(table.slice(2), str(landing / "batch_1.parquet"))
    pq.write_table(table.slice(0, 1), str(landing / "batch_2.parquet"))
    final = spark_rows(run().drop("received_at"))
    batch = spark_rows(queries.workbook_ingest(spark, tables_dir))
    assert sorted(final, key=str) == sorted(batch, key=str)


def test_streams_read_a_table_of_several_part_files(spark, tables_dir, tmp_path):
    folder = tmp_path / "tables" / "invoice_lines.parquet"
    folder.mkdir(parents=True)
    _split_landing(tables_dir, str(folder))
    assert_same_rows(queries.stream_clean_lines(spark, str(tmp_path / "tables")), duck(tables_dir), streaming.CLEAN_LINES_WITH_ARRIVAL_SQL)


def test_attempts_that_were_cut_off_do_not_count(spark, tmp_path):
    out = str(tmp_path / "out")
    assert streaming.read_batches(spark, out) is None
    # An attempt that stopped half way: some rows, no log entry.
    spark.range(50).write.parquet(os.path.join(out, "batch=0", "attempt=0"))
    streaming.write_batch(spark.range(100), out, 0)
    streaming.write_batch(spark.range(100), out, 0)
    assert streaming.read_batches(spark, out).count() == 100


def test_incremental_clean_restarts_after_a_stop_at_its_commit(spark, tables_dir, tmp_path):
    table = tmp_path / "incremental"
    cut_off = table / "_commits" / "entry=0" / "_temporary" / "0"
    cut_off.mkdir(parents=True)
    (cut_off / "part-0.parquet").write_bytes(b"PAR1 half a file")
    (table / "data").mkdir()
    incremental.incremental_clean(queries._raw(spark, tables_dir), str(table))
    assert_same_rows(incremental.committed_lines(spark, str(table)), duck(tables_dir), streaming.CLEAN_LINES_WITH_LOAD_SQL)
