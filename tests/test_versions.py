"""Published versions, and compaction of the streamed customer state."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from clientele import schemas
from clientele.sources import versions
from clientele.streaming import jobs as streaming
from oracle_helpers import assert_same_rows, duck


def test_readers_see_the_old_table_during_and_after_a_failed_write(spark, tmp_path):
    path = str(tmp_path / "table")
    with pytest.raises(FileNotFoundError):
        versions.read_table(spark, path)
    versions.publish(spark.range(5).withColumn("part", F.col("id") % 2), path, ["part"])
    held = versions.read_table(spark, path)
    broken = spark.range(100).select(F.expr("CASE WHEN id = 99 THEN raise_error('lost') ELSE id END").cast("long").alias("id"), F.lit(0).alias("part"))
    with pytest.raises(Exception, match="lost"):
        versions.publish(broken, path)
    # A whole folder without a log entry is a write that was stopped before it was published.
    spark.range(7).write.parquet(os.path.join(path, "unpublished"))
    assert versions.read_table(spark, path).count() == 5
    newer = versions.publish(spark.range(3), path, name="third of three")
    assert (newer.count(), held.count(), versions.read_table(spark, path, 1).columns) == (3, 5, ["id", "part"])
    assert [(r.version, r.name) for r in versions.versions(spark, path).orderBy("version").collect()] == [(1, None), (2, "third of three")]


@pytest.mark.parametrize("compact_after", [(), (0,), (0, 1, 2)])
def test_compaction_changes_no_result(spark, small_dir, tmp_path, monkeypatch, compact_after):
    """Three landings in order of arrival; each compaction is stopped before its log entry once, then runs."""
    lines = pq.read_table(os.path.join(small_dir, "invoice_lines.parquet")).sort_by("received_at")
    (tmp_path / "landing").mkdir()
    out, checkpoint = str(tmp_path / "out"), str(tmp_path / "checkpoint")
    step = -(-lines.num_rows // 3)
    for k in range(3):
        pq.write_table(lines.slice(k * step, step), str(tmp_path / "landing" / f"part_{k}.parquet"))
        stream = streaming.read_stream(spark, str(tmp_path / "landing"), schemas.RAW_LINES)
        streaming.stream_customer_rfm(stream, out, checkpoint).awaitTermination()
        if k in compact_after:
            before = sorted(streaming.current_rfm(spark, out).collect())
            with monkeypatch.context() as stopped:
                stopped.setattr(versions, "log_once", _stop)
                with pytest.raises(KeyboardInterrupt):
                    streaming.compact_customer_rfm(spark, out)
            assert sorted(streaming.current_rfm(spark, out).collect()) == before
            assert streaming.compact_customer_rfm(spark, out) and not streaming.compact_customer_rfm(spark, out)
            assert all(streaming.COMPACTED in path for path in streaming.rfm_state(spark, out).inputFiles())
            assert sorted(streaming.current_rfm(spark, out).collect()) == before
    assert_same_rows(streaming.current_rfm(spark, out), duck(small_dir), streaming.CURRENT_RFM_SQL)


def _stop(*_):
    raise KeyboardInterrupt
