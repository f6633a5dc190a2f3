"""Exact global positions and running totals without a single-partition window.

A window with no ``partitionBy`` sends every row to one task. Instead the rows
are range-partitioned on the sort key and checkpointed, which fixes an ordered
set of partitions that every later pass and retried task sees alike. Rows are
numbered (or summed) inside each partition, and a table with one row per
partition gives each partition its offset, which a broadcast join adds back.

The sort key must end in a unique column, which is also what makes one value
shared by a third of the rows harmless: the partition bounds split it by that
column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clientele.session import materialize


def _offsets(per_bucket: DataFrame, values: list[str], descending: bool = False) -> DataFrame:
    """Exclusive prefix sums and totals over the bucket table (one row per bucket)."""
    order = F.col("_bucket").desc() if descending else F.col("_bucket").asc()
    before = Window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    return per_bucket.select(
        "_bucket",
        *[F.coalesce(F.sum(v).over(before), F.lit(0)).alias(f"{v}_offset") for v in values],
        *[F.sum(v).over(everything).alias(f"{v}_grand") for v in values],
    )


def range_sorted(df: DataFrame, order: list[str], num_partitions: int | None = None) -> DataFrame:
    """``df`` range-partitioned and sorted on ``order``, then checkpointed.

    Spark's range partitioner samples the composite key, so even a value shared
    by a third of the rows is split across partitions by the trailing unique
    column. The checkpoint fixes which rows each partition holds and their
    order, so every later pass and every retried task sees the same layout.
    """
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c) for c in order]
    return materialize(df.repartitionByRange(n, *keys).sortWithinPartitions(*keys))


_LOCAL_BITS = 33


def global_positions(df: DataFrame, order: list[str], position: str = "position",
                     total: str | None = None, num_partitions: int | None = None) -> DataFrame:
    """Add the exact 1-based position of each row in ascending ``order``.

    ``order`` must be a total order (end it with a unique key). ``total``
    optionally adds the row count as a column. Positions inside a partition
    come from ``monotonically_increasing_id`` over the sorted, checkpointed
    partition (its high bits are the partition index), so no window or
    further shuffle is needed; a table with one row per partition supplies
    the offsets.
    """
    ordered = range_sorted(df, order, num_partitions).withColumn("_row_id", F.monotonically_increasing_id())
    ordered = ordered.withColumn("_bucket", F.shiftright("_row_id", _LOCAL_BITS)).withColumn(
        "_local", F.col("_row_id").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)) + 1
    )
    sizes = ordered.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    # One row per partition: a bounded broadcast.
    out = ordered.join(F.broadcast(_offsets(sizes, ["_size"])), "_bucket").withColumn(
        position, F.col("_size_offset") + F.col("_local")
    )
    if total:
        out = out.withColumn(total, F.col("_size_grand"))
    return out.drop("_row_id", "_bucket", "_local", "_size_offset", "_size_grand")


def running_totals(df: DataFrame, order: list[str], values: list[str], descending: bool = False,
                   suffix: str = "_running", num_partitions: int | None = None) -> DataFrame:
    """Add inclusive running sums of ``values`` along ``order``.

    ``order`` must be a total order. With ``descending`` the sums run from the
    largest key down. Adds ``<value><suffix>`` and ``<value>_total`` columns.
    """
    bucketed = range_sorted(df, order, num_partitions).withColumn("_bucket", F.spark_partition_id())
    sort = [F.col(c).desc() if descending else F.col(c).asc() for c in order]
    inside = Window.partitionBy("_bucket").orderBy(*sort).rowsBetween(Window.unboundedPreceding, 0)
    local = bucketed.select("*", *[F.sum(v).over(inside).alias(f"_{v}_local") for v in values])
    sums = bucketed.groupBy("_bucket").agg(*[F.sum(v).alias(f"_{v}") for v in values])
    offsets = _offsets(sums, [f"_{v}" for v in values], descending)
    out = local.join(F.broadcast(offsets), "_bucket")
    for v in values:
        out = out.withColumn(f"{v}{suffix}", F.col(f"_{v}_offset") + F.col(f"_{v}_local"))
        out = out.withColumnRenamed(f"_{v}_grand", f"{v}_total")
    drop = ["_bucket"] + [f"_{v}_{k}" for v in values for k in ("local", "offset")]
    return out.drop(*drop)

