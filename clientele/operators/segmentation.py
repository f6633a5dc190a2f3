"""Customer segmentation: scaling, cluster profiles and names, inertia, silhouette.

Cluster-level tables have one row per cluster (k rows), so windows and
broadcasts over them are bounded by k. Customer-level work is grouped
aggregates, joins to those k-row tables, and for the silhouette a blocked
all-pairs kernel that never materialises pairs as rows.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clientele.functions.columns import exact_mean_half_even
from clientele.session import materialize, ship_code

RFM = ["recency", "frequency", "monetary"]
Z_RFM = ["z_recency", "z_frequency", "z_monetary"]

# Names of the first four score ranks: best, loyal, at risk, lost.
SEGMENT_NAMES = ["Champions", "Leais", "Em risco", "Perdidos"]


def standardize(customers: DataFrame, columns: list[str] = RFM, prefix: str = "z_") -> DataFrame:
    """Z-score ``columns`` with the population deviation; a constant column becomes 0."""
    # One struct of statistics as a scalar subquery, computed once.
    stats = customers.agg(F.struct(
        *[F.avg(F.col(c).cast("double")).alias(f"mean_{c}") for c in columns],
        *[F.stddev_pop(F.col(c).cast("double")).alias(f"sd_{c}") for c in columns],
    )).scalar()
    scaled = [
        F.when(stats[f"sd_{c}"] > 0, (F.col(c).cast("double") - stats[f"mean_{c}"]) / stats[f"sd_{c}"])
        .otherwise(F.lit(0.0)).alias(f"{prefix}{c}")
        for c in columns
    ]
    return customers.select(*customers.columns, *scaled)


def segment_profiles(customers: DataFrame, segment: str = "segment") -> DataFrame:
    """Per non-empty cluster: customers and the mean unscaled recency, frequency, spend."""
    return customers.groupBy(segment).agg(
        F.count(F.lit(1)).alias("customers"),
        *[F.avg(F.col(c).cast("double")).alias(c) for c in RFM],
    )


def _average_rank(col: str, descending: bool = False):
    """Rank over the (k-row) cluster table, ties taking the mean of their positions."""
    order = F.col(col).desc() if descending else F.col(col).asc()
    tied = Window.partitionBy(col)
    return F.rank().over(Window.orderBy(order)) + (F.count(F.lit(1)).over(tied) - 1) / 2.0


def segment_label(rank_col: str, names: list[str] = SEGMENT_NAMES):
    """Name for a score rank: the listed names for ranks 1..4, else 'Cluster <rank>'."""
    rank = F.col(rank_col)
    label = F.format_string("Cluster %.1f", rank)
    for i in reversed(range(len(names))):
        label = F.when(rank == float(i + 1), F.lit(names[i])).otherwise(label)
    return label


def segment_labels(profiles: DataFrame, segment: str = "segment",
                   names: list[str] = SEGMENT_NAMES) -> DataFrame:
    """Name clusters: score = rank(F) + rank(M) - rank(R), ranked descending, ties averaged."""
    ranked = profiles.select(
        segment,
        (_average_rank("frequency") + _average_rank("monetary") - _average_rank("recency")).alias("score"),
    )
    return ranked.select(
        segment, F.col("score").cast("double").alias("score"),
        _average_rank("score", descending=True).cast("double").alias("score_rank"),
    ).withColumn("label", segment_label("score_rank", names))


def attach_labels(customers: DataFrame, labels: DataFrame, segment: str = "segment") -> DataFrame:
    """Give every customer its cluster's name (an N:1 join to the k-row label table)."""
    return customers.join(F.broadcast(labels.select(segment, "label")), segment, "left")


def segment_migration(before: DataFrame, now: DataFrame) -> DataFrame:
    """Customers and their present spend behind every change of label between two states of the base.

    Both tables have ``customer_id`` and ``label``, ``now`` also ``monetary``. Each
    customer of ``now`` counts once; ``label_before`` is null for new ones.
    """
    earlier = before.select("customer_id", F.col("label").alias("label_before"))
    return now.join(earlier, "customer_id", "left").groupBy("label_before", F.col("label").alias("label_now")).agg(
        F.count(F.lit(1)).alias("customers"), F.sum("monetary").cast("decimal(38,4)").alias("revenue")
    )


def centroids(points: DataFrame, features: list[str] = Z_RFM, segment: str = "segment") -> DataFrame:
    """Mean feature vector per cluster."""
    return points.groupBy(segment).agg(*[F.avg(c).alias(f"_c_{c}") for c in features])


def cluster_inertia(points: DataFrame, features: list[str] = Z_RFM, segment: str = "segment") -> DataFrame:
    """One row: k (non-empty clusters) and the sum of squared distances to the centroids."""
    cents = centroids(points, features, segment)
    # k rows of centroids.
    joined = points.join(F.broadcast(cents), segment)
    squared = sum(((F.col(c) - F.col(f"_c_{c}")) ** 2 for c in features[1:]),
                  (F.col(features[0]) - F.col(f"_c_{features[0]}")) ** 2)
    totals = joined.agg(F.sum(squared).alias("inertia"))
    k = cents.agg(F.count(F.lit(1)).cast("int")).scalar()
    return totals.select(k.alias("k"), F.coalesce("inertia", F.lit(0.0)).alias("inertia"))


# Silhouette ---------------------------------------------------------------

_SUMS = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("_target", T.LongType()),
    T.StructField("_sum", T.DoubleType()),
])

# Cells of one side of a group; small bases are cut finer, so that all cores have work.
BLOCK_ROWS = 16384
SMALL_BLOCK_ROWS, SMALL_BLOCKS = 2048, 12
# Distances held at once: few enough for a processor's cache.
CHUNK_PAIRS = 1 << 17


def _distance_sums(anchors: pd.DataFrame, targets: pd.DataFrame, features: list[str]) -> pd.DataFrame:
    """Weighted sum of Euclidean distances from each anchor to the targets of each cluster."""
    a = anchors[features].to_numpy(dtype="float64")
    t = targets[features].to_numpy(dtype="float64")
    clusters, inverse = np.unique(targets["_cluster"].to_numpy(), return_inverse=True)
    weights = np.zeros((len(t), len(clusters)))
    weights[np.arange(len(t)), inverse] = targets["_n"].to_numpy(dtype="float64")
    out = np.zeros((len(a), len(clusters)))
    step = max(1, CHUNK_PAIRS // max(1, len(t)))
    for start in range(0, len(a), step):
        block = a[start:start + step]
        squared = np.zeros((len(block), len(t)))
        for i in range(len(features)):
            apart = block[:, i, None] - t[None, :, i]
            squared += np.multiply(apart, apart, out=apart)
        out[start:start + step] = np.sqrt(squared, out=squared) @ weights
    return pd.DataFrame({
        "_id": np.repeat(anchors["_id"].to_numpy(dtype="object"), len(clusters)),
        "_target": np.tile(clusters.astype("int64"), len(a)),
        "_sum": out.reshape(-1),
    })


def _mean_silhouette(cells: DataFrame, features: list[str]) -> DataFrame:
    """One row: the mean silhouette of customers given as ``cells``, and their number.

    A cell is ``_n`` customers of one ``_cluster`` at one place, ``_apart`` from each other on
    average. Cells are hashed into blocks; each pair of blocks meets in one group, where a
    NumPy kernel sums the distances from each cell to each cluster. Only those sums leave the
    group, never the pairs.
    """
    n = cells.count()
    blocks = max(1, math.ceil(n / BLOCK_ROWS), min(SMALL_BLOCKS, math.ceil(n / SMALL_BLOCK_ROWS)))
    # Of the same type as the sequence: groups of both sides only meet if their keys hash alike.
    block_of = F.pmod(F.xxhash64("_id"), F.lit(blocks)).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    left = cells.select("*", block_of.alias("_a"), every.alias("_b"))
    # Fresh column identities, so that the two sides of the cogroup are distinct.
    right = cells.select(*[F.col(c).alias(c) for c in cells.columns], every.alias("_a"), block_of.alias("_b"))

    def kernel(a: pd.DataFrame, t: pd.DataFrame) -> pd.DataFrame:
        return _distance_sums(a, t, features)

    ship_code(cells.sparkSession)
    sums = (
        left.groupBy("_a", "_b").cogroup(right.groupBy("_a", "_b"))
        .applyInPandas(kernel, schema=_SUMS)
        .groupBy("_id", "_target").agg(F.sum("_sum").alias("_sum"))
    )
    sizes = cells.groupBy(F.col("_cluster").alias("_target")).agg(F.sum("_n").alias("_size"))
    # k rows of cluster sizes.
    per_cluster = sums.join(F.broadcast(sizes), "_target").join(
        cells.select("_id", "_cluster", "_n", "_apart"), "_id"
    )
    own = F.col("_target") == F.col("_cluster")
    inside = F.col("_sum") + (F.col("_n") - 1) * F.col("_apart")
    folded = per_cluster.groupBy("_id", "_n").agg(
        F.max(F.when(own, F.col("_size"))).alias("_own_size"),
        F.max(F.when(own, F.try_divide(inside, F.col("_size") - 1))).alias("_a_dist"),
        F.min(F.when(~own, F.col("_sum") / F.col("_size"))).alias("_b_dist"),
    )
    s = (
        F.when(F.col("_own_size") <= 1, F.lit(0.0))
        .when(F.greatest("_a_dist", "_b_dist") == 0, F.lit(0.0))
        .otherwise((F.col("_b_dist") - F.col("_a_dist")) / F.greatest("_a_dist", "_b_dist"))
    )
    return folded.agg(
        F.try_divide(F.sum(s * F.col("_n")), F.sum("_n")).alias("silhouette"), F.sum("_n").alias("customers")
    )


def _has_clusters(points: DataFrame, segment: str) -> bool:
    return points.select(segment).where(F.col(segment).isNotNull()).distinct().limit(2).count() == 2


def silhouette(points: DataFrame, features: list[str] = Z_RFM, segment: str = "segment",
               id_col: str = "customer_id") -> DataFrame:
    """One row: the exact mean Euclidean silhouette; null with fewer than two clusters.

    The work is quadratic in the number of customers, spread over
    (n / 16384)^2 kernel groups; use ``approx_silhouette`` for large bases.
    """
    if not _has_clusters(points, segment):
        return points.sparkSession.createDataFrame([(None,)], "silhouette double")
    cells = points.select(
        F.col(id_col).cast("string").alias("_id"), F.col(segment).cast("long").alias("_cluster"),
        *[F.col(c).cast("double").alias(c) for c in features],
        F.lit(1).cast("long").alias("_n"), F.lit(0.0).alias("_apart"),
    )
    return _mean_silhouette(cells, features).select("silhouette")


CELL_WIDTH = 0.05
# Mean distance between two random points of a short line, over its root mean square.
MEAN_OVER_RMS = 0.816


def approx_silhouette(points: DataFrame, features: list[str] = Z_RFM, segment: str = "segment",
                      cell_width: float = CELL_WIDTH) -> DataFrame:
    """One row: the mean silhouette of all customers, with near neighbours of a cluster taken together.

    Customers of one cluster whose features fall into the same cell of a grid stand at their
    common mean. Cells are ``cell_width`` deviations wide around the mean of the base and grow
    with the distance from it (inverse hyperbolic sine), so their number depends on the shape
    of the base and hardly on its size. One grouped count reads the customers; distances are
    taken between cells.
    """
    if not _has_clusters(points, segment):
        return points.sparkSession.createDataFrame(
            [(None, 0, "fewer than two clusters")], "silhouette double, anchors bigint, method string")
    base = points.select(F.col(segment).cast("long").alias("_cluster"),
                         *[F.col(c).cast("double").alias(c) for c in features])
    place = [F.floor(F.asinh(c) / F.lit(cell_width)).alias(f"_{c}_cell") for c in features]
    variance = sum((F.coalesce(F.try_divide(F.var_pop(c) * F.count(c), F.count(c) - 1), F.lit(0.0))
                    for c in features), F.lit(0.0))
    grid = base.groupBy("_cluster", *place).agg(
        F.count(F.lit(1)).alias("_n"), *[F.avg(c).alias(c) for c in features],
        (F.sqrt(2 * variance) * F.lit(MEAN_OVER_RMS)).alias("_apart"),
    )
    key = F.concat_ws("/", "_cluster", *[f"_{c}_cell" for c in features])
    cells = materialize(grid.select(key.alias("_id"), "_cluster", *features, "_n", "_apart"))
    return _mean_silhouette(cells, features).select(
        "silhouette", F.col("customers").alias("anchors"),
        F.lit(f"all customers, those of a cluster in one grid cell ({cell_width} deviations wide at the mean) "
              "taken at their common mean").alias("method"),
    )


def segment_sizes(customers: DataFrame) -> DataFrame:
    """Customers per label, largest first, then by label."""
    return customers.groupBy("label").agg(F.count(F.lit(1)).alias("customers")).orderBy(
        F.desc("customers"), "label"
    )


def segment_summary(customers: DataFrame, columns: list[str] = ("recency", "frequency", "monetary", "churn")
                    ) -> DataFrame:
    """Per label: exact mean (half to even, 1 place) and non-null count of each column."""
    scales = {"monetary": 4}
    aggs = []
    for c in columns:
        scale = scales.get(c, 0)
        aggs += [F.sum(F.col(c).cast(f"decimal(38,{scale})")).alias(f"_{c}_sum"),
                 F.count(c).alias(f"{c}_count")]
    grouped = customers.groupBy("label").agg(*aggs)
    out = [F.col("label")]
    for c in columns:
        out += [exact_mean_half_even(f"_{c}_sum", f"{c}_count", scales.get(c, 0), 1).alias(f"{c}_mean"),
                F.col(f"{c}_count")]
    return grouped.select(*out)


STANDARDIZE_SQL_TEMPLATE = """
WITH {features_cte}
SELECT customer_id,
       CASE WHEN stddev_pop(recency) OVER () > 0
            THEN (recency - avg(recency) OVER ()) / stddev_pop(recency) OVER () ELSE 0 END AS z_recency,
       CASE WHEN stddev_pop(frequency) OVER () > 0
            THEN (frequency - avg(frequency) OVER ()) / stddev_pop(frequency) OVER () ELSE 0 END AS z_frequency,
       CASE WHEN stddev_pop(CAST(monetary AS DOUBLE)) OVER () > 0
            THEN (CAST(monetary AS DOUBLE) - avg(CAST(monetary AS DOUBLE)) OVER ())
                 / stddev_pop(CAST(monetary AS DOUBLE)) OVER () ELSE 0 END AS z_monetary
FROM features
"""
