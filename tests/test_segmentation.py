"""Segment naming, silhouette, inertia and k-means on hand-made points."""

from __future__ import annotations

import numpy as np
import pytest

from clientele.operators import features, segmentation
from clientele.plans import queries
from oracle_helpers import assert_same_rows, duck


def test_standardize_matches_duckdb(spark, tables_dir):
    sql = segmentation.STANDARDIZE_SQL_TEMPLATE.format(features_cte=features.CUSTOMER_FEATURES_BODY_SQL)
    assert_same_rows(queries.standardize(spark, tables_dir), duck(tables_dir), sql)


def test_silhouette_and_inertia_on_a_line(spark):
    pts = spark.createDataFrame([("a", 0.0, 0.0, 0.0, 0), ("b", 1.0, 0.0, 0.0, 0), ("c", 5.0, 0.0, 0.0, 1)],
                                "customer_id string, z_recency double, z_frequency double, z_monetary double, segment int")
    sil = segmentation.silhouette(pts).first()["silhouette"]
    assert sil == pytest.approx((0.8 + 0.75 + 0.0) / 3)
    approx = segmentation.approx_silhouette(pts).first()
    assert approx["silhouette"] == pytest.approx(sil) and approx["anchors"] == 3
    inertia = segmentation.cluster_inertia(pts).first()
    assert inertia["k"] == 2 and inertia["inertia"] == pytest.approx(0.5)


@pytest.mark.parametrize("means, labels", [
    ([(5, 9, 900), (30, 5, 400), (90, 2, 100), (300, 1, 20)], ["Champions", "Leais", "Em risco", "Perdidos"]),
    ([(10, 1, 300), (50, 3, 200), (90, 2, 100)], ["Cluster 1.5", "Cluster 1.5", "Em risco"]),
    ([(10, 1, 200), (50, 3, 100), (90, 2, 300)], ["Leais", "Leais", "Leais"]),
])
def test_segment_labels(spark, means, labels):
    prof = spark.createDataFrame([(i, 1, float(r), float(f), float(m)) for i, (r, f, m) in enumerate(means)],
                                 "segment int, customers bigint, recency double, frequency double, monetary double")
    got = [r.label for r in segmentation.segment_labels(prof).orderBy("segment").collect()]
    assert got == labels


@pytest.mark.parametrize("centres", [
    [(0, 0, 0), (2, 1, 0), (0, 2, 2)],
    [(0, 0, 0), (0.3, 0.1, 0), (0.1, 0.3, 0.2)],  # clusters on top of each other: a mean near zero
])
def test_approx_silhouette_is_close_and_repeatable(spark, centres):
    # Made-up points.
    rng = np.random.default_rng(3)
    rows = [(f"q{c}-{i}", *[float(v) for v in rng.normal(centre, 0.8)], c)
            for c, centre in enumerate(centres) for i in range(2000)]
    pts = spark.createDataFrame(rows, "customer_id string, z_recency double, z_frequency double, z_monetary double, segment int")
    exact = segmentation.silhouette(pts).first()["silhouette"]
    est = segmentation.approx_silhouette(pts).first()
    assert est["anchors"] == 6000
    assert abs(est["silhouette"] - exact) <= 0.05 * abs(exact)
    again = segmentation.approx_silhouette(pts.repartition(5)).first()
    assert again["silhouette"] == pytest.approx(est["silhouette"], rel=1e-9)


def test_silhouette_counts_every_pair_when_blocks_lie_in_many_partitions(spark):
    # Made-up points, enough for several blocks.
    rng = np.random.default_rng(11)
    x = np.concatenate([rng.normal(centre, 0.8, (1500, 3)) for centre in ((0, 0, 0), (2, 1, 0), (0, 2, 2))])
    own = np.repeat(np.arange(3), 1500)
    pts = spark.createDataFrame([(f"b{i}", *map(float, p), int(c)) for i, (p, c) in enumerate(zip(x, own))],
                                "customer_id string, z_recency double, z_frequency double, z_monetary double, segment int")
    apart = np.sqrt(((x[:, None] - x[None]) ** 2).sum(axis=2))
    sums = np.stack([apart[:, own == c].sum(axis=1) for c in range(3)], axis=1)
    a = sums[np.arange(len(x)), own] / 1499
    sums[np.arange(len(x)), own] = np.inf
    b = sums.min(axis=1) / 1500
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        found = segmentation.silhouette(pts).first()["silhouette"]
    finally:
        spark.conf.set(key, before)
    assert found == pytest.approx(((b - a) / np.maximum(a, b)).mean())


def test_silhouette_cells_depend_on_the_shape_of_the_base_not_its_size(spark):
    # The same made-up customers, fifty times over: the mean silhouette hardly moves.
    rng = np.random.default_rng(5)
    rows = [(f"c{i}", *[float(v) for v in rng.normal((i % 2, 0, 0), 0.5)], i % 2) for i in range(500)]
    pts = spark.createDataFrame(rows, "customer_id string, z_recency double, z_frequency double, z_monetary double, segment int")
    many = pts.crossJoin(spark.range(50)).selectExpr(
        "concat(customer_id, '-', id) AS customer_id", "z_recency", "z_frequency", "z_monetary", "segment")
    est = segmentation.approx_silhouette(many).first()
    assert est["anchors"] == 25000
    assert est["silhouette"] == pytest.approx(segmentation.approx_silhouette(pts).first()["silhouette"], abs=0.01)


def test_migration_counts_every_customer_once(spark):
    before = spark.createDataFrame([("a", "Leais"), ("b", "Leais"), ("c", "Perdidos")], "customer_id string, label string")
    now = spark.createDataFrame([("a", "Leais", 1.5), ("b", "Champions", 2.0), ("c", "Champions", 4.0), ("d", "Champions", 8.0), ("e", "Champions", 16.0)],
                                "customer_id string, label string, monetary double")
    found = {(r.label_before, r.label_now): (r.customers, float(r.revenue)) for r in segmentation.segment_migration(before, now).collect()}
    assert found == {("Leais", "Leais"): (1, 1.5), ("Leais", "Champions"): (1, 2.0), ("Perdidos", "Champions"): (1, 4.0), (None, "Champions"): (2, 24.0)}
