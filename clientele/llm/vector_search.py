"""Nearest neighbours by inner product, from a few random projections indexed by a kd-tree.

With one more coordinate that gives all vectors the same length, the largest inner product
is the smallest Euclidean distance. Projections on ``PROJECTIONS`` normal directions turn
a squared distance d^2 into d^2 times a chi-square variable, so points near in the
projected space are likely to be near. They are verified in the order of their projected
distance, with whole vectors. The search ends once a point at the distance of the
worst neighbour found would have come before with probability ``CERTAINTY``; so each true
neighbour is missed with a probability of ``1 - CERTAINTY`` at most.

The tree's cuts come from a bounded sample of vectors, the tree holds all. The same sample
gives each query a first bound on the distance of its neighbours, hence the cells of the
tree that it must visit. Queries visit a cell in blocks, and large cells are dealt into
slices, so the memory of a task doesn't depend on the number of vectors. Equal vectors are
searched for once.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clientele.llm.batches import map_batches
from clientele.llm.tables import stored

#: Normal directions (an even number), and the probability of the stopping test.
PROJECTIONS, CERTAINTY = 16, 0.9
#: Vectors sampled, at most, for the cuts of the tree and the first bounds.
SAMPLE_ROWS = 8192
#: Vectors in a cell or slice, on average; levels of the tree; levels of it that a block of queries spans.
CELL_ROWS, MOST_LEVELS, BLOCK_LEVELS = 4096, 14, 4
#: Points verified at first; each further step takes twice as many.
_STEP = 256
_SEED = 7


def chi_square(x: float | np.ndarray, freedom: int = PROJECTIONS) -> float | np.ndarray:
    """Probability that a chi-square variable of even freedom is at most ``x``."""
    half = np.asarray(x) / 2
    return 1 - np.exp(-half) * sum(half**k / math.factorial(k) for k in range(freedom // 2))


def stopping_ratio(certainty: float = CERTAINTY, freedom: int = PROJECTIONS) -> float:
    """Projected over true squared distance from which on the stopping test holds."""
    low, high = 0.0, 1000.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if chi_square(middle, freedom) < certainty else (low, middle)
    return high


class Projection:
    """Vectors of up to ``length`` as points of equal length, seen from a few random directions."""

    def __init__(self, dimensions: int, length: float) -> None:
        self.length = length
        self.directions = np.random.default_rng(_SEED).normal(size=(dimensions + 1, PROJECTIONS))

    def points(self, x: np.ndarray) -> np.ndarray:
        missing = np.sqrt(np.maximum(self.length**2 - (x * x).sum(axis=1), 0.0))
        return x @ self.directions[:-1] + missing[:, None] * self.directions[-1]

    def queries(self, x: np.ndarray) -> np.ndarray:
        return x @ self.directions[:-1] * (self.length / np.linalg.norm(x, axis=1))[:, None]

    def distance(self, score: np.ndarray, query_norm: np.ndarray) -> np.ndarray:
        """Squared distance of a point with this inner product from the lengthened query."""
        return np.maximum(2 * self.length**2 - 2 * self.length * score / query_norm, 0.0)


class Tree:
    """Cuts through the projected space, the widest direction at its median, and the cells between them."""

    def __init__(self, sample: np.ndarray, levels: int) -> None:
        n = 2**levels - 1
        self.levels, self.axis, self.value = levels, np.zeros(n, np.int64), np.zeros(n)
        self.low, self.high = (np.full((2 * n + 1, PROJECTIONS), x) for x in (-np.inf, np.inf))
        held = [sample]
        for node in range(n):
            part = held[node]
            if len(part):
                self.axis[node] = part.std(axis=0).argmax()
                self.value[node] = np.median(part[:, self.axis[node]])
            above = part[:, self.axis[node]] > self.value[node]
            held += [part[~above], part[above]]
            for child in (2 * node + 1, 2 * node + 2):
                self.low[child], self.high[child] = self.low[node], self.high[node]
            self.high[2 * node + 1, self.axis[node]] = self.low[2 * node + 2, self.axis[node]] = self.value[node]
        self.low, self.high = self.low[n:], self.high[n:]

    def cell(self, points: np.ndarray) -> np.ndarray:
        node = np.zeros(len(points), np.int64)
        for _ in range(self.levels):
            node = 2 * node + 1 + (points[np.arange(len(points)), self.axis[node]] > self.value[node])
        return node - len(self.axis)

    def near(self, point: np.ndarray, distance: float) -> np.ndarray:
        """Cells that reach within a squared distance of a point."""
        gap = np.maximum(np.maximum(self.low - point, point - self.high), 0.0)
        return np.flatnonzero((gap * gap).sum(axis=1) <= distance)


def _matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def verified(query: np.ndarray, near: np.ndarray, order: np.ndarray, x: np.ndarray, first: np.ndarray, most: int,
             bound: float, distance, ratio: float) -> tuple[np.ndarray, np.ndarray]:
    """The best points (at most ``most``) and their scores, verified in ``order`` of projected distance ``near``.

    ``bound`` is a score that enough points are known to reach; ``distance`` turns a score into a squared distance.
    """
    best, scores = np.empty(0, np.int64), np.empty(0)
    start, step = 0, _STEP
    while start < len(order) and near[order[start]] <= ratio * distance(bound):
        part = order[start : start + step]
        found = np.einsum("ij,j->i", x[part], query)
        good = found >= bound
        best, scores = np.append(best, part[good]), np.append(scores, found[good])
        kept = np.lexsort((first[best], -scores))[:most]
        best, scores = best[kept], scores[kept]
        if len(best) == most:
            bound = scores[-1]
        start, step = start + step, 2 * step
    return best, scores


def _usable(vectors: DataFrame) -> DataFrame:
    whole = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    return vectors.where(F.col("vec_id").isNotNull() & whole)


def nearest_by_inner_product(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """Per query and ``rank``: ``query_id``, ``vec_id`` and ``score`` of the ``k`` other rows found nearest.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` is a condition on ``vec_id``.
    Scores are inner products of the vectors as given, in double precision; ties go to the
    smaller id. Vectors that are null, zero or hold anything but finite numbers take no
    part, nor do those of another length than most. Rows with equal ids and vectors count once.
    """
    spark = vectors.sparkSession
    rows = _usable(vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector")))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double")))
    sizes = rows.groupBy(F.size("vector").alias("dimensions")).agg(F.count(F.lit(1)).alias("n"), F.max(norm).alias("length"))
    usual = sizes.orderBy(F.desc("n"), "dimensions").first()
    if usual is None:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    rows = rows.where(F.size("vector") == usual["dimensions"]).withColumn("asked", is_query).distinct()
    points = _indexed(rows, usual["n"], Projection(usual["dimensions"], usual["length"]), k)
    found = _searched(points, Projection(usual["dimensions"], usual["length"]), k)
    # Every vector stands for up to k + 1 rows; a query's own row is one of them.
    ids = points.select(F.col("point").alias("found"), F.explode("ids").alias("vec_id"))
    sampled = points.where("asked").select("point", F.explode("sampled").alias("of")).select("point", "of.vec_id", "of.score")
    scored = found.join(ids, "found").select("point", "vec_id", "score").unionByName(sampled)
    near = scored.groupBy("point", "vec_id").agg(F.max("score").alias("score")).groupBy("point").agg(
        F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("minus"), "vec_id"))), 1, k + 1).alias("near")
    )
    asked = rows.where("asked").select(F.col("vec_id").alias("query_id"), "vector")
    answers = asked.join(points.where("asked").select("vector", "point"), "vector").join(near, "point")
    others = F.slice(F.filter("near", lambda x: x["vec_id"] != F.col("query_id")), 1, k)
    return answers.select("query_id", F.posexplode(others).alias("place", "near")).select(
        "query_id", (F.col("place") + 1).cast("int").alias("rank"), "near.vec_id", (-F.col("near.minus")).alias("score")
    )


def _indexed(rows: DataFrame, n: int, projection: Projection, k: int) -> DataFrame:
    """Distinct vectors with up to k + 1 of their ``ids`` and their ``cell``.

    Queries also have the nearest ``sampled`` rows, the ``bound`` that these set, and the cells to visit.
    """
    share = min(1.0, SAMPLE_ROWS / n)
    drawn = rows if share == 1 else rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 40)) < int(share * 0.9 * (1 << 40)))
    drawn = drawn.select("vec_id", "vector").limit(SAMPLE_ROWS).toArrow()
    sample, at = np.unique(_matrix(drawn["vector"]), axis=0, return_index=True)
    sample_ids = drawn["vec_id"].to_numpy()[at]
    tree = Tree(projection.points(sample), min(MOST_LEVELS, max(0, math.ceil(math.log2(n / CELL_ROWS)))))
    ratio = stopping_ratio()

    def start():
        def place(batch: pa.RecordBatch) -> dict:
            x, asked = _matrix(batch.column("vector")), np.array(batch.column("asked").to_pylist(), bool)
            bound, visits, sampled = np.full(len(x), -np.inf), [None] * len(x), [None] * len(x)
            queries, norms = projection.queries(x), np.linalg.norm(x, axis=1)
            for row in np.flatnonzero(asked):
                best = np.argsort(-(sample @ x[row]))[: k + 1]
                scores = np.einsum("ij,j->i", sample[best], x[row])
                sampled[row] = [{"vec_id": i, "score": s} for i, s in zip(sample_ids[best].tolist(), scores.tolist())]
                if len(best) > k:
                    bound[row] = scores.min()
                visits[row] = tree.near(queries[row], ratio * projection.distance(bound[row], norms[row])).tolist()
            kept = {x: batch.column(x) for x in ("vector", "ids", "asked")}
            return kept | {"cell": tree.cell(projection.points(x)), "bound": bound, "visits": visits, "sampled": sampled}

        return place

    few = Window.partitionBy("vector", "asked").orderBy("vec_id")
    merged = rows.withColumn("place", F.row_number().over(few)).where(F.col("place") <= k + 1).groupBy("vector").agg(
        F.slice(F.array_sort(F.collect_list("vec_id")), 1, k + 1).alias("ids"), F.max("asked").alias("asked")
    )
    kind = rows.schema["vector"].dataType.simpleString()
    placed = map_batches(
        merged, start, f"vector {kind}, ids array<bigint>, asked boolean, cell int, bound double, visits array<int>, "
        "sampled array<struct<vec_id: bigint, score: double>>"
    )
    return stored(placed.withColumn("point", F.monotonically_increasing_id()), "vectors")


def _searched(points: DataFrame, projection: Projection, k: int) -> DataFrame:
    """Per queried ``point``: the k + 1 nearest vectors ``found``, itself included, with their ``score``."""
    ratio = stopping_ratio()
    sizes = points.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / (2 * CELL_ROWS)).cast("int").alias("slices"))
    held = points.join(F.broadcast(sizes), "cell")  # one row for each cell of a tree of bounded depth
    own_slice = F.expr("int(pmod(xxhash64(point), slices))")
    block = F.struct(F.shiftright("cell", BLOCK_LEVELS).alias("cells"), own_slice.alias("slice"))
    queries = held.where("asked").select("point", "vector", "bound", block.alias("block"), F.explode("visits").alias("visited"))
    targets = held.select(F.col("point").alias("found"), F.col("vector").alias("x"), F.element_at("ids", 1).alias("first"), F.col("cell").alias("visited"), own_slice.alias("part"))
    meetings = queries.select("block", "visited").distinct()
    targets = targets.join(meetings, "visited")
    # Fresh columns, so that the two sides of the cogroup are distinct.
    targets = targets.select(*[F.col(c).alias(c) for c in targets.columns])
    queries = queries.join(F.broadcast(sizes.withColumnRenamed("cell", "visited")), "visited").withColumn("part", F.explode(F.expr("sequence(0, slices - 1)")))

    def search(queries: pa.Table, targets: pa.Table) -> pa.Table:
        rows: list[tuple] = []
        if queries.num_rows and targets.num_rows:
            q, x = _matrix(queries["vector"]), _matrix(targets["x"])
            first, found = targets["first"].to_numpy(), targets["found"].to_numpy()
            seen_q, seen_x = projection.queries(q), projection.points(x)
            norms, length = np.linalg.norm(q, axis=1), (seen_x * seen_x).sum(axis=1)
            for row, (point, bound) in enumerate(zip(queries["point"].to_pylist(), queries["bound"].to_pylist())):
                near = length - 2 * (seen_x @ seen_q[row]) + seen_q[row] @ seen_q[row]
                inside = np.flatnonzero(near <= ratio * projection.distance(bound, norms[row]))
                order = inside[np.argsort(near[inside])]
                best, scores = verified(q[row], near, order, x, first, k + 1, bound, lambda s: projection.distance(s, norms[row]), ratio)
                rows += zip([point] * len(best), found[best].tolist(), first[best].tolist(), scores.tolist())
        return pa.table(dict(zip(("point", "found", "first", "score"), zip(*rows))) if rows else {x: [] for x in ("point", "found", "first", "score")}, kinds)

    kinds = pa.schema([("point", pa.int64()), ("found", pa.int64()), ("first", pa.int64()), ("score", pa.float64())])
    key = ["block", "visited", "part"]
    met = queries.groupBy(*key).cogroup(targets.groupBy(*key)).applyInArrow(search, "point bigint, found bigint, first bigint, score double")
    best = Window.partitionBy("point").orderBy(F.desc("score"), "first")
    return met.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1).select("point", "found", "score")
