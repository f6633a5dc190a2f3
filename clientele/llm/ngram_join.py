"""Near-duplicate join: all pairs of texts whose word n-gram sets have a high Jaccard similarity.

1. Each text gets a MinHash signature, cut into bands. Texts with the same set of
   n-grams form a class and go on as one.
2. Classes that share a band hash are candidates. They are tied to the first class
   of their band, never to each other, and ties are followed to candidate groups.
3. Inside a group the full n-gram sets are compared. A large group is dealt out in
   blocks, and each pair of blocks is a task of bounded size that returns counts and
   a spanning forest, not pairs. So a group of thousands of near copies is spread
   over the cluster and its output grows with its members.

Bands and rows follow from the similarity and the recall asked for.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientele.llm.batches import map_batches, raw_texts
from clientele.llm.tables import stored
from clientele.llm.words import ngrams, word_hashes
from clientele.session import ship_code

NGRAM = 5
SIMILARITY = 0.8
#: Share of the pairs at exactly SIMILARITY that share a band.
RECALL = 0.999
#: Hashes in a signature, at most.
SIGNATURE = 220
#: N-grams and classes in a block, about.
BLOCK_NGRAMS = 400_000
BLOCK_CLASSES = 256


def bands_and_rows(similarity: float, recall: float, signature: int = SIGNATURE) -> tuple[int, int]:
    """The most rows a band can have, and the fewest bands, for ``recall`` within ``signature`` hashes."""
    best = None
    for rows in range(1, signature + 1):
        hit = similarity**rows
        bands = math.ceil(math.log(1 - recall) / math.log1p(-hit)) if hit < 1 else 1
        if bands * rows <= signature:
            best = bands, rows
    if best is None:
        raise ValueError("no number of bands reaches this recall within the signature")
    return best


class BandHashes:
    """Band hashes of a set of n-gram hashes."""

    def __init__(self, bands: int, rows: int) -> None:
        draw = np.random.default_rng(7)
        self.shape = bands, rows
        self.mask = draw.integers(0, 2**32, bands * rows, np.uint32)
        self.factor = draw.integers(0, 2**31, bands * rows, np.uint32) * np.uint32(2) + np.uint32(1)

    def __call__(self, grams: np.ndarray) -> np.ndarray:
        low = (grams >> np.uint64(32)).astype(np.uint32)[:, None]
        least = np.full(len(self.mask), 2**32 - 1, np.uint32)
        for k in range(0, len(low), 128):  # parts that stay in the processor's cache
            np.minimum(least, ((low[k : k + 128] ^ self.mask) * self.factor).min(axis=0), out=least)
        table = least.astype(np.uint64).reshape(self.shape)
        out = np.arange(self.shape[0], dtype=np.uint64)
        for k in range(self.shape[1]):
            out = (out ^ table[:, k]) * np.uint64(0x9E3779B97F4A7C15)
            out ^= out >> np.uint64(29)
        return out.view(np.int64)


def gram_set(text: bytes, n: int) -> np.ndarray:
    """Sorted distinct n-gram hashes of a text."""
    return np.unique(ngrams(word_hashes(text), n))


def digest_of(grams: bytes) -> bytes:
    """128-bit digest of a packed n-gram set."""
    return xxhash.xxh3_128_digest(grams)


def _signatures(documents: DataFrame, n: int, bands: int, rows: int) -> DataFrame:
    """``doc_id``, digest of the n-gram set, its size and its band hashes."""

    def start():
        band_hashes = BandHashes(bands, rows)

        def work(batch):
            sets = [gram_set(t, n) for t in raw_texts(batch)]
            return {
                "doc_id": batch.column("doc_id"),
                "digest": [digest_of(s.tobytes()) for s in sets],
                "n_grams": [len(s) for s in sets],
                "bands": [band_hashes(s) if len(s) else [] for s in sets],
            }

        return work

    kind = documents.schema["doc_id"].dataType.simpleString()
    return map_batches(documents.select("doc_id", "text"), start,
                       f"doc_id {kind}, digest binary, n_grams bigint, bands array<bigint>")


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` for all nodes of the undirected ``edges`` (``a``, ``b``, both long).

    Each round points every node to its least neighbour, merges the nodes that point
    to the same one and keeps the edges that still join different nodes. Edges that
    tie members to the first of their bucket, as here, are gone after a few rounds.
    """
    links = edges.where("a <> b")
    links = stored(links.union(links.select("b", "a")).distinct(), "links")
    labels = None
    while not links.isEmpty():
        parents = stored(links.groupBy("a").agg(F.min("b").alias("p")).select(F.col("a").alias("node"), F.least("a", "p").alias("root")), "parents")
        if labels is None:
            labels = parents
        else:
            moved = parents.select(F.col("node").alias("root"), F.col("root").alias("next"))
            labels = stored(labels.join(moved, "root", "left").select("node", F.coalesce("next", "root").alias("root")), "labels")
        one = parents.select(F.col("node").alias("a"), F.col("root").alias("ra"))
        two = parents.select(F.col("node").alias("b"), F.col("root").alias("rb"))
        links = links.join(one, "a").join(two, "b").where("ra <> rb").select(F.col("ra").alias("a"), F.col("rb").alias("b"))
        links = stored(links.distinct(), "links")
    return labels if labels is not None else edges.selectExpr("a AS node", "b AS root").limit(0)


def compare_block(table: pa.Table, similarity: float) -> pa.Table:
    """Links among the classes of one block, or between two blocks.

    Per class: the number of others it is similar to, and the classes that a
    spanning forest of these links ties it to.
    """
    _, rows = np.unique(np.array(table.column("node")), return_index=True)  # a repeated row counts once
    table = table.take(rows)
    node = np.array(table.column("node"))
    chunk = np.array(table.column("chunk"))
    left, right = chunk == table.column("x")[0].as_py(), chunk == table.column("y")[0].as_py()
    sets = [np.frombuffer(x, np.uint64) for x in table.column("grams").to_pylist()]
    size = np.array([len(s) for s in sets])
    starts = np.concatenate([[0], np.cumsum(size)[:-1]])
    universe, code = np.unique(np.concatenate(sets), return_inverse=True)
    links, group, ties = np.zeros(len(sets), np.int64), np.arange(len(sets)), [[] for _ in sets]
    within = bool((left & right).all())
    present = np.zeros(len(universe), np.int64)
    for k in np.flatnonzero(left):
        own = code[starts[k] : starts[k] + size[k]]
        present[own] = 1
        shared = np.add.reduceat(present[code], starts)
        present[own] = 0
        near = right & (shared >= similarity * (size + size[k] - shared) - 1e-9)
        near[: k + 1 if within else 0] = False
        found = np.flatnonzero(near)
        links[k] += len(found)
        links[found] += 1
        roots, first = np.unique(group[found], return_index=True)
        if fresh := [int(found[f]) for r, f in zip(roots, first) if r != group[k]]:
            ties[k] += [int(node[f]) for f in fresh]
            group[np.isin(group, roots)] = group[k]
    return pa.table({"node": pa.array(node, pa.int64()), "links": pa.array(links), "ties": pa.array(ties, pa.list_(pa.int64()))})


def similar_documents(documents: DataFrame, similarity: float = SIMILARITY, n: int = NGRAM, recall: float = RECALL) -> DataFrame:
    """Per document: its class of equal texts, links to other texts, and its group.

    * ``class_id``  - least ``doc_id`` among the documents with the same n-gram set.
    * ``n_copies``  - documents in the class.
    * ``n_links``   - other classes whose n-gram sets have at least this Jaccard ``similarity``.
    * ``group_id``  - least ``doc_id`` among all that links lead to, directly or through others.

    A text of fewer than ``n`` words is one n-gram; texts without words, also null
    ones, are one class without links. Every row of the input gives one row.
    """
    bands, rows = bands_and_rows(similarity, recall)
    signed = stored(_signatures(documents, n, bands, rows), "signatures")
    # Band hashes are equal within a class, so any will do.
    classes = signed.groupBy("digest").agg(
        F.min("doc_id").alias("class_id"), F.count(F.lit(1)).alias("n_copies"), F.max("n_grams").alias("n_grams"), F.first("bands").alias("bands")
    )
    classes = stored(classes.withColumn("node", F.monotonically_increasing_id()), "classes")
    banded = classes.select("node", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("node").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    candidates = components(banded.join(shared, "band").select(F.col("node").alias("a"), F.col("first").alias("b")))
    compared = stored(_compare(documents, classes.drop("bands"), candidates, similarity, n), "compared")
    links = compared.groupBy("node").agg(F.sum("links").alias("n_links"))
    ties = components(compared.select(F.col("node").alias("a"), F.explode("ties").alias("b")))
    labelled = (
        classes.join(links, "node", "left").join(ties, "node", "left")
        .select("digest", "class_id", "n_copies", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("root", "node").alias("root"))
    )
    first = labelled.groupBy("root").agg(F.min("class_id").alias("group_id"))
    return signed.select("doc_id", "digest").join(labelled.join(first, "root"), "digest").select(
        "doc_id", "class_id", "n_copies", "n_links", "group_id"
    )


def _compare(documents: DataFrame, classes: DataFrame, grouped: DataFrame, similarity: float, n: int) -> DataFrame:
    """Verified links of the candidate groups, by class and pair of blocks."""
    ship_code(documents.sparkSession)
    members = grouped.join(classes, "node")
    blocks = members.groupBy("root").agg(
        F.ceil(F.greatest(F.sum("n_grams") / BLOCK_NGRAMS, F.count(F.lit(1)) / BLOCK_CLASSES)).cast("int").alias("n_chunks")
    )
    members = members.join(blocks, "root").select(
        F.col("class_id").alias("doc_id"), "digest", "node", "root", "n_chunks", F.pmod(F.xxhash64("node"), "n_chunks").cast("int").alias("chunk")
    )

    def start():
        keep = ("node", "root", "n_chunks", "chunk")

        def work(batch):
            grams = [gram_set(t, n).tobytes() for t in raw_texts(batch)]
            same = [digest_of(g) == d for g, d in zip(grams, batch.column("digest").to_pylist())]
            return {k: batch.column(k) for k in keep} | {"grams": grams, "same": same}

        return work

    # Where an id is repeated with another text, only the text of the class counts.
    texts = documents.select("doc_id", "text").join(members, "doc_id")
    sets = map_batches(texts, start, "node bigint, root bigint, n_chunks int, chunk int, grams binary, same boolean").where("same")
    dealt = sets.withColumn("other", F.explode(F.expr("sequence(0, n_chunks - 1)"))).select(
        "node", "root", "chunk", "grams", F.least("chunk", "other").alias("x"), F.greatest("chunk", "other").alias("y")
    )
    return dealt.groupBy("root", "x", "y").applyInArrow(
        lambda table: compare_block(table, similarity), "node bigint, links bigint, ties array<bigint>"
    )


def one_of_each_group(documents: DataFrame, **options) -> DataFrame:
    """``documents`` without near duplicates: of each group the document with the least id stays.

    Texts without words count as equal, so one of them stays. Rows without an id stay.
    """
    found = similar_documents(documents, **options)
    extra = found.where("doc_id <> group_id").select("doc_id").distinct()
    return documents.join(extra, "doc_id", "left_anti")
