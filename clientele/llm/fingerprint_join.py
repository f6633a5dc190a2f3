"""Join of fingerprints: for every document the number of others that are near to it.

1. Documents with the same fingerprint form a class and go on as one.
2. Classes are partitioned by the length of their signature sets. The ranges are so wide
   that two sets that are similar enough lie in the same range or in neighbouring ones, so
   each class goes into its own range and, as a guest, into the next.
3. Two similar sets share one of the few signatures with which each begins when signatures
   are ordered from rare to common. Only classes of a range that share such a key meet.
4. They are compared by the pruned Jaccard similarity, under the least key that they share,
   so every link is counted once. Keys with many classes are dealt out in pairs of blocks.

Keys of sets with at most ``SAMPLE`` signatures miss no link. Longer sets take their keys from
the signatures of a random share of all hashes, about ``SAMPLE`` of them, so a very long
text is not copied thousands of times; a link is then missed with a chance under one in a million.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientele.llm.batches import map_batches
from clientele.llm.fingerprints import likeness
from clientele.llm.tables import stored
from clientele.llm.words import mixed
from clientele.session import ship_code

SIMILARITY = 0.8
#: Signatures from which keys are taken, about; sets with no more are used whole.
SAMPLE = 128
#: How far the similarity of two samples may lie under that of the sets.
SLACK = 0.2
#: Counters for how common signatures are.
SLOTS = 1 << 20
#: Classes and signatures in a block of a key, about.
BLOCK_CLASSES = 512
BLOCK_SIGNATURES = 1 << 20


def length_ranges(similarity: float) -> np.ndarray:
    """First set length of each range; similar sets are at most one range apart."""
    starts = [1]
    while starts[-1] < 2**32:
        starts.append(int(starts[-1] / similarity) + 1)
    return np.array(starts)


def _read(fingerprint: bytes) -> np.ndarray:
    return np.frombuffer(fingerprint, ">u4").astype(np.uint32)


def _slot(signed: np.ndarray) -> np.ndarray:
    return (mixed(signed.astype(np.uint64)) % np.uint64(SLOTS)).astype(np.int64)


def keys_of(signed: np.ndarray, first: int, common: np.ndarray, similarity: float) -> np.ndarray:
    """Signatures of a set under which it is compared in the range that starts at length ``first``."""
    share = max(1, first // SAMPLE)
    if share > 1:
        signed = signed[mixed(signed.astype(np.uint64) + np.uint64(1)) % np.uint64(share) == 0]
        similarity -= SLACK
    order = np.lexsort((signed, common[_slot(signed)]))
    return signed[order[: len(signed) - int(np.ceil(similarity * len(signed) - 1e-9)) + 1]]


def _how_common(classes: DataFrame) -> np.ndarray:
    """Binary logarithm of the number of classes that hold a signature, by its slot.

    The table has ``SLOTS`` bytes whatever the corpus. Signatures that share a slot only seem
    more common than they are: any order of signatures gives the same links.
    """

    def start():
        def work(batch):
            slot, n = np.unique(np.concatenate([_slot(_read(f)) for f in batch.column("fingerprint").to_pylist()]), return_counts=True)
            return {"slot": slot, "n": n}

        return work

    counted = map_batches(classes.select("fingerprint"), start, "slot bigint, n bigint").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    common = np.zeros(SLOTS, np.uint8)
    common[np.array(counted.column("slot"), np.int64)] = np.log2(np.array(counted.column("n"), np.float64) + 1).astype(np.uint8)
    return common


def _keys(classes: DataFrame, similarity: float) -> DataFrame:
    """``node``, its set ``length``, ``guest``, ``range`` and ``key`` for every key of every class."""
    common, starts = _how_common(classes), length_ranges(similarity)

    def start():
        def work(batch):
            out = {name: [] for name in ("node", "length", "guest", "range", "key")}
            for node, fingerprint in zip(batch.column("node").to_pylist(), batch.column("fingerprint").to_pylist()):
                signed = _read(fingerprint)
                own = int(np.searchsorted(starts, len(signed), "right")) - 1
                for guest in (False, True):
                    keys = keys_of(signed, int(starts[own + guest]), common, similarity)
                    for name, value in (("node", node), ("length", len(signed)), ("guest", guest), ("range", own + guest)):
                        out[name].append(np.full(len(keys), value))
                    out["key"].append(keys.astype(np.int64))
            return {name: np.concatenate(parts) for name, parts in out.items()}

        return work

    return map_batches(classes.select("node", "fingerprint"), start, "node bigint, length bigint, guest boolean, range bigint, key bigint")


def compare_classes(table: pa.Table, similarity: float) -> pa.Table:
    """``node`` and ``links`` for the classes that meet under the keys of one task."""
    read = lru_cache(maxsize=2 * BLOCK_CLASSES)(_read)
    table = table.combine_chunks()
    node, length, guest, block, *place = (np.array(table.column(c)) for c in ("node", "length", "guest", "block", "y", "x", "key", "range"))
    fingerprints, keys = table.column("fingerprint"), table.column("keys").combine_chunks()
    key, held, ends = place[2], np.array(keys.flatten()), np.concatenate([[0], np.cumsum(keys.value_lengths())])
    order = np.lexsort((node, length, *place))
    new = np.any([np.diff(p[order]) != 0 for p in place], axis=0)
    edges = np.concatenate([[0], np.flatnonzero(new) + 1, [len(order)]])
    links = np.zeros(len(order), np.int64)
    for first, last in zip(edges[:-1].tolist(), edges[1:].tolist()):
        at = order[first:last]
        own, apart = ~guest[at], block[at]
        across = place[0][at[0]] != place[1][at[0]]
        reach = np.searchsorted(length[at], length[at] / similarity + 1e-9, "right")
        # Keys under the present one: two classes that share one of them meet there.
        lower = [{k for k in held[ends[i] : ends[i + 1]].tolist() if k < key[i]} for i in at.tolist()]
        for k in np.flatnonzero(reach > np.arange(1, len(at) + 1)).tolist():
            others = own[k + 1 : reach[k]] | own[k]
            if across:
                others &= apart[k + 1 : reach[k]] != apart[k]
            for o in (np.flatnonzero(others) + k + 1).tolist():
                if lower[k].isdisjoint(lower[o]):
                    one, two = (read(fingerprints[int(at[n])].as_py()) for n in (k, o))
                    if likeness(one, two, similarity - 1e-12) > 0:
                        links[at[k]] += 1
                        links[at[o]] += 1
    near = links > 0
    return pa.table({"node": pa.array(node[near], pa.int64()), "links": pa.array(links[near])})


def near_documents(signed: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The rows of ``signed``, which has ``doc_id`` and ``fingerprint``, with their class and the classes near to it.

    * ``class_id`` - least ``doc_id`` among the documents with the same fingerprint.
    * ``n_copies`` - documents in the class.
    * ``n_links``  - other classes with at least this ``similarity``.

    Repeated rows count as copies. A null fingerprint has null in all three columns. Columns of
    these names are replaced. An empty table gives an empty one. ``signed`` is read twice.
    """
    ship_code(signed.sparkSession)
    signed = signed.drop("class_id", "n_copies", "n_links")
    # Packed signatures take half the space of their text.
    packed = F.unhex("fingerprint").alias("fingerprint")
    classes = signed.where("fingerprint IS NOT NULL").groupBy(F.md5("fingerprint").alias("digest"), packed).agg(
        F.min("doc_id").alias("class_id"), F.count(F.lit(1)).alias("n_copies")
    )
    classes = stored(classes.withColumn("node", F.monotonically_increasing_id()), "fingerprint-classes")
    keys = stored(_keys(classes, similarity), "fingerprint-keys")
    shared = keys.groupBy("range", "key").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(~F.col("guest")).alias("own"), F.sum("length").alias("total")
    ).where("n > 1 AND own > 0")
    blocks = F.ceil(F.greatest(F.col("n") / BLOCK_CLASSES, F.col("total") / BLOCK_SIGNATURES)).cast("int")
    met = keys.join(shared.select("range", "key", blocks.alias("blocks")), ["range", "key"])
    met = met.groupBy("node", "length", "guest", "range").agg(F.collect_list(F.struct("key", "blocks")).alias("met"))
    met = met.join(classes.select("node", "fingerprint"), "node").withColumn("keys", F.col("met.key"))
    met = met.select("*", F.explode("met").alias("one")).select("*", "one.*").drop("met", "one")
    met = met.withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    met = met.withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)"))).withColumns({"x": F.least("block", "other"), "y": F.greatest("block", "other")})
    # Keys with few classes share a task; a pair of blocks of a common key is a task of its own.
    tasks = max(1, keys.count() // (4 * BLOCK_CLASSES))
    place = F.xxhash64("range", "key", "x", "y")
    task = F.when(F.col("blocks") > 1, place).otherwise(F.pmod(place, F.lit(tasks)))
    # A fixed number of partitions: few bytes can be much work here.
    met = met.withColumn("task", task).drop("other", "blocks").repartition(int(signed.sparkSession.conf.get("spark.sql.shuffle.partitions")), "task")
    compared = met.groupBy("task").applyInArrow(
        lambda table: compare_classes(table, similarity), "node bigint, links bigint"
    )
    links = compared.groupBy("node").agg(F.sum("links").alias("n_links"))
    found = classes.join(links, "node", "left").select(
        F.col("digest").alias("_digest"), "class_id", "n_copies", F.coalesce("n_links", F.lit(0)).alias("n_links")
    )
    return signed.join(found, F.md5("fingerprint") == F.col("_digest"), "left").drop("_digest")
