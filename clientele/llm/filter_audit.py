"""What every filter of a chain removes, in every order in which the chain could run.

The sets of filters that have run already form a lattice: each filter leads from the
set without it to the set with it. What a filter removes depends on that set alone, not
on the order within it, so all orders of n filters share n 2^(n-1) edges. Counting paths
forwards gives the orders that reach a set, backwards those that leave it; their product
is the number of orders that run over an edge. The removals, weighted by it, add up to a
filter's Shapley value, and each order reads its steps from the same edges.

Documents are first counted by the set of filters that they fail, so the lattice works on
at most 2^n rows for each part of the corpus, however many documents there are.
"""

from __future__ import annotations

import hashlib
import itertools

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientele.llm.batches import map_batches, raw_texts
from clientele.llm.tables import stored

#: Filters on texts by letter; a document fails where the condition holds.
TEXT_FILTERS = {
    "A": "under 200 words",
    "B": "fewer distinct words than half of all",
    "C": "more than 2% capital letters A to Z",
    "D": "a character of # $ % & * |",
    "E": "the same text as a document with a smaller id",
}
_CAPITALS = bytes(range(65, 91))
_MARKS = b"#$%&*|"
_TRAILS = bytes(range(0x80, 0xC0))


def failed_text_filters(text: bytes) -> int:
    """The filters A to D that a text fails, A being the lowest bit. Words are split at ASCII blanks."""
    words = text.split()
    n_chars = len(text.translate(None, _TRAILS))
    capitals = len(text) - len(text.translate(None, _CAPITALS))
    marked = len(text.translate(None, _MARKS)) < len(text)
    tests = (len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * capitals > 2 * n_chars, marked)
    return sum(failed << k for k, failed in enumerate(tests))


def text_failures(documents: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, ``source`` (null: empty) and ``fails``, a set of ``TEXT_FILTERS`` as bits.

    A null text is an empty one. A text repeats if a smaller id has it anywhere in the
    table; rows with the same id don't repeat each other, nor do rows without an id.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()

    def start():
        def measure(batch: pa.RecordBatch) -> dict:
            found = raw_texts(batch)
            return {
                "doc_id": batch.column("doc_id"),
                "source": batch.column("source"),
                "digest": [hashlib.blake2b(x, digest_size=16).digest() for x in found],
                "fails": [failed_text_filters(x) for x in found],
            }

        return measure

    rows = documents.select("doc_id", F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"), "text")
    measured = stored(map_batches(rows, start, f"doc_id {kind}, source string, digest binary, fails int"), "text-failures")
    # Joined by digest and id: copies of one text spread over the tasks.
    first = measured.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    repeats = F.col("doc_id").isNotNull() & F.col("first").isNull()
    fails = F.col("fails") + F.when(repeats, 1 << 4).otherwise(0)
    return measured.join(first, ["digest", "doc_id"], "left").select("doc_id", "source", fails.alias("fails"))


def lattice_edges(n: int) -> list[tuple[int, int, int]]:
    """(filters that ran before, the next filter's bit, orders that run over this edge) for ``n`` filters."""
    full = (1 << n) - 1
    steps = [(state, 1 << k) for state in range(full + 1) for k in range(n) if not state >> k & 1]
    reaching, leaving = [1] + [0] * full, [0] * full + [1]
    for state, bit in steps:
        reaching[state | bit] += reaching[state]
    for state, bit in reversed(steps):
        leaving[state] += leaving[state | bit]
    return [(state, bit, reaching[state] * leaving[state | bit]) for state, bit in steps]


def filter_orders(names: str) -> list[tuple[str, int, int, int]]:
    """(order, step from 1, filters that ran before, this filter's bit) for every order of the filters."""
    rows = []
    for order in itertools.permutations(names):
        state = 0
        for step, name in enumerate(order, 1):
            bit = 1 << names.index(name)
            rows.append(("".join(order), step, state, bit))
            state |= bit
    return rows


def audit_filters(failures: DataFrame, names: str, part: str = "source", lost: dict[str, Column] | None = None) -> DataFrame:
    """One row for each value of ``part``, order of the filters and step in it.

    ``failures`` has one row per document with ``fails``, a set of filters as bits in the
    order of ``names`` (one letter each). Counts are of documents of the part: ``kept``
    after the step, ``removed`` by it, ``redundant`` (failing its filter, but removed
    before), ``unique_fails`` (failing its filter only), one ``<name>_lost`` for each
    condition of ``lost`` (removed and fulfilling it), and ``shapley`` (removed by the
    filter, summed over all orders). A part without documents has no rows.
    """
    lost = lost or {}
    counted = failures.groupBy(F.col(part).alias("part"), "fails").agg(
        F.count(F.lit(1)).alias("n"), *[F.count_if(test).alias(f"n_{name}") for name, test in lost.items()]
    )
    edges = F.array(*[
        F.struct(F.lit(state).alias("state"), F.lit(bit).alias("bit"), F.lit(orders).alias("orders"))
        for state, bit, orders in lattice_edges(len(names))
    ])
    at = counted.withColumn("edge", F.explode(edges)).select("*", "edge.*")
    before, fails = F.col("fails").bitwiseAND(F.col("state")) != 0, F.col("fails").bitwiseAND(F.col("bit")) != 0

    def total(test: Column, n: str = "n") -> Column:
        return F.sum(F.when(test, F.col(n)).otherwise(0))

    removals = at.groupBy("part", "state", "bit", "orders").agg(
        total(~before & ~fails).alias("kept"),
        total(~before & fails).alias("removed"),
        total(before & fails).alias("redundant"),
        total(F.col("fails") == F.col("bit")).alias("unique_fails"),
        *[total(~before & fails, f"n_{name}").alias(f"{name}_lost") for name in lost],
    )
    shapley = removals.groupBy("part", "bit").agg(F.sum(F.col("orders") * F.col("removed")).alias("shapley"))
    steps = failures.sparkSession.createDataFrame(filter_orders(names), "filter_order string, step int, state int, bit int")
    return removals.join(shapley, ["part", "bit"]).join(F.broadcast(steps), ["state", "bit"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", *[f"{name}_lost" for name in lost], "shapley"
    )


def text_filter_audit(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The audit of ``TEXT_FILTERS`` by source, with the good and the toxic documents that each step loses.

    ``labels`` has ``doc_id``, ``quality`` and ``toxic``, each 1, 0 or null. If a document
    has several labels, one that says 1 is enough.
    """
    marks = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    marked = text_failures(documents).join(marks, "doc_id", "left")
    return audit_filters(marked, "".join(TEXT_FILTERS), "source", {"good": F.col("good"), "toxic": F.col("toxic")})
