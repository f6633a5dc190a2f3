"""How far the vocabularies of a corpus' sources lie apart.

Each language keeps the terms that enough of its documents hold. A source gives every kept
term a share p of its words, in billionths and never 0, and two sources differ by the sum
of (p - q)^2 / (p + q) over the terms. All arithmetic is on whole numbers.

Most sources hold most terms equally often: not at all, once, twice. So a column of shares
is kept as runs. The vocabulary is dealt into segments, and within a segment terms are
put in an order that brings equal shares together. Two columns are compared run by run:
between two neighbouring run ends of either, both are constant, and the difference there
counts as often as the stretch is long. Terms that no source of a comparison holds form
one more run. A task holds one segment of a bounded number of sources.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clientele.llm.batches import map_batches, raw_texts
from clientele.llm.tables import stored

#: Documents of a language that must hold a term.
LEAST_DOCUMENTS = 10
#: Terms reported for each source.
TOP_TERMS = 10
#: Terms in a segment of the vocabulary, and sources in a block of them, on average.
SEGMENT_TERMS, BLOCK_SOURCES = 4096, 48
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def terms(text: bytes) -> list[bytes]:
    """Runs of letters A to Z, lower-cased, and characters outside ASCII."""
    return text.translate(_LETTERS).split()


def term_counts(documents: DataFrame) -> DataFrame:
    """Per ``lang``, ``source`` and ``term``: occurrences ``n`` and documents ``docs``. The term '' stands for the source itself."""

    def start():
        def count(batch: pa.RecordBatch) -> dict:
            held: dict[tuple, tuple[Counter, Counter]] = {}
            for lang, source, text in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), raw_texts(batch)):
                n, docs = held.setdefault((lang, source), (Counter({b"": 0}), Counter()))
                found = terms(text)
                n.update(found)
                docs.update(set(found))
            rows = [(*key, term, k, docs[term]) for key, (n, docs) in held.items() for term, k in n.items()]
            return dict(zip(("lang", "source", "term", "n", "docs"), zip(*rows)))

        return count

    named = documents.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")], "text")
    found = map_batches(named, start, "lang string, source string, term string, n bigint, docs bigint")
    return found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _share(n: str, words: str) -> Column:
    """A term's share of the words, in billionths; decimals hold the product at any count."""
    return F.expr(f"1 + 1000000000BD * CAST({n} + 2 AS DECIMAL(20)) div greatest({words} + 2 * vocabulary, 1)")


def _difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def runs(column: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run-length code of a column: where its runs end, and their values."""
    ends = np.append(np.flatnonzero(column[1:] != column[:-1]) + 1, len(column)) if len(column) else np.empty(0, np.int64)
    return ends, column[ends - 1]


def run_difference(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> int:
    """Sum of the differences of two columns, from their runs."""
    ends = np.union1d(a[0], b[0])
    p, q = (values[np.searchsorted(stops, ends)] for stops, values in (a, b))
    return int((_difference(p, q) * np.diff(ends, prepend=0)).sum())


def _compared(held: pa.Table) -> pa.Table:
    """All pairs of sources that meet in one tile, over the terms of one segment.

    Rows without a term name the sources, with the share of a term that they don't hold.
    """
    named = held.filter(pc.is_null(held["term"])).sort_by("source")
    sources, blocks = named["source"].to_pylist(), named["block"].to_numpy()
    low, high = named["low"][0].as_py(), named["high"][0].as_py()
    counted = held.filter(pc.is_valid(held["term"]))
    term = counted["term"].combine_chunks().dictionary_encode()
    n_terms = len(term.dictionary)
    unseen = named["p"].to_numpy()
    shares = np.tile(unseen, (n_terms, 1))
    place = pc.index_in(counted["source"], value_set=named["source"].combine_chunks())
    shares[term.indices.to_numpy(), place.to_numpy()] = counted["p"].to_numpy()
    if n_terms:
        shares = shares[np.lexsort(shares.T)]
    columns = [runs(x) for x in np.ascontiguousarray(shares.T)]
    rows = [
        (sources[i], sources[j], run_difference(columns[i], columns[j]), n_terms, int(_difference(unseen[i], unseen[j])))
        for i in range(len(sources)) for j in range(i + 1, len(sources))
        if low == high or blocks[i] != blocks[j]
    ]
    found = dict(zip(("a", "b", "value", "n_terms", "unseen"), zip(*rows))) if rows else {x: [] for x in ("a", "b", "value", "n_terms", "unseen")}
    kinds = pa.schema([("lang", pa.string()), ("a", pa.string()), ("b", pa.string()), *((x, pa.int64()) for x in ("value", "n_terms", "unseen", "vocabulary"))])
    fixed = {x: [named[x][0].as_py()] * len(rows) for x in ("lang", "vocabulary")}
    return pa.table(found | fixed, kinds)


def source_divergence(documents: DataFrame) -> DataFrame:
    """Per source of each language: its distance from every other source, and the terms that mark it.

    Columns are ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. Part
    ``pair`` has each other source of the language; part ``term`` the terms that stand out
    most against the whole language, ten at most. Ranks count from the greatest value;
    ties go by the item. Null languages, sources and texts are empty ones, repeated rows
    count as often as they occur, and sources without terms are compared too.
    """
    across = Window.partitionBy("lang", "term")
    held = term_counts(documents).select(
        "lang", "source", "term", "n", F.sum("n").over(across).alias("lang_n"), F.sum("docs").over(across).alias("lang_docs")
    )
    held = stored(held.where((F.col("lang_docs") >= LEAST_DOCUMENTS) | (F.col("term") == "")), "source-terms")
    vocabulary = held.groupBy("lang", "term").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("held_by"))
    langs = vocabulary.groupBy("lang").agg(
        F.sum("n").alias("lang_words"), F.count_if(F.col("term") != "").alias("vocabulary"),
        F.max(F.when(F.col("term") == "", F.col("held_by"))).alias("n_sources"),
    )
    groups = held.groupBy("lang", "source").agg(F.sum("n").alias("words")).join(langs, "lang")
    groups = groups.withColumns({
        "blocks": F.expr(f"int(ceil(n_sources / {BLOCK_SOURCES}))"),
        "segments": F.expr(f"int(greatest(ceil(vocabulary / {SEGMENT_TERMS}), 1))"),
    }).withColumn("block", F.expr("int(pmod(xxhash64(source), blocks))"))
    shares = held.where("term != ''").join(groups, ["lang", "source"]).withColumns({"p": _share("n", "words"), "q": _share("lang_n", "lang_words")})
    return _pairs(groups, shares).unionByName(_terms(shares))


def _terms(shares: DataFrame) -> DataFrame:
    value = F.expr("(p - q) * (p - q) div (p + q)")
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    marked = shares.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), value.alias("value"))
    return marked.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= TOP_TERMS)


def _pairs(groups: DataFrame, shares: DataFrame) -> DataFrame:
    columns = ["lang", "source", "block", "blocks", "vocabulary", "segment", "term", "p"]
    named = groups.withColumns({
        "segment": F.explode(F.expr("sequence(0, segments - 1)")), "term": F.lit(None).cast("string"), "p": _share("0", "words")
    })
    segment = F.expr("int(pmod(xxhash64(term), segments))")
    rows = named.select(columns).unionByName(shares.withColumn("segment", segment).select(columns))
    # Each block of sources meets every other block, and itself, in one tile.
    tiles = rows.withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)"))).withColumns(
        {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
    ).drop("other", "blocks")
    compared = tiles.groupBy("lang", "segment", "low", "high").applyInArrow(
        _compared, "lang string, a string, b string, value bigint, n_terms bigint, unseen bigint, vocabulary bigint"
    )
    rest = (F.first("vocabulary") - F.sum("n_terms")) * F.first("unseen")
    summed = compared.groupBy("lang", "a", "b").agg((F.sum("value") + rest).alias("value"))
    both = F.explode(F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")), F.struct(F.col("b").alias("source"), F.col("a").alias("item"))))
    ranks = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return summed.select("lang", "value", both.alias("of")).select(
        "lang", "of.source", F.lit("pair").alias("part"), "of.item", "value"
    ).withColumn("rank", F.row_number().over(ranks))
