"""Benchmark passages in documents, found with a Wu-Manber search over words.

A pattern is a window of consecutive words of a benchmark item. Patterns of one
length are searched together. The search looks at the last two words of the
window that it stands on: a pair that no pattern holds lets it skip as many
words as a pattern is long, less one; a pair inside patterns lets it move until
the pair would end one. Only where the pair does end patterns are those compared
with the text, word for word. A clean document of n words thus costs about n / 12
lookups for windows of 13 words.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from clientele.llm.batches import map_batches, raw_texts
from clientele.llm.words import words

WINDOW = 13
#: Bytes of benchmark text that are searched for at once; their index takes some 60 times as much memory.
PASS_BYTES = 4 << 20


class PatternSearch:
    """Search for word sequences of one length."""

    def __init__(self, patterns: list[tuple[bytes, ...]]) -> None:
        self.length = len(patterns[0])
        self.block = min(2, self.length)
        self.skip = self.length - self.block + 1
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.ending: dict[tuple[bytes, ...], dict[tuple[bytes, ...], None]] = {}
        for pattern in patterns:
            for end in range(self.block, self.length + 1):
                pair = pattern[end - self.block : end]
                self.shift[pair] = min(self.length - end, self.shift.get(pair, self.skip))
            self.ending.setdefault(pattern[-self.block :], {})[pattern] = None

    def __call__(self, text: list[bytes]) -> Iterator[tuple[int, tuple[bytes, ...]]]:
        """First word and pattern of each occurrence."""
        shift, skip, block, length = self.shift, self.skip, self.block, self.length
        end, n = length, len(text)
        while end <= n:
            pair = tuple(text[end - block : end])
            move = shift.get(pair, skip)
            if not move:
                window = tuple(text[end - length : end])
                if window in self.ending[pair]:
                    yield end - length, window
                move = 1
            end += move


class Benchmark:
    """The windows of benchmark items, ready for the search."""

    def __init__(self, items: list[tuple[str, bytes]], window: int = WINDOW) -> None:
        self.items: dict[tuple[bytes, ...], set[str]] = {}
        for item_id, text in items:
            found = words(text)
            for k in range(max(1, len(found) - window + 1) if found else 0):
                self.items.setdefault(tuple(found[k : k + window]), set()).add(item_id)
        lengths: dict[int, list[tuple[bytes, ...]]] = {}
        for pattern in self.items:
            lengths.setdefault(len(pattern), []).append(pattern)
        self.searches = [PatternSearch(patterns) for patterns in lengths.values()]

    def find(self, text: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Merged runs of words (first, end) that lie in occurrences, and the items these belong to."""
        spans, items = [], set()
        for search in self.searches:
            for start, pattern in search(text):
                spans.append((start, start + search.length))
                items |= self.items[pattern]
        return merged(spans), items


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans in order, with overlapping and touching ones joined."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _passes(benchmark: DataFrame, most: int) -> Iterator[list[tuple[str, bytes]]]:
    """The items in groups of at most ``most`` bytes, or one item."""
    group, size = [], 0
    rows = benchmark.where("text IS NOT NULL").selectExpr("coalesce(string(item_id), '') AS item_id", "text")
    for row in rows.toLocalIterator():
        text = row.text.encode()
        if group and size + len(text) > most:
            yield group
            group, size = [], 0
        group.append((row.item_id, text))
        size += len(text)
    yield group


def find_passages(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                  pass_bytes: int = PASS_BYTES, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Per document: ``row`` (its columns ``keep``), ``n_words``, ``spans`` (first word, end) and ``items`` found in it.

    ``benchmark`` has ``item_id`` and ``text``. An item shorter than ``window``
    words is one window; one without words is never found. Items without an id
    count as one item named by the empty string. Every document is returned, also
    one without words. Benchmark text travels to the workers in groups of at most
    ``pass_bytes``. Where there is more, documents go through one search after
    another, each adding to what the last found, so ids may repeat and nothing is joined.
    """
    spark = documents.sparkSession
    groups = [spark.sparkContext.broadcast(items) for items in _passes(benchmark, pass_bytes)]
    whole = list(dict.fromkeys([*keep, "text"]))
    found = documents.select(F.struct(*whole).alias("row"), F.lit(None).cast(_SPANS).alias("spans"), F.lit(None).cast("array<string>").alias("items"))
    for k, shared in enumerate(groups, 1):
        names = list(keep) if k == len(groups) else whole

        def start(shared=shared, names=names):
            known = Benchmark(shared.value, window)

            def work(batch):
                rows = pa.RecordBatch.from_struct_array(batch.column("row"))
                out = {"row": rows.select(names).to_struct_array(), "n_words": [], "spans": [], "items": []}
                before = zip(batch.column("spans").to_pylist(), batch.column("items").to_pylist())
                for text, (old_spans, old_items) in zip(raw_texts(rows), before):
                    own = words(text)
                    spans, ids = known.find(own)
                    if old_spans:
                        spans = merged(spans + [(x["first"], x["end"]) for x in old_spans])
                    out["n_words"].append(len(own))
                    out["spans"].append([{"first": a, "end": b} for a, b in spans])
                    out["items"].append(sorted(ids.union(old_items or ())))
                return out

            return work

        row = StructField("row", documents.select(*names).schema)
        rest = [StructField("n_words", LongType()), StructField("spans", _SPANS), StructField("items", ArrayType(StringType()))]
        found = map_batches(found.select("row", "spans", "items"), start, StructType([row, *rest]))
    return found


_SPANS = ArrayType(StructType([StructField("first", LongType()), StructField("end", LongType())]))
_HIT = "aggregate(spans, 0L, (n, x) -> n + x.end - x.first)"
#: At least one word in twenty lies in a passage.
_CONTAMINATED = f"{_HIT} > 0 AND 20 * {_HIT} >= n_words"


def contamination_report(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: words, words inside benchmark passages, the items found, and the verdict.

    A document is contaminated when at least one word in twenty lies in a passage.
    """
    return find_passages(documents, benchmark).select(
        "row.doc_id",
        "n_words",
        F.expr(_HIT).alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        F.expr(_CONTAMINATED).alias("contaminated"),
    )


def without_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that aren't contaminated, with all their columns."""
    return find_passages(documents, benchmark, keep=tuple(documents.columns)).where(f"NOT ({_CONTAMINATED})").select("row.*")
