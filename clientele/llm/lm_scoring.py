"""Cross-entropy difference between a target and a background n-gram model.

Both models are bigram models with the same vocabulary, order and smoothing. The
vocabulary is every word of every document. Words and pairs of neighbours are counted
by their whole hash, so what is gathered grows with the corpus and no two of them share
a count.

    p(w | v) = (n(v w) + m p(w)) / (n(v) + m),   p(w) = (n(w) + a) / (N + a words)

The pseudo-counts m and a of the target model are scaled by its share of all words.
Text that is as usual in the target as elsewhere then has the same loss under both
models, however small the target is. A document's own counts are taken out of the
models before it is scored, so it isn't favoured for having been counted.

Documents are dealt into blocks. A block sends each of its distinct n-grams once, to the
range of hashes that it falls in; there the blocks' counts are added up, and each block
gets the sums back in the order in which it asked. So an n-gram that every document
holds costs one count for each block, and no machine holds the whole model. Blocks are
small, as the memory of a task is many times its text; a longer text is a block by itself.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientele.llm.batches import raw_texts
from clientele.llm.words import mixed, word_hashes
from clientele.session import ship_code

#: Pseudo-counts, for a model over all documents, of a word's context and of each word.
CONTEXT_WEIGHT, WORD_WEIGHT = 8.0, 0.5
#: Text in a block of documents, and text whose n-grams a range of hashes holds on average.
BLOCK_BYTES = 4 << 20
_WORD = np.uint64(1)


def grams(text: bytes) -> np.ndarray:
    """Hashes of a text's words and then of its pairs of neighbours; the last bit is set for words."""
    found = word_hashes(text)
    return np.concatenate([found | _WORD, mixed(mixed(found[:-1]) + found[1:]) & ~_WORD])


def _distinct(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct n-grams of some texts in order, the place there of every n-gram, and how many each text has."""
    own = [grams(text) for text in texts]
    known, at = np.unique(np.concatenate([np.empty(0, np.uint64), *own]), return_inverse=True)
    return known, at, np.array([len(x) for x in own], np.int64)


def _packed(values: np.ndarray) -> bytes:
    """64-bit values, all first bytes before all second ones: equal bytes lie together and compress."""
    return values.view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(column: pa.ChunkedArray, kind: type) -> list[np.ndarray]:
    return [np.frombuffer(x, np.uint8).reshape(8, -1).T.copy().view(kind)[:, 0] for x in column.to_pylist()]


def _block(doc_id: Column, other: Column, blocks: int) -> Column:
    """The block of a document; ids that are null are dealt by ``other``."""
    return F.pmod(F.when(doc_id.isNull(), F.xxhash64(other)).otherwise(F.xxhash64(doc_id)), F.lit(blocks)).cast("int")


def _counts(documents: DataFrame, target: DataFrame, ranges: int) -> DataFrame:
    """Per range of hashes and block: counts over all documents of the block's n-grams, in their order.

    ``n_all`` and ``n_target`` are packed. The number of words in all documents and in
    the target and of distinct words, for the range, are in one of its rows.
    """

    def ask(documents: pa.Table, target: pa.Table) -> pa.Table:
        rows: dict[str, list] = {"range": [], "block": [], "hashes": [], "n_all": [], "n_target": []}
        if documents.num_rows:
            known, at, lengths = _distinct(raw_texts(documents))
            inside = np.zeros(documents.num_rows)
            if target.num_rows:
                inside[:] = pc.is_in(documents["doc_id"], value_set=target["doc_id"].combine_chunks(), skip_nulls=True).to_numpy()
            n_all = np.bincount(at, minlength=len(known)).astype(np.int64)
            n_target = np.bincount(at, np.repeat(inside, lengths), len(known)).astype(np.int64)
            part = ((known >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)
            found, starts = np.unique(part, return_index=True)
            for k, start, end in zip(found.tolist(), starts, [*starts[1:], len(known)]):
                one = slice(start, end)
                values = (k, documents["block"][0].as_py(), _packed(known[one]), _packed(n_all[one]), _packed(n_target[one]))
                for name, value in zip(rows, values):
                    rows[name].append(value)
        return pa.table(rows, pa.schema([("range", pa.int32()), ("block", pa.int32()), *((x, pa.binary()) for x in ("hashes", "n_all", "n_target"))]))

    def add(asked: pa.Table) -> pa.Table:
        hashes = _unpacked(asked["hashes"], np.uint64)
        known, at = np.unique(np.concatenate(hashes), return_inverse=True)
        ends = np.cumsum([len(x) for x in hashes])[:-1]
        sums = {x: np.bincount(at, np.concatenate(_unpacked(asked[x], np.int64))).astype(np.int64) for x in ("n_all", "n_target")}
        word = (known & _WORD).astype(bool)
        once = {"words": sums["n_all"][word].sum(), "target_words": sums["n_target"][word].sum(), "vocabulary": word.sum()}
        return pa.table(
            {"range": asked["range"], "block": asked["block"]}
            | {x: pa.array([_packed(part) for part in np.split(n[at], ends)], pa.binary()) for x, n in sums.items()}
            | {x: pa.array([int(n)] + [0] * (asked.num_rows - 1), pa.int64()) for x, n in once.items()}
        )

    asked = documents.groupBy("block").cogroup(target.groupBy("block")).applyInArrow(
        ask, "range int, block int, hashes binary, n_all binary, n_target binary"
    )
    return asked.groupBy("range").applyInArrow(
        add, "range int, block int, n_all binary, n_target binary, words bigint, target_words bigint, vocabulary bigint"
    )


class Models:
    """Losses under both models from counts (2, n-grams), the words of both and the size of the vocabulary."""

    def __init__(self, counts: np.ndarray, words: tuple[int, int], vocabulary: int) -> None:
        self.counts, self.words, self.vocabulary = counts, words, vocabulary

    def losses(self, word: np.ndarray, pair: np.ndarray) -> np.ndarray:
        """Mean loss per word, in nats; words must not be empty.

        Under the background model, and under the target model for a document outside the
        target and for one inside it, whose own counts are taken out.
        """
        _, at, own_words = np.unique(word, return_inverse=True, return_counts=True)
        _, pair_at, own_pairs = np.unique(pair, return_inverse=True, return_counts=True)
        own_words, own_pairs = own_words[at], own_pairs[pair_at]
        out = np.empty(3)
        for case, (k, own) in enumerate(((1, 1), (0, 0), (0, 1))):
            total = max(self.words[k] - own * len(word), 0.0)
            share = max(total, 1.0) / max(self.words[1] - len(word), 1.0)
            m, a = CONTEXT_WEIGHT * share, WORD_WEIGHT * share
            n = np.maximum(self.counts[k, word] - own * own_words, 0)
            p = (n + a) / (total + a * self.vocabulary)
            after = (np.maximum(self.counts[k, pair] - own * own_pairs, 0) + m * p[1:]) / (n[:-1] + m)
            out[case] = -(np.log(p[0]) + np.log(after).sum()) / len(word)
        return out


def cross_entropy_difference(documents: DataFrame, target: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, ``n_words``, ``target_loss``, ``background_loss`` and their ``difference``.

    ``documents`` has ``doc_id`` and ``text``; ``target`` names the target set by
    ``doc_id``. Losses are nats per word. A negative difference means that the text is
    more usual in the target. A text without words, also a null one, has losses and a
    difference of 0.
    """
    spark = documents.sparkSession
    ship_code(spark)
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // BLOCK_BYTES))
    kind = documents.schema["doc_id"].dataType
    marked = target.select(F.col("doc_id").cast(kind)).where("doc_id IS NOT NULL").distinct()
    dealt = documents.select("doc_id", "text", _block(F.col("doc_id"), F.col("text"), blocks).alias("block"))
    counts = _counts(dealt, marked.withColumn("block", _block(F.col("doc_id"), F.col("doc_id"), blocks)), blocks)
    totals = counts.agg(*[F.sum(x).alias(x) for x in ("words", "target_words", "vocabulary")])
    answers = counts.select("range", "block", "n_all", "n_target").crossJoin(F.broadcast(totals))

    def score(documents: pa.Table, answers: pa.Table) -> pa.Table:
        out = np.zeros((documents.num_rows, 3))
        n_words = np.zeros(documents.num_rows, np.int64)
        if answers.num_rows:
            _, at, lengths = _distinct(raw_texts(documents))
            n_words = (lengths + 1) // 2
            answers = answers.sort_by("range")
            first = answers.slice(0, 1).to_pylist()[0]
            counted = np.stack([np.concatenate(_unpacked(answers[x], np.int64)) for x in ("n_target", "n_all")])
            models = Models(counted, (first["target_words"], first["words"]), first["vocabulary"])
            for k, (n, end) in enumerate(zip(n_words, np.cumsum(lengths))):
                if n:
                    start = end - 2 * n + 1
                    out[k] = models.losses(at[start : start + n], at[start + n : end])
        return pa.table({"doc_id": documents["doc_id"], "n_words": n_words, "background_loss": out[:, 0], "outside": out[:, 1], "inside": out[:, 2]})

    losses = dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        score, f"doc_id {kind.simpleString()}, n_words bigint, background_loss double, outside double, inside double"
    )
    loss = F.when(F.col("in_target"), F.col("inside")).otherwise(F.col("outside"))
    return losses.join(marked.withColumn("in_target", F.lit(True)), "doc_id", "left").select(
        "doc_id", "n_words", loss.alias("target_loss"), "background_loss", (loss - F.col("background_loss")).alias("difference")
    )
