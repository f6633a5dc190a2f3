"""Severity of toxic language from ordinal regression.

Grades are ordered, so one set of word weights serves all of them and only the
thresholds between grades differ (the cumulative-link model):

    P(grade > k) = logistic(w x - t_k),   t_0 < t_1 < ...

``x`` marks which words, and beginnings of words, of the model's vocabulary a text
holds; beginnings catch what inflected and compound forms share. Only those that go
with a grade enter the vocabulary, and small weights are cut to zero, so a long text
gathers no score from its many neutral words. The expected severity is the sum of
P(grade > k) over all thresholds.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientele.llm.batches import keep_rows, map_batches, raw_texts
from clientele.llm.words import word_hashes

#: Labelled documents that a model is fitted on, and words in its vocabulary, at most.
SAMPLE, VOCABULARY = 5_000, 5_000
#: Lengths of the beginnings of words, in bytes.
BEGINNINGS = (4, 5, 6, 7)
#: Labelled documents that hold a word before it can enter the vocabulary.
LEAST_DOCUMENTS = 3
#: Standard deviations by which its share of toxic texts must stand out.
LIFT = 3
STEPS, STEP, SPARSITY = 800, 1.0, 5e-5


@dataclass
class SeverityModel:
    """Sorted word hashes with their weights, and the thresholds between grades."""

    word: np.ndarray
    weight: np.ndarray
    threshold: np.ndarray

    def above(self, found: np.ndarray) -> np.ndarray:
        """P(grade > k) for each threshold, for the distinct word hashes of a text."""
        if len(self.word):
            at = np.minimum(np.searchsorted(self.word, found), len(self.word) - 1)
            total = self.weight[at[self.word[at] == found]].sum()
        else:
            total = 0.0
        return _logistic(total - self.threshold)


def text_features(text: bytes) -> np.ndarray:
    """Distinct hashes of a text's words and of their beginnings."""
    return np.unique(word_hashes(text, BEGINNINGS))


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit(texts: list[np.ndarray], grade: np.ndarray, top: int | None = None) -> SeverityModel:
    """A model of ``grade`` (0, 1, ...) over the distinct word hashes of each text.

    Accelerated gradient steps on the likelihood of the cumulative-link model, each followed by
    shrinking the weights (which sets most to zero) and putting the thresholds in
    order. With one grade only, or no texts, there is nothing to tell apart: the model
    gives every text grade 0. ``top`` is the highest grade there is, by default the highest given.
    """
    top = top or int(grade.max(initial=1))
    count = np.array([(grade > k).sum() for k in range(top)], float)
    threshold = -np.log((count + 0.5) / (len(grade) - count + 0.5))
    word, at = np.unique(np.concatenate(texts), return_inverse=True) if texts else (np.zeros(0, np.uint64), np.zeros(0, int))
    row = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    bad = (grade > 0).astype(float)
    held, held_bad = np.bincount(at, minlength=len(word)), np.bincount(at, bad[row], minlength=len(word)) if len(row) else np.zeros(0)
    if len(set((grade > 0).tolist())) < 2:
        return SeverityModel(word[:0], np.zeros(0), np.full(top, np.inf))
    # How far a word's share of toxic texts is from the share of all, in standard deviations.
    share = bad.mean()
    lift = (held_bad - held * share) / np.sqrt(held * share * (1 - share))
    usual = np.flatnonzero((held >= LEAST_DOCUMENTS) & (np.abs(lift) >= LIFT))
    usual = np.sort(usual[np.argsort(-np.abs(lift[usual]), kind="stable")[:VOCABULARY]])
    number = np.full(len(word), -1)
    number[usual] = np.arange(len(usual))
    known = number[at] >= 0
    row, at = row[known], number[at[known]]
    # The largest curvature, by a few power steps, sets how far a gradient step may go.
    probe = np.ones(len(usual))
    for _ in range(12):
        probe = np.bincount(at, np.bincount(row, probe[at], minlength=len(texts))[row], minlength=len(usual))
        curve = np.linalg.norm(probe)
        probe /= max(curve, 1e-9)
    rate = 2 * len(texts) / max(curve, 1e-9)
    weight, ahead = np.zeros(len(usual)), np.zeros(len(usual))
    # Each grade lies between two thresholds; the outer ones are infinite.
    for n in range(STEPS):
        total = np.bincount(row, ahead[at], minlength=len(texts))
        edge = np.concatenate([[-np.inf], threshold, [np.inf]])
        over, under = _logistic(total - edge[grade]), _logistic(total - edge[grade + 1])
        slope = over + under - 1  # of the loss, by a text's total
        moved = ahead - rate * np.bincount(at, slope[row], minlength=len(usual)) / len(texts)
        moved = np.sign(moved) * np.maximum(np.abs(moved) - rate * SPARSITY, 0)
        ahead, weight = moved + n / (n + 3) * (moved - weight), moved
        likely = np.maximum(over - under, 1e-9)
        for k in range(top):
            lower, upper = grade == k + 1, grade == k
            move = (over * (1 - over) / likely)[lower].sum() - (under * (1 - under) / likely)[upper].sum()
            threshold[k] -= STEP * move / len(texts)
        threshold = np.maximum.accumulate(threshold + 1e-6 * np.arange(top))
    used = weight != 0
    return SeverityModel(word[usual][used], weight[used], threshold)


def severity_grades(texts: list[np.ndarray], toxic: np.ndarray, grades: int = 3) -> np.ndarray:
    """Grades for texts that are only marked as toxic or not.

    0 is not toxic. Toxic texts are graded 1 to ``grades`` by how many distinct words
    they hold that occur in toxic texts only, in equal steps up to the most usual
    large number (the 90th percentile).
    """
    if not toxic.any():
        return np.zeros(len(texts), int)
    everywhere = np.concatenate([t for t, bad in zip(texts, toxic) if bad])
    word, held = np.unique(everywhere, return_counts=True)
    clean = [t for t, bad in zip(texts, toxic) if not bad]
    # A word that a twentieth of the toxic texts hold, and no other text, marks them.
    marked = np.setdiff1d(word[held >= max(2, 0.05 * toxic.sum())], np.concatenate(clean) if clean else word[:0])
    n = np.array([np.isin(t, marked).sum() if bad else 0 for t, bad in zip(texts, toxic)])
    most = max(np.quantile(n[toxic], 0.9), 1)
    return np.where(toxic, np.clip(np.ceil(grades * n / most), 1, grades), 0).astype(int)


def train(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> SeverityModel:
    """A model of ``labels`` (``doc_id``, ``label``) over ``documents`` (``doc_id``, ``text``).

    Labels are grades 0, 1, 2, ...; where only 0 and 1 occur they mean "not toxic" and
    "toxic" and ``severity_grades`` grades the toxic texts. At most ``sample`` labelled
    rows are used, chosen by a hash of their id, and their word hashes are gathered on
    the driver. Rows without a label are left out.
    """
    chosen = labels.where("label IS NOT NULL").select("doc_id", "label").orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(sample)

    def start():
        return lambda batch: {
            "doc_id": batch.column("doc_id"), "label": batch.column("label"),
            "words": [text_features(t).tobytes() for t in raw_texts(batch)],
        }

    kind = documents.schema["doc_id"].dataType.simpleString()
    known = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = map_batches(known, start, f"doc_id {kind}, label int, words binary").toArrow().sort_by([("doc_id", "ascending"), ("label", "ascending")])
    texts = [np.frombuffer(x, np.uint64) for x in rows.column("words").to_pylist()]
    label = np.array(rows.column("label").to_pylist(), int)
    return fit(texts, severity_grades(texts, label == 1) if label.max(initial=0) <= 1 else label)


def score(documents: DataFrame, model: SeverityModel) -> DataFrame:
    """Per document: ``doc_id``, ``severity`` (the expected grade) and ``toxic`` (a grade over 0 is likelier than not).

    A null text is scored as an empty one.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def start():
        known = shared.value

        def work(batch):
            above = [known.above(text_features(t)) for t in raw_texts(batch)]
            return {"doc_id": batch.column("doc_id"), "severity": [float(a.sum()) for a in above], "toxic": [bool(a[0] >= 0.5) for a in above]}

        return work

    kind = documents.schema["doc_id"].dataType.simpleString()
    return map_batches(documents.select("doc_id", "text"), start, f"doc_id {kind}, severity double, toxic boolean")


def without_toxic(documents: DataFrame, model: SeverityModel) -> DataFrame:
    """The documents whose text ``score`` doesn't mark as toxic, with all their columns."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def start():
        known = shared.value
        return lambda batch: [bool(known.above(text_features(t))[0] < 0.5) for t in raw_texts(batch)]

    return keep_rows(documents, start)
