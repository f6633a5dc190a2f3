"""Text quality scores from a factorisation machine.

A document is a sparse vector of hashed words, statistics of its structure (how much
of it is upper case, symbols, repeats) and its length. Besides a weight each feature
has a short vector, and the product of two vectors weighs the pair. All pairs are
summed in linear time, as half of (the square of the sum less the sum of squares).

The model is fitted on the driver on a bounded sample of labelled documents whose
features Spark extracts; every document is scored where it lies.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientele.llm.batches import map_batches, raw_texts
from clientele.llm.words import word_hashes

#: Slots of hashed words, and length of a feature's vector.
WORD_SLOTS, FACTORS = 1 << 15, 6
#: Labelled documents that a model is fitted on, at most.
SAMPLE = 4_000
EPOCHS, BATCH, STEP, DECAY = 4, 16, 0.1, 1e-4

#: Symbols that are rare in prose.
_SYMBOLS = np.frombuffer(b"!#$%&*+/<=>?@[\\]^_`{|}~", np.uint8)
STATISTICS = 10


def structure(text: bytes, found: np.ndarray, distinct: int, n_chars: int) -> list[float]:
    """Statistics of a text's structure, each about 0 to 1, and a constant first."""
    n, size = max(len(found), 1), max(len(text), 1)
    times = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    return [
        1.0,
        min(np.log1p(n_chars) / 12, 2.0),
        min(5 * times[_SYMBOLS].sum() / size, 1.0),
        times[65:91].sum() / size,
        times[48:58].sum() / size,
        (found[1:] == found[:-1]).sum() / n,
        distinct / n,
        min(size / n / 20, 2.0),
        min(10 * times[10] / n, 1.0),
        float(not len(found)),
    ]


def features(text: bytes, n_chars: int | None) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and values. The words' values have unit length together."""
    found = word_hashes(text)
    slot, times = np.unique((found % np.uint64(WORD_SLOTS)).astype(np.int32), return_counts=True)
    value = np.log1p(times)
    value /= max(np.sqrt((value**2).sum()), 1e-9)
    extra = structure(text, found, len(slot), len(text.decode()) if n_chars is None else n_chars)
    return np.concatenate([slot, np.arange(WORD_SLOTS, WORD_SLOTS + STATISTICS, dtype=np.int32)]), np.concatenate([value, extra]).astype(np.float32)


@dataclass
class FactorisationMachine:
    """Weights (features) and vectors (features, factors)."""

    weight: np.ndarray
    vector: np.ndarray

    def logit(self, at: np.ndarray, value: np.ndarray) -> float:
        terms = value[:, None] * self.vector[at]
        total = terms.sum(axis=0)
        return float(value @ self.weight[at] + 0.5 * (total @ total - (terms * terms).sum()))

    def score(self, at: np.ndarray, value: np.ndarray) -> float:
        """Probability of a good text."""
        return float(1 / (1 + np.exp(-np.clip(self.logit(at, value), -30, 30))))


def fit(rows: list[tuple[np.ndarray, np.ndarray]], label: np.ndarray, epochs: int = EPOCHS, seed: int = 5) -> FactorisationMachine:
    """A model of ``label`` (0 or 1), by gradient steps over small batches, scaled for each feature.

    Without rows, or with one label only, the model scores every text with the
    smoothed share of label 1.
    """
    draw = np.random.default_rng(seed)
    size = WORD_SLOTS + STATISTICS
    model = FactorisationMachine(np.zeros(size), draw.normal(0, 0.02, (size, FACTORS)))
    share = (label.sum() + 1) / (len(label) + 2)
    model.weight[WORD_SLOTS] = np.log(share / (1 - share))
    if len(set(label.tolist())) < 2:
        model.vector[:] = 0
        return model
    seen_w, seen_v = np.full(size, 1e-2), np.full((size, FACTORS), 1e-2)
    for _ in range(epochs):
        for chosen in np.array_split(draw.permutation(len(rows)), max(1, len(rows) // BATCH)):
            at, value = (np.concatenate([rows[k][x] for k in chosen]) for x in (0, 1))
            length = [len(rows[k][0]) for k in chosen]
            first = np.cumsum([0, *length[:-1]])
            terms = value[:, None] * model.vector[at]
            total = np.add.reduceat(terms, first)
            logit = np.add.reduceat(value * model.weight[at] - 0.5 * (terms * terms).sum(axis=1), first) + 0.5 * (total * total).sum(axis=1)
            error = np.repeat(1 / (1 + np.exp(-np.clip(logit, -30, 30))) - label[chosen], length) * value
            slot, own = np.unique(at, return_inverse=True)
            slope = np.bincount(own, error) + DECAY * model.weight[slot]
            seen_w[slot] += slope * slope
            model.weight[slot] -= STEP * slope / np.sqrt(seen_w[slot])
            pairs = error[:, None] * (np.repeat(total, length, axis=0) - terms)
            slope = np.stack([np.bincount(own, p) for p in pairs.T], axis=1) + DECAY * model.vector[slot]
            seen_v[slot] += slope * slope
            model.vector[slot] -= STEP * slope / np.sqrt(seen_v[slot])
    return model


def _sampled(documents: DataFrame, labels: DataFrame, sample: int) -> tuple[list, np.ndarray]:
    """Features and labels of at most ``sample`` labelled documents, the same ones on every run."""
    chosen = labels.where("label IS NOT NULL").select("doc_id", "label").orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(sample)

    def start():
        def work(batch):
            found = [features(t, n) for t, n in zip(raw_texts(batch), batch.column("n_chars").to_pylist())]
            return {"label": batch.column("label"), "doc_id": batch.column("doc_id"), "at": [a.tobytes() for a, _ in found], "value": [v.tobytes() for _, v in found]}

        return work

    kind = documents.schema["doc_id"].dataType.simpleString()
    known = documents.select("doc_id", "text", "n_chars").join(F.broadcast(chosen), "doc_id")
    rows = map_batches(known, start, f"doc_id {kind}, label int, at binary, value binary").toArrow().sort_by([("doc_id", "ascending"), ("label", "ascending")])
    at, value = rows.column("at").to_pylist(), rows.column("value").to_pylist()
    return [(np.frombuffer(a, np.int32), np.frombuffer(v, np.float32)) for a, v in zip(at, value)], np.array(rows.column("label").to_pylist(), float)


def train(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> FactorisationMachine:
    """A model of ``labels`` (``doc_id``, ``label``: 1 for good, 0 for bad) over ``documents``.

    At most ``sample`` labelled rows are used, chosen by a hash of their id, and their
    features are gathered on the driver. Rows without a label are left out.
    """
    return fit(*_sampled(documents, labels, sample))


def score(documents: DataFrame, model: FactorisationMachine) -> DataFrame:
    """Per document: ``doc_id`` and ``score`` from 0 to 1. Null texts are scored as empty ones."""
    shared = documents.sparkSession.sparkContext.broadcast(FactorisationMachine(model.weight.astype(np.float32), model.vector.astype(np.float32)))

    def start():
        known = shared.value
        return lambda batch: {
            "doc_id": batch.column("doc_id"),
            "score": [known.score(*features(t, n)) for t, n in zip(raw_texts(batch), batch.column("n_chars").to_pylist())],
        }

    kind = documents.schema["doc_id"].dataType.simpleString()
    return map_batches(documents.select("doc_id", "text", "n_chars"), start, f"doc_id {kind}, score double")
