"""How abusive messages are, from 0 (not at all) to 4 (threatening), learnt from the grades that readers gave.

The model is the cumulative-link model of ``toxicity``. It learns from every graded message:
they are dealt into parts of bounded size, a model is fitted to each part where it lies, and
the weights and thresholds of all parts are averaged. What reaches the driver are the words
that carry weight, not messages.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientele.llm import toxicity
from clientele.llm.batches import map_batches, texts

#: The highest grade.
THREATENING = 4
#: Graded messages that one model is fitted to, about.
PART = 5_000


def plain(text: str) -> bytes:
    """A text without regard to case and white space."""
    return " ".join(text.upper().casefold().split()).encode()


def _fit_part(rows: pd.DataFrame) -> pd.DataFrame:
    """Word weights (``above`` is -1) and thresholds (``above`` is their grade) of a model of one part."""
    rows = rows.sort_values("message_id")
    grade = rows["given"].to_numpy(int)
    model = toxicity.fit([np.frombuffer(w, np.uint64) for w in rows["words"]], grade, THREATENING)
    if np.isinf(model.threshold).any():
        # Nothing to tell apart: every text gets the usual grade.
        count = np.array([(grade > k).sum() for k in range(THREATENING)])
        model.threshold = -np.log((count + 0.5) / (len(grade) - count + 0.5))
    return pd.DataFrame({
        "word": np.append(model.word.view(np.int64), np.zeros(THREATENING, np.int64)),
        "above": [-1] * len(model.word) + list(range(THREATENING)),
        "value": np.concatenate([model.weight, model.threshold]),
    })


def train(graded: DataFrame, part: int = PART) -> toxicity.SeverityModel | None:
    """A model of ``given`` (0 to 4) over ``message_text``, from all rows; None if there are none."""

    def start():
        return lambda batch: {
            "message_id": batch.column("message_id"), "given": batch.column("given"),
            "words": [toxicity.text_features(plain(t)).tobytes() for t in texts(batch, "message_text")],
        }

    parts = -(-graded.count() // part)
    if not parts:
        return None
    known = map_batches(graded.select("message_id", "given", "message_text"), start, "message_id bigint, given int, words binary")
    fitted = known.groupBy(F.pmod(F.xxhash64("message_id"), F.lit(parts)).alias("part")).applyInPandas(
        lambda rows: _fit_part(rows), "word bigint, above int, value double")
    # A word without weight in a part counts as 0 there. Parts can be empty, so the thresholds tell how many were fitted.
    total = fitted.groupBy("word", "above").agg(F.sum("value").alias("value"), F.count("value").alias("parts")).toPandas()
    edges, words = total[total["above"] >= 0].sort_values("above"), total[total["above"] < 0]
    used = int(edges["parts"].iloc[0])
    word = words["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(word)
    return toxicity.SeverityModel(word[order], words["value"].to_numpy(float)[order] / used, edges["value"].to_numpy(float) / used)


def grade_messages(messages: DataFrame, held_out: Column, part: int = PART) -> DataFrame:
    """Per message: ``message_id``, ``given``, ``held_out``, ``expected`` (the expected grade) and ``grade`` (rounded half up).

    ``given`` is the reader's ``severity``, null unless it is 0 to 4. Messages that ``held_out``
    marks are not learnt from. A null or blank text has grade 0; others have none if there
    is nothing to learn from. Every row gives one row, repeated or not.
    """
    given = F.when(F.col("severity").between(0, THREATENING), F.col("severity")).cast("int")
    rows = messages.select(F.col("message_id").cast("bigint").alias("message_id"), "message_text", given.alias("given"), held_out.alias("_apart"))
    model = train(rows.where("given IS NOT NULL AND NOT _apart"), part)
    shared = messages.sparkSession.sparkContext.broadcast(model)

    def expected(text: str) -> float | None:
        found = plain(text)
        if not found:
            return 0.0
        return None if shared.value is None else float(shared.value.above(toxicity.text_features(found)).sum())

    def start():
        return lambda batch: {name: batch.column(name) for name in ("message_id", "given", "_apart")} | {
            "expected": [expected(t) for t in texts(batch, "message_text")]}

    scored = map_batches(rows, start, "message_id bigint, given int, _apart boolean, expected double")
    return scored.select(
        "message_id", "given", (F.col("given").isNotNull() & F.col("_apart")).alias("held_out"), "expected",
        F.floor(F.col("expected") + 0.5).cast("int").alias("grade"),
    )
