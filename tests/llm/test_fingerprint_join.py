"""The join of fingerprints against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from clientele.llm import fingerprint_join, fingerprints


def _near(sets, similarity):
    """Number of other distinct sets that are similar, by set."""
    distinct = sorted(set(sets), key=len)
    found = dict.fromkeys(distinct, 0)
    for k, one in enumerate(distinct):
        for two in distinct[k + 1 :]:
            if len(one) < similarity * len(two):
                break
            both = len(one & two)
            if both >= similarity * (len(one) + len(two) - both):
                found[one] += 1
                found[two] += 1
    return found


@pytest.fixture(scope="module")
def sets():
    """Two thousand made-up signature sets: a third from one template, others in small groups, some long, some repeated."""
    draw = random.Random(5)
    template = [draw.randrange(2**32) for _ in range(60)]
    found = []
    while len(found) < 2000:
        if len(found) % 3 == 0:
            base, copies = template, 1
        else:
            base, copies = [draw.randrange(2**32 if draw.random() < 0.7 else 50) for _ in range(draw.choice([1, 3, 9, 40, 90, 700]))], draw.choice([1, 2, 4])
        for _ in range(copies):
            edits = draw.randrange(len(base) // 5 + 1)
            found.append(frozenset(draw.sample(base, len(base) - edits)) | {draw.randrange(2**32) for _ in range(edits // 2)})
    return found


@pytest.mark.parametrize("block", [64, 512])
def test_join_equals_all_pairs(spark, sets, monkeypatch, block):
    monkeypatch.setattr(fingerprint_join, "BLOCK_CLASSES", block)
    rows = [(k, fingerprints.to_text(np.array(sorted(s), np.uint32))) for k, s in enumerate(sets)]
    table = spark.createDataFrame(rows, "doc_id bigint, fingerprint string")
    want = _near(sets, 0.8)
    found = {r.doc_id: r for r in fingerprint_join.near_documents(table).collect()}
    assert {k: r.n_links for k, r in found.items()} == {k: want[s] for k, s in enumerate(sets)}
    assert max(want.values()) > 100 and all(found[k].class_id == sets.index(s) for k, s in enumerate(sets))


def test_similar_lengths_are_at_most_one_range_apart():
    starts = fingerprint_join.length_ranges(0.8)
    for short in range(1, 3000):
        longest = int(short / 0.8 + 1e-9)
        one, two = np.searchsorted(starts, [short, longest], "right")
        assert two - one <= 1


def test_odd_rows_and_empty_tables(spark, odd, none):
    signed = fingerprints.with_fingerprints(odd, {"fingerprint": "text"}, keep=["doc_id"])
    found = {r.doc_id: r for r in fingerprint_join.near_documents(signed.selectExpr("*", "1 AS node", "2 AS key")).collect()}
    # Null, empty and blank texts are copies of each other, and so are the two equal texts.
    assert len(found) == odd.count() and [found[k].class_id for k in range(5)] == [0, 0, 0, 3, 3]
    unknown = fingerprint_join.near_documents(signed.selectExpr("doc_id", "CAST(NULL AS string) AS fingerprint"))
    assert unknown.where("class_id IS NULL AND n_links IS NULL").count() == odd.count()
    assert fingerprint_join.near_documents(fingerprints.with_fingerprints(none, {"fingerprint": "text"}, keep=["doc_id"])).count() == 0
