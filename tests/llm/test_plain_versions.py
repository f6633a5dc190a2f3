"""Operators against plain versions that follow their definitions word by word."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import numpy as np
import pytest

from clientele.llm import line_dedup, quality, toxicity


def test_factorisation_machine_equals_the_sum_over_all_pairs():
    draw = np.random.default_rng(2)
    model = quality.FactorisationMachine(draw.normal(size=40), draw.normal(size=(40, 6)))
    for n in (0, 1, 2, 15):
        at, value = draw.permutation(40)[:n], draw.normal(size=n)
        logit = sum(value[i] * model.weight[at[i]] for i in range(n)) + sum(
            model.vector[at[i]] @ model.vector[at[j]] * value[i] * value[j] for i in range(n) for j in range(i)
        )
        assert model.logit(at, value) == pytest.approx(logit)
        assert model.score(at, value) == pytest.approx(1 / (1 + np.exp(-logit)))


def test_grades_share_weights_across_ordered_thresholds():
    # Made-up words: the more of them a text holds, the higher its grade.
    texts = [f"plain {'bad ' * (g > 0)}{'worse ' * (g > 1)}{'worst ' * (g > 2)}text" for g in (0, 1, 2, 3) for _ in range(30)]
    found = [toxicity.text_features(t.encode()) for t in texts]
    model = toxicity.fit(found, np.repeat([0, 1, 2, 3], 30))
    assert (np.diff(model.threshold) >= 0).all()
    expected = []
    for held in found[::30]:
        total = sum(w for word, w in zip(model.word.tolist(), model.weight) if word in set(held.tolist()))
        above = 1 / (1 + np.exp(-(total - model.threshold)))
        assert model.above(held) == pytest.approx(above)
        chance = -np.diff([1, *above, 0])  # of each grade
        assert (chance >= -1e-12).all() and sum(g * p for g, p in enumerate(chance)) == pytest.approx(above.sum())
        expected.append(above.sum())
    assert expected == sorted(expected) and expected[0] < 0.7 < 2.3 < expected[-1]


def _without_boilerplate(texts, sites, least):
    """Texts without later occurrences of lines on at least ``least`` sites."""
    held, first = defaultdict(set), {}
    for doc, text in enumerate(texts):
        for at, line in enumerate((text or "").split("\n")):
            held[line.strip(" ")].add(sites[doc])
            first.setdefault(line.strip(" "), (doc, at))

    def stays(doc, at, line):
        line = line.strip(" ")
        counted = len(line) >= line_dedup.LONG_WORD or re.search(r"\w.*\s.*\w", line)
        return not counted or len(held[line]) < least or first[line] == (doc, at)

    return [None if text is None else "\n".join(line for at, line in enumerate(text.split("\n")) if stays(doc, at, line))
            for doc, text in enumerate(texts)]


def test_boilerplate_equals_counting_all_sites(documents_of):
    # Made-up pages: common lines stand on many sites, rare ones on few.
    draw = random.Random(4)
    lines = [f"Line {k} of the page" for k in range(60)] + ["Home", "", " Sign in ", "Sign in", "x" * 30, "* * *"]
    texts = ["\n".join(lines[min(int(draw.expovariate(0.05)), 65)] for _ in range(draw.randrange(12))) for _ in range(300)] + [None, ""]
    sites = [f"s{int(draw.expovariate(0.2))}" for _ in texts]
    found = {r.doc_id: r.text for r in line_dedup.without_boilerplate(documents_of(texts, sites), sites=9).collect()}
    want = _without_boilerplate(texts, sites, 9)
    assert [found[k] for k in range(len(texts))] == want and want != texts
