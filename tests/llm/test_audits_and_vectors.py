"""Source divergence, vector search and the filter audit against plain versions."""

from __future__ import annotations

import itertools
import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from clientele.llm import filter_audit, source_audit, vector_search

COLUMNS = "doc_id bigint, text string, lang string, source string"
LABELS = "doc_id bigint, quality int, toxic int"


@pytest.fixture(scope="module")
def mixed_rows():
    """Texts of uneven length from few words. Made up for the test, odd rows included."""
    draw = np.random.default_rng(4)
    known = np.array(["The", "the", "été", "x", "B2B", "Ökonom", "ℵ", "no\x85te", "USA", "c#", "a&b", *(f"w{'abcdefghij'[k]}" for k in range(10))])
    rows = []
    for k in range(400):
        n = int(draw.choice([0, 3, 40, 230]))
        text = " ".join(draw.choice(known, n, p=np.arange(len(known), 0, -1) / (len(known) * (len(known) + 1) / 2)))
        rows.append((k, text, str(draw.choice(["en", "de"], p=[0.8, 0.2])), f"s{draw.integers(4)}"))
    rows += [(900, None, None, None), (901, "", "", ""), (902, "lonely", "fr", "s1"), (903, None, "fr", "s2"), (904, "é\tà\x0b1", "en", "empty")]
    return rows + [(950 + k, rows[7][1], "en", "s0") for k in range(30)]


def plain_divergence(rows):
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in rows:
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        found = [re.sub("[A-Z]+", lambda m: m[0].lower(), t) for t in found]
        counts[lang or "", source or ""].update(found)
        docs[lang or ""].update(set(found))
    out = set()
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= 10]
        held = {s: c for (x, s), c in counts.items() if x == lang}

        def shares(count):
            total = sum(count[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 2) // total for t in kept}

        whole, of = shares(sum(held.values(), Counter())), {s: shares(c) for s, c in held.items()}

        def difference(p, q):
            return (p - q) ** 2 // (p + q)

        for s, p in of.items():
            pairs = [(-sum(difference(p[t], q[t]) for t in kept), o) for o, q in of.items() if o != s]
            marks = [(-difference(p[t], whole[t]), t) for t in kept if held[s][t] and p[t] > whole[t]]
            for part, found in (("pair", pairs), ("term", sorted(marks, key=lambda x: (x[0], x[1].encode()))[:10])):
                ranked = sorted(found, key=lambda x: (x[0], x[1].encode()))
                out |= {(lang, s, part, item, -value, rank) for rank, (value, item) in enumerate(ranked, 1)}
    return out


@pytest.mark.parametrize("sizes", [(4096, 48), (3, 2)])
def test_divergence_equals_sums_over_all_terms(spark, mixed_rows, monkeypatch, sizes):
    monkeypatch.setattr(source_audit, "SEGMENT_TERMS", sizes[0])
    monkeypatch.setattr(source_audit, "BLOCK_SOURCES", sizes[1])
    documents = spark.createDataFrame(mixed_rows, COLUMNS).withColumns({"term": F.lit("x"), "n": F.lit(1)})
    found = source_audit.source_divergence(documents).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == plain_divergence(mixed_rows)


def test_runs_hold_the_column():
    column = np.array([5, 5, 2, 2, 2, 9], np.int64)
    ends, values = source_audit.runs(column)
    assert ends.tolist() == [2, 5, 6] and values.tolist() == [5, 2, 9]
    other = np.array([5, 1, 1, 2, 2, 2], np.int64)
    assert source_audit.run_difference((ends, values), source_audit.runs(other)) == sum((p - q) ** 2 // (p + q) for p, q in zip(column.tolist(), other.tolist()))


def plain_audit(rows, labels):
    first = {}
    for doc_id, text, *_ in rows:
        first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    failed = defaultdict(list)
    for doc_id, text, _, source in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        tests = {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search(r"[#$%&*|]", text)), "E": first[text] < doc_id,
        }
        failed[source or ""].append(({k for k, v in tests.items() if v}, *labels.get(doc_id, (None, None))))
    out = []
    for source, docs in failed.items():
        shapley, steps = Counter(), []
        for order in itertools.permutations("ABCDE"):
            left = docs
            for step, name in enumerate(order, 1):
                removed = [d for d in left if name in d[0]]
                left = [d for d in left if name not in d[0]]
                shapley[name] += len(removed)
                redundant = sum(name in d[0] for d in docs) - len(removed)
                counts = (len(left), len(removed), redundant, sum(d[0] == {name} for d in docs), sum(d[1] == 1 for d in removed), sum(d[2] == 1 for d in removed))
                steps.append((source, "".join(order), step, *counts, name))
        out += [(*s[:-1], shapley[s[-1]]) for s in steps]
    return sorted(out)


def test_filter_audit_equals_running_all_orders(spark, mixed_rows):
    labels = {k: (k % 2, int(k % 7 == 0)) for k in range(0, 960, 3)}
    documents = spark.createDataFrame(mixed_rows, COLUMNS).withColumns({"fails": F.lit(1), "first": F.lit(2), "quality": F.lit(1)})
    marks = spark.createDataFrame([(k, *v) for k, v in labels.items()] + [(1, None, None), (None, 1, 1)], LABELS)
    found = filter_audit.text_filter_audit(documents, marks)
    assert found.columns[:3] == ["part", "filter_order", "step"]
    assert sorted(tuple(r) for r in found.collect()) == plain_audit(mixed_rows, labels)


def test_each_edge_counts_its_orders():
    for n in range(1, 6):
        edges = filter_audit.lattice_edges(n)
        assert len(edges) == n * 2 ** (n - 1) and sum(w for *_, w in edges) == n * math.factorial(n)


def test_audits_of_empty_tables(spark):
    none = spark.createDataFrame([], COLUMNS)
    assert source_audit.source_divergence(none).count() == 0
    assert filter_audit.text_filter_audit(none, spark.createDataFrame([], LABELS)).count() == 0


def vectors_of(spark, rows):
    return spark.createDataFrame([(k, None if v is None else [None if x is None else float(x) for x in v], 1.0) for k, v in rows], "vec_id bigint, embedding array<float>, score double")


def plain_neighbours(rows, k):
    usable = {i: np.asarray(v, np.float32).astype(float) for i, v in rows if v is not None and None not in list(v) and np.isfinite(np.asarray(v, float)).all() and np.any(np.asarray(v, float))}
    out = {}
    for i, v in usable.items():
        if i % 20 == 0:
            out[i] = [j for _, j in sorted((-float((v * w).sum()), j) for j, w in usable.items() if j != i)[:k]]
    return out


def answers(found):
    out = defaultdict(list)
    for r in sorted(found.collect()):
        assert r.rank == len(out[r.query_id]) + 1
        out[r.query_id].append(r.vec_id)
    return dict(out)


def test_vector_search_among_equal_and_odd_vectors(spark):
    draw = np.random.default_rng(2)
    rows = [(k, draw.integers(-3, 4, 6)) for k in range(150)]
    rows += [(k, np.array([1, 2, 0, 0, 0, 1])) for k in range(200, 300)]
    rows += [(400, None), (420, [0] * 6), (440, [1, None, 0, 0, 0, 0]), (460, [math.nan] * 6), (480, [math.inf] + [1] * 5), (300, rows[0][1])]
    found = vector_search.nearest_by_inner_product(vectors_of(spark, [*rows, rows[3], rows[20], (500, [1, 2])]), F.col("vec_id") % 20 == 0, 20)
    assert answers(found) == plain_neighbours(rows, 20)


def test_few_or_no_vectors(spark):
    few = [(0, [1, 0]), (1, [2, 0]), (2, [0, 1])]
    found = vector_search.nearest_by_inner_product(vectors_of(spark, few), F.col("vec_id") % 20 == 0, 20)
    assert [tuple(r) for r in found.orderBy("rank").collect()] == [(0, 1, 1, 2.0), (0, 2, 2, 0.0)]
    assert vector_search.nearest_by_inner_product(vectors_of(spark, []), F.lit(True), 20).count() == 0


@pytest.mark.parametrize("spread", [0.2, 1.0])
def test_vector_search_finds_nine_of_ten(spark, monkeypatch, spread):
    """Small cells and a small sample, so that the tree and the stopping test decide."""
    monkeypatch.setattr(vector_search, "SAMPLE_ROWS", 300)
    monkeypatch.setattr(vector_search, "CELL_ROWS", 200)
    draw = np.random.default_rng(8)
    centres = draw.normal(size=(30, 24))
    x = (centres[draw.integers(30, size=4000)] + spread * draw.normal(size=(4000, 24))) * draw.uniform(0.5, 1.5, (4000, 1))
    rows = list(enumerate(x))
    found = answers(vector_search.nearest_by_inner_product(vectors_of(spark, rows), F.col("vec_id") % 20 == 0, 20))
    exact = plain_neighbours(rows, 20)
    assert found.keys() == exact.keys() and all(len(v) == 20 for v in found.values())
    assert sum(len(set(v) & set(found[k])) for k, v in exact.items()) >= 0.9 * 20 * len(exact)


def test_chi_square_of_known_values():
    assert vector_search.chi_square(18.307, 10) == pytest.approx(0.95, abs=1e-4)
    assert vector_search.stopping_ratio(0.95, 10) == pytest.approx(18.307, abs=1e-3)
