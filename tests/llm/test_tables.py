"""Operations on tables of documents, with brute-force versions and odd rows."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from clientele.llm import bpe, chat_format, contamination, fingerprints, line_dedup, lm_scoring, ngram_join, personal_data, quality, toxicity
from clientele.llm.words import words

N_ODD = 10


def grams(text, n=5):
    found = words((text or "").encode())
    n = min(n, len(found))
    return frozenset(tuple(found[k : k + n]) for k in range(len(found) - n + 1)) if n else frozenset()


@pytest.fixture(scope="module")
def near_copies():
    """Thirty texts, most with copies in which a few words differ. Made up for the test."""
    draw = random.Random(3)
    texts = []
    for _ in range(30):
        base = [f"w{draw.randrange(500)}" for _ in range(draw.randrange(20, 120))]
        for _ in range(draw.choice([1, 1, 2, 12])):
            copy = list(base)
            for _ in range(draw.randrange(3)):
                copy[draw.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    return texts + ["", None, "two words", "two words"]


@pytest.mark.parametrize("block", [256, 3])
def test_similar_documents_equal_all_pairs(documents_of, near_copies, monkeypatch, block):
    monkeypatch.setattr(ngram_join, "BLOCK_CLASSES", block)
    found = {r.doc_id: r for r in ngram_join.similar_documents(documents_of(near_copies)).collect()}
    sets = [grams(t) for t in near_copies]
    classes = {}
    for k, s in enumerate(sets):
        classes.setdefault(s, k)
    near = {s: {t for t in classes if t != s and len(s & t) >= 0.8 * len(s | t) > 0} for s in classes}
    group = dict(classes)
    for _ in classes:
        group = {s: min([group[s], *(group[t] for t in near[s])]) for s in classes}
    assert len(found) == len(sets)
    for k, s in enumerate(sets):
        assert (found[k].class_id, found[k].n_copies, found[k].n_links, found[k].group_id) == (classes[s], sets.count(s), len(near[s]), group[s])
    kept = ngram_join.one_of_each_group(documents_of(near_copies))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group.values())) and kept.columns[0] == "doc_id"


def test_bands_reach_the_recall():
    bands, rows = ngram_join.bands_and_rows(0.8, 0.999)
    assert 1 - (1 - 0.8**rows) ** bands >= 0.999 and bands * rows <= ngram_join.SIGNATURE


def test_lines_on_many_sites_stay_once(documents_of):
    notice, refrain = "All rights reserved by the owner.", "A line that one site repeats often."
    texts = [f"{notice}\nText number {k} of its own kind.\n{refrain if k < 9 else ''}" for k in range(12)] + [None, "", notice]
    sites = [f"s{k}" if k >= 9 else "s0" for k in range(12)] + ["a", "b", "c"]
    out = {r.doc_id: r for r in line_dedup.without_boilerplate(documents_of(texts, sites), sites=5).collect()}
    assert len(out) == 15 and out[0].text == texts[0] and out[0].n_removed == 0
    assert out[1].text == texts[1].split("\n", 1)[1] and out[1].n_lines == 3
    assert out[12].text is None and out[12].n_lines == 0 and out[13].text == "" and out[14].text == ""
    untouched = line_dedup.without_boilerplate(documents_of(texts, sites), sites=6)
    assert untouched.where("n_removed > 0").isEmpty()


def test_short_lines_on_many_sites_are_removed_but_single_words_stay(documents_of):
    out = line_dedup.without_boilerplate(documents_of([f"Log in\nYes.\n* * *\nText {k}\n" for k in range(12)])).orderBy("doc_id").collect()
    assert [r.text for r in out] == [f"{'' if k else 'Log in' + chr(10)}Yes.\n* * *\nText {k}\n" for k in range(12)]


def test_site_counts_near_the_threshold_are_exact(documents_of):
    texts = [f"Line number {line} is carried by some sites." for line in range(40, 60) for _ in range(line)]
    sites = [f"s{k}" for line in range(40, 60) for k in range(line)]
    out = line_dedup.without_boilerplate(documents_of(texts, sites), sites=50)
    assert out.where("n_removed > 0").count() == sum(line - 1 for line in range(50, 60))


def test_benchmark_passes_agree(documents_of, spark):
    passage = " ".join(f"p{k}" for k in range(20))
    docs = documents_of([f"a {passage} b", "p3 " + passage[:30], None, "", "short item", "x " * 400 + passage])
    bench = spark.createDataFrame([(1, passage), (2, "Short ITEM"), (3, None), (4, ""), (None, "p1 p2 p3")], "item_id bigint, text string")
    one = contamination.find_passages(docs, bench).orderBy("row").collect()
    assert one == contamination.find_passages(docs, bench, pass_bytes=1).orderBy("row").collect()
    report = {r.doc_id: r for r in contamination.contamination_report(docs, bench).collect()}
    assert [report[k].n_hit for k in range(6)] == [20, report[1].n_hit, 0, 0, 2, 20]
    assert [report[k].contaminated for k in (0, 2, 3, 4, 5)] == [True, False, False, True, False]


def test_language_model_prefers_its_target(documents_of, spark):
    draw = random.Random(1)
    texts = [" ".join(draw.choice(["red", "green", "blue"] if k % 4 == 0 else ["one", "two", "three"]) for _ in range(30)) for k in range(60)] + [None, ""]
    target = spark.createDataFrame([(k,) for k in range(0, 40, 4)], "doc_id bigint")
    out = {r.doc_id: r for r in lm_scoring.cross_entropy_difference(documents_of(texts), target).collect()}
    assert len(out) == 62 and out[60].difference == out[61].difference == 0
    assert max(out[k].difference for k in range(0, 60, 4)) < min(out[k].difference for k in range(60) if k % 4)


def test_language_model_counts_every_word_and_pair_by_itself(documents_of, spark):
    """150,000 distinct words, against counts in dictionaries."""
    draw = random.Random(4)
    texts = [" ".join([f"n{k * 100 + j}" for j in range(100)] + draw.choices(["red", "green", "blue"], k=20)) for k in range(1500)]
    out = {r.doc_id: r for r in lm_scoring.cross_entropy_difference(documents_of(texts), spark.createDataFrame([(k,) for k in range(0, 1500, 3)], "doc_id int")).collect()}
    split = [t.split() for t in texts]
    n = [Counter(), Counter()]
    for k, found in enumerate(split):
        for model in n if k % 3 == 0 else n[1:]:
            model.update(found)
            model.update(zip(found, found[1:]))
    vocabulary, total = 150_003, [500 * 120, 1500 * 120]

    def loss(k, model):
        found, own = split[k], Counter()
        if model == 1 or k % 3 == 0:
            own = Counter(split[k]) + Counter(zip(found, found[1:]))
        words_left = total[model] - (120 if own else 0)
        share = words_left / (total[1] - 120)
        p = [(n[model][w] - own[w] + 0.5 * share) / (words_left + 0.5 * share * vocabulary) for w in found]
        after = [(n[model][v, w] - own[v, w] + 8 * share * q) / (n[model][v] - own[v] + 8 * share) for v, w, q in zip(found, found[1:], p[1:])]
        return -np.log([p[0], *after]).mean()

    for k in range(0, 1500, 50):
        assert (out[k].target_loss, out[k].background_loss) == pytest.approx((loss(k, 0), loss(k, 1)), rel=1e-9)


def test_quality_and_severity_on_documents_they_have_not_seen(documents_of, spark):
    draw = random.Random(2)
    plain = [f"{draw.choice('abcdefgh')}{draw.choice('klmnop')}{k % 7}" for k in range(90)]
    texts = []
    for k in range(400):
        own = draw.choices(plain, k=40)
        if k % 5 == 0:
            own = [w.upper() + "!!" for w in own]
        if k % 4 == 0:
            own[7:9] = draw.sample(["grumbler", "grumbling", "grumbled"], 2)  # made up for the test
        texts.append(" ".join(own))
    docs = documents_of(texts)
    for module, label in ((quality, lambda k: int(k % 5 != 0)), (toxicity, lambda k: int(k % 4 == 0))):
        labels = spark.createDataFrame([(k, label(k)) for k in range(300)] + [(301, None)], "doc_id bigint, label int")
        out = module.score(docs, module.train(docs, labels)).collect()
        said = {r.doc_id: r.score >= 0.5 if module is quality else r.toxic for r in out}
        assert np.mean([said[k] == bool(label(k)) for k in range(300, 400)]) > 0.95


def test_models_without_labels_score_everything(odd, spark):
    nothing = spark.createDataFrame([], "doc_id bigint, label int")
    assert quality.score(odd, quality.train(odd, nothing)).where("score BETWEEN 0 AND 1").count() == N_ODD
    assert toxicity.score(odd, toxicity.train(odd, nothing)).where("severity IS NOT NULL").count() == N_ODD


def operations(spark):
    path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
    bench = spark.createDataFrame([(1, "one")], "item_id bigint, text string")
    target = spark.createDataFrame([(3,)], "doc_id bigint")
    yield personal_data.personal_data_report
    yield lambda d: contamination.contamination_report(d, bench)
    yield lambda d: lm_scoring.cross_entropy_difference(d, target)
    yield lambda d: fingerprints.with_fingerprints(d, {"f": "text"}, keep=["doc_id"])
    yield line_dedup.without_boilerplate
    yield ngram_join.similar_documents
    if os.path.exists(path):
        yield lambda d: bpe.token_report(d, path)


def test_odd_rows_and_empty_tables(spark, odd, none):
    clashing = odd.withColumnsRenamed({"lang": "ids", "n_chars": "score"}).selectExpr("*", "1 AS bands", "2 AS node", "3 AS digest", "4 AS hash", "5 AS spans")
    for run in operations(spark):
        assert run(clashing).count() == N_ODD
        assert run(none).count() == 0


def test_records_without_a_known_layout_keep_their_row(spark):
    rows = spark.createDataFrame([(1, '{"prompt": "q", "completion": null}'), (2, "{}"), (3, "no json"), (4, None)], "conv_id bigint, record string")
    out = {r.conv_id: r for r in chat_format.format_records(rows).collect()}
    assert chat_format.parse(out[1].formatted) == [("user", "q"), ("assistant", "")]
    assert [out[k].formatted for k in (2, 3, 4)] == [None] * 3
    assert chat_format.format_report(chat_format.format_records(rows)).count() == 4


def test_pipeline_filters_and_encodes(spark, small_dir):
    import corpus_pipeline

    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("no tokenizer files")
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    out = corpus_pipeline.run(spark, small_dir)
    assert 0 < out.count() < docs.count() and out.where("n_tokens <> octet_length(ids) / 4").isEmpty()


@pytest.mark.parametrize("labels", [[], [(999, 1)], [(0, 1), (1, 1)], [(0, None)]])
def test_labels_that_tell_nothing_apart_mark_no_text_as_toxic(documents_of, spark, labels):
    docs = documents_of(["one text", "another", "", None])
    model = toxicity.train(docs, spark.createDataFrame(labels, "doc_id bigint, label int"))
    assert [(r.severity, r.toxic) for r in toxicity.score(docs, model).collect()] == [(pytest.approx(0), False)] * 4


def test_filters_keep_whole_rows_whatever_their_ids_and_columns(documents_of, spark, monkeypatch):
    """Ids repeat or are null, and columns have names that the searches use themselves."""
    passage = " ".join(f"p{k}" for k in range(20))
    texts = [passage, "clean text", None, "", f"before {passage} after", "grumble grumble", "clean text"]
    docs = documents_of(texts).withColumns({"doc_id": F.expr("CASE WHEN doc_id > 4 THEN NULL ELSE doc_id div 2 END"), "spans": F.lit("x"), "items": F.lit(1), "row": F.col("n_chars")})
    bench = spark.createDataFrame([("a", passage), ("b", "q " * 13), (None, None)], "item_id string, text string")
    for pass_bytes in (contamination.PASS_BYTES, 1):
        monkeypatch.setattr(contamination.find_passages, "__defaults__", (contamination.WINDOW, pass_bytes, ("doc_id",)))
        kept = contamination.without_contaminated(docs, bench)
        assert kept.columns == docs.columns
        assert Counter(kept.collect()) == Counter(docs.where("text IS NULL OR text NOT LIKE '%p1%'").collect())
    word = np.unique(toxicity.text_features(b"grumble"))
    model = toxicity.SeverityModel(word, np.full(len(word), 2.0), np.array([1.0]))
    assert Counter(toxicity.without_toxic(docs, model).collect()) == Counter(docs.where("text IS NULL OR text NOT LIKE 'grumble%'").collect())
