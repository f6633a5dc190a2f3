"""Operations on single texts agree with plain versions of themselves."""

from __future__ import annotations

import os
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clientele.llm import bpe, chat_format, contamination, fingerprints, personal_data
from clientele.llm.words import ngrams, word_hashes, words

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
needs_tokenizer = pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="no tokenizer file")


@given(st.lists(st.text("abé Z9.-\n", max_size=12), max_size=8))
def test_equal_words_and_only_those_have_equal_hashes(parts):
    text = " ".join(parts).encode()
    found, hashes = words(text), word_hashes(text).tolist()
    assert len(found) == len(hashes)
    assert len(set(found)) == len(set(hashes)) == len(set(zip(found, hashes)))


def test_prefix_hashes_match_the_hash_of_the_prefix_alone():
    whole, four = word_hashes(b"trashy cat", (4,))
    assert four.tolist() == [word_hashes(b"tras")[0], word_hashes(b"cat")[0]] and whole[1] == four[1]


def test_long_texts_are_hashed_in_parts():
    text = b"some words here " * 200_000
    assert len(set(word_hashes(text).tolist())) == 3 and len(word_hashes(text)) == 600_000


def test_short_texts_are_one_ngram():
    assert [len(ngrams(np.arange(k, dtype=np.uint64), 5)) for k in (0, 1, 4, 5, 7)] == [0, 1, 1, 1, 3]


#: The basic kinds, each as a pattern over the whole text.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def scanned(text):
    out = []
    for k, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub(r"\D", "", m[0])
            if (
                kind == "email"
                or kind == "ip" and all(int(x) <= 255 for x in m[0].split("."))
                or kind == "card" and 14 <= len(digits) <= 19 and personal_data.luhn(digits)
                or kind == "phone" and 10 <= len(digits) <= 15
            ):
                out.append((m.start(), k, kind, m.end()))
    return [(kind, start, end) for start, _, kind, end in sorted(out)]


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from(["@", "a", ".b", "b.c", "+1", " ", "-", "(", "255", "256", ".1.2.3", "4111111111111111", "55 5", "é", "@x.y"]), max_size=14))
def test_anchored_parsers_find_what_whole_patterns_find(parts):
    text = "".join(parts)
    found = [x for x in personal_data.find(text, personal_data.anchors()) if x[0] in PATTERNS]
    assert found == scanned(text)


def test_identifiers_and_web_addresses():
    # Made up for the test.
    text = 'see https://example.com/a?b=1, token = "9f3c55aa10be" and IBAN DE89 3704 0044 0532 0130 00 then'
    spans = {(k, text[a:b]) for k, a, b in personal_data.find(text, personal_data.anchors()) if k in ("url", "account")}
    assert spans == {("url", "https://example.com/a?b=1"), ("account", "9f3c55aa10be"), ("account", "DE89 3704 0044 0532 0130 00")}


def test_keys_are_marked_whole():
    key = "0123456789abcdef" * 8  # made up
    assert personal_data.find(f"token={key} and more", personal_data.anchors()) == [("account", 6, 6 + len(key))]
    # Each of these could make every cue read on to the end.
    for text in ("token" * 100_000, "token " * 100_000, "token a1 " * 100_000):
        personal_data.find(text, personal_data.anchors())


def test_long_runs_take_linear_time():
    for text in ("1" * 200_000, "a@" * 100_000, "+1(" * 70_000, "token" + " " * 200_000, "1." * 100_000):
        personal_data.find(text, personal_data.anchors())


@needs_tokenizer
@settings(max_examples=300, deadline=None)
@given(st.text(st.one_of(st.sampled_from("ab thé'SLl19²½ß \n\t\x85\xa0\x1c!?<|>"), st.characters(exclude_categories=["Cs"])), max_size=40))
def test_ids_equal_those_of_the_tokenizers_own_library(text):
    encoder = bpe.encoder_of(open(TOKENIZER, encoding="utf-8").read())
    assert np.frombuffer(encoder.encode(text), "<u4").tolist() == encoder.whole.encode(text, add_special_tokens=False).ids


CONTROLS = ["<|im_start|>", "<|im_end|>", "</s>", "<s>", "[INST]", "[/INST]", "\\", "<", "[", "|im_end|>", "s>", "\n", "x", "user"]


@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "system", "</s>"]), st.lists(st.sampled_from(CONTROLS), max_size=8).map("".join)), max_size=5))
def test_formatted_chats_read_back_unchanged(turns):
    formatted, spans = chat_format.render(turns)
    assert chat_format.parse(formatted) == turns
    assert [chat_format.unescape(formatted[a:b]) for a, b in spans] == [t for role, t in turns if role == "assistant"]
    assert formatted.count("<|im_end|>") == len(turns) and "</s>" not in formatted


def test_layouts_give_the_same_turns():
    wanted = [("user", "q"), ("assistant", "a")]
    records = [
        {"messages": [{"role": "user", "content": "q"}, {"role": "assistant", "content": "a", "score": 1}], "id": 4},
        {"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": "a"}]},
        {"prompt": "q", "completion": "a"},
        {"instruction": "q", "input": "", "output": "a"},
    ]
    mapper = chat_format.Mapper()
    found = [mapper(r) for r in records]
    assert [turns for _, turns in found] == [wanted] * 4 and len({key for key, _ in found}) == 4
    assert mapper({"body": "q"})[1] is None and mapper([1])[1] is None


@given(st.lists(st.sampled_from("abc"), max_size=40), st.lists(st.lists(st.sampled_from("abc"), min_size=1, max_size=7), min_size=1, max_size=4))
def test_pattern_search_finds_every_window(text, items):
    text = [x.encode() for x in text]
    known = contamination.Benchmark([(str(k), " ".join(i).encode()) for k, i in enumerate(items)], window=4)
    hit, ids = set(), set()
    for k, item in enumerate(items):
        item = [x.encode() for x in item]
        for w in {tuple(item[a : a + 4]) for a in range(max(1, len(item) - 3))}:
            for a in range(len(text) - len(w) + 1):
                if tuple(text[a : a + len(w)]) == w:
                    hit |= set(range(a, a + len(w)))
                    ids.add(str(k))
    spans, found = known.find(text)
    assert {x for a, b in spans for x in range(a, b)} == hit and found == ids


def test_fingerprints_follow_content_after_common_words():
    one, two = (fingerprints.signatures(t) for t in (b"the quick brown fox", b"menu, THE Quick brown fox. home"))
    assert one.tolist() == two.tolist()
    assert fingerprints.signatures(b"").tolist() != fingerprints.signatures(b"word").tolist()


@given(st.sets(st.integers(0, 60), min_size=1), st.sets(st.integers(0, 60), min_size=1), st.sampled_from([0.0, 0.02, 0.5]))
def test_pruned_likeness_is_exact_above_its_limit(one, two, least):
    exact = len(one & two) / len(one | two)
    found = fingerprints.likeness(np.array(sorted(one), np.uint32), np.array(sorted(two), np.uint32), least)
    assert found == (exact if exact > least else found) and (found == exact or exact <= least)
