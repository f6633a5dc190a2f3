"""SpotSigs fingerprints: signatures that start where common words stand.

Each common word (an anchor) starts a chain: the next few content words, common
ones skipped. Anchors are spread over natural prose but rare in menus and link
lists, so the chains of a text describe its prose. Two texts are compared by the
Jaccard similarity of their chain sets. Set lengths bound that similarity from
above, so pairs whose lengths differ too much are settled without a comparison,
and a comparison ends as soon as too few chains can still be shared.

A fingerprint is the sorted set of 32-bit chain hashes as text, eight hexadecimal
digits each, so it can be stored, shipped and compared without the document.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame

from clientele.llm.batches import map_batches, raw_texts
from clientele.llm.words import mixed, ngrams, word_hashes

#: Common words of English, French, German and Spanish.
ANCHORS = (
    "a an and are as at be by for from in is it of on or that the this to was with "
    "au de des du en et la le les par pas pour que qui se sur un une "
    "auf das dem den der des die ein eine ist mit nicht und von zu "
    "al con del el las los no para por se su un una y"
)
_ANCHOR_HASHES = np.unique(word_hashes(ANCHORS.encode()))
#: Content words in a chain.
CHAIN = 3


def signatures(text: bytes, chain: int = CHAIN) -> np.ndarray:
    """Sorted distinct 32-bit hashes of a text's chains.

    A text without a chain (no anchor before a content word) has one signature, over
    all its words; one without words has the signature 0.
    """
    found = word_hashes(text)
    common = _ANCHOR_HASHES[np.minimum(np.searchsorted(_ANCHOR_HASHES, found), len(_ANCHOR_HASHES) - 1)] == found
    content = np.append(found[~common], np.zeros(chain, np.uint64))
    # A chain that starts at an anchor begins with the next content word.
    begin = np.cumsum(~common)[common]
    begin = np.unique(begin[begin < len(content) - chain])
    if len(begin):
        value = content[begin]
        for k in range(1, chain):
            value = mixed(value) + content[begin + k]
    else:
        value = ngrams(found, len(found)) if len(found) else np.zeros(1, np.uint64)
    return np.unique((mixed(value) >> np.uint64(32)).astype(np.uint32))


def to_text(signed: np.ndarray) -> str:
    """Signatures as text."""
    return signed.astype(">u4").tobytes().hex()


def likeness(one: np.ndarray, two: np.ndarray, least: float = 0.0) -> float:
    """Jaccard similarity of two signature sets; 0 where it is under ``least``.

    The shorter set is looked up in the longer one a part at a time.
    """
    short, long = sorted((one, two), key=len)
    total = len(short) + len(long)
    if len(short) < least * len(long):
        return 0.0
    needed, shared, part = least * total / (1 + least), 0, 256
    for k in range(0, len(short), part):
        if shared + len(short) - k < needed:
            return 0.0
        own = short[k : k + part]
        at = np.minimum(np.searchsorted(long, own), len(long) - 1)
        shared += int((long[at] == own).sum())
    return shared / (total - shared) if shared >= needed else 0.0


def with_fingerprints(rows: DataFrame, columns: dict[str, str], keep: list[str], chain: int = CHAIN) -> DataFrame:
    """The columns ``keep`` and, for each entry of ``columns``, a fingerprint of the text column that it names.

    Equal texts have equal fingerprints; a null text counts as empty. Every row gives one row.
    """

    def start():
        # The columns of neighbouring rows often hold the same text.
        of = lru_cache(maxsize=4)(lambda text: to_text(signatures(text, chain)))
        return lambda batch: {name: batch.column(name) for name in keep} | {
            name: [of(t) for t in raw_texts(batch, column)] for name, column in columns.items()
        }

    known = {f.name: f.dataType.simpleString() for f in rows.schema}
    wanted = dict.fromkeys([*keep, *columns.values()])
    return map_batches(rows.select(*wanted), start, ", ".join([*[f"{k} {known[k]}" for k in keep], *[f"{name} string" for name in columns]]))


def with_likeness(rows: DataFrame, pairs: dict[str, tuple[str, str]], keep: list[str], least: float = 0.0) -> DataFrame:
    """The columns ``keep`` and, for each entry of ``pairs``, the likeness of the two fingerprint columns it names.

    ``keep`` are columns of ``rows``. The likeness is null where a fingerprint is, and 0 where it is under ``least``.
    """
    known = {f.name: f.dataType.simpleString() for f in rows.schema}

    def read(fingerprint: str) -> np.ndarray:
        return np.frombuffer(bytes.fromhex(fingerprint), ">u4").astype(np.uint32)

    def start():
        def work(batch):
            out = {name: batch.column(name) for name in keep}
            for name, (one, two) in pairs.items():
                both = zip(batch.column(one).to_pylist(), batch.column(two).to_pylist())
                out[name] = [None if a is None or b is None else likeness(read(a), read(b), least) for a, b in both]
            return out

        return work

    wanted = dict.fromkeys([*keep, *[c for pair in pairs.values() for c in pair]])
    return map_batches(rows.select(*wanted), start, ", ".join([*[f"{k} {known[k]}" for k in keep], *[f"{name} double" for name in pairs]]))
