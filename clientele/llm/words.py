"""Words of a text and their hashes.

A word is a run of digits, letters a to z (upper case is lowered) and characters
outside ASCII. On UTF-8 bytes that takes one table lookup for each byte.
"""

from __future__ import annotations

import numpy as np

_TABLE = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)
#: Bytes of text that are hashed at once.
_PART = 1 << 20
#: A value for each byte; blanks add nothing.
_VALUE = np.random.default_rng(11).integers(1, 2**63, 256, np.uint64)
_VALUE[32] = 0


def _powers(base: int) -> np.ndarray:
    """Powers of ``base`` modulo 2 ** 64 for every place in a part."""
    factors = np.full(_PART, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


_BASE = 0x9E3779B97F4A7C13
_UP, _DOWN = _powers(_BASE), _powers(pow(_BASE, -1, 2**64))


def words(text: bytes) -> list[bytes]:
    """The words of a UTF-8 text in order."""
    return text.translate(_TABLE).split()


def mixed(x: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit values spread evenly over their range."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(32))


def word_hashes(text: bytes, prefixes: tuple[int, ...] = ()) -> np.ndarray:
    """One unsigned 64-bit hash for each word, in order.

    The hash is a polynomial in the word's bytes. Running sums over the text give it for
    all words at once: the difference of the sums at a word's ends, moved back to
    place 0. With ``prefixes``, rows for the first so many bytes of each word follow the
    row for whole words; a word no longer than a prefix has the same hash in both. A
    word of more than a million bytes is hashed as several.
    """
    if len(text) > _PART - 2:
        cut = text.translate(_TABLE).rfind(b" ", 0, _PART - 2)
        cut = cut if cut > 0 else _PART - 2
        return np.concatenate([word_hashes(text[:cut], prefixes), word_hashes(text[cut:], prefixes)], axis=-1)
    raw = np.frombuffer(b" " + text.translate(_TABLE) + b" ", np.uint8)
    letter = raw != 32
    edge = np.flatnonzero(letter[1:] != letter[:-1])
    before, last = edge[::2], edge[1::2]
    total = np.cumsum(_VALUE[raw] * _UP[: len(raw)], dtype=np.uint64)
    lasts = [last, *[np.minimum(before + k, last) for k in prefixes]]
    rows = [mixed((total[x] - total[before]) * _DOWN[before]) for x in lasts]
    return np.stack(rows) if prefixes else rows[0]


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` words; a shorter text, if not empty, is one run."""
    n = min(n, len(hashes))
    if not n:
        return hashes
    end = len(hashes) - n + 1
    out = hashes[:end].copy()
    for k in range(1, n):
        out = out * np.uint64(0xD6E8FEB86659FD93) + hashes[k : end + k]
    return mixed(out)
