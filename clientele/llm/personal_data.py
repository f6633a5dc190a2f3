"""Spans of personal data in whole texts.

An Aho-Corasick automaton finds anchors: at-signs, plus signs, digits, schemes of
web addresses and the words that introduce an identifier. At each anchor a small
parser expands to the boundaries of the address or number and validates it.
Prose holds few anchors, so most of a text is only read by the automaton.

Kinds, in the order in which spans that start together are listed:

* ``email``   - address with a dotted domain.
* ``ip``      - four dotted numbers up to 255.
* ``card``    - 14 to 19 digits, single blanks or hyphens between them, with a valid Luhn sum.
* ``phone``   - plus sign and 10 to 15 digits.
* ``url``     - address after ``http://``, ``https://`` or ``ftp://``.
* ``account`` - after an identifier word such as ``account`` or ``token``: the
  number or key that follows it, with at least six characters, four of them digits.

Spans of one kind do not overlap. What fails validation is passed over as a whole.
"""

from __future__ import annotations

import re

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientele.llm.batches import map_batches, texts

KINDS = ("email", "ip", "card", "phone", "url", "account")
BASE_KINDS = KINDS[:4]
SCHEMES = ("http://", "https://", "ftp://")
CUES = ("account", "acct", "iban", "konto", "compte", "cuenta", "passport", "ssn", "token", "password", "api_key", "secret")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGITS = re.compile(r"[0-9]+")
_IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_URL = re.compile(r"[^\s<>\"']*[^\s<>\"'.,;:!?()\[\]]")
# What may stand between an identifier word and its number or key, of six characters at least, and the key's first part.
_ACCOUNT = re.compile(
    r"(?:[ _-]?(?:number|no\.?|nr\.?|id|key))?[ \t]{0,8}[:=#]?[ \t]{0,8}[\"']?(?=[A-Za-z0-9](?:[ -]?[A-Za-z0-9]){5})([A-Za-z0-9]+)", re.I)
_KEY = re.compile(r"(?:[A-Za-z]*[0-9][A-Za-z0-9]*[ -]?)*")


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    twice = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(twice)) % 10 == 0


def _email(text: str, at: int, done: int) -> tuple[int, int, bool] | None:
    start = at
    while start > done and text[start - 1] in _LOCAL:
        start -= 1
    found = _DOMAIN.match(text, at) if start < at else None
    return found and (start, found.end(), True)


def _ip(text: str, at: int, done: int) -> tuple[int, int, bool] | None:
    found = _IP.match(text, at)
    return found and (at, found.end(), all(len(x) <= 3 and int(x or 0) <= 255 for x in (y.lstrip("0") for y in found[0].split("."))))


def _card(text: str, at: int, done: int) -> tuple[int, int, bool] | None:
    found = _CARD.match(text, at)
    if not found:
        return None
    digits = found[0].replace(" ", "").replace("-", "")
    return at, found.end(), 14 <= len(digits) <= 19 and luhn(digits)


def _phone(text: str, at: int, done: int) -> tuple[int, int, bool] | None:
    found = _PHONE.match(text, at)
    return found and (at, found.end(), 10 <= sum(c.isdigit() for c in found[0]) <= 15)


def _url(text: str, at: int, done: int) -> tuple[int, int, bool] | None:
    found = _URL.match(text, text.index("://", at) + 3)
    return found and (at, found.end(), True)


def _account(text: str, at: int, done: int) -> tuple[int, int, bool] | None:
    """``at`` is the end of the identifier word."""
    found = _ACCOUNT.match(text, at)
    if not found:
        return None
    # Words may follow the number after a blank: keep the leading parts that hold digits, however long.
    own = _KEY.match(text, found.start(1))[0].rstrip(" -")
    # A word without digits is passed over, so that a long one is read once.
    end = max(found.start(1) + len(own), found.end(1))
    return found.start(1), end, len(own) >= 6 and sum(c.isdigit() for c in own) >= 4


_PARSERS = {"email": _email, "ip": _ip, "card": _card, "phone": _phone, "url": _url, "account": _account}


def anchors() -> ahocorasick.Automaton:
    """The automaton: each anchor with the kinds that it can begin and its length."""
    found: dict[str, tuple[str, ...]] = {"@": ("email",), "+": ("phone",)}
    found |= {str(d): ("ip", "card") for d in range(10)}
    for kind, words in (("url", SCHEMES), ("account", CUES)):
        found |= {form: (kind,) for word in words for form in (word, word.upper(), word.capitalize())}
    automaton = ahocorasick.Automaton()
    for anchor, kinds in found.items():
        automaton.add_word(anchor, (len(anchor), kinds))
    automaton.make_automaton()
    return automaton


def find(text: str, automaton: ahocorasick.Automaton) -> list[tuple[str, int, int]]:
    """All spans (kind, start, end) in code points, by start and then kind."""
    done = dict.fromkeys(KINDS, 0)
    out = []
    for last, (length, kinds) in automaton.iter(text):
        for kind in kinds:
            at = last + 1 if kind == "account" else last + 1 - length
            if at >= done[kind] and (found := _PARSERS[kind](text, at, done[kind])):
                start, done[kind], valid = found
                if valid:
                    out.append((start, KINDS.index(kind), done[kind]))
            elif kind == "ip" and at >= done[kind]:
                # No address begins among these digits, so a long number is read once.
                done[kind] = _DIGITS.match(text, at).end()
    return [(KINDS[k], start, end) for start, k, end in sorted(out)]


def find_spans(documents: DataFrame) -> DataFrame:
    """Per document: ``doc_id`` and ``spans``, an array of (kind, start, end) in code points, end exclusive.

    A null or empty text has no spans. Every row of the input gives one row.
    """

    def start():
        automaton = anchors()

        def work(batch):
            found = [[{"kind": k, "start": a, "end": b} for k, a, b in find(t, automaton)] for t in texts(batch)]
            return {"doc_id": batch.column("doc_id"), "spans": found}

        return work

    kind = documents.schema["doc_id"].dataType.simpleString()
    return map_batches(documents.select("doc_id", "text"), start,
                       f"doc_id {kind}, spans array<struct<kind: string, start: bigint, end: bigint>>")


def personal_data_report(documents: DataFrame) -> DataFrame:
    """Per document: spans of each basic kind counted, a digest of these, and all spans as text."""
    base = f"filter(spans, x -> x.kind IN {BASE_KINDS})"
    listed = "array_join(transform({}, x -> concat_ws(':', x.kind, x.start, x.end)), ',')"
    return find_spans(documents).select(
        "doc_id",
        *[F.expr(f"cast(size(filter(spans, x -> x.kind = '{k}')) AS bigint)").alias(f"n_{k}") for k in BASE_KINDS],
        F.sha2(F.expr(listed.format(base)), 256).alias("base_sha256"),
        F.expr(listed.format("spans")).alias("spans"),
    )
