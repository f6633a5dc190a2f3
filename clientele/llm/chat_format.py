"""Chat records of different layouts as one training format.

Records arrive as JSON in the layouts that data sets happen to use: lists of
messages, prompt and completion, instruction and output. The layout of a record is
known by its fingerprint, a hash of its nested field paths. The fingerprint selects
a mapping, which is data rather than code and says where turns, roles and texts
are. All layouts give the same canonical turns.

In the training format a turn is ``<|im_start|>role``, a line end, the text,
``<|im_end|>`` and a line end. A control string inside a role or text gets a
backslash after its first character, or one more if it has some, so it is never
taken for markup and reading restores every text exactly. The loss mask covers the
texts of the assistant.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame

from clientele.llm.batches import map_batches, texts

START, END = "<|im_start|>", "<|im_end|>"
TRAINED_ROLE = "assistant"

#: The format's own control strings and those of other common chat formats, without their first character.
_REST = r"\|im_start\|>|\|im_end\|>|\|endoftext\|>|/?s>|/?INST\]"
_PLAIN = re.compile(rf"([<\[])(\\*)({_REST})")
_ESCAPED = re.compile(rf"([<\[])\\(\\*)({_REST})")
_TURN = re.compile(re.escape(START) + r"(.*?)\n(.*?)" + re.escape(END) + "\n", re.S)


@dataclass(frozen=True)
class Layout:
    """Where a record keeps its turns.

    ``turns`` names a list of objects with the fields ``role`` and ``text``. Without
    it, ``fields`` lists (role, field) for records with one field for each turn; fields
    joined by ``+`` make one text, with an empty line between those that aren't empty.
    """

    turns: str = ""
    role: str = ""
    text: str = ""
    fields: tuple[tuple[str, str], ...] = ()

    def paths(self) -> frozenset[str]:
        if self.turns:
            return frozenset((f"{self.turns}[].{self.role}", f"{self.turns}[].{self.text}"))
        return frozenset(x for _, field in self.fields for x in field.split("+"))


LAYOUTS = (
    Layout(turns="messages", role="role", text="content"),
    Layout(turns="conversations", role="from", text="value"),
    Layout(turns="turns", role="role", text="text"),
    Layout(fields=(("user", "prompt"), ("assistant", "completion"))),
    Layout(fields=(("user", "prompt"), ("assistant", "response"))),
    Layout(fields=(("system", "system"), ("user", "prompt"), ("assistant", "response"))),
    Layout(fields=(("user", "instruction"), ("assistant", "output"))),
    Layout(fields=(("user", "instruction+input"), ("assistant", "output"))),
    Layout(fields=(("user", "question"), ("assistant", "answer"))),
)
#: Names that layouts use for the three usual roles.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def field_paths(value: object, path: str = "") -> Iterator[str]:
    """Paths of all leaves of a JSON value; list items share one path."""
    if isinstance(value, dict) and value:
        for key, inner in value.items():
            yield from field_paths(inner, f"{path}.{key}" if path else key)
    elif isinstance(value, list) and value:
        for inner in value:
            yield from field_paths(inner, f"{path}[]")
    else:
        yield path


def fingerprint(paths: frozenset[str] | set[str]) -> str:
    """Hash of a set of field paths."""
    return hashlib.md5("\n".join(sorted(paths)).encode()).hexdigest()


class Mapper:
    """Canonical turns of records, by the fingerprint of their fields."""

    def __init__(self, layouts: tuple[Layout, ...] = LAYOUTS) -> None:
        self.layouts = {fingerprint(x.paths()): x for x in layouts}
        # Fields that no layout uses, such as ids and scores, don't belong to a fingerprint.
        self.used = frozenset().union(*[x.paths() for x in layouts])

    def __call__(self, record: object) -> tuple[str, list[tuple[str, str]] | None]:
        """The fingerprint and the (role, text) turns, or None for an unknown layout."""
        key = fingerprint(self.used & set(field_paths(record)))
        layout = self.layouts.get(key)
        if layout is None:
            return key, None
        if layout.turns:
            found = [(turn.get(layout.role), turn.get(layout.text)) for turn in record[layout.turns] if isinstance(turn, dict)]
        else:
            found = [(role, "\n\n".join(filter(None, (_text(record[x]) for x in field.split("+"))))) for role, field in layout.fields]
        return key, [(ROLES.get(_text(role), _text(role)), _text(text)) for role, text in found]


def _text(value: object) -> str:
    return "" if value is None else value if isinstance(value, str) else json.dumps(value, ensure_ascii=False)


def escape(text: str) -> str:
    """``text`` with no control string left in it."""
    return _PLAIN.sub(r"\1\2\\\3", text)


def unescape(text: str) -> str:
    """What ``escape`` was given."""
    return _ESCAPED.sub(r"\1\2\3", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The training text and the (start, end) spans, in code points, that count for the loss."""
    parts, spans, length = [], [], 0
    for role, text in turns:
        # A line end would end the role.
        head, body = f"{START}{escape(role).replace(chr(10), ' ')}\n", escape(text)
        if role == TRAINED_ROLE:
            spans.append((length + len(head), length + len(head) + len(body)))
        parts += [head, body, END, "\n"]
        length += len(head) + len(body) + len(END) + 1
    return "".join(parts), spans


def parse(formatted: str) -> list[tuple[str, str]]:
    """The turns of a training text."""
    return [(unescape(m[1]), unescape(m[2])) for m in _TURN.finditer(formatted)]


def format_records(records: DataFrame) -> DataFrame:
    """``records`` (``conv_id``, ``record``: JSON) in the training format.

    Returns ``conv_id``, ``layout`` (the fingerprint), ``formatted`` and ``loss_spans``.
    A record that isn't JSON has no layout; it and a record of an unknown layout keep
    their row, with null in ``formatted`` and ``loss_spans``. Null texts are empty.
    """

    def start():
        mapper = Mapper()

        def one(record: str) -> tuple:
            try:
                layout, turns = mapper(json.loads(record))
            except ValueError:
                return None, None, None
            if turns is None:
                return layout, None, None
            formatted, spans = render(turns)
            return layout, formatted, [{"start": a, "end": b} for a, b in spans]

        def work(batch):
            out = list(zip(*map(one, texts(batch, "record"))))
            return {"conv_id": batch.column("conv_id"), "layout": list(out[0]), "formatted": list(out[1]), "loss_spans": list(out[2])}

        return work

    kind = records.schema["conv_id"].dataType.simpleString()
    return map_batches(records.select("conv_id", "record"), start,
                       f"conv_id {kind}, layout string, formatted string, loss_spans array<struct<start: bigint, end: bigint>>")


def format_report(formatted: DataFrame) -> DataFrame:
    """What the training texts hold, read back from them: turns, text under the loss mask, and digests of both.

    The digest over turns takes role, line end, text and line end of each turn.
    """

    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    def start():
        def work(batch):
            whole = texts(batch, "formatted")
            turns = [parse(t) for t in whole]
            trained = ["".join(unescape(t[s["start"] : s["end"]]) for s in spans or []) for t, spans in zip(whole, batch.column("loss_spans").to_pylist())]
            return {
                "conv_id": batch.column("conv_id"),
                "n_turns": [len(t) for t in turns],
                "turns_sha256": [digest("".join(f"{role}\n{text}\n" for role, text in t)) for t in turns],
                "loss_chars": [len(t) for t in trained],
                "loss_sha256": [digest(t) for t in trained],
                "formatted_chars": [len(t) for t in whole],
            }

        return work

    kind = formatted.schema["conv_id"].dataType.simpleString()
    return map_batches(formatted.select("conv_id", "formatted", "loss_spans"), start,
                       f"conv_id {kind}, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint")
