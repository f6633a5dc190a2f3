"""Byte-pair encoding of whole texts, cut where no token can reach across.

A token is a run of byte symbols. A pair of neighbouring symbols that lies inside
no token of the vocabulary can therefore never be merged: a text may be cut there,
the fragments encoded by themselves and their ids put together. White space is in
no token at all, so each text is first cut into words, of which most are already
known to the worker. A new word is cut further at the symbol pairs that the
vocabulary lacks.

Ids are packed as little-endian unsigned 32-bit integers, four bytes a token.
"""

from __future__ import annotations

import json
import re
import struct
from collections.abc import Callable
from functools import lru_cache

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers
from tokenizers.models import BPE

from clientele.llm.batches import map_batches, texts

#: Pieces of text whose ids a worker remembers.
CACHED_PIECES = 700_000

#: Texts in ASCII and the Latin blocks after it are normal already but for upper case,
#: and these are their letters, digits and white space. Other texts go through the
#: tokenizer file's own normalizer and splitter, with the same result.
_OTHER = re.compile(r"[^\x00-\u012f\u0131-\u024f]")
_LETTER, _NUMBER, _SPACE = "a-zªµºß-öø-ɏ", "0-9²³¹¼-¾", r"\t-\r \x85\xa0"
_PIECE = re.compile(rf"[{_LETTER}]+|[{_NUMBER}]|'(?:s|t|re|ve|m|ll|d)|[^{_SPACE}{_LETTER}{_NUMBER}]+")
#: The splitter that this pattern stands for.
SPLITTER = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


class _Known(dict):
    """Packed ids by piece of text; what is missing is encoded."""

    def __init__(self, encode_piece: Callable[[str], bytes]) -> None:
        super().__init__()
        self.encode_piece = encode_piece

    def __missing__(self, piece: str) -> bytes:
        self[piece] = packed = self.encode_piece(piece)
        return packed


class BoundaryEncoder:
    """Encoder for a tokenizer file's byte-pair model."""

    def __init__(self, definition: str) -> None:
        self.known, self.older = _Known(self.encode_piece), {}
        self.whole = Tokenizer.from_str(definition)
        spec = json.loads(definition)
        model = spec["model"]
        end = model["end_of_word_suffix"]
        self.special = {t["content"]: struct.pack("<I", t["id"]) for t in spec["added_tokens"]}
        self.at_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        # A fragment inside a word has no word end; the last one has.
        self.inner = BPE(vocab=model["vocab"], merges=merges)
        self.last = BPE(vocab=model["vocab"], merges=merges, end_of_word_suffix=end)
        self.inside = {pair for token in model["vocab"] for own in [token.removesuffix(end)] for pair in zip(own, own[1:])}
        # Printable ASCII characters stand for their own bytes, others for what the library says.
        alphabet = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.symbols = lambda piece: piece if piece.isascii() and piece.isprintable() else alphabet.pre_tokenize_str(piece)[0][0]

    def fragments(self, symbols: str) -> list[str]:
        """``symbols`` cut between all neighbours that no token holds."""
        inside = self.inside
        cuts = [k for k, pair in enumerate(zip(symbols, symbols[1:]), 1) if pair not in inside]
        return [symbols[a:b] for a, b in zip([0, *cuts], [*cuts, len(symbols)])] if cuts else [symbols]

    def encode_piece(self, piece: str) -> bytes:
        """Packed ids of a word, a number or a run of signs."""
        packed = self.older.get(piece)
        if packed is None:
            *inner, last = self.fragments(self.symbols(piece))
            ids = [t.id for fragment in inner for t in self.inner.tokenize(fragment)]
            packed = struct.pack(f"<{len(ids := ids + [t.id for t in self.last.tokenize(last)])}I", *ids)
        return packed

    def pieces(self, text: str) -> list[str]:
        """The normal form of ``text`` cut into words, numbers and runs of signs."""
        if text.isascii() or not _OTHER.search(text):
            return _PIECE.findall(text.lower())
        normal = self.whole.normalizer.normalize_str(text)
        return [normal[a:b] for _, (a, b) in self.whole.pre_tokenizer.pre_tokenize_str(normal)]

    def encode(self, text: str) -> bytes:
        """Packed ids of a whole text."""
        if len(self.known) > CACHED_PIECES // 2:
            # Pieces that are still in use come back from the older half.
            self.known, self.older = _Known(self.encode_piece), self.known
        known = self.known.__getitem__
        if not self.at_special.search(text):
            return b"".join(map(known, self.pieces(text)))
        parts = self.at_special.split(text)
        return b"".join(self.special[x] if x in self.special else b"".join(map(known, self.pieces(x))) for x in parts)


@lru_cache(maxsize=1)
def encoder_of(definition: str) -> BoundaryEncoder:
    """The encoder for a tokenizer file, kept while a worker lives."""
    return BoundaryEncoder(definition)


def definition_of(spark: SparkSession, path: str) -> str:
    """The tokenizer file at ``path`` on the machine that starts the job, checked for what this encoder expects."""
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    spec = json.loads(definition)
    model = spec["model"]
    if model["type"] != "BPE" or model.get("continuing_subword_prefix") or model.get("byte_fallback") or model.get("ignore_merges"):
        raise ValueError(f"{path} holds no plain byte-pair model")
    splitter = (spec.get("pre_tokenizer") or {}).get("pretokenizers", [{}])[0].get("pattern", {}).get("Regex")
    if splitter != SPLITTER or not model.get("end_of_word_suffix"):
        raise ValueError(f"{path} doesn't split texts into words the way this encoder does")
    return definition


def encode(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Per document: ``doc_id`` and ``ids``, the packed token ids of its whole text.

    The ids are those of the tokenizer file's own library without added start and
    end tokens; the string of a special token in a text becomes that token. A null
    or empty text has no ids. The vocabulary, a file of fixed size, is broadcast.
    """
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast(definition_of(spark, tokenizer_path))

    def start():
        encoder = encoder_of(shared.value)
        return lambda batch: {"doc_id": batch.column("doc_id"), "ids": [encoder.encode(t) for t in texts(batch)]}

    kind = documents.schema["doc_id"].dataType.simpleString()
    return map_batches(documents.select("doc_id", "text"), start, f"doc_id {kind}, ids binary")


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """``encoded`` (``doc_id``, ``ids``) with ``decoded``: the tokens of each document, a blank between them.

    Special tokens are kept. This is what the tokenizer's library gives for a file
    that names no decoder; word ends stay marked, so token boundaries can be read off.
    """
    spark = encoded.sparkSession
    shared = spark.sparkContext.broadcast(definition_of(spark, tokenizer_path))

    def start():
        spec = json.loads(shared.value)
        names = spec["model"]["vocab"] | {t["content"]: t["id"] for t in spec["added_tokens"]}
        token = [""] * (max(names.values()) + 1)
        for name, at in names.items():
            token[at] = name

        def work(batch):
            ids = batch.column("ids")
            return {
                "doc_id": batch.column("doc_id"), "ids": ids,
                "decoded": [" ".join(map(token.__getitem__, np.frombuffer(x or b"", "<u4").tolist())) for x in ids.to_pylist()],
            }

        return work

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return map_batches(encoded.select("doc_id", "ids"), start, f"doc_id {kind}, ids binary, decoded string")


def n_tokens(ids: Column) -> Column:
    """Number of tokens in packed ids."""
    return (F.octet_length(ids) / 4).cast("long")


def token_report(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Per document: number of tokens, and digests of its ids and of the text decoded from them."""
    out = decode(encode(documents, tokenizer_path), tokenizer_path)
    return out.select(
        "doc_id",
        n_tokens(F.col("ids")).alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
