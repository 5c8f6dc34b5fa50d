"""Byte-pair encoding and decoding of whole texts, with long unsplit runs encoded as a tree.

A run that nothing splits is halved until its pieces are short. Each piece is
encoded on its own; then a window around each join is encoded anew and grows
until its first and last token are those that the two sides already have. An
encoding is the right one when every two neighbouring tokens are, so the tokens
outside the window stand.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindle.llm import arrow_text, word_bpe
from spindle.llm.workers import on_workers

#: Letters of an unsplit run that are encoded at once; pieces have up to twice as many.
LEAF = 16
#: Words whose ids a worker keeps; they take up to 60 MB.
KEPT_WORDS = 250_000


class Piece(NamedTuple):
    """A token and the letters it covers."""

    id: int
    start: int
    end: int


def encode_run(bpe: word_bpe.WordBpe, run: str, leaf: int = LEAF) -> list[Piece]:
    """The tokens of one word of any length, given as the vocabulary spells it."""

    def direct(start: int, end: int) -> list[Piece]:
        model = bpe.final if end == len(run) else bpe.inner
        at, out = start, []
        for token in model.tokenize(run[start:end]):
            size = len(token.value) - (len(bpe.suffix) if end == len(run) and token.value.endswith(bpe.suffix) else 0)
            out.append(Piece(token.id, at, at + size))
            at += size
        return out

    def join(left: list[Piece], right: list[Piece]) -> list[Piece]:
        width = 1
        while True:
            a, b = max(0, len(left) - width), min(len(right), width)
            window = direct(left[a].start, right[b - 1].end)
            if (a == 0 or window[0] == left[a]) and (b == len(right) or window[-1] == right[b - 1]):
                return left[:a] + window + right[b:]
            width *= 2

    leaves = 1 << max(0, (len(run) // leaf).bit_length() - 1)
    cuts = [i * len(run) // leaves for i in range(leaves + 1)]
    encoded = [direct(*span) for span in zip(cuts, cuts[1:])]
    while len(encoded) > 1:
        encoded = [join(*encoded[i : i + 2]) for i in range(0, len(encoded), 2)]
    return encoded[0]


class Encoder:
    """Encodes texts, keeping the ids of words seen before."""

    def __init__(self, bpe: word_bpe.WordBpe):
        self.bpe = bpe
        self._known: dict[str | int, tuple[int, ...]] = {}

    def ids(self, text: str) -> list[int]:
        words = self.bpe.words(text)
        found = list(map(self._known.get, words))
        if None in found:
            found = [self._word(w) if x is None else x for w, x in zip(words, found)]
        return list(chain.from_iterable(found))

    def _word(self, word: str | int) -> tuple[int, ...]:
        if isinstance(word, int):
            return (word,)
        ids = self._known.get(word)
        if ids is None:
            letters = self.bpe.letters(word)
            tokens = self.bpe.final.tokenize(letters) if len(letters) <= LEAF else encode_run(self.bpe, letters)
            ids = tuple([t.id for t in tokens])
            if len(self._known) >= KEPT_WORDS:
                self._known.clear()
            if len(word) <= 64:
                self._known[word] = ids
        return ids


_encoders: dict[int, Encoder] = {}


def _encoder(vocabulary: str) -> Encoder:
    bpe = word_bpe.load(vocabulary)
    if id(bpe) not in _encoders:
        _encoders.clear()
        _encoders[id(bpe)] = Encoder(bpe)
    return _encoders[id(bpe)]


def _encode(vocabulary: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(vocabulary)
        for batch in arrow_text.slices(batches):
            ids = [encoder.ids(t or "") for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ids, pa.list_(pa.int32()))], names=[*batch.schema.names, "token_ids"])

    return run


def _decode(vocabulary: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = word_bpe.load(vocabulary)
        for batch in batches:
            for start in range(0, batch.num_rows, 64):
                rows = batch.slice(start, 64)
                texts = [bpe.decode(x or []) for x in rows.column("token_ids").to_pylist()]
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(texts, pa.string())], names=[*rows.schema.names, "decoded"])

    return run


def _digest(vocabulary: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(vocabulary)
        digits = [str(i) for i in range(len(encoder.bpe.tokens))]
        digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
        for batch in arrow_text.slices(batches):
            sizes, ids_digests, text_digests = [], [], []
            for text in batch.column("text").to_pylist():
                ids = encoder.ids(text or "")
                sizes.append(len(ids))
                ids_digests.append(digest(" ".join(map(digits.__getitem__, ids))))
                text_digests.append(digest(encoder.bpe.decode(ids)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(ids_digests), pa.array(text_digests)],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return run


def _with_text(docs: DataFrame) -> DataFrame:
    return docs.withColumn("text", F.col("text").cast("string"))


def encode(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """``docs`` with ``token_ids array<int>``, the ids of its whole text (null as empty).

    Strings of special tokens inside a text become those tokens; none are added. A
    column of that name is replaced; all rows and other columns stay as they are.
    """
    docs = _with_text(docs.drop("token_ids"))
    schema = docs.select("*", F.lit(None).cast("array<int>").alias("token_ids")).schema
    return docs.mapInArrow(on_workers(_encode, word_bpe.read_vocabulary(vocabulary_path)), schema)


def decode(encoded: DataFrame, vocabulary_path: str) -> DataFrame:
    """``encoded`` with ``decoded string``, the text of its ``token_ids`` (null as none)."""
    encoded = encoded.drop("decoded")
    schema = encoded.select("*", F.lit("").cast("string").alias("decoded")).schema
    return encoded.mapInArrow(on_workers(_decode, word_bpe.read_vocabulary(vocabulary_path)), schema)


def round_trip_digests(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256``: encodes and decodes without keeping either.

    The first digest is of the decimal ids joined by blanks, the second of the
    decoded text. Rows that repeat or lack a ``doc_id`` are returned like any other.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(
        on_workers(_digest, word_bpe.read_vocabulary(vocabulary_path)),
        "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string",
    )
